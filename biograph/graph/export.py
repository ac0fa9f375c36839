"""Export the graph as CSV files for the bulk loader of a property-graph database.

::

    nodes/<Label>             id:ID, :LABEL and the properties
    relationships/<TYPE>      :START_ID, :END_ID, :TYPE and the properties
    dangling/<TYPE>           relationships with a missing endpoint, in the same layout

Node ids are prefixed with their label so they are unique across labels. Headers declare the type
of numeric properties, as in ``gene_id:long``.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biograph.graph.nodes import DISEASE_KEY
from biograph.graph.tables import KnowledgeGraph
from biograph.operators.unions import union_all
from biograph.session import run_concurrently
from biograph.sources.delimited import read_export, write_delimited
from biograph.storage.scratch import materialize, release

ID, START, END = "id:ID", ":START_ID", ":END_ID"

_NODE_KEYS = {"Gene": ["gene_id"], "Protein": ["uniprot_id"], "Disease": DISEASE_KEY}
_HEADER_TYPE_SUFFIXES = {"bigint": ":long", "double": ":double"}


def export_graph(graph: KnowledgeGraph, folder: str) -> DataFrame:
    """Write all nodes and relationships, and return the output record counts per label."""
    spark = graph.spark
    network, associations, genes, proteins, diseases = run_concurrently(
        spark,
        [
            lambda: graph.gene_network,
            lambda: graph.gene_disease_edges,
            lambda: _prepare_nodes(graph.gene_nodes, "Gene"),
            lambda: _prepare_nodes(_build_protein_nodes(graph), "Protein"),
            lambda: _prepare_nodes(graph.disease_nodes, "Disease"),
        ],
    )
    nodes = {"Gene": genes, "Protein": proteins, "Disease": diseases}
    gene_endpoint = ("Gene", "gene_id")
    relationships = [
        ("INTERACTS_WITH", network, ("Gene", "gene_a"), ("Gene", "gene_b")),
        ("ASSOCIATED_WITH", associations, gene_endpoint, ("Disease", *DISEASE_KEY)),
        ("ENCODES", graph.gene_protein_edges, gene_endpoint, ("Protein", "uniprot_id")),
    ]
    writes = [partial(_write_nodes, folder, *item) for item in nodes.items()]
    writes += [
        partial(_write_relationships, folder, nodes, *spec) for spec in relationships
    ]
    return union_all(run_concurrently(spark, writes))


def _build_protein_nodes(graph: KnowledgeGraph) -> DataFrame:
    return graph.table("uniprot_proteins").dropDuplicates(["uniprot_id"])


def _node_id(label: str, *key: str) -> Column:
    return F.concat_ws(":", F.lit(label), *key)


def _property_columns(table: DataFrame) -> list[Column]:
    return [
        F.col(name).alias(name + _HEADER_TYPE_SUFFIXES.get(dtype, ""))
        for name, dtype in table.dtypes
    ]


def _prepare_nodes(table: DataFrame, label: str) -> DataFrame:
    id_columns = [
        _node_id(label, *_NODE_KEYS[label]).alias(ID),
        F.lit(label).alias(":LABEL"),
    ]
    return materialize(table.select(*id_columns, *_property_columns(table)))


def _write_nodes(folder: str, label: str, nodes: DataFrame) -> DataFrame:
    written = _write(nodes, f"{folder}/nodes/{label}", exported=True)
    return _summarize_export(label, "node", written)


def _write_relationships(
    folder: str,
    nodes: Mapping[str, DataFrame],
    label: str,
    table: DataFrame,
    start: tuple[str, ...],
    end: tuple[str, ...],
) -> DataFrame:
    """Write valid and dangling edges; ``start`` and ``end`` are ``(node_label, *key_columns)``."""
    columns = [
        _node_id(*start).alias(START),
        _node_id(*end).alias(END),
        F.lit(label).alias(":TYPE"),
        *_property_columns(table),
    ]
    # Join endpoints on their key columns. The much longer node ids are built only at write time.
    flagged = table.withColumn("_whole", F.lit(True))
    for node_label, *key in (start, end):
        flagged = _flag_dangling_endpoints(
            flagged, key, nodes[node_label], _NODE_KEYS[node_label]
        )
    flagged, is_valid = materialize(flagged), F.col("_whole")
    valid, dangling = (
        flagged.filter(cond).select(columns) for cond in (is_valid, ~is_valid)
    )
    written = [
        _write(valid, f"{folder}/relationships/{label}", exported=True),
        _write(dangling, f"{folder}/dangling/{label}", exported=False),
    ]
    release(flagged)
    return _summarize_export(label, "relationship", union_all(written))


def _flag_dangling_endpoints(
    rows: DataFrame, key: list[str], nodes: DataFrame, node_key: list[str]
) -> DataFrame:
    """Set ``_whole`` to false for rows whose ``key`` matches no node."""
    headers = {header.partition(":")[0]: header for header in nodes.columns}
    lookup = nodes.select(*(headers[name] for name in node_key), F.lit(True))
    lookup = lookup.toDF(*(f"_{name}" for name in key), "_found")
    joined = rows.join(
        lookup, [F.col(name).eqNullSafe(F.col(f"_{name}")) for name in key], "left"
    )
    is_valid = F.col("_whole") & F.col("_found").isNotNull()
    return joined.withColumn("_whole", is_valid).select(rows.columns)


def _write(table: DataFrame, path: str, *, exported: bool) -> DataFrame:
    """Write the files and return one row for each record that can be read back from them."""
    write_delimited(table, path, ",")
    records = read_export(table.sparkSession, path, table.schema, ",")
    return records.select(F.lit(exported).alias("exported"))


def _summarize_export(label: str, element_type: str, records: DataFrame) -> DataFrame:
    return records.select(
        F.lit(label).alias("label"),
        F.lit(element_type).alias("element"),
        F.count_if("exported").alias("exported"),
        F.count_if(~F.col("exported")).alias("left_out"),
    )
