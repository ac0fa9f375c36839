"""The tables of the merged graph, wired to the build that they come from."""

from collections.abc import Callable, Sequence
from functools import partial, wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from biograph.datasets import diseases, genes, interactions
from biograph.datasets.drug_targets import APPROVED
from biograph.datasets.interactions import GENE_PAIR, PROTEIN_PAIR
from biograph.graph import edges, nodes
from biograph.graph.edges import NETWORK_PAIR
from biograph.operators.mapping import enrich, to_unordered_pairs
from biograph.plans.build import Build
from biograph.plans.steps import EVIDENCE_TABLES
from biograph.session import OnceCache, run_concurrently
from biograph.storage.scratch import materialize
from biograph.storage.tables import StoredTable

# The edge table that stands behind each origin.
INTERACTION_TABLES = {
    "biogrid": "biogrid_target_target",
    "human_interactome": "human_interactome_target_target",
    "pathwaycommons": "pathwaycommons_target_target",
    "string": "string_target_target",
}
DISEASE_TABLES = {
    "ctd": "ctd_target_disease",
    "disgenet": "disgenet_target_disease",
    "jensenlab": "jensenlab_target_disease",
    "psygene": "psygene_target_disease",
    "ttd": "ttd_target_disease",
}
# The column that holds an origin's strength of evidence, for the origins where it is merged.
SCORE_COLUMNS = {
    "string": "combined_score",
    "disgenet": "score",
    "jensenlab": "confidence",
    "psygene": "score",
}


def _shared(make: Callable[["KnowledgeGraph"], DataFrame]) -> property:
    """A table that is prepared on first use and only once, also among concurrent actions."""

    @wraps(make)
    def table(graph: "KnowledgeGraph") -> DataFrame:
        return graph._once(make.__name__, partial(make, graph))

    return property(table)


class KnowledgeGraph:
    """The merged graph over the feeds in ``input_root``.

    Tables that a build has stored in ``output_root`` are read from there; the others are derived
    from the feeds. The two merged edge tables are kept under ``graph/`` for later jobs, and are
    written again unless the feeds and stored tables they came from are still the same.
    """

    def __init__(
        self, spark: SparkSession, input_root: str, output_root: str | None = None
    ):
        self.spark = spark
        self.build = Build(spark, input_root, output_root)
        self.feeds = self.build.feeds
        self._once = OnceCache()

    def table(self, name: str) -> DataFrame:
        """A table of the build."""
        if name == DISEASE_TABLES["jensenlab"] and not self.build.is_current(name):
            channels = map(self.feeds.records, diseases.EVIDENCE_CHANNELS)
            return diseases.jensenlab_edges(*channels, self.gene_identifiers)
        return self.build.table(name)

    def tables(self, names: dict[str, str]) -> dict[str, DataFrame]:
        """Several tables of the build, under the keys given, prepared side by side."""
        prepared = run_concurrently(
            self.spark, (partial(self.table, name) for name in names.values())
        )
        return dict(zip(names, prepared, strict=True))

    @_shared
    def gene_identifiers(self) -> DataFrame:
        """The gene table, or a cheaper stand-in, for jobs that want only its distinct names."""
        table = self.table("entrez_genes")
        if self.build.is_current("entrez_genes"):
            return table
        return genes.explode_accessions(table, self.feeds.records("gene2accession"))

    @_shared
    def alias_lookup(self) -> DataFrame:
        """Every symbol, synonym and accession with its genes."""
        return genes.alias_lookup(self.gene_identifiers)

    @_shared
    def gene_nodes(self) -> DataFrame:
        """One row per gene."""
        return nodes.gene_nodes(self.table("entrez_genes"))

    @_shared
    def protein_lookup(self) -> DataFrame:
        """The genes of each protein of the scored network."""
        return genes.protein_lookup(
            self.table("entrez_genes"), self.table("string_proteins")
        )

    @_shared
    def disease_names(self) -> DataFrame:
        """The name of each disease id in the edge tables, most of which do not carry names."""
        return nodes.disease_names(self._disease_mentions())

    @_shared
    def disease_nodes(self) -> DataFrame:
        """One row per origin and disease id, named and counted in one pass over each feed.

        A mention is one edge, with two exceptions: a line that names its gene gives an edge for
        each gene of that name, and the database keeps its names apart from its evidence.
        """
        mentions = self._disease_mentions()
        mentions["disgenet"] = self.table(DISEASE_TABLES["disgenet"])
        counted = {
            name: rows.withColumn("edge_rows", F.lit(1))
            for name, rows in mentions.items()
        }
        names = self.table("disease_attributes").withColumn("edge_rows", F.lit(0))
        counted["disgenet"] = counted["disgenet"].unionByName(
            names, allowMissingColumns=True
        )
        namesakes = materialize(self.alias_lookup.groupBy("gene_symbol").count())
        lines = enrich(mentions["jensenlab"], {"gene_symbol": namesakes})
        counted["jensenlab"] = lines.withColumn(
            "edge_rows", F.coalesce("count", F.lit(1))
        )
        return nodes.disease_nodes(counted)

    @_shared
    def disease_concepts(self) -> DataFrame:
        """The shared concept of each disease node."""
        return nodes.disease_concepts(self.disease_names)

    @_shared
    def identifier_crosswalk(self) -> DataFrame:
        """Every identifier of every gene."""
        return nodes.identifier_crosswalk(
            self.gene_identifiers, self.protein_lookup, self.gene_protein_edges
        )

    @_shared
    def gene_protein_edges(self) -> DataFrame:
        """The proteins that each gene encodes."""
        return edges.gene_protein_edges(
            self.table("entrez_genes"), self.table("uniprot_proteins")
        )

    @_shared
    def target_genes(self) -> DataFrame:
        """The drug-target edges with gene ids."""
        return edges.target_genes(
            self.table("ttd_target_disease"), self.gene_protein_edges
        )

    @_shared
    def approved_targets(self) -> DataFrame:
        """The ``gene_id`` of each gene that an approved drug acts on."""
        approved = self.target_genes.filter(F.col("phase_evidence") == APPROVED)
        return approved.select("gene_id").dropna().distinct()

    @_shared
    def gene_network(self) -> DataFrame:
        """The undirected gene network over all interaction sources."""

        def merge() -> DataFrame:
            scored = {
                origin: table.select(*GENE_PAIR, _score_column(origin, "bigint"))
                for origin, table in self.tables(INTERACTION_TABLES).items()
            }
            return edges.gene_network(scored)

        return self._kept("gene_network", list(INTERACTION_TABLES.values()), merge)

    @_shared
    def gene_disease_edges(self) -> DataFrame:
        """The gene-disease edges of all sources, under each source's own disease ids."""

        def merge() -> DataFrame:
            tables = self.tables(DISEASE_TABLES) | {"ttd": self.target_genes}
            scored = {
                origin: table.select(
                    "gene_id", "disease_id", _score_column(origin, "double")
                )
                for origin, table in tables.items()
            }
            return edges.gene_disease_edges(scored)

        inputs = [*DISEASE_TABLES.values(), "entrez_genes", "uniprot_proteins"]
        return self._kept("gene_disease_edges", inputs, merge)

    @_shared
    def concept_genes(self) -> DataFrame:
        """The gene-disease edges summed up per shared concept."""
        merged, concepts = run_concurrently(
            self.spark, [lambda: self.gene_disease_edges, lambda: self.disease_concepts]
        )
        return edges.concept_genes(merged, concepts, list(DISEASE_TABLES))

    @_shared
    def publication_gene_edges(self) -> DataFrame:
        """The genes on which each publication gives evidence."""
        pathways = self.table("pathwaycommons_target_target")
        cited = {
            "ctd": edges.explode_citations(
                self.table("ctd_target_disease"), ["gene_id"], "|"
            ),
            "pathwaycommons": edges.explode_citations(pathways, GENE_PAIR, ";"),
            "biogrid": edges.explode_citations(
                self.table("biogrid_target_target"), GENE_PAIR
            ),
            "disgenet": edges.explode_citations(
                self.table("disgenet_target_disease"), ["gene_id"]
            ),
        }
        return edges.publication_gene_edges(cited)

    @_shared
    def linked_evidence(self) -> DataFrame:
        """The database's evidence rows that have both a public gene id and a disease id."""
        return diseases.linked_evidence(*map(self.table, EVIDENCE_TABLES))

    @_shared
    def associations(self) -> DataFrame:
        """The distinct ``gene_id`` and ``disease_id`` pairs of the database."""
        return self.linked_evidence.select("gene_id", "disease_id").distinct()

    @_shared
    def curated_network(self) -> DataFrame:
        """The distinct unordered pairs of different genes that curated reports link."""
        reports = self.table("biogrid_target_target")
        return to_unordered_pairs(reports, GENE_PAIR, NETWORK_PAIR).distinct()

    @_shared
    def scored_network(self) -> DataFrame:
        """The unordered pairs of different genes with scored links, and their ``best_score``."""
        links = self.table("string_target_target").filter(
            F.col("combined_score").isNotNull()
        )
        pairs = to_unordered_pairs(links, GENE_PAIR, NETWORK_PAIR, "combined_score")
        return pairs.groupBy(*NETWORK_PAIR).agg(
            F.max("combined_score").alias("best_score")
        )

    @_shared
    def protein_network(self) -> DataFrame:
        """The distinct unordered pairs of different linked proteins, whatever their score."""
        links = interactions.normalize_protein_links(self.feeds.records("string_links"))
        return to_unordered_pairs(
            links, PROTEIN_PAIR, ("protein_a", "protein_b")
        ).distinct()

    def _disease_mentions(self) -> dict[str, DataFrame]:
        records = self.feeds.records
        network = self.table("gene_disease_network")
        described = self.table("disease_attributes")
        return {
            "ctd": diseases.filter_direct_evidence(records("ctd")),
            "disgenet": diseases.filter_diseases_with_evidence(network, described),
            "jensenlab": diseases.union_evidence_channels(
                *map(records, diseases.EVIDENCE_CHANNELS)
            ),
            "psygene": diseases.normalize_psygenet_evidence(records("psygenet")),
            "ttd": self.table("ttd_target_disease"),
        }

    def _kept(
        self, name: str, inputs: Sequence[str], derive: Callable[[], DataFrame]
    ) -> DataFrame:
        stored = StoredTable(self.spark, f"{self.build.output_root}/graph/{name}")
        origins = {table: self.build.origin(table) for table in inputs}
        if not stored.is_made_from(origins):
            stored.write(derive(), origins)
        return stored.read()


def _score_column(origin: str, data_type: str) -> Column:
    score = F.col(SCORE_COLUMNS[origin]) if origin in SCORE_COLUMNS else F.lit(None)
    return score.cast(data_type).alias("score")
