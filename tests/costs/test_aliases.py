from biograph.datasets import diseases
from tests.support.compare import assert_rows_equal, settings
from tests.support.costs import measured

GENES, ACCESSIONS = 200, 50


def test_unreferenced_aliases_are_shuffled_only_once(spark):
    accessions_expr = (
        f"array_join(transform(sequence(1, {ACCESSIONS}), n -> id || '.' || n), '|')"
    )
    genes = spark.range(GENES).selectExpr(
        "id", "'G' || id", "'S' || id", accessions_expr
    )
    genes = genes.toDF(
        "gene_id", "gene_symbol", "alternative_symbols", "protein_accession"
    )
    string_cols = ("disease_id", "disease_name", "source", "type", "confidence")
    evidence = spark.range(3).selectExpr(
        "'7.' || id AS gene_symbol", *(f"'1' {c}" for c in string_cols)
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}), measured(
        spark
    ) as metrics:
        edges = diseases.jensenlab_edges(
            evidence, evidence.limit(0), evidence.limit(0), genes
        )
        assert_rows_equal(
            edges.select("gene_symbol", "gene_id"),
            [("7.0", None), ("7.1", 7), ("7.2", 7)],
        )
    assert metrics["rows"] < 1.5 * GENES * ACCESSIONS
