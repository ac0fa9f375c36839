"""Single-pass approximate aggregations over the largest feeds, using bounded-size sketches."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from biograph.datasets.interactions import LINK_SCORE_COLUMNS
from biograph.feeds.readers import open_feeds
from biograph.functions.numbers import to_integer

PERCENTILES = (25, 50, 75, 90, 95, 99)

# 2 ** 14 HLL registers give a standard error of about 0.8%; sketches of small groups stay small.
_SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000


def approx_publication_counts(spark: SparkSession, input_root: str) -> DataFrame:
    """Estimate distinct publication counts per gene, per disease, per year and overall."""
    evidence = open_feeds(spark, input_root).database_table("gene_disease_network")
    key_by_level = {"gene": "gene_nid", "disease": "disease_nid", "year": "pub_year"}
    citations = evidence.select(
        to_integer("pmid").alias("pmid"),
        *(
            F.col(key).try_cast("bigint").alias(level)
            for level, key in key_by_level.items()
        ),
        F.lit(0).cast("bigint").alias("all"),
    )
    groups = (
        citations.unpivot("pmid", None, "level", "group_id")
        .dropna()
        .groupBy("level", "group_id")
    )
    return groups.agg(
        F.count("*").alias("evidence_rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg("pmid", _SKETCH_BITS)).alias(
            "publications"
        ),
    )


def approx_score_quantiles(spark: SparkSession, input_root: str) -> DataFrame:
    """Estimate quantiles of each link score column, for choosing score thresholds.

    Only positive scores are included, since zero means no evidence.
    """

    def summarize_score(score_name: str) -> Column:
        positive_score = F.when(F.col(score_name) > 0, F.col(score_name))
        probabilities = [percent / 100 for percent in PERCENTILES]
        return F.struct(
            F.lit(score_name).alias("score_name"),
            F.count(positive_score).alias("value_count"),
            F.percentile_approx(
                positive_score, probabilities, _QUANTILE_ACCURACY
            ).alias("scores"),
        )

    links = open_feeds(spark, input_root).records("string_links")
    return (
        links.agg(F.array(*map(summarize_score, LINK_SCORE_COLUMNS)).alias("summaries"))
        .select(F.inline("summaries"))
        .select("*", F.posexplode(F.lit(list(PERCENTILES))).alias("index", "percent"))
        .select(
            "score_name",
            "percent",
            "value_count",
            F.get("scores", "index").alias("score"),
        )
    )
