"""Score document quality by perplexity under a language model trained on trusted text."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from biograph.llm.kneser_ney import BLOCK_BYTES, compute_cross_entropies, fit_kneser_ney
from biograph.llm.tables import store, text_bytes
from biograph.storage.scratch import materialize_with_cleanup, release

# One fold of the trusted texts is held out from training to calibrate the thresholds.
CALIBRATION_FOLDS = 5

# Thresholds are rounded up to an entropy bin edge, which bounds each language's histogram size.
_BINS_PER_NAT = 1024
# Broadcast up to this many trusted ids. Larger sets fall back to a shuffle join with the texts.
_MAX_BROADCAST_IDS = 1 << 21


def score_quality(
    documents: DataFrame,
    trusted_ids: DataFrame,
    order: int = 5,
    quantile: float = 0.99,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``n_bytes``, ``perplexity``, ``threshold`` and ``keep`` per row.

    ``trusted_ids`` lists the ``doc_id`` of known good documents. Most of their texts train a byte
    n-gram model. The rest are held out by text hash to measure perplexity on good but unseen text:
    each language's threshold is the given ``quantile`` of its held-out perplexities. Null is
    treated as its own language. A language with no held-out trusted texts falls back to the
    quantile over all of its documents.

    A document is kept if its per-byte perplexity is at most the threshold, so ties are kept or
    rejected together. A null or empty text has null perplexity, is excluded from the quantiles and
    is not kept.
    """
    if not 0 < quantile <= 1:
        raise ValueError("the quantile must be above 0 and at most 1")
    texts = documents.select(
        F.col("doc_id").cast("long"), F.col("lang").cast("string"), "text"
    )
    trusted_ids = trusted_ids.select(
        F.col("doc_id").cast("long"), F.lit(True).alias("trusted")
    ).distinct()
    if trusted_ids.count() <= _MAX_BROADCAST_IDS:
        trusted_ids = F.broadcast(trusted_ids)
    is_held_out = F.pmod(F.xxhash64(text_bytes()), F.lit(CALIBRATION_FOLDS)) == 0
    training_texts = texts.filter(~is_held_out).join(trusted_ids, "doc_id", "left_semi")
    model = materialize_with_cleanup(fit_kneser_ney, training_texts, order)

    metadata = F.struct("doc_id", "lang", is_held_out.alias("set_aside"))
    scores = compute_cross_entropies(texts, metadata, model, order, block_bytes)
    entropy = F.when(F.col("n_bytes") > 0, F.col("entropy")).alias("entropy")
    scores = store(
        scores.select("about.*", "n_bytes", entropy).join(trusted_ids, "doc_id", "left")
    )
    release(model)
    scores = scores.withColumn("language", F.struct("lang"))
    return scores.join(
        store(_compute_entropy_thresholds(scores, quantile)), "language", "left"
    ).select(
        "doc_id",
        "lang",
        "n_bytes",
        F.exp("entropy").alias("perplexity"),
        F.exp("limit").alias("threshold"),
        F.coalesce(F.col("entropy") <= F.col("limit"), F.lit(False)).alias("keep"),
    )


def _compute_entropy_thresholds(scores: DataFrame, quantile: float) -> DataFrame:
    """Compute each language's entropy quantile from a histogram over all documents."""
    entropy_bin = (F.ceil(F.col("entropy") * _BINS_PER_NAT) / _BINS_PER_NAT).alias(
        "step"
    )
    histogram = (
        scores.dropna(subset="entropy")
        .groupBy("language", entropy_bin)
        .agg(
            F.count_if(F.col("trusted") & F.col("set_aside")).alias("calibrating"),
            F.count("*").alias("all"),
        )
    )
    language_window = Window.partitionBy("language")
    calibration_count = F.when(
        F.sum("calibrating").over(language_window) > 0, F.col("calibrating")
    )
    cumulative_fraction = F.sum("votes").over(language_window.orderBy("step")) / F.sum(
        "votes"
    ).over(language_window)
    return (
        histogram.withColumn("votes", calibration_count.otherwise(F.col("all")))
        .withColumn("share", cumulative_fraction)
        .filter(F.col("share") >= quantile)
        .groupBy("language")
        .agg(F.min("step").alias("limit"))
    )
