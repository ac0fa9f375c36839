"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the corpus directory containing the auxiliary tables. All stages except the last
preserve their input columns, including any extra ones. Null text is treated as empty but remains
null in the output, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from biograph.llm import jobs
from biograph.llm.decontamination import drop_contaminated
from biograph.llm.packing import tokenize_and_chunk, pack_best_fit
from biograph.llm.secret_scan import redact_secrets
from biograph.llm.simhash import drop_near_duplicates
from biograph.llm.tables import store
from biograph.llm.tokens import resolve_tokenizer_path
from biograph.llm.toxicity import drop_toxic
from biograph.storage.scratch import materialize_with_cleanup, release


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled data in ``sf_dir``."""
    return drop_toxic(docs, jobs.toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest ID per near-duplicate cluster. Empty texts form one cluster."""
    return drop_near_duplicates(docs, jobs.SHINGLE_WORDS, jobs.MAX_BIT_DISTANCE)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing an exact or fuzzy match of a benchmark item from ``sf_dir``."""
    return drop_contaminated(docs, jobs.read_table(spark, sf_dir, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with placeholders and recompute ``n_chars`` if present. Keeps all rows."""
    redacted = redact_secrets(docs, resolve_tokenizer_path(jobs.SECRET_SCAN_VOCABULARY))
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and chunk documents, then pack the chunks of token IDs into training sequences."""
    chunks = tokenize_and_chunk(
        docs, resolve_tokenizer_path(jobs.PACKING_TOKENIZER), jobs.SEQUENCE_LENGTH
    )
    return pack_best_fit(
        chunks.withColumn("ids_crc32", F.crc32("ids")), jobs.SEQUENCE_LENGTH
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("secret_scans", hide_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing to Parquet between stages."""

    def run_stage(stage, docs: DataFrame) -> DataFrame:
        return store(stage(spark, docs, sf_dir))

    docs = jobs.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs, docs = docs, materialize_with_cleanup(run_stage, stage, docs)
        release(previous_docs)
    return docs
