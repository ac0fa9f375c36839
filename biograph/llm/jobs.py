"""Jobs that run the corpus operators with production settings on a directory of Parquet tables.

The directory contains ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text), ``embeddings`` (vec_id, embedding) and ``pages`` (page_id, url).
If an operator returns full texts or token ids, its job reports their checksum instead.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from biograph.llm.decontamination import find_contamination
from biograph.llm.packing import tokenize_and_chunk, pack_best_fit
from biograph.llm.quality import score_quality
from biograph.llm.repeats import remove_duplicate_substrings
from biograph.llm.search import quantize, top_k_search
from biograph.llm.secret_scan import PATTERN_KINDS, find_secrets
from biograph.llm.simhash import find_near_duplicate_groups
from biograph.llm.tokens import count_tokens, resolve_tokenizer_path
from biograph.llm.toxicity import (
    TOXICITY_THRESHOLD,
    ToxicityModel,
    fit_toxicity,
    score_toxicity,
)
from biograph.llm.url_filter import filter_urls
from biograph.session import apply_defaults

PACKING_TOKENIZER = "word_bpe_49k.json"
COUNTING_TOKENIZER = "byte_bpe_50k.json"
SECRET_SCAN_VOCABULARY = "byte_bpe_50k.tiktoken"

SEQUENCE_LENGTH = 2048
SHINGLE_WORDS, MAX_BIT_DISTANCE = 4, 4

# Each rule is (verdict, host, path).
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def read_table(spark: SparkSession, corpus_root: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return apply_defaults(spark).read.parquet(f"{corpus_root}/{table_name}.parquet")


def nearest_vectors(
    spark: SparkSession, corpus_root: str, k: int = 5, query_step: int = 50
) -> DataFrame:
    """Find the top ``k`` neighbours of each vector whose id is a multiple of ``query_step``."""
    vectors = quantize(read_table(spark, corpus_root, "embeddings"))
    return top_k_search(vectors.filter(F.col("vec_id") % query_step == 0), vectors, k)


def packed_pieces(
    spark: SparkSession, corpus_root: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each chunk's position in the training sequences and the CRC-32 of its token ids."""
    documents = read_table(spark, corpus_root, "documents")
    tokenizer_path = resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    chunks = tokenize_and_chunk(documents, tokenizer_path, SEQUENCE_LENGTH)
    chunks = chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack_best_fit(chunks, SEQUENCE_LENGTH)


def benchmark_leaks(spark: SparkSession, corpus_root: str) -> DataFrame:
    """Find contaminated documents, with the matching benchmark item, position and similarity."""
    documents, benchmark = (
        read_table(spark, corpus_root, t) for t in ("documents", "benchmark")
    )
    return find_contamination(documents, benchmark).drop("text_hash")


def token_counts(
    spark: SparkSession,
    corpus_root: str,
    limit: int = 1024,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Count bytes and tokens per document and flag documents with more than ``limit`` tokens."""
    documents = read_table(spark, corpus_root, "documents")
    counts = count_tokens(
        documents, resolve_tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir)
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def near_duplicates(spark: SparkSession, corpus_root: str) -> DataFrame:
    """Return each document's hex SimHash and the first document in its near-duplicate group."""
    documents = read_table(spark, corpus_root, "documents")
    groups = find_near_duplicate_groups(documents, SHINGLE_WORDS, MAX_BIT_DISTANCE)
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def repeated_bytes(
    spark: SparkSession, corpus_root: str, min_bytes: int = 200
) -> DataFrame:
    """Return each document's duplicate byte count and the SHA-256 of its deduplicated text."""
    deduplicated = remove_duplicate_substrings(
        read_table(spark, corpus_root, "documents"), min_bytes
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def secret_spans(
    spark: SparkSession, corpus_root: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's secrets by kind and list their spans as ``kind:start:end``.

    ``base_sha256`` is the digest of that list, excluding spans detected only by tokenization.
    """
    documents = read_table(spark, corpus_root, "documents")
    findings = find_secrets(
        documents, resolve_tokenizer_path(SECRET_SCAN_VOCABULARY, tokenizer_dir)
    )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def count_spans(kind: str) -> Column:
        return F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(entries, ",")

    return findings.select(
        "doc_id",
        *map(count_spans, PATTERN_KINDS),
        F.sha2(format_spans(filter_spans(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        count_spans("random"),
    )


def toxicity_model(spark: SparkSession, corpus_root: str) -> ToxicityModel:
    """Train the toxicity model on the labelled documents, excluding the 25% holdout set."""
    training_labels = read_table(spark, corpus_root, "labels").filter(~_is_held_out())
    return fit_toxicity(read_table(spark, corpus_root, "documents"), training_labels)


def toxicity_scores(spark: SparkSession, corpus_root: str) -> DataFrame:
    """Score each document's toxicity and flag the holdout rows for model evaluation."""
    documents = read_table(spark, corpus_root, "documents")
    return score_toxicity(documents, toxicity_model(spark, corpus_root)).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def quality_scores(spark: SparkSession, corpus_root: str) -> DataFrame:
    """Score perplexity with a model of the documents labelled good, and flag those that pass."""
    trusted_labels = read_table(spark, corpus_root, "labels").filter(
        F.col("quality") == 1
    )
    return score_quality(read_table(spark, corpus_root, "documents"), trusted_labels)


def url_verdicts(spark: SparkSession, corpus_root: str) -> DataFrame:
    """Apply `URL_RULES` to each page. Pages that match no rule are allowed."""
    rules = F.array(*(F.struct(*map(F.lit, rule)) for rule in URL_RULES))
    rules = spark.range(1).select(F.inline(rules)).toDF("verdict", "host", "path")
    return filter_urls(read_table(spark, corpus_root, "pages"), rules)


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
