"""Helpers for reading document tables and materializing intermediate results."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biograph.storage.scratch import materialize

KEY_FIELD = "key struct<id: long, text_hash: long>"

_MATERIALIZE_CONF = {
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def text_bytes() -> Column:
    """Return ``text`` as UTF-8 bytes. Null becomes empty, and invalid sequences become U+FFFD."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return F.make_valid_utf8(text).cast("binary")


def select_document_bytes(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and the `text_bytes` as ``text``."""
    return documents.select(F.col("doc_id").cast("long"), text_bytes().alias("text"))


def document_key() -> Column:
    """Return a composite join key that distinguishes documents with null or duplicate ids."""
    doc_id = F.col("doc_id").cast("long")
    text_hash = F.xxhash64(text_bytes())
    return F.struct(doc_id.alias("id"), text_hash.alias("text_hash"))


def select_keyed_bytes(documents: DataFrame) -> DataFrame:
    """Select the `document_key` as ``key`` and the `text_bytes` as ``text``."""
    return documents.select(document_key().alias("key"), text_bytes().alias("text"))


def select_keyed_rows(documents: DataFrame) -> DataFrame:
    """Select the `document_key` as ``key``, nesting all columns in ``row`` to avoid collisions."""
    return documents.select(document_key().alias("key"), F.struct("*").alias("row"))


def store(table: DataFrame) -> DataFrame:
    """Materialize a table with zstd compression and have Spark delete its upstream shuffle files.

    Shuffle files otherwise remain until garbage collection and can be as large as the corpus. They
    are not needed for recovery, since the materialized table survives executor loss.
    """
    conf = table.sparkSession.conf
    original_conf = {name: conf.get(name) for name in _MATERIALIZE_CONF}
    try:
        for name, value in _MATERIALIZE_CONF.items():
            conf.set(name, value)
        return materialize(table)
    finally:
        for name, value in original_conf.items():
            conf.set(name, value)
