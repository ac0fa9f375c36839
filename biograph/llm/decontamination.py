"""Detect benchmark items in a training corpus, including edited or partly paraphrased copies.

1. Count the corpus frequency of each benchmark word. An item's n-gram is a seed if its word
   frequencies predict that it is rare. The n-gram's own frequency is not used, because the most
   heavily leaked n-grams are also the most frequent.
2. Scan the corpus and extract the passages around candidate seeds. No other text is shuffled.
3. Join passages to items on their seeds and score each pair by local alignment.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from biograph.llm.alignment import MATCH, align_local
from biograph.llm.arrays import (
    Batches,
    to_list_array,
    concat_ranges,
    find_run_starts,
    mix64,
    rebatch_by_size,
)
from biograph.llm.bloom import build_bloom_filter, probe_bloom_filter
from biograph.llm.tables import (
    KEY_FIELD,
    select_keyed_bytes,
    select_keyed_rows,
    store,
    text_bytes,
)
from biograph.llm.words import TokenizedTexts
from biograph.storage.scratch import materialize_with_cleanup

# Long items are aligned in overlapping segments, and long documents in overlapping passages.
_SEGMENT_WORDS, _SEGMENT_STEP = 128, 96
_PASSAGE_STEP, _PASSAGE_MARGIN = 256, 160
# Added to the corpus word count, so that a word seen once is rare even in a small corpus.
_SMOOTHING_VOCAB_SIZE = 1 << 16
# A shorter match counts only if it covers the whole item.
_MIN_WORDS = 8
_ALIGNMENT_BATCH_SIZE = 256
_PASSAGE_SCHEMA = f"{KEY_FIELD}, first long, passage array<int>, hits array<struct<gram long, place long>>"


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    min_similarity: float = 0.5,
    verbatim_words: int = 13,
    seed_words: int = 3,
    rare_bits: float = 26.0,
) -> DataFrame:
    """Return one row per document and ``benchmark`` item (``item_id``, ``text``) found in it.

    Case and punctuation are ignored. A matching word scores 2, and a substitution, insertion or
    deletion -1. ``similarity`` is ``score`` divided by the score of a verbatim copy; long items use
    their best segment. A match must reach ``min_similarity`` or the score of ``verbatim_words``
    consecutive matching words. ``start_word`` and ``end_word`` give its span in the document, and
    ties go to the earliest match. ``text_hash`` distinguishes documents that share a ``doc_id``.

    Seeds are the n-grams of ``seed_words`` words with a surprisal of at least ``rare_bits``, and
    always include the rarer half of each item's n-grams. Texts that are null, empty or shorter than
    a seed never match. Duplicate rows in either input do not produce duplicate matches.
    """
    segments = store(_segment_benchmark(benchmark, seed_words))
    seeds = store(_select_rare_seeds(segments, documents, seed_words, rare_bits))
    extract_fn = partial(
        _extract_passages, build_bloom_filter(seeds.select("gram")), seed_words
    )
    passages = select_keyed_bytes(documents).mapInArrow(extract_fn, _PASSAGE_SCHEMA)
    passages = store(passages.withColumn("passage_id", F.monotonically_increasing_id()))

    candidates = _find_candidates(passages, seeds, segments)
    candidates = candidates.select(
        "*", F.inline(F.array(_make_alignment_udf()("words", "passage")))
    )
    max_score = MATCH * F.size("words")
    min_score = F.greatest(
        F.least(min_similarity * max_score, F.lit(MATCH * verbatim_words)),
        F.least(max_score, F.lit(MATCH * min(_MIN_WORDS, verbatim_words))),
    )
    match = F.struct(
        "score",
        (F.col("score") / max_score).alias("similarity"),
        (F.col("first") + F.col("start")).alias("start_word"),
        (F.col("first") + F.col("end")).alias("end_word"),
    )
    sort_key = F.struct(
        match.score, match.similarity, -match.start_word, -match.end_word
    )
    return (
        candidates.filter(F.col("score") >= min_score)
        .groupBy("key", "item_id")
        .agg(F.max_by(match, sort_key).alias("match"))
        .select(F.col("key.id").alias("doc_id"), "item_id", "match.*", "key.text_hash")
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Drop the rows flagged by `find_contamination` with ``options``; other rows are unchanged."""

    def find_contaminated_keys() -> DataFrame:
        key = F.struct(F.col("doc_id").alias("id"), "text_hash")
        return (
            find_contamination(documents, benchmark, **options)
            .select(key.alias("key"))
            .distinct()
        )

    return (
        select_keyed_rows(documents)
        .join(materialize_with_cleanup(find_contaminated_keys), "key", "left_anti")
        .select("row.*")
    )


def _hash_ngrams(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash the n-gram starting at each word. The last few wrap around to the start of the array."""
    word_hashes = ngram_hashes = word_hashes.view(np.uint64)
    for shift in range(1, ngram_size):
        ngram_hashes = mix64(ngram_hashes) + np.roll(word_hashes, -shift)
    return ngram_hashes.view(np.int64)


def _tokenize_batch(batch: pa.RecordBatch) -> TokenizedTexts:
    return TokenizedTexts(
        [text.decode().casefold() for text in batch["text"].to_pylist()]
    )


def _segment_benchmark(benchmark: DataFrame, seed_words: int) -> DataFrame:
    """Split benchmark items into overlapping segments.

    Each has word ``hashes``, their 32-bit truncations in ``words``, and n-gram hashes in ``grams``.
    """

    def split_into_segments(batches: Batches) -> Batches:
        for batch in rebatch_by_size(batches):
            tokens = _tokenize_batch(batch)
            hashes = tokens.hashes()
            item_lengths = np.diff(tokens.offsets)
            segment_counts = (
                1 - np.minimum(_SEGMENT_WORDS - item_lengths, 0) // _SEGMENT_STEP
            )
            segment_counts[item_lengths < seed_words] = 0
            item_indices = np.repeat(np.arange(len(batch)), segment_counts)
            lengths = np.minimum(item_lengths[item_indices], _SEGMENT_WORDS)
            segment_offsets = _SEGMENT_STEP * concat_ranges(
                np.zeros_like(segment_counts), segment_counts
            )
            starts = tokens.offsets[item_indices] + np.minimum(
                segment_offsets, item_lengths[item_indices] - lengths
            )
            word_indices = concat_ranges(starts, lengths)
            yield pa.record_batch(
                {
                    "item_id": batch["item_id"].take(item_indices),
                    "hashes": to_list_array(hashes[word_indices], lengths),
                    "words": to_list_array(
                        hashes[word_indices].astype(np.int32), lengths
                    ),
                    "grams": to_list_array(
                        _hash_ngrams(hashes, seed_words)[word_indices], lengths
                    ),
                }
            )

    items = benchmark.select(
        F.col("item_id").cast("long"), text_bytes().alias("text")
    ).distinct()
    schema = "item_id long, hashes array<long>, words array<int>, grams array<long>"
    return items.mapInArrow(split_into_segments, schema).withColumn(
        "segment_id", F.monotonically_increasing_id()
    )


def _select_rare_seeds(
    segments: DataFrame, documents: DataFrame, seed_words: int, rare_bits: float
) -> DataFrame:
    """Return each seed ``gram`` with its ``segment_id`` and its ``position`` in that segment."""
    exploded_hashes = F.posexplode(F.arrays_zip("hashes", "grams")).alias(
        "position", "member"
    )
    words = segments.select("segment_id", exploded_hashes).select(
        "segment_id",
        "position",
        F.col("member.hashes").alias("word"),
        F.col("member.grams").alias("gram"),
    )
    count_fn = partial(_count_words, build_bloom_filter(words.select("word")))
    word_counts = documents.select(text_bytes().alias("text")).mapInArrow(
        count_fn, "word long, seen long"
    )
    word_counts = store(word_counts.groupBy("word").agg(F.sum("seen").alias("seen")))
    total_words = (
        word_counts.agg(F.sum("seen")).first()[0] or 0
    ) + _SMOOTHING_VOCAB_SIZE

    segment_window = Window.partitionBy("segment_id")
    ngram_window = segment_window.orderBy("position").rowsBetween(0, seed_words - 1)
    surprisal = F.log2(total_words / (F.coalesce("seen", F.lit(0)) + 1))
    return (
        words.join(word_counts, "word", "left")
        .withColumns(
            {
                "bits": F.sum(surprisal).over(ngram_window),
                "length": F.count("*").over(ngram_window),
            }
        )
        .filter(F.col("length") == seed_words)
        .withColumn(
            "share", F.percent_rank().over(segment_window.orderBy(F.desc("bits")))
        )
        .filter((F.col("bits") >= rare_bits) | (F.col("share") <= 0.5))
        .select("gram", "segment_id", "position")
    )


def _count_words(wanted: Broadcast, batches: Batches) -> Batches:
    """Count the words that pass the ``wanted`` Bloom filter, and all others under a null key."""
    for batch in rebatch_by_size(batches):
        hashes = _tokenize_batch(batch).hashes()
        words, counts = np.unique(
            hashes[probe_bloom_filter(wanted.value, hashes)], return_counts=True
        )
        words = pa.concat_arrays([pa.array(words), pa.nulls(1, pa.int64())])
        yield pa.record_batch(
            {"word": words, "seen": np.append(counts, len(hashes) - counts.sum())}
        )


def _extract_passages(seeds: Broadcast, seed_words: int, batches: Batches) -> Batches:
    """Extract passages around candidate seeds. ``first`` is the word offset in the document."""
    for batch in rebatch_by_size(batches):
        tokens = _tokenize_batch(batch)
        hashes = tokens.hashes()
        ngram_hashes = _hash_ngrams(hashes, seed_words)
        hits = probe_bloom_filter(seeds.value, ngram_hashes)
        hits = hits[hits + seed_words <= tokens.offsets[tokens.owners[hits] + 1]]
        positions_in_doc = hits - tokens.offsets[tokens.owners[hits]]
        first_hits = find_run_starts(hits - positions_in_doc % _PASSAGE_STEP)
        hit_counts = np.diff(first_hits, append=len(hits))
        doc_indices = tokens.owners[hits[first_hits]]
        starts = np.maximum(
            hits[first_hits] - _PASSAGE_MARGIN, tokens.offsets[doc_indices]
        )
        ends = np.minimum(
            hits[first_hits + hit_counts - 1] + _PASSAGE_MARGIN,
            tokens.offsets[doc_indices + 1],
        )
        hit_fields = [ngram_hashes[hits], hits - np.repeat(starts, hit_counts)]
        passage_words = hashes[concat_ranges(starts, ends - starts)].astype(np.int32)
        yield pa.record_batch(
            {
                "key": batch["key"].take(doc_indices),
                "first": starts - tokens.offsets[doc_indices],
                "passage": to_list_array(passage_words, ends - starts),
                "hits": to_list_array(
                    pa.StructArray.from_arrays(hit_fields, ["gram", "place"]),
                    hit_counts,
                ),
            }
        )


def _find_candidates(
    passages: DataFrame, seeds: DataFrame, segments: DataFrame
) -> DataFrame:
    """Join segments to passages on shared seeds, trimming each passage to the seeded region."""
    diagonal = F.col("place") - F.col("position")
    pairs = (
        passages.select("passage_id", F.inline("hits"))
        .join(seeds, "gram")
        .groupBy("passage_id", "segment_id")
        .agg(F.min(diagonal).alias("lowest"), F.max(diagonal).alias("highest"))
        .join(passages, "passage_id")
        .join(segments, "segment_id")
    )
    offset = F.greatest(F.col("lowest") - F.size("words"), F.lit(0)).cast("int")
    length = (F.col("highest") + 2 * F.size("words") - offset).cast("int")
    return pairs.select(
        "key",
        "item_id",
        "words",
        (F.col("first") + offset).alias("first"),
        F.slice("passage", offset + 1, length).alias("passage"),
    )


def _make_alignment_udf():
    @F.arrow_udf("score long, start long, end long")
    def alignment_udf(items: pa.Array, passages: pa.Array) -> pa.Array:
        results = np.empty((3, len(items)), np.int64)
        for start in range(0, len(items), _ALIGNMENT_BATCH_SIZE):
            chunk = slice(start, start + _ALIGNMENT_BATCH_SIZE)
            results[:, chunk] = align_local(items[chunk], passages[chunk])
        return pa.StructArray.from_arrays(list(results), ["score", "start", "end"])

    # Prevent the optimizer from evaluating the UDF twice, for the filter and for the projection.
    return alignment_udf.asNondeterministic()
