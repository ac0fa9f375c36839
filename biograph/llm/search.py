"""Exact top-k inner-product search using term-at-a-time accumulation.

Queries and candidates both grow with the data, so both are partitioned into blocks of bounded size.
Each pair of blocks forms one grid cell, which builds an inverted index of its candidates. For each
term, the queries containing it scatter-add the weighted postings into dense score arrays.
Partial selection (``np.partition``) keeps the top ``k`` per query and cell, and Spark merges them.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biograph.llm.arrays import find_run_starts
from biograph.operators.ranking import top_n_per_group

BLOCK_POSTINGS = 1 << 21

# Sized so that a query-by-candidate score tile fits in the CPU cache.
_QUERY_TILE, _CANDIDATE_TILE = 16, 4096
_MAX_SCORE = 2**63 - 1
_SCORE_SENTINEL = -(2**63)


class _IndexTile(NamedTuple):
    """Inverted index over a tile of vectors, mapping each term to row positions and weights."""

    ids: np.ndarray
    postings: dict[int, tuple[np.ndarray, np.ndarray]]
    largest_weight: int


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Convert dense vectors (``vec_id``, ``embedding``) to sparse weights ``floor(scale * x)``.

    Vectors that are null or have a null or non-finite component are dropped.
    """
    is_finite = F.forall("embedding", lambda x: F.abs(x.cast("double")) < math.inf)
    return embeddings.filter(is_finite).select(
        "vec_id",
        F.transform("embedding", lambda _, position: position).alias("terms"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias(
            "weights"
        ),
    )


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    block_postings: int = BLOCK_POSTINGS,
) -> DataFrame:
    """Return each query's top ``k`` inner products: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs contain sparse integer vectors: ``vec_id``, distinct ``terms`` and their
    ``weights``. Missing terms count as zero, so vectors may be empty or differ in length. Ties are
    broken by ascending ``vec_id``, and a query never matches its own id. Rows containing nulls are
    dropped. Queries are deduplicated, but each copy of a duplicate candidate is ranked separately.
    Scores that overflow 64 bits are clamped.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = _drop_incomplete_vectors(queries).distinct()
    candidates = _drop_incomplete_vectors(candidates)
    num_query_blocks = _count_required_blocks(queries, block_postings)
    parallelism = candidates.sparkSession.sparkContext.defaultParallelism
    grid_shape = {
        "row": num_query_blocks,
        "column": max(
            _count_required_blocks(candidates, block_postings),
            parallelism // num_query_blocks,
        ),
    }

    def group_by_cell(vectors: DataFrame, partition_axis: str, replication_axis: str):
        partitioned = vectors.withColumn(
            partition_axis,
            F.pmod(F.xxhash64("vec_id"), F.lit(grid_shape[partition_axis])).cast("int"),
        )
        replica_index = F.explode(
            F.sequence(F.lit(0), F.lit(grid_shape[replication_axis] - 1))
        )
        return partitioned.withColumn(replication_axis, replica_index).groupBy(
            *grid_shape
        )

    cells = group_by_cell(queries, "row", "column").cogroup(
        group_by_cell(candidates, "column", "row")
    )
    cell_matches = cells.applyInArrow(
        lambda query_block, candidate_block: _search_cell(
            query_block, candidate_block, k
        ),
        "query_id long, vec_id long, score long",
    )
    top_matches = top_n_per_group(
        cell_matches, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
    )
    return top_matches.select("query_id", "rank", "vec_id", "score")


def _drop_incomplete_vectors(vectors: DataFrame) -> DataFrame:
    array_columns = [F.col(name).cast("array<long>") for name in ("terms", "weights")]
    vectors = vectors.select(F.col("vec_id").cast("long"), *array_columns).dropna()
    non_null_mask = F.zip_with(
        "terms", "weights", lambda t, w: t.isNotNull() & w.isNotNull()
    )
    return vectors.filter(~F.array_contains(non_null_mask, False))


def _count_required_blocks(vectors: DataFrame, block_postings: int) -> int:
    num_postings = vectors.agg(F.sum(F.size("terms") + 1)).first()[0]
    return math.ceil((num_postings or 1) / block_postings)


def _search_cell(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    query_tiles = list(_iter_tiles(queries, _QUERY_TILE))
    top_matches = np.empty((3, 0), np.int64)
    for candidate_tile in _iter_tiles(candidates, _CANDIDATE_TILE):
        candidate_tile = _densify_postings(candidate_tile)
        tile_matches = [
            _select_top_k(
                _accumulate_scores(tile, candidate_tile),
                tile.ids,
                candidate_tile.ids,
                k,
            )
            for tile in query_tiles
        ]
        top_matches = _limit_per_query(np.hstack([top_matches, *tile_matches]), k)
    return pa.table(list(top_matches), names=["query_id", "vec_id", "score"])


def _iter_tiles(vectors: pa.Table, tile_size: int) -> Iterator[_IndexTile]:
    for batch in filter(len, vectors.combine_chunks().to_batches(tile_size)):
        terms, weights = (
            batch[name].flatten().to_numpy() for name in ("terms", "weights")
        )
        positions = np.repeat(np.arange(len(batch)), batch["terms"].value_lengths())
        sort_order = np.argsort(terms, kind="stable")
        sort_order = sort_order[weights[sort_order] != 0]
        term_groups = np.split(sort_order, find_run_starts(terms[sort_order]))[1:]
        postings = {
            terms[group[0]]: (positions[group], weights[group]) for group in term_groups
        }
        max_abs_weight = max(int(weights.max(initial=0)), -int(weights.min(initial=0)))
        yield _IndexTile(batch["vec_id"].to_numpy(), postings, max_abs_weight)


def _densify_postings(tile: _IndexTile) -> _IndexTile:
    """Zero-pad posting lists that are at least 25% full, since dense rows are much faster to add."""
    postings = dict(tile.postings)
    all_positions = np.arange(len(tile.ids))
    for term, (positions, weights) in tile.postings.items():
        if 4 * len(positions) >= len(all_positions):
            dense_weights = np.zeros(len(all_positions), np.int64)
            dense_weights[positions] = weights
            postings[term] = all_positions, dense_weights
    return tile._replace(postings=postings)


def _accumulate_scores(
    query_tile: _IndexTile, candidate_tile: _IndexTile
) -> np.ndarray:
    shared_terms = query_tile.postings.keys() & candidate_tile.postings.keys()
    fits_int64 = (
        query_tile.largest_weight * candidate_tile.largest_weight * len(shared_terms)
        <= _MAX_SCORE
    )
    scores = np.zeros(
        (len(query_tile.ids), len(candidate_tile.ids)),
        np.int64 if fits_int64 else object,
    )
    for term in shared_terms:
        (rows, query_weights), (columns, candidate_weights) = (
            query_tile.postings[term],
            candidate_tile.postings[term],
        )
        score_indices = (
            rows if len(columns) == len(candidate_tile.ids) else np.ix_(rows, columns)
        )
        scores[score_indices] += np.outer(
            query_weights.astype(scores.dtype), candidate_weights
        )
    return (
        scores if fits_int64 else scores.clip(-_MAX_SCORE, _MAX_SCORE).astype(np.int64)
    )


def _select_top_k(
    scores: np.ndarray, query_ids: np.ndarray, candidate_ids: np.ndarray, k: int
) -> np.ndarray:
    """Return the top ``k`` per query as three stacked arrays: query ids, candidate ids, scores."""
    is_not_self = query_ids[:, None] != candidate_ids
    scores[~is_not_self] = _SCORE_SENTINEL
    kth_index = max(len(candidate_ids) - k, 0)
    thresholds = np.partition(scores, kth_index, axis=1)[:, kth_index, None]
    rows, columns = np.nonzero((scores >= thresholds) & is_not_self)
    return _limit_per_query(
        np.stack([query_ids[rows], candidate_ids[columns], scores[rows, columns]]), k
    )


def _limit_per_query(matches: np.ndarray, k: int) -> np.ndarray:
    matches = matches[:, np.lexsort((matches[1], -matches[2], matches[0]))]
    return matches[
        :, np.arange(matches.shape[1]) - np.searchsorted(matches[0], matches[0]) < k
    ]
