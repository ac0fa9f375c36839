"""Exact top-k by item overlap, without enumerating all pairs that share a hub item.

Enumerating the pairs that share an item is quadratic in the size of a hub, so only non-hub items
are paired exhaustively: within tasks by `build_shortlists`, and by a join for owners that are too
large for one task. Each hub's candidates are scanned best first, in batches that grow fourfold.
After each batch, an owner's current k-th entry sets its pruning threshold (the ``bar`` column). The
owner keeps scanning a hub only while the combined weight of that hub and its more frequent hubs
could let the next candidate beat the threshold. Every top-k pair is therefore found, at the latest
through the least frequent hub that it shares.

Tied candidates are scanned in tie-break order, so a hub whose members rank equally costs one batch
per owner, regardless of the number of hubs.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biograph.operators.grid import (
    BLOCK_ROWS,
    grid_join,
    is_skewed_key,
    count_rows_per_key,
)
from biograph.operators.ranking import (
    add_row_number,
    add_running_total,
    top_n_per_group,
)
from biograph.operators.shortlists import build_shortlists
from biograph.session import run_concurrently
from biograph.storage.scratch import advance, materialize, materialize_all

RankingFn = Callable[[Column, Column], list[Column]]

_PAIR_KEYS = ["owner", "candidate"]
_TOP_K_COLUMNS = [*_PAIR_KEYS, "size", "overlap"]
_GROWTH_FACTOR = 4


def by_overlap(overlap: Column, size: Column) -> list[Column]:
    """Return sort keys that rank by overlap descending, then by size ascending."""
    return [-overlap, size]


def find_top_overlaps(
    owners: DataFrame,
    candidates: DataFrame,
    excluded: DataFrame,
    limit: int,
    block_rows: int = BLOCK_ROWS,
    ranking: RankingFn = by_overlap,
) -> DataFrame:
    """Return the top ``limit`` candidates for each owner.

    The result has ``owner``, ``candidate``, ``size``, ``overlap`` and ``position`` columns.

    ``owners`` has distinct rows of ``owner``, ``item`` and the item's positive integer ``weight``;
    ``candidates`` has distinct rows of ``candidate``, ``item`` and the candidate's ``size``. The
    overlap is the total weight of the shared items. Pairs with no overlap and pairs in ``excluded``
    are omitted. The inputs are read several times, so they should be materialized.

    ``ranking`` maps an overlap and a size to ascending sort keys, and may also read ``owner``.
    It must never prefer a smaller overlap or a larger size. Ties go to the smaller candidate ID.
    """
    skewed_items = materialize(
        count_rows_per_key([owners, candidates], "item").filter(
            is_skewed_key(block_rows)
        )
    )
    is_hub = F.col("product") > block_rows**2
    hubs = skewed_items.filter(is_hub).select("item", F.col("rows")[1].alias("members"))
    selector = _TopKSelector(excluded, limit, ranking)
    # Assign each hub one of 64 bits round-robin, so a set of hubs can be summarized as a bitmask.
    hubs = hubs.withColumn("hub", F.monotonically_increasing_id())
    hubs = materialize(hubs.withColumn("bit", F.expr("shiftleft(1L, int(hub % 64))")))
    is_default_ranking = ranking is by_overlap
    top_k, large_owners = build_shortlists(
        owners,
        candidates,
        excluded,
        hubs,
        limit,
        block_rows**2,
        final=is_default_ranking,
    )
    non_hub_sides = [
        side.join(hubs, "item", "left_anti")
        for side in (owners.join(large_owners, "owner"), candidates)
    ]
    partial_overlaps = _summed(
        grid_join(non_hub_sides, "item", block_rows, skewed_items.filter(~is_hub))
    )
    partial_overlaps = materialize(
        partial_overlaps.limit(0) if large_owners.isEmpty() else partial_overlaps
    )
    top_k = (
        top_k if is_default_ranking else selector.ranked(top_k.select(*_TOP_K_COLUMNS))
    )
    top_k = (
        top_k
        if partial_overlaps.isEmpty()
        else top_k.union(selector.first(partial_overlaps))
    )
    if hubs.isEmpty():
        return top_k

    hubs = hubs.drop("hub")
    top_k, owner_hubs, candidate_hubs = run_concurrently(
        owners.sparkSession,
        [
            lambda: materialize(top_k),
            lambda: _add_owner_hub_stats(owners.join(hubs, "item")),
            lambda: _add_candidate_hub_stats(
                candidates.join(hubs.drop("members"), "item")
            ),
        ],
    )
    pending_pairs = (
        partial_overlaps.join(
            owner_hubs.select("owner", "owned", "total", "lightest").distinct(), "owner"
        )
        .join(candidate_hubs.select("candidate", "held").distinct(), "candidate")
        .join(selector.bars(top_k), "owner", "left")
        .filter(selector.clears_bar(F.col("overlap") + _hub_overlap_upper_bound()))
        .select(*_TOP_K_COLUMNS)
    )
    start, end = 1, limit + 1
    while True:
        batch = candidate_hubs.filter(F.col("place").between(start, end))
        next_candidates = candidate_hubs.filter(F.col("place") == start).select(
            "item", "candidate", "size"
        )
        active_hubs = owner_hubs.join(next_candidates, "item").join(
            selector.bars(top_k), "owner", "left"
        )
        active_hubs = active_hubs.filter(selector.clears_bar(F.col("rest"))).drop(
            "candidate", "size"
        )
        active_hubs = materialize(active_hubs)
        if start == 1:
            # Thresholds only tighten, so the top-k of every inactive owner is already final.
            active_owners = active_hubs.select("owner").union(
                pending_pairs.select("owner")
            )
            active_owners = materialize(active_owners.distinct())
            finalized_top_k = top_k.join(active_owners, "owner", "left_anti")
            top_k, excluded, owner_hubs = materialize_all(
                *(
                    df.join(active_owners, "owner", "left_semi")
                    for df in (top_k, excluded, owner_hubs)
                )
            )
            selector = _TopKSelector(excluded, limit, ranking)
        elif active_hubs.isEmpty():
            return finalized_top_k.union(top_k)
        candidate_pairs = (
            grid_join([active_hubs, batch], "item", block_rows)
            .filter(selector.clears_bar(F.least("rest", _hub_overlap_upper_bound())))
            .select(*_PAIR_KEYS, "size", F.lit(0).alias("overlap"))
        )
        candidate_pairs = _max_overlap_per_pair(
            candidate_pairs.union(pending_pairs) if start == 1 else candidate_pairs
        )
        shared_hubs = candidate_pairs.join(owner_hubs, "owner").join(
            candidate_hubs.drop("size"), ["candidate", "item"]
        )
        scored_pairs = _summed(
            shared_hubs.select(*_PAIR_KEYS, "size", "weight").union(candidate_pairs)
        )
        top_k = advance(
            top_k,
            selector.first(
                _max_overlap_per_pair(scored_pairs.union(top_k.select(*_TOP_K_COLUMNS)))
            ),
        )
        start, end = end + 1, end * _GROWTH_FACTOR


class _TopKSelector:
    """Selects each owner's top-k pairs and computes the thresholds used for pruning."""

    def __init__(self, excluded: DataFrame, limit: int, ranking: RankingFn):
        self._excluded = excluded
        self._limit = limit
        self._ranking = ranking

    def first(self, pairs: DataFrame) -> DataFrame:
        return self.ranked(pairs.join(self._excluded, _PAIR_KEYS, "left_anti"))

    def ranked(self, eligible_pairs: DataFrame) -> DataFrame:
        return top_n_per_group(
            eligible_pairs, ["owner"], self._order(F.col("overlap")), self._limit
        )

    def bars(self, top_k: DataFrame) -> DataFrame:
        kth_entries = top_k.filter(F.col("position") == self._limit)
        return kth_entries.select("owner", self._key(F.col("overlap")).alias("bar"))

    def clears_bar(self, overlap: Column) -> Column:
        return (overlap > 0) & (
            F.col("bar").isNull() | (self._key(overlap) < F.col("bar"))
        )

    def _order(self, overlap: Column) -> list[Column]:
        return [*self._ranking(overlap, F.col("size")), F.col("candidate")]

    def _key(self, overlap: Column) -> Column:
        return F.struct(
            *(key.alias(f"key_{i}") for i, key in enumerate(self._order(overlap)))
        )


def _add_owner_hub_stats(owners: DataFrame) -> DataFrame:
    """Add a running hub weight (``rest``), most frequent hub first, and per-owner hub aggregates."""
    owners = add_running_total(
        owners, ["owner"], [F.desc("members"), "item"], F.col("weight"), "rest"
    )
    owner_stats = owners.groupBy("owner").agg(
        F.bit_or("bit").alias("owned"),
        F.sum("weight").alias("total"),
        F.min("weight").cast("bigint").alias("lightest"),
    )
    return materialize(owners.drop("members", "bit").join(owner_stats, "owner"))


def _add_candidate_hub_stats(candidates: DataFrame) -> DataFrame:
    """Add each candidate's rank within the hub (``place``) and its hub bitmask (``held``)."""
    bitmasks = candidates.groupBy("candidate").agg(F.bit_or("bit").alias("held"))
    ranked = add_row_number(candidates, ["item"], ["size", "candidate"], "place")
    return materialize(ranked.drop("bit").join(bitmasks, "candidate"))


def _hub_overlap_upper_bound() -> Column:
    """Bound the hub overlap: each bit set only in the owner's bitmask implies an unshared hub."""
    min_unshared_hubs = F.bit_count(F.col("owned").bitwiseAND(F.bitwise_not("held")))
    return F.col("total") - min_unshared_hubs * F.col("lightest")


def _summed(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy(*_PAIR_KEYS).agg(
        F.max("size").alias("size"), F.sum("weight").alias("overlap")
    )


def _max_overlap_per_pair(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy(*_PAIR_KEYS).agg(
        F.max("size").alias("size"), F.max("overlap").alias("overlap")
    )
