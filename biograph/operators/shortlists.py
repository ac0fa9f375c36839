"""Rank candidates that share non-hub items with an owner, without exploding to one row per pair.

Each item's members are joined to its owners as a single array. Owners are hash-partitioned into
blocks with a bounded member count, and each task aggregates and ranks a block's pairs in one batch.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biograph.session import estimate_partitions, get_shuffle_partitions
from biograph.storage.scratch import materialize

_MEMBERS_PER_BLOCK = 1_500_000


def build_shortlists(
    owners_df: DataFrame,
    candidates_df: DataFrame,
    excluded_df: DataFrame,
    hubs_df: DataFrame,
    limit: int,
    max_members: int,
    *,
    final: bool,
) -> tuple[DataFrame, DataFrame]:
    """Return the ranked candidates for each owner, and the owners that were skipped.

    Inputs are the same as for `find_top_overlaps`, plus a ``hub`` id for each hub ``item``. The
    first result has columns ``owner``, ``candidate``, ``size``, ``overlap`` and ``position``.
    Only pairs that share a non-hub item are included, but hubs count toward their overlap.

    If ``final`` is set, candidates are ranked by overlap, size and candidate; otherwise ``limit``
    candidates are kept per overlap and size. Any ``owner`` that joins to more than ``max_members``
    members is returned in the second result for the caller to handle.
    """
    spark = owners_df.sparkSession
    hubs_df = hubs_df.select("item", "hub")
    items_df = materialize(_build_member_lists(candidates_df, hubs_df))
    item_loads_df = items_df.select(
        "item", (F.size("members") + F.size("hubs")).alias("load")
    )
    loads_df = (
        owners_df.join(item_loads_df, "item")
        .groupBy("owner")
        .agg(F.sum("load").alias("load"))
    )
    loads_df = materialize(loads_df)
    is_skewed = F.col("load") > max_members
    skewed_df = materialize(loads_df.filter(is_skewed).select("owner"))
    total_load = loads_df.filter(~is_skewed).agg(F.sum("load")).first()[0] or 0
    num_blocks = estimate_partitions(spark, total_load, _MEMBERS_PER_BLOCK)

    schema = (
        owners_df.select("owner")
        .crossJoin(candidates_df.select("candidate", "size"))
        .schema
    )
    schema = schema.toNullable().add("overlap", "long").add("position", "integer")
    owners_df, excluded_df = (
        df.join(skewed_df, "owner", "left_anti") for df in (owners_df, excluded_df)
    )
    combined_df = (
        owners_df.repartition(get_shuffle_partitions(spark), "item")
        .join(items_df.hint("merge"), "item")
        .unionByName(owners_df.join(hubs_df, "item"), allowMissingColumns=True)
        .unionByName(excluded_df, allowMissingColumns=True)
        .drop("item")
        # Spark takes quadratic time to convert consecutive null arrays to Arrow.
        .withColumns(
            {c: F.coalesce(c, F.array()) for c in items_df.drop("item").columns}
        )
        .withColumns(
            {c: F.col(c).cast(schema[c].dataType) for c in ("owner", "candidate")}
        )
        .withColumn("block", F.pmod(F.xxhash64("owner"), F.lit(num_blocks)).cast("int"))
    )
    grouped = combined_df.repartitionById(num_blocks, "block").groupBy("block")
    return (
        grouped.applyInArrow(lambda block: _rank_block(block, limit, final), schema),
        skewed_df,
    )


def _build_member_lists(candidates_df: DataFrame, hubs_df: DataFrame) -> DataFrame:
    """Collect each non-hub item's ``members``, their ``sizes`` and their flattened ``hubs``."""
    hub_lists_df = (
        candidates_df.join(hubs_df, "item")
        .groupBy("candidate")
        .agg(F.collect_list("hub").alias("of"))
    )
    member_struct = F.struct(
        "candidate", "size", F.coalesce("of", F.array()).alias("hubs")
    )
    return (
        candidates_df.join(hubs_df, "item", "left_anti")
        .dropna(subset="item")
        .join(hub_lists_df, "candidate", "left")
        .repartition(get_shuffle_partitions(candidates_df.sparkSession), "item")
        .groupBy("item")
        .agg(F.collect_list(member_struct).alias("all"))
        .select(
            "item",
            F.col("all.candidate").alias("members"),
            F.col("all.size").alias("sizes"),
            F.transform("all.hubs", lambda member_hubs: F.size(member_hubs)).alias(
                "hub_counts"
            ),
            F.flatten("all.hubs").alias("hubs"),
        )
    )


def _rank_block(block: pa.Table, limit: int, final: bool) -> pa.Table:
    keys_pdf = block.select(["owner"]).flatten().to_pandas()
    row_owner_ids = (
        keys_pdf.groupby(list(keys_pdf), sort=False, dropna=False).ngroup().to_numpy()
    )
    member_lists = block["members"].combine_chunks()
    members = member_lists.flatten()
    sizes = block["sizes"].combine_chunks().flatten()
    row_idx = member_lists.value_parent_indices().to_numpy()

    names, member_ranks = _sort_by_size_and_name(members, sizes)
    pair_keys = row_owner_ids[row_idx] << 32 | member_ranks
    order = np.argsort(pair_keys)
    run_starts = np.flatnonzero(np.diff(pair_keys[order], prepend=-1))
    weights = block["weight"].fill_null(0).to_numpy().astype(np.int64)
    overlap = np.add.reduceat(weights[row_idx[order]], run_starts)
    member_idx = order[run_starts]

    excluded_keys = (
        row_owner_ids << 32
        | pc.index_in(block["candidate"], names).fill_null(-1).to_numpy()
    )
    is_allowed = _find_indices(excluded_keys, pair_keys[member_idx]) < 0
    overlap = overlap[is_allowed]
    member_idx = member_idx[is_allowed]
    owner_ids = row_owner_ids[row_idx[member_idx]]
    pair_idx, hub_row_idx = _find_shared_hubs(
        block, row_owner_ids, owner_ids, member_idx
    )
    np.add.at(overlap, pair_idx, weights[hub_row_idx])

    order = np.lexsort((-overlap, owner_ids))
    overlap = overlap[order]
    member_idx = member_idx[order]
    position = _number_within_runs(
        [owner_ids] if final else [owner_ids, overlap, sizes.to_numpy()[member_idx]]
    )
    within_limit = position <= limit
    return pa.table(
        {
            "owner": block["owner"].take(row_idx[member_idx[within_limit]]),
            "candidate": members.take(member_idx[within_limit]),
            "size": sizes.take(member_idx[within_limit]),
            "overlap": overlap[within_limit],
            "position": position[within_limit].astype(np.int32),
        }
    )


def _sort_by_size_and_name(
    members: pa.Array, sizes: pa.Array
) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct members in tie-break order, and each input member's index into them."""
    encoded = members.dictionary_encode()
    names = encoded.dictionary
    codes = encoded.indices.to_numpy()
    representative_idx, ranks = np.empty((2, len(names)), np.int64)
    representative_idx[codes] = np.arange(len(codes))
    distinct = pa.table({"size": sizes.take(representative_idx), "name": names})
    order = pc.sort_indices(
        distinct, [("size", "ascending"), ("name", "ascending")]
    ).to_numpy()
    ranks[order] = np.arange(len(names))
    return names.take(order), ranks[codes]


def _find_shared_hubs(
    block: pa.Table,
    row_owner_ids: np.ndarray,
    owner_ids: np.ndarray,
    member_idx: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pair index and hub row index for each hub shared by an owner-member pair."""
    distinct_hubs = pc.unique(block["hub"]).drop_null()
    owner_hubs, member_hubs = (
        pc.index_in(hubs, distinct_hubs).fill_null(-1).to_numpy()
        for hubs in (block["hub"], pc.list_flatten(block["hubs"]))
    )
    hub_counts = pc.list_flatten(block["hub_counts"]).to_numpy()
    pair_idx = np.repeat(np.arange(len(member_idx)), hub_counts[member_idx])
    pair_hubs = member_hubs[
        np.cumsum(hub_counts)[member_idx[pair_idx]] - _number_within_runs([pair_idx])
    ]
    hub_row_idx = _find_indices(
        row_owner_ids << 32 | owner_hubs, owner_ids[pair_idx] << 32 | pair_hubs
    )
    is_shared = (pair_hubs >= 0) & (hub_row_idx >= 0)
    return pair_idx[is_shared], hub_row_idx[is_shared]


def _find_indices(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in ``keys``, or -1 if it is not found."""
    order = np.argsort(keys)
    nearest_idx = order[np.searchsorted(keys[order], values).clip(max=len(keys) - 1)]
    return np.where(keys[nearest_idx] == values, nearest_idx, -1)


def _number_within_runs(keys: list[np.ndarray]) -> np.ndarray:
    """Return 1-based row numbers within each run of equal keys. Keys must be non-negative."""
    is_run_start = np.logical_or.reduce([np.diff(key, prepend=-1) != 0 for key in keys])
    indices = np.arange(len(is_run_start))
    return indices - np.maximum.accumulate(indices * is_run_start) + 1
