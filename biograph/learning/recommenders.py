"""Link prediction and recommendation from known edges."""

import math

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biograph.network.structure import Network
from biograph.operators.overlaps import find_top_overlaps
from biograph.operators.ranking import add_row_number
from biograph.session import create_literal_df, get_shuffle_partitions
from biograph.storage.scratch import materialize, materialize_all

NUM_FACTORS = 64
BLOCK_ROWS = 2_048

# ALS confidence (alpha): the extra weight of an observed pair relative to an unobserved one.
_CONFIDENCE = 40.0
_REGULARIZATION = 10.0
_POPULARITY_WEIGHT = 0.3
# Weights are summed as fixed-point integers, so ties do not depend on summation order.
_FIXED_POINT_SCALE = 1e9
# Cost is the negated score, so an ascending sort puts the best items first.
_SCORES_SCHEMA = "user_no int, cost array<double>, item_no array<int>"


def predict_links(network: Network, limit: int) -> DataFrame:
    """Return the top predicted links for each ``node``: ``position``, ``partner`` and ``score``.

    The score is a sum over common neighbours, each weighted by the inverse square root of its
    degree. Hubs are included, and the ranking is exact for this score.
    """
    weights = network.nodes.select(
        "node", F.ceil(_FIXED_POINT_SCALE / F.sqrt("degree")).alias("weight")
    )
    arcs = network.arcs.select("node", "neighbour")
    top_overlaps = find_top_overlaps(
        arcs.join(weights, "node").toDF("item", "owner", "weight"),
        arcs.select("*", F.lit(0)).toDF("item", "candidate", "size"),
        arcs.union(network.nodes.select("node", "node")).toDF("owner", "candidate"),
        limit,
    )
    ranked_df = top_overlaps.select(
        "owner", "position", "candidate", F.col("overlap") / _FIXED_POINT_SCALE
    )
    return ranked_df.toDF("node", "position", "partner", "score")


def recommend_items(
    pairs: DataFrame,
    limit: int,
    factors: int = NUM_FACTORS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return the top ``limit`` new items for each ``user``: ``position``, ``item`` and ``score``.

    ``pairs`` is a materialized DataFrame of distinct ``user`` and ``item`` pairs, all of which are
    used to fit implicit-feedback ALS of rank ``factors``. The score is the dot product of the user
    and item factors plus a popularity bonus based on the item's share of all users, which ranks
    items that have no other signal. The ranking is exact for this score.
    """
    users, items = materialize_all(
        *(_assign_indices(pairs, side) for side in ("user", "item"))
    )
    known = materialize(
        pairs.join(users, "user").join(items, "item").select("user_no", "item_no")
    )
    scores = create_literal_df(pairs.sparkSession, [], _SCORES_SCHEMA)
    if not known.isEmpty():
        scores = _leading_scores(
            known, users.count(), items, limit, factors, block_rows
        )
    candidates = F.sort_array(
        F.flatten(F.collect_list(F.arrays_zip("cost", "item_no")))
    )
    top_k = scores.repartition("user_no").groupBy("user_no")
    top_k = top_k.agg(F.slice(candidates, 1, limit).alias("best")).join(
        users, "user_no"
    )
    ranked_df = top_k.select(
        "user", F.posexplode("best").alias("place", "offer")
    ).selectExpr(
        "user", "place + 1 AS position", "offer.item_no", "-offer.cost AS score"
    )
    return ranked_df.join(items, "item_no").select("user", "position", "item", "score")


def _assign_indices(pairs: DataFrame, side: str) -> DataFrame:
    indexed_df = add_row_number(pairs.groupBy(side).count(), [], [side], "number")
    return indexed_df.select(
        side, "count", (F.col("number") - 1).cast("int").alias(f"{side}_no")
    )


def _leading_scores(
    known: DataFrame,
    users: int,
    items: DataFrame,
    limit: int,
    factors: int,
    block_rows: int,
) -> DataFrame:
    """Fit ALS and return one row per user and item block, keeping only the top ``limit`` scores."""
    num_blocks = get_shuffle_partitions(known.sparkSession)
    model = ALS(
        rank=factors,
        implicitPrefs=True,
        alpha=_CONFIDENCE,
        regParam=_REGULARIZATION,
        numUserBlocks=num_blocks,
        numItemBlocks=num_blocks,
        userCol="user_no",
        itemCol="item_no",
        seed=0,
    ).fit(known.withColumn("rating", F.lit(1.0)))
    popularity_bonus = (F.col("count") * _POPULARITY_WEIGHT / users).alias("bonus")
    item_factors = items.join(model.itemFactors.toDF("item_no", "vector"), "item_no")
    user_factors, item_factors = materialize_all(
        model.userFactors.toDF("user_no", "vector"),
        item_factors.select("item_no", "vector", popularity_bonus),
    )

    def explode_block_ids(num_rows: int):
        return F.explode(
            F.sequence(F.lit(0), F.lit(math.ceil(num_rows / block_rows) - 1))
        )

    user_block, item_block = (
        (F.col(index_col) / block_rows).cast("int") for index_col in known.columns
    )
    known_items = known.groupBy("user_no", item_block.alias("column"))
    known_items = known_items.agg(
        F.collect_list(F.col("item_no") % block_rows).alias("owned")
    )
    user_factors = user_factors.withColumn("row", user_block).withColumn(
        "column", explode_block_ids(item_factors.count())
    )
    user_factors = user_factors.join(known_items, ["user_no", "column"], "left")
    item_factors = item_factors.withColumn("column", item_block).withColumn(
        "row", explode_block_ids(users)
    )
    cells = user_factors.groupBy("row", "column").cogroup(
        item_factors.groupBy("row", "column")
    )
    return cells.applyInArrow(
        lambda left, right: _top_items_in_cell(left, right, limit), _SCORES_SCHEMA
    )


def _top_items_in_cell(users: pa.Table, items: pa.Table, limit: int) -> pa.Table:
    def to_matrix(side: pa.Table) -> np.ndarray:
        return np.asarray(side["vector"].combine_chunks().flatten(), float).reshape(
            len(side), -1
        )

    items = items.sort_by("item_no")
    known_items = users["owned"].combine_chunks()
    scores = to_matrix(users) @ to_matrix(items).T + items["bonus"].to_numpy()
    scores[
        known_items.value_parent_indices().to_numpy(), known_items.flatten().to_numpy()
    ] = -np.inf
    # A few argmax passes are much cheaper than a full sort, and break ties by lowest item index.
    shape = (len(users), min(limit, len(items)))
    rows = np.arange(len(users))
    top_indices = np.empty(shape, int)
    costs = np.empty(shape)
    for rank in range(shape[1]):
        top_indices[:, rank] = columns = scores.argmax(axis=1)
        costs[:, rank] = -scores[rows, columns]
        scores[rows, columns] = -np.inf
    is_valid = costs < np.inf
    offsets = pa.array(np.append(0, is_valid.sum(axis=1).cumsum()), pa.int32())
    values = costs[is_valid], items["item_no"].to_numpy()[top_indices[is_valid]]
    list_arrays = [
        pa.ListArray.from_arrays(offsets, flat_values) for flat_values in values
    ]
    return pa.table(
        [users["user_no"], *list_arrays], names=["user_no", "cost", "item_no"]
    )
