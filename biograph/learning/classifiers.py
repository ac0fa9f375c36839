"""Supervised models."""

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biograph.functions.text import ascii_lower
from biograph.operators.ranking import first_per_group
from biograph.session import estimate_partitions
from biograph.storage.scratch import materialize, materialize_all

# Additive smoothing per word, split across labels in proportion to their word counts. This
# down-weights rare words (mostly gene names) without dropping any.
_SMOOTHING_PSEUDOCOUNT = 5
# Log scores are summed as fixed-point integers, so identical texts get identical totals.
_FIXED_POINT_SCALE = 1e9
_COMMON_WORDS = 10_000
_TEXT_BYTES_PER_TASK = 8 << 20


def classify_texts(
    train_df: DataFrame, test_df: DataFrame, text: str, label: str
) -> DataFrame:
    """Add a ``predicted`` label to ``test_df``, using naive Bayes over the words of the full text.

    The model is a DataFrame covering the entire training vocabulary and is applied with a join.
    Ties go to the label that sorts first. The prediction is null if there is no training data.
    """
    label_words = train_df.select(
        F.col(label).alias("label"), _explode_distinct_words(text)
    )
    word_counts, indexed_df = materialize_all(
        label_words.groupBy("label", "word").count(),
        test_df.select(
            F.monotonically_increasing_id().alias("id"), F.struct("*").alias("row")
        ),
    )
    is_empty = F.col("word") == ""
    label_totals = materialize(
        word_counts.groupBy("label").agg(
            F.sum("count").alias("words"),
            F.sum(F.when(is_empty, F.col("count"))).alias("texts"),
        )
    )
    pseudocount = (
        _SMOOTHING_PSEUDOCOUNT
        * F.col("words")
        / (label_totals.agg(F.sum("words")).first()[0] or 1)
    )
    # The empty token encodes the class prior. Terms that are constant across labels are omitted.
    log_score = F.when(is_empty, F.log("texts")).otherwise(
        F.log1p(F.col("count") / pseudocount)
    )
    model = word_counts.join(label_totals, "label")
    label_score = F.struct(
        "label", F.floor(log_score * _FIXED_POINT_SCALE).alias("evidence")
    )
    model = model.groupBy("word").agg(
        F.sum("count").alias("uses"), F.collect_list(label_score).alias("votes")
    )
    texts = indexed_df.select("id", F.col("row")[text].alias("text"))
    total_bytes = texts.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
    num_partitions = estimate_partitions(
        test_df.sparkSession, total_bytes, _TEXT_BYTES_PER_TASK
    )
    scores = _sum_word_evidence(texts, materialize(model), num_partitions)
    predictions = first_per_group(scores, ["id"], [F.desc("evidence"), "label"])
    return indexed_df.join(predictions, "id", "left").select(
        "row.*", F.col("label").alias("predicted")
    )


def _sum_word_evidence(
    texts: DataFrame, model: DataFrame, num_partitions: int
) -> DataFrame:
    """Sum the per-word ``evidence`` for each text and ``label``.

    A fixed number of the most frequent words use a broadcast join to avoid skew on hot keys. The
    remaining words are shuffled and joined to the model with a sort-merge join.
    """

    def sum_by_label(word_scores: DataFrame) -> DataFrame:
        return word_scores.groupBy("id", "label").agg(
            F.sum("evidence").alias("evidence")
        )

    common_words = F.broadcast(
        materialize(model.orderBy(F.desc("uses"), "word").limit(_COMMON_WORDS))
    )
    words = texts.repartition(num_partitions, "id").select(
        "id", _explode_distinct_words("text")
    )
    rare_words = words.join(common_words, "word", "left_anti").repartition(
        num_partitions, "word"
    )
    common_scores = sum_by_label(
        words.join(common_words, "word").select("id", F.inline("votes"))
    )
    rare_scores = rare_words.join(model.hint("merge"), "word").select(
        "id", F.inline("votes")
    )
    return sum_by_label(
        common_scores.union(rare_scores).repartition(num_partitions, "id")
    )


def _explode_distinct_words(text: Column | str) -> Column:
    """Explode a text into one row per distinct ``word``, always including the empty token."""
    words = F.split(F.concat(ascii_lower(text), F.lit(" ")), r"[^\p{L}\p{Nd}]+")
    return F.explode(F.array_distinct(words)).alias("word")


def predict_probabilities(
    train_df: DataFrame, test_df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> DataFrame:
    """Add to ``test_df`` the ``probability`` that ``label_col`` is true, using logistic regression.

    Falls back to the Laplace-smoothed positive rate unless the training data has both classes.
    """
    num_rows, num_positives = train_df.agg(F.count("*"), F.count_if(label_col)).first()
    if num_positives in (0, num_rows):
        return test_df.withColumn(
            "probability", F.lit((num_positives + 1) / (num_rows + 2))
        )
    stages = [
        VectorAssembler(inputCols=list(feature_cols), outputCol="_features"),
        LogisticRegression(
            featuresCol="_features",
            labelCol="_label",
            probabilityCol="_chances",
            regParam=1e-4,
        ),
    ]
    labelled_df = train_df.select(
        *feature_cols, F.col(label_col).cast("double").alias("_label")
    )
    scored_df = Pipeline(stages=stages).fit(labelled_df).transform(test_df)
    return scored_df.select(
        *test_df.columns, vector_to_array("_chances")[1].alias("probability")
    )
