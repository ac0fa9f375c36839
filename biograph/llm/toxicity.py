"""Toxicity scoring that is robust to leetspeak, inserted spaces and repeated letters.

Text is normalized by `deobfuscation` and then scored by logistic regression on selected features,
or *cues*: the words and word prefixes that are significantly more common in toxic examples. The
features are binary, so an insult has the same weight in a long text as in a short one.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biograph.llm.arrays import (
    Batches,
    to_list_array,
    iter_slice_bounds,
    rebatch_by_size,
)
from biograph.llm.deobfuscation import Deobfuscator, fit_character_model
from biograph.llm.tables import select_document_bytes, store, text_bytes
from biograph.llm.words import TokenizedTexts
from biograph.storage.scratch import release

TOXICITY_THRESHOLD = 0.3
MAX_EXAMPLES = 20_000

_PREFIX_LENGTHS = range(3, 9)
# Feature selection thresholds: minimum toxic-to-clean frequency ratio and log-likelihood ratio.
_CUE_ODDS, _CUE_EVIDENCE = 4.0, 7.0
_WEIGHT_VARIANCE = 4.0
# Prior probability that a text is toxic.
_PRIOR = 0.1


class ToxicityModel(NamedTuple):
    """Fitted scoring parameters. Model size is bounded by the example count, not the corpus size."""

    character_costs: np.ndarray
    cues: np.ndarray
    weights: np.ndarray
    intercept: float


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> ToxicityModel:
    """Fit a toxicity model on the documents in ``labels`` (``doc_id``, ``toxic`` as 0 or 1).

    The character model is fitted on all documents. The classifier is fitted on at most
    ``max_examples`` labelled ids, sampled by hash and deduplicated by id and then by text. Null
    labels are ignored, and conflicting labels resolve to toxic. If either class is missing or no
    feature is selected, every text is scored with the smoothed fraction of toxic examples.
    """
    sc = documents.sparkSession.sparkContext
    character_costs = fit_character_model(documents)
    sampled_labels = (
        labels.select(F.col("doc_id").cast("long"), F.col("toxic").cast("boolean"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )
    examples = (
        select_document_bytes(documents)
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.max("text").alias("text"))
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
    )
    deobfuscate = partial(_deobfuscate_batches, sc.broadcast(character_costs))
    examples = store(examples.mapInArrow(deobfuscate, "text string, toxic boolean"))
    model = ToxicityModel(character_costs, *_fit_classifier(examples))
    release(examples)
    return model


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id`` and a ``score`` from 0 to 1 based only on its full text.

    Null or empty text gets the same score as any text with no selected features.
    """
    return documents.select(
        F.col("doc_id").cast("long"), _score_column(documents, model).alias("score")
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Keep the rows, unchanged, whose `score_toxicity` score is below the threshold."""
    return documents.filter(_score_column(documents, model) < threshold)


def _score_column(documents: DataFrame, model: ToxicityModel) -> Column:
    model_bc = documents.sparkSession.sparkContext.broadcast(tuple(model))

    @F.arrow_udf("double")
    def toxicity_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        character_costs, cues, weights, intercept = model_bc.value
        deobfuscate = Deobfuscator(character_costs)
        for batch in batches:
            logits = np.full(len(batch), intercept)
            for row_slice in iter_slice_bounds(batch):
                texts = [
                    deobfuscate(text.decode()) for text in batch[row_slice].to_pylist()
                ]
                text_indices, feature_indices = _find_occurrences(
                    *_extract_features(texts), cues
                )
                np.add.at(
                    logits, row_slice.start + text_indices, weights[feature_indices]
                )
            yield pa.array((1 + np.tanh(logits / 2)) / 2)

    return toxicity_udf(text_bytes())


def _deobfuscate_batches(character_costs: Broadcast, batches: Batches) -> Batches:
    deobfuscate = Deobfuscator(character_costs.value)
    for batch in rebatch_by_size(batches):
        texts = [deobfuscate(text.decode()) for text in batch["text"].to_pylist()]
        yield pa.record_batch({"text": texts, "toxic": batch["toxic"]})


def _extract_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of every word and word prefix in the texts."""
    words = TokenizedTexts(texts)
    text_indices, hashes = zip(
        (words.owners, words.hashes()), *map(words.stems, _PREFIX_LENGTHS)
    )
    return np.concatenate(text_indices), np.concatenate(hashes)


def _find_occurrences(
    text_indices: np.ndarray, hashes: np.ndarray, vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted, distinct (text index, feature index) pairs for hashes in ``vocabulary``."""
    feature_indices = pc.index_in(hashes, pa.array(vocabulary)).fill_null(-1).to_numpy()
    in_vocabulary = feature_indices >= 0
    pairs = np.sort(text_indices[in_vocabulary] << 32 | feature_indices[in_vocabulary])
    return np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], 1 << 32)


def _fit_classifier(examples: DataFrame) -> tuple[np.ndarray, np.ndarray, float]:
    num_examples, num_toxic = examples.agg(F.count("*"), F.count_if("toxic")).first()
    cues = (
        _select_features(examples)
        if 0 < num_toxic < num_examples
        else np.empty(0, np.int64)
    )
    if not len(cues):
        return (
            cues,
            np.empty(0),
            math.log((num_toxic + _PRIOR) / (num_examples - num_toxic + 1 - _PRIOR)),
        )

    featurized = examples.mapInArrow(
        partial(_list_selected_features, cues), "cues array<long>, toxic boolean"
    )
    train_df = featurized.groupBy("cues", "toxic").count()
    train_df = train_df.select(
        F.col("cues").cast("array<string>"), F.col("toxic").cast("int"), "count"
    )
    train_df = store(train_df)
    regression = LogisticRegression(
        labelCol="toxic",
        weightCol="count",
        regParam=1 / (_WEIGHT_VARIANCE * num_examples),
        standardization=False,
    )
    vectorizer = CountVectorizer(
        inputCol="cues", outputCol="features", vocabSize=len(cues)
    )
    parallelism = examples.sparkSession.sparkContext.defaultParallelism
    cv_model, lr_model = (
        Pipeline(stages=[vectorizer, regression])
        .fit(train_df.coalesce(parallelism))
        .stages
    )
    release(train_df)
    cues = np.array(cv_model.vocabulary, np.int64)
    return cues, lr_model.coefficients.toArray(), lr_model.intercept


def _select_features(examples: DataFrame) -> np.ndarray:
    counts = examples.mapInArrow(
        _count_features, "feature long, toxic long, clean long"
    )
    sums = [F.sum(label).alias(label) for label in ("toxic", "clean")]
    counts = store(counts.groupBy("feature").agg(*sums))
    # Normalize by total feature count rather than text count, so text length is not a signal.
    toxic_total, clean_total = (total or 1 for total in counts.agg(*sums).first())
    toxic, clean = F.col("toxic"), F.col("clean")

    def llr_term(observed: Column, class_total: int) -> Column:
        expected = (toxic + clean) * (class_total / (toxic_total + clean_total))
        return F.when(observed > 0, observed * F.log(observed / expected)).otherwise(
            0.0
        )

    selected = counts.filter(
        (toxic / toxic_total >= _CUE_ODDS * clean / clean_total)
        & (llr_term(toxic, toxic_total) + llr_term(clean, clean_total) >= _CUE_EVIDENCE)
    )
    cues = np.sort(selected.toArrow()["feature"].to_numpy())
    release(counts)
    return cues


def _count_features(batches: Batches) -> Batches:
    for batch in rebatch_by_size(batches):
        text_indices, hashes = _extract_features(batch["text"].to_pylist())
        features = pc.unique(hashes).to_numpy()
        text_indices, feature_indices = _find_occurrences(
            text_indices, hashes, features
        )
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[text_indices]
        counts = [
            np.bincount(feature_indices[mask], minlength=len(features))
            for mask in (is_toxic, ~is_toxic)
        ]
        yield pa.record_batch([features, *counts], names=["feature", "toxic", "clean"])


def _list_selected_features(cues: np.ndarray, batches: Batches) -> Batches:
    for batch in rebatch_by_size(batches):
        text_indices, feature_indices = _find_occurrences(
            *_extract_features(batch["text"].to_pylist()), cues
        )
        feature_lists = to_list_array(
            cues[feature_indices], np.bincount(text_indices, minlength=len(batch))
        )
        yield pa.record_batch({"cues": feature_lists, "toxic": batch["toxic"]})
