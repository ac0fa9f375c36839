import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from biograph.llm import jobs
from biograph.llm.kneser_ney import compute_cross_entropies, fit_kneser_ney
from biograph.llm.quality import score_quality
from biograph.session import create_literal_df
from tests.llm.support import (
    make_edge_case_rows,
    create_documents_df,
    generate_text,
    read_rows,
)

SCHEMA_WITH_LANGUAGE = "doc_id long, text string, lang string"


class ReferenceKneserNeyModel:
    """Recursive reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts, order):
        self.order = order
        self.following = defaultdict(dict)
        self.discounts = {}
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        for length in range(order, 0, -1):
            n = Counter(counts.values())
            estimated_discounts = [-1]
            if n[1] and n[2] and n[3] and n[4]:
                ratio = n[1] / (n[1] + 2 * n[2])
                estimated_discounts = [
                    k - (k + 1) * ratio * n[k + 1] / n[k] for k in (1, 2, 3)
                ]
            self.discounts[length] = [
                0,
                *(
                    estimated_discounts
                    if min(estimated_discounts) > 0
                    else (0.5, 1, 1.5)
                ),
            ]
            for ngram, count in counts.items():
                self.following[ngram[:-1]][ngram] = count
            counts = Counter(ngram[1:] for ngram in counts)

    def grams(self, text):
        padded = b"\xff" * (self.order - 1) + (text or "").encode() + b"\xfe"
        return [padded[i : i + self.order] for i in range(len(padded) - self.order + 1)]

    def chance(self, ngram):
        if not ngram:
            return 1 / 255
        ngram_counts = self.following[ngram[:-1]]
        lower_order_prob = self.chance(ngram[1:])
        if not ngram_counts:
            return lower_order_prob
        discounts = self.discounts[len(ngram)]
        count = ngram_counts.get(ngram, 0)
        discount_mass = sum(discounts[min(c, 3)] for c in ngram_counts.values())
        return (
            count - discounts[min(count, 3)] + discount_mass * lower_order_prob
        ) / sum(ngram_counts.values())

    def entropy(self, text):
        ngram_counts = Counter(self.grams(text))
        return (
            -sum(n * math.log(self.chance(ngram)) for ngram, n in ngram_counts.items())
            / ngram_counts.total()
        )


@pytest.mark.parametrize("order", [1, 5])
def test_cross_entropies_match_reference_model(spark, order):
    training_texts = [generate_text(i, 40) for i in range(60)] + [None, "é", "é"]
    reference_model = ReferenceKneserNeyModel(training_texts, order)
    context = b" anb"[: order - 1]
    assert sum(
        reference_model.chance(context + bytes([b])) for b in range(255)
    ) == pytest.approx(1)

    texts = [training_texts[0], *(text for _, text in make_edge_case_rows())]
    model = fit_kneser_ney(create_documents_df(spark, enumerate(training_texts)), order)
    docs_df = create_documents_df(spark, enumerate(texts))
    result = sorted(
        compute_cross_entropies(
            docs_df, F.col("doc_id"), model, order, 20_000
        ).collect()
    )
    assert [row.entropy for row in result] == pytest.approx(
        list(map(reference_model.entropy, texts))
    )


def test_threshold_is_computed_per_language(spark):
    rows = [(i, generate_text(i, 60), "varied") for i in range(200)]
    rows += [(i, "la li lu " * 20 + generate_text(i, 3), None) for i in range(200, 400)]
    trusted_df = create_literal_df(
        spark, [(doc_id,) for doc_id in [*range(400), 0, None]], "doc_id long"
    )
    rows += [
        (500, generate_text(500, 400), "varied"),
        (501, generate_text(500, 400), None),
    ]
    rows += [
        (502, "#$% QZX!! " * 30, "varied"),
        *((*row, "other") for row in make_edge_case_rows()),
    ]
    result = score_quality(
        create_documents_df(spark, rows, SCHEMA_WITH_LANGUAGE), trusted_df, quantile=0.8
    ).collect()

    assert Counter(row.doc_id for row in result) == Counter(row[0] for row in rows)
    rows_by_id = {row.doc_id: row for row in result}
    assert rows_by_id[500].perplexity == pytest.approx(rows_by_id[501].perplexity)
    assert [rows_by_id[doc_id].keep for doc_id in (500, 501, 502, 900, 901)] == [
        True
    ] + [False] * 4
    assert rows_by_id[900].perplexity is rows_by_id[901].perplexity is None
    untrusted_perplexities = sorted(
        row.perplexity for row in result if row.lang == "other" and row.n_bytes
    )
    expected_threshold = untrusted_perplexities[
        math.ceil(0.8 * len(untrusted_perplexities)) - 1
    ]
    assert expected_threshold <= rows_by_id[904].threshold <= 1.001 * expected_threshold


def test_job_keeps_high_quality_and_rejects_low_quality_documents(spark, sample_root):
    keep_by_id = {
        row.doc_id: row.keep
        for row in jobs.quality_scores(spark, sample_root).collect()
    }
    labels = read_rows(sample_root, "labels", "doc_id", "quality")
    low_quality_kept, high_quality_kept = (
        [keep_by_id[doc_id] for doc_id, label in labels if label == quality]
        for quality in (0, 1)
    )
    assert sum(high_quality_kept) >= 0.95 * len(high_quality_kept)
    assert sum(low_quality_kept) <= 0.2 * len(low_quality_kept)


@pytest.mark.parametrize("rows", [[], [(1, "text", "en")]])
def test_falls_back_to_uniform_distribution_without_trusted_documents(spark, rows):
    empty_trusted_df = create_literal_df(spark, [], "doc_id long")
    result = score_quality(
        create_documents_df(spark, rows, SCHEMA_WITH_LANGUAGE), empty_trusted_df
    ).collect()
    assert [row.perplexity for row in result if row.keep] == pytest.approx(
        [255] * len(rows)
    )
