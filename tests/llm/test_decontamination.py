import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from biograph.llm import jobs
from biograph.llm.alignment import GAP, MATCH, MISMATCH, align_local
from biograph.llm.decontamination import drop_contaminated, find_contamination
from biograph.session import create_literal_df
from tests.llm.support import (
    make_edge_case_rows,
    create_documents_df,
    generate_text,
    read_rows,
    with_clashing_columns,
)
from tests.support.compare import assert_rows_equal

ITEM = generate_text("item", 40)
LONG_ITEM = generate_text("long item", 700)
CHINESE_ITEM = "下列哪一种元素在常温常压下是液体"
BENCHMARK_ITEMS = [
    (1, ITEM),
    (1, ITEM),
    (2, LONG_ITEM),
    (3, None),
    (4, "an be"),
    (None, CHINESE_ITEM),
]


def smith_waterman(item, passage):
    best_score, prev_row = 0, [0] * (len(passage) + 1)
    for item_word in item:
        row = [0]
        for j, passage_word in enumerate(passage):
            diagonal = prev_row[j] + (MATCH if item_word == passage_word else MISMATCH)
            row.append(max(0, diagonal, prev_row[j + 1] + GAP, row[-1] + GAP))
        best_score, prev_row = max(best_score, *row), row
    return best_score


def create_benchmark_df(spark, items=BENCHMARK_ITEMS):
    return with_clashing_columns(
        create_literal_df(spark, items, "item_id long, text string")
    )


def embed_in_text(words, prefix_length=30):
    return f"{generate_text(prefix_length, prefix_length)} {' '.join(words)} {generate_text('after', 30)}"


@given(st.lists(st.tuples(*[st.lists(st.integers(0, 3), max_size=14)] * 2), min_size=1))
def test_alignment_matches_reference_smith_waterman(pairs):
    arrays = (
        pa.array(sequences, pa.list_(pa.int32()))
        for sequences in zip(*pairs, strict=True)
    )
    for (item, passage), score, start, end in zip(
        pairs, *align_local(*arrays), strict=True
    ):
        assert (
            score
            == smith_waterman(item, passage)
            == smith_waterman(item, passage[start:end])
        )


def test_detects_edited_copies_with_exact_scores(spark):
    words = ITEM.split()
    variants = {
        1: words,
        2: ["xxx" if i % 4 == 3 else word for i, word in enumerate(words)],
        3: [word for i, word in enumerate(words) if i % 6 != 5],
        4: [*words[:15], "some", "added", "words", *words[15:]],
        5: [*words[20:], *words[:20]],
        6: words[9:22],
    }
    rows = [
        (doc_id, embed_in_text(variant, 240 + 2 * doc_id))
        for doc_id, variant in variants.items()
    ]
    expected = [
        (doc_id, 1, smith_waterman(words, text.split())) for doc_id, text in rows
    ]
    rows += [
        (7, "!! ".join(words).upper()),
        (8, embed_in_text(LONG_ITEM.split()[650:], 20_000)),
        (9, f"问题:{CHINESE_ITEM}?"),
        (20, embed_in_text(words[:6])),
        (21, embed_in_text(reversed(words))),
        (22, " ".join(words[:10])),
        (23, " ".join(words[10:20])),
    ]
    matches_df = find_contamination(
        create_documents_df(spark, rows + rows[:1] + make_edge_case_rows()),
        create_benchmark_df(spark),
    )
    expected += [(7, 1, 80), (8, 2, 100), (9, None, 32)]
    assert_rows_equal(matches_df.select("doc_id", "item_id", "score"), expected)
    spans_df = matches_df.filter("doc_id IN (1, 8)").select("start_word", "end_word")
    assert_rows_equal(spans_df, [(242, 282), (20_000, 20_050)])


def test_detects_high_frequency_benchmark_item(spark):
    rows = [(i, generate_text(i, 20) + f" {ITEM}" * (i % 3 == 0)) for i in range(3000)]
    matches_df = find_contamination(
        create_documents_df(spark, rows), create_benchmark_df(spark)
    )
    assert_rows_equal(matches_df.select("doc_id"), [(i,) for i in range(0, 3000, 3)])


def test_drops_only_contaminated_rows_when_ids_are_duplicated(spark):
    docs_df = create_documents_df(
        spark, [*make_edge_case_rows(), (905, ITEM), (None, ITEM), (None, ITEM)]
    )
    clean_df = drop_contaminated(docs_df, create_benchmark_df(spark))
    assert clean_df.columns == docs_df.columns
    assert_rows_equal(clean_df.select("doc_id", "text"), make_edge_case_rows())


def test_job_finds_all_verbatim_matches_with_few_extra_matches(spark, sample_root):
    documents = read_rows(sample_root, "documents", "doc_id", "text")
    items = read_rows(sample_root, "benchmark", "item_id", "text")
    verbatim_matches = {
        (doc_id, item_id)
        for doc_id, text in documents
        for item_id, item in items
        if item in text
    }
    actual_matches = {
        row[:2] for row in jobs.benchmark_leaks(spark, sample_root).collect()
    }
    assert verbatim_matches <= actual_matches
    assert 0 < len(actual_matches) <= 1.3 * len(verbatim_matches)


def test_handles_empty_inputs(spark):
    assert (
        find_contamination(
            create_documents_df(spark, []), create_benchmark_df(spark)
        ).count()
        == 0
    )
    assert (
        drop_contaminated(
            create_documents_df(spark, [(1, ITEM)]), create_benchmark_df(spark, [])
        ).count()
        == 1
    )
