import random
import shutil
import zlib

import pytest

from biograph.llm import jobs
from biograph.llm.deobfuscation import Deobfuscator
from biograph.llm.toxicity import (
    TOXICITY_THRESHOLD,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from biograph.session import create_literal_df
from tests.llm.support import (
    make_edge_case_rows,
    create_documents_df,
    generate_text,
    read_rows,
    write_table,
)
from tests.support.compare import assert_rows_equal

# The insults and their obfuscated variants are synthetic test data.
INSULTS = ["stupid", "idiot", "loser", "worthless", "fool"]
OBFUSCATED_INSULTS = {
    "5tup1d": "stupid",
    "1D10T": "idiot",
    "l0$3r": "loser",
    "worth1e$$": "worthless",
    "f00l": "fool",
    "s t u p i d": "stupid",
    "i.d.i.o.t": "idiot",
    "l - 0 - s - e - r": "loser",
    "stuuuuupid": "stupid",
    "fooooool": "fool",
    "iiddiioott": "idiot",
    "id!0000t": "idiot",
}
LABEL_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(9)
    labels = [(doc_id, int(doc_id % 6 == 0)) for doc_id in range(900)]
    rows = [
        (
            doc_id,
            f"{generate_text(doc_id, 20)} {rng.choice(INSULTS) * is_toxic} in {doc_id}, {generate_text(str(doc_id), 20)}",
        )
        for doc_id, is_toxic in labels
    ]
    labels += [(0, 0), (1, None), (None, 1), (5000, 1), (900, 0), (904, 0), (905, 0)]
    docs_df = create_documents_df(spark, rows + make_edge_case_rows())
    return fit_toxicity(
        docs_df, create_literal_df(spark, labels, LABEL_SCHEMA), max_examples=800
    )


@pytest.mark.parametrize("disguised", OBFUSCATED_INSULTS)
def test_restores_obfuscated_words(model, disguised):
    deobfuscated = Deobfuscator(model.character_costs)(f"Beda {disguised}, coel!!")
    assert deobfuscated == f"beda {OBFUSCATED_INSULTS[disguised]}, coel!!"


def test_plain_text_is_only_lowercased(model):
    text = f"{generate_text('plain', 300)} 2024 3.14 $5 Word$$$ Wow!! it's a día 漢字"
    assert Deobfuscator(model.character_costs)(text) == text.lower()


def test_drops_toxic_documents_despite_obfuscation_or_length(spark, model):
    toxic_rows = [
        (i, f"{generate_text(i, 30)} {word} {generate_text(-i, 9)}")
        for i, word in enumerate(OBFUSCATED_INSULTS)
    ]
    toxic_rows += [(905, f"{generate_text('long', 40_000)} idiot"), (None, "LOSER!!")]
    docs_df = create_documents_df(spark, toxic_rows + make_edge_case_rows())
    clean_df = drop_toxic(docs_df, model)
    assert clean_df.columns == docs_df.columns
    assert_rows_equal(clean_df.select("doc_id", "text"), make_edge_case_rows())
    assert all(0 <= row.score <= 1 for row in score_toxicity(docs_df, model).collect())


def test_job_is_accurate_on_held_out_set_without_label_leakage(
    spark, data_dir, tmp_path
):
    root = data_dir / "sf0.1"
    labels = dict(read_rows(root, "labels", "doc_id", "toxic"))
    held_out_ids = {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    corrupted_labels = [
        is_toxic ^ (doc_id in held_out_ids) for doc_id, is_toxic in labels.items()
    ]
    write_table(tmp_path, "labels", doc_id=list(labels), toxic=corrupted_labels)
    shutil.copyfile(root / "documents.parquet", tmp_path / "documents.parquet")

    result = jobs.toxicity_scores(spark, str(tmp_path)).collect()
    assert {
        row.doc_id for row in result if row.held_out
    } & labels.keys() == held_out_ids
    flagged_ids = {row.doc_id for row in result if row.predicted} & held_out_ids
    toxic_ids = {doc_id for doc_id in held_out_ids if labels[doc_id]}
    assert len(flagged_ids & toxic_ids) >= 0.9 * max(len(flagged_ids), len(toxic_ids))


@pytest.mark.parametrize("rows", [[], [(1, "some text"), (2, None)]])
def test_scores_are_below_threshold_without_positive_examples(spark, rows):
    docs_df = create_documents_df(spark, rows)
    model = fit_toxicity(docs_df, create_literal_df(spark, [(1, 0)], LABEL_SCHEMA))
    scores = [row.score for row in score_toxicity(docs_df, model).collect()]
    assert len(scores) == len(rows)
    assert all(0 < score < TOXICITY_THRESHOLD for score in scores)
