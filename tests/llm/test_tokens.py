import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from biograph.llm import jobs
from biograph.llm.tokens import (
    count_tokens,
    load_tokenizer,
    make_text_encoder,
    resolve_tokenizer_path,
    find_single_token_strings,
)
from tests.llm.support import make_edge_case_rows, create_documents_df, read_rows
from tests.support.compare import assert_rows_equal

TOKENIZER_FILES = [jobs.COUNTING_TOKENIZER, jobs.PACKING_TOKENIZER]
# Inputs that affect pre-token boundaries: whitespace variants, contractions, punctuation,
# combining marks and special tokens.
FRAGMENTS = [
    *"   \n\n\t\r\x0b\x1c\x7f\x85\xa0\u1680\u180e\u2003\u2028\u205f\u3000\u200b",
    *".,!#'|<×÷àéßΣİ漢🙂\u0301\u03387",
    *("the", "Word", "s", "'ll", "<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>"),
]


def make_tokenizer_edge_case_rows():
    rng = random.Random(2)
    texts = ("".join(rng.choices(FRAGMENTS, k=rng.randint(0, 25))) for _ in range(4000))
    return [*enumerate(texts), *make_edge_case_rows(), (7, "a" * 50_000)]


def reference_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def reference_token_counts(path, rows):
    tokenizer = load_tokenizer(path)
    return [
        (doc_id, len((text or "").encode()), len(reference_token_ids(tokenizer, text)))
        for doc_id, text in rows
    ]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_token_counts_match_reference_tokenizer(spark, name):
    rows = make_tokenizer_edge_case_rows()
    path = resolve_tokenizer_path(name)
    assert_rows_equal(
        count_tokens(create_documents_df(spark, rows), path),
        reference_token_counts(path, rows),
    )


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_token_ids_match_reference_tokenizer_with_cold_and_warm_cache(spark, name):
    texts = [text or "" for _, text in make_tokenizer_edge_case_rows()]
    path = resolve_tokenizer_path(name)
    tokenizer = load_tokenizer(path)
    encode = make_text_encoder(create_documents_df(spark, []), path)
    expected = [reference_token_ids(tokenizer, text) for text in texts]
    for _ in range(2):
        encoded = encode(pa.array([text.encode() for text in texts])).to_pylist()
        assert [
            np.frombuffer(token_bytes, "<u4").tolist() for token_bytes in encoded
        ] == expected


def test_vocabulary_entry_unreachable_by_merges_is_not_a_single_token(spark, tmp_path):
    vocabulary = {
        token: token_id
        for token_id, token in enumerate(["a", "b", "c", "▁", "bc", "ab", "abc"])
    }
    tokenizer = Tokenizer(models.BPE(vocabulary, [("b", "c"), ("a", "b"), ("ab", "c")]))
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace()
    tokenizer.enable_truncation(2)
    tokenizer.save(path := str(tmp_path / "tokenizer.json"))
    assert find_single_token_strings(tokenizer).items() == vocabulary.items() - {
        ("abc", 6)
    }
    rows = [(1, "abc ab,bc  abc\nabc"), (2, None)]
    assert_rows_equal(
        count_tokens(create_documents_df(spark, rows), path),
        reference_token_counts(path, rows),
    )


def test_job_flags_long_documents(spark, data_dir):
    root = str(data_dir / "sf0.001")
    rows = read_rows(root, "documents", "doc_id", "text")
    expected = reference_token_counts(
        resolve_tokenizer_path(jobs.COUNTING_TOKENIZER), rows
    )
    assert_rows_equal(
        jobs.token_counts(spark, root), [(*row, row[2] > 1024) for row in expected]
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, rows):
    result_df = count_tokens(
        create_documents_df(spark, rows), resolve_tokenizer_path(TOKENIZER_FILES[0])
    )
    assert_rows_equal(result_df, [(1, 0, 0)] * len(rows))
