import hashlib
import random
import re
import string

import pytest

from biograph.llm import jobs
from biograph.llm.secret_scan import (
    MAX_CHARS_PER_TOKEN,
    find_secrets,
    load_vocabulary,
    redact_secrets,
    scan_text,
)
from biograph.llm.tokens import resolve_tokenizer_path
from tests.llm.support import (
    make_edge_case_rows,
    create_documents_df,
    read_rows,
    write_table,
)
from tests.support.compare import assert_rows_equal

# All credentials in this file are fake test values.
HIGH_ENTROPY_TOKEN = "q7Zk2LxV9wB4nR8tYc1Hs6Jd"
FAKE_ACCESS_KEY = "AKIA" + "TEST0123" * 2
FRAGMENTS = ["PassWord", "token", "api_key", "apikey", "\u212aey", "\u017fecret"]
FRAGMENTS += [*"\"' ==:🙂é\n", "AKIA", "ABCD1234", "0123abcd" * 2, "abc"]
PATTERNS = {
    "assign": r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)""",
    "access": "()(AKIA[A-Z0-9]+)",
    "hex": "()([0-9a-f]+)",
}
MIN_SECRET_LENGTHS = {"assign": 6, "access": 20, "hex": 24}


@pytest.fixture(scope="module")
def vocabulary_path():
    return resolve_tokenizer_path(jobs.SECRET_SCAN_VOCABULARY)


@pytest.fixture(scope="module")
def looks_random(vocabulary_path):
    vocabulary = load_vocabulary(vocabulary_path)

    def contains_random_string(text):
        return any(
            span.kind == "random"
            for span in scan_text(text, vocabulary, MAX_CHARS_PER_TOKEN)
        )

    return contains_random_string


def reference_spans(text):
    matches = [
        (match.start(), pattern_index, f"{kind}:{match.start()}:{match.end()}")
        for pattern_index, (kind, pattern) in enumerate(PATTERNS.items())
        for match in re.finditer(pattern, text or "")
        if len(match[2]) >= MIN_SECRET_LENGTHS[kind]
    ]
    return [span for _, _, span in sorted(matches)]


def test_job_matches_reference_regexes(spark, data_dir, tmp_path):
    rng = random.Random(7)
    texts = [text for (text,) in read_rows(data_dir / "sf0.001", "documents", "text")]
    texts += ["".join(rng.choices(FRAGMENTS, k=60)) for _ in range(1500)] + [
        None,
        "",
        FAKE_ACCESS_KEY,
    ]
    root = write_table(
        tmp_path, "documents", doc_id=range(len(texts)), text=texts, spans=texts
    )
    result = jobs.secret_spans(spark, root).collect()
    assert len(result) == len(texts)
    for row in result:
        expected_spans = reference_spans(texts[row.doc_id])
        assert row[1:4] == tuple(
            sum(span.startswith(kind) for span in expected_spans) for kind in PATTERNS
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert re.findall(r"(?:assign|access|hex):\d+:\d+", row.spans) == expected_spans
        assert row.spans.count("random") == row.n_random


@pytest.mark.parametrize(
    "letters", [string.ascii_letters + "+/", string.ascii_lowercase]
)
def test_detects_random_strings_by_chars_per_token(looks_random, letters):
    rng = random.Random(8)
    alphabet = letters + string.digits
    random_strings = (
        "".join(rng.choices(alphabet, k=rng.randint(20, 60))) for _ in range(500)
    )
    assert sum(looks_random(f"use {value} here") for value in random_strings) >= 480


@pytest.mark.parametrize(
    "text",
    [
        "internationalization Donaudampfschifffahrtsgesellschaft",
        "getElementsByTagName HTTP_MAX_RETRY_COUNT_2 usr/local/lib/python3/site-packages",
        "4000000000000002 2024-01-01-12-30-45",
        "123e4567-e89b-12d3-a456-426614174000",
        hashlib.sha256(b"").hexdigest().upper(),
        f"sha512-{HIGH_ENTROPY_TOKEN} checksum: {HIGH_ENTROPY_TOKEN}",
        "a" * 200_000 + "1a",
    ],
    ids=range(7),
)
def test_words_identifiers_and_digests_are_not_flagged_as_random(looks_random, text):
    assert not looks_random(text)


def test_prose_is_not_flagged_as_random(looks_random, sample_root):
    texts = [text for (text,) in read_rows(sample_root, "documents", "text")]
    assert sum(looks_random(text) for text in texts if not reference_spans(text)) == 0


def test_redacts_only_secret_values(spark, vocabulary_path):
    text = (
        f'🙂 token = "{"ab12" * 10}", then {HIGH_ENTROPY_TOKEN} and {FAKE_ACCESS_KEY}.'
    )
    expected_text = '🙂 token = "[REDACTED]", then [REDACTED] and [REDACTED].'
    docs_df = create_documents_df(spark, [(1, text), *make_edge_case_rows()])
    redacted_df = redact_secrets(docs_df, vocabulary_path)
    assert redacted_df.columns == docs_df.columns
    assert_rows_equal(
        redacted_df.select("doc_id", "text"),
        [(1, expected_text), *make_edge_case_rows()],
    )
    assert [
        row.spans for row in find_secrets(redacted_df, vocabulary_path).collect()
    ] == [[]] * 12


def test_handles_empty_input(spark, vocabulary_path):
    assert find_secrets(create_documents_df(spark, []), vocabulary_path).collect() == []
