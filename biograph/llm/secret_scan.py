"""Detect credentials in text using known patterns and token efficiency.

A vocabulary trained on natural language encodes several characters per token, but needs nearly one
token per character for a random string. Long strings with few characters per token are therefore
reported as ``random``, unless they are a known digest format or an identifier.
"""

import base64
import re
from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biograph.llm.tables import text_bytes

PATTERN_KINDS = ("assign", "access", "hex")
MAX_CHARS_PER_TOKEN = 1.9

# Pre-tokenization pattern that the rank files expect before BPE merging.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_ASSIGNMENT_RE = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
_MIN_VALUE_LENGTH = 6
_KEY_FORMAT_PATTERNS = {
    "access": re.compile(r"AKIA[A-Z0-9]{16,}"),
    "hex": re.compile(r"[0-9a-f]{24,}"),
}

_CANDIDATE_RE = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}={0,2}")
_DIGEST_RE = re.compile(
    r"""(0x)? ( [0-9a-f]{32} | [0-9a-f]{40} | [0-9a-f]{56} | [0-9a-f]{64} | [0-9a-f]{96}
              | [0-9a-f]{128} )
      | [0-9a-f]{8} (-[0-9a-f]{4}){3} -[0-9a-f]{12}
      | (md5|sha1|sha256|sha384|sha512) - .+""",
    re.IGNORECASE | re.VERBOSE,
)
_DIGEST_LABEL_RE = re.compile(
    r"(md5|sha-?\d+|checksum|digest|commit|etag|uuid)\W{1,4}\Z", re.I
)
_LABEL_LOOKBEHIND_CHARS = 16
# An identifier part is a single-case or camelCase word with optional trailing digits, or a number.
_IDENTIFIER_PART_RE = re.compile(r"([A-Z]++|[a-z]*+([A-Z][a-z]{2,}+)*+)\d*+")
# BPE merging is quadratic in the length of a run of letters, so long strings are encoded in chunks.
_ENCODE_CHUNK_CHARS = 512


class SecretMatch(NamedTuple):
    """A match span in code points, end exclusive. Redaction begins at ``value_start``."""

    kind: str
    start: int
    end: int
    value_start: int


def load_vocabulary(path: str) -> tiktoken.Encoding:
    """Load an encoding from a ``.tiktoken`` rank file."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "secrets",
        pat_str=_PRETOKENIZE_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )


def scan_text(
    text: str, vocabulary: tiktoken.Encoding, max_chars_per_token: float
) -> list[SecretMatch]:
    """Return the secrets in a text, sorted by start and then kind. Different kinds may overlap."""
    secrets = list(_find_pattern_matches(text))
    matched_spans = {(secret.value_start, secret.end) for secret in secrets}
    secrets += [
        SecretMatch("random", *match.span(), match.start())
        for match in _CANDIDATE_RE.finditer(text)
        if match.span() not in matched_spans
        and not _is_digest_or_identifier(match)
        and _chars_per_token(match[0], vocabulary) <= max_chars_per_token
    ]
    return sorted(secrets, key=lambda secret: secret.start)


def find_secrets(
    documents: DataFrame,
    vocabulary_path: str,
    max_chars_per_token: float = MAX_CHARS_PER_TOKEN,
) -> DataFrame:
    """Return each row's ``doc_id`` and the ``spans`` (``kind``, ``start``, ``end``) of its secrets.

    The kinds are ``assign`` (a password, secret, token or API key with a value of six or more
    characters; the span includes the name), ``access`` (an access key id), ``hex`` (24 or more
    lowercase hex digits) and ``random``. The list is empty for a clean, empty or null text.
    """
    vocabulary_bc = _broadcast_vocabulary(documents, vocabulary_path)
    span_type = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})

    @F.arrow_udf("array<struct<kind: string, start: long, end: long>>")
    def scan_udf(texts: pa.Array) -> pa.Array:
        texts = (text.as_py().decode() for text in texts)
        results = (
            scan_text(text, vocabulary_bc.value, max_chars_per_token) for text in texts
        )
        return pa.array(
            [[secret[:3] for secret in secrets] for secrets in results],
            pa.list_(span_type),
        )

    return documents.select(
        F.col("doc_id").cast("long"), scan_udf(text_bytes()).alias("spans")
    )


def redact_secrets(
    documents: DataFrame,
    vocabulary_path: str,
    max_chars_per_token: float = MAX_CHARS_PER_TOKEN,
    placeholder: str = "[REDACTED]",
) -> DataFrame:
    """Replace each value that `find_secrets` detects in ``text`` with the placeholder.

    All rows and columns are preserved. Overlapping values are merged into one placeholder. Clean
    text is unchanged, and null stays null.
    """
    vocabulary_bc = _broadcast_vocabulary(documents, vocabulary_path)

    def redact_text(text: str) -> str:
        parts, cursor = [], 0
        secrets = scan_text(text, vocabulary_bc.value, max_chars_per_token)
        for start, end in sorted(
            (secret.value_start, secret.end) for secret in secrets
        ):
            if start >= cursor:
                parts += [text[cursor:start], placeholder]
            cursor = max(cursor, end)
        return "".join([*parts, text[cursor:]])

    @F.arrow_udf("string")
    def redact_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            (redact_text(t.as_py()) if t.is_valid else None for t in texts), pa.string()
        )

    return documents.withColumn("text", redact_udf(F.make_valid_utf8("text")))


def _broadcast_vocabulary(documents: DataFrame, path: str) -> Broadcast:
    return documents.sparkSession.sparkContext.broadcast(load_vocabulary(path))


def _find_pattern_matches(text: str) -> Iterator[SecretMatch]:
    for match in _ASSIGNMENT_RE.finditer(text):
        if len(match[2]) >= _MIN_VALUE_LENGTH:
            yield SecretMatch("assign", *match.span(), match.start(2))
    for kind, pattern in _KEY_FORMAT_PATTERNS.items():
        yield from (
            SecretMatch(kind, *match.span(), match.start())
            for match in pattern.finditer(text)
        )


def _is_digest_or_identifier(match: re.Match) -> bool:
    return bool(
        all(map(_IDENTIFIER_PART_RE.fullmatch, re.split("[/_-]", match[0].rstrip("="))))
        or _DIGEST_RE.fullmatch(match[0])
        or _DIGEST_LABEL_RE.search(
            match.string, max(match.start() - _LABEL_LOOKBEHIND_CHARS, 0), match.start()
        )
    )


def _chars_per_token(candidate: str, vocabulary: tiktoken.Encoding) -> float:
    starts = range(0, len(candidate), _ENCODE_CHUNK_CHARS)
    chunks = (candidate[start : start + _ENCODE_CHUNK_CHARS] for start in starts)
    return len(candidate) / sum(
        len(vocabulary.encode_ordinary(chunk)) for chunk in chunks
    )
