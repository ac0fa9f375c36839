"""Compute token counts and token ids that exactly match the ``tokenizers`` library.

Running byte-pair encoding (BPE) merges on every word is slow, and mostly avoidable:

* Most pre-tokens are a single token. The vocabulary strings that encode to one token are verified
  once, before the job; a pre-token that matches one of them counts as 1 without any merging.
* Words repeat. Texts are split at guaranteed pre-token boundaries, and each worker keeps a bounded
  cache of per-word results.

The tokenizer file is read on the driver. Its size is fixed, so it is broadcast.
"""

import json
import os
import re
import struct
from collections.abc import Callable
from string import ascii_letters

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from biograph.llm.arrays import (
    Batches,
    to_binary_array,
    flatten_binary_array,
    lengths_to_offsets,
    rebatch_by_size,
)
from biograph.llm.tables import select_document_bytes

WordEncoder = Callable[[str], list[int]]

_SLICE_BYTES = 1 << 23
# Cache capacities in words. Caching token ids roughly doubles the memory per entry.
_REMEMBERED_COUNTS = 1 << 20
_REMEMBERED_IDS = 600_000
_MAX_CACHED_WORD_LENGTH = 32

_LATIN_LETTERS = ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PLAIN_WORD_RE = re.compile(f" ?[{_LATIN_LETTERS}]+")

# Tokenizer pipeline steps under which the words from `_split_into_words` encode independently.
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_PRETOKENIZERS = (
    _BYTE_LEVEL | {"use_regex": True},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
)
_WORD_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    _BYTE_LEVEL | {"use_regex": False},
)


def _byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


_WHITESPACE_MASK = _byte_mask(b" \t\r\n")
_WORD_BREAK_MASK = _WHITESPACE_MASK | _byte_mask(b"!#$%&)*,.:;?")
_LETTER_MASK = _byte_mask(ascii_letters.encode())
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_MULTIBYTE_SPACE_MASK = _byte_mask(b"\x80\x81\x9a\xa0\xc2")


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def load_tokenizer(path: str) -> Tokenizer:
    """Load a tokenizer from a ``.json`` file, with truncation and padding disabled."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def find_single_token_strings(tokenizer: Tokenizer) -> dict[str, int]:
    """Map each vocabulary string that encodes to a single token to its token id.

    Vocabulary membership is not sufficient, since the merge order may produce different tokens.
    """
    tokenize = tokenizer.model.tokenize
    tokenized = (
        (string, tokenize(string))
        for string in tokenizer.get_vocab(with_added_tokens=False)
    )
    return {string: tokens[0].id for string, tokens in tokenized if len(tokens) == 1}


def count_tokens(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return each document's ``doc_id`` with the ``n_bytes`` and ``n_tokens`` of its full text.

    No BOS or EOS token is added; a special token's string within a text encodes as that token. Null
    or empty text has zero bytes and tokens. There is one row per input row, and no shuffle.
    """
    tokenizer = load_tokenizer(tokenizer_path)
    split_words = _supports_word_splitting(tokenizer)
    state_bc = documents.sparkSession.sparkContext.broadcast(
        (tokenizer, find_single_token_strings(tokenizer), {})
    )

    def count_batches(batches: Batches) -> Batches:
        worker_tokenizer, single_token_ids, cache = state_bc.value
        encode_word = _make_word_encoder(
            worker_tokenizer, single_token_ids, split_words
        )
        for batch in rebatch_by_size(batches, _SLICE_BYTES):
            data, offsets = flatten_binary_array(batch["text"])
            words, word_offsets = _split_into_words(data, offsets, split_words)
            counts = _get_or_compute(
                words, cache, _REMEMBERED_COUNTS, lambda w: len(encode_word(w))
            )
            totals = np.diff(
                lengths_to_offsets(np.array(counts, np.int64).take(words.indices))[
                    word_offsets
                ]
            )
            columns = {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(offsets),
                "n_tokens": totals,
            }
            yield pa.record_batch(columns)

    return select_document_bytes(documents).mapInArrow(
        count_batches, "doc_id long, n_bytes long, n_tokens long"
    )


def make_text_encoder(
    documents: DataFrame, tokenizer_path: str
) -> Callable[[pa.Array], pa.Array]:
    """Build an executor-side function that encodes UTF-8 texts as little-endian uint32 token ids."""
    tokenizer = load_tokenizer(tokenizer_path)
    split_words = _supports_word_splitting(tokenizer)
    state_bc = documents.sparkSession.sparkContext.broadcast(
        (tokenizer, find_single_token_strings(tokenizer), {})
    )

    def encode(texts: pa.Array) -> pa.Array:
        worker_tokenizer, single_token_ids, cache = state_bc.value
        encode_word = _make_word_encoder(
            worker_tokenizer, single_token_ids, split_words
        )
        words, word_offsets = _split_into_words(
            *flatten_binary_array(texts), split_words
        )
        ids = _get_or_compute(
            words, cache, _REMEMBERED_IDS, lambda word: _pack_ids(encode_word(word))
        )
        data, offsets = flatten_binary_array(
            pa.array(ids, pa.large_binary()).take(words.indices)
        )
        return to_binary_array(data, offsets[word_offsets])

    return encode


def _make_word_encoder(
    tokenizer: Tokenizer, single_token_ids: dict[str, int], split_words: bool
) -> WordEncoder:
    """Build a function that encodes a word to token ids, skipping BPE for known single tokens."""
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    normalizer = tokenizer.normalizer
    pre_tokenizer = tokenizer.pre_tokenizer
    tokenize = tokenizer.model.tokenize

    def pre_tokenize(word: str) -> list[str] | None:
        normalized = word if normalizer is None else normalizer.normalize_str(word)
        if pre_tokenizer is None or any(
            token in word or token in normalized for token in added_tokens
        ):
            return None
        return [piece for piece, _ in pre_tokenizer.pre_tokenize_str(normalized)]

    def encode_piece(piece: str) -> list[int]:
        return (
            [single_token_ids[piece]]
            if piece in single_token_ids
            else [token.id for token in tokenize(piece)]
        )

    # Fast path: a plain word is one pre-token, so it can be translated character by character.
    translation_table = {}
    if split_words and not any(
        _PLAIN_WORD_RE.fullmatch(token) for token in added_tokens
    ):
        translation_table = {
            ord(letter): pre_tokenize(letter)[0] for letter in _LATIN_LETTERS
        }
        translation_table[ord(" ")] = pre_tokenize(" a")[0].removesuffix("a")

    def encode(word: str) -> list[int]:
        if translation_table and _PLAIN_WORD_RE.fullmatch(word):
            return encode_piece(word.translate(translation_table))
        if (pieces := pre_tokenize(word)) is None:
            return tokenizer.encode(word, add_special_tokens=False).ids
        return [token_id for piece in pieces for token_id in encode_piece(piece)]

    return encode


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _get_or_compute(
    words: pa.DictionaryArray, cache: dict, capacity: int, compute: Callable
) -> list:
    """Return the result for each distinct word, computing cache misses and caching short words."""
    distinct_words = words.dictionary.to_numpy(zero_copy_only=False).tolist()
    results = list(map(cache.get, distinct_words))
    misses = [i for i, result in enumerate(results) if result is None]
    while cache and len(cache) + len(misses) > capacity:
        cache.popitem()
    for i in misses:
        results[i] = compute(distinct_words[i].decode())
        if len(distinct_words[i]) <= _MAX_CACHED_WORD_LENGTH:
            cache[distinct_words[i]] = results[i]
    return results


def _split_into_words(
    data: np.ndarray, offsets: np.ndarray, split_words: bool
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts losslessly into words, and return them with each text's first word index."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = True
    if split_words:
        is_boundary[_find_word_starts(data)] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries).dictionary_encode(), np.searchsorted(
        boundaries, offsets
    )


def _find_word_starts(data: np.ndarray) -> np.ndarray:
    """Find offsets of whitespace after a visible character, or punctuation after a Latin letter."""
    candidates = (
        np.flatnonzero(
            np.frombuffer(data[2:].tobytes().translate(_WORD_BREAK_MASK), bool)
        )
        + 2
    )
    prev_byte = data[candidates - 1]
    prev2_byte = data[candidates - 2]
    # All characters with UTF-8 lead byte 0xC3 are letters, except U+00D7 and U+00F7.
    follows_letter = _LETTER_MASK.take(prev_byte) | (
        (prev2_byte == 0xC3) & (prev_byte != 0x97) & (prev_byte != 0xB7)
    )
    follows_visible = np.where(
        prev_byte < 0x80, prev_byte > 0x20, ~_MULTIBYTE_SPACE_MASK.take(prev2_byte)
    )
    return candidates[
        follows_letter | (follows_visible & _WHITESPACE_MASK.take(data[candidates]))
    ]


def _supports_word_splitting(tokenizer: Tokenizer) -> bool:
    """Check that `_find_word_starts` only finds pre-token boundaries. If not, texts stay unsplit."""
    config = json.loads(tokenizer.to_str())
    steps = []
    for stage, sequence_key in (
        ("normalizer", "normalizers"),
        ("pre_tokenizer", "pretokenizers"),
    ):
        if config[stage]:
            steps += config[stage].get(sequence_key, [config[stage]])

    def is_split_safe(token: dict) -> bool:
        content = np.frombuffer(f"aa{token['content']}".encode(), np.uint8)
        is_context_sensitive = (
            token["lstrip"] or token["rstrip"] or token["single_word"]
        )
        return not is_context_sensitive and not len(_find_word_starts(content))

    return (
        any(step in _WORD_PRETOKENIZERS for step in steps)
        and all(step in _WORD_PRETOKENIZERS + _WORD_LOCAL_NORMALIZERS for step in steps)
        and all(map(is_split_safe, config["added_tokens"]))
    )
