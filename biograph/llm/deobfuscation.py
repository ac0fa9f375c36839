"""Restore words obfuscated by leetspeak, spacing or repeated letters.

Obfuscation is modelled as a noisy channel. Each suspicious span is expanded into a lattice of
candidates, and Viterbi decoding selects the most likely one under a character language model and
the channel costs. All other text is unambiguous and skips decoding.
"""

import re
from collections.abc import Iterator
from itertools import groupby
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biograph.llm.arrays import Batches, rebatch_by_size
from biograph.llm.tables import text_bytes

# Maps each leetspeak character to the letters it can represent.
LEETSPEAK = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "bg",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "il",
    "|": "il",
    "+": "t",
}

# Channel costs, in nats, for a substituted letter, an inserted separator and a repeated letter.
_SUBSTITUTION_COST = 1.0
_SEPARATOR_COST = 0.5
_REPETITION_COST = 4.0

_ORDER, _SYMBOL_BITS = 4, 5
_BREAK, _DIGIT, _BEYOND_ASCII = 26, 27, 28
_NUM_CONTEXTS = 1 << _SYMBOL_BITS * (_ORDER - 1)
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_PADDING = b" " * (_ORDER - 1)

_SEPARATORS = " .*_-"
_WORD_CHAR_PATTERN = r"(?:[^\W_]|[@$!+])"
_SPACED_WORD_RE = re.compile(
    rf"(?<!{_WORD_CHAR_PATTERN})(?<!'){_WORD_CHAR_PATTERN}(?:[{_SEPARATORS}]{{1,3}}{_WORD_CHAR_PATTERN}(?![^\W_])){{2,}}"
)
_LETTER_PATTERN = r"[^\W\d_]"
# Matches a leetspeak character next to a letter, a tripled letter, or two double letters in a row.
_OBFUSCATION_RE = re.compile(
    rf"[0-9@$!|+]{_LETTER_PATTERN}|({_LETTER_PATTERN})(?:[0-9]|\$\$?(?!\$)|\1(?:\1|({_LETTER_PATTERN})\2))"
)
# Trailing exclamation marks or three dollar signs are treated as emphasis, not part of the word.
_WORD_RE = re.compile(r"(?:[@$!|+]*+[^\W_])++(?:\$\$?(?!\$))?|[@$!|+]++")
# Longer tokens (after collapsing repeated characters) are treated as data, not obfuscated words.
_MAX_WORD_LENGTH = 32
_WORD_CACHE_SIZE = 1 << 19


def _byte_to_symbol(byte: int) -> int:
    if chr(byte).lower() in ascii_lowercase:
        return ascii_lowercase.index(chr(byte).lower())
    return _BEYOND_ASCII if byte > 0x7F else _DIGIT if chr(byte).isdigit() else _BREAK


_SYMBOL_TABLE = bytes(map(_byte_to_symbol, range(256)))


def fit_character_model(documents: DataFrame) -> np.ndarray:
    """Fit a character 4-gram model on all documents and return its negative log probabilities.

    Costs are in nats. The alphabet is a-z plus three classes for all other characters, so the table
    has a fixed size of 4 MB. Lower orders are combined by Witten-Bell interpolation. Contexts never
    cross a word boundary, so a word's cost does not depend on its position.
    """
    texts = documents.select(text_bytes().alias("text"))
    ngram_counts = texts.mapInArrow(_count_ngrams, "gram long, seen long")
    ngram_counts = (
        ngram_counts.groupBy("gram").agg(F.sum("seen").alias("seen")).toArrow()
    )
    counts = np.zeros((1 << _SYMBOL_BITS,) * _ORDER)
    counts.flat[ngram_counts["gram"].to_numpy()] = ngram_counts["seen"].to_numpy()

    probs = 1 / (_BEYOND_ASCII + 1)
    for num_dropped_axes in reversed(range(_ORDER)):
        marginal_counts = counts.sum(axis=tuple(range(num_dropped_axes)))
        for axis in range(1, marginal_counts.ndim - 1):
            marginal_counts.swapaxes(0, axis)[_BREAK] = 0
        num_types = np.maximum(
            np.count_nonzero(marginal_counts, axis=-1, keepdims=True), 1
        )
        probs = (marginal_counts + num_types * probs) / (
            marginal_counts.sum(axis=-1, keepdims=True) + num_types
        )
    return -np.log(probs).astype(np.float32).ravel()


class Deobfuscator(dict):
    """Decodes text to its most likely plain form, in lowercase. Caches recently seen words."""

    def __init__(self, character_costs: np.ndarray) -> None:
        super().__init__()
        self._costs = memoryview(character_costs)

    def __call__(self, text: str) -> str:
        text = _SPACED_WORD_RE.sub(lambda match: self._decode(match[0]), text.lower())
        return " ".join(map(self.__getitem__, text.split()))

    def __missing__(self, word: str) -> str:
        if len(self) >= _WORD_CACHE_SIZE:
            self.clear()
        self[word] = (
            _WORD_RE.sub(self._restore_word, word)
            if _OBFUSCATION_RE.search(word)
            else word
        )
        return self[word]

    def _restore_word(self, match: re.Match) -> str:
        word = match[0]
        is_suspicious = (
            _OBFUSCATION_RE.search(word)
            and sum(1 for _ in groupby(word)) <= _MAX_WORD_LENGTH
        )
        return self._decode(word) if is_suspicious else word

    def _decode(self, observed: str) -> str:
        """Run Viterbi decoding. States are model contexts; paths are backpointer linked lists."""
        paths = {self._read(0, _PADDING.decode())[0]: (0.0, None)}
        for candidates in (*_build_lattice(observed), [(" ", 0.0)]):
            next_paths = {}
            for context, (path_cost, path) in paths.items():
                for candidate, channel_cost in candidates:
                    next_context, model_cost = self._read(context, candidate)
                    cost = path_cost + channel_cost + model_cost
                    if (
                        next_context not in next_paths
                        or cost < next_paths[next_context][0]
                    ):
                        next_paths[next_context] = cost, (path, candidate)
            paths = next_paths
        _, path = min(paths.values(), key=lambda entry: entry[0])
        parts = []
        while path:
            path, candidate = path
            parts.append(candidate)
        return "".join(reversed(parts[1:]))

    def _read(self, context: int, candidate: str) -> tuple[int, float]:
        cost = 0.0
        for symbol in candidate.encode().translate(_SYMBOL_TABLE, _CONTINUATION_BYTES):
            ngram = context << _SYMBOL_BITS | symbol
            cost += self._costs[ngram]
            context = ngram % _NUM_CONTEXTS
        return context, cost


def _build_lattice(observed: str) -> Iterator[list[tuple[str, float]]]:
    """Yield the candidate decodings and their channel costs for each run of one character."""
    for character, run in groupby(observed):
        run_length = len(list(run))
        candidates = [(character * run_length, 0.0)]
        if character in _SEPARATORS:
            candidates.append(("", _SEPARATOR_COST))
        else:
            substitution_cost = _SUBSTITUTION_COST * (character in LEETSPEAK)
            candidates += [
                (
                    letter * decoded_length,
                    substitution_cost
                    + _REPETITION_COST * (decoded_length < run_length),
                )
                for letter in LEETSPEAK.get(character, character)
                for decoded_length in (1, 2)
                if decoded_length <= run_length
                and letter * decoded_length != character * run_length
            ]
        yield candidates


def _count_ngrams(batches: Batches) -> Batches:
    counts = np.zeros(_NUM_CONTEXTS << _SYMBOL_BITS, np.int64)
    for batch in rebatch_by_size(batches):
        padded_text = _PADDING.join([b"", *batch["text"].to_pylist(), b""])
        symbols = np.frombuffer(
            padded_text.translate(_SYMBOL_TABLE, _CONTINUATION_BYTES), np.uint8
        )
        ngrams = symbols.astype(np.int32)
        for offset in range(1, _ORDER):
            ngrams = ngrams[:-1] << _SYMBOL_BITS | symbols[offset:]
        counts += np.bincount(ngrams, minlength=len(counts))
    yield pa.record_batch({"gram": np.flatnonzero(counts), "seen": counts[counts > 0]})
