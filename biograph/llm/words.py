"""Vectorized word tokenization and hashing that ignores case and punctuation."""

import unicodedata
from collections.abc import Sequence

import numpy as np

from biograph.llm.arrays import RollingHash, lengths_to_offsets, mix64

# Kana and Han are written without spaces, so each of their characters counts as a word.
_CJK_CODE_POINTS = range(0x3040, 0xA000)


class TokenizedTexts:
    """A batch of texts tokenized, in order, into runs of letters, marks and digits.

    Word ``i`` has ``lengths[i]`` characters and belongs to text ``owners[i]``. The words of text
    ``t`` are those from ``offsets[t]`` up to ``offsets[t + 1]``.
    """

    def __init__(self, texts: Sequence[str]) -> None:
        joined = " ".join(["", *texts, ""])
        code_points = _fold_code_points(
            np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        )
        is_word_char = code_points != 0
        is_joinable = is_word_char & (
            (code_points < _CJK_CODE_POINTS.start)
            | (code_points >= _CJK_CODE_POINTS.stop)
        )
        is_boundary = ~(is_joinable[1:] & is_joinable[:-1])
        self._starts = np.flatnonzero(is_boundary & is_word_char[1:]) + 1
        self._hashes = RollingHash(code_points)
        self.lengths = (
            np.flatnonzero(is_boundary & is_word_char[:-1]) + 1 - self._starts
        )
        self.offsets = np.searchsorted(
            self._starts, lengths_to_offsets([len(t) + 1 for t in texts])
        )
        self.owners = np.repeat(np.arange(len(texts)), np.diff(self.offsets))

    def hashes(self) -> np.ndarray:
        """Return a signed 64-bit hash of each word."""
        return mix64(self._hashes(self._starts, self._starts + self.lengths)).view(
            np.int64
        )

    def stems(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and hash of each ``length``-character prefix, skipping shorter words."""
        is_long_enough = self.lengths >= length
        starts = self._starts[is_long_enough]
        return self.owners[is_long_enough], self._hashes(starts, starts + length).view(
            np.int64
        )


def _fold_code_points(code_points: np.ndarray) -> np.ndarray:
    """Lowercase the code points and map non-word characters to zero."""
    lookup_table = np.zeros(int(code_points.max(initial=0)) + 1, np.uint32)
    for code_point in np.flatnonzero(np.bincount(code_points)).tolist():
        if unicodedata.category(chr(code_point))[0] in "LMN":
            lookup_table[code_point] = ord(chr(code_point).lower()[0])
    return lookup_table.take(code_points)
