"""Vectorized Smith-Waterman local alignment for batches of short word sequence pairs."""

import numpy as np
import pyarrow as pa

MATCH, MISMATCH, GAP = 2, -1, -1


def align_local(
    items: pa.ListArray, passages: pa.ListArray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the best local score of each pair of int lists, with its start and end in the passage.

    The DP matrix is filled one row at a time for all pairs, and gaps within a row are computed as a
    cumulative maximum. Each cell packs its score times ``scale`` plus the start position of its
    alignment, which avoids a traceback.
    """
    items = _pad_sequences(items, 1 << 32)
    passages = _pad_sequences(passages, 1 << 33)
    scale = passages.shape[1] + 1
    initial_row = np.arange(scale)
    gap_penalties = initial_row * GAP * scale
    row = best = np.tile(initial_row, (len(items), 1))
    for words in items.T:
        match_scores = np.where(
            passages == words[:, None], MATCH * scale, MISMATCH * scale
        )
        next_row = np.maximum(row + GAP * scale, initial_row)
        next_row[:, 1:] = np.maximum(next_row[:, 1:], row[:, :-1] + match_scores)
        row = np.maximum.accumulate(next_row - gap_penalties, axis=1) + gap_penalties
        best = np.maximum(best, row)
    ends = (best // scale).argmax(axis=1)
    scores, starts = np.divmod(best[np.arange(len(best)), ends], scale)
    return scores, starts, ends


def _pad_sequences(sequences: pa.ListArray, pad_value: int) -> np.ndarray:
    lengths = sequences.value_lengths().to_numpy()
    padded = np.full((len(sequences), lengths.max()), pad_value, np.int64)
    padded[np.arange(padded.shape[1]) < lengths[:, None]] = (
        sequences.flatten().to_numpy()
    )
    return padded
