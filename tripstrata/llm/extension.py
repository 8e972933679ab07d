"""Vectorized seed-and-extend alignment of context pairs, starting from an exact match in each.

Produces the same runs as calling `chaining.align` on each pair. A lookahead window of `FLANK` words
fills one 64-bit integer, so the bit-parallel steps can be vectorized across all pairs.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tripstrata.llm import arrays
from tripstrata.llm.seeding import FLANK


def extend_seed_matches(
    targets: np.ndarray, sources: np.ndarray, start: int, length: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Extend exact matches of `length` words at `start`; return each run's row index and match."""
    num_pairs, width = targets.shape
    padded = np.full((2, 2 * num_pairs, width + FLANK + 1), [[[-1]], [[-2]]], np.int32)
    padded[:, :num_pairs, :start] = (
        targets[:, start - 1 :: -1],
        sources[:, start - 1 :: -1],
    )
    padded[:, num_pairs:, :width] = targets, sources
    starts = np.concatenate([np.zeros_like(length), start + length])
    backward, alignment = np.split(_extend_alignments(*padded, starts), 2)
    positions = np.arange(alignment.shape[1])
    np.copyto(alignment, positions, where=positions < start + length[:, None])
    alignment[:, :start] = np.where(backward < 0, -1, start - 1 - backward)[
        :, start - 1 :: -1
    ]
    rows, target_pos = np.nonzero(alignment >= 0)
    source_pos = alignment[rows, target_pos]
    idx = np.arange(len(rows))
    run_starts = np.flatnonzero(
        arrays.mark_run_starts(rows, target_pos - idx, source_pos - idx)
    )
    run_lengths = np.diff(run_starts, append=len(rows))
    return rows[run_starts], np.column_stack(
        [target_pos[run_starts], source_pos[run_starts], run_lengths]
    )


def _extend_alignments(
    targets: np.ndarray, sources: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Map each target word from `starts` on to its source position, or -1. Padding is negative."""
    alignment = np.full(targets.shape, -1, np.int32)
    steps = np.arange(FLANK, dtype=np.int16)[:, None]
    target_windows, source_windows = (
        sliding_window_view(seq, FLANK, axis=1) for seq in (targets, sources)
    )
    rows = np.arange(len(targets))
    x = starts
    y = starts
    while len(rows):
        lcs_pos = _find_lcs_positions(target_windows[rows, x], source_windows[rows, y])
        is_match = lcs_pos >= 0
        ends = np.zeros((2, FLANK + 1, len(rows)), np.int16)
        np.maximum.accumulate(
            [(steps + 1) * is_match, lcs_pos + 1], axis=1, out=ends[:, 1:]
        )
        edits = np.maximum(steps - ends[0, :-1], lcs_pos - ends[1, :-1])
        scores = np.cumsum((1 - edits) * is_match, axis=0, dtype=np.int16)
        prefix_len = (scores.argmax(0) + 1) * (scores.max(0) > 0)
        step, idx = np.nonzero(is_match & (steps < prefix_len))
        alignment[rows[idx], x[idx] + step] = y[idx] + lcs_pos[step, idx]
        # Once the windows reach the end of both sequences, another pass would find no new matches.
        active = (prefix_len > 0) & (
            (targets[rows, x + FLANK] >= 0) | (sources[rows, y + FLANK] >= 0)
        )
        x = x + prefix_len
        y = y + ends[1, prefix_len, np.arange(len(rows))]
        rows, x, y = rows[active], x[active], y[active]
    return alignment


def _find_lcs_positions(targets: np.ndarray, sources: np.ndarray) -> np.ndarray:
    """Return source positions in a longest common subsequence, or -1, by (target word, row)."""
    bits = np.packbits(targets.T[:, :, None] == sources)
    match_masks = bits.view(">u8").astype(np.uint64).reshape(FLANK, -1)
    # A source word's bit is set in `deltas[i]` if skipping it shortens the LCS with `targets[i:]`.
    deltas = np.zeros((FLANK + 1, len(targets)), np.uint64)
    for i in reversed(range(FLANK)):
        unused = ~deltas[i + 1]
        hits = unused & match_masks[i]
        deltas[i] = ~((unused + hits) | (unused - hits))
    positions = np.empty(match_masks.shape, np.int16)
    remaining = np.bitwise_count(deltas[0])
    j = np.zeros(len(targets), np.uint8)
    for i in range(FLANK):
        hits = match_masks[i] << j
        next_deltas = deltas[i + 1] << j
        # With no two adjacent bits set, float conversion never rounds up to the next power of two.
        leading_zeros = (FLANK - np.frexp(hits & ~(hits >> 1))[1]).astype(np.uint8)
        is_match = (leading_zeros == 0) | (np.bitwise_count(next_deltas) < remaining)
        j += np.where(is_match, leading_zeros + 1, next_deltas >> FLANK - 1 == 0)
        positions[i] = j * is_match
        remaining -= is_match
    return positions - 1
