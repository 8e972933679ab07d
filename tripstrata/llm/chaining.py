"""Collinear chaining of seed matches between two texts, and alignment of the resulting chains."""

from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import accumulate, compress, count, pairwise
from operator import gt, ne

import numpy as np

from tripstrata.llm import arrays

# (target start, source start, length), measured in words.
Match = tuple[int, int, int]

# Penalty for each word a chain skips in either text; a matched word scores 1.
_GAP_COST = 0.05
# Seeds that are further apart than this are aligned separately.
_MAX_SEED_GAP = 100
# Maximum number of consecutive unmatched target words within a passage.
_MAX_NEW_WORDS = 20


class _MaxFenwickTree:
    """A Fenwick tree for prefix-maximum queries over (value, match index) entries."""

    def __init__(self, size: int):
        self._nodes = [(float("-inf"), -1)] * (size + 1)

    def offer(self, idx: int, entry: tuple[float, int]) -> None:
        node = idx + 1
        while node < len(self._nodes):
            self._nodes[node] = max(self._nodes[node], entry)
            node += node & -node

    def best(self, prefix_len: int) -> tuple[float, int]:
        max_entry = self._nodes[0]
        while prefix_len:
            max_entry = max(max_entry, self._nodes[prefix_len])
            prefix_len &= prefix_len - 1
        return max_entry


def build_chains(seeds: Iterable[Match]) -> Iterator[list[Match]]:
    """Group seed matches into collinear chains, highest score first."""
    matches = _merge_diagonals(sorted(seeds))
    scores, predecessors = score_chains(matches)
    unused = [True] * len(matches)
    for idx in sorted(range(len(matches)), key=scores.__getitem__, reverse=True):
        chain = []
        while idx >= 0 and unused[idx]:
            if chain and _count_edits_between(matches[idx], chain[-1]) > _MAX_SEED_GAP:
                yield chain[::-1]
                chain = []
            chain.append(matches[idx])
            unused[idx], idx = False, predecessors[idx]
        if chain:
            yield chain[::-1]


def find_overlap_bounds(
    pair_ids: np.ndarray, seeds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the first and furthest-reaching seed in each overlapping group.

    Seeds are grouped by text pair and diagonal, so one call can process many pairs.
    """
    target, source, length = seeds.T.astype(np.int64)
    order = np.lexsort((target, (pair_ids.astype(np.int64) << 32) + source - target))
    diagonal = np.cumsum(
        arrays.mark_run_starts(pair_ids[order], (source - target)[order])
    )
    starts = (diagonal << 32) + target[order]
    ends = np.maximum.accumulate(starts + length[order])
    is_group_start = starts > np.append(0, ends[:-1])
    return (
        order[is_group_start],
        order[np.searchsorted(ends, ends[np.roll(is_group_start, -1)])],
    )


def score_chains(matches: Sequence[Match]) -> tuple[list[float], list[int]]:
    """Return the best chain score ending at each match and the index of its predecessor.

    `matches` must be sorted. The gap cost separates into one term for each of the two matches. A
    sweep along the target inserts matches that have ended into a Fenwick tree keyed by source end
    position, so finding the best predecessor is a prefix-maximum query.
    """
    source_ends = sorted({source + length for _, source, length in matches})
    end_events = sorted(
        ((match[0] + match[2], idx) for idx, match in enumerate(matches)), reverse=True
    )
    tree = _MaxFenwickTree(len(source_ends))
    scores = []
    predecessors = []
    for target, source, length in matches:
        while end_events[-1][0] <= target:
            target_end, ended_idx = end_events.pop()
            source_end = matches[ended_idx][1] + matches[ended_idx][2]
            value = scores[ended_idx] + _GAP_COST * (target_end + source_end)
            tree.offer(bisect_left(source_ends, source_end), (value, ended_idx))
        value, predecessor = tree.best(bisect_right(source_ends, source))
        gain = value - _GAP_COST * (target + source)
        scores.append(length + max(gain, 0))
        predecessors.append(predecessor if gain > 0 else -1)
    return scores, predecessors


def align(
    chain: Sequence[Match], target: list, source: list, flank: int
) -> list[Match]:
    """Return the runs of matching words along a chain, filling its gaps and extending both ends.

    Extension stops on each side when the next `flank` words would not improve the score.
    """
    runs: list[Match] = []
    x, y, _ = chain[0]
    left_extension = _extend_alignment(target, source, x, y, -flank)
    _append_runs(
        runs, x, y, [(-i - n, -j - n, n) for i, j, n in reversed(left_extension)]
    )
    for start, source_start, length in chain:
        _append_runs(
            runs, x, y, _find_lcs_runs(target[x:start], source[y:source_start])
        )
        x, y = start + length, source_start + length
        _append_runs(
            runs,
            start,
            source_start,
            _align_equal_length(target[start:x], source[source_start:y]),
        )
    _append_runs(runs, x, y, _extend_alignment(target, source, x, y, flank))
    return runs


def find_passages(
    runs: list[Match], min_words: int, min_identity: float
) -> Iterator[tuple[int, int, float]]:
    """Yield (start, end, identity) for target passages that meet `min_words` and `min_identity`.

    Identity is matches / (matches + edits), counted in words. A passage is a maximum-scoring
    segment of the alignment, scored as matches minus edits. A segment below `min_identity` is
    searched for subsegments that meet the threshold.
    """
    pending = [runs]
    while pending:
        runs = pending.pop()
        if not runs or runs[-1][0] + runs[-1][2] - runs[0][0] < min_words:
            continue
        edits = [
            _count_edits_between(before, after) for before, after in pairwise(runs)
        ]
        first, stop = _find_best_segment(runs, edits)
        matched = sum(length for _, _, length in runs)
        if stop - first < len(runs):
            pending += [runs[:first], runs[first:stop], runs[stop:]]
        elif (identity := matched / (matched + sum(edits))) >= min_identity:
            yield runs[0][0], runs[-1][0] + runs[-1][2], identity
        else:
            yield from _find_similar_segments(runs, edits, min_words, min_identity)


def _extend_alignment(
    target: list, source: list, x: int, y: int, step: int
) -> list[Match]:
    """Extend from (x, y) and return runs relative to it. A negative `step` extends backwards."""

    def get_window(words: list, anchor: int, offset: int) -> list:
        if step > 0:
            return words[anchor + offset : anchor + offset + step]
        return words[max(anchor - offset + step, 0) : anchor - offset][::-1]

    runs, i, j = [], 0, 0
    while True:
        target_window = get_window(target, x, i)
        source_window = get_window(source, y, j)
        new_runs = _find_best_extension_runs(tuple(target_window), tuple(source_window))
        _append_runs(runs, i, j, new_runs)
        # Once both texts are exhausted, another iteration cannot find more matches.
        if not new_runs or max(len(target_window), len(source_window)) < abs(step):
            return runs
        i = runs[-1][0] + runs[-1][2]
        j = runs[-1][1] + runs[-1][2]


@lru_cache(1024)
def _find_best_extension_runs(target: tuple, source: tuple) -> tuple[Match, ...]:
    """Return the runs up to the point where the score (matches minus edits) peaks.

    Results are cached because repetitive texts produce the same inputs many times.
    """
    prefix_len = next(
        compress(count(), map(ne, target, source)), min(len(target), len(source))
    )
    target = target[prefix_len:]
    source = source[prefix_len:]
    lcs_runs = (
        _find_lcs_runs(target, source) if _can_score_positive(target, source) else []
    )
    best_score = score = best_run_count = end = source_end = 0
    for run_count, (start, source_start, length) in enumerate(lcs_runs, 1):
        score += length - max(start - end, source_start - source_end)
        end = start + length
        source_end = source_start + length
        if score > best_score:
            best_score, best_run_count = score, run_count
    runs = [(0, 0, prefix_len)] if prefix_len else []
    _append_runs(runs, prefix_len, prefix_len, lcs_runs[:best_run_count])
    return tuple(runs)


def _can_score_positive(target: Sequence, source: Sequence) -> bool:
    """Check whether matches could outnumber edits in sequences whose first words differ.

    The score can only turn positive at two consecutive matches, with most words so far shared.
    """
    shared_counts = accumulate(map(set(source).__contains__, target))
    candidates = compress(count(), map(gt, shared_counts, count(0.5, 0.5)))
    bigrams = {(target[idx - 1], target[idx]) for idx in candidates if idx}
    return bool(bigrams) and not bigrams.isdisjoint(pairwise(source))


def _find_similar_segments(
    runs: list[Match], edits: list[int], min_words: int, min_identity: float
) -> Iterator[tuple[int, int, float]]:
    """Yield the longest qualifying passage starting at each run, unless it is already covered.

    Matches must outnumber edits in every prefix and suffix of the passage.
    """
    starts, _, lengths = np.array(runs).T
    ends = starts + lengths
    cum_matches = np.cumsum(lengths)
    cum_edits = np.cumsum([0, *edits])
    covered = 0
    for first, (start, _, length) in enumerate(runs):
        if max(start + min_words, covered + 1) > ends[-1]:
            return
        matched = cum_matches[first:] - cum_matches[first] + length
        edited = cum_edits[first:] - cum_edits[first]
        score = matched - edited
        identity = matched / (matched + edited)
        is_valid = (identity >= min_identity) & (
            ends[first:] >= max(start + min_words, covered + 1)
        )
        is_valid[1:] &= np.minimum.accumulate(score[1:] - lengths[first + 1 :]) > 0
        is_valid[1:] &= score[1:] > np.maximum.accumulate(score[:-1])
        if is_valid.any():
            last = np.flatnonzero(is_valid)[-1]
            covered = int(ends[first + last])
            yield start, covered, float(identity[last])


def _find_best_segment(runs: list[Match], edits: list[int]) -> tuple[int, int]:
    best = (0, 0, 0)
    score = 0
    first = 0
    end = runs[0][0]
    for idx, ((start, _, length), gap) in enumerate(zip(runs, [0, *edits])):
        score -= gap
        if score <= 0 or start - end > _MAX_NEW_WORDS:
            score, first = 0, idx
        score, end = score + length, start + length
        if score > best[0]:
            best = (score, first, idx + 1)
    return best[1:]


def _count_edits_between(before: Match, after: Match) -> int:
    return max(after[0] - before[0], after[1] - before[1]) - before[2]


def _merge_diagonals(seeds: list[Match]) -> list[Match]:
    """Merge nearby seeds on the same diagonal (source position minus target position)."""
    merged, last_by_diagonal = [], {}
    for target, source, length in seeds:
        idx = last_by_diagonal.get(source - target)
        if (
            idx is not None
            and target - merged[idx][0] - merged[idx][2] <= _MAX_NEW_WORDS
        ):
            start, source_start, prev_length = merged[idx]
            merged[idx] = (
                start,
                source_start,
                max(prev_length, target + length - start),
            )
        else:
            last_by_diagonal[source - target] = len(merged)
            merged.append((target, source, length))
    return merged


def _append_runs(runs: list[Match], x: int, y: int, new_runs: Iterable[Match]) -> None:
    """Append `new_runs` offset by (x, y), merging the first into the previous run if contiguous.

    The new runs must not be contiguous with each other.
    """
    shifted = [(x + i, y + j, length) for i, j, length in new_runs]
    if runs and shifted and _count_edits_between(runs[-1], shifted[0]) == 0:
        start, source_start, length = runs.pop()
        shifted[0] = (start, source_start, length + shifted[0][2])
    runs += shifted


def _align_equal_length(target: list, source: list) -> list[Match]:
    """Align equal-length lists by position, using `_find_lcs_runs` on clusters of mismatches."""
    if target == source:
        return [(0, 0, len(target))]
    clusters = []
    for idx in compress(count(), map(ne, target, source)):
        if clusters and idx - clusters[-1][0] <= _MAX_NEW_WORDS:
            clusters[-1][1] = idx + 1
        else:
            clusters.append([idx, idx + 1])
    runs, prev_end = [], 0
    for start, end in [*clusters, [len(target), len(target)]]:
        if start > prev_end:
            runs.append((prev_end, prev_end, start - prev_end))
        _append_runs(
            runs, start, start, _find_lcs_runs(target[start:end], source[start:end])
        )
        prev_end = end
    return runs


def _find_lcs_runs(target: Sequence, source: Sequence) -> list[Match]:
    """Return the runs of a longest common subsequence, using bit-parallel dynamic programming."""
    if set(target).isdisjoint(source):
        return []
    position_masks: dict = {}
    for bit, word in enumerate(reversed(source)):
        position_masks[word] = position_masks.get(word, 0) | 1 << bit
    # In row i, a source word's bit is set if skipping it doesn't shorten the LCS with `target[i:]`.
    rows = [row := (1 << len(source)) - 1]
    for word in reversed(target):
        match_bits = row & position_masks.get(word, 0)
        rows.append(row := (row + match_bits) | (row - match_bits))
    rows.reverse()
    # A substitution skips a word in both lists for one edit, so prefer it to an insert or delete.
    runs, i, j, source_len = [], 0, 0, len(source)
    remaining = (~row & (1 << source_len) - 1).bit_count()
    while remaining:
        if target[i] == source[j]:
            run_length = 1
            while (
                run_length < remaining
                and target[i + run_length] == source[j + run_length]
            ):
                run_length += 1
            runs.append((i, j, run_length))
            i = i + run_length
            j = j + run_length
            remaining = remaining - run_length
            continue
        lcs_bits = ~rows[i + 1] & (1 << source_len - j) - 1
        if lcs_bits.bit_count() < remaining:
            j += 1
        elif lcs_bits >> source_len - j - 1:
            i += 1
        else:
            i, j = i + 1, j + 1
    return runs
