"""Compare the contexts of a seed: windows of word hashes (marks) centered on that seed.

Most pairs share only a boilerplate phrase. Two vectorized prefilters prune them without rejecting
any passage that lies within the contexts, so only the remaining candidates need alignment.
"""

from collections.abc import Callable
from itertools import pairwise
from math import ceil
from typing import NamedTuple

import numpy as np

from tripstrata.llm import arrays, chaining
from tripstrata.llm.extension import extend_seed_matches
from tripstrata.llm.seeding import FLANK

# Positions outside the text are padded with NO_WORD in sources and UNMATCHED in targets.
NO_WORD, UNMATCHED, FIRST_MARK = 0, 1, 2

# Step size, in words, of the first prefilter.
_STEP = 4
# Size of a bigram hash, in bits.
_PAIR_BITS = 18
# Comparison block sizes. The first source block is small, as it often resolves a whole cluster.
_TARGETS, _FIRST_SOURCES, _SOURCES = 256, 32, 1024
# Batch size for filtering and aligning context pairs, and the buffer size that triggers a flush.
_PAIRS, _WAITING = 1024, 1 << 15


class Limits(NamedTuple):
    """Thresholds that define a passage, and the context size needed to detect one."""

    min_words: int
    min_identity: float
    seed_words: int

    @property
    def reach(self) -> int:
        """Number of words on each side of the seed."""
        max_span = self.min_words / max(self.min_identity, 0.5)
        return _STEP * ceil(max(max_span, FLANK) / _STEP)

    @property
    def width(self) -> int:
        """Total number of words in a context."""
        return 2 * self.reach + self.seed_words

    @property
    def broken_per_word(self) -> float:
        """Maximum number of bigrams that edits can break, per word of a passage."""
        return 2 * (1 - self.min_identity)

    @property
    def of_source(self) -> "Limits":
        """Limits for the source side of a passage, which only needs the matching words."""
        return self._replace(min_words=int(self.min_words * self.min_identity))


class ContextSearch:
    """Find matches among contexts, which are identified by row index and sorted by `doc_ids`."""

    def __init__(
        self,
        contexts: np.ndarray,
        before: np.ndarray,
        doc_ids: np.ndarray,
        limits: Limits,
        every: bool,
    ):
        self._sources = contexts
        self._targets = np.maximum(contexts, UNMATCHED)
        self._before = before
        self._doc = doc_ids
        self._limits = limits
        self._every = every
        self._source_before = contexts[:, limits.reach - 1].copy()
        self._slots = np.zeros(1 << _PAIR_BITS, np.int32)
        max_edits = np.arange(_STEP - 1, limits.reach + _STEP, _STEP) * (
            1 - limits.min_identity
        )
        count_dtype = np.min_scalar_type(-limits.reach - _STEP)
        self._allowed = np.ceil(max_edits).astype(count_dtype)[:, None, None]
        self._longest = np.zeros(len(contexts), np.intp)
        self._found: dict[int, list[tuple[int, int, int]]] = {}
        self._waiting: list[np.ndarray] = []
        self._waiting_pairs = 0

    def found(self) -> list[tuple[int, int, int]]:
        """Return (target, source, run length from the seed), one per target unless `every`."""
        self._settle()
        return [match for matches in self._found.values() for match in matches]

    def compare(self, targets: np.ndarray, sources: np.ndarray) -> None:
        """Compare each target with earlier sources where a different word precedes the seed."""
        prev_words = self._source_before[sources]
        # A majority preceding word is also the median. Pairs that share it need no comparison.
        median = np.sort(prev_words)[len(prev_words) // 2]
        has_median = self._before[targets] == median
        for group, candidates in (targets[has_median], sources[prev_words != median]), (
            targets[~has_median],
            sources,
        ):
            for offset in range(0, len(group), _TARGETS):
                batch = group[offset : offset + _TARGETS]
                earlier = candidates[self._doc[candidates] < self._doc[batch[-1]]]
                first_block_size = _FIRST_SOURCES * _TARGETS // len(batch)
                bounds = [
                    0,
                    *range(first_block_size, len(earlier), _SOURCES),
                    len(earlier),
                ]
                for start, end in pairwise(bounds):
                    if start and self._waiting_pairs >= _TARGETS:
                        self._settle()
                    if start < end:
                        self._compare_block(batch, earlier[start:end])

    def compare_pairs(self, targets: np.ndarray, sources: np.ndarray) -> None:
        """Like `compare`, but compare each target only with the source at the same index."""
        eligible = np.flatnonzero(self._viable(targets, sources))
        eligible = eligible[np.argsort(sources[eligible])]
        self._try(targets[eligible], sources[eligible])

    def _viable(self, targets: np.ndarray, sources: np.ndarray) -> np.ndarray:
        is_earlier = self._doc[sources] < self._doc[targets]
        return is_earlier & (self._source_before[sources] != self._before[targets])

    def _compare_block(self, targets: np.ndarray, sources: np.ndarray) -> None:
        # To improve on a target's best match, a source must match the word just after that run.
        run_ends = np.minimum(
            self._limits.reach + self._longest[targets], self._limits.width - 1
        )
        positions, inverse = np.unique(run_ends, return_inverse=True)
        source_words = self._sources[sources, positions[:, None]][inverse]
        mask = source_words == self._targets[targets, run_ends][:, None]
        mask &= self._viable(targets[:, None], sources)
        rows, columns = mask.any(1), mask.any(0)
        if not rows.any():
            return
        targets = targets[rows]
        sources = sources[columns]
        mask = mask[rows][:, columns]
        mask = self._share_enough(self._targets[targets], self._sources[sources], mask)
        if mask.any():
            columns, rows = np.nonzero(mask.T)
            self._try(targets[rows], sources[columns])

    def _try(self, targets: np.ndarray, sources: np.ndarray) -> None:
        """Buffer candidate pairs with their run lengths so they can be aligned in batches."""
        reach = self._limits.reach
        for offset in range(0, len(targets), _PAIRS):
            target = targets[offset : offset + _PAIRS]
            source = sources[offset : offset + _PAIRS]
            is_match = self._targets[target, reach:] == self._sources[source, reach:]
            run_len = np.where(is_match.all(1), is_match.shape[1], is_match.argmin(1))
            pairs = np.column_stack([target, source, run_len])[
                run_len > self._longest[target]
            ]
            self._waiting.append(pairs)
            self._waiting_pairs += len(pairs)
            if self._waiting_pairs >= _WAITING:
                self._settle()

    def _settle(self) -> None:
        """Align buffered pairs in rounds of increasing size, each target's longest runs first."""
        pairs = np.concatenate([np.empty((0, 3), np.intp), *self._waiting])
        self._waiting, self._waiting_pairs, top_k = [], 0, 1
        pairs = pairs[np.lexsort((pairs[:, 1], -pairs[:, 2], pairs[:, 0]))]
        while len(pairs):
            idx = np.arange(len(pairs))
            active = (
                idx - np.maximum.accumulate(idx * arrays.mark_run_starts(pairs[:, 0]))
                < top_k
            )
            aligned = _filter_in_batches(
                self._aligned, _filter_in_batches(self._likely, pairs[active])
            )
            for target, source, run_len in aligned.tolist():
                if self._every:
                    self._found.setdefault(target, []).append((target, source, run_len))
                elif run_len > self._longest[target]:
                    self._found[target], self._longest[target] = [
                        (target, source, run_len)
                    ], run_len
            pairs = pairs[~active & (pairs[:, 2] > self._longest[pairs[:, 0]])]
            top_k = 4 * top_k

    def _likely(self, pairs: np.ndarray) -> np.ndarray:
        """Return the pairs that pass the second prefilter in both directions."""
        for target_col, source_col, limits in (0, 1, self._limits), (
            1,
            0,
            self._limits.of_source,
        ):
            if len(pairs):
                targets = self._targets[pairs[:, target_col]]
                sources = self._sources[pairs[:, source_col]]
                pairs = pairs[_may_align(targets, sources, limits)]
        return pairs

    def _aligned(self, pairs: np.ndarray) -> np.ndarray:
        """Return the pairs whose alignment contains a passage covering the seed."""
        (min_words, min_identity, _), reach = self._limits, self._limits.reach
        target, source, run_len = pairs.T
        rows, runs = extend_seed_matches(
            self._targets[target], self._sources[source], reach, run_len
        )
        bounds = np.searchsorted(rows, np.arange(len(pairs) + 1)).tolist()
        mask = np.bincount(rows, runs[:, 2]) >= self._limits.of_source.min_words
        for row in np.flatnonzero(mask).tolist():
            pair_runs = runs[bounds[row] : bounds[row + 1]].tolist()
            passages = chaining.find_passages(pair_runs, min_words, min_identity)
            mask[row] = any(start <= reach < end for start, end, _ in passages)
        return pairs[mask]

    def _share_enough(
        self, targets: np.ndarray, sources: np.ndarray, mask: np.ndarray
    ) -> np.ndarray:
        """Restrict `mask` to pairs whose source has most words of a long span, in any order."""
        (min_words, _, seed_words), reach = self._limits, self._limits.reach
        flank_slices = slice(reach - 1, None, -1), slice(-reach, None)
        flanks = [(targets[:, flank], sources[:, flank]) for flank in flank_slices]
        left, right = (self._excess(*flank) for flank in flanks)
        min_steps = ceil((min_words - seed_words - 2 * (_STEP - 1)) / _STEP)

        def fits_edit_budget() -> np.ndarray:
            slack = -right
            for steps in reversed(range(len(slack) - 1)):
                np.maximum(slack[steps], slack[steps + 1], out=slack[steps])
            return (left <= slack[np.maximum(min_steps - np.arange(len(left)), 0)]).any(
                0
            )

        mask = mask & fits_edit_budget()
        # Long boilerplate lets most pairs through, so also require a shared bigram at each end.
        if np.count_nonzero(mask) > (len(targets) + len(sources)) // 2 + _FIRST_SOURCES:
            ends = np.minimum(np.arange(reach) + _STEP - 2, reach - 2)
            for excess, (target, source) in zip((left, right), flanks):
                invalid_end = self._missing(
                    _hash_adjacent_marks(target)[:, ends], _hash_adjacent_marks(source)
                ).min(1)
                excess[1:] = (
                    excess[1:] * (1 - invalid_end)
                    + invalid_end * np.iinfo(excess.dtype).max
                )
            mask &= fits_edit_budget()
        return mask

    def _excess(self, targets: np.ndarray, sources: np.ndarray) -> np.ndarray:
        """Return missing words minus allowed edits, by (steps from the seed, target, source)."""
        missing = self._missing(targets, sources)
        excess = np.zeros((len(missing) + 1, len(targets), len(sources)), missing.dtype)
        missing.sum(1, dtype=missing.dtype, out=excess[1:])
        for previous, current in pairwise(excess[1:]):
            current += previous
        excess -= self._allowed
        return excess

    def _missing(self, targets: np.ndarray, sources: np.ndarray) -> np.ndarray:
        """Return 1 where a source lacks a target's value, by (step, offset, target, source)."""
        slots = self._slots
        targets = targets.T.astype(np.intp, order="C")
        slots[targets] = 1
        hits = np.flatnonzero(slots.take(sources) > 0)
        values = sources.take(hits)
        slots[targets] = 0
        indices = np.arange(len(hits))
        slots[values] = indices
        shared = values[slots.take(values) == indices]
        slots[shared] = np.arange(1, len(shared) + 1)
        is_absent = np.ones((len(shared) + 1, len(sources)), self._allowed.dtype)
        is_absent[slots.take(values), hits // sources.shape[1]] = 0
        missing = is_absent.take(slots.take(targets), axis=0)
        slots[shared] = 0
        return missing.reshape(-1, _STEP, *missing.shape[1:])


def _filter_in_batches(
    filter_fn: Callable[[np.ndarray], np.ndarray], pairs: np.ndarray
) -> np.ndarray:
    """Apply `filter_fn` to the pairs in bounded batches and concatenate the results."""
    batches = (
        filter_fn(pairs[offset : offset + _PAIRS])
        for offset in range(0, len(pairs), _PAIRS)
    )
    return np.concatenate([pairs[:0], *batches])


def _hash_adjacent_marks(marks: np.ndarray) -> np.ndarray:
    """Hash each bigram of word marks."""
    bigrams = marks[:, 1:].astype(np.uint64) << 16 | marks[:, :-1]
    return (bigrams * arrays.GOLDEN_GAMMA >> 64 - _PAIR_BITS).astype(np.intp)


def _may_align(targets: np.ndarray, sources: np.ndarray, limits: Limits) -> np.ndarray:
    """Check each pair for a long span of mostly shared words with valid passage boundaries.

    Matches outnumber edits from either end of a passage, so each end must be a shared bigram.
    """
    (min_words, min_identity, seed_words), reach = limits, limits.reach
    if min_words <= seed_words:
        return np.ones(len(targets), bool)
    max_shift = max(int(limits.width * (1 - min_identity)), 0) + 1
    # Store one pair per column so that every operation below runs over contiguous memory.
    targets = np.ascontiguousarray(targets.T)
    padded = np.full(
        (limits.width + 2 * max_shift, len(sources)), NO_WORD, sources.dtype
    )
    padded[max_shift:-max_shift] = sources.T
    shared, bigrams = np.zeros((2, *targets.shape), bool)
    for shift in range(2 * max_shift + 1):
        is_match = padded[shift : shift + limits.width] == targets
        shared |= is_match
        bigrams[:-1] |= is_match[1:] & is_match[:-1]
    positions = np.arange(1, limits.width + 1, dtype=np.min_scalar_type(limits.width))[
        :, None
    ]
    prefix_len, suffix_len = (
        (hits * positions).max(0).astype(int) for hits in (bigrams, bigrams[::-1])
    )
    mask = prefix_len + suffix_len + 1 - limits.width >= min_words
    mask &= shared.sum(0, dtype=positions.dtype) >= limits.of_source.min_words
    shared, bigrams = shared.T[mask], bigrams.T[mask]
    score = np.zeros((len(shared), limits.width + 1))
    np.cumsum(shared - min_identity + 1e-9, axis=1, out=score[:, 1:])
    starts = np.full_like(score, np.inf)
    ends = np.full_like(score, -np.inf)
    np.copyto(
        starts[:, : reach + 1], score[:, : reach + 1], where=bigrams[:, : reach + 1]
    )
    seed_end = reach + seed_words
    np.copyto(
        ends[:, seed_end:], score[:, seed_end:], where=bigrams[:, seed_end - 2 : -1]
    )
    prefix_min = np.minimum.accumulate(starts[:, :-min_words], axis=1)
    mask[mask] = (ends[:, min_words:] >= prefix_min).any(1)
    return mask
