"""Generate alignment candidates among a seed's contexts, avoiding an all-pairs comparison.

An edit breaks at most two word bigrams (pairs of adjacent words), so a passage shares most of its
bigrams with its source. Even if all its frequent bigrams are assumed to match, some rare ones must
match too, and those occur in few contexts.

Most contexts share too few bigrams even with all other contexts combined. `prefilter_contexts`
drops them before the index is built.
"""

from collections.abc import Iterator

import numpy as np

from tripstrata.llm import arrays
from tripstrata.llm.contexts import NO_WORD, Limits

# A bigram is rare if at most this count or share of sources has it. The lowest usable share applies.
_RARE_COUNT = 4
_RARE_SHARES = (1 / 1024, 1 / 256, 1 / 64, 1 / 16, 1 / 4)
# A share is usable if a source must match at least this many rare bigrams, which is unlikely by chance.
_SIGNIFICANT_HITS = 3
# Batch sizes for evaluating targets and for counting hits.
_TARGETS, _HITS = 2048, 1 << 19
# Contexts per prefilter batch, sized so that the hash table fits in the CPU cache.
_PREFILTER_SIZE = 512
# Prefilter hash table sizing: minimum slots per bigram, capped by a maximum number of address bits.
_SLOTS_PER_PAIR, _MAX_SLOT_BITS = 4, 23


def prefilter_contexts(
    contexts: np.ndarray,
    group: np.ndarray,
    doc_ids: np.ndarray,
    is_target: np.ndarray,
    is_source: np.ndarray,
    limits: Limits,
) -> tuple[np.ndarray, np.ndarray]:
    """Narrow the target and source masks (see `CandidateIndex`) to rows that may share a passage.

    A target must share most of a passage's bigrams with earlier documents, and a source must share
    them with the remaining targets. Hash collisions count as matches, so they can only cause false
    positives.
    """
    is_target = is_target.copy()
    is_source = is_source.copy()
    bounds = np.append(np.flatnonzero(arrays.mark_run_starts(group)), len(group))
    for chunk in arrays.slices_by_size(np.diff(bounds), _PREFILTER_SIZE):
        rows = slice(bounds[chunk.start], bounds[chunk.stop])
        slots, n_slots = _compute_pair_slots(contexts[rows], group[rows], limits)
        is_word = contexts[rows] != NO_WORD
        is_bigram = is_word[:, 1:] & is_word[:, :-1]
        doc_rank = np.cumsum(
            arrays.mark_run_starts(doc_ids[rows]), dtype=np.min_scalar_type(len(slots))
        )
        first_seen = np.full(n_slots, len(slots), doc_rank.dtype)
        np.minimum.at(first_seen, slots.ravel(), np.repeat(doc_rank, slots.shape[1]))
        is_target[rows] = _has_enough_shared_pairs(
            (first_seen.take(slots) < doc_rank[:, None]) & is_bigram,
            is_target[rows],
            limits,
        )
        in_targets = np.zeros(n_slots, bool)
        in_targets[slots[is_target[rows]]] = True
        is_source[rows] = _has_enough_shared_pairs(
            in_targets.take(slots) & is_bigram, is_source[rows], limits.of_source
        )
    return is_target, is_source


class CandidateIndex:
    """An inverted index of bigrams over contexts sorted by `group` and then by document order.

    `is_target` marks the rows to find matches for, and `is_source` marks the rows that later rows in
    the same group can match. `unlisted` holds the targets that could align on frequent bigrams alone.
    """

    def __init__(
        self,
        contexts: np.ndarray,
        group: np.ndarray,
        is_target: np.ndarray,
        is_source: np.ndarray,
        limits: Limits,
    ):
        self._group, self._limits = group, limits
        self._in_seed = slice(limits.reach, limits.reach + limits.seed_words - 1)
        self._index(contexts, is_source)
        min_shared = _min_shared_pairs(limits)
        targets = np.flatnonzero(
            is_target & (np.count_nonzero(self._counts, axis=1) >= min_shared)
        )
        n_prior_sources = np.cumsum(is_source) - is_source
        n_prior_sources -= np.maximum.accumulate(
            n_prior_sources * arrays.mark_run_starts(group)
        )
        self._rare, self._needed = np.zeros((2, len(contexts)), np.int32)
        for share in _RARE_SHARES:
            self._rare[targets] = np.maximum(
                n_prior_sources[targets] * share, _RARE_COUNT
            )
            for start in range(0, len(targets), _TARGETS):
                batch = targets[start : start + _TARGETS]
                self._needed[batch] = self._hits_needed(batch)
            targets = targets[self._needed[targets] < _SIGNIFICANT_HITS]
        self.unlisted = targets

    def candidates(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (target, source) candidates, earliest first, skipping `unlisted` targets."""
        eligible_targets = np.flatnonzero(self._needed >= _SIGNIFICANT_HITS)
        for start in range(0, len(eligible_targets), _TARGETS):
            targets = eligible_targets[start : start + _TARGETS]
            counts = self._counts[targets]
            counts *= counts <= self._rare[targets, None]
            for chunk in arrays.slices_by_size(counts.sum(1), _HITS):
                yield self._with_enough_hits(targets[chunk], counts[chunk])

    def _index(self, contexts: np.ndarray, is_source: np.ndarray) -> None:
        """Build each bigram's posting list: earlier sources with it on the same side of the seed."""
        keys = contexts[:, 1:].astype(np.uint64)
        keys <<= 16
        keys |= contexts[:, :-1]
        keys[:, self._limits.reach :] |= 1 << 32
        keys |= self._group.astype(np.uint64)[:, None] << 33
        # Pack (bigram hash, position) into one key so that a single sort orders by both.
        shape = keys.shape
        position_mask = np.uint64((1 << keys.size.bit_length()) - 1)
        keys *= arrays.GOLDEN_GAMMA
        keys &= ~position_mask
        keys |= np.arange(keys.size, dtype=np.uint32).reshape(shape)
        is_indexable = (contexts[:, 1:] != NO_WORD) & (contexts[:, :-1] != NO_WORD)
        is_indexable[:, self._in_seed] = False
        keys = keys[is_indexable]
        keys.sort()
        positions = keys.astype(np.uint32)
        keys |= position_mask
        is_run_start = arrays.mark_run_starts(keys)
        del keys
        repeated = np.flatnonzero(~(is_run_start & np.roll(is_run_start, -1)))
        positions = positions[repeated] & np.uint32(position_mask)
        is_run_start = is_run_start[repeated]
        rows = positions // shape[1]
        in_source = is_source[rows]
        ends = np.cumsum(in_source, dtype=np.int32) - in_source
        starts = np.maximum.accumulate(ends * is_run_start)
        self._sources = rows[in_source]
        self._starts, self._counts = np.zeros((2, *shape), np.int32)
        self._starts.ravel()[positions], self._counts.ravel()[positions] = (
            starts,
            ends - starts,
        )

    def _hits_needed(self, targets: np.ndarray) -> np.ndarray:
        """Return the minimum number of intact rare bigrams in any passage around each target's seed."""
        is_rare = self._counts[targets] <= self._rare[targets, None]
        is_rare[:, self._in_seed] = False
        return _min_intact_pairs(is_rare, self._limits)

    def _with_enough_hits(
        self, targets: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        matched = np.flatnonzero(counts > 0)
        hits = np.repeat(targets << 32, counts.sum(1))
        hits |= self._sources[
            arrays.ranges(self._starts[targets].take(matched), counts.take(matched))
        ]
        hits.sort()
        # Skip the first few hits per (target, source), which removes nearly all chance matches.
        n_skipped = _SIGNIFICANT_HITS - 1
        hits, n_extra = np.unique(
            hits[n_skipped:][hits[n_skipped:] == hits[:-n_skipped]], return_counts=True
        )
        target, source = np.divmod(hits, 1 << 32)
        is_candidate = (n_extra + n_skipped >= self._needed[target]) & (
            self._group[target] == self._group[source]
        )
        return target[is_candidate], source[is_candidate]


def _compute_pair_slots(
    contexts: np.ndarray, group: np.ndarray, limits: Limits
) -> tuple[np.ndarray, int]:
    """Hash each bigram by its words, group and side of the seed; return the slots and table size."""
    bits = min((contexts.size * _SLOTS_PER_PAIR).bit_length(), _MAX_SLOT_BITS)
    keys = contexts[:, 1:].astype(np.uint32)
    keys <<= 16
    keys |= contexts[:, :-1]
    keys ^= arrays.mix64(group.astype(np.uint64)).astype(np.uint32)[:, None]
    keys[:, limits.reach :] += 1
    keys *= np.uint32(arrays.GOLDEN_GAMMA >> 32)
    keys >>= 32 - bits
    return keys.astype(np.intp), 1 << bits


def _has_enough_shared_pairs(
    is_shared: np.ndarray, row_mask: np.ndarray, limits: Limits
) -> np.ndarray:
    """Flag the rows in `row_mask` with enough shared bigrams for a passage around their seed."""
    counts = is_shared.sum(1, dtype=np.min_scalar_type(limits.width))
    has_enough = row_mask & (
        counts >= _min_shared_pairs(limits) + limits.seed_words - 1
    )
    rows = np.flatnonzero(has_enough)
    has_enough[rows] = _min_intact_pairs(~is_shared[rows], limits) <= 0
    return has_enough


def _min_shared_pairs(limits: Limits) -> int:
    """Return the minimum number of bigrams a passage shares with its source outside the seed."""
    return int(limits.min_words * (1 - limits.broken_per_word)) - limits.seed_words


def _min_intact_pairs(is_selected: np.ndarray, limits: Limits) -> np.ndarray:
    """Return the per-row minimum number of selected bigrams intact in any passage around the seed."""
    (min_words, _, seed_words), reach = limits, limits.reach
    prefix_scores = np.zeros((len(is_selected), limits.width), np.float32)
    np.cumsum(is_selected, axis=1, dtype=np.float32, out=prefix_scores[:, 1:])
    positions = np.arange(limits.width)
    prefix_scores -= (positions * limits.broken_per_word).astype(np.float32)
    ends = positions[max(reach + seed_words, min_words) - 1 :]
    max_start_scores = np.maximum.accumulate(prefix_scores[:, : reach + 1], axis=1)
    n_intact = (
        prefix_scores[:, ends]
        - max_start_scores[:, np.minimum(ends - min_words + 1, reach)]
    )
    return np.ceil(n_intact.min(1) - limits.broken_per_word - 0.01)
