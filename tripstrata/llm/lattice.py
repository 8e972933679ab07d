"""Build and sample the lattice of all segmentations of texts under a SentencePiece vocabulary."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from tripstrata.llm import arrays

_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"


@dataclass(frozen=True)
class Vocabulary:
    """Piece bytes and log-probabilities indexed by id, plus the 256 byte-fallback ids."""

    spellings: list[bytes]
    log_probs: np.ndarray
    byte_ids: np.ndarray

    @classmethod
    def from_model(cls, model: bytes) -> "Vocabulary":
        """Load a serialized SentencePiece model, which must have byte fallback enabled.

        Unigram scores are log-probabilities. BPE scores are only merge ranks, so BPE pieces are
        assigned probabilities using Zipf's law.
        """
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(processor.vocab_size())
        byte_ids = [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        if not all(map(processor.is_byte, byte_ids)):
            raise ValueError("Only a model with byte fallback can spell every text.")
        pieces = [
            processor.id_to_piece(id_).replace(_SPACE_MARK, " ").encode() for id_ in ids
        ]
        for id_ in ids:
            if (
                processor.is_control(id_)
                or processor.is_unknown(id_)
                or processor.is_unused(id_)
            ):
                pieces[id_] = b""
        for byte, id_ in enumerate(byte_ids):
            pieces[id_] = bytes([byte])
        scores = np.array([processor.get_score(id_) for id_ in ids])
        if np.array_equal(scores, np.round(scores)):
            weights = 1 / (1 + np.argsort(np.argsort(-scores, kind="stable")))
            scores = np.log(weights / weights.sum())
        return cls(pieces, scores, np.array(byte_ids, np.int32))


class PieceTrie:
    """A vocabulary trie with prefix search vectorized across all positions of a text."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        fallback_ids = set(vocabulary.byte_ids.tolist())
        piece_ids = {
            s: id_
            for id_, s in enumerate(vocabulary.spellings)
            if s and id_ not in fallback_ids
        }
        prefixes = sorted(
            {piece[:end] for piece in piece_ids for end in range(len(piece) + 1)}
        )
        states = {prefix: state for state, prefix in enumerate(prefixes)}
        self._piece_at = np.array(
            [piece_ids.get(prefix, -1) for prefix in prefixes], np.int32
        )
        self._next = np.zeros(256 * len(states), np.min_scalar_type(len(states)))
        self._next[[256 * states[p[:-1]] + p[-1] for p in prefixes[1:]]] = range(
            1, len(states)
        )
        self._joinable = np.zeros(256 * 256, bool)
        self._joinable[[256 * p[-2] + p[-1] for p in prefixes if len(p) > 1]] = True

    def segment_bounds(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return text boundaries and all offsets between bytes that are adjacent in no piece."""
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._joinable[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def find(
        self, data: np.ndarray, positions: np.ndarray, max_lengths: np.ndarray
    ) -> tuple:
        """Find the pieces of at most `max_lengths` bytes that start at each position.

        Return list offsets, piece ids and lengths. Unmatched positions get their byte-fallback id.
        """
        counts = np.zeros(len(positions), np.int64)
        matches = []
        indices = np.arange(len(positions))
        states = np.zeros(len(positions), np.int64)
        while len(indices):
            next_bytes = data[positions[indices] + len(matches)]
            states = self._next[states << 8 | next_bytes].astype(np.int64)
            piece_ids = self._piece_at[states]
            hits = np.flatnonzero(piece_ids >= 0)
            hit_indices = indices[hits]
            ranks = counts[hit_indices]
            counts[hit_indices] = ranks + 1
            matches.append((hit_indices, ranks, piece_ids[hits]))
            active = np.flatnonzero(
                (states > 0) & (max_lengths[indices] > len(matches))
            )
            indices, states = indices[active], states[active]
        offsets = arrays.lengths_to_offsets(np.maximum(counts, 1))
        ids = np.empty(offsets[-1], np.int32)
        lengths = np.ones(offsets[-1], np.int32)
        ids[offsets[:-1]] = self.vocabulary.byte_ids[data[positions]]
        for length, (hit_indices, ranks, piece_ids) in enumerate(matches, 1):
            slots = offsets[hit_indices] + ranks
            ids[slots], lengths[slots] = piece_ids, length
        return offsets, ids, lengths


class Lattice:
    """All segmentations of a batch of texts, weighted by their probability to the power `alpha`.

    Texts are split into *segments* (mostly words) that no piece crosses, and identical segments
    share nodes. The edges of node `n` are `first_edge[n]` up to `first_edge[n + 1]`. Each edge has
    a `piece`, a `target` node (-1 at the end of a segment) and a transition probability, `chance`:
    the fraction of the total path weight from its node that passes through that edge.
    """

    def __init__(self, trie: PieceTrie, texts: pa.Array, alpha: float):
        data, offsets = arrays.flatten_to_bytes(texts)
        # Add SentencePiece's dummy prefix space so the first word is tokenized like any other.
        non_empty = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][non_empty], ord(" "))
        offsets = offsets + arrays.lengths_to_offsets(non_empty)
        bounds = trie.segment_bounds(data, offsets)
        segments = pc.dictionary_encode(arrays.to_binary_array(data, bounds))
        self.first_segment = np.searchsorted(bounds, offsets)
        self.entry = self._build(trie, segments.dictionary, alpha)[
            segments.indices.to_numpy()
        ]

    def _build(self, trie: PieceTrie, segments: pa.Array, alpha: float) -> np.ndarray:
        """Build nodes ordered by distance to the segment end; return each segment's start node."""
        data, offsets = arrays.flatten_to_bytes(segments)
        remaining = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data))
        positions = np.argsort(
            remaining.astype(np.min_scalar_type(remaining.max(initial=0))),
            kind="stable",
        )
        remaining = remaining[positions]
        node_ids = np.empty(len(data) + 1, np.int32)
        node_ids[positions] = np.arange(len(data))
        start_nodes = node_ids[offsets[:-1]]
        node_ids[offsets] = -1
        self.first_edge, self.piece, lengths = trie.find(data, positions, remaining)
        degrees = np.diff(self.first_edge)
        self.target = node_ids[np.repeat(positions, degrees) + lengths]
        self.is_last = np.zeros(len(self.piece), bool)
        self.is_last[self.first_edge[1:] - 1] = True
        self.is_forced = np.repeat(degrees == 1, degrees)
        self.chance = np.empty(len(self.piece))
        weights = alpha * trie.vocabulary.log_probs
        log_backward = np.zeros(len(data) + 1)
        levels = [
            *np.flatnonzero(arrays.mark_run_starts(remaining)).tolist(),
            len(remaining),
        ]
        for nodes in map(slice, levels, levels[1:]):
            edges = slice(self.first_edge[nodes.start], self.first_edge[nodes.stop])
            scores = weights[self.piece[edges]] + log_backward[self.target[edges]]
            sources = np.repeat(np.arange(nodes.stop - nodes.start), degrees[nodes])
            max_scores = np.full(nodes.stop - nodes.start, -np.inf)
            np.maximum.at(max_scores, sources, scores)
            exp_scores = np.exp(scores - max_scores[sources])
            totals = np.bincount(sources, exp_scores)
            log_backward[nodes], self.chance[edges] = (
                max_scores + np.log(totals),
                exp_scores / totals[sources],
            )
        return start_nodes

    def walk(self, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sample a path through each segment; return the edges in text order and segment offsets.

        A text's paths depend only on its seed, not on the other texts in the batch.
        """
        counts = np.diff(self.first_segment)
        segment_indices = arrays.ranges(np.zeros_like(counts), counts).astype(np.uint64)
        rng_states = arrays.mix64(
            np.repeat(seeds, counts) + segment_indices * arrays.GOLDEN_GAMMA
        )
        segments = np.arange(len(self.entry))
        nodes = self.entry
        steps = []
        lengths = np.zeros(len(self.entry), np.int64)
        while len(segments):
            rng_states += arrays.GOLDEN_GAMMA
            edges = self._choose(
                nodes, (arrays.mix64(rng_states) >> 11).view(np.int64) * 2.0**-53
            )
            steps.append((segments, edges))
            lengths[segments], nodes = len(steps), self.target[edges]
            active = np.flatnonzero(nodes >= 0)
            segments = segments[active]
            nodes = nodes[active]
            rng_states = rng_states[active]
        offsets = arrays.lengths_to_offsets(lengths)
        path = np.empty(offsets[-1], np.int64)
        for step, (segments, edges) in enumerate(steps):
            path[offsets[segments] + step] = edges
        return path, offsets

    def _choose(self, nodes: np.ndarray, uniform: np.ndarray) -> np.ndarray:
        """Sample an edge per node by inverse CDF, starting at the longest (most likely) piece."""
        edges = self.first_edge[nodes + 1] - 1
        pending, candidates = np.arange(len(nodes)), edges
        while len(pending):
            uniform = uniform - self.chance[candidates]
            active = np.flatnonzero((uniform >= 0) & ~self.is_last[candidates - 1])
            pending = pending[active]
            candidates = candidates[active] - 1
            uniform = uniform[active]
            edges[pending] = candidates
        return edges
