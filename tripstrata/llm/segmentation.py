"""Sample distinct SentencePiece segmentations and decode piece ids.

Sampling uses the Gumbel top-k trick: add Gumbel noise to the log-probability of every segmentation
and take the top k. An A* search finds them without enumerating the rest. Its agenda (a priority
queue) holds sets of paths with a common prefix, each ranked by the set's exact perturbed maximum:
a Gumbel variable located at the set's log-mass and truncated at the maximum of its parent set
(Maddison et al. 2014, "A* Sampling"; Kool et al. 2019, "Stochastic Beams and Where to Find Them").
"""

import heapq
import math
import os
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    col,
    lit,
    make_valid_utf8,
    posexplode_outer,
    xxhash64,
)

from tripstrata.llm import arrays
from tripstrata.llm.frames import (
    pack_rows,
    unpack_rows,
    use_small_batches,
    to_utf8_bytes,
)
from tripstrata.llm.lattice import Lattice, PieceTrie, Vocabulary

_DEFAULT_MODEL = "piece_bpe_32k.model"
_SAMPLE_FIELDS = {
    "piece_ids": "array<int>",
    "log_prob": "double",
    "log_inclusion": "double",
}
_LATTICE_BYTES = 1 << 20
_MIN_PROBABILITY = 1e-300


def load_vocabulary(spark: SparkSession, model_path: str | None = None) -> Vocabulary:
    """Read a SentencePiece model from any path that Spark can open.

    Defaults to `piece_bpe_32k.model` in the local directory given by `TOKENIZER_DIR`.
    """
    if model_path:
        return Vocabulary.from_model(
            bytes(spark.read.format("binaryFile").load(model_path).first().content)
        )
    with open(
        os.path.join(os.environ["TOKENIZER_DIR"], _DEFAULT_MODEL), "rb"
    ) as model_file:
        return Vocabulary.from_model(model_file.read())


def sample_segmentations(
    docs: DataFrame,
    vocabulary: Vocabulary,
    samples: int = 2,
    alpha: float = 0.5,
    seed: int = 0,
    verify: bool = False,
) -> DataFrame:
    """Draw `samples` segmentations of `text` without replacement, returning one row per sample.

    Adds `sample` (zero-based draw order), `piece_ids`, the segmentation's `log_prob`, and
    `log_inclusion`, its log inclusion probability. Weighting by the inverse of that probability
    makes sums over the samples unbiased. A smaller `alpha` gives more diverse segmentations.

    Sampling is deterministic given `seed`, `doc_id` and the text, so duplicate rows get identical
    samples. A null id is treated like any other id. A text with too few segmentations returns all
    of them; null and empty texts have a single empty one. Texts are not normalized, so
    `decode_pieces` restores them exactly. With `verify`, each sample is also decoded, and
    `round_trip` reports whether the result matches the original text.
    """
    if samples < 1:
        raise ValueError("samples must be at least 1.")
    use_small_batches(docs.sparkSession)
    fields = _SAMPLE_FIELDS | ({"round_trip": "boolean"} if verify else {})

    @arrow_udf(f"array<struct<{', '.join(map(': '.join, fields.items()))}>>")
    def draw_samples(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        trie = PieceTrie(vocabulary)
        decode_table = _build_decode_table(vocabulary)
        for texts, keys in batches:
            seeds = keys.to_numpy().view(np.uint64)
            for chunk in arrays.slices_by_size(
                pc.binary_length(texts).to_numpy(), _LATTICE_BYTES
            ):
                columns, counts = _sample_lattice(
                    Lattice(trie, texts[chunk], alpha), seeds[chunk], samples
                )
                if verify:
                    originals = texts[chunk].take(
                        np.repeat(np.arange(len(counts)), counts)
                    )
                    columns["round_trip"] = pc.equal(
                        _decode_id_lists(columns["piece_ids"], decode_table), originals
                    )
                yield _to_list_array(counts, pa.record_batch(columns).to_struct_array())

    sampled = pack_rows(
        docs,
        drawn=draw_samples(to_utf8_bytes(col("text")), xxhash64(lit(seed), "doc_id")),
    )
    exploded = sampled.select("row", posexplode_outer("drawn").alias("sample", "found"))
    return unpack_rows(exploded.select("row", "sample", "found.*"), "sample", *fields)


def decode_pieces(piece_ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode an array of piece ids to text, returning null for a null array.

    Null, control and unknown ids decode to an empty string. Invalid UTF-8 is replaced with U+FFFD.
    """
    decode_table = _build_decode_table(vocabulary)

    @arrow_udf("binary")
    def decode_ids(id_lists: pa.Array) -> pa.Array:
        return _decode_id_lists(id_lists, decode_table)

    return make_valid_utf8(decode_ids(piece_ids).cast("string"))


def _build_decode_table(vocabulary: Vocabulary) -> pa.Array:
    return pa.array([*vocabulary.spellings, b""], pa.large_binary())


def _decode_id_lists(id_lists: pa.Array, decode_table: pa.Array) -> pa.Array:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    ids = np.where((ids < 0) | (ids >= len(decode_table)), len(decode_table) - 1, ids)
    data, offsets = arrays.flatten_to_bytes(decode_table.take(ids))
    list_offsets = arrays.lengths_to_offsets(id_lists.value_lengths().fill_null(0))
    texts = arrays.to_binary_array(data, offsets[list_offsets])
    texts = pc.if_else(
        pc.starts_with(texts, " "), pc.binary_replace_slice(texts, 0, 1, b""), texts
    )
    return pc.if_else(id_lists.is_valid(), texts, None)


def _sample_lattice(
    lattice: Lattice, seeds: np.ndarray, samples: int
) -> tuple[dict, list[int]]:
    """Return the sample columns, concatenated in text order, and the sample count per text."""
    walks = [lattice.walk(arrays.mix64(seeds + np.uint64(i))) for i in range(samples)]
    results = [
        _PerturbedAStarSearch(lattice, walks, text_idx, seed).run()
        for text_idx, seed in enumerate(seeds.tolist())
    ]
    paths, *scores = zip(
        *(sample for text_samples in results for sample in text_samples)
    )
    piece_ids = _to_list_array(
        list(map(len, paths)), pa.array(lattice.piece[np.concatenate(paths)])
    )
    return dict(zip(_SAMPLE_FIELDS, (piece_ids, *map(np.array, scores)))), list(
        map(len, results)
    )


def _to_list_array(lengths: list[int], values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(
        arrays.lengths_to_offsets(lengths).astype(np.int32), values
    )


class _PerturbedAStarSearch:
    """Gumbel-perturbed A* search over the segmentations of one text.

    An agenda entry represents the paths that share a prefix and whose next edge is not in an
    exclusion list. The child that inherits an entry's maximum stays at the top of the agenda, so the
    search descends directly to a leaf along a random walk. Walks are precomputed for the whole
    batch, one per sample, and the branches off each path are pushed onto the agenda together.
    """

    def __init__(self, lattice: Lattice, walks: list[tuple], text: int, seed: int):
        self._lattice = lattice
        self._walks = walks
        self._random = np.random.default_rng(seed)
        self._first, self._end = lattice.first_segment[text : text + 2]
        self._serial = count()
        self._agenda = [
            (-self._random.gumbel(), next(self._serial), np.empty(0, np.int64), [])
        ]

    def run(self) -> list[tuple[np.ndarray, float, float]]:
        """Return the top paths, each with its log-probability and log inclusion probability."""
        results = []
        while self._agenda and len(results) < len(self._walks):
            cost, _, prefix, excluded = heapq.heappop(self._agenda)
            path = self._descend(prefix, excluded, *self._walks[len(results)])
            n_remaining = len(self._walks) - len(results)
            results.append(
                (
                    path,
                    self._add_branches(path, len(prefix), excluded, cost, n_remaining),
                )
            )
        threshold = -self._agenda[0][0] if self._agenda else -math.inf
        return [
            (path, score, _gumbel_log_survival(score, threshold))
            for path, score in results
        ]

    def _descend(
        self, prefix: np.ndarray, excluded: list, walk: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        if not excluded:
            return walk[offsets[self._first] : offsets[self._end]]
        lattice = self._lattice
        branch = []
        candidates = self._other_edges(excluded)
        while candidates:
            log_probs = np.log(lattice.chance[candidates] + _MIN_PROBABILITY)
            branch.append(candidates[self._random.gumbel(log_probs).argmax()])
            node = lattice.target[branch[-1]]
            candidates = (
                list(range(*lattice.first_edge[node : node + 2])) if node >= 0 else []
            )
        next_segment = self._first + np.count_nonzero(lattice.target[prefix] < 0) + 1
        return np.concatenate(
            [prefix, branch, walk[offsets[next_segment] : offsets[self._end]]]
        )

    def _add_branches(
        self, path: np.ndarray, prefix_len: int, excluded: list, cost: float, k: int
    ) -> float:
        """Push the top `k` branches off `path` after its prefix; return its log-probability."""
        edge_probs = self._lattice.chance[path] + _MIN_PROBABILITY
        prefix_log_probs = np.concatenate([[0.0], np.cumsum(np.log(edge_probs))])
        branch_probs = (
            np.maximum(1 - edge_probs, _MIN_PROBABILITY)
            * ~self._lattice.is_forced[path]
        )
        if excluded:
            branch_probs[prefix_len] = self._lattice.chance[
                self._other_edges([*excluded, path[prefix_len]])
            ].sum()
        steps = prefix_len + np.flatnonzero(branch_probs[prefix_len:])
        # The negative log of an exponential variable is Gumbel-distributed.
        costs = (
            np.log(self._random.standard_exponential(len(steps)) / branch_probs[steps])
            - prefix_log_probs[steps]
        )
        top_k = np.argpartition(costs, k)[:k] if len(costs) > k else slice(None)
        for step, truncated_cost in zip(steps[top_k], np.logaddexp(cost, costs[top_k])):
            branch_excluded = (
                [*excluded, path[step]] if step == prefix_len else [path[step]]
            )
            heapq.heappush(
                self._agenda,
                (truncated_cost, next(self._serial), path[:step], branch_excluded),
            )
        return prefix_log_probs[-1]

    def _other_edges(self, excluded: list) -> list[int]:
        next_node = np.searchsorted(self._lattice.first_edge, excluded[0], "right")
        return [
            e
            for e in range(*self._lattice.first_edge[next_node - 1 : next_node + 1])
            if e not in excluded
        ]


def _gumbel_log_survival(location: float, threshold: float) -> float:
    """Return the log-probability that a Gumbel variable with this `location` exceeds `threshold`."""
    margin = location - threshold
    return margin if margin < -30 else math.log(-math.expm1(-math.exp(min(margin, 30))))
