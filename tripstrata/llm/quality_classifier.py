"""A k-nearest-neighbours (k-NN) document quality classifier.

Each text is represented as a bag of terms: words hashed into a fixed number of bins, word shapes,
and repetition features. Latent semantic analysis (LSA) reduces the labelled texts to
low-dimensional vectors, which are broadcast and compared with every document in blocks.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from tripstrata.llm import arrays
from tripstrata.llm.frames import get_labelled_texts, use_small_batches, to_utf8_bytes

# A word's shape is the class of its first and last byte. Unlisted bytes are treated as letters.
_BYTE_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".,:;?'\"()-",
    b"!#$%&*+/<=>@[\\]^_`{|}~",
)
_NUM_BYTE_CLASSES = len(_BYTE_CLASSES) + 1
_BYTE_TO_CLASS = np.array(
    [
        sum(n for n, members in enumerate(_BYTE_CLASSES, 1) if byte in members)
        for byte in range(256)
    ]
)
_WORD_BINS = 512
# Term index layout: word bins, word shapes, consecutive repeated word, repeated phrase.
_REPEATED_WORD_INDEX = _WORD_BINS + _NUM_BYTE_CLASSES**2
_REPEATED_PHRASE_INDEX = _REPEATED_WORD_INDEX + 1
_NUM_TERMS = _REPEATED_PHRASE_INDEX + 1
_REPEATED_PHRASE_WORDS = 4
# Down-weight word features: they capture topic, which is a weaker quality signal than form.
_WORD_WEIGHT = 0.5

_BLOCK_ROWS = 256


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    neighbours: int = 9,
    dimensions: int = 32,
    max_examples: int = 8192,
    temperature: float = 0.02,
) -> DataFrame:
    """Add `score`, the weighted fraction of label 1 among the `neighbours` nearest labelled texts.

    `labels` has `doc_id` and `label` columns. The model uses at most `max_examples` labelled
    documents, which bounds both training cost and broadcast size. Each neighbour is weighted by
    exp(cosine / temperature), and ties with the k-th neighbour are included. Features come from
    `text` only. Null or empty texts get the mean label. With no usable labels, every score is 0.5.
    """
    use_small_batches(docs.sparkSession)
    model = docs.sparkSession.sparkContext.broadcast(
        _fit(docs, labels, dimensions, max_examples)
    )

    @arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        basis, train_vectors, train_labels = model.value
        for texts in _split_into_blocks(batches):
            similarities = (
                _normalize_rows(term_weights(texts) @ basis) @ train_vectors.T
            )
            yield pa.array(
                weighted_votes(similarities, train_labels, neighbours, temperature)
            )

    return docs.withColumn("score", score(to_utf8_bytes(col("text"))))


def term_weights(texts: pa.Array) -> np.ndarray:
    """Return an L2-normalized row of square-root term counts per text, or zeros if it is empty."""
    data, offsets = arrays.flatten_to_bytes(texts)
    starts, ends = arrays.find_word_bounds(data, offsets)
    word_hashes = arrays.hash_words(data, starts, ends)
    text_idx = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(starts, offsets))
    )
    bins = ((word_hashes >> 32) % _WORD_BINS).view(np.int64)
    shapes = (
        _WORD_BINS
        + _BYTE_TO_CLASS[data[starts]] * _NUM_BYTE_CLASSES
        + _BYTE_TO_CLASS[data[ends - 1]]
    )
    flat_indices = [
        text_idx * _NUM_TERMS + bins,
        text_idx * _NUM_TERMS + shapes,
        text_idx[~arrays.mark_run_starts(word_hashes, text_idx)] * _NUM_TERMS
        + _REPEATED_WORD_INDEX,
        _find_repeated_phrases(word_hashes, text_idx) * _NUM_TERMS
        + _REPEATED_PHRASE_INDEX,
    ]
    counts = np.bincount(
        np.concatenate(flat_indices), minlength=len(texts) * _NUM_TERMS
    )
    weights = np.sqrt(counts.reshape(len(texts), _NUM_TERMS))
    weights[:, :_WORD_BINS] *= _WORD_WEIGHT
    return _normalize_rows(weights)


def weighted_votes(
    similarities: np.ndarray, labels: np.ndarray, neighbours: int, temperature: float
) -> np.ndarray:
    """Return the nearest neighbours' weighted mean label for each row of cosine similarities."""
    if not len(labels):
        return np.full(len(similarities), 0.5)
    kth = -min(neighbours, len(labels))
    # Allow for floating-point error in the dot products so that identical vectors still tie.
    cutoff = np.partition(similarities, kth, axis=1)[:, kth, None] - 1e-12
    rows, columns = np.divmod(np.flatnonzero(similarities >= cutoff), len(labels))
    weights = np.exp(
        (similarities[rows, columns] - similarities.max(axis=1)[rows]) / temperature
    )
    return np.bincount(rows, weights * labels[columns]) / np.bincount(rows, weights)


def _fit(
    docs: DataFrame, labels: DataFrame, dimensions: int, max_examples: int
) -> tuple:
    """Return the LSA basis, the training examples as unit vectors in it, and their labels."""

    @arrow_udf("binary")
    def vectorize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in _split_into_blocks(batches):
            yield pa.array(
                map(bytes, term_weights(texts).astype(np.float32)), pa.binary()
            )

    examples = get_labelled_texts(docs, labels, max_examples)
    table = (
        examples.withColumn("text", vectorize(to_utf8_bytes(col("text"))))
        .toArrow()
        .sort_by("doc_id")
    )
    weights = np.frombuffer(b"".join(table["text"].to_pylist()), np.float32).reshape(
        -1, _NUM_TERMS
    )
    has_terms = weights.any(axis=1)
    weights = weights[has_terms].astype(np.float64)
    _, eigenvectors = np.linalg.eigh(weights.T @ weights)
    basis = eigenvectors[:, ::-1][:, : min(dimensions, len(weights))].copy()
    return basis, _normalize_rows(weights @ basis), table["label"].to_numpy()[has_terms]


def _find_repeated_phrases(word_hashes: np.ndarray, text_idx: np.ndarray) -> np.ndarray:
    """Return the text index of each phrase that repeats an earlier one in the same text."""
    phrase_hashes = arrays.window_hashes(word_hashes, _REPEATED_PHRASE_WORDS)
    start_text = text_idx[: len(phrase_hashes)]
    keys = np.sort(
        (start_text << 44 | (phrase_hashes >> 20).view(np.int64))[
            start_text == text_idx[_REPEATED_PHRASE_WORDS - 1 :]
        ]
    )
    return keys[~arrays.mark_run_starts(keys)] >> 44


def _split_into_blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        for start in range(0, len(texts), _BLOCK_ROWS):
            yield texts[start : start + _BLOCK_ROWS]


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-300)
