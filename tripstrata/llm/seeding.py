"""Select the word k-mers used as seeds for passage matching.

Each seed row holds the seed hash, the document key, the start position (`word`), the length
(`words`) and the byte range including flanks. Long seeds also have a `context`: a hash of all the
words in the passage-length windows that contain the seed.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tripstrata.llm import arrays
from tripstrata.llm.frames import KEY

# Alignment lookahead in words, large enough to span the widest gap allowed in a passage.
FLANK = 64

# Minimizer window size: one seed is selected per window of this many consecutive long k-mers.
LONG_SPACING = 20


def sampled_seeds(
    batches: Iterable[pa.RecordBatch], seed_words: int, min_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield the long seeds of each `text`. Every window of `min_words` words contains one."""
    long_seed_words = max(min_words - LONG_SPACING + 1, seed_words)
    for batch in batches:
        yield _TextBatch(batch).minimizers(
            long_seed_words, min_words - long_seed_words + 1
        )


def window_seeds(
    batches: Iterable[pa.RecordBatch], min_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield a seed for each `min_words`-word window around the long seeds starting at `places`."""
    for batch in batches:
        texts = _TextBatch(batch)
        doc_starts = texts.first_words[
            pc.list_parent_indices(batch["places"]).to_numpy()
        ]
        seed_offsets = batch["places"].flatten().to_numpy()
        counts = np.minimum(seed_offsets + 1, LONG_SPACING)
        starts = np.unique(
            arrays.ranges(doc_starts + seed_offsets + 1 - counts, counts)
        )
        windows = arrays.window_hashes(texts.hashes, min_words)
        yield texts.seeds(
            windows, starts[texts.room[starts] >= min_words], min_words, LONG_SPACING
        )


class _TextBatch:
    """A batch of tokenized texts. `room` is the number of words left in the text at each position."""

    def __init__(self, batch: pa.RecordBatch):
        data, self._offsets = arrays.flatten_to_bytes(batch["text"])
        self._batch = batch
        self._starts, self._ends = arrays.find_word_bounds(data, self._offsets)
        self.hashes = arrays.hash_words(data, self._starts, self._ends)
        self.first_words = np.searchsorted(self._starts, self._offsets)
        text_ends = np.repeat(self.first_words[1:], np.diff(self.first_words))
        self.room = text_ends - np.arange(len(self.hashes))

    def minimizers(self, k: int, spacing: int) -> pa.RecordBatch:
        """Return the minimum-hash k-mers of each window of `spacing` k-mers within a single text."""
        kmers = arrays.window_hashes(self.hashes, k)
        span = k + spacing - 1

        def mask_and_pad(window_values: np.ndarray) -> np.ndarray:
            padded = np.zeros(len(kmers) + spacing - 1, np.uint64)
            fits_in_text = self.room[: len(window_values)] >= span
            padded[spacing - 1 :][: len(window_values)] = window_values * fits_in_text
            return padded

        minima = mask_and_pad(arrays.window_minima(kmers, spacing))
        starts = np.flatnonzero(kmers == ~arrays.window_minima(~minima, spacing))
        return self.seeds(kmers, starts, k, spacing, around=spacing - 1)

    def seeds(
        self,
        kmers: np.ndarray,
        starts: np.ndarray,
        k: int,
        spacing: int,
        around: int = 0,
    ) -> pa.RecordBatch:
        """Build seed rows for the k-mers at `starts`, with `around` words of context on each side."""
        doc_idx = np.searchsorted(self.first_words, starts, "right") - 1
        # Repetitive text yields runs of identical k-mers. Keep one per `spacing` words and the last.
        keep = arrays.mark_run_starts(
            kmers[starts], doc_idx, (starts - self.first_words[doc_idx]) // spacing
        )
        keep |= np.roll(
            arrays.mark_run_starts(kmers[starts], doc_idx)
            | (np.diff(starts, prepend=0) > spacing),
            -1,
        )
        starts, doc_idx = starts[keep], doc_idx[keep]
        doc_start = self.first_words[doc_idx]
        doc_end = self.first_words[doc_idx + 1]
        byte_offset = self._offsets[doc_idx]
        span_columns = {
            "word": starts - doc_start,
            "words": np.full(len(starts), k),
            "byte_start": self._starts[np.maximum(starts - FLANK, doc_start)]
            - byte_offset,
            "byte_end": self._ends[np.minimum(starts + k + FLANK, doc_end) - 1]
            - byte_offset,
        }
        context = np.zeros(len(starts), np.uint64)
        for shift in (*range(-around, 0, k), *range(around, 0, -k)):
            shifted = np.clip(starts + shift, doc_start, doc_end - k)
            context = arrays.mix64(
                context + kmers[shifted] + (shifted - starts).astype(np.uint64)
            )
        return pa.record_batch(
            {"seed": kmers[starts].view(np.int64)}
            | {name: self._batch[name].take(doc_idx) for name in KEY}
            | {name: values.astype(np.int32) for name, values in span_columns.items()}
            | {"context": context.view(np.int64)}
        )
