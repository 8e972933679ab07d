"""Remove passages that are exact or near duplicates of text in an earlier document.

1. *Seed.* Sample each text's minimizers: long word k-mers with the lowest hash in their window.
2. *Join.* Match each seed only with its first occurrence in the corpus, so the number of matches
   grows linearly rather than quadratically with the number of duplicates.
3. *Chain.* Chain the matches between each pair of documents in order, with a gap penalty.
4. *Align.* For each document pair, fetch the distinct excerpts of the earlier document that its
   chains need. Align each chain word by word, extending outwards until the score drops. If an
   alignment nears the edge of its excerpt, fetch the full document.
5. *Search the remainder.* Compare every short k-mer that is still uncovered with each of its
   distinct earlier contexts (see `partners`), and align it with a matching document.

Long seeds rarely match by chance, while short seeds tolerate edits. The first occurrence of a long
seed may still contain only a fragment of a passage. So wherever a seed's context differs from that
of its first occurrence, the full windows around it also become seeds, which ensures that no exact
duplicate is left for step 5.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache, partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    desc_nulls_first,
    exists,
    expr,
    flatten,
    forall,
    inline,
    isnotnull,
    lit,
    size,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from tripstrata.llm import arrays, chaining
from tripstrata.llm.contexts import Limits
from tripstrata.llm.frames import (
    KEY,
    NULL_ID,
    pack_with_keys,
    select_keyed_texts,
    bloom_prefilter,
    staged,
    unpack_rows,
    use_small_batches,
    to_utf8_bytes,
)
from tripstrata.llm.matching import match_first_occurrences
from tripstrata.llm.partners import CandidateSearch
from tripstrata.llm.seeding import FLANK, LONG_SPACING, sampled_seeds, window_seeds
from tripstrata.scratch import temporary_folder

_SOURCE_KEY = ["source_id", "source_variant"]
# A chain's `matches` are flattened triples. `skipped` is its excerpt's word offset in the source.
_MATCH_FIELDS = {"matches": pa.list_(pa.int32())}
_EXCERPT_TYPE = pa.struct(
    dict.fromkeys(["byte_start", "byte_end", "skipped"], pa.int32())
    | {"chains": pa.list_(pa.struct(_MATCH_FIELDS | {"margin": pa.int32()}))}
)
_PAIR_TYPE = pa.struct(
    dict.fromkeys([*KEY, *_SOURCE_KEY], pa.int64())
    | {"excerpts": pa.list_(_EXCERPT_TYPE)}
)
_PASSAGES_TYPE = pa.list_(
    pa.struct(
        dict.fromkeys(["start", "end", "source_id"], pa.int64())
        | {"identity": pa.float64()}
    )
)
_UNFINISHED_CHAINS_TYPE = pa.list_(
    pa.struct(dict.fromkeys(_SOURCE_KEY, pa.int64()) | _MATCH_FIELDS)
)
_ALIGNMENT_RESULT_TYPE = pa.struct(
    {"passages": _PASSAGES_TYPE, "unfinished": _UNFINISHED_CHAINS_TYPE}
)
_REMOVAL_RESULT_TYPE = pa.struct(
    {"text": pa.binary(), "removed_words": pa.int64(), "passages": _PASSAGES_TYPE}
)

# Approximate bytes of text per long seed, assuming short words.
_BYTES_PER_SEED = 48


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 50, min_identity: float = 0.8, seed_words: int = 5
) -> DataFrame:
    """Remove passages from `text` that align with a document with a smaller `doc_id`.

    A passage must have at least `min_words` words and an alignment identity (fraction of matching
    words) of at least `min_identity`. It is detected from any exact match of `seed_words`
    consecutive words, and is kept if it has none. The first document containing a passage keeps it,
    and repeats within a single document are not removed.

    Adds `removed_words` and `passages`: possibly overlapping word ranges `[start, end)` of the
    original text, each with its `source_id` and `identity`. All other text is unchanged, including
    null and empty values. Rows with the same id and text are treated as one document.
    """
    if not 0 < seed_words <= min_words:
        raise ValueError("seed_words must lie between 1 and min_words.")
    spark = docs.sparkSession
    limits = Limits(min_words, min_identity, seed_words)
    use_small_batches(spark)
    texts = select_keyed_texts(docs)
    align = partial(_aligned, texts, min_words=min_words, min_identity=min_identity)
    with temporary_folder(spark) as staging_dir:
        alignments_df = align(
            _extract_excerpts(
                texts, _build_match_chains(texts, seed_words, min_words, staging_dir)
            )
        )
    unfinished_df = alignments_df.select(
        *KEY, inline("unfinished"), lit(FLANK).alias("margin")
    )
    with temporary_folder(spark) as staging_dir:
        search = CandidateSearch(
            texts, _collect_passages(alignments_df), limits, staging_dir
        )
        candidates_df = search.best()
        chains_df = unfinished_df.unionByName(_candidates_to_chains(candidates_df))
        alignments_df = alignments_df.union(align(_join_full_sources(texts, chains_df)))
        # A fingerprint collision can make a candidate fail. Retry its seed with all candidates.
        failed_df = staged(
            _filter_uncovered_seeds(candidates_df, _collect_passages(alignments_df)),
            staging_dir,
        )
        if not failed_df.isEmpty():
            retry_chains_df = _candidates_to_chains(search.every(failed_df))
            alignments_df = alignments_df.union(
                _align_per_source(texts, retry_chains_df, min_words, min_identity)
            )

    @arrow_udf(from_arrow_type(_REMOVAL_RESULT_TYPE))
    def remove_passages(texts: pa.Array, passages: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), passages.to_pylist())
        return pa.array(
            [
                text and _remove_passages(text, doc_passages)
                for text, doc_passages in pairs
            ],
            _REMOVAL_RESULT_TYPE,
        )

    maybe_matched_df, unmatched_df = (
        bloom_prefilter(pack_with_keys(docs), alignments_df.select("id"), how)
        for how in ("semi", "anti")
    )
    text = when(isnotnull("passages"), to_utf8_bytes(col("row.text")))
    deduped_df = maybe_matched_df.join(
        _collect_passages(alignments_df), KEY, "left"
    ).withColumn("cut", remove_passages(text, "passages"))
    return unpack_rows(
        deduped_df.unionByName(unmatched_df, allowMissingColumns=True),
        text=coalesce(col("cut.text").cast("string"), "row.text"),
        removed_words=coalesce("cut.removed_words", lit(0)),
        passages=coalesce(
            "cut.passages", array().cast(from_arrow_type(_PASSAGES_TYPE))
        ),
    )


def _build_match_chains(
    texts: DataFrame, seed_words: int, min_words: int, temp_dir: str
) -> DataFrame:
    """Match sampled and window seeds, then chain the matches for each document pair."""
    sample_seeds = partial(sampled_seeds, seed_words=seed_words, min_words=min_words)
    build_window_seeds = partial(window_seeds, min_words=min_words)
    match = array("word", "source_word", "words", "byte_start", "byte_end")
    total_bytes = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    with temporary_folder(texts.sparkSession) as staging_dir:
        matches_df = match_first_occurrences(
            texts, sample_seeds, total_bytes // _BYTES_PER_SEED, staging_dir
        )
        ambiguous_df = matches_df.where("differs")
        positions_df = ambiguous_df.groupBy(*KEY).agg(
            collect_set("word").alias("places")
        )
        ambiguous_texts_df = bloom_prefilter(texts, ambiguous_df.select("id")).join(
            positions_df, KEY
        )
        chains_df = (
            matches_df.unionByName(
                match_first_occurrences(
                    ambiguous_texts_df,
                    build_window_seeds,
                    ambiguous_df.count() * LONG_SPACING,
                    staging_dir,
                )
            )
            .where("id != source_id OR variant != source_variant")
            .groupBy(*KEY, *_SOURCE_KEY)
            .agg(flatten(collect_set(match)).alias("matches"))
            .mapInArrow(_group_chains_by_pair, from_arrow_type(_PAIR_TYPE))
        )
        return staged(chains_df, temp_dir)


def _group_chains_by_pair(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Emit one row per document pair, with the bounds and chains of each distinct excerpt.

    A repeated phrase produces one chain per repetition, and these chains share an excerpt.
    """
    for batch in batches:
        matches = batch["matches"].flatten().to_numpy().reshape(-1, 5)
        pair_idx = np.arange(len(batch)).repeat(
            batch["matches"].value_lengths().to_numpy() // 5
        )
        first_idx, last_idx = chaining.find_overlap_bounds(pair_idx, matches[:, :3])
        merged, rows = matches[first_idx], []
        merged[:, 2] = matches[last_idx, 0] + matches[last_idx, 2] - merged[:, 0]
        merged[:, 4] = matches[last_idx, 4]
        bounds = pairwise(
            np.searchsorted(pair_idx[first_idx], np.arange(len(batch) + 1))
        )
        for pair, pair_bounds in zip(batch.drop_columns("matches").to_pylist(), bounds):
            seeds = merged[slice(*pair_bounds)].tolist()
            byte_starts = {source_word: start for _, source_word, _, start, _ in seeds}
            byte_ends = {
                source_word + length: end for _, source_word, length, _, end in seeds
            }
            excerpts = defaultdict(list)
            for chain in chaining.build_chains(seed[:3] for seed in seeds):
                source_start = chain[0][1]
                source_end = chain[-1][1] + chain[-1][2]
                excerpt_offset = max(source_start - FLANK, 0)
                flat_matches = [value for match in chain for value in match]
                excerpts[
                    byte_starts[source_start], byte_ends[source_end], excerpt_offset
                ].append((flat_matches, FLANK))
            rows.append(
                (*pair.values(), [(*span, chains) for span, chains in excerpts.items()])
            )
        yield pa.RecordBatch.from_struct_array(pa.array(rows, _PAIR_TYPE))


def _candidates_to_chains(candidates_df: DataFrame) -> DataFrame:
    """Convert candidates to single-match chains, with no margin as only the match needs removal."""
    return candidates_df.select(*KEY, *_SOURCE_KEY, "matches", lit(0).alias("margin"))


def _filter_uncovered_seeds(
    candidates_df: DataFrame, passages_df: DataFrame
) -> DataFrame:
    """Return the seeds whose candidate match has a word not covered by any passage."""
    is_covered = forall(
        expr("sequence(matches[0], matches[0] + matches[2] - 1)"),
        lambda word_idx: exists(
            "passages",
            lambda passage: (passage["start"] <= word_idx)
            & (word_idx < passage["end"]),
        ),
    )
    uncovered_df = candidates_df.join(passages_df, KEY, "left").where(
        ~coalesce(is_covered, lit(False))
    )
    return uncovered_df.select("seed", *KEY, col("matches")[0].alias("word")).distinct()


def _prefilter_source_texts(
    texts: DataFrame, keys_df: DataFrame, text_alias: str
) -> DataFrame:
    """Bloom-filter texts by the source ids in `keys_df`, and rename their columns for the join."""
    return bloom_prefilter(texts, keys_df.select("source_id")).toDF(
        *_SOURCE_KEY, text_alias
    )


def _extract_excerpts(texts: DataFrame, pairs_df: DataFrame) -> DataFrame:
    """Extract each source excerpt with its chains. `goes_on` is true if more text follows it."""
    joined_df = pairs_df.join(
        _prefilter_source_texts(texts, pairs_df, "text"), _SOURCE_KEY
    )
    return joined_df.select(*KEY, *_SOURCE_KEY, "text", inline("excerpts")).select(
        *KEY,
        *_SOURCE_KEY,
        "chains",
        "skipped",
        expr("byte_end < length(text) AS goes_on"),
        expr("substring(text, byte_start + 1, byte_end - byte_start) AS excerpt"),
    )


def _join_full_sources(
    texts: DataFrame, chains_df: DataFrame, *extra_keys: Column
) -> DataFrame:
    """Collect sorted chains per document pair and `extra_keys`, with the full source as excerpt."""
    chain = struct(*chains_df.drop(*KEY, *_SOURCE_KEY).columns)
    return (
        chains_df.groupBy(*KEY, *_SOURCE_KEY, *extra_keys)
        .agg(sort_array(collect_set(chain)).alias("chains"))
        .withColumns({"skipped": lit(0), "goes_on": lit(False)})
        .join(_prefilter_source_texts(texts, chains_df, "excerpt"), _SOURCE_KEY)
    )


def _aligned(
    texts: DataFrame, excerpts: DataFrame, min_words: int, min_identity: float
) -> DataFrame:
    """Align each document with its excerpts, returning its `passages` and `unfinished` chains."""

    @arrow_udf(from_arrow_type(_ALIGNMENT_RESULT_TYPE))
    def align(texts: pa.Array, sources: pa.Array) -> pa.Array:
        pairs = zip(
            texts.to_pylist(), map(_sort_chains_longest_first, sources.to_pylist())
        )
        return pa.array(
            [_align_chains(*pair, min_words, min_identity) for pair in pairs],
            _ALIGNMENT_RESULT_TYPE,
        )

    source = struct(*excerpts.drop(*KEY).columns)
    sources_df = excerpts.groupBy(*KEY).agg(collect_set(source).alias("sources"))
    with temporary_folder(texts.sparkSession) as staging_dir:
        sources_df = staged(sources_df, staging_dir)
        joined_df = bloom_prefilter(texts, sources_df.select("id")).join(
            sources_df, KEY
        )
        return staged(
            joined_df.withColumn("found", align("text", "sources")).select(
                *KEY, "found.*"
            )
        )


def _align_per_source(
    texts: DataFrame, chains_df: DataFrame, min_words: int, min_identity: float
) -> DataFrame:
    """Align single-match chains like `_aligned`, streaming sources that may not fit in one row."""
    result_type = pa.struct(
        [*((name, pa.int64()) for name in KEY), *_ALIGNMENT_RESULT_TYPE]
    )

    def align(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for _, group in groupby(rows, itemgetter(*KEY)):
            target, sources = next(group), (row for row in group if row["text"] is None)
            chains = (
                source | chain for source in sources for chain in source["chains"]
            )
            result = _align_chains(target["text"], chains, min_words, min_identity)
            yield pa.RecordBatch.from_struct_array(
                pa.array([target | result], result_type)
            )

    sources_df = _join_full_sources(texts, chains_df, col("matches")[2].alias("run"))
    targets_df = bloom_prefilter(texts, chains_df.select("id")).join(
        chains_df.select(*KEY).distinct(), KEY
    )
    with temporary_folder(texts.sparkSession) as staging_dir:
        return staged(
            staged(targets_df, staging_dir)
            .unionByName(sources_df, allowMissingColumns=True)
            .repartition(*KEY)
            .sortWithinPartitions(*KEY, desc_nulls_first("run"), *_SOURCE_KEY)
            .mapInArrow(align, from_arrow_type(result_type))
        )


def _collect_passages(alignments_df: DataFrame) -> DataFrame:
    """Collect non-empty `passages` into one row per document. Searches may report duplicates."""
    by_doc = alignments_df.where(size("passages") > 0).groupBy(*KEY)
    return by_doc.agg(flatten(collect_set("passages")).alias("passages"))


def _sort_chains_longest_first(sources: list[dict]) -> list[dict]:
    """Return a document's chains, longest first, each merged with the fields of its source."""
    chains = [source | chain for source in sources for chain in source["chains"]]
    tiebreaker = itemgetter(*_SOURCE_KEY, "matches", "margin")
    return sorted(
        chains, key=lambda chain: (-sum(chain["matches"][2::3]), tiebreaker(chain))
    )


def _align_chains(
    text: bytes, chains: Iterable[dict], min_words: int, min_identity: float
) -> dict:
    """Align a document's chains in order, and record those that may extend past their excerpt.

    A chain is skipped if its span, plus `margin` words on either side, is already removed.
    """
    words, passages, unfinished = text.split(), [], []
    is_removed = np.zeros(len(words), bool)
    get_chain_fields = itemgetter(*_SOURCE_KEY, "matches")
    cached_split = lru_cache(8)(bytes.split)
    for chain in chains:
        triples = zip(*(chain["matches"][field::3] for field in range(3)))
        matches = [
            (word, source_word - chain["skipped"], length)
            for word, source_word, length in triples
        ]
        chain_start = matches[0][0]
        chain_end = matches[-1][0] + matches[-1][2]
        if is_removed[
            max(chain_start - chain["margin"], 0) : chain_end + chain["margin"]
        ].all():
            continue
        excerpt_words = cached_split(chain["excerpt"])
        runs = chaining.align(matches, words, excerpt_words, FLANK)
        source_id = None if chain["source_id"] == NULL_ID else chain["source_id"]
        for start, end, identity in chaining.find_passages(
            runs, min_words, min_identity
        ):
            if not is_removed[start:end].all():
                is_removed[start:end] = True
                passages.append((start, end, source_id, identity))
        if runs and (
            (chain["skipped"] and runs[0][1] < FLANK // 2)
            or (
                chain["goes_on"] and len(excerpt_words) - sum(runs[-1][1:]) < FLANK // 2
            )
        ):
            unfinished.append(get_chain_fields(chain))
    return {"passages": passages, "unfinished": [] if is_removed.all() else unfinished}


def _remove_passages(text: bytes, passages: list[dict]) -> dict:
    """Remove the passages from `text`, and report those not already covered by longer ones."""

    def sort_key(passage: dict) -> tuple:
        start, end, source_id, identity = passage.values()
        return (
            start - end,
            start,
            -identity,
            NULL_ID if source_id is None else source_id,
        )

    data = np.frombuffer(text, np.uint8)
    starts, _ = arrays.find_word_bounds(data, np.array([0, len(data)]))
    is_removed = np.zeros(len(starts), bool)
    removed_passages = []
    for passage in sorted(passages, key=sort_key):
        if not is_removed[passage["start"] : passage["end"]].all():
            is_removed[passage["start"] : passage["end"]] = True
            removed_passages.append(passage)
    removed_passages.sort(key=itemgetter("start", "end"))
    # Remove each word together with its trailing whitespace.
    keep_mask = np.repeat(
        np.append(True, ~is_removed), np.diff(starts, prepend=0, append=len(data))
    )
    return {
        "text": data[keep_mask].tobytes(),
        "removed_words": is_removed.sum(),
        "passages": removed_passages,
    }
