"""Tests for passage deduplication: optimal chains, valid alignments and removing only duplicates."""

import random
from functools import partial
from itertools import combinations, pairwise
from unittest import mock

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from numpy.lib.stride_tricks import sliding_window_view

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    preserves_conflicting_columns,
    prose,
    read_sample_table,
    with_conflicting_columns,
    generate_words,
)
from tests.support import collect_dicts
from tripstrata.llm import (
    arrays,
    chaining,
    frames,
    matching,
    partners,
    passage_dedup,
    queries,
)
from tripstrata.llm.contexts import FIRST_MARK, Limits, ContextSearch
from tripstrata.llm.extension import extend_seed_matches
from tripstrata.llm.passage_dedup import remove_repeated_passages
from tripstrata.llm.seeding import sampled_seeds
from tripstrata.llm.shortlist import CandidateIndex, prefilter_contexts
from tripstrata.scratch import temporary_folder

MATCHES = st.lists(
    st.tuples(st.integers(0, 150), st.integers(0, 150), st.integers(1, 30)), max_size=20
)


def run_passage_dedup(spark, texts):
    rows = collect_dicts(
        remove_repeated_passages(make_documents_df(spark, texts).repartition(3))
    )
    return sorted(rows, key=lambda row: row["doc_id"])


def wrap_in_unique_text(seed, passage):
    """Surround a passage with delimiter words and filler text unique to the seed."""
    return " ".join(
        [
            *generate_words(f"{seed} head", 39),
            f"<{seed}",
            *passage,
            f"{seed}>",
            *generate_words(seed, 40),
        ]
    )


def replace_words(passage, positions, prefix):
    """Replace the words at the given positions with unique tokens that start with `prefix`."""
    return [
        f"{prefix}-{pos}" if pos in positions else word
        for pos, word in enumerate(passage)
    ]


def brute_force_seed_positions(target, earlier_copies):
    """Return positions covered by 5-word exact matches in passages shared with an earlier copy."""
    is_match = np.array(earlier_copies).reshape(-1, len(target)) == np.array(target)
    positions = set()
    for start, end in combinations(range(len(target) + 1), 2):
        if end - start >= 50:
            window = is_match[:, start:end]
            stays_positive = [
                (np.cumsum(2 * scan - 1, axis=1) > 0).all(1)
                for scan in (window, window[:, ::-1])
            ]
            similar_windows = window[
                (window.mean(1) >= 0.8) & stays_positive[0] & stays_positive[1]
            ]
            for pos in np.flatnonzero(
                sliding_window_view(similar_windows, 5, axis=1).all(2).any(0)
            ):
                positions.update(range(start + pos, start + pos + 5))
    return positions


@given(MATCHES)
def test_chain_scores_match_brute_force(matches):
    matches, expected = sorted(matches), []
    for x, y, length in matches:
        gains = [
            score - 0.05 * (x - a - n + y - b - n)
            for (a, b, n), score in zip(matches, expected)
            if a + n <= x and b + n <= y
        ]
        expected.append(length + max([0, *gains]))
    assert chaining.score_chains(matches)[0] == pytest.approx(expected)


@given(MATCHES, st.integers())
def test_alignment_pairs_equal_words_in_order_despite_false_positive_seeds(
    matches, seed
):
    target, source = (random.Random(seed + n).choices("abc", k=180) for n in range(2))
    for chain in chaining.build_chains(matches):
        runs = chaining.align(chain, target, source, 32)
        assert all(n > 0 and target[x : x + n] == source[y : y + n] for x, y, n in runs)
        assert all(x + n <= a and y + n <= b for (x, y, n), (a, b, _) in pairwise(runs))


def test_removes_exact_and_edited_passages_but_keeps_short_or_dissimilar_ones(
    without_broadcasts,
):
    passage = generate_words("passage", 150)
    edited = [
        *passage[:30],
        "new",
        *passage[30:60],
        *passage[63:100],
        "x",
        "y",
        *passage[101:],
    ]
    dissimilar = [
        word if pos % 10 < 6 else f"other{pos}" for pos, word in enumerate(passage)
    ]
    variants = [passage, passage, edited, passage[20:70], passage[20:69], dissimilar]
    texts = [wrap_in_unique_text(n, variant) for n, variant in enumerate(variants)]
    rows = run_passage_dedup(without_broadcasts, texts)
    assert [row["removed_words"] for row in rows] == [0, 150, len(edited), 50, 0, 0]
    assert [row["text"] for row in rows] == [
        texts[0],
        *(wrap_in_unique_text(n, []) for n in (1, 2, 3)),
        *texts[4:],
    ]
    assert rows[1]["passages"] == [
        {"start": 40, "end": 190, "source_id": 0, "identity": 1.0}
    ]


def test_handles_reordered_repeated_and_concatenated_passages(spark):
    first, second, third = (
        generate_words(name, 60) for name in ("first", "second", "third")
    )
    unique_words = [f"novel{n}" for n in range(30)]
    variants = [first + second, second + first + second, first + unique_words + second]
    variants += [third[:35], third[25:], third, third, *[first] * 200]
    rows = run_passage_dedup(
        spark, [wrap_in_unique_text(n, variant) for n, variant in enumerate(variants)]
    )
    assert [row["removed_words"] for row in rows] == [
        0,
        180,
        120,
        0,
        0,
        0,
        60,
        *[60] * 200,
    ]
    assert rows[2]["text"] == wrap_in_unique_text(2, unique_words)


def test_detects_duplicate_passage_despite_earlier_partial_matches(spark):
    passages = [*(generate_words(f"whole {n}", 50) for n in range(8)), ["again"] * 50]
    variants = [
        part
        for passage in passages
        for part in (passage[:49], passage[1:], passage, passage)
    ]
    rows = run_passage_dedup(
        spark, [wrap_in_unique_text(n, variant) for n, variant in enumerate(variants)]
    )
    assert [row["removed_words"] for row in rows] == [0, 0, 0, 50] * len(passages)


def test_alignment_extends_far_beyond_seeds(spark):
    passage = generate_words("long passage", 700)
    edited = [
        f"other{pos}" if pos % 5 == 2 and not 320 <= pos < 380 else word
        for pos, word in enumerate(passage)
    ]
    rows = run_passage_dedup(
        spark, [wrap_in_unique_text(0, passage), wrap_in_unique_text(1, edited)]
    )
    assert [(span["start"], span["end"]) for span in rows[1]["passages"]] == [(40, 740)]


def test_finds_passage_within_low_identity_alignment():
    runs = [(0, 0, 25), (30, 30, 25), *((pos, pos, 3) for pos in range(57, 200, 5))]
    assert next(chaining.find_passages(runs, 50, 0.8)) == (0, 85, 0.8)


def test_detects_passage_from_single_seed_at_any_position(spark):
    variants = []
    for unedited_pos in range(2, 60, 5):
        passage = generate_words(f"one seed {unedited_pos}", 60)
        variants += [
            passage,
            replace_words(passage, set(range(2, 60, 5)) - {unedited_pos}, unedited_pos),
        ]
    rows = run_passage_dedup(
        spark, [wrap_in_unique_text(n, variant) for n, variant in enumerate(variants)]
    )
    assert [row["removed_words"] for row in rows] == [0, 60] * 12


@pytest.mark.parametrize("in_pieces", [False, True])
def test_removes_all_brute_force_matches_from_near_duplicates(
    spark, monkeypatch, in_pieces
):
    if in_pieces:
        monkeypatch.setattr(partners, "_MIN_TURN_BYTES", 400_000)
    passage = [f"template{pos}" for pos in range(60)]
    rng = random.Random(1)
    copies = [replace_words(passage, rng.sample(range(60), 7), n) for n in range(300)]
    rows = run_passage_dedup(
        spark, [wrap_in_unique_text(n, copy) for n, copy in enumerate(copies)]
    )
    expected = [
        set(),
        *(
            brute_force_seed_positions(copies[n], copies[:n])
            for n in range(1, len(copies))
        ),
    ]
    assert sum(map(bool, expected)) > 280 and not rows[0]["passages"]
    for row, positions in zip(rows, expected):
        assert positions <= {
            pos - 40 for p in row["passages"] for pos in range(p["start"], p["end"])
        }


def test_skewed_seed_is_partitioned_into_bounded_blocks():
    count = 20_000
    block_side = 5000
    limits = Limits(50, 0.8, 5)
    ids = np.arange(count)
    spans_type = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
    texts = pa.record_batch(
        {"id": ids, "variant": 7 * ids, "text": ["a b c d e"] * count}
    )
    hashed_batch = next(partners._marks([texts])).append_column(
        "passages", pa.nulls(count, spans_type)
    )
    bucket = pa.Table.from_batches(partners._routed([hashed_batch], limits, 1, 0, 1))
    branch_points = (
        partners._find_branch_points(bucket, block_side).sort_by("id").to_pylist()
    )
    branch_batch = hashed_batch.append_column(
        "places", pa.array([[point] for point in branch_points])
    )
    rows = pa.Table.from_batches(
        partners._extract_contexts([branch_batch], limits, 0, 1)
    )
    block_ids = rows["block"].to_numpy()
    is_target = rows["before"].is_valid()
    assert np.bincount(block_ids).max() <= 2 * block_side and len(rows) == 7 * count
    assert (
        np.bincount(block_ids, is_target) @ np.bincount(block_ids, rows["offered"])
        == count**2
    )


def test_results_are_independent_of_block_and_batch_size(spark, monkeypatch):
    passage = [f"template{pos}" for pos in range(60)]
    rng = random.Random(2)
    texts = [
        wrap_in_unique_text(n, replace_words(passage, rng.sample(range(60), 7), n))
        for n in range(100)
    ]
    baseline = run_passage_dedup(spark, texts)
    session = spark.newSession()
    monkeypatch.setattr(partners, "_BLOCK_SIDE", 16)
    session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "8000")
    assert (
        run_passage_dedup(session, texts) == baseline
        and sum(row["removed_words"] for row in baseline) > 4000
    )


@pytest.mark.parametrize("stock_words", [5, 20, 40])
def test_candidate_index_covers_all_aligned_contexts(stock_words):
    limits = Limits(50, 0.8, 5)
    rng = np.random.default_rng(stock_words)
    count = 80
    radius = limits.reach
    all_true = np.ones(count, bool)
    contexts = (rng.zipf(1.15, (count, limits.width)) % 60_000 + FIRST_MARK).astype(
        np.uint16
    )
    for row in range(count // 2, count):
        start, source = rng.integers(radius - 50, radius), contexts[rng.integers(row)]
        copied_positions = start + rng.permutation(55)[: rng.integers(42, 50)]
        contexts[row, copied_positions] = source[
            copied_positions + (copied_positions > radius + 30)
        ]
    contexts[:, radius : radius + stock_words] = 60_100 + np.arange(stock_words)
    aligned_pairs = set()
    for (source, source_context), (target, target_context) in combinations(
        enumerate(contexts.tolist()), 2
    ):
        runs = chaining.align(
            [(radius, radius, stock_words)], target_context, source_context, 64
        )
        if any(
            start <= radius < end
            for start, end, _ in chaining.find_passages(runs, 50, 0.8)
        ):
            aligned_pairs.add((target, source))
    index = CandidateIndex(contexts, np.zeros(count, int), all_true, all_true, limits)
    candidate_pairs = {pair for pairs in index.candidates() for pair in zip(*pairs)}
    assert len(aligned_pairs) > 15 and len(candidate_pairs) < 4 * count
    assert {target for target, _ in aligned_pairs - candidate_pairs} <= set(
        index.unlisted
    )


def test_prefilter_drops_seed_only_and_same_document_matches():
    limits = Limits(50, 0.8, 5)
    all_true = np.ones(100, bool)
    contexts = np.random.default_rng(4).integers(
        FIRST_MARK, 60_000, (50, limits.width), np.uint16
    )
    contexts[:, limits.reach : limits.reach + 5] = 60_100 + np.arange(5)
    doc_ids = np.arange(100) // 2
    assert not np.any(
        prefilter_contexts(
            contexts[doc_ids], np.zeros(100, int), doc_ids, all_true, all_true, limits
        )
    )


@pytest.mark.parametrize(
    "limits", [Limits(50, 0.8, 5), Limits(20, 0.6, 3), Limits(5, 1.0, 5)]
)
def test_prefilter_keeps_all_aligned_contexts(limits):
    rng = np.random.default_rng(3)
    count = 80
    radius = limits.reach
    contexts = rng.integers(FIRST_MARK, 60_000, (count, limits.width)).astype(np.uint16)
    for row in range(50, count):
        start, source = rng.integers(radius - 50, radius), contexts[rng.integers(row)]
        copied_positions = start + rng.permutation(55)[: rng.integers(42, 50)]
        contexts[row, copied_positions] = source[
            copied_positions + (copied_positions > radius + 30)
        ]
    contexts[:, radius : radius + limits.seed_words] = 60_100 + np.arange(
        limits.seed_words
    )
    aligned_pairs, all_true = [], np.ones(count, bool)
    for (source, source_context), (target, target_context) in combinations(
        enumerate(contexts.tolist()), 2
    ):
        runs = chaining.align(
            [(radius, radius, limits.seed_words)], target_context, source_context, 64
        )
        if any(
            start <= radius < end
            for start, end, _ in chaining.find_passages(runs, *limits[:2])
        ):
            aligned_pairs.append((target, source))
    group_ids = np.zeros(count, int)
    doc_ids = np.arange(count)
    is_target, is_source = prefilter_contexts(
        contexts, group_ids, doc_ids, all_true, all_true, limits
    )
    assert len(aligned_pairs) > 10 and all(
        is_target[target] and is_source[source] for target, source in aligned_pairs
    )


def test_repeated_phrase_fetches_source_once(without_broadcasts):
    spark = without_broadcasts
    texts = [wrap_in_unique_text(n, ["over", "and"] * (300 - n)) for n in range(20)]
    keyed_df = frames.select_keyed_texts(make_documents_df(spark, texts))
    with temporary_folder(spark) as folder:
        chains_df = passage_dedup._build_match_chains(keyed_df, 5, 50, folder)
        assert (
            chains_df.count() == 19
            and passage_dedup._extract_excerpts(keyed_df, chains_df).count() <= 5 * 19
        )
    removed_counts = [row["removed_words"] for row in run_passage_dedup(spark, texts)]
    assert removed_counts == [0, *(2 * (300 - n) for n in range(1, 20))]


@given(MATCHES.filter(bool))
def test_merging_overlapping_matches_preserves_chains(matches):
    matches = [*matches, *((x + 3, y + 3, 7) for x, y, _ in matches)]
    seeds = np.array(matches * 2)
    first_idx, last_idx = chaining.find_overlap_bounds(
        np.arange(2).repeat(len(matches)), seeds
    )
    lengths = seeds[last_idx, 0] + seeds[last_idx, 2] - seeds[first_idx, 0]
    for merged in np.split(np.column_stack([seeds[first_idx, :2], lengths]), 2):
        assert list(chaining.build_chains(merged.tolist())) == list(
            chaining.build_chains(matches)
        )


@pytest.mark.parametrize("reach", [64, 200])
@pytest.mark.parametrize("vocabulary", [2, 6, 1000])
def test_batch_alignment_matches_pairwise_alignment(reach, vocabulary):
    rng = np.random.default_rng(vocabulary)
    count = 100
    width = 2 * reach + 5
    targets, noise = rng.integers(vocabulary, size=(2, count, width), dtype=np.uint16)
    drift = np.cumsum(
        rng.choice([-1, 0, 1], (count, width), p=[0.02, 0.96, 0.02]), axis=1
    )
    positions = np.clip(np.arange(width) + drift - drift[:, [reach]], 0, width - 1)
    edit_mask = rng.random((count, width)) < rng.random((count, 1)) / 2
    sources = np.where(edit_mask, noise, np.take_along_axis(targets, positions, 1))
    lengths = rng.integers(1, reach + 6, count)
    expected = []
    for row, length in enumerate(lengths.tolist()):
        sources[row, reach : reach + length] = targets[row, reach : reach + length]
        texts = targets[row].tolist(), sources[row].tolist()
        expected += [
            [row, *run] for run in chaining.align([(reach, reach, length)], *texts, 64)
        ]
    assert (
        np.column_stack(extend_seed_matches(targets, sources, reach, lengths)).tolist()
        == expected
    )


def test_aligns_candidates_for_multiple_seeds_in_one_batch():
    limits, rows = Limits(50, 0.8, 5), np.arange(600)
    originals = np.random.default_rng(5).integers(
        10, 60_000, (300, limits.width), np.uint16
    )
    contexts = originals[rows // 2]
    contexts[1::2, limits.reach - 1] = FIRST_MARK
    branch_points = pa.table(
        {
            "seed": rows // 2,
            "block": 0 * rows,
            "id": rows,
            "variant": rows,
            "word": 0 * rows,
        }
        | {
            "before": contexts[:, limits.reach - 1].astype(np.int32),
            "offered": rows >= 0,
        }
        | {"context": [context.tobytes() for context in contexts]}
    )
    with mock.patch.object(
        ContextSearch, "_aligned", autospec=True, side_effect=ContextSearch._aligned
    ) as align_spy:
        result_batches = list(
            partners._compare_blocks(branch_points.to_batches(7), limits, every=False)
        )
    assert sorted(pa.Table.from_batches(result_batches)["id"].to_pylist()) == list(
        rows[1::2]
    )
    assert align_spy.call_count == 1


def test_skewed_seed_is_spread_across_buckets_and_matches_first_occurrence(
    without_broadcasts,
):
    texts = [
        wrap_in_unique_text(n, generate_words("everywhere", 60)) for n in range(400)
    ]
    keyed_df = frames.select_keyed_texts(
        make_documents_df(without_broadcasts, texts).repartition(3)
    )
    seed_sampler = partial(sampled_seeds, seed_words=5, min_words=50)
    seeds = next(seed_sampler(keyed_df.toArrow().combine_chunks().to_batches()))
    bucket_sizes = [
        len(row)
        for row in next(matching._bucket_seeds([seeds], 50))["entries"].to_pylist()
    ]
    assert max(bucket_sizes) < 2 * np.mean(bucket_sizes)
    first_occurrences, expected = {}, []
    for row in seeds.sort_by([("id", "ascending"), ("word", "ascending")]).to_pylist():
        occurrence = row["id"], row["word"]
        if first_occurrences.setdefault(row["seed"], occurrence) != occurrence:
            expected.append((*occurrence, *first_occurrences[row["seed"]]))
    with temporary_folder(without_broadcasts) as folder:
        matches_df = matching.match_first_occurrences(
            keyed_df, seed_sampler, len(seeds), folder
        )
        actual = matches_df.select("id", "word", "source_id", "source_word").collect()
    assert sorted(map(tuple, actual)) == expected and len(expected) >= 399


def test_skips_contexts_for_extra_duplicates_and_still_removes_edited_copy(spark):
    passage = [f"word{pos}" for pos in range(60)]
    texts = [
        *[" ".join(passage)] * 30,
        " ".join(replace_words(passage, range(9, 55, 10), "edit")),
    ]
    keyed_df = frames.select_keyed_texts(make_documents_df(spark, texts))
    passages_df = keyed_df.filter("id BETWEEN 1 AND 29").selectExpr(
        *frames.KEY, "array(named_struct('start', 0L, 'end', 60L)) AS passages"
    )
    with temporary_folder(spark) as folder:
        branch_points_df = partners.CandidateSearch(
            keyed_df, passages_df, Limits(50, 0.8, 5), folder
        )._forked
        assert sorted(
            row["id"] for row in collect_dicts(branch_points_df.select("id"))
        ) == [0, 1, 30]
    assert [row["removed_words"] for row in run_passage_dedup(spark, texts)] == [
        0,
        *[60] * 30,
    ]


def test_collects_passages_per_document_without_explode(spark, capsys):
    rows = [(1, 0, [1, 2]), (1, 0, [1, 2]), (1, 0, [3]), (2, 0, [])]
    passages_df = spark.createDataFrame(
        rows, "id long, variant long, passages array<int>"
    )
    aggregated_df = passage_dedup._collect_passages(passages_df)
    aggregated_df.explain()
    assert "Generate" not in capsys.readouterr().out
    assert [
        (row["id"], sorted(row["passages"])) for row in collect_dicts(aggregated_df)
    ] == [(1, [1, 2, 3])]


def test_skips_contexts_for_seed_that_branches_within_one_document(spark):
    keyed_df = frames.select_keyed_texts(
        make_documents_df(spark, [f"start{n} " + f"echo{n} " * 99 for n in (0, 1)])
    )
    empty_passages_df = spark.createDataFrame(
        [], "id long, variant long, passages array<struct<start: long, end: long>>"
    )
    with temporary_folder(spark) as folder:
        assert partners.CandidateSearch(
            keyed_df, empty_passages_df, Limits(50, 0.8, 5), folder
        )._forked.isEmpty()


def test_detects_edited_passage_across_texts_with_same_id(spark):
    passage = [f"word{pos}" for pos in range(60)]
    texts = [
        (7, wrap_in_unique_text(0, passage)),
        (7, wrap_in_unique_text(1, replace_words(passage, range(9, 55, 10), "edit"))),
    ]
    assert sorted(row["removed_words"] for row in run_passage_dedup(spark, texts)) == [
        0,
        60,
    ]


@pytest.mark.parametrize(("slots", "most"), [(1 << 17, 210), (2, 20_000)])
def test_bloom_prefilter_has_no_false_negatives(spark, monkeypatch, slots, most):
    monkeypatch.setattr(frames, "_FILTER_SLOTS", slots)
    df = spark.range(-5000, 5000)
    ids_df = spark.range(-5000, 5000, 100).toDF("other")
    filtered_ids = [
        row["id"]
        for row in collect_dicts(
            frames.bloom_prefilter(df.union(df), ids_df.union(ids_df))
        )
    ]
    assert (
        sum(row_id % 100 == 0 for row_id in filtered_ids) == 200
        and len(filtered_ids) <= most
    )


def test_falls_back_to_next_candidate_on_hash_collision(spark):
    words = [f"name{n}" for n in range(2000)]
    data, offsets = arrays.flatten_to_bytes(pa.array(words))
    hashes = arrays.hash_words(data, offsets[:-1], offsets[1:]).astype(np.uint16)
    word, colliding_word, *_ = (
        words[pos] for pos in np.flatnonzero(hashes == np.bincount(hashes).argmax())
    )
    passage = [f"word{pos}" for pos in range(50)]
    edit_positions = set(range(5, 45, 4))
    passage[46] = word
    false_positive = replace_words(
        [*passage[:46], colliding_word, *passage[47:]], edit_positions, "seeming"
    )
    variants = [
        false_positive,
        replace_words(passage, edit_positions, "fitting"),
        passage,
    ]
    rows = run_passage_dedup(spark, [" ".join(variant) for variant in variants])
    assert rows[2]["passages"] == [
        {"start": 0, "end": 50, "source_id": 1, "identity": 0.8}
    ]


def test_scratch_folder_retains_only_detected_passages(spark, scratch_root):
    folders_before = set(scratch_root.iterdir())
    rows = run_passage_dedup(
        spark, [wrap_in_unique_text(n, generate_words("passage", 60)) for n in range(3)]
    )
    folders_after = set(scratch_root.iterdir())
    files = [
        file
        for folder in folders_after - folders_before
        for file in folder.rglob("*.parquet")
    ]
    assert [row["removed_words"] for row in rows] == [
        0,
        60,
        60,
    ] and folders_before <= folders_after
    assert {tuple(pq.read_schema(file).names) for file in files} == {
        ("id", "variant", "passages", "unfinished")
    }


def test_handles_edge_cases_and_empty_input(spark):
    repetitive_text = "again " * 3000
    duplicates = [
        (None, prose("repeated row")),
        (998, prose("very long", 60_000)),
        (999, repetitive_text),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, [(1, repetitive_text), *EDGE_CASE_ROWS, *duplicates])
    )
    rows = collect_dicts(
        remove_repeated_passages(docs.withColumn("original", docs.text))
    )
    assert len(rows) == len(EDGE_CASE_ROWS) + 4 and preserves_conflicting_columns(rows)
    for row in rows:
        assert row["text"] == (
            "" if (row["doc_id"], row["original"]) in duplicates else row["original"]
        )
    assert remove_repeated_passages(docs.limit(0)).isEmpty()


def test_removes_all_exact_duplicates_from_sample_with_few_false_positives(
    spark, sample_folder
):
    results_by_id = {
        row["doc_id"]: row
        for row in collect_dicts(queries.substring_dedup(spark, sample_folder))
    }
    first_doc_by_ngram = {}
    false_negatives = 0
    false_positives = 0
    removed_count = 0
    for doc in sorted(
        read_sample_table(sample_folder, "documents"), key=lambda doc: doc["doc_id"]
    ):
        words = (doc["text"] or "").encode().split()
        duplicate_positions = {3: set(), 50: set()}
        for ngram_size, positions in duplicate_positions.items():
            for pos in range(len(words) - ngram_size + 1):
                ngram_hash = hash(tuple(words[pos : pos + ngram_size]))
                if (
                    first_doc_by_ngram.setdefault(ngram_hash, doc["doc_id"])
                    != doc["doc_id"]
                ):
                    positions.update(range(pos, pos + ngram_size))
        removed = {
            pos
            for p in results_by_id[doc["doc_id"]]["passages"]
            for pos in range(p["start"], p["end"])
        }
        false_negatives = false_negatives + len(duplicate_positions[50] - removed)
        false_positives = false_positives + len(removed - duplicate_positions[3])
        removed_count += len(removed)
    assert false_negatives == 0 and false_positives < 0.05 * removed_count
