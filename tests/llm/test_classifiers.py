"""Tests for quality and toxicity scoring on held-out documents and edge cases."""

import shutil
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    preserves_conflicting_columns,
    prose,
    read_sample_table,
    with_conflicting_columns,
    generate_words,
)
from tests.support import make_df, collect_dicts, collect_sorted_tuples
from tripstrata.llm import queries
from tripstrata.llm.quality_classifier import score_quality, weighted_votes
from tripstrata.llm.toxicity import Lexicon, LexiconMatcher, fit_lexicon, score_toxicity
from tripstrata.schemas import INT, LONG


def make_labels_df(spark, rows):
    return make_df(spark, rows, doc_id=LONG, label=INT)


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


@pytest.mark.parametrize(
    ("query", "name", "least"),
    [(queries.quality_classifier, "quality", 0.95), (queries.toxicity, "toxic", 0.85)],
)
def test_meets_balanced_accuracy_without_label_leakage(
    spark, sample_folder, tmp_path, query, name, least
):
    true_labels = read_sample_table(sample_folder, "labels")
    flipped_labels = [
        row | {name: row[name] ^ is_held_out(row["doc_id"])} for row in true_labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    shutil.copy(f"{sample_folder}/documents.parquet", tmp_path)
    rows = {row["doc_id"]: row for row in collect_dicts(query(spark, str(tmp_path)))}
    assert all(
        row["held_out"] == is_held_out(n) and 0 <= row["score"] <= 1
        for n, row in rows.items()
    )
    test_pairs = [
        (r[name], rows[r["doc_id"]]["predicted"])
        for r in true_labels
        if is_held_out(r["doc_id"])
    ]
    recalls = [
        np.mean([pred == label for label, pred in test_pairs if label == n])
        for n in (0, 1)
    ]
    assert np.mean(recalls) >= least


def test_votes_are_weighted_by_similarity_and_include_ties():
    cosines = np.array([[0.9, 0.8, 0.1, 0.0], [0.5, 0.5, 0.5, 0.4]])
    votes = weighted_votes(
        cosines, np.array([1.0, 0.0, 0.0, 1.0]), neighbours=2, temperature=0.1
    )
    assert list(votes) == pytest.approx([1 / (1 + np.exp(-1)), 1 / 3])


def test_quality_scoring_handles_edge_cases_and_missing_labels(spark):
    texts = [prose(0), prose(1), prose(2), prose(3).upper(), prose(4).upper()]
    docs = with_conflicting_columns(make_documents_df(spark, [*texts, *EDGE_CASE_ROWS]))
    labels_df = make_labels_df(
        spark, [(0, 1), (0, 1), (1, 1), (2, 1), (3, 0), (4, None), (None, 0), (77, 0)]
    )
    rows = collect_dicts(score_quality(docs, labels_df, neighbours=1))
    scores = {row["doc_id"]: row["score"] for row in rows}
    assert len(rows) == docs.count() and preserves_conflicting_columns(rows)
    assert [scores[n] for n in (4, 900, 901, 907, None)] == [0, 0.75, 0.75, 1, 1]
    assert set(
        collect_sorted_tuples(score_quality(docs, labels_df.limit(0)), "score")
    ) == {(0.5,)}
    assert score_quality(docs.limit(0), labels_df).isEmpty()


# The obfuscated insults are synthetic test data.
@pytest.mark.parametrize(
    "text",
    [
        "IDIOT!!",
        "1d10t",
        "\u0456d\u0456\u043et",
        "ídíot",
        "ｓｃｕｍ",
        "$tup!d",
        "mo\u200bron",
        "scum$$$",
    ],
)
def test_matches_obfuscated_terms(text):
    assert LexiconMatcher(Lexicon()).density(f"you {text}") == pytest.approx(1 / 22)


def test_matches_whole_words_stems_and_phrases_unless_allowlisted():
    lexicon = Lexicon(
        {"rat": 1.0, "vex*": 0.5, "vexing": 0.75, "go away": 2.0, "so": 4.0},
        ("lab rat",),
    )
    weights = {
        "grateful 50": 0,
        "lab rat": 0,
        "rat rat": 2,
        "vexed vexing": 1.25,
        "go, away": 2,
    }
    assert {
        text: LexiconMatcher(lexicon).density(text) * 22 for text in weights
    } == pytest.approx(weights)
    assert LexiconMatcher(Lexicon({}, ())).density("anything") == 0


def test_toxicity_decreases_with_length_and_is_zero_for_edge_cases(spark):
    docs = with_conflicting_columns(
        make_documents_df(
            spark, ["you idiot", f"idiot {prose(0, 2000)}", *EDGE_CASE_ROWS]
        )
    )
    rows = collect_dicts(score_toxicity(docs))
    short_score, long_score, *other_scores = (row["score"] for row in rows)
    assert (
        short_score > 0.7 > long_score > 0
        and set(other_scores) == {0}
        and preserves_conflicting_columns(rows)
    )
    assert (
        fit_lexicon(docs, make_labels_df(spark, [(900, 1), (None, 0), (907, None)]))
        == Lexicon()
    )
    assert score_toxicity(
        docs.limit(0), fit_lexicon(docs.limit(0), make_labels_df(spark, []))
    ).isEmpty()


def test_fit_lexicon_learns_toxic_term_without_overfitting_to_near_duplicates(spark):
    toxic_texts = [
        " qurk ".join(prose(f"{n} {part}", 30) for part in range(4)) for n in range(8)
    ]
    near_duplicates = [
        f"{toxic_texts[0]} {word}" for word in generate_words("endings", 30)
    ]
    texts = [*toxic_texts, *near_duplicates, *map(prose, range(100))]
    labels_df = make_labels_df(
        spark, [(n, int("qurk" in text)) for n, text in enumerate(texts)]
    )
    assert fit_lexicon(
        make_documents_df(spark, texts), labels_df, Lexicon({})
    ).weights.keys() == {"qurk"}


# The insult "grump" and the toxic stems are synthetic test data.
@pytest.mark.parametrize("stem", ["vexor", "vexorbulant"])
def test_fit_lexicon_learns_only_stems_with_multiple_toxic_suffixes(spark, stem):
    toxic_texts = [
        " ".join(
            f"{n}x{part}a grump {n}x{part}b {stem}{suffix}"
            for part, suffix in enumerate("abcd")
        )
        for n in "klmnopqr"
    ]
    texts = [
        *toxic_texts,
        f"{toxic_texts[0]} grumble",
        f"{prose(0)} grumble",
        *map(prose, range(100)),
    ]
    labels_df = make_labels_df(
        spark, [(n, int("grump" in text)) for n, text in enumerate(texts)]
    )
    lexicon = fit_lexicon(make_documents_df(spark, texts), labels_df, Lexicon({}))
    assert {term for term in lexicon.weights if term.endswith("*")} == {f"{stem}*"}
    matcher = LexiconMatcher(lexicon)
    assert matcher.density("grump") > 0 and matcher.density(f"{stem}z") > 0
    assert matcher.density("grumble vexology") == 0
