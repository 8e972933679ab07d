"""Tests that each stage's output feeds the next, for typical, edge-case and empty input."""

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_ROWS,
    make_documents_df,
    prose,
    with_conflicting_columns,
)
from tests.support import collect_dicts, collect_sorted_tuples
from tripstrata.llm.segmentation import decode_pieces, load_vocabulary
from tripstrata.scratch import materialize


def test_stages_chain_end_to_end(spark, tmp_path):
    long_text = prose("long", 3000)
    passage = prose("passage", 80)
    injected_texts = [
        long_text,
        long_text + " end",
        prose(0),
        prose("loud").upper(),
        f"{prose('a')} x {passage}",
    ]
    injected_texts += [f"{prose('b')} y {passage}", passage]
    docs_df = with_conflicting_columns(
        make_documents_df(
            spark, [*map(prose, range(20)), *injected_texts, *EDGE_CASE_ROWS]
        )
    )
    outputs = []
    for _, stage in corpus_pipeline.STAGES:
        outputs.append(docs_df := materialize(stage(spark, docs_df, str(tmp_path))))
    filtered_df, near_deduped_df, substring_deduped_df, mixed_df, tokens_df = outputs
    assert all(
        output.dtypes == make_documents_df(spark, []).dtypes for output in outputs[:-1]
    )

    def get_injected_ids(df):
        return [
            doc_id
            for (doc_id,) in collect_sorted_tuples(df.filter("doc_id >= 20"), "doc_id")
        ]

    assert get_injected_ids(filtered_df) == [
        20,
        21,
        22,
        24,
        25,
        26,
        905,
        905,
        906,
        906,
        907,
    ]
    assert get_injected_ids(near_deduped_df) == [20, 24, 25, 26, 905, 906, 906, 907]
    assert get_injected_ids(substring_deduped_df) == [20, 24, 25, 905, 906, 906, 907]
    remaining_text = f"{prose('b')} y "
    assert collect_sorted_tuples(
        substring_deduped_df.filter("doc_id = 25"), "text", "n_chars"
    ) == [(remaining_text, len(remaining_text))]
    assert set(collect_sorted_tuples(mixed_df, *DOCUMENTS_SCHEMA.names)) < set(
        collect_sorted_tuples(substring_deduped_df, *DOCUMENTS_SCHEMA.names)
    )
    decoded_df = tokens_df.filter("sample = 1").withColumn(
        "text", decode_pieces(tokens_df.piece_ids, load_vocabulary(spark))
    )
    assert collect_sorted_tuples(decoded_df, "doc_id", "text") == collect_sorted_tuples(
        mixed_df, "doc_id", "text"
    )


@pytest.mark.parametrize(
    ("name", "ids"),
    [
        ("simhash_dedup", {None, 900, 903, 904, 905, 906, 907}),
        ("substring_dedup", {None, *range(900, 908)}),
        ("sentencepiece", {None, *range(900, 908)}),
    ],
)
def test_downstream_stages_handle_unfiltered_rows(spark, tmp_path, name, ids):
    docs_df = with_conflicting_columns(make_documents_df(spark, EDGE_CASE_ROWS))
    rows = collect_dicts(
        dict(corpus_pipeline.STAGES)[name](spark, docs_df, str(tmp_path))
    )
    assert {row["doc_id"] for row in rows} == ids


def test_empty_corpus_produces_no_tokens(spark, tmp_path):
    make_documents_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert collect_dicts(corpus_pipeline.run(spark, str(tmp_path))) == []
