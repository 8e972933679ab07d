"""Five-stage pipeline that converts raw documents into tokenized training data.

Each stage consumes the previous stage's output. Results are checkpointed as Parquet in the shared
`spark.checkpoint.dir` directory and read back, so an executor failure reruns at most one stage.

    spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from tripstrata.llm.frames import WORD_PATTERN, staged
from tripstrata.llm.mixing import mix_sources
from tripstrata.llm.passage_dedup import remove_repeated_passages
from tripstrata.llm.quality_rules import keep_good_documents
from tripstrata.llm.queries import read_table
from tripstrata.llm.segmentation import load_vocabulary, sample_segmentations
from tripstrata.llm.simhash import drop_near_duplicates
from tripstrata.session import build_session

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, short, repetitive or atypical for its language."""
    return keep_good_documents(docs.select(*DOCUMENT_COLUMNS))


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near-duplicate documents, keeping the lowest ID in each group."""
    return drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), shingle_words=4, max_distance=4
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that appear in an earlier document and drop documents left with no words.

    Rows with no removed words pass through unchanged, including those with null or empty text.
    """
    deduped_df = remove_repeated_passages(docs.select(*DOCUMENT_COLUMNS))
    is_unchanged = col("removed_words") == 0
    n_chars = when(is_unchanged, col("n_chars")).otherwise(length("text"))
    filtered_df = deduped_df.filter(is_unchanged | col("text").rlike(WORD_PATTERN))
    return filtered_df.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def mix_and_shuffle(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its size.

    Replicated rows keep their document ID. A null source is treated as a separate source.
    """
    return mix_sources(docs.select(*DOCUMENT_COLUMNS)).select(*DOCUMENT_COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with two sampled segmentations, or a single empty one if null or empty."""
    segmented_df = sample_segmentations(
        docs.select(*DOCUMENT_COLUMNS), load_vocabulary(spark)
    )
    return segmented_df.drop("text").withColumn("n_pieces", size("piece_ids"))


STAGES = [
    ("quality_rules", filter_by_quality),
    ("simhash_dedup", keep_one_of_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("source_mix", mix_and_shuffle),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the tokenized rows."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline with the input and output directories given on the command line."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training data."
    )
    parser.add_argument("corpus", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the tokenized rows")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
