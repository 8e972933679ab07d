"""Run the corpus operators with production settings on a directory of `<table>.parquet` tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    expr,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    regexp_extract,
    sha2,
    size,
)

from tripstrata.llm.mixing import mix_sources
from tripstrata.llm.passage_dedup import remove_repeated_passages
from tripstrata.llm.quality_classifier import score_quality
from tripstrata.llm.quality_rules import evaluate_quality
from tripstrata.llm.segmentation import load_vocabulary, sample_segmentations
from tripstrata.llm.simhash import near_duplicate_groups
from tripstrata.llm.suffix_dedup import remove_repeated_bytes
from tripstrata.llm.toxicity import TOXIC_SCORE, fit_lexicon, score_toxicity
from tripstrata.llm.url_filter import (
    ALLOW,
    BLOCK,
    classify_urls,
    mine_block_rules,
    url_host,
    url_path,
)
from tripstrata.llm.vector_search import nearest_neighbours

CURATED_URL_RULES = {
    "net/": BLOCK,
    "example.net/en/": ALLOW,
    "example.com/de/": BLOCK,
    "org/fr/": ALLOW,
}
# Hostname keywords that indicate spam, gambling, advertising or adult content.
SPAM_WORDS = (
    "ads",
    "adult",
    "bets",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read the `documents`, `labels`, `pages` or `embeddings` table."""
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/{name}.parquet")


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's metrics, distances from its language reference, and `kept` flag."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text", "lang")
    return evaluate_quality(docs).drop("text", "lang")


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build one shuffled epoch, weighting each source by the square root of its size."""
    return mix_sources(read_table(spark, sf_dir, "documents"))


def suffix_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove duplicate spans of 100+ bytes; return per-document stats and a hash of the output."""
    deduped = remove_repeated_bytes(
        read_table(spark, sf_dir, "documents").select("doc_id", "text")
    )
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    return deduped.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def simhash_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, sf_dir, "documents"))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def substring_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove passages that also appear in an earlier document, and report their sources."""
    return remove_repeated_passages(
        read_table(spark, sf_dir, "documents").select("doc_id", "text")
    )


def sentencepiece_samples(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sample two segmentations per document and report whether each decodes to the original text."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    samples = sample_segmentations(docs, load_vocabulary(spark), verify=True)
    return samples.drop("text").withColumn("n_pieces", size("piece_ids"))


def quality_classifier(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score document quality with the k-NN classifier, holding out a third of the labels."""
    docs = read_table(spark, sf_dir, "documents")
    return _select_predictions(
        score_quality(docs, _load_training_labels(spark, sf_dir, "quality")), 0.5
    )


def url_filter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked using curated rules, falling back to mined rules.

    Rules are mined from two label sources. A URL is labelled as blocked if its host contains a spam
    keyword, or if its path contains the id of a document labelled as toxic or low quality.
    """
    pages = read_table(spark, sf_dir, "pages").select("page_id", "url")
    url = col("url")
    doc_id = regexp_extract(url_path(url), r"/(\d+)", 1).try_cast("long")
    doc_labels = read_table(spark, sf_dir, "labels").select(
        "doc_id", "quality", "toxic"
    )
    joined = pages.withColumn("doc_id", doc_id).join(doc_labels, "doc_id", "left")
    is_spam = url_host(url).rlike(rf"\b({'|'.join(SPAM_WORDS)})\b")
    url_labels = joined.select(
        url, (is_spam | expr("quality = 0 OR toxic = 1")).alias("blocked")
    )
    return classify_urls(pages, CURATED_URL_RULES, mine_block_rules(url_labels)).drop(
        "url"
    )


def vector_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Search all vectors for the 20 nearest neighbours of each one whose id is divisible by 20."""
    vectors = read_table(spark, sf_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter("vec_id % 20 = 0"))


def toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score document toxicity with a fitted lexicon, holding out a third of the labels."""
    docs = read_table(spark, sf_dir, "documents")
    lexicon = fit_lexicon(docs, _load_training_labels(spark, sf_dir, "toxic"))
    return _select_predictions(score_toxicity(docs, lexicon), TOXIC_SCORE)


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def _load_training_labels(
    spark: SparkSession, sf_dir: str, label_col: str
) -> DataFrame:
    labels = read_table(spark, sf_dir, "labels")
    return labels.filter(~_is_held_out()).select(
        "doc_id", col(label_col).alias("label")
    )


def _select_predictions(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)
