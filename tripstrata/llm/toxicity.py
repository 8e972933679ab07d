"""Toxicity scoring with a weighted lexicon, matched in one pass by an Aho-Corasick automaton.

Texts and terms are normalized before matching. A text's *density* is its total match weight per
word, excluding matches inside allowlisted phrases. The score rises from 0 towards 1 with density.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field, replace

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_prepend,
    arrays_zip,
    arrow_udf,
    avg,
    col,
    concat,
    count_if,
    explode,
    floor,
    inline,
    left,
    lit,
    log,
    log2,
    make_valid_utf8,
    size,
    split,
    when,
    xxhash64,
)

from tripstrata.llm.folding import normalize_words, strip_accents
from tripstrata.llm.frames import get_labelled_texts, staged, use_small_batches

TOXIC_SCORE = 0.7

# Defaults for use without labels: common English insults and an allowlist of benign phrases that
# contain potentially toxic words.
_INSULTS = (
    "bastard",
    "cretin",
    "dumbass",
    "idiot",
    "imbecile",
    "loser",
    "moron",
    "scum",
    "stupid",
)
_HARMLESS = (
    "circus clown",
    "clown fish",
    "idiot proof",
    "pathetic fallacy",
    "pond scum",
    "soap scum",
    "trash bag",
    "trash bin",
    "trash can",
)

# Smoothing added to the word count so one match cannot give a very short text an extreme score.
_PADDING_WORDS = 20
_STEM_LETTERS = range(4, 17)
_BINS_PER_DOUBLING = 8


@dataclass(frozen=True)
class Lexicon:
    """Positively weighted terms, allowlisted phrases, and the density threshold for toxicity.

    A term is one or more whole words. A trailing `*` makes it a prefix match. Unaccented terms
    also match their accented variants.
    """

    weights: Mapping[str, float] = field(
        default_factory=lambda: dict.fromkeys(_INSULTS, 1.0)
    )
    exceptions: tuple[str, ...] = _HARMLESS
    toxic_density: float = 0.005


class LexiconMatcher:
    """Aho-Corasick matcher for a lexicon's terms and exceptions."""

    def __init__(self, lexicon: Lexicon):
        self._automaton = ahocorasick.Automaton()
        for term, weight in (
            *lexicon.weights.items(),
            *((p, None) for p in lexicon.exceptions),
        ):
            if words := normalize_words(term):
                pattern = " " + " ".join(words) + ("" if term.endswith("*") else " ")
                self._automaton.add_word(pattern, (len(pattern), weight))
        self._automaton.make_automaton()

    def density(self, text: str) -> float:
        """Return the match weight per word, counting only the highest weight at each start word."""
        words = normalize_words(text)
        normalized_text = f" {' '.join(words)} "
        weight = max(
            map(self._weight, {normalized_text, strip_accents(normalized_text)})
        )
        return weight / (len(words) + _PADDING_WORDS)

    def _weight(self, normalized_text: str) -> float:
        weights, excluded_offsets = {}, set()
        matches = self._automaton.iter(normalized_text) if len(self._automaton) else ()
        for end, (length, weight) in matches:
            start = end + 1 - length
            if weight is None:
                excluded_offsets.update(range(start, end))
            else:
                weights[start] = max(weight, weights.get(start, 0))
        return sum(
            weight for start, weight in weights.items() if start not in excluded_offsets
        )


def score_toxicity(docs: DataFrame, lexicon: Lexicon = Lexicon()) -> DataFrame:
    """Add a toxicity `score`: 0 for null, empty or unmatched text, 0.7 at the density threshold."""
    use_small_batches(docs.sparkSession)
    density_ratio = _toxic_term_density(col("text"), lexicon) / lexicon.toxic_density
    return docs.withColumn("score", 1 - F.pow(lit(1 - TOXIC_SCORE), density_ratio))


def fit_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    base: Lexicon = Lexicon(),
    max_examples: int = 30_000,
    max_terms: int = 5000,
    min_lift: float = 20.0,
) -> Lexicon:
    """Extend a lexicon with words and stems that predict label 1, and fit its density threshold.

    `labels` has `doc_id` and `label` columns. At most `max_examples` labelled documents are used,
    deduplicated by text. The `max_terms` most discriminative terms are added. Returns `base`
    unchanged unless both classes are present.
    """
    use_small_batches(docs.sparkSession)

    @arrow_udf("string")
    def normalize_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [" ".join(normalize_words(text)) for text in texts.to_pylist()], pa.string()
        )

    labelled = get_labelled_texts(docs, labels, max_examples)
    normalized = labelled.withColumn("text", normalize_udf(make_valid_utf8("text")))
    examples = staged(
        normalized.groupBy("text").agg((avg("label") >= 0.5).alias("toxic"))
    )
    word_counts = dict(
        examples.groupBy("toxic").agg(F.sum(size(split("text", " ")))).collect()
    )
    if len(word_counts) < 2:
        return base
    terms = _select_discriminative_terms(
        examples, word_counts[True], word_counts[False], min_lift
    ).limit(max_terms)
    lexicon = replace(base, weights=dict(terms.collect()) | dict(base.weights))
    return replace(lexicon, toxic_density=_fit_density_threshold(examples, lexicon))


def _toxic_term_density(text: Column, lexicon: Lexicon) -> Column:
    @arrow_udf("double")
    def density_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = LexiconMatcher(lexicon)
        for texts in batches:
            densities = [matcher.density(text or "") for text in texts.to_pylist()]
            yield pa.array(densities, pa.float64())

    return density_udf(make_valid_utf8(text))


def _count_terms(examples: DataFrame) -> DataFrame:
    """Count `bad` and `clean` occurrences of each `term` (word or stem) in two or more toxic texts.

    Toxic occurrences count once per distinct preceding word, so near-duplicate texts do not inflate
    the counts of all their words. A stem's `own` count excludes its most common next letter, which
    a longer term can match: "loser" is not evidence that every word starting with "lose" is toxic.
    """
    texts = examples.select(
        "toxic", xxhash64("text").alias("owner"), split("text", " ").alias("words")
    )
    previous = array_prepend("words", "").alias("previous")
    occurrences = texts.select(
        "toxic", "owner", inline(arrays_zip(col("words").alias("word"), previous))
    )
    word, is_toxic = col("word"), col("toxic")
    stems = [
        when(F.length(word) >= n, concat(left(word, lit(n)), lit("*")))
        for n in _STEM_LETTERS
    ]
    toxic_text_hash = when(is_toxic, col("owner"))
    contexts = occurrences.groupBy(
        "word", when(is_toxic, col("previous")).alias("context")
    ).agg(
        count_if(~is_toxic).alias("clean"),
        F.min(toxic_text_hash).alias("one"),
        F.max(toxic_text_hash).alias("other"),
    )
    common_aggs = (
        F.sum("clean").alias("clean"),
        F.min("one").alias("one"),
        F.max("other").alias("other"),
    )
    continuations = (
        contexts.withColumn("term", explode(array_compact(array(word, *stems))))
        .groupBy("term", left(word, F.length("term")))
        .agg(F.count("context").alias("bad"), *common_aggs)
    )
    top_continuation_count = when(col("term").endswith("*"), F.max("bad")).otherwise(0)
    return (
        continuations.groupBy("term")
        .agg(
            F.sum("bad").alias("bad"),
            (F.sum("bad") - top_continuation_count).alias("own"),
            *common_aggs,
        )
        .filter("one < other")
    )


def _select_discriminative_terms(
    examples: DataFrame, toxic_words: int, clean_words: int, min_lift: float
) -> DataFrame:
    """Return each `term` at least `min_lift` times as frequent in toxic texts, with its `weight`.

    Terms are sorted by descending log-likelihood ratio. The weight is the term's precision,
    smoothed towards zero when counts are low.
    """
    toxic_count = col("bad")
    clean_count = col("clean")
    own_count = col("own")
    toxic_prior = toxic_words / (toxic_words + clean_words)
    # Log-likelihood ratio against the null hypothesis of equal frequency in toxic and clean texts.
    llr = sum(
        when(
            count > 0, count * log(count / ((own_count + clean_count) * prior))
        ).otherwise(0.0)
        for count, prior in ((own_count, toxic_prior), (clean_count, 1 - toxic_prior))
    )
    has_min_lift = (own_count > 0) & (
        own_count / toxic_words >= min_lift * clean_count / clean_words
    )
    # There are fewer candidates than toxic words, so this threshold is rarely reached by chance.
    significant_terms = _count_terms(examples).filter(
        has_min_lift & (llr > math.log(toxic_words))
    )
    weight = (toxic_count / (toxic_count + clean_count + 2)).alias("weight")
    return significant_terms.orderBy(llr.desc(), "term").select("term", weight)


def _fit_density_threshold(examples: DataFrame, lexicon: Lexicon) -> float:
    """Return the median of the density thresholds that minimize classification error."""
    density_bin = floor(
        log2(_toxic_term_density(col("text"), lexicon)) * _BINS_PER_DOUBLING
    ).alias("level")
    net_toxic_count = F.sum(when(col("toxic"), 1).otherwise(-1))
    net_counts = dict(
        examples.select("toxic", density_bin)
        .groupBy("level")
        .agg(net_toxic_count)
        .collect()
    )
    net_counts.pop(None, None)
    if not net_counts:
        return lexicon.toxic_density
    bins = np.arange(min(net_counts) - 2 * _BINS_PER_DOUBLING, max(net_counts) + 2)
    errors = np.cumsum(
        [0, *(net_counts.get(density_bin, 0) for density_bin in bins[:-1])]
    )
    best_bins = bins[errors == errors.min()]
    return 2 ** (int(best_bins[len(best_bins) // 2]) / _BINS_PER_DOUBLING)
