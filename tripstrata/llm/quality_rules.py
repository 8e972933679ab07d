"""Per-language document quality rules, implemented with built-in Spark functions only.

Each text is summarized by two histograms: one over character classes and one over the language's
most common words. All-caps text, menus and symbol noise distort the first; keyword lists and
repeated words distort the second. Each is compared with the language's reference distribution using
the Jensen-Shannon distance, which ranges from 0 (identical) to 1 (disjoint).
"""

import string
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_max,
    array_remove,
    array_size,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    explode_outer,
    flatten,
    from_json,
    get,
    greatest,
    length,
    lit,
    log2,
    octet_length,
    percentile,
    regexp_replace,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    to_json,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from tripstrata.llm.frames import WORD_PATTERN, pack_rows, staged, unpack_rows

# Character classes: uppercase letters; digits and ordinary punctuation; and symbols. Whitespace is
# a fourth class, and the remainder (lowercase and caseless letters and their accents) is the fifth.
_NON_LETTERS = r"\p{N}.,:;?'\"()\p{Pd}\p{Pi}\p{Pf}"
_CHARACTER_CLASSES = (
    r"\p{Lu}",
    f"[{_NON_LETTERS}]",
    rf"[^\p{{L}}\p{{M}}{_NON_LETTERS}]",
)
_CAPITALS, _, _SYMBOLS, _SPACES = range(4)

_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


@dataclass(frozen=True)
class Limits:
    """Thresholds for rejecting a document.

    To allow for sampling noise in a histogram of n items, each squared maximum distance is
    increased by `chance` * bins / n. Histograms with too few items are not evaluated.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_char_distance: float = 0.17
    min_chars_judged: int = 200
    max_word_distance: float = 0.28
    min_words_judged: int = 100
    chance: float = 0.25


def build_language_references(docs: DataFrame, common_words: int = 20) -> DataFrame:
    """Compute the reference `char_shares`, `common_words` and `word_shares` for each `language`.

    Only prose-like texts are used, so junk cannot skew a reference however often it is duplicated.
    A null `lang` maps to the language "". Character shares are medians across texts. Each
    distribution has an implicit final bin of 1 minus the sum of its shares.
    """
    tokenized = _split_and_count(docs.select(_language(), "text").filter("text != ''"))
    shares = transform("char_counts", lambda count: F.round(count / col("size"), 3))
    # Encode the character shares as an extra token so that one pass aggregates both histograms.
    tokens = array_append("words", concat(lit(" "), to_json(shares)))
    token_counts = staged(
        tokenized.withColumn("tokens", when(_is_prose_like(), tokens))
        .select("language", explode_outer("tokens").alias("word"))
        .groupBy("language", "word")
        .agg(F.count("*").alias("uses"))
    )
    is_shares_token = col("word").startswith(" ")
    parsed_shares = from_json("word", "array<double>")
    # Rounded shares have at most 1,001 distinct values, which bounds the exact median's state.
    medians = [
        percentile(parsed_shares[i], 0.5, col("uses")) for i in range(_SPACES + 1)
    ]
    char_shares = (
        token_counts.filter(is_shares_token)
        .groupBy("language")
        .agg(array(*medians).alias("char_shares"))
    )
    word_counts = token_counts.filter(~is_shares_token)
    rank = row_number().over(
        Window.partitionBy("language").orderBy(desc("uses"), "word")
    )
    top_words = (
        word_counts.withColumn("rank", rank)
        .filter(col("rank") <= common_words)
        .groupBy("language")
        .agg(sort_array(collect_list(struct("rank", "word", "uses"))).alias("top"))
    )
    totals = word_counts.groupBy("language").agg(F.sum("uses").alias("total"))
    joined = char_shares.join(top_words, "language").join(totals, "language")
    return joined.select(
        "language",
        "char_shares",
        col("top.word").alias("common_words"),
        transform("top.uses", lambda count: count / col("total")).alias("word_shares"),
    )


def evaluate_quality(
    docs: DataFrame, references: DataFrame | None = None, limits: Limits = Limits()
) -> DataFrame:
    """Add metrics for `text`, its two distances from the `lang` reference, and the `kept` flag.

    The metrics are `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` (non-blank lines that
    duplicate an earlier line) and `n_repeat_words` (words covered by repeated trigrams).
    `base_failed` flags texts that are too short or too repetitive, including null and empty ones. A
    distance is null, and its check is skipped, if the text is too short or its language has no
    reference. `references` defaults to `build_language_references(docs)`.
    """
    references = build_language_references(docs) if references is None else references
    max_word_bytes = array_max(transform("common_words", octet_length))
    # Spark broadcasts the materialized references if small, and otherwise splits skewed partitions.
    references = staged(references.withColumn("longest", max_word_bytes))
    texts = pack_rows(docs, language=_language()).join(references, "language", "left")
    texts = texts.withColumn("text", coalesce("row.text", lit("")))
    with_metrics = _add_text_metrics(_split_and_count(texts))
    with_word_counts = _count_common_words(with_metrics)
    n_chars, n_words = col("size"), col("n_words")
    char_distance = jensen_shannon_distance(
        col("char_counts"), n_chars, col("char_shares")
    )
    word_distance = jensen_shannon_distance(
        col("word_counts"), n_words, col("word_shares")
    )
    evaluated = with_word_counts.withColumns(
        {
            "char_distance": when(
                n_chars >= max(limits.min_chars_judged, 1), char_distance
            ),
            "word_distance": when(
                n_words >= max(limits.min_words_judged, 1), word_distance
            ),
            "base_failed": (n_words < limits.min_words)
            | (100 * col("n_repeat_words") > limits.max_repeat_percent * n_words),
        }
    )

    def exceeds_max_distance(kind: str, limit: float, n_items: Column) -> Column:
        tolerance = try_divide(limits.chance * size(f"{kind}_shares"), n_items)
        return (col(f"{kind}_distance") ** 2 > limit**2 + tolerance).eqNullSafe(True)

    is_char_outlier = exceeds_max_distance("char", limits.max_char_distance, n_chars)
    is_word_outlier = exceeds_max_distance("word", limits.max_word_distance, n_words)
    evaluated = evaluated.withColumn(
        "kept", ~(col("base_failed") | is_char_outlier | is_word_outlier)
    )
    return unpack_rows(
        evaluated,
        *_METRIC_COLUMNS,
        "base_failed",
        "kept",
        "char_distance",
        "word_distance",
    )


def keep_good_documents(
    docs: DataFrame, references: DataFrame | None = None, limits: Limits = Limits()
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, with only their original columns."""
    evaluated = evaluate_quality(
        pack_rows(docs, text=col("text"), lang=col("lang")), references, limits
    )
    # Filter with explode: predicate pushdown would inline each intermediate expression at every use.
    return unpack_rows(
        evaluated.select("row", explode(when(col("kept"), array(lit(0)))))
    )


def jensen_shannon_distance(counts: Column, total: Column, shares: Column) -> Column:
    """Return the distance between `counts` / `total` and `shares`, each with a remainder bin."""

    def append_remainder(probs: Column) -> Column:
        remainder = aggregate(probs, lit(1.0), lambda acc, prob: acc - prob)
        return array_append(probs, greatest(remainder, lit(0.0)))

    def kl_term(p: Column, q: Column) -> Column:
        return when(p > 0, p * log2(2 * p / (p + q))).otherwise(0.0)

    observed = append_remainder(transform(counts, lambda count: count / total))
    terms = zip_with(
        observed, append_remainder(shares), lambda p, q: kl_term(p, q) + kl_term(q, p)
    )
    return sqrt(F.abs(aggregate(terms, lit(0.0), lambda acc, term: acc + term)) / 2)


def _language() -> Column:
    return coalesce("lang", lit("")).alias("language")


def _count_characters(text_col: str, char_class: str) -> Column:
    return length(text_col) - length(regexp_replace(text_col, f"{char_class}+", ""))


def _count_common_words(texts: DataFrame) -> DataFrame:
    """Add `word_counts`. Common words are short, so a length filter skips most words."""

    def count_occurrences(word: Column) -> Column:
        return size("short") - size(array_remove("short", xxhash64(word)))

    short_words = F.filter("words", lambda word: octet_length(word) <= col("longest"))
    hashed = texts.withColumn("short", _hash_words(short_words))
    return hashed.withColumn(
        "word_counts", transform("common_words", count_occurrences)
    )


def _hash_words(words: Column | str) -> Column:
    return transform(words, lambda word: xxhash64(word))


def _is_prose_like() -> Column:
    """Check that a text has few uppercase letters and symbols, and enough distinct words."""
    counts = col("char_counts")
    n_chars = col("size")
    n_distinct = size(array_distinct(_hash_words("words")))
    is_diverse = n_distinct >= greatest(2 * sqrt(size("words")), lit(30))
    return (
        (counts[_CAPITALS] <= 0.2 * n_chars)
        & (counts[_SYMBOLS] <= 0.03 * n_chars)
        & is_diverse
    )


def _split_and_count(texts: DataFrame) -> DataFrame:
    """Add `words`, `size` and `char_counts`.

    Character classes are counted in `marked`, the text without a-z and whitespace (about 10% of it).
    """
    parts = split(regexp_replace("text", r"[\x09-\x0D]", " "), " ")
    residual_chars = regexp_replace(
        "text", f"[{string.ascii_lowercase}{string.whitespace}]+", ""
    )
    counts = array(
        *(_count_characters("marked", pattern) for pattern in _CHARACTER_CLASSES),
        size("parts") - 1,
    )
    tokenized = texts.withColumns(
        {"parts": parts, "marked": residual_chars, "size": length("text")}
    )
    return tokenized.withColumns(
        {"words": array_remove("parts", ""), "char_counts": counts}
    )


def _add_text_metrics(texts: DataFrame) -> DataFrame:
    """Add the metric columns. Repeated trigrams are found by sorting their hashes within each row."""

    def is_repeated(trigram: Column, index: Column) -> Column:
        prev_hash, next_hash = (
            get("sorted", index + offset)["phrases"] for offset in (-1, 1)
        )
        return (trigram["phrases"] == prev_hash) | (trigram["phrases"] == next_hash)

    n_trigrams = greatest(size("hashes") - 2, lit(0))
    shifted = [F.slice("hashes", start, n_trigrams) for start in (1, 2, 3)]
    trigram_hashes = reduce(
        lambda a, b: zip_with(a, b, lambda x, y: xxhash64(x, y)), shifted
    )
    positions = sequence(lit(0), n_trigrams - 1).alias("at")
    has_repeats = size(array_distinct("phrases")) < n_trigrams
    repeat_starts = F.filter("sorted", is_repeated)["at"]
    covered_positions = array_distinct(
        flatten(transform(repeat_starts, lambda i: sequence(i, i + 2)))
    )
    lines = F.filter(split("text", "\n"), lambda line: line.rlike(WORD_PATTERN))
    metrics = (
        size("words"),
        col("size") - col("char_counts")[_SPACES],
        _count_characters("marked", "[#*$%&|<>]"),
        size("lines") - size(array_distinct("lines")),
        coalesce(array_size(covered_positions), lit(0)),
    )
    return (
        texts.withColumns({"hashes": _hash_words("words"), "lines": lines})
        .withColumn("phrases", trigram_hashes)
        .withColumn(
            "sorted", when(has_repeats, sort_array(arrays_zip("phrases", positions)))
        )
        .withColumns(
            {name: value.cast("long") for name, value in zip(_METRIC_COLUMNS, metrics)}
        )
    )
