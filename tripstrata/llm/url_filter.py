"""URL filtering with curated rules and association rules mined from labelled URLs.

Curated rules match on host and path and take precedence. For all other URLs, FP-growth finds token
sets that are frequent among blocked URLs, and the high-confidence sets become block rules. The
implementation uses only Spark's built-in functions and MLlib's FP-growth.
"""

import math
import string
from collections.abc import Mapping

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_join,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    greatest,
    isnull,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
)

from tripstrata.llm.frames import pack_rows, get_shuffle_partitions, staged, unpack_rows

ALLOW, BLOCK = "allow", "block"

# Captures the host, path and query of a URL.
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"

# Number of tokens per part when splitting a URL's tokens into baskets.
_TOKENS_PER_PART = 3


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host from the first `://` to `/`, `?` or `#`; empty if absent."""
    return translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def url_path(url: Column) -> Column:
    """Extract the path after the host, up to `?` or `#`; empty if the URL is null or lacks `://`."""
    return _extract_url_part(url, 2)


def url_tokens(url: Column) -> Column:
    """Return distinct lowercase alphabetic tokens prefixed by URL component, e.g. `host:shop`."""

    def tokenize(component: str, group: int) -> Column:
        tokens = regexp_extract_all(
            lower(_extract_url_part(url, group)), lit(r"\p{L}+"), 0
        )
        return transform(tokens, lambda token: concat(lit(f"{component}:"), token))

    return array_distinct(
        concat(tokenize("host", 1), tokenize("path", 2), tokenize("query", 3))
    )


def mine_block_rules(
    labelled: DataFrame,
    min_confidence: float = 0.9,
    min_support: float = 0.002,
    min_urls: int = 5,
    max_tokens: int = 3,
) -> DataFrame:
    """Mine rules (`tokens`, `support`, `confidence`) from rows with `url` and boolean `blocked`.

    A rule has at most `max_tokens` tokens, ordered rarest first. They must co-occur in at least a
    `min_support` fraction of the blocked URLs and in at least `min_urls` of them, and at least a
    `min_confidence` fraction of the matching labelled URLs must be blocked. Supersets of other
    rules are pruned. URLs are deduplicated and labelled by majority vote; null URLs and labels are
    ignored.

    All qualifying rules are found regardless of URL length. FP-growth generates the candidate
    itemsets, and their support and confidence are then computed over all labelled URLs.
    """
    labels_by_url = labelled.dropna(subset=["url", "blocked"]).groupBy("url")
    urls = labels_by_url.agg((avg(col("blocked").cast("int")) > 0.5).alias("blocked"))
    urls = staged(urls.withColumn("found", url_tokens(col("url"))))
    blocked_urls = urls.filter("blocked")
    min_count = max(min_urls, math.ceil(min_support * blocked_urls.count()), 1)
    frequent_tokens = staged(
        _build_postings(urls)
        .groupBy("token")
        .agg(count_if("blocked").alias("support"), count("*").alias("uses"))
        .filter(col("support") >= min_count)
    )
    baskets = staged(
        _split_baskets(
            _build_baskets(blocked_urls, frequent_tokens, min_confidence), max_tokens
        )
    )
    candidates = _mine_frequent_itemsets(
        baskets, frequent_tokens, min_count, max_tokens
    )
    confidence = avg(col("blocked").cast("int")).alias("confidence")
    rules = staged(
        _match_mined_rules(urls, candidates)
        .groupBy("tokens")
        .agg(count_if("blocked").alias("support"), confidence)
        .filter((col("support") >= min_count) & (col("confidence") >= min_confidence))
    )
    redundant_rules = _match_mined_rules(
        rules.select(col("tokens").alias("found")), rules
    ).filter("found != tokens")
    return rules.join(
        redundant_rules.select(col("found").alias("tokens")), "tokens", "left_anti"
    )


def classify_urls(
    pages: DataFrame, curated_rules: Mapping[str, str], mined_rules: DataFrame
) -> DataFrame:
    """Add each `url`'s `host`, `path` and `verdict`, plus the matching `rule` or `mined_rule`.

    `curated_rules` maps rules such as `example.org/docs/` to a verdict. A rule matches its host and
    all subdomains by path prefix, and the longest match takes precedence. A URL with no curated
    match is blocked if it contains all tokens of a rule in `mined_rules`; the highest-confidence
    match is reported. All other URLs are allowed, including null and malformed ones. Duplicate URLs
    are looked up once.
    """
    url = col("url")
    parsed = pack_rows(
        pages, url=coalesce(url, lit("")), host=url_host(url), path=url_path(url)
    )
    curated_match = lit(None).cast("struct<rule: string, verdict: string>")
    for rule in sorted(curated_rules, key=len):
        entry = struct(
            lit(rule).alias("rule"), lit(curated_rules[rule]).alias("verdict")
        )
        curated_match = when(_matches_curated_rule(rule), entry).otherwise(
            curated_match
        )
    with_curated = parsed.withColumn("curated", curated_match)
    unmatched_urls = with_curated.filter("curated IS NULL").select("url").distinct()
    best_rule = F.min(
        struct(-col("confidence"), array_join("tokens", " ").alias("name"))
    )
    mined_matches = staged(
        _match_mined_rules(
            unmatched_urls.withColumn("found", url_tokens(url)), staged(mined_rules)
        )
        .groupBy("url")
        .agg(best_rule["name"].alias("mined_rule"))
    )
    mined_verdict = when(isnull("mined_rule"), ALLOW).otherwise(BLOCK)
    classified = with_curated.join(mined_matches, "url", "left").withColumns(
        {
            "rule": col("curated.rule"),
            "verdict": coalesce("curated.verdict", mined_verdict),
        }
    )
    return unpack_rows(classified, "host", "path", "rule", "verdict", "mined_rule")


def _extract_url_part(url: Column, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PARTS_PATTERN, group)


def _matches_curated_rule(rule: str) -> Column:
    host, slash, path = rule.partition("/")
    in_domain = (col("host") == host) | col("host").endswith(f".{host}")
    return in_domain & col("path").startswith(slash + path)


def _build_postings(urls: DataFrame) -> DataFrame:
    return urls.withColumn("token", explode("found"))


def _match_mined_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each URL to the materialized rules whose `tokens` are a subset of its `found` tokens.

    Each rule is indexed by its rarest token only, so the join produces few candidates per URL and
    no duplicate pairs.
    """
    index = rules.withColumn("token", col("tokens")[0])
    has_all_tokens = size(array_except("tokens", "found")) == 0
    return _build_postings(urls).join(index, "token").filter(has_all_tokens)


def _build_baskets(
    blocked_urls: DataFrame, frequent_tokens: DataFrame, min_confidence: float
) -> DataFrame:
    """Collect the frequent `tokens` of each URL into baskets.

    A token that qualifies as a rule by itself cannot be in a longer rule, so it gets its own basket.
    """
    is_rule = col("support") / col("uses") >= min_confidence
    return (
        _build_postings(blocked_urls)
        .join(frequent_tokens, "token")
        .groupBy("url", when(is_rule, col("token")))
        .agg(sort_array(collect_list("token")).alias("tokens"))
        .select("tokens")
    )


def _split_baskets(baskets: DataFrame, max_tokens: int) -> DataFrame:
    """Split each basket into parts and emit an `items` basket per combination of `max_tokens` parts.

    FP-growth enumerates all subsets of a frequent basket, which is only feasible for small baskets.
    Any `max_tokens` tokens of a basket still co-occur at least once, so no itemset loses support.
    """
    num_parts = greatest(
        ceil(size("tokens") / _TOKENS_PER_PART).cast("int"), lit(max_tokens)
    )
    part = col("part")
    combinations = baskets.withColumns(
        {"items": F.slice("tokens", 1, 0), "part": lit(-1)}
    )
    for remaining in range(max_tokens, 0, -1):
        combinations = combinations.withColumn(
            "part", explode(sequence(part + 1, num_parts - remaining))
        )
        part_tokens = F.slice("tokens", part * _TOKENS_PER_PART + 1, _TOKENS_PER_PART)
        combinations = combinations.withColumn("items", concat("items", part_tokens))
    return combinations.select("items")


def _mine_frequent_itemsets(
    baskets: DataFrame, frequent_tokens: DataFrame, min_count: int, max_tokens: int
) -> DataFrame:
    """Return the itemsets (`tokens`) found in at least `min_count` baskets, rarest token first."""
    num_baskets = baskets.count()
    if num_baskets < min_count:
        return baskets.toDF("tokens").limit(0)
    fp_growth = FPGrowth(
        minSupport=(min_count - 0.5) / num_baskets,
        numPartitions=get_shuffle_partitions(baskets.sparkSession),
    )
    itemsets = fp_growth.fit(baskets).freqItemsets.filter(size("items") <= max_tokens)
    sorted_by_frequency = sort_array(collect_list(struct("uses", "token")))
    return staged(
        itemsets.select("items", explode("items").alias("token"))
        .join(frequent_tokens, "token")
        .groupBy("items")
        .agg(sorted_by_frequency["token"].alias("tokens"))
        .select("tokens")
    )
