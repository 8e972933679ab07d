"""Tests that the longest matching curated rule applies and rule mining matches brute force."""

import random
import re
from collections import Counter
from itertools import combinations
from string import ascii_lowercase

import pytest

from tests.llm.corpus import (
    preserves_conflicting_columns,
    read_sample_table,
    with_conflicting_columns,
)
from tests.support import make_df, collect_dicts, collect_sorted_tuples
from tripstrata.llm import queries
from tripstrata.llm.url_filter import classify_urls, mine_block_rules
from tripstrata.schemas import INT, STRING

# Synthetic URLs mapped to their expected (host, path, rule, verdict).
CASES = {
    "https://A.Example.NET/en/x?q#f": (
        "a.example.net",
        "/en/x",
        "example.net/en/",
        "allow",
    ),
    "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
    "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
    "http://net/": ("net", "/", "net/", "block"),
    "http://example.net": ("example.net", "", None, "allow"),
    "http://example.net:80/": ("example.net:80", "/", None, "allow"),
    "http://É.example.com/de/a://b\nc": (
        "É.example.com",
        "/de/a://b\nc",
        "example.com/de/",
        "block",
    ),
    "http://win.org/fr/cash": ("win.org", "/fr/cash", "org/fr/", "allow"),
    "http://win.org/es/CASH-7": ("win.org", "/es/CASH-7", None, "block"),
    "http://win.org?/cash": ("win.org", "", None, "allow"),
    "example.net/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def make_labelled_urls_df(spark, rows):
    return make_df(spark, rows, url=STRING, bad=INT).selectExpr(
        "url", "bad = 1 AS blocked"
    )


def test_parses_and_classifies_urls(session):
    mined_rules_df = session.sql(
        "SELECT array('path:cash', 'host:win') AS tokens, 1.0D AS confidence"
    )
    pages_df = with_conflicting_columns(
        make_df(session, [(url,) for url in CASES] * 2, url=STRING)
    )
    rows = collect_dicts(
        classify_urls(pages_df, queries.CURATED_URL_RULES, mined_rules_df)
    )
    assert len(rows) == 2 * len(CASES) and preserves_conflicting_columns(rows)
    assert {
        r["url"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in rows
    } == CASES


@pytest.mark.parametrize("letters, length", [(10, 4), (26, 13)])
def test_mines_minimal_itemsets_meeting_support_and_confidence(
    without_broadcasts, letters, length
):
    rng = random.Random(2)
    baskets = [
        frozenset(rng.sample(ascii_lowercase[:letters], length)) for _ in range(400)
    ]
    labels = [
        basket >= {"a"} or basket >= {"b", "c"} or basket >= {"d", "e", "f"}
        for basket in baskets
    ]
    total_counts = Counter()
    blocked_counts = Counter()
    for basket, is_blocked in zip(baskets, labels):
        for itemset in (
            frozenset(s) for size in (1, 2, 3) for s in combinations(basket, size)
        ):
            total_counts[itemset] += 1
            blocked_counts[itemset] += is_blocked
    confident_itemsets = [
        s
        for s in total_counts
        if blocked_counts[s] >= 5 and blocked_counts[s] >= 0.9 * total_counts[s]
    ]
    rows = [
        (f"x:///{n}/{'/'.join(basket)}", int(labels[n]))
        for n, basket in enumerate(baskets)
    ]
    mined_rules_df = mine_block_rules(
        make_labelled_urls_df(
            without_broadcasts, [*rows, *rows[:50], (None, 1), ("x://y", None)]
        )
    )
    actual = {
        frozenset(token[-1] for token in r["tokens"]): r["support"]
        for r in collect_dicts(mined_rules_df)
    }
    assert actual == {
        s: blocked_counts[s]
        for s in confident_itemsets
        if not any(other < s for other in confident_itemsets)
    }


def test_mines_pair_of_low_confidence_tokens_among_higher_confidence_decoys(spark):
    decoys = "/".join(f"decoy{letter}" for letter in ascii_lowercase[:12])
    paths = [(f"cheap/{decoys}/pills", 1)] * 6
    paths += [(f"cheap/{decoys}", 0), (f"{decoys}/pills", 0)] * 3
    paths += [("cheap", 0), ("pills", 0)] * 20
    urls_df = make_labelled_urls_df(
        spark, [(f"x:///{n}/{path}", label) for n, (path, label) in enumerate(paths)]
    )
    assert collect_dicts(mine_block_rules(urls_df)) == [
        {"tokens": ["path:cheap", "path:pills"], "support": 6, "confidence": 1.0}
    ]


def test_handles_long_urls_and_empty_input(spark):
    path = "/".join(a + b for a in "abcdefgh" for b in "abcdefgh")
    urls_df = make_labelled_urls_df(
        spark, [(f"x://shop/{n}/{path}", 1) for n in range(6)]
    )
    assert set(
        collect_sorted_tuples(
            classify_urls(urls_df, {}, mine_block_rules(urls_df)), "verdict"
        )
    ) == {("block",)}
    assert classify_urls(
        urls_df.limit(0), {}, mine_block_rules(urls_df.limit(0))
    ).isEmpty()


def test_classifies_every_page_in_sample_data(spark, sample_folder):
    rows_by_id = {
        row["page_id"]: row
        for row in collect_dicts(queries.url_filter(spark, sample_folder))
    }
    pages = read_sample_table(sample_folder, "pages")
    assert len(rows_by_id) == len(pages)
    for page in pages:
        row = rows_by_id[page["page_id"]]
        host_and_path = "." + re.split("[?#]", page["url"].partition("://")[2])[0]
        matching_rules = [
            rule for rule in queries.CURATED_URL_RULES if f".{rule}" in host_and_path
        ]
        assert row["rule"] == max(matching_rules, key=len, default=None)
        mined_verdict = "block" if row["mined_rule"] else "allow"
        assert row["verdict"] == queries.CURATED_URL_RULES.get(
            row["rule"], mined_verdict
        )
