"""Helpers for building small test corpora from synthetic text."""

import random
from itertools import accumulate

import pyarrow.parquet as pq

from tripstrata.schemas import LONG, STRING, table_schema
from tripstrata.session import create_local_dataframe

DOCUMENTS_SCHEMA = table_schema(
    doc_id=LONG, text=STRING, lang=STRING, source=STRING, n_chars=LONG
)

# Names that could collide with the operators' intermediate columns.
CONFLICTING_COLUMNS = (
    "row",
    "id",
    "variant",
    "words",
    "size",
    "rate",
    "cut",
    "group",
    "found",
    "a.b",
)

_COMMON_WORDS = (
    "the of and to a in is that it for was on with as be by this are at from".split()
)
_SYLLABLES = "ba de ki lo mu na pe ri so tu ve wa xi yo zu ché".split()
_ZIPF_CUM_WEIGHTS = list(
    accumulate(1 / rank for rank in range(1, len(_COMMON_WORDS) + 1))
)


def generate_words(seed, count):
    """Generate synthetic words mixed with English stop words at realistic frequencies."""
    rng = random.Random(seed)
    return [
        (
            rng.choices(_COMMON_WORDS, cum_weights=_ZIPF_CUM_WEIGHTS)[0]
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=3))
        )
        for _ in range(count)
    ]


def prose(seed, count=200):
    """Generate text that shares no passage with text generated from any other seed."""
    return " ".join(generate_words(seed, count))


def make_documents_df(spark, rows):
    """Build a documents DataFrame from texts (IDs start at 0) or `(doc_id, text, ...)` tuples."""
    tuples = [row if isinstance(row, tuple) else (n, row) for n, row in enumerate(rows)]
    defaults = {"lang": "en", "source": "web"}
    records = [defaults | dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in tuples]
    return create_local_dataframe(
        spark,
        [{"n_chars": len(r["text"] or "")} | r for r in records],
        DOCUMENTS_SCHEMA,
    )


def with_conflicting_columns(df):
    """Add a column with a sentinel value for each name in `CONFLICTING_COLUMNS`."""
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS))


def preserves_conflicting_columns(rows):
    """Return whether every row still has the sentinel value in all `CONFLICTING_COLUMNS`."""
    return all(row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS)


def read_sample_table(folder, name):
    """Read a sample Parquet table as a list of dicts."""
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


EDGE_CASE_ROWS = [
    (900, None, None, None),
    (901, "", "en", None),
    (902, " \t\n\x0b\x0c\r", None, "web"),
    (903, "one"),
    (904, "Ünï\u00a0cödé \u2581 😀\x00 中文 ﬁ"),
    (905, prose("repeated row")),
    (905, prose("repeated row")),
    (906, prose("one text of an id")),
    (906, prose("another text of that id")),
    (None, prose("no id")),
    (907, prose("very long", 60_000)),
]
