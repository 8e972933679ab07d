"""Refresh gold incrementally from running totals, without re-reading old silver rows.

This is the cheapest way to refresh gold as long as silver is append-only. After repairing silver,
rebuild from an empty totals table.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstrata.functions.figures import (
    SUBTOTAL_COUNTS,
    SUBTOTAL_SUMS,
    merge_subtotals,
    metrics_from_subtotals,
    subtotal_aggregates,
)
from tripstrata.functions.times import filter_dated_trips, with_trip_date
from tripstrata.plans.backlog import filter_after_position
from tripstrata.schemas import DATE, DOUBLE, GOLD, LONG, table_schema
from tripstrata.sources.tables import Table

DAILY_TOTALS_SCHEMA = table_schema(
    trip_date=DATE,
    **dict.fromkeys(SUBTOTAL_COUNTS, LONG),
    **dict.fromkeys(SUBTOTAL_SUMS, DOUBLE),
    last_silver_id=LONG,
)
GOLD_WITH_LINEAGE_SCHEMA = table_schema(GOLD, last_silver_id=LONG)


def apply_increment(increment_df: DataFrame, totals: Table, gold: Table) -> None:
    """Merge new silver rows into the daily totals and derive gold from them.

    Increments must arrive in id order. The totals table has one row per date plus one for trips
    without a date. Its maximum `last_silver_id` is the high-water mark, so the totals and the mark
    advance in a single write and redelivered rows are ignored.
    """
    existing_totals = totals.read()
    high_water_mark = existing_totals.agg(F.max("last_silver_id")).first()[0]
    new_df = (
        increment_df
        if high_water_mark is None
        else filter_after_position(increment_df, high_water_mark)
    )
    new_totals = (
        with_trip_date(new_df)
        .groupBy("trip_date")
        .agg(*subtotal_aggregates(), F.max("id").alias("last_silver_id"))
    )
    totals.replace(
        existing_totals.unionByName(new_totals)
        .groupBy("trip_date")
        .agg(*merge_subtotals(), F.max("last_silver_id").alias("last_silver_id"))
    )
    daily_totals = filter_dated_trips(totals.read())
    gold.replace(
        daily_totals.select("trip_date", *metrics_from_subtotals(), "last_silver_id")
    )
