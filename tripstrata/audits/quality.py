"""Daily data quality checks and column profiling for silver trips."""

import functools
import operator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    sqrt,
    try_divide,
)

from tripstrata.functions.numbers import finite_or_null, or_zero, sum_where
from tripstrata.functions.times import has_valid_duration, with_trip_date
from tripstrata.schemas import (
    CHARGE_COLUMNS,
    DATE,
    DOUBLE,
    INT,
    LONG,
    STRING,
    TRIP,
    table_schema,
)
from tripstrata.session import create_local_dataframe
from tripstrata.sources.tables import Table

QUALITY_REPORT_SCHEMA = table_schema(
    trip_date=DATE,
    trips=LONG,
    bad_times=LONG,
    bad_distance=LONG,
    bad_passengers=LONG,
    bad_amount=LONG,
    bad_total=LONG,
    bad_flag=LONG,
    failed_any=LONG,
)
NUMERIC_COLUMNS = tuple(field.name for field in TRIP if field.dataType in (INT, DOUBLE))


def sum_of_charges() -> Column:
    """Return the expected `total_amount`, treating null charges as 0."""
    return functools.reduce(operator.add, map(or_zero, CHARGE_COLUMNS))


def quality_rules() -> dict[str, Column]:
    """Return each rule's failure condition. A null in a required value fails the rule."""

    def violates(constraint: Column) -> Column:
        return ~coalesce(constraint, lit(False))

    fare = finite_or_null("fare_amount")
    total = finite_or_null("total_amount")
    return {
        "bad_times": violates(has_valid_duration()),
        "bad_distance": violates(finite_or_null("trip_distance") > 0),
        "bad_passengers": violates(finite_or_null("passenger_count") >= 1),
        "bad_amount": violates((fare >= 0) & (total >= 0)),
        "bad_total": or_zero(F.abs(total - finite_or_null(sum_of_charges()))) > 0.005,
        "bad_flag": violates(col("store_and_fwd_flag").isin("Y", "N")),
    }


def build_daily_quality_report(silver: DataFrame) -> DataFrame:
    """Count the trips failing each rule, and any rule, per pickup date (including null)."""
    rules = quality_rules()
    return (
        with_trip_date(silver)
        .withColumns(rules)
        .groupBy("trip_date")
        .agg(
            count("*").alias("trips"),
            *(count_if(name).alias(name) for name in rules),
            count_if(greatest(*rules)).alias("failed_any"),
        )
    )


def write_quality_report(silver: Table, report_table: Table) -> None:
    """Overwrite the quality report with one built from the current silver rows."""
    report_table.replace(build_daily_quality_report(silver.read()))


def profile_columns(silver: DataFrame) -> DataFrame:
    """Return null and exact distinct counts, range, mean and stddev for each numeric trip column.

    Silver is scanned once to build per-column histograms, from which all statistics are derived.
    """
    histogram_df = (
        silver.select(*(col(name).cast("double") for name in NUMERIC_COLUMNS))
        .unpivot([], list(NUMERIC_COLUMNS), "column_name", "raw")
        .groupBy("column_name", "raw")
        .agg(count("*").alias("rows"))
    )
    # Union in the column names so that each has a row even if silver is empty.
    columns_df = create_local_dataframe(
        silver.sparkSession,
        [{"column_name": name, "rows": 0} for name in NUMERIC_COLUMNS],
        table_schema(column_name=STRING, raw=DOUBLE, rows=LONG),
    )
    values_df = histogram_df.unionByName(columns_df).withColumn(
        "value", finite_or_null("raw")
    )
    value, row_count = col("value"), col("rows")
    finite_count = sum_where(value.isNotNull(), row_count)
    # One row per column, so it is safe to broadcast.
    means_df = values_df.groupBy("column_name").agg(
        try_divide(F.sum(value * row_count), finite_count).alias("mean")
    )
    variance = try_divide(
        F.sum(row_count * (value - col("mean")) ** 2), finite_count - 1
    )
    return (
        values_df.join(broadcast(means_df), "column_name")
        .groupBy("column_name")
        .agg(
            sum_where(col("raw").isNull(), row_count).alias("null_rows"),
            sum_where(col("raw").isNotNull() & value.isNull(), row_count).alias(
                "non_finite_rows"
            ),
            finite_count.alias("finite_rows"),
            count(value).alias("distinct_values"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            F.max("mean").alias("mean_value"),
            sqrt(variance).alias("stddev_value"),
        )
    )
