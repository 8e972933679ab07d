"""Revenue reports: period metrics, zone trends, the daily ledger and refund matching."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    inline,
    lit,
    struct,
    trunc,
    unix_date,
    when,
)

from tripstrata.functions.figures import (
    METRIC_INPUT_COLUMNS,
    MEASURES,
    merge_subtotals,
    compute_daily_metrics,
    metrics_from_subtotals,
    subtotal_aggregates,
)
from tripstrata.functions.numbers import (
    nullify_non_finite,
    finite_or_null,
    is_finite,
    or_zero,
    sum_where,
)
from tripstrata.functions.payloads import digest, parse_trips
from tripstrata.functions.times import filter_dated_trips, with_trip_date
from tripstrata.operators.joins import lookup_join
from tripstrata.operators.ordering import with_row_numbers
from tripstrata.operators.spreading import across_cores
from tripstrata.schemas import CHARGE_COLUMNS, RIDE_KEY
from tripstrata.scratch import materialize


def compute_clean_daily_metrics(bronze: DataFrame) -> DataFrame:
    """Compute daily metrics over deduplicated payloads, treating NaN and infinity as null."""
    has_non_finite = greatest(
        *(col(name).isNotNull() & ~is_finite(name) for name in MEASURES)
    )
    # Identical payloads parse to identical values, so the extra grouping columns split no groups.
    deduplicated = (
        filter_dated_trips(parse_trips(across_cores(bronze), METRIC_INPUT_COLUMNS))
        .groupBy(digest("json_data").alias("payload"), "trip_date", *MEASURES)
        .agg(count("*").alias("copies"))
        .withColumn("is_blanked", has_non_finite)
    )
    return compute_daily_metrics(
        nullify_non_finite(deduplicated),
        F.sum(col("copies") - 1).alias("dropped_copies"),
        count_if("is_blanked").alias("blanked_trips"),
    )


def compute_period_metrics(silver: DataFrame) -> DataFrame:
    """Roll up the gold metrics by week, month and overall, per vendor and across vendors.

    Trips are pre-aggregated to daily sums and counts, so only those fan out to the six groupings.
    """
    periods_expr = """stack(3,
        'week', trunc(trip_date, 'week'), 'month', trunc(trip_date, 'month'), 'all', NULL
    ) AS (grain, period_start)"""
    return (
        filter_dated_trips(silver)
        .groupBy("trip_date", "vendorid")
        .agg(*subtotal_aggregates())
        .selectExpr("*", periods_expr)
        .withColumn("all_vendors", explode(lit([False, True])))
        .withColumn("vendorid", when(~col("all_vendors"), col("vendorid")))
        .groupBy("grain", "period_start", "all_vendors", "vendorid")
        .agg(*merge_subtotals())
        .select(
            "grain",
            "period_start",
            "all_vendors",
            "vendorid",
            *metrics_from_subtotals(),
        )
    )


def compute_revenue_trend(silver: DataFrame) -> DataFrame:
    """Compute daily trips and revenue per pickup zone, with 7-day and month-to-date trends."""
    zone_window = Window.partitionBy("pulocationid").orderBy(unix_date("trip_date"))
    rolling_7d_window = zone_window.rangeBetween(-6, 0)
    week_ago_window = zone_window.rangeBetween(-7, -7)
    month_window = Window.partitionBy(
        "pulocationid", trunc("trip_date", "month")
    ).orderBy("trip_date")
    return (
        filter_dated_trips(silver)
        .filter(col("pulocationid").isNotNull())
        .groupBy("pulocationid", "trip_date")
        .agg(
            count("*").alias("trips"),
            sum_where(finite_or_null("total_amount") > 0, "total_amount").alias(
                "revenue"
            ),
        )
        .select(
            "*",
            F.sum("trips").over(rolling_7d_window).alias("trips_7d"),
            F.sum("revenue").over(rolling_7d_window).alias("revenue_7d"),
            or_zero(F.sum("trips").over(week_ago_window)).alias("trips_week_before"),
            F.sum("revenue").over(month_window).alias("revenue_month_to_date"),
        )
    )


def build_charge_ledger(silver: DataFrame) -> DataFrame:
    """Aggregate charges and refunds by day, payment type and charge type."""

    def aggregate_charge(charge_column: str) -> Column:
        amount = finite_or_null(charge_column)
        return struct(
            lit(charge_column).alias("charge"),
            count_if(amount > 0).alias("charged_trips"),
            sum_where(amount > 0, amount).alias("charged_amount"),
            count_if(amount < 0).alias("refunded_trips"),
            sum_where(amount < 0, -amount).alias("refunded_amount"),
        )

    return (
        filter_dated_trips(silver)
        .groupBy("trip_date", "payment_type")
        .agg(array(*map(aggregate_charge, CHARGE_COLUMNS)).alias("accounts"))
        .select("trip_date", "payment_type", inline("accounts"))
        .filter(col("charged_trips") + col("refunded_trips") > 0)
    )


def match_refunds(silver: DataFrame) -> DataFrame:
    """Match each refund to a charge with the same ride key and exact opposite amount, if any.

    With multiple candidates, the nth refund by id matches the nth charge, so none is used twice.
    """
    has_ride_key = expr(" AND ".join(f"{name} IS NOT NULL" for name in RIDE_KEY))
    join_key = when(
        has_ride_key, struct(*RIDE_KEY, F.abs("total_amount").alias("amount"))
    )
    amount = col("total_amount")
    is_refund = col("is_refund")
    payments = (
        with_trip_date(silver)
        .filter(is_finite("total_amount"))
        .select("id", "trip_date", amount, join_key.alias("sale"))
    )
    refunds = materialize(payments.filter(amount < 0))
    keyed_refunds = refunds.filter(col("sale").isNotNull())
    refund_keys = keyed_refunds.select("sale").distinct()
    charges = lookup_join(payments.filter(amount > 0), refund_keys, ["sale"], "id")
    candidates = materialize(
        keyed_refunds.unionByName(charges).withColumn("is_refund", amount < 0)
    )
    pairs = (
        with_row_numbers(candidates, ["sale", "is_refund"], ["id"], "nth")
        .groupBy("sale", "nth", "trip_date")
        .agg(
            F.max(when(is_refund, col("id"))).alias("refund_id"),
            F.max(when(~is_refund, col("id"))).alias("charge_id"),
        )
        .filter(col("refund_id").isNotNull())
        .selectExpr(
            "refund_id", "charge_id", "trip_date", "sale.amount AS refunded_amount"
        )
    )
    null_key_refunds = refunds.filter(col("sale").isNull()).selectExpr(
        "id AS refund_id", "trip_date", "-total_amount AS refunded_amount"
    )
    return pairs.unionByName(null_key_refunds, allowMissingColumns=True)
