"""Fleet demand reports by zone and time."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, hour, struct, when

from tripstrata.functions.times import has_valid_duration, time_bucket
from tripstrata.schemas import DROPOFF, PICKUP, TIME

_SWEEP_BUCKET_DURATION = timedelta(seconds=20)


def compute_hourly_zone_balance(silver: DataFrame) -> DataFrame:
    """Compute pickups, dropoffs and net inflow per zone, weekday (1 is Monday) and hour."""
    events = silver.selectExpr(
        f"stack(2, pulocationid, {PICKUP}, true, dolocationid, {DROPOFF}, false)"
        " AS (zone_id, time, is_pickup)"
    )
    weekday = F.weekday(col("time").cast("date")) + 1
    return (
        events.dropna()
        .groupBy("zone_id", weekday.alias("weekday"), hour("time").alias("hour_of_day"))
        .agg(
            count_if("is_pickup").alias("pickups"),
            count_if(~col("is_pickup")).alias("dropoffs"),
        )
        .withColumn("net_inflow", col("dropoffs") - col("pickups"))
    )


def compute_peak_concurrent_trips(silver: DataFrame) -> DataFrame:
    """Compute each date's peak number of concurrent trips and the time it is first reached.

    Uses a sweep line with +1 per pickup and -1 per dropoff. A trip that spans midnight gets
    another +1 at midnight, which makes dates independent. Each date is split into short time
    buckets that are swept in parallel, and each bucket's local peak is then offset by the
    running total of the preceding buckets.
    """
    midnight = col(DROPOFF).cast("date").cast(TIME)
    deltas = (
        silver.filter(has_valid_duration())
        .withColumn("carried_over", when(midnight > col(PICKUP), midnight))
        .selectExpr(
            f"stack(3, {PICKUP}, 1, {DROPOFF}, -1, carried_over, 1) AS (time, change)"
        )
        .filter(col("time").isNotNull())
        .groupBy("time")
        .agg(F.sum("change").alias("change"))
        .withColumn("slot", time_bucket(col("time"), _SWEEP_BUCKET_DURATION))
    )
    # The minimum of (-load, time) selects the highest load, with ties broken by earliest time.
    peak = F.min(struct((-col("load")).alias("negated_load"), "time")).alias("peak")
    bucket_peaks = (
        deltas.withColumn(
            "load", F.sum("change").over(Window.partitionBy("slot").orderBy("time"))
        )
        .groupBy("slot")
        .agg(F.sum("change").alias("change"), peak)
        .select("change", "peak.*", col("peak.time").cast("date").alias("service_date"))
    )
    day_window = Window.partitionBy("service_date").orderBy("time")
    starting_load = F.sum("change").over(day_window) - col("change")
    return (
        bucket_peaks.withColumn("load", starting_load - col("negated_load"))
        .filter(col("load") > 0)
        .groupBy("service_date")
        .agg(peak)
        .selectExpr(
            "service_date", "-peak.negated_load AS peak_trips", "peak.time AS peak_time"
        )
    )
