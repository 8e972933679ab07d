"""Forecast daily pickups per zone for the next week."""

from bisect import bisect_left
from collections.abc import Iterable
from datetime import date, timedelta
from itertools import accumulate
from statistics import median

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    date_add,
    explode,
    floor,
    lit,
    try_divide,
    when,
)

from tripstrata.functions.numbers import or_zero, sum_where
from tripstrata.functions.times import filter_dated_trips
from tripstrata.schemas import DATE, DOUBLE, table_schema
from tripstrata.session import create_local_dataframe

# Exponential decay half-lives: long for seasonality and zone shares, short for the citywide level.
_HALF_LIFE_DAYS = 6 * 7
_LEVEL_HALF_LIFE_DAYS = 10

# A zone needs about this many trips on a weekday for its own seasonality to get half the weight.
_PRIOR_TRIPS = 300

# A date is a spike if its trip count exceeds this multiple of the centered rolling median.
_SPIKE_FACTOR = 2
_NEIGHBOURING_DATES = 7

# Zero-demand prior as (level, weight). It dominates only if the history ended months ago.
_NO_ACTIVITY_THRESHOLDS = (0.0, 0.01)

_DAY_WEIGHTS_SCHEMA = table_schema(trip_date=DATE, weight=DOUBLE)
_CITY_WEEK_SCHEMA = table_schema(
    forecast_date=DATE, volume=DOUBLE, city_on_day=DOUBLE, city_total=DOUBLE
)


def daily_pickups(silver: DataFrame) -> DataFrame:
    """Count `trips` per pickup zone and date, omitting combinations with no trips."""
    trips_with_zone = filter_dated_trips(silver).filter(col("pulocationid").isNotNull())
    return trips_with_zone.groupBy("pulocationid", "trip_date").agg(
        count("*").alias("trips")
    )


def _weighted_median(weighted_values: Iterable[tuple[float, float]]) -> float:
    sorted_pairs = sorted(weighted_values)
    cumulative_weights = list(accumulate(weight for _, weight in sorted_pairs))
    return sorted_pairs[bisect_left(cumulative_weights, cumulative_weights[-1] / 2)][0]


class _CityDemandHistory:
    """Citywide daily trip counts before `start`. One row per date, so it is safe to collect."""

    def __init__(self, pickups: DataFrame, start: date):
        history_by_date = pickups.filter(col("trip_date") < start).groupBy("trip_date")
        self._start = start
        self._totals = dict(sorted(history_by_date.agg(F.sum("trips")).collect()))
        counts = list(self._totals.values())
        self._ratios = {
            day: counts[i]
            / median(
                counts[max(i - _NEIGHBOURING_DATES, 0) : i + _NEIGHBOURING_DATES + 1]
            )
            for i, day in enumerate(self._totals)
        }
        # Larger isolated spikes get lower weights. Sustained growth keeps its full weight.
        self.weights = {
            day: self._decay(day, _HALF_LIFE_DAYS) * min(1, _SPIKE_FACTOR / ratio) ** 2
            for day, ratio in self._ratios.items()
        }
        self._weekday_factors = [self._weekday_factor(weekday) for weekday in range(7)]

    def outlook(self, forecast_date: date) -> dict:
        """Return a date's forecast volume and the weighted same-weekday and overall trip totals."""
        levels = (
            (
                trips / self._weekday_factors[day.weekday()],
                self._decay(day, _LEVEL_HALF_LIFE_DAYS),
            )
            for day, trips in self._totals.items()
        )
        level = _weighted_median([*levels, _NO_ACTIVITY_THRESHOLDS])
        weighted_trips = {
            day: trips * self.weights[day] for day, trips in self._totals.items()
        }
        return {
            "forecast_date": forecast_date,
            "volume": level * self._weekday_factors[forecast_date.weekday()],
            "city_on_day": sum(
                n
                for day, n in weighted_trips.items()
                if day.weekday() == forecast_date.weekday()
            ),
            "city_total": sum(weighted_trips.values()),
        }

    def _decay(self, day: date, half_life: int) -> float:
        return 0.5 ** ((self._start - day).days / half_life)

    def _weekday_factor(self, weekday: int) -> float:
        days = [day for day in self._totals if day.weekday() == weekday]
        return (
            _weighted_median((self._ratios[d], self.weights[d]) for d in days)
            if days
            else 1.0
        )


def forecast_week(pickups: DataFrame, start: date) -> DataFrame:
    """Forecast seven days from `start` for every previously seen zone, using only earlier dates.

    Citywide volume is the recent level times a weekday seasonality factor. Both are weighted
    medians over all earlier dates, so they track growth but are robust to outages and duplicate
    loads. Each zone gets its recent share of that volume, adjusted by its own weekday factor, which
    is shrunk towards 1 when data is sparse. The forecast is the median of a Poisson distribution
    with that mean, which minimizes absolute error.
    """
    spark = pickups.sparkSession
    history = _CityDemandHistory(pickups, start)
    # One row per calendar date and exactly 7 rows, respectively, so both are safe to broadcast.
    day_weights = [
        {"trip_date": day, "weight": weight} for day, weight in history.weights.items()
    ]
    city_forecast = [
        history.outlook(start + timedelta(days=days_ahead)) for days_ahead in range(7)
    ]

    weighted_trips = col("trips") * col("weight")
    same_weekday = F.weekday("trip_date") == F.weekday("forecast_date")
    zone_totals = (
        pickups.filter(col("trip_date") < start)
        .join(
            broadcast(create_local_dataframe(spark, day_weights, _DAY_WEIGHTS_SCHEMA)),
            "trip_date",
            "left",
        )
        .withColumn(
            "forecast_date",
            explode(lit([row["forecast_date"] for row in city_forecast])),
        )
        .groupBy("pulocationid", "forecast_date")
        .agg(
            sum_where(same_weekday, weighted_trips).alias("on_day"),
            F.sum(weighted_trips).alias("total"),
        )
        .join(
            broadcast(create_local_dataframe(spark, city_forecast, _CITY_WEEK_SCHEMA)),
            "forecast_date",
        )
    )
    zone_share = try_divide("total", "city_total")
    zone_weekday_factor = (col("on_day") + _PRIOR_TRIPS) / (
        zone_share * col("city_on_day") + _PRIOR_TRIPS
    )
    mean = col("volume") * zone_share * zone_weekday_factor
    poisson_median = or_zero(when(mean > 0.5, floor(mean + 1 / 3 - 0.02 / mean))).cast(
        "double"
    )
    return zone_totals.select(
        "pulocationid", "forecast_date", poisson_median.alias("forecast_trips")
    )


def with_actuals_and_baseline(forecast: DataFrame, pickups: DataFrame) -> DataFrame:
    """Add actual trip counts and a seasonal naive baseline: the count one week earlier."""
    for name, lag_days in (("actual_trips", 0), ("last_week_trips", 7)):
        counts = pickups.select(
            "pulocationid",
            date_add("trip_date", lag_days).alias("forecast_date"),
            "trips",
        )
        joined = forecast.join(counts, ["pulocationid", "forecast_date"], "left")
        forecast = joined.withColumn(name, or_zero("trips")).drop("trips")
    return forecast
