"""Unsupervised anomaly scoring to detect likely meter faults and fraud.

Each signal compares a trip metric with a peer group: fare per mile with trips of the same rate
code and distance band, distance with trips on the same route, and so on. Deviations are absolute
robust z-scores, based on the median and interquartile range (IQR) so that outliers do not skew
them. The score is the L2 norm of all deviations, so several unusual signals add up. The strongest
signal is reported as the explanation.
"""

import functools
import operator
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    isnull,
    lit,
    log,
    log1p,
    percentile,
    sqrt,
    try_divide,
    when,
    xxhash64,
)

from tripstrata.audits.quality import sum_of_charges
from tripstrata.functions.numbers import finite_or_null, or_zero
from tripstrata.functions.times import trip_duration_minutes, with_trip_date
from tripstrata.models.features import distance_band, hour_of_week
from tripstrata.operators.joins import lookup_join
from tripstrata.schemas import DROPOFF, PICKUP, ROUTE_COLUMNS
from tripstrata.scratch import materialize

SUSPECT_SCORE = 6.0

# The deviation assigned to impossible values, and the threshold for logarithmic dampening.
_IMPOSSIBLE_VALUE_DEVIATION = 10.0
_EXTREME_DEVIATION = 25.0

# Number of peers at which the peer group and the global baseline have equal weight.
_PRIOR_PEERS = 2
_IQR_IN_SIGMAS = 1.349

# Columns a meter must always report, and the penalty per null value in standard deviations.
_REQUIRED_COLUMNS = (
    "vendorid",
    PICKUP,
    DROPOFF,
    *ROUTE_COLUMNS,
    "trip_distance",
    "fare_amount",
    "total_amount",
)
_MISSING_VALUE_PENALTY = 3.0

# Difference between the total and the sum of charges that counts as one deviation. Working meters
# often omit a small surcharge from one of them, which should raise the score but not flag the trip.
_TOTAL_SIGMA = 1.0


class Signal(NamedTuple):
    """A trip metric, its peer group columns, and a lower bound on its standard deviation."""

    value: Column
    peers: tuple[Column | str, ...]
    least_sigma: float


def _peer_signals() -> dict[str, Signal]:
    """Return the peer group signals, using absolute amounts since a refund is not itself a fault."""
    fare = F.abs("fare_amount")
    miles = col("trip_distance")
    log_miles = log(miles + 1)
    return {
        "fare": Signal(log(fare) - log_miles, ("ratecodeid", distance_band(2)), 0.1),
        "pace": Signal(
            log(trip_duration_minutes()) - log_miles,
            (hour_of_week(), distance_band(1)),
            0.2,
        ),
        "detour": Signal(log_miles, ROUTE_COLUMNS, 0.15),
        "tip": Signal(
            log1p(try_divide(F.abs("tip_amount"), fare)), ("payment_type",), 0.05
        ),
    }


def _rule_deviations() -> dict[str, Column]:
    """Return rule-based deviations. Each overrides a peer signal of the same name if greater."""

    def penalize_non_positive(value: Column) -> Column:
        is_valid = value.isNull() | (finite_or_null(value) > 0)
        return when(is_valid, 0.0).otherwise(_IMPOSSIBLE_VALUE_DEVIATION)

    null_count = sum(col(name).isNull().cast("int") for name in _REQUIRED_COLUMNS)
    is_distance_null_or_valid = (
        col("trip_distance").isNull() | distance_band(1).isNotNull()
    )
    return {
        "fare": penalize_non_positive(F.abs("fare_amount")),
        "pace": penalize_non_positive(trip_duration_minutes()),
        "detour": when(is_distance_null_or_valid, 0.0).otherwise(
            _IMPOSSIBLE_VALUE_DEVIATION
        ),
        "tip": lit(0.0),
        "total": or_zero(F.abs(col("total_amount") - sum_of_charges()) / _TOTAL_SIGMA),
        "missing": null_count * _MISSING_VALUE_PENALTY,
    }


def _measure_signals(silver: DataFrame, signals: dict[str, Signal]) -> DataFrame:
    """Compute each trip's rule-based deviations, signal values and hashed peer group keys."""
    columns = [
        rule.alias(f"{name}_deviation") for name, rule in _rule_deviations().items()
    ]
    for name, signal in signals.items():
        # xxhash64 skips nulls, so include null indicators in the hash.
        peer_key = xxhash64(*signal.peers, *map(isnull, signal.peers))
        columns += [
            finite_or_null(signal.value).alias(name),
            peer_key.alias(f"{name}_peers"),
        ]
    return with_trip_date(silver).select("id", "trip_date", *columns)


def _compute_peer_baselines(
    trip_signals: DataFrame, signals: dict[str, Signal]
) -> DataFrame:
    """Compute the `median`, robust `sigma` and `trips` count per `signal` and `peers` group.

    A null `peers` marks the global baseline. Values are on a log scale, so a histogram with 1%
    bins stays small regardless of group size.
    """
    stack_args = ", ".join(
        f"'{name}', {name}_peers, rint({name} * 100) / 100" for name in signals
    )
    binned = trip_signals.selectExpr(
        f"stack({len(signals)}, {stack_args}) AS (signal, peers, step)"
    ).dropna()
    histogram = binned.groupBy("signal", "peers", "step").count()
    quartiles = percentile("step", [0.25, 0.5, 0.75], col("count"))
    sigma = (quartiles[2] - quartiles[0]) / _IQR_IN_SIGMAS
    return histogram.groupingSets(
        [("signal", "peers"), ("signal",)], "signal", "peers"
    ).agg(
        quartiles[1].alias("median"),
        sigma.alias("sigma"),
        F.sum("count").alias("trips"),
    )


def _dampen_deviation(deviation: Column) -> Column:
    """Log-scale extreme deviations so they keep their order but do not dominate or overflow."""
    log_excess = or_zero(log1p(finite_or_null(deviation) - _EXTREME_DEVIATION))
    return when(deviation <= _EXTREME_DEVIATION, deviation).otherwise(
        _EXTREME_DEVIATION + log_excess
    )


def _compute_deviations(silver: DataFrame) -> DataFrame:
    """Return each trip's `id`, `trip_date` and one `<signal>_deviation` per signal, in two passes.

    Baselines of small peer groups are shrunk towards the global baseline.
    """
    signals = _peer_signals()
    trip_signals = _measure_signals(silver, signals)
    baselines = materialize(_compute_peer_baselines(trip_signals, signals))
    peer_weight = (col("trips") - 1) / (col("trips") - 1 + _PRIOR_PEERS)
    for name, _, global_median, global_sigma, _ in sorted(
        baselines.filter("peers IS NULL").collect()
    ):
        peer_baselines = baselines.filter(col("signal") == name).dropna().drop("signal")
        median = peer_weight * col("median") + (1 - peer_weight) * global_median
        sigma = peer_weight * col("sigma") + (1 - peer_weight) * global_sigma
        peer_deviation = F.abs(col(name) - median) / greatest(
            sigma, lit(signals[name].least_sigma)
        )
        join_key = f"{name}_peers"
        trip_signals = (
            lookup_join(
                trip_signals,
                peer_baselines.withColumnRenamed("peers", join_key),
                [join_key],
                "id",
                "left",
            )
            .withColumn(
                f"{name}_deviation", greatest(f"{name}_deviation", peer_deviation)
            )
            .drop("median", "sigma", "trips")
        )
    deviation_columns = [
        name for name in trip_signals.columns if name.endswith("_deviation")
    ]
    return trip_signals.select(
        "id",
        "trip_date",
        *(_dampen_deviation(col(name)).alias(name) for name in deviation_columns),
    )


def anomaly_scores(silver: DataFrame) -> DataFrame:
    """Return each trip's anomaly score, suspect flag, strongest signal and signal deviations."""
    deviations = _compute_deviations(silver)
    deviation_columns = deviations.columns[2:]
    score = sqrt(
        functools.reduce(operator.add, (col(name) ** 2 for name in deviation_columns))
    )
    labels = [
        when(col(name) == col("strongest"), name.removesuffix("_deviation"))
        for name in deviation_columns
    ]
    scored = deviations.withColumns(
        {"anomaly_score": score, "strongest": greatest(*deviation_columns)}
    )
    return scored.select(
        "id",
        "trip_date",
        "anomaly_score",
        (col("anomaly_score") >= SUSPECT_SCORE).alias("is_suspect"),
        coalesce(*labels).alias("main_signal"),
        *deviation_columns,
    )
