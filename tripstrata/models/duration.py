"""Predict trip duration from features available at pickup."""

import math

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, exp, greatest, hour, least, lit, log

from tripstrata.functions.times import has_typical_duration, trip_duration_minutes
from tripstrata.models.features import (
    distance_band,
    fit_until_converged,
    has_valid_distance,
    hour_of_week,
    with_feature_vector,
)
from tripstrata.schemas import PICKUP
from tripstrata.scratch import materialize_with_metric

_SHORTEST_MINUTES, _LONGEST_MINUTES = 1, 180

# Ridge penalty: the coefficient of a category with about this many trips is shrunk by half.
_PRIOR_TRIPS = 8


def _categorical_features() -> dict[str, Column]:
    return {
        "hour": hour(PICKUP),
        "hour_of_week": hour_of_week(),
        "from_zone": col("pulocationid"),
        "to_zone": col("dolocationid"),
        "vendor": col("vendorid"),
    }


def _with_features(df: DataFrame) -> DataFrame:
    with_quadratic_term = df.withColumn("log_miles_squared", col("log_miles") ** 2)
    return with_feature_vector(
        with_quadratic_term, _categorical_features(), ["log_miles", "log_miles_squared"]
    )


def filter_valid_trips(silver: DataFrame) -> DataFrame:
    """Return the trips with a plausible distance and duration for training or scoring."""
    return silver.filter(has_valid_distance() & has_typical_duration())


def train_duration_model(trips: DataFrame, path: str) -> bool:
    """Fit and save a ridge regression of log minutes. With no trips, return False without saving.

    On the log scale, rush hours and slow zones have multiplicative effects, and the prediction is
    a typical duration that is not skewed by a few very slow trips.
    """
    training_df, trip_count = materialize_with_metric(
        trips.withColumns(_categorical_features())
        .groupBy(*_categorical_features(), distance_band(4).alias("band"))
        .agg(
            avg(log("trip_distance")).alias("log_miles"),
            avg(log(trip_duration_minutes())).alias("label"),
            count("*").alias("weight"),
        ),
        F.sum("weight"),
    )
    if not trip_count:
        return False
    regression = LinearRegression(
        weightCol="weight",
        regParam=_PRIOR_TRIPS / trip_count,
        standardization=False,
        solver="l-bfgs",
        tol=1e-4,
    )
    fit_until_converged(regression, _with_features(training_df)).save(path)
    return True


def predict_durations(trips: DataFrame, path: str) -> DataFrame:
    """Add `predicted_minutes` from the saved model. Dropoff times and amounts are not used."""
    features_df = trips.withColumns(_categorical_features()).withColumn(
        "log_miles", log("trip_distance")
    )
    scored = LinearRegressionModel.load(path).transform(_with_features(features_df))
    min_log_minutes = lit(math.log(_SHORTEST_MINUTES))
    max_log_minutes = lit(math.log(_LONGEST_MINUTES))
    predicted_minutes = exp(
        least(greatest("prediction", min_log_minutes), max_log_minutes)
    )
    return scored.select(*trips.columns, predicted_minutes.alias("predicted_minutes"))
