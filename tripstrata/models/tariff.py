"""Least-squares estimates of each vendor's effective tariff from its metered trips."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, covar_pop, sqrt, var_pop, when

from tripstrata.functions.times import has_typical_duration, trip_duration_minutes
from tripstrata.models.features import has_valid_distance

_METERED_RATE_CODE = 1
_MAX_FARE = 500
_MIN_TRIPS = 20

# Distance and duration are treated as collinear unless 1 - r^2 exceeds this tolerance.
_COLLINEARITY_TOLERANCE = 1e-12


def fit_tariffs(silver: DataFrame) -> DataFrame:
    """Fit fare = base_fare + per_mile * miles + per_minute * minutes for each vendor.

    A single aggregation computes the means and covariances for all vendors. With two predictors,
    the normal equations have a closed-form solution. All three coefficients and the RMSE are null
    if the solution is not unique.
    """
    metered_trips = silver.filter(
        col("vendorid").isNotNull()
        & (col("ratecodeid") == _METERED_RATE_CODE)
        & (col("fare_amount") > 0)
        & (col("fare_amount") <= _MAX_FARE)
        & has_valid_distance()
        & has_typical_duration()
    ).withColumn("minutes", trip_duration_minutes())
    miles = "trip_distance"
    minutes = "minutes"
    fare = "fare_amount"

    var_miles = var_pop(miles)
    var_minutes = var_pop(minutes)
    cov_miles_minutes = covar_pop(miles, minutes)
    cov_miles_fare = covar_pop(miles, fare)
    cov_minutes_fare = covar_pop(minutes, fare)
    determinant = var_miles * var_minutes - cov_miles_minutes * cov_miles_minutes
    predictors_vary = (F.min(miles) < F.max(miles)) & (F.min(minutes) < F.max(minutes))
    safe_determinant = when(
        predictors_vary
        & (determinant > _COLLINEARITY_TOLERANCE * var_miles * var_minutes),
        determinant,
    )
    per_mile = (
        cov_miles_fare * var_minutes - cov_minutes_fare * cov_miles_minutes
    ) / safe_determinant
    per_minute = (
        cov_minutes_fare * var_miles - cov_miles_fare * cov_miles_minutes
    ) / safe_determinant
    residual_variance = (
        var_pop(fare) - per_mile * cov_miles_fare - per_minute * cov_minutes_fare
    )
    return (
        metered_trips.groupBy("vendorid")
        .agg(
            count("*").alias("trips"),
            (avg(fare) - per_mile * avg(miles) - per_minute * avg(minutes)).alias(
                "base_fare"
            ),
            per_mile.alias("per_mile"),
            per_minute.alias("per_minute"),
            sqrt(F.abs(residual_variance)).alias("rmse"),
        )
        .filter(col("trips") >= _MIN_TRIPS)
    )
