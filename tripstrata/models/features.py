"""Feature engineering and training helpers shared by the trip models.

All features are discrete: categories, and distance bucketed into narrow bands. Trips with identical
features can be aggregated into one weighted row, so training scans the trips once and iterates on
a table whose size is bounded regardless of the number of trips.
"""

import logging
from collections.abc import Collection

from pyspark.ml import Estimator, Model
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, floor, hour, lit, log2, weekday, when

from tripstrata.schemas import PICKUP

logger = logging.getLogger(__name__)

_MAX_TRIP_MILES = 100
_NUM_HASHED_FEATURES = 1 << 14


def has_valid_distance() -> Column:
    """Return whether the trip distance is greater than 0 and at most 100 miles."""
    return (col("trip_distance") > 0) & (col("trip_distance") <= _MAX_TRIP_MILES)


def distance_band(bands_per_doubling: int) -> Column:
    """Bucket the trip distance on a log scale, returning null for invalid distances."""
    return when(has_valid_distance(), floor(log2("trip_distance") * bands_per_doubling))


def hour_of_week() -> Column:
    """Encode the pickup hour as 0 to 23 on weekdays and 24 to 47 on weekends."""
    is_weekend = weekday(col(PICKUP).cast("date")) >= 5
    return hour(PICKUP) + 24 * is_weekend.cast("int")


def with_feature_vector(
    df: DataFrame,
    categorical_columns: Collection[str],
    numeric_columns: Collection[str],
) -> DataFrame:
    """Add a hashed `features` vector, treating null categorical values as a separate category.

    Hashing needs no fitted vocabulary, so values never seen in training still get a prediction.
    """
    string_columns = {
        name: coalesce(col(name).cast("string"), lit("missing"))
        for name in categorical_columns
    }
    hasher = FeatureHasher(
        inputCols=[*categorical_columns, *numeric_columns],
        outputCol="features",
        numFeatures=_NUM_HASHED_FEATURES,
    )
    return hasher.transform(df.withColumns(string_columns))


def fit_until_converged(
    estimator: Estimator, df: DataFrame, patience: int = 10_000
) -> Model:
    """Fit a regression until it converges, and warn if it reaches `patience` iterations."""
    model = estimator.setMaxIter(patience).fit(df)
    if model.summary.totalIterations >= patience:
        logger.warning(
            "%s has not converged in %d iterations", type(estimator).__name__, patience
        )
    return model
