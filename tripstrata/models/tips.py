"""Classifier that predicts whether a card payment includes a tip."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, hour, when

from tripstrata.functions.numbers import finite_or_null, or_zero
from tripstrata.models.features import (
    distance_band,
    fit_until_converged,
    has_valid_distance,
    with_feature_vector,
)
from tripstrata.schemas import PICKUP
from tripstrata.scratch import materialize_with_metric

_CARD_PAYMENT_TYPE = 1

# L2 penalty, expressed as the precision of a normal prior on each log-odds coefficient.
_PRIOR_PRECISION = 3


def _categorical_features() -> dict[str, Column]:
    return {
        "vendor": col("vendorid"),
        "hour": hour(PICKUP),
        "from_zone": col("pulocationid"),
        "rate": col("ratecodeid"),
        "band": distance_band(1),
        "is_refund": col("fare_amount") < 0,
    }


def _tens_of_miles() -> Column:
    return or_zero(when(has_valid_distance(), col("trip_distance") / 10))


def card_payments(silver: DataFrame) -> DataFrame:
    """Select card payments with a pickup time and a finite tip >= 0, and add the `tipped` label."""
    is_card_with_pickup = (col("payment_type") == _CARD_PAYMENT_TYPE) & col(
        PICKUP
    ).isNotNull()
    tip = finite_or_null("tip_amount")
    return silver.filter(is_card_with_pickup & (tip >= 0)).withColumn("tipped", tip > 0)


def train_tip_model(payments: DataFrame, model_path: str) -> bool:
    """Fit and save a logistic regression. Return False without saving if `payments` is empty."""
    train_df, payment_count = materialize_with_metric(
        payments.withColumns(_categorical_features())
        .groupBy(*_categorical_features(), col("tipped").cast("double").alias("label"))
        .agg(avg(_tens_of_miles()).alias("length"), count("*").alias("weight")),
        F.sum("weight"),
    )
    if not payment_count:
        return False
    estimator = LogisticRegression(
        weightCol="weight",
        regParam=_PRIOR_PRECISION / payment_count,
        standardization=False,
        tol=1e-4,
    )
    fit_until_converged(
        estimator, with_feature_vector(train_df, _categorical_features(), ["length"])
    ).save(model_path)
    return True


def predict_tips(payments: DataFrame, model_path: str) -> DataFrame:
    """Add `tip_probability` from the saved model. The tip and total amounts are not features."""
    features_df = payments.withColumns(_categorical_features()).withColumn(
        "length", _tens_of_miles()
    )
    vectorized_df = with_feature_vector(
        features_df, _categorical_features(), ["length"]
    )
    predictions = LogisticRegressionModel.load(model_path).transform(vectorized_df)
    no_tip_probability = vector_to_array(col("probability"))[0]
    return predictions.select(
        *payments.columns, (1 - no_tip_probability).alias("tip_probability")
    )
