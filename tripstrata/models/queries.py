"""Model queries trained on a snapshot. Predictions are made for a later holdout period."""

from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tripstrata.functions.times import trip_duration_minutes, time_literal
from tripstrata.models import demand, duration, tips
from tripstrata.models.anomalies import anomaly_scores
from tripstrata.models.tariff import fit_tariffs
from tripstrata.models.zone_kinds import cluster_zones
from tripstrata.schemas import PICKUP
from tripstrata.scratch import materialize, create_scratch_folder
from tripstrata.snapshot import Snapshot

HOLDOUT_START_DATE = date(2024, 3, 25)


def _read_silver(spark: SparkSession, sf_dir: str) -> DataFrame:
    return Snapshot(spark, sf_dir).read("silver_trips")


def _split_by_date(trips: DataFrame, day: date) -> tuple[DataFrame, DataFrame]:
    """Split trips into those picked up before `day` and those picked up on or after it."""
    is_before_cutoff = col(PICKUP) < time_literal(datetime.combine(day, time.min))
    return trips.filter(is_before_cutoff), trips.filter(~is_before_cutoff)


def fare_tariff_regression(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each vendor's base fare and per-mile and per-minute rates from metered trips."""
    return fit_tariffs(_read_silver(spark, sf_dir))


def trip_duration_model(
    spark: SparkSession, sf_dir: str, start: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Return actual and predicted minutes for trips on or after `start`.

    The result is empty if there is no training data.
    """
    train_df, holdout_df = _split_by_date(
        duration.filter_valid_trips(_read_silver(spark, sf_dir)), start
    )
    model_path = f"{create_scratch_folder(spark)}/model"
    if duration.train_duration_model(train_df, model_path):
        predictions = duration.predict_durations(holdout_df, model_path)
    else:
        predictions = holdout_df.limit(0).withColumn("predicted_minutes", lit(0.0))
    return predictions.select(
        "id", trip_duration_minutes().alias("actual_minutes"), "predicted_minutes"
    )


def card_tip_model(
    spark: SparkSession, sf_dir: str, start: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Predict the tip probability for card payments on or after `start`.

    The result is empty if there is no training data.
    """
    train_df, holdout_df = _split_by_date(
        tips.card_payments(_read_silver(spark, sf_dir)), start
    )
    model_path = f"{create_scratch_folder(spark)}/model"
    if tips.train_tip_model(train_df, model_path):
        predictions = tips.predict_tips(holdout_df, model_path)
    else:
        predictions = holdout_df.limit(0).withColumn("tip_probability", lit(0.0))
    return predictions.select("id", "tipped", "tip_probability")


def zone_demand_forecast(
    spark: SparkSession, sf_dir: str, start: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Return forecast and actual pickups per zone for the week beginning on `start`."""
    pickups = materialize(demand.daily_pickups(_read_silver(spark, sf_dir)))
    return demand.with_actuals_and_baseline(
        demand.forecast_week(pickups, start), pickups
    )


def zone_profile_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group pickup zones into four clusters by their hourly pickup distribution."""
    return cluster_zones(_read_silver(spark, sf_dir))


def trip_anomaly_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every silver row for meter faults or fraud, and report the contributing signal."""
    return anomaly_scores(_read_silver(spark, sf_dir))
