"""Tests that models beat naive baselines on held-out trips and handle unusual or missing input."""

import math
import random
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tests.support import (
    NOON,
    assert_same_rows,
    make_df,
    collect_dicts,
    make_silver_df,
    trip,
    collect_sorted_tuples,
    write_snapshot,
)
from tripstrata.functions.times import trip_duration_minutes
from tripstrata.models import demand, queries
from tripstrata.models.anomalies import anomaly_scores
from tripstrata.models.duration import filter_valid_trips
from tripstrata.models.features import fit_until_converged, with_feature_vector
from tripstrata.models.zone_kinds import cluster_zones, hour_profiles
from tripstrata.schemas import DATE, DROPOFF, INT, LONG, PICKUP, TRIP_COLUMNS
from tripstrata.snapshot import Snapshot

LATER = datetime(2024, 3, 26, 8)
FORECAST_COLUMNS = ("pulocationid", "forecast_date", "forecast_trips")


@pytest.fixture(scope="module")
def silver(spark, sample_folder):
    return Snapshot(spark, sample_folder).read("silver_trips")


def write_silver_snapshot(snapshot_dir, trips):
    return write_snapshot(
        snapshot_dir, silver_trips=[{"id": n, **row} for n, row in enumerate(trips)]
    )


def test_duration_model_beats_average_speed_baseline(spark, sample_folder, silver):
    valid_df = filter_valid_trips(silver)
    is_training = col("trip_date") < queries.HOLDOUT_START_DATE
    avg_pace = (
        valid_df.where(is_training)
        .agg(F.sum(trip_duration_minutes()) / F.sum("trip_distance"))
        .first()[0]
    )
    scored = (
        queries.trip_duration_model(spark, sample_folder)
        .join(valid_df, "id")
        .toPandas()
    )
    assert len(scored) == valid_df.where(~is_training).count()
    mae = (scored.predicted_minutes - scored.actual_minutes).abs().mean()
    assert (
        mae
        <= 0.65 * (scored.trip_distance * avg_pace - scored.actual_minutes).abs().mean()
    )


def test_tip_model_meets_auc_and_calibration_thresholds(spark, sample_folder):
    scored = queries.card_tip_model(spark, sample_folder).toPandas()
    num_positive = scored.tipped.sum()
    num_negative = (~scored.tipped).sum()
    rank_sum = scored.tip_probability.rank()[scored.tipped].sum()
    assert (rank_sum - num_positive * (num_positive + 1) / 2) / (
        num_positive * num_negative
    ) >= 0.65
    assert scored.tip_probability.mean() == pytest.approx(
        scored.tipped.mean(), abs=0.06
    )


@pytest.mark.parametrize(
    ("model", "highest"),
    [(queries.trip_duration_model, 180.001), (queries.card_tip_model, 1)],
)
def test_model_trains_on_single_trip_without_target_leakage(
    spark, tmp_path, model, highest
):
    holdout_trips = [
        trip(LATER),
        trip(LATER, minutes=170, tip_amount=0.0, total_amount=11.5),
        trip(
            LATER,
            vendorid=None,
            pulocationid=999,
            ratecodeid=math.nan,
            fare_amount=None,
        ),
    ]
    predictions = sorted(
        model(
            spark, write_silver_snapshot(tmp_path / "one", [*holdout_trips, trip()])
        ).collect()
    )
    assert [row.id for row in predictions] == [0, 1, 2]
    assert predictions[0][-1] == predictions[1][-1]
    assert all(0 < row[-1] <= highest for row in predictions)
    assert model(
        spark, write_silver_snapshot(tmp_path / "none", holdout_trips)
    ).isEmpty()


def test_forecast_beats_previous_week_baseline(spark, sample_folder):
    forecast = queries.zone_demand_forecast(spark, sample_folder).toPandas()
    assert (
        set(forecast.groupby("pulocationid").size()) == {7}
        and forecast.forecast_trips.ge(0).all()
    )
    total_abs_error = (forecast.forecast_trips - forecast.actual_trips).abs().sum()
    assert (
        total_abs_error
        <= 0.95 * (forecast.last_week_trips - forecast.actual_trips).abs().sum()
    )


def test_forecast_does_not_leak_future_data(silver):
    pickups_df = demand.daily_pickups(silver)
    start = date(2024, 3, 4)
    history_df = pickups_df.where(col("trip_date") < start)
    assert_same_rows(
        demand.forecast_week(pickups_df, start), demand.forecast_week(history_df, start)
    )


def test_forecast_is_robust_to_single_day_spike(silver):
    pickups_df = demand.daily_pickups(silver)
    start = date(2024, 3, 4)
    is_spike_day = col("trip_date") == date(2024, 2, 20)
    spiked_trips = when(
        is_spike_day & (col("pulocationid") == 77), 1_000_000
    ).otherwise(col("trips"))
    with_spike, baseline = (
        np.array(
            collect_sorted_tuples(demand.forecast_week(df, start), *FORECAST_COLUMNS)
        )[:, -1]
        for df in (
            pickups_df.withColumn("trips", spiked_trips),
            pickups_df.where(~is_spike_day),
        )
    )
    assert abs(with_spike - baseline).max() <= 1 and with_spike.sum() == pytest.approx(
        baseline.sum(), rel=0.05
    )


def test_forecast_tracks_sustained_growth(spark):
    start = date(2024, 3, 25)
    daily_counts = [
        (1, start - timedelta(days=n), 300 if n <= 35 else 100) for n in range(1, 200)
    ]
    pickups_df = make_df(
        spark, daily_counts, pulocationid=INT, trip_date=DATE, trips=LONG
    )
    assert (
        collect_sorted_tuples(demand.forecast_week(pickups_df, start), "forecast_trips")
        == [(300.0,)] * 7
    )


def test_fit_logs_non_convergence(spark, caplog):
    df = spark.range(20).selectExpr(
        "id % 5 AS kind", "double(id) AS size", "sqrt(id) AS label"
    )
    features_df = with_feature_vector(df.coalesce(1), ["kind"], ["size"])
    fit_until_converged(
        LinearRegression(solver="l-bfgs", regParam=0.1, tol=1e-3), features_df
    )
    assert "not converged" not in caplog.text
    fit_until_converged(LinearRegression(solver="l-bfgs"), features_df, patience=1)
    assert "not converged" in caplog.text


def test_forecast_is_zero_for_long_inactive_zone(spark):
    pickups_df = demand.daily_pickups(
        make_silver_df(spark, [trip(datetime(2001, 1, 1))])
    )
    forecast = collect_dicts(demand.forecast_week(pickups_df, date(2024, 3, 4)))
    assert [row["forecast_trips"] for row in forecast] == [0.0] * 7


def test_zone_clusters_converge_and_match_or_beat_peak_hour_baseline(silver):
    profiles_df = hour_profiles(silver).select("pulocationid", "profile")
    zones = cluster_zones(silver).join(profiles_df, "pulocationid").toPandas()
    profiles = np.stack(zones.profile)

    def compute_centroid_distances(labels):
        unique_labels, cluster_indices = np.unique(labels, return_inverse=True)
        centroids = np.stack(
            [profiles[labels == label].mean(axis=0) for label in unique_labels]
        )
        sq_distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
        return sq_distances[
            np.arange(len(cluster_indices)), cluster_indices
        ], sq_distances.min(axis=1)

    assigned_distances, nearest_distances = compute_centroid_distances(zones.cluster_id)
    min_zone_ids = zones.groupby("cluster_id").pulocationid.min()
    assert len(min_zone_ids) == 4 and list(min_zone_ids) == list(min_zone_ids.index)
    assert list(zones.squared_distance) == pytest.approx(assigned_distances)
    assert assigned_distances == pytest.approx(nearest_distances)
    assert (
        assigned_distances.sum()
        <= compute_centroid_distances(zones.peak_hour // 6)[0].sum()
    )


@pytest.mark.parametrize(
    ("hours", "kinds"), [([], 0), ([8, 8, 9], 2), ([6, 7, 8, 9, 10], 4)]
)
def test_cluster_count_is_limited_by_distinct_profiles(spark, hours, kinds):
    trips = [
        trip(NOON.replace(hour=hour), pulocationid=zone)
        for zone, hour in enumerate(hours)
    ]
    zones = collect_dicts(cluster_zones(make_silver_df(spark, trips * 20)))
    assert (len(zones), len({zone["cluster_id"] for zone in zones})) == (
        len(hours),
        kinds,
    )


def test_injected_anomalies_are_flagged_with_expected_signal(spark):
    rng = random.Random(4)

    def make_trip(fare=10.0, tip=2.0, **overrides):
        amounts = {
            "fare_amount": fare,
            "tip_amount": tip,
            "total_amount": fare + tip + 1.5,
        }
        return trip(**amounts | overrides)

    normal_trips = [
        make_trip(
            rng.uniform(9, 11),
            minutes=rng.uniform(8, 12),
            trip_distance=rng.uniform(2, 2.4),
        )
        for _ in range(200)
    ]
    normal_trips += [
        make_trip(congestion_surcharge=2.5),
        make_trip(fare=-10.0, tip=-2.0),
    ]
    anomalies = [
        ("fare", make_trip(fare=95.0, tip=19.0)),
        ("pace", make_trip(minutes=900)),
        ("pace", make_trip(**{DROPOFF: NOON})),
        ("detour", make_trip(fare=190.0, tip=38.0, minutes=190, trip_distance=60.0)),
        ("detour", make_trip(trip_distance=math.nan)),
        ("tip", make_trip(tip=80.0)),
        ("total", make_trip(total_amount=math.inf)),
        ("missing", dict.fromkeys(TRIP_COLUMNS) | {PICKUP: NOON}),
    ]
    trips_df = make_silver_df(spark, normal_trips + [row for _, row in anomalies])
    scores = sorted(collect_dicts(anomaly_scores(trips_df)), key=lambda row: row["id"])
    assert all(math.isfinite(row["anomaly_score"]) for row in scores)
    assert [row["is_suspect"] for row in scores] == [False] * len(normal_trips) + [
        True
    ] * len(anomalies)
    assert [row["main_signal"] for row in scores[len(normal_trips) :]] == [
        signal for signal, _ in anomalies
    ]


def test_rare_route_detours_are_scored_and_extreme_outliers_do_not_tie(spark):
    normal_trips = [trip(trip_distance=2 + n / 500) for n in range(200)]
    outliers = [
        trip(dolocationid=99, trip_distance=60.0),
        trip(total_amount=1e3),
        trip(total_amount=1e300),
    ]
    scores = sorted(
        collect_dicts(anomaly_scores(make_silver_df(spark, outliers + normal_trips))),
        key=lambda row: row["id"],
    )
    assert scores[0]["detour_deviation"] > 6
    assert 25 < scores[1]["anomaly_score"] < scores[2]["anomaly_score"] < math.inf
