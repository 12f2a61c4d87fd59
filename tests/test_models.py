"""Tests for the ML models, evaluated on held-out trips."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from keywharf.plans.trips import clusters, durations, forecast, riders
from keywharf.plans.trips.queries import FORECAST_START, TRAINING_CUTOFF
from keywharf.sources.tables import read_table
from tests.builders import make_station, table, make_trip
from tests.support import collect_sorted_rows, run_sql

SCALE_FACTORS = ["sf0.001", "sf0.01", "sf0.1"]


@pytest.fixture(params=SCALE_FACTORS)
def folder(request, data_root):
    return data_root / request.param


def read_distinct_trips(folder, condition: str) -> pd.DataFrame:
    return run_sql(
        f"SELECT DISTINCT * FROM bike_trips WHERE starttime IS NOT NULL AND {condition}",
        folder,
    ).to_pandas()


def test_forecast_rmse_against_recent_mean_baseline(spark, folder):
    result = forecast.forecast_demand(
        read_table(spark, str(folder), "bike_trips"), FORECAST_START
    )
    predictions = result.rows.toPandas()
    trips = read_distinct_trips(folder, "start_station_id IS NOT NULL")
    start = pd.Timestamp(FORECAST_START)
    training = trips[trips.starttime < start]
    recent_mean = (
        training[
            training.starttime >= start - pd.Timedelta(days=28)
        ].start_station_id.value_counts()
        / 28
    )
    actual_counts = (
        trips.groupby(["start_station_id", trips.starttime.dt.date]).size().to_dict()
    )

    assert len(predictions) == 14 * training.start_station_id.nunique()
    assert list(predictions.actual_trips) == [
        actual_counts.get(key, 0)
        for key in zip(predictions.start_station_id, predictions.trip_date, strict=True)
    ]
    assert (
        np.isfinite(predictions.forecast_trips).all()
        and (predictions.forecast_trips >= 0).all()
    )
    model_rmse = np.sqrt(
        ((predictions.forecast_trips - predictions.actual_trips) ** 2).mean()
    )
    baseline_rmse = np.sqrt(
        (
            (
                predictions.start_station_id.map(recent_mean).fillna(0)
                - predictions.actual_trips
            )
            ** 2
        ).mean()
    )
    assert (result.model_error, result.baseline_error) == pytest.approx(
        (model_rmse, baseline_rmse)
    )
    assert model_rmse <= (0.95 if len(training) >= 100_000 else 1.1) * baseline_rmse
    assert predictions.forecast_trips.sum() == pytest.approx(
        predictions.actual_trips.sum(), rel=0.25
    )


def test_user_type_classifier_meets_auc_threshold(spark, folder):
    result = riders.impute_user_types(
        read_table(spark, str(folder), "bike_trips"), TRAINING_CUTOFF
    )
    predictions = result.rows.toPandas()
    trips = read_distinct_trips(folder, "true")
    is_training = trips.usertype.isin(["Subscriber", "Customer"]) & (
        trips.starttime < pd.Timestamp(TRAINING_CUTOFF)
    )

    assert len(predictions) == (~is_training).sum()
    assert predictions.customer_probability.between(0, 1).all()
    labelled = predictions[predictions.usertype.isin(["Subscriber", "Customer"])]
    is_customer = labelled.usertype == "Customer"
    mean_rank = labelled.customer_probability.rank()[is_customer].mean()
    auc = (mean_rank - (is_customer.sum() + 1) / 2) / (~is_customer).sum()
    assert result.area_under_roc == pytest.approx(auc, abs=1e-3)
    assert auc >= (0.85 if is_training.sum() >= 10_000 else 0.7)


def test_station_features_do_not_collide(spark):
    """Each station has a single user type, so a feature collision would mix labels half of the time."""
    trips_df = spark.range(40_000).selectExpr(
        "if(id < 20000, TIMESTAMP_NTZ'2016-08-01', TIMESTAMP_NTZ'2016-09-05') AS starttime",
        "id % 20000 AS start_station_id",
        "if(id % 2 = 0, 'Customer', 'Subscriber') AS usertype",
        "-1L AS end_station_id",
        "600L AS tripduration",
        "1L AS bikeid",
        "1980 AS birth_year",
    )
    result = riders.impute_user_types(trips_df, TRAINING_CUTOFF)
    assert (
        result.rows.select("usertype", "customer_probability").distinct().count() == 2
    )
    assert result.area_under_roc == 1


def test_duration_model_beats_training_median_baseline(spark, folder):
    tables = [
        read_table(spark, str(folder), name) for name in ("bike_trips", "bike_stations")
    ]
    result = durations.predict_durations(*tables, TRAINING_CUTOFF)
    predictions = result.rows.toPandas()
    trips = read_distinct_trips(
        folder, "start_station_id IS NOT NULL AND end_station_id IS NOT NULL"
    )
    is_before_cutoff = trips.starttime < pd.Timestamp(TRAINING_CUTOFF)
    training = trips[is_before_cutoff & (trips.tripduration > 0)]

    assert len(predictions) == (~is_before_cutoff).sum()
    assert (
        np.isfinite(predictions.predicted_seconds).all()
        and (predictions.predicted_seconds > 0).all()
    )
    labelled = predictions[predictions.tripduration > 0]
    model_error = (labelled.predicted_seconds - labelled.tripduration).abs().median()
    baseline_error = (
        (training.tripduration.median() - labelled.tripduration).abs().median()
    )
    assert (result.model_error, result.baseline_error) == pytest.approx(
        (model_error, baseline_error), rel=0.02
    )
    assert model_error <= (0.6 if len(training) >= 10_000 else 0.9) * baseline_error


def test_clusters_are_compact_and_converged(spark, folder):
    assignments = clusters.cluster_by_usage(
        read_table(spark, str(folder), "bike_trips")
    ).toPandas()
    trips = read_distinct_trips(folder, "start_station_id IS NOT NULL")
    counts = (
        pd.crosstab(trips.start_station_id, trips.starttime.dt.hour)
        .loc[assignments.start_station_id]
        .to_numpy()
    )
    profiles = counts / counts.sum(axis=1, keepdims=True)

    assert len(assignments) == trips.start_station_id.nunique()
    assert list(assignments.trip_count) == list(counts.sum(axis=1))
    assert set(assignments.cluster_id) == {0, 1, 2}
    centroids = np.array(
        [
            profiles[assignments.cluster_id == cluster].mean(axis=0)
            for cluster in range(3)
        ]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(assignments)), assignments.cluster_id]
    assert assignments.centre_distance.to_numpy() == pytest.approx(assigned_distances)
    assert (assigned_distances <= distances.min(axis=1) + 1e-12).mean() >= 0.95
    if len(trips) >= 100_000:
        assert (assigned_distances**2).sum() <= 0.7 * (
            (profiles - profiles.mean(axis=0)) ** 2
        ).sum()


def test_future_trips_do_not_leak_into_forecast(spark):
    history = [
        make_trip(f"2016-09-{day:02d} 08:00", bikeid=bike)
        for day in range(1, 17)
        for bike in range(day % 3)
    ]
    future_trips = [
        make_trip("2016-09-20 08:00", bikeid=bike, start_station_id=station)
        for bike in range(50)
        for station in (72, 99)
    ]
    with_future_df, history_only_df = (
        forecast.forecast_demand(table(spark, "bike_trips", rows), FORECAST_START).rows
        for rows in (history + future_trips, history)
    )
    columns = ("start_station_id", "trip_date", F.round("forecast_trips", 9))
    assert collect_sorted_rows(with_future_df, *columns) == collect_sorted_rows(
        history_only_df, *columns
    )
    assert collect_sorted_rows(
        with_future_df.where("actual_trips > 0"), "trip_date", "actual_trips"
    ) == [(dt.date(2016, 9, 20), 50)]


def test_actual_duration_does_not_leak_into_prediction(spark):
    training = [
        make_trip("2016-08-01 08:00", bikeid=bike, tripduration=300)
        for bike in range(20)
    ]
    holdout = [
        make_trip("2016-09-01 00:00", tripduration=seconds)
        for seconds in (None, -5, 300, 90_000)
    ]
    trips_df = table(spark, "bike_trips", training + holdout)
    stations_df = table(spark, "bike_stations", [make_station(1, "72")])
    predicted = collect_sorted_rows(
        durations.predict_durations(trips_df, stations_df, TRAINING_CUTOFF).rows,
        "predicted_seconds",
    )
    assert [seconds for (seconds,) in predicted] == pytest.approx([300] * 4, rel=0.01)


def test_models_fall_back_to_defaults_without_training_data(spark):
    trips_df = table(
        spark,
        "bike_trips",
        [make_trip("2016-09-20 08:00", usertype=None, tripduration=None)],
    )
    stations_df = table(spark, "bike_stations", [])

    assert collect_sorted_rows(
        riders.impute_user_types(trips_df, TRAINING_CUTOFF).rows, "customer_probability"
    ) == [(0.5,)]
    predicted = (
        durations.predict_durations(trips_df, stations_df, TRAINING_CUTOFF)
        .rows.first()
        .predicted_seconds
    )
    assert predicted == pytest.approx(durations.DEFAULT_SECONDS)
    assert forecast.forecast_demand(trips_df, FORECAST_START).rows.isEmpty()
    assert collect_sorted_rows(clusters.cluster_by_usage(trips_df)) == [(72, 1, 0, 0.0)]


def test_no_cluster_is_empty_when_most_station_profiles_are_identical(spark):
    hours = [8] * 200 + [12, 20]
    trips = [
        make_trip(f"2016-08-01 {hour:02d}:00", start_station_id=station)
        for station, hour in enumerate(hours)
    ]
    cluster_sizes_df = (
        clusters.cluster_by_usage(table(spark, "bike_trips", trips))
        .groupBy("cluster_id")
        .count()
    )
    assert collect_sorted_rows(cluster_sizes_df, "count") == [(1,), (1,), (200,)]
