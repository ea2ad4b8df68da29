"""Tests for model accuracy on held-out data and for data leakage."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, date_trunc, lit, when

from fleetgauge.fleet import Fleet
from fleetgauge.functions import oids
from fleetgauge.functions.clock import HOUR, MINUTE
from fleetgauge.jobs.training import train_fault_model
from fleetgauge.models import behaviour, faults, forecast, level_shifts, profiles
from fleetgauge.plans.learning import queries as learning
from tests.builders import OID, at, values
from tests.comparison import assert_tables_equal

READING_SCHEMA = "target string, oid string, ts timestamp, value double"


def _area_under_roc(predictions: pd.DataFrame) -> float:
    positive_scores, negative_scores = (
        predictions.score[predictions.faulty == label].to_numpy() for label in (1, 0)
    )
    return np.mean((np.sign(positive_scores[:, None] - negative_scores) + 1) / 2)


def test_forecast_beats_last_value_baseline_without_data_leakage(spark, data_dir):
    readings = Fleet(spark, data_dir).readings
    result = forecast.backtest(readings).toArrow()
    predictions = result.to_pandas()
    observed = predictions.dropna(subset="actual")
    assert np.isfinite(predictions.forecast).all()
    assert set(predictions.groupby("target").size()) == {6}
    assert (observed.forecast - observed.actual).abs().mean() < 0.8 * (
        observed.baseline - observed.actual
    ).abs().mean()

    is_held_out = col("ts") >= predictions.hour_start.min().to_pydatetime()
    perturbed_result = forecast.backtest(
        readings.withColumn("value", when(is_held_out, 99.0).otherwise(col("value")))
    )
    assert_tables_equal(perturbed_result.drop("actual"), result.drop_columns("actual"))


def test_fault_model_ranks_held_out_hours_without_label_leakage(
    spark, data_dir, tmp_path, output
):
    fleet = Fleet(spark, data_dir)
    result = train_fault_model(fleet, output).toArrow()
    predictions = result.to_pandas()
    assert predictions.score.between(0, 1).all()
    assert predictions.hour_start.max() - predictions.hour_start.min() == pd.Timedelta(
        hours=11
    )
    assert _area_under_roc(predictions) > 0.8

    is_held_out = col("hour_start") >= predictions.hour_start.min().to_pydatetime()
    flipped_label = when(is_held_out, 1 - col("faulty")).otherwise(col("faulty"))
    fleet.table("fault_labels").withColumn("faulty", flipped_label).write.parquet(
        str(tmp_path / "flipped")
    )
    flipped_result = train_fault_model(
        replace(fleet, locations={"fault_labels": str(tmp_path / "flipped")}), output
    )
    assert_tables_equal(flipped_result.drop("faulty"), result.drop_columns("faulty"))


def test_fault_features_do_not_use_future_readings(spark, data_dir):
    readings = Fleet(spark, data_dir).readings
    hours = readings.select("target", lit(at(36_000)).alias("hour_start")).distinct()
    past_readings = readings.where(col("ts") < at(39_600))
    assert_tables_equal(
        faults.add_features(hours, readings),
        faults.add_features(hours, past_readings),
        tolerance=1e-9,
    )


def test_clusters_are_compact_and_do_not_depend_on_partitioning(spark, data_dir):
    device_features = profiles.build_device_features(Fleet(spark, data_dir).readings)
    result = profiles.cluster_devices(device_features).toArrow()
    clustered = result.to_pandas()
    points = clustered[list(profiles.PROFILE_FEATURES)].apply(
        lambda column: (column - column.mean()) / column.std(ddof=0)
    )
    centroids = points.groupby(clustered.cluster_no).mean()
    distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (distances.argmin(axis=1) == clustered.cluster_no).mean() >= 0.95
    assert distances.min(axis=1).sum() <= 0.65 * points.size
    assert_tables_equal(
        profiles.cluster_devices(device_features.repartition(5)), result, tolerance=1e-9
    )


def test_anomaly_scores_agree_with_fault_labels(spark, data_dir):
    fleet = Fleet(spark, data_dir)
    scores = behaviour.score_device_hours(fleet.readings).toArrow().to_pandas()
    assert (
        len(scores)
        == fleet.readings.select("target", date_trunc("hour", "ts")).distinct().count()
    )
    labels = faults.get_latest_labels(fleet.table("fault_labels")).toArrow().to_pandas()
    assert _area_under_roc(scores.merge(labels)) > 0.8


def test_anomaly_score_peaks_when_correlated_series_diverge(frame):
    rng = np.random.default_rng(1)
    daily_cycle = np.sin(np.arange(240) * np.pi / 12)
    series_by_oid = {
        "load": daily_cycle + rng.normal(0, 0.05, 240),
        "heat": daily_cycle + rng.normal(0, 0.05, 240),
    }
    series_by_oid["heat"][27] = -series_by_oid["load"][27]
    rows = [
        ("a", oid, at(hour * 3600), value)
        for oid, series in series_by_oid.items()
        for hour, value in enumerate(series)
    ]
    rows += [("a", "steady", at(hour * 3600), 1.0) for hour in range(240)]
    scores = behaviour.score_device_hours(frame(READING_SCHEMA, rows))
    assert max(values(scores, "score", "hour_start", "n_oids"))[1:] == (
        at(27 * 3600),
        2,
    )


@pytest.mark.parametrize("n_oids", [33, 105])
def test_correlated_series_are_modelled_together_with_many_oids(frame, n_oids):
    rng = np.random.default_rng(n_oids)
    series = rng.normal(0, 0.05, (n_oids, 1000))
    series[[0, -1]] += np.sin(np.arange(1000) * np.pi / 12)
    series[-1, 30] = -series[0, 30]
    rows = [
        ("a", f"{oid:03}", at(hour * 3600), value)
        for (oid, hour), value in np.ndenumerate(series)
    ]
    scores = behaviour.score_device_hours(frame(READING_SCHEMA, rows))
    assert max(values(scores, "score", "hour_start", "n_oids"))[1:] == (
        at(30 * 3600),
        n_oids,
    )


def test_long_history_is_scored_per_season(frame):
    series = np.random.default_rng(4).normal(0, 1, (3, 150)) + 40 * (
        np.arange(150) >= 100
    )
    readings = frame(
        READING_SCHEMA,
        [
            ("a", str(oid), at(slot * 7200), value)
            for (oid, slot), value in np.ndenumerate(series)
        ],
    )
    seasons = (
        readings.where(col("ts").between(at(slot * 7200), at((slot + 49) * 7200)))
        for slot in (0, 50, 100)
    )

    def compute_scores(df, **settings) -> list[float]:
        return values(
            behaviour.score_device_hours(df, **settings).drop("target"), "score"
        )

    seasonal_scores = compute_scores(readings, season_hours=60)
    assert seasonal_scores == [
        score for season in seasons for score in compute_scores(season)
    ]
    assert max(seasonal_scores) < 4


def test_fault_score_does_not_decrease_for_out_of_range_readings(frame):
    temperatures = [40] * 9 + [70, 71, 72, 149, 199, 201, 1e9]
    rows = [
        (f"d{n:02}", oids.TEMPERATURE, at(3600), value)
        for n, value in enumerate(temperatures)
    ]
    rows += [(target, oid, at(0), 40) for target, oid, *_ in rows]
    label_rows = [
        (f"d{n:02}", at(3600), int(value > 40)) for n, value in enumerate(temperatures)
    ]
    labels = frame("target string, hour_start timestamp, faulty int", label_rows)
    hourly_features = faults.add_features(labels, frame(READING_SCHEMA, rows))
    scores = values(
        faults.score(
            faults.train(hourly_features.where("target < 'd12'")), hourly_features
        ),
        "score",
    )
    assert scores[0] < 0.5 < scores[12] <= scores[13] <= scores[14] <= scores[15]


def _generate_anomalous_series(seed: int, n_slots: int) -> np.ndarray:
    """Generate 15-minute values with noise, a trend, daily seasonality, a spike and a three-hour fault."""
    rng = np.random.default_rng(seed)
    steps = np.arange(n_slots)
    series = (
        rng.normal(50, 1, n_slots)
        + rng.normal(0, 0.05) * steps
        + 8 * np.sin(steps * np.pi / 48 + seed)
    )
    series[rng.integers(n_slots)] += 60
    series[40:52] += 25
    return series


def test_detects_only_persistent_level_shifts():
    times = np.arange(288) * 15 * MINUTE
    for seed in range(30):
        series = _generate_anomalous_series(seed, 288)
        assert level_shifts.find_persistent_shifts(times, series, 6 * HOUR) == []
        series[120:] += 20
        series[200:] -= 12
        shifts = level_shifts.find_persistent_shifts(times, series, 6 * HOUR)
        assert shifts == [
            pytest.approx((120, 20), abs=2),
            pytest.approx((200, -12), abs=2),
        ]


def test_short_and_long_series_are_split_at_exact_change_point(frame):
    rng, rows = np.random.default_rng(2), []
    cases = {
        "ten hours": (3600, 10, 2003),
        "ten minutes": (600, 1, 251),
        "two days": (2880, 60, 727),
    }
    cases["two months"] = (5760, 900, 3072)
    for name, (length, spacing, change_point) in cases.items():
        series = rng.normal(0, 1, length) + 60 * (np.arange(length) >= change_point)
        rows += [
            (name, OID, at(index * spacing), value)
            for index, value in enumerate(series)
        ]
    shifted_segments = level_shifts.segment_by_level(frame(READING_SCHEMA, rows)).where(
        "segment_no > 1"
    )
    expected = [
        (name, at(change_point * spacing), length - change_point)
        for name, (length, spacing, change_point) in cases.items()
    ]
    assert values(shifted_segments, "target", "start_ts", "n_readings") == expected


@pytest.mark.parametrize("min_duration", [6 * HOUR, 20 * HOUR])
def test_chunked_shift_detection_matches_unchunked(frame, monkeypatch, min_duration):
    monkeypatch.setattr(level_shifts, "_PIECE", 256)
    times = np.arange(1500) * 15 * MINUTE
    series = _generate_anomalous_series(3, 1500) + 30 * np.searchsorted(
        [255, 512, 769, 1100, 1400], np.arange(1500), "right"
    )
    readings = frame(
        READING_SCHEMA,
        [("a", OID, at(slot * 900), value) for slot, value in enumerate(series)],
    )
    expected_shifts = level_shifts.find_persistent_shifts(times, series, min_duration)
    shifted_segments = (
        level_shifts.segment_by_level(readings, min_duration)
        .where("segment_no > 1")
        .select("start_ts", "shift")
    )
    assert len(expected_shifts) == 5
    assert values(shifted_segments) == [
        (at(index * 900), pytest.approx(size)) for index, size in expected_shifts
    ]

    means = readings.selectExpr("target", "oid", "unix_micros(ts) AS at", "value")
    assert (
        max(
            map(
                len,
                values(
                    level_shifts._split_into_chunks(means, min_duration, 15 * MINUTE),
                    "slots",
                ),
            )
        )
        < 600
    )


def test_shift_detection_scales_linearly_with_series_length(monkeypatch):
    lengths = []
    monkeypatch.setattr(
        level_shifts,
        "_shifts_within",
        lambda times, *_: lengths.append(len(times)) or [],
    )
    level_shifts.find_persistent_shifts(
        np.arange(100_000) * 15 * MINUTE, np.zeros(100_000), 6 * HOUR
    )
    assert max(lengths) <= 512 and sum(lengths) <= 200_000


def test_segments_cover_every_reading(frame):
    shifted = _generate_anomalous_series(1, 144) + 30 * (np.arange(144) >= 100)
    rows = [
        ("a", OID, at(slot * 900 + offset), value)
        for slot, value in enumerate(shifted)
        for offset in (0, 60)
    ]
    segments = level_shifts.segment_by_level(
        frame(READING_SCHEMA, [*rows, ("b", OID, at(5), 2.0)])
    )
    assert sorted(values(segments.drop("oid"))) == [
        (
            "a",
            1,
            at(0),
            at(99 * 900 + 60),
            200,
            pytest.approx(shifted[:100].mean()),
            None,
        ),
        (
            "a",
            2,
            at(90_000),
            at(143 * 900 + 60),
            88,
            pytest.approx(shifted[100:].mean()),
            pytest.approx(30, abs=2),
        ),
        ("b", 1, at(5), at(5), 1, 2.0, None),
    ]


@pytest.mark.parametrize(
    ("query", "column"),
    [
        (learning.gauge_forecast, "forecast"),
        (learning.fault_classifier, "score"),
        (learning.device_clusters, "cluster_no"),
        (learning.gauge_anomaly_model, "score"),
        (learning.series_level_shifts, "level"),
    ],
)
def test_models_handle_edge_cases_and_empty_input(
    spark, awkward_dir, make_fleet, query, column
):
    outputs = values(query(spark, awkward_dir), column)
    assert outputs
    assert np.isfinite(outputs).all()
    assert query(spark, make_fleet().data_dir).isEmpty()
