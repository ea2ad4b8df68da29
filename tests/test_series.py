"""Boundary condition tests for time series operators."""

from fleetgauge.fleet import Fleet
from fleetgauge.functions import oids
from fleetgauge.operators import counters, series
from fleetgauge.operators.correlation import find_correlated_series
from fleetgauge.operators.deadband import Deadband
from tests.builders import at, make_device, sample, values
from tests.comparison import assert_tables_equal, compute_reference_result


def test_reading_uses_finite_sample_with_highest_id(make_fleet, either_way):
    inf_sample = sample(3, 0, None, value_tag=4, raw_value=b"inf")
    fleet = make_fleet(
        samples=[
            sample(2, 0, 20),
            sample(1, 0, 10),
            inf_sample,
            inf_sample | {"sample_id": 4, "ts": at(1)},
        ]
    )
    for readings_df in (fleet.readings, fleet.series.readings):
        assert values(readings_df, "sample_id", "value") == [(2, 20.0)]


def test_resampling_stored_readings_matches_raw_samples(spark, awkward_dir):
    fleet = Fleet(spark, awkward_dir)
    assert_tables_equal(
        series.resample(series.Series.from_readings(fleet.readings)),
        series.resample(fleet.series),
    )


def test_deadband_compares_against_last_retained_reading(make_fleet, either_way):
    history = [
        (0, 100),
        (1, 103),
        (2, 105),
        (3, 106),
        *((n, 107) for n in range(4, 12)),
        (21_602, 107),
        (21_603, 107),
    ]
    fleet = make_fleet(
        samples=[sample(seconds, seconds, value) for seconds, value in history]
    )
    assert values(Deadband().thin(fleet.series).drop("target", "oid")) == [
        (at(0), 100.0, "first", 0),
        (at(3), 106.0, "change", 2),
        (at(21_603), 107.0, "heartbeat", 9),
    ]


def test_resample_forward_fills_for_less_than_one_hour(make_fleet):
    fleet = make_fleet(
        samples=[sample(1, 0, 1), sample(2, 7199, 2), sample(3, 8100, 3)]
    )
    expected_by_step = {0: 1, 1: 1, 2: 1, 3: 1, 8: 2, 9: 3, 10: 3, 11: 3, 12: 3}
    resampled_df = series.resample(fleet.series).select("grid_ts", "value")
    assert values(resampled_df) == [
        (at(step * 900), value) for step, value in expected_by_step.items()
    ]


def test_detects_only_gaps_longer_than_two_intervals(make_fleet):
    rows = [sample(n, seconds, 1) for n, seconds in enumerate([0, 20, 40.000001, 90])]
    fleet = make_fleet(targets=[make_device(1, "a")], samples=rows)
    assert sorted(
        values(series.detect_gaps(fleet.series, fleet.devices), "missed_polls")
    ) == [1, 3]


def test_counter_rate_handles_wraparound_and_is_null_after_reboot(frame):
    uptimes = [(0, 2**32 - 500), (10, 500), (20, 1500), (30, 300), (40, 1300)]
    counts = [(0, 2**32 - 50), (10, 50), (20, 250), (30, 5), (40, 35)]
    rows = [
        sample(seconds, seconds, ticks, oid=oids.UPTIME, value_tag=67)
        for seconds, ticks in uptimes
    ]
    rows += [
        sample(100 + seconds, seconds, None, value_tag=65, raw_value=n.to_bytes(5))
        for seconds, n in counts
    ]
    samples_df = frame("samples", rows)
    resets_df = counters.detect_uptime_resets(samples_df)
    assert values(resets_df.drop("target"), "kind", "boot_ts") == [
        ("wrap", None),
        ("reboot", at(27)),
    ]
    rates_df = counters.compute_counter_rates(samples_df, resets_df).select(
        "ts", "rate_per_s"
    )
    assert values(rates_df, "rate_per_s") == [10.0, 20.0, None, 3.0]


def test_correlations_are_independent_of_tile_size(spark, data_dir):
    tiled_df = find_correlated_series(Fleet(spark, data_dir).readings, tile_size=3)
    assert_tables_equal(
        tiled_df,
        compute_reference_result("metric_correlation", data_dir),
        tolerance=1e-9,
    )
