"""Tests comparing approximate queries with exact results."""

import pytest
from fleetgauge.jobs.history import store_cardinality
from fleetgauge.operators.volume import estimate_series_cardinality
from fleetgauge.plans.capture.queries import reply_latency_quantiles
from fleetgauge.plans.history.queries import gauge_quantile_rollup
from tests.comparison import compute_reference_result


@pytest.fixture(params=["data_dir", "awkward_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def _assert_quantiles(population, estimates: dict[float, float]) -> None:
    for quantile, estimate in estimates.items():
        assert (population == estimate).any()
        assert (population < estimate).mean() <= quantile + 0.002
        assert (population <= estimate).mean() >= quantile - 0.002


def test_latency_quantiles(spark, folder):
    exact = (
        compute_reference_result("attempt_match", folder)
        .to_pandas()
        .query("outcome == 'ok'")
        .groupby("target")
        .latency_us
    )
    rows = reply_latency_quantiles(spark, folder).collect()
    assert {row.target: row.n_replies for row in rows} == exact.size().to_dict()
    for row in rows:
        _assert_quantiles(
            exact.get_group(row.target),
            {0.5: row.p50_us, 0.95: row.p95_us, 0.99: row.p99_us},
        )


def test_daily_value_quantiles(spark, folder):
    readings = compute_reference_result("reading_store_upsert", folder).to_pandas()
    exact = readings.groupby(["oid", readings.ts.dt.date]).value
    rows = gauge_quantile_rollup(spark, folder).collect()
    assert len(rows) == exact.ngroups
    for row in rows:
        daily_values = exact.get_group((row.oid, row.utc_date))
        assert (row.n_readings, row.min_value, row.max_value) == (
            len(daily_values),
            daily_values.min(),
            daily_values.max(),
        )
        _assert_quantiles(daily_values, {0.05: row.p05, 0.5: row.p50, 0.95: row.p95})
