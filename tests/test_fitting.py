"""Tests for fitting and applying models in a Spark session that has already run other jobs."""

from fleetgauge.models import faults, profiles
from fleetgauge.monitoring import write_with_failure_metrics
from tests.builders import values


def test_models_fit_and_predict_after_write_with_failure_metrics(spark, output):
    df = spark.range(0, 8, 1, 1)
    write_with_failure_metrics(
        df.selectExpr("'bad' AS reason"),
        lambda rejects: rejects.write.parquet(output),
        "sample",
    )
    hourly_features = df.selectExpr(
        "id",
        "id % 2 AS faulty",
        *(f"double(id % 2) AS {name}" for name in faults.FEATURES),
    )
    assert [
        score > 0.5
        for score in values(
            faults.score(faults.train(hourly_features), hourly_features), "score"
        )
    ] == [False, True] * 4
    device_features = df.selectExpr(
        "string(id) AS target",
        *(f"double(id % 2) AS {name}" for name in profiles.PROFILE_FEATURES),
    )
    assert values(
        profiles.cluster_devices(device_features, clusters=2), "cluster_no"
    ) in ([0, 1] * 4, [1, 0] * 4)
