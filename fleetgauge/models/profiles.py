"""Operating profiles: cluster devices by the mean and standard deviation of their load and temperature."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, expr, least, lit, nanvl, stddev_pop

from fleetgauge.functions import oids
from fleetgauge.models.fitting import fit_without_summary
from fleetgauge.scaling.scratch import materialize

PROFILE_FEATURES = ("load_mean", "load_sd", "temp_mean", "temp_sd")

_SEED = 1
_DEVICES_PER_TASK = 100_000


def build_device_features(readings: DataFrame, min_readings: int = 10) -> DataFrame:
    """Compute `PROFILE_FEATURES` for each target with at least `min_readings` of both load and temperature."""
    signal_oids = {"load": oids.PROCESSOR_LOAD, "temp": oids.TEMPERATURE}
    agg_exprs = [
        expr(f"{agg_func}(value) FILTER (WHERE oid = '{oid}') AS {signal}_{suffix}")
        for signal, oid in signal_oids.items()
        for suffix, agg_func in (
            ("count", "count"),
            ("mean", "avg"),
            ("sd", "stddev_pop"),
        )
    ]
    return (
        readings.filter(col("oid").isin(*signal_oids.values()))
        .groupBy("target")
        .agg(*agg_exprs)
        .filter(least("load_count", "temp_count") >= min_readings)
        .select("target", *PROFILE_FEATURES)
    )


def cluster_devices(features: DataFrame, clusters: int = 4) -> DataFrame:
    """Add `cluster_no` by running k-means on the standardised `PROFILE_FEATURES`."""
    features = materialize(features)
    count, *stats = features.agg(
        F.count("*"), *(array(avg(name), stddev_pop(name)) for name in PROFILE_FEATURES)
    ).first()
    if count < 2:
        return features.withColumn("cluster_no", lit(0))

    scaled_cols = [
        nanvl(F.round((col(name) - mean) / sd, 9), lit(0.0)) if sd else lit(0.0)
        for name, (mean, sd) in zip(PROFILE_FEATURES, stats, strict=True)
    ]
    vectors = features.withColumn("features", array_to_vector(array(*scaled_cols)))
    # Initial centroids are sampled by row position, so partitioning and row order must depend only on the data.
    training_data = vectors.repartition(
        count // _DEVICES_PER_TASK + 2, "target"
    ).sortWithinPartitions("target")
    model = fit_without_summary(
        KMeans(k=clusters, seed=_SEED, maxIter=100, predictionCol="cluster_no"),
        training_data,
    )
    return model.transform(vectors).drop("features")
