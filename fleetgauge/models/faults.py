"""Fault classifier for device hours, trained on operator labels.

Normal load and temperature vary widely across devices, so the most predictive features are the increases over each
device's trailing 24-hour baseline. The classifier is a logistic regression.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Matrices
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, percentile, unix_micros

from fleetgauge.functions import oids
from fleetgauge.functions.clock import DAY, HOUR, floor_time
from fleetgauge.models.fitting import fit_without_summary

_SIGNALS = {"load": oids.PROCESSOR_LOAD, "temp": oids.TEMPERATURE}
# Loads are in percent and temperatures in degrees, so readings beyond this magnitude are clipped and flagged.
_MAX_PLAUSIBLE_VALUE = 150


def _build_feature_exprs(signal: str) -> dict[str, str]:
    rise_expr = f"coalesce({signal}_mean - {signal}_usual, 0)"
    return {
        f"{signal}_known": f"double({signal}_mean IS NOT NULL)",
        f"{signal}_level": f"coalesce({signal}_mean, 0)",
        f"{signal}_rise": f"greatest(least({rise_expr}, 15), -5)",
        f"{signal}_floor_rise": f"greatest(least(coalesce({signal}_min - {signal}_usual, 0), 15), -5)",
        f"{signal}_peak_rise": f"greatest(least(coalesce({signal}_max - {signal}_usual, 0), 25), -5)",
        f"{signal}_out_of_range": f"double((greatest({signal}_max, -{signal}_min) >= {_MAX_PLAUSIBLE_VALUE}) IS TRUE)",
    }


FEATURES = {
    name: expr
    for signal in _SIGNALS
    for name, expr in _build_feature_exprs(signal).items()
}


def get_latest_labels(fault_labels: DataFrame) -> DataFrame:
    """Return the latest `faulty` label for each `target` and `hour_start`, ignoring labels other than 0 or 1."""
    valid_labels = fault_labels.filter("faulty IN (0, 1)")
    return valid_labels.groupBy("target", "hour_start").agg(
        max_by("faulty", "label_id").alias("faulty")
    )


def add_features(device_hours: DataFrame, readings: DataFrame) -> DataFrame:
    """Add `FEATURES` to rows keyed by `target` and `hour_start`, without leaking readings from later hours."""
    aggregations = [
        F.expr(
            f"{statistic}(value) FILTER (WHERE oid = '{oid}') AS {signal}_{statistic}"
        )
        for signal, oid in _SIGNALS.items()
        for statistic in ("min", "mean", "max")
    ]
    baseline_window = (
        Window.partitionBy("target").orderBy(unix_micros("hour")).rangeBetween(-DAY, -1)
    )
    hourly_stats = (
        readings.filter(col("oid").isin(*_SIGNALS.values()))
        .withColumn(
            "value",
            F.expr(
                f"greatest(least(value, {_MAX_PLAUSIBLE_VALUE}), -{_MAX_PLAUSIBLE_VALUE})"
            ),
        )
        .groupBy("target", floor_time("ts", HOUR).alias("hour"))
        .agg(*aggregations)
        .withColumns(
            {
                f"{signal}_usual": percentile(f"{signal}_mean", 0.5).over(
                    baseline_window
                )
                for signal in _SIGNALS
            }
        )
    )
    return (
        device_hours.withColumn("hour", floor_time("hour_start", HOUR))
        .join(hourly_stats, ["target", "hour"], "left")
        .selectExpr(
            *device_hours.columns,
            *(f"{expr} AS {name}" for name, expr in FEATURES.items()),
        )
    )


def train(examples: DataFrame) -> PipelineModel:
    """Fit the classifier on rows containing `FEATURES` and the `faulty` label."""
    # One all-zero example per class acts as a prior, keeping the fit well defined on small or single-class data.
    prior = examples.sparkSession.range(0, 2, 1, 1).selectExpr(
        "id AS faulty", *(f"0D AS {name}" for name in FEATURES)
    )
    # Monotonic constraint: higher load or temperature, even out of range, must never lower the fault probability.
    lower_bounds = Matrices.dense(
        1, len(FEATURES), [-1e6 if name.endswith("_known") else 0 for name in FEATURES]
    )
    regression = LogisticRegression(
        labelCol="faulty", family="binomial", regParam=0.01, maxIter=50, tol=1e-4
    )
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    stages = [assembler, regression.setLowerBoundsOnCoefficients(lower_bounds)]
    return fit_without_summary(
        Pipeline(stages=stages), examples.select("faulty", *FEATURES).union(prior)
    )


def score(model: PipelineModel, device_hours: DataFrame) -> DataFrame:
    """Replace the `FEATURES` columns with `score`, the predicted fault probability."""
    # Round away floating-point noise caused by the nondeterministic order in which Spark sums the gradients.
    probability = F.round(vector_to_array("probability")[1], 6)
    return model.transform(device_hours).select(
        *device_hours.drop(*FEATURES).columns, probability.alias("score")
    )
