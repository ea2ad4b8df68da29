"""Trains models and persists them for later use."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.fleet import Fleet
from fleetgauge.functions.clock import HOUR, micros_between
from fleetgauge.models import faults
from fleetgauge.scaling.scratch import materialize
from fleetgauge.sources import filesystem


def _get_latest_model_version(spark: SparkSession, output: str) -> int:
    return max(
        map(int, filesystem.list_visible_entries(spark, f"{output}/models")), default=0
    )


def load_fault_model(spark: SparkSession, output: str) -> PipelineModel:
    """Load the latest model saved by `train_fault_model` under `output`."""
    return (
        PipelineModel.read()
        .session(spark)
        .load(f"{output}/models/{_get_latest_model_version(spark, output)}")
    )


def train_fault_model(fleet: Fleet, output: str, holdout: int = 12 * HOUR) -> DataFrame:
    """Train and save a model, holding out the last `holdout` microseconds of labels, then score the holdout set."""
    labels = faults.get_latest_labels(fleet.table("fault_labels"))
    latest_hour = labels.select(F.max("hour_start")).scalar()
    split_labels = labels.withColumn(
        "held_out", micros_between("hour_start", latest_hour) < holdout
    )
    examples = materialize(faults.add_features(split_labels, fleet.readings))

    model = faults.train(examples.filter("NOT held_out"))
    filesystem.publish_atomically(
        fleet.spark,
        f"{output}/models/{_get_latest_model_version(fleet.spark, output) + 1}",
        model.save,
    )
    return faults.score(
        load_fault_model(fleet.spark, output),
        examples.filter("held_out").drop("held_out"),
    )
