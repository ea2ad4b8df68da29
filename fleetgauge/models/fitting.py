"""Helpers for fitting Spark ML estimators."""

from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame

from fleetgauge.scaling.scratch import scratch_folder


def fit_without_summary(estimator: Estimator, examples: DataFrame) -> Model:
    """Fit a model, then save and reload it to drop its training summary.

    The summary references the session, which Spark cannot serialize for tasks once any job has observed metrics in it.
    """
    model = estimator.fit(examples)
    model_path = scratch_folder(examples.sparkSession, "model")
    model.save(model_path)
    return type(model).load(model_path)
