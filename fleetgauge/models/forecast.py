"""Forecast a gauge per device as its recent level plus daily seasonality.

The seasonal component is fitted to lagged differences rather than raw values, using iteratively reweighted
least squares (IRLS). A fault or level shift then affects only the few differences that span its boundaries, and
those are downweighted. The level is the median of the most recent seasonally adjusted values.

Each device has at most one row per calendar hour here, so windows partitioned by device are safe from skew.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    lead,
    lit,
    percentile,
    timestamp_micros,
    unix_micros,
    when,
)

from fleetgauge.functions import oids
from fleetgauge.functions.clock import DAY, HOUR
from fleetgauge.functions.values import is_finite
from fleetgauge.models.hourly import hourly_means
from fleetgauge.scaling.scratch import materialize

_LAGS = (1, 2, 3)
_IRLS_ITERATIONS = 3
_RIDGE_PENALTY = 0.1
_LEVEL_HOURS = 12

_ANGLE_EXPR = f"2 * pi() * pmod(unix_micros(hour_start), {DAY}) / {DAY}"
_SEASONALITY_EXPR = f"(sine * sin({_ANGLE_EXPR}) + cosine * cos({_ANGLE_EXPR}))"


def _hourly_window() -> WindowSpec:
    return Window.partitionBy("target").orderBy("hour_start")


def _compute_lagged_differences(history: DataFrame) -> DataFrame:
    """Compute the differences of the value (`y`), sine term (`s`) and cosine term (`c`) for each hour and lag."""
    terms = expr(
        f"struct(value AS y, sin({_ANGLE_EXPR}) AS s, cos({_ANGLE_EXPR}) AS c)"
    )
    lagged_terms = array(*(F.lag(terms, lag).over(_hourly_window()) for lag in _LAGS))
    return (
        history.withColumns({"now": terms, "earlier": lagged_terms})
        .selectExpr("*", "posexplode(earlier) AS (lag_no, past)")
        .selectExpr(
            *history.columns,
            "lag_no",
            *(f"now.{field} - past.{field} AS {field}" for field in "ysc"),
        )
    )


def _refit(differences: DataFrame) -> DataFrame:
    """Run one IRLS iteration to update `sine` and `cosine`, downweighting differences with large residuals."""
    device_window = _hourly_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    weighted_sums = {
        a + b: expr(f"sum(weight * {a} * {b})").over(device_window)
        for a, b in ("ss", "sc", "cc", "sy", "cy")
    }
    return (
        differences.withColumn("miss", expr("abs(y - sine * s - cosine * c)"))
        .withColumn("typical_miss", percentile("miss", 0.5).over(device_window))
        .withColumn(
            "weight", expr("pow(1 + pow(miss / (2 * typical_miss + 1e-9), 2), -2)")
        )
        .withColumns(
            weighted_sums
            | {
                diagonal: weighted_sums[diagonal] + _RIDGE_PENALTY
                for diagonal in ("ss", "cc")
            }
        )
        .selectExpr(
            *differences.drop("sine", "cosine").columns,
            "coalesce((sy * cc - cy * sc) / (ss * cc - sc * sc), 0) AS sine",
            "coalesce((cy * ss - sy * sc) / (ss * cc - sc * sc), 0) AS cosine",
        )
    )


def fit_daily_seasonality(history: DataFrame) -> DataFrame:
    """Fit one model per target to its hourly means, returning `sine`, `cosine`, `level`, `n_hours` and `last_value`."""
    fitted = _compute_lagged_differences(history).selectExpr(
        "*", "0D AS sine", "0D AS cosine"
    )
    for _ in range(_IRLS_ITERATIONS):
        fitted = _refit(fitted)
    return (
        fitted.filter("lag_no = 0")
        .withColumn(
            "recent", lead("hour_start", _LEVEL_HOURS).over(_hourly_window()).isNull()
        )
        .groupBy("target", "sine", "cosine")
        .agg(
            expr(f"median(IF(recent, value - {_SEASONALITY_EXPR}, NULL)) AS level"),
            expr("count(*) AS n_hours"),
            expr("max_by(value, hour_start) AS last_value"),
        )
    )


def predict(models: DataFrame, start_micros: int, horizon_hours: int) -> DataFrame:
    """Return each model's hourly `forecast` for `horizon_hours` hours from `start_micros` (epoch microseconds)."""
    hour_starts = array(
        *(
            timestamp_micros(lit(start_micros + step * HOUR))
            for step in range(horizon_hours)
        )
    )
    prediction = expr(f"round(level + {_SEASONALITY_EXPR}, 6)")
    forecast = when(is_finite(prediction), prediction).otherwise(col("last_value"))
    return models.withColumn("hour_start", explode(hour_starts)).withColumn(
        "forecast", forecast
    )


def backtest(
    readings: DataFrame,
    oid: str = oids.PROCESSOR_LOAD,
    horizon_hours: int = 6,
    min_history: int = 12,
) -> DataFrame:
    """Hold out and forecast the last `horizon_hours` hours, for targets with at least `min_history` training hours.

    Each row has the `forecast`, the `actual` mean and a naive `baseline`, the last mean observed before the holdout.
    """
    means = materialize(hourly_means(readings.filter(col("oid") == oid)).drop("oid"))
    latest_micros = means.agg(unix_micros(F.max("hour_start"))).first()[0] or 0
    cutoff_micros = latest_micros - (horizon_hours - 1) * HOUR
    is_history = col("hour_start") < timestamp_micros(lit(cutoff_micros))
    models = fit_daily_seasonality(means.filter(is_history)).filter(
        col("n_hours") >= min_history
    )
    return (
        predict(models, cutoff_micros, horizon_hours)
        .join(means.filter(~is_history), ["target", "hour_start"], "left")
        .selectExpr(
            "target",
            "hour_start",
            "value AS actual",
            "last_value AS baseline",
            "forecast",
        )
    )
