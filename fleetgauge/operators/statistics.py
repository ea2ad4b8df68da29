"""Fleet-wide statistics and trends over readings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, expr, percentile_approx, row_number

from fleetgauge.functions.clock import DAY, HOUR, micros_between, utc_date
from fleetgauge.operators.series import SERIES_KEYS, Series
from fleetgauge.scaling.ordered import first


def rank_top_devices(readings: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` targets by `peak` per OID and UTC date, with the time each first reached its peak."""
    peaks = readings.groupBy("oid", utc_date("ts").alias("utc_date"), "target").agg(
        expr("max(value) AS peak"), expr("min(struct(-value, ts)).ts AS peak_ts")
    )
    # Spark applies this limit before and after the shuffle, so no task receives all rows for an OID.
    rank_window = Window.partitionBy("oid", "utc_date").orderBy(desc("peak"), "target")
    return (
        peaks.withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select("oid", "utc_date", "place", "target", "peak", "peak_ts")
    )


def compute_daily_quantiles(readings: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Compute each OID's daily min, max, p05, p50 and p95, with a relative rank error of at most 1 / `accuracy`."""
    return (
        readings.groupBy("oid", utc_date("ts").alias("utc_date"))
        .agg(
            expr("count(*) AS n_readings"),
            expr("min(value) AS min_value"),
            expr("max(value) AS max_value"),
            percentile_approx("value", [0.05, 0.5, 0.95], accuracy).alias("q"),
        )
        .selectExpr("* EXCEPT (q)", "q[0] AS p05", "q[1] AS p50", "q[2] AS p95")
    )


def fit_linear_trends(
    series: Series,
    horizon: int = 7 * DAY,
    min_readings: int = 10,
    min_span: int = 6 * HOUR,
) -> DataFrame:
    """Fit a least-squares line to each non-constant series and project its value `horizon` after the last reading."""
    # Subtract the first reading so that a small drift in a large value is not lost to floating-point rounding.
    fits = (
        series.in_order.scan(
            series.readings, first_ts=first("ts"), first_value=first("value")
        )
        .withColumns(
            {"x": micros_between("first_ts", "ts"), "y": expr("value - first_value")}
        )
        .groupBy(*SERIES_KEYS)
        .agg(
            expr("count(*) AS n_readings"),
            expr("max(ts) AS last_ts"),
            expr(f"regr_slope(y, x) * {DAY} AS slope_per_day"),
            expr(
                f"regr_intercept(y, x) + regr_slope(y, x) * (max(x) + {horizon}) + max(first_value) AS projected"
            ),
            expr(
                f"some(y != 0) AND count(*) >= {min_readings} AND max(x) >= {min_span} AS telling"
            ),
        )
    )
    return fits.filter("telling").drop("telling")
