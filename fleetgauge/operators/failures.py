"""Aggregate failures from all pipeline stages into a single report."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

_DETAIL_COLUMN_TYPES = {
    "reason": "string",
    "target": "string",
    "oid": "string",
    "ts": "timestamp",
}


def _select_failures(stage: str, df: DataFrame) -> DataFrame:
    detail_columns = [
        name if name in df.columns else f"{data_type}(NULL) AS {name}"
        for name, data_type in _DETAIL_COLUMN_TYPES.items()
    ]
    return (
        df.selectExpr(*detail_columns)
        .filter("reason IS NOT NULL")
        .withColumn("stage", lit(stage))
    )


def summarise_failures(**stages: DataFrame) -> DataFrame:
    """Count the rows that have a `reason` by stage, reason, target and OID, with the first and last `ts`.

    Each keyword names a stage. Only the `reason` column is required; a missing target or OID is reported as ''.
    """
    return (
        reduce(
            DataFrame.unionByName,
            (_select_failures(stage, df) for stage, df in stages.items()),
        )
        .fillna("", ["target", "oid"])
        .groupBy("stage", "reason", "target", "oid")
        .agg(
            expr("count(*) AS failures"),
            expr("min(ts) AS first_ts"),
            expr("max(ts) AS last_ts"),
        )
    )
