"""Historical tables: readings, their summaries and the cardinality of the series sent to collectors."""

from dataclasses import dataclass
from datetime import date
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, when

from fleetgauge.fleet import Fleet
from fleetgauge.functions.clock import (
    DAY,
    HOUR,
    floor_time,
    explode_time_buckets,
    utc_date,
)
from fleetgauge.monitoring import write_with_failure_metrics
from fleetgauge.operators import series, volume
from fleetgauge.operators.gauges import fill_missing_ts
from fleetgauge.sources.tables import AppendTable, VersionedTable

_FINGERPRINT_EXPR = (
    "concat_ws(':', count(*), max(sample_id), bit_xor(xxhash64(sample_id)))"
)
_LATE_SAMPLES_SCHEMA = "sample_id bigint, target string, oid string, ts timestamp, value double, reason string"


def get_readings_table(spark: SparkSession, output: str) -> VersionedTable:
    """Return the `readings` table under `output`. A load rewrites only the UTC date partitions it affects."""
    return VersionedTable(spark, f"{output}/readings", utc_date("ts"))


def _filter_by_received_date(samples: DataFrame, day: date) -> DataFrame:
    start = (day - date(1970, 1, 1)).days * DAY
    return samples.filter(
        f"received_at BETWEEN timestamp_micros({start}) AND timestamp_micros({start + DAY - 1})"
    )


def _classify_new_samples(
    samples: DataFrame, prev_fingerprint: str | None
) -> DataFrame:
    """Return the samples that may have been added to a load since `prev_fingerprint`, tagged with a `reason`."""
    if prev_fingerprint is None:
        return samples.withColumn("reason", lit("expired"))
    maybe_loaded = col("sample_id") <= int(prev_fingerprint.split(":")[1])
    if (
        samples.filter(maybe_loaded).selectExpr(_FINGERPRINT_EXPR).first()[0]
        == prev_fingerprint
    ):
        samples = samples.filter(~maybe_loaded)
    return samples.withColumn(
        "reason", when(maybe_loaded, "maybe_summarised").otherwise("expired")
    )


def _readings_to_summaries(readings: DataFrame) -> DataFrame:
    value_exprs = (
        f"value AS {name}" for name in ("min_value", "max_value", "total", "last_value")
    )
    return readings.selectExpr(
        *series.SERIES_KEYS, "ts", "1L AS n_readings", *value_exprs, "ts AS last_ts"
    )


def _aggregate_by_hour(summaries: DataFrame) -> DataFrame:
    return summaries.groupBy(
        *series.SERIES_KEYS, floor_time("ts", HOUR).alias("ts")
    ).agg(
        expr("sum(n_readings) AS n_readings"),
        expr("min(min_value) AS min_value"),
        expr("max(max_value) AS max_value"),
        expr("sum(total) AS total"),
        expr("max_by(last_value, last_ts) AS last_value"),
        expr("max(last_ts) AS last_ts"),
    )


@dataclass(frozen=True)
class HistoryStore:
    """Stores raw `readings` and hourly `summaries` of expired readings.

    Expiration first merges into the summaries and then deletes from the readings. Both tables record the cutoff, so
    a run interrupted between the two steps is detected and completed before any further writes.
    """

    readings: VersionedTable
    summaries: VersionedTable
    too_old: AppendTable

    @classmethod
    def at(cls, spark: SparkSession, output: str) -> Self:
        """Open the history store under `output`."""
        summaries = VersionedTable(spark, f"{output}/summaries", utc_date("ts"))
        late_samples = AppendTable(
            spark, f"{output}/too_old", _LATE_SAMPLES_SCHEMA, ["sample_id"]
        )
        return cls(get_readings_table(spark, output), summaries, late_samples)

    def load(self, samples: DataFrame) -> None:
        """Merge `samples` in one load per UTC arrival date, skipping loads unchanged since they were last merged.

        A late sample for an expired hour might duplicate or correct a reading that is already summarised, so it goes
        to the `too_old` table instead, with reason 'expired'. If it is unknown whether a previous version of its
        load contained it, the reason is 'maybe_summarised'.
        """
        self._delete_summarised()
        fingerprints = (
            samples.groupBy(utc_date("received_at"))
            .agg(expr(_FINGERPRINT_EXPR))
            .collect()
        )
        metadata = self.readings.loads()
        within_retention = (
            f"ts >= timestamp_micros({metadata['cutoff']})"
            if "cutoff" in metadata
            else "true"
        )
        for day, fingerprint in sorted(fingerprints):
            if (prev_fingerprint := metadata.get(str(day))) != fingerprint:
                daily_samples = fill_missing_ts(_filter_by_received_date(samples, day))
                if "cutoff" in metadata:
                    self._set_aside(
                        _classify_new_samples(daily_samples, prev_fingerprint).filter(
                            f"NOT {within_retention}"
                        )
                    )
                retained = daily_samples.filter(within_retention)
                self.readings.merge(
                    series.extract_finite_values(retained),
                    series.supersede,
                    {str(day): fingerprint},
                    like=retained,
                )
        if not self.readings.exists():
            self.readings.replace(series.extract_finite_values(samples))

    def expire(self, retention: int, now: int) -> None:
        """Summarise and delete readings older than `now - retention` (microseconds), rounded down to the hour.

        Their files are also removed if this instance wrote them. Otherwise `readings.superseded()` lists them.
        """
        self._delete_summarised()
        cutoff = (now - retention) // HOUR * HOUR
        prev_cutoff = self.summaries.loads().get("cutoff")
        if prev_cutoff is None or cutoff > int(prev_cutoff):
            expired = self.readings.read().filter(f"ts < timestamp_micros({cutoff})")
            self.summaries.merge(
                _readings_to_summaries(expired),
                _aggregate_by_hour,
                {"cutoff": str(cutoff)},
            )
            self._delete_summarised()
        self.readings.prune()

    def read(self) -> DataFrame:
        """Return the union of the hourly summaries (`grain` 'hour') and the readings (`grain` 'raw')."""
        df = _readings_to_summaries(self.readings.read()).withColumn(
            "grain", lit("raw")
        )
        if cutoff := self.summaries.loads().get("cutoff"):
            hourly_df = self.summaries.read().withColumn("grain", lit("hour"))
            df = df.filter(f"ts >= timestamp_micros({cutoff})").unionByName(hourly_df)
        value_exprs = (
            "min_value",
            "max_value",
            "total / n_readings AS mean_value",
            "last_value",
        )
        return df.selectExpr(
            *series.SERIES_KEYS, "ts", "grain", "n_readings", *value_exprs
        )

    def _set_aside(self, samples: DataFrame) -> None:
        new_samples = self.too_old.unseen(
            series.extract_finite_values(samples, "reason")
        ).distinct()
        write_with_failure_metrics(new_samples, self.too_old.append, "history")

    def _delete_summarised(self) -> None:
        if (
            cutoff := self.summaries.loads().get("cutoff")
        ) != self.readings.loads().get("cutoff"):
            existing = self.readings.read()
            is_expired = expr(f"ts < timestamp_micros({cutoff})")
            metadata = {"cutoff": cutoff}
            self.readings.merge(
                existing.limit(0),
                lambda df: df.filter(~is_expired),
                metadata,
                like=existing.filter(is_expired),
            )


def load_readings(fleet: Fleet, output: str) -> DataFrame:
    """Merge the samples into the `readings` table, in one load per UTC arrival date.

    The table records a fingerprint of each load, so reruns skip loads that have not changed.
    """
    history = HistoryStore.at(fleet.spark, output)
    history.load(fleet.table("samples"))
    return history.readings.read()


def get_latest_arrival_time(fleet: Fleet) -> int:
    """Return the latest `received_at` of the samples in epoch microseconds, or 0 if there are none."""
    return (
        fleet.table("samples").selectExpr("unix_micros(max(received_at))").first()[0]
        or 0
    )


def expire_readings(
    fleet: Fleet, output: str, keep_hours: int, now: int | None = None
) -> DataFrame:
    """Replace stored readings older than `keep_hours` with hourly summaries.

    `now` is the reference time in epoch microseconds. It defaults to the latest sample arrival time.
    """
    history = HistoryStore.at(fleet.spark, output)
    history.expire(
        keep_hours * HOUR, get_latest_arrival_time(fleet) if now is None else now
    )
    return history.read()


def store_rollups(fleet: Fleet, output: str) -> DataFrame:
    """Overwrite the `rollups` table with hourly and daily summaries of every series."""
    table = VersionedTable(fleet.spark, f"{output}/rollups", col("grain"))
    table.replace(series.rollup(fleet.series.readings))
    return table.read()


def store_cardinality(fleet: Fleet, output: str) -> DataFrame:
    """Overwrite the hourly `sketches` table and estimate hourly and daily series cardinality per endpoint."""
    table = VersionedTable(fleet.spark, f"{output}/sketches")
    table.replace(volume.build_hourly_series_sketches(fleet.gauges))
    buckets = table.read().select("*", explode_time_buckets("hour_start"))
    return volume.estimate_series_cardinality(
        buckets, "endpoint_url", "grain", "bucket_start"
    )
