"""Jobs that rebuild the archive of exported points from collector logs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnull, lit, when

from fleetgauge.fleet import Fleet
from fleetgauge.functions.clock import from_epoch_nanos, utc_date
from fleetgauge.monitoring import write_with_failure_metrics
from fleetgauge.operators import collector_logs
from fleetgauge.scaling.lookup import lookup
from fleetgauge.scaling.scratch import Workspace
from fleetgauge.sources.log_marks import (
    CHECKPOINT_SCHEMA,
    get_unread_from_folder,
    get_unread_from_table,
)
from fleetgauge.sources.snapshots import SnapshotStore
from fleetgauge.sources.tables import AppendTable, VersionedTable

_LINE_KEY = ("log_id", "line_no")
_LOGGED_POINTS_SCHEMA = (
    "log_id string, line_no int, point_no int, target string, name string, unit string, value double, "
    "time_unix_nano bigint, line string, kind string"
)


def ingest_logs(fleet: Fleet, output: str) -> DataFrame:
    """Append points from new log lines to the `logged` table and quarantine malformed documents.

    A checkpoint tracks the read offset of each log. A rerun parses only the lines after that offset, plus the last
    line read if it has changed, since it may have been partially written.
    """
    spark, keys = fleet.spark, [*_LINE_KEY, "kind"]
    table = AppendTable(
        spark,
        f"{output}/logged",
        _LOGGED_POINTS_SCHEMA,
        keys,
        split_by="kind",
        dated_by=None,
        indexed=True,
    )
    checkpoints = SnapshotStore(spark, f"{output}/checkpoints/logged")
    with Workspace() as workspace:
        if fleet.log_folder:
            unread = get_unread_from_folder(
                fleet.log_folder,
                checkpoints.table("marks", CHECKPOINT_SCHEMA),
                workspace,
            )
        else:
            unread = get_unread_from_table(
                fleet.table("collector_log"),
                checkpoints.table("marks", CHECKPOINT_SCHEMA),
                workspace,
            )
        new_records = table.unseen(collector_logs.scan_documents(unread.lines))
        reason = lit("broken_document")
        write_with_failure_metrics(
            new_records, table.append, "log", when(expr("kind = 'quarantine'"), reason)
        )
        checkpoints.save_tables(marks=unread.marks)
    return table.read().filter("kind = 'points'").select(*collector_logs.POINT_COLUMNS)


def _deduplicate_preferring_renamed(points: DataFrame) -> DataFrame:
    row_number = F.row_number().over(
        Window.partitionBy(*_LINE_KEY, "point_no").orderBy(isnull("old_name"))
    )
    return points.withColumn("place", row_number).filter("place = 1").drop("place")


def backfill_names(fleet: Fleet, output: str) -> DataFrame:
    """Ingest new log lines into the `archive` table, then replace fallback point names with their mapped names.

    Only the UTC date partitions with new or renamed points are rewritten.
    """
    archive = VersionedTable(
        fleet.spark, f"{output}/archive", utc_date(from_epoch_nanos("time_unix_nano"))
    )
    lines = fleet.table("collector_log")
    if archive.exists():
        lines = lookup(
            lines, archive.read().select(*_LINE_KEY).distinct(), _LINE_KEY, "left_anti"
        )
    with Workspace() as workspace:
        new_points = collector_logs.extract_points(lines).withColumn(
            "old_name", lit(None).cast("string")
        )
        archive.merge(workspace.store(new_points), lambda points: points)
        mapped = collector_logs.rename_fallbacks(
            archive.read().filter("old_name IS NULL"), fleet.devices, fleet.mapping
        )
        archive.merge(
            workspace.store(mapped.filter("old_name IS NOT NULL")),
            _deduplicate_preferring_renamed,
        )
    archive.prune()
    return archive.read().select(
        "log_id",
        "line_no",
        "point_no",
        "target",
        "name",
        "unit",
        "old_name",
        "value",
        "time_unix_nano",
    )
