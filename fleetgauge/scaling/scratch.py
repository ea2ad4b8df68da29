"""Working storage that outlives executors: the shared folder named by `spark.checkpoint.dir`."""

import atexit
import re
import tempfile
import threading
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.session import setting
from fleetgauge.sources.filesystem import OwnedFolder, create_unique_folder

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Folders to delete when a `scratch_scope` exits. None is the application scope, whose folders are retained.
Scope = list[OwnedFolder] | None


class _ThreadLocalScopes(threading.local):
    """Each thread's innermost scope. Pickling omits the scope, so it is never sent to executors."""

    innermost = None

    def __reduce__(self) -> tuple:
        return type(self), ()


_scopes = _ThreadLocalScopes()


def current_scope() -> Scope:
    """Return the scope that owns new scratch tables created by this thread."""
    return _scopes.innermost


@contextmanager
def within(scope: Scope) -> Iterator[None]:
    """Give scratch tables that this thread creates in the `with` block the lifetime of an outer `scope`."""
    previous_scope, _scopes.innermost = _scopes.innermost, scope
    try:
        yield
    finally:
        _scopes.innermost = previous_scope


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch tables that this thread created in the `with` block.

    Operators return DataFrames backed by these tables, so write or collect their results before the block exits.
    """
    folders = []
    try:
        with within(folders):
            yield
    finally:
        for folder in folders:
            folder.remove()


def _get_checkpoint_dir(spark: SparkSession) -> str:
    context = spark.sparkContext
    if configured_dir := spark.conf.get("spark.checkpoint.dir", None):
        return f"{configured_dir}/fleetgauge-{context.applicationId}"
    if not context.getCheckpointDir():
        temp_dir = _temporary_folder(context.master)
        context.setCheckpointDir(temp_dir)
    return context.getCheckpointDir()


def _temporary_folder(master: str) -> str:
    """Create a temporary folder that is deleted at process exit. Only supported in Spark local mode."""
    if not re.fullmatch(r"local(\[.*\])?", master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    folder = tempfile.TemporaryDirectory(
        prefix="fleetgauge-", ignore_cleanup_errors=True
    )
    atexit.register(folder.cleanup)
    return folder.name


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path in scratch storage, deleted when the enclosing `scratch_scope` (if any) exits."""
    if (scope := current_scope()) is None:
        return f"{_get_checkpoint_dir(spark)}/{label}-{uuid.uuid4().hex}"
    scope.append(
        folder := create_unique_folder(spark, _get_checkpoint_dir(spark), label)
    )
    return f"{folder.path}/{label}"


def _materialise(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    # Shuffle files are not needed after the write and would otherwise remain until garbage collection.
    with setting(rows.sparkSession, _SHUFFLE_CLEANUP_SETTING, "true"):
        rows.write.parquet(path, partitionBy=list(partition_by) or None)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to scratch storage and read them back, truncating their lineage.

    Parquet preserves column pruning and filter pushdown, and lets Spark plan later joins using the actual size.
    """
    return _materialise(rows, scratch_folder(rows.sparkSession, "rows"))


class Workspace:
    """Intermediate tables scoped to a `with` block. Results used after the block must not depend on them."""

    def __init__(self) -> None:
        self._folders: dict[DataFrame, OwnedFolder] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        for table in list(self._folders):
            self.discard(table)

    def store(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Materialise `rows` until the block exits. Filters on `partition_by` benefit from partition pruning."""
        folder = create_unique_folder(
            rows.sparkSession, _get_checkpoint_dir(rows.sparkSession), "work"
        )
        # Register the folder before writing, so that a failed write is also cleaned up.
        self._folders[rows] = folder
        table = _materialise(rows, f"{folder.path}/rows", partition_by)
        self._folders[table] = self._folders.pop(rows)
        return table

    def replace(self, table: DataFrame, rows: DataFrame) -> DataFrame:
        """Store `rows`, then delete the stored `table`. `rows` may be derived from `table`."""
        replacement = self.store(rows)
        self.discard(table)
        return replacement

    def discard(self, table: DataFrame) -> None:
        """Delete a stored `table` immediately."""
        self._folders.pop(table).remove()

    def keep(self, table: DataFrame) -> DataFrame:
        """Retain a stored `table` after the block exits, with the same lifetime as a `materialize` result."""
        folder = self._folders.pop(table)
        if (scope := current_scope()) is not None:
            scope.append(folder)
        return table
