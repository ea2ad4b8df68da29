"""File operations that Spark's readers and writers lack, using the session's Hadoop filesystems.

Only an `OwnedFolder` can be deleted. Publishing relies on atomic renames, as Structured Streaming checkpoints do.
"""

import posixpath
import uuid
from collections.abc import Callable
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _make_staging_path(path: str) -> str:
    return posixpath.join(posixpath.dirname(path), f"_draft-{uuid.uuid4().hex}")


class OwnedFolder:
    """A folder that this run created with `create_unique_folder` or `publish_atomically`, and so may delete."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self.path = spark, path

    def remove(self, child: str = "") -> None:
        """Recursively delete the folder, or only `child` if given."""
        fs, hadoop_path = _get_filesystem_and_path(
            self._spark, posixpath.join(self.path, child)
        )
        fs.delete(hadoop_path, True)

    def replace_with(self, source: str) -> None:
        """Replace this folder with the folder `source`. Readers never see partial or mixed contents."""
        old_folder = OwnedFolder(self._spark, _make_staging_path(self.path))
        rename(self._spark, self.path, old_folder.path)
        rename(self._spark, source, self.path)
        old_folder.remove()


def create_unique_folder(spark: SparkSession, parent: str, label: str) -> OwnedFolder:
    """Create a uniquely named folder under `parent`, prefixed with `label`."""
    path = f"{parent}/{label}-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    return OwnedFolder(spark, path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified `path`, so that it resolves to the same location in every process."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of the file at `path`, or of all files under it."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_visible_entries(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names in `folder` that are visible to Spark's readers, or an empty list if it is missing."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def _to_scala_seq(spark: SparkSession, array):
    return getattr(spark._jvm, "scala.collection.immutable.ArraySeq").unsafeWrapArray(
        array
    )


def _java_strings_to_df(spark: SparkSession, texts) -> DataFrame:
    """Convert a Java string array to a DataFrame with a `value` column, without copying the data into Python."""
    encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(_to_scala_seq(spark, texts), encoder).toDF(),
        spark,
    )


def list_input_files(rows: DataFrame) -> DataFrame:
    """Return `rows.inputFiles()` as a DataFrame with a `value` column."""
    return _java_strings_to_df(rows.sparkSession, rows._jdf.inputFiles())


def list_hidden_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Return the paths in `folder` that Spark's readers skip (names starting with `_` or `.`) in a `value` column."""
    fs, pattern = _get_filesystem_and_path(spark, f"{folder}/[_.]*")
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.globStatus(pattern)
    )
    jpaths = getattr(
        spark._jvm, "scala.jdk.javaapi.CollectionConverters"
    ).asJavaCollection(_to_scala_seq(spark, paths))
    return _java_strings_to_df(
        spark,
        getattr(spark._jvm, "org.apache.commons.lang3.ArrayUtils").toStringArray(
            jpaths.toArray()
        ),
    )


def rename(spark: SparkSession, source: str, destination: str) -> None:
    """Rename `source` to `destination`, which must not already exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, destination)
    if fs.exists(hadoop_path):
        raise FileExistsError(destination)
    fs.mkdirs(hadoop_path.getParent())
    if not fs.rename(_get_filesystem_and_path(spark, source)[1], hadoop_path):
        raise OSError(f"could not rename {source} to {destination}")


def publish_atomically(
    spark: SparkSession, path: str, write: Callable[[str], None]
) -> OwnedFolder | None:
    """Call `write` on a hidden staging path, then atomically rename it to `path`.

    Readers never see partial output. If `path` already exists, skip the write and return
    None, so that reruns are idempotent.
    """
    if exists(spark, path):
        return None
    staging_path = _make_staging_path(path)
    write(staging_path)
    rename(spark, staging_path, path)
    return OwnedFolder(spark, path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode(errors="replace")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write `text` to a small UTF-8 file, which must not already exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(bytearray(text.encode()))
