"""Direct file access from Python tasks, for what Spark's readers cannot do: seek, or stream a very large record.

Uses PyArrow filesystems, which support local mounts, HDFS, S3, Google Cloud Storage and Azure.
"""

import re

from pyarrow import fs

_LOCAL_PATH_PATTERN = re.compile(r"file:(//)?(?=/)|(?=/)")


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve an absolute Hadoop-style `path` to a PyArrow filesystem and the path within it."""
    if local_match := _LOCAL_PATH_PATTERN.match(path):
        return fs.LocalFileSystem(), path[local_match.end() :]
    uri_match = re.fullmatch(r"(?s)(\w+)://([^/]*)(.*)", path)
    if not uri_match:
        raise ValueError(f"{path!r} is neither an absolute path nor a URI")
    scheme, authority, uri_path = uri_match.groups()
    # Hadoop paths are not percent-encoded, so only the root is parsed as a URI.
    arrow_fs, root = fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
    )
    return arrow_fs, root.rstrip("/") + uri_path


def has_filesystem(path: str) -> bool:
    """Return whether a PyArrow filesystem is available for `path` in this environment."""
    try:
        resolve_filesystem(path)
    except (OSError, ValueError):
        return False
    return True
