"""Read and write web pages as WARC archives with deduplicated payloads.

Deduplication uses digests alone, so a payload shared by a third of all pages costs no more than any other. The pages
themselves are shuffled once, on a uniformly distributed key.
"""

import string
from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    conv,
    count,
    expr,
    ifnull,
    isnotnull,
    isnull,
    lit,
    lpad,
    make_valid_utf8,
    octet_length,
    regexp_replace,
    sha2,
    spark_partition_id,
    split,
    struct,
    substring,
    to_json,
    transform,
    translate,
    when,
)

from fleetgauge.llm import warc_source
from fleetgauge.scaling.lookup import lookup
from fleetgauge.scaling.scratch import Workspace
from fleetgauge.sources import filesystem

# The WARC profile URI for a revisit whose payload is identical to that of an earlier record.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
NO_URL = "about:invalid"

# The base32hex alphabet produced by Spark's `conv`, and the standard RFC 4648 base32 alphabet.
_BASE32HEX_DIGITS = string.digits + string.ascii_uppercase[:22]
_BASE32_DIGITS = string.ascii_uppercase + "234567"
_HTML_CONTENT_TYPE = "text/html; charset=utf-8"
_CAPTURE_SCHEMA = "page_id bigint, target_uri string, record_type string, record_id string, refers_to string"
_SMALLEST_PARTITION = 4 * 2**20
_LARGEST_PARTITION = 128 * 2**20


def sha1_to_base32(sha1: Column | str) -> Column:
    """Convert a hex SHA-1 digest to uppercase base32, the conventional encoding in WARC files."""
    groups = (
        lpad(conv(substring(sha1, start, 10), 16, 32), 8, "0")
        for start in range(1, 41, 10)
    )
    return translate(concat(*groups), _BASE32HEX_DIGITS, _BASE32_DIGITS)


def _encode_uri(url: Column) -> Column:
    """Percent-encode the characters of `url` that are not allowed in a header field."""
    unsafe_pattern = r"[\x00-\x20<>\x7F]"

    def percent_encode(part: Column) -> Column:
        return when(
            part.rlike(unsafe_pattern), concat(lit("%"), F.hex(part))
        ).otherwise(part)

    parts = split(url, f"(?={unsafe_pattern})|(?<={unsafe_pattern})")
    return coalesce(
        when(
            url.rlike(unsafe_pattern), array_join(transform(parts, percent_encode), "")
        ),
        url,
        lit(NO_URL),
    )


def _build_captures(pages: DataFrame) -> DataFrame:
    """Return each page with its payload's SHA-256 as `content` and a `record_id` shared only by duplicate rows."""
    captures = pages.select(
        col("page_id").cast("bigint"),
        _encode_uri(make_valid_utf8(col("url").cast("string"))).alias("target_uri"),
        ifnull(col("html").cast("string"), lit("")).cast("binary").alias("payload"),
    ).withColumn("content", sha2("payload", 256))
    digest = sha2(to_json(struct("page_id", "target_uri", "content")), 256)
    uuid_urn = regexp_replace(
        digest, "(.{8})(.{4})(.{3})(.{3})(.{12}).*", "urn:uuid:$1-$2-8$3-8$4-$5"
    )
    return captures.withColumn("record_id", uuid_urn)


def _add_size_and_digest(captures: DataFrame) -> DataFrame:
    return captures.withColumns(
        {"n_bytes": octet_length("payload"), "sha1": F.sha1("payload")}
    )


def _find_revisits(metadata: DataFrame, min_bytes: int) -> DataFrame:
    """Return the `metadata` of captures with a duplicate payload, each referencing that payload's first capture."""
    candidates = metadata.filter(col("n_bytes") >= min_bytes)
    first_capture = F.min(
        struct(isnull("page_id"), "page_id", "record_id", "target_uri")
    ).alias("original")
    originals = (
        candidates.groupBy("content")
        .agg(first_capture, count("*").alias("n"))
        .filter("n > 1")
        .drop("n")
    )
    revisits = (
        lookup(candidates, originals, "content")
        .filter("record_id != original.record_id")
        .distinct()
    )
    return revisits.selectExpr(
        *metadata.columns,
        "original.record_id AS refers_to",
        "original.target_uri AS refers_to_target_uri",
    )


def write_pages(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    **options: object,
) -> None:
    """Append one record per row of `pages` (`page_id`, `url`, `html`) to the archive directory `path`.

    Among pages sharing a payload of at least `min_revisit_bytes`, the one with the smallest ID is written as a response
    record and the rest as revisits. Null IDs sort last, and ties are broken by the smaller record ID. The payload is
    the full HTML in UTF-8, or empty if null. Spaces, control characters and angle brackets in URLs are percent-encoded.
    Rows are deduplicated, empty input produces an empty directory, and extra columns are ignored.
    `options` are passed to the data source.
    """
    spark = pages.sparkSession
    captures = _build_captures(pages)
    warc_source.register(spark)
    date = lit(captured_at or datetime.now(UTC).replace(microsecond=0))
    is_revisit = isnotnull("refers_to")
    with Workspace() as workspace:
        revisits = workspace.store(
            _find_revisits(
                workspace.store(_add_size_and_digest(captures).drop("payload")),
                min_revisit_bytes,
            )
        )
        deduplicated = captures.dropDuplicates(["record_id"])
        responses = deduplicated.join(
            revisits.select("record_id").hint("merge"), "record_id", "left_anti"
        )
        records = _add_size_and_digest(responses).unionByName(
            revisits, allowMissingColumns=True
        )
        records.select(
            when(is_revisit, "revisit").otherwise("response").alias("record_type"),
            "record_id",
            date.alias("date"),
            "target_uri",
            "page_id",
            concat(lit("sha1:"), sha1_to_base32("sha1")).alias("payload_digest"),
            when(is_revisit, REVISIT_PROFILE).alias("profile"),
            "refers_to",
            "refers_to_target_uri",
            when(is_revisit, date).alias("refers_to_date"),
            lit("application/http; msgtype=response").alias("content_type"),
            lit("HTTP/1.1 200 OK").alias("http_line"),
            expr(
                f"map('Content-Type', '{_HTML_CONTENT_TYPE}', 'Content-Length', string(n_bytes)) AS http_headers"
            ),
            "payload",
        ).write.format("warc").options(**options).mode("append").save(
            filesystem.qualify_path(spark, path)
        )


def read_records(
    spark: SparkSession,
    path: str,
    where: Column | str = "true",
    schema: str = warc_source.SCHEMA,
    **options: object,
) -> DataFrame:
    """Read the records under `path` that match `where`, pushing header predicates down to the source.

    Omit `payload` from `schema` to skip payload decoding. Spark keeps only one set of pushed filters per load of a
    Python data source, so pushdown of later filters is blocked to make the result safe to reuse.
    """
    warc_source.register(spark)
    bytes_per_task = filesystem.size(spark, path) // (
        2 * spark.sparkContext.defaultParallelism
    )
    reader = spark.read.format("warc").schema(schema)
    reader = reader.option(
        "partitionBytes",
        min(max(bytes_per_task, _SMALLEST_PARTITION), _LARGEST_PARTITION),
    )
    records = reader.options(**options).load(filesystem.qualify_path(spark, path))
    return records.filter(where).filter(spark_partition_id() >= 0)


def read_pages(
    spark: SparkSession,
    path: str,
    extract: Callable[[Column], Column] = lambda payload: payload,
    **options: object,
) -> DataFrame:
    """Read `page_id`, `url`, `record_type`, `refers_to` and `content` for every response and revisit under `path`.

    `content` is `extract` applied to the payload. A revisit uses the payload of the response it references, and
    `refers_to` is that response's page ID. Both columns are null if the response is missing from the archives.
    Each payload is decoded and extracted once, in the task that reads it.
    """
    captures = read_records(
        spark,
        path,
        "record_type IN ('response', 'revisit')",
        _CAPTURE_SCHEMA,
        **options,
    )
    responses = read_records(
        spark,
        path,
        "record_type = 'response'",
        f"{_CAPTURE_SCHEMA}, payload binary",
        **options,
    )
    contents = responses.select(
        col("record_id").alias("holder"),
        col("page_id").alias("original"),
        extract(col("payload")).alias("content"),
    )
    keyed_captures = captures.withColumn(
        "holder", expr("IF(record_type = 'revisit', refers_to, record_id)")
    )
    return lookup(
        keyed_captures, contents.dropDuplicates(["holder"]), "holder", "left"
    ).selectExpr(
        "page_id",
        f"nullif(target_uri, '{NO_URL}') AS url",
        "record_type",
        "IF(record_type = 'revisit', original, NULL) AS refers_to",
        "content",
    )
