"""Parsers for collector URLs and HTTP status lines."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    octet_length,
    regexp_extract,
    startswith,
    struct,
    when,
)

from fleetgauge.functions.text import regexp_extract_or_null, extract_leading_integer

# Maximum lengths of URL components, in UTF-8 bytes.
MAX_SCHEME_BYTES = 7
MAX_HOST_BYTES = 255
MAX_PATH_BYTES = 511

NO_STATUS = -1

_URL_PATTERN = r"(?s)\A(.*?)://([^:/]*)(:?)([^/]*)(.*)"
_MIN_STATUS_LINE_LENGTH = len("HTTP/1.1 200")
_HTTP_OK_PREFIX = "HTTP/1.1 200 "


def parse_endpoint(url: Column | str) -> Column:
    """Parse `url` into a struct of `scheme`, `host`, `port` and `path`, or null if it is not a valid endpoint.

    Nothing is trimmed, lowercased or unescaped, and the path includes the query and fragment. Spark's built-in
    `parse_url` is stricter than the pollers: for example, it rejects hosts that contain an underscore.
    """
    scheme, host, colon, port_text, path = (
        regexp_extract(url, _URL_PATTERN, group) for group in range(1, 6)
    )
    port = (
        when(colon == ":", extract_leading_integer(port_text).try_cast("int"))
        .when(scheme == "https", 443)
        .otherwise(80)
    )
    is_valid = (
        (octet_length(scheme) <= MAX_SCHEME_BYTES)
        & octet_length(host).between(1, MAX_HOST_BYTES)
        & port.between(1, 65535)
        & (octet_length(path) <= MAX_PATH_BYTES)
    )
    path = when(path == "", "/").otherwise(path)
    return when(
        is_valid,
        struct(
            scheme.alias("scheme"),
            host.alias("host"),
            port.alias("port"),
            path.alias("path"),
        ),
    )


def parse_status_code(status_line: Column | str) -> Column:
    """Parse the status code after the first space. Returns 0 if it is not numeric, or -1 if the line is malformed."""
    remainder = regexp_extract_or_null(status_line, r"(?s)\AHTTP/[^ ]* (.*)")
    is_valid = (octet_length(status_line) >= _MIN_STATUS_LINE_LENGTH) & (
        octet_length(remainder) >= 3
    )
    code = coalesce(extract_leading_integer(remainder), lit("0")).try_cast("int")
    # Fast path: nearly all responses start with the HTTP 200 prefix, so skip the regexes for them.
    fast_path_code = when(startswith(status_line, lit(_HTTP_OK_PREFIX)), 200)
    return coalesce(fast_path_code, when(is_valid, code), lit(NO_STATUS))
