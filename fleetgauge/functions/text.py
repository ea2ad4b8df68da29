"""String helpers shared by the parsers."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import get, lit, regexp_extract_all, translate

ASCII_SPACE = r"[\t-\r ]"


def regexp_extract_or_null(text: Column | str, pattern: str, group: int = 1) -> Column:
    """Extract `group` from the first match of `pattern`, returning null instead of '' if there is no match."""
    return get(regexp_extract_all(text, lit(pattern), group), 0)


def extract_leading_integer(text: Column | str) -> Column:
    """Extract the optionally signed integer prefix of `text` as a string, skipping whitespace; null if absent."""
    return regexp_extract_or_null(text, rf"\A{ASCII_SPACE}*([+-]?[0-9]+)")


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters only, as DNS does."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
