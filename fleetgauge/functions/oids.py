"""Helpers for object identifiers (OIDs) in dotted decimal notation."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    forall,
    lit,
    regexp_like,
    regexp_replace,
    split,
    transform,
    when,
)

MAX_ARCS = 64
MAX_ARC = 4294967295

# The fleet's well-known OIDs, used as defaults by the device analyses.
UPTIME = "1.3.6.1.4.1.32473.1.1.0"
UPLINK = "1.3.6.1.4.1.32473.1.2.0"
PROCESSOR_LOAD = "1.3.6.1.4.1.32473.2.1.0"
MEMORY_USED = "1.3.6.1.4.1.32473.2.2.0"
MEMORY_TOTAL = "1.3.6.1.4.1.32473.2.3.0"
TEMPERATURE = "1.3.6.1.4.1.32473.3.1.0"

_OID_PATTERN = rf"\A[0-9]++(?:\.[0-9]++){{0,{MAX_ARCS - 1}}}\z"
_LEADING_ZEROS_PATTERN = r"(?<![0-9])0+(?=[0-9])"


def split_arcs(oid: Column | str) -> Column:
    """Split a dotted OID into a string array of its arcs."""
    return split(oid, r"\.")


def normalize_oid(text: Column | str) -> Column:
    """Strip leading zeros from each arc. Returns null unless `text` is exactly 1 to 64 dot-separated 32-bit numbers."""
    in_range = forall(split_arcs(text), lambda arc: arc.try_cast("bigint") <= MAX_ARC)
    is_valid = regexp_like(text, lit(_OID_PATTERN)) & in_range
    return when(is_valid, regexp_replace(text, _LEADING_ZEROS_PATTERN, ""))


def subtrees(oid: Column | str) -> Column:
    """Return every subtree prefix of `oid`, from its first arc to the full OID."""
    arcs = split_arcs(oid)
    return transform(
        arcs, lambda _, index: array_join(F.slice(arcs, 1, index + 1), ".")
    )
