"""Failure metrics for running jobs. Failures are counted by the write tasks to avoid a second scan."""

import logging
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import call_function, concat, lit

logger = logging.getLogger(__name__)

# Failure counts keyed by (stage, reason).
FailureCounts = Counter[tuple[str, str]]

# Well above the number of reasons and HTTP statuses. Spark's sketch is exact up to this many distinct labels.
_MAX_LABELS = 10_000

_collected_failures: ContextVar[FailureCounts | None] = ContextVar(
    "collected", default=None
)


def observe_label_counts(
    df: DataFrame, label: Column
) -> tuple[DataFrame, Callable[[], dict]]:
    """Return the observed `df` and a function giving row counts per non-null `label` after the first action."""
    observation = Observation()
    limit = lit(_MAX_LABELS)
    observed = df.observe(
        observation, call_function("approx_top_k", label, limit, limit).alias("counts")
    )
    return observed, lambda: {
        item: count
        for item, count in observation.get["counts"] or ()
        if item is not None
    }


def write_with_failure_metrics(
    df: DataFrame,
    write_fn: Callable[[DataFrame], object],
    stage: Column | str,
    reason: Column | str = "reason",
) -> None:
    """Write `df` with `write_fn` in a single action, and report rows with a `reason`, counted by stage and reason."""
    observed, get_counts = observe_label_counts(
        df, concat(lit(stage), lit(" "), reason)
    )
    write_fn(observed)
    failures = Counter(
        {tuple(label.split(" ", 1)): count for label, count in get_counts().items()}
    )
    if (collected := _collected_failures.get()) is not None:
        collected.update(failures)
    elif failures:
        logger.warning(
            "failures: %s", format_failures(failures), extra={"failures": failures}
        )


@contextmanager
def collected_failures() -> Iterator[FailureCounts]:
    """Accumulate failure counts from this thread's writes within a `with` block, instead of logging each write."""
    token = _collected_failures.set(failures := Counter())
    try:
        yield failures
    finally:
        _collected_failures.reset(token)


def format_failures(failures: Mapping[tuple[str, str], int]) -> str:
    """Format failure counts as a single line."""
    return (
        ", ".join(
            f"{stage} {reason} {count}"
            for (stage, reason), count in sorted(failures.items())
        )
        or "none"
    )
