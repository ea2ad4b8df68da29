"""Helpers for supplying input to streaming jobs and injecting failures after writes."""

from collections.abc import Callable
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fleetgauge.sources import filesystem
from fleetgauge.sources.tables import AppendTable
from tests.builders import values


def interrupt_after_first_writes(monkeypatch: pytest.MonkeyPatch) -> None:
    """Make the first write to each table or directory raise `InterruptedError` immediately after it completes."""
    seen_destinations = set()

    def with_interruption(write_fn, get_destination):
        def wrapper(*args):
            write_fn(*args)
            if get_destination(*args) not in seen_destinations:
                seen_destinations.add(get_destination(*args))
                raise InterruptedError

        return wrapper

    monkeypatch.setattr(
        filesystem,
        "rename",
        with_interruption(filesystem.rename, lambda *args: Path(args[-1]).parent),
    )
    monkeypatch.setattr(
        AppendTable,
        "append",
        with_interruption(AppendTable.append, lambda table, _: table.path),
    )


def run_with_interruptions(job: Callable[[], object]) -> int:
    """Retry `job` until it succeeds, interrupting it after its first write to each destination. Return the interruption count."""
    with pytest.MonkeyPatch.context() as monkeypatch:
        interrupt_after_first_writes(monkeypatch)
        for n_interruptions in count():
            try:
                job()
            except Exception as error:
                if "InterruptedError" not in repr(error) + str(error):
                    raise
            else:
                return n_interruptions
