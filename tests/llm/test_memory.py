"""Tests for the kernels' peak memory usage and memory cleanup in Python workers."""

import tracemalloc

import numpy as np
import pyarrow as pa

from fleetgauge.llm import kernels
from fleetgauge.llm.jaccard_join import JaccardJoin
from fleetgauge.llm.words import TokenizedTexts


def test_shingling_peak_memory_is_small_multiple_of_block_size():
    texts = [
        " ".join(f"w{(n * n + row) % 9973}" for n in range(500)) for row in range(2000)
    ]
    block = pa.table(
        {
            "text": pa.chunked_array(
                [[None, "", *texts[:700]], [*texts[700:], "two words"]]
            )
        }
    )
    tracemalloc.start()
    try:
        shingle_sets = JaccardJoin()._sets(block)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak_bytes < 5 * block.nbytes
    assert all(
        map(
            np.array_equal,
            shingle_sets,
            TokenizedTexts.lower_cased(block["text"]).shingle_sets(5),
        )
    )


def test_task_releases_memory_after_last_batch(monkeypatch):
    events = []
    monkeypatch.setattr(kernels, "release_memory", lambda: events.append("released"))
    for batch in kernels.with_memory_release(iter)(["first", "last"]):
        events.append(batch)
    assert events == ["first", "last", "released"]
