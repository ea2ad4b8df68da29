"""Tests that shuffle routing delivers every row with a batch count that grows subquadratically with the node count."""

from collections import Counter

import pyarrow as pa
import pytest

from fleetgauge.llm.blocks import BLOCK_BYTES, FAN_OUT
from fleetgauge.llm.routes import ShuffleRoute

MESSAGE_SCHEMA = "sender int, receiver int, body binary"


def run_all_to_all_exchange(
    spark, n_nodes: int, fan_out: int
) -> tuple[ShuffleRoute, pa.Table]:
    """Send a message from every node to every node and return the route and the delivered batches."""
    route = ShuffleRoute(MESSAGE_SCHEMA, "sender", "receiver", n_nodes, fan_out)
    outgoing = []
    for sender in range(n_nodes):
        message_columns = (
            [sender] * n_nodes,
            list(range(n_nodes)),
            [b"%d>%d" % (sender, receiver) for receiver in range(n_nodes)],
        )
        outgoing += zip(
            *(pa.array(column).to_pylist() for column in route.post(message_columns)),
            strict=True
        )
    return route, route.deliver(spark.createDataFrame(outgoing, route.schema)).toArrow()


@pytest.mark.parametrize(
    ("n_nodes", "fan_out", "hops"), [(1, 2, 1), (12, 12, 1), (120, 12, 2), (29, 4, 3)]
)
def test_delivers_rows_exactly_once_in_at_most_fan_out_batches_per_node(
    spark, n_nodes, fan_out, hops
):
    route, delivered = run_all_to_all_exchange(spark, n_nodes, fan_out)
    receivers = delivered["receiver"].to_numpy()
    assert route.hops == hops and max(Counter(receivers).values()) <= fan_out
    for node in range(n_nodes):
        bodies = (
            route.open(delivered.filter(receivers == node))
            .sort_by("sender")["body"]
            .to_pylist()
        )
        assert bodies == [b"%d>%d" % (sender, node) for sender in range(n_nodes)]


def test_uses_single_shuffle_when_batches_are_large_enough(spark):
    assert (
        ShuffleRoute(
            MESSAGE_SCHEMA, "sender", "receiver", BLOCK_BYTES // 4096, FAN_OUT
        ).hops
        == 1
    )


def test_post_and_open_handle_empty_input(spark):
    route = ShuffleRoute(MESSAGE_SCHEMA, "sender", "receiver", 100, 10)
    receivers, batches = route.post([[], [], []])
    decoded = route.open(pa.table({"receiver": receivers, "parcel": batches}))
    assert len(decoded) == 0 and decoded.column_names == ["sender", "receiver", "body"]


def test_rejects_fan_out_of_one():
    with pytest.raises(ValueError):
        ShuffleRoute(MESSAGE_SCHEMA, "sender", "receiver", 100, 1)
