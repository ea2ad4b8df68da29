"""Messages are buffered in the state store in chunks and emitted unchanged."""

from fleetgauge.operators.packets import decode_packets
from fleetgauge.scaling.scratch import materialize
from fleetgauge.streaming.polls import PollStream
from tests.builders import at, make_reply, make_request, values


def test_per_socket_sort_drops_duplicates(make_fleet, frame, either_way, output):
    packets_df = frame(
        "packets",
        [
            make_request(1, 0),
            make_reply(2, 0.5),
            make_request(3, 60),
            make_request(4, 0, "b"),
        ],
    )
    is_home_expr = "explode(IF(packet_id = 3, array(false, false), array(false, false, false, true, false))) AS is_home"
    polls_df = PollStream(make_fleet(), output).conclude(
        materialize(decode_packets(packets_df).selectExpr("*", is_home_expr))
    )
    assert values(polls_df, "poll_id", "attempts", "reply_packet_id") == [
        (1, 1, 2),
        (4, 1, None),
    ]


def test_emitted_messages_are_shuffled_once_by_socket_and_once_by_poll(
    make_fleet, frame, output
):
    emitted_df = materialize(
        decode_packets(frame("packets", [make_request(1, 0)])).selectExpr(
            "*", "true AS is_home"
        )
    )
    plan = (
        PollStream(make_fleet(), output)
        .conclude(emitted_df)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.count("Exchange hashpartitioning") == 2
