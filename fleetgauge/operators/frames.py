"""Extract the datagrams between devices and pollers from captured link-layer frames. Parsing runs in the JVM."""

import ipaddress
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    conv,
    expr,
    inline,
    instr,
    lit,
    lower,
    overlay,
    printf,
    regexp_replace,
    struct,
    substring,
    transform,
    when,
)

from fleetgauge.functions.evaluation import evaluate_once
from fleetgauge.scaling.lookup import Directory

# (EtherType offset, header length) by pcap link type, for Ethernet and the two Linux cooked capture formats.
_LINK_LAYER_OFFSETS = {1: (12, 14), 113: (14, 16), 276: (0, 20)}
_IPV4 = 0x0800
_IPV6 = 0x86DD
_VLAN_TAGS = (0x8100, 0x88A8)
# IP protocol numbers: UDP, the IPv6 fragment header, and the IPv6 extension headers that have a length field.
_UDP, _FRAGMENT, _EXTENSIONS = 17, 44, (0, 43, 60)
_UDP_HEADER_BYTES = 8


def _read_uint_expr(offset: str, width: int) -> str:
    """Build SQL that reads a `width`-byte unsigned integer at `offset`, or null if the frame is too short."""
    hex_digits = f"hex(substring(frame, {offset} + 1, {width}))"
    return f"IF(length(frame) >= {offset} + {width}, int(conv({hex_digits}, 16, 10)), NULL)"


def _follow_header_chain(
    start: str, chained_kinds: str, next_header: str, min_header_bytes: int
) -> Column:
    """Advance from the `start` header, a struct of `at` and `kind`, while the kind is in `chained_kinds`."""
    steps = f"array_repeat(0, int(length(frame) DIV {min_header_bytes}))"
    last_header = f"aggregate({steps}, {start}, (h, step) -> IF(h.kind IN {chained_kinds}, {next_header}, h))"
    return expr(f"IF({start}.kind IN {chained_kinds}, {last_header}, {start})")


def dissect(frames: DataFrame) -> DataFrame:
    """Parse each `frame` according to its `link_type`, adding the IP addresses, UDP ports and `payload`.

    All are null for other protocols, and the ports are also null for non-initial fragments. `fault` explains a
    missing or incomplete payload; an existing fault is preserved. The payload excludes the padding of short frames.
    """
    link_cases = " ".join(
        f"WHEN {link_type} THEN struct({header_length} AS at, {_read_uint_expr(str(offset), 2)} AS kind)"
        for link_type, (offset, header_length) in _LINK_LAYER_OFFSETS.items()
    )
    after_vlan_tag = f"struct(h.at + 4 AS at, {_read_uint_expr('h.at + 2', 2)} AS kind)"
    after_ip = f"""
        CASE ip.kind WHEN {_IPV4} THEN struct(ip.at + {_read_uint_expr("ip.at", 1)} % 16 * 4 AS at,
                                              {_read_uint_expr("ip.at + 9", 1)} AS kind)
                     WHEN {_IPV6} THEN struct(ip.at + 40 AS at, {_read_uint_expr("ip.at + 6", 1)} AS kind) END
    """
    after_extension = f"struct(h.at + 8 * ({_read_uint_expr('h.at + 1', 1)} + 1) AS at, {_read_uint_expr('h.at', 1)} AS kind)"
    # The lowest bit is the More Fragments flag; the higher bits hold the fragment offset.
    fragment = f"""
        CASE WHEN ip.kind = {_IPV4} THEN {_read_uint_expr("ip.at + 6", 2)} % 8192 * 2 + getbit({_read_uint_expr("ip.at + 6", 1)}, 5)
             WHEN last.kind = {_FRAGMENT} THEN {_read_uint_expr("last.at + 2", 2)} & 65529
             ELSE 0 END
    """
    udp = f"IF(last.kind = {_FRAGMENT}, struct(last.at + 8 AS at, {_read_uint_expr('last.at', 1)} AS kind), last)"
    address_template = "IF(ip.kind = {0}, substring(frame, ip.at + {1}, 4), substring(frame, ip.at + {2}, 16))"
    fields = {
        "source": address_template.format(_IPV4, 13, 9),
        "destination": address_template.format(_IPV4, 17, 25),
        "source_port": f"IF(fragment <= 1, {_read_uint_expr('udp.at', 2)}, NULL)",
        "destination_port": f"IF(fragment <= 1, {_read_uint_expr('udp.at + 2', 2)}, NULL)",
        "udp_length": _read_uint_expr("udp.at + 4", 2),
    }
    fault = f"""
        CASE WHEN fault IS NOT NULL THEN fault
             WHEN link IS NULL THEN 'unsupported_link'
             WHEN ip.kind IS NULL OR ip.kind IN ({_IPV4}, {_IPV6}) AND udp.kind IS NULL THEN 'cut_frame'
             WHEN (udp.kind = {_UDP}) IS NOT TRUE THEN NULL
             WHEN fragment > 0 THEN 'fragment'
             WHEN udp_length < {_UDP_HEADER_BYTES} THEN 'invalid_udp'
             WHEN (length(frame) >= udp.at + udp_length) IS NOT TRUE THEN 'cut_frame' END
    """
    payload = f"substring(frame, udp.at + {_UDP_HEADER_BYTES} + 1, udp_length - {_UDP_HEADER_BYTES})"
    udp_fields = struct(
        *(
            expr(f"IF(udp.kind = {_UDP}, {field}, NULL)").alias(name)
            for name, field in fields.items()
        )
    )
    return (
        frames.withColumn("link", expr(f"CASE link_type {link_cases} END"))
        .withColumn(
            "ip",
            evaluate_once(
                _follow_header_chain("link", str(_VLAN_TAGS), after_vlan_tag, 4)
            ),
        )
        .withColumn("first", expr(after_ip))
        .withColumn(
            "last",
            evaluate_once(
                _follow_header_chain("first", str(_EXTENSIONS), after_extension, 8)
            ),
        )
        .withColumns({"fragment": expr(fragment), "udp": expr(udp)})
        .select("*", inline(array(udp_fields)))
        .withColumns({"fault": expr(fault), "payload": expr(payload)})
        .drop(
            "frame",
            "link_type",
            "link",
            "ip",
            "first",
            "last",
            "fragment",
            "udp",
            "udp_length",
        )
    )


def build_address_lookup(addresses: DataFrame) -> Directory:
    """Build a `target` lookup keyed by packed IP `address`, accepting any notation. Duplicates keep the smallest target."""

    def pack_address(text: str) -> bytes | None:
        try:
            return ipaddress.ip_address(text.strip(" []")).packed
        except ValueError:
            return None

    @arrow_udf("binary")
    def pack_addresses(texts: pa.Array) -> pa.Array:
        return pa.array(
            [pack_address(text or "") for text in texts.to_pylist()], pa.binary()
        )

    by_address = addresses.select(
        pack_addresses("address").alias("device"), "target"
    ).groupBy("device")
    return Directory.store(by_address.agg(F.min("target").alias("target")), "device")


def format_ip_address(address: str) -> Column:
    """Format a 4- or 16-byte column as an IP address: dotted decimal for IPv4, RFC 5952 for IPv6."""

    def extract_groups(count: int, width: int, base: int) -> list[Column]:
        return [
            conv(F.hex(substring(address, 1 + i * width, width)), 16, base)
            for i in range(count)
        ]

    def compress_zeros(text: Column) -> Column:
        zero_runs = [":0" * length + ":" for length in range(8, 1, -1)]
        candidates = (
            when(
                text.contains(run), overlay(text, lit("::"), instr(text, run), len(run))
            )
            for run in zero_runs
        )
        return regexp_replace(coalesce(*candidates, text), r"\A:(?!:)|(?<!:):\z", "")

    uncompressed_ipv6 = lower(
        concat_ws(":", lit(""), *extract_groups(8, 2, 16), lit(""))
    )
    ipv4_case = when(F.length(address) == 4, concat_ws(".", *extract_groups(4, 1, 10)))
    return ipv4_case.when(
        F.length(address) == 16, transform(array(uncompressed_ipv6), compress_zeros)[0]
    )


def attribute(
    dissected: DataFrame,
    address_lookup: Directory,
    ports: Sequence[int],
    keep_unlisted: bool = False,
) -> DataFrame:
    """Add `target`, `flow` and `direction`, and set each frame's `kind` to 'packets', 'quarantine' or 'other'.

    Requests go to one of the `ports` on an address in `address_lookup`, and responses come from one. With
    `keep_unlisted`, any other address using such a port becomes its own target. A frame with a `fault` is quarantined
    unless its readable headers identify it as unrelated traffic.
    """
    is_request, is_response = (
        col(f"{side}_port").isin(*ports) for side in ("destination", "source")
    )

    def select_by_direction(
        if_request: Column | str, if_response: Column | str
    ) -> Column:
        return when(is_request, coalesce(if_request)).when(
            is_response, coalesce(if_response)
        )

    flow_columns = {
        "direction": select_by_direction(lit("request"), lit("response")),
        "device": select_by_direction("destination", "source"),
        "poller": select_by_direction("source", "destination"),
        "poller_port": select_by_direction("source_port", "destination_port"),
    }
    with_target = address_lookup.attach(dissected.withColumns(flow_columns), "left")
    if keep_unlisted:
        with_target = with_target.withColumn(
            "target", coalesce("target", format_ip_address("device"))
        )
    flow_format = when(F.length("poller") == 4, lit("%s:%d")).otherwise("[%s]:%d")
    kind = """
        CASE WHEN fault IS NULL THEN IF(target IS NULL, 'other', 'packets')
             ELSE IF(target IS NULL AND destination_port IS NOT NULL, 'other', 'quarantine') END
    """
    classified = with_target.withColumns(
        {
            "flow": printf(flow_format, format_ip_address("poller"), "poller_port"),
            "kind": expr(kind),
        }
    )
    return classified.drop(
        "source",
        "destination",
        "source_port",
        "destination_port",
        "device",
        "poller",
        "poller_port",
    )
