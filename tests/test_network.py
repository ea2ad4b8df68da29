"""Tests for graph algorithms and for grouping devices that restart together."""

from itertools import permutations
from random import Random

import numpy as np
import pytest

from fleetgauge.operators.restarts import find_restart_groups
from fleetgauge.scaling.graphs import connected_components, find_roots
from tests.builders import at, values


def _find_connected_components(edges: set[tuple]) -> dict:
    component_by_node = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def test_finds_roots_for_long_chains_but_not_cycles(frame):
    chain = [(n, n - 1 if n else None) for n in range(70)]
    cycles = [(100, 100), (101, 102), (102, 103), (103, 101), (104, 101)]
    roots = values(find_roots(frame("node int, parent int", chain + cycles)))
    assert roots == [(n, 0, n) for n, _ in chain] + [(n, None, None) for n, _ in cycles]


def test_connected_components_of_path_star_and_random_graphs(frame):
    rng = Random(5)
    path = rng.sample(range(200), 200)
    edges = {*zip(path, path[1:], strict=False), *((399, n) for n in range(300, 400))}
    edges |= {(rng.randrange(500, 700), rng.randrange(500, 700)) for _ in range(120)}
    expected = sorted(
        (node, min(component))
        for node, component in _find_connected_components(edges).items()
        if node != min(component)
    )
    assert values(connected_components(frame("a int, b int", edges))) == expected


@pytest.mark.parametrize("tile_size", [1, 500])
@pytest.mark.parametrize("spacing", [10, 29.999999])
def test_restart_groups_match_brute_force_comparison(frame, spacing, tile_size):
    rng = Random(spacing)
    counts = [1, 2, 2, 3, 4] * 12 + [16, 17, 60]
    boot_times = {
        f"t{n}": [rng.randrange(150) * spacing for _ in range(count)]
        for n, count in enumerate(counts)
    }
    boot_times |= {
        f"rack{n}": [9000 + rng.random(), 12_000 + rng.random()] for n in range(20)
    }
    boot_times |= {
        "edge": [20_000, 21_000],
        "in": [20_030, 20_970],
        "out": [19_969.999999, 21_000],
    }
    boot_times |= {
        "flapping": [30_000 + n / 10 for n in range(300)],
        "once": [30_001, 40_000],
        "twice": [29_970.1] * 2,
    }

    def count_shared_restarts(a: str, b: str) -> int:
        return sum(
            any(abs(at(x) - at(y)).total_seconds() <= 30 for y in boot_times[b])
            for x in boot_times[a]
        )

    edges = {
        (a, b)
        for a, b in permutations(boot_times, 2)
        if min(count_shared_restarts(a, b), count_shared_restarts(b, a)) >= 2
    }
    expected = [
        (t, sum(a == t for a, _ in edges), min(group), len(group))
        for t, group in _find_connected_components(edges).items()
    ]
    restarts = [
        (target, at(n), at(boot_time))
        for target, times in boot_times.items()
        for n, boot_time in enumerate(times)
    ]
    groups = find_restart_groups(
        frame("target string, ts timestamp, boot_ts timestamp", restarts),
        tile_size=tile_size,
    )
    assert values(groups) == sorted(expected)


def test_restart_grouping_scales_to_fleet_wide_outages(spark):
    outage_exprs = (
        f"{second} * 1000000L + pmod(xxhash64(id, {second}), 25000000)"
        for second in (10_000, 50_000)
    )
    random_reboot_expr = "pmod(xxhash64(id), 100000000000)"
    boot_times = spark.range(50_000).selectExpr(
        "id AS target",
        f"explode(array({', '.join(outage_exprs)}, {random_reboot_expr})) AS at",
    )
    restarts = boot_times.selectExpr(
        "target", "timestamp_micros(at + 1) AS ts", "timestamp_micros(at) AS boot_ts"
    )
    assert values(find_restart_groups(restarts)) == [
        (target, 49_999, 0, 50_000) for target in range(50_000)
    ]


def test_link_counts_are_exact_for_restarts_spread_over_five_minutes(frame):
    boot_times = np.random.default_rng(3).integers(0, 300, (3000, 2)) + [0, 50_000]
    restarts = [
        (target, at(n), at(int(boot_time)))
        for (target, n), boot_time in np.ndenumerate(boot_times)
    ]
    expected = (np.abs(boot_times[:, None] - boot_times) <= 30).all(axis=2).sum(
        axis=1
    ) - 1
    groups = find_restart_groups(
        frame("target int, ts timestamp, boot_ts timestamp", restarts), tile_size=400
    )
    assert values(groups, "links", "group_size") == [
        (link_count, 3000) for link_count in expected
    ]
