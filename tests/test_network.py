"""Tests for the graph operators and network queries against reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import pairwise
from unittest.mock import patch

import pytest

from tests import brute_force
from tests.building import in_order, read_rows, collect_sorted_rows
from trackside.operators.columns import create_small_df
from trackside.operators.graph import (
    connected_components,
    find_roots,
    page_rank,
    shortest_paths,
)
from trackside.operators.skew import salted_join
from trackside.queries import (
    hub_travel_times,
    route_network_components,
    station_traffic_rank,
)

# Low enough that the test graph's hub counts as a hot key and is salted across several tasks.
MIN_HOT_ROWS = 20


@pytest.fixture(scope="module")
def graph() -> dict[tuple, int]:
    """Build a weighted graph with a hub, a long directed chain, a cycle and an isolated pair."""
    rng = random.Random(4)
    edges = [
        *((0, spoke) for spoke in [*range(1, 40), *range(2_000, 2_500)]),
        *(tuple(rng.sample(range(40), 2)) for _ in range(60)),
        *pairwise(range(39, 55)),
        *pairwise([*range(100, 107), 100]),
        (200, 201),
        (201, 200),
    ]
    return {edge: rng.randint(1, 4) for edge in edges}


@pytest.fixture
def splits_the_hub(configure):
    """Assert that the test exercises the salted join used for skewed graphs."""
    configure({"spark.sql.shuffle.partitions": "8"})
    with patch(
        "trackside.operators.graph.salted_join", wraps=salted_join
    ) as salted_join_spy:
        yield
    assert salted_join_spy.called


def make_edge_df(spark, graph, weight_column: str):
    rows = [(*edge, weight) for edge, weight in graph.items()]
    return create_small_df(spark, rows, f"src int, dst int, {weight_column} bigint")


def test_connected_components_with_hub_and_long_chain(spark, graph, splits_the_hub):
    graph = graph | dict.fromkeys(pairwise(range(1000, 1400)), 1) | {(7777, 7777): 1}
    nodes_by_component = defaultdict(set)
    result = connected_components(make_edge_df(spark, graph, "n"), MIN_HOT_ROWS)
    for node, component in result.collect():
        nodes_by_component[component].add(node)
    assert set(map(frozenset, nodes_by_component.values())) == brute_force.components(
        graph
    )


@pytest.mark.parametrize("broadcast_bytes", ["0", "1000000"])
def test_shortest_paths_prefer_fewer_hops(spark, graph, configure, broadcast_bytes):
    configure({"spark.trackside.broadcastBytes": broadcast_bytes})
    source_df = create_small_df(spark, [(0,)], "node int")
    result = shortest_paths(make_edge_df(spark, graph, "length"), source_df)
    assert {row[0]: row[1:] for row in result.collect()} == brute_force.dijkstra(
        graph, 0
    )


def test_page_rank_converges_to_fixed_point(spark, graph, splits_the_hub):
    ranks_df = page_rank(
        make_edge_df(spark, graph, "weight"), min_hot_rows=MIN_HOT_ROWS
    )
    assert dict(ranks_df.collect()) == pytest.approx(
        brute_force.page_rank(graph), rel=1e-8
    )


def test_find_roots_resolves_long_chains_and_returns_null_for_cycles(spark):
    edges = [
        *pairwise(range(101)),
        (200, 201),
        (201, 202),
        (202, 201),
        (300, 300),
        (400, None),
    ]
    roots_df = find_roots(create_small_df(spark, edges, "node int, parent int"))
    expected_chain = [(node, 99, 99 - node) for node in range(100)]
    expected_cycles = [(node, None, None) for node in (200, 201, 202, 300)]
    assert collect_sorted_rows(roots_df) == [
        *expected_chain,
        *expected_cycles,
        (400, 400, 0),
    ]


def read_route_records(folder: str) -> list[tuple[tuple, dict]]:
    rows = read_rows(folder, "regularite_liaisons")
    route_records = [((row["gare_depart"], row["gare_arrivee"]), row) for row in rows]
    return [
        (route, row)
        for route, row in route_records
        if None not in route and route[0] != route[1]
    ]


def test_route_network_components(spark, tables):
    edges = {frozenset(route) for route, _ in read_route_records(tables)}
    degrees = Counter(label for edge in edges for label in edge)
    expected = [
        (label, min(component), len(component), degrees[label])
        for component in brute_force.components(edges)
        for label in component
    ]
    assert collect_sorted_rows(route_network_components(spark, tables)) == in_order(
        expected
    )


def test_hub_travel_times(spark, tables):
    travel_times = {}
    record_ids_by_origin = defaultdict(set)
    for route, row in read_route_records(tables):
        if (minutes := row["journey_min"] or 0) > 0:
            travel_times[route] = min(minutes, travel_times.get(route, minutes))
            record_ids_by_origin[route[0]].add(row["record_id"])
    hub = min(
        record_ids_by_origin,
        key=lambda label: (-len(record_ids_by_origin[label]), label),
    )
    expected = [
        (label, *path_cost)
        for label, path_cost in brute_force.dijkstra(travel_times, hub).items()
    ]
    assert collect_sorted_rows(hub_travel_times(spark, tables)) == in_order(expected)


def test_station_traffic_rank(spark, tables):
    weights = {}
    for route, row in read_route_records(tables):
        if (trains_planned := row["trains_planned"] or 0) > 0:
            weights[route] = max(trains_planned, weights.get(route, 0))
    ranks = dict(station_traffic_rank(spark, tables).collect())
    assert ranks == pytest.approx(brute_force.page_rank(weights), rel=1e-8)
    assert sum(ranks.values()) == pytest.approx(1, abs=1e-12)
