"""Validate graph, fuzzy text and nearest-neighbour searches against brute-force results."""

import math
import random
from itertools import combinations, product

import pytest

from larder.operators.graphs import connected_components, shortest_paths
from larder.operators.near_text import find_one_edit_pairs
from larder.operators.neighbours import BOX_SIZE, nearest_with_lower_score
from larder.settings import session_settings
from tests.support import stages_run, collect_sorted_tuples


def compute_bfs_distances(start, adjacency):
    """Return the hop count from ``start`` to each reachable node using breadth-first search."""
    distances, queue = {start: 0}, [start]
    for node in queue:
        for neighbour in adjacency.get(node, ()):
            if neighbour not in distances:
                distances[neighbour] = distances[node] + 1
                queue.append(neighbour)
    return distances


def build_adjacency_list(edges):
    adjacency = {}
    for source, target in edges:
        adjacency.setdefault(source, []).append(target)
    return adjacency


def test_shortest_paths_through_chains_and_cycles(spark, either_size):
    edges = [(n, n + 1) for n in range(20)] + [
        (3, 7),
        (12, 9),
        (5, 5),
        (0, 1),
        (30, 31),
        (31, 30),
    ]
    adjacency = build_adjacency_list(edges)
    expected = [
        (start, end, hops)
        for start in adjacency
        for end, hops in compute_bfs_distances(start, adjacency).items()
        if hops
    ]
    edges_df = spark.createDataFrame([*edges, (40, None)], "source int, target int")
    assert collect_sorted_tuples(shortest_paths(edges_df)) == sorted(expected)


def test_connected_components_on_chain_star_and_random_edges(spark, either_size):
    rng = random.Random(3)
    chain = rng.sample(range(-(2**61), 2**61), 600)
    edges = [*zip(chain, chain[1:]), *((0, n) for n in range(1, 400))]
    edges += [tuple(rng.sample(range(1000, 1400), 2)) for _ in range(200)]
    adjacency = build_adjacency_list(edges + [edge[::-1] for edge in edges])
    expected = {frozenset(compute_bfs_distances(node, adjacency)) for node in adjacency}

    labels_df = connected_components(
        spark.createDataFrame([*edges, (-7, -7)], "a long, b long")
    )
    nodes_by_component = build_adjacency_list(
        collect_sorted_tuples(labels_df, "component", "node")
    )
    assert set(map(frozenset, nodes_by_component.values())) == expected
    assert sum(map(len, nodes_by_component.values())) == len(adjacency)
    assert all(component in nodes for component, nodes in nodes_by_component.items())


def is_one_edit_apart(a, b):
    a, b = sorted([a, b], key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:n] + b[n + 1 :] == a for n in range(len(b)))


def test_one_edit_pairs_match_brute_force(spark, either_size):
    rng = random.Random(4)
    texts = {
        "".join(letters)
        for n in range(5)
        for letters in product("a:\U0001f36a", repeat=n)
    }
    for length in (35, 36, 37, 900):
        base = "".join(rng.choices("ab\xe9", k=length))
        texts |= {base, "a" * length, "a" * (length + 1), base[1] + base[0] + base[2:]}
        for pos in {
            0,
            length // 3,
            length // 2,
            length - 1,
            *rng.sample(range(length), 4),
        }:
            texts |= {
                base[:pos] + replacement + base[pos + 1 :]
                for replacement in ("", "x", base[pos] + "y")
            }
    rows = [
        (row_id, rng.choice(["g", "g", "g", None]), text)
        for row_id, text in enumerate(sorted(texts))
    ]
    expected = [
        (a[0], b[0])
        for a, b in combinations(rows, 2)
        if a[1] == b[1] and is_one_edit_apart(a[2], b[2])
    ]
    df = spark.createDataFrame(rows, "n long, block string, text string")
    assert (
        collect_sorted_tuples(find_one_edit_pairs(df, "n", "text", within=["block"]))
        == expected
    )


@pytest.fixture(scope="module")
def points():
    rng = random.Random(5)

    def make_point(group):
        x, y, z = (round(rng.gauss(20, 8), rng.choice([0, 1])) for _ in range(3))
        return group, x, y, z, round(x / 3) + rng.randint(-1, 1)

    rows = [make_point("large") for _ in range(BOX_SIZE**2 + 100)] + [
        make_point(None) for _ in range(40)
    ]
    rows += rows[:30] + [("large", *rows[0][1:4], -50), ("large", 1e9, -5e4, 0.0, 3)]
    rows += [
        ("alone", 1.0, 1.0, 1.0, 1),
        ("level", 1.0, 1.0, 1.0, 2),
        ("level", 2.0, 2.0, 2.0, 2),
    ]
    return [(point_id, *row) for point_id, row in enumerate(rows)]


@pytest.mark.parametrize("slack", [0.0, 0.1])
def test_neighbours_are_within_tolerance_of_exact_nearest(
    spark, either_size, points, slack
):
    points_df = spark.createDataFrame(
        points, "n long, g string, a double, b double, c double, s int"
    )
    neighbours_df = nearest_with_lower_score(
        points_df,
        "n",
        "g",
        ["a", "b", "c"],
        "s",
        relative_slack=slack,
        absolute_slack=slack,
    )
    actual = collect_sorted_tuples(neighbours_df, "n", "neighbour", "distance")
    candidates = {
        p[0]: {
            q[0]: math.dist(p[2:5], q[2:5])
            for q in points
            if q[1] == p[1] and q[5] < p[5]
        }
        for p in points
    }
    assert [point_id for point_id, _, _ in actual] == [
        point_id for point_id, distances in candidates.items() if distances
    ]
    for point_id, neighbour_id, distance in actual:
        assert distance == pytest.approx(candidates[point_id][neighbour_id])
        assert distance <= (
            min(candidates[point_id].values()) * (1 + slack) + slack
        ) * (1 + 1e-12)


def test_small_graph_with_many_partitions_skips_distributed_iterations(spark):
    chain_df = spark.range(5000).selectExpr("id AS a", "id + 1 AS b")
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": False}
    with session_settings(spark, no_coalesce_conf), stages_run(spark) as stages:
        labels = collect_sorted_tuples(connected_components(chain_df))
    assert labels == [(node, labels[0][1]) for node in range(5001)]
    assert len(stages) < 10
