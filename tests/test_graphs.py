import random

from pyspark.sql.functions import array_sort, collect_list

from tests.helpers import assert_rows_equal
from tillhouse.operators.graphs import connected_components, find_roots


def test_connected_components_match_naive_union_find(frame):
    rng = random.Random(3)
    chain = [(n, n + 1) for n in range(1000, 1300)]
    star = [(2000, n) for n in range(2001, 2200)]
    random_edges = [(rng.randrange(200), rng.randrange(200)) for _ in range(120)]
    edges = chain + star + random_edges + random_edges[:10]

    components = {}
    for a, b in edges:
        if a != b:
            merged = components.get(a, {a}) | components.get(b, {b})
            components.update(dict.fromkeys(merged, merged))

    labels = connected_components(
        frame("x bigint, y bigint", [*edges, (-1, -1), (-2, None)])
    )
    assert_rows_equal(
        labels.groupBy("component")
        .agg(array_sort(collect_list("node")))
        .drop("component"),
        {(tuple(sorted(nodes)),) for nodes in components.values()},
    )


def test_empty_graph_has_no_components(frame):
    assert_rows_equal(connected_components(frame("x bigint, y bigint")), [])


def test_find_roots_matches_parent_traversal(frame):
    parents = {n: n - 1 for n in range(1, 131)}
    parents |= {
        200: None,
        201: 201,
        202: 201,
        210: 211,
        211: 212,
        212: 210,
        220: 221,
        221: 220,
    }
    parents |= {n: n - 1 for n in range(222, 260)}
    parents |= dict.fromkeys(range(300, 400), 64)

    def find_root_and_depth(node):
        for depth in range(len(parents)):
            if parents[node] not in parents:
                return node, depth
            node = parents[node]
        return None, None

    actual = find_roots(frame("id int, parent int", list(parents.items())))
    assert_rows_equal(actual, [(node, *find_root_and_depth(node)) for node in parents])
