"""Connected components against a search from every node."""

import random

import pytest

from farebox.llm.components import components

RNG = random.Random(3)
GRAPHS = {
    "none": [],
    "loops": [(1, 1), (2, 2)],
    "path": [(k, k + 1) for k in range(500)],
    "star": [(0, k) for k in range(1, 2000)],
    "pairs, twice and turned": [(2 * k, 2 * k + 1) for k in range(50)] + [(2 * k + 1, 2 * k) for k in range(50)],
    "random": [(RNG.randrange(600), RNG.randrange(600)) for _ in range(280)],
}


@pytest.mark.parametrize("name", GRAPHS)
def test_components_are_the_reachable_nodes(spark, name):
    near = {}
    for a, b in GRAPHS[name]:
        if a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    expected, seen = set(), set()
    for start in near:
        if start not in seen:
            group, todo = set(), [start]
            while todo:
                node = todo.pop()
                if node not in group:
                    group.add(node)
                    todo += near[node]
            seen |= group
            expected.add(frozenset(group))
    found = {}
    rows = components(spark.createDataFrame(GRAPHS[name], "a long, b long")).collect()
    for node, component in rows:
        found.setdefault(component, set()).add(node)
    assert len(rows) == len(near)
    assert {frozenset(g) for g in found.values()} == expected
    assert all(component in group for component, group in found.items())
