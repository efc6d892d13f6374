"""Loops of links against reachability worked out in Python."""

import random

from lawsift.operators.loops import loops
from lawsift.plans import assembly as P
from lawsift.plans import assembly_sql as Q
from oracle import duck


def loops_of(edges):
    """Every node that leads back to itself, with the set of nodes it shares a loop with."""
    following = {}
    for a, b in edges:
        following.setdefault(a, set()).add(b)

    def reach(node):
        seen, todo = set(), [node]
        while todo:
            for b in following.get(todo.pop(), set()) - seen:
                seen.add(b)
                todo.append(b)
        return seen

    reached = {a: reach(a) for a in following}
    return {a: {b for b in to if a in reached.get(b, ())} for a, to in reached.items() if a in to}


def test_circular_parts_are_those_that_reach_themselves(spark, sf001):
    edges = duck(sf001).sql(Q._with(Q.ELIGIBLE) + " SELECT DISTINCT (module_from, id_from), (module_to, id_to) FROM eligible").fetchall()
    want = {(*node, *min(loop), len(loop)) for node, loop in loops_of(edges).items()}
    got = [tuple(r) for r in P.circular_parts(spark, sf001).collect()]
    assert want and len(got) == len(want) and set(got) == want


def test_loops_of_made_up_graphs(spark, scratch):
    made = random.Random(6)
    edges = [(1, 2), (2, 1), (2, 3), (4, 4), (5, 1)]  # a pair, a dead end, a node that links to itself, a way in
    edges += [(10 + i, 10 + (i + 1) % 7) for i in range(7)] + [(12, 20), (20, 21), (21, 20), (21, 21)]  # one loop leads to another
    edges += [(made.randrange(100, 140), made.randrange(100, 140)) for _ in range(48)]
    table = spark.createDataFrame([*edges, *edges[:5], (None, 1), (1, None)], "a int, b int")
    got = {r["node"]: r["loop"] for r in loops(table, scratch + "/made").collect()}
    assert got == {node: min(loop) for node, loop in loops_of(edges).items()}
    assert loops(table.limit(0), scratch + "/none").count() == 0
