"""Connected components: long chains finish, and random graphs match union-find."""

import random

from canvass.operators.components import connected_components


def labels(spark, n, edges):
    vertices = spark.range(n).withColumnRenamed("id", "vertex")
    found = connected_components(vertices, spark.createDataFrame(edges, "src bigint, dst bigint")).collect()
    assert len(found) == n
    return {r.vertex: r.component for r in found}


def test_a_long_chain_is_one_component(spark):
    order = list(range(300))
    random.Random(1).shuffle(order)
    assert set(labels(spark, 300, list(zip(order, order[1:], strict=False))).values()) == {0}


def test_random_graphs(spark):
    rng = random.Random(2)
    for n, m in ((80, 60), (50, 0)):
        edges = [(rng.randrange(n), rng.randrange(n)) for _ in range(m)] * 2
        parent = list(range(n))
        for _ in range(n):
            for a, b in edges:
                parent[a] = parent[b] = min(parent[a], parent[b])
        assert labels(spark, n, edges) == dict(enumerate(parent))
