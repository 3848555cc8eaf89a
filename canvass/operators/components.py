"""Connected components of a graph given as an edge DataFrame.

Two steps alternate until nothing changes. The first connects the larger neighbours of
every vertex with the smallest vertex known in its neighbourhood, the second does so with
the smaller ones (the large-star and small-star operations of Kiveris et al., 2014). Paths
shorten to a fraction each time, so a chain of any length takes few rounds and every
component ends as a star around its smallest vertex. The edges are written once a round,
which keeps the plan one round long.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canvass.session import materialise


def component_stars(edges: DataFrame) -> DataFrame:
    """``vertex`` and ``component`` of every vertex that is joined to a smaller one.

    ``edges`` has ``src`` and ``dst``; direction, repetition and loops do not matter.
    ``component`` is the smallest vertex that can be reached. Vertices not returned are
    the smallest of their component.
    """
    # Every edge points from its larger vertex to its smaller one.
    edges = edges.where("src <> dst").select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
    edges = materialise(edges.distinct(), "components")
    before = None
    while (state := _state(edges)) != before:
        before = state
        both = edges.union(edges.select("dst", "src"))
        nearest = both.groupBy("src").agg(F.min("dst").alias("least")).select("src", F.least("src", "least").alias("least"))
        edges = both.join(nearest, "src").where("dst > src").select(F.col("dst").alias("src"), F.col("least").alias("dst")).distinct()
        nearest = edges.groupBy("src").agg(F.min("dst").alias("least"))
        moved = edges.join(nearest, "src").where("dst <> least").select(F.col("dst").alias("src"), F.col("least").alias("dst"))
        edges = materialise(moved.union(nearest).distinct(), "components")
    return edges.select(F.col("src").alias("vertex"), F.col("dst").alias("component"))


def _state(edges: DataFrame) -> tuple:
    """The number of edges and a checksum over them."""
    return tuple(edges.agg(F.count("src"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first())


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each vertex with the smallest vertex id of its component.

    ``vertices`` has a ``vertex`` column, ``edges`` has ``src`` and ``dst`` (undirected;
    each edge given once is enough). Returns vertex, component.
    """
    return (
        vertices.select("vertex").distinct()
        .join(component_stars(edges), "vertex", "left")
        .select("vertex", F.coalesce("component", "vertex").alias("component"))
    )
