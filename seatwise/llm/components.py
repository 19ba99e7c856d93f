"""Connected components of a graph held as an edge table.

The two alternating steps are those of Kiveris et al., "Connected Components
in MapReduce and Beyond": the large step links every larger neighbour of a
node to the node's smallest neighbour, the small step does the same for the
smaller ones. The table turns into one star per component in about log(n)
rounds. Minima are aggregated before the shuffle, and a node with very many
edges meets its single minimum in a join that adaptive execution may split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwise.sources.workspace import write_step


def component_roots(edges: DataFrame) -> DataFrame:
    """For ``edges`` (a, b) of integer ids, one row (node, root) per node that is not its own root.

    ``root`` is the smallest id of the node's component. Loops, repeated edges
    and either direction are fine; an empty table gives an empty result.
    """
    edges = write_step(_larger_first(edges), "components")
    seen = _digest(edges)
    while True:
        edges = write_step(_small_step(_large_step(edges)), "components")
        now = _digest(edges)
        if now == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = now


def _larger_first(edges: DataFrame) -> DataFrame:
    return (
        edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .where("a != b")
        .distinct()
    )


def _large_step(edges: DataFrame) -> DataFrame:
    both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_step(edges: DataFrame) -> DataFrame:
    smallest = edges.groupBy("a").agg(F.min("b").alias("m"))
    others = edges.join(smallest, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return others.unionAll(smallest.select("a", F.col("m").alias("b"))).distinct()


def _digest(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
