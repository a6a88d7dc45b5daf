"""Connected components of a graph of links by repeated contraction."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmill.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """Every node of ``links`` (``a``, ``b``) with the label of its component: ``node``, ``label``.

    In each round every node joins its smallest neighbour and the links move to the joined nodes;
    the rounds end when no link is left, after about as many as the logarithm of the longest
    chain.  A node that holds a large share of all links is combined before the shuffle.
    """
    joins = []
    links = links.select("a", "b").where("a <> b")
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        to = cut_lineage(both.groupBy("a").agg(F.least("a", F.min("b")).alias("to")), "components")
        if to.isEmpty():
            break
        joins.append(to)
        moved = links.join(to.select("a", F.col("to").alias("x")), "a")
        moved = moved.join(to.select(F.col("a").alias("b"), F.col("to").alias("y")), "b").where("x <> y")
        ordered = moved.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
        links = cut_lineage(ordered.distinct(), "components")
    if not joins:
        return to.select(F.col("a").alias("node"), F.col("to").alias("label"))
    # A node's label is where its joined node went in the later rounds.
    return reduce(
        lambda later, earlier: earlier.join(later.select(F.col("node").alias("to"), "label"), "to", "left").select(
            F.col("a").alias("node"), F.coalesce("label", "to").alias("label")
        ),
        reversed(joins[:-1]),
        joins[-1].select(F.col("a").alias("node"), F.col("to").alias("label")),
    )
