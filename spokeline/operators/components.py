"""Connected components of a graph given as a table of links.

Alternates two steps until every component is a star around its smallest node:
each node links its larger neighbours to the smallest node it knows, then each
node links its smaller neighbours (and itself) to the smallest of them. The
number of rounds grows with the logarithm of the longest chain, not with its
length. A hub with very many links is one group of a partial aggregate and the
larger side of a join with one row per node, never one task's list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeline.operators.stored import store


def _larger_to_smallest(links: DataFrame) -> DataFrame:
    both = links.select("node", "near").union(links.select(F.col("near").alias("node"), F.col("node").alias("near")))
    least = both.groupBy("node").agg(F.min("near").alias("least"))
    least = least.select("node", F.least("node", "least").alias("least"))
    return (
        both.where(F.col("near") > F.col("node"))
        .join(least, "node")
        .select(F.col("near").alias("node"), F.col("least").alias("near"))
        .distinct()
    )


def _smaller_to_smallest(links: DataFrame) -> DataFrame:
    """``links`` holds ``node > near`` only."""
    least = links.groupBy("node").agg(F.min("near").alias("least"))
    moved = (
        links.join(least, "node")
        .where(F.col("near") != F.col("least"))
        .select(F.col("near").alias("node"), F.col("least").alias("near"))
    )
    return moved.union(least.select("node", F.col("least").alias("near"))).distinct()


def _only_stars(links: DataFrame) -> bool:
    """Whether every node has one link and no node links to it."""
    ends = links.select(F.col("node").alias("end"), F.lit(1).alias("own")).union(links.select("near", F.lit(0)))
    ends = ends.groupBy("end").agg(F.count(F.lit(1)).alias("links"), F.sum("own").alias("own"))
    return ends.agg(F.count_if((F.col("own") > 0) & (F.col("links") > 1))).first()[0] == 0


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every linked node but the smallest of its component.

    ``links`` has two columns of one orderable type; direction, repeats, links
    of a node with itself and nulls do not matter. ``component`` is the smallest
    node that can be reached. A node without a row is its own component.
    """
    a, b = (F.col(c) for c in links.columns)
    state = store(
        links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("near")).distinct(), "links"
    )
    while not _only_stars(state.rows):
        after = store(_smaller_to_smallest(_larger_to_smallest(state.rows)), "links")
        state.discard()
        state = after
    return state.rows.select("node", F.col("near").alias("component"))
