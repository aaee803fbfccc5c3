"""Connected components of a graph given as links, in few rounds however long its chains.

Each round moves every node's links to the smallest node it can see: first
those of its larger neighbours, then its own (the "large star" and "small
star" steps of Kiveris et al., 2014). Rounds grow with the logarithm of the
longest chain. No group of neighbours is ever collected into one row: a round
is a partially aggregated minimum per node and an equi-join. The minimums are
written to the shared checkpoint folder before the join, so both sides are
plain tables and adaptive execution can split a node with very many links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.session import stored


def _to_smallest(sided: DataFrame, keep) -> DataFrame:
    """Link the neighbours of each ``node`` to the smallest of them and itself."""
    smallest = stored(sided.groupBy("node").agg(F.min("other").alias("smallest")), "smallest")
    smallest = smallest.select("node", F.least("node", "smallest").alias("smallest"))
    return sided.join(smallest, "node").where(keep).select(F.col("other").alias("high"), F.col("smallest").alias("low"))


def _round(links: DataFrame) -> DataFrame:
    """One large-star and one small-star step over links (high, low) with high > low."""
    both = links.select(F.col("high").alias("node"), F.col("low").alias("other")).unionAll(
        links.select(F.col("low").alias("node"), F.col("high").alias("other"))
    )
    large = stored(_to_smallest(both, F.col("other") > F.col("node")).distinct(), "large-star")
    down = large.select(F.col("high").alias("node"), F.col("low").alias("other"))
    smallest = stored(down.groupBy("node").agg(F.min("other").alias("smallest")), "smallest")
    moved = down.join(smallest, "node").select(F.col("other").alias("high"), F.col("smallest").alias("low"))
    own = smallest.select(F.col("node").alias("high"), F.col("smallest").alias("low"))
    return stored(moved.where("high > low").unionAll(own).distinct(), "small-star")


def linked_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Return (node, component) for every node with a link; component is its smallest node.

    Links are undirected; a null end or a node linked to itself adds nothing,
    and repeated links count once. No links give an empty table.
    """
    state = stored(
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
        .distinct(),
        "links",
    )
    mark = None
    while True:
        now = state.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now[0] == 0 or now == mark:
            break
        mark = now
        state = _round(state)
    nodes = state.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return nodes.unionAll(state.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())
