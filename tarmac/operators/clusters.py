"""Clusters of lines linked through shared keys.

Lines sharing a key value are linked to the smallest line with that value, so
a key gives as many links as it has lines, not every pair. The smallest lines
are found with a partially aggregated group-by and written out before the join
back, which lets adaptive execution split a key that very many lines share.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.operators.components import linked_components
from tarmac.session import stored


def key_links(nodes: DataFrame, id_col: str, cols: list[str]) -> DataFrame:
    """Links (line, first) from each line to the smallest one equal in all of ``cols``.

    A line with a null in any of ``cols`` has no link.
    """
    keyed = nodes.select(F.col(id_col).alias("line"), *[F.col(c).alias(f"k{i}") for i, c in enumerate(cols)]).dropna()
    keys = [f"k{i}" for i in range(len(cols))]
    firsts = stored(keyed.groupBy(*keys).agg(F.min("line").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"), "key-firsts")
    return keyed.join(firsts, keys).where("line != first").select("line", "first")


def connected_components(nodes: DataFrame, id_col: str, key_sets: list[list[str]]) -> DataFrame:
    """Return (id_col, cluster) where cluster is the smallest id in the component.

    ``key_sets`` lists the link keys: each is a list of columns that together
    link two rows when all are non-null and equal. Rows with a null in a key
    set take no part in that key's links; rows without links form clusters of
    their own.
    """
    links = reduce(DataFrame.unionAll, [key_links(nodes, id_col, cols) for cols in key_sets])
    found = stored(linked_components(links, "line", "first"), "components")
    return nodes.select(id_col).join(found, F.col(id_col) == F.col("node"), "left").select(
        id_col, F.coalesce("component", id_col).alias("cluster")
    )
