"""Joins of flight records to the country lookup.

The lookup is a dimension of a few hundred rows. It is broadcast only after
its size is checked against a bound; beyond the bound the join is left to the
planner (shuffle join, with adaptive skew handling for hot codes).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac import schemas

# Largest side broadcast to every task: rows, and bytes of its values plus a
# per-row allowance for the hash table. A country table is ~250 rows, ~10 kB.
MAX_BROADCAST_ROWS = 100_000
MAX_BROADCAST_BYTES = 64 * 1024 * 1024
ROW_OVERHEAD_BYTES = 64


def bounded_broadcast(dim: DataFrame, max_rows: int = MAX_BROADCAST_ROWS,
                      max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """Broadcast ``dim`` if it is proven small, else return it as is.

    One job reads at most ``max_rows + 1`` rows and sums their value sizes;
    the hint is given only when both the row count and the byte estimate are
    within bounds, so a long text column cannot slip a large broadcast past a
    row limit. Beyond the bounds the planner's shuffle join (with adaptive
    skew splitting) takes over. Streaming frames are returned unchanged.
    """
    if dim.isStreaming:
        return dim
    sizes = [F.coalesce(F.octet_length(F.col(f"`{c}`").cast("string")), F.lit(0)) for c in dim.columns]
    row_bytes = sum(sizes[1:], sizes[0])
    probe = dim.limit(max_rows + 1).agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(row_bytes), F.lit(0)).alias("b")
    ).first()
    n, b = int(probe["n"]), int(probe["b"])
    small = n <= max_rows and b + n * ROW_OVERHEAD_BYTES <= max_bytes
    return F.broadcast(dim) if small else dim


def geo_join_inner(df: DataFrame, dim: DataFrame, key: str = schemas.JOIN_KEY,
                   dim_key: str = schemas.LOOKUP_KEY, lookup_cols: list[str] | None = None) -> DataFrame:
    """Add lookup columns to matching rows; unmatched rows are dropped.

    The key is matched exactly (case and spaces count) and appears once, first.
    """
    lookup_cols = lookup_cols or ["latitude", "longitude", "name"]
    right = bounded_broadcast(dim.select(F.col(dim_key).alias(key), *lookup_cols))
    return df.join(right, on=key, how="inner")


def geo_join_anti(df: DataFrame, dim: DataFrame, key: str = schemas.JOIN_KEY,
                  dim_key: str = schemas.LOOKUP_KEY) -> DataFrame:
    """The rows ``geo_join_inner`` would drop: no exact match, null keys included."""
    right = bounded_broadcast(dim.select(F.col(dim_key).alias("__k")).where(F.col("__k").isNotNull()))
    return df.join(right, df[key] == right["__k"], "left_anti")


def geo_join_left(df: DataFrame, dim: DataFrame, key: str, dim_key: str = schemas.LOOKUP_KEY,
                  lookup_cols: dict[str, str] | None = None, matched: str | None = None) -> DataFrame:
    """Add lookup columns where the key matches; unmatched rows keep nulls.

    Works on a stream joined to a static lookup (stateless). ``lookup_cols``
    maps lookup column -> output name; ``matched`` names an optional boolean
    column telling whether a lookup row matched (coordinates may be null even
    when it did).
    """
    lookup_cols = lookup_cols or {"latitude": "Latitude", "longitude": "Longitude"}
    extra = [F.lit(True).alias("__matched")] if matched else []
    right = bounded_broadcast(
        dim.where(F.col(dim_key).isNotNull())
        .select(F.col(dim_key).alias("__k"), *[F.col(c).alias(n) for c, n in lookup_cols.items()], *extra)
    )
    out = df.join(right, df[key] == right["__k"], "left").drop("__k")
    if matched:
        out = out.withColumn(matched, F.coalesce(F.col("__matched"), F.lit(False))).drop("__matched")
    return out
