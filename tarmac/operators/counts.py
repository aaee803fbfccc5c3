"""Status counting over a fixed domain, batch or stream."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac import schemas


def status_flags(col: str, domain: list[str] | None = None, names: list[str] | None = None) -> list[Column]:
    """One 0/1 column per domain value, matched exactly (case and spaces count)."""
    domain = domain or schemas.STATUS_DOMAIN
    names = names or domain
    return [F.coalesce((F.col(col) == v).cast("long"), F.lit(0)).alias(n) for v, n in zip(domain, names)]


def status_counts(df: DataFrame, col: str = "flight_status", domain: list[str] | None = None) -> DataFrame:
    """Rows per domain status as (status, n); unseen statuses count 0.

    One global aggregate with a conditional count per status, then an unpivot,
    so every status appears even when absent and other values are ignored.
    Works on streams too (complete or update mode).
    """
    domain = domain or schemas.STATUS_DOMAIN
    aliases = [f"__s{i}" for i in range(len(domain))]
    agg = df.agg(*[F.count_if(F.col(col) == v).alias(a) for v, a in zip(domain, aliases)])
    return unpivot_counts(agg, domain, aliases)


def unpivot_counts(agg: DataFrame, domain: list[str], aliases: list[str]) -> DataFrame:
    """Turn a one-row frame of per-status counts into (status, n) rows."""
    pairs = ", ".join(f"{_sql_str(v)}, CAST(`{a}` AS BIGINT)" for v, a in zip(domain, aliases))
    return agg.select(F.expr(f"stack({len(domain)}, {pairs})").alias("status", "n"))


def _sql_str(v: str) -> str:
    return "'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'"
