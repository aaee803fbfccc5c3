"""Dedup, null dropping, projection and date normalisation of flight records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac import schemas
from tarmac.functions.dates import parse_departure_date


def union_by_name(frames: list[DataFrame]) -> DataFrame:
    """Stack frames by column name, keeping duplicates; missing columns are null."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def project_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Keep the named columns, in that order."""
    return df.select(*[F.col(f"`{c}`") for c in columns])


def rename_join_key(df: DataFrame, old: str = schemas.LOOKUP_KEY, new: str = schemas.JOIN_KEY) -> DataFrame:
    return df.withColumnRenamed(old, new)


def records(df: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """The record fields only, lineage columns dropped."""
    return project_columns(df, fields or schemas.RECORD_FIELDS)


def dedup_rows(df: DataFrame, subset: list[str] | None = None) -> DataFrame:
    """Distinct rows; nulls compare equal and text compares exactly.

    Plans as a partial aggregate before the shuffle and a final one after it,
    so repeated copies collapse map-side.
    """
    return df.dropDuplicates(subset) if subset else df.dropDuplicates()


def drop_null_rows(df: DataFrame, subset: list[str] | None = None) -> DataFrame:
    """Drop rows with a null in any (or any listed) column; empty strings stay."""
    cols = subset or df.columns
    cond = None
    for c in cols:
        term = F.col(f"`{c}`").isNotNull()
        cond = term if cond is None else cond & term
    return df.where(cond) if cond is not None else df


def with_parsed_date(df: DataFrame, col: str = "departure_date", out: str | None = None) -> DataFrame:
    """Replace (or add as ``out``) the raw departure date with a parsed date."""
    return df.withColumn(out or col, parse_departure_date(col))


def preview_rows(df: DataFrame, n: int = 20, order_by: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows by ``order_by`` (a top-k, no full sort)."""
    if order_by:
        return df.orderBy(*order_by).limit(n)
    return df.limit(n)
