"""The country code -> coordinates lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac import schemas


def read_country_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the lookup CSV with a fixed schema.

    The header line is skipped rather than interpreted, so a byte-order mark
    before it cannot rename the first column, and no inference pass runs.
    """
    return (
        spark.read.schema(schemas.COUNTRY_SCHEMA)
        .option("header", True)
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def conform_lookup(df: DataFrame) -> DataFrame:
    """Project any lookup source onto the fixed lookup schema."""
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schemas.COUNTRY_SCHEMA.fields])
