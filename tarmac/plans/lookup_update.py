"""A stored silver table that follows new versions of the country lookup.

The table lies in one folder. ``silver/version=<n>`` holds the rows that version
n wrote, ``codes/version=<n>`` the country codes whose rows it replaced, and
``lookup/version=<n>`` the lookup it used. The file ``version`` names the last
complete one and is replaced last, so an update that was stopped is done anew.
Rows of codes that a version doesn't change stay where they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac import schemas
from tarmac.operators.enrich import bounded_broadcast
from tarmac.plans.bronze import bronze
from tarmac.plans.lineage import lookup_changes
from tarmac.plans.silver import SILVER_FLIGHTS_SQL, country_lookup, silver_flights, silver_schema
from tarmac.session import new_state_dir, read_text, write_text
from tarmac.sources.lookup import conform_lookup
from tarmac.sources.tables import load


def apply_lookup(bronze_df: DataFrame, dim: DataFrame, root: str) -> int:
    """Bring the silver table in ``root`` up to the lookup ``dim``, or build it; return how many codes changed.

    Only lines of changed codes are cleaned again, so bronze must be as it was when the table was built. The same lookup twice
    changes nothing, and going back to an earlier one restores its table.
    """
    spark, code = bronze_df.sparkSession, schemas.LOOKUP_KEY
    last = read_text(spark, f"{root}/version")
    version = int(last) + 1 if last else 0
    old = spark.read.schema(schemas.COUNTRY_SCHEMA).parquet(f"{root}/lookup/version={last}") if last else dim.limit(0)
    codes_path = f"{root}/codes/version={version}"
    lookup_changes(old, dim).select(code).write.mode("overwrite").parquet(codes_path)
    codes = spark.read.schema(f"{code} string").parquet(codes_path)
    changed = codes.count()
    if last and not changed:
        return 0
    lines = bronze_df.join(bounded_broadcast(codes), bronze_df[schemas.JOIN_KEY] == codes[code], "left_semi")
    silver_flights(lines, dim).write.mode("overwrite").parquet(f"{root}/silver/version={version}")
    dim.select(*schemas.COUNTRY_SCHEMA.fieldNames()).write.mode("overwrite").parquet(f"{root}/lookup/version={version}")
    write_text(spark, f"{root}/version", str(version))
    return changed


def read_silver(spark: SparkSession, root: str) -> DataFrame:
    """The current silver table: of every country code, the rows of the last version that changed it."""
    last = int(read_text(spark, f"{root}/version"))
    versions = lambda kind, schema: spark.read.schema(f"{schema}, version int").option("basePath", f"{root}/{kind}").parquet(
        *[f"{root}/{kind}/version={v}" for v in range(last + 1)]
    )
    latest = versions("codes", f"{schemas.LOOKUP_KEY} string").groupBy(schemas.LOOKUP_KEY).agg(F.max("version").alias("latest"))
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in silver_schema())
    rows = versions("silver", columns)
    outdated = (F.col(schemas.JOIN_KEY) == F.col(schemas.LOOKUP_KEY)) & (F.col("version") < F.col("latest"))
    return rows.join(bounded_broadcast(latest), outdated, "left_anti").select(*schemas.SILVER_COLUMNS)


def run_silver_lookup_update(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    """Silver built with the current country lookup and then brought up to the next version."""
    state = state or new_state_dir(spark, "silver-by-lookup")
    landed = bronze(spark, data_dir)
    if read_text(spark, f"{state}/version") is None:
        apply_lookup(landed, country_lookup(spark, data_dir), state)
    apply_lookup(landed, conform_lookup(load(spark, data_dir, "country_codes_next")), state)
    return read_silver(spark, state)


# --- reference SQL (DuckDB, over the stored tables as views) -----------------

SILVER_LOOKUP_UPDATE_SQL = SILVER_FLIGHTS_SQL.replace("country_codes", "country_codes_next")
