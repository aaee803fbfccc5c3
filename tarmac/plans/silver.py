"""Silver: dedup, drop incomplete records, parse dates, add coordinates.

The steps run in this order on purpose: dedup compares raw text, so records
that differ only in date spelling both survive and become identical rows after
parsing; null dropping runs before the parse and the join, so silver can hold
null dates and null coordinates.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac import schemas
from tarmac.functions.dates import parse_departure_date
from tarmac.operators.cleaning import dedup_rows, drop_null_rows, project_columns, records, with_parsed_date
from tarmac.operators.enrich import bounded_broadcast, geo_join_anti, geo_join_inner
from tarmac.plans.bronze import BRONZE_CTE, bronze
from tarmac.session import new_state_dir
from tarmac.sinks.files import read_csv_layer, write_csv_layer
from tarmac.sources.lookup import conform_lookup
from tarmac.sources.tables import load


def country_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform_lookup(load(spark, data_dir, "country_codes"))


def cleaned_records(bronze_df: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """Distinct records (nulls equal, text exact) with no null field, dates parsed."""
    fields = fields or schemas.RECORD_FIELDS
    distinct = dedup_rows(records(bronze_df, fields))
    return with_parsed_date(drop_null_rows(distinct, fields))


def silver_flights(bronze_df: DataFrame, dim: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """Silver rows: cleaned records inner-joined exactly to the lookup."""
    fields = fields or schemas.RECORD_FIELDS
    joined = geo_join_inner(cleaned_records(bronze_df, fields), dim)
    key = schemas.JOIN_KEY
    return project_columns(joined, [key] + [f for f in fields if f != key] + ["latitude", "longitude", "name"])


def unmatched_flights(bronze_df: DataFrame, dim: DataFrame) -> DataFrame:
    """Cleaned records with no exact lookup match (what silver drops)."""
    return project_columns(geo_join_anti(cleaned_records(bronze_df), dim), schemas.RECORD_FIELDS)


def write_silver(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Overwrite the silver CSV layer, as one part on request."""
    write_csv_layer(df, path, single_file=single_file)


def write_silver_reporting(bronze_df: DataFrame, dim: DataFrame, path: str, single_file: bool = False,
                           fields: list[str] | None = None) -> dict[str, int]:
    """Write silver and return the row counts after landing, dedup, null dropping and the join.

    The counts are observed during the write itself, so no stage is computed
    twice. Observation points keep the null filter above the dedup (it is no
    longer pushed into the scan), which is why plain ``silver_flights`` is
    the default.
    """
    fields = fields or schemas.RECORD_FIELDS
    tag = uuid.uuid4().hex[:8]
    obs = {k: Observation(f"{k}-{tag}") for k in ("raw", "deduplicated", "complete", "silver")}

    def count(df: DataFrame, stage: str) -> DataFrame:
        return df.observe(obs[stage], F.count(F.lit(1)).alias("n"))

    distinct = count(dedup_rows(records(count(bronze_df, "raw"), fields)), "deduplicated")
    complete = count(drop_null_rows(distinct, fields), "complete")
    joined = geo_join_inner(with_parsed_date(complete), dim)
    key = schemas.JOIN_KEY
    silver = count(project_columns(joined, [key] + [f for f in fields if f != key] + ["latitude", "longitude", "name"]),
                   "silver")
    write_silver(silver, path, single_file=single_file)
    return {stage: int(o.get["n"]) for stage, o in obs.items()}


def stage_row_counts(bronze_df: DataFrame, dim: DataFrame) -> DataFrame:
    """Rows raw, after dedup, after null dropping and in silver, in one shuffle.

    Records are grouped once with their copy counts; the lookup's per-code
    match counts (a broadcast of at most one row per code) give silver's size.
    """
    fields = schemas.RECORD_FIELDS
    groups = records(bronze_df, fields).groupBy(*fields).agg(F.count(F.lit(1)).alias("__copies"))
    matches = bounded_broadcast(
        dim.where(F.col(schemas.LOOKUP_KEY).isNotNull())
        .groupBy(F.col(schemas.LOOKUP_KEY).alias("__k"))
        .agg(F.count(F.lit(1)).alias("__matches"))
    )
    complete = None
    for f in fields:
        term = F.col(f).isNotNull()
        complete = term if complete is None else complete & term
    joined = groups.join(matches, groups[schemas.JOIN_KEY] == matches["__k"], "left")
    totals = joined.agg(
        F.sum("__copies").cast("bigint").alias("raw"),
        F.count(F.lit(1)).alias("deduplicated"),
        F.count_if(complete).alias("complete"),
        F.coalesce(F.sum(F.when(complete, F.col("__matches"))), F.lit(0)).cast("bigint").alias("silver"),
    )
    return totals.select(
        F.expr("stack(4, 'raw', raw, 'deduplicated', deduplicated, 'complete', complete, 'silver', silver)")
        .alias("stage", "n")
    )


def run_silver_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver over all of bronze."""
    return silver_flights(bronze(spark, data_dir), country_lookup(spark, data_dir))


def silver_schema() -> T.StructType:
    """Silver's column types: text, except the parsed date and the coordinates."""
    typed = {"departure_date": T.DateType(), "latitude": T.DoubleType(), "longitude": T.DoubleType()}
    return T.StructType([T.StructField(c, typed.get(c, T.StringType()), True) for c in schemas.SILVER_COLUMNS])


def run_silver_csv_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver delivered as a headed CSV layer, read back with its schema."""
    path = new_state_dir(spark, "silver-csv") + "/silver"
    write_silver(run_silver_flights(spark, data_dir), path)
    return read_csv_layer(spark, path, silver_schema())


def run_dedup_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct bronze record (nulls equal, text exact)."""
    return dedup_rows(records(bronze(spark, data_dir)))


def run_complete_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze rows whose fifteen record fields are all present (copies kept)."""
    return drop_null_rows(bronze(spark, data_dir), schemas.RECORD_FIELDS)


def run_stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows raw, after dedup, after null dropping and in silver."""
    return stage_row_counts(bronze(spark, data_dir), country_lookup(spark, data_dir))


def run_unmatched_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned records that silver drops because their country code has no lookup entry."""
    return unmatched_flights(bronze(spark, data_dir), country_lookup(spark, data_dir))


def run_unmatched_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of cleaned records that find no country in the lookup."""
    return run_unmatched_flights(spark, data_dir).agg(F.count(F.lit(1)).alias("n"))


def run_departure_date_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line's raw departure date beside its parsed day."""
    lines = load(spark, data_dir, "flight_records")
    return lines.select("seq", "departure_date", parse_departure_date("departure_date").alias("departure_day"))


# --- reference SQL (DuckDB, over the stored tables as views) -----------------

_FIELDS = ", ".join(schemas.RECORD_FIELDS)
_ALL_PRESENT = " AND ".join(f"{f} IS NOT NULL" for f in schemas.RECORD_FIELDS)
_DATE_MATCH_SQL = r"regexp_extract(replace(departure_date, '-', '/'), '^\s*(\d{1,2}/\d{1,2}/\d{4})(\D|$)', 1)"
DEPARTURE_DAY_SQL = (
    f"CAST(try_strptime(CASE WHEN NOT suffix({_DATE_MATCH_SQL}, '/0000') THEN nullif({_DATE_MATCH_SQL}, '') END, "
    "'%m/%d/%Y') AS DATE)"
)
_CLEAN_SELECT = ", ".join(
    f"{DEPARTURE_DAY_SQL} AS departure_date" if f == "departure_date" else f for f in schemas.RECORD_FIELDS
)
CLEANED_CTE = (
    f"{BRONZE_CTE}, distinct_records AS (SELECT DISTINCT {_FIELDS} FROM bronze), "
    f"cleaned AS (SELECT {_CLEAN_SELECT} FROM distinct_records WHERE {_ALL_PRESENT})"
)
_SILVER_SELECT = ", ".join(
    [f"c.{f}" for f in schemas.SILVER_COLUMNS if f not in ("latitude", "longitude", "name")]
    + ["k.latitude", "k.longitude", "k.name"]
)
SILVER_CTE = (
    f"{CLEANED_CTE}, silver AS (SELECT {_SILVER_SELECT} FROM cleaned c "
    f"JOIN country_codes k ON c.country_code = k.country)"
)
SILVER_FLIGHTS_SQL = f"WITH {SILVER_CTE} SELECT * FROM silver"
DEDUP_ROWS_SQL = f"WITH {BRONZE_CTE} SELECT DISTINCT {_FIELDS} FROM bronze"
COMPLETE_RECORDS_SQL = f"WITH {BRONZE_CTE} SELECT * FROM bronze WHERE {_ALL_PRESENT}"
UNMATCHED_FLIGHTS_SQL = (
    f"WITH {CLEANED_CTE} SELECT {_FIELDS} FROM cleaned c "
    f"WHERE NOT EXISTS (SELECT 1 FROM country_codes k WHERE k.country = c.country_code)"
)
UNMATCHED_COUNT_SQL = f"SELECT count(*) AS n FROM ({UNMATCHED_FLIGHTS_SQL})"
STAGE_ROW_COUNTS_SQL = f"""
WITH {SILVER_CTE}
SELECT 'raw' AS stage, count(*) AS n FROM bronze
UNION ALL SELECT 'deduplicated', count(*) FROM distinct_records
UNION ALL SELECT 'complete', count(*) FROM cleaned
UNION ALL SELECT 'silver', count(*) FROM silver
"""
DEPARTURE_DATE_PARSE_SQL = f"SELECT seq, departure_date, {DEPARTURE_DAY_SQL} AS departure_day FROM flight_records"
