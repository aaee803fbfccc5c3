"""Bronze: land every wanted landing file as raw text, plus landing audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac import schemas
from tarmac.operators.cleaning import project_columns
from tarmac.session import new_state_dir
from tarmac.sinks.files import write_csv_layer, write_parquet_layer
from tarmac.sources import landing
from tarmac.sources.tables import load


def flight_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The line table of the landing folder."""
    return load(spark, data_dir, "flight_records")


def bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze as a lazy plan over the line table."""
    return project_columns(landing.land_lines(flight_lines(spark, data_dir)), schemas.BRONZE_COLUMNS)


def land_bronze(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Overwrite the bronze table at ``path`` with ``df`` (Parquet or CSV)."""
    if fmt == "csv":
        write_csv_layer(df, path)
    else:
        write_parquet_layer(df, path)


def run_bronze_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the wanted lines into a freshly overwritten bronze table and read it back."""
    path = new_state_dir(spark, "bronze") + "/bronze"
    land_bronze(bronze(spark, data_dir), path)
    return spark.read.parquet(path)


def run_filtered_file_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of wanted files, each once, chosen by base name at the scan."""
    return project_columns(landing.wanted_lines(flight_lines(spark, data_dir)), schemas.BRONZE_COLUMNS)


def run_null_token_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze with pandas' null words read as missing values."""
    return landing.replace_null_tokens(bronze(spark, data_dir))


def run_schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write bronze as CSV, read it back with header and type inference, list the schema."""
    path = new_state_dir(spark, "bronze-csv") + "/bronze"
    land_bronze(bronze(spark, data_dir), path, fmt="csv")
    return landing.schema_report(landing.scan_csv_inferred(spark, path))


def run_preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first twenty wanted lines by landing order."""
    return run_filtered_file_scan(spark, data_dir).orderBy("seq").limit(20)


def run_file_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing file: its lines, whether it is wanted, and the bronze rows it yields."""
    lines = flight_lines(spark, data_dir)
    wanted = landing.wanted_file("source_file")
    return (
        lines.groupBy("source_file")
        .agg(F.count(F.lit(1)).alias("lines"))
        .select(
            "source_file",
            "lines",
            wanted.alias("wanted"),
            (F.when(wanted, landing.copies_of("source_file")).otherwise(0) * F.col("lines")).cast("bigint").alias("landed"),
        )
    )


# --- reference SQL (DuckDB, over the stored tables as views) -----------------

_LINE_COLS = ", ".join(schemas.BRONZE_COLUMNS)
WANTED_FILE_SQL = "contains(source_file, 'Airline') AND suffix(source_file, '.csv') AND NOT contains(source_file, 'Raw')"
WANTED_LINES_CTE = f"wanted AS (SELECT {_LINE_COLS} FROM flight_records WHERE {WANTED_FILE_SQL})"
BRONZE_CTE = (
    f"{WANTED_LINES_CTE}, bronze AS (SELECT * FROM wanted UNION ALL "
    f"SELECT * FROM wanted WHERE source_file = 'Airline Dataset.csv')"
)
FILTERED_FILE_SCAN_SQL = f"WITH {WANTED_LINES_CTE} SELECT * FROM wanted"
BRONZE_LANDING_SQL = f"WITH {BRONZE_CTE} SELECT * FROM bronze"
PREVIEW_ROWS_SQL = f"WITH {WANTED_LINES_CTE} SELECT * FROM wanted ORDER BY seq LIMIT 20"
NULL_TOKEN_LANDING_SQL = (
    f"WITH {BRONZE_CTE} SELECT seq, source_file, "
    + ", ".join(
        f"CASE WHEN {f} IN ({', '.join(repr(t) for t in schemas.PANDAS_NULL_TOKENS)}) THEN NULL ELSE {f} END AS {f}"
        for f in schemas.RECORD_FIELDS
    )
    + " FROM bronze"
)
FILE_ROW_COUNTS_SQL = f"""
SELECT source_file, count(*) AS lines,
       coalesce({WANTED_FILE_SQL}, false) AS wanted,
       CAST(CASE WHEN coalesce({WANTED_FILE_SQL}, false)
                 THEN count(*) * (CASE WHEN source_file = 'Airline Dataset.csv' THEN 2 ELSE 1 END)
                 ELSE 0 END AS BIGINT) AS landed
FROM flight_records GROUP BY source_file
"""
