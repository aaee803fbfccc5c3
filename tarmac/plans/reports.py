"""Batch reports over bronze, silver and the lookup, for dashboards and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac import schemas
from tarmac.functions.dates import parse_departure_date
from tarmac.operators.cleaning import records
from tarmac.operators.clusters import connected_components
from tarmac.operators.counts import status_counts, status_flags
from tarmac.operators.enrich import bounded_broadcast
from tarmac.operators.running import running_sums
from tarmac.plans.bronze import BRONZE_CTE, WANTED_LINES_CTE, bronze, flight_lines, run_filtered_file_scan
from tarmac.plans.silver import DEPARTURE_DAY_SQL, SILVER_CTE, country_lookup, run_silver_flights
from tarmac.sources.tables import load

ON_TIME, CANCELLED, DELAYED = schemas.STATUS_DOMAIN


def _is(col: str, value: str):
    return F.coalesce(F.col(col) == value, F.lit(False))


# --- bronze -----------------------------------------------------------------

def run_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze rows per known status, zeros included."""
    return status_counts(bronze(spark, data_dir), "flight_status")


def run_unknown_status_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze status values outside the known three (null and '' included)."""
    b = bronze(spark, data_dir)
    known = F.coalesce(F.col("flight_status").isin(*schemas.STATUS_DOMAIN), F.lit(False))
    return b.where(~known).groupBy("flight_status").agg(F.count(F.lit(1)).alias("n"))


def run_duplicate_record_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze records occurring more than once, with their copy counts."""
    fields = schemas.RECORD_FIELDS
    return (
        records(bronze(spark, data_dir)).groupBy(*fields)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def run_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per record field: rows, nulls, empty strings, white-space-only values, 'NA'."""
    b = bronze(spark, data_dir)
    fields = schemas.RECORD_FIELDS
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, f in enumerate(fields):
        c = F.col(f)
        aggs += [
            F.count_if(c.isNull()).alias(f"n{i}"),
            F.count_if(c == "").alias(f"e{i}"),
            F.count_if(c.rlike(r"(?U)^\s+$")).alias(f"b{i}"),
            F.count_if(c == "NA").alias(f"a{i}"),
        ]
    totals = b.agg(*aggs)
    parts = ", ".join(f"'{f}', n{i}, e{i}, b{i}, a{i}" for i, f in enumerate(fields))
    return totals.select(
        F.expr(f"stack({len(fields)}, {parts})").alias("column_name", "nulls", "empty", "blank", "na_text"),
        "rows",
    ).select("column_name", "rows", *[F.col(c).cast("bigint").alias(c) for c in ["nulls", "empty", "blank", "na_text"]])


def run_country_code_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw bronze code: rows, exact lookup match, and coordinates present."""
    b = bronze(spark, data_dir)
    dim = country_lookup(spark, data_dir)
    keys = bounded_broadcast(
        dim.where(F.col("country").isNotNull()).groupBy("country").agg(
            F.max((F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).cast("int")).alias("__coords")
        )
    )
    per_code = b.groupBy("country_code").agg(F.count(F.lit(1)).alias("rows"))
    joined = per_code.join(keys, per_code["country_code"] == keys["country"], "left")
    return joined.select(
        "country_code",
        "rows",
        F.col("country").isNotNull().alias("in_lookup"),
        F.coalesce(F.col("__coords") == 1, F.lit(False)).alias("has_coordinates"),
    )


def run_date_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing file: lines with missing, unreadable and parsed departure dates."""
    lines = flight_lines(spark, data_dir)
    raw = F.col("departure_date")
    day = parse_departure_date("departure_date")
    return lines.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(raw.isNull()).alias("missing"),
        F.count_if(raw.isNotNull() & day.isNull()).alias("unreadable"),
        F.count_if(day.isNotNull()).alias("parsed"),
    )


def run_running_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three status counters after each wanted line, in seq order."""
    lines = run_filtered_file_scan(spark, data_dir).select("seq", "flight_status")
    flags = dict(zip(["on_time", "cancelled", "delayed"], status_flags("flight_status")))
    return running_sums(lines, "seq", flags)


def run_record_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected components of wanted lines linked by passenger id or by name and day."""
    lines = run_filtered_file_scan(spark, data_dir)

    def norm(c: str):
        return F.lower(F.regexp_replace(F.col(c), r"(?U)^\s+|\s+$", ""))

    nodes = lines.select(
        "seq",
        "passenger_id",
        norm("first_name").alias("__fn"),
        norm("last_name").alias("__ln"),
        parse_departure_date("departure_date").alias("__day"),
    )
    return connected_components(nodes, "seq", [["passenger_id"], ["__fn", "__ln", "__day"]])


def lookup_audit(dim: DataFrame) -> DataFrame:
    """Lookup rows that would enrich badly, one row per (code, issue)."""
    dups = dim.groupBy("country").agg(F.count(F.lit(1)).alias("__n"))
    d = dim.join(dups, dim["country"].eqNullSafe(dups["country"]), "left").select(dim["*"], "__n")
    issues = F.array(
        F.when(F.col("latitude").isNull() | F.col("longitude").isNull(), F.lit("missing_coordinates")),
        F.when((F.col("latitude") < -90) | (F.col("latitude") > 90), F.lit("latitude_out_of_range")),
        F.when((F.col("longitude") < -180) | (F.col("longitude") > 180), F.lit("longitude_out_of_range")),
        F.when(~F.coalesce(F.col("country").rlike(r"^[A-Z]{2}\z"), F.lit(False)), F.lit("bad_code")),
        F.when(F.col("__n") > 1, F.lit("duplicate_code")),
    )
    return d.select("country", F.explode(F.array_compact(issues)).alias("issue")).distinct()


def run_country_lookup_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lookup rows that would enrich badly, one row per issue."""
    return lookup_audit(load(spark, data_dir, "country_codes"))


# --- silver -----------------------------------------------------------------

def run_country_flight_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country: silver flights, distinct passengers and the country's coordinates."""
    s = run_silver_flights(spark, data_dir)
    return s.groupBy("country_code", "name", "latitude", "longitude").agg(
        F.count(F.lit(1)).alias("flights"), F.countDistinct("passenger_id").alias("passengers")
    )


def run_country_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver flights per country code and exact flight status."""
    return run_silver_flights(spark, data_dir).groupBy("country_code", "flight_status").agg(
        F.count(F.lit(1)).alias("n")
    )


def run_monthly_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver flights per departure month and exact flight status."""
    s = run_silver_flights(spark, data_dir)
    return s.groupBy(F.trunc("departure_date", "month").alias("month"), "flight_status").agg(
        F.count(F.lit(1)).alias("n")
    )


def _status_totals(df: DataFrame):
    return [
        F.count(F.lit(1)).alias("flights"),
        F.count_if(_is("flight_status", ON_TIME)).alias("on_time"),
        F.count_if(_is("flight_status", CANCELLED)).alias("cancelled"),
        F.count_if(_is("flight_status", DELAYED)).alias("delayed"),
    ]


def run_country_cancellation_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country: silver flights, status counts and the cancelled and delayed shares."""
    s = run_silver_flights(spark, data_dir)
    return s.groupBy("country_code").agg(*_status_totals(s)).select(
        "country_code", "flights", "on_time", "cancelled", "delayed",
        (F.col("cancelled") / F.col("flights")).alias("cancelled_rate"),
        (F.col("delayed") / F.col("flights")).alias("delayed_rate"),
    )


def run_daily_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver flights and cancellations per departure day (null dates one group)."""
    s = run_silver_flights(spark, data_dir)
    return s.groupBy("departure_date").agg(
        F.count(F.lit(1)).alias("flights"), F.count_if(_is("flight_status", CANCELLED)).alias("cancelled")
    )


def run_passenger_flight_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per passenger: silver flights, distinct countries, first and last departure."""
    s = run_silver_flights(spark, data_dir)
    return s.groupBy("passenger_id").agg(
        F.count(F.lit(1)).alias("flights"),
        F.countDistinct("country_code").alias("countries"),
        F.min("departure_date").alias("first_departure"),
        F.max("departure_date").alias("last_departure"),
    )


def run_silver_surplus_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rows occurring more than once (records that differed only in date spelling)."""
    s = run_silver_flights(spark, data_dir)
    return s.groupBy(*schemas.SILVER_COLUMNS).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


def run_weekday_status_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ISO weekday: silver flights with a date and the delayed and cancelled shares."""
    s = run_silver_flights(spark, data_dir).where(F.col("departure_date").isNotNull())
    return s.groupBy((F.weekday("departure_date") + 1).alias("weekday")).agg(
        F.count(F.lit(1)).alias("flights"),
        (F.count_if(_is("flight_status", DELAYED)) / F.count(F.lit(1))).alias("delayed_share"),
        (F.count_if(_is("flight_status", CANCELLED)) / F.count(F.lit(1))).alias("cancelled_share"),
    )


def run_approx_distinct_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights (exact) and an HLL++ estimate of distinct passengers per country.

    The sketch has a fixed size per group, so memory does not grow with the
    number of passengers; rsd 0.01 keeps every group well inside 5%.
    """
    s = run_silver_flights(spark, data_dir)
    return s.groupBy("country_code").agg(
        F.count(F.lit(1)).alias("flights"),
        F.approx_count_distinct("passenger_id", 0.01).cast("double").alias("passengers_est"),
    )


# --- reference SQL (DuckDB, over the stored tables as views) -----------------

_FIELDS = ", ".join(schemas.RECORD_FIELDS)
_SILVER_COLS = ", ".join(schemas.SILVER_COLUMNS)


def _count_is(col: str, value: str) -> str:
    return f"count(*) FILTER (WHERE {col} = '{value}')"


STATUS_COUNTS_SQL = f"""
WITH {BRONZE_CTE}
SELECT 'On Time' AS status, {_count_is('flight_status', 'On Time')} AS n FROM bronze
UNION ALL SELECT 'Cancelled', {_count_is('flight_status', 'Cancelled')} FROM bronze
UNION ALL SELECT 'Delayed', {_count_is('flight_status', 'Delayed')} FROM bronze
"""
UNKNOWN_STATUS_VALUES_SQL = f"""
WITH {BRONZE_CTE}
SELECT flight_status, count(*) AS n FROM bronze
WHERE flight_status IS NULL OR flight_status NOT IN ('On Time', 'Cancelled', 'Delayed')
GROUP BY flight_status
"""
DUPLICATE_RECORD_GROUPS_SQL = f"""
WITH {BRONZE_CTE}
SELECT {_FIELDS}, count(*) AS copies FROM bronze GROUP BY ALL HAVING count(*) > 1
"""
NULL_PROFILE_SQL = f"WITH {BRONZE_CTE} " + " UNION ALL ".join(
    f"SELECT '{f}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE {f} IS NULL) AS nulls, "
    f"count(*) FILTER (WHERE {f} = '') AS empty, "
    f"count(*) FILTER (WHERE regexp_matches({f}, '^\\s+$')) AS blank, "
    f"count(*) FILTER (WHERE {f} = 'NA') AS na_text FROM bronze"
    for f in schemas.RECORD_FIELDS
)
COUNTRY_CODE_AUDIT_SQL = f"""
WITH {BRONZE_CTE}
SELECT b.country_code, count(*) AS rows,
       bool_or(k.country IS NOT NULL) AS in_lookup,
       coalesce(bool_or(k.latitude IS NOT NULL AND k.longitude IS NOT NULL), false) AS has_coordinates
FROM bronze b LEFT JOIN country_codes k ON b.country_code = k.country
GROUP BY b.country_code
"""
DATE_QUALITY_REPORT_SQL = f"""
SELECT source_file, count(*) AS lines,
       count(*) FILTER (WHERE departure_date IS NULL) AS missing,
       count(*) FILTER (WHERE departure_date IS NOT NULL AND {DEPARTURE_DAY_SQL} IS NULL) AS unreadable,
       count(*) FILTER (WHERE {DEPARTURE_DAY_SQL} IS NOT NULL) AS parsed
FROM flight_records GROUP BY source_file
"""
RUNNING_STATUS_COUNTS_SQL = f"""
WITH {WANTED_LINES_CTE}
SELECT seq, flight_status,
       CAST(sum(CASE WHEN flight_status = 'On Time' THEN 1 ELSE 0 END) OVER w AS BIGINT) AS on_time,
       CAST(sum(CASE WHEN flight_status = 'Cancelled' THEN 1 ELSE 0 END) OVER w AS BIGINT) AS cancelled,
       CAST(sum(CASE WHEN flight_status = 'Delayed' THEN 1 ELSE 0 END) OVER w AS BIGINT) AS delayed
FROM wanted
WINDOW w AS (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""
COUNTRY_LOOKUP_AUDIT_SQL = """
WITH d AS (SELECT *, count(*) OVER (PARTITION BY country) AS n FROM country_codes)
SELECT DISTINCT country, issue FROM (
  SELECT country, 'missing_coordinates' AS issue FROM d WHERE latitude IS NULL OR longitude IS NULL
  UNION ALL SELECT country, 'latitude_out_of_range' FROM d WHERE latitude < -90 OR latitude > 90
  UNION ALL SELECT country, 'longitude_out_of_range' FROM d WHERE longitude < -180 OR longitude > 180
  UNION ALL SELECT country, 'bad_code' FROM d WHERE NOT coalesce(regexp_full_match(country, '[A-Z]{2}'), false)
  UNION ALL SELECT country, 'duplicate_code' FROM d WHERE n > 1
)
"""
COUNTRY_FLIGHT_COUNTS_SQL = f"""
WITH {SILVER_CTE}
SELECT country_code, name, latitude, longitude, count(*) AS flights, count(DISTINCT passenger_id) AS passengers
FROM silver GROUP BY country_code, name, latitude, longitude
"""
COUNTRY_STATUS_COUNTS_SQL = f"WITH {SILVER_CTE} SELECT country_code, flight_status, count(*) AS n FROM silver GROUP BY ALL"
MONTHLY_STATUS_COUNTS_SQL = f"""
WITH {SILVER_CTE}
SELECT CAST(date_trunc('month', departure_date) AS DATE) AS month, flight_status, count(*) AS n
FROM silver GROUP BY ALL
"""
COUNTRY_CANCELLATION_RATES_SQL = f"""
WITH {SILVER_CTE}
SELECT country_code, count(*) AS flights,
       {_count_is('flight_status', 'On Time')} AS on_time,
       {_count_is('flight_status', 'Cancelled')} AS cancelled,
       {_count_is('flight_status', 'Delayed')} AS delayed,
       {_count_is('flight_status', 'Cancelled')} / count(*) AS cancelled_rate,
       {_count_is('flight_status', 'Delayed')} / count(*) AS delayed_rate
FROM silver GROUP BY country_code
"""
DAILY_DEPARTURES_SQL = f"""
WITH {SILVER_CTE}
SELECT departure_date, count(*) AS flights, {_count_is('flight_status', 'Cancelled')} AS cancelled
FROM silver GROUP BY departure_date
"""
PASSENGER_FLIGHT_COUNTS_SQL = f"""
WITH {SILVER_CTE}
SELECT passenger_id, count(*) AS flights, count(DISTINCT country_code) AS countries,
       min(departure_date) AS first_departure, max(departure_date) AS last_departure
FROM silver GROUP BY passenger_id
"""
SILVER_SURPLUS_DUPLICATES_SQL = f"""
WITH {SILVER_CTE}
SELECT {_SILVER_COLS}, count(*) AS copies FROM silver GROUP BY ALL HAVING count(*) > 1
"""
WEEKDAY_STATUS_RATES_SQL = f"""
WITH {SILVER_CTE}
SELECT CAST(isodow(departure_date) AS INTEGER) AS weekday, count(*) AS flights,
       {_count_is('flight_status', 'Delayed')} / count(*) AS delayed_share,
       {_count_is('flight_status', 'Cancelled')} / count(*) AS cancelled_share
FROM silver WHERE departure_date IS NOT NULL GROUP BY ALL
"""
