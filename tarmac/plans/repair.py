"""Silver that loses fewer flights: gaps in a record are filled from related records before cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac import schemas
from tarmac.operators.cleaning import dedup_rows, drop_null_rows, project_columns, records, with_parsed_date
from tarmac.operators.enrich import bounded_broadcast, geo_join_inner
from tarmac.plans.bronze import BRONZE_CTE, bronze
from tarmac.plans.silver import DEPARTURE_DAY_SQL, country_lookup
from tarmac.session import stored

#: What is the same in all records of a passenger, and in all records of an airport.
PASSENGER_FIELDS = ["first_name", "last_name", "gender", "nationality"]
AIRPORT_FIELDS = ["country_name", "airport_continent", "continents", schemas.JOIN_KEY]


def usual_values(rows: DataFrame, key: str, fields: list[str]) -> DataFrame:
    """Per ``key``, each field's most frequent value; among equals the first in code point order.

    Nulls and empty texts neither count as values nor as keys. Values are
    counted before they are compared, so a key with very many rows costs a row
    for each different value.
    """
    cells = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("value")) for f in fields])
    votes = rows.where(F.col(key) != "").select(key, F.inline(cells)).where("value != ''")
    counts = votes.groupBy(key, "field", "value").agg(F.count("*").alias("n"))
    best = lambda f: F.min(F.when(F.col("field") == f, F.struct(-F.col("n"), "value"))).getField("value").alias(f"usual_{f}")
    return counts.groupBy(key).agg(*[best(f) for f in fields])


def repaired_records(distinct: DataFrame, dim: DataFrame) -> DataFrame:
    """Distinct records with their gaps filled, each once, and whether it needed filling (``repaired``).

    A missing field of the passenger gets the usual value of the same passenger,
    one of the airport that of the same airport; so does a country code that the
    lookup lacks. Only records with such a gap are joined to the usual values.
    """
    code = schemas.JOIN_KEY
    known = bounded_broadcast(dim.select(F.col(schemas.LOOKUP_KEY).alias(code), F.lit(True).alias("known")).distinct())
    rows = stored(distinct.join(known, code, "left"), "distinct-records")
    checked = rows.withColumn(code, F.when(F.col("known"), F.col(code)))
    gap = F.col("known").isNull()
    for f in PASSENGER_FIELDS + AIRPORT_FIELDS:
        gap = gap | F.col(f).isNull()
    filled = rows.where(gap)
    for key, fields in (("passenger_id", PASSENGER_FIELDS), ("airport_name", AIRPORT_FIELDS)):
        wanted = filled.select(key).distinct()
        usual = usual_values(checked.join(wanted, key, "left_semi"), key, fields)
        filled = filled.join(usual, key, "left")
    new = {f: F.coalesce(F.col(f), F.col(f"usual_{f}")) for f in PASSENGER_FIELDS + AIRPORT_FIELDS}
    new[code] = F.when(F.col("known"), F.col(code)).otherwise(F.coalesce(f"usual_{code}", code))
    changed = F.lit(False)
    for f, value in new.items():
        changed = changed | ~value.eqNullSafe(F.col(f))
    filled = filled.select(*[new.get(f, F.col(f)).alias(f) for f in schemas.RECORD_FIELDS], changed.alias("repaired"))
    whole = rows.where(~gap).select(*schemas.RECORD_FIELDS, F.lit(False).alias("repaired"))
    return whole.unionByName(filled).groupBy(*schemas.RECORD_FIELDS).agg(F.min("repaired").alias("repaired"))


def silver_repaired(bronze_df: DataFrame, dim: DataFrame) -> DataFrame:
    """The silver rules applied to repaired records; the rows not repaired are plain silver."""
    complete = drop_null_rows(repaired_records(dedup_rows(records(bronze_df)), dim), schemas.RECORD_FIELDS)
    return project_columns(geo_join_inner(with_parsed_date(complete), dim), schemas.SILVER_COLUMNS + ["repaired"])


def run_silver_repaired(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver with records completed from others of the same passenger or airport."""
    return silver_repaired(bronze(spark, data_dir), country_lookup(spark, data_dir))


# --- reference SQL (DuckDB, over the stored tables as views) -----------------

_FIELDS = ", ".join(schemas.RECORD_FIELDS)
_KNOWN = "country_code IN (SELECT country FROM country_codes)"


def _usual_sql(field: str, key: str) -> str:
    known = f"AND {_KNOWN}" if field == "country_code" else ""
    return (
        f"usual_{field} AS (SELECT {key} AS k, {field} AS v FROM records WHERE {key} != '' AND {field} != '' {known} "
        f"GROUP BY {key}, {field} QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY count(*) DESC, {field}) = 1)"
    )


_KEYS = {f: "passenger_id" for f in PASSENGER_FIELDS} | {f: "airport_name" for f in AIRPORT_FIELDS}
_FILLED = {f: f"coalesce(r.{f}, usual_{f}.v)" for f in _KEYS} | {
    "country_code": f"CASE WHEN r.{_KNOWN} THEN r.country_code ELSE coalesce(usual_country_code.v, r.country_code) END"
}
SILVER_REPAIRED_SQL = f"""
WITH {BRONZE_CTE}, records AS (SELECT DISTINCT {_FIELDS} FROM bronze),
{", ".join(_usual_sql(f, key) for f, key in _KEYS.items())},
filled AS (SELECT DISTINCT {", ".join(f"{_FILLED.get(f, 'r.' + f)} AS {f}" for f in schemas.RECORD_FIELDS)} FROM records r
           {" ".join(f"LEFT JOIN usual_{f} ON usual_{f}.k = r.{key}" for f, key in _KEYS.items())}),
marked AS (SELECT f.*, NOT EXISTS (SELECT 1 FROM records r WHERE {" AND ".join(f"r.{f} = f.{f}" for f in schemas.RECORD_FIELDS)})
             AS repaired
           FROM filled f WHERE {" AND ".join(f"f.{f} IS NOT NULL" for f in schemas.RECORD_FIELDS)})
SELECT {", ".join(f"{DEPARTURE_DAY_SQL} AS departure_date" if f == "departure_date"
                  else f"k.{f}" if f in ("latitude", "longitude", "name") else f for f in schemas.SILVER_COLUMNS)}, repaired
FROM marked JOIN country_codes k ON country_code = k.country
"""
