"""Where landed lines end up, and what a new country lookup would change in silver."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac import schemas
from tarmac.operators.enrich import bounded_broadcast
from tarmac.plans.bronze import WANTED_LINES_CTE, bronze, flight_lines
from tarmac.plans.silver import CLEANED_CTE, cleaned_records, country_lookup
from tarmac.session import stored
from tarmac.sources.landing import wanted_file
from tarmac.sources.lookup import conform_lookup
from tarmac.sources.tables import load


def silver_lineage(lines: DataFrame, dim: DataFrame) -> DataFrame:
    """For each landed line, whether it reached silver or which cleaning step removed it.

    ``fate`` is the first that applies of unwanted_file, duplicate, incomplete,
    no_country and silver. ``first_seq`` is the first wanted line with the same
    record. Records travel as digests. The first lines are written out before
    the join, so that a record with very many copies can be split.
    """
    wanted = wanted_file("source_file")
    complete = F.lit(True)
    for field in schemas.RECORD_FIELDS:
        complete = complete & F.col(field).isNotNull()
    marked = lines.where(wanted).select(
        "seq",
        "source_file",
        F.sha2(F.to_json(F.struct(*schemas.RECORD_FIELDS)), 256).alias("record"),  # a null field is left out of the JSON
        complete.alias("complete"),
        schemas.JOIN_KEY,
    )
    firsts = stored(first_lines(marked), "first-lines")
    codes = bounded_broadcast(dim.select(F.col(schemas.LOOKUP_KEY).alias(schemas.JOIN_KEY)).distinct())
    known = codes.withColumn("known", F.lit(True))
    fate = (
        F.when(F.col("seq") > F.col("first_seq"), "duplicate")
        .when(~F.col("complete"), "incomplete")
        .when(F.col("known").isNull(), "no_country")
        .otherwise("silver")
    )
    traced = marked.join(firsts, "record").join(known, schemas.JOIN_KEY, "left")
    unwanted = lines.where(~wanted).select(
        "seq", "source_file", F.lit("unwanted_file").alias("fate"), F.lit(None).cast("long").alias("first_seq")
    )
    return traced.select("seq", "source_file", fate.alias("fate"), "first_seq").unionAll(unwanted)


def first_lines(marked: DataFrame) -> DataFrame:
    """The smallest seq of each record."""
    return marked.groupBy("record").agg(F.min("seq").alias("first_seq"))


def lookup_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Countries that two versions of the lookup don't describe alike, with both versions' values.

    Nulls equal each other, and so do NaNs.
    """
    values = ["latitude", "longitude", "name"]
    side = lambda dim, label: dim.select(
        F.col(schemas.LOOKUP_KEY), F.lit(True).alias(f"in_{label}"), *[F.col(v).alias(f"{label}_{v}") for v in values]
    )
    same = {v: F.col(f"old_{v}").eqNullSafe(F.col(f"new_{v}")) for v in values}
    moved = ~(same["latitude"] & same["longitude"])
    change = (
        F.when(F.col("in_old").isNull(), "added")
        .when(F.col("in_new").isNull(), "removed")
        .when(moved & ~same["name"], "moved_and_renamed")
        .when(moved, "moved")
        .when(~same["name"], "renamed")
    )
    return (
        side(old, "old")
        .join(side(new, "new"), schemas.LOOKUP_KEY, "full")
        .select(schemas.LOOKUP_KEY, change.alias("change"), *[f"{label}_{v}" for v in values for label in ("old", "new")])
        .where("change is not null")
    )


def touched_records(cleaned: DataFrame, changes: DataFrame) -> DataFrame:
    """The cleaned records whose country changes, with the kind of change."""
    kinds = bounded_broadcast(changes.select(F.col(schemas.LOOKUP_KEY).alias(schemas.JOIN_KEY), "change"))
    return cleaned.join(kinds, schemas.JOIN_KEY)


def run_silver_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fate of every landed line."""
    return silver_lineage(flight_lines(spark, data_dir), country_lookup(spark, data_dir))


def run_country_lookup_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changed countries and how many silver rows each touches; those rows are written to a side table."""
    new = conform_lookup(load(spark, data_dir, "country_codes_next"))
    changes = stored(lookup_changes(country_lookup(spark, data_dir), new), "lookup-changes")
    touched = stored(touched_records(cleaned_records(bronze(spark, data_dir)), changes), "touched-records")
    counts = touched.groupBy(F.col(schemas.JOIN_KEY).alias(schemas.LOOKUP_KEY)).agg(F.count("*").alias("silver_rows"))
    return changes.join(counts, schemas.LOOKUP_KEY, "left").fillna(0, "silver_rows")


# --- reference SQL (DuckDB, over the stored tables as views) -----------------

_FIELDS = ", ".join(schemas.RECORD_FIELDS)
_ANY_MISSING = " OR ".join(f"{f} IS NULL" for f in schemas.RECORD_FIELDS)
SILVER_LINEAGE_SQL = f"""
WITH {WANTED_LINES_CTE},
traced AS (SELECT *, min(seq) OVER (PARTITION BY {_FIELDS}) AS first_seq FROM wanted)
SELECT seq, source_file,
       CASE WHEN seq > first_seq THEN 'duplicate' WHEN {_ANY_MISSING} THEN 'incomplete'
            WHEN country_code NOT IN (SELECT country FROM country_codes WHERE country IS NOT NULL) THEN 'no_country'
            ELSE 'silver' END AS fate,
       first_seq
FROM traced
UNION ALL
SELECT seq, source_file, 'unwanted_file', NULL FROM flight_records WHERE seq NOT IN (SELECT seq FROM wanted)
"""
COUNTRY_LOOKUP_CHANGES_SQL = f"""
WITH {CLEANED_CTE},
sides AS (
  SELECT coalesce(o.country, n.country) AS country, o.country IS NULL AS added, n.country IS NULL AS removed,
         o.latitude IS DISTINCT FROM n.latitude OR o.longitude IS DISTINCT FROM n.longitude AS moved,
         o.name IS DISTINCT FROM n.name AS renamed,
         o.latitude AS old_latitude, n.latitude AS new_latitude, o.longitude AS old_longitude,
         n.longitude AS new_longitude, o.name AS old_name, n.name AS new_name
  FROM country_codes o FULL JOIN country_codes_next n ON o.country = n.country)
SELECT country,
       CASE WHEN added THEN 'added' WHEN removed THEN 'removed' WHEN moved AND renamed THEN 'moved_and_renamed'
            WHEN moved THEN 'moved' ELSE 'renamed' END AS change,
       old_latitude, new_latitude, old_longitude, new_longitude, old_name, new_name,
       (SELECT count(*) FROM cleaned c WHERE c.country_code = sides.country) AS silver_rows
FROM sides WHERE added OR removed OR moved OR renamed
"""
