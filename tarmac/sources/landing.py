"""Landing: choose the wanted airline files and read them as raw text records.

Two inputs are supported with the same result columns:

* a folder of landing CSV files (``scan_landing_folder``), read in one scan;
  files with reordered columns align by name, every value kept as text;
* a line table with one row per data line and its ``source_file``
  (``wanted_lines``), as kept by an ingestion log.
"""

from __future__ import annotations

import csv
import io
from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac import schemas
from tarmac.session import escape_glob, first_lines, list_files


# Text is kept as written: no trimming, doubled quotes as the escape, an
# unquoted empty field is null and a quoted "" stays an empty string.
LANDING_READ_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\u0000",
    "emptyValue": "",
    "mode": "PERMISSIVE",
}


def is_wanted_name(
    name: str,
    include: str = schemas.WANTED_MARKER,
    exclude: str = schemas.EXCLUDED_MARKER,
    suffix: str = schemas.WANTED_SUFFIX,
) -> bool:
    """Whether a base file name marks a wanted landing file (case-sensitive)."""
    return include in name and name.endswith(suffix) and exclude not in name


def wanted_file(
    col: Column | str = "source_file",
    include: str = schemas.WANTED_MARKER,
    exclude: str = schemas.EXCLUDED_MARKER,
    suffix: str = schemas.WANTED_SUFFIX,
) -> Column:
    """Column form of ``is_wanted_name``; null names are not wanted."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.contains(include) & c.endswith(suffix) & ~c.contains(exclude), F.lit(False))


def wanted_lines(lines: DataFrame, name_col: str = "source_file") -> DataFrame:
    """Lines of wanted files only, each once; the filter reaches the Parquet scan."""
    return lines.where(wanted_file(name_col))


def copies_of(name_col: str = "source_file", duplicated: str = schemas.DUPLICATED_FILE) -> Column:
    """How many times a line lands: twice for the deliberately repeated file."""
    return F.when(F.col(name_col) == duplicated, F.lit(2)).otherwise(F.lit(1))


def with_landing_copies(df: DataFrame, name_col: str = "source_file",
                        duplicated: str = schemas.DUPLICATED_FILE) -> DataFrame:
    """Repeat the lines of the duplicated file once more, in a single pass.

    A generator over a one- or two-element array keeps the scan single; the
    alternative, a union of two scans, reads the table twice.
    """
    reps = F.when(F.col(name_col) == duplicated, F.array(F.lit(1), F.lit(2))).otherwise(F.array(F.lit(1)))
    return df.select("*", F.explode(reps).alias("__copy")).drop("__copy")


def land_lines(lines: DataFrame, name_col: str = "source_file",
               duplicated: str = schemas.DUPLICATED_FILE) -> DataFrame:
    """Bronze from a line table: wanted lines, the duplicated file twice."""
    return with_landing_copies(wanted_lines(lines, name_col), name_col, duplicated)


def base_name(col: str) -> Column:
    """A file's base name from Spark's URI-encoded ``_metadata.file_name``.

    A literal '+' is protected first, since URL decoding would read it as a space.
    """
    return F.url_decode(F.replace(F.col(col), F.lit("+"), F.lit("%2B")))


def _parse_header(line: str) -> list[str]:
    line = line.lstrip("\ufeff")
    return next(csv.reader(io.StringIO(line)))


def scan_landing_folder(
    spark: SparkSession,
    directory: str,
    include: str = schemas.WANTED_MARKER,
    exclude: str = schemas.EXCLUDED_MARKER,
    suffix: str = schemas.WANTED_SUFFIX,
    header_map: dict[str, str] | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Read the wanted CSV files of one folder as text records, aligned by name.

    Files are chosen by base name before any content is read, and subfolders
    are ignored. One scan reads the values of all files as text by position,
    and each file's own header tells where a column stands in it, so no value
    is reinterpreted, reordered columns cannot be swapped, and many different
    headers cost no more than one. A column that a file lacks is null. Known
    headers become the record field names; other columns pass through under
    their own names. ``source_file`` carries each line's base name.
    """
    header_map = schemas.HEADER_TO_FIELD if header_map is None else header_map
    files = [(n, p) for n, p in list_files(spark, directory) if is_wanted_name(n, include, exclude, suffix)]
    if not files:
        # Nothing landed yet: an empty table with the known columns.
        return spark.createDataFrame([], schemas.all_string_schema(["source_file"] + list(header_map.values())))
    same = str if spark.conf.get("spark.sql.caseSensitive") == "true" else str.lower
    columns: dict[tuple[str, int], str] = {}
    layouts = []
    for line in first_lines(spark, [p for _, p in files]):
        layout, seen = {}, Counter()
        for i, header in enumerate(_parse_header(line)):
            name = header_map.get(header, header)
            key = same(name), seen[same(name)]  # a header that a file repeats is a column each time
            seen[same(name)] += 1
            columns.setdefault(key, name)
            layout[key] = i
        layouts.append(layout)
    places = spark.createDataFrame(
        [(name, [layout.get(key) for key in columns]) for (name, _), layout in zip(files, layouts)],
        "source_file string, places array<int>",
    )
    values = [f"_c{i}" for i in range(max(map(len, layouts)))]
    raw = (
        spark.read.schema(schemas.all_string_schema(values))
        .options(**LANDING_READ_OPTIONS)
        .option("multiLine", multiline)
        .csv([escape_glob(p) for _, p in files])
        .select(base_name("_metadata.file_name").alias("source_file"), F.array(*values).alias("values"))
    )
    return raw.join(F.broadcast(places), "source_file", "left").select(
        "source_file", *[F.get("values", F.get("places", F.lit(i))).alias(name) for i, name in enumerate(columns.values())]
    )


def land_folder(spark: SparkSession, directory: str, duplicated: str = schemas.DUPLICATED_FILE, **kw) -> DataFrame:
    """Bronze from a landing folder: every wanted file, the duplicated one twice."""
    return with_landing_copies(scan_landing_folder(spark, directory, **kw), "source_file", duplicated)


def replace_null_tokens(df: DataFrame, columns: list[str] | None = None,
                        tokens: list[str] | None = None) -> DataFrame:
    """Turn whole-value, case-sensitive null words into nulls in some columns."""
    columns = schemas.RECORD_FIELDS if columns is None else columns
    tokens = schemas.PANDAS_NULL_TOKENS if tokens is None else tokens
    token_set = F.array(*[F.lit(t) for t in tokens])
    out = [
        F.when(F.array_contains(token_set, F.col(c)), F.lit(None).cast("string")).otherwise(F.col(c)).alias(c)
        if c in columns else F.col(c)
        for c in df.columns
    ]
    return df.select(*out)


def scan_csv_inferred(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Header-and-inference CSV read, the quick way to look at an unknown file."""
    return spark.read.option("header", True).option("inferSchema", True).option("escape", '"').csv(path)


def schema_report(df: DataFrame) -> DataFrame:
    """One row per column: position, name, Spark type and nullability."""
    spark = df.sparkSession
    rows = [(i, f.name, f.dataType.simpleString(), f.nullable) for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(rows, "position int, column_name string, data_type string, nullable boolean")
