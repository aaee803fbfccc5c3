"""Running status counts for every reader of the serving feed.

An answer brings its reader the feed's rows between two request ids. The counts
it adds are the feed's running totals at its upper end less those at its lower
end. So only totals at single ids are looked up, rows are never matched to
ranges, and answers that follow one another cancel out where they meet.

Running totals are kept by pages of ids: the sums of all pages are few, and
within a page only the rows of the pages asked for are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tarmac import schemas
from tarmac.functions.jsontext import with_payload_fields
from tarmac.operators.counts import status_flags
from tarmac.session import list_dirs, path_exists
from tarmac.sinks.versioned import ChangelogTable
from tarmac.streaming.feed import FEED_SCHEMA, PREFIX
from tarmac.streaming.runner import microbatch_dispatch

#: Request ids in a page.
PAGE = 1 << 16
COMPACT_EVERY = 20
_COUNTS = [f"n{i}" for i in range(len(schemas.STATUS_DOMAIN))]
_ROWS = "request_id long, page long, " + ", ".join(f"{c} long" for c in _COUNTS)
_PAGES = "page long, " + ", ".join(f"{c} long" for c in _COUNTS)


def _page(ids: str):
    return F.floor(F.col(ids) / PAGE)


def _index_feed(spark: SparkSession, feed_root: str, root: str) -> tuple[DataFrame, DataFrame]:
    """Index the parts that the feed has gained; return all rows with a known status, and the sums of all pages.

    A part is indexed once and its bodies are parsed only then. An interrupted part is indexed anew.
    """
    parts = [d for d in list_dirs(spark, feed_root) if d.startswith(PREFIX)]
    for part in parts:
        if not path_exists(spark, f"{root}/pages/{part}/_SUCCESS"):
            rows = with_payload_fields(spark.read.schema(FEED_SCHEMA).parquet(f"{feed_root}/{part}"), "body", valid="__ok").where("__ok")
            known = rows.where(F.col("Flight_Status").isin(schemas.STATUS_DOMAIN)).select(
                "request_id", _page("request_id").alias("page"), *status_flags("Flight_Status", names=_COUNTS)
            )
            known.repartitionByRange("page").sortWithinPartitions("page").write.mode("overwrite").parquet(f"{root}/rows/{part}")
            indexed = spark.read.schema(_ROWS).parquet(f"{root}/rows/{part}")
            indexed.groupBy("page").agg(*[F.sum(c).alias(c) for c in _COUNTS]).write.mode("overwrite").parquet(f"{root}/pages/{part}")
    if not parts:
        return spark.createDataFrame([], _ROWS), spark.createDataFrame([], _PAGES)
    read = lambda schema, kind: spark.read.schema(schema).parquet(*[f"{root}/{kind}/{part}" for part in parts])
    return read(_ROWS, "rows"), read(_PAGES, "pages")


def totals_at(rows: DataFrame, pages: DataFrame, ids: DataFrame) -> DataFrame:
    """The feed's running status totals at each of ``ids`` (at), whether or not a row has that id."""
    asked = ids.select("at").distinct().withColumn("page", _page("at"))
    nothing = [F.lit(0).cast("long").alias(c) for c in _COUNTS]
    near = rows.join(asked.select("page").distinct(), "page", "left_semi")
    events = near.select("page", F.col("request_id").alias("at"), F.lit(False).alias("asked"), *_COUNTS).unionByName(
        asked.select("page", "at", F.lit(True).alias("asked"), *nothing)
    )
    so_far = Window.partitionBy("page").orderBy("at", "asked").rowsBetween(Window.unboundedPreceding, 0)
    inside = events.select("page", "at", "asked", *[F.sum(c).over(so_far).alias(c) for c in _COUNTS]).where("asked")
    sums = pages.unionByName(asked.select("page", *nothing).distinct()).groupBy("page").agg(*[F.sum(c).alias(c) for c in _COUNTS])
    earlier = Window.orderBy("page").rowsBetween(Window.unboundedPreceding, -1)  # one row a page
    before = sums.select("page", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"before_{c}") for c in _COUNTS])
    return inside.join(before, "page").select("at", *[(F.col(c) + F.col(f"before_{c}")).alias(c) for c in _COUNTS])


def answer_counts(answers: DataFrame, rows: DataFrame, pages: DataFrame) -> DataFrame:
    """What ``answers`` (reader, after_id, upto_id) bring each of their readers, a column for each status.

    An answer without an upper end, or with one that isn't above its lower end, brings nothing.
    """
    full = F.col("upto_id").isNotNull() & (F.col("after_id").isNull() | (F.col("after_id") < F.col("upto_id")))
    end = lambda name, times: F.struct(F.col(name).alias("at"), F.lit(times).alias("times"))
    ends = answers.where(full).select("reader", F.inline(F.array(end("upto_id", 1), end("after_id", -1)))).where("at IS NOT NULL")
    ends = ends.groupBy("reader", "at").agg(F.sum("times").alias("times")).where("times != 0")
    brought = ends.join(totals_at(rows, pages, ends), "at").groupBy("reader").agg(
        *[F.sum(F.col("times") * F.col(c)).alias(c) for c in _COUNTS]
    )
    return answers.select("reader").distinct().join(brought, "reader", "left").fillna(0)


def _counts_table(spark: SparkSession, root: str) -> ChangelogTable:
    return ChangelogTable(spark, f"{root}/counts", ["reader"])


def start_reader_counts(answers: DataFrame, feed_root: str, root: str, once: bool = False,
                        interval: str | None = "5 seconds") -> StreamingQuery:
    """Keep every reader's counts current from a stream of the feed's answers.

    Runs until stopped, or with ``once`` until the answers at hand are counted.
    Started again with the same ``root``, it goes on where it stopped, and no
    answer is counted twice. ``read_reader_counts`` reads the counts meanwhile.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        table = _counts_table(spark, root)
        if batch_id in table.committed(after=batch_id - 1):
            return  # counted before a stop
        new = answer_counts(batch, *_index_feed(spark, feed_root, f"{root}/index"))
        old = table.read()
        if old is not None:
            old = old.select("reader", *[F.col(c).alias(f"old_{c}") for c in _COUNTS])
            sums = [(F.col(c) + F.coalesce(f"old_{c}", F.lit(0))).alias(c) for c in _COUNTS]
            new = new.join(old, "reader", "left").select("reader", *sums)
        table.write_batch(new, batch_id)
        if (batch_id + 1) % COMPACT_EVERY == 0:
            table.compact()

    return microbatch_dispatch(answers, handle, f"{root}/checkpoint", once=once, interval=interval)


def read_reader_counts(spark: SparkSession, root: str) -> DataFrame:
    """The current counts: one row (reader, status, n) for each reader and known status."""
    table = _counts_table(spark, root).read()
    if table is None:
        return spark.createDataFrame([], "reader string, status string, n long")
    pairs = F.array(*[F.struct(F.lit(s).alias("status"), F.col(c).alias("n")) for s, c in zip(schemas.STATUS_DOMAIN, _COUNTS)])
    return table.select("reader", F.inline(pairs))
