"""A keyed table kept current by micro-batch updates, without a table format.

Each micro-batch of an update-mode query writes only the rows it changed, to
its own folder ``batch=<id>`` (overwritten if the batch is replayed, so a
replay neither loses nor repeats rows). Reading merges on the fly: for every
key, the row from the newest committed batch. A write therefore costs the size
of the batch, not of the table, and a hot key adds at most one row per batch.

Compaction writes the merged table as a base ``base=<id>`` (aside, then an
atomic rename); reads then take the newest base plus the batches after it, so
read cost stays bounded however long the stream runs. A complete-mode query's
newest batch folder is the whole table by itself.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.session import hadoop_fs, list_dirs, path_exists

BATCH = "batch="
BASE = "base="


class ChangelogTable:
    def __init__(self, spark: SparkSession, root: str, keys: list[str]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = keys

    def _listed(self, prefix: str) -> list[int]:
        return sorted(int(n[len(prefix):]) for n in list_dirs(self.spark, self.root) if n.startswith(prefix))

    def _done(self, prefix: str, i: int) -> bool:
        return path_exists(self.spark, f"{self.root}/{prefix}{i}/_SUCCESS")

    def _latest_base(self) -> int | None:
        """The newest completely written base, checking from the newest down."""
        for i in reversed(self._listed(BASE)):
            if self._done(BASE, i):
                return i
        return None

    def committed(self, after: int | None = None) -> list[int]:
        """Completely written batch ids (Spark's ``_SUCCESS`` marker), newer than ``after``.

        Only folders past ``after`` are checked, so the cost follows the batches
        since the last compaction, not the life of the stream.
        """
        return [i for i in self._listed(BATCH) if (after is None or i > after) and self._done(BATCH, i)]

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.root}/{BATCH}{batch_id}")

    def _merge(self, rows: DataFrame) -> DataFrame:
        values = [c for c in rows.columns if c not in self.keys and c != "batch"]
        latest = F.max_by(F.struct(*values), F.col("batch")).alias("__row")
        return rows.groupBy(*self.keys).agg(latest).select(*self.keys, *[F.col(f"__row.{c}") for c in values])

    def read(self, schema=None) -> DataFrame | None:
        """The current table: per key, the row of the newest committed batch."""
        base = self._latest_base()
        ids = self.committed(after=base)
        cols = schema.fieldNames() if schema is not None else None
        if len(ids) + (base is not None) == 1:
            # One folder already holds one row per key: nothing to merge.
            only = f"{self.root}/{BASE}{base}" if base is not None else f"{self.root}/{BATCH}{ids[0]}"
            single = self.spark.read.parquet(only)
            return single.select(*(cols or single.columns))
        parts = []
        if base is not None:
            parts.append(self.spark.read.parquet(f"{self.root}/{BASE}{base}").withColumn("batch", F.lit(base)))
        if ids:
            log = self.spark.read.option("basePath", self.root).parquet(*[f"{self.root}/{BATCH}{i}" for i in ids])
            parts.append(log.withColumn("batch", F.col("batch").cast("long")))
        if not parts:
            return None
        rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1].select(*parts[0].columns))
        merged = self._merge(rows.withColumn("batch", F.col("batch").cast("long")))
        return merged.select(*(cols or [c for c in rows.columns if c != "batch"]))

    def compact(self) -> None:
        """Write the merged table as a new base at the newest committed batch."""
        base = self._latest_base()
        ids = self.committed(after=base)
        if not ids:
            return
        current = self.read()
        aside = f"{self.root}/_compacting-{uuid.uuid4().hex[:8]}"
        current.write.parquet(aside)
        fs, src = hadoop_fs(self.spark, aside)
        _, dst = hadoop_fs(self.spark, f"{self.root}/{BASE}{ids[-1]}")
        if not fs.rename(src, dst):
            raise RuntimeError(f"could not publish compacted base at batch {ids[-1]}")

    def read_snapshot(self) -> DataFrame | None:
        """The newest committed batch alone (for complete-mode output)."""
        for i in reversed(self._listed(BATCH)):
            if self._done(BATCH, i):
                return self.spark.read.parquet(f"{self.root}/{BATCH}{i}")
        return None


def changelog_batches(table: ChangelogTable, transform=None, compact_every: int | None = None):
    """A ``foreachBatch`` handler appending each batch's changed rows (one write).

    With ``compact_every``, the table is compacted after every that many batches.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        table.write_batch(transform(batch) if transform else batch, batch_id)
        if compact_every and (batch_id + 1) % compact_every == 0:
            table.compact()

    return handle
