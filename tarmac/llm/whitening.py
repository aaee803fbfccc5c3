"""Whitened embeddings: projected on their principal components, each with variance 1.

Centred rows become a distributed matrix of blocks. Multiplied by its own
transpose it gives the scatter of all rows, a small matrix whose eigenvectors
are found on the driver; multiplied by those, it gives every row's components.
Entries are first rounded to a grid of whole numbers, so that sums over all
rows are exact, however many there are.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.session import stored

#: Steps of the grid in one unit, and the grid's number for 0.
STEPS, ZERO = 64, 1_000_000
COMPONENTS = 32
#: Rows in one block of a distributed matrix.
BLOCK_ROWS = 4096
#: A component whose share of the variance is smaller holds rounding errors only.
FLAT = 1e-12


class Grid(NamedTuple):
    """The rows that are fitted, and their sums."""

    #: index (0, 1, ...), vec_id and x, whole numbers, in the shared folder.
    rows: DataFrame
    n: int
    sums: np.ndarray


def on_grid(embeddings: DataFrame) -> Grid:
    """Round ``embeddings`` (vec_id, embedding) to the grid and number the rows.

    Leaves out vectors that are null or hold null or non-finite entries, and
    those whose length isn't the most frequent one (of equally frequent ones,
    the greatest).
    """
    finite = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf")))
    x = F.transform("embedding", lambda c: F.floor(c.cast("double") * STEPS).cast("long") + ZERO)
    rows = stored(
        embeddings.where(F.col("embedding").isNotNull() & F.forall("embedding", finite))
        .select("vec_id", x.alias("x"), F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("at")),
        "grid-vectors",
    )
    longest = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    width = longest["size"] if longest else 0
    rows = rows.where(F.size("x") == width)
    sums = {r["i"]: r["s"] for r in rows.select(F.posexplode("x").alias("i", "v")).groupBy("i").agg(F.sum("v").alias("s")).collect()}
    # Rows are numbered within the task that wrote them; one row per task says where its numbers begin.
    tasks = rows.groupBy("part").agg(F.min("at").alias("low"), (F.max("at") - F.min("at") + 1).alias("room")).orderBy("part").toPandas()
    tasks["begin"] = tasks["room"].cumsum() - tasks["room"]
    begins = embeddings.sparkSession.createDataFrame(
        [(int(p), int(b - low)) for p, b, low in zip(tasks["part"], tasks["begin"], tasks["low"])], "part int, shift long"
    )
    rows = rows.join(F.broadcast(begins), "part").select((F.col("at") + F.col("shift")).alias("index"), "vec_id", "x")
    return Grid(rows, longest["count"] if longest else 0, np.array([sums[i] for i in range(width)], np.int64))


def _blocks(rows: DataFrame, width: int) -> BlockMatrix:
    """A distributed matrix from rows (index, values: array of doubles)."""
    vectors = rows.select("index", array_to_vector("values").alias("vector"))
    return IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(vectors, "vector"), 0, width).toBlockMatrix(BLOCK_ROWS, width)


def scatter(blocks: BlockMatrix) -> np.ndarray:
    """The matrix's transpose times itself, as a local array.

    The rows are cut into as many parts as there are shuffle partitions, whose
    products are then summed; in one part, a single task would hold all rows.
    """
    parts = int(SparkSession.active().conf.get("spark.sql.shuffle.partitions"))
    wrapper = blocks.transpose()._java_matrix_wrapper
    product = BlockMatrix(
        wrapper.call("multiply", blocks._java_matrix_wrapper._java_model, parts), blocks.colsPerBlock, blocks.colsPerBlock
    )
    return product.toLocalMatrix().toArray()


def components(covariance: np.ndarray, most: int = COMPONENTS) -> tuple[np.ndarray, np.ndarray]:
    """The greatest eigenvalues, falling, and a column for each that projects to variance 1."""
    values, vectors = np.linalg.eigh((covariance + covariance.T) / 2)
    order = np.argsort(-values)[:most]
    order = order[values[order] > FLAT * max(np.trace(covariance), 0)]
    return values[order], vectors[:, order] / np.sqrt(values[order])


def _literal(values: np.ndarray) -> Column:
    return F.array(*[F.lit(v.item()) for v in values])


def whiten(embeddings: DataFrame) -> DataFrame:
    """Whiten ``embeddings`` (vec_id, embedding: array of numbers), ignoring other columns.

    Returns for each row and component, at most ``COMPONENTS`` of them from the
    greatest variance down: vec_id, component (from 1), n (rows fitted),
    deviation (the squared distance from the mean, times n squared, on the
    grid), whitened, explained (the component's share of the variance) and
    identity_error (how far the covariance of the result is from the identity,
    one value for all). Rows left out by ``on_grid`` have no result, and
    directions without variance are no components; equal rows have equal
    results. An empty table gives an empty one.
    """
    grid = on_grid(embeddings)
    kind = embeddings.schema["vec_id"].dataType.simpleString()
    empty = f"vec_id {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    spark = embeddings.sparkSession
    if not grid.n:
        return spark.createDataFrame([], empty)
    n = F.lit(grid.n)
    off = F.zip_with("x", _literal(grid.sums), lambda x, s: n * x - s)
    rows = grid.rows.withColumn("off", off)
    centred = _blocks(rows.select("index", F.transform("off", lambda d: d / n).alias("values")), len(grid.sums))
    covariance = scatter(centred) / grid.n
    variances, turn = components(covariance)
    if not len(variances):
        return spark.createDataFrame([], empty)
    weights = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(turn)], "index long, values array<double>")
    weights = IndexedRowMatrix(
        MLUtils.convertVectorColumnsFromML(weights.select("index", array_to_vector("values").alias("vector")), "vector")
    ).toBlockMatrix(len(grid.sums), len(variances))
    projected = centred.multiply(weights).toIndexedRowMatrix()
    projected = callMLlibFunc("getIndexedRows", projected._java_matrix_wrapper._java_model)
    projected = stored(projected.select("index", vector_to_array("vector").alias("values")), "whitened")
    again = scatter(_blocks(projected, len(variances))) / grid.n
    error = float(np.abs(again - np.eye(len(variances))).max())
    deviation = F.aggregate("off", F.lit(0).cast("long"), lambda total, d: total + d * d)
    explained = _literal(variances / np.trace(covariance))
    return (
        rows.select("index", "vec_id", deviation.alias("deviation"))
        .join(projected, "index")
        .select("vec_id", "deviation", F.posexplode(F.arrays_zip("values", explained.alias("explained"))).alias("i", "of"))
        .select(
            "vec_id", (F.col("i") + 1).alias("component"), n.cast("long").alias("n"), "deviation",
            F.col("of.values").alias("whitened"), F.col("of.explained").alias("explained"), F.lit(error).alias("identity_error"),
        )
    )


def run_whitening(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whiten all embeddings."""
    return whiten(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
