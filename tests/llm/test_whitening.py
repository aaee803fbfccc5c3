import numpy as np
import pytest

from tarmac.llm.whitening import STEPS, ZERO, whiten

SCHEMA = "vec_id long, embedding array<float>, component string"


def test_whitening_equals_numpy(spark):
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(500, 40)) * np.linspace(1, 3, 40)).astype(np.float32)
    vectors[100:250] = vectors[100]  # copies
    odd = [(-1, None, "x"), (-2, [None] * 40, "x"), (-3, [float("nan")] * 40, "x"), (-4, [float("inf")] + [0.0] * 39, "x"), (-5, [1.0], "x"), (-6, [], "x")]
    table = spark.createDataFrame([(i, v.tolist(), "x") for i, v in enumerate(vectors)] + odd, SCHEMA).repartition(5)
    out = whiten(table).toPandas()
    x = np.floor(vectors.astype(float) * STEPS).astype(np.int64) + ZERO
    n, off = len(x), len(x) * x - x.sum(0)
    values, turn = np.linalg.eigh((off / n).T @ (off / n) / n)
    values, turn = values[::-1][:32], turn[:, ::-1][:, :32]
    got = out.pivot(index="vec_id", columns="component", values="whitened")
    assert got.index.tolist() == list(range(n)) and got.columns.tolist() == list(range(1, 33))
    want = off / n @ turn / np.sqrt(values)
    want *= np.sign((want * got.to_numpy()).sum(0))
    assert np.abs(want - got.to_numpy()).max() < 1e-9
    assert (out.groupby("vec_id")["deviation"].first().to_numpy() == (off**2).sum(1)).all()
    assert out.groupby("component")["explained"].first().to_numpy() == pytest.approx(values / np.trace((off / n).T @ (off / n) / n))
    assert set(out["n"]) == {n} and out["identity_error"].max() < 1e-9


def test_tables_without_variance(spark):
    assert whiten(spark.createDataFrame([], SCHEMA)).collect() == []
    assert whiten(spark.createDataFrame([(1, [1.0, 2.0], None), (2, [1.0, 2.0], None)], SCHEMA)).collect() == []
    flat = whiten(spark.createDataFrame([(1, [1.0, 2.0], None), (2, [3.0, 2.0], None), (None, None, None)], SCHEMA)).collect()
    assert [(r["component"], abs(round(r["whitened"], 9))) for r in flat] == [(1, 1.0)] * 2
