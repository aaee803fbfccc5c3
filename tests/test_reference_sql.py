"""Every query with reference SQL returns the same rows as DuckDB over the same tables."""

import os

import pytest

import oracle
from tarmac.plans import bronze
from tarmac.plans import silver, traffic


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.fixture(scope="module")
def con(folder):
    return oracle.duckdb_over(folder)


def test_flagship_at_mid_scale(spark, mid_dir):
    con = oracle.duckdb_over(mid_dir)
    assert oracle.diff(silver.run_silver_flights(spark, mid_dir), con, silver.SILVER_FLIGHTS_SQL) is None


def test_reader_positions_across_blocks(spark, folder, con):
    positions = traffic.reader_positions(spark.read.parquet(os.path.join(folder, "feed_reads.parquet")), block=37)
    assert oracle.diff(positions, con, traffic.FEED_READER_POSITIONS_SQL) is None
