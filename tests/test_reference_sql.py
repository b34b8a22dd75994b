"""Each job against its reference SQL, run by DuckDB over the same tables at sf0.01."""

import collections
import os

import duckdb
import pytest

from actionlake.plans import dataflow, text

ORDERED = {"sort_by", "keyword_counts"}


def norm(v):
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return float(f"{v:.12g}") if isinstance(v, float) else v


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    for f in os.listdir(sf001):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{sf001}/{f}')")
    return con


def test_key_by_pairs_every_row(spark, duck, sf001):
    got = collections.Counter((r.key.city_id, r.key.page_id, r.value) for r in dataflow.key_by(spark, sf001).collect())
    ref = collections.Counter((c, p, 1) for c, p in duck.execute("SELECT city_id, page_id FROM visit_action").fetchall())
    assert got == ref


def test_partition_tag_covers_every_row_once(spark, sf001):
    rows = dataflow.partition_tag(spark, sf001).collect()
    n = spark.read.parquet(f"{sf001}/num_lists.parquet").rdd.getNumPartitions()
    ids = [r.list_id for r in rows]
    assert len(ids) == len(set(ids)) == spark.read.parquet(f"{sf001}/num_lists.parquet").count()
    assert all(0 <= r.part_index < n for r in rows)
