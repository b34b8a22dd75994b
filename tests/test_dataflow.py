import collections

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from actionlake.operators import dataflow as flow

# Signs, repeats and the ends of the integer range.
L = [-7, 0, 0, 13, 2147483647, -2147483648, 13, 42]
R = [13, -7, 99]


def ints(spark, values, name="value"):
    return spark.createDataFrame([(v,) for v in values], f"{name} int")


def bag(df, col="value"):
    return collections.Counter(r[col] for r in df.collect())


def test_project_map_filter_and_distinct(spark):
    df = ints(spark, L)
    small = [v for v in L if abs(v) < 100]
    assert bag(flow.project_map(ints(spark, small), (), "value", 10, "value")) == collections.Counter(v * 10 for v in small)
    assert bag(flow.filter_rows(df, F.col("value") > 10)) == collections.Counter([13, 13, 42, 2147483647])
    assert sorted(r.value for r in flow.distinct_rows(df).collect()) == sorted(set(L))
    assert [r.value for r in flow.sort_by(df, "value").collect()] == sorted(L)


def test_project_map_overflow_is_an_error(spark):
    df = spark.createDataFrame([(2**62,)], "value long")
    with pytest.raises(Exception, match="overflow"):
        flow.project_map(df, (), "value", 10, "x").collect()


def test_key_by_pairs_composite_key_with_one(spark):
    df = spark.createDataFrame([("north", None), ("south", "a"), ("south", "a")], "prov string, city string")
    rows = flow.key_by(df, ("prov", "city")).collect()
    assert collections.Counter((r.key.prov, r.key.city, r.value) for r in rows) == {("north", None, 1): 1, ("south", "a", 1): 2}


def test_flatten_and_array_max(spark):
    df = spark.createDataFrame(
        [(1, [1, 2, 3]), (2, [4, None, 6]), (3, []), (4, None), (5, [None])], "list_id long, vals array<int>"
    )
    flat = sorted(tuple(r) for r in flow.flatten(df, ("list_id",), "vals").collect())
    assert flat == [(1, 1, 1), (1, 2, 2), (1, 3, 3), (2, 1, 4), (2, 2, None), (2, 3, 6), (5, 1, None)]
    mx = {r.list_id: r.max_value for r in flow.array_max_rows(df, ("list_id",), "vals").collect()}
    assert mx == {1: 3, 2: 6, 3: None, 4: None, 5: None}


def test_partition_tag_indexes_are_in_range(spark):
    df = ints(spark, [1, 2, 3, 4]).repartition(3)
    rows = flow.partition_tag(df, ("value",)).collect()
    assert sorted(r.value for r in rows) == [1, 2, 3, 4]
    assert all(0 <= r.part_index < df.rdd.getNumPartitions() for r in rows)


def test_map_partitions_ignores_partitioning(spark):
    data = [(1, [1, 2]), (2, []), (3, None), (4, [None, None]), (5, [2147483647, 2147483647]), (6, [-3, None, 4])]
    df = spark.createDataFrame(data, "list_id long, vals array<int>")
    expected = {1: 3, 2: 0, 3: None, 4: 0, 5: 2 * 2147483647, 6: 1}
    for parts in (1, 3, 6):
        out = flow.map_partitions(df.repartition(parts), flow.list_sums, "list_id bigint, total bigint")
        assert {r.list_id: r.total for r in out.collect()} == expected


def test_group_by_parity_keeps_duplicates_and_negative_odds_in_zero(spark):
    df = ints(spark, [8, -3, 5, None, 5, 0, -4])
    got = {r.parity: r.vals for r in flow.group_by_expr(df, flow.parity_key(F.col("value")), "parity", "value", "vals").collect()}
    assert got == {"1": [5, 5], "0": [-4, -3, 0, 8]}


def test_gather_sorted_matches_collect(spark):
    rows = [("a", 3), ("a", 1), ("a", 3), ("b", 2), ("b", None)]
    df = spark.createDataFrame(rows, "k string, v long")
    got = {r.k: r.vs for r in flow.gather_sorted(df, ("k",), "v", "vs").collect()}
    assert got == {"a": [1, 3, 3], "b": [2]}


def test_reduce_and_count_by_key(spark):
    df = spark.createDataFrame([("x", 5), ("y", -2), ("x", None), ("x", -1), (None, 4)], "k string, v int")
    assert {r.k: r.s for r in flow.reduce_by_key(df, ("k",), F.col("v"), "s").collect()} == {"x": 4, "y": -2, None: 4}
    letters = spark.createDataFrame([(c,) for c in "zebra zoo"], "k string")
    assert [tuple(r) for r in flow.count_by_key(letters, ("k",)).collect()] == [
        (" ", 1), ("a", 1), ("b", 1), ("e", 1), ("o", 2), ("r", 1), ("z", 2)
    ]


def test_set_operations_on_inline_lists(spark):
    left, right = ints(spark, L), ints(spark, R)
    assert bag(flow.union_all(left, right)) == collections.Counter(L + R)
    assert bag(flow.subtract(left, right)) == collections.Counter([0, 0, 2147483647, -2147483648, 42])
    assert bag(flow.intersect(left, right)) == collections.Counter([-7, 13])


def test_subtract_removes_every_copy_and_matches_nulls(spark):
    left = ints(spark, [4, 4, 9, 9, -5, None])
    right = ints(spark, [9, 3, None])
    assert bag(flow.subtract(left, right)) == collections.Counter([4, 4, -5])
    assert bag(flow.intersect(left, right)) == collections.Counter([9, None])


@settings(max_examples=20, deadline=None)
@given(
    st.lists(st.one_of(st.none(), st.integers(-3, 3)), max_size=12),
    st.lists(st.one_of(st.none(), st.integers(-3, 3)), max_size=8),
)
def test_set_operations_match_python_model(spark, a, b):
    left, right = ints(spark, a), ints(spark, b)
    assert bag(flow.subtract(left, right)) == collections.Counter(x for x in a if x not in b)
    assert bag(flow.intersect(left, right)) == collections.Counter(set(a) & set(b))
    assert bag(flow.union_all(left, right)) == collections.Counter(a + b)
