"""General dataflow operators: per-row maps, filters, keys, flattening, grouping,
de-duplication, sorting and bag/set algebra.

Each operator is a ``DataFrame → DataFrame`` function over named columns made of
built-in expressions, so Catalyst can prune, push down and fuse them.  Where an
operator gathers values into a list, the values are first counted per distinct
value (a partial aggregate that collapses hot keys before the shuffle) and the
list is rebuilt from ``(value, count)`` pairs, so the shuffle moves at most one
row per distinct value and task instead of every element.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

LONG_MAX = 9223372036854775807


def checked_multiply(col: Column, factor: int) -> Column:
    """``col * factor`` as bigint that raises on overflow, whatever the ANSI setting."""
    if factor == 0:
        return F.lit(0).cast("bigint")
    bound = LONG_MAX // abs(factor)
    value = col.cast("bigint")
    return F.when(
        (value > F.lit(bound)) | (value < F.lit(-bound)),
        F.raise_error(F.concat(F.lit(f"bigint overflow multiplying by {factor}: "), value.cast("string"))),
    ).otherwise(value * F.lit(factor).cast("bigint"))


def project_map(df: DataFrame, keep: tuple[str, ...], source: str, factor: int, name: str) -> DataFrame:
    """``keep`` columns plus ``name = source * factor``; an overflow is an error."""
    return df.select(*keep, checked_multiply(F.col(source), factor).alias(name))


def project_columns(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Only the named columns, values unchanged."""
    return df.select(*columns)


def filter_rows(df: DataFrame, condition: Column) -> DataFrame:
    """Rows for which ``condition`` is true (null counts as false)."""
    return df.where(condition)


def key_by(df: DataFrame, keys: tuple[str, ...], value: Column | None = None) -> DataFrame:
    """``key`` = struct of the ``keys`` columns, paired with ``value`` (default int 1); no aggregation."""
    if value is None:
        value = F.lit(1).cast("int")
    return df.select(F.struct(*keys).alias("key"), value.alias("value"))


def flatten(df: DataFrame, keep: tuple[str, ...], array_col: str) -> DataFrame:
    """One row per array element with its 1-based ``pos``; empty or null arrays give none.

    A null element still gives a row, with a null ``value``.
    """
    return df.select(*keep, F.posexplode(array_col).alias("pos", "value")).select(
        *keep, (F.col("pos") + 1).cast("int").alias("pos"), "value"
    )


def array_max_rows(df: DataFrame, keep: tuple[str, ...], array_col: str, name: str = "max_value") -> DataFrame:
    """Largest non-null element of each array; null for empty, all-null or null arrays."""
    return df.select(*keep, F.array_max(array_col).alias(name))


def partition_tag(df: DataFrame, keep: tuple[str, ...], name: str = "part_index") -> DataFrame:
    """``keep`` columns with the 0-based index of the partition holding each row."""
    return df.select(*keep, F.spark_partition_id().alias(name))


def map_partitions(
    df: DataFrame,
    fn: Callable[[int, Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: T.StructType | str,
) -> DataFrame:
    """Run ``fn(partition_index, batches)`` over each partition's Arrow batches.

    This is the escape hatch for logic that built-in expressions cannot state.
    Rows cross into Python as Arrow record batches, never one by one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        ctx = TaskContext.get()
        index = ctx.partitionId() if ctx is not None else 0
        yield from fn(index, batches)

    return df.mapInArrow(run, schema)


def list_sums(index: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per-partition function for :func:`map_partitions`: ``(list_id, total)`` per row.

    ``total`` is the bigint sum of the non-null elements of ``vals``: 0 for an
    empty or all-null list, null for a null list.  The partition index is
    accepted but does not change the result.
    """
    import numpy as np
    import pyarrow.compute as pc

    for batch in batches:
        vals = batch.column(batch.schema.get_field_index("vals"))
        ids = batch.column(batch.schema.get_field_index("list_id"))
        if isinstance(vals, pa.ChunkedArray):
            vals = vals.combine_chunks()
        n = len(vals)
        offsets = vals.offsets.to_numpy(zero_copy_only=False).astype(np.int64)
        child = vals.values.slice(int(offsets[0]), int(offsets[-1] - offsets[0]))
        flat = pc.fill_null(child, 0).cast(pa.int64()).to_numpy(zero_copy_only=False)
        starts = offsets[:-1] - offsets[0]
        lengths = np.diff(offsets)
        sums = np.zeros(n, dtype=np.int64)
        nonempty = lengths > 0
        if flat.size:
            sums[nonempty] = np.add.reduceat(flat, starts[nonempty])
        total = pa.array(sums, type=pa.int64(), mask=vals.is_null().to_numpy(zero_copy_only=False))
        yield pa.RecordBatch.from_arrays([ids, total], names=["list_id", "total"])


def parity_key(col: Column) -> Column:
    """``'1'`` when the truncated remainder by 2 is 1, else ``'0'`` (negative odds go to ``'0'``)."""
    return F.when(col % 2 == 1, F.lit("1")).otherwise(F.lit("0"))


def gather_sorted(df: DataFrame, keys: tuple[str, ...], value: str, name: str) -> DataFrame:
    """One row per ``keys`` group with all its non-null ``value`` s in a sorted array, duplicates kept.

    Values are counted per (group, value) first, so the shuffle and the list
    build see one row per distinct value rather than one per occurrence; the
    array is then expanded from the sorted ``(value, count)`` pairs.
    """
    counted = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
    pairs = F.array_sort(F.collect_list(F.struct(F.col(value).alias("v"), F.col("_n").alias("n"))))
    expanded = F.flatten(F.transform(pairs, lambda p: F.array_repeat(p["v"], p["n"].cast("int"))))
    return counted.groupBy(*keys).agg(expanded.alias(name))


def group_by_expr(df: DataFrame, key: Column, key_name: str, value: str, name: str) -> DataFrame:
    """Gather ``value`` under a computed ``key``, sorted, duplicates kept."""
    return gather_sorted(df.select(key.alias(key_name), value), (key_name,), value, name)


def reduce_by_key(df: DataFrame, keys: tuple[str, ...], value: Column, name: str) -> DataFrame:
    """Sum ``value`` per key as bigint, partial then final aggregate."""
    return df.groupBy(*keys).agg(F.sum(value).cast("bigint").alias(name))


def count_by_key(df: DataFrame, keys: tuple[str, ...], name: str = "n") -> DataFrame:
    """Frequency of each key, ordered by the key rather than by the count."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name)).orderBy(*keys)


def distinct_rows(df: DataFrame) -> DataFrame:
    """One row per distinct row; nulls compare equal."""
    return df.distinct()


def sort_by(df: DataFrame, *order: Column | str) -> DataFrame:
    """Global sort (range-partitioned, so no single task sees every row)."""
    return df.orderBy(*order)


def union_all(left: DataFrame, right: DataFrame) -> DataFrame:
    """Bag union by column name: duplicates kept."""
    return left.unionByName(right)


def _null_safe_on(left: DataFrame, right: DataFrame) -> Column:
    cond = None
    for name in left.columns:
        c = left[name].eqNullSafe(right[name])
        cond = c if cond is None else cond & c
    return cond


def subtract(left: DataFrame, right: DataFrame) -> DataFrame:
    """Rows of ``left`` whose value does not occur in ``right`` at all, duplicates of survivors kept.

    This is neither ``EXCEPT`` (which removes duplicates) nor ``EXCEPT ALL``
    (which removes one copy per match).  Nulls match nulls.  ``right`` is made
    distinct first, which shrinks it before the anti join; a hot value on the
    left is split by adaptive skew-join handling.
    """
    right_keys = right.distinct()
    return left.join(right_keys, _null_safe_on(left, right_keys), "left_anti")


def intersect(left: DataFrame, right: DataFrame) -> DataFrame:
    """Distinct rows present on both sides; nulls match nulls.

    Both sides are de-duplicated before the semi join so hot values are
    collapsed map-side instead of landing in one join task.
    """
    left_keys = left.distinct()
    right_keys = right.distinct()
    return left_keys.join(right_keys, _null_safe_on(left_keys, right_keys), "left_semi")
