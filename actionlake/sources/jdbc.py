"""Parallel reads of a relational table over JDBC.

A single JDBC read is one task on one connection.  To spread a large table over
the cluster the read is split into ranges, each a ``WHERE`` clause run by its own
task.  Numeric keys use Spark's ``partitionColumn`` / bounds; text keys (such as
hex ids) use explicit predicates whose ranges cover every value, null included,
exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _quote(value: str) -> str:
    return "'" + value.replace("'", "''") + "'"


def range_predicates(column: str, boundaries: list[str]) -> list[str]:
    """``WHERE`` clauses splitting ``column`` at sorted text ``boundaries``.

    The clauses are disjoint and together cover every row: below the first
    boundary, each half-open range, at or above the last boundary, and null.
    """
    bounds = sorted(set(boundaries))
    if not bounds:
        return [f"{column} IS NOT NULL", f"{column} IS NULL"]
    preds = [f"{column} < {_quote(bounds[0])}"]
    for lo, hi in zip(bounds, bounds[1:]):
        preds.append(f"{column} >= {_quote(lo)} AND {column} < {_quote(hi)}")
    preds.append(f"{column} >= {_quote(bounds[-1])}")
    preds.append(f"{column} IS NULL")
    return preds


def hex_prefix_boundaries(digits: int = 1) -> list[str]:
    """Boundaries that split lower-case hex ids into ``16 ** digits`` ranges by prefix."""
    n = 16**digits
    return [format(i, f"0{digits}x") for i in range(1, n)]


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    user: str | None = None,
    password: str | None = None,
    predicates: list[str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    fetch_size: int = 10_000,
    driver: str | None = None,
) -> DataFrame:
    """Read ``table`` in parallel: one task per predicate, or per numeric key range."""
    props = {"fetchsize": str(fetch_size)}
    if user is not None:
        props["user"] = user
    if password is not None:
        props["password"] = password
    if driver is not None:
        props["driver"] = driver
    if predicates:
        return spark.read.jdbc(url, table, predicates=predicates, properties=props)
    if partition_column is not None:
        return spark.read.jdbc(
            url,
            table,
            column=partition_column,
            lowerBound=lower_bound,
            upperBound=upper_bound,
            numPartitions=num_partitions,
            properties=props,
        )
    return spark.read.jdbc(url, table, properties=props)
