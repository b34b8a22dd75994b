"""Measures over the points-game steal table.

Every column of the table is text, as the database export gives it: account
numbers keep their leading zeros and the steal time is 17 digits
``yyyyMMddHHmmssSSS`` without a zone.  Sums read ``f_bestolennum`` with
:func:`actionlake.functions.numbers.count_or_zero`.  The thief column is skewed;
every measure here is a partial-then-final aggregate, which collapses a hot
thief in each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from actionlake.functions.numbers import count_or_zero


def steal_day(stealtime: Column) -> Column:
    """``yyyy-MM-dd`` from the first eight digits of a 17-digit steal time, taken as written."""
    return F.concat_ws("-", F.substring(stealtime, 1, 4), F.substring(stealtime, 5, 2), F.substring(stealtime, 7, 2))


def beans_by_thief(steals: DataFrame) -> DataFrame:
    """``(f_thief, beans, steals)``: beans taken and number of steals per thief."""
    return steals.groupBy("f_thief").agg(
        F.sum(count_or_zero(F.col("f_bestolennum"))).cast("bigint").alias("beans"),
        F.count(F.lit(1)).alias("steals"),
    )


def steal_pair_counts(steals: DataFrame) -> DataFrame:
    """``(f_thief, f_bestolen, n)``: steals per (thief, victim) pair."""
    return steals.groupBy("f_thief", "f_bestolen").agg(F.count(F.lit(1)).alias("n"))


def steal_daily_beans(steals: DataFrame) -> DataFrame:
    """``(day, steals, beans)`` per calendar day of the steal time."""
    return steals.groupBy(steal_day(F.col("f_stealtime")).alias("day")).agg(
        F.count(F.lit(1)).alias("steals"),
        F.sum(count_or_zero(F.col("f_bestolennum"))).cast("bigint").alias("beans"),
    )
