"""General dataflow jobs over the action log, the integer lists and the steal table.

Each job takes a Spark session and the folder holding the input tables and
returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from actionlake.operators import dataflow as flow
from actionlake.operators import steals as st
from actionlake.schemas import ACTION_FIELDS, STEAL_COLUMNS
from actionlake.sources.files import read_table


def _visit(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "visit_action")


def _lists(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "num_lists")


def _steals(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "bean_steals")


# ---------------------------------------------------------------- per-row work


def project_map(spark: SparkSession, folder: str) -> DataFrame:
    """Each action's page id times ten; overflow is an error."""
    return flow.project_map(_visit(spark, folder), ("user_id", "session_id", "action_time"), "page_id", 10, "page_x10")


PROJECT_MAP_SQL = "SELECT user_id, session_id, action_time, page_id * 10 AS page_x10 FROM visit_action"


def project_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Only date, user, session and page of each action."""
    return flow.project_columns(_visit(spark, folder), ("date", "user_id", "session_id", "page_id"))


PROJECT_COLUMNS_SQL = "SELECT date, user_id, session_id, page_id FROM visit_action"


def filter_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Actions on pages above ten (strict)."""
    return flow.filter_rows(_visit(spark, folder), F.col("page_id") > 10).select(*ACTION_FIELDS)


FILTER_ROWS_SQL = "SELECT * FROM visit_action WHERE page_id > 10"


def key_by(spark: SparkSession, folder: str) -> DataFrame:
    """``(struct(city_id, page_id), 1)`` per action, not aggregated."""
    return flow.key_by(_visit(spark, folder), ("city_id", "page_id"))


def flatten(spark: SparkSession, folder: str) -> DataFrame:
    """One row per list element with its 1-based position."""
    return flow.flatten(_lists(spark, folder), ("list_id",), "vals")


FLATTEN_SQL = """
SELECT list_id, CAST(pos AS INTEGER) AS pos, vals[pos] AS value
FROM (SELECT list_id, vals, unnest(generate_series(1, len(vals))) AS pos FROM num_lists WHERE len(vals) > 0)"""


def array_max_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Largest non-null element of each list."""
    return flow.array_max_rows(_lists(spark, folder), ("list_id",), "vals")


ARRAY_MAX_ROWS_SQL = "SELECT list_id, list_max(vals) AS max_value FROM num_lists"


def partition_tag(spark: SparkSession, folder: str) -> DataFrame:
    """Each list id with the index of the partition that holds it."""
    return flow.partition_tag(_lists(spark, folder), ("list_id",))


def map_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """Per-list sums computed by a per-partition Arrow function."""
    lists = _lists(spark, folder).select("list_id", "vals")
    return flow.map_partitions(lists, flow.list_sums, "list_id bigint, total bigint")


MAP_PARTITIONS_SQL = """
SELECT list_id, CASE WHEN vals IS NULL THEN NULL ELSE CAST(coalesce(list_sum(vals), 0) AS BIGINT) END AS total
FROM num_lists"""


def group_by_expr(spark: SparkSession, folder: str) -> DataFrame:
    """All list elements gathered under their parity, sorted."""
    elements = _lists(spark, folder).select(F.explode("vals").alias("value"))
    return flow.group_by_expr(elements, flow.parity_key(F.col("value")), "parity", "value", "vals")


GROUP_BY_EXPR_SQL = """
SELECT CASE WHEN v % 2 = 1 THEN '1' ELSE '0' END AS parity, list_sort(list(v)) AS vals
FROM (SELECT unnest(vals) AS v FROM num_lists) WHERE v IS NOT NULL GROUP BY 1"""


# ---------------------------------------------------------------- grouping


def session_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Each session's page ids, sorted, duplicates kept."""
    return flow.gather_sorted(_visit(spark, folder), ("session_id",), "page_id", "pages")


SESSION_PAGES_SQL = "SELECT session_id, list_sort(list(page_id)) AS pages FROM visit_action GROUP BY session_id"


def keyword_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per search keyword, ordered by keyword."""
    searches = _visit(spark, folder).where(F.col("search_keyword").isNotNull())
    return flow.count_by_key(searches, ("search_keyword",))


KEYWORD_COUNTS_SQL = """
SELECT search_keyword, count(*)::BIGINT AS n FROM visit_action WHERE search_keyword IS NOT NULL
GROUP BY search_keyword ORDER BY search_keyword COLLATE "C\""""


def distinct_rows(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct action row."""
    return flow.distinct_rows(_visit(spark, folder).select(*ACTION_FIELDS))


DISTINCT_ROWS_SQL = "SELECT DISTINCT * FROM visit_action"


def sort_by(spark: SparkSession, folder: str) -> DataFrame:
    """All steal records ordered by steal time, then id."""
    return flow.sort_by(_steals(spark, folder).select(*STEAL_COLUMNS), "f_stealtime", "f_id")


SORT_BY_SQL = "SELECT * FROM bean_steals ORDER BY f_stealtime, f_id"


# ---------------------------------------------------------------- bag and set algebra


def _clickers(spark: SparkSession, folder: str) -> DataFrame:
    return _visit(spark, folder).where(F.col("click_category_id") != -1).select("user_id")


def _payers(spark: SparkSession, folder: str) -> DataFrame:
    return _visit(spark, folder).where(F.col("pay_category_ids").isNotNull()).select("user_id")


_A = "SELECT user_id FROM visit_action WHERE click_category_id <> -1"
_B = "SELECT user_id FROM visit_action WHERE pay_category_ids IS NOT NULL"


def union_all(spark: SparkSession, folder: str) -> DataFrame:
    """Clicking users and paying users together, duplicates kept."""
    return flow.union_all(_clickers(spark, folder), _payers(spark, folder))


UNION_ALL_SQL = f"{_A} UNION ALL {_B}"


def subtract(spark: SparkSession, folder: str) -> DataFrame:
    """Clicking users that never paid, every copy kept."""
    return flow.subtract(_clickers(spark, folder), _payers(spark, folder))


SUBTRACT_SQL = f"SELECT a.user_id FROM ({_A}) a WHERE NOT EXISTS (SELECT 1 FROM ({_B}) b WHERE b.user_id IS NOT DISTINCT FROM a.user_id)"


def intersect(spark: SparkSession, folder: str) -> DataFrame:
    """Users who both clicked and paid, once each."""
    return flow.intersect(_clickers(spark, folder), _payers(spark, folder))


INTERSECT_SQL = f"{_A} INTERSECT {_B}"


# ---------------------------------------------------------------- steal table


def beans_by_thief(spark: SparkSession, folder: str) -> DataFrame:
    """Beans and steals per thief account."""
    return st.beans_by_thief(_steals(spark, folder))


_BEANS = "coalesce(CAST(nullif(f_bestolennum, '') AS BIGINT), 0)"

BEANS_BY_THIEF_SQL = f"""
SELECT f_thief, CAST(sum({_BEANS}) AS BIGINT) AS beans, count(*)::BIGINT AS steals FROM bean_steals GROUP BY f_thief"""


def steal_pair_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Steals per (thief, victim) pair."""
    return st.steal_pair_counts(_steals(spark, folder))


STEAL_PAIR_COUNTS_SQL = "SELECT f_thief, f_bestolen, count(*)::BIGINT AS n FROM bean_steals GROUP BY ALL"


def steal_daily_beans(spark: SparkSession, folder: str) -> DataFrame:
    """Steals and beans per calendar day of the steal time."""
    return st.steal_daily_beans(_steals(spark, folder))


STEAL_DAILY_BEANS_SQL = f"""
SELECT substr(f_stealtime, 1, 4) || '-' || substr(f_stealtime, 5, 2) || '-' || substr(f_stealtime, 7, 2) AS day,
  count(*)::BIGINT AS steals, CAST(sum({_BEANS}) AS BIGINT) AS beans FROM bean_steals GROUP BY 1"""
