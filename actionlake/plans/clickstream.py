"""Click-stream jobs: category funnels and top categories from the action log.

Each job takes a Spark session and the folder that holds the input tables
(``<folder>/<table>.parquet``) and returns a DataFrame.  Jobs that store their
result write it under the session's shared work folder and return what they
wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from actionlake.operators import behaviour, keywords, pages, summaries, upkeep
from actionlake.operators import clickstream as cs
from actionlake.plans.sql_fragments import (
    VISIT_ACTION_CLASSIFIED,
    classified_sql,
    funnel_sql,
    java_split_sql,
    top3_sql,
)
from actionlake.schemas import CATEGORY_FUNNEL
from actionlake.session import work_dir
from actionlake.sources.action_log import TAB_DIALECT, parse_action_lines, reject_action_lines
from actionlake.sources.files import read_table, write_parquet


def _visit_actions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "visit_action")


def _action_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "action_lines")


# ---------------------------------------------------------------- typed action log


def classify_actions(spark: SparkSession, folder: str) -> DataFrame:
    """One row per (action row, category it names) with the action label."""
    return cs.classify_actions(_visit_actions(spark, folder), keep=("user_id", "session_id", "action_time")).select(
        "user_id", "session_id", "action_time", "action", "category_id"
    )


CLASSIFY_ACTIONS_SQL = f"""
WITH c AS ({VISIT_ACTION_CLASSIFIED})
SELECT user_id, session_id, action_time, action, unnest(ids) AS category_id FROM c WHERE action IS NOT NULL"""


def category_action_counts(spark: SparkSession, folder: str) -> DataFrame:
    """``(category_id, action, n)`` in one pass over the typed log."""
    return cs.category_action_counts(_visit_actions(spark, folder))


CATEGORY_ACTION_COUNTS_SQL = f"""
WITH c AS ({VISIT_ACTION_CLASSIFIED})
SELECT category_id, action, CAST(count(*) AS BIGINT) AS n
FROM (SELECT action, unnest(ids) AS category_id FROM c WHERE action IS NOT NULL) GROUP BY ALL"""


def top_categories(spark: SparkSession, folder: str) -> DataFrame:
    """The three best categories by clicks, then orders, then payments."""
    return cs.top_categories(cs.category_funnel(_visit_actions(spark, folder)), 3)


CATEGORY_FUNNEL_SQL = funnel_sql(VISIT_ACTION_CLASSIFIED)
TOP_CATEGORIES_SQL = top3_sql(CATEGORY_FUNNEL_SQL)


def top_sessions_per_top_category(spark: SparkSession, folder: str) -> DataFrame:
    """For each of the three best categories, the ten sessions with the most clicks on it."""
    actions = _visit_actions(spark, folder)
    top3 = cs.top_categories(cs.category_funnel(actions), 3)
    return cs.top_sessions_per_category(actions, top3, 10)


TOP_SESSIONS_PER_TOP_CATEGORY_SQL = f"""
WITH top3 AS ({TOP_CATEGORIES_SQL}),
per AS (
  SELECT CAST(click_category_id AS VARCHAR) AS category_id, session_id, CAST(count(*) AS BIGINT) AS clicks
  FROM visit_action WHERE click_category_id <> -1
    AND CAST(click_category_id AS VARCHAR) IN (SELECT category_id FROM top3)
  GROUP BY ALL)
SELECT category_id, CAST(rank AS INTEGER) AS rank, session_id, clicks FROM (
  SELECT *, row_number() OVER (PARTITION BY category_id ORDER BY clicks DESC, session_id ASC) AS rank FROM per)
WHERE rank <= 10"""


def top_products_per_city(spark: SparkSession, folder: str) -> DataFrame:
    """The three most-clicked products in each city."""
    return cs.top_products_per_group(_visit_actions(spark, folder), ("city_id",), 3)


TOP_PRODUCTS_PER_CITY_SQL = """
SELECT city_id, CAST(rank AS INTEGER) AS rank, click_product_id, clicks FROM (
  SELECT *, row_number() OVER (PARTITION BY city_id ORDER BY clicks DESC, click_product_id ASC) AS rank
  FROM (SELECT city_id, click_product_id, CAST(count(*) AS BIGINT) AS clicks FROM visit_action
        WHERE click_category_id <> -1 AND click_product_id <> -1 GROUP BY ALL))
WHERE rank <= 3"""


def page_jump_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Per page pair: how often a visit to the first page is directly followed by the second."""
    return cs.page_jump_rates(_visit_actions(spark, folder))


PAGE_JUMP_RATES_SQL = """
WITH o AS (
  SELECT page_id AS to_page,
    lag(page_id) OVER (PARTITION BY session_id ORDER BY action_time, page_id) AS from_page
  FROM visit_action),
j AS (SELECT from_page, to_page, CAST(count(*) AS BIGINT) AS jumps FROM o WHERE from_page IS NOT NULL GROUP BY ALL),
v AS (SELECT page_id AS from_page, CAST(count(*) AS BIGINT) AS from_visits FROM visit_action GROUP BY 1)
SELECT j.from_page, j.to_page, j.jumps, v.from_visits, j.jumps / v.from_visits AS rate
FROM j JOIN v USING (from_page)"""


def category_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Per category: sessions that clicked it, went on to order it, and then paid for it."""
    return behaviour.category_conversion(_visit_actions(spark, folder))


CATEGORY_CONVERSION_SQL = f"""
WITH c AS ({VISIT_ACTION_CLASSIFIED}),
e AS (SELECT session_id, action_time AS t, action, unnest(ids) AS category_id FROM c WHERE action IS NOT NULL)
SELECT k.category_id, count(DISTINCT k.session_id) AS clicked, count(DISTINCT o.session_id) AS ordered, count(DISTINCT p.session_id) AS paid
FROM e k
LEFT JOIN e o ON o.action = 'order' AND o.session_id = k.session_id AND o.category_id = k.category_id AND o.t >= k.t
LEFT JOIN e p ON p.action = 'pay' AND p.session_id = o.session_id AND p.category_id = o.category_id AND p.t >= o.t
WHERE k.action = 'click' GROUP BY k.category_id"""


def related_products(spark: SparkSession, folder: str) -> DataFrame:
    """For each clicked product, the ten others clicked by the most of the same users."""
    return behaviour.related_products(_visit_actions(spark, folder), 10)


RELATED_PRODUCTS_SQL = """
WITH p AS (SELECT DISTINCT user_id, click_product_id AS id FROM visit_action WHERE click_product_id <> -1),
n AS (SELECT a.id AS product_id, b.id AS related_product_id, count(*) AS users FROM p a JOIN p b USING (user_id) WHERE a.id <> b.id GROUP BY ALL)
SELECT product_id, CAST(rank AS INTEGER) AS rank, related_product_id, users FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY users DESC, related_product_id) AS rank FROM n)
WHERE rank <= 10"""


def search_click_through(spark: SparkSession, folder: str) -> DataFrame:
    """Per search keyword: searches, and those that led to a click before the session's next search."""
    return behaviour.search_click_through(_visit_actions(spark, folder))


SEARCH_CLICK_THROUGH_SQL = """
WITH s AS (
  SELECT session_id, action_time AS t, search_keyword, (
    SELECT min(n.action_time) FROM visit_action n
    WHERE n.session_id = v.session_id AND n.search_keyword IS NOT NULL AND n.action_time > v.action_time) AS until
  FROM visit_action v WHERE search_keyword IS NOT NULL),
l AS (
  SELECT search_keyword, EXISTS (
    SELECT 1 FROM visit_action c WHERE c.session_id = s.session_id AND c.click_category_id <> -1
      AND c.action_time > s.t AND c.action_time < coalesce(s.until, '~')) AS led
  FROM s)
SELECT search_keyword, count(*) AS searches, count(*) FILTER (WHERE led) AS with_click FROM l GROUP BY search_keyword"""


def session_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One row per session: when it began and ended, and what happened in it."""
    return behaviour.session_summary(_visit_actions(spark, folder))


SESSION_SUMMARY_SQL = """
WITH r AS (
  SELECT *, CASE WHEN regexp_full_match(action_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
      AND TRY_CAST(action_time AS TIMESTAMP) IS NOT NULL THEN action_time END AS t,
    CASE WHEN click_category_id <> -1 THEN 'click' WHEN order_category_ids IS NOT NULL THEN 'order'
      WHEN pay_category_ids IS NOT NULL THEN 'pay' END AS kind
  FROM visit_action)
SELECT session_id, min(t) AS start_time, max(t) AS end_time,
  date_diff('second', min(t)::TIMESTAMP, max(t)::TIMESTAMP) AS seconds, count(*) AS actions, count(search_keyword) AS searches,
  count(*) FILTER (WHERE kind = 'click') AS clicks, count(*) FILTER (WHERE kind = 'order') AS orders,
  count(*) FILTER (WHERE kind = 'pay') AS payments
FROM r GROUP BY session_id"""


def category_funnel_report(spark: SparkSession, folder: str) -> DataFrame:
    """Click, order and pay counts for every category, stored as a Parquet table."""
    out = work_dir(spark, "category_funnel")
    write_parquet(cs.category_funnel(_visit_actions(spark, folder)), out)
    return spark.read.schema(CATEGORY_FUNNEL).parquet(out)


def top_categories_per_city(spark: SparkSession, folder: str) -> DataFrame:
    """The three best categories within each city, ranked 1..3."""
    funnel = cs.category_funnel(_visit_actions(spark, folder), by=("city_id",))
    return cs.top_categories_per_group(funnel, ("city_id",), 3)


TOP_CATEGORIES_PER_CITY_SQL = f"""
SELECT city_id, CAST(rank AS INTEGER) AS rank, category_id, click_count, order_count, pay_count FROM (
  SELECT *, row_number() OVER (PARTITION BY city_id
    ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id ASC) AS rank
  FROM ({funnel_sql(VISIT_ACTION_CLASSIFIED, by="city_id")}))
WHERE rank <= 3"""


def category_funnel_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Funnel per filing day (the row's ``date``) and category."""
    return cs.category_funnel(_visit_actions(spark, folder), by=("date",))


CATEGORY_FUNNEL_DAILY_SQL = funnel_sql(VISIT_ACTION_CLASSIFIED, by="date")


def merge_daily_funnels(spark: SparkSession, folder: str) -> DataFrame:
    """Per-day partial ``(category_id, action, n)`` tables merged by adding per key.

    The partial tables are the day slices of one grouped count, so they are
    built in a single pass; the merge is the same code that merges partial
    tables computed by separate runs.
    """
    daily = cs.category_action_counts(_visit_actions(spark, folder), by=("date",))
    return cs.merge_counts([daily.drop("date")], ("category_id", "action"))


MERGE_DAILY_FUNNELS_SQL = CATEGORY_ACTION_COUNTS_SQL


def payment_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Each payment with the product the session clicked last in the paid category."""
    return behaviour.payment_attribution(_visit_actions(spark, folder))


PAYMENT_ATTRIBUTION_SQL = f"""
WITH c AS ({VISIT_ACTION_CLASSIFIED}),
p AS (SELECT DISTINCT session_id, action_time AS pay_time, unnest(ids) AS category_id FROM c WHERE action = 'pay'),
k AS (SELECT session_id, CAST(click_category_id AS VARCHAR) AS category_id, action_time AS click_time, max(click_product_id) AS product_id
      FROM visit_action WHERE click_category_id <> -1 GROUP BY ALL)
SELECT p.session_id, pay_time, p.category_id, click_time, product_id
FROM p ASOF LEFT JOIN k ON p.session_id = k.session_id AND p.category_id = k.category_id AND p.pay_time > k.click_time"""


def action_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Actions and users by date, city and kind of action, with all subtotals."""
    return behaviour.action_totals(_visit_actions(spark, folder))


ACTION_TOTALS_SQL = f"""
SELECT date, city_id, action, count(*) AS actions, count(DISTINCT user_id) AS users
FROM ({VISIT_ACTION_CLASSIFIED}) WHERE action IS NOT NULL GROUP BY CUBE (date, city_id, action)"""


def page_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Every page with its importance: pages reached from important pages count as important."""
    return pages.page_importance(_visit_actions(spark, folder))


def keyword_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Every spelling of a search keyword with the most used one it belongs to."""
    return keywords.keyword_spellings(_visit_actions(spark, folder))


def session_length_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """How long sessions last, per day and per month, from stored daily summaries."""
    path = work_dir(spark, "session_lengths")
    summaries.session_length_summaries(behaviour.session_summary(_visit_actions(spark, folder))).write.parquet(path)
    stored = spark.read.parquet(path)
    return summaries.length_percentiles(stored, 10).unionByName(summaries.length_percentiles(stored, 7))


def funnel_upkeep(spark: SparkSession, folder: str) -> DataFrame:
    """The category funnel per day of action after one load for each filing day."""
    root, actions = work_dir(spark, "funnel_upkeep"), _visit_actions(spark, folder)
    for load in sorted(r.date for r in actions.select("date").distinct().collect()):
        upkeep.apply_load(spark, actions.where(F.col("date") == load), load, root)
    return upkeep.read_funnel(spark, root)


FUNNEL_UPKEEP_SQL = funnel_sql(f"SELECT *, action_time[:10] AS day FROM ({VISIT_ACTION_CLASSIFIED})", "day")


# ---------------------------------------------------------------- raw log lines


def action_lines_parsed(spark: SparkSession, folder: str) -> DataFrame:
    """Typed 13-field records of the good tab-separated log lines."""
    return parse_action_lines(_action_lines(spark, folder))


def action_lines_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Log lines that cannot be parsed, with their position and text."""
    return reject_action_lines(_action_lines(spark, folder))


def top_categories_of_lines(
    spark: SparkSession, lines: DataFrame, name: str, dialect: tuple[str, str] = TAB_DIALECT
) -> DataFrame:
    """Parse log lines, store the bad ones, and store and return the top three categories.

    The rejects are written with their ``path`` and ``line_no`` next to the
    result instead of failing the job.
    """
    out = work_dir(spark, name)
    write_parquet(reject_action_lines(lines, dialect=dialect), f"{out}/rejects")
    parsed = parse_action_lines(lines, keep=(), dialect=dialect)
    funnel = cs.category_funnel(parsed, columns=cs.parsed_log_columns)
    write_parquet(cs.top_categories(funnel, 3), f"{out}/top_categories")
    return spark.read.schema(CATEGORY_FUNNEL).parquet(f"{out}/top_categories").orderBy(*cs.funnel_order())


def top_categories_from_log(spark: SparkSession, folder: str) -> DataFrame:
    """Top three categories of the raw tab-separated log, bad lines set aside."""
    return top_categories_of_lines(spark, _action_lines(spark, folder), "top_categories_from_log")


def _action_lines_sql(source: str, sep: str, null: str) -> str:
    f = f"string_split(line, {'chr(9)' if sep == chr(9) else repr(sep)})"
    num = " AND ".join(
        f"(regexp_full_match(coalesce(f[{i}], ''), '-?[0-9]+') AND TRY_CAST(f[{i}] AS BIGINT) IS NOT NULL)"
        for i in (2, 4, 7, 8, 13)
    )
    return f"""
    SELECT path, line_no, line, f, (len(f) >= 13 AND {num}) AS ok
    FROM (SELECT path, line_no, line, {f} AS f FROM {source})"""


def _parsed_lines_sql(source: str, sep: str, null: str) -> str:
    def s(i: int) -> str:
        return f"CASE WHEN f[{i}] <> '{null}' THEN f[{i}] END"

    def lst(i: int) -> str:
        return java_split_sql(s(i), ",")

    def click(i: int) -> str:
        return f"CASE WHEN CAST(f[{i}] AS BIGINT) <> -1 THEN CAST(f[{i}] AS BIGINT) END"

    return f"""
    SELECT path, line_no, {s(1)} AS date, CAST(f[2] AS BIGINT) AS user_id, {s(3)} AS session_id,
      CAST(f[4] AS BIGINT) AS page_id, {s(5)} AS action_time, {s(6)} AS search_keyword,
      {click(7)} AS click_category_id, {click(8)} AS click_product_id,
      {lst(9)} AS order_category_ids, {lst(10)} AS order_product_ids,
      {lst(11)} AS pay_category_ids, {lst(12)} AS pay_product_ids, CAST(f[13] AS BIGINT) AS city_id
    FROM ({_action_lines_sql(source, sep, null)}) WHERE ok"""


ACTION_LINES_PARSED_SQL = _parsed_lines_sql("action_lines", "\t", "\\N")

ACTION_LINES_REJECTS_SQL = f"""
SELECT path, line_no, line FROM ({_action_lines_sql("action_lines", chr(9), "")}) WHERE NOT ok"""


def top_categories_of_lines_sql(source: str, sep: str, null: str) -> str:
    """Reference SQL of :func:`top_categories_of_lines` over a relation of lines."""
    classified = classified_sql(
        f"({_parsed_lines_sql(source, sep, null)})",
        "CAST(click_category_id AS VARCHAR)",
        "order_category_ids",
        "pay_category_ids",
    )
    return top3_sql(funnel_sql(classified))


TOP_CATEGORIES_FROM_LOG_SQL = top_categories_of_lines_sql("action_lines", "\t", "\\N")

