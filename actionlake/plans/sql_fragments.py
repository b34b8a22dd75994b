"""DuckDB SQL fragments shared by the reference SQL of the jobs.

The reference SQL states each job's result independently of Spark, over the
input tables registered as views under their own names.  Tests run it in DuckDB
and compare the rows with the Spark job.
"""

from __future__ import annotations


def java_split_sql(expr: str, sep: str) -> str:
    """DuckDB expression splitting ``expr`` like Java ``String.split``: trailing empty tokens dropped."""
    stripped = f"regexp_replace({expr}, '(?:{_re(sep)})+$', '')"
    return (
        f"(CASE WHEN {expr} IS NULL THEN NULL WHEN {expr} = '' THEN [''] "
        f"WHEN {stripped} = '' THEN []::VARCHAR[] "
        f"ELSE string_split({stripped}, {_lit(sep)}) END)"
    )


def _re(sep: str) -> str:
    return {"\t": "\\t", " ": " ", ",": ",", "_": "_"}[sep]


def _lit(sep: str) -> str:
    return "chr(9)" if sep == "\t" else f"'{sep}'"


def classified_sql(source: str, click: str, orders: str, pays: str, keep: str = "") -> str:
    """Rows of ``source`` labelled click/order/pay with their category id arrays.

    ``click`` is a VARCHAR expression, null when the row is not a click; ``orders``
    and ``pays`` are list expressions, null when absent.
    """
    keep_sql = f"{keep}, " if keep else ""
    return f"""
    SELECT {keep_sql}
      CASE WHEN {click} IS NOT NULL THEN 'click'
           WHEN {orders} IS NOT NULL THEN 'order'
           WHEN {pays} IS NOT NULL THEN 'pay' END AS action,
      CASE WHEN {click} IS NOT NULL THEN [{click}]
           WHEN {orders} IS NOT NULL THEN {orders}
           WHEN {pays} IS NOT NULL THEN {pays} END AS ids
    FROM {source}"""


VISIT_ACTION_CLASSIFIED = classified_sql(
    "visit_action",
    "CASE WHEN click_category_id <> -1 THEN CAST(click_category_id AS VARCHAR) END",
    java_split_sql("order_category_ids", ","),
    java_split_sql("pay_category_ids", ","),
    keep="date, city_id, user_id, session_id, action_time",
)


def funnel_sql(classified: str, by: str = "") -> str:
    """Funnel rows per ``by`` keys and category over a classified relation."""
    by_sql = f"{by}, " if by else ""
    return f"""
    WITH c AS ({classified}),
    e AS (SELECT {by_sql} action, unnest(ids) AS category_id FROM c WHERE action IS NOT NULL)
    SELECT {by_sql} category_id,
      CAST(count(*) FILTER (WHERE action = 'click') AS BIGINT) AS click_count,
      CAST(count(*) FILTER (WHERE action = 'order') AS BIGINT) AS order_count,
      CAST(count(*) FILTER (WHERE action = 'pay') AS BIGINT) AS pay_count
    FROM e GROUP BY ALL"""


def top3_sql(funnel: str) -> str:
    """The three best funnel rows."""
    return f"""
    SELECT category_id, click_count, order_count, pay_count FROM ({funnel})
    ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id ASC LIMIT 3"""


def startups_sql(once_per_position: bool = True) -> str:
    """App-start messages with validity, decoded fields and derived day and hour.

    With ``once_per_position`` redelivered copies of a queue position count once.
    """
    distinct = "DISTINCT ON (kafka_partition, kafka_offset)" if once_per_position else ""
    return f"""
    WITH m AS (
      SELECT {distinct} kafka_partition, kafka_offset, value
      FROM startup_messages),
    j AS (
      SELECT kafka_partition, kafka_offset, value,
        CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value END AS v
      FROM m),
    t AS (
      SELECT *,
        json_type(v, '$.mid') AS mid_type, json_extract_string(v, '$.mid') AS mid_text,
        json_type(v, '$.ts') AS ts_type, json_extract_string(v, '$.ts') AS ts_text
      FROM j),
    s AS (
      SELECT kafka_partition, kafka_offset, value,
        coalesce(v IS NOT NULL AND mid_type = 'VARCHAR' AND mid_text <> ''
         AND ((ts_type IN ('BIGINT', 'UBIGINT', 'INTEGER')) OR (ts_type = 'VARCHAR' AND regexp_full_match(ts_text, '[0-9]+')))
         AND TRY_CAST(ts_text AS BIGINT) IS NOT NULL, false) AS valid,
        mid_text AS mid,
        json_extract_string(v, '$.uid') AS uid, json_extract_string(v, '$.appid') AS appid,
        json_extract_string(v, '$.area') AS area, json_extract_string(v, '$.os') AS os,
        json_extract_string(v, '$.ch') AS ch, json_extract_string(v, '$.logType') AS "logType",
        json_extract_string(v, '$.vs') AS vs, TRY_CAST(ts_text AS BIGINT) AS ts
      FROM t)
    SELECT *,
      strftime(make_timestamp(ts * 1000), '%Y-%m-%d') AS log_date,
      strftime(make_timestamp(ts * 1000), '%H') AS log_hour
    FROM s"""


STARTUPS_SQL = startups_sql(True)


def valid_startups_sql(once_per_position: bool = True) -> str:
    """Valid app starts, once per position unless told otherwise."""
    return f"SELECT * EXCLUDE (valid, value) FROM ({startups_sql(once_per_position)}) WHERE valid"
