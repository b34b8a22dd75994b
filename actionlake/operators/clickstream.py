"""Category funnel over a shop's user-action log.

Every action row is at most one kind of action: a click if it names a clicked
category, else an order if it carries an order list, else a payment if it
carries a payment list; search-only rows count nothing.  A row names one
category when it is a click and every id of its list otherwise, so one order
row of ``7,7,3`` counts category 7 twice.

The plan is scan → project → explode → partial aggregate → one shuffle → final
aggregate.  Hot categories and crawler users are combined map-side by the
partial aggregate before anything is shuffled, so a power-law key distribution
costs no skew.  Top-k queries end in ``TakeOrderedAndProject``: only k rows per
task reach the final merge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from actionlake.functions.text import java_split

CLICK, ORDER, PAY = "click", "order", "pay"


def funnel_order() -> tuple[Column, ...]:
    """Funnel ranking: more clicks, then more orders, then more payments, then
    category id ascending as text so that ties are stable (``"12"`` precedes ``"3"``)."""
    return (
        F.col("click_count").desc(),
        F.col("order_count").desc(),
        F.col("pay_count").desc(),
        F.col("category_id").asc(),
    )


def action_columns(click_id: Column, order_ids: Column, pay_ids: Column) -> tuple[Column, Column]:
    """``(action, category_ids)`` of one row from its click id and id lists.

    ``click_id`` is null when the row is not a click; the id lists are arrays,
    null when absent.  The result is the label and the array of category ids
    the row counts for, or two nulls for rows that count nothing.
    """
    action = (
        F.when(click_id.isNotNull(), F.lit(CLICK))
        .when(order_ids.isNotNull(), F.lit(ORDER))
        .when(pay_ids.isNotNull(), F.lit(PAY))
    )
    ids = (
        F.when(click_id.isNotNull(), F.array(click_id.cast("string")))
        .when(order_ids.isNotNull(), order_ids)
        .when(pay_ids.isNotNull(), pay_ids)
    )
    return action, ids


def visit_action_columns(df: DataFrame) -> tuple[Column, Column]:
    """:func:`action_columns` for the typed action table.

    There ``-1`` marks a row that is not a click and id lists are comma-joined
    text, split without trimming and with trailing empty ids dropped.
    """
    click = F.col("click_category_id")
    return action_columns(
        F.when(click != -1, click),
        java_split(F.col("order_category_ids"), ","),
        java_split(F.col("pay_category_ids"), ","),
    )


def parsed_log_columns(df: DataFrame) -> tuple[Column, Column]:
    """:func:`action_columns` for records from :mod:`actionlake.sources.action_log`."""
    return action_columns(
        F.col("click_category_id"), F.col("order_category_ids"), F.col("pay_category_ids")
    )


def classify_actions(df: DataFrame, keep: tuple[str, ...] = (), columns=visit_action_columns) -> DataFrame:
    """One row per (input row, category occurrence): ``keep`` columns, action, category_id.

    Rows that count nothing give no rows; repeated rows and repeated ids give
    repeated output rows.
    """
    action, ids = columns(df)
    return (
        df.select(*keep, action.alias("action"), ids.alias("_ids"))
        .where(F.col("action").isNotNull())
        .select(*keep, "action", F.explode("_ids").alias("category_id"))
    )


def category_action_counts(df: DataFrame, by: tuple[str, ...] = (), columns=visit_action_columns) -> DataFrame:
    """Rows counted per ``by`` keys, category and action: ``(*by, category_id, action, n)``."""
    return classify_actions(df, keep=by, columns=columns).groupBy(*by, "category_id", "action").agg(
        F.count(F.lit(1)).alias("n")
    )


def funnel_from_classified(classified: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Click, order and pay counts per ``by`` keys and category from classified rows.

    The three conditional counts share one aggregate, so the funnel costs one
    shuffle; a category seen only in payments gets zero clicks and orders.
    """
    return classified.groupBy(*by, "category_id").agg(
        F.count_if(F.col("action") == CLICK).alias("click_count"),
        F.count_if(F.col("action") == ORDER).alias("order_count"),
        F.count_if(F.col("action") == PAY).alias("pay_count"),
    )


def category_funnel(df: DataFrame, by: tuple[str, ...] = (), columns=visit_action_columns) -> DataFrame:
    """``(*by, category_id, click_count, order_count, pay_count)`` for every category with a count."""
    return funnel_from_classified(classify_actions(df, keep=by, columns=columns), by)


def funnel_from_counts(counts: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Pivot ``(*by, category_id, action, n)`` counts into funnel rows."""
    return counts.groupBy(*by, "category_id").agg(
        F.sum(F.when(F.col("action") == CLICK, F.col("n")).otherwise(0)).cast("bigint").alias("click_count"),
        F.sum(F.when(F.col("action") == ORDER, F.col("n")).otherwise(0)).cast("bigint").alias("order_count"),
        F.sum(F.when(F.col("action") == PAY, F.col("n")).otherwise(0)).cast("bigint").alias("pay_count"),
    )


def top_categories(funnel: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` best funnel rows by :func:`funnel_order`, best first."""
    return funnel.orderBy(*funnel_order()).limit(k)


def top_categories_per_group(funnel: DataFrame, by: tuple[str, ...], k: int = 3) -> DataFrame:
    """The ``k`` best categories within each ``by`` group, with ``rank`` 1..k.

    Spark plans ``row_number() <= k`` as a window group limit, so each task
    keeps only its k best rows per group before the shuffle.
    """
    w = Window.partitionBy(*by).orderBy(*funnel_order())
    ranked = funnel.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select(
        *by, "rank", "category_id", "click_count", "order_count", "pay_count"
    )


def merge_counts(parts: list[DataFrame], keys: tuple[str, ...], value: str = "n") -> DataFrame:
    """Merge partial keyed counts by adding ``value`` per key.

    The union is lazy and the sum is a partial-then-final aggregate, so merging
    a month of daily tables is one shuffle of at most one row per key and task.
    """
    if not parts:
        raise ValueError("merge_counts needs at least one partial table")
    merged = parts[0]
    for part in parts[1:]:
        merged = merged.unionByName(part)
    return merged.groupBy(*keys).agg(F.sum(value).cast("bigint").alias(value))


def top_sessions_per_category(df: DataFrame, categories: DataFrame, k: int = 10) -> DataFrame:
    """For each category of ``categories``, the ``k`` sessions with the most clicks on it.

    ``categories`` is a table of ``category_id`` (the top-k report) that filters the
    clicks; Spark broadcasts it when it is small.  Clicks are counted per
    (category, session) with a partial aggregate; a window group limit keeps the
    best ``k`` sessions per category in each task before the final ranking.
    Ties are broken by session id ascending.  Columns: category_id, rank,
    session_id, clicks.
    """
    click = F.col("click_category_id")
    clicks = df.where(click != -1).select(click.cast("string").alias("category_id"), "session_id")
    chosen = categories.select("category_id")
    per_session = clicks.join(chosen, "category_id", "left_semi").groupBy("category_id", "session_id").agg(
        F.count(F.lit(1)).alias("clicks")
    )
    w = Window.partitionBy("category_id").orderBy(F.col("clicks").desc(), F.col("session_id").asc())
    ranked = per_session.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select("category_id", "rank", "session_id", "clicks")


def top_products_per_group(df: DataFrame, by: tuple[str, ...], k: int = 3) -> DataFrame:
    """The ``k`` most-clicked products within each ``by`` group, with ``rank`` 1..k.

    Clicks are counted per (group, product) with a partial aggregate; ties are
    broken by product id ascending.  Columns: ``*by``, rank, click_product_id, clicks.
    """
    product = F.col("click_product_id")
    counts = (
        df.where((F.col("click_category_id") != -1) & (product != -1))
        .groupBy(*by, "click_product_id")
        .agg(F.count(F.lit(1)).alias("clicks"))
    )
    w = Window.partitionBy(*by).orderBy(F.col("clicks").desc(), product.asc())
    ranked = counts.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select(*by, "rank", "click_product_id", "clicks")


def page_jumps(df: DataFrame, piece_chars: int = 13) -> DataFrame:
    """Consecutive page pairs within each session: ``(from_page, to_page)``, one row per jump.

    Actions are ordered by ``action_time`` then ``page_id`` (rows equal in both are
    interchangeable).  The first ``piece_chars`` characters of ``action_time``, by
    default its hour, cut every session into consecutive pieces, so no task holds a
    whole crawler session.  One window pass over each
    (session, piece) yields the pairs inside the piece and marks its first and
    last rows; the pair across two pieces joins the last page of one piece to the
    first page of the next piece of the same session, using ``lead`` over a table
    of one row per (session, piece).
    """
    actions = df.select("session_id", "action_time", "page_id")
    pieces = actions.withColumn("_piece", F.substring("action_time", 1, piece_chars))
    inside = Window.partitionBy("session_id", "_piece").orderBy(F.col("action_time"), F.col("page_id"))
    marked = pieces.select(
        "session_id",
        "_piece",
        "page_id",
        F.lag("page_id").over(inside).alias("from_page"),
        (F.row_number().over(inside) == 1).alias("_first"),
        F.lead(F.lit(1)).over(inside).isNull().alias("_last"),
    )
    inner = marked.where(~F.col("_first")).select("from_page", F.col("page_id").alias("to_page"))
    ends = (
        marked.where(F.col("_first") | F.col("_last"))
        .groupBy("session_id", "_piece")
        .agg(
            F.max(F.when(F.col("_first"), F.col("page_id"))).alias("_first_page"),
            F.max(F.when(F.col("_last"), F.col("page_id"))).alias("_last_page"),
        )
    )
    across = Window.partitionBy("session_id").orderBy("_piece")
    boundary = (
        ends.select(F.col("_last_page").alias("from_page"), F.lead("_first_page").over(across).alias("to_page"))
        .where(F.col("to_page").isNotNull())
    )
    return inner.unionByName(boundary)


def page_jump_rates(df: DataFrame) -> DataFrame:
    """Share of visits to a page followed directly by a visit to another page in the same session.

    Columns: from_page, to_page, jumps (count of the pair), from_visits (all
    visits of ``from_page``) and rate = jumps / from_visits.
    """
    jumps = page_jumps(df).groupBy("from_page", "to_page").agg(F.count(F.lit(1)).alias("jumps"))
    visits = df.groupBy(F.col("page_id").alias("from_page")).agg(F.count(F.lit(1)).alias("from_visits"))
    return jumps.join(visits, "from_page").select(
        "from_page", "to_page", "jumps", "from_visits", (F.col("jumps") / F.col("from_visits")).alias("rate")
    )
