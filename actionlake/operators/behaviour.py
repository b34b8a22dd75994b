"""What shoppers do within and across sessions, measured on the typed action log."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from actionlake.operators.carry import carry_forward
from actionlake.operators.clickstream import CLICK, ORDER, PAY, classify_actions, visit_action_columns

_REAL_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def category_conversion(df: DataFrame) -> DataFrame:
    """Per clicked category: sessions that clicked it, then ordered it, then paid for it.

    A step counts if it happens at the time of the one before it or later.  Only the
    earliest click, the earliest order after it and the last payment matter, so every
    (session, category) is reduced to single times before it is joined.  Columns:
    category_id, clicked, ordered, paid.
    """
    key = ["session_id", "category_id"]
    steps = classify_actions(df, keep=("session_id", "action_time"))
    clicks = steps.where(F.col("action") == CLICK).groupBy(key).agg(F.min("action_time").alias("clicked_at"))
    orders = steps.where(F.col("action") == ORDER).select(*key, "action_time").distinct().join(clicks, key)
    orders = orders.where("action_time >= clicked_at").groupBy(key).agg(F.min("action_time").alias("ordered_at"))
    payments = steps.where(F.col("action") == PAY).groupBy(key).agg(F.max("action_time").alias("paid_at"))
    reached = clicks.join(orders, key, "left").join(payments, key, "left")
    return reached.groupBy("category_id").agg(
        F.count("*").alias("clicked"),
        F.count("ordered_at").alias("ordered"),
        F.count_if(F.col("paid_at") >= F.col("ordered_at")).alias("paid"),
    )


def related_products(df: DataFrame, k: int = 10) -> DataFrame:
    """For each clicked product, the ``k`` others clicked by the most of the same users.

    Users are reduced to their distinct products first, so one user adds at most the
    square of the catalogue, however many clicks they have.  Each pair is counted once
    and then listed for both of its products.  Ties go to the smaller product id.
    Columns: product_id, rank, related_product_id, users.
    """
    clicked = df.where("click_product_id <> -1").select("user_id", F.col("click_product_id").alias("a")).distinct()
    pairs = clicked.join(clicked.withColumnRenamed("a", "b"), "user_id").where("a < b")
    counted = pairs.groupBy("a", "b").agg(F.count("*").alias("users"))
    both = F.array(F.struct(F.col("a").alias("product_id"), F.col("b").alias("related_product_id")),
                   F.struct(F.col("b").alias("product_id"), F.col("a").alias("related_product_id")))
    listed = counted.select(F.inline(both), "users")
    best = Window.partitionBy("product_id").orderBy(F.col("users").desc(), "related_product_id")
    ranked = listed.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("product_id", "rank", "related_product_id", "users")


def search_click_through(df: DataFrame) -> DataFrame:
    """Per search keyword: its searches, and how many led to a click before the session's next search.

    A click at the very time of a search belongs to neither that search nor the one
    before.  A session is reduced to one row per time before it is put in order, so a
    crawler's session has at most as many rows as the log has seconds.  Columns:
    search_keyword, searches, with_click.
    """
    at = ["session_id", "action_time"]
    searched, clicked = F.col("search_keyword").isNotNull(), F.col("click_category_id") != -1
    moments = df.where(searched | clicked).groupBy(at).agg(F.bool_or(searched).alias("search"))
    following = F.lead("search").over(Window.partitionBy("session_id").orderBy("action_time"))
    led = moments.withColumn("next_search", following).where("search and not next_search").select(*at, F.lit(True).alias("led"))
    searches = df.where(searched).groupBy(*at, "search_keyword").agg(F.count("*").alias("n"))
    return searches.join(led, at, "left").groupBy("search_keyword").agg(
        F.sum("n").alias("searches"), F.sum(F.when(F.col("led"), F.col("n")).otherwise(0)).alias("with_click")
    )


def _second_of_day(time: Column) -> Column:
    hours, minutes, seconds = (F.substring(time, place, 2).cast("bigint") for place in (12, 15, 18))
    return hours * 3600 + minutes * 60 + seconds


def session_summary(df: DataFrame) -> DataFrame:
    """One row per session: first and last time, length in seconds, and rows of each kind.

    Only real times of the form ``yyyy-MM-dd HH:mm:ss`` count for the first three, which
    are null without any.  Times have no zone.  Columns: session_id, start_time,
    end_time, seconds, actions, searches, clicks, orders, payments.
    """
    action, _ = visit_action_columns(df)
    time = F.col("action_time")
    real = F.when(time.rlike(_REAL_TIME) & time.try_cast("timestamp_ntz").isNotNull(), time)
    rows = df.select("session_id", real.alias("time"), F.col("search_keyword").isNotNull().alias("search"), action.alias("action"))
    found = rows.groupBy("session_id").agg(
        F.min("time").alias("start_time"), F.max("time").alias("end_time"), F.count("*").alias("actions"), F.count_if("search").alias("searches"),
        *(F.count_if(F.col("action") == kind).alias(name) for kind, name in ((CLICK, "clicks"), (ORDER, "orders"), (PAY, "payments"))),
    )
    start, end = F.col("start_time"), F.col("end_time")
    days = F.datediff(F.substring(end, 1, 10).cast("date"), F.substring(start, 1, 10).cast("date")).cast("bigint")
    seconds = days * 86_400 + _second_of_day(end) - _second_of_day(start)
    return found.select("session_id", "start_time", "end_time", seconds.alias("seconds"), "actions", "searches", "clicks", "orders", "payments")


def payment_attribution(df: DataFrame) -> DataFrame:
    """Each payment for a category, with the product that the session clicked last in it before.

    A click at the time of the payment doesn't count; of several clicks at one time the
    largest product id does.  Without an earlier click both are null.  Columns: session_id,
    pay_time, category_id, click_time, product_id.
    """
    key = ["session_id", "category_id"]
    clicked = F.col("action") == CLICK
    steps = classify_actions(df, keep=("session_id", "action_time", "click_product_id")).where(clicked | (F.col("action") == PAY))
    moments = steps.groupBy(*key, "action_time").agg(
        F.max(F.when(clicked, F.col("click_product_id"))).alias("product"), F.bool_or(F.col("action") == PAY).alias("paid")
    )
    click = F.when(F.col("product").isNotNull(), F.struct(F.col("action_time").alias("time"), "product"))
    # dealt out by hour once, for putting moments in order and for finding each hour's last click
    hourly = moments.withColumn("hour", F.substring("action_time", 1, 13)).repartition(*key, "hour")
    credited = carry_forward(hourly, key, "action_time", click, F.col("hour"), "click", wanted=F.col("paid"))
    return credited.select("session_id", F.col("action_time").alias("pay_time"), "category_id", F.col("click.time").alias("click_time"), F.col("click.product").alias("product_id"))


def action_totals(df: DataFrame) -> DataFrame:
    """Actions and distinct users per date, city and kind of action, with all subtotals.

    A column that a row sums over is null.  Users are listed once per date and city, per date, per
    city and overall, each list made from a finer one and by itself, so that no task holds rows of
    several lists.  Columns: date, city_id, action, actions, users.
    """
    kinds = (CLICK, ORDER, PAY)
    action, _ = visit_action_columns(df)
    rows = df.select("date", "city_id", "user_id", action.alias("action")).where(F.col("action").isNotNull())
    sums = [F.sum(kind).alias(kind) for kind in kinds]
    by_both = rows.groupBy("date", "city_id", "user_id").agg(*(F.count_if(F.col("action") == kind).alias(kind) for kind in kinds))
    by_date, by_city = (by_both.groupBy(place, "user_id").agg(*sums) for place in ("date", "city_id"))
    users = {("date", "city_id"): by_both, ("date",): by_date, ("city_id",): by_city, (): by_city.groupBy("user_id").agg(*sums)}
    counted = {kind: F.col(kind) for kind in kinds} | {None: F.expr(" + ".join(kinds))}
    totals = F.array(*(F.struct(F.lit(kind).cast("string").alias("action"), F.sum(n).alias("actions"), F.count_if(n > 0).alias("users")) for kind, n in counted.items()))
    levels = [listed.groupBy(*places).agg(totals.alias("totals")) for places, listed in users.items()]
    report = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), levels)
    return report.select("date", "city_id", F.inline("totals")).where("actions > 0")
