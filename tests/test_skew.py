"""A key holding a third of all rows: results stay exact and hot keys are split or pre-aggregated."""

import collections
import contextlib

from pyspark.sql import functions as F

from actionlake.operators import activity as act
from actionlake.operators import behaviour
from actionlake.operators import clickstream as cs
from actionlake.operators import dataflow as flow
from actionlake.schemas import ACTION_FIELDS, VISIT_ACTION


@contextlib.contextmanager
def conf(spark, **settings):
    old = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


SKEW_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "8",
}


def hot_starts(spark, n=30_000):
    """Start records where device mid_1 sends a third of all events, each with its own payload."""
    return spark.range(0, n, 1, 8).select(
        F.when(F.col("id") % 3 == 0, F.lit("mid_1")).otherwise(F.concat(F.lit("mid_"), (F.col("id") % 2000 + 2).cast("string"))).alias("mid"),
        F.lit("2024-03-01").alias("log_date"),
        F.col("id").alias("ts"),
        F.sha2(F.col("id").cast("string"), 256).alias("uid"),
    )


def test_seen_filter_with_a_hot_device_is_exact_and_split(spark):
    with conf(spark, **SKEW_CONF):
        starts = hot_starts(spark)
        seen = spark.range(2, 102).select(
            F.lit("dau:2024-03-01").alias("set_key"), F.concat(F.lit("mid_"), F.col("id").cast("string")).alias("mid")
        )
        out = act.drop_seen(starts, seen)
        got = collections.Counter(r.mid for r in out.collect())
        plan = out._jdf.queryExecution().executedPlan().toString()
    mids = ["mid_1" if i % 3 == 0 else f"mid_{i % 2000 + 2}" for i in range(30_000)]
    seen_mids = {f"mid_{i}" for i in range(2, 102)}
    assert got == collections.Counter(m for m in mids if m not in seen_mids)
    assert "SortMergeJoin" in plan
    assert "skew=true" in plan


def test_subtract_with_a_hot_value_is_exact(spark):
    with conf(spark, **SKEW_CONF):
        left = spark.range(0, 30_000, 1, 8).select(
            F.when(F.col("id") % 3 == 0, F.lit(1001)).otherwise(F.col("id") % 2000 + 2000).alias("user_id")
        )
        right = spark.range(2000, 2100).select(F.col("id").alias("user_id"))
        got = collections.Counter(r.user_id for r in flow.subtract(left, right).collect())
    left_rows = [1001 if i % 3 == 0 else i % 2000 + 2000 for i in range(30_000)]
    assert got == collections.Counter(u for u in left_rows if not 2000 <= u < 2100)


def test_funnel_with_a_hot_category_aggregates_before_the_shuffle(spark):
    base = dict(zip(ACTION_FIELDS, ["2024-03-01", 1, "s", 1, "t", None, -1, -1, None, None, None, None, 1]))
    rows = [tuple(dict(base, click_category_id=1 if i % 3 == 0 else i % 50 + 2)[f] for f in ACTION_FIELDS) for i in range(3000)]
    df = spark.createDataFrame(rows, VISIT_ACTION)
    funnel = cs.category_funnel(df)
    got = {r.category_id: r.click_count for r in funnel.collect()}
    assert got["1"] == 1000
    assert sum(got.values()) == 3000
    plan = funnel._jdf.queryExecution().executedPlan().toString()
    assert "partial_count" in plan


def test_page_jumps_across_pieces_match_a_model(spark):
    import random

    rng = random.Random(7)
    # Made-up sessions; "hot" holds a third of the rows, times repeat so ties occur.
    rows = []
    for i in range(3000):
        s = "hot" if i % 3 == 0 else f"s{i % 97}"
        rows.append((s, f"2024-03-01 10:{rng.randint(0, 59):02d}:{rng.randint(0, 59):02d}", rng.randint(1, 5)))
    df = spark.createDataFrame(rows, "session_id string, action_time string, page_id long")
    by = collections.defaultdict(list)
    for s, t, p in rows:
        by[s].append((t, p))
    model = collections.Counter()
    for seq in by.values():
        seq.sort()
        model.update((a[1], b[1]) for a, b in zip(seq, seq[1:]))
    for pieces in (10, 16, 19):
        got = collections.Counter((r.from_page, r.to_page) for r in cs.page_jumps(df, pieces).collect())
        assert got == model
    rates = {(r.from_page, r.to_page): r.rate for r in cs.page_jump_rates(df).collect()}
    visits = collections.Counter(p for _, _, p in rows)
    assert rates == {k: v / visits[k[0]] for k, v in model.items()}


def test_payments_of_a_hot_session_are_credited_from_one_scan(spark):
    k = F.col("id")
    rows = spark.range(0, 6000, 1, 4).select(
        F.when(k % 100 != 99, F.when(k % 3 == 0, "hot").otherwise(F.concat(F.lit("s"), (k % 50).cast("string")))).alias("session_id"),
        F.when(k % 101 != 100, F.format_string("2024-03-01 %02d:%02d:00", (k * 7 % 24), (k * 11 % 60))).alias("action_time"),
        F.when(k % 5 < 3, k % 4).otherwise(-1).alias("click_category_id"), (k % 17).alias("click_product_id"),
        F.lit(None).cast("string").alias("order_category_ids"), F.when(k % 5 >= 3, F.when(k % 7 == 0, "").otherwise("1,2,2,9")).alias("pay_category_ids"),
    )
    clicks, paid = collections.defaultdict(list), set()
    for r in rows.collect():
        if r.session_id and r.action_time:
            if r.click_category_id != -1:
                clicks[r.session_id, str(r.click_category_id)].append((r.action_time, r.click_product_id))
            else:
                paid |= {(r.session_id, r.action_time, c) for c in r.pay_category_ids.split(",")}
    expected = {(s, t, c, *max((x for x in clicks[s, c] if x[0] < t), default=(None, None))) for s, t, c in paid}
    with conf(spark, **SKEW_CONF):
        out = behaviour.payment_attribution(rows)
        found = [tuple(r) for r in out.collect()]
        plan = out._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert len(found) == len(expected) and set(found) == expected
    assert plan.count("ReusedExchange") == 1 and plan.count("Generate explode") == 1 and "Broadcast" not in plan
