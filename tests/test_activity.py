import json

from pyspark.sql import functions as F

from actionlake.functions.time import event_date, event_hour
from actionlake.operators import activity as act
from actionlake.schemas import MESSAGE

DAY_MS = 86_400_000
# 2024-01-01 00:00:00 UTC
JAN1 = 1704067200000


def msg(partition, offset, value):
    return (partition, offset, None, "dau", None, value)


def start(mid, ts, uid="u", **extra):
    """A made-up app-start message."""
    body = {"mid": mid, "uid": uid, "appid": "app", "area": "north", "os": "ios", "ch": "web", "logType": "startup", "vs": "1.0", "ts": ts}
    body.update(extra)
    return json.dumps(body, ensure_ascii=False)


def messages(spark, values):
    return spark.createDataFrame([msg(0, i, v) for i, v in enumerate(values)], MESSAGE)


def test_epoch_to_day_and_hour_ignores_session_zone(spark):
    df = spark.createDataFrame([(1704153599999,), (0,), (-1,)], "ts long")
    prev = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        rows = df.select(event_date(F.col("ts")).alias("d"), event_hour(F.col("ts")).alias("h"),
                         event_date(F.col("ts"), "Asia/Shanghai").alias("sd"), event_hour(F.col("ts"), "Asia/Shanghai").alias("sh")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", prev)
    assert [tuple(r) for r in rows] == [
        ("2024-01-01", "23", "2024-01-02", "07"),
        ("1970-01-01", "00", "1970-01-01", "08"),
        ("1969-12-31", "23", "1970-01-01", "07"),
    ]


def test_validity_rules(spark):
    # Made-up messages for the test, several deliberately broken.
    values = [
        start("a", JAN1),  # valid
        start("b", str(JAN1)),  # quoted digits: valid
        start("c", JAN1, logDate="1999-01-01", logHour="05", extra={"deep": ["x" * 3000]}),  # stale day, unknown keys
        start("", JAN1),  # empty mid
        json.dumps({"MID": "d", "ts": JAN1}),  # wrong case
        json.dumps({"mid": "e"}),  # no ts
        start("f", "17x"),  # ts not digits
        start("g", 1.5),  # ts not an integer
        '{"mid": "h", "ts": 17',  # truncated
        "",  # empty
        "[1, 2]",  # not an object
        start("ü-ñ", JAN1, area="北区"),  # Unicode kept
        json.dumps({"mid": 12, "ts": JAN1}),  # mid is a number, not a string
        json.dumps({"mid": "k", "ts": "-5"}),  # a quoted ts must be digits only
        json.dumps({"mid": "n", "ts": -5}),  # a negative integer ts is an integer
    ]
    df = messages(spark, values)
    ok = {r.mid: r for r in act.decode_startups(df).collect()}
    assert sorted(ok) == ["a", "b", "c", "n", "ü-ñ"]
    assert ok["c"].log_date == "2024-01-01" and ok["c"].log_hour == "00"
    assert ok["b"].ts == JAN1
    assert ok["ü-ñ"].area == "北区"
    rejected = sorted(r.kafka_offset for r in act.startup_rejects(df).collect())
    assert rejected == [3, 4, 5, 6, 7, 8, 9, 10, 12, 13]


def startups(spark, rows):
    """Decoded start records from (partition, offset, mid, ts, uid) tuples."""
    return act.decode_startups(spark.createDataFrame([msg(p, o, start(m, t, u)) for p, o, m, t, u in rows], MESSAGE))


def test_redelivered_copies_count_once(spark):
    df = spark.createDataFrame([msg(0, 1, start("a", JAN1)), msg(0, 1, start("a", JAN1)), msg(1, 1, start("a", JAN1))], MESSAGE)
    assert act.once_per_position(act.decode_startups(df)).count() == 2


def test_first_start_per_device_day(spark):
    rows = [
        (0, 0, "a", JAN1 + 5000, "9"),
        (0, 1, "a", JAN1 + 1000, "7"),
        (0, 2, "a", JAN1 + 1000, "10"),  # same ts: uid '10' < '7' as text
        (0, 3, "a", JAN1 + DAY_MS, "1"),  # next day
        (0, 4, "b", JAN1, None),
        (1, 0, "b", JAN1, "z"),  # uid beats null
    ]
    first = act.first_startup_per_device_day(startups(spark, rows)).collect()
    got = sorted((r.log_date, r.mid, r.kafka_partition, r.kafka_offset) for r in first)
    assert got == [("2024-01-01", "a", 0, 2), ("2024-01-01", "b", 1, 0), ("2024-01-02", "a", 0, 3)]


def test_drop_seen_keeps_repeats_of_unseen_devices(spark):
    rows = [(0, 0, "a", JAN1, "1"), (0, 1, "a", JAN1, "2"), (0, 2, "b", JAN1, "3"), (0, 3, "b", JAN1 + DAY_MS, "4")]
    seen = spark.createDataFrame([("dau:2024-01-01", "b"), ("dau:2024-01-02", "a")], "set_key string, mid string")
    got = sorted((r.mid, r.log_date) for r in act.drop_seen(startups(spark, rows), seen).collect())
    assert got == [("a", "2024-01-01"), ("a", "2024-01-01"), ("b", "2024-01-02")]


def test_active_device_counts_and_new_devices(spark):
    rows = [
        (0, 0, "a", JAN1, "1"),
        (0, 1, "a", JAN1 + 3_600_000, "2"),
        (0, 2, "b", JAN1, "3"),
        (0, 3, "c", JAN1 + DAY_MS, "4"),
        (0, 4, "a", JAN1 + DAY_MS, "5"),
    ]
    s = startups(spark, rows)
    assert {r.log_date: r.dau for r in act.active_devices(s, ("log_date",), "dau").collect()} == {"2024-01-01": 2, "2024-01-02": 2}
    hourly = {(r.log_date, r.log_hour): r.devices for r in act.active_devices(s, ("log_date", "log_hour"), "devices").collect()}
    assert hourly == {("2024-01-01", "00"): 2, ("2024-01-01", "01"): 1, ("2024-01-02", "00"): 2}
    seen = spark.createDataFrame([("dau:2023-12-31", "b"), ("other", "c")], "set_key string, mid string")
    new = {r.day: r.new_devices for r in act.new_devices_per_day(s, seen).collect()}
    assert new == {"2023-12-31": 1, "2024-01-01": 1, "2024-01-02": 1}


def test_approximate_daily_devices_within_five_percent(spark):
    df = spark.range(0, 60_000).select(
        (F.col("id") % 3).alias("day"), F.concat(F.lit("mid_"), (F.col("id") % 20_000).cast("string")).alias("mid")
    )
    exact = {r.day: r.n for r in act.active_devices(df, ("day",), "n").collect()}
    approx = {r.day: r.n for r in act.active_devices_approx(df, ("day",), "n").collect()}
    assert exact.keys() == approx.keys()
    assert all(abs(approx[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_retention_counts_returning_devices(spark):
    pairs = spark.createDataFrame(
        [("2024-01-01", "a"), ("2024-01-02", "a"), ("2024-01-04", "a"), ("2024-01-08", "a"),
         ("2024-01-01", "b"), ("2024-01-31", "b"), ("2024-02-01", "b")],
        "log_date string, mid string",
    )
    got = {r.log_date: tuple(r)[1:] for r in act.retention(pairs).collect()}
    assert got["2024-01-01"] == (2, 1, 1, 1)
    assert got["2024-01-31"] == (1, 1, 0, 0)  # crosses a month end
    assert got["2024-01-04"] == (1, 0, 0, 0)
    assert len(got) == 6


def test_values_that_are_not_one_json_object_are_rejected(spark):
    values = [
        '{"mid": "a", "ts": 1704067200000}',
        "{'mid': 'a', 'ts': 1704067200000}",
        '{"mid": "a", "ts": 1704067200000, "x": NaN}',
        '{"mid": "a", "ts": 1704067200000} tail',
        '{"mid": "a", "ts": 1704067200000}, {"mid": "b", "ts": 1704067200000}',
        '[{"mid": "a", "ts": 1704067200000}]',
        '{"mid": "a", "ts": 1704067200000}]',
        '{"mid": "a", "ts": 1704067200000}] tail',
        '{"mid": "a", "ts": 1704067200000}, {"_end": true}]',
        '{"mid": "a", "ts": 1704067200000000000}',  # nanoseconds: no date within the calendar
        "",
        None,
    ]
    df = spark.createDataFrame([(0, k, v) for k, v in enumerate(values)], "kafka_partition int, kafka_offset long, value string")
    assert [r.kafka_offset for r in act.decode_startups(df).collect()] == [0]
    assert sorted(r.kafka_offset for r in act.startup_rejects(df).collect()) == list(range(1, len(values)))


def test_hour_is_right_where_the_session_zone_skips_it(spark):
    df = spark.createDataFrame([(0, 0, '{"mid": "a", "ts": 1710037800000}')], "kafka_partition int, kafka_offset long, value string")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        row = act.decode_startups(df).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert (row.log_date, row.log_hour) == ("2024-03-10", "02")


def test_each_message_is_parsed_once(spark):
    df = spark.createDataFrame([(0, 0, "{}")], "kafka_partition int, kafka_offset long, value string")
    plan = act.decode_startups(df)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1


def test_devices_are_not_broadcast(spark):
    """Decoded messages look far smaller to Spark than they are, so a join of all devices must not rely on their expected size."""
    df = messages(spark, [start("a", JAN1), start("a", JAN1 + DAY_MS, vs="1.1"), start("b", JAN1)])
    history = act.version_history(act.startup_text(df, "vs", keep=act.POSITION))
    retained = act.retention(act.device_day_pairs(act.decode_startups(df)))
    for result in (history, retained):
        result.collect()
        assert "Broadcast" not in result._jdf.queryExecution().executedPlan().toString()
