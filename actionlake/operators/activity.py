"""App-start messages → typed startup records → active-device measures.

A message is valid when its value is a JSON object whose exact-case key ``mid``
(the device) is a non-empty JSON string and whose ``ts`` (event time, epoch ms)
is a JSON integer or a quoted string of digits, and a moment of the years 1 to
9999.  ``log_date`` / ``log_hour`` are derived
from ``ts``; incoming ``logDate`` / ``logHour`` keys are ignored.  Decoding is one
``from_json`` with a fixed schema: unknown keys are skipped by the parser, ``mid``
and ``ts`` are kept as variants so their JSON types can be checked, and a value
that is not exactly one JSON object gives null instead of failing the job.

All measures are distinct counts over ``(day, …, mid)``.  They are planned as a
partial distinct aggregate, so a chatty test phone that sends a few percent of
all events is collapsed to one row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from actionlake.functions.json import with_json_object
from actionlake.functions.time import FIRST_MS, LAST_MS, event_date, event_hour
from actionlake.operators.carry import carry_forward
from actionlake.schemas import STARTUP_JSON, STARTUP_TEXT_FIELDS

POSITION = ("kafka_partition", "kafka_offset")
STARTUP_COLUMNS = (*POSITION, *STARTUP_TEXT_FIELDS, "ts", "log_date", "log_hour")
SET_PREFIX = "dau:"

_J = "_startup"
_VALID = "_valid"

# Variant types of a JSON integer that fits a bigint; larger integers decode as decimals.
_JSON_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
# ASCII digits only: a quoted event time has no sign.
DIGITS = "^[0-9]+\\z"


def _decoded(messages: DataFrame, value_col: str, schema: T.StructType = STARTUP_JSON) -> DataFrame:
    j = with_json_object(messages, value_col, schema, _J)
    mid_v, ts_v = F.col(f"{_J}.mid"), F.col(f"{_J}.ts")
    ts_type = F.schema_of_variant(ts_v)
    ts_text = F.try_variant_get(ts_v, "$", "string")
    ts = (
        F.when(ts_type.isin(*_JSON_INTEGER_TYPES), F.try_variant_get(ts_v, "$", "bigint"))
        .when((ts_type == "STRING") & ts_text.rlike(DIGITS), ts_text.try_cast("bigint"))
    )
    ts = F.when(ts.between(FIRST_MS, LAST_MS), ts)
    mid = F.when(F.schema_of_variant(mid_v) == "STRING", F.try_variant_get(mid_v, "$", "string"))
    valid = (
        F.col(_J).isNotNull()
        & mid.isNotNull()
        & (mid != "")
        & ts.isNotNull()
    )
    fields = [mid.alias("mid")] + [F.col(f"{_J}.{name}").alias(name) for name in schema.names if name not in ("mid", "ts")]
    return j.select(
        "*",
        *fields,
        ts.alias("ts"),
        F.coalesce(valid, F.lit(False)).alias(_VALID),
    ).drop(_J)


def decode_startups(
    messages: DataFrame, value_col: str = "value", keep: tuple[str, ...] = POSITION, tz: str = "UTC"
) -> DataFrame:
    """Valid messages as typed startup records: ``keep`` columns, the text fields, ts, log_date, log_hour.

    Works on batch and streaming frames alike.  No de-duplication happens here.
    """
    d = _decoded(messages, value_col).where(F.col(_VALID))
    return d.select(
        *keep,
        *STARTUP_TEXT_FIELDS,
        "ts",
        event_date(F.col("ts"), tz).alias("log_date"),
        event_hour(F.col("ts"), tz).alias("log_hour"),
    )


def startup_text(messages: DataFrame, name: str, keep: tuple[str, ...] = (), value_col: str = "value", tz: str = "UTC") -> DataFrame:
    """``keep``, ``log_date``, ``mid``, ``ts`` and the text field ``name`` of every valid message, batch or streaming.

    The field is null unless the message holds it as a string; a number or an object isn't turned into text.
    """
    schema = T.StructType([T.StructField(field, T.VariantType()) for field in ("mid", "ts", name)])
    d = _decoded(messages, value_col, schema).where(F.col(_VALID))
    text = F.when(F.schema_of_variant(name) == "STRING", F.try_variant_get(F.col(name), "$", "string"))
    return d.select(*keep, event_date(F.col("ts"), tz).alias("log_date"), "mid", "ts", text.alias(name))


def account_uses(messages: DataFrame, value_col: str = "value", tz: str = "UTC") -> DataFrame:
    """``log_date``, ``mid`` and ``uid`` of every valid message, batch or streaming.

    ``uid`` is the account; it is null unless the message holds it as a non-empty string.
    """
    return startup_text(messages, "uid", value_col=value_col, tz=tz).select("log_date", "mid", F.when(F.col("uid") != "", F.col("uid")).alias("uid"))


def startup_rejects(messages: DataFrame, value_col: str = "value", keep: tuple[str, ...] = POSITION) -> DataFrame:
    """Messages that are not valid, with ``keep`` columns and the value text unchanged."""
    d = _decoded(messages, value_col).where(~F.col(_VALID))
    return d.select(*keep, value_col)


def once_per_position(df: DataFrame, position: tuple[str, ...] = POSITION) -> DataFrame:
    """One row per delivered position; redelivered copies of a record collapse to one."""
    return df.dropDuplicates(list(position))


def device_day_pairs(startups: DataFrame) -> DataFrame:
    """Distinct ``(log_date, mid)`` pairs."""
    return startups.select("log_date", "mid").distinct()


def active_devices(startups: DataFrame, by: tuple[str, ...], name: str) -> DataFrame:
    """Number of distinct devices per ``by`` group (null keys form their own group)."""
    return startups.groupBy(*by).agg(F.count_distinct("mid").alias(name))


def active_devices_approx(startups: DataFrame, by: tuple[str, ...], name: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct devices per ``by`` group.

    The sketch is a fixed-size buffer per group and task, so memory and shuffle
    volume do not grow with the number of devices.  ``rsd`` is the relative
    standard deviation of the estimate.
    """
    return startups.groupBy(*by).agg(F.approx_count_distinct("mid", rsd).cast("bigint").alias(name))


def first_per_key(df: DataFrame, keys: tuple[str, ...], order: tuple[Column, ...]) -> DataFrame:
    """Keep the first row of each key by ``order``.

    ``row_number() = 1`` is planned as a window group limit, which keeps only
    the first row per key in each task before the shuffle.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def earliest_start() -> tuple[Column, ...]:
    """Order of start records: event time, then uid as text (nulls last), then queue position."""
    return (
        F.col("ts").asc(),
        F.col("uid").asc_nulls_last(),
        F.col("kafka_partition").asc(),
        F.col("kafka_offset").asc(),
    )


def first_startup_per_device_day(startups: DataFrame) -> DataFrame:
    """Each device's earliest start of each event day (ties: uid, then position)."""
    return first_per_key(startups, ("log_date", "mid"), earliest_start())


def set_key(log_date: Column) -> Column:
    """Name of a day's active-device set: ``'dau:' + log_date``."""
    return F.concat(F.lit(SET_PREFIX), log_date)


def set_day(key: Column) -> Column:
    """Day of a set name, the text after ``'dau:'``; null for other names."""
    return F.when(key.startswith(SET_PREFIX), F.substring(key, len(SET_PREFIX) + 1, 1 << 30))


def drop_seen(startups: DataFrame, seen_sets: DataFrame) -> DataFrame:
    """Start records whose ``(log_date, mid)`` is not in the day's set; repeats of unseen devices stay.

    ``seen_sets`` holds ``(set_key, mid)`` members.  The join is an equi anti
    join on ``(set_key, mid)``; Spark broadcasts the seen side when its measured
    size is small and otherwise shuffles both sides, splitting hot devices with
    adaptive skew-join handling.
    """
    keyed = startups.withColumn("_set_key", set_key(F.col("log_date")))
    seen = seen_sets.select(F.col("set_key").alias("_set_key"), F.col("mid").alias("_seen_mid"))
    cond = (keyed["_set_key"] == seen["_set_key"]) & (keyed["mid"] == seen["_seen_mid"])
    return keyed.join(seen, cond, "left_anti").drop("_set_key")


def new_devices_per_day(startups: DataFrame, seen_sets: DataFrame) -> DataFrame:
    """Devices counted on the first day they were ever active.

    Active days come from the start records and from the names of the sets a
    device is a member of.  Each device's first day is a partial-then-final
    ``min`` per device, then a count per day.
    """
    days = startups.select(F.col("log_date").alias("day"), "mid").unionByName(
        seen_sets.select(set_day(F.col("set_key")).alias("day"), "mid").where(F.col("day").isNotNull())
    )
    first = days.groupBy("mid").agg(F.min("day").alias("day"))
    return first.groupBy("day").agg(F.count(F.lit(1)).alias("new_devices"))


def retention(pairs: DataFrame, offsets: tuple[int, ...] = (1, 3, 7)) -> DataFrame:
    """Per day: active devices and how many of them are active again ``k`` days later.

    ``pairs`` holds distinct ``(log_date, mid)``.  Each later activity is mapped
    back to the day it counts for (``log_date - k``) and merged per
    ``(day, mid)``, so the join is an equi join of distinct pairs on both sides
    and no device is ever paired with more than one row.  Neither side is ever
    broadcast, whatever size Spark expects.  Columns: log_date, dau, then
    ``retained_<k>d`` for each offset.
    """
    ks = F.array(*[F.lit(k) for k in offsets])
    back = pairs.select("mid", F.col("log_date").alias("_later"), F.explode(ks).alias("_k")).select(
        "mid", F.date_sub(F.to_date("_later"), F.col("_k")).cast("string").alias("log_date"), "_k"
    )
    flags = back.groupBy("log_date", "mid").agg(
        *[F.max((F.col("_k") == k).cast("int")).alias(f"_r{k}") for k in offsets]
    )
    joined = pairs.select("log_date", "mid").join(flags.hint("merge"), ["log_date", "mid"], "left")
    return joined.groupBy("log_date").agg(
        F.count(F.lit(1)).alias("dau"),
        *[F.coalesce(F.sum(f"_r{k}"), F.lit(0)).cast("bigint").alias(f"retained_{k}d") for k in offsets],
    )


def rolling_devices(pairs: DataFrame, spans: tuple[int, ...] = (7, 28)) -> DataFrame:
    """Per day with activity: distinct devices active on it or in the days before, for each of ``spans`` days.

    ``pairs`` holds distinct ``(log_date, mid)``.  An active day keeps its device in the count for a
    whole span, or until the device's next active day takes over.  So each pair adds one on
    its day and takes one off later, and a running sum over the days gives exact counts;
    no device is repeated for the days of a span.  Columns: log_date, then ``devices_<n>``.
    """
    day = F.unix_date(F.to_date("log_date")).cast("long")
    following = F.lead("day").over(Window.partitionBy("mid").orderBy("day"))
    active = pairs.select("mid", day.alias("day")).withColumn("next", following)
    ends = [F.struct(F.least(F.col("day") + n, F.coalesce("next", F.col("day") + n)).alias("day"), *(F.lit(-1 if m == n else 0).alias(f"d{m}") for m in spans), F.lit(0).alias("starts")) for n in spans]
    begins = F.struct(F.col("day"), *(F.lit(1).alias(f"d{m}") for m in spans), F.lit(1).alias("starts"))
    changes = active.select(F.inline(F.array(begins, *ends)))
    by_day = changes.groupBy("day").agg(*(F.sum(f"d{m}").alias(f"d{m}") for m in spans), F.sum("starts").alias("starts"))
    so_far = Window.orderBy("day")  # one row for each day of the calendar at most
    counted = by_day.select("day", "starts", *(F.sum(f"d{m}").over(so_far).alias(f"devices_{m}") for m in spans)).where("starts > 0")
    return counted.select(F.date_from_unix_date(F.col("day").cast("int")).cast("string").alias("log_date"), *(f"devices_{m}" for m in spans))


def app_visits(starts: DataFrame, minutes: int = 30) -> DataFrame:
    """Visits of each device: starts of which none comes more than ``minutes`` after the one before.

    ``starts`` holds ``mid``, ``ts`` (epoch ms) and the number ``n`` of starts at that time.  A busy
    device is cut into days, so its starts are put in order by many tasks.  Columns: mid,
    first_ts, last_ts, starts.
    """
    moments = starts.groupBy("mid", "ts").agg(F.sum("n").alias("n"))
    day = F.floor(F.col("ts") / 86_400_000)
    after = carry_forward(moments, ["mid"], "ts", F.col("ts"), day, "previous")
    begins = F.when(F.col("previous").isNull() | (F.col("ts") - F.col("previous") > minutes * 60_000), F.col("ts"))
    visits = carry_forward(after, ["mid"], "ts", begins, day, "first_ts", own=True)
    return visits.groupBy("mid", "first_ts").agg(F.max("ts").alias("last_ts"), F.sum("n").alias("starts"))


def version_history(starts: DataFrame) -> DataFrame:
    """From when to when each device ran which app version.

    ``starts`` holds ``mid``, ``ts``, the version ``vs`` and the queue position of each start, once per position; a null version
    is one of its own.  A busy device is cut into days, so many tasks put its starts in order.  Columns: mid,
    stretch (from 1), vs, valid_from, valid_to (null for the last), starts.
    """
    # one sortable value per start, so that starts of the same time are ordered by position
    placed = starts.select("mid", "vs", F.struct("ts", *POSITION).alias("at"))
    day = F.floor(F.col("at.ts") / 86_400_000)
    after = carry_forward(placed, ["mid"], "at", F.struct("vs"), day, "previous")
    begins = F.when(F.col("previous").isNull() | ~F.col("previous.vs").eqNullSafe(F.col("vs")), F.col("at"))
    stretches = carry_forward(after, ["mid"], "at", begins, day, "first", own=True)
    found = stretches.groupBy("mid", "first").agg(F.first("vs").alias("vs"), F.count("*").alias("starts"))
    in_turn = Window.partitionBy("mid").orderBy("first")
    return found.select(
        "mid", F.row_number().over(in_turn).cast("long").alias("stretch"), "vs", F.col("first.ts").alias("valid_from"), F.lead("first.ts").over(in_turn).alias("valid_to"), "starts"
    )
