"""Small daily summaries from which any span of days can be reported."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Size of a summary of lengths: its percentiles are off by less than 0.1 per cent of the values.
LENGTHS_K = 4096
#: Size of a summary of devices, as a power of two: shared devices are off by about 0.5 per cent of all.
DEVICES_LG_K = 15


def session_length_summaries(sessions: DataFrame) -> DataFrame:
    """Per day: the number of sessions, and a sketch of their lengths.

    ``sessions`` holds ``start_time`` and ``seconds``; a session belongs to the day on which it starts,
    and one without a time counts nowhere.  Columns: day, sessions, lengths.
    """
    real = sessions.where("start_time is not null").select(F.substring("start_time", 1, 10).alias("day"), "seconds")
    return real.groupBy("day").agg(F.count("*").alias("sessions"), F.kll_sketch_agg_bigint("seconds", LENGTHS_K).alias("lengths"))


def length_percentiles(summaries: DataFrame, days: int, percents: tuple[int, ...] = (50, 90, 99)) -> DataFrame:
    """Percentiles of all sessions of each period, which is the first ``days`` characters of a day: 10 for days, 7 for months.

    Columns: period, sessions, then ``p<percent>``.
    """
    merged = summaries.groupBy(F.substring("day", 1, days).alias("period")).agg(F.sum("sessions").alias("sessions"), F.kll_merge_agg_bigint("lengths").alias("lengths"))
    return merged.select("period", "sessions", *(F.kll_sketch_get_quantile_bigint("lengths", F.lit(p / 100)).alias(f"p{p}") for p in percents))


def channel_summaries(uses: DataFrame) -> DataFrame:
    """Per day and channel: a sketch of the devices in ``uses`` (log_date, mid, ch).  Columns: day, ch, devices."""
    known = uses.where("ch is not null")
    return known.groupBy(F.col("log_date").alias("day"), "ch").agg(F.theta_sketch_agg("mid", DEVICES_LG_K).alias("devices"))


def channel_overlap(summaries: DataFrame) -> DataFrame:
    """Estimated number of devices that each two channels share in a month.  Columns: month, ch_a, ch_b, shared_estimate."""
    months = summaries.groupBy(F.substring("day", 1, 7).alias("month"), "ch").agg(F.theta_union_agg("devices", DEVICES_LG_K).alias("devices"))
    a, b = (months.select("month", F.col("ch").alias(f"ch_{side}"), F.col("devices").alias(side)) for side in "ab")
    shared = F.theta_sketch_estimate(F.theta_intersection("a", "b"))
    return a.join(b, "month").where("ch_a < ch_b").select("month", "ch_a", "ch_b", shared.alias("shared_estimate"))
