"""Reports from daily summaries, compared with exact answers on made-up rows."""

import random
from bisect import bisect_left, bisect_right
from collections import defaultdict
from pathlib import Path

from actionlake.operators import summaries, upkeep


def test_percentiles_of_days_and_months_are_within_half_a_percent(spark):
    rng = random.Random(3)
    rows = [(f"2024-0{rng.randint(1, 2)}-0{rng.randint(1, 3)} 10:00:00", int(rng.paretovariate(1.2) * 10)) for _ in range(60_000)] + [(None, None)]
    daily = summaries.session_length_summaries(spark.createDataFrame(rows, "start_time string, seconds long"))
    for size, periods in ((10, 6), (7, 2)):
        lengths = defaultdict(list)
        for time, seconds in rows[:-1]:
            lengths[time[:size]].append(seconds)
        found = summaries.length_percentiles(daily, size).collect()
        assert len(found) == periods
        for row in found:
            held = sorted(lengths[row.period])
            assert row.sessions == len(held)
            for percent in (50, 90, 99):
                value = row[f"p{percent}"]
                assert bisect_left(held, value) <= (percent + 0.5) / 100 * len(held) and bisect_right(held, value) >= (percent - 0.5) / 100 * len(held)


def test_shared_devices_are_within_three_percent_of_all(spark):
    uses = [("2024-03-0%d" % (k % 3 + 1), f"d{k}", ch) for k in range(60_000) for ch in ("web" if k % 2 else "app", "ads" if k % 5 else None)] + [("2024-03-01", "x", "shop")]
    found = {(r.ch_a, r.ch_b): r.shared_estimate for r in summaries.channel_overlap(summaries.channel_summaries(spark.createDataFrame(uses, "log_date string, mid string, ch string"))).collect()}
    assert found.keys() == {("ads", "app"), ("ads", "web"), ("app", "web"), ("ads", "shop"), ("app", "shop"), ("shop", "web")}
    assert abs(found["ads", "app"] - 24_000) < 0.03 * 54_000 and found["app", "web"] == found["ads", "shop"] == 0


def test_a_load_rewrites_its_days_only_and_may_come_again(spark, scratch):
    columns = "date string, action_time string, click_category_id long, order_category_ids string, pay_category_ids string"
    rows = [("d1", "2024-01-01 10:00:00", 7, None, None), ("d1", "2024-01-02 10:00:00", -1, "7,8", None), ("d2", "2024-01-02 11:00:00", 7, None, None), ("d3", "2024-01-03 11:00:00", -1, None, "8")]

    def load(date):
        upkeep.apply_load(spark, spark.createDataFrame([r for r in rows if r[0] == date], columns), date, scratch)
        return {tuple(r) for r in upkeep.read_funnel(spark, scratch).collect()}

    first = load("d1")
    written = {p.name: p.stat().st_mtime_ns for p in Path(scratch).glob("funnel/day=2024-01-01/*.parquet")}
    for date in ("d3", "d2", "d2", "d3"):
        found = load(date)
    assert first == {("2024-01-01", "7", 1, 0, 0), ("2024-01-02", "7", 0, 1, 0), ("2024-01-02", "8", 0, 1, 0)}
    assert found == {("2024-01-01", "7", 1, 0, 0), ("2024-01-02", "7", 1, 1, 0), ("2024-01-02", "8", 0, 1, 0), ("2024-01-03", "8", 0, 0, 1)}
    assert written == {p.name: p.stat().st_mtime_ns for p in Path(scratch).glob("funnel/day=2024-01-01/*.parquet")}
