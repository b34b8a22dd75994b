import collections

from pyspark.sql import functions as F

from actionlake.operators import behaviour
from actionlake.operators import clickstream as cs
from actionlake.schemas import ACTION_FIELDS, VISIT_ACTION
from actionlake.sources.action_log import (
    TAB_DIALECT,
    UNDERSCORE_DIALECT,
    parse_action_lines,
    reject_action_lines,
)
from tests.models import classify


def line(*fields, sep="\t"):
    return sep.join(str(f) for f in fields)


def action(date="2024-03-01", user=1, page=5, keyword="\\N", click=-1, cprod=-1, orders="\\N", pays="\\N", city=3):
    """A made-up 13-field action line in the tab dialect."""
    oprod = "\\N" if orders == "\\N" else "1"
    pprod = "\\N" if pays == "\\N" else "1"
    return line(date, user, f"s-{user}", page, f"{date} 10:00:00", keyword, click, cprod, orders, oprod, pays, pprod, city)


# Made-up log: category 7 ties with 70 on clicks and wins on orders; 8 is only paid for.
MIXED_LOG = [
    action(click=70, cprod=1),
    action(click=7, cprod=2, user=2),
    action(orders="7,9", user=2),
    action(pays="8,8,7", user=3),
    action(keyword="red shoes", user=3),
]


def lines_df(spark, lines):
    return spark.createDataFrame([("f", i + 1, s) for i, s in enumerate(lines)], "path string, line_no long, line string")


def test_funnel_of_a_mixed_log_and_its_best_three(spark):
    parsed = parse_action_lines(lines_df(spark, MIXED_LOG))
    funnel = cs.category_funnel(parsed, columns=cs.parsed_log_columns)
    rows = {r.category_id: (r.click_count, r.order_count, r.pay_count) for r in funnel.collect()}
    assert rows == {"70": (1, 0, 0), "7": (1, 1, 1), "9": (0, 1, 0), "8": (0, 0, 2)}
    assert cs.category_action_counts(parsed, columns=cs.parsed_log_columns).count() == 6
    assert [r.category_id for r in cs.top_categories(funnel, 3).collect()] == ["7", "70", "9"]


def test_precedence_repeats_and_trailing_commas(spark):
    lines = [
        action(click=7, cprod=1, orders="8"),  # click wins over order
        action(orders="9", pays="10"),  # order wins over pay
        action(orders="7,7"),  # a repeated id counts twice
        action(orders="7,"),  # a trailing empty id is dropped
        action(orders=","),  # only separators: an order with no ids
        action(pays=" 7"),  # untrimmed: ' 7' is its own id
    ]
    parsed = parse_action_lines(lines_df(spark, lines))
    got = collections.Counter((r.category_id, r.action) for r in cs.classify_actions(parsed, columns=cs.parsed_log_columns).collect())
    assert got == collections.Counter({("7", "click"): 1, ("9", "order"): 1, ("7", "order"): 3, (" 7", "pay"): 1})


def test_bad_lines_are_set_aside(spark):
    good = action(click=4, cprod=1)
    lines = [
        good,
        good + "\textra",  # 14 fields: accepted
        "\t".join(good.split("\t")[:12]),  # 12 fields
        good.replace("\t5\t", "\tfive\t", 1),  # non-numeric page id
        good[:-1] + "3\r",  # carriage return on the last field
        good.replace("\t4\t", "\t 4\t", 1),  # padded click category
        "",  # blank line
        line("2024-03-01", "99999999999999999999", "s", 1, "t", "\\N", -1, -1, "\\N", "\\N", "\\N", "\\N", 1),
    ]
    df = lines_df(spark, lines)
    parsed = parse_action_lines(df)
    assert sorted(r.line_no for r in parsed.collect()) == [1, 2]
    rejects = reject_action_lines(df).collect()
    assert sorted(r.line_no for r in rejects) == [3, 4, 5, 6, 7, 8]
    assert {r.line_no: r.line for r in rejects}[5] == lines[4]
    assert parse_action_lines(df.limit(0)).count() == 0


def test_parsed_record_types(spark):
    df = lines_df(spark, [action(keyword="kw", orders="", pays="\\N")])
    r = parse_action_lines(df).collect()[0]
    assert r.search_keyword == "kw"
    assert r.click_category_id is None and r.click_product_id is None
    assert r.order_category_ids == [""]
    assert r.pay_category_ids is None
    assert r.user_id == 1 and r.city_id == 3


def test_underscore_dialect(spark):
    def u(*fields):
        return "_".join(str(f) for f in fields)

    lines = [
        u("2024-03-01", 1, "s1", 2, "2024-03-01 10:00:00", "null", 5, 9, "null", "null", "null", "null", 3),
        u("2024-03-01", 1, "s1", 2, "2024-03-01 10:00:00", "a_b", -1, -1, "null", "null", "null", "null", 3),
        u("2024-03-01", 1, "s1", 2, "2024-03-01 10:00:00", "kw", -1, -1, "6,7", "1,2", "null", "null", 3),
    ]
    df = lines_df(spark, lines)
    parsed = parse_action_lines(df, dialect=UNDERSCORE_DIALECT)
    assert sorted(r.line_no for r in parsed.collect()) == [1, 3]
    assert [r.line_no for r in reject_action_lines(df, dialect=UNDERSCORE_DIALECT).collect()] == [2]
    funnel = {r.category_id: (r.click_count, r.order_count) for r in cs.category_funnel(parsed, columns=cs.parsed_log_columns).collect()}
    assert funnel == {"5": (1, 0), "6": (0, 1), "7": (0, 1)}
    assert TAB_DIALECT == ("\t", "\\N")


def visit_rows():
    """Made-up typed action rows, including repeats and dirty id lists."""
    base = dict(zip(ACTION_FIELDS, ["2024-03-01", 1, "s", 1, "t", None, -1, -1, None, None, None, None, 1]))
    rows = []
    specs = [
        ("2024-03-01", 1, 3, None, None),
        ("2024-03-01", 1, 3, None, None),
        ("2024-03-01", 2, -1, "3,3,", None),
        ("2024-03-02", 2, -1, None, "12, 3"),
        ("2024-03-02", 3, 12, "4", None),
        ("2024-03-02", 3, -1, "", None),
        ("2024-03-03", 1, -1, None, "21,22"),
        ("2024-03-03", 2, -1, None, None),
    ]
    for date, city, click, orders, pays in specs:
        r = dict(base, date=date, city_id=city, click_category_id=click, order_category_ids=orders, pay_category_ids=pays)
        rows.append(tuple(r[f] for f in ACTION_FIELDS))
    return rows


def model_funnel(rows, key=lambda r: ()):
    out = collections.defaultdict(lambda: [0, 0, 0])
    idx = {f: i for i, f in enumerate(ACTION_FIELDS)}
    for r in rows:
        for act, cat in classify(r[idx["click_category_id"]], r[idx["order_category_ids"]], r[idx["pay_category_ids"]]):
            out[(*key(r), cat)][["click", "order", "pay"].index(act)] += 1
    return {k: tuple(v) for k, v in out.items()}


def test_visit_action_funnel_matches_model(spark):
    rows = visit_rows()
    df = spark.createDataFrame(rows, VISIT_ACTION)
    got = {(r.category_id,): (r.click_count, r.order_count, r.pay_count) for r in cs.category_funnel(df).collect()}
    assert got == model_funnel(rows)
    daily = cs.category_funnel(df, by=("date",)).collect()
    got_daily = {(r.date, r.category_id): (r.click_count, r.order_count, r.pay_count) for r in daily}
    assert got_daily == model_funnel(rows, key=lambda r: (r[0],))


def test_merged_partial_counts_equal_whole(spark):
    df = spark.createDataFrame(visit_rows(), VISIT_ACTION)
    whole = {tuple(r) for r in cs.category_action_counts(df).collect()}
    parts = [cs.category_action_counts(df.where(F.col("date") == d)) for d in ("2024-03-01", "2024-03-02", "2024-03-03")]
    merged = {tuple(r) for r in cs.merge_counts(parts, ("category_id", "action")).select("category_id", "action", "n").collect()}
    assert merged == whole
    pivoted = {tuple(r) for r in cs.funnel_from_counts(cs.category_action_counts(df)).collect()}
    assert pivoted == {tuple(r) for r in cs.category_funnel(df).collect()}


def test_top_per_city_ranks_with_text_tie_break(spark):
    df = spark.createDataFrame(visit_rows(), VISIT_ACTION)
    funnel = cs.category_funnel(df, by=("city_id",))
    got = [tuple(r) for r in cs.top_categories_per_group(funnel, ("city_id",), 3).orderBy("city_id", "rank").collect()]
    assert got[0] == (1, 1, "3", 2, 0, 0)
    city3 = [r for r in got if r[0] == 3]
    assert [r[2] for r in city3] == ["12", ""]
    assert all(1 <= r[1] <= 3 for r in got)


def test_top_sessions_per_category_ranks_by_clicks_then_session(spark):
    base = dict(zip(ACTION_FIELDS, ["2024-03-01", 1, "s", 1, "t", None, -1, -1, None, None, None, None, 1]))
    specs = [("b", 7), ("b", 7), ("a", 7), ("c", 7), ("c", 7), ("z", 8), ("a", 9), ("a", -1)]
    rows = [tuple(dict(base, session_id=s, click_category_id=c)[f] for f in ACTION_FIELDS) for s, c in specs]
    df = spark.createDataFrame(rows, VISIT_ACTION)
    cats = spark.createDataFrame([("7",), ("8",)], "category_id string")
    got = [tuple(r) for r in cs.top_sessions_per_category(df, cats, 2).orderBy("category_id", "rank").collect()]
    assert got == [("7", 1, "b", 2), ("7", 2, "c", 2), ("8", 1, "z", 1)]


def test_strict_mode_fails_on_a_bad_line(spark):
    import pytest

    good = action(click=4, cprod=1)
    assert parse_action_lines(lines_df(spark, [good]), on_bad="raise").count() == 1
    with pytest.raises(Exception, match="bad action line"):
        parse_action_lines(lines_df(spark, [good, "short\tline"]), on_bad="raise").collect()

def test_totals_list_users_without_multiplying_them(spark):
    rows = [("d1", 1, 7, 5, None), ("d1", 1, 7, 5, None), ("d1", 2, 7, -1, "3"), ("d2", 1, 7, 5, None), ("d2", 1, 8, 5, None), ("d2", 1, 8, -1, None)]
    df = spark.createDataFrame(rows, "date string, city_id long, user_id long, click_category_id long, order_category_ids string").withColumn("pay_category_ids", F.lit(None).cast("string"))
    report = behaviour.action_totals(df)
    got = {tuple(r)[:3]: tuple(r)[3:] for r in report.collect()}
    assert got == {
        ("d1", 1, "click"): (2, 1), ("d1", 1, None): (2, 1), ("d1", 2, "order"): (1, 1), ("d1", 2, None): (1, 1), ("d2", 1, "click"): (2, 2), ("d2", 1, None): (2, 2),
        ("d1", None, "click"): (2, 1), ("d1", None, "order"): (1, 1), ("d1", None, None): (3, 1), ("d2", None, "click"): (2, 2), ("d2", None, None): (2, 2),
        (None, 1, "click"): (4, 2), (None, 1, None): (4, 2), (None, 2, "order"): (1, 1), (None, 2, None): (1, 1),
        (None, None, "click"): (4, 2), (None, None, "order"): (1, 1), (None, None, None): (5, 2),
    }
    assert "explode" not in report._jdf.queryExecution().executedPlan().toString()
