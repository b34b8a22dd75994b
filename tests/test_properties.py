"""Randomised checks of the log parser and the action classifier against plain-Python models."""

import collections
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from actionlake.operators import clickstream as cs
from actionlake.schemas import ACTION_FIELDS, VISIT_ACTION
from actionlake.sources.action_log import parse_action_lines, reject_action_lines
from tests.models import classify, java_split

NUMERIC_POSITIONS = (1, 3, 6, 7, 12)


def line_is_good(line: str) -> bool:
    fields = line.split("\t")
    if len(fields) < 13:
        return False
    for i in NUMERIC_POSITIONS:
        f = fields[i]
        if not re.fullmatch(r"-?[0-9]+", f) or not -(2**63) <= int(f) < 2**63:
            return False
    return True


# Made-up field values, including deliberately broken ones.
field = st.one_of(
    st.sampled_from(["", "\\N", "-1", "7", "007", "-0", " 7", "7 ", "7\r", "x", "9223372036854775807", "9223372036854775808", "0000000000000000000001"]),
    st.integers(-5, 99).map(str),
)
line = st.lists(field, min_size=0, max_size=15).map("\t".join)


@settings(max_examples=25, deadline=None)
@given(st.lists(line, min_size=1, max_size=25))
def test_parse_and_reject_split_lines_like_the_model(spark, lines):
    df = spark.createDataFrame([("f", i, s) for i, s in enumerate(lines)], "path string, line_no long, line string")
    good = sorted(r.line_no for r in parse_action_lines(df).collect())
    bad = sorted(r.line_no for r in reject_action_lines(df).collect())
    assert good == [i for i, s in enumerate(lines) if line_is_good(s)]
    assert bad == [i for i, s in enumerate(lines) if not line_is_good(s)]


ids = st.one_of(st.none(), st.lists(st.sampled_from(["1", "2", " 2", "", "33"]), max_size=4).map(",".join), st.just(","), st.just("3,,"))


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.sampled_from([-1, -1, 4, 12]), ids, ids), min_size=1, max_size=20))
def test_classification_matches_the_model(spark, specs):
    base = dict(zip(ACTION_FIELDS, ["2024-03-01", 1, "s", 1, "t", None, -1, -1, None, None, None, None, 1]))
    rows = [
        tuple(dict(base, click_category_id=c, order_category_ids=o, pay_category_ids=p)[f] for f in ACTION_FIELDS)
        for c, o, p in specs
    ]
    df = spark.createDataFrame(rows, VISIT_ACTION)
    got = collections.Counter((r.action, r.category_id) for r in cs.classify_actions(df).collect())
    expected = collections.Counter(pair for c, o, p in specs for pair in classify(c, o, p))
    assert got == expected
    assert java_split(",", ",") == []


def start_is_valid(value: str) -> bool:
    import json

    try:
        obj = json.loads(value)
    except ValueError:
        return False
    if not isinstance(obj, dict):
        return False
    mid, ts = obj.get("mid"), obj.get("ts")
    if not isinstance(mid, str) or mid == "":
        return False
    if isinstance(ts, bool):
        return False
    if isinstance(ts, int):
        return -(2**63) <= ts < 2**63
    return isinstance(ts, str) and re.fullmatch(r"[0-9]+", ts) is not None and int(ts) < 2**63


# Made-up app-start messages, some deliberately broken or truncated.
mids = st.one_of(st.none(), st.sampled_from(["", "m1", "mid_ü", "{x}", 5, {"x": 1}, [1], True]))
tss = st.one_of(
    st.none(),
    st.booleans(),
    st.integers(-(2**64), 2**64),
    st.floats(allow_nan=False, allow_infinity=False),
    st.sampled_from(["1709252133777", "17x", "", " 1", "-5", "99999999999999999999", {"t": 1}]),
)


@st.composite
def message(draw):
    import json

    body = {}
    if draw(st.booleans()):
        body["mid"] = draw(mids)
    if draw(st.booleans()):
        body["MID"] = "wrong-case"
    if draw(st.booleans()):
        body["ts"] = draw(tss)
    if draw(st.booleans()):
        body["extra"] = {"nested": [1, "two", None]}
    text = json.dumps(body, ensure_ascii=draw(st.booleans()))
    cut = draw(st.integers(0, 3))
    return text[: len(text) - cut] if cut else text


@settings(max_examples=25, deadline=None)
@given(st.lists(message(), min_size=1, max_size=20))
def test_startup_validity_matches_the_model(spark, values):
    from actionlake.operators import activity as act
    from actionlake.schemas import MESSAGE

    df = spark.createDataFrame([(0, i, None, "dau", None, v) for i, v in enumerate(values)], MESSAGE)
    valid = sorted(r.kafka_offset for r in act.decode_startups(df).collect())
    rejected = sorted(r.kafka_offset for r in act.startup_rejects(df).collect())
    assert valid == [i for i, v in enumerate(values) if start_is_valid(v)]
    assert rejected == [i for i, v in enumerate(values) if not start_is_valid(v)]
