import collections
import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from actionlake.functions.text import java_split, line_tokens
from actionlake.operators import text as tx
from tests.models import java_split as java_split_model

# Each line with the tokens the JDK's String.split(" ") gives for it.
SPLIT_CASES = [
    ("a b", ["a", "b"]),
    ("a  b", ["a", "", "b"]),
    (" a", ["", "a"]),
    ("a b  ", ["a", "b"]),
    ("", [""]),
    (" ", []),
    ("a\tb", ["a\tb"]),
]


def test_line_tokens_follow_java_split(spark):
    df = spark.createDataFrame([(s,) for s, _ in SPLIT_CASES], "line string")
    got = [r.t for r in df.select(line_tokens(F.col("line")).alias("t")).collect()]
    assert got == [t for _, t in SPLIT_CASES]


def test_comma_split_edge_cases(spark):
    cases = ["7,7", "7,", ",", ",,7", "", " 7", "7,,8", None]
    df = spark.createDataFrame([(c,) for c in cases], "s string")
    got = [r.t for r in df.select(java_split(F.col("s"), ",").alias("t")).collect()]
    assert got == [java_split_model(c, ",") for c in cases]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet=" ab,\t\r_", max_size=8), min_size=1, max_size=20))
def test_split_matches_model_on_random_text(spark, lines):
    df = spark.createDataFrame([(s,) for s in lines], "s string")
    out = df.select(java_split(F.col("s"), " ").alias("sp"), java_split(F.col("s"), ",").alias("cm")).collect()
    assert [r.sp for r in out] == [java_split_model(s, " ") for s in lines]
    assert [r.cm for r in out] == [java_split_model(s, ",") for s in lines]


def test_word_count_keeps_case_punctuation_and_empty_tokens(spark):
    lines = ["Hello hello  HELLO", "naïve, ß.", "", "   ", "a\tb a", " lead"]
    df = spark.createDataFrame([(s,) for s in lines], "line string")
    got = {r.word: r["count"] for r in tx.word_count(df).collect()}
    expected = collections.Counter(t for s in lines for t in java_split_model(s, " "))
    assert got == dict(expected)


def test_tokenize_positions(spark):
    df = spark.createDataFrame([("p", 1, "x  y"), ("p", 2, " ")], "path string, line_no long, line string")
    got = [tuple(r) for r in tx.tokenize(df, keep=("path", "line_no")).orderBy("line_no", "pos").collect()]
    assert got == [("p", 1, 1, "x"), ("p", 1, 2, ""), ("p", 1, 3, "y")]


def test_documents_split_on_newlines_only(spark):
    docs = spark.createDataFrame([("a b\nc\r d\n",), (None,)], "text string")
    lines = [r.line for r in tx.documents_to_lines(docs).collect()]
    assert lines == ["a b", "c\r d", ""]


def test_word_count_file_format_round_trip(spark, scratch):
    counts = spark.createDataFrame([("a,b", 2), ("", 5), ("(x)", 1)], "word string, count long")
    out = f"{scratch}/wc"
    tx.format_word_count(counts).write.text(out)
    lines = sorted(r.value for r in spark.read.text(out).collect())
    assert lines == ["((x),1)", "(,5)", "(a,b,2)"]
    back = {(r.word, r["count"]) for r in tx.parse_word_count(spark.read.text(out)).collect()}
    assert back == {("a,b", 2), ("", 5), ("(x)", 1)}


def test_search_index_moves_texts_and_not_their_words(spark, monkeypatch):
    monkeypatch.setattr(tx, "COUNTED_BYTES", 4)  # several parts for a few letters
    docs = spark.createDataFrame([(1, "a b a"), (1, "a"), (2, "b\nc"), (3, None)], "doc_id long, text string")
    index = tx.search_index(docs)
    got = {(r.word, r.doc_id): (r["count"], round(r.weight, 9)) for r in index.collect()}
    one, two = (round(math.log(3 / n), 9) for n in (1, 2))
    assert got == {("a", 1): (3, round(3 * math.log(3), 9)), ("b", 1): (1, two), ("b", 2): (1, two), ("c", 2): (1, one)}
    plan = index._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(doc_id" in plan and "hashpartitioning(word#" in plan
    assert not re.search(r"hashpartitioning\(word#\d+, doc_id", plan)
