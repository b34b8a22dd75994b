"""Physical-plan checks: shuffles, pushdown, pruning and Python evaluation."""

import re

import pytest

from actionlake.plans import clickstream, dataflow, text


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def optimized(df) -> str:
    return df._jdf.queryExecution().sparkPlan().toString()


def test_top_categories_is_one_shuffle_then_take_ordered(spark, sf001):
    p = plan(clickstream.top_categories(spark, sf001))
    assert "TakeOrderedAndProject" in p
    assert len(re.findall(r"Exchange hashpartitioning", p)) == 1
    assert "Python" not in p


def test_funnel_aggregates_partially_before_the_shuffle(spark, sf001):
    p = plan(clickstream.category_funnel_daily(spark, sf001))
    assert "partial_count" in p


def test_filter_pushed_to_parquet_scan(spark, sf001):
    p = plan(dataflow.filter_rows(spark, sf001))
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThan\(page_id,10\)", p)


def test_projection_prunes_read_schema(spark, sf001):
    p = plan(dataflow.project_columns(spark, sf001))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", p).group(1)
    assert sorted(f.split(":")[0] for f in schema.split(",")) == ["date", "page_id", "session_id", "user_id"]


@pytest.mark.parametrize(
    "job",
    [
        clickstream.top_categories,
        clickstream.action_lines_parsed,
        dataflow.session_pages,
        dataflow.subtract,
        text.document_word_count,
    ],
)
def test_no_python_evaluation_in_built_in_jobs(spark, sf001, job):
    p = plan(job(spark, sf001))
    assert "Python" not in p and "ArrowEval" not in p
