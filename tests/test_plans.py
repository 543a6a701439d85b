"""Physical plans: no Python in the parse, pruned scans, the expected number of shuffles."""

from __future__ import annotations

from cardiostream.operators.latest import latest_table_rows
from cardiostream.operators.records import parse_keyed, parse_log
from cardiostream.plans import exam_log, latest_table, topic


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_parse_runs_without_python_and_without_shuffle(spark, sf001):
    env = spark.read.parquet(f"{sf001}/exam_topic.parquet")
    for df in (parse_log(env), parse_keyed(env)):
        plan = plan_of(df)
        assert "Python" not in plan and "ArrowEval" not in plan
        assert "Exchange" not in plan


def test_latest_per_key_shuffles_once(spark, sf001):
    env = spark.read.parquet(f"{sf001}/exam_topic.parquet")
    plan = plan_of(latest_table_rows(parse_keyed(env, keep=["partition", "offset"])))
    assert plan.count("Exchange") == 1


def test_pruned_scans(spark, sf001):
    plan = plan_of(exam_log.dashboard_gender_counts(spark, sf001))
    assert "struct<gender:int>" in plan
    plan = plan_of(latest_table.latest_table_high_water_mark(spark, sf001))
    assert "PushedAggregation: [MAX(id)]" in plan


def test_newest_per_key_aggregates_before_the_shuffle(spark, sf001):
    env = spark.read.parquet(f"{sf001}/exam_topic.parquet")
    plan = plan_of(latest_table_rows(parse_keyed(env, keep=["partition", "offset"])))
    below_exchange = plan.split("Exchange", 1)[1]
    assert "partial_max_by" in below_exchange


def test_timeline_shuffles_its_messages_once(spark, sf001):
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # shared shuffles then show before the query runs
    try:
        plan = plan_of(topic.subject_exam_timeline(spark, sf001))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert plan.count("ReusedExchange") == 1
    # the messages, the summary of their buckets by subject, and what it brings back to the buckets
    assert plan.count("Exchange hashpartitioning") == 3
