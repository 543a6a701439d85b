"""Approximate answers stay inside their error bounds against exact computations."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from cardiostream.operators.sketches import heavy_hitters
from cardiostream.plans import exam_log, topic


def test_distinct_subjects_estimate(spark, sf001):
    est = {r[0]: r[1] for r in topic.approx_distinct_subjects_per_window(spark, sf001).collect()}
    exact = {r[0]: r[1] for r in topic.window_subject_counts(spark, sf001).select("window_start", "subjects").collect()}
    assert set(est) == set(exact)
    errors = [abs(est[w] - exact[w]) / max(exact[w], 1) for w in exact]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_quartile_ranks(spark, sf001):
    got = {r["age"]: r for r in exam_log.approx_ap_hi_quartiles_by_age(spark, sf001).collect()}
    values = {}
    for r in spark.read.parquet(f"{sf001}/exam_log.parquet").select("age", "ap_hi").collect():
        if r["ap_hi"] is not None:
            values.setdefault(r["age"], []).append(r["ap_hi"])
    for age, row in got.items():
        vs = sorted(values.get(age, []))
        assert row["n"] == len(vs)
        for q, name in ((0.25, "q1"), (0.5, "median"), (0.75, "q3")):
            if not vs:
                assert row[name] is None
                continue
            lo = sum(v < row[name] for v in vs)
            hi = sum(v <= row[name] for v in vs)
            target = q * len(vs)
            assert lo - 0.01 * len(vs) - 1 <= target <= hi + 0.01 * len(vs) + 1, (age, name)


def test_heavy_hitters_with_a_hot_key(spark):
    # Made-up ids: one id holds a third of the rows, a few hold about 1-2%.
    rows = [(7,)] * 3000 + [(11,)] * 200 + [(12,)] * 95 + [(13,)] * 85 + [(None,)] * 500
    rows += [(1000 + i % 2500,) for i in range(5120)]
    df = spark.createDataFrame(rows, "id int").repartition(8)
    n = len(rows)
    got = {r["id"]: r["estimate"] for r in heavy_hitters(df, "id", 0.01, 1000).collect()}
    exact = {}
    for (i,) in rows:
        if i is not None:
            exact[i] = exact.get(i, 0) + 1
    for i, c in exact.items():
        if c >= 0.011 * n:
            assert i in got
    for i, e in got.items():
        assert exact[i] >= 0.009 * n
        assert abs(e - exact[i]) <= 0.001 * n


def test_heavy_subjects_query(spark, sf001):
    got = {r["id"]: r["messages_estimate"] for r in topic.approx_heavy_subjects(spark, sf001).collect()}
    keyed = topic.parse_keyed_records(spark, sf001)
    n = keyed.count()
    exact = {r["id"]: r["count"] for r in keyed.where(F.col("id").isNotNull()).groupBy("id").count().collect()}
    assert {i for i, c in exact.items() if c >= 0.011 * n} <= set(got)
    assert all(exact[i] >= 0.009 * n and abs(e - exact[i]) <= 0.001 * n for i, e in got.items())


def test_sampled_prevalence_bound(spark, sf001):
    exact = {r["year"]: r["rate"] for r in exam_log.yearly_disease_prevalence(spark, sf001).collect()}
    for r in exam_log.sampled_yearly_prevalence(spark, sf001).collect():
        p = exact[r["year"]]
        if r["sampled"] >= 100:
            assert abs(r["rate_estimate"] - p) <= 4 * math.sqrt(p * (1 - p) / r["sampled"])
