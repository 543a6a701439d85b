"""Learned jobs: held-out ranking quality, segment assignment and implausibility scores."""

from __future__ import annotations

import numpy as np
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from cardiostream.operators import models
from cardiostream.operators.models import odds_ratios
from cardiostream.operators.quality import EXPECTED_CODES
from cardiostream.plans import models as model_queries


def test_risk_model_ranks_latest_records(spark, sf001):
    scored = model_queries.cardio_risk_model(spark, sf001)
    latest = spark.read.parquet(f"{sf001}/latest_exams.parquet")
    rows = (scored.join(latest.select("window_start", "id", "etl_time", "cardio"),
                        ["window_start", "id", "etl_time"])
            .where(F.col("cardio").isin(0, 1))
            .select(F.col("risk"), F.col("cardio").cast("double").alias("label")))
    assert scored.where((F.col("risk") < 0) | (F.col("risk") > 1)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="risk", labelCol="label",
                                        metricName="areaUnderROC").evaluate(rows)
    assert auc >= 0.68


def test_rows_with_missing_features_are_not_scored(spark, sf001):
    model = models.fit_risk_model(spark.read.parquet(f"{sf001}/exam_log.parquet"))
    # Made-up records: one complete, one without a weight, one with a NaN weight.
    rows = spark.createDataFrame(
        [(1, 50, 1, 160, 60.0, 120, 80, 1, 1, 0, 0, 1), (2, 50, 1, 160, None, 120, 80, 1, 1, 0, 0, 1),
         (3, 50, 1, 160, float("nan"), 120, 80, 1, 1, 0, 0, 1)],
        "id int, age int, gender int, height int, weight float, ap_hi int, ap_lo int, cholesterol int, "
        "gluc int, smoke int, alco int, active int")
    assert [r["id"] for r in models.score_risk(model, rows, ["id"]).collect()] == [1]


def test_segments_cover_every_exam(spark, sf001):
    seg = model_queries.exam_segments_kmeans(spark, sf001)
    assert {r["segment"] for r in seg.select("segment").distinct().collect()} == {0, 1, 2, 3, None}
    exams = spark.read.parquet(f"{sf001}/exam_log.parquet")
    assert seg.count() == exams.count()
    absurd = F.col("ap_hi") > 250
    assert seg.where(absurd).count() == exams.where(absurd).count() > 0
    means = seg.groupBy("segment").agg(F.avg("ap_hi").alias("m")).collect()
    assert max(r["m"] for r in means) - min(r["m"] for r in means) > 5


def test_anomaly_scores_flag_absurd_pressures(spark):
    # Made-up exams: typical values, then a pressure typo and a missing height.
    rows = [(50, 165, 70.0, 120, 80)] * 50 + [(51, 170, 75.0, 125, 82)] * 50 + [(45, 160, 60.0, 110, 70)] * 50
    rows += [(50, 165, 70.0, 14020, 80), (50, None, 70.0, 120, 80)]
    df = spark.createDataFrame(rows, "age int, height int, weight float, ap_hi int, ap_lo int")
    scales = models.robust_scales(df)
    scored = models.anomaly_scores(df, scales).collect()
    flagged = [r for r in scored if r["is_anomaly"]]
    assert {(r["ap_hi"], r["height"]) for r in flagged} == {(14020, 165), (120, None)}
    assert {r["worst_feature"] for r in flagged} == {"ap_hi", "height"}


def test_segment_profiles_and_window_risk(spark, sf001):
    profiles = model_queries.exam_segment_profiles(spark, sf001).collect()
    assert sum(r["exams"] for r in profiles) == model_queries.exam_segments_kmeans(spark, sf001).count()
    assert all(0 <= r["rate"] <= 1 for r in profiles)
    risk = model_queries.latest_window_risk(spark, sf001)
    latest_windows = spark.read.parquet(f"{sf001}/latest_exams.parquet").select("window_start").distinct()
    assert risk.count() <= latest_windows.count()
    assert risk.where((F.col("mean_risk") < 0) | (F.col("mean_risk") > 1)).count() == 0
    assert risk.agg(F.sum("scored")).first()[0] == model_queries.cardio_risk_model(spark, sf001).count()


def test_odds_ratios_solve_the_likelihood_equations(spark, sf001):
    """Newton's method over single exams, in numpy, gives the same ratios and intervals."""
    log = spark.read.parquet(f"{sf001}/exam_log.parquet")
    found = {(r.factor, r.level): r for r in odds_ratios(log).collect()}
    data = log.toPandas().dropna(subset=["age", "height", "weight", *EXPECTED_CODES])
    data = data[(data.age >= 0) & (data.height > 0) & np.isfinite(data.weight)]
    for name, codes in EXPECTED_CODES.items():
        data = data[data[name].isin(codes)]
    body = data.weight.astype("float64") / (data.height / 100.0) ** 2
    band = np.searchsorted([18.5, 23.0, 25.0, 30.0], body, side="right")
    columns = {("age", "year"): data.age, ("gender", "women"): data.gender == 1}
    for name, source in [("cholesterol", "cholesterol"), ("glucose", "gluc")]:
        columns |= {(name, "above normal"): data[source] == 2, (name, "well above normal"): data[source] == 3}
    for name, source in [("smoke", "smoke"), ("alco", "alco"), ("physical_activity", "active")]:
        columns[name, "yes"] = data[source] == 1
    levels = ["1.gầy", None, "3.tiền béo phì", "4.béo phì loại 1", "5.béo phì loại 2"]
    columns |= {("bmi", level): band == n for n, level in enumerate(levels) if level}
    x = np.column_stack([np.ones(len(data)), *columns.values()]).astype("float64")
    y, beta = data.cardio.to_numpy("float64"), np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ beta))
        covariance = np.linalg.inv(x.T @ (x * (p * (1 - p))[:, None]))
        beta += covariance @ (x.T @ (y - p))
    assert found.keys() == columns.keys()
    for n, key in enumerate(columns, 1):
        error = 1.96 * covariance[n, n] ** 0.5
        expected = np.exp([beta[n], beta[n] - error, beta[n] + error])
        assert np.allclose(found[key][2:], expected, rtol=1e-6), key


def test_odds_ratios_of_an_empty_log(spark, sf001):
    assert odds_ratios(spark.read.parquet(f"{sf001}/exam_log.parquet").limit(0)).count() == 0
