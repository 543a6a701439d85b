"""Named queries that learn from the exam log: risk scores, segments and anomalies."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import models
from ..operators.records import parse_keyed
from ..session import job_folder
from ..sinks.writers import append_parquet
from ..streaming.runner import drain
from .common import load
from .streams import topic_stream


def risk_model(spark: SparkSession, tables_dir: str, path: str | None = None) -> PipelineModel | None:
    """The risk model at `path`; without one, a model fitted on the exam log (None if that has no usable exam)."""
    return PipelineModel.load(path) if path else models.fit_risk_model(load(spark, tables_dir, "exam_log"))


def cardio_risk_model(spark: SparkSession, tables_dir: str, save_to: str | None = None) -> DataFrame:
    """Risk of disease for every usable latest-table record, from a model fit on the exam log.

    The fitted model is saved to `save_to`, by default in a new job folder, for
    :func:`streaming_risk_scoring` and :func:`latest_window_risk` to load.
    """
    model = risk_model(spark, tables_dir)
    if model:
        model.save(save_to or f"{job_folder(spark, 'cardio_risk_model')}/model")
    latest = load(spark, tables_dir, "latest_exams")
    return models.score_risk(model, latest, ["window_start", "id", "etl_time"])


def streaming_risk_scoring(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Risk of each usable record arriving on the topic stream, by the model saved at `model_path` or a new one."""
    folder = job_folder(spark, "streaming_risk_scoring")
    model = risk_model(spark, tables_dir, model_path)
    keyed = parse_keyed(topic_stream(spark, tables_dir), keep=["partition", "offset"])
    scored = models.score_risk(model, keyed, ["partition", "offset", "etl_time", "id"])
    drain(scored, append_parquet(f"{folder}/scores"), f"{folder}/checkpoint", "append")
    return spark.read.parquet(f"{folder}/scores").select("partition", "offset", "etl_time", "id", "risk")


def exam_segments_kmeans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Risk segment of each exam by age, BMI and blood pressure (k-means, k = 4); NULL where one is missing."""
    segments = models.segment_exams(load(spark, tables_dir, "exam_log"))
    return segments.select("etl_time", "age", "bmi", "ap_hi", "ap_lo", "cardio",
                           F.col("segment").cast("int").alias("segment"))


def exam_anomaly_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Implausibility score of every exam: largest robust z-score of its measurements."""
    exams = load(spark, tables_dir, "exam_log")
    scales = models.robust_scales(exams)
    return models.anomaly_scores(exams, scales).select(
        "etl_time", *models.ANOMALY_FEATURES, "anomaly_score", "worst_feature", "is_anomaly")


def exam_segment_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile of each k-means risk segment: size, mean age, BMI and pressures, disease rate."""
    segments = exam_segments_kmeans(spark, tables_dir)
    return (segments.groupBy("segment")
            .agg(F.count(F.lit(1)).alias("exams"), F.avg("age").alias("mean_age"),
                 F.avg("bmi").alias("mean_bmi"), F.avg("ap_hi").alias("mean_ap_hi"),
                 F.avg("ap_lo").alias("mean_ap_lo"), F.count_if(F.col("cardio") == 1).alias("cases"))
            .withColumn("rate", F.col("cases") / F.col("exams")))


def latest_window_risk(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Per 48-hour window of the latest table: scored subjects, mean modelled risk, observed case share.

    The risks come from the model saved at `model_path`, or from a new one.
    """
    model = risk_model(spark, tables_dir, model_path)
    latest = load(spark, tables_dir, "latest_exams")
    scored = models.score_risk(model, latest, ["window_start", "id", "cardio"])
    return (scored.groupBy("window_start")
            .agg(F.count(F.lit(1)).alias("scored"), F.avg("risk").alias("mean_risk"),
                 (F.count_if(F.col("cardio") == 1) / F.count_if(F.col("cardio").isin(0, 1))).alias("case_share")))


def risk_factor_odds_ratios(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How strongly each risk factor goes with heart disease when all the others are held equal."""
    return models.odds_ratios(load(spark, tables_dir, "exam_log"))


def risk_model_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Risk of disease for each exam after the first year, by a model learned from the exams of earlier years only.

    The area under the ROC curve of every scored year is written beside the scores.
    """
    folder = job_folder(spark, "risk_model_backtest")
    scores = models.backtest(load(spark, tables_dir, "exam_log"), f"{folder}/scores")
    models.roc_areas(scores, "year").write.parquet(f"{folder}/roc_areas")
    return scores.select("year", "etl_time", "cardio", "risk")
