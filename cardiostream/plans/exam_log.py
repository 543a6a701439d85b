"""Named queries over the typed exam log: dashboards, disease rates and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.labels import bmi, bmi_band, gender_label
from ..operators import quality, reports, sketches
from ..operators.views import LABELLED_VIEW, coded_view, labelled_view, register_labelled_view
from .common import load


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "exam_log")


def dashboard_gender_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exams per gender label, largest first, at most 100 rows (the dashboard chart).

    The labelled view is registered as a temporary view, from which the chart reads.
    """
    register_labelled_view(_log(spark, tables_dir))
    counts = reports.count_by(spark.table(LABELLED_VIEW), ["gender"])
    return reports.top_k(counts, "count", 100, ["gender"])


def labelled_exam_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dashboards' labelled view of the exam log: labels, BMI band, no arrival time."""
    return labelled_view(_log(spark, tables_dir))


def bmi_band_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exams per BMI band."""
    return reports.count_by(labelled_view(_log(spark, tables_dir)), ["bmi"])


def prevalence_by_bmi_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exams, cases and disease rate per BMI band."""
    exams = _log(spark, tables_dir)
    return reports.prevalence(exams.select(bmi_band(bmi("weight", "height")).alias("bmi"), "cardio"), ["bmi"])


def yearly_bmi_band_prevalence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Disease rate per (exam year, BMI band): the yearly analysis split by body weight."""
    exams = _log(spark, tables_dir)
    return reports.prevalence(exams, [reports.exam_year().alias("year"),
                                      bmi_band(bmi("weight", "height")).alias("bmi")])


def exam_log_ingest_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC arrival hour: messages on the topic, rows in the exam log, and the gap.

    A positive gap is what ingest has not written yet (or lost); a negative
    one shows rows written more than once.
    """
    topic = (load(spark, tables_dir, "exam_topic")
             .select("topic", "partition", "offset", F.date_trunc("hour", "timestamp").alias("hour_start"))
             .dropDuplicates(["topic", "partition", "offset"])
             .groupBy("hour_start").agg(F.count(F.lit(1)).alias("topic_messages")))
    log = (_log(spark, tables_dir).groupBy(F.date_trunc("hour", "etl_time").alias("hour_start"))
           .agg(F.count(F.lit(1)).alias("log_rows")))
    return (topic.join(log, "hour_start", "full")
            .select("hour_start", F.coalesce("topic_messages", F.lit(0)).alias("topic_messages"),
                    F.coalesce("log_rows", F.lit(0)).alias("log_rows"))
            .withColumn("gap", F.col("topic_messages") - F.col("log_rows")))


def risk_factor_prevalence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Disease rate for each level of gender, cholesterol, glucose, smoking, alcohol and activity."""
    return reports.risk_factor_prevalence(_log(spark, tables_dir))


def yearly_prevalence_by_gender(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Disease rate per (exam year, gender label)."""
    return reports.prevalence(_log(spark, tables_dir),
                              [reports.exam_year().alias("year"), gender_label("gender").alias("gender")])


def prevalence_by_age_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Disease rate per age in whole years, NULL and negative ages as stored."""
    return reports.prevalence(_log(spark, tables_dir), ["age"])


def cholesterol_glucose_crosstab(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exams per (cholesterol label, glucose label)."""
    return reports.count_by(labelled_view(_log(spark, tables_dir)), ["cholesterol", "glucose"])


def label_cube_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exams over every combination and subtotal of gender, cholesterol and BMI band."""
    return reports.label_cube(labelled_view(_log(spark, tables_dir)))


def yearly_blood_pressure_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean systolic and diastolic pressure per exam year for cases and non-cases."""
    return reports.blood_pressure_means(_log(spark, tables_dir))


def prevalence_year_over_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly disease rate with the previous year's rate and the change."""
    return reports.year_over_year(_log(spark, tables_dir))


def rolling_7day_prevalence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven-day rolling disease rate by UTC arrival day."""
    return reports.rolling_prevalence(_log(spark, tables_dir), 7)


def bmi_summary_by_gender(spark: SparkSession, tables_dir: str) -> DataFrame:
    """BMI minimum, mean and maximum per gender label, with counts of usable rows."""
    return reports.bmi_summary(_log(spark, tables_dir))


def top_label_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 largest (gender, cholesterol, glucose, BMI band) combinations."""
    dims = ["gender", "cholesterol", "glucose", "bmi"]
    counts = reports.count_by(labelled_view(_log(spark, tables_dir)), dims)
    return reports.top_k(counts, "count", 10, dims)


def coded_exam_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exam log with labelled gender and levels, numeric flags and no BMI band."""
    return coded_view(_log(spark, tables_dir))


def yearly_disease_prevalence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exams, cases and disease rate per calendar year of the exam date."""
    return reports.yearly_prevalence(_log(spark, tables_dir))


def standardised_yearly_prevalence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Disease rate per exam year, also adjusted for the age and gender of the people examined."""
    return reports.standardised_prevalence(_log(spark, tables_dir))


def exam_arrival_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days from exam date to arrival, per UTC arrival day."""
    return reports.arrival_delay(_log(spark, tables_dir))


def exam_code_validity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per (column, value) outside the code sets the labels expect."""
    return quality.code_validity(_log(spark, tables_dir))


def exam_log_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL count and exact distinct count of every exam-log column."""
    return quality.column_profile(_log(spark, tables_dir))


def exam_log_duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exam-log rows stored more than once, with the number of copies."""
    return quality.duplicate_rows(_log(spark, tables_dir))


def approx_ap_hi_quartiles_by_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate systolic-pressure quartiles per age, with the exact count of values."""
    return sketches.approx_quartiles(_log(spark, tables_dir), ["age"], "ap_hi")


def sampled_yearly_prevalence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly disease rate estimated from a 10% Bernoulli sample of the exam log."""
    return reports.yearly_prevalence_estimate(_log(spark, tables_dir), 0.1)
