"""Dashboard views over the exam log: labelled and coded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.labels import bmi, bmi_band, flag_label, gender_label, level_label

#: Name under which the labelled view is registered for dashboard SQL.
LABELLED_VIEW = "labelled_exams"


def labelled_view(exams: DataFrame, strict: bool = False) -> DataFrame:
    """Readable exam view: labels, BMI band; drops ``etl_time`` and ``ap_lo``.

    Columns: age, gender, height, weight, ``Systolic blood pressure``,
    cholesterol, glucose, smoke, alco, ``Physical activity``, cardio, bmi
    (the band label, not the number), time.
    """
    return exams.select(
        "age",
        gender_label("gender", strict).alias("gender"),
        "height",
        "weight",
        F.col("ap_hi").alias("Systolic blood pressure"),
        level_label("cholesterol", strict).alias("cholesterol"),
        level_label("gluc", strict).alias("glucose"),
        flag_label("smoke", strict).alias("smoke"),
        flag_label("alco", strict).alias("alco"),
        flag_label("active", strict).alias("Physical activity"),
        flag_label("cardio", strict).alias("cardio"),
        bmi_band(bmi("weight", "height")).alias("bmi"),
        "time",
    )


def register_labelled_view(exams: DataFrame, name: str = LABELLED_VIEW) -> DataFrame:
    """Register :func:`labelled_view` as a temporary view for dashboard SQL."""
    view = labelled_view(exams)
    view.createOrReplaceTempView(name)
    return view


def coded_view(exams: DataFrame) -> DataFrame:
    """Variant view: labelled gender and levels, numeric flags, no BMI band."""
    return exams.select(
        "age",
        gender_label("gender").alias("gender"),
        "height",
        "weight",
        F.col("ap_hi").alias("systolic_blood_pressure"),
        level_label("cholesterol").alias("cholesterol"),
        level_label("gluc").alias("glucose"),
        "smoke",
        "alco",
        F.col("active").alias("physical_activity"),
        "cardio",
        "time",
    )
