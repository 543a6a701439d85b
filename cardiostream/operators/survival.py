"""How long subjects stay free of disease after a first exam without it (Kaplan-Meier estimate)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.labels import gender_label


def follow_up(exams: DataFrame) -> DataFrame:
    """Per subject free of disease on its first exam date: ``gender``, ``days`` followed and whether it then became a ``case``.

    Needs ``id``, ``time``, ``gender`` and ``cardio``; exams without id, date or a known
    disease flag are left out.  Follow-up ends with the first exam that finds the disease,
    else with the last exam.  One aggregation per subject, partial before the shuffle.
    """
    usable = exams.where(F.col("id").isNotNull() & F.col("time").isNotNull() & F.col("cardio").isin(0, 1))
    # The smallest label order on the first date: women before men.
    woman_first = F.when(F.col("gender") == 1, 0).otherwise(1)
    subjects = usable.groupBy("id").agg(
        F.min(F.struct("time", woman_first.alias("order"))).alias("first"), F.max("time").alias("last"),
        F.min(F.when(F.col("cardio") == 1, F.col("time"))).alias("found"))
    free = subjects.where(F.col("found").isNull() | (F.col("found") > F.col("first.time")))
    gender = gender_label(F.when(F.col("first.order") == 0, 1).otherwise(2))
    days = F.date_diff(F.coalesce("found", "last"), F.col("first.time"))
    return free.select("id", gender.alias("gender"), days.alias("days"), F.col("found").isNotNull().alias("case"))


def disease_free(subjects: DataFrame) -> DataFrame:
    """Per gender and follow-up length with new cases: subjects at risk, new cases and the share still free of disease."""
    lengths = subjects.groupBy("gender", "days").agg(F.count(F.lit(1)).alias("subjects"), F.count_if("case").alias("new_cases"))
    by_gender = Window.partitionBy("gender")  # one row for each length in days
    at_risk = lengths.withColumn("at_risk", F.sum("subjects").over(by_gender.orderBy(F.col("days").desc())))
    stays = F.product(1 - F.col("new_cases") / F.col("at_risk")).over(by_gender.orderBy("days"))
    return (at_risk.where("new_cases > 0").withColumn("disease_free", stays)
            .select("gender", "days", "at_risk", "new_cases", "disease_free"))
