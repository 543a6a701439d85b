"""Dashboard aggregates: counts, rankings and disease rates.

All are single-pass aggregations with partial (map-side) aggregation, so a
label shared by a third of the rows costs one row per task in the shuffle.
Results are small (one row per label or year) except where noted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.labels import bmi, flag_label, gender_label, level_label


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def count_by(df: DataFrame, dims: Sequence[str | Column], name: str = "count") -> DataFrame:
    """Rows per combination of ``dims``."""
    return df.groupBy(*dims).agg(F.count(F.lit(1)).alias(name))


def top_k(df: DataFrame, by: str = "count", k: int = 100, ties: Sequence[str] = ()) -> DataFrame:
    """Largest ``by`` first, ties broken by ``ties`` ascending; at most ``k`` rows."""
    return df.orderBy(F.col(by).desc(), *[F.col(t).asc() for t in ties]).limit(k)


def case_counts(cardio: Column | str = "cardio") -> list[Column]:
    """``exams``, ``cases`` (cardio = 1) and ``rate`` = cases / exams as double."""
    cardio = _col(cardio)
    exams = F.count(F.lit(1))
    cases = F.count_if(cardio == 1)
    return [exams.alias("exams"), cases.alias("cases"),
            (cases.cast("double") / exams.cast("double")).alias("rate")]


def prevalence(df: DataFrame, dims: Sequence[str | Column]) -> DataFrame:
    """Exams, cases and disease rate per combination of ``dims``."""
    return df.groupBy(*dims).agg(*case_counts())


def exam_year(time: Column | str = "time") -> Column:
    """Calendar year of the exam date; NULL for NULL."""
    return F.year(_col(time)).cast("int")


def yearly_prevalence(exams: DataFrame) -> DataFrame:
    """Exams, cases and rate per exam year (NULL year for missing dates)."""
    return prevalence(exams, [exam_year().alias("year")])


def standardised_prevalence(exams: DataFrame) -> DataFrame:
    """Crude and adjusted disease rate per exam year, for exams with an age, a date and a known outcome.

    The adjusted rate weights the year's rate in each stratum (gender label and ten-year
    age group) by the stratum's exams over all years, so years with different people
    compare.  Only the first aggregation reads exams; the rest runs on its strata.
    """
    known = exams.where(F.col("age").isNotNull() & F.col("time").isNotNull() & F.col("cardio").isin(0, 1))
    stratum = [gender_label("gender").alias("gender"), F.floor(F.col("age") / 10).alias("decade")]
    strata = prevalence(known, [exam_year().alias("year"), *stratum])
    weight = F.sum("exams").over(Window.partitionBy("gender", "decade"))
    exams_, cases = F.sum("exams"), F.sum("cases")
    return (strata.withColumn("weight", weight).groupBy("year")
            .agg(exams_.alias("exams"), cases.alias("cases"), (cases / exams_).alias("crude_rate"),
                 (F.sum(F.col("weight") * F.col("rate")) / F.sum("weight")).alias("adjusted_rate")))


def yearly_incidence(records: DataFrame) -> DataFrame:
    """New cases per exam year among subjects seen in an earlier year and free of disease until then.

    Each subject is reduced to its exam years and the year of its first case, so
    repeated records change nothing and a frequent subject costs one row per task.
    """
    known = records.where(F.col("id").isNotNull() & F.col("time").isNotNull() & F.col("cardio").isin(0, 1))
    subjects = (known.select("id", exam_year().alias("year"), "cardio").groupBy("id")
                .agg(F.collect_set("year").alias("years"), F.min("year").alias("first_exam"),
                     F.min(F.when(F.col("cardio") == 1, F.col("year"))).alias("first_case")))
    at_risk = (subjects.select(F.explode("years").alias("year"), "first_exam", "first_case")
               .where((F.col("year") > F.col("first_exam"))
                      & (F.col("first_case").isNull() | (F.col("year") <= F.col("first_case")))))
    new_cases = F.count_if(F.col("first_case") == F.col("year"))
    return at_risk.groupBy("year").agg(F.count(F.lit(1)).alias("at_risk"), new_cases.alias("new_cases"),
                                       (new_cases / F.count(F.lit(1))).alias("incidence"))


#: Risk factors of the labelled view and how each is labelled from the log.
RISK_FACTORS = [
    ("gender", "gender", gender_label),
    ("cholesterol", "cholesterol", level_label),
    ("glucose", "gluc", level_label),
    ("smoke", "smoke", flag_label),
    ("alco", "alco", flag_label),
    ("physical_activity", "active", flag_label),
]


def risk_factor_prevalence(exams: DataFrame) -> DataFrame:
    """Disease rate per (factor, level); each row counts once per factor.

    The six labels are unpivoted into (factor, level) pairs and aggregated in
    one pass.
    """
    labelled = exams.select("cardio", *[label(src).alias(name) for name, src, label in RISK_FACTORS])
    long = labelled.unpivot("cardio", [name for name, _, _ in RISK_FACTORS], "factor", "level")
    return prevalence(long, ["factor", "level"])


def label_cube(view: DataFrame, dims: Sequence[str] = ("gender", "cholesterol", "bmi")) -> DataFrame:
    """Counts over every subset of ``dims``; NULL in a column means all of its values."""
    return view.cube(*dims).agg(F.count(F.lit(1)).alias("count"))


def blood_pressure_means(exams: DataFrame) -> DataFrame:
    """Exams and mean systolic / diastolic pressure per (exam year, cardio label)."""
    return (exams.groupBy(exam_year().alias("year"), flag_label("cardio").alias("cardio"))
            .agg(F.count(F.lit(1)).alias("exams"),
                 F.avg(F.col("ap_hi").cast("double")).alias("mean_ap_hi"),
                 F.avg(F.col("ap_lo").cast("double")).alias("mean_ap_lo")))


def year_over_year(exams: DataFrame) -> DataFrame:
    """Rate per exam year with the previous present year's rate and the change.

    The window runs over the per-year aggregate (one row per year), never
    over exam rows.
    """
    yearly = (exams.where(F.col("time").isNotNull())
              .groupBy(exam_year().alias("year")).agg(*case_counts()))
    w = Window.orderBy("year")
    return (yearly.select("year", "rate", F.lag("rate").over(w).alias("previous_rate"))
            .withColumn("change", F.col("rate") - F.col("previous_rate")))


def rolling_prevalence(exams: DataFrame, days: int = 7, ts: str = "etl_time") -> DataFrame:
    """Rolling disease rate over ``days`` arrival days ending on each present day.

    Rows are first reduced to one row per day; the range window then runs over
    days, so its size is bounded by the calendar, not by the data.
    """
    daily = (exams.groupBy(F.to_date(ts).alias("day"))
             .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("cardio") == 1).alias("c")))
    w = Window.orderBy(F.unix_date("day")).rangeBetween(-(days - 1), 0)
    return daily.select(
        "day",
        F.sum("n").over(w).alias(f"exams_{days}d"),
        F.sum("c").over(w).alias(f"cases_{days}d"),
    ).withColumn(f"rate_{days}d", F.col(f"cases_{days}d").cast("double") / F.col(f"exams_{days}d"))


def bmi_summary(exams: DataFrame) -> DataFrame:
    """Per gender label: exams, rows with a finite BMI, and its min, mean and max."""
    b = bmi("weight", "height")
    usable = F.when(b.isNotNull() & ~F.isnan(b) & (F.abs(b) != F.lit(float("inf"))), b)
    return (exams.select(gender_label("gender").alias("gender"), usable.alias("_bmi"))
            .groupBy("gender")
            .agg(F.count(F.lit(1)).alias("exams"), F.count("_bmi").alias("bmi_rows"),
                 F.min("_bmi").alias("bmi_min"), F.avg("_bmi").alias("bmi_mean"),
                 F.max("_bmi").alias("bmi_max")))


def arrival_delay(exams: DataFrame, ts: str = "etl_time") -> DataFrame:
    """Per arrival day: exams, dated exams, mean and max days from exam to arrival."""
    day = F.to_date(ts)
    delay = F.datediff(day, F.col("time"))
    return (exams.select(day.alias("day"), delay.alias("_delay"))
            .groupBy("day")
            .agg(F.count(F.lit(1)).alias("exams"), F.count("_delay").alias("dated"),
                 F.avg(F.col("_delay").cast("double")).alias("mean_delay_days"),
                 F.max("_delay").cast("int").alias("max_delay_days")))


def yearly_prevalence_estimate(exams: DataFrame, fraction: float = 0.1, seed: int | None = None) -> DataFrame:
    """Yearly rate from an independent Bernoulli row sample of ``fraction``."""
    sample = exams.sample(withReplacement=False, fraction=fraction, seed=seed)
    return (sample.where(F.col("time").isNotNull())
            .groupBy(exam_year().alias("year"))
            .agg(F.count(F.lit(1)).alias("sampled"),
                 (F.count_if(F.col("cardio") == 1).cast("double") / F.count(F.lit(1))).alias("rate_estimate")))
