"""Learned models over the exam log: disease risk, risk segments and implausible records.

Training and scoring run on Spark ML, distributed over the rows; only the
fitted parameters (coefficients, centroids, a dozen robust statistics)
reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import SQLTransformer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from ..functions.labels import BMI_BANDS, FLAG_LABELS, GENDER_LABELS, LEVEL_LABELS, bmi, bmi_band
from .quality import EXPECTED_CODES
from .reports import RISK_FACTORS, case_counts

#: Features of the risk model, as stored in the exam log.
RISK_FEATURES = ["age", "gender", "height", "weight", "ap_hi", "ap_lo", "cholesterol", "gluc",
                 "smoke", "alco", "active"]

#: Plausible ranges measurements are clipped to before fitting, so a typo
#: such as a pressure of 14020 cannot dominate a linear model.
CLIP_RANGES = {
    "age": (20, 90),
    "height": (120, 220),
    "weight": (30, 200),
    "ap_hi": (70, 250),
    "ap_lo": (40, 160),
}


def finite(c: Column | str) -> Column:
    """True when a value is present and finite (not NULL, NaN or infinite)."""
    c = F.col(c) if isinstance(c, str) else c
    d = c.cast("double")
    return d.isNotNull() & ~F.isnan(d) & (F.abs(d) != F.lit(float("inf")))


def usable(df: DataFrame, features: Sequence[str] = RISK_FEATURES) -> DataFrame:
    """Rows whose every feature is present and finite.

    Integer features only need a NULL check; floating features are also
    checked for NaN and infinity.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    cond = None
    for f in features:
        c = F.col(f).isNotNull() if isinstance(types.get(f), IntegralType) else finite(f)
        cond = c if cond is None else cond & c
    return df.where(cond)


def _clip_statement() -> str:
    parts = []
    for f in RISK_FEATURES:
        if f in CLIP_RANGES:
            lo, hi = CLIP_RANGES[f]
            parts.append(f"least(greatest(CAST({f} AS DOUBLE), {lo}), {hi}) AS f_{f}")
        else:
            parts.append(f"CAST({f} AS DOUBLE) AS f_{f}")
    parts.append("CAST(weight AS DOUBLE) / pow(least(greatest(CAST(height AS DOUBLE), 120), 220) / 100, 2) AS f_bmi")
    return f"SELECT *, {', '.join(parts)} FROM __THIS__"


def fit_risk_model(train: DataFrame, label: str = "cardio") -> PipelineModel | None:
    """Logistic regression on clipped features; rows with label 0 or 1.  None when there are none.

    The regression standardises the features internally, so no separate
    scaling pass is needed.
    """
    rows = usable(train).where(F.col(label).isin(0, 1)).withColumn("label", F.col(label).cast("double"))
    if rows.isEmpty():
        return None
    inputs = [f"f_{f}" for f in RISK_FEATURES] + ["f_bmi"]
    pipeline = Pipeline(stages=[
        SQLTransformer(statement=_clip_statement()),
        VectorAssembler(inputCols=inputs, outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.001,
                           standardization=True),
    ])
    return pipeline.fit(rows)


def score_risk(model: PipelineModel | None, rows: DataFrame, keep: Sequence[str]) -> DataFrame:
    """``keep`` columns and ``risk`` = modelled probability of disease, for usable rows; none without a model."""
    if model is None:
        return rows.select(*keep, F.lit(None).cast("double").alias("risk")).where(F.lit(False))
    scored = model.transform(usable(rows))
    return scored.select(*keep, vector_to_array("probability")[1].alias("risk"))


def backtest(exams: DataFrame, path: str) -> DataFrame:
    """``year, etl_time, cardio, risk`` of every usable exam but those of the earliest year, written to ``path``.

    One model is fitted for each year, on all exams of earlier years.
    """
    rows = usable(exams.where(F.col("time").isNotNull() & F.col("cardio").isin(0, 1)))
    rows = rows.select(F.year("time").alias("year"), "etl_time", "cardio", *RISK_FEATURES).persist()
    try:
        years = sorted(row[0] for row in rows.select("year").distinct().collect())
        none = score_risk(None, rows, ["year", "etl_time", "cardio"])
        none.write.parquet(path)  # there without any year to score
        for year in years[1:]:
            model = fit_risk_model(rows.where(F.col("year") < year))
            score_risk(model, rows.where(F.col("year") == year), none.columns[:-1]).write.mode("append").parquet(path)
    finally:
        rows.unpersist()
    return exams.sparkSession.read.schema(none.schema).parquet(path)


def roc_areas(scores: DataFrame, group: str, steps: int = 10_000) -> DataFrame:
    """Area under the ROC curve of ``risk`` for ``cardio`` per ``group``: the chance that a case has the higher risk.

    Risks are compared in ``steps`` equal steps, so that a group is summed up in as many rows.
    """
    binned = scores.groupBy(group, F.floor(F.col("risk") * steps).alias("_step")).agg(
        F.count_if(F.col("cardio") == 1).alias("cases"), F.count_if(F.col("cardio") == 0).alias("others"))
    below = F.coalesce(F.sum("others").over(
        Window.partitionBy(group).orderBy("_step").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    won = binned.withColumn("_won", F.col("cases") * (below + F.col("others") / 2))
    return won.groupBy(group).agg(F.sum("cases").alias("cases"), F.sum("others").alias("others"),
                                  F.try_divide(F.sum("_won"), F.sum("cases") * F.sum("others")).alias("roc_area"))


#: Features of the risk segments: age, BMI and blood pressure.
SEGMENT_FEATURES = ["age", "bmi", "ap_hi", "ap_lo"]


def segment_exams(exams: DataFrame, k: int = 4, seed: int = 7, max_iter: int = 30) -> DataFrame:
    """Assign each exam to one of ``k`` segments by age, BMI and pressures.

    The segments are learned from exams with plausible values; every exam that has
    all four is assigned, the others get NULL.  k-means (Lloyd iterations with k-means|| initialisation) runs on
    standardised features; every iteration is a distributed pass.
    """
    rows = exams.withColumn("bmi", bmi("weight", "height"))
    ranges = {"age": (20, 90), "bmi": (12, 60), "ap_hi": (70, 250), "ap_lo": (40, 160)}
    cond = None
    for f in SEGMENT_FEATURES:
        lo, hi = ranges[f]
        c = finite(f) & (F.col(f) >= lo) & (F.col(f) <= hi)
        cond = c if cond is None else cond & c
    complete = reduce(lambda a, b: a & b, [finite(f) for f in SEGMENT_FEATURES])
    assembler = VectorAssembler(inputCols=SEGMENT_FEATURES, outputCol="raw_features")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True)
    kmeans = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features", predictionCol="segment")
    if rows.where(cond).isEmpty():
        return rows.withColumn("segment", F.lit(None).cast("int"))
    model = Pipeline(stages=[assembler, scaler, kmeans]).fit(rows.where(cond))
    assigned = model.transform(rows.where(complete)).drop("raw_features", "features")
    missing = rows.where(~F.coalesce(complete, F.lit(False))).withColumn("segment", F.lit(None).cast("int"))
    return assigned.unionByName(missing)


#: Measurements scored for implausibility.
ANOMALY_FEATURES = ["age", "height", "weight", "ap_hi", "ap_lo"]


def robust_scales(exams: DataFrame, features: Sequence[str] = ANOMALY_FEATURES) -> dict[str, tuple[float, float]]:
    """Median and robust spread (IQR / 1.349) of each feature, from one aggregation."""
    aggs = []
    for f in features:
        aggs.append(F.percentile_approx(F.when(finite(f), F.col(f).cast("double")),
                                        [0.25, 0.5, 0.75], 10_000).alias(f))
    row = exams.agg(*aggs).first()
    out = {}
    for f in features:
        q1, med, q3 = row[f] if row[f] is not None else (None, None, None)
        if med is None:
            continue
        out[f] = (float(med), max(float(q3 - q1) / 1.349, 1e-9))
    return out


def anomaly_scores(exams: DataFrame, scales: dict[str, tuple[float, float]],
                   threshold: float = 6.0) -> DataFrame:
    """Largest robust z-score over the measurements, the feature giving it, and a flag.

    A missing or non-finite measurement scores as implausible (infinite); one without a
    scale is not judged, and without any scale the score is NULL.
    """
    zs = []
    for f, (med, spread) in scales.items():
        z = F.when(finite(f), F.abs(F.col(f).cast("double") - F.lit(med)) / F.lit(spread)) \
             .otherwise(F.lit(float("inf")))
        zs.append(F.struct(z.alias("z"), F.lit(f).alias("feature")))
    if not scales:  # nothing is known of any measurement
        none = {"anomaly_score": "double", "worst_feature": "string", "is_anomaly": "boolean"}
        return exams.withColumns({name: F.lit(None).cast(kind) for name, kind in none.items()})
    worst = zs[0] if len(zs) == 1 else F.greatest(*zs)
    return (exams.withColumn("_worst", worst)
            .withColumn("anomaly_score", F.col("_worst.z"))
            .withColumn("worst_feature", F.col("_worst.feature"))
            .withColumn("is_anomaly", F.col("anomaly_score") > F.lit(threshold))
            .drop("_worst"))


#: Level of each risk factor that the others are compared with.
REFERENCE_LEVELS = {
    "gender": GENDER_LABELS[1],
    "cholesterol": LEVEL_LABELS[0],
    "glucose": LEVEL_LABELS[0],
    "smoke": FLAG_LABELS[1],
    "alco": FLAG_LABELS[1],
    "physical_activity": FLAG_LABELS[1],
    "bmi": BMI_BANDS[1][1],
}
ODDS_SCHEMA = "factor string, level string, odds_ratio double, ci_low double, ci_high double"


def odds_ratios(exams: DataFrame) -> DataFrame:
    """Odds ratio of disease, with its 95% interval, for each risk-factor level and a year of age.

    An unpenalised logistic regression holds all other factors equal.  Exams with a
    missing or unknown code or an impossible age, height or weight are left out.  Exams
    that agree in every factor are first counted together, so the fit reads one
    weighted row per combination, however long the log is.  No usable exams, no rows.
    """
    valid = [F.col(name).isin(codes) for name, codes in EXPECTED_CODES.items()]
    usable = exams.where(reduce(Column.__and__, valid, (F.col("age") >= 0) & (F.col("height") > 0) & finite("weight")))
    labels = [label(source).alias(name) for name, source, label in RISK_FACTORS]
    labels.append(bmi_band(bmi("weight", "height")).alias("bmi"))
    groups = usable.groupBy("age", *labels).agg(*case_counts()).persist()
    try:
        found = groups.agg(*[F.sort_array(F.collect_set(name)).alias(name) for name in REFERENCE_LEVELS]).first()
        terms = [("age", "year")] + [(name, level) for name, reference in REFERENCE_LEVELS.items()
                                     for level in found[name] if level != reference]
        if groups.isEmpty():
            return exams.sparkSession.createDataFrame([], ODDS_SCHEMA)
        inputs = [F.col("age").cast("double").alias("x0")]
        inputs += [(F.col(name) == level).cast("double").alias(f"x{n}") for n, (name, level) in enumerate(terms[1:], 1)]
        rows = groups.select("rate", F.col("exams").cast("double").alias("exams"), *inputs)
        rows = VectorAssembler(inputCols=[f"x{n}" for n in range(len(terms))], outputCol="factors").transform(rows)
        fit = GeneralizedLinearRegression(family="binomial", link="logit", featuresCol="factors", labelCol="rate",
                                          weightCol="exams", maxIter=100, tol=1e-10).fit(rows)
        errors = fit.summary.coefficientStandardErrors
    finally:
        groups.unpersist()
    ratios = [(*term, *(math.exp(b + z * error) for z in (0, -1.96, 1.96)))
              for term, b, error in zip(terms, map(float, fit.coefficients), errors)]
    return exams.sparkSession.createDataFrame(ratios, ODDS_SCHEMA)
