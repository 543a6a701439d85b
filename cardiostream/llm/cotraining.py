"""Document quality by co-training two classifiers that see different things.

One classifier sees what a text looks like, the other what the page's record says:
its language, length and source.  Each is trained on labelled documents, then names
unlabelled ones that it is sure of; these become examples for the other, and both
are trained again.  At the end each is calibrated on labelled documents kept aside,
and the calibrated views are weighed against each other into one score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tables import stored

SPACE = r"[\x20\x09-\x0D]+"
CONTENT = ["capitals", "symbols", "marks", "bars", "word_length", "distinct_words", "ends"]
RECORD = ["length", "lang_en", "lang_de", "lang_fr", "lang_es", "source_a", "source_b", "source_c", "source_d"]
ROUNDS = 4
#: Pseudo-labels that a classifier gives per round and class.
GIVEN = 200


def features(docs: DataFrame) -> DataFrame:
    """doc_id and the numbers that either classifier sees, from the whole text and the record."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    size = F.greatest(F.length(text), F.lit(1))
    kept = lambda pattern: F.length(F.regexp_replace(text, pattern, "")) / size
    words = F.split(text, SPACE)
    source = F.xxhash64(F.coalesce(F.col("source").cast("string"), F.lit("")))
    sign = lambda n: (F.shiftright(source, n).bitwiseAND(F.lit(1)) * 2 - 1).cast("double")
    lang = lambda name: F.coalesce(F.col("lang").cast("string") == name, F.lit(False)).cast("double")
    return docs.select(
        "doc_id",
        kept(r"[^\p{Lu}]+").alias("capitals"),
        kept(r"[^#*$%&<>{}\\^~=]+").alias("symbols"),
        kept(r"[^!?]+").alias("marks"),
        kept(r"[^|]+").alias("bars"),
        (F.size(words) / size).alias("word_length"),
        (F.size(F.array_distinct(words)) / F.pow(F.size(words), F.lit(0.8))).alias("distinct_words"),
        kept(r"[^.]+").alias("ends"),
        F.log1p(F.length(text)).alias("length"),
        *[lang(name[5:]).alias(name) for name in RECORD if name.startswith("lang_")],
        *[sign(n).alias(name) for n, name in enumerate(RECORD[-4:])],
    )


@dataclass(frozen=True)
class View:
    """A linear classifier over bounded features, their squares and a constant."""

    columns: list[str]
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    def design(self, rows: pd.DataFrame) -> np.ndarray:
        x = np.clip((rows[self.columns].to_numpy(float) - self.mean) / self.scale, -4, 4)
        return np.hstack([x, x * x, np.ones((len(x), 1))])

    def logit(self, rows: pd.DataFrame) -> np.ndarray:
        return self.design(rows) @ self.weights

    def column(self) -> Column:
        """The same logit as a Spark expression."""
        count, total = len(self.columns), F.lit(float(self.weights[-1]))
        for n, name in enumerate(self.columns):
            x = (F.col(name) - float(self.mean[n])) / float(self.scale[n])
            x = F.greatest(F.lit(-4.0), F.least(F.lit(4.0), x))
            total = total + x * float(self.weights[n]) + x * x * float(self.weights[count + n])
        return total


def logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Weights of a ridge logistic regression whose last column is the constant."""
    theta, penalty = np.zeros(x.shape[1]), np.diag(np.r_[np.full(x.shape[1] - 1, ridge), 1e-3])
    for _ in range(25):
        chance = 1 / (1 + np.exp(-np.clip(x @ theta, -30, 30)))
        slope = x.T @ (chance - y) + penalty @ theta
        theta = theta - np.linalg.solve((x * (chance * (1 - chance))[:, None]).T @ x + penalty, slope)
    return theta


def _fit_view(columns: list[str], rows: pd.DataFrame, target: np.ndarray) -> View:
    data = rows[columns].to_numpy(float)
    view = View(columns, data.mean(axis=0), data.std(axis=0) + 1e-6, np.zeros(2 * len(columns) + 1))
    return View(columns, view.mean, view.scale, logistic(view.design(rows), target))


def co_train(labelled: pd.DataFrame, target: np.ndarray, pool: pd.DataFrame) -> tuple[View, View, np.ndarray]:
    """The two views and the weights (content, record, constant) that join their logits."""
    aside = np.arange(len(labelled)) % 4 == 0
    known, truth = labelled[~aside], target[~aside]
    extra = [(pool.iloc[:0], np.empty(0)), (pool.iloc[:0], np.empty(0))]
    views: list[View] = []
    for turn in range(ROUNDS + 1):
        views = [
            _fit_view(columns, pd.concat([known, rows]), np.r_[truth, given])
            for columns, (rows, given) in zip((CONTENT, RECORD), extra, strict=True)
        ]
        if turn == ROUNDS or pool.empty:
            break
        for teacher, learner in ((0, 1), (1, 0)):
            chance = 1 / (1 + np.exp(-views[teacher].logit(pool)))
            order = np.argsort(chance)
            bad, good = order[: GIVEN * (turn + 1)], order[-GIVEN * (turn + 1) :]
            bad, good = bad[chance[bad] < 0.05], good[chance[good] > 0.95]  # only what it is sure of
            extra[learner] = (pool.iloc[np.r_[bad, good]], np.r_[np.zeros(len(bad)), np.ones(len(good))])
    logits = np.stack([view.logit(labelled[aside]) for view in views] + [np.ones(aside.sum())], axis=1)
    return views[0], views[1], logistic(logits, target[aside], ridge=0.1)


def score_quality(docs: DataFrame, labels: DataFrame, labelled_rows: int = 8_000, pool_rows: int = 8_000) -> DataFrame:
    """doc_id, score (chance of good quality), kept (score of at least one half) and both views' logits.

    The classifiers are fitted on at most `labelled_rows` labelled and `pool_rows`
    other documents, taken in the order of a hash of their ids; every document is
    scored.  A null text counts as empty.  Repeated rows get equal scores.  With
    labels of one class or none, every score is that class's share, or one half.
    """
    table = stored(features(docs), "quality-features")
    marks = labels.where(F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.max("quality").alias("_quality"))
    joined = table.join(marks, "doc_id", "left").withColumn("_order", F.xxhash64("doc_id", F.lit(3)))
    first = lambda rows, count: rows.orderBy("_order", "doc_id").limit(count).toPandas()
    labelled, pool = first(joined.where("_quality IS NOT NULL"), labelled_rows), first(joined.where("_quality IS NULL"), pool_rows)

    target = labelled["_quality"].to_numpy(float)
    if len(set(target[::4])) < 2 or len(set(target)) < 2:
        share = F.lit(float(target.mean()) if len(target) else 0.5)
        content = record = F.lit(0.0)
    else:
        views = co_train(labelled, target, pool)
        content, record = views[0].column(), views[1].column()
        total = content * float(views[2][0]) + record * float(views[2][1]) + float(views[2][2])
        share = 1 / (1 + F.exp(-total))
    return table.select(
        "doc_id", share.alias("score"), (share >= 0.5).alias("kept"),
        content.alias("content_logit"), record.alias("record_logit"),
    )
