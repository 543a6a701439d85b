"""Toxicity scores from subword-bag embeddings under a linear softmax.

A word is the bag of its character n-grams; each n-gram has a small vector, a
word is the mean of its vectors and a window of words the mean of its words.
A two-class softmax reads that mean.  Vectors and softmax weights are trained
together in numpy.  A misspelling never seen before shares most n-grams with the
word it disguises, and so its vector.

A text may hide two insults among thousands of words, so windows are scored and
the worst window decides.  Labels mark whole texts only: training first takes
every window of a toxic text as toxic, then keeps the most suspicious ones and
trains on.  A logistic curve fitted on labelled texts kept out of training turns
the worst window's logit into a probability.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NGRAM_SIZES = (3, 4, 5, 6)
BUCKETS = 1 << 17
WINDOW = 12
CODES = 1 << 16
DECAY = 1e-5


@dataclass(frozen=True)
class ToxicityModel:
    """Per n-gram bucket, what it adds to the toxic logit; then bias and calibration."""

    weights: np.ndarray
    slope: float
    offset: float


def _letter_table() -> np.ndarray:
    """For each code point below CODES whether it is part of a word."""
    return np.array([chr(code).isalnum() for code in range(CODES)])


_LETTERS = _letter_table()


def ngrams(text: str) -> tuple[np.ndarray, np.ndarray, int]:
    """n-gram buckets of a text, the word each belongs to, and the number of words.

    Words are runs of letters and digits, in lower case, with a mark at either end.
    """
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32)
    inside = _LETTERS[np.minimum(codes, CODES - 1)] | (codes >= CODES)
    keep = inside | np.r_[True, inside[:-1]]  # one mark between words
    codes, inside = np.where(inside, codes, 1)[keep].astype(np.uint64), inside[keep]
    if not inside.any():
        return np.empty(0, np.int64), np.empty(0, np.int64), 0
    if inside[0]:
        codes, inside = np.r_[np.uint64(1), codes], np.r_[False, inside]
    word = np.cumsum(~inside) - 1
    buckets, owners = [], []
    rolling = codes.copy()
    marks = np.cumsum(~inside)
    for size in range(2, max(NGRAM_SIZES) + 1):
        count = len(codes) - size + 1
        if count <= 0:
            break
        rolling = rolling[:count] * np.uint64(1_000_003) + codes[size - 1 :]
        if size not in NGRAM_SIZES:
            continue
        # no mark strictly inside: the marks up to the last but one character equal those at the first
        whole = marks[size - 2 : size - 2 + count] == marks[:count]
        mixed = rolling[whole] * np.uint64(0x9E3779B97F4A7C15)
        buckets.append((mixed >> np.uint64(47)).astype(np.int64))
        owners.append(word[:count][whole])
    if not buckets:
        return np.empty(0, np.int64), np.empty(0, np.int64), int(word[-1])
    return np.concatenate(buckets), np.concatenate(owners), int(word[-1])


def word_logits(text: str, weights: np.ndarray) -> np.ndarray:
    """Toxic logit that each word of a text adds: the mean over its n-grams."""
    buckets, owners, words = ngrams(text)
    if not words:
        return np.zeros(0)
    total = np.bincount(owners, weights[buckets], words)
    return (total / np.maximum(np.bincount(owners, minlength=words), 1))[:words]


def worst_window(logits: np.ndarray) -> float:
    """Largest mean over WINDOW neighbouring words; short texts are padded with neutral words."""
    if len(logits) <= WINDOW:
        return float(logits.sum() / WINDOW)
    sums = np.cumsum(np.r_[0.0, logits])
    return float((sums[WINDOW:] - sums[:-WINDOW]).max() / WINDOW)


def _windows(texts: list[str], vocabulary: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
    """Rows of WINDOW word ids (0 is the neutral filler) and the text each comes from."""
    rows, owners = [], []
    for number, text in enumerate(texts):
        flat = "".join(c if c.isalnum() else " " for c in text.lower())
        ids = [vocabulary.setdefault(word, len(vocabulary) + 1) for word in flat.split()]
        ids += [0] * (-len(ids) % WINDOW or (WINDOW if not ids else 0))
        rows.append(np.array(ids).reshape(-1, WINDOW))
        owners.append(np.full(len(rows[-1]), number))
    return np.concatenate(rows), np.concatenate(owners)


def _descend(
    rows: np.ndarray,
    target: np.ndarray,
    bags: tuple[np.ndarray, np.ndarray, np.ndarray],
    state: dict[str, np.ndarray],
    steps: int,
    rate: float = 0.2,
    decay: float = DECAY,
) -> None:
    """Adam steps on vectors and softmax weights together; `state` is updated in place."""
    buckets, starts, sizes = bags
    words = len(sizes) + 1
    class_weight = np.where(target == 1, 0.5 / max(target.sum(), 1), 0.5 / max((1 - target).sum(), 1))
    for _ in range(steps):
        vectors = np.zeros((words, state["embed"].shape[1]), np.float32)
        vectors[1:] = np.add.reduceat(state["embed"][buckets], starts) / sizes[:, None]
        mean = vectors[rows].mean(axis=1)
        logits = mean @ state["out"] + state["bias"]
        logits -= logits.max(axis=1, keepdims=True)
        chance = np.exp(logits)
        chance /= chance.sum(axis=1, keepdims=True)
        chance[np.arange(len(rows)), target] -= 1
        error = (chance * class_weight[:, None]).astype(np.float32)
        to_mean = (error @ state["out"].T) / WINDOW
        to_words = np.stack(
            [np.bincount(rows.ravel(), np.repeat(column, WINDOW), words) for column in to_mean.T], axis=1
        )[1:] / sizes[:, None]
        repeated = np.repeat(np.arange(len(sizes)), sizes)
        grads = {
            "embed": np.stack(
                [np.bincount(buckets, column[repeated], BUCKETS) for column in to_words.T], axis=1
            ) + decay * state["embed"],
            "out": mean.T @ error + 1e-4 * state["out"],
            "bias": error.sum(axis=0),
        }
        state["step"] += 1
        step = float(state["step"])
        for name, grad in grads.items():
            first, second = state[f"{name}_1"], state[f"{name}_2"]
            first += 0.1 * (grad - first)
            second += 0.01 * (grad * grad - second)
            state[name] -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-9)


def train(texts: list[str], labels: np.ndarray, dim: int = 6, seed: int = 7) -> ToxicityModel:
    """Fit the model on texts with 0/1 labels.

    With one class only, or no texts, every text gets the share of toxic labels.
    """
    labels = np.asarray(labels, np.int64)
    if len(set(labels.tolist())) < 2:
        share = float(np.clip(labels.mean() if len(labels) else 0.0, 0.01, 0.99))
        return ToxicityModel(np.zeros(BUCKETS), 0.0, float(np.log(share / (1 - share))))
    rng = np.random.default_rng(seed)
    held = np.zeros(len(labels), bool)
    for value in (0, 1):
        own = rng.permutation(np.flatnonzero(labels == value))
        held[own[: len(own) // 4]] = True

    vocabulary: dict[str, int] = {}
    fit_texts = [text for text, out in zip(texts, held, strict=True) if not out]
    rows, owners = _windows(fit_texts, vocabulary)
    target = labels[~held][owners]
    chosen = (target == 1) | (rng.random(len(target)) < max(0.2, 2 * (target == 1).mean()))
    rows, owners, target = rows[chosen], owners[chosen], target[chosen]
    buckets, word, count = ngrams(" ".join(vocabulary))
    order = np.argsort(word, kind="stable")
    sizes = np.bincount(word, minlength=count)[:count]
    starts = np.r_[0, np.cumsum(sizes)[:-1]]
    seen = np.bincount(buckets, minlength=BUCKETS) > 0
    state = {
        "embed": np.where(seen[:, None], rng.normal(0, 0.02, (BUCKETS, dim)), 0).astype(np.float32),
        "out": rng.normal(0, 0.5, (dim, 2)).astype(np.float32),
        "bias": np.zeros(2, np.float32),
        "step": np.zeros(()),
    }
    for name in ("embed", "out", "bias"):
        state[f"{name}_1"], state[f"{name}_2"] = np.zeros_like(state[name]), np.zeros_like(state[name])
    bags = (buckets[order], starts, sizes.astype(np.float32).astype(np.int64))
    _descend(rows, target, bags, state, steps=25)

    def bucket_logits() -> np.ndarray:
        return (state["embed"] @ (state["out"][:, 1] - state["out"][:, 0])).astype(np.float64)

    # Windows of toxic texts that look harmless are dropped; each toxic text keeps its worst.
    word_score = np.r_[0.0, np.add.reduceat(bucket_logits()[bags[0]], starts) / sizes]
    score = word_score[rows].mean(axis=1)
    harmless = np.quantile(score[target == 0], 0.99)
    best = pd.Series(score).groupby(owners).transform("max").to_numpy()
    chosen = (target == 0) | (score > harmless) | (score == best)
    _descend(rows[chosen], target[chosen], bags, state, steps=35)

    weights = bucket_logits()
    held_texts = [text for text, out in zip(texts, held, strict=True) if out]
    worst = np.array([worst_window(word_logits(text, weights)) for text in held_texts])
    slope, offset = _calibrate(worst, labels[held])
    return ToxicityModel(weights.astype(np.float32), slope, offset)


def _calibrate(score: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Logistic curve through score and label by Newton steps, with a small ridge."""
    if len(set(labels.tolist())) < 2:
        return 1.0, 0.0
    centre, scale = score.mean(), score.std() + 1e-9
    x = np.stack([(score - centre) / scale, np.ones_like(score)], axis=1)
    theta = np.zeros(2)
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(x @ theta, -30, 30)))
        ridge = np.diag([0.05, 1e-6])
        hessian = (x * (chance * (1 - chance))[:, None]).T @ x + ridge
        theta -= np.linalg.solve(hessian, x.T @ (chance - labels) + ridge @ theta)
    return float(theta[0] / scale), float(theta[1] - theta[0] * centre / scale)


def probability(text: str | None, model: ToxicityModel) -> float:
    """Chance that a text is toxic; null and empty texts get the model's neutral score."""
    raw = model.slope * worst_window(word_logits(text or "", model.weights)) + model.offset
    return float(1 / (1 + np.exp(-np.clip(raw, -30, 30))))


def is_held_out(doc_id: Column) -> Column:
    """The third of the documents whose labels are never used: crc32 of the id as text leaves 1."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def training_sample(
    docs: DataFrame, labels: DataFrame, per_class: tuple[int, int] = (2000, 1000), longest: int = 20_000
) -> pd.DataFrame:
    """Texts and labels to learn from, at most `per_class` clean and toxic ones of up to `longest` characters.

    Documents are taken in the order of a hash of their id, none of them held out.
    """
    usable = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~is_held_out(F.col("doc_id")))
    chosen = [
        usable.where(F.col("toxic") == value)
        .select(F.col("doc_id").alias("_id"), F.col("toxic").cast("int").alias("_toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(count)
        for value, count in enumerate(per_class)
    ]
    few = F.broadcast(chosen[0].unionAll(chosen[1]))  # bounded by per_class
    texts = docs.where(F.length("text") <= longest).join(few, F.col("doc_id") == F.col("_id"))
    rows = texts.select("_id", "_toxic", F.col("text").alias("_text")).toPandas()
    return rows.drop_duplicates("_id").sort_values("_id", ignore_index=True)


def fit(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """A model trained on :func:`training_sample`."""
    rows = training_sample(docs, labels)
    return train(rows["_text"].tolist(), rows["_toxic"].to_numpy())


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Chance between 0 and 1 that a text is toxic."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([probability(each, model) for each in texts], dtype=float)

    return score(text.cast("string"))


def score_documents(docs: DataFrame, labels: DataFrame, reject_from: float = 0.7) -> DataFrame:
    """doc_id, held_out, score and predicted (1 from a score of `reject_from`) for every document.

    Only the text is scored.  Null and empty texts get the score of neutral words.
    Repeated rows get equal scores; an empty table gives an empty result.
    """
    score = toxicity(F.col("text"), fit(docs, labels))
    return docs.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= reject_from).cast("int")
    )


def drop_toxic(docs: DataFrame, labels: DataFrame, reject_from: float = 0.7) -> DataFrame:
    """The documents that score below `reject_from`, all columns as they were."""
    return docs.where(toxicity(F.col("text"), fit(docs, labels)) < reject_from)
