"""Text quality classifier learnt from trusted positives and unlabelled text.

Only texts known to be good are labelled for training; other text is a mixture of
good and bad. With the share of good text in it (the class prior) known, the risk
on bad texts equals the risk on unlabelled ones less the positives' part. The
model minimises this unbiased risk and keeps its estimate from becoming negative,
which would only reward overfitting. The prior itself is estimated from scores of
a first model that tells positives from unlabelled text: no region of the scores
may hold fewer unlabelled texts than the prior's share of positives.

Features are figures of the whole text, computed on the executors. Training uses
the figures of at most ``SAMPLE`` positives and as many unlabelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from learnlake.llm.common import column, replace_columns, with_python

# Most positive and most unlabelled texts that training sees.
SAMPLE = 8000
STEPS = 1500


def text_figures(text: str | None) -> list[float]:
    """Shares of character kinds and repeated words in a whole text; null counts as empty."""
    data = (text or "").encode("utf-8", "surrogatepass")
    size = max(1, len(data))
    kinds = np.bincount(np.frombuffer(data, dtype=np.uint8), minlength=256)
    words = data.split()
    n = max(1, len(words))
    punctuation = kinds[33:48].sum() + kinds[58:65].sum() + kinds[91:97].sum() + kinds[123:127].sum()
    plain = kinds[[44, 46]].sum()
    different = len(set(words))
    stutter = sum(map(bytes.__eq__, words, words[1:]))
    return [
        (punctuation - plain) / size,          # signs other than full stop and comma
        plain / size,
        kinds[65:91].sum() / size,             # capital letters
        kinds[48:58].sum() / size,             # digits
        kinds[10] / size,                      # line breaks
        kinds[128:].sum() / size,
        kinds[124] / n,                        # table bars
        kinds[33] / n,                         # exclamation marks
        different / n,
        different / n ** 0.85,                 # the same, levelled for long texts
        stutter / n,
        float(np.log(n)),
        min(40.0, size / n) / 10,
    ]


def figures(text: Column) -> Column:
    """``text_figures`` as a column."""
    @F.pandas_udf("array<double>")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([text_figures(t) for t in texts])
    return of(text)


class QualityModel:
    """A logistic score over standardised figures and their squares."""

    def __init__(self, centre: np.ndarray, scale: np.ndarray, weights: np.ndarray, prior: float):
        self.centre, self.scale, self.weights, self.prior = centre, scale, weights, prior

    def inputs(self, rows: np.ndarray) -> np.ndarray:
        x = np.clip((rows - self.centre) / self.scale, -8, 8)
        return np.hstack([x, x * x / 4, np.ones((len(x), 1))])

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability, from 0 to 1, that a text is good."""
        return 1 / (1 + np.exp(-np.clip(self.inputs(rows) @ self.weights, -30, 30)))


def _descend(gradient, size: int) -> np.ndarray:
    """Adam from zero weights."""
    weights, mean, square = np.zeros(size), np.zeros(size), np.zeros(size)
    for step in range(1, STEPS + 1):
        slope = gradient(weights)
        mean = 0.9 * mean + 0.1 * slope
        square = 0.99 * square + 0.01 * slope * slope
        rate = 0.05 * (1 - step / (STEPS + 1))
        weights = weights - rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return weights


def estimate_prior(positive: np.ndarray, unlabelled: np.ndarray) -> float:
    """Share of positives in unlabelled text, from both groups' scores.

    The lowest ratio of unlabelled to positive texts above any limit that at least
    half of the positives reach; smaller regions would mostly add chance.
    """
    limits = np.quantile(positive, np.linspace(0, 0.5, 26))
    ratios = [np.mean(unlabelled >= t) / np.mean(positive >= t) for t in limits]
    return float(np.clip(min(ratios), 0.01, 0.99))


def fit_positive_unlabelled(positive: np.ndarray, unlabelled: np.ndarray, decay: float = 1e-3) -> QualityModel:
    """Fit the score by the non-negative unbiased risk with logistic loss."""
    both = np.vstack([positive, unlabelled])
    model = QualityModel(both.mean(axis=0), both.std(axis=0) + 1e-6, np.zeros(0), 0.5)
    p, u = model.inputs(positive), model.inputs(unlabelled)
    chance = lambda x, w: 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))

    def prior_from(half: int) -> float:
        """Fit positives against unlabelled on one half, estimate on the other."""
        a, b = p[half::2], u[half::2]
        first = _descend(lambda w: a.T @ (chance(a, w) - 1) / len(a) + b.T @ chance(b, w) / len(b) + decay * w, p.shape[1])
        return estimate_prior(chance(p[1 - half::2], first), chance(u[1 - half::2], first))

    prior = prior_from(0) if min(len(p), len(u)) < 2 else (prior_from(0) + prior_from(1)) / 2

    def slope(w: np.ndarray) -> np.ndarray:
        good, mixed = chance(p, w), chance(u, w)
        as_bad = -np.log1p(-np.minimum(mixed, 1 - 1e-12)).mean() + prior * np.log1p(-np.minimum(good, 1 - 1e-12)).mean()
        bad_part = u.T @ mixed / len(u) - prior * (p.T @ good) / len(p)
        if as_bad < 0:  # the estimate has become impossible: step back from it
            return -bad_part
        return prior * (p.T @ (good - 1)) / len(p) + bad_part + decay * w

    model.weights, model.prior = _descend(slope, p.shape[1]), prior
    return model


def train_quality_model(docs: DataFrame, trusted: DataFrame, id_column: str = "doc_id",
                        text_column: str = "text", sample: int = SAMPLE) -> QualityModel | None:
    """Fit a model on ``docs``; ``trusted`` has the ids (one column) of texts known to be good.

    At most ``sample`` positives and ``sample`` texts of unknown quality are used,
    chosen by a hash of their ids. Without any positive there is no model (None).
    """
    def rows(ids: DataFrame) -> np.ndarray:
        # The sample's size bounds both the broadcast and what comes to the driver.
        chosen = ids.distinct().orderBy(F.xxhash64("sample_id", F.lit(3)), "sample_id").limit(sample)
        found = docs.join(F.broadcast(chosen), column(id_column) == F.col("sample_id"), "left_semi")
        values = found.select(figures(column(text_column)).alias("figures")).toPandas()["figures"]
        return np.array(sorted(values.map(tuple)), dtype=float)

    with_python(docs)
    positive = rows(trusted.select(column(trusted.columns[0]).alias("sample_id")))
    if not len(positive):
        return None
    return fit_positive_unlabelled(positive, rows(docs.select(column(id_column).alias("sample_id"))))


def quality_score(model: QualityModel | None, text: Column) -> Column:
    """Score of a text, from 0 to 1; null counts as empty. Without a model every score is 0.5."""
    if model is None:
        return F.lit(0.5)

    @F.pandas_udf("double")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(model.score(np.array([text_figures(t) for t in texts], dtype=float).reshape(len(texts), -1)))

    return of(text)


def score_quality(docs: DataFrame, model: QualityModel | None, text_column: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on) to every row.

    Null texts are scored as empty ones. Without a model every score is 0.5, so
    nothing is rejected on no evidence.
    """
    scored = replace_columns(with_python(docs), score=quality_score(model, column(text_column)))
    return replace_columns(scored, predicted=(F.col("score") >= 0.5).cast("int"))
