"""Language identification by a bidirectional recurrent network over bytes.

One gated recurrent unit reads the bytes of a text forwards, another backwards;
from both states every position gets a probability for each language, and the
document's probabilities are the means over all its positions. Texts are read in
windows of ``WINDOW`` bytes, side by side, so that whole texts of any length cost
the same per byte and memory stays bounded.

The network is trained in numpy by backpropagation through time, on windows of about
``SAMPLE`` texts of known language, as many of each language where there are enough.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from learnlake.llm.common import column, replace_columns, with_python

WINDOW = 64
STATES = 8
SAMPLE = 6000
# Texts of each language at least, however many languages share the sample.
LEAST_PER_LANGUAGE = 100
WINDOWS_PER_TEXT = 4
STEPS = 500
BATCH = 256
# Windows read side by side; this many keep the states in the processor's cache.
SIDE_BY_SIDE = 2048
UNKNOWN = "und"


def windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts as rows of ``WINDOW``, zero behind each end, and each row's text number."""
    rows = [-(-len(t) // WINDOW) for t in texts]
    data = b"".join(t.ljust(n * WINDOW, b"\0") for t, n in zip(texts, rows))
    return np.frombuffer(data, dtype=np.uint8).reshape(-1, WINDOW), np.repeat(np.arange(len(texts)), rows)


class Reader:
    """A gated recurrent unit; ``steps`` gives the order in which it reads a window."""

    def __init__(self, rng: np.random.Generator, steps: range):
        self.steps = steps
        self.byte = rng.normal(0, 0.3, (3 * STATES, 256)).astype(np.float32)
        self.state = rng.normal(0, 0.3, (3 * STATES, STATES)).astype(np.float32)

    def read(self, x: np.ndarray, trace: list | None = None) -> np.ndarray:
        """States [position, state, window] for bytes [position, window]."""
        two = 2 * STATES
        h, out = np.zeros((STATES, x.shape[1]), np.float32), np.empty((len(x), STATES, x.shape[1]), np.float32)
        for t in self.steps:
            given = np.take(self.byte, x[t], axis=1)
            gates = self.state[:two] @ h
            gates += given[:two]
            np.tanh(gates * np.float32(0.5), out=gates)
            gates *= 0.5
            gates += 0.5
            keep, reset = gates[:STATES], gates[STATES:] * h
            new = self.state[two:] @ reset
            new += given[two:]
            np.tanh(new, out=new)
            if trace is not None:
                trace.append((h, gates, reset, new))
            h = new + keep * (h - new)
            out[t] = h
        return out

    def learn(self, x: np.ndarray, trace: list, wanted: np.ndarray) -> list[np.ndarray]:
        """Gradients of the byte and state weights, from those of the states."""
        two = 2 * STATES
        slopes, of_state, dh = np.empty((len(x), 3 * STATES, x.shape[1]), np.float32), np.zeros_like(self.state), 0
        for t, (h, gates, reset, new) in zip(reversed(self.steps), reversed(trace)):
            dh = dh + wanted[t]
            keep, open_ = gates[:STATES], gates[STATES:]
            d = slopes[t]
            d[two:] = dh * (1 - keep) * (1 - new * new)
            through = self.state[two:].T @ d[two:]
            d[:STATES] = dh * (h - new) * keep * (1 - keep)
            d[STATES:two] = through * h * open_ * (1 - open_)
            of_state[:two] += d[:two] @ h.T
            of_state[two:] += d[two:] @ reset.T
            dh = dh * keep + through * open_ + self.state[:two].T @ d[:two]
        flat = x.ravel()
        of_byte = np.stack([np.bincount(flat, slopes[:, i].ravel(), 256) for i in range(3 * STATES)]).astype(np.float32)
        return [of_byte, of_state]


class LanguageModel:
    """Both readers and the layer that turns their states into language probabilities."""

    def __init__(self, languages: list[str], seed: int = 1):
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.readers = [Reader(rng, range(WINDOW)), Reader(rng, range(WINDOW - 1, -1, -1))]
        self.output = rng.normal(0, 0.3, (len(languages), 2 * STATES)).astype(np.float32)
        self.bias = np.zeros((len(languages), 1), np.float32)

    def positions(self, x: np.ndarray, traces: list[list] | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Language probabilities [position, language, window] and the states behind them."""
        states = np.concatenate([r.read(x, traces[i] if traces else None) for i, r in enumerate(self.readers)], axis=1)
        scores = self.output @ states
        scores += self.bias
        scores -= scores.max(axis=1, keepdims=True)
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=1, keepdims=True)
        return scores, states

    def probabilities(self, texts: list[bytes]) -> np.ndarray:
        """One row of language probabilities per text; all zero for an empty one."""
        rows, owner = windows(texts)
        pooled = np.zeros((len(rows), len(self.languages)))
        for at in range(0, len(rows), SIDE_BY_SIDE):
            x = np.ascontiguousarray(rows[at:at + SIDE_BY_SIDE].T)
            found, _ = self.positions(x)
            pooled[at:at + SIDE_BY_SIDE] = np.einsum("tcn,tn->nc", found, (x > 0).astype(np.float32))
        total = np.stack([np.bincount(owner, pooled[:, i], len(texts)) for i in range(len(self.languages))], axis=1)
        return total / np.maximum(total.sum(axis=1, keepdims=True), 1e-9)

    def fit(self, rows: np.ndarray, labels: np.ndarray, seed: int = 2) -> None:
        """Train on windows and their languages' numbers with Adam."""
        rng = np.random.default_rng(seed)
        weights = [self.output, self.bias, *(w for r in self.readers for w in (r.byte, r.state))]
        means, squares = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
        for step in range(1, STEPS + 1):
            pick = rng.integers(0, len(rows), BATCH)
            x, traces = np.ascontiguousarray(rows[pick].T), [[], []]
            found, states = self.positions(x, traces)
            found[:, labels[pick], np.arange(BATCH)] -= 1
            found *= (x > 0)[:, None, :] / np.float32((x > 0).sum())
            back = self.output.T @ found
            slopes = [np.einsum("tcn,tsn->cs", found, states, optimize=True), found.sum(axis=(0, 2))[:, None]]
            for i, reader in enumerate(self.readers):
                slopes += reader.learn(x, traces[i], back[:, i * STATES:(i + 1) * STATES])
            rate = 0.02 * (1 - step / (STEPS + 1))
            for w, slope, mean, square in zip(weights, slopes, means, squares):
                mean += 0.1 * (slope - mean)
                square += 0.01 * (slope * slope - square)
                w -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)


def train_language_model(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                         language_column: str = "lang", sample: int = SAMPLE) -> LanguageModel | None:
    """Train on texts of known language; None if there is none.

    Every language that occurs is learnt. The languages share a ``sample`` of texts
    evenly, chosen by a hash within each language; copies count once. Of each text,
    ``WINDOWS_PER_TEXT`` windows spread over the whole of it come here.
    """
    @F.pandas_udf("array<binary>")
    def spread(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            data = [t.encode("utf-8", "surrogatepass") for t in texts]
            yield pd.Series([[t[len(t) * i // WINDOWS_PER_TEXT:][:WINDOW] for i in range(WINDOWS_PER_TEXT)] for t in data])

    known = with_python(docs).where(column(text_column).isNotNull() & column(language_column).isNotNull())
    known = known.select(column(language_column).alias("language"), column(text_column).alias("text"),
                         F.xxhash64(column(id_column), column(text_column), F.lit(7)).alias("turn"))
    sizes = known.groupBy("language").agg(F.count(F.lit(1)).alias("texts"), F.min("turn").alias("first")).toPandas()
    if sizes.empty:
        return None
    each = max(sample // len(sizes), LEAST_PER_LANGUAGE)
    # About twice as many as needed pass a hash limit first, so that no language is ranked as a whole.
    limits = [(language, 2 ** 63 - 1 if texts <= 2 * each + 50 else max(int(first), int((2 * each + 50) / texts * 2 ** 64) - 2 ** 63))
              for language, texts, first in sizes.itertuples(index=False)]
    limits = docs.sparkSession.createDataFrame(limits, "language string, last long")
    near = (known.join(F.broadcast(limits), "language").where(F.col("turn") <= F.col("last"))
            .select("language", "turn", spread("text").alias("parts")).dropDuplicates(["language", "turn"]))
    ranked = near.withColumn("rank", F.row_number().over(Window.partitionBy("language").orderBy("turn")))
    found = ranked.where(F.col("rank") <= each).drop("rank").toPandas().sort_values(["turn", "language"])
    languages = sorted(found["language"].unique())
    pairs = [(part, languages.index(language)) for language, parts in zip(found["language"], found["parts"])
             for part in parts if part]
    if not pairs:
        return None
    model = LanguageModel(languages)
    model.fit(windows([bytes(part) for part, _ in pairs])[0], np.array([label for _, label in pairs]))
    return model


def predict_language(docs: DataFrame, model: LanguageModel | None, text_column: str = "text") -> DataFrame:
    """Add ``lang_pred`` and its probability ``score`` to every row.

    A null text, a text without a letter, and any text if there is no model give
    ``und`` with score 0.
    """
    @F.pandas_udf("lang_pred string, score double")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            lettered = [model is not None and t is not None and any(map(str.isalpha, t)) for t in texts]
            names, scores = np.full(len(texts), UNKNOWN, dtype=object), np.zeros(len(texts))
            if any(lettered):
                chosen = np.flatnonzero(lettered)
                found = model.probabilities([texts.iloc[i].encode("utf-8", "surrogatepass") for i in chosen])
                names[chosen] = np.array(model.languages, dtype=object)[found.argmax(axis=1)]
                scores[chosen] = found.max(axis=1)
            yield pd.DataFrame({"lang_pred": names, "score": scores})

    found = replace_columns(with_python(docs), language=of(column(text_column)))
    return replace_columns(found, lang_pred=F.col("language.lang_pred"), score=F.col("language.score")).drop("language")
