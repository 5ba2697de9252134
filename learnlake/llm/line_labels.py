"""Judge documents by their lines: content or boilerplate.

A linear-chain conditional random field labels the lines of a text. It weighs
figures of each line and which label follows which, so that a short heading
between paragraphs counts as content and the same words within a list of menu
entries don't. Viterbi decoding finds the most likely labels of the whole text; a
document is kept if enough of its words lie in content lines.

The field is trained here from documents whose quality is known. Nobody labelled
their lines, so these start with the document's label. Stretches of lines from good
and bad documents are then chained together, as a page chains menu, article and
footer: from these chains the field learns what tells the lines apart and how often
labels change. It then labels the lines of each document anew, as long as their
majority agrees with the document's label, and is fitted once more.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnlake.llm.common import column, replace_columns, with_python

SYMBOLS = "#*$%&|<>"
WHITE = " \t\n\r\x0b\x0c"
# Most documents that training sees, and the lines taken together as one chain.
SAMPLE = 4000
CHAIN = 48
# Longer texts give this many chains, chosen by a hash over the whole text.
CHAINS_PER_TEXT = 16
# Most of these chains that training sees, and the longest stretch of one document in a mixed chain.
TRAINING_CHAINS = 8000
STRETCH = 12
STEPS = 250
MIN_CONTENT = 0.5

_CAPITALS = bytes(range(65, 91))
_DIGITS = bytes(range(48, 58))
_SIGNS = b"#*$%&|<>{}[]=~^_\\/@"


class LineField(NamedTuple):
    """Weights for content over boilerplate, and scores [label before, label] of following lines."""

    weights: list[float]
    follows: list[list[float]]


def line_figures(line: bytes, words: list[bytes], seen: bool) -> tuple[float, ...]:
    """Figures of one line that has words; ``seen`` says that the text holds it earlier."""
    size, n = len(line), len(words)
    return (
        1.0,
        min(n, 60) / 20,
        1.0 if n < 4 else 0.0,
        10 * (size - len(line.translate(None, _SIGNS))) / size,
        3 * (size - len(line.translate(None, _CAPITALS))) / size,
        5 * (size - len(line.translate(None, _DIGITS))) / size,
        3 * line.count(b"!") / n,
        3 * (1 - len(set(words)) / n) if n >= 8 else 0.0,
        3 * sum(map(bytes.__eq__, words, words[1:])) / n,
        1.0 if seen else 0.0,
        1.0 if line.rstrip()[-1:] in b".!?:" else 0.0,
    )


def text_lines(text: str) -> tuple[list[tuple[float, ...]], list[int]]:
    """Figures and word counts of the lines that have a word."""
    rows, sizes, seen = [], [], set()
    for line in text.encode("utf-8", "surrogatepass").split(b"\n"):
        if words := line.split():
            rows.append(line_figures(line, words, line in seen))
            sizes.append(len(words))
            seen.add(line)
    return rows, sizes


def decode(scores: list[float], follows: list[list[float]]) -> list[int]:
    """Most likely labels (1 for content) by Viterbi; ties go to content."""
    (bb, bc), (cb, cc) = follows
    bad, good, back = 0.0, 0.0, []
    for i, score in enumerate(scores):
        if i:
            from_good_to_bad, from_good_to_good = good + cb > bad + bb, good + cc >= bad + bc
            bad, good = (good + cb if from_good_to_bad else bad + bb), (good + cc if from_good_to_good else bad + bc)
            back.append((from_good_to_bad, from_good_to_good))
        good += score
    label = int(good >= bad)
    labels = [label]
    for step in reversed(back):
        label = int(step[label])
        labels.append(label)
    return labels[::-1]


def content_share(text: str, field: LineField) -> float:
    """Share of a text's words in content lines; 0 for a text without words."""
    rows, sizes = text_lines(text)
    if not rows:
        return 0.0
    labels = decode((np.array(rows) @ np.array(field.weights)).tolist(), field.follows)
    return sum(n for n, label in zip(sizes, labels) if label) / sum(sizes)


def line_chains(text: str) -> list[list]:
    """Figures of a text's lines in stretches of ``CHAIN`` lines, from all parts of the text."""
    rows = text_lines(text)[0]
    starts = sorted(range(0, len(rows), CHAIN), key=lambda at: crc32(f"{at} {len(text)}".encode()))[:CHAINS_PER_TEXT]
    return [rows[at:at + CHAIN] for at in sorted(starts)]


def mix_stretches(texts: list[np.ndarray], labels: list[np.ndarray]) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Cut texts into stretches of up to ``STRETCH`` lines and chain these at random, with their lines' labels."""
    rng = np.random.default_rng(7)
    stretches = []
    for text, known in zip(texts, labels):
        at = 0
        while at < len(text):
            end = at + int(rng.integers(1, STRETCH + 1))
            stretches.append((text[at:end], known[at:end]))
            at = end
    order = rng.permutation(len(stretches))
    groups = [[stretches[i] for i in order[at:at + CHAIN // STRETCH]] for at in range(0, len(order), CHAIN // STRETCH)]
    return [np.concatenate([x for x, _ in g]) for g in groups], [np.concatenate([y for _, y in g]) for g in groups]


def fit_documents(texts: list[np.ndarray], quality: list[int]) -> LineField:
    """Fit the field to line figures of texts of which only the quality (1 or 0) is known."""
    labels = [np.full(len(text), good) for text, good in zip(texts, quality)]
    first = fit_field(*mix_stretches(texts, labels))
    for i, (text, good) in enumerate(zip(texts, quality)):
        found = np.array(decode((text @ np.array(first.weights)).tolist(), first.follows))
        if (found.mean() >= 0.5) == good:
            labels[i] = found
    return fit_field(*mix_stretches(texts, labels))


def fit_field(chains: list[np.ndarray], labels: list[np.ndarray], decay: float = 1e-3) -> LineField:
    """Fit the field to chains of labelled lines by its log-likelihood."""
    width, longest = chains[0].shape[1], max(map(len, chains))
    x, there = np.zeros((longest, len(chains), width)), np.zeros((longest, len(chains)), dtype=bool)
    y = np.zeros((longest, len(chains)), dtype=int)
    for i, (chain, known) in enumerate(zip(chains, labels)):
        x[:len(chain), i], there[:len(chain), i], y[:len(chain), i] = chain, True, known
    lines = there.sum()
    theta = np.zeros(width + 4)
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    observed = np.bincount((2 * y[:-1] + y[1:])[there[1:]], minlength=4).reshape(2, 2)
    for step in range(1, STEPS + 1):
        weights, follows = theta[:width], theta[width:].reshape(2, 2)
        score = np.stack([np.zeros(there.shape), x @ weights], axis=2)
        forward, backward = np.empty_like(score), np.zeros_like(score)
        forward[0] = score[0]
        for t in range(1, longest):
            moved = np.logaddexp(forward[t - 1][:, :1] + follows[0], forward[t - 1][:, 1:] + follows[1]) + score[t]
            forward[t] = np.where(there[t][:, None], moved, forward[t - 1])
        total = np.logaddexp(forward[-1][:, 0], forward[-1][:, 1])
        expected = np.zeros((2, 2))
        for t in range(longest - 1, 0, -1):
            ahead = score[t] + backward[t]
            pair = np.exp(forward[t - 1][:, :, None] + follows + ahead[:, None, :] - total[:, None, None])
            expected += (pair * there[t][:, None, None]).sum(axis=0)
            moved = np.logaddexp(follows[:, 0] + ahead[:, :1], follows[:, 1] + ahead[:, 1:])
            backward[t - 1] = np.where(there[t][:, None], moved, 0)
        content = np.exp(forward[:, :, 1] + backward[:, :, 1] - total) * there
        slope = np.concatenate([np.einsum("tn,tnw->w", y - content, x), (observed - expected).ravel()]) / lines
        slope -= decay * theta
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope * slope
        theta = theta + 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return LineField(theta[:width].tolist(), theta[width:].reshape(2, 2).tolist())


def train_line_field(docs: DataFrame, quality: DataFrame, id_column: str = "doc_id",
                     text_column: str = "text", sample: int = SAMPLE) -> LineField | None:
    """Train on documents of known quality: ``quality`` has an id and a 0/1 column, in this order.

    As many documents of either kind are used, at most ``sample`` in all, chosen by a
    hash of their ids. Of their ``line_chains``, at most ``TRAINING_CHAINS``, again chosen by a hash,
    come here as packed figures. None if one kind is missing.
    """
    @F.pandas_udf("array<binary>")
    def chains(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([[np.array(chain, dtype="<f4").tobytes() for chain in line_chains(t or "")] for t in texts])

    with_python(docs)
    known = quality.toDF("known_id", "known").where("known_id is not null").distinct()
    # The sample bounds both the broadcast and what comes to the driver.
    parts = [known.where(F.col("known") == kind).orderBy(F.xxhash64("known_id", F.lit(5)), "known_id").limit(sample // 2)
             for kind in (0, 1)]
    found = docs.join(F.broadcast(parts[0].unionByName(parts[1])), column(id_column) == F.col("known_id"))
    rows = (found.select("known_id", "known", F.explode(chains(column(text_column))).alias("lines"))
            .orderBy(F.xxhash64("known_id", "lines"), "known_id", "lines").limit(TRAINING_CHAINS).toPandas())
    if rows["known"].nunique() < 2:
        return None
    width = len(line_figures(b"a", [b"a"], False))
    texts = rows.sort_values(["known_id", "lines"]).groupby(["known_id", "known"])["lines"].agg(b"".join).reset_index()
    return fit_documents([np.frombuffer(lines, dtype="<f4").reshape(-1, width).astype(float) for lines in texts["lines"]],
                         texts["known"].astype(int).tolist())


def word_figures(text: str) -> tuple[int, int, int, int, int]:
    """Words, their characters, symbols, repeated lines, and words in repeated three-word windows."""
    words = text.encode("utf-8", "surrogatepass").split()
    chars = len(text) - sum(map(text.count, WHITE))
    lines = [line for line in text.split("\n") if line.strip(WHITE)]
    windows = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(windows)) < len(windows):
        found, covered_to = Counter(windows), 0
        for at, window in enumerate(windows):
            if found[window] > 1:
                repeated += at + 3 - max(at, covered_to)
                covered_to = at + 3
    return len(words), chars, sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)), repeated


def judge_documents(docs: DataFrame, field: LineField | None, text_column: str = "text",
                    min_words: int = 50, max_repeated: float = 0.5, min_content: float = MIN_CONTENT) -> DataFrame:
    """Add word figures, ``base_failed``, ``content_share`` and ``kept`` to every row.

    A text fails the base rules if it has fewer than ``min_words`` words or more than
    ``max_repeated`` of them lie in repeated windows; others are kept if their content
    share reaches ``min_content``. Null counts as empty. Without a field the base
    rules decide alone.
    """
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    @F.pandas_udf(", ".join(f"{name} long" for name in names) + ", content_share double")
    def judged(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            texts = [t or "" for t in texts]
            out = pd.DataFrame([word_figures(t) for t in texts], columns=names)
            yield out.assign(content_share=[1.0 if field is None else content_share(t, field) for t in texts])

    found = replace_columns(with_python(docs), judged=judged(column(text_column)))
    failed = (F.col("judged.n_words") < min_words) | (F.col("judged.n_repeat_words") > max_repeated * F.col("judged.n_words"))
    return replace_columns(found, **{name: F.col(f"judged.{name}") for name in names}, base_failed=failed,
                           content_share=F.col("judged.content_share"),
                           kept=~failed & (F.col("judged.content_share") >= min_content)).drop("judged")
