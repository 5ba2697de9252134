"""Line labels: decoding against all label sequences, and documents made of good and bad lines."""

from __future__ import annotations

import itertools
import random

import pytest

from learnlake.llm.line_labels import content_share, decode, judge_documents, train_line_field

# Made up for the test: lines of prose and of advertising.
PROSE = "The river runs past the old mill and children play there in summer before the rain comes."
ADVERT = "BUY!! NOW!! $$$ %%% ### CHEAP!! CHEAP!! CHEAP!! ||| *** &&& WIN!! WIN!! WIN!! 50% OFF!! $$$ ###"


def line(rng: random.Random, text: str) -> str:
    words = text.split()
    return " ".join(rng.sample(words, len(words)))


def test_decoding_finds_the_best_of_all_label_sequences():
    rng = random.Random(1)
    for _ in range(200):
        scores = [rng.uniform(-3, 3) for _ in range(rng.randint(1, 8))]
        follows = [[rng.uniform(-2, 2) for _ in range(2)] for _ in range(2)]

        def total(labels):
            return sum(s for s, label in zip(scores, labels) if label) + sum(follows[a][b] for a, b in zip(labels, labels[1:]))

        best = max(map(total, itertools.product((0, 1), repeat=len(scores))))
        assert total(decode(scores, follows)) == pytest.approx(best)


def test_share_follows_the_make_up_of_a_document(spark):
    """Training sees whole good and bad documents only; mixed ones still get the share of their good lines."""
    rng = random.Random(4)
    texts = ["\n".join(line(rng, PROSE if i % 3 else ADVERT) for _ in range(12)) for i in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    field = train_line_field(docs, spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(300)], "id long, quality int"))
    for good in range(0, 21, 4):
        parts = [line(rng, PROSE) for _ in range(good)], [line(rng, ADVERT) for _ in range(20 - good)]
        words = [sum(len(text.split()) for text in part) for part in parts]
        for mixed in (parts[0] + parts[1], parts[1] + parts[0], parts[1][:8] + parts[0] + parts[1][8:]):
            assert content_share("\n".join(mixed), field) == pytest.approx(words[0] / sum(words), abs=0.06)
    menu = "\n".join([line(rng, PROSE) for _ in range(4)] + [line(rng, ADVERT) for _ in range(16)])
    judged = judge_documents(spark.createDataFrame([(1, menu)], "doc_id long, text string"), field, max_repeated=1.0).first()
    assert 0 < judged["content_share"] < 0.5 and not judged["kept"]
