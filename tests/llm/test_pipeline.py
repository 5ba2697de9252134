"""The corpus pipeline on small made-up documents: what each stage decides, and the chain as a whole."""

from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline

FOOTER = "Subscribe to our weekly letter for more stories like this one."


def made_up_documents():
    """Prose and adverts from 12 sources with a common footer, eleven copies of one text, and texts without words."""
    rng = random.Random(6)
    words = ["".join(rng.choices("abcdefghilmnorstuv", k=rng.randint(2, 9))) for _ in range(900)]

    def prose():
        return "\n".join(" ".join(rng.choices(words, k=14)).capitalize() + "." for _ in range(5)) + "\n" + FOOTER

    def advert():
        return " ".join(rng.choice(words).upper() + rng.choice(["!!", "$$$", "***", "###"]) for _ in range(70))

    texts = [prose() if i % 5 else advert() for i in range(300)]
    for copy in range(201, 250, 5):
        texts[copy] = texts[1]
    rows = [(i, text, "en", f"site{i % 12}", len(text)) for i, text in enumerate(texts)]
    return rows + [(300, None, None, None, None), (301, "", "en", "site1", 0)]


def test_every_stage_decides_and_run_chains_them(spark, scratch):
    rows = made_up_documents()
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, int(i % 5 > 0), 0) for i in range(0, 300) if i % 3], "doc_id long, quality int, toxic int").write.parquet(
        f"{scratch}/labels.parquet")
    docs, results = spark.read.parquet(f"{scratch}/documents.parquet"), []
    columns = docs.columns
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, scratch).write.parquet(f"{scratch}/stage{number}")
        docs = spark.read.parquet(f"{scratch}/stage{number}")
        assert number == 4 or docs.columns == columns
        results.append(docs.collect())
    good, cleaned, single, mixed, packed = results

    prose = {i for i in range(300) if i % 5}
    accepted = {r["doc_id"] for r in good} & set(range(300))
    # The classifier is a fitted model: it may err on a few of the texts.
    assert accepted <= prose and len(accepted) >= 0.98 * len(prose)
    assert len(cleaned) == len(good) and sum(FOOTER in (r["text"] or "") for r in cleaned) == 1
    kept = Counter(r["doc_id"] for r in single)
    copies = {1, *range(201, 250, 5)}
    assert max(kept.values()) == 1 and len(copies & set(kept)) <= 2 and accepted - copies <= set(kept)
    times = Counter(r["doc_id"] for r in mixed)
    assert set(times) <= set(kept) and max(times.values()) <= 2

    places = {}
    for r in packed:
        places.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for pieces in places.values():
        pieces.sort()
        assert [at for at, _ in pieces] == [sum(n for _, n in pieces[:k]) for k in range(len(pieces))]
        assert sum(n for _, n in pieces) <= 4096
    assert Counter(r["doc_id"] for r in packed) == times
    assert Counter(r["doc_id"] for r in corpus_pipeline.run(spark, scratch).collect()) == times
