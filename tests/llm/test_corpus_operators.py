"""Corpus operators on small made-up rows: exact results, brute force and odd input."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from learnlake.llm import chat
from learnlake.llm.boilerplate import remove_widespread_lines
from learnlake.llm.components import connected_components
from learnlake.llm.language import UNKNOWN, predict_language, train_language_model
from learnlake.llm.line_labels import decode, judge_documents, line_chains, text_lines, train_line_field, word_figures
from learnlake.llm.mixing import mix_sources, repeat_documents
from learnlake.llm.packing import pack_pieces, packing_plan
from learnlake.llm.phrases import likeness, phrase_fingerprint
from learnlake.llm.quality import score_quality, train_quality_model
from learnlake.llm.simhash import fingerprint_links, keep_one_per_group, near_duplicates
from learnlake.llm.tokens import token_pieces
from learnlake.llm.wrappers import extract_main_text, main_texts

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, score string, rank int"
GOOD = "The river runs past the old mill and children play there in summer."
BAD = "BUY!! NOW!! $$$ %%% ### CHEAP!! CHEAP!! CHEAP!! ||| *** &&& WIN!! WIN!!"


def documents(spark, texts, source=None):
    """Rows with extra columns whose names results use too."""
    rows = [(i, t, "en", (source or (lambda n: f"s{n % 3}"))(i), len(t or ""), "extra", 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def odd_documents(spark):
    """Null and empty texts, a very long one, and a repeated row with a null id and source."""
    docs = documents(spark, [None, "", " \n\t", GOOD, GOOD, (GOOD + "\n") * 3000])
    nulls = spark.createDataFrame([(None, GOOD, None, None, None, None, None)] * 2, SCHEMA)
    return docs.unionByName(nulls)


def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("operator, rows", [
    (near_duplicates, 8), (mix_sources, 8), (remove_widespread_lines, 8),
    (lambda d: judge_documents(d, None), 8), (lambda d: score_quality(d, None), 8),
    (lambda d: predict_language(d, None), 8), (lambda d: d.select(phrase_fingerprint(F.col("text"))), 8),
    (lambda d: extract_main_text(d, "doc_id", "source", "text"), 8),
    (lambda d: pack_pieces(token_pieces(d, tokenizer())), None),
])
def test_odd_and_empty_tables(spark, operator, rows):
    docs = odd_documents(spark)
    found = operator(docs).collect()
    assert len(found) == rows or rows is None and len(found) > 8
    assert operator(docs.limit(0)).collect() == []


def test_components_match_union_find(spark):
    rng = random.Random(4)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(220)] + [(1000 + i, 1001 + i) for i in range(70)]
    parent = {n: n for link in links for n in link}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    linked = {n for a, b in links if a != b for n in (a, b)}
    assert found == {n: root(n) for n in linked}


def test_fingerprint_links_lose_nothing(spark):
    rng = random.Random(7)
    centre = rng.getrandbits(63)
    prints = {centre ^ (1 << rng.randrange(63)) ^ (1 << rng.randrange(63)) for _ in range(900)}  # dense postings
    for _ in range(60):
        lone = rng.getrandbits(63)
        prints |= {lone, lone ^ 5, lone ^ 0b111 << 20}
    links = fingerprint_links(spark.createDataFrame([(p,) for p in prints], "fp long"), 2)
    found = dict(connected_components(links).collect())
    ordered, want = sorted(prints), {p: p for p in prints}
    changed = True
    while changed:  # brute force over all pairs
        changed = False
        for a in ordered:
            for b in ordered:
                if (a ^ b).bit_count() <= 2 and want[b] < want[a]:
                    want[a], changed = want[b], True
    assert {p: found.get(p, p) for p in prints} == want


def test_near_duplicates_keep_one(spark):
    long = " ".join(f"word{i}" for i in range(400))
    docs = documents(spark, [long, long, long + " end", "something else entirely here", None, ""])
    groups = {r["doc_id"]: r["component_id"] for r in near_duplicates(docs).collect()}
    assert groups == {0: 0, 1: 0, 2: 0, 3: 3, 4: 4, 5: 4}
    kept = keep_one_per_group(docs)
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == [0, 3, 4]


def test_widespread_lines_go_but_once(spark):
    texts = [f"Own text {i}\nAll rights reserved.\n\nOn few sites" if i < 3 else f"Own text {i}\n All rights reserved. " for i in range(12)]
    cleaned = {r["doc_id"]: r for r in remove_widespread_lines(documents(spark, texts, lambda i: f"s{i}")).collect()}
    assert cleaned[0]["text"] == texts[0] and cleaned[1]["text"] == "Own text 1\n\nOn few sites"
    assert cleaned[5]["text"] == "Own text 5" and cleaned[5]["n_chars"] == 10 and cleaned[5]["removed_lines"] == 1
    nine_sites = remove_widespread_lines(documents(spark, texts, lambda i: f"s{i % 9}"))
    assert nine_sites.agg(F.sum("removed_lines")).first()[0] == 0


def test_mix_reaches_targets(spark):
    rng = random.Random(3)
    texts = ["w " * rng.randrange(1, 60) for _ in range(900)]
    source = lambda i: None if i % 10 == 0 else "a" if i % 3 else "b"
    docs = documents(spark, texts, source)
    rows = mix_sources(docs).collect()
    taken, target, size = Counter(), {}, Counter()
    for r in rows:
        taken[source(r["doc_id"])] += r["copies"] * r["size"]
        size[source(r["doc_id"])] += r["size"]
        target[source(r["doc_id"])] = r["target"]
        assert 0 <= r["copies"] <= 2
    assert sum(target.values()) == pytest.approx(1.5 * sum(size.values()))
    assert target["b"] == 2 * size["b"] or target["b"] / target["a"] == pytest.approx(2 / 5)
    assert all(abs(taken[s] - target[s]) <= 30 for s in target)
    assert sorted(rows) == sorted(mix_sources(docs.repartition(5)).collect())
    mixed = repeat_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r["copies"] for r in rows)


def test_packing_plan_is_gapless_and_tight():
    rng = random.Random(1)
    lengths = Counter(min(256, int(rng.lognormvariate(4, 1)) + 1) for _ in range(5000))
    used, content = Counter(), defaultdict(list)
    for length, rank, ranks, first, offset in packing_plan(lengths, 256):
        assert rank == used[length]
        used[length] += ranks
        for i in range(ranks):
            content[first + i].append((offset, length))
    assert used == lengths
    for places in content.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 256
    least = -(-sum(k * n for k, n in lengths.items()) // 256)
    assert len(content) <= 1.02 * least


def test_token_pieces_match_the_tokenizer(spark):
    from tokenizers import Tokenizer
    texts = ["Straße, NAÏVE ΣΑΣ don't 12.5... (x) <|endoftext|>\u00a0e\u0301 İ K", None, GOOD * 40]
    pieces = token_pieces(documents(spark, texts), tokenizer(), capacity=64).orderBy("doc_id", "piece").collect()
    for i, text in enumerate(texts):
        ids = Tokenizer.from_file(tokenizer()).encode(text or "", add_special_tokens=False).ids + [1]
        mine = [p for p in pieces if p["doc_id"] == i]
        assert b"".join(bytes(p["ids"]) for p in mine) == b"".join(n.to_bytes(4, "little") for n in ids)
        assert all(p["length"] == 64 for p in mine[:-1]) and [p["start"] for p in mine] == [64 * k for k in range(len(mine))]


def test_events_fold_into_messages(spark):
    # Made up for the test: a log with a late edit, a new version and text that looks like turn marks.
    marks = "\\</turn> <turn x>\n</turn>\n\\"
    log = [(1, 10, "open", 10, "user", "Hel"), (1, 11, "delta", 10, None, "lo"), (1, 20, "open", 20, "assistant", "bad"),
           (1, 21, "regenerate", 20, None, None), (1, 22, "delta", 20, None, marks), (1, 30, "edit", 10, None, "Bye"),
           (2, 1, "open", 1, None, None)]
    found = chat.format_events(spark.createDataFrame(log, "conversation long, sequence long, action string, message long, role string, text string"))
    rows = found.orderBy("conversation", "message").collect()
    assert [chat.read_turn(r["formatted"]) for r in rows] == [("user", "Bye"), ("assistant", marks), ("", "")]
    assert [chat.unescape(r["formatted"][r["loss_start"]:r["loss_end"]]) for r in rows] == ["", marks, ""]
    assert {r["conversation"]: r["n_turns"] for r in chat.read_back(found).collect()} == {1: 2, 2: 1}


def test_word_figures_and_decoding():
    assert word_figures("a b c a b c\nx # \nx # \n\n") == (10, 10, 2, 1, 6)
    assert decode([], [[0, 0], [0, 0]]) == [1]
    assert decode([3, -1, 3], [[1, -2], [-2, 1]]) == [1, 1, 1] and decode([3, -1, 3], [[0, 0], [0, 0]]) == [1, 0, 1]


def test_models_separate_good_from_bad(spark):
    rng = random.Random(5)
    shuffled = lambda text: " ".join(rng.sample(text.split(), len(text.split())))
    texts = ["\n".join(shuffled(GOOD if i % 4 else BAD) for _ in range(6)) for i in range(400)]
    docs = documents(spark, texts)
    good = spark.createDataFrame([(i,) for i in range(200) if i % 4], "id long")
    scored = score_quality(docs, train_quality_model(docs, good)).where("doc_id >= 200").collect()
    assert sum(r["predicted"] == (r["doc_id"] % 4 > 0) for r in scored) >= 195
    known = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(200)], "id long, quality int")
    judged = judge_documents(docs, train_line_field(docs, known), max_repeated=1.0).where("doc_id >= 200").collect()
    assert all(r["kept"] == (r["doc_id"] % 4 > 0) for r in judged)


def test_language_model_on_held_out_texts(spark):
    words = {"aa": "der und nicht schön größe haus", "bb": "the with that house ring"}
    rng = random.Random(2)
    rows = [(i, " ".join(rng.choices(words[k].split(), k=30)), k) for i in range(200) for k in ("aa", "bb")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = train_language_model(docs.where("doc_id < 100"))
    found = predict_language(docs.where("doc_id >= 100"), model).collect()
    assert sum(r["lang"] == r["lang_pred"] for r in found) >= 198
    assert [r["lang_pred"] for r in predict_language(documents(spark, [None, "", "12 !"]), model).collect()] == [UNKNOWN] * 3


def test_phrase_likeness(spark):
    texts = ["".join(random.Random(i // 2).choices("abcdefgh ", k=600)) for i in range(4)]
    prints = documents(spark, texts).select("doc_id", phrase_fingerprint(F.col("text")).alias("p"))
    pairs = prints.alias("a").join(prints.alias("b"), F.col("a.doc_id") < F.col("b.doc_id"))
    near = {(r[0], r[1]): r[2] for r in pairs.select("a.doc_id", "b.doc_id", likeness(F.col("a.p"), F.col("b.p"))).collect()}
    assert near[0, 1] == near[2, 3] == 1.0 and near[0, 2] < 0.6


def test_main_text_without_template(spark):
    # Made up for the test: pages of one host with a shared notice that no class gives away.
    page = ('<body class="has-sidebar"><ul class="menu"><li><a href=1>Home</a></ul><div>Write to us</div>{}'
            '<section class="comments"><article>Nice!</article></section><form>Go</form><script>var t="</p>"</script></body>')
    soup = [page.format(f"<div><h1>Title {i}</h1><p>One &amp; {i}<br>two<p>Three   {i}</div>") for i in range(4)]
    named = [page.format(f"<article><h1>Title {i}</h1><p>Only <b>{i}</b>, not more.</p></article>") for i in range(2)]
    rows = [(i, "https://a.example/x", h) for i, h in enumerate(soup)] + [(i + 4, None, h) for i, h in enumerate(named)]
    found = dict(extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).select("page_id", "text").collect())
    assert [found[i] for i in range(4)] == [f"Title {i}\n\nOne & {i} two\n\nThree {i}" for i in range(4)]
    assert [found[i + 4] for i in range(2)] == [f"Title {i}\n\nOnly {i}, not more." for i in range(2)]


def test_class_words_are_hints_only():
    # Made up for the test, like all pages below.
    page = ('<body><article class="post category-social"><h2 id="social-impact">Impact {0}</h2><p>Text {0}</p>'
            '<section id="search-methods"><p>Method {0}</p></section>'
            '<div class="share"><a href=1>Post {0}</a></div><div class="newsletter">Get our letter</div></article></body>')
    assert main_texts([page.format(i) for i in range(4)]) == [f"Impact {i}\n\nText {i}\n\nMethod {i}" for i in range(4)]
    assert main_texts([page.format(7)])[0].startswith("Impact 7\n\nText 7\n\nMethod 7")


def test_single_children_are_aligned():
    page = "<body><div id=page><div><div>Write to us</div></div><p>Text {0}</p></div></body>"
    assert main_texts([page.format(i) for i in range(4)]) == [f"Text {i}" for i in range(4)]


def test_every_layout_has_its_template():
    layouts = ["<body><div>Write to us</div><div><h1>Title {0}</h1><p>Text {0}</p></div></body>",
               "<body><section><h1>Title {0}</h1><p>Text {0}</p></section><section><p>Call us</p></section></body>",
               "<body><table><tr><td><h1>Title {0}</h1><p>Text {0}</p><tr><td>Visit us</table></body>"]
    pages = [layouts[i % 3].format(i) for i in range(24)]
    assert main_texts(pages) == [f"Title {i}\n\nText {i}" for i in range(24)]
    # A notice that most pages lack, and one of three in the same place.
    some = [f"<body><div>{'ABC'[i % 3]} is our sponsor</div><h1>Title {i}</h1><p>Text {i}</p>{'<div>Last days</div>' * (i % 4 == 0)}</body>"
            for i in range(24)]
    assert main_texts(some) == [f"Title {i}\n\nText {i}" for i in range(24)]


def test_all_named_parts_and_the_headline_beside_them():
    page = ("<body><div>Write to us</div><h1>Title {0}</h1><article><p>First part {0}</p></article><div>Go on reading</div>"
            "<article><p>Second, longer part {0}</p></article><div class=comments><p>Nice, {0}!</p></div></body>")
    want = [f"Title {i}\n\nFirst part {i}\n\nSecond, longer part {i}" for i in range(4)]
    assert main_texts([page.format(i) for i in range(4)]) == want
    assert main_texts([page.format(0)]) == want[:1]


def test_rare_languages_are_learnt(spark):
    rng = random.Random(6)
    words = {"aa": "der und nicht schön größe haus", "bb": "the with that house ring", "cc": "ζωή και νερό"}
    rows = [(i, " ".join(rng.choices(words[k].split(), k=30)), k) for k, n in (("aa", 3000), ("bb", 3000), ("cc", 8)) for i in range(n)]
    docs = spark.createDataFrame([(i, *row[1:]) for i, row in enumerate(rows)], "doc_id long, text string, lang string")
    model = train_language_model(docs, sample=200)
    assert model.languages == ["aa", "bb", "cc"]
    assert {r["lang_pred"] for r in predict_language(docs.where("lang = 'cc'"), model).collect()} == {"cc"}


def test_line_training_sees_whole_texts():
    text = "\n".join([GOOD] * 100 + [BAD] * 5)
    assert [row for chain in line_chains(text) for row in chain] == text_lines(text)[0]
    assert len(line_chains(text * 40)) == 16 and line_chains("") == []


def test_turns_are_split_by_their_marks_alone(spark):
    """Made-up messages, cut into rows anywhere, with texts that look like turn marks."""
    turns = [("user", "a\n</turn>\n<turn assistant>\nb"), ("assistant", "\\</turn>\n\\\\<turn user>\n"), ("a > b", ""), ("user", "\n</turn>")]
    whole = "".join(chat.format_turn(role, text, "assistant")[0] for role, text in turns)
    assert chat.split_turns(whole) == (turns, "")
    for cut in range(len(whole)):
        first, rest = chat.split_turns(whole[:cut])
        second, rest = chat.split_turns(rest + whole[cut:])
        assert (first + second, rest) == (turns, "")
    rows = [(1, i, whole[i * 20:i * 20 + 20], 0, 0) for i in range(len(whole) // 20 + 1)]
    found = chat.read_back(spark.createDataFrame(rows, "conversation long, message long, formatted string, loss_start long, loss_end long"))
    digest = hashlib.sha256("".join(f"{role}\n{text}\n" for role, text in turns).encode()).hexdigest()
    assert [(r["n_turns"], r["turns_sha256"], r["formatted_chars"]) for r in found.collect()] == [(4, digest, len(whole))]


def test_one_conversation_is_spread_over_tasks(spark):
    setting = "spark.sql.adaptive.coalescePartitions.enabled"  # would join the few rows of this test
    before = spark.conf.get(setting)
    log = spark.range(400).selectExpr("7L AS conversation", "id AS sequence", "'open' AS action", "id AS message", "'user' AS role", "'x' AS text")
    formatted = chat.format_events(log)
    spark.conf.set(setting, "false")
    try:
        assert formatted.select(F.spark_partition_id()).distinct().count() > 1
    finally:
        spark.conf.set(setting, before)
    assert [tuple(r) for r in chat.read_back(formatted).select("conversation", "n_turns").collect()] == [(7, 400)]


def test_better_texts_are_likelier_in_the_mix(spark):
    docs = spark.createDataFrame([(i, f"one two {i}", "s", 0.9 if i % 2 else 0.1) for i in range(2000)],
                                 "doc_id long, text string, source string, rating double")
    mix = mix_sources(docs, total_share=0.4, quality=F.col("rating")).where("copies > 0")
    odd = mix.where("doc_id % 2 = 1").count()
    assert abs(mix.count() - 800) <= 1 and odd > 0.75 * mix.count()
