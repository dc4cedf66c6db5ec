"""Classifiers, extraction, near-duplicates, sharding and URL rules on small invented rows."""

from __future__ import annotations

import random
import time
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from corpus_pipeline import drop_low_quality, drop_toxic
from mandiflow.llm.extraction import extract_main_text, main_path, main_text, text_blocks
from mandiflow.llm.quality import fit_quality, score_quality
from mandiflow.llm.sharding import hilbert_index, hilbert_shards
from mandiflow.llm.simhash import fingerprint, near_duplicates
from mandiflow.llm.toxicity import _telling_words, fit_toxicity, plain_words, score_toxicity, window_gains
from mandiflow.llm.urls import judge_urls

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def _words(draw: random.Random, n: int) -> str:
    return " ".join("".join(draw.choices("abcdefghilmnoprstu", k=draw.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up documents: every third one insults in invented words, every fourth repeats one line."""
    draw = random.Random(3)
    rows, labels = [], []
    for i in range(600):
        text = _words(draw, draw.randint(20, 80))
        if i % 3 == 0:
            text += " you zorkface grubwit, zorkface! grubwit snivelor"
        if i % 4 == 0:
            text = "Click here!!!\n" * 30
        rows.append((i, text, "en", f"s{i % 4 // 3}", len(text)))
        labels.append((i, int(i % 4 != 0), int(i % 3 == 0 and i % 4 != 0)))
    rows += [(None, None, None, None, None), (600, "", "", "", 0), (601, "zorkface " * 50_000, "en", "s", 450_000), rows[1]]
    docs = spark.createDataFrame(rows, DOCS).withColumn("_label", F.lit(1)).withColumn("score", F.lit("kept"))
    return docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"), {r[0]: r for r in labels}


@pytest.mark.parametrize("fit, add, label", [(fit_toxicity, score_toxicity, 2), (fit_quality, score_quality, 1)])
def test_classifiers_on_held_out_rows(labelled, fit, add, label):
    docs, labels, known = labelled
    found = add(docs, fit(docs, labels.where("doc_id % 5 > 0")), score="p").collect()
    assert len(found) == docs.count() and found[0].score == "kept"
    assert all(0 <= r.p <= 1 for r in found)
    held = [(r.p >= 0.5) == bool(known[r.doc_id][label]) for r in found if r.doc_id in known and r.doc_id % 5 == 0]
    assert np.mean(held) > 0.95
    nothing = add(docs.limit(0), fit(docs.limit(0), labels.limit(0)))
    assert nothing.count() == 0
    # Without labels no text is called toxic, and none poor.
    same = {r.p for r in add(docs, fit(docs, labels.limit(0)), score="p").collect()}
    assert len(same) == 1 and (same.pop() >= 0.5) == (fit is fit_quality)


@pytest.mark.parametrize("fit, add, label", [(fit_toxicity, score_toxicity, "toxic"), (fit_quality, score_quality, "quality")])
def test_scores_follow_the_shares_of_all_labels(spark, fit, add, label):
    """Made-up words say nothing about these labels, so scores must be near the rare class's share, a tenth."""
    draw = random.Random(4)
    docs = spark.createDataFrame([(i, _words(draw, 40), "en", "s", 200) for i in range(900)], DOCS)
    labels = docs.select("doc_id", (F.col("doc_id") % 10 == 0).cast("int").alias(label))
    scores = add(docs, fit(docs, labels, per_class=90), score="p").agg(F.median("p")).first()[0]
    assert 0.03 < scores < 0.25


def test_short_insults_are_evidence(spark):
    """Made-up texts; every third one has an invented insult of four letters, two or three times."""
    draw = random.Random(6)
    rows = []
    for i in range(900):
        words = _words(draw, 60).split()
        for _ in range(draw.randint(2, 3) if i % 3 == 0 else 0):
            words.insert(draw.randrange(len(words)), draw.choice(["zwik", "vork"]))
        rows.append((i, " ".join(words)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 3 == 0).cast("int").alias("toxic"))
    found = score_toxicity(docs, fit_toxicity(docs, labels.where("doc_id % 5 > 0"))).where("doc_id % 5 = 0").collect()
    assert np.mean([(r.toxicity > 0.5) == (r.doc_id % 3 == 0) for r in found]) > 0.95


def test_all_telling_words_are_found():
    words = [b"%06d" % i for i in range(60_000)]
    telling = _telling_words([b" ".join(words)] * 30, [b"other words"] * 30)
    assert sorted(telling.split()) == words
    draw = random.Random(7)
    insults = _words(draw, 60_000).encode()
    gains = window_gains([insults[:400].decode()], plain_words(insults.decode()), b" " * len(insults))
    assert next(gains).mean() > 10


@pytest.mark.parametrize("known", ["false", "toxic = 1", "quality = 0"])
def test_stages_keep_all_documents_when_labels_teach_nothing(spark, labelled, tmp_path, known):
    docs, labels, _ = labelled
    labels.where(known).write.parquet(f"{tmp_path}/labels.parquet")
    for stage in (drop_toxic, drop_low_quality):
        assert stage(spark, docs, str(tmp_path)).count() == docs.count()


def test_main_text_without_template_parts(spark):
    article = ("<article class='post-{n}'><h1>Wheat &amp; rice</h1><p>First   line<br>goes on<p class=lead>Second <b>bold</b> one"
               "<ul><li>a<li>b</ul><div class='comments'>Nice!</div><form>Name</form></article>")
    page = ("<!DOCTYPE html><html><head><title>T</title><script>var a='</p><p>no';</script></head><body><nav><ul><li>Home</ul></nav>"
            "<div class=ad>Buy</div>" + article + "<aside>More</aside><footer>&copy; us</footer></body></html>")
    want = "Wheat & rice\nFirst line goes on\nSecond bold one\na\nb"
    rows = [(n, f"http://a.b/{n}", page.replace("{n}", str(n)), "own") for n in range(5)]
    rows += [(5, None, None, "own"), (6, "http://a.b/", "", "own"), (7, "x", "plain words", "own"), (8, "x", "<p>cut &amp; <a hre", "own"),
             (9, "http://a.b/9", page.replace("{n}", "9"), "own"), (9, "http://a.b/9", page.replace("{n}", "9"), "own")]
    found = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string, host string"))
    assert sorted((r.page_id, r.text, r.host) for r in found.collect()) == sorted(
        (i, {5: "", 6: "", 7: "plain words", 8: "cut &"}.get(i, want), "own") for i, *_ in rows)
    assert extract_main_text(found.limit(0)).count() == 0
    assert main_text("<p>" + "word " * 100_000, None) == ("word " * 100_000).strip()


def test_consensus_overrules_one_page():
    page = "<div class=story><p>Short.</p></div><div class=x><p>" + "Long talk of others. " * 9 + "</p></div>"
    assert main_text(page, "/div.story") == "Short."
    assert main_text(page, "/div.absent").startswith("Long talk")


def test_names_that_only_resemble_boilerplate():
    text = "<p>" + "A long story. " * 9 + "</p>"
    want = ("A long story. " * 9).strip()
    for name in ("class='content with-sidebar'", "class=elementor-widget", "id=social-history", "class=widget"):
        assert main_text(f"<body><div {name}>{text}</div><div class=share>Tell others</div></body>", None) == want
    kept = f"<article>{text}<h2 id=related>Before us</h2><section id=related-work>Others</section><div class='x related'>Read on</div></article>"
    assert main_text(kept, None) == want + "\nBefore us\nOthers"


def test_title_and_lead_beside_the_main_container():
    links = "<div class=more>" + "<p><a href=/x>Another story</a></p>\n" * 3 + "</div>"
    story = "A long story. " * 9
    page = f"<body>{links}<div class=post><h1>Title</h1><p>Lead</p><div><div class=entry-content><p>{story}</p></div></div></div></body>"
    assert main_path(text_blocks(page)) == "/body/div.post"
    assert main_text(page, None) == f"Title\nLead\n{story.strip()}"


def _timed_text(page: str) -> tuple[str, float]:
    start = time.perf_counter()
    return main_text(page, None), time.perf_counter() - start


def test_main_text_of_ordinary_but_untidy_pages():
    story = "A long story about rivers and hills that fills the page."
    assert main_text(f"<body><form action=x><p>{story}</p><p>More of it.</p></form></body>", None) == f"{story}\nMore of it."
    assert main_text(f"<body><p>{story}</p><form><label>Your name</label></form></body>", None) == story
    assert main_text(f"<p title=\"5\" tall\">{story}</p><p data=it's>Second.</p><p>It's third.</p>", None) == f"{story}\nSecond.\nIt's third."
    assert main_text(f"<p title=\"a > b\" class='x>y'>{story}</p>", None) == story


def test_main_text_takes_time_in_proportion():
    rows = "".join(f"<tr><td>Cell {i}<td>has words" for i in range(5000))
    text, seconds = _timed_text(f"<table>{rows}</table>")
    assert text.count("\n") == 9999 and text.startswith("Cell 0\nhas words\nCell 1") and seconds < 2
    for box in ("<div class=ad>", "<div class=post>", "<div>"):
        text, seconds = _timed_text(box * 5000 + "Some text")
        assert text == "Some text" and seconds < 2


def _slow_fingerprint(text: str) -> int:
    words = [w for w in "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text).translate(
        {ord(c): " " for c in "\t\n\v\f\r"}).split(" ") if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_all_pairs(spark):
    draw = random.Random(5)
    texts = [None, "", " \t", "One", "one", "two words", "nb\xa0sp Ünï A"]
    for _ in range(40):
        base = _words(draw, 150).split()
        texts.append(" ".join(base))
        for _ in range(4):
            base[draw.randrange(150)] = "changed"
            texts.append(" ".join(base))
    texts += texts[10:14] + ["x y z " * 60_000]
    rows = [(i * 7 % 1009, t) for i, t in enumerate(texts)]
    marks = {i: _slow_fingerprint(t or "") for i, t in rows}
    group = {i: i for i in marks}
    changed = True
    while changed:
        changed = False
        for i in marks:
            least = min(group[j] for j in marks if (marks[i] ^ marks[j]).bit_count() <= 2)
            changed |= least < group[i]
            group[i] = min(group[i], least)
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("fingerprint", F.lit("other"))
    found = near_duplicates(docs).collect()
    assert {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in found} == {i: (marks[i], group[i]) for i in marks}
    assert len(found) == len(rows) and len(set(group.values())) < len(rows) - 20
    assert near_duplicates(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        near_duplicates(docs, distance=3)
    assert fingerprint("a b c d", 2) != fingerprint("a b c d", 3)


def test_hilbert_curve_visits_neighbours(spark):
    cells = spark.range(512).select(F.expr("array(id div 64, id div 8 % 8, id % 8)").alias("c"))
    path = {r.i: r.c for r in cells.select("c", hilbert_index(F.col("c"), 3, 3).alias("i")).collect()}
    assert sorted(path) == list(range(512))
    assert all(sum(abs(a - b) for a, b in zip(path[i], path[i + 1])) == 1 for i in range(511))


def test_hilbert_shards_are_even_and_narrow(spark):
    rows = [(i, None if i % 50 == 0 else i * 37 % 1000, "hot" if i % 3 else f"s{i % 90}") for i in range(2000)] + [(5, 185, "hot")] * 3
    docs = spark.createDataFrame(rows, "doc_id long, size long, shard string").withColumnRenamed("shard", "source")
    docs = docs.withColumn("index", F.lit(1)).withColumn("slot", F.lit("old"))
    found = hilbert_shards(docs, ["size", "source"], 7).collect()
    slots = defaultdict(list)
    for r in found:
        slots[r.shard].append(r.slot)
    assert sorted(slots) == list(range(7)) and sorted(map(len, slots.values())) == [286, 286, 286, 286, 286, 286, 287]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert Counter((r.doc_id, r["size"]) for r in found) == Counter((i, n) for i, n, _ in rows)
    spans = [max(r["size"] or 0 for r in found if r.shard == s) - min(r["size"] or 0 for r in found if r.shard == s) for s in range(7)]
    assert np.mean(spans) < 700
    assert hilbert_shards(docs.limit(0), ["size"], 7).count() == 0


def test_hilbert_shards_tell_strings_with_a_common_start(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.format_string("https://host-%02d.example/", F.col("id") * 37 % 40).alias("source"),
                                    (F.col("id") * 61 % 997).alias("size"))
    found = hilbert_shards(docs, ["source", "size"], 16).groupBy("shard").agg(F.countDistinct("source").alias("n")).collect()
    assert len(found) == 16 and np.mean([r.n for r in found]) < 20


def test_url_rules_equal_trying_all(spark):
    rules = [("com", "/", "allow"), ("b.com", "/en/", "block"), ("a.b.com", "/en/", "allow"), ("net", "/x", "block"), ("a.b.com", "", "block")]
    draw = random.Random(2)
    hosts = ["com", "b.com", "a.b.com", "A.B.com", "xb.com", "c.a.b.com", "net", "q.net", "b.com.org", ""]
    urls = [f"http://{draw.choice(hosts)}{draw.choice(['', '/', '/en/1', '/en', '/x/://y', '/EN/', '?q=/en/', '#/x'])}" for _ in range(400)]
    urls += ["http://hot.b.com/en/1"] * 300 + [None, "", "b.com/en/", "://b.com/en/", "a\n://net/x\ny"]

    def judged(url):
        rest = (url or "").partition("://")[2]
        end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
        host, path = rest[:end].lower(), rest[end:].partition("#")[0].partition("?")[0]
        fits = [(h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
        return (host, path, *max(fits, key=lambda f: len(f[0]), default=(None, "allow")))

    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("host", F.lit(0))
    found = judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string"))
    assert {r.page_id: tuple(r)[1:] for r in found.collect()} == {i: judged(u) for i, u in enumerate(urls)}
    assert judge_urls(pages.limit(0), spark.createDataFrame(rules, "host string, path string, verdict string")).count() == 0
