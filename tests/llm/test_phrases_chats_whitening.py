"""Phrases and whitening against brute force, chat formats against exact round trips."""

from __future__ import annotations

import json
import random
import re
from collections import Counter

import numpy as np
import pytest

from mandiflow.llm.chats import Template, conversation_digests, format_turns, read_turns
from mandiflow.llm.collocations import mine_collocations
from mandiflow.llm.whitening import fit_whitening, identity_error, leading_eigenpairs, usable, whiten


def _slow_collocations(rows, min_count: int, top: int) -> set[tuple]:
    """Every phrase counted on its own."""
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang, text = lang or "und", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts.update((lang, *words[i:i + k]) for k in (1, 2, 3, 4) for i in range(len(words) - k + 1))
    found = {}
    for (lang, *words), a in counts.items():
        if len(words) < 2 or a < min_count:
            continue
        inside = any(100 * n >= 80 * a for (other, *longer), n in counts.items() if other == lang and n >= min_count
                     and len(longer) > len(words) and any(longer[i:i + len(words)] == words for i in range(len(longer))))
        if not inside:
            cuts = [(2_000_000 * a // (counts[lang, *words[:k]] + counts[lang, *words[k:]]), k) for k in range(1, len(words))]
            score, k = min(cuts)
            found.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), counts[lang, *words[:k]], counts[lang, *words[k:]]))
    return {(lang, rank, phrase.decode(), -a, left, right, totals[lang], -score) for lang, own in found.items()
            for rank, (score, a, phrase, left, right) in enumerate(sorted(own)[:top], 1)}


@pytest.mark.parametrize("batch_words", [50, 1_000_000])
def test_collocations_equal_counting_every_phrase(spark, batch_words):
    draw = random.Random(2)
    words = ["New", "york", "city", "hall", "é", "x\x85y", "!", "\t", "a", "b"]
    texts = [" ".join(draw.choices(words, weights=[9, 9, 5, 5, 2, 2, 4, 1, 3, 1], k=draw.randint(0, 30))) for _ in range(300)]
    rows = [(draw.choice(["en", "de +%", None]), t) for t in texts] + [("en", None), ("en", ""), ("fr", "rare words")]
    rows += [("en", "one two three four five")] * 12
    docs = spark.createDataFrame([(*r, 7) for r in rows], "lang string, text string, n int")
    found = mine_collocations(docs, min_count=8, top=25, batch_words=batch_words, common_words=6)
    assert {tuple(r) for r in found.collect()} == _slow_collocations(rows, 8, 25)
    assert mine_collocations(docs.limit(0)).count() == 0


def test_chat_layouts_give_the_same_turns(spark):
    # Made-up chats: the same two turns in the layouts of several data sets.
    question, answer = "Why </s> so?", "Because [INST] \\ <\\s> \U0001f600\n"
    records = [{"messages": [{"role": "user", "content": question}, {"role": "assistant", "content": answer}], "id": 3},
               {"conversations": [{"from": "human", "value": question}, {"from": "gpt", "value": answer}]},
               {"prompt": question, "completion": answer, "source": {"page": None}}, {"instruction": question, "input": "", "output": answer}]
    others = [None, "", "no JSON", "[1]", '{"poem": "x"}', '{"messages": []}']
    rows = [(i, r if isinstance(r, str) or r is None else json.dumps(r)) for i, r in enumerate(records + others)]
    turns = read_turns(spark.createDataFrame(rows, "id long, record string"), "id", "record")
    by_id = {}
    for t in turns.orderBy("id", "part").collect():
        by_id.setdefault(t.id, []).append((t.part, t.role, t.text))
    assert all(by_id[i] == [(0, "user", question), (1, "assistant", answer)] for i in range(4))
    assert all(by_id[i] == [(None, None, None)] for i in range(4, len(rows)))
    digests = conversation_digests(format_turns(turns)).drop("id").distinct().collect()
    assert len(digests) == 1 and digests[0].n_turns == 2 and digests[0].loss_chars == len(answer)


def test_written_turns_read_back_exactly():
    template, draw = Template(), random.Random(5)
    parts = ["<|im_start|>", "<|im_end|>", "</s>", "[INST]", "[", "<", "\\", "s>", "\n", "%0A", "INST]", "|im_end|>", "é"]
    for _ in range(3000):
        role, text = ("".join(draw.choices(parts, k=draw.randint(0, 6))) for _ in range(2))
        turn, start, length = template.write(role, text)
        assert template.read(turn) == (role, text)
        assert turn.count(template.start) == turn.count(template.end) == 1 and not any(c in turn for c in template.others)
    turn, start, length = template.write("assistant", "</s> yes")
    assert template.unescape(turn[start:start + length]) == "</s> yes"
    with pytest.raises(ValueError):
        Template(others=("<<sys>>",))


@pytest.mark.parametrize("spectrum", [[9, 4, 4, 1, 0.5, 0.1], [1] * 5, [3, 0, 0], [2], np.linspace(1, 9, 150) ** 2])
def test_eigenpairs_equal_a_full_decomposition(spectrum):
    turn, _ = np.linalg.qr(np.random.default_rng(0).standard_normal((len(spectrum),) * 2))
    whole = turn @ np.diag(spectrum) @ turn.T
    values, vectors = leading_eigenpairs(lambda x: whole @ x, len(whole), 4, keep=30)
    assert np.allclose(values, np.sort(spectrum)[::-1][:4], atol=1e-12 * max(spectrum))
    assert np.abs(whole @ vectors - vectors * values).max() < 1e-12 * max(spectrum)
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)


def test_whitened_rows_are_uncorrelated(spark):
    x = np.random.default_rng(1).standard_normal((400, 6)) * [5, 3, 2, 1, 1, 0] + 1000
    odd = [(1000, None), (1001, [1.0] * 5 + [None]), (1002, [1.0] * 5 + [float("nan")]), (1003, [1.0]), (1004, [])]
    table = spark.createDataFrame([*enumerate(x.tolist()), *odd], "id long, v array<double>")
    rows = usable(table, "v")
    model = fit_whitening(rows, "v", 8)
    assert len(model.values) == 5 and identity_error(rows, "v", model) < 1e-9
    y = np.array([r.whitened for r in whiten(rows, "v", model).orderBy("id").collect()])
    assert np.allclose(np.cov(y.T, bias=True), np.eye(5), atol=1e-9) and np.allclose(sum(model.explained()), 1)
    for few in (table.limit(0), table.where("id < 1"), table.where("id >= 1000")):
        rows = usable(few, "v")
        model = fit_whitening(rows, "v", 8)
        assert not len(model.values) and all(r.whitened == [] for r in whiten(rows, "v", model).collect())
