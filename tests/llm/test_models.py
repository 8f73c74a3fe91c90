"""Classifier, language model and personal data: held-out accuracy and exact parts."""

import itertools
import math
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from ringscope.llm import quality
from ringscope.llm.language_model import _packed, _places, score_texts
from ringscope.llm.personal_data import marginals, pattern_matches, personal_data

from .conftest import STOCK

DOCS = "doc_id long, text string"


def test_classifier_on_held_out_rows(spark, table):
    draw = random.Random(2)

    def text(good):
        words = [draw.choice(STOCK) + draw.choice("abc") for _ in range(draw.randrange(15, 60))]
        return " ".join(words if good else [w + "&&&" for w in words])
    rows = [(i, text(i % 3 > 0), int(i % 3 > 0)) for i in range(400)]
    docs = table([r[:2] for r in rows] + [(900, None), (901, "")], DOCS)
    labels = table([(r[0], r[2]) for r in rows if r[0] < 300] + [(901, None), (None, 1)], "doc_id long, label int")
    weights = quality.train(docs, labels)
    scores = {r.doc_id: r.s for r in docs.select("doc_id", quality.score(spark, weights, F.col("text")).alias("s")).collect()}
    assert all((scores[i] >= 0.5) == bool(good) for i, _, good in rows[300:])
    assert scores[900] == scores[901]
    none = quality.train(docs, labels.limit(0))
    assert docs.select(quality.score(spark, none, F.col("text"))).first()[0] == 0.5


def test_language_model_base_is_exact_and_model_is_better(table):
    draw = random.Random(4)
    phrases = [" ".join(draw.choice(STOCK) for _ in range(6)) for _ in range(30)]
    docs = [(i, " ".join(draw.choice(phrases) for _ in range(8)).title()) for i in range(150)] + [(200, None), (201, "new")]
    held = F.col("doc_id") % 5 == 0
    # With a tiny part size every hash range of the filter is a part of its own.
    for size in (1 << 20, 8):
        found = score_texts(table(docs, DOCS), held, part_bytes=size).collect()
        tokens = {i: [*(t or "").lower().split(), None] for i, t in docs}
        counts = Counter(w for i, t in tokens.items() if i % 5 for w in t)
        total = sum(counts.values())
        assert len(found) == len(docs)
        for r in found:
            words = tokens[r.doc_id]
            base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in words)
            assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(counts[w] > 0 for w in words), total)
            assert math.isclose(r.base_score, base, rel_tol=1e-9)
        test = [r for r in found if r.held_out]
        assert sum(r.score for r in test) > sum(r.base_score for r in test)


def test_repeated_rows_keep_their_own_score(table):
    draw = random.Random(12)
    docs = [(i, " ".join(draw.choice(STOCK) for _ in range(30))) for i in range(40)]
    docs += [docs[5]] * 2 + [docs[6]] + [(None, "river stone")] * 2
    whole, parts = (sorted((r.doc_id or -1, r.score) for r in score_texts(
        table(docs, DOCS), F.coalesce(F.col("doc_id") % 5 == 0, F.lit(True)), part_bytes=size).collect())
        for size in (1 << 20, 8))
    assert len(parts) == len(docs)
    assert all(a[0] == b[0] and math.isclose(a[1], b[1]) for a, b in zip(whole, parts))


def test_filter_is_not_gathered_for_a_broadcast(spark, table, monkeypatch):
    def refuse(*_):
        raise AssertionError("the filter grows with the texts")
    monkeypatch.setattr(type(spark.sparkContext), "broadcast", refuse)
    docs = table([(i, f"river stone {i % 7}") for i in range(50)], DOCS)
    assert score_texts(docs, F.col("doc_id") % 5 == 0).where("score < 0").count() == 50


def test_probabilities_of_all_texts_add_up_to_one(table):
    # Short texts over three words; "new" stands for all words that training never saw.
    draw = random.Random(8)
    learnt = [" ".join(draw.choice("aab") + "x" for _ in range(draw.choice([0, 1, 1, 1, 2]))) for _ in range(3000)]
    every = [" ".join(t) for n in range(7) for t in itertools.product(["ax", "bx", "new"], repeat=n)]
    docs = [(0, t) for t in learnt] + [(1, t) for t in every]
    found = score_texts(table(docs, DOCS), F.col("doc_id") == 1).where("held_out").collect()
    assert len(found) == len(every)
    assert math.isclose(sum(10 ** r.score for r in found), 1, abs_tol=0.002)


def test_places_of_tokens_take_little_space():
    # As in most texts, a few words are used most of the time.
    places = np.random.default_rng(1).zipf(1.3, 200_000) % 60_000
    for words, kind in ((60_000, np.uint16), (70_000, np.uint32)):
        packed = _packed(places.astype(kind))
        assert np.array_equal(_places(np.arange(words), packed, len(places)), places)
        assert len(packed) < 1.6 * len(places)


def test_patterns_take_the_leftmost_match():
    # Made up for the test: fragments that nearly form addresses and numbers.
    draw = random.Random(6)
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
             "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"}
    for _ in range(5000):
        text = "".join(draw.choice("12345.. @@ab+-é\n") for _ in range(draw.randrange(40)))
        found = pattern_matches(text)
        for kind, pattern in plain.items():
            expected = [m.span() for m in re.finditer(pattern, text)
                        if kind == "email" or all(int(x) <= 255 for x in m[0].split("."))]
            assert [x[1:] for x in found if x[0] == kind] == expected


def test_messages_are_exact_on_a_chain():
    rng = np.random.default_rng(1)
    node, link = rng.normal(size=(3, 5)), rng.normal(size=(2, 5, 5))
    joint = np.exp(node[0][:, None, None] + node[1][None, :, None] + node[2][None, None]
                   + link[0][:, :, None] + link[1][None])
    expected = [joint.sum((1, 2)), joint.sum((0, 2)), joint.sum((0, 1))]
    found = marginals(node, np.array([0, 1]), np.array([1, 2]), link)
    assert np.allclose(found, np.array(expected) / joint.sum(), atol=5e-3)


def test_repeats_of_a_number_are_found(table):
    # Made up for the test: telephone numbers from a range kept for fiction.
    rows = [(i, f"call +1 (201) 555-{i:04d} now, I said 555-{i:04d} twice") for i in range(100, 160)]
    rows += [(1, None), (2, ""), (3, "in 1984 there were 12 of 30")]
    found = {r.doc_id: r.spans for r in personal_data(table(rows, DOCS)).collect()}
    assert found[1] == found[2] == found[3] == []
    assert all([s.by_pattern for s in found[i]][:1] == [True] for i in range(100, 160))
    assert sum(len(found[i]) == 2 for i in range(100, 160)) >= 55
