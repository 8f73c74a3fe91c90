"""Ranked search against scoring every document for every query."""

import math
import random
import re
from collections import Counter

import pytest

from ringscope.llm import ranked_search as search

from .conftest import STOCK


def terms(text):
    return re.findall("[0-9a-z\u0080-\U0010ffff]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def expected(docs, queries, best):
    counts = [(k, Counter(terms(t))) for k, t in docs]
    n = sum(bool(c) for _, c in counts)
    words = sum(c.total() for _, c in counts)
    held = Counter(t for _, c in counts for t in c)
    out = []
    for query in {q for q, _ in queries}:
        asked = {t for q, text in queries if q == query for t in terms(text)}
        scored = []
        for key, c in counts:
            length = 50 + 50 * c.total() * n // words if words else 0
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1)))
                        * (10**9 * c[t] // (1000 * c[t] + 20 * length)) for t in asked if c[t])
            if score:
                scored.append((-score, math.inf if key is None else key))
        out += [(query, i + 1, None if key == math.inf else key, -score)
                for i, (score, key) in enumerate(sorted(scored)[:best])]
    return sorted(out, key=repr)


def made_up_tables(seed):
    draw = random.Random(seed)
    stock = STOCK + [f"{w}{i}" for w in STOCK[:10] for i in range(20)] + ["é", "Ünder"]
    docs = [(i, " ".join(draw.choices(stock[:draw.choice([8, 60, 222])], k=draw.choice([1, 5, 40, 300])))) for i in range(300)]
    docs += docs[:20] + [(None, docs[3][1]), (None, "river"), (7, None), (8, ""), (9, "- _ !")]
    queries = [(q, ", ".join(draw.choices(stock, k=draw.choice([1, 4, 25])))) for q in range(25)]
    return docs, queries + [(3, "RIVER river stone"), (None, "lamp signal"), (90, None), (91, ""), (92, "unheard")]


@pytest.mark.parametrize("block_bytes", [1 << 12, 1 << 23])
def test_equals_brute_force(table, monkeypatch, block_bytes):
    monkeypatch.setattr(search, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(search, "TERMS_AT_ONCE", 100)
    docs, queries = made_up_tables(block_bytes)
    found = search.ranked_search(table([(k, t, 0) for k, t in docs], "doc_id long, text string, score int").repartition(3),
                                 table(queries, "item_id long, text string"), best=10)
    assert sorted(map(tuple, found.collect()), key=repr) == expected(docs, queries, 10)


def test_empty_tables(table):
    docs, queries = table([(1, "river")], "doc_id long, text string"), table([("a", "river")], "item_id string, text string")
    assert search.ranked_search(docs.limit(0), queries).collect() == []
    assert search.ranked_search(docs, queries.limit(0)).collect() == []
    assert [r.item_id for r in search.ranked_search(docs, queries).collect()] == ["a"]
