"""Spelling variants against a comparison of all words."""

import random
import re
from collections import Counter

from ringscope.llm.spelling import spelling_variants


def one_edit_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(texts):
    n = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", re.sub("[A-Z]+", lambda m: m[0].lower(), t or "")))
    n = {w: c for w, c in n.items() if len(w) >= 6 and c >= 5}
    near = {w: [x for x in n if one_edit_apart(w, x)] for w in n}
    best = {w: min(near[w], key=lambda x: (-n[x], x)) for w in n if near[w]}
    form = {w: f for w, f in best.items() if n[f] >= 5 * n[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n[w], len(near[w]), n.get(form.get(w))) for w in n}


def test_equals_brute_force(table):
    # Made-up misspellings: each word loses, gains or changes letters, some of them twice.
    draw, texts = random.Random(2), []
    for word, times in [("Harbour", 300), ("harbor", 60), ("signal", 150), ("señales", 40), ("ÉCLAIRS", 30), ("letter", 26)]:
        texts += [word] * times
        for _ in range(12):
            at, letter = draw.randrange(len(word)), draw.choice("aeéñ")
            changed = draw.choice([word[:at] + word[at + 1:], word[:at] + letter + word[at:], word[:at] + letter + word[at + 1:]])
            texts += [changed] * draw.choice([3, 5, 7]) + [changed + "s"] * 5
    texts += [None, "", "12345678", "short words only", "x" * 70000 + " letter\u0000letter"]
    draw.shuffle(texts)
    docs = table([(i, t, 1) for i, t in enumerate(texts)], "id int, text string, word int")
    found = {tuple(r) for r in spelling_variants(docs).collect()}
    assert found == expected(texts)
    assert any(form and form != root for _, form, root, *_ in found)


def test_no_words(table):
    assert spelling_variants(table([], "text string")).collect() == []
    assert spelling_variants(table([(None,), ("few",)], "text string")).collect() == []
