"""Near-duplicates and benchmark overlap against brute force over small tables."""

import random
import re

from ringscope.llm.components import smallest_reachable
from ringscope.llm.decontamination import benchmark_overlap, drop_contaminated
from ringscope.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from ringscope.operators.util import StepTables

from .conftest import STOCK

DOCS = "doc_id long, text string, a string"


def shingles(text, size):
    words = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    if len(words) < size:
        return frozenset([tuple(words)] if words else [])
    return frozenset(zip(*(words[i:] for i in range(size))))


def grouped(texts, size, percent=80):
    sets = {k: shingles(t, size) for k, t in texts.items()}
    group = {k: k for k in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    return group


def made_up_copies(seed=5):
    """Texts with copies that differ by a few words, and odd rows."""
    draw = random.Random(seed)
    texts, number = {}, 0
    for _ in range(12):
        words = [draw.choice(STOCK) + str(draw.randrange(40)) for _ in range(draw.choice([4, 30, 120]))]
        for _ in range(draw.choice([1, 2, 12])):
            copy = list(words)
            for _ in range(draw.randrange(4)):
                copy[draw.randrange(len(copy))] = draw.choice(STOCK)
            texts[number] = " ".join(copy)
            number += 1
    return texts | {900: None, 901: "", 902: " \n", 903: "Stone", 904: "stone", 905: "é ü", 906: "é  Ü"}


def test_groups_equal_brute_force(table):
    texts = made_up_copies()
    for size in (2, 5):
        found = near_duplicate_groups(table([(k, t, "x") for k, t in texts.items()], DOCS), shingle=size).collect()
        assert {r.doc_id: r.component_id for r in found} == grouped(texts, size)
        assert {r.doc_id: r.n_shingles for r in found} == {k: len(shingles(t, size)) for k, t in texts.items()}


def test_chains_of_revisions_stay_whole(table):
    # Made up for the test: every revision changes a few words of the one before, so far ones differ.
    draw = random.Random(11)
    texts = {}
    for page in range(3):
        words = [draw.choice(STOCK) + str(draw.randrange(40)) for _ in range(100)]
        for i in range(200):
            texts[1000 * page + i] = " ".join(words)
            for _ in range(2):
                words[draw.randrange(100)] = draw.choice(STOCK) + str(draw.randrange(40))
    for size in (2, 5):
        found = near_duplicate_groups(table([(k, t, "x") for k, t in texts.items()], DOCS), shingle=size).collect()
        expected = grouped(texts, size)
        assert set(expected.values()) == {0, 1000, 2000}
        assert {r.doc_id: r.component_id for r in found} == expected


def test_one_of_each_group_stays(table):
    docs = table([(1, "a b c d e f", "x"), (1, "a b c d e f", "x"), (2, "A b c d e f", "y"), (3, None, "z")], DOCS)
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3]
    assert drop_near_duplicates(table([], DOCS)).count() == 0


def test_rows_without_or_with_repeated_ids_stay(table):
    text = " ".join(STOCK)
    rows = [(None, text, "a"), (None, "only here and nowhere else", "b"), (7, text, "c"), (7, "another text of the same id", "d"),
            (8, text, "e"), (9, "", "f"), (9, None, "g")]
    kept = drop_near_duplicates(table(rows, "doc_id long, text string, id string"))
    assert kept.columns == ["doc_id", "text", "id"]
    assert sorted(r.id for r in kept.collect()) == ["b", "c", "d", "f", "g"]


def test_lower_similarity_links_more(table):
    texts = {1: "a b c d e f g", 2: "a b c d v w x", 3: "p q r s t u v", 4: "y z"}
    rows = table([(k, t, "x") for k, t in texts.items()], DOCS)
    for percent in (30, 40, 50, 100):
        found = near_duplicate_groups(rows, shingle=1, percent=percent).collect()
        assert {r.doc_id: r.component_id for r in found} == grouped(texts, 1, percent)
    texts = made_up_copies(seed=9)
    rows = table([(k, t, "x") for k, t in texts.items()], DOCS)
    found = near_duplicate_groups(rows, shingle=2, percent=40).collect()
    assert {r.doc_id: r.component_id for r in found} == grouped(texts, 2, 40)


def test_long_chain_is_one_component(spark, table):
    links = table([(i, i + 1) for i in range(40)] + [(100, 101)], "a long, b long")
    found = smallest_reachable(StepTables(spark, "test"), links).collect()
    assert {r.id: r.component for r in found} == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}


def overlap(text, items):
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

    def cut(t):
        return pattern.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), t or ""))
    words, hit, found = cut(text), set(), set()
    for key, item in items:
        item = cut(item)
        n = min(10, len(item))
        windows = {tuple(item[i:i + n]) for i in range(len(item) - n + 1)} if n else set()
        for i in range(len(words) - n + 1):
            if tuple(words[i:i + n]) in windows:
                hit |= set(range(i, i + n))
                found.add(str(key))
    return len(words), len(hit), sorted(found)


def test_overlap_equals_brute_force(table):
    draw = random.Random(8)
    items = [(i, " ".join(draw.choice(STOCK) for _ in range(n))) for i, n in enumerate([40, 10, 11, 9, 3, 25])]
    items += [(20, None), (21, "?!"), (22, "Thunder"), (1, items[1][1]), (23, "river river river river river river")]
    docs = []
    for i in range(60):
        words = [draw.choice(STOCK[:-3]) for _ in range(draw.randrange(60))]
        source = draw.choice(items[:6])[1].split()
        at = draw.randrange(len(source))
        part = source[at:at + draw.randrange(8, 14)]
        docs.append((i, " ".join(words[:20] + part + words[20:]).title(), "x"))
    docs += [(100, None, "x"), (101, "", "x"), (102, "river " * 50, "x")]
    found = benchmark_overlap(table(docs, DOCS), table(items, "item_id long, text string")).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in found} == {k: overlap(t, items) for k, t, _ in docs}


def test_drop_contaminated(table):
    passage = " ".join(STOCK[:12])
    docs = table([(1, f"x {passage} y", "x"), (2, "clean text", "y"), (3, None, "z")], DOCS)
    kept = drop_contaminated(docs, table([(1, passage)], "item_id long, text string"))
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3]
    assert drop_contaminated(docs, table([], "item_id long, text string")).count() == 3


def test_contaminated_texts_go_whatever_their_id(table):
    passage = " ".join(STOCK[:12])
    docs = table([(None, passage), (None, "clean words"), (4, passage), (4, "other words"), (5, None), (None, None)],
                 "doc_id long, text string")
    kept = drop_contaminated(docs, table([(1, passage)], "item_id long, text string")).collect()
    assert sorted(map(str, kept)) == sorted(map(str, docs.where("text is null or text like '%words'").collect()))
