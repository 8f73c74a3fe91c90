"""Groups from signature trees against a comparison of all pairs."""

import random

import pytest

from ringscope.llm import signature_trees
from ringscope.llm.signature_trees import similar_groups

from .conftest import STOCK
from .test_duplicates_and_overlap import DOCS, grouped, made_up_copies


@pytest.mark.parametrize("size, percent", [(3, 90), (2, 80), (5, 60)])
def test_groups_equal_brute_force(table, size, percent):
    texts = made_up_copies()
    found = similar_groups(table([(k, t, "x") for k, t in texts.items()], DOCS), shingle=size, percent=percent)
    assert {r.doc_id: r.component_id for r in found.collect()} == grouped(texts, size, percent)


def test_large_lists_are_dealt_without_losing_links(table, monkeypatch):
    # Revisions of one made-up page: each is linked with the next few only.
    monkeypatch.setattr(signature_trees, "TREE_SIZE", 8)
    draw = random.Random(3)
    words = [draw.choice(STOCK) + str(draw.randrange(30)) for _ in range(150)]
    texts = {}
    for number in range(60):
        words[draw.randrange(len(words))] = draw.choice(STOCK) + str(number)
        texts[number] = " ".join(words)
    found = similar_groups(table([(k, t, "x") for k, t in texts.items()], DOCS), shingle=3, percent=90)
    assert {r.doc_id: r.component_id for r in found.collect()} == grouped(texts, 3, 90)


def test_odd_rows(table):
    long = " ".join(f"{w}{i}" for i in range(9000) for w in STOCK[:2])
    rows = [(1, "one two three four"), (1, "five six seven eight"), (None, "one two three four"), (None, "nine ten eleven"),
            (3, "FIVE six seven  eight"), (4, None), (5, ""), (6, long), (7, long + " end"), (7, long)]
    found = similar_groups(table([(k, t, 0, "b") for k, t in rows], "doc_id long, text string, component int, id string"),
                           shingle=3, percent=90).collect()
    assert sorted((r.doc_id or -1, r.n_shingles, r.component_id or -1) for r in found) == [
        (-1, 1, -1), (-1, 2, 1), (1, 2, 1), (1, 2, 1), (3, 2, 1), (4, 0, 4), (5, 0, 5),
        (6, 17998, 6), (7, 17998, 6), (7, 17999, 6)]


def test_empty_table(table):
    assert similar_groups(table([], DOCS)).collect() == []
