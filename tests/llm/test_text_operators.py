"""Line dedup, mixing, chat windows, secrets and quality rules on small made-up rows."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ringscope.llm.chat import escape, read_back, training_windows, unescape
from ringscope.llm.mixing import mix_corpus, weighted_targets, with_copies
from ringscope.llm.outliers import quality_rules, text_statistics
from ringscope.llm.personal_data import _shape
from ringscope.llm.secrets import find_secrets
from ringscope.llm.site_lines import drop_boilerplate, visible_lines

from ringscope.operators.util import StepTables

from .conftest import STOCK


def test_lines_common_on_their_site_go(table):
    rows = [(i, "a", f"Menu\nown {i}\n\n Menu ") for i in range(20)] + [(i, "b", f"own {i}") for i in range(20, 60)]
    rows += [(60, "b", "Menu\nonly once here"), (61, None, "Menu"), (62, "a", None), (63, "a", "")]
    rows += [(i, "b", "stored many times") for i in range(70, 90)]
    pages = table(rows, "page_id long, site string, text string").withColumn("line", F.lit(1))
    found = {r.page_id: r.text for r in drop_boilerplate(pages, site="site").collect()}
    assert found[3] == "own 3\n"
    assert found[60] == "Menu\nonly once here"
    assert (found[61], found[62], found[63], found[75]) == ("Menu", None, "", "stored many times")
    assert drop_boilerplate(pages, site="site").columns == pages.columns


def test_small_sites_lose_the_same_share(table):
    rows = [(i, "two", f"Menu\nown {i}") for i in range(2)] + [(10, "one", "Menu\nown")]
    rows += [(i, "fifteen", f"own {i}" + "\nFooter" * (i < 22)) for i in range(20, 35)]
    rows += [(i, "thirty", f"own {i}" + "\nFooter" * (i < 43)) for i in range(40, 70)]
    found = {r.page_id: r.text for r in drop_boilerplate(
        table(rows, "page_id long, site string, text string"), site="site").collect()}
    assert (found[0], found[1], found[10]) == ("own 0", "own 1", "Menu\nown")
    assert (found[20], found[40]) == ("own 20", "own 40\nFooter")


def test_visible_lines(table):
    html = "<style>p{}</style><p>One <b>two</b></p><script>var t='</p>'</script><div>a &amp;lt; b</div><!-- x -->"
    assert table([(html,)], "html string").select(visible_lines(F.col("html"))).first()[0] == "One two\na &lt; b"


@pytest.mark.parametrize("weighted", [False, True])
def test_mix_meets_targets(table, weighted):
    draw = random.Random(3)
    rows = [(i, s, draw.randrange(1, 200)) for s, start in (("x", 0), ("y", 500), (None, 1000))
            for i in range(start, start + 300)] + [(2000, "z", 0)]
    docs = table(rows, "doc_id long, source string, size long").withColumn("tilt", F.lit(0))
    sizes = Counter()
    for _, s, n in rows:
        sizes[s] += n
    targets = {"x": 0.4 * sizes["x"], "y": 3.0 * sizes["y"], None: 1.7 * sizes[None], "z": 0.0}
    base = F.when(F.col("doc_id") % 2 == 0, 1.5).otherwise(0.5) if weighted else None
    mixed = with_copies(docs, table(list(targets.items()), "source string, target double"), base=base).collect()
    taken = Counter()
    for r in mixed:
        assert 0 <= r.copies <= 3
        taken[r.source] += r.copies * r["size"]
    assert len(mixed) == len(rows)
    assert all(abs(taken[s] - t) <= max(0.01 * t, 5) for s, t in targets.items())


def test_shares_above_the_cap_go_to_the_others(spark, table):
    steps = StepTables(spark, "test-targets")
    # 1000 tokens by weight are 200, 400, 200 and 200, but no source goes above 3 times its own.
    sources = table([("a", 10, 1), ("b", 100, 2), ("c", 890, 1), (None, 0, 1)], "source string, tokens long, weight int")
    found = {r.source: r.target for r in weighted_targets(steps, sources).collect()}
    assert found == {"a": 30, "b": 300, "c": 670, None: 0}


def test_mix_keeps_columns_with_clashing_names(table):
    rows = [(i, "abc"[i % 3], "word " * (i % 7 + 1), i, -i, i * i) for i in range(60)]
    rows += [(None, None, None, 1, 2, 3), (60, "a", "", 1, 2, 3)]
    schema = "doc_id long, source string, text string, copies long, Copy long, size long"
    mixed = mix_corpus(table(rows, schema))
    assert mixed.columns == ["doc_id", "source", "text", "copies", "Copy", "size", "copy_2"]
    found = mixed.collect()
    assert found and {tuple(r)[:6] for r in found} <= set(rows)
    assert mix_corpus(table([], schema)).count() == 0


def test_chat_windows_round_trip(table):
    # Made up for the test: turns that contain the marks of the template itself.
    texts = ["<|end|>", r"<\|text|> \\", "", None, "plain words " * 9, "<|turn|>assistant<|text|>no<|end|>"]
    rows = [(1, 0, "system", "rules <|x")] + [
        (1, i, "assistant" if i % 2 else "user", texts[i % 6]) for i in range(1, 50)] + [(2, None, None, None)]
    turns = table(rows, "conv_id long, turn long, role string, text string")
    assert turns.where(~unescape(escape(F.col("text"))).eqNullSafe(F.col("text"))).count() == 0
    windows = training_windows(turns, span=40, history=20)
    for r in windows.where("conv_id = 1").collect():
        assert r.text.startswith("<|turn|>system<|text|>rules <\\|x<|end|>")
    found = {r.conv_id: r for r in read_back(windows).collect()}
    targets = "".join(t or "" for _, _, role, t in rows if role == "assistant")
    whole = "".join(f"{role}\n{t or ''}\n" for c, _, role, t in rows if c == 1)
    expected = table([(whole, targets)], "a string, b string").select(F.sha2("a", 256), F.sha2("b", 256)).first()
    assert (found[1].n_turns, found[1].loss_chars) == (50, len(targets))
    assert (found[1].turns_sha256, found[1].loss_sha256) == tuple(expected)
    assert found[2].n_turns == 1
    with pytest.raises(ValueError):
        training_windows(turns, span=10, history=20)


def test_secrets_follow_constants():
    # Made up for the test: none of these is a real credential.
    text = 'DEFAULT = "q7Zx9!pLw2"\nuser = "alice"\nadmin_password = DEFAULT\napiSecretKey: abC123defXX'
    added = [text[a:b] for kind, a, b, _ in find_secrets(text) if kind == "literal"]
    assert added == ["q7Zx9!pLw2", "abC123defXX"]
    assert [s[0] for s in find_secrets('x "AKIA' + "A1" * 9 + '" ' + "0af3" * 6)] == ["access", "hex"]
    assert find_secrets('title: "a long walk"; count = 100000') == []


@pytest.mark.parametrize("text, literal", [
    # Made up for the test: none of these is a real credential.
    ('X = "aB3dE5gH7jK9"\nadmin_pwd=${X}', "aB3dE5gH7jK9"),
    ('X=aB3dE5gH7jK9\nadmin_pwd: "$X"', "aB3dE5gH7jK9"),
    ("pwd = '$X_literal9Zq'", "$X_literal9Zq"),
    ("a-" * 300 + 'pwd = "aB3dE5gH7jK9"', "aB3dE5gH7jK9"),
    ('pwd = "$aB3dE5gH7jK9"', "$aB3dE5gH7jK9"),
    ("admin_pwd=${DB_PWD_LONG9}", None),
    ('admin_pwd="${DB_PWD_LONG9}"', None),
])
def test_secrets_follow_references(text, literal):
    assert [text[a:b] for _, a, b, _ in find_secrets(text)] == ([literal] if literal else [])


def test_long_words_keep_their_shape():
    assert _shape("a1" * 50) != _shape("a1" * 49)


def test_statistics_of_repeated_words(table):
    draw = random.Random(1)
    texts = [" ".join(draw.choice("ab") for _ in range(n)) for n in range(0, 40, 3)] + [None, "x#\nx#\n \n \nx#"]
    found = table([(t,) for t in texts], "text string").select("text", text_statistics(F.col("text")).alias("s")).collect()
    for r in found:
        words = (r.text or "").split()
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        seen = Counter(windows)
        hit = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(5)}
        assert (r.s.words.n, r.s.words.repeated) == (len(words), len(hit))
    assert (found[-1].s.lines.n - found[-1].s.lines.distinct, found[-1].s.n_symbols) == (2, 3)


def test_outliers_are_rejected(table):
    draw = random.Random(7)
    rows = [(i, " ".join(draw.choice(STOCK) for _ in range(80)), "en", "s") for i in range(300)]
    rows += [(i, " ".join(draw.choice(STOCK) + "%&" for _ in range(80)), "en", "s") for i in range(300, 330)]
    rows += [(400, None, None, None), (401, "too short", "en", "s")]
    docs = table(rows, "doc_id long, text string, lang string, source string")
    kept = {r.doc_id: r.kept for r in quality_rules(docs).collect()}
    assert len(kept) == len(rows)
    assert [k for k, v in kept.items() if v] == [k for k in kept if k < 300]


def test_small_groups_are_judged_by_their_language(table):
    # Made up for the test: two languages in small sources, one with long words and one with short.
    draw = random.Random(9)

    def text(end, n=80):
        return " ".join(draw.choice(STOCK) + end for _ in range(n))
    rows = [(i, text(""), "en", "s") for i in range(300)]
    rows += [(i, text("ungsgemeinschaft"), "de", f"s{i % 10}") for i in range(300, 400)]
    rows += [(i, text(""), "de", f"s{i % 10}") for i in range(400, 405)]
    rows += [(i, text(""), "fr", f"s{i % 10}") for i in range(500, 600)] + [(700, text(""), "nl", "s")]
    docs = table(rows, "doc_id long, text string, lang string, source string")
    found = quality_rules(docs).collect()
    assert sorted(r.doc_id for r in found) == [r[0] for r in rows]
    kept = {r.doc_id for r in found if r.kept}
    assert kept == {r[0] for r in rows} - set(range(400, 405))
