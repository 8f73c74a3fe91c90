"""Personal data, found by patterns and a skip-chain conditional random field.

Fixed patterns find e-mail addresses, IP addresses, card and telephone numbers.
They miss the ones that are written in part, such as a number without its country
code. The field labels every word that has a digit or an ``@`` and connects it with

* the next such word, when only a gap of two characters parts them, and
* the next word of the text with the same digits and letters, however distant,

so that what is plain in one place also labels its repeats (Sutton and McCallum,
"Collective Segmentation and Labeling of Distant Entities", 2004). Words inside a
pattern match keep its label. Sums of messages around the loops give the
probability of every other label.

The potentials are trained in pieces: each is a smoothed frequency over the whole
corpus, with the pattern matches as labels. A word that repeats a match without being
one is left out there, since the patterns may just have missed it. The potentials have
a fixed size.

A null text counts as empty.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ringscope.llm.spans import SPANS_SCHEMA, SPANS_TYPE, ordered, report
from ringscope.operators.util import StepTables

KINDS = ["email", "ip", "card", "phone"]
LABELS = ["none", *KINDS]
UNKNOWN = -1
SHAPES = 1 << 12
ROUNDS = 10
# Least probability of a label for a span that no pattern matches.
CERTAIN = 0.95

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_MARKED = re.compile(r"[0-9@]")
_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_EDGE = "*#$%&|<>!?.,;:\"'"


def _digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def passes_luhn(digits: str) -> bool:
    doubled = (2 * int(d) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    end, at = 0, text.find("@")
    while at >= 0:
        start = end + len(text[end:at].rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at) if start < at else None
        end = domain.end() if domain else at + 1
        if domain:
            yield start, end
        at = text.find("@", end)


def pattern_matches(text: str) -> list[tuple[str, int, int]]:
    found = [("email", *span) for span in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in (q.lstrip("0") for q in m[0].split("."))):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        if 14 <= len(digits := _digits(m[0])) <= 19 and passes_luhn(digits):
            found.append(("card", *m.span()))
    for m in _PHONE.finditer(text):
        if 10 <= len(_digits(m[0])) <= 15:
            found.append(("phone", *m.span()))
    return found


def _shape(word: str) -> int:
    """Slot for the look of a word: digits count, runs of letters do not."""
    look = re.sub(r"[^\W\d_]+", "a", re.sub(r"[0-9]", "9", word))
    return zlib.crc32(look.encode("utf-8", "replace")) % SHAPES


_NODE = [("start", pa.int32()), ("end", pa.int32()), ("shape", pa.int32()), ("label", pa.int32())]
_LINK = [("a", pa.int32()), ("b", pa.int32()), ("skip", pa.bool_())]
_GRAPH = pa.struct([("matches", SPANS_TYPE), ("nodes", pa.list_(pa.struct(_NODE))), ("links", pa.list_(pa.struct(_LINK)))])


def _graph(text: str) -> dict:
    """Pattern matches of a text, its words to label and their links."""
    nodes, links, last_seen, matched, cores = [], [], {}, set(), []
    if not _MARKED.search(text):
        return {"matches": [], "nodes": nodes, "links": links}
    matches = sorted(pattern_matches(text), key=lambda m: m[1])
    upcoming, reach = 0, []
    for m in _WORD.finditer(text):
        if not _MARKED.search(m[0]):
            continue
        word = m[0].lstrip(_EDGE)
        start = m.end() - len(word)
        word = word.rstrip(_EDGE)
        end = start + len(word)
        while upcoming < len(matches) and matches[upcoming][1] < end:
            reach.append(matches[upcoming])
            upcoming += 1
        reach = [x for x in reach if x[2] > start]
        label = LABELS.index(reach[0][0]) if reach else 0
        number = len(nodes)
        if number and start - nodes[-1]["end"] <= 2:
            links.append({"a": number - 1, "b": number, "skip": False})
        core = re.sub(r"[\W_]", "", word)
        if core in last_seen:
            links.append({"a": last_seen[core], "b": number, "skip": True})
        last_seen[core] = number
        cores.append(core)
        if label:
            matched.add(core)
        nodes.append({"start": start, "end": end, "shape": _shape(word), "label": label})
    for node, core in zip(nodes, cores):
        if not node["label"] and core in matched:
            node["label"] = UNKNOWN
    return {"matches": ordered([(*m, True) for m in matches], KINDS), "nodes": nodes, "links": links}


_GRAPH_SCHEMA = (f"matches {SPANS_SCHEMA}, nodes array<struct<start: int, end: int, shape: int, label: int>>, "
                 "links array<struct<a: int, b: int, skip: boolean>>")


def _graphs(texts: pa.Array) -> pa.Array:
    return pa.array([_graph(t.as_py() or "") for t in texts], _GRAPH)


def train(graphs: DataFrame) -> dict[str, np.ndarray]:
    """Logarithmic potentials of words by shape and of the two kinds of links."""
    n = len(LABELS)
    shapes = np.zeros((SHAPES, n))
    for r in graphs.select(F.inline("nodes")).where(F.col("label") != UNKNOWN).groupBy("shape", "label").count().collect():
        shapes[r["shape"], r["label"]] = r["count"]
    pairs = np.zeros((2, n, n))
    ends = graphs.select("nodes", F.inline("links")).select(
        "skip", F.get("nodes", F.col("a")).label.alias("a"), F.get("nodes", F.col("b")).label.alias("b"))
    for r in ends.where((F.col("a") != UNKNOWN) & (F.col("b") != UNKNOWN)).groupBy("skip", "a", "b").count().collect():
        pairs[int(r["skip"]), r["a"], r["b"]] = r["count"]
    # A shape seen once or twice says little, so it starts from "none".
    node = shapes + np.array([2.0] + [0.05] * (n - 1))
    pairs += 0.5
    joint = pairs / pairs.sum((1, 2), keepdims=True)
    link = np.log(joint / (joint.sum(2, keepdims=True) * joint.sum(1, keepdims=True)))
    return {"node": np.log(node / node.sum(1, keepdims=True)), "link": link}


def marginals(node: np.ndarray, a: np.ndarray, b: np.ndarray, link: np.ndarray) -> np.ndarray:
    """Label probabilities by loopy message passing. ``node``: potentials of
    every word; ``link``: of every link from ``a`` to ``b``."""
    source, target = np.concatenate([a, b]), np.concatenate([b, a])
    potential = np.concatenate([link, link.transpose(0, 2, 1)])
    back = np.roll(np.arange(len(source)), len(a))
    messages = np.zeros((len(source), node.shape[1]))
    belief = node
    for _ in range(ROUNDS if len(source) else 0):
        outgoing = (belief[source] - messages[back])[:, :, None] + potential
        top = outgoing.max(1, keepdims=True)
        new = np.log(np.exp(outgoing - top).sum(1)) + top[:, 0]
        messages = (messages + new - new.max(1, keepdims=True)) / 2
        belief = node.copy()
        np.add.at(belief, target, messages)
    chance = np.exp(belief - belief.max(1, keepdims=True))
    return chance / chance.sum(1, keepdims=True)


def _all_spans(spark: SparkSession, potentials: dict[str, np.ndarray]) -> Column:
    shared = spark.sparkContext.broadcast(potentials)

    def label(graph: dict) -> list[dict]:
        nodes, links = graph["nodes"], graph["links"]
        if all(n["label"] > 0 for n in nodes):
            return graph["matches"]
        held = np.array([n["label"] for n in nodes])
        node = shared.value["node"][[n["shape"] for n in nodes]]
        fixed = held > 0
        node[fixed] = -30.0
        node[fixed, held[fixed]] = 0.0
        a, b, skip = (np.array([x[k] for x in links], int) for k in ("a", "b", "skip"))
        chance = marginals(node, a, b, shared.value["link"][skip])
        added: list[tuple[str, int, int, bool]] = []
        for i in np.flatnonzero(~fixed & (chance[:, 1:].max(1) >= CERTAIN)):
            kind, start, end = LABELS[chance[i].argmax()], nodes[i]["start"], nodes[i]["end"]
            if added and added[-1][0] == kind and start - added[-1][2] <= 1:
                start = added.pop()[1]
            added.append((kind, start, end, False))
        return ordered([(m["kind"], m["start"], m["end"], True) for m in graph["matches"]] + added, KINDS)

    @F.arrow_udf(SPANS_SCHEMA)
    def spans(graphs: pa.Array) -> pa.Array:
        return pa.array([label(g.as_py()) for g in graphs], SPANS_TYPE)

    return spans("graph")


def personal_data(docs: DataFrame, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``spans`` of every row, pattern matches and what the field adds."""
    spark = docs.sparkSession
    graphs = StepTables(spark, "personal-data").write(
        docs.select(F.col(key), F.arrow_udf(_graphs, _GRAPH_SCHEMA)(text).alias("graph")))
    return graphs.select(key, _all_spans(spark, train(graphs.select("graph.*"))).alias("spans"))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document."""
    return report(personal_data(spark.read.parquet(f"{tables_dir}/documents.parquet")), "doc_id", KINDS)
