"""Secrets in source code and configuration.

Fixed patterns find passwords behind a telling name, access keys and long
hexadecimal strings. Around them works a small lexer: it reads names, string and
bare literals and the operators between them, and turns ``name = "literal"``,
``name: literal`` and ``NAME=literal`` into pairs. Constants are followed: a name
that stands where a literal could stands for its last value. A literal is a secret
when the name it ends up under is sensitive and the literal looks random enough.
The span is always where the literal is written.

A null text counts as empty.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ringscope.llm.spans import SPANS_SCHEMA, SPANS_TYPE, Span, ordered, report

PATTERNS = ["assign", "access", "hex"]
KINDS = [*PATTERNS, "literal"]

_ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")

# Parts of names, and what they add to the score of a literal under such a name.
SENSITIVE = {"password": 3.0, "passwd": 3.0, "pwd": 3.0, "passphrase": 3.0, "secret": 3.0, "credential": 3.0,
             "credentials": 3.0, "apikey": 3.0, "token": 2.5, "auth": 2.0, "private": 1.5, "access": 1.0,
             "key": 1.5, "pass": 2.0, "salt": 1.5, "signature": 1.0}
THRESHOLD = 4.0
MIN_LENGTH = 6

_NAME = r"[A-Za-z_][A-Za-z0-9_.-]*+"
_LEXEME = re.compile(
    rf"""(?<![A-Za-z0-9_.-])["']?(?P<target>{_NAME})["']?[ \t]*(?P<op>:=|=>|=(?!=)|:(?!:))[ \t]*"""
    r"""(?:"(?P<double>(?:[^"\\\n]|\\.)*)"|'(?P<single>(?:[^'\\\n]|\\.)*)'|(?P<braced>\$\{[^\s{}"']+\})|(?P<bare>[^\s"'#;,(){}\[\]]+))""",
    re.ASCII)
_PARTS = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_REFERENCE = re.compile(rf"\$(?:({_NAME})|\{{({_NAME})\}})", re.ASCII)


def name_score(name: str) -> float:
    return sum(SENSITIVE.get(part.lower(), 0.0) for part in set(_PARTS.findall(name)))


def randomness(literal: str) -> float:
    """Bits of entropy for each character, more for a mix of character classes."""
    counts = Counter(literal)
    bits = -sum(n / len(literal) * math.log2(n / len(literal)) for n in counts.values())
    classes = sum(any(f(c) for c in counts) for f in (str.islower, str.isupper, str.isdigit))
    return bits / 2 + (classes - 1) / 2


def assignments(text: str) -> Iterator[tuple[str, str, int, int]]:
    """Name, literal and its place for every assignment. Constants are followed, written
    as ``NAME``, ``$NAME`` or ``${NAME}``, the last two also inside double quotes. A reference
    to a name without a literal is not a literal itself."""
    constants: dict[str, tuple[str, int, int]] = {}
    for m in _LEXEME.finditer(text):
        group = next(g for g in ("double", "single", "braced", "bare") if m[g] is not None)
        value = (m[group], *m.span(group))
        if group != "single" and (named := _REFERENCE.fullmatch(value[0])):
            plain = value if group == "double" and named[1] else None  # may be a password that begins with $
            value = constants.get(named[1] or named[2], plain)
            if value is None:
                continue
        elif group == "bare":
            value = constants.get(value[0], value)
        constants[m["target"]] = value
        yield m["target"], *value


def find_secrets(text: str) -> list[Span]:
    spans = []
    if "=" in text or ":" in text:
        spans += [("assign", *m.span(), True) for m in _ASSIGN.finditer(text) if len(m[1]) >= 6]
    spans += [("access", *m.span(), True) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    spans += [("hex", *m.span(), True) for m in _HEX.finditer(text)]
    if "=" in text or ":" in text:
        known = {(start, end) for _, start, end, _ in spans}
        for name, literal, start, end in assignments(text):
            score = name_score(name)
            if score and len(literal) >= MIN_LENGTH and score + randomness(literal) >= THRESHOLD \
                    and (start, end) not in known:
                known.add((start, end))
                spans.append(("literal", start, end, False))
    return spans


def _spans(texts: pa.Array) -> pa.Array:
    return pa.array([ordered(find_secrets(t.as_py() or ""), KINDS) for t in texts], SPANS_TYPE)


def secret_spans(text: Column) -> Column:
    """All secrets of a text as structs of ``kind``, ``start``, ``end`` and
    ``by_pattern``."""
    return F.arrow_udf(_spans, SPANS_SCHEMA)(text)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return report(docs.select("doc_id", secret_spans(F.col("text")).alias("spans")), "doc_id", PATTERNS)
