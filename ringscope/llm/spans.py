"""Spans of text found by patterns, and their digest.

Positions count characters; ends are exclusive. The patterns take time in
proportion to the text, also where a text is one long run of digits or letters.
"""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Kind, start, end, and whether a fixed pattern matched.
Span = tuple[str, int, int, bool]
SPANS_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                                 ("by_pattern", pa.bool_())]))
SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, by_pattern: boolean>>"


def ordered(spans: Iterable[Span], kinds: list[str]) -> list[dict]:
    """By start, then by kind in the given order."""
    return [{"kind": k, "start": a, "end": b, "by_pattern": p}
            for k, a, b, p in sorted(spans, key=lambda s: (s[1], kinds.index(s[0]), s[2]))]


def report(found: DataFrame, key: str, kinds: list[str], spans: Column | str = "spans") -> DataFrame:
    """Counts per kind, a hash of the pattern matches and all spans as text.
    ``found`` has structs of ``kind``, ``start``, ``end`` and ``by_pattern``."""
    text = F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end))
    exact = F.filter(spans, lambda s: s.by_pattern)

    def count(kind: str) -> Column:
        return F.size(F.filter(exact, lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        key, *[count(k) for k in kinds],
        F.sha2(F.array_join(F.transform(exact, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ","), 256)
        .alias("base_sha256"), F.array_join(text, ",").alias("spans"))
