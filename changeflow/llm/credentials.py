"""Find credentials in texts, single ones and those whose parts stand apart.

Assigned passwords and tokens, access key ids and long hex strings are found by
their form alone. Other parts are weak on their own: a login name, a bare
40-character key, an endpoint. Those are linked by position: a part is reported
only when parts that complement it lie within the same scope of text.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: In the order in which spans that start together are listed.
KINDS = ["assign", "access", "hex", "login", "key", "endpoint"]
CERTAIN = KINDS[:3]
#: Parts belong together when at most so many characters lie between them.
SCOPE = 200

_ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_WEAK = {
    "login": re.compile(r"""\b(?ai:user(?:_?name)?|login|client_?id|account(?:_?id)?)["']?\x20*[:=]\x20*["']?[A-Za-z0-9_.@-]{3,}"""),
    "key": re.compile(r"(?<![A-Za-z0-9+/=])(?=[^A-Z]{0,39}[A-Z])(?=[^a-z]{0,39}[a-z])(?=[^0-9]{0,39}[0-9])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])"),
    "endpoint": re.compile(r"""\b(?:https?|s3|jdbc:[a-z]+|postgres|mysql|mongodb|redis)://[^\s"'<>]+"""),
}
#: What each weak part needs within its scope: one of every group.
_NEEDS = {"login": [{"assign", "hex", "key"}], "key": [{"access", "login"}], "endpoint": [{"access", "login"}, {"assign", "hex", "key"}]}


def find_spans(text: str | None) -> list[tuple[int, str, int]]:
    """Spans (start, kind, end) in order; positions count characters, and end is the first after the span."""
    text = text or ""
    assigned = ":" in text or "=" in text
    found = [(m.start(), "hex", m.end()) for m in _HEX.finditer(text)]
    if assigned:
        found += [(m.start(), "assign", m.end()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), "access", m.end()) for m in _ACCESS.finditer(text)]
    if found or assigned:
        found += _linked(text, found)
    return sorted(found, key=lambda span: (span[0], KINDS.index(span[1])))


def _linked(text: str, certain: list[tuple[int, str, int]]) -> list[tuple[int, str, int]]:
    """The weak parts that have what complements them within SCOPE; parts inside certain spans don't count."""
    certain = sorted(certain)
    starts = [start for start, _, _ in certain]

    def apart(start: int, end: int) -> bool:
        return not any(s < end and start < e for s, _, e in certain[max(0, bisect_left(starts, start) - 3):bisect_left(starts, end)])

    weak = [(m.start(), kind, m.end()) for kind, pattern in _WEAK.items() for m in pattern.finditer(text) if apart(m.start(), m.end())]
    if not weak:
        return []
    places = {kind: ([], []) for kind in KINDS}
    for start, kind, end in sorted(certain + weak):
        places[kind][0].append(start)
        places[kind][1].append(end)

    def near(kind: str, start: int, end: int) -> bool:
        # Spans of one kind don't overlap, so starts and ends are both in order.
        begins, ends = places[kind]
        return bisect_left(ends, start - SCOPE) < bisect_right(begins, end + SCOPE)

    return [span for span in weak if all(any(near(kind, span[0], span[2]) for kind in group) for group in _NEEDS[span[1]])]


def credential_spans(text: str | Column) -> Column:
    """The spans (kind, start, end) of a text's credentials; null and empty texts have none."""

    @F.arrow_udf("array<struct<kind: string, start: int, end: int>>")
    def spans(texts: pa.Array) -> pa.Array:
        found = [[{"kind": kind, "start": start, "end": end} for start, kind, end in find_spans(text)] for text in texts.to_pylist()]
        return pa.array(found, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))

    return spans(text)


def with_credentials(documents: DataFrame) -> DataFrame:
    """One row (doc_id, spans) for each row of documents, repeated ones too."""
    return documents.select("doc_id", credential_spans("text").alias("spans"))


def listing(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined with commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redacted(text: str, spans: list[tuple[int, str, int]]) -> str:
    """The text with every span replaced by its kind in brackets; of overlapping spans the first one counts."""
    out, at = [], 0
    for start, kind, end in spans:
        if start >= at:
            out += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join([*out, text[at:]])
