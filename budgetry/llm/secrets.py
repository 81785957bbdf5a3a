"""Secret scans: single patterns, and weak parts of a credential that complete each other."""

from __future__ import annotations

import re
from bisect import bisect_left

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from budgetry.llm.texts import with_text_columns

ASSIGN = re.compile(r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")

#: Weak parts: each is common in harmless text and means something only beside the others.  A run of characters is tried
#: from its start only, so that long runs take linear time.
IDENTIFIER = re.compile(
    r"(?i:(?<![A-Za-z0-9])(?:user(?:_?name)?|login|account|client_?id|key_?id)[\"']?\x20*[:=]\x20*[\"']?)([A-Za-z0-9_.@-]{3,})|"
    r"(?<![A-Za-z0-9._-])[A-Za-z0-9._-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", re.ASCII)
ENDPOINT = re.compile(r"(?<![\w+])[a-z0-9+]+://[^\s\"'<>]+|\b(?:\d{1,3}(?:\.\d{1,3}){3}(?::\d+)?\b)", re.ASCII)
OPAQUE = re.compile(r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{16,}={0,2}(?![A-Za-z0-9+/_=-])")

#: How far apart (in characters) the parts of one credential may stand.
SCOPE = 200
KINDS = ("assign", "access", "hex", "linked")

Span = tuple[int, int]


def near(spans: list[Span], start: int, end: int) -> bool:
    """Whether a span of the sorted, non-overlapping list lies within ``SCOPE`` of start..end, not overlapping it."""
    at = bisect_left(spans, (start, start))
    before = at > 0 and spans[at - 1][1] <= start and start - spans[at - 1][1] <= SCOPE
    while at < len(spans) and spans[at][0] < end:
        at += 1
    return before or at < len(spans) and spans[at][0] - end <= SCOPE


def linked_secrets(text: str, known: list[tuple[str, int, int]]) -> list[Span]:
    """Opaque strings near an access key id, or near both another access identifier and an endpoint."""
    endpoints = [m.span() for m in ENDPOINT.finditer(text)]
    keys = [(s, e) for kind, s, e in known if kind == "access"]
    if not endpoints and not keys:
        return []
    identifiers = sorted({*(m.span() for m in IDENTIFIER.finditer(text)), *keys})
    if not identifiers:
        return []
    taken = sorted([*((s, e) for _, s, e in known), *endpoints, *identifiers])
    found, at, reach = [], 0, 0
    for m in OPAQUE.finditer(text):
        start, end = m.span()
        while at < len(taken) and taken[at][0] < end:
            reach = max(reach, taken[at][1])
            at += 1
        mixed = any(c.isupper() for c in m[0]) and any(c.islower() for c in m[0])
        if mixed and reach <= start and (
                near(keys, start, end) or near(endpoints, start, end) and near(identifiers, start, end)):
            found.append((start, end))
    return found


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all secrets by start, then kind; code points, end exclusive."""
    found = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    found += [("linked", *span) for span in linked_secrets(text, found)]
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Add ``secrets``: an array of (kind, start, end) per document.

    ``assign``: a value assigned to a password-like name; ``access``: an
    access key id; ``hex``: a long hexadecimal string; ``linked``: an opaque
    string with an access key id nearby, or an access identifier and an
    endpoint.  Null and empty texts have none.
    """
    kind = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()),
                                     T.StructField("end", T.IntegerType())]))
    arrow = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def compute():
        def work(texts: list[str]) -> list[pa.Array]:
            return [pa.array([[dict(zip(("kind", "start", "end"), x, strict=True)) for x in find_secrets(t)]
                              for t in texts], arrow)]
        return work

    return with_text_columns(docs, [T.StructField("secrets", kind)], compute)


def mask(text: str, mark: str) -> str:
    """The text with every secret replaced; secrets that overlap give one mark."""
    parts, at = [], 0
    for _, start, end in find_secrets(text):
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def mask_secrets(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """The documents with all secrets in ``text`` replaced by ``mark``; texts without any stay as they are."""
    def compute():
        return lambda texts: [pa.array([mask(t, mark) for t in texts], pa.string())]

    return with_text_columns(docs, [T.StructField("text", T.StringType())], compute)
