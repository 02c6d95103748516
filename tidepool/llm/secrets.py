"""Leaked credentials: strict patterns, and weak candidates that complete each other.

A long random-looking string alone says little. It is reported only when the parts of a
credential stand together: within one paragraph and ``REACH`` characters, a weak secret must
meet an access identifier or an endpoint. The parts are intervals sorted by place, and each
secret is joined with the intervals in its reach.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from tidepool.llm.spans import find_spans
from tidepool.session import ship_package

KINDS = ("assign", "access", "hex", "linked_secret", "linked_id", "linked_endpoint")
ASSIGN = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+))""")
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")

IDENTIFIER = re.compile(r"""(?ai:\b(?:user(?:name)?|login|account|client_?id|access_?id|key_?id)["']? {0,9}[:=] {0,9}["']?[A-Za-z0-9._@-]{3,}+)""")
ENDPOINT = re.compile(r"(?:https?|s3|ftp|ssh|jdbc:\w{2,20}|postgres|mysql|mongodb|redis|amqp)://[^\s\"'<>]{3,}+")
# The run is possessive and entered only at its start, so its length costs no second look.
WEAK = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_-]{20,}+={0,2}(?![A-Za-z0-9+/_=-])")
PARAGRAPH = re.compile(r"\n[ \t]*\n")
REACH = 300
LEAST_ENTROPY = 3.5


def strict_spans(text: str) -> list[tuple[str, int, int]]:
    return ([("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
            + [("access", *m.span()) for m in ACCESS.finditer(text)] + [("hex", *m.span()) for m in HEX.finditer(text)])


def random_looking(word: str) -> bool:
    """Mixed letters and digits with high character entropy, as keys have and words have not."""
    if not (re.search("[0-9]", word) and re.search("[a-z]", word) and re.search("[A-Z]", word)):
        return False
    return -sum(n / len(word) * math.log2(n / len(word)) for n in Counter(word).values()) >= LEAST_ENTROPY


def linked_parts(text: str, strict: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """Weak secrets with an identifier or endpoint in reach, and these partners."""
    partners = {"linked_endpoint": [m.span() for m in ENDPOINT.finditer(text)], "linked_id": [m.span() for m in IDENTIFIER.finditer(text)],
                "access": [(start, end) for kind, start, end in strict if kind == "access"]}
    if not any(partners.values()):
        return []
    taken = sorted((start, end) for _, start, end in strict)
    breaks = [m.start() for m in PARAGRAPH.finditer(text)]
    # Intervals of one kind never overlap, so their starts and their ends are both in order.
    edges = {kind: ([a for a, _ in spans], [b for _, b in spans]) for kind, spans in partners.items()}
    found = set()
    for match in WEAK.finditer(text):
        start, end = match.span()
        place = bisect_left(taken, (end, -1))
        if place and taken[place - 1][1] > start or not random_looking(match[0]):
            continue
        scope = bisect_right(breaks, start)
        joined = [(a, b, kind) for kind, (starts, ends) in edges.items()
                  for a, b in partners[kind][bisect_left(ends, start - REACH):bisect_right(starts, end + REACH)]
                  if (b <= start or a >= end) and bisect_right(breaks, a) == scope]
        if joined:
            found.add(("linked_secret", start, end))
            found.update((kind, a, b) for a, b, kind in joined if kind != "access")
    return list(found)


def find_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` (``kind, start, end, certain``) of credentials in each text.

    ``certain`` spans match a strict pattern; the others are parts that were linked. Places are
    code points, ends exclusive; spans are ordered by start, then kind. Null and empty texts
    have no spans; there is one row per input row; other columns are ignored.
    """
    def finder():
        def search(text: str):
            strict = strict_spans(text)
            return sorted([(*s, True) for s in strict] + [(*s, False) for s in linked_parts(text, strict)],
                          key=lambda s: (s[1], KINDS.index(s[0]), s[2]))
        return search

    return find_spans(docs, finder)


MASKS = {"linked_secret": "[SECRET]", "assign": "[SECRET]", "access": "[ACCESS KEY]", "hex": "[HEX]"}


def mask_secrets(docs: DataFrame) -> DataFrame:
    """The documents with every secret replaced by a placeholder, and ``n_chars`` (if there) brought up to date.

    Overlapping secrets become one placeholder; identifiers and endpoints stay. All other rows and columns
    are unchanged, null texts included.
    """
    ship_package(docs.sparkSession)

    def masked(text: str | None) -> str | None:
        if not text:
            return text
        strict = strict_spans(text)
        parts, done = [], 0
        for start, end, kind in sorted((s, e, k) for k, s, e in strict + linked_parts(text, strict) if k in MASKS):
            if start >= done:
                parts += [text[done:start], MASKS[kind]]
            done = max(done, end)
        return "".join(parts) + text[done:]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            before = batch.column("text").to_pylist()
            texts = [masked(text) for text in before]
            batch = batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(texts, pa.string()))
            at = batch.schema.get_field_index("n_chars")
            if at >= 0:
                sizes = [old if a == b else len(b) for old, a, b in zip(batch.column(at).to_pylist(), before, texts)]
                batch = batch.set_column(at, "n_chars", pa.array(sizes, batch.schema.field(at).type))
            yield batch

    return docs.mapInArrow(run, docs.schema)
