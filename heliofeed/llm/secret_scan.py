"""Secrets in documents: credentials, keys and tokens with their places.

All rules are compiled into one automaton that reads each text once, byte by
byte, and marks where a secret of which kind may begin; a second one reads from
there to its end. Only the length of a value inside a match is left to the
rule's own expression. A secret of several lines, such as a private key, starts
with a match and goes on to its closing line.

Defined results: a null or empty text has no spans; spans of different kinds
may overlap; repeated rows are scanned one by one; further columns are
ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliofeed.llm.automaton import Finder, compile_patterns


class Rule(NamedTuple):
    """A kind of secret. Matches whose ``group`` is shorter than ``least`` characters are dropped.

    Where ``rest`` matches right after a match, over any number of lines, it belongs to the secret.
    """

    kind: str
    pattern: str
    group: int = 0
    least: int = 0
    rest: str | None = None


#: Matches are leftmost and do not overlap within a kind.
BASE_RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}", 0, 24),
)
#: Token formats that are distinct enough to need no context.
FORMAT_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----",
         rest=r"(?s:(?:(?!-----BEGIN ).)*?-----END [A-Z ]*PRIVATE KEY-----)"),
    Rule("code_host", r"gh[opsu]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
)


def _code_points(data: bytes, places: set[int]) -> dict[int, int]:
    """The number of characters before each of the given bytes."""
    points, at, count = {}, 0, 0
    for place in sorted(places):
        count += len(data[at:place].decode())
        points[place], at = count, place
    return points


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + FORMAT_RULES) -> DataFrame:
    """doc_id and spans, an array of (kind, start, end) in code points, by start, then in the order of the rules."""
    patterns = [r.pattern for r in rules]
    begins, matches = compile_patterns(patterns, backward=True), compile_patterns(patterns)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = Finder(begins, matches)
        exact = [re.compile(r.pattern.encode()) if r.least else None for r in rules]
        rests = [re.compile(r.rest.encode()) if r.rest else None for r in rules]

        def spans(data: bytes) -> Iterator[tuple[int, int, int]]:
            for place, start, end in find(data):
                if exact[place] and len(exact[place].match(data, start)[rules[place].group]) < rules[place].least:
                    continue
                rest = rests[place].match(data, end) if rests[place] else None
                yield start, place, rest.end() if rest else end

        for batch in batches:
            found = []
            for text in pc.fill_null(batch.column(1), "").cast(pa.binary()):
                data = text.as_py()
                secrets = sorted(spans(data))
                points = _code_points(data, {at for start, _, end in secrets for at in (start, end)})
                found.append([{"kind": rules[place].kind, "start": points[start], "end": points[end]}
                              for start, place, end in secrets])
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, kind)], ["doc_id", "spans"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        scan, "doc_id long, spans array<struct<kind: string, start: long, end: long>>")
