"""Finds credentials in text with one automaton for all rules.

All rule patterns are compiled on the driver into one minimal automaton, whose
transition array goes to the tasks. A text is read once, byte by byte. Where a
rule stops matching, a match of it ends; the reversed rule, read backwards from
there, gives the first byte of that match.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.llm.automaton import determinize, minimize, pattern_nfa


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its pattern and the least length of its last group, else of the match.

    A match must stay one up to its end, as those that end in a run of one class do.
    """

    kind: str
    pattern: str
    least: int
    ignore_case: bool = False


ASSIGNMENT = Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                  r"([A-Za-z0-9+/_.=-]+)", 6, ignore_case=True)
ACCESS_KEY = Rule("access", "AKIA[A-Z0-9]+", 20)
# Eight digits stand in the pattern: else every word with a letter from a to f is a match.
HEX_DIGITS = Rule("hex", "[0-9a-f]" * 7 + "[0-9a-f]+", 24)
RULES = (
    ASSIGNMENT,
    ACCESS_KEY,
    HEX_DIGITS,
    Rule("private_key", "-----BEGIN [A-Z ]*PRIVATE KEY-----", 27),
    Rule("code_host", "gh[oprsu]_[A-Za-z0-9]+", 40),
    Rule("chat", "xox[abeprs]-[A-Za-z0-9-]+", 15),
    Rule("cloud", "AIza[A-Za-z0-9_-]+", 39),
    Rule("payment", "[rs]k_live_[A-Za-z0-9]+", 24),
)


class Scanner:
    """The compiled rules. ``find`` gives the spans of a text in bytes."""

    def __init__(self, rules: Sequence[Rule]):
        self.rules = list(rules)
        nfa = pattern_nfa([(r.pattern, r.ignore_case) for r in rules])
        forward = minimize(determinize(nfa, anywhere=True))
        self.accepts = forward.accepts
        # A move after which a rule no longer matches is stored as its complement.
        self.step = [~(t << 8) if self.accepts[i >> 8] - self.accepts[t] else t << 8
                     for i, t in enumerate(forward.step)]
        self.start = forward.start[0] << 8
        self.back = minimize(determinize(nfa.backwards(), anywhere=False))
        self.stuck = {s for s in range(len(self.back.accepts))
                      if set(self.back.step[256 * s:256 * s + 256]) == {s}}

    def ends(self, data: bytes) -> list[tuple[int, int]]:
        """(end, rule) of every place where a rule stops matching."""
        step, state, found = self.step, self.start, []
        for at, byte in enumerate(data):
            after = step[state + byte]
            if after < 0:
                after = ~after
                found += [(at, rule) for rule
                          in self.accepts[state >> 8] - self.accepts[after >> 8]]
            state = after
        return found + [(len(data), rule) for rule in self.accepts[state >> 8]]

    def begin(self, data: bytes, rule: int, low: int, end: int) -> int:
        """The first byte, from ``low`` on, of a match of the rule that ends at ``end``; else -1."""
        state, found = self.back.start[rule], -1
        for at in range(end - 1, low - 1, -1):
            state = self.back.step[256 * state + data[at]]
            if self.back.accepts[state]:
                found = at
            elif state in self.stuck:
                break
        return found

    def find(self, data: bytes) -> list[tuple[int, int, int]]:
        """(start, rule, end) of the leftmost matches of each rule that do not overlap, in order."""
        spans, last = [], [0] * len(self.rules)
        for end, rule in self.ends(data):
            start = self.begin(data, rule, last[rule], end)
            if start < 0:
                continue
            last[rule] = end
            match = self.matcher(rule).fullmatch(data, start, end)
            value = match.end(match.lastindex or 0) - match.start(match.lastindex or 0)
            if value >= self.rules[rule].least:
                spans.append((start, rule, end))
        return sorted(spans)

    def matcher(self, rule: int) -> re.Pattern:
        """The rule for Python's module, which caches it; used for groups of known matches."""
        flags = re.IGNORECASE if self.rules[rule].ignore_case else 0
        return re.compile(self.rules[rule].pattern.encode(), flags)


def code_points(data: bytes, places: list[int]) -> dict[int, int]:
    """The number of code points before each of some ascending places in UTF-8 bytes."""
    count = before = 0
    found = {}
    for place in places:
        count += len(data[before:place].decode())
        found[place] = count
        before = place
    return found


SPANS = "array<struct<kind: string, start: long, end: long>>"


def secret_spans(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """``doc_id`` and the ``spans`` of all secrets in ``text``, by start and then by rule.

    Start and end count code points; the end is exclusive. A null or empty text has no
    spans. Every row is scanned by itself, whole; repeated rows give equal rows, and
    other columns are not read.
    """
    scanner = Scanner(rules)
    kinds = [r.kind for r in rules]
    schema = pa.schema([("doc_id", pa.int64()), ("spans", pa.list_(pa.struct(
        [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])))])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = []
            for text in batch.column(1):
                data = text.as_buffer().to_pybytes() if text.is_valid else b""
                found = scanner.find(data)
                chars = code_points(data, sorted({at for start, _, end in found for at in (start, end)}))
                spans.append([{"kind": kinds[rule], "start": chars[start], "end": chars[end]}
                              for start, rule, end in found])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(spans, schema.field("spans").type)], schema=schema)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        scan, f"doc_id long, spans {SPANS}")


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
