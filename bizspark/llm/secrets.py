"""Secrets in texts, found by shape and by what they are assigned to.

Shapes (keyed assignments, access keys, long hex strings) catch the usual leaks. Beyond
them a small lexer reads the name-literal pairs of source code and configuration, follows
constants to the names they are assigned to later, and scores each literal by how
sensitive those names are and how random it looks.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bizspark.llm.common import span_list
from bizspark.sources.tables import read_table

KINDS = ("assign", "access", "hex", "named")

_SHAPES = {
    "assign": re.compile(
        r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]++)"""),
    "access": re.compile(r"AKIA[A-Z0-9]++"),
    "hex": re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}+"),
}

_QUOTED = r'''"(?:[^"\\\n]|\\.)*+"|'(?:[^'\\\n]|\\.)*+\''''
# A string with an optional prefix (b"", rb"", f"", u8"", @""), or a name.
_TERM = rf'''(?:(?:[BbFfLRrUu]{{1,2}}|u8|[@$]{{1,2}})?(?:{_QUOTED})|[A-Za-z_][\w.]*+)'''
_BARE = r'''[^\s"',;(){}\[\]<>]'''
# ``: str``, ``: Optional[str]``, ``: str | None``, ``: &'static str`` or `` string`` before an equals sign.
_TYPE = (
    r'''(?:[?!]?[ \t]*+:[ \t]*+(?:&(?:'\w++[ \t]++)?)?[A-Za-z_][\w.]*+(?:\[[^\n="]{0,200}\]|<[^\n="]{0,200}>)?'''
    r'''(?:[ \t]*+\|[ \t]*+[A-Za-z_][\w.\[\]]*+)*+|[ \t]++string)(?=[ \t]++=(?!=)|=[ \t]*+\w{0,2}["'])''')
_PAIR = re.compile(
    rf'''(?<![\w.-])(?P<name>[A-Za-z_][\w.-]*+)["']?(?:{_TYPE})?[ \t]*+(?::=|=>|=(?!=)|:(?!:))[ \t]*+'''
    rf'''(?P<value>{_TERM}(?:[ \t]*+\+[ \t]*+{_TERM})*(?:(?<=["'])|(?!{_BARE}))|(?P<bare>{_BARE}++))''', re.ASCII)
_STRING = re.compile(_QUOTED)
_TERMS = re.compile(_TERM, re.ASCII)
_NAME_PART = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")

# How strongly a part of a name says that its value is secret; two parts add up.
SENSITIVE = {
    "password": 1.0, "passwd": 1.0, "pwd": 1.0, "passphrase": 1.0, "passcode": 1.0, "secret": 1.0, "token": 1.0,
    "credential": 1.0, "credentials": 1.0, "apikey": 1.0, "bearer": 0.8, "auth": 0.5, "authorization": 0.8,
    "private": 0.5, "access": 0.4, "api": 0.4, "signing": 0.5, "encryption": 0.5, "key": 0.5, "pin": 0.5,
}
# Values that stand in for a secret.
PLACEHOLDERS = ("changeme", "example", "placeholder", "redacted", "xxxx", "your", "none", "null", "true", "false")


def _name_score(name: str) -> float:
    return sum(SENSITIVE.get(part.lower(), 0.0) for part in _NAME_PART.findall(name))


class _Value:
    """A literal, or several values joined, with what it takes to score the whole text.

    Joined values refer to their parts, so text that is built up piece by piece costs the same
    for every piece.
    """

    # Enough characters at either end to find a placeholder across a joint.
    reach = max(map(len, PLACEHOLDERS)) - 1

    def __init__(self, parts: list[_Value], span: tuple[int, int] = (0, 0), text: str = ""):
        self.parts, self.span = parts, span
        self.letters = sum((p.letters for p in parts), Counter(text))
        self.first = next((p.first for p in parts if p.first), text[:1])
        self.filler = any(p.filler for p in parts) or any(w in text.lower() for w in PLACEHOLDERS)
        self.head, self.tail = text[:self.reach], text[-self.reach:]
        for p in parts:
            self.filler = self.filler or any(w in (self.tail + p.head).lower() for w in PLACEHOLDERS)
            self.head, self.tail = (self.head + p.head)[:self.reach], (self.tail + p.tail)[-self.reach:]
        # The most sensitive name that the parts were judged for, and whether all of them are secret.
        self.judged, self.secret = 0.0, False

    def score(self) -> float:
        """0 for text that can't be a secret, else up to 1 with its length and variety."""
        size = self.letters.total()
        if size < 6 or self.filler or self.first in "$%{" or any(map(str.isspace, self.letters)):
            return 0.0
        bits = -sum(n / size * math.log2(n / size) for n in self.letters.values())
        used = "".join(self.letters)
        kinds = sum(re.search(c, used) is not None for c in ("[a-z]", "[A-Z]", "[0-9]", "[^A-Za-z0-9]"))
        return min(1.0, bits / 4 + 0.15 * (kinds - 1))

    def secrets(self, name: float, least: float) -> Iterator[tuple[int, int]]:
        """Spans of the literals that are secret under a name of this score; each is given about once."""
        whole, left = name * self.score() >= least, [self]
        while left:
            value = left.pop()
            if value.secret or (value.judged >= name and not whole):
                continue
            value.judged, value.secret = max(name, value.judged), whole
            left += value.parts
            if not value.parts and (whole or name * value.score() >= least):
                yield value.span


def assigned_secrets(text: str, least: float = 0.6) -> list[tuple[int, int]]:
    """Spans of literals that end up in a sensitive name.

    ``name = "literal"``, ``name: literal``, ``"name": "literal"``, ``name := literal`` and
    ``name: type = "literal"`` are read, with string prefixes. The value may join strings and
    names by ``+``; names of earlier constants pass their literals on. If the joined text looks
    like a secret, all its pieces are listed, else those that do.
    """
    known: dict[str, _Value] = {}
    found: set[tuple[int, int]] = set()
    for m in _PAIR.finditer(text):
        terms = [m.span("bare")] if m["bare"] else [t.span() for t in _TERMS.finditer(text, *m.span("value"))]
        quoted = any(text[b - 1] in "\"'" for _, b in terms)
        values: list[_Value] = []
        literal: tuple[int, int, str] | None = None
        for a, b in [*terms, (0, 0)]:
            if b and text[b - 1] in "\"'":
                a, b = _STRING.search(text, a, b).start() + 1, b - 1
                literal = (literal[0], b, literal[2] + text[a:b]) if literal else (a, b, text[a:b])
                continue
            if literal and literal[2]:
                values.append(_Value([], literal[:2], literal[2]))
            term, literal = text[a:b].rstrip(".:"), None
            if term in known:
                values.append(known[term])
            elif not quoted and re.search("[0-9]", term):
                values.append(_Value([], (a, a + len(term)), term))
        if not values:
            known.pop(m["name"], None)
            continue
        known[m["name"]] = value = values[0] if len(values) == 1 else _Value(values)
        name = min(1.0, _name_score(m["name"]))
        found.update(value.secrets(name, least) if name else ())
    return sorted(found)


def secret_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret by start, then kind; code points, end exclusive.

    A named literal is listed unless a shape covers all of it.
    """
    spans = [("assign", m.start(), m.end()) for m in _SHAPES["assign"].finditer(text) if len(m[1]) >= 6]
    spans += [("access", m.start(), m.end()) for m in _SHAPES["access"].finditer(text) if len(m[0]) >= 20]
    spans += [("hex", m.start(), m.end()) for m in _SHAPES["hex"].finditer(text)]
    covered, reach = [], 0
    for _, a, b in sorted(spans, key=lambda s: s[1:]):
        if a >= reach:
            covered.append([a, b])
        covered[-1][1] = reach = max(reach, b)
    k = 0
    for a, b in assigned_secrets(text):
        while k < len(covered) and covered[k][1] <= a:
            k += 1
        if k == len(covered) or a < covered[k][0] or covered[k][1] < b:
            spans.append(("named", a, b))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def redacted(text: str, mark: str = "[SECRET]") -> str:
    """``text`` with every secret replaced by ``mark``; overlapping ones by a single mark."""
    out, at = [], 0
    for _, a, b in secret_spans(text):
        if a >= at:
            out += [text[at:a], mark]
        at = max(at, b)
    return "".join(out) + text[at:]


def _suspect(text: Column) -> Column:
    """``text`` where it could hold a secret, else null: only those texts leave the JVM."""
    return F.when(text.rlike("[=:]|AKIA|[0-9a-f]{24}"), text)


def _spans(text: Column) -> Column:
    @F.pandas_udf("array<struct<kind string, start int, end int>>")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([[{"kind": k, "start": a, "end": b} for k, a, b in secret_spans(t)] if t else []
                             for t in texts], dtype=object)
    return of(_suspect(text))


def _redacted(text: Column) -> Column:
    @F.pandas_udf("string")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([redacted(t) if t else None for t in texts], dtype=object)
    return of(_suspect(text))


def find_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``secrets``, an array of (kind, start, end), for every row of ``docs``.

    Null and empty texts have none. Other columns aren't read; repeated rows are kept.
    """
    return docs.select(F.col(key), _spans(F.col(text)).alias("secrets"))


def without_secrets(docs: DataFrame, text: str = "text", length: str | None = None) -> DataFrame:
    """``docs`` with the secrets in ``text`` blanked out and, if named, its ``length`` column set anew."""
    clean = docs.withColumn("_clean", _redacted(F.col(text)))
    changed = F.col("_clean").isNotNull() & (F.col("_clean") != F.col(text))
    return clean.select(*(
        F.coalesce("_clean", text).alias(c) if c == text
        else F.when(changed, F.length("_clean").cast(docs.schema[c].dataType)).otherwise(F.col(c)).alias(c) if c == length
        else F.col(c) for c in docs.columns))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document of a folder: counts by shape, a digest of those, and all spans."""
    found = find_secrets(read_table(spark, folder, "documents"))
    shaped = F.filter("secrets", lambda s: s["kind"] != "named")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(span_list(shaped), 256).alias("base_sha256"), span_list(F.col("secrets")).alias("spans"),
        count("named").alias("n_named"))
