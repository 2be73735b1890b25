"""Personal data in texts, found by form and by contexts learnt from the corpus.

Strict forms (e-mail and network addresses, card and phone numbers) are the seeds. The
words before a seed make a lexical pattern. Patterns and the identifiers seen after them
form a graph, which is scored in turns: a pattern is trusted for its known identifiers, and
reveals those that no strict form covers, such as a phone number written in another way.
They are seeds of the next turn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bizspark.llm.common import let, saved, span_list
from bizspark.sources.tables import read_table

# Each pattern starts at the first character of a run and takes it whole, so that a text is
# read once even where a run of letters or digits is very long.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){12,18}(?![ -]?[0-9])"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
KINDS = ("email", "ip", "card", "phone")

# One or more words in a row with a digit or an at sign.
IDENTIFIER = r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+(?: [^\s0-9@]*+[0-9@]\S*+)*+"

LAST_WORDS = r"(?<!\S)\S++[ \t]++\S++[ \t]*+$"

_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
_BLOCK = 128
_SPAN = "struct<start:int,end:int,text:string,before:string>"


def matches(text: Column, pattern: str) -> Column:
    """Every match of ``pattern`` as (start, end, text, before), in code points.

    ``before`` is the last two words since the match before. The text between matches and
    the matches themselves are laid end to end; their lengths are added up in blocks, so the
    work stays near linear in the number of matches.
    """
    def place(parts: Column, found: Column) -> Column:
        def one(a: Column, k: Column) -> Column:
            gap, hit = F.get(parts, k), F.get(found, k)
            start = a["at"] + F.length(gap)
            end = start + F.length(hit)
            return F.struct(end.alias("at"), F.array_append(a["out"], F.struct(
                start.alias("start"), end.alias("end"), hit.alias("text"), F.regexp_extract(gap, LAST_WORDS, 0).alias("before"))).alias("out"))

        def block(a: Column, b: Column) -> Column:
            places = F.sequence(b * _BLOCK, F.least(F.size(found), (b + 1) * _BLOCK) - 1)
            inner = F.aggregate(places, F.struct(a["at"].alias("at"), F.array().cast(f"array<{_SPAN}>").alias("out")), one)
            return let(inner, lambda i: F.struct(i["at"].alias("at"), F.array_append(a["out"], i["out"]).alias("out")))

        blocks = F.sequence(F.lit(0), F.floor((F.size(found) - 1) / _BLOCK).cast("int"))
        start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<array<{_SPAN}>>").alias("out"))
        return F.flatten(F.aggregate(blocks, start, block, lambda a: a["out"]))

    none = F.array().cast(f"array<{_SPAN}>")
    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda found: F.when(F.size(found) == 0, none).otherwise(
        let(F.split(text, pattern, -1), lambda parts: place(parts, found))))


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]+", "")


def passes_luhn(text: Column) -> Column:
    """Whether the digits of ``text`` pass the Luhn check."""
    def value(digit: Column, k: Column) -> Column:
        d = digit.cast("int") * (1 + k % 2)
        return F.when(d > 9, d - 9).otherwise(d)

    values = F.transform(F.split(F.reverse(_digits(text)), ""), value)
    return F.aggregate(values, F.lit(0), lambda a, v: a + v) % 10 == 0


def strict_spans(text: Column) -> Column:
    """Personal data of strict form as (kind, start, end, text, before), by kind, then start.

    Matches of a kind are leftmost and don't overlap. One that fails its check (parts of a
    network address up to 255, Luhn for cards, 9 to 15 digits for phones) is dropped.
    """
    checks = {
        "email": (EMAIL, text.contains("@"), None),
        "ip": (IP, text.rlike("[0-9]\\.[0-9]"), lambda m: m["text"].rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")),
        "card": (CARD, text.rlike("[0-9][ -]?[0-9]"), lambda m: passes_luhn(m["text"])),
        "phone": (PHONE, text.contains("+"), lambda m: F.length(_digits(m["text"])).between(9, 15)),
    }
    found = []
    for kind, (pattern, likely, valid) in checks.items():
        spans = matches(text, pattern)
        spans = F.filter(spans, valid) if valid else spans
        found.append(F.when(likely, _named(kind, spans)).otherwise(_named(kind, F.array().cast(f"array<{_SPAN}>"))))
    return F.concat(*found)


def _named(kind: str, spans: Column) -> Column:
    return F.transform(spans, lambda m: F.struct(
        F.lit(kind).alias("kind"), m["start"].alias("start"), m["end"].alias("end"), m["text"].alias("text"),
        m["before"].alias("before")))


def context(before: Column) -> Column:
    """The last two words before an identifier on its line, in lower case; null if there are fewer."""
    words = F.regexp_extract(before, r"(?<!\S)([^\s0-9]++[ \t]++[^\s0-9]++)[ \t]*+$", 1)
    return F.when(words != "", F.lower(words))


def trusted_patterns(mentions: DataFrame, support: int = 3, least: float = 0.8) -> DataFrame:
    """Contexts that reveal a kind of personal data: ``context, kind, trust``.

    ``mentions`` has ``context, value, kind`` with a null kind for unknown identifiers. Copies
    count once, for a context and a value are one edge. A context is trusted if it has
    ``support`` different known identifiers of a kind and they make up ``least`` of all its
    identifiers, with one more unknown one assumed. What it reveals is known from then on
    and may prove further contexts, until no new one is trusted.
    """
    edges = saved(mentions.where("context IS NOT NULL").groupBy("context", "value").agg(F.max("kind").alias("kind")))
    totals = saved(edges.groupBy("context").agg(F.count("*").alias("n")).where(F.col("n") >= support))
    known = saved(edges.where("kind IS NOT NULL").groupBy("value").agg(F.max("kind").alias("kind")))
    trusted = known.limit(0).select(F.col("value").alias("context"), "kind", F.lit(0.0).alias("trust"))
    while True:
        counts = edges.drop("kind").join(known, "value").groupBy("context", "kind").agg(F.count("*").alias("known"))
        scored = (counts.where(F.col("known") >= support).join(totals, "context")
                  .withColumn("trust", F.col("known") / (F.col("n") + 1)).where(F.col("trust") >= least))
        new = saved(scored.join(trusted, "context", "left_anti").groupBy("context").agg(
            F.max_by("kind", F.struct("trust", "kind")).alias("kind"), F.max("trust").alias("trust")))
        if new.isEmpty():
            return trusted
        trusted = saved(trusted.union(new))
        revealed = edges.drop("kind").join(new, "context").join(known, "value", "left_anti")
        known = saved(known.union(revealed.groupBy("value").agg(F.max_by("kind", F.struct("trust", "kind")).alias("kind"))))


def find_personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``strict`` and ``learnt`` for every row of ``docs``: arrays of (kind, start, end).

    ``learnt`` holds identifiers of at least six characters after a trusted context that
    overlap nothing strict. Null and empty texts have neither; repeated rows are kept; other
    columns aren't read.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    none = F.array().cast(f"array<{_SPAN}>")
    rows = saved(docs.select(
        F.col(key), F.monotonically_increasing_id().alias("row"), strict_spans(body).alias("strict"),
        F.when(body.rlike("[0-9@]"), matches(body, IDENTIFIER)).otherwise(none).alias("loose")))
    seeds = rows.select(F.inline("strict")).select(
        context(F.col("before")).alias("context"), F.lower("text").alias("value"), "kind")
    overlaps = lambda m: F.exists("strict", lambda s: (s["start"] < m["end"]) & (s["end"] > m["start"]))
    loose = (rows.where("size(loose) > 0").select("row", F.inline(F.when(F.size("strict") == 0, F.col("loose")).otherwise(
        F.filter("loose", lambda m: ~overlaps(m)))))
        .select("row", "start", "end", context(F.col("before")).alias("context"), F.lower("text").alias("value"))
        .where("context IS NOT NULL AND length(value) >= 6"))
    patterns = trusted_patterns(seeds.unionByName(loose.select("context", "value", F.lit(None).cast("string").alias("kind"))))
    learnt = (loose.join(patterns, "context").groupBy("row")
              .agg(F.array_sort(F.collect_list(F.struct("start", "end", "kind"))).alias("learnt")))
    plain = lambda spans: F.transform(spans, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return rows.join(learnt, "row", "left").select(
        key, plain("strict").alias("strict"),
        F.coalesce(plain("learnt"), F.array().cast("array<struct<kind:string,start:int,end:int>>")).alias("learnt"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document of a folder: counts and a digest of strict forms, and all spans."""
    found = find_personal_data(read_table(spark, folder, "documents"))
    count = lambda kind: F.size(F.filter("strict", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    of_kind = lambda kind: F.array_sort(F.filter(F.concat("strict", "learnt"), lambda s: s["kind"] == kind))
    return found.select(
        "doc_id", *map(count, KINDS), F.sha2(span_list(F.col("strict")), 256).alias("base_sha256"),
        span_list(F.concat(*map(of_kind, KINDS))).alias("spans"), F.size("learnt").cast("long").alias("n_learnt"))
