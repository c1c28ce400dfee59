"""Finding credentials in text: known forms, and random-looking strings.

Known forms are regular expressions. Random-looking strings are found by the
Shannon entropy of a window that slides over each long run of token
characters. How often each character stands in the window is kept from step to
step: an entering or leaving one changes its count and with it the entropy, so
neither is ever taken anew. Very long runs are cut into stretches that overlap. Known forms, UUIDs and
placeholders are cut out of a run first, so they don't hide a secret beside them.
What is left is judged as a whole, as base64 has separators of its own, and then
piece by piece between separators. Thresholds differ by character class. Everything is a column expression; no row leaves the JVM.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGNMENT = (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
              r"""([A-Za-z0-9+/_.=-]+)""")
ASSIGNED_LENGTH = 6
# Runs too short to count can't hide a longer match, so the least length stands in the pattern.
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
HEX_RUN = r"(?<![0-9a-f])[0-9a-f]{24,}"
WINDOW = 24
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{%d,}" % WINDOW
PIECE = r"(?<![A-Za-z0-9])[A-Za-z0-9]{%d,}" % WINDOW
AFTER_SEPARATOR = r"(?<=[+/_=-])"
# Token characters lie between these two, by ASCII code.
FIRST_SYMBOL, SYMBOLS = 43, 80
STRETCH = 256
# Bits per character that a window must reach, by character class. Below them are
# about 1 in 100 random strings of WINDOW characters.
HEX_BITS = 3.0
ONE_CASE_BITS = 3.5
MIXED_BITS = 3.9
HEX_ONLY = r"^([0-9a-f]+|[0-9A-F]+)$"
ONE_CASE_ONLY = r"^([0-9a-z]+|[0-9A-Z]+)$"
# Harmless: no digit or no letter, UUIDs, runs of the alphabet or of digits, placeholders.
ALLOWED = r"(?i)^[^0-9]*$|^[^a-z]*$"
UUID = r"(?i)(?<![0-9a-z])[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}(?![0-9a-z])"
PLACEHOLDER = r"(?i)abcdefgh|12345678|example|placeholder|changeme"
KINDS = ("assign", "access", "hex", "entropy")
SPAN = "array<struct<start:int,rank:int,end:int,body:string>>"


def _located(text: Column, pattern: str, kind: str, body_group: int = 0) -> Column:
    """Start, end and body of every match, leftmost first and never overlapping.

    The text between matches gives the positions, in code points."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    bodies = F.regexp_extract_all(text, F.lit(pattern), F.lit(body_group))
    parts = F.arrays_zip(found.alias("match"), bodies.alias("body"),
                         F.split(text, pattern, -1).alias("gap"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))

    def step(state: Column, part: Column) -> Column:
        begin = state["at"] + F.length(part["gap"])
        end = begin + F.coalesce(F.length(part["match"]), F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(KINDS.index(kind)).alias("rank"),
                        end.alias("end"), part["body"].alias("body"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    # The last gap has no match behind it.
    spans = F.filter(F.aggregate(parts, start, step)["spans"], lambda s: s["body"].isNotNull())
    return F.when(text.rlike(pattern), spans).otherwise(F.array().cast(SPAN))


def _moves(string: Column, window: int) -> Column:
    """What happens as a window moves over ``string``: which character (by its
    place among the token characters) enters or leaves, and if the window is full then."""
    symbols = F.transform(F.split(string, "", -1), lambda c: F.ascii(c) - (FIRST_SYMBOL - 1))
    left = F.concat(F.array_repeat(F.lit(None).cast("int"), window), symbols)

    def move(symbol: Column, by: int, full: Column) -> Column:
        return F.struct(symbol.alias("symbol"), F.lit(by).alias("by"), full.alias("full"))

    return F.filter(F.flatten(F.transform(
        F.arrays_zip(symbols.alias("new"), left.alias("old")),
        lambda pair, at: F.array(move(pair["old"], -1, F.lit(False)), move(pair["new"], 1, at >= window - 1)),
    )), lambda m: m["symbol"].between(1, SYMBOLS))


def _stretch_total(string: Column, window: int) -> Column:
    """Least sum(n * ln n) over the characters of any window in ``string``."""
    # How the sum changes as a character joins n equal ones.
    gains = F.lit([(n + 1) * math.log(n + 1) - (n and n * math.log(n)) for n in range(window)])
    # Each character's count is itself one character, "0" for none.
    start = F.struct(F.lit("0" * SYMBOLS).alias("counts"), F.lit(0.0).alias("total"),
                     F.lit(None).cast("double").alias("least"))

    def step(state: Column, m: Column) -> Column:
        code = F.ascii(F.substring(state["counts"], m["symbol"], F.lit(1)))
        total = state["total"] + m["by"] * F.get(gains, F.least(code, code + m["by"]) - ord("0"))
        return F.struct(
            F.overlay(state["counts"], F.char(code + m["by"]), m["symbol"]).alias("counts"), total.alias("total"),
            F.when(m["full"], F.least(state["least"], total)).otherwise(state["least"]).alias("least"))

    return F.aggregate(_moves(string, window), start, step)["least"]


def window_entropy(string: Column, window: int = WINDOW) -> Column:
    """Highest Shannon entropy, in bits per character, of any ``window``
    neighbouring characters of a run of token characters; NULL for shorter ones."""
    # Each stretch begins where the windows of the one before have all begun.
    stretch = r"(?s)(?=(.{%d,%d})).{1,%d}" % (window, STRETCH + window - 1, STRETCH)
    least = F.array_min(F.transform(F.regexp_extract_all(string, F.lit(stretch), 1),
                                    lambda s: _stretch_total(s, window)))
    return (math.log(window) - least / window) / math.log(2)


def _within(span: Column, pattern: str) -> Column:
    """Matches in the body of a span, at their places in the text."""
    return F.transform(_located(span["body"], pattern, "entropy"), lambda s: F.struct(
        (span["start"] + s["start"]).alias("start"), s["rank"].alias("rank"),
        (span["start"] + s["end"]).alias("end"), s["body"].alias("body")))


def _blank_harmless(span: Column, known: Column) -> Column:
    """The span with spaces in place of known forms, UUIDs and placeholders."""

    def blank(body: Column, k: Column) -> Column:
        begin, end = F.greatest(k["start"], span["start"]), F.least(k["end"], span["end"])
        return F.overlay(body, F.repeat(F.lit(" "), end - begin), begin - span["start"] + 1)

    touching = F.filter(known, lambda k: (k["start"] < span["end"]) & (k["end"] > span["start"]))
    body = F.regexp_replace(F.aggregate(touching, span["body"], blank), UUID, " " * 36)
    pieces = F.transform(F.split(body, AFTER_SEPARATOR, -1), lambda p: F.when(
        p.rlike(PLACEHOLDER), F.repeat(F.lit(" "), F.length(p))).otherwise(p))
    return F.struct(span["start"].alias("start"), F.array_join(pieces, "").alias("body"))


def _random_looking(span: Column) -> Column:
    body = span["body"]
    bits = F.when(body.rlike(HEX_ONLY), HEX_BITS).when(body.rlike(ONE_CASE_ONLY), ONE_CASE_BITS) \
        .otherwise(MIXED_BITS)
    return F.when(body.rlike(ALLOWED), False).otherwise(window_entropy(body) >= bits)


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id and ``secrets``, an array of
    (start, rank, end, body) sorted by start, then kind; ``rank`` numbers KINDS.

    Positions count code points, the end is exclusive. Random-looking strings
    never overlap a known form. NULL and empty texts give an
    empty array; other columns are ignored.
    """
    text = F.col("content")
    rows = docs.select(F.col(id_col).alias("doc_id"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("content"))
    located = rows.select(
        "doc_id",
        F.filter(_located(text, ASSIGNMENT, "assign", 2),
                 lambda s: F.length(s["body"]) >= ASSIGNED_LENGTH).alias("assigned"),
        _located(text, ACCESS_KEY, "access").alias("access"),
        _located(text, HEX_RUN, "hex").alias("hex"),
        _located(text, CANDIDATE, "entropy").alias("candidates"),
    )
    known = located.select("doc_id", F.concat("assigned", "access", "hex").alias("known"),
                           "candidates")

    blanked = F.transform("candidates", lambda s: _blank_harmless(s, F.col("known")))
    stretches = F.flatten(F.transform(blanked, lambda s: _within(s, CANDIDATE)))
    found = F.flatten(F.transform(stretches, lambda s: F.when(_random_looking(s), F.array(s))
                                  .otherwise(F.filter(_within(s, PIECE), _random_looking))))
    return known.select(
        "doc_id",
        F.array_sort(F.concat("known", found)).alias("secrets"),
    )


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["rank"]), s["start"].cast("string"), s["end"].cast("string"))), ",")
