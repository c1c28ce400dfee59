"""Finding personal data in text: known forms, and what a trained model adds.

Known forms are patterns with checks. Around digits and at signs, a semi-Markov
conditional random field scores whole candidate spans by features that only a
whole span has (digit count, check digit, valid address parts). Dynamic
programming over spans of bounded length then chooses boundaries and types
together, so forms that no pattern lists are found too.
"""

from __future__ import annotations

import random
import re
from array import array
from bisect import bisect_left
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<kind:string,start:int,end:int,known:boolean>>"

DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# Possessive: a run of digits is never tried again from its middle.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Neighbouring words that all hold a digit or an at sign.
REGION = re.compile(r"(?<!\S)[^\s\d@]*+[\d@]\S*+(?:[ \t]{1,2}[^\s\d@]*+[\d@]\S*+)*+")
ATOM = re.compile(r"[0-9]+|[^\W\d_]+|.", re.DOTALL)
MAX_ATOMS = 20
PLACES_AT_ONCE = 1 << 10


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    doubled = (2 * int(d) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _digits(span: str) -> str:
    return "".join(c for c in span if "0" <= c <= "9")


def _is_address(span: str) -> bool:
    parts = [p.lstrip("0") for p in span.split(".")]
    return len(parts) == 4 and all(len(p) <= 3 and int(p or 0) <= 255 for p in parts)


def known_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind number, start, end) of every known form, in that order.

    Per kind the leftmost match counts, matches don't overlap, and one that
    fails its check is dropped without another try."""
    found, free = [], 0
    for match in DOMAIN.finditer(text) if "@" in text else ():
        start = match.start()
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        if start < match.start():
            found.append((0, start, match.end()))
            free = match.end()
    for match in IP.finditer(text):
        if _is_address(match[0]):
            found.append((1, *match.span()))
    for match in CARD.finditer(text):
        digits = _digits(match[0])
        if 16 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((2, *match.span()))
    for match in PHONE.finditer(text) if "+" in text else ():
        if 8 <= len(_digits(match[0])) <= 15:
            found.append((3, *match.span()))
    return found


def span_features(region: str, start: int, end: int) -> list[float]:
    """What tells apart whole spans and how they are cut out; each 0 or 1."""
    span, before, after = region[start:end], region[max(0, start - 2):start], region[end:end + 2]
    digits = _digits(span[:200])
    count, letters = len(digits), any(c.isalpha() for c in span)
    plain = not letters and bool(digits)
    marks = set(re.sub(r"[0-9]", "", span[:200])) if plain else set()
    groups = re.findall(r"[0-9]+", span[:200]) if plain else []
    return [float(x) for x in (
        True,
        "@" in span and re.fullmatch(r"[\w.%+-]+@[\w-]+(\.[\w-]+)*\.[A-Za-z]{2,}", span) is not None,
        plain and _is_address(span) if marks == {"."} else False,
        plain and 13 <= count <= 19 and passes_luhn(digits) and marks <= set(" -."),
        plain and 16 <= count <= 19,
        plain and 8 <= count <= 15 and span[0] == "+" and marks <= set("+ ().-"),
        plain and 9 <= count <= 12 and len(groups) >= 3 and marks <= set(" ().-") and max(map(len, groups)) <= 4,
        plain and count == 10 and len(groups) == 5 and span[0] == "0" and set(map(len, groups)) == {2},
        plain and count == 10 and span[0] == "(" and groups[0] == digits[:3] and ")" in span,
        plain and span.count("(") != span.count(")"),
        plain and len(groups) == 1,
        plain and count < 8,
        plain and count > 19,
        letters,
        not (span[0].isalnum() or span[0] in "+("),
        not span[-1].isalnum(),
        re.fullmatch(r"[0-9]{1,4}[-/.][0-9]{1,2}[-/.][0-9]{1,4}", span) is not None,
        re.match(r"[.@_-]?\w", after) is not None,
        re.search(r"\w[.@_-]?$", before) is not None,
    )]


def places_between_atoms(region: str) -> array:
    """Where spans may begin or end."""
    return array("q", [*(m.start() for m in ATOM.finditer(region)), len(region)])


class SpanModel:
    """Weights of each feature for each kind, and the score of text outside any span."""

    def __init__(self) -> None:
        self.weights = np.zeros((len(span_features("0", 0, 1)), len(KINDS)))

    @staticmethod
    def candidates(region: str, places: list[int], begin: int, end: int) -> tuple[np.ndarray, np.ndarray]:
        """(first, last place) of the spans that end at the places from ``begin``
        to before ``end``, and their features."""
        pairs = [(i, j) for j in range(begin, end) for i in range(max(0, j - MAX_ATOMS), j)
                 if not region[places[i]].isspace() and not region[places[j] - 1].isspace()]
        rows = [span_features(region, places[i], places[j]) for i, j in pairs]
        return np.array(pairs, int).reshape(-1, 2), np.array(rows).reshape(len(rows), -1)

    def find(self, region: str) -> list[tuple[int, int, int]]:
        """The best (kind number, start, end) spans of a region, by dynamic programming.

        Features are built as it moves on; of places passed it keeps the best
        score, and the kind and length of the span that ends there."""
        places = places_between_atoms(region)
        best, kind_of, length_of = array("d", [0.0]), bytearray(1), bytearray(1)
        for block in range(1, len(places), PLACES_AT_ONCE):
            stop = min(block + PLACES_AT_ONCE, len(places))
            pairs, rows = self.candidates(region, places, block, stop)
            scores = rows @ self.weights if len(rows) else np.zeros((0, len(KINDS)))
            kinds, tops, spans, at = scores.argmax(axis=1).tolist(), scores.max(axis=1).tolist(), pairs.tolist(), 0
            for end in range(block, stop):
                top, kind, length = best[end - 1], 0, 0
                while at < len(spans) and spans[at][1] == end:
                    start = spans[at][0]
                    if (total := best[start] + tops[at]) > top:
                        top, kind, length = total, kinds[at], end - start
                    at += 1
                best.append(top)
                kind_of.append(kind)
                length_of.append(length)
        found, end = [], len(places) - 1
        while end:
            if length := length_of[end]:
                found.append((kind_of[end], places[end - length], places[end]))
            end -= length or 1
        return found[::-1]

    def fit(self, examples: list[tuple[str, list[tuple[int, int, int]]]], rounds: int = 30,
            rate: float = 0.3) -> SpanModel:
        """Raise the likelihood of the true spans among all ways to cut each region."""
        prepared = []
        for region, spans in examples:
            places = places_between_atoms(region)
            pairs, rows = self.candidates(region, places, 1, len(places))
            true = np.zeros((len(pairs), len(KINDS)))
            marked = {(places.index(a), places.index(b)): kind for kind, a, b in spans}
            for k, pair in enumerate(map(tuple, pairs.tolist())):
                if pair in marked:
                    true[k, marked[pair]] = 1
            prepared.append((len(places), pairs, rows, true))
        for _ in range(rounds):
            slope = -0.001 * self.weights * len(prepared)
            for size, pairs, rows, true in prepared:
                slope += rows.T @ (true - self._chances(size, pairs, rows @ self.weights))
            self.weights += rate * slope / np.sqrt(len(prepared))
        return self

    @staticmethod
    def _chances(size: int, pairs: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """How likely each span is part of the cut, by a forward and a backward pass."""
        total = np.logaddexp.reduce(scores, axis=1)
        before, after = np.full(size, -np.inf), np.full(size, -np.inf)
        before[0] = after[-1] = 0.0
        for end in range(1, size):
            own = pairs[:, 1] == end
            before[end] = np.logaddexp.reduce([before[end - 1], *(before[pairs[own, 0]] + total[own])])
        for start in range(size - 2, -1, -1):
            own = pairs[:, 0] == start
            after[start] = np.logaddexp.reduce([after[start + 1], *(after[pairs[own, 1]] + total[own])])
        return np.exp(scores + (before[pairs[:, 0]] + after[pairs[:, 1]] - before[-1])[:, None])


def made_up_examples(count: int = 400, seed: int = 11) -> list[tuple[str, list[tuple[int, int, int]]]]:
    """Regions with invented personal data and with numbers that are none."""
    pick = random.Random(seed)

    def number(size: int) -> str:
        return "".join(pick.choice("0123456789") for _ in range(size))

    def card() -> str:
        head = number(15)
        return next(head + d for d in "0123456789" if passes_luhn(head + d))

    def spaced(digits: str, sizes: tuple[int, ...], mark: str) -> str:
        cuts = np.cumsum([0, *sizes]).tolist()
        return mark.join(digits[a:b] for a, b in zip(cuts, cuts[1:], strict=False))

    def word() -> str:
        return "".join(pick.choice("abcdefghijklmnoprstuvw") for _ in range(pick.randint(2, 8)))

    forms = [
        (0, lambda: f"{word()}.{number(2)}@{word()}{number(1)}.{word()}.com"),
        (0, lambda: f"{word()}@{word()}.org"),
        (1, lambda: ".".join(str(pick.randint(1, 255)) for _ in range(4))),
        (2, card), (2, lambda: spaced(card(), (4, 4, 4, 4), pick.choice(" -."))),
        (3, lambda: f"+{number(1)} ({number(3)}) {number(3)}-{number(4)}"),
        (3, lambda: f"({number(3)}) {number(3)}-{number(4)}"),
        (3, lambda: spaced("0" + number(9), (2, 2, 2, 2, 2), pick.choice(" .-"))),
        (3, lambda: f"+{number(2)} {number(3)} {number(6)}"),
        (None, lambda: f"{number(4)}-0{pick.randint(1, 9)}-{pick.randint(10, 28)}"),
        (None, lambda: f"{pick.randint(10, 28)}.0{pick.randint(1, 9)}.{number(4)}"),
        (None, lambda: number(pick.randint(1, 7))), (None, lambda: number(pick.randint(20, 30))),
        (None, lambda: f"{number(1)}.{number(2)}.{number(1)}"), (None, lambda: f"{number(2)}.{number(2)}"),
        (None, lambda: f"{word()}{number(3)}{word()}{number(4)}{word()}"),
        (None, lambda: f"{number(2)}:{number(2)}"), (None, lambda: f"{word()}={number(3)}{word()}{number(6)}"),
        (None, lambda: next(x for x in iter(lambda: number(16), None) if not passes_luhn(x))),
        (None, lambda: f"{pick.randint(256, 999)}.{number(2)}.{number(3)}.{number(2)}"),
    ]
    examples = []
    for _ in range(count):
        region, spans = "", []
        for kind, form in pick.choices(forms, k=pick.randint(1, 2)):
            region += " " * bool(region)
            body = form()
            if kind is not None:
                spans.append((kind, len(region), len(region) + len(body)))
            region += body + pick.choice(("", "", "", ",", "."))
        examples.append((region, spans))
    return examples


def find_personal_data(text: str | None, model: SpanModel) -> list[dict]:
    """Spans sorted by kind and start; those of known forms are always listed,
    those of the model where they touch none."""
    if not text:
        return []
    known = known_spans(text)
    spans = [(*s, True) for s in known]
    begins = sorted((start, end) for _, start, end in known)
    # How far the known forms reach that begin no later than each one.
    reach = [0, *accumulate((end for _, end in begins), max)]
    for region in REGION.finditer(text):
        for kind, start, end in model.find(region[0]):
            start, end = start + region.start(), end + region.start()
            if reach[bisect_left(begins, (end, 0))] <= start:
                spans.append((kind, start, end, False))
    return [{"kind": KINDS[k], "start": a, "end": b, "known": own} for k, a, b, own in sorted(spans)]


def personal_data(text: Column, model: SpanModel | None = None) -> Column:
    """An array of kind, start, end and known for a text column.

    Positions count code points, the end is exclusive. NULL and empty texts
    give an empty array."""
    fitted = model or SpanModel().fit(made_up_examples())
    return F.pandas_udf(lambda texts: pd.Series([find_personal_data(t, fitted) for t in texts]), SPANS)(text)
