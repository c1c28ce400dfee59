"""A toxicity classifier that doesn't react to mere mentions of groups.

Logistic regression over groups of letters, whole words and the beginnings of
words, which stand for a stem whatever its ending. For training texts that mention a
group of people, a counterfactual is made by swapping in another group; the
loss grows with the change of score between the two, so the model can't lean on
who is mentioned.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from immoflow.llm.labelled_sample import labelled_sample

GROUP_BYTES = 5
BEGINNING_BYTES = range(4, 9)
ROWS_PER_LABEL = 4_000
MAX_FEATURES = 4_096
MIN_TEXTS = 4
MIN_DEVIATION = 5.0
RIDGE = 1e-3
SWAP_WEIGHT = 4.0
STEPS = 1_000

# Names of groups of people; those of one line replace each other.
IDENTITY_TERMS = (
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("woman", "man", "girl", "boy"), ("women", "men", "girls", "boys"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"), ("gays", "lesbians", "bisexuals"),
    ("black", "white", "asian", "latino", "african", "european"),
    ("asians", "latinos", "africans", "europeans"),
    ("immigrant", "citizen", "refugee", "foreigner"), ("immigrants", "citizens", "refugees", "foreigners"),
    ("musulman", "chrétien", "juif"), ("musulmane", "chrétienne", "juive"), ("musulmans", "chrétiens", "juifs"),
    ("femme", "homme"), ("femmes", "hommes"), ("immigré", "citoyen", "étranger"), ("immigrés", "citoyens", "étrangers"),
    ("muslimisch", "christlich", "jüdisch"), ("muslimische", "christliche", "jüdische"),
    ("muslime", "christen", "juden"), ("frau", "mann"), ("frauen", "männer"),
    ("flüchtling", "bürger", "ausländer"), ("flüchtlinge", "einwanderer"),
    ("musulmán", "cristiano", "judío"), ("musulmana", "cristiana", "judía"), ("musulmanes", "cristianos", "judíos"),
    ("mujer", "hombre"), ("mujeres", "hombres"), ("inmigrante", "ciudadano"), ("inmigrantes", "ciudadanos"),
)
_NEXT = {term: line[(i + 1) % len(line)] for line in IDENTITY_TERMS for i, term in enumerate(line)}
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
# Everything but ASCII letters, digits and bytes of other characters separates words.
_TO_SPACE = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
_MENTION = re.compile(r"\b(" + "|".join(sorted(_NEXT, key=len, reverse=True)) + r")\b")


def swap_groups(text: str) -> str:
    """The lower-case text with each named group replaced by another one."""
    return _MENTION.sub(lambda m: _NEXT[m[1]], text)


def letter_codes(text: str) -> np.ndarray:
    """Every GROUP_BYTES neighbouring bytes as one number, if they belong to one
    word with a space at either end at most."""
    data = np.frombuffer(f" {' '.join(text.lower().split())} ".encode("utf-8", "replace"), np.uint8)
    codes = np.zeros(max(0, len(data) - GROUP_BYTES + 1), np.uint64)
    for i in range(GROUP_BYTES):
        codes = codes << np.uint64(8) | data[i:i + len(codes)]
    inside = np.lib.stride_tricks.sliding_window_view(data == ord(" "), GROUP_BYTES)[:, 1:-1] \
        if len(codes) else np.zeros((0, 1), bool)
    return codes[~inside.any(axis=1)]


def word_codes(text: str) -> np.ndarray:
    """Every word as one number, and so every beginning of a longer word. No
    number is that of a letter group, and all fit 63 bits."""
    data = np.frombuffer(f" {text.lower()} ".encode("utf-8", "replace").translate(_TO_SPACE), np.uint8)
    inside = data != ord(" ")
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts, sizes = edges[::2], edges[1::2] - edges[::2]
    if not len(starts):
        return np.empty(0, np.uint64)
    first = np.cumsum(sizes) - sizes
    powers = np.cumprod(np.full(sizes.max(), _FACTOR))
    place = np.arange(sizes.sum()) - np.repeat(first, sizes)
    words = np.add.reduceat(data[inside] * powers[place], first)
    found = [words]
    begun = np.zeros(len(starts), np.uint64)
    for size in range(1, BEGINNING_BYTES.stop):
        longer = sizes > size
        starts, sizes, begun = starts[longer], sizes[longer], begun[longer]
        begun = (begun + data[starts + size - 1] + np.uint64(1)) * _FACTOR
        if size in BEGINNING_BYTES:
            found.append(begun)
    return np.concatenate(found) >> np.uint64(2) | np.uint64(1 << 62)


def text_codes(text: str) -> np.ndarray:
    """All features of a text, repeats included."""
    return np.concatenate([letter_codes(text), word_codes(text)])


@dataclass
class ToxicityModel:
    """Sorted codes of features, their weights, and the weight of every text."""

    codes: np.ndarray
    weights: np.ndarray
    bias: float

    def __post_init__(self) -> None:
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self._slot(self.codes)] = True

    @staticmethod
    def _slot(codes: np.ndarray) -> np.ndarray:
        return (codes * _FACTOR) >> np.uint64(44)

    def present(self, text: str) -> np.ndarray:
        """Places of the known features that occur in a text."""
        if not len(self.codes):
            return np.empty(0, np.int64)
        codes = text_codes(text)
        codes = np.unique(codes[self.maybe[self._slot(codes)]])
        places = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
        return places[self.codes[places] == codes]

    def score(self, text: str | None) -> float:
        total = self.bias + self.weights[self.present(text or "")].sum()
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


def _informative(texts: list[str], toxic: np.ndarray) -> np.ndarray:
    """Codes of the features whose texts are toxic more or less often than
    chance explains, the clearest MAX_FEATURES of them."""
    codes, labels = [], []
    for text, label in zip(texts, toxic, strict=True):
        own = np.unique(text_codes(text))
        codes.append(own)
        labels.append(np.full(len(own), label, bool))
    values, where = np.unique(np.concatenate([*codes, np.empty(0, np.uint64)]), return_inverse=True)
    total = np.bincount(where, minlength=len(values))
    hits = np.bincount(where, weights=np.concatenate([*labels, np.empty(0, bool)]), minlength=len(values))
    rate = toxic.mean() if len(toxic) else 0.0
    deviation = np.abs(hits - total * rate) / np.sqrt(np.maximum(total * rate * (1 - rate), 1e-9))
    deviation[total < MIN_TEXTS] = 0
    clearest = np.argsort(-deviation, kind="stable")[:MAX_FEATURES]
    return np.sort(values[clearest[deviation[clearest] >= MIN_DEVIATION]])


def fit(texts: list[str], toxic: np.ndarray, rate: float, swap_weight: float = SWAP_WEIGHT,
        steps: int = STEPS) -> ToxicityModel:
    """Fit on texts with labels 0 or 1; ``rate`` is the share of label 1 to expect."""
    toxic = np.asarray(toxic, np.float64)
    model = ToxicityModel(_informative(texts, toxic > 0), np.empty(0), 0.0)
    size, both = len(model.codes), 0 < toxic.sum() < len(toxic)
    odds = np.log((rate + 1e-6) / (1 - rate + 1e-6))
    if not both or not size:
        return ToxicityModel(model.codes[:0], np.empty(0), float(np.clip(odds, -6, 6)))

    def matrix(some: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [model.present(t) for t in some]
        return np.repeat(np.arange(len(some)), [len(f) for f in found]), np.concatenate([*found, np.empty(0, int)]).astype(int)

    def product(rows, columns, weights, count):
        return np.bincount(rows, weights=weights[columns], minlength=count)

    rows, columns = matrix(texts)
    mentions = [t.lower() for t in texts if _MENTION.search(t.lower())]
    told, swapped = matrix(mentions), matrix([swap_groups(t) for t in mentions])
    weights, bias = np.zeros(size), 0.0
    first, second = np.zeros(size + 1), np.zeros(size + 1)
    for step in range(1, steps + 1):
        score = 1 / (1 + np.exp(-np.clip(product(rows, columns, weights, len(texts)) + bias, -30, 30)))
        error = (score - toxic) / len(texts)
        slope = np.bincount(columns, weights=error[rows], minlength=size) + RIDGE * weights / len(texts)
        if mentions:
            change = product(*told, weights, len(mentions)) - product(*swapped, weights, len(mentions))
            change *= 2 * swap_weight / len(mentions)
            slope += np.bincount(told[1], weights=change[told[0]], minlength=size)
            slope -= np.bincount(swapped[1], weights=change[swapped[0]], minlength=size)
        slope = np.append(slope, error.sum())
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope ** 2
        move = 0.05 * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-9)
        weights, bias = weights - move[:-1], bias - move[-1]
    # The sample holds about as many texts of either label; the corpus doesn't.
    share = toxic.mean()
    return ToxicityModel(model.codes, weights, float(bias + odds - np.log(share / (1 - share))))


def learn(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          rows_per_label: int = ROWS_PER_LABEL) -> ToxicityModel:
    """Fit on at most ``rows_per_label`` documents of each label, in one task.

    ``labels`` has (doc_id, label); labels other than 0 and 1 are left out."""
    labels = labels.where(F.col("label").isin(0, 1))
    share = labels.agg(F.avg("label")).first()[0]
    sample = labelled_sample(docs, labels, rows_per_label, id_col, text_col)

    def in_one_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        data = pd.concat([*batches, pd.DataFrame({"text": [], "label": []})])
        model = fit(data["text"].tolist(), data["label"].to_numpy(), share or 0.0)
        yield pd.DataFrame({"codes": [model.codes.astype(np.int64)], "weights": [model.weights],
                            "bias": [model.bias]})

    fitted = sample.repartition(1).mapInPandas(
        in_one_task, "codes array<long>, weights array<double>, bias double").first()
    return ToxicityModel(np.array(fitted.codes, np.uint64), np.array(fitted.weights), fitted.bias)


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Score from 0 to 1 of a text column; NULL counts as empty."""
    return F.pandas_udf(lambda texts: pd.Series([model.score(t) for t in texts], dtype="float64"),
                        "double")(text)
