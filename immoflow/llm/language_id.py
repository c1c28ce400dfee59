"""Languages of a text, word by word.

Each word gets a score per language from its letter groups. The script of a
word narrows the languages that may claim it. Viterbi decoding with a penalty
for each switch then finds the most likely sequence of languages, so mixed text
falls into spans.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from immoflow.llm.labelled_sample import labelled_sample
from immoflow.llm.sequences import side_by_side
from immoflow.llm.task_memory import give_back

UNKNOWN = "und"
SWITCH_PENALTY = 12.0
ROWS_PER_LANGUAGE = 250
MIN_COUNT = 2
FOREIGN_SCRIPT = -30.0
# Bounds on what a task holds at a time.
WORDS_AT_ONCE = 1 << 14
CHARS_AT_ONCE = 1 << 22
WORD = re.compile(r"[^\W\d_]+")
RESULT = "lang string, score double, spans array<struct<lang:string,first_word:int,last_word:int>>"

# Code point ranges of scripts; letters outside all of them form one more script.
SCRIPTS = (
    ("latin", 0x0041, 0x024F), ("latin", 0x1E00, 0x1EFF), ("greek", 0x0370, 0x03FF),
    ("cyrillic", 0x0400, 0x052F), ("armenian", 0x0530, 0x058F), ("hebrew", 0x0590, 0x05FF),
    ("arabic", 0x0600, 0x077F), ("devanagari", 0x0900, 0x097F), ("bengali", 0x0980, 0x09FF),
    ("tamil", 0x0B80, 0x0BFF), ("thai", 0x0E00, 0x0E7F), ("georgian", 0x10A0, 0x10FF),
    ("hangul", 0xAC00, 0xD7AF), ("kana", 0x3040, 0x30FF), ("han", 0x4E00, 0x9FFF),
)


def script_of(letter: str) -> str:
    code = ord(letter)
    return next((name for name, low, high in SCRIPTS if low <= code <= high), "other")


def words_in(text: str) -> list[str]:
    """The lower-case words of a text. Number signs such as ½ or Ⅷ are no letters,
    though regular expressions take them for some."""
    return [word for word in WORD.findall(text.lower()) if word.isalpha() or any(map(str.isalpha, word))]


def letter_groups(word: str) -> list[str]:
    """Every three neighbouring letters of a word with its ends marked, and the word."""
    marked = f"^{word}$"
    return [marked, *(marked[i:i + 3] for i in range(len(marked) - 2))]


@dataclass
class LanguageModel:
    """Log probabilities of letter groups by language; the last row is for unseen ones."""

    languages: list[str]
    groups: dict[str, int]
    scores: np.ndarray
    scripts: dict[str, np.ndarray]

    def score_words(self, words: list[str]) -> np.ndarray:
        """A score for each word and language."""
        parts = [self._score_some(words[i:i + WORDS_AT_ONCE]) for i in range(0, len(words), WORDS_AT_ONCE)]
        return np.concatenate([np.zeros((0, len(self.languages)), np.float32), *parts])

    def _score_some(self, words: list[str]) -> np.ndarray:
        groups = [letter_groups(w) for w in words]
        starts = np.cumsum([0, *map(len, groups[:-1])])
        unseen = len(self.groups)
        rows = [self.groups.get(g, unseen) for g in chain.from_iterable(groups)]
        scores = np.add.reduceat(self.scores[rows], starts, axis=0)
        # A script that the model never saw leaves every language possible.
        anywhere = np.zeros(len(self.languages), np.float32)
        return scores + np.stack([self.scripts.get(script_of(w[0]), anywhere) for w in words])


def count_groups(samples: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How often letter groups, and words of each script, occur in texts of each label."""
    for sample in samples:
        counts: Counter = Counter()
        for text, lang in zip(sample["text"], sample["label"], strict=True):
            for word, n in Counter(words_in(text or "")).items():
                counts[lang, True, script_of(word[0])] += n
                for group in letter_groups(word):
                    counts[lang, False, group] += n
            counts[lang, True, ""] += 0  # a language stays known if its texts have no words
        yield pd.DataFrame([(*key, n) for key, n in counts.items()], columns=["label", "is_script", "name", "n"])


def fit(sample: pd.DataFrame) -> LanguageModel:
    """Learn from a sample with columns text and label."""
    return from_counts(pd.concat(count_groups([sample])))


def from_counts(counted: pd.DataFrame) -> LanguageModel:
    """The model of what ``count_groups`` found, each label and name once."""
    counts: dict[str, Counter] = {}
    scripts: dict[str, Counter] = {}
    for lang, is_script, name, n in counted.itertuples(index=False):
        own = counts.setdefault(lang, Counter()), scripts.setdefault(lang, Counter())
        if name:
            own[is_script][name] += n
    languages = sorted(counts)
    total = sum(counts.values(), Counter())
    groups = {g: i for i, g in enumerate(sorted(g for g, n in total.items() if n >= MIN_COUNT))}
    table = np.full((len(groups) + 1, max(1, len(languages))), 0.5)
    for column, lang in enumerate(languages):
        for group, n in counts[lang].items():
            if (row := groups.get(group)) is not None:
                table[row, column] += n
    scores = np.log(table / table.sum(axis=0)).astype(np.float32)
    scores[-1] = scores[-1].mean()
    allowed = {}
    for script in {s for used in scripts.values() for s in used}:
        share = np.array([scripts[x][script] / max(1, scripts[x].total()) for x in languages])
        allowed[script] = np.where(share >= 0.01, 0.0, FOREIGN_SCRIPT).astype(np.float32)
    return LanguageModel(languages, groups, scores, allowed)


def decode(scores: np.ndarray, words: np.ndarray, lengths: np.ndarray,
           penalty: float = SWITCH_PENALTY) -> np.ndarray:
    """The most likely language of each word; a switch costs ``penalty``.

    ``words`` numbers rows of ``scores``, text after text; ``lengths`` says how
    many words each text has."""
    count = scores.shape[1]
    order, steps = side_by_side(lengths)
    state = np.zeros((len(order), count), np.float32)
    came_from = np.empty((len(words), count), np.uint8 if count < 256 else np.int32)
    itself = np.arange(count)
    places = []
    for at in steps:
        now = state[:len(at)]
        best = now.argmax(axis=1)
        change = now[np.arange(len(at)), best][:, None] - penalty
        came_from[at] = np.where(change > now, best[:, None], itself)
        state[:len(at)] = np.maximum(now, change) + scores[words[at]]
        places.append(at)
    chosen = np.zeros(len(words), came_from.dtype)
    following = state.argmax(axis=1)
    for at in reversed(places):
        chosen[at] = following[:len(at)]
        following[:len(at)] = came_from[at, following[:len(at)]]
    return chosen


def identify(texts: pd.Series, model: LanguageModel) -> pd.DataFrame:
    """lang, score and spans of each text; see ``with_language``."""
    numbers: dict[str, int] = {}
    found, lengths = [], []
    for text in texts:
        words = words_in(text) if text else []
        found.append(np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int32, len(words)))
        lengths.append(len(words))
    words, sizes = np.concatenate([*found, np.empty(0, np.int32)]), np.array(lengths, np.int64)
    if not model.languages:
        sizes[:] = 0
    chosen = decode(model.score_words(list(numbers)), words, sizes) if sizes.any() else words
    letters = np.array([len(w) for w in numbers] or [0])[words] if len(words) else words
    rows, end = [], 0
    for length in sizes.tolist():
        begin, end = end, end + length
        if not length:
            rows.append((UNKNOWN, 0.0, []))
            continue
        own = chosen[begin:end]
        share = np.bincount(own, weights=letters[begin:end])
        best = int(share.argmax())
        cuts = [0, *(np.flatnonzero(own[1:] != own[:-1]) + 1).tolist(), length]
        spans = [{"lang": model.languages[own[a]], "first_word": a, "last_word": b - 1}
                 for a, b in zip(cuts, cuts[1:], strict=False)]
        rows.append((model.languages[best], float(share[best] / share.sum()), spans))
    return pd.DataFrame(rows, columns=["lang", "score", "spans"])


def learn(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
          rows_per_language: int = ROWS_PER_LANGUAGE) -> LanguageModel:
    """Fit on at most ``rows_per_language`` documents of each known language. Their
    texts are counted where they are; only the counts come to the driver."""
    labels = docs.select(F.col(id_col).alias("doc_id"), F.col(lang_col).alias("label"))
    counted = labelled_sample(docs, labels, rows_per_language, id_col, text_col).select("text", "label").mapInPandas(
        count_groups, "label string, is_script boolean, name string, n long")
    return from_counts(counted.groupBy("label", "is_script", "name").agg(F.sum("n").alias("n")).toPandas())


def language(text: Column, model: LanguageModel) -> Column:
    """A struct of lang, score and spans for a text column.

    ``lang`` is the language with the most letters, ``score`` its share of them
    and ``spans`` the stretches of words in one language. A text without
    letters (NULL, empty, only numbers) is ``und`` with score 0, as is every text
    if no labelled document was there to learn from.
    """

    def in_turns(texts: pd.Series) -> pd.DataFrame:
        turn = texts.str.len().fillna(0).cumsum() // CHARS_AT_ONCE
        parts = [identify(part, model) for _, part in texts.groupby(turn.to_numpy())]
        give_back()
        return pd.concat(parts, ignore_index=True) if parts else identify(texts, model)

    return F.pandas_udf(in_turns, RESULT)(text)
