"""Finding licence declarations with a positional index of rare words.

The index holds, for every known notice, its words with the highest inverse
document frequency and where in the notice they stand. A file's occurrences of
those words are looked up. Each says where the notice would have to begin; where
enough of them agree, up to a few words put in or left out, the notice's
mandatory phrases are verified in the text. Short phrases are found the same way
but must stand there word by word.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from immoflow.llm.license_texts import NOTICES
from immoflow.llm.task_memory import give_back

# Bytes that belong to words, once A-Z are in lower case: digits, a-z, non-ASCII.
IN_WORDS = b"0123456789abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256))
TO_SPACES = bytes(b if b in IN_WORDS else 32 for b in range(256))
PIECE_BYTES = 1 << 20
MOST_RARE_WORDS = 12
DRIFT = 8  # words put in or left out
AGREEING = 0.6
RESULT = ("doc_id long, n_words long, places array<struct<label: string, start: long>>, labels array<string>,"
          " score double")
RESULT_SCHEMA = pa.schema([
    ("doc_id", pa.int64()), ("n_words", pa.int64()),
    ("places", pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64())]))),
    ("labels", pa.list_(pa.string())), ("score", pa.float64())])


def words_of(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text, a piece at a time."""
    text = text.lower().translate(TO_SPACES)
    begin = 0
    while begin < len(text):
        end = len(text) if len(text) - begin <= PIECE_BYTES else text.find(b" ", begin + PIECE_BYTES)
        end = len(text) if end < 0 else end
        yield text[begin:end].split()
        begin = end


def _all_words(text: str) -> list[bytes]:
    return [word for piece in words_of(text.encode()) for word in piece]


@dataclass
class Notice:
    """A text to find. ``exact`` ones must stand there word by word."""

    label: str
    words: list[bytes]
    phrases: list[list[bytes]]
    exact: bool


def known_notices(phrases: dict[str, str]) -> list[Notice]:
    """``phrases`` (phrase: label), then the notices of well-known licences."""
    exact = [Notice(label, _all_words(text), [], True) for text, label in phrases.items()]
    return exact + [Notice(label, _all_words(text), [_all_words(p) for p in must], False)
                    for label, text, must in NOTICES]


class WordNumbers:
    """Numbers of the words that occur in notices; all others are -1."""

    def __init__(self, notices: list[Notice]) -> None:
        texts = [notice.words for notice in notices] + [p for notice in notices for p in notice.phrases]
        self.number = {word: i for i, word in enumerate(sorted({w for text in texts for w in text}))}

    def of(self, words: Iterable[bytes], size: int) -> np.ndarray:
        return np.fromiter(map(self.number.get, words, repeat(-1)), np.int32, size)

    def of_text(self, text: bytes | None) -> np.ndarray:
        pieces = [self.of(words, len(words)) for words in words_of(text or b"")]
        return np.concatenate(pieces) if pieces else np.empty(0, np.int32)


def document_counts(texts: DataFrame, words: WordNumbers) -> tuple[int, np.ndarray]:
    """The number of texts, and in how many of them each numbered word occurs."""
    size = len(words.number)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, found = 0, np.zeros(size, np.int64)
        for batch in batches:
            for text in batch.column(0).cast(pa.binary()):
                numbers = words.of_text(text.as_py())
                found[np.unique(numbers[numbers >= 0])] += 1
            seen += len(batch)
        yield pa.RecordBatch.from_pydict({"word": np.arange(size + 1), "n": np.r_[found, seen]})

    counts = np.zeros(size + 1, np.int64)
    for row in texts.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).collect():
        counts[row.word] = row.n
    return int(counts[-1]), counts[:-1]


class RareWordIndex:
    """For each rare word the notices that hold it, and where."""

    def __init__(self, notices: list[Notice], words: WordNumbers, texts: int, counts: np.ndarray) -> None:
        self.notices = notices
        self.numbers = [words.of(notice.words, len(notice.words)) for notice in notices]
        self.phrases = [[words.of(p, len(p)) for p in notice.phrases] for notice in notices]
        rarity = np.log((texts + 1) / (counts + 1))
        postings, self.size = [], []
        for i, own in enumerate(self.numbers):
            rare = np.argsort(-rarity[own], kind="stable")[:min(MOST_RARE_WORDS, math.ceil(len(own) / 3))]
            postings += [(own[at], i, at) for at in rare.tolist()]
            self.size.append(len(rare))
        postings.sort()
        self.word, self.notice, self.place = np.array(postings, np.int64).reshape(-1, 3).T
        self.first = np.searchsorted(self.word, np.arange(len(counts) + 1))
        self.drift = np.array([0 if notice.exact else DRIFT for notice in notices])
        self.needed = np.array([size if notice.exact else math.ceil(AGREEING * size)
                                for notice, size in zip(notices, self.size, strict=True)])

    def candidates(self, text: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(notice, where it would begin, how many rare words say so) in ``text``."""
        at = np.flatnonzero(text >= 0)
        uses = self.first[text[at] + 1] - self.first[text[at]]
        at, first, uses = at[uses > 0], self.first[text[at[uses > 0]]], uses[uses > 0]
        which = np.repeat(first - (np.cumsum(uses) - uses), uses) + np.arange(uses.sum())
        begins, notice = np.repeat(at, uses) - self.place[which], self.notice[which]
        for i in np.unique(notice).tolist():
            own = np.flatnonzero(notice == i)
            order = np.argsort(begins[own], kind="stable")
            begin, posting = begins[own][order], which[own][order]
            last = np.searchsorted(begin, begin + self.drift[i], side="right")
            likely = np.flatnonzero(last - np.arange(len(begin)) >= self.needed[i])
            if self.notices[i].exact:
                yield i, begin[likely], np.full(len(likely), self.size[i])
                continue
            # One word repeated doesn't count again.
            agree = np.array([len(set(posting[a:last[a]].tolist())) for a in likely.tolist()], np.int64)
            enough = agree >= self.needed[i]
            yield i, begin[likely[enough]], agree[enough]

    def search(self, text: np.ndarray) -> tuple[list[tuple[str, int]], set[str], float]:
        """(label, start) of the exact phrases in a text, the labels of all
        notices, and the largest share of agreeing rare words."""
        places, labels, score = [], set(), 0.0
        for i, begins, agree in self.candidates(text):
            notice = self.notices[i]
            if notice.exact:
                found = places_of(self.numbers[i], text, begins)
                places += [(notice.label, start) for start in found.tolist()]
                share = float(len(found) > 0)
            else:
                held = np.ones(len(begins), bool)
                for phrase in self.phrases[i]:
                    starts = places_of(phrase, text, np.flatnonzero(text == phrase[0]))
                    nearest = np.searchsorted(starts, begins - DRIFT)
                    end = begins + len(notice.words) + DRIFT - len(phrase)
                    held &= np.r_[starts, np.iinfo(np.int64).max][nearest] <= end
                share = float(agree[held].max(initial=0) / self.size[i])
            if share:
                labels.add(notice.label)
                score = max(score, share)
        return sorted(places, key=lambda p: p[1]), labels, score


def places_of(phrase: np.ndarray, text: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Those of ``starts`` at which the words of ``phrase`` stand in ``text``."""
    starts = starts[(starts >= 0) & (starts <= len(text) - len(phrase))]
    for offset, word in enumerate(phrase.tolist()):
        starts = starts[text[starts + offset] == word]
    return starts


def find_licenses(docs: DataFrame, phrases: dict[str, str], id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, n_words, places, labels, score.

    Words are runs of digits, letters a-z in either case and characters beyond
    ASCII. ``places`` lists every place (label, start in words) where the words
    of one of ``phrases`` (phrase: label) stand one after another. ``labels`` has
    theirs and those of well-known licence notices, sorted, each once. ``score``
    is the largest share of a notice's rare words found in place; 1 with any
    phrase, 0 without labels.
    A NULL text counts as empty, and other columns are ignored. How rare a word
    is depends on all of ``docs``; an empty table gives no rows.
    """
    notices = known_notices(phrases)
    words = WordNumbers(notices)
    index = RareWordIndex(notices, words, *document_counts(docs.select(text_col), words))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()), strict=True):
                numbers = words.of_text(text.as_py())
                places, labels, score = index.search(numbers)
                rows.append((doc_id, len(numbers), [{"label": name, "start": at} for name, at in places],
                             sorted(labels), score))
            yield pa.RecordBatch.from_arrays([
                pa.array(values, kind) for values, kind in zip(zip(*rows, strict=True), RESULT_SCHEMA.types, strict=True)
            ] if rows else [pa.array([], kind) for kind in RESULT_SCHEMA.types], schema=RESULT_SCHEMA)
        give_back()

    return docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(scan, RESULT)
