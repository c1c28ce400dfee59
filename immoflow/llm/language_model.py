"""A small recurrent language model that scores whole documents.

A gated recurrent unit reads a document word by word. Its output softmax is
factored by class: first the class of the next word, then the word among those
of its class. Frequent words, whose number grows with the vocabulary, share
classes of equal size. All other words fall
into classes by their last byte, and within those their share is counted over
the whole corpus, so every word has a probability. Training uses truncated
backpropagation through time on all documents to learn from, and each step changes
only the words and classes that it touched. In each round every task goes through
another part of its documents, and the weights are averaged. Before the first round
words have the chances that their counts give. In scoring, the state is carried from
window to window to the end of each document.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from immoflow.llm.sequences import side_by_side
from immoflow.llm.word_blocks import block_words, unpack, write_blocks
from immoflow.session import run_folder
from immoflow.sources.scratch import materialize

END = b"\n"  # white space, so never a word
CLASS_WORDS = 32
LEAST_FREQUENT_WORDS = 1_024
FREQUENT_WORDS_A_ROOT = 4  # frequent words by the square root of the distinct ones
ENDINGS = 31
HIDDEN, EMBEDDED = 16, 12
# States lie within 1, so no exponential of a logit leaves the range of a float.
MOST_WEIGHT, MOST_BIAS = 4.0, 20.0
WEIGHTS_A_ROW = 1 << 14
LANES, STEPS, TURNS, ROUNDS, RATE = 512, 16, 128, 2, 0.01
WINDOW_WORDS = 1 << 14
CACHED_WORDS = 1 << 10  # whose chances of all classes fit a core's cache
RESULT = ("doc_id long, marked boolean, n_tokens long, n_known long, base_score double, score double")


def words_of(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Words between ASCII white space, A-Z in lower case, then the end mark, of
    one text after another, and how many each text has."""
    texts = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    # White space at the end leaves an empty piece behind it, as an empty text does.
    words = pc.ascii_split_whitespace(pc.if_else(pc.equal(texts, ""), texts, pc.binary_join_element_wise(texts, " ", "")))
    found = words.flatten().dictionary_encode()
    listed = pc.if_else(pc.equal(found.dictionary, ""), END.decode(), found.dictionary)
    return pa.DictionaryArray.from_arrays(found.indices, listed), pc.list_value_length(words).to_numpy()


@dataclass
class Vocabulary:
    """Frequent words by number and how often each was seen; (words, distinct
    words) seen for each ending."""

    frequent: dict[bytes, int]
    seen: np.ndarray
    endings: np.ndarray

    @property
    def class_words(self) -> int:
        """Words a class: about as many as there are classes, once there are many."""
        return max(CLASS_WORDS, math.isqrt(len(self.frequent)))

    @property
    def classes(self) -> int:
        return -(-len(self.frequent) // self.class_words)

    def number(self, words: pa.Array) -> np.ndarray:
        """Frequent words keep their number; others get one per ending after those."""
        numbers = np.fromiter(self.frequent.values(), np.int32, len(self.frequent))
        found = pc.index_in(words, pa.array(self.frequent, words.type))
        last = np.frombuffer(pc.binary_slice(words, -1).buffers()[2], np.uint8, len(words))
        result = self.classes * self.class_words + (last % ENDINGS).astype(np.int32)
        known = found.is_valid().to_numpy(zero_copy_only=False)
        result[known] = numbers[found.drop_null().to_numpy()]
        return result

    def share_of_ending(self, numbers: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Log probability of each word among those of its ending; 0 if frequent."""
        ending = numbers - self.classes * self.class_words
        total = self.endings[np.maximum(ending, 0)].sum(axis=1) + 1
        return np.where(ending >= 0, np.log((counts + 1) / total), 0.0)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    x = np.exp(-x)
    x += 1
    return np.reciprocal(x, out=x)


class RecurrentModel:
    """Weights of the recurrent unit and of the factored softmax.

    The last row of the softmax weights is added to every logit."""

    def __init__(self, vocabulary: Vocabulary, seed: int = 3) -> None:
        self.classes, self.class_words = vocabulary.classes, vocabulary.class_words
        draw = np.random.default_rng(seed)
        words, total = self.classes * self.class_words, self.classes + ENDINGS

        def weights(*shape: int) -> np.ndarray:
            return (draw.standard_normal(shape) / np.sqrt(shape[-2] + 1)).astype(np.float32)

        def by_count(counts: np.ndarray) -> np.ndarray:
            share = np.log(np.maximum(counts, 1e-9) / np.maximum(counts.max(axis=-1, keepdims=True), 1))
            return np.maximum(share, -MOST_BIAS)

        seen = np.zeros(words)
        seen[:len(vocabulary.seen)] = vocabulary.seen
        seen = seen.reshape(self.classes, self.class_words)
        self.p = {
            # The last row stands for the start of a document.
            "embed": weights(words + ENDINGS + 1, EMBEDDED) * np.float32(np.sqrt(words + ENDINGS)) * 0.3,
            "input": weights(EMBEDDED, 3 * HIDDEN), "state": weights(HIDDEN, 3 * HIDDEN),
            "bias": np.zeros(3 * HIDDEN, np.float32),
            "class": weights(HIDDEN + 1, total) * np.float32(0.1),
            "word": weights(self.classes, HIDDEN + 1, self.class_words) * np.float32(0.1),
        }
        self.p["class"][-1] = by_count(np.r_[seen.sum(axis=1), vocabulary.endings[:, 0]])
        self.p["word"][:, -1] = by_count(seen) if self.classes else 0

    def step(self, given: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, ...]:
        """The next state, and what backpropagation needs. ``given`` is the
        embedded word times the input weights.

        Both have a column for each sequence, so that gates are whole rows."""
        own = self.p["state"].T @ state
        gates = _sigmoid(given[:2 * HIDDEN] + own[:2 * HIDDEN])
        keep, reset = gates[:HIDDEN], gates[HIDDEN:]
        new = np.tanh(given[2 * HIDDEN:] + reset * own[2 * HIDDEN:])
        return new + keep * (state - new), keep, reset, new, own[2 * HIDDEN:]

    def log_chance(self, states: np.ndarray, words: np.ndarray,
                   slopes: dict | None = None) -> tuple[np.ndarray, np.ndarray | None]:
        """Log probability of each next word (of its class, if not frequent).

        With ``slopes``, puts the gradient of the negative sum there and returns
        the gradient by state."""
        first = self.classes * self.class_words
        group = np.where(words < first, words // self.class_words, words - first + self.classes)
        # Words of one class lie next to each other.
        if self.classes + ENDINGS <= 1 << 16:
            group = group.astype(np.uint16)  # sorted many times faster
        order = np.argsort(group, kind="stable")
        group, words = group[order], words[order]
        given = np.ones((len(words), HIDDEN + 1), states.dtype)
        given[:, :-1] = states[order]

        def choose(given: np.ndarray, weights: np.ndarray, target: np.ndarray) -> tuple[np.ndarray, ...]:
            logits = given @ weights
            rows = np.arange(len(target))
            result = logits[rows, target]
            np.exp(logits, out=logits)
            total = logits @ np.ones(logits.shape[1], logits.dtype)
            result -= np.log(total)
            if slopes is None:
                return result, None, None
            logits *= (1 / total)[:, None]
            logits[rows, target] -= 1
            return result, given.T @ logits, logits @ weights[:-1].T

        result, back, slope = np.empty(len(words), states.dtype), np.empty_like(states), 0
        for at in range(0, len(words), CACHED_WORDS):
            part = slice(at, at + CACHED_WORDS)
            result[part], own, below = choose(given[part], self.p["class"], group[part])
            if slopes is not None:
                slope += own
                back[part] = below
        bounds = np.searchsorted(group, np.arange(self.classes + 1, dtype=group.dtype))
        touched = np.flatnonzero(np.diff(bounds))
        by_class = []
        for number in touched.tolist():
            part = slice(bounds[number], bounds[number + 1])
            chance, own, below = choose(given[part], self.p["word"][number], words[part] - number * self.class_words)
            result[part] += chance
            if slopes is not None:
                by_class.append(own)
                back[part] += below
        in_order = np.empty_like(result)
        in_order[order] = result
        if slopes is None:
            return in_order, None
        slopes["class"] = (slice(None), slope)
        if by_class:
            slopes["word"] = (touched, np.stack(by_class))
        back[order] = back.copy()
        return in_order, back

    def window_slopes(self, before: np.ndarray, words: np.ndarray, first: np.ndarray,
                      state: np.ndarray) -> tuple[float, dict[str, tuple], np.ndarray]:
        """Loss, gradient and last state for a window of (steps, lanes) words.

        The gradient of each array is (rows, slopes): others are zero.

        ``before`` has the word before each one; ``first`` marks the words that
        begin a document, where the state starts anew."""
        p, slopes = self.p, {}
        embedded = p["embed"][before].transpose(0, 2, 1)
        given = p["input"].T @ embedded
        given += p["bias"][:, None]
        steps, lanes = before.shape
        state = state.T
        states, old, keep, reset, new, own = kept = np.empty((6, steps, HIDDEN, lanes), given.dtype)
        for t in range(steps):
            old[t] = np.where(first[t], np.float32(0), state)
            state, *kept[2:, t] = self.step(given[t], old[t])
            states[t] = state
        chances, back = self.log_chance(states.transpose(0, 2, 1).reshape(-1, HIDDEN), words.ravel(), slopes)
        back = np.ascontiguousarray(back.reshape(steps, lanes, HIDDEN).transpose(0, 2, 1))
        # How the new state follows the inputs of both gates and of the tanh.
        follow = np.empty((steps, 3, HIDDEN, lanes), given.dtype)
        follow[:, 0] = (old - new) * keep * (1 - keep)
        follow[:, 2] = (1 - keep) * (1 - new * new)
        follow[:, 1] = follow[:, 2] * own * reset * (1 - reset)
        through = follow.copy()
        through[:, 2] *= reset
        carried = np.zeros_like(state)
        for t in reversed(range(steps)):
            slope = back[t] + carried
            follow[t] *= slope
            through[t] *= slope
            carried = slope * keep[t] + p["state"] @ through[t].reshape(-1, lanes)
            carried[:, first[t]] = 0
        follow, through = (x.reshape(steps, -1, lanes) for x in (follow, through))
        slopes["state"] = (slice(None), (old @ through.transpose(0, 2, 1)).sum(axis=0))
        slopes["bias"] = (slice(None), follow.sum(axis=2).sum(axis=0))
        slopes["input"] = (slice(None), (embedded @ follow.transpose(0, 2, 1)).sum(axis=0))
        given_words = before.ravel()
        rows = np.flatnonzero(np.bincount(given_words))
        by_word = (p["input"] @ follow).transpose(1, 0, 2).reshape(EMBEDDED, -1)
        slopes["embed"] = (rows, np.stack([np.bincount(given_words, x)[rows] for x in by_word], axis=1).astype(given.dtype))
        state = state.T
        return -float(chances.sum()), slopes, state

    def train(self, parts: Iterable[tuple[np.ndarray, np.ndarray]], round_no: int = 0, rounds: int = 1) -> int:
        """Learn once from parts of the corpus by truncated backpropagation, and
        return the number of words.

        A part is (words, lengths): documents as word numbers, one after another."""
        moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.p.items()}
        seen = turn = 0
        for words, lengths in parts:
            if not len(words):
                continue
            seen += len(words)
            first = np.zeros(len(words), bool)
            first[np.cumsum(lengths) - lengths] = True
            before = np.where(first, len(self.p["embed"]) - 1, np.r_[0, words[:-1]])
            # Few words are taken in narrower windows, for enough steps to learn.
            lanes = min(LANES, -(-len(words) // (STEPS * TURNS)))
            steps = -(-len(words) // (lanes * STEPS)) * STEPS
            # The last lanes are filled up with words from the beginning.
            lane = [np.resize(x, lanes * steps).reshape(lanes, steps).T for x in (before, words, first)]
            state = np.zeros((lanes, HIDDEN), np.float32)
            for at in range(0, steps, STEPS):
                window = [np.ascontiguousarray(x[at:at + STEPS]) for x in lane]
                _, slopes, state = self.window_slopes(*window, state)
                turn += 1
                size = RATE * (1 - (round_no + at / steps) / rounds) * np.sqrt(1 - 0.99 ** turn) / (1 - 0.9 ** turn)
                for name, (rows, slope) in slopes.items():
                    slope /= lanes * STEPS
                    one, two = (moment[rows] for moment in moments[name])
                    one += 0.1 * (slope - one)
                    two += 0.01 * (slope ** 2 - two)
                    moments[name][0][rows], moments[name][1][rows] = one, two
                    self.p[name][rows] -= np.float32(size) * one / (np.sqrt(two) + np.float32(1e-7))
                    if name in ("class", "word"):
                        self._bound(name, rows)
        return seen

    def _bound(self, name: str, rows: slice | np.ndarray) -> None:
        weights = self.p[name][rows]
        np.clip(weights[..., :-1, :], -MOST_WEIGHT, MOST_WEIGHT, out=weights[..., :-1, :])
        np.clip(weights[..., -1, :], -MOST_BIAS, MOST_BIAS, out=weights[..., -1, :])
        self.p[name][rows] = weights

    def score(self, words: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Log probability of each document; ``words`` holds them one after another."""
        order, steps = side_by_side(lengths)
        given = self.p["embed"] @ self.p["input"] + self.p["bias"]
        state = np.zeros((HIDDEN, len(order)), np.float32)
        total = np.zeros(len(order))
        states, targets, size = [], [], 0

        def add_window() -> None:
            # Rows of each step are the first ones in ``order``.
            chances, _ = self.log_chance(np.concatenate(states), np.concatenate(targets))
            rows = np.concatenate([order[:len(t)] for t in targets])
            total[:] += np.bincount(rows, weights=chances, minlength=len(order))

        before = np.full(len(order), len(given) - 1)
        for at in steps:
            state = self.step(given[before[:len(at)]].T, state[:, :len(at)])[0]
            before = words[at]
            states.append(state.T)
            targets.append(before)
            size += len(at)
            if size >= WINDOW_WORDS:
                add_window()
                states, targets, size = [], [], 0
        if size:
            add_window()
        return total


def _block(rows: pa.RecordBatch | pa.Table, i: int, words: Vocabulary) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lengths of the documents of a block, the places of their words, and the
    numbers of its distinct words."""
    lengths = rows["lengths"][i].values.to_numpy()
    return lengths, unpack(rows["places"][i].as_py(), int(lengths.sum())), words.number(rows["words"][i].values)


def _marked_words(rows: pa.RecordBatch, i: int, words: Vocabulary, round_no: int,
                  rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """Word numbers and lengths of the documents of a block to learn from in a round."""
    lengths, places, numbers = _block(rows, i, words)
    marked = pc.fill_null(rows["marked"][i].values, False).to_numpy(zero_copy_only=False)
    marked = marked & (np.arange(len(marked)) % rounds == round_no)
    return numbers[places[np.repeat(marked, lengths)]], lengths[marked]


def train_on_blocks(blocks: DataFrame, words: Vocabulary, rounds: int = ROUNDS) -> tuple[RecurrentModel, int]:
    """The model after learning once from every marked document, in ``rounds``
    rounds, and from how many words it learned."""
    model, seen = RecurrentModel(words), 0
    for round_no in range(rounds):

        def learn(batches: Iterator[pa.RecordBatch], model=model, round_no=round_no) -> Iterator[pa.RecordBatch]:
            parts = (_marked_words(batch, i, words, round_no, rounds) for batch in batches for i in range(len(batch)))
            size = model.train(parts, round_no, rounds)
            for name, weights in model.p.items() if size else ():
                flat = weights.ravel().astype(np.float64) * size
                for at in range(0, len(flat), WEIGHTS_A_ROW):
                    yield pa.RecordBatch.from_pydict({
                        "name": [name], "at": [at], "size": [size], "weights": [flat[at:at + WEIGHTS_A_ROW]]})

        def add(rows: pd.DataFrame) -> pd.DataFrame:
            return pd.DataFrame({"name": rows["name"][:1], "at": rows["at"][:1], "size": [rows["size"].sum()],
                                 "weights": [np.sum(rows["weights"].tolist(), axis=0)]})

        kind = "name string, at long, size long, weights array<double>"
        learned = blocks.select("marked", "lengths", "places", "words").mapInArrow(learn, kind)
        model, size = RecurrentModel(words), 0
        for row in learned.groupBy("name", "at").applyInPandas(add, kind).collect():
            model.p[row.name].reshape(-1)[row.at:row.at + len(row.weights)] = np.array(row.weights) / row["size"]
            size = row["size"]
        seen += size
    return model, seen


def _score_block(model: RecurrentModel, words: Vocabulary, tokens: int, distinct: int):
    def score(blocks: pa.Table, counts: pa.Table) -> pa.Table:
        order = np.argsort(counts.column("place").to_numpy())
        total = counts.column("total").to_numpy()[order]
        parts = []
        for i in range(len(blocks)):
            lengths, places, numbers = _block(blocks, i, words)
            starts = np.cumsum(lengths) - lengths
            base = np.log10((total + 1) / (tokens + distinct + 1))
            rare = words.share_of_ending(numbers, total)
            chance = model.score(numbers[places], lengths) + np.add.reduceat(rare[places], starts)
            parts.append(pa.table({
                "doc_id": blocks["doc_ids"][i].values, "marked": blocks["marked"][i].values,
                "n_tokens": lengths, "n_known": np.add.reduceat((total > 0)[places].astype(np.int64), starts),
                "base_score": np.add.reduceat(base[places], starts), "score": chance / np.log(10),
            }))
        return pa.concat_tables(parts) if parts else pa.table({
            name: pa.array([], kind) for name, kind in (
                ("doc_id", pa.int64()), ("marked", pa.bool_()), ("n_tokens", pa.int64()),
                ("n_known", pa.int64()), ("base_score", pa.float64()), ("score", pa.float64()))})

    return score


def score_documents(docs: DataFrame, learn_from: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, learned_from, n_tokens, n_known,
    train_tokens, base_score, score.

    ``learn_from`` names a boolean column: the counts and the recurrent unit
    learn from all rows where it is true.
    ``score`` is the log10 probability of the whole text under the model,
    ``base_score`` that under smoothed word counts alone; ``n_known`` tokens
    occur in the counted rows. NULL counts as an empty text, which still has its
    end; other columns are ignored.
    """
    folder = run_folder(docs.sparkSession, "language_model")
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(learn_from, F.lit(False)).alias("marked"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    blocks = write_blocks(rows, words_of, f"{folder}/blocks")
    # A word has one row per block, so no window here holds more rows than blocks.
    word = Window.partitionBy("word")
    first = F.row_number().over(word.orderBy("block")) == 1
    counts = materialize(block_words(blocks).select(
        "block", "place", F.sum("count").over(word).alias("total"), F.when(first, F.col("word")).alias("word"),
    ), f"{folder}/counts")
    known = counts.where("word is not null and total > 0")
    tokens, distinct = known.agg(F.coalesce(F.sum("total"), F.lit(0)), F.count("total")).first()
    top = known.orderBy(F.col("total").desc(), "word").limit(
        max(LEAST_FREQUENT_WORDS, FREQUENT_WORDS_A_ROOT * math.isqrt(distinct)))
    listed = top.select("word", "total").collect()
    # Frequent words are not among those of their ending.
    ending = F.conv(F.hex(F.expr("substring(word, -1, 1)")), 16, 10).cast("int") % ENDINGS
    rare = known.join(F.broadcast(top.select("word")), "word", "left_anti")
    endings = np.zeros((ENDINGS, 2))
    for number, *seen in rare.groupBy(ending).agg(F.sum("total"), F.count("total")).collect():
        endings[number] = seen
    words = Vocabulary({bytes(r.word): i for i, r in enumerate(listed)}, np.array([r.total for r in listed]), endings)
    model, _ = train_on_blocks(blocks, words)
    scored = blocks.select("block", "doc_ids", "marked", "lengths", "places", "words").groupBy("block").cogroup(
        counts.select("block", "place", "total").groupBy("block")
    ).applyInArrow(_score_block(model, words, tokens, distinct), RESULT)
    return scored.select("doc_id", F.col("marked").alias("learned_from"), "n_tokens", "n_known",
                         F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score")
