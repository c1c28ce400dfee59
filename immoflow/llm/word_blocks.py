"""Corpora as blocks: the distinct words of some documents, and their places.

A corpus has far fewer distinct words than words. A block holds whole documents
of bounded total length as numbers into its own word list. Jobs that need a
value for every word (its token ids, its count) shuffle only the word lists,
work out each distinct word once, and send the values back to the blocks.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from immoflow.llm.task_memory import give_back
from immoflow.sources.scratch import materialize

BLOCK_CHARS = 1 << 25
SCHEMA = ("block long, doc_ids array<long>, marked array<boolean>, lengths array<long>, places binary,"
          " words array<binary>, counts array<long>")
ARROW_SCHEMA = pa.schema([
    ("block", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("marked", pa.list_(pa.bool_())),
    ("lengths", pa.list_(pa.int64())), ("places", pa.binary()),
    ("words", pa.list_(pa.binary())), ("counts", pa.list_(pa.int64()))])


def pack(numbers: np.ndarray) -> bytes:
    """Whole numbers below 2^31 as compressed bytes, the lowest byte of all first."""
    planes = np.ascontiguousarray(numbers.astype("<i4").view(np.uint8).reshape(-1, 4).T)
    return pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def unpack(packed: bytes, size: int) -> np.ndarray:
    """The ``size`` numbers given to ``pack``."""
    planes = np.frombuffer(pa.decompress(packed, 4 * size, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(4, -1).T).view("<i4").ravel()


@dataclass
class Block:
    """Documents as places in a word list, the most frequent words first."""

    number: int
    doc_ids: list
    marked: list
    lengths: np.ndarray
    places: np.ndarray
    words: list


def cut_blocks(batches: Iterator[pa.RecordBatch], split: Callable[[str], Iterable],
               block_chars: int = BLOCK_CHARS) -> Iterator[Block]:
    """Blocks of about ``block_chars`` characters from (doc_id, marked, text)
    batches; a longer document has its own block. NULL texts have no words.
    Block numbers are unique among the partitions of one job."""
    numbers = count(TaskContext.get().partitionId() << 32)
    ids, marked, found, chars = [], [], [], 0
    words: dict = defaultdict(count().__next__)

    def finish() -> Block:
        places = np.concatenate(found)
        order = np.argsort(-np.bincount(places, minlength=len(words)), kind="stable")
        rank = np.empty(len(words), np.int32)
        rank[order] = np.arange(len(words), dtype=np.int32)
        listed = list(words)
        return Block(next(numbers), ids, marked, np.array([len(f) for f in found], np.int64),
                     rank[places], [listed[i] for i in order.tolist()])

    for batch in batches:
        for doc_id, mark, text in zip(*batch.columns, strict=True):
            text = text.as_py() or ""
            own = split(text)
            found.append(np.fromiter(map(words.__getitem__, own), np.int32, len(own)))
            ids.append(doc_id.as_py())
            marked.append(mark.as_py())
            chars += len(text)
            if chars >= block_chars:
                yield finish()
                ids, marked, found, chars = [], [], [], 0
                words = defaultdict(count().__next__)
    if ids:
        yield finish()
    del found, words
    give_back()


def _whole_texts(batches: Iterator[pa.RecordBatch], block_chars: int) -> Iterator[pa.Table]:
    """Rows whose texts have about ``block_chars`` characters together, or one longer text."""
    rows, chars = [], 0
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.utf8_length(batch.column("text")), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        at = done = 0
        while at < len(batch):
            stop = min(int(np.searchsorted(ends, done + block_chars - chars)) + 1, len(batch))
            rows.append(batch.slice(at, stop - at))
            chars += int(ends[stop - 1]) - done
            at, done = stop, int(ends[stop - 1])
            if chars >= block_chars:
                yield pa.Table.from_batches(rows)
                rows, chars = [], 0
    if rows:
        yield pa.Table.from_batches(rows)


def write_blocks(docs: DataFrame, split: Callable[[pa.Array], tuple[pa.DictionaryArray, np.ndarray]], path: str,
                 block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Write the blocks of (doc_id, marked, text) as a table at ``path``.

    ``split`` takes texts and gives their words, one text after another, and how
    many each text has. NULL counts as an empty text. ``counts`` holds how often
    each word occurs in documents with ``marked``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Block numbers are unique among the partitions of the job.
        for number, rows in enumerate(_whole_texts(batches, block_chars), TaskContext.get().partitionId() << 32):
            words, lengths = split(pc.fill_null(rows["text"].combine_chunks(), ""))
            places, size = words.indices.to_numpy(), len(words.dictionary)
            order = np.argsort(-np.bincount(places, minlength=size), kind="stable")
            rank = np.empty(size, np.int32)
            rank[order] = np.arange(size, dtype=np.int32)
            places = rank[places]
            marked = pc.fill_null(rows["marked"].combine_chunks(), False).to_numpy(zero_copy_only=False)
            counts = np.bincount(places[np.repeat(marked, lengths)], minlength=size)
            lists = (rows["doc_id"].combine_chunks(), rows["marked"].combine_chunks(), pa.array(lengths, pa.int64()),
                     words.dictionary.take(pa.array(order)).cast(pa.binary()), pa.array(counts, pa.int64()))
            doc_ids, marks, lengths, listed, counts = (
                pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values) for values in lists)
            yield pa.RecordBatch.from_arrays(
                [pa.array([number], pa.int64()), doc_ids, marks, lengths, pa.array([pack(places)], pa.binary()), listed, counts],
                schema=ARROW_SCHEMA)
            del rows, words, places, lists, listed
        give_back()

    rows = docs.select(F.col("doc_id").cast("long"), F.col("marked").cast("boolean"), "text")
    return materialize(rows.mapInArrow(cut, SCHEMA), path)


def block_words(blocks: DataFrame) -> DataFrame:
    """(block, place, word, count): one row per distinct word of each block."""
    return blocks.select("block", F.posexplode(F.arrays_zip("words", "counts")).alias("place", "entry")) \
        .select("block", "place", F.col("entry.words").alias("word"), F.col("entry.counts").alias("count"))
