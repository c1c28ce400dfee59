"""Byte-level BPE encoding and decoding of a corpus.

Texts are cut into pre-tokens with their positions, block by block. Only the
distinct ones of each block are shuffled, so that equal ones of all blocks meet
in one task, where each is encoded once. The ids go back to the blocks and are
put together by position. Decoding looks the bytes of every id up in the token
table.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import cache
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from immoflow.llm.task_memory import give_back
from immoflow.llm.word_blocks import Block, cut_blocks, pack, unpack

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The same for texts of ASCII and Latin letters, which a simpler matcher cuts faster.
LATIN = r"A-Za-zÀ-ÖØ-öø-ɏ"
ONLY_LATIN = re.compile(rf"[\x00-\x7f{LATIN}]*+")
SPLIT_LATIN = re.compile(
    rf"""'s|'t|'re|'ve|'m|'ll|'d| ?[{LATIN}]+| ?[0-9]+| ?[^\t-\r {LATIN}0-9]+|[\t-\r ]+(?![^\t-\r ])|[\t-\r ]+""")
# How many times finer than other shuffles the distinct words are dealt.
PARTS_PER_PARTITION = 4
# Small enough for a block's places, words and ids to fit beside each other.
BLOCK_CHARS = 3 << 22
ROWS_AT_ONCE = 256
BETWEEN = b"\xff"  # never part of UTF-8
WORDS = "part int, block long, size int, lengths binary, words binary"
IDS = "block long, part int, mark long, size int, total int, lengths binary, ids binary"
BLOCKS = "block long, doc_ids array<long>, lengths array<long>, places binary, words binary, size long"


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ids from a rank file on the driver's disk. Its size
    is fixed, so jobs send it along with their tasks."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@cache
def _split_any():
    return regex.compile(SPLIT).findall


def pre_tokens(text: str) -> list[str]:
    """The pieces of a text that are encoded separately."""
    return SPLIT_LATIN.findall(text) if ONLY_LATIN.fullmatch(text) else _split_any()(text)


def _encoder(ranks: dict[bytes, int]):
    bpe = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    return lambda word: bpe.encode_ordinary(word.decode("utf-8"))


def _by_part(words: list[bytes], parts: int) -> Iterator[tuple[int, np.ndarray, list[bytes]]]:
    """Places and words of each part that a word list has words of."""
    part = np.fromiter((crc32(w) % parts for w in words), np.int64, len(words))
    order = np.argsort(part, kind="stable")
    cuts = np.flatnonzero(np.diff(part[order], prepend=-1, append=parts))
    for begin, end in zip(cuts, cuts[1:], strict=False):
        own = order[begin:end]
        yield int(part[own[0]]), own, [words[i] for i in own.tolist()]


def _encoded_words(block: Block) -> list[bytes]:
    return [w.encode("utf-8") for w in block.words]


def _deal_words(parts: int):
    """The distinct words of each block, by part."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in cut_blocks(batches, pre_tokens, BLOCK_CHARS):
            rows = [(part, block.number, len(own), pack(np.fromiter(map(len, own), np.int32, len(own))),
                     pa.compress(b"".join(own), codec="zstd", asbytes=True))
                    for part, _, own in _by_part(_encoded_words(block), parts)]
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), (
                        pa.int32(), pa.int64(), pa.int32(), pa.binary(), pa.binary()), strict=True)],
                    names=["part", "block", "size", "lengths", "words"])

    return deal


def _encode_words(ranks: dict[bytes, int]):
    """Ids for word lists sorted by part; each distinct word is encoded once."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, current = _encoder(ranks), None
        known: dict[bytes, list[int]] = {}
        for batch in batches:
            rows = []
            for part, block, size, lengths, packed in zip(*batch.to_pydict().values(), strict=True):
                if part != current:
                    current, known = part, {}
                ends = np.cumsum(unpack(lengths, size)).tolist()
                joined = pa.decompress(packed, ends[-1], codec="zstd", asbytes=True)
                ids = []
                for begin, end in zip([0, *ends], ends, strict=False):
                    word = joined[begin:end]
                    if (own := known.get(word)) is None:
                        own = known[word] = bpe(word)
                    ids.append(own)
                flat = np.array([i for own in ids for i in own], np.int32)
                rows.append((block, part, crc32(joined), size, len(flat),
                             pack(np.fromiter(map(len, ids), np.int32, size)), pack(flat)))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), (
                        pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int32(), pa.binary(),
                        pa.binary()), strict=True)],
                    names=["block", "part", "mark", "size", "total", "lengths", "ids"])

    return encode


def _write_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each block's documents as places in its word list."""
    for block in cut_blocks(batches, pre_tokens, BLOCK_CHARS):
        joined = BETWEEN.join(_encoded_words(block))
        yield pa.RecordBatch.from_arrays([
            pa.array([block.number], pa.int64()), pa.array([block.doc_ids], pa.list_(pa.int64())),
            pa.array([block.lengths], pa.list_(pa.int64())), pa.array([pack(block.places)], pa.binary()),
            pa.array([pa.compress(joined, codec="zstd", asbytes=True)], pa.binary()),
            pa.array([len(joined)], pa.int64()),
        ], names=["block", "doc_ids", "lengths", "places", "words", "size"])


def _reassemble(ranks: dict[bytes, int], parts: int):
    """Put the ids of each document of a block together by position."""

    def reassemble(blocks: pa.Table, found: pa.Table) -> pa.Table:
        encoded = {(r["part"], r["mark"]): r for r in found.to_pylist()}
        doc_ids, texts = [], []
        for row in blocks.to_pylist():
            joined = pa.decompress(row["words"], row["size"], codec="zstd", asbytes=True)
            words = joined.split(BETWEEN) if joined else []
            places, lengths, ids = [], [], []
            for part, own, some in _by_part(words, parts):
                places.append(own)
                if hit := encoded.get((part, crc32(b"".join(some)))):
                    lengths.append(unpack(hit["lengths"], hit["size"]))
                    ids.append(unpack(hit["ids"], hit["total"]))
                else:  # the input came in another order when its words were dealt
                    own_ids = list(map(_encoder(ranks), some))
                    lengths.append(np.array([len(i) for i in own_ids], np.int32))
                    ids.append(np.array([i for one in own_ids for i in one], np.int32))
            bounds = np.cumsum([0, *np.concatenate([*lengths, np.empty(0, np.int32)])], dtype=np.int32)
            values = pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate([*ids, np.empty(0, np.int32)])))
            values = values.take(pa.array(np.argsort(np.concatenate([*places, np.empty(0, np.int64)]))))
            ends = np.cumsum([0, *row["lengths"]])
            taken = values.take(pa.array(unpack(row["places"], int(ends[-1]))))
            doc_ids += row["doc_ids"]
            texts.append(pa.ListArray.from_arrays(taken.offsets.take(pa.array(ends)), taken.values))
        give_back()
        return pa.table({"doc_id": pa.array(doc_ids, pa.int64()),
                         "ids": pa.chunked_array(texts, pa.list_(pa.int32()))})

    return reassemble


def encode(docs: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id",
           text_col: str = "text") -> DataFrame:
    """(doc_id, ids) for every row of ``docs``, ids in text order.

    NULL and empty texts have no ids; repeated rows are encoded like any other;
    other columns are ignored. ``doc_id`` is a whole number or NULL. The texts
    are read twice, once for their words and once for the places, which is less
    than keeping both. Should rows come in another order the second time, words
    that don't match are encoded where they stand.
    """
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = PARTS_PER_PARTITION * partitions
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.lit(False).alias("marked"),
                       F.col(text_col).alias("text"))
    ids = rows.mapInArrow(_deal_words(parts), WORDS).repartition("part").sortWithinPartitions("part") \
        .mapInArrow(_encode_words(ranks), IDS)
    return rows.mapInArrow(_write_places, BLOCKS).groupBy("block").cogroup(ids.groupBy("block")) \
        .applyInArrow(_reassemble(ranks, parts), "doc_id long, ids array<int>")


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Add ``decoded``, the bytes of each row's ``ids``, to (doc_id, ids)."""
    table = dict(zip(ranks.values(), ranks.keys(), strict=True))
    tokens = [table.get(i) for i in range(max(table, default=-1) + 1)]

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = pa.array(tokens, pa.large_binary())
        for batch in (b.slice(i, ROWS_AT_ONCE) for b in batches for i in range(0, len(b), ROWS_AT_ONCE)):
            ids = batch.column(1)
            found = known.take(ids.flatten())
            if found.null_count:
                raise ValueError("an id has no token")
            # Bytes of neighbouring tokens lie next to each other already.
            ends = np.frombuffer(found.buffers()[1], np.int64, len(found) + 1, 8 * found.offset)
            offsets = ids.offsets.to_numpy() - ids.offsets[0].as_py()
            bounds = pa.py_buffer(np.ascontiguousarray(ends[offsets]))
            data = pa.Array.from_buffers(pa.large_binary(), len(ids), [None, bounds, found.buffers()[2]])
            yield pa.RecordBatch.from_arrays([batch.column(0), ids, data.cast(pa.binary())],
                                             names=["doc_id", "ids", "decoded"])
        give_back()

    return encoded.select("doc_id", "ids").mapInArrow(look_up, "doc_id long, ids array<int>, decoded binary")
