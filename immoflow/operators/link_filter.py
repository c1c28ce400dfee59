"""A small stored summary of links (a Bloom filter in blocks).

It answers "certainly new" or "maybe known", so only links of the second kind
need looking up among all stored ones. Every link sets a few bits within one
block; blocks are rows of a table, so the summary is built, extended and asked by
ordinary aggregations and joins.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from immoflow.sources.scratch import materialize

BITS_A_LINK = 12
PROBES = 6  # with 12 bits a link, about 4 in 1,000 new links are taken for known
MOST_BLOCK_BITS = 32_768


def _block(blocks: int) -> Column:
    return F.pmod(F.xxhash64("link"), F.lit(blocks)).alias("block")


def _bits(block_bits: int) -> Column:
    return F.array(*[F.pmod(F.xxhash64("link", F.lit(i)), F.lit(block_bits)) for i in range(PROBES)])


def _bitmaps(links: DataFrame, blocks: int, block_bits: int) -> DataFrame:
    return links.where(F.col("link").isNotNull()).select(
        _block(blocks), F.explode(_bits(block_bits)).alias("bit")
    ).groupBy("block").agg(F.bitmap_construct_agg("bit").alias("bits"))


def _write(bitmaps: DataFrame, blocks: int, block_bits: int, path: str) -> DataFrame:
    return materialize(bitmaps.select(
        "block", F.substring("bits", 1, block_bits // 8).alias("bits"),
        F.lit(blocks).alias("blocks"), F.lit(block_bits).alias("block_bits")), path)


def build_link_filter(links: DataFrame, path: str, capacity: int | None = None) -> DataFrame:
    """Write the summary of ``link`` at ``path``. It is sized for ``capacity``
    links, by default for as many as there are."""
    if capacity is None:
        capacity = links.agg(F.approx_count_distinct("link", 0.02)).first()[0]
    bits = max(64, capacity * BITS_A_LINK)
    blocks = math.ceil(bits / MOST_BLOCK_BITS)
    block_bits = 8 * math.ceil(bits / blocks / 8)
    return _write(_bitmaps(links, blocks, block_bits), blocks, block_bits, path)


def extend_link_filter(known: DataFrame, links: DataFrame, path: str) -> DataFrame:
    """Write ``known`` with more links at a new ``path``, without the links that
    it already has. Beyond its capacity more new links are taken for known."""
    size = known.select("blocks", "block_bits").first()
    if size is None:
        return build_link_filter(links, path)
    both = known.select("block", "bits").unionByName(_bitmaps(links, size.blocks, size.block_bits))
    return _write(both.groupBy("block").agg(F.bitmap_or_agg("bits").alias("bits")),
                  size.blocks, size.block_bits, path)


def maybe_known(links: DataFrame, known: DataFrame) -> DataFrame:
    """(link, maybe_known) for each distinct link, from the summary alone."""
    links = links.where(F.col("link").isNotNull()).select("link").distinct()
    size = known.select("blocks", "block_bits").first()
    if size is None:
        return links.withColumn("maybe_known", F.lit(False))

    def is_set(bit: Column) -> Column:
        byte = F.conv(F.hex(F.substring(F.col("bits"), (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
        return F.getbit(byte, (bit % 8).cast("int")) == 1

    asked = links.select("link", _block(size.blocks), _bits(size.block_bits).alias("asked"))
    return asked.join(known.select("block", "bits"), "block", "left").select(
        "link", F.coalesce(F.forall("asked", is_set), F.lit(False)).alias("maybe_known"))
