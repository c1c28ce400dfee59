"""Listings that go silent: a stream that keeps, for every link, when it was seen.

The state of a link is its list of stretches without a long gap, so it grows with
the silences, not with the sightings. A late sighting can lengthen a stretch or
join two, which corrects a silence reported before.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from immoflow import schemas
from immoflow.sources.store import read_written

SILENT_MICROS = 7 * 24 * 3600 * 1_000_000
# One entry a stretch: first and last sighting (microseconds), the last one's id and price.
STRETCHES = "begins array<long>, ends array<long>, ids array<long>, prices array<string>"


def join_stretches(stretches: list[tuple], gap: int = SILENT_MICROS) -> list[tuple]:
    """Sorted (begin, end, id, price) stretches with those joined that lie at
    most ``gap`` apart. Of sightings at the same time the largest id counts."""
    joined: list[tuple] = []
    for begin, end, number, price in sorted(stretches, key=lambda s: s[:3]):
        if joined and begin - joined[-1][1] <= gap:
            last = joined[-1]
            end, number, price = max(last[1:], (end, number, price), key=lambda s: s[:2])
            joined[-1] = (last[0], end, number, price)
        else:
            joined.append((begin, end, number, price))
    return joined


def _follow(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    stretches = list(zip(*state.get, strict=True)) if state.exists else []
    for batch in batches:
        prices = [None if pd.isna(p) else p for p in batch["price"]]
        seen = batch["at"].tolist()
        stretches = join_stretches([*stretches, *zip(seen, seen, batch["sighting_id"].tolist(), prices, strict=True)])
    columns = [list(values) for values in zip(*stretches, strict=True)]
    state.update(tuple(columns))
    yield pd.DataFrame({"link": [key[0]], **{name: [values] for name, values in zip(
        ("begins", "ends", "ids", "prices"), columns, strict=True)}})


def silent_links(spark: SparkSession, landing_dir: str, checkpoint_dir: str, output_dir: str) -> DataFrame:
    """Read the sightings landed since the last run and return all silences so far:
    link, last_seen_at, last_price_dh and returned_at (NULL while it lasts).

    A silence lasts more than seven days, until the link's next sighting or the
    latest one of any link. State and progress live in the checkpoint; each batch
    writes only the links that it saw, into a folder that a retry overwrites."""
    epoch = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
    sightings = spark.readStream.schema(schemas.LISTING_SIGHTINGS).parquet(landing_dir).select(
        "link", F.expr(f"timestampdiff(MICROSECOND, {epoch}, seen_at)").alias("at"),
        "sighting_id", F.col("price_dh").cast("string").alias("price"))
    # Sightings without a link tell nothing but how far the table reaches.
    seen = sightings.groupBy("link").applyInPandasWithState(
        _follow, f"link string, {STRETCHES}", STRETCHES, "update", GroupStateTimeout.NoTimeout)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output_dir}/batch={batch_id}")

    query = seen.writeStream.outputMode("update").foreachBatch(write) \
        .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()
    query.awaitTermination()
    latest = read_written(spark, output_dir, f"link string, {STRETCHES}, batch long").groupBy("link").agg(
        F.max_by(F.struct("begins", "ends", "prices"), "batch").alias("seen")).select("link", "seen.*")
    last = latest.agg(F.max(F.array_max("ends"))).first()[0]
    silences = latest.where(F.col("link").isNotNull()).select("link", F.posexplode(F.arrays_zip(
        "ends", "prices", F.slice("begins", 2, F.size("begins")).alias("returns"))).alias("at", "s"))

    def time(micros: str) -> F.Column:
        return F.expr(f"timestampadd(MICROSECOND, {micros}, {epoch})")

    return silences.where(F.col("s.returns").isNotNull() | (F.col("s.ends") < F.lit(last) - SILENT_MICROS)).select(
        "link", time("s.ends").alias("last_seen_at"), F.col("s.prices").cast(schemas.PRICE).alias("last_price_dh"),
        time("s.returns").alias("returned_at"))
