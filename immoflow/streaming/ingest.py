"""Streaming jobs over a landing folder of listing-card files."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from immoflow import schemas
from immoflow.operators import cards as card_ops
from immoflow.plans.daily import RunReport, cards_to_staging, next_id_offset, run_batch
from immoflow.sources.store import ListingStore, read_written


def card_stream(spark: SparkSession, landing_dir: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed card files as a stream, with the fixed card schema."""
    reader = spark.readStream.schema(schemas.LISTING_CARDS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_dir)


def _run_available(stream_writer, checkpoint_dir: str) -> None:
    query = (
        stream_writer.option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def ingest_new_files(spark: SparkSession, landing_dir: str, store: ListingStore,
                     checkpoint_dir: str, as_of: dt.date, run_ts: dt.datetime,
                     backup_dir: str, export_dir: str) -> list[RunReport]:
    """The daily rerun as a stream: every card file landed since the last run
    forms one batch that goes through the whole batch run.

    No ``maxFilesPerTrigger`` is set, since quartiles depend on the batch. A
    retried micro-batch restages under the same load id, overwriting its
    earlier attempt instead of adding to it.
    """
    reports: list[RunReport] = []

    def process(batch: DataFrame, batch_id: int) -> None:
        store.init_layers()
        staged = cards_to_staging(batch, next_id_offset(store), run_ts)
        reports.append(
            run_batch(store, staged, as_of, run_ts, backup_dir, export_dir,
                      load_id=f"stream-{batch_id}")
        )

    store.init_layers()
    _run_available(card_stream(spark, landing_dir).writeStream.foreachBatch(process),
                   checkpoint_dir)
    return reports


def link_first_sightings(spark: SparkSession, landing_dir: str, stored_links: DataFrame,
                         checkpoint_dir: str, output_dir: str) -> DataFrame:
    """First sighting of every listing link not already in the clean table.

    State (per link: earliest arrival, its card id, sightings) lives in the
    checkpoint, so restarts continue the counts; links never expire. Each batch
    writes only the links that it changed, into a folder of its own that a
    retry overwrites. Returns the latest row of every link.
    """
    cards = card_ops.filter_listing_links(card_ops.skip_bad_cards(card_stream(spark, landing_dir)))
    fresh = cards.join(stored_links.select(F.col("link").alias("href")), "href", "left_anti")
    first = fresh.groupBy("href").agg(
        F.min(F.struct("arrived_at", "card_id")).alias("_first"),
        F.count(F.lit(1)).alias("sightings"),
    ).select(
        "href",
        F.col("_first.card_id").alias("first_card_id"),
        F.col("_first.arrived_at").alias("first_arrived_at"),
        "sightings",
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output_dir}/batch={batch_id}")

    _run_available(first.writeStream.outputMode("update").foreachBatch(write), checkpoint_dir)
    latest = F.max_by(F.struct("first_card_id", "first_arrived_at", "sightings"), "batch")
    written = read_written(spark, output_dir, "href string, first_card_id long, first_arrived_at timestamp_ntz,"
                                              " sightings long, batch long")
    return written.groupBy("href").agg(latest.alias("_latest")) \
        .select("href", "_latest.*")


def running_page_yield(spark: SparkSession, landing_dir: str, checkpoint_dir: str,
                       output_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-page listing counts kept up to date as files land: each card id is
    counted once (re-delivered copies and late rows add nothing).

    The ids counted so far live in the checkpoint. Each batch writes what it adds
    to its pages into a folder of its own that a retry overwrites, so a restart
    neither loses nor repeats counts. Returns the sum for every page."""
    cards = card_ops.filter_listing_links(
        card_ops.skip_bad_cards(card_stream(spark, landing_dir, max_files_per_trigger))
    )
    fresh = cards.select("card_id", "category", "page_no").dropDuplicates(["card_id"])

    def write(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("category", "page_no").agg(F.count(F.lit(1)).alias("listings"))
        # Counts are small, so as many files as cores are enough.
        counts.coalesce(spark.sparkContext.defaultParallelism) \
            .write.mode("overwrite").parquet(f"{output_dir}/batch={batch_id}")

    _run_available(fresh.writeStream.foreachBatch(write), checkpoint_dir)
    written = read_written(spark, output_dir, "category string, page_no int, listings long, batch long")
    return written.groupBy("category", "page_no").agg(F.sum("listings").alias("listings"))
