"""Recovering collection runs from a stream of what they delivered.

Each batch is summed up by short time slots and written once. Runs are then
stretches of slots without a long gap between them, so late files can lengthen
or join runs, and finding them needs only one row per slot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from immoflow import schemas
from immoflow.operators.joins import small_table
from immoflow.sources.store import read_written

GAP = "INTERVAL '30' MINUTE"
SLOT_SECONDS = 600  # shorter than the gap, so no run ends within a slot


def collection_runs(spark: SparkSession, landing_dir: str, checkpoint_dir: str, output_dir: str) -> DataFrame:
    """Read the sightings landed since the last call and return all runs so far:
    run_start, run_end, sightings, links and categories (both distinct).

    A run goes on as long as each sighting comes at most 30 minutes after the one
    before. Progress lives in the checkpoint; a retried batch overwrites its own
    folder, so no sighting counts twice."""
    slot = F.expr(f"timestampdiff(SECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', seen_at) div {SLOT_SECONDS}")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.groupBy(slot.alias("slot"), "link", "category").agg(
            F.min("seen_at").alias("first"), F.max("seen_at").alias("last"), F.count(F.lit(1)).alias("sightings")
        ).write.mode("overwrite").parquet(f"{output_dir}/batch={batch_id}")

    query = spark.readStream.schema(schemas.LISTING_SIGHTINGS).parquet(landing_dir).writeStream.foreachBatch(write) \
        .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()
    query.awaitTermination()
    seen = read_written(spark, output_dir, "slot long, link string, category string, first timestamp_ntz,"
                                           " last timestamp_ntz, sightings long")
    # One row per slot: 144 a day.
    in_time = Window.orderBy("slot")
    slots = seen.groupBy("slot").agg(F.min("first").alias("first"), F.max("last").alias("last")).withColumn(
        "begins", F.coalesce(F.col("first") - F.lag("last").over(in_time) > F.expr(GAP), F.lit(True)))
    numbered = slots.select("slot", F.sum(F.col("begins").cast("int")).over(in_time).alias("run"))
    # Links are made distinct before counting, as most rows of a night share one run.
    by_run = seen.join(small_table(numbered), "slot").groupBy("run", "link", "category").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("sightings").alias("sightings"))
    return by_run.groupBy("run").agg(
        F.min("first").alias("run_start"), F.max("last").alias("run_end"), F.sum("sightings").alias("sightings"),
        F.countDistinct("link").alias("links"), F.countDistinct("category").alias("categories")).drop("run")
