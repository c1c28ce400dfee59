"""Listings over time: the clean table rebuilt from all staged loads, and the
asking prices of each link."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from immoflow import config
from immoflow.operators import cleaning
from immoflow.operators.joins import small_table
from immoflow.operators.quantiles import exact_percentiles
from immoflow.operators.typed import type_listings
from immoflow.sources.scratch import materialize

RUN_TIME = "INTERVAL '02:12' HOUR TO MINUTE"


def rebuild_clean_rows(raw: DataFrame, work_dir: str, min_price: int = config.MIN_PRICE,
                       k: float = config.IQR_K) -> DataFrame:
    """The clean rows that daily runs over ``raw`` would have kept, had each
    calendar day of ``scraped_at`` been one load.

    All loads are cleaned at once: dates and fences are those of a row's own
    load, and a link belongs to the lowest id of the first load in which any of
    its rows passes every filter, as later runs find it stored.
    """
    day = F.to_date("scraped_at")
    typed = type_listings(raw, day, keep_raw=("scraped_at",)).withColumn(
        "load_date", F.to_date("raw_scraped_at")).drop("raw_scraped_at")
    typed = materialize(typed, f"{work_dir}/typed")
    quartiles = exact_percentiles(typed.where(F.col("price_dh") > min_price),
                                  ["load_date", "category"], "price_dh", {"p25": 0.25, "p75": 0.75})
    fences = small_table(cleaning.quartiles_with_fences(quartiles, k).drop("p25", "p75"))
    passing = typed.join(fences, ["load_date", "category"], "left").where(
        cleaning.row_reason(min_price).isNull())
    first = passing.where(F.col("link").isNotNull()).groupBy("link").agg(
        F.min(F.struct("load_date", "id")).alias("first")
    ).select(F.col("first.id").alias("id"), F.lit(True).alias("_first"))
    kept = passing.join(first, "id", "left").where(F.col("link").isNull() | F.col("_first"))
    run_ts = F.col("load_date").cast("timestamp_ntz") + F.expr(RUN_TIME)
    return cleaning.to_clean_rows(kept.withColumn("reason", F.lit(cleaning.KEPT)), run_ts)


def _price_runs(sightings: DataFrame, *keys: str) -> DataFrame:
    """Neighbouring sightings with one price as one row, within ``keys``."""
    by_time = Window.partitionBy(*keys).orderBy("seen")
    changed = ~F.col("price_dh").eqNullSafe(F.lag("price_dh").over(by_time))
    run = F.sum(F.col("_changed").cast("long")).over(
        by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (
        sightings.withColumn("_changed", changed).withColumn("_run", run)
        .groupBy(*keys, "_run")
        .agg(F.min("seen").alias("seen"), F.first("price_dh").alias("price_dh"),
             F.sum("sightings").alias("sightings"))
        .drop("_run")
    )


def price_history(staged: DataFrame, stored: DataFrame) -> DataFrame:
    """One row per link and unbroken stretch of one asking price.

    ``staged`` has id, link, price_dh and seen_at; ``stored`` is the clean
    table, whose rows count as seen at ``cleaned_at``. Rows without a link are
    left out. Sightings shrink to price runs day by day first, so a link that
    holds a large share of all rows isn't sorted in one task.
    """
    def seen(rows: DataFrame, at: str, is_staged: bool) -> DataFrame:
        return rows.where(F.col("link").isNotNull()).select(
            "link", "price_dh", F.to_date(at).alias("day"),
            F.struct(F.col(at).alias("at"), F.lit(is_staged).alias("staged"), "id").alias("seen"),
            F.lit(1).cast("long").alias("sightings"))

    daily = _price_runs(seen(stored, "cleaned_at", False).unionByName(seen(staged, "seen_at", True)),
                        "link", "day")
    versions = Window.partitionBy("link").orderBy("seen")
    return _price_runs(daily, "link").select(
        "link", F.row_number().over(versions).alias("version"), "price_dh",
        F.col("seen.at").alias("valid_from"), F.lead("seen.at").over(versions).alias("valid_to"),
        "sightings")
