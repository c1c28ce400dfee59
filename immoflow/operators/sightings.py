"""What repeated sightings of listings tell about the market."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from immoflow.operators.joins import small_table

SILENT_DAYS = 7
LEVEL_DAYS = 30


def time_on_market(sightings: DataFrame, silent_days: int = SILENT_DAYS) -> DataFrame:
    """Share of each category's listings still online after so many days, with
    listings that are still online counted as long as they have been seen
    (a product-limit estimate).

    A listing's time runs from its first to its last day seen; it has ended when
    not seen for more than ``silent_days``. Listings seen on the table's first
    day are left out. Windows run over one row per category and time."""
    day = F.to_date("seen_at")
    first, last = sightings.agg(F.min(day), F.max(day)).first()
    ended = F.col("last") < F.date_sub(F.lit(last).cast("date"), silent_days)
    times = (
        sightings.where(F.col("link").isNotNull()).groupBy("category", "link")
        .agg(F.min(day).alias("first"), F.max(day).alias("last"))
        .where(F.col("first") > F.lit(first).cast("date"))
        .groupBy("category", F.datediff("last", "first").alias("days"))
        .agg(F.count(F.lit(1)).alias("links"), F.count_if(ended).alias("ended"))
    )
    longer = Window.partitionBy("category").orderBy(F.desc("days"))
    shorter = Window.partitionBy("category").orderBy("days")
    return (
        times.withColumn("at_risk", F.sum("links").over(longer)).where("ended > 0")
        .select("category", "days", "at_risk", "ended",
                F.product(1 - F.col("ended") / F.col("at_risk")).over(shorter).alias("share_online"))
    )


def market_levels(stored: DataFrame, days: int = LEVEL_DAYS) -> DataFrame:
    """(category, city, level_date, level): mean price per m² of each segment's
    listings announced on a day or up to ``days`` - 1 days before."""
    daily = stored.where(F.col("city").isNotNull()).groupBy(
        "category", "city", F.col("announcement_date").alias("level_date")
    ).agg(F.sum("price_per_m2").cast("double").alias("total"), F.count("price_per_m2").alias("rows"))
    recent = Window.partitionBy("category", "city").orderBy(F.unix_date("level_date")).rangeBetween(1 - days, 0)
    return daily.select("category", "city", "level_date",
                        (F.sum("total").over(recent) / F.sum("rows").over(recent)).alias("level"))


def price_against_market(sightings: DataFrame, stored: DataFrame) -> DataFrame:
    """Each sighting's price per m² over the latest market level before its day.

    Levels are looked up once for every segment and day that sightings ask for,
    however many sightings share them, so a segment with very many sightings
    stays spread over all tasks."""
    asked = sightings.where(F.col("city").isNotNull()).select(
        "category", "city", F.to_date("seen_at").alias("day")).distinct()
    known = market_levels(stored).select("category", "city", F.col("level_date").alias("day"),
                                         F.struct("level_date", "level").alias("found"))
    # On one day the question comes before the level.
    so_far = Window.partitionBy("category", "city").orderBy("day", F.col("found").isNotNull())
    levels = known.unionByName(asked, allowMissingColumns=True).select(
        "category", "city", "day", F.col("found").isNull().alias("asked"),
        F.last("found", ignorenulls=True).over(so_far).alias("latest"),
    ).where("asked and latest is not null").select("category", "city", "day", "latest.*")
    rows = sightings.select("sighting_id", "category", "city", F.to_date("seen_at").alias("day"),
                            "price_dh", "surface_m2")
    ratio = F.try_divide(F.try_divide(F.col("price_dh").cast("double"), F.col("surface_m2")), F.col("level"))
    return rows.join(small_table(levels), ["category", "city", "day"], "left").select(
        "sighting_id", "level_date", F.col("level").alias("level_price_m2"), ratio.alias("price_ratio"))
