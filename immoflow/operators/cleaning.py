"""Cleaning a typed staged batch: validity, price floor, IQR outliers,
per-category surface rules, deduplication by link and known links.

Every staged row gets the first reason that rejects it, so the kept rows, the
rejection counts and the quarantine all come from one classification.

Fences come from the whole batch before any other filter, as the quartiles
include duplicates, known links and rows that later fail other checks.
Deduplication takes, per link, the lowest id among rows that passed every
filter: ids are aggregated per link (partial aggregation absorbs a link that
holds a large share of the batch) and joined back by id, so no link is ever
gathered into one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from immoflow import config, schemas
from immoflow.functions.values import price_per_m2
from immoflow.operators.joins import small_table
from immoflow.operators.quantiles import approx_percentiles, exact_percentiles

REASONS = (
    "no price",
    "surface missing or not positive",
    "no date",
    "at or below price floor",
    "no category",
    "below lower fence",
    "above upper fence",
    "fails surface rule",
    "duplicate link in batch",
    "link already stored",
    "kept",
)
KEPT = "kept"

CLEAN_COLUMNS = [f.name for f in schemas.CLEAN_LISTINGS.fields]


def category_quartiles(typed: DataFrame, min_price: int = config.MIN_PRICE) -> DataFrame:
    """Exact interpolated p25 and p75 of prices above ``min_price`` per category
    (NULL category is its own group)."""
    priced = typed.where(F.col("price_dh") > min_price).select("category", "price_dh")
    return exact_percentiles(priced, ["category"], "price_dh", {"p25": 0.25, "p75": 0.75})


def approx_category_quartiles(typed: DataFrame, min_price: int = config.MIN_PRICE,
                              accuracy: int = 10000) -> DataFrame:
    """Sketch-based p25 and p75 for batches too large for exact quartiles."""
    priced = typed.where(F.col("price_dh") > min_price).select("category", "price_dh")
    return approx_percentiles(priced, ["category"], "price_dh",
                              {"p25": 0.25, "p75": 0.75}, accuracy)


def iqr_fences(quartiles: DataFrame, k: float = config.IQR_K) -> DataFrame:
    """lower = p25 - k * IQR, upper = p75 + k * IQR; a category with one price
    has both bounds equal to it."""
    return quartiles_with_fences(quartiles, k).select("category", "lower_bound", "upper_bound")


def batch_fences(typed: DataFrame, min_price: int = config.MIN_PRICE,
                 k: float = config.IQR_K) -> DataFrame:
    """Fences of the batch, materialised once and broadcast when small."""
    return small_table(iqr_fences(category_quartiles(typed, min_price), k))


def is_valid(df: DataFrame | None = None) -> Column:
    return (
        F.col("price_dh").isNotNull()
        & F.col("surface_m2").isNotNull()
        & F.col("announcement_date").isNotNull()
        & (F.col("surface_m2") > 0)
    )


def surface_rule(rules=config.SURFACE_RULES) -> Column:
    """True when the surface is plausible for the category; categories without
    a rule (other names, lower-case variants, NULL) always pass."""
    s = F.col("surface_m2")
    expr = None
    for category, low, high, low_inclusive in rules:
        ok = (s >= low) if low_inclusive else (s > low)
        if high is not None:
            ok = ok & (s <= high)
        cond = F.col("category") == category
        expr = F.when(cond, ok) if expr is None else expr.when(cond, ok)
    return expr.otherwise(F.lit(True)) if expr is not None else F.lit(True)


def filter_valid(typed: DataFrame) -> DataFrame:
    return typed.where(is_valid())


def filter_price_floor(typed: DataFrame, min_price: int = config.MIN_PRICE) -> DataFrame:
    return typed.where(F.col("price_dh") > min_price)


def filter_surface_rules(typed: DataFrame) -> DataFrame:
    return typed.where(surface_rule())


def filter_outliers(typed: DataFrame, fences: DataFrame) -> DataFrame:
    """Rows whose category has fences (NULL never matches) and whose price
    lies within them, inclusive."""
    return (
        typed.join(fences, "category")
        .where(F.col("price_dh").between(F.col("lower_bound"), F.col("upper_bound")))
        .drop("lower_bound", "upper_bound")
    )


def row_reason(min_price: int = config.MIN_PRICE) -> Column:
    """First failing row-level rule, or NULL when the row passes them all."""
    price, surface = F.col("price_dh"), F.col("surface_m2")
    return (
        F.when(price.isNull(), "no price")
        .when(surface.isNull() | (surface <= 0), "surface missing or not positive")
        .when(F.col("announcement_date").isNull(), "no date")
        .when(price <= min_price, "at or below price floor")
        .when(F.col("category").isNull() | F.col("lower_bound").isNull(), "no category")
        .when(price < F.col("lower_bound"), "below lower fence")
        .when(price > F.col("upper_bound"), "above upper fence")
        .when(~surface_rule(), "fails surface rule")
    )


def stored_link_set(stored: DataFrame) -> DataFrame:
    """Distinct non-NULL links of the clean table."""
    return stored.where(F.col("link").isNotNull()).select("link").distinct()


def classify(typed: DataFrame, fences: DataFrame, stored_links: DataFrame,
             min_price: int = config.MIN_PRICE) -> DataFrame:
    """Every typed row with ``reason``: its first failing rule, or 'kept'."""
    rows = typed.join(fences, "category", "left").withColumn("_row_reason", row_reason(min_price))
    winners = (
        rows.where(F.col("_row_reason").isNull() & F.col("link").isNotNull())
        .groupBy("link")
        .agg(F.min("id").alias("id"))
    )
    flags = winners.join(
        stored_links.withColumn("_stored", F.lit(True)), "link", "left"
    ).select("id", F.lit(True).alias("_winner"), F.coalesce("_stored", F.lit(False)).alias("_stored"))
    classified = rows.join(flags, "id", "left")
    reason = F.coalesce(
        F.col("_row_reason"),
        F.when(F.col("link").isNull(), KEPT)
        .when(F.col("_winner").isNull(), "duplicate link in batch")
        .when(F.col("_stored"), "link already stored")
        .otherwise(KEPT),
    )
    return classified.withColumn("reason", reason).drop(
        "_row_reason", "_winner", "_stored", "lower_bound", "upper_bound"
    )


def run_ts_literal(run_ts: dt.datetime | Column) -> Column:
    if isinstance(run_ts, Column):
        return run_ts
    return F.lit(run_ts.isoformat(sep=" ")).cast("timestamp_ntz")


def stamp_audit(df: DataFrame, name: str, run_ts: dt.datetime | Column) -> DataFrame:
    """Add an audit timestamp column (``scraped_at`` or ``cleaned_at``) set to
    the run time; the rules never read it."""
    return df.withColumn(name, run_ts_literal(run_ts))


def to_clean_rows(classified: DataFrame, run_ts: dt.datetime | Column) -> DataFrame:
    """Kept rows in the clean table's layout."""
    kept = classified.where(F.col("reason") == KEPT)
    return stamp_audit(kept, "cleaned_at", run_ts).select(
        "id", "category", "title", "price_dh", "city", "district", "surface_m2", "rooms",
        "bathrooms", "floor", "property_age_years",
        price_per_m2(F.col("price_dh"), F.col("surface_m2")).alias("price_per_m2"),
        "announcement_date", "link", "cleaned_at",
    )


def clean_listings(typed: DataFrame, stored: DataFrame, run_ts: dt.datetime,
                   min_price: int = config.MIN_PRICE, k: float = config.IQR_K) -> DataFrame:
    """The rows one typed batch adds to the clean table."""
    fences = batch_fences(typed, min_price, k)
    return to_clean_rows(classify(typed, fences, stored_link_set(stored), min_price), run_ts)


def dedup_by_link(classified: DataFrame) -> DataFrame:
    """Rows that passed every filter and won their link (or have none)."""
    return classified.where(F.col("reason").isin(KEPT, "link already stored"))


def rejects_by_reason(classified: DataFrame) -> DataFrame:
    """Staged rows per first failing reason, all reasons listed."""
    spark = classified.sparkSession
    all_reasons = spark.createDataFrame([(r, i) for i, r in enumerate(REASONS)],
                                        "reason string, _order int")
    counts = classified.groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))
    return (
        F.broadcast(all_reasons).join(counts, "reason", "left")
        .select("reason", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"), "_order")
        .orderBy("_order").drop("_order")
    )


def fence_report(typed: DataFrame, min_price: int = config.MIN_PRICE,
                 k: float = config.IQR_K) -> DataFrame:
    """Per category: quartiles, fences, and priced rows below, within, above."""
    bounds = small_table(quartiles_with_fences(category_quartiles(typed, min_price), k))
    priced = typed.where(F.col("price_dh") > min_price).select(
        F.col("category").alias("_cat"), "price_dh"
    )
    price = F.col("price_dh")
    return (
        priced.join(bounds, priced["_cat"].eqNullSafe(bounds["category"]))
        .groupBy("category", "p25", "p75", "lower_bound", "upper_bound")
        .agg(
            F.count(F.lit(1)).alias("priced_rows"),
            F.count_if(price < F.col("lower_bound")).alias("below"),
            F.count_if(price.between(F.col("lower_bound"), F.col("upper_bound"))).alias("within"),
            F.count_if(price > F.col("upper_bound")).alias("above"),
        )
    )


def quartiles_with_fences(quartiles: DataFrame, k: float = config.IQR_K) -> DataFrame:
    """Quartiles with lower = p25 - k * IQR and upper = p75 + k * IQR."""
    iqr = F.col("p75") - F.col("p25")
    return quartiles.select(
        "*",
        (F.col("p25") - F.lit(k) * iqr).alias("lower_bound"),
        (F.col("p75") + F.lit(k) * iqr).alias("upper_bound"),
    )
