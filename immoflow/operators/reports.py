"""Reports over the clean, fact and staged tables, and the layer checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from immoflow import config, schemas
from immoflow.functions import warehouse as fw
from immoflow.functions.ratios import mean_half_away, percent_text
from immoflow.functions.text import is_blank
from immoflow.functions.values import parse_price
from immoflow.operators.quantiles import approx_percentiles, exact_percentiles


def district_price_report(clean: DataFrame) -> DataFrame:
    """Listings and mean price per m² (rounded half away from zero) per city
    and district as stored (NULL stays NULL); largest count first."""
    ppm = F.col("price_per_m2")
    return (
        clean.groupBy("city", "district")
        .agg(
            F.count(F.lit(1)).alias("listings_count"),
            F.sum(ppm).alias("_s"),
            F.count(ppm).alias("_n"),
        )
        .select(
            "city", "district", "listings_count",
            mean_half_away(F.col("_s"), F.col("_n"), 0, 21, T.DecimalType(32, 11))
            .alias("avg_price_m2"),
        )
        .orderBy(F.desc("listings_count"))
    )


def layer_counts(clean: DataFrame, fact: DataFrame) -> DataFrame:
    return clean.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit("Clean Layer").alias("layer"), "row_count"
    ).unionByName(
        fact.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit("Fact Table").alias("layer"), "row_count"
        )
    )


def district_missing_rate(fact: DataFrame) -> DataFrame:
    """Per city: facts, facts with district 'Unknown', and their share as text."""
    unknown = F.count_if(F.col("district") == config.UNKNOWN_DISTRICT)
    return (
        fact.groupBy("city")
        .agg(F.count(F.lit(1)).alias("total_listings"), unknown.alias("unknown_districts"))
        .select(
            "city", "total_listings", "unknown_districts",
            percent_text(F.col("unknown_districts"), F.col("total_listings")).alias("missing_rate"),
        )
        .orderBy(F.desc("total_listings"))
    )


def orphaned_facts(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Facts whose (city, district) has no dimension row; NULL never matches."""
    return fact.join(dim, ["city", "district"], "left_anti").agg(
        F.count(F.lit(1)).alias("orphaned_records")
    )


def _price_stats(df: DataFrame, source: str) -> DataFrame:
    p = F.col("price_dh")
    return df.agg(
        F.min(p).alias("min_p"), F.max(p).alias("max_p"),
        F.sum(p).alias("_s"), F.count(p).alias("_n"),
    ).select(
        F.lit(source).alias("source"), "min_p", "max_p",
        mean_half_away(F.col("_s"), F.col("_n"), 2, 21, T.DecimalType(31, 0)).alias("avg_p"),
    )


def price_sanity(fact: DataFrame, features: DataFrame) -> DataFrame:
    """Min, max and mean (two places) price of the fact and feature tables."""
    return _price_stats(fact, "Fact Table").unionByName(_price_stats(features, "ML OBT")).select(
        "source",
        F.col("min_p").cast(schemas.PRICE).alias("min_p"),
        F.col("max_p").cast(schemas.PRICE).alias("max_p"),
        F.col("avg_p").cast(T.DecimalType(23, 2)).alias("avg_p"),
    )


def check_keys(clean: DataFrame) -> DataFrame:
    """Key violations before a write: NULL or repeated ids, repeated non-NULL
    links, and NULL cities that cannot enter the location dimension."""
    nulls = clean.agg(
        F.count_if(F.col("id").isNull()).alias("_null_ids"),
        F.count_if(F.col("city").isNull()).alias("_null_cities"),
    )
    null_rows = nulls.select(
        F.explode(F.array(
            F.struct(F.lit("id").alias("key_name"), F.lit("null").alias("problem"),
                     F.col("_null_ids").alias("rows")),
            F.struct(F.lit("location").alias("key_name"), F.lit("null").alias("problem"),
                     F.col("_null_cities").alias("rows")),
        )).alias("v")
    ).select(
        "v.key_name", F.lit(None).cast("string").alias("key_value"), "v.problem", "v.rows"
    ).where(F.col("rows") > 0)
    repeated_ids = (
        clean.where(F.col("id").isNotNull()).groupBy("id").agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
        .select(F.lit("id").alias("key_name"), F.col("id").cast("string").alias("key_value"),
                F.lit("repeated").alias("problem"), "rows")
    )
    repeated_links = (
        clean.where(F.col("link").isNotNull()).groupBy("link")
        .agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)
        .select(F.lit("link").alias("key_name"), F.col("link").alias("key_value"),
                F.lit("repeated").alias("problem"), "rows")
    )
    return null_rows.unionByName(repeated_ids).unionByName(repeated_links)


def monthly_category_prices(clean: DataFrame) -> DataFrame:
    d = F.col("announcement_date")
    return clean.groupBy(F.year(d).alias("year"), F.month(d).alias("month"), "category").agg(
        F.count(F.lit(1)).alias("listings"),
        F.avg("price_per_m2").cast("double").alias("avg_price_per_m2"),
    )


def top_districts_per_city(clean: DataFrame, k: int = 3, min_listings: int = 5) -> DataFrame:
    """The k districts of each city with the highest mean price per m² among
    districts with at least ``min_listings`` rows. The ranking window runs over
    one row per district, never over listing rows."""
    per_district = (
        clean.where(F.col("city").isNotNull())
        .select("city", fw.fill_district(F.col("district")).alias("district"), "price_per_m2")
        .groupBy("city", "district")
        .agg(F.count(F.lit(1)).alias("listings"),
             F.avg("price_per_m2").cast("double").alias("avg_price_m2"))
        .where(F.col("listings") >= min_listings)
    )
    order = Window.partitionBy("city").orderBy(F.desc_nulls_last("avg_price_m2"), "district")
    return (
        per_district.withColumn("rank", F.row_number().over(order).cast("int"))
        .where(F.col("rank") <= k)
        .select("city", "rank", "district", "listings", "avg_price_m2")
    )


def city_price_m2_quartiles(clean: DataFrame) -> DataFrame:
    return exact_percentiles(
        clean.select("city", "price_per_m2"), ["city"], "price_per_m2",
        {"p25": 0.25, "p50": 0.5, "p75": 0.75},
    )


def approx_city_price_m2_median(clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    return approx_percentiles(
        clean.select("city", "price_per_m2"), ["city"], "price_per_m2",
        {"median_price_m2": 0.5}, accuracy,
    )


def approx_distinct_links(raw: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Distinct non-NULL links per category from a mergeable HLL sketch (exact
    for small counts, about 1% error at lgK 14)."""
    return raw.groupBy("category").agg(
        F.coalesce(
            F.hll_sketch_estimate(F.hll_sketch_agg(F.col("link"), lg_config_k)), F.lit(0)
        ).cast("long").alias("distinct_links")
    )


def new_vs_known_links(raw: DataFrame, stored_links: DataFrame) -> DataFrame:
    """Per staged category: rows, distinct links, links already stored, new."""
    pairs = raw.groupBy("category", "link").agg(F.count(F.lit(1)).alias("_rows"))
    flagged = pairs.join(stored_links.withColumn("_known", F.lit(True)), "link", "left")
    return flagged.groupBy("category").agg(
        F.sum("_rows").alias("staged_rows"),
        F.count("link").alias("distinct_links"),
        F.count_if(F.col("_known") & F.col("link").isNotNull()).alias("known_links"),
    ).select(
        "category", "staged_rows", "distinct_links", "known_links",
        (F.col("distinct_links") - F.col("known_links")).alias("new_links"),
    )


def stored_link_price_drift(raw: DataFrame, stored: DataFrame) -> DataFrame:
    """Staged links the clean table already holds, with stored and staged prices."""
    staged = (
        raw.where(F.col("link").isNotNull())
        .select("link", parse_price(F.col("price")).alias("_p"))
        .groupBy("link")
        .agg(F.count(F.lit(1)).alias("staged_rows"),
             F.min("_p").alias("staged_min_price"), F.max("_p").alias("staged_max_price"))
    )
    known = stored.where(F.col("link").isNotNull()).select(
        "link", F.col("price_dh").alias("stored_price")
    )
    lo, hi, sp = F.col("staged_min_price"), F.col("staged_max_price"), F.col("stored_price")
    changed = F.coalesce((lo != sp) | (hi != sp), F.lit(False))
    return known.join(staged, "link").select(
        "link", "stored_price", "staged_rows", "staged_min_price", "staged_max_price",
        changed.alias("changed"),
    )


def duplicate_link_report(raw: DataFrame) -> DataFrame:
    """Non-NULL links on two or more staged rows, with price disagreement."""
    return (
        raw.where(F.col("link").isNotNull())
        .select("link", "id", parse_price(F.col("price")).alias("_p"))
        .groupBy("link")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.countDistinct("_p").alias("distinct_prices"),
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
        )
        .where(F.col("copies") >= 2)
    )


def staging_marker_profile(raw: DataFrame, columns=config.RAW_TEXT_COLUMNS) -> DataFrame:
    """Per staged text column: rows, NULLs, 'N/A' markers, empty and blank
    values, all from one pass over the batch."""
    aggs = [F.count(F.lit(1)).alias("_total")]
    for c in columns:
        v = F.col(c)
        aggs += [
            F.count_if(v.isNull()).alias(f"{c}__null"),
            F.count_if(v == config.NOT_FOUND).alias(f"{c}__na"),
            F.count_if(v == "").alias(f"{c}__empty"),
            F.count_if(is_blank(v)).alias(f"{c}__blank"),
        ]
    wide = raw.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"{c}__null").alias("null_values"),
            F.col(f"{c}__na").alias("na_values"),
            F.col(f"{c}__empty").alias("empty_values"),
            F.col(f"{c}__blank").alias("blank_values"),
        )
        for c in columns
    ])).alias("r")
    return wide.select("_total", rows).select(
        "r.column_name", F.col("_total").alias("total_rows"),
        "r.null_values", "r.na_values", "r.empty_values", "r.blank_values",
    )


def district_price_trend(clean: DataFrame) -> DataFrame:
    """Per city, district (filled) and announcement month: listings, mean
    price per m², and the change from the district's previous month with
    listings. The lag runs over one row per district and month."""
    d = F.col("announcement_date")
    monthly = (
        clean.where(F.col("city").isNotNull() & d.isNotNull())
        .select("city", fw.fill_district(F.col("district")).alias("district"),
                (F.year(d) * 100 + F.month(d)).alias("month_key"), "price_per_m2")
        .groupBy("city", "district", "month_key")
        .agg(F.count(F.lit(1)).alias("listings"),
             F.avg("price_per_m2").cast("double").alias("avg_price_m2"))
    )
    previous = F.lag("avg_price_m2").over(
        Window.partitionBy("city", "district").orderBy("month_key"))
    return monthly.select(
        "city", "district",
        (F.col("month_key") / 100).cast("int").alias("year"),
        (F.col("month_key") % 100).cast("int").alias("month"),
        "listings", "avg_price_m2",
        (F.col("avg_price_m2") - previous).alias("change_from_previous"),
    )


AGE_BUCKETS = ((0, 7, "0-7 days"), (8, 30, "8-30 days"), (31, 90, "31-90 days"),
               (91, None, "over 90 days"))


def listing_age_profile(clean: DataFrame, as_of) -> DataFrame:
    """Per category: clean listings by days between announcement and the run
    date, in four buckets; listings dated after the run date form their own
    bucket."""
    age = F.datediff(F.lit(as_of), F.col("announcement_date"))
    bucket = F.when(age < 0, F.lit("in the future"))
    for low, high, label in AGE_BUCKETS:
        cond = age >= low if high is None else age.between(low, high)
        bucket = bucket.when(cond, F.lit(label))
    return clean.where(F.col("announcement_date").isNotNull()).groupBy(
        "category", bucket.alias("age_bucket")
    ).agg(
        F.count(F.lit(1)).alias("listings"),
        F.avg("price_per_m2").cast("double").alias("avg_price_m2"),
    )


def outlier_share_by_load(typed: DataFrame, fences: DataFrame,
                          min_price: int = config.MIN_PRICE) -> DataFrame:
    """Per load day and category: rows priced above ``min_price`` and the share
    of them outside the category's fences. ``typed`` has a load_date column."""
    bounds = fences.withColumnRenamed("category", "_category")
    price = F.col("price_dh")
    outside = F.count_if((price < F.col("lower_bound")) | (price > F.col("upper_bound")))
    return (
        typed.where(price > min_price)
        .join(bounds, F.col("category").eqNullSafe(F.col("_category")))
        .groupBy("load_date", "category")
        .agg(F.count(F.lit(1)).alias("priced_rows"), outside.alias("outside_rows"))
        .withColumn("outside_share", F.col("outside_rows") / F.col("priced_rows"))
    )


UNREAD_FIELDS = ("price", "city", "surface")
USUAL_DAYS = 7


def collection_health(raw: DataFrame) -> DataFrame:
    """Per category and calendar day, days without rows included: staged rows,
    rows with a field that the parser didn't find, and the means of both over
    the week before. The first day of the table has no means."""
    unread = F.lit(False)
    for name in UNREAD_FIELDS:
        unread = unread | F.coalesce(F.col(name) == config.NOT_FOUND, F.lit(False))
    counts = raw.groupBy("category", F.to_date("scraped_at").alias("load_date")).agg(
        F.count(F.lit(1)).alias("staged_rows"), F.count_if(unread).alias("unread_rows"))
    first, last = raw.agg(F.to_date(F.min("scraped_at")), F.to_date(F.max("scraped_at"))).first()
    days = F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"))
    no_rows = F.lit(0).cast("long")
    idle = raw.select("category").distinct().select(
        "category", F.explode(days).alias("load_date"), no_rows.alias("staged_rows"),
        no_rows.alias("unread_rows"))
    before = Window.partitionBy("category").orderBy("load_date").rowsBetween(-USUAL_DAYS, -1)
    return (
        counts.unionByName(idle).groupBy("category", "load_date")
        .agg(F.sum("staged_rows").alias("staged_rows"), F.sum("unread_rows").alias("unread_rows"))
        .withColumn("usual_rows", F.avg("staged_rows").over(before))
        .withColumn("usual_unread_rows", F.avg("unread_rows").over(before))
    )


def market_price_index(clean: DataFrame) -> DataFrame:
    """Price level of each month against the first one (100), comparing only
    categories and cities on offer in both and weighing them by their listings
    in the first month, so that a change of what is on offer doesn't count."""
    segments = clean.where(F.col("announcement_date").isNotNull()).groupBy(
        F.trunc("announcement_date", "month").alias("month"), "category", "city",
    ).agg(F.count(F.lit(1)).alias("rows"), F.avg("price_per_m2").cast("double").alias("price"))
    start = clean.agg(F.trunc(F.min("announcement_date"), "month")).first()[0]
    base = segments.where(F.col("month") == F.lit(start)).select(
        F.col("category").alias("_category"), F.col("city").alias("_city"),
        F.col("rows").alias("weight"), F.col("price").alias("base_price"))
    same = F.col("category").eqNullSafe(F.col("_category")) & F.col("city").eqNullSafe(F.col("_city"))
    now, then = F.sum(F.col("weight") * F.col("price")), F.sum(F.col("weight") * F.col("base_price"))
    return segments.join(base, same, "left").groupBy("month").agg(
        F.sum("rows").alias("listings"), F.count("weight").alias("segments"),
        F.try_divide(100 * now, then).alias("price_index"),
    ).select(F.year("month").alias("year"), F.month("month").alias("month"),
             "listings", "segments", "price_index")
