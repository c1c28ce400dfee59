"""Star schema and flat feature table, built from the whole clean table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from immoflow.functions import warehouse as fw


def location_candidates(clean: DataFrame) -> DataFrame:
    """Distinct (city, filled district) pairs; a NULL city cannot be a key."""
    return (
        clean.where(F.col("city").isNotNull())
        .select("city", fw.fill_district(F.col("district")).alias("district"))
        .distinct()
    )


def new_locations(clean: DataFrame, stored_dim: DataFrame) -> DataFrame:
    """Location pairs of the clean table not yet in the dimension."""
    return location_candidates(clean).join(stored_dim, ["city", "district"], "left_anti")


def date_rows(clean: DataFrame) -> DataFrame:
    """One date-dimension row per observed announcement date."""
    d = F.col("announcement_date")
    return (
        clean.where(d.isNotNull()).select(d.alias("full_date")).distinct()
        .select(
            fw.date_key(F.col("full_date")).alias("date_key"),
            "full_date",
            F.year("full_date").alias("year"),
            F.month("full_date").alias("month"),
            fw.month_name(F.col("full_date")).alias("month_name"),
        )
    )


def new_dates(clean: DataFrame, stored_dim: DataFrame) -> DataFrame:
    return date_rows(clean).join(stored_dim.select("date_key"), "date_key", "left_anti")


def category_rows(clean: DataFrame) -> DataFrame:
    return clean.select(F.col("category").alias("category_name")).distinct()


def new_categories(clean: DataFrame, stored_dim: DataFrame) -> DataFrame:
    return category_rows(clean).join(stored_dim, "category_name", "left_anti")


def fact_listings(clean: DataFrame) -> DataFrame:
    """One fact per clean row with natural dimension keys; no join, so no row
    is lost for a missing dimension entry."""
    return clean.select(
        "id",
        fw.date_key(F.col("announcement_date")).alias("date_key"),
        "category",
        "price_dh",
        "city",
        fw.fill_district(F.col("district")).alias("district"),
        "surface_m2",
    )


def feature_table(clean: DataFrame) -> DataFrame:
    """Ten modelling columns per clean row; no identifiers, no encoding."""
    return clean.select(
        "category", "price_dh", "city",
        fw.fill_district(F.col("district")).alias("district"),
        "surface_m2", "rooms", "bathrooms", "floor", "property_age_years", "price_per_m2",
    )
