"""Typing a staged batch in one projection."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from immoflow.functions import values as fv
from immoflow.operators.parallelism import spread


def type_listings(raw: DataFrame, as_of: dt.date | Column,
                  keep_raw: tuple[str, ...] = ()) -> DataFrame:
    """Redacted title, numeric price and counts, age and date; category, city,
    district and link unchanged; ``details`` and ``scraped_at`` dropped.

    ``as_of`` is the run date, or a column of ``raw`` that gives each row its
    own. ``keep_raw`` names staged columns to carry along as ``raw_<name>``.
    The regex typing is spread over all cores when the scan has few
    partitions.
    """
    prepared = spread(raw, "id").select(
        "*",
        F.lower(F.col("date_posted")).alias("_low"),
        fv.joined_digits(F.col("date_posted")).alias("_n"),
    )
    return prepared.select(
        "id",
        "category",
        fv.redact_phones(F.col("title")).alias("title"),
        fv.parse_price(F.col("price")).alias("price_dh"),
        "city",
        "district",
        fv.parse_count(F.col("surface")).alias("surface_m2"),
        fv.parse_count(F.col("rooms")).alias("rooms"),
        fv.parse_count(F.col("bathrooms")).alias("bathrooms"),
        fv.parse_count(F.col("floor")).alias("floor"),
        fv.property_age(F.col("build_year")).alias("property_age_years"),
        fv.relative_date_from_parts(F.col("date_posted"), F.col("_low"), F.col("_n"), as_of)
        .alias("announcement_date"),
        "link",
        *[F.col(c).alias(f"raw_{c}") for c in keep_raw],
    )
