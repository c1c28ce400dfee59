"""Listing cards to staged text rows (13 string columns)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from immoflow import config
from immoflow.functions import cards as fc
from immoflow.functions.text import lines
from immoflow.operators.parallelism import spread


def skip_bad_cards(cards: DataFrame) -> DataFrame:
    """Drop unreadable cards (NULL href or text); empty text is kept."""
    return cards.where(F.col("href").isNotNull() & F.col("card_text").isNotNull())


def filter_listing_links(cards: DataFrame) -> DataFrame:
    """Keep hrefs containing '/vi/' or '.htm'; NULL hrefs drop."""
    return cards.where(F.col("href").contains("/vi/") | F.col("href").contains(".htm"))


def parsed_columns(category: str = "category", href: str = "href",
                   text: str = "card_text", hint: str = "date_hint",
                   card_lines: str | None = None) -> list:
    """The 13 staged text columns as expressions over a card row;
    ``card_lines`` names a column already holding the card's lines."""
    t = F.col(text)
    card_lines = F.col(card_lines) if card_lines else lines(t)
    city, district = fc.extract_location(t)
    return [
        F.col(category).alias("category"),
        fc.extract_title(card_lines).alias("title"),
        fc.extract_price(t).alias("price"),
        city.alias("city"),
        district.alias("district"),
        fc.extract_surface(t).alias("surface"),
        fc.extract_rooms(t).alias("rooms"),
        fc.extract_bathrooms(t).alias("bathrooms"),
        fc.extract_floor(t).alias("floor"),
        F.lit(config.NOT_FOUND).alias("build_year"),
        F.col(href).alias("link"),
        fc.repair_date_text(fc.extract_date_text(card_lines), F.col(hint)).alias("date_posted"),
        t.alias("details"),
    ]


def parse_cards(cards: DataFrame, *keep: str, key: str | None = None) -> DataFrame:
    """Parse each card into the staging columns; ``keep`` columns lead.
    With ``key``, rows are first spread over all cores on that column."""
    if key is not None:
        cards = spread(cards, key)
    with_lines = cards.select("*", lines(F.col("card_text")).alias("_lines"))
    return with_lines.select(*keep, *parsed_columns(card_lines="_lines"))


def distinct_cards(cards: DataFrame, *cols: str) -> DataFrame:
    """One row per card id (re-delivered copies are equal rows)."""
    return cards.select("card_id", *cols).dropDuplicates(["card_id"])
