"""Stored results pages to listing cards.

Pages are labelled with their category and page number, cut at the first page
without cards, and cut into one row per listing anchor. Card extraction is a
projection of each page (no shuffle); only the cut needs a per-category
aggregate, which has one row per catalog category and is broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from immoflow import config
from immoflow.functions import html
from immoflow.functions.text import strip
from immoflow.operators.joins import broadcast_if_within
from immoflow.operators.parallelism import spread

PAGE_PARAM = r"^[^?#]*\?(?:[^#]*?&)?p=([^&#]*)"


def label_pages(pages: DataFrame, catalog: DataFrame, max_pages: int = config.MAX_PAGES,
                catalog_rows: int | None = None) -> DataFrame:
    """Category and page number of each page from ``<base_url>?p=<n>``.

    The URL up to the first '?' must equal a catalog base URL exactly; the
    first 'p' query parameter must be a number from 1 to ``max_pages``. A page
    fetched twice keeps both rows.
    """
    p = F.regexp_extract(pages.url, PAGE_PARAM, 1)
    labelled = pages.select(
        "*",
        F.substring_index(pages.url, "?", 1).alias("_base"),
        F.when(p.rlike(r"^0*[0-9]{1,9}\z"), p.cast("int")).alias("page_no"),
    )
    if catalog_rows is None:
        catalog_rows = catalog.count()
    cat = broadcast_if_within(
        catalog.select(F.col("base_url").alias("_base"), "category"), catalog_rows
    )
    return (
        labelled.join(cat, "_base")
        .where(F.col("page_no").between(1, max_pages))
        .drop("_base")
    )


def with_page_cards(pages: DataFrame, href_part: str = ".htm") -> DataFrame:
    """Add ``cards``: the page's listing anchors in document order, ignoring
    script, style and comment content."""
    return spread(pages, "page_id").withColumn(
        "cards", html.listing_anchors(html.strip_noise(F.col("html")), href_part)
    )


def explode_anchors(pages_with_cards: DataFrame, *keep: str) -> DataFrame:
    """One row per listing anchor with its position from 0 (no parsing yet)."""
    return pages_with_cards.select(
        "page_id", "url", *keep, F.posexplode("cards").alias("card_pos", "_anchor")
    ).withColumn("card_pos", F.col("card_pos").cast("int"))


def parse_anchors(anchors: DataFrame, *keep: str) -> DataFrame:
    """Absolute href, text and date hint of each anchor row.

    Built in steps that name their intermediate values, so each regex runs
    once per card."""
    parts = anchors.select(
        "page_id", "url", *keep, "card_pos",
        html.raw_href(F.col("_anchor")).alias("_raw_href"),
        html.anchor_inner(F.col("_anchor")).alias("_inner"),
    )
    bare = parts.select(
        "page_id", "url", *keep, "card_pos", "_raw_href",
        html.bare_markup(F.col("_inner")).alias("_bare"),
        html.date_element(F.col("_inner")).alias("_date_element"),
    )
    decoded = bare.select(
        "page_id", "url", *keep, "card_pos",
        strip(html.decode_entities(F.col("_raw_href"))).alias("_href"),
        html.visible_text(F.col("_bare")).alias("card_text"),
        "_date_element",
    )
    return decoded.select(
        "page_id", *keep, "card_pos",
        html.resolve_url(F.col("_href"), F.col("url")).alias("href"),
        "card_text",
        html.date_hint(F.col("_date_element")).alias("date_hint"),
    )


def explode_cards(pages_with_cards: DataFrame, *keep: str) -> DataFrame:
    """One row per card: position from 0, absolute href, text and date hint."""
    return parse_anchors(explode_anchors(pages_with_cards, *keep), *keep)


def extract_cards(pages: DataFrame, href_part: str = ".htm") -> DataFrame:
    """page_id, card_pos, href, card_text for every listing anchor."""
    return explode_cards(with_page_cards(pages, href_part)).select(
        "page_id", "card_pos", "href", "card_text"
    )


def extract_date_hints(pages: DataFrame, href_part: str = ".htm") -> DataFrame:
    """page_id, card_pos, date_hint for every listing anchor."""
    return explode_cards(with_page_cards(pages, href_part)).select(
        "page_id", "card_pos", "date_hint"
    )


def cut_at_empty_page(labelled: DataFrame, category_rows: int) -> DataFrame:
    """Drop, per category, the first page without cards and every later page.

    ``labelled`` needs ``category``, ``page_no`` and ``n_cards``; any fetch of a
    page number being empty makes that number the cut. ``category_rows``
    bounds the number of categories (the catalog size).
    """
    first_empty = labelled.groupBy("category").agg(
        F.min(F.when(F.col("n_cards") == 0, F.col("page_no"))).alias("_first_empty")
    )
    first_empty = broadcast_if_within(first_empty, category_rows)
    return (
        labelled.join(first_empty, "category", "left")
        .where(F.col("_first_empty").isNull() | (F.col("page_no") < F.col("_first_empty")))
        .drop("_first_empty")
    )


def page_yield(cards: DataFrame) -> DataFrame:
    """Listings per category and page: distinct card ids, so re-delivered
    copies count once."""
    return cards.groupBy("category", "page_no").agg(
        F.countDistinct("card_id").alias("listings")
    )
