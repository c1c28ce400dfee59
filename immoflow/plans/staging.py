"""Stored results pages to staged rows: label pages, cut each category at its
first empty page, cut cards out of the kept pages, assign ids, parse them.

Card extraction scans each page once: the page-level card arrays are written
to the run's folder, and both the empty-page cut and the card rows read them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from immoflow import config
from immoflow.operators import cards as card_ops
from immoflow.operators import pages as page_ops
from immoflow.operators.cleaning import run_ts_literal
from immoflow.operators.ids import assign_ids
from immoflow.sources.scratch import materialize


def pages_to_staging(pages: DataFrame, catalog: DataFrame, offset: int, run_ts: dt.datetime,
                     work_dir: str, max_pages: int = config.MAX_PAGES) -> DataFrame:
    """Staged rows (15 columns) for the cards of the kept pages, unique ids
    above ``offset`` increasing with (page_id, card_pos). A page fetched
    twice yields its cards twice."""
    catalog_rows = catalog.count()
    labelled = page_ops.label_pages(pages, catalog, max_pages, catalog_rows)
    with_cards = page_ops.with_page_cards(labelled).select(
        "page_id", "url", "category", "page_no", "cards", F.size("cards").alias("n_cards")
    )
    with_cards = materialize(with_cards, f"{work_dir}/page_cards")
    kept = page_ops.cut_at_empty_page(with_cards, catalog_rows)
    # Ids are given to the raw anchors, so the range sampling behind them
    # never runs the card parsing; dropped cards leave gaps.
    anchors = assign_ids(page_ops.explode_anchors(kept, "category", "page_no"),
                         ["page_id", "card_pos"], offset)
    # Spark pushes a filter on computed columns below them and repeats their
    # whole expressions in it. It can't do so with the output of a generator.
    cards = page_ops.parse_anchors(anchors, "category", "page_no", "id").select(
        "id", "category", F.inline(F.array(F.struct("href", "card_text", "date_hint"))))
    readable = card_ops.filter_listing_links(card_ops.skip_bad_cards(cards))
    parsed = card_ops.parse_cards(readable, "id")
    return parsed.select(
        "id", *config.RAW_TEXT_COLUMNS, run_ts_literal(run_ts).alias("scraped_at")
    )
