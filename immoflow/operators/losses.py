"""Listings that a night's collection misses by the places where it stops."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from immoflow import config
from immoflow.operators import pages as page_ops
from immoflow.sources.scratch import materialize

JUST_POSTED = "(?i)minute|heure"


def collection_losses(pages: DataFrame, catalog: DataFrame, work_dir: str,
                      max_pages: int = config.MAX_PAGES) -> DataFrame:
    """Per night and category: links on the pages that collection reads, links
    that stand only on pages behind the first empty one or behind ``max_pages``,
    and those of them posted minutes or hours ago.

    A lost link is on no collected page of that night, whatever the category.
    Each page is parsed once; links are counted once per night and category."""
    labelled = page_ops.label_pages(pages, catalog, max_pages=1_000_000_000)
    with_cards = materialize(page_ops.with_page_cards(labelled).select(
        "page_id", "url", "category", "page_no", F.to_date("fetched_at").alias("night"), "cards"), f"{work_dir}/pages")
    segment = ["night", "category"]
    stops = with_cards.groupBy(*segment).agg(
        F.min(F.when(F.size("cards") == 0, F.col("page_no"))).alias("empty"))
    cards = page_ops.parse_anchors(page_ops.explode_anchors(with_cards, "page_no", *segment), "page_no", *segment)
    read = (F.col("page_no") <= max_pages) & (F.col("empty").isNull() | (F.col("page_no") < F.col("empty")))
    links = materialize(
        cards.join(stops, segment).select(*segment, "href", read.alias("read"),
                                          F.col("date_hint").rlike(JUST_POSTED).alias("new"))
        .groupBy(*segment, "href").agg(F.bool_or("read").alias("read"), F.bool_or(~F.col("read")).alias("behind"),
                                       F.bool_or(~F.col("read") & F.col("new")).alias("new")), f"{work_dir}/links")
    collected = links.where("read").select("night", "href").distinct()
    lost = links.where("behind").join(collected, ["night", "href"], "left_anti")
    counted = links.where("read").select(*segment, F.lit(1).alias("read"), F.lit(0).alias("lost"), F.lit(0).alias("new")) \
        .unionByName(lost.select(*segment, F.lit(0).alias("read"), F.lit(1).alias("lost"), F.col("new").cast("int")))
    sums = counted.groupBy(*segment).agg(*[F.sum(c).alias(c) for c in ("read", "lost", "new")])
    return stops.join(sums, segment, "left").select(
        *segment, *[F.coalesce(c, F.lit(0)).cast("long").alias(name) for c, name in (
            ("read", "collected_links"), ("lost", "lost_links"), ("new", "lost_new_links"))])
