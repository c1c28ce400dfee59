"""Named jobs over what nightly runs saw (``listing_sightings``), like those of
:mod:`immoflow.plans.jobs`, and reference SQL for some of them."""

from __future__ import annotations

from immoflow.operators import sightings as ops
from immoflow.operators.level_breaks import price_level_breaks as level_breaks
from immoflow.operators.link_filter import build_link_filter, maybe_known
from immoflow.operators.losses import collection_losses as losses
from immoflow.operators.places import repair_place_names as repaired_places
from immoflow.operators.relisted import relisted_properties as relisted
from immoflow.plans.erasure import erase_sellers
from immoflow.session import run_folder
from immoflow.sources.tables import read_table


def time_on_market(spark, data_dir):
    """Share of each category's listings still online after so many days."""
    return ops.time_on_market(read_table(spark, data_dir, "listing_sightings"))


TIME_ON_MARKET = """WITH edges AS (
  SELECT min(seen_at)::DATE AS first_day, max(seen_at)::DATE AS last_day FROM listing_sightings
), times AS (
  SELECT category, min(seen_at)::DATE AS first, max(seen_at)::DATE AS last
  FROM listing_sightings WHERE link IS NOT NULL GROUP BY category, link
), known AS (
  SELECT category, last - first AS days, last < last_day - 7 AS ended FROM times, edges WHERE first > first_day
), steps AS (
  SELECT k.category, k.days, count(*) FILTER (k.ended) AS ended,
    (SELECT count(*) FROM known o WHERE o.category = k.category AND o.days >= k.days) AS at_risk
  FROM known k GROUP BY ALL HAVING count(*) FILTER (k.ended) > 0
)
SELECT category, days, at_risk, ended,
  product(1 - ended / at_risk) OVER (PARTITION BY category ORDER BY days) AS share_online FROM steps"""


def price_against_market(spark, data_dir):
    """Each sighting's price per m² beside the market level known on its day."""
    return ops.price_against_market(read_table(spark, data_dir, "listing_sightings"),
                                    read_table(spark, data_dir, "stored_listings"))


PRICE_AGAINST_MARKET = """WITH days AS (
  SELECT DISTINCT category, city, announcement_date AS day FROM stored_listings WHERE city IS NOT NULL
), levels AS (
  SELECT d.category, d.city, d.day, avg(s.price_per_m2::DOUBLE) AS level FROM days d JOIN stored_listings s
  ON s.category = d.category AND s.city = d.city AND s.announcement_date BETWEEN d.day - 29 AND d.day GROUP BY ALL
)
SELECT s.sighting_id, l.day, l.level, s.price_dh::DOUBLE / nullif(s.surface_m2, 0) / nullif(l.level, 0)
FROM listing_sightings s ASOF LEFT JOIN levels l
ON s.category = l.category AND s.city = l.city AND s.seen_at::DATE > l.day"""


def known_link_filter(spark, data_dir):
    """Which staged links may already be stored, from a summary of the stored ones."""
    known = build_link_filter(read_table(spark, data_dir, "stored_listings").select("link"),
                              f"{run_folder(spark, 'known_link_filter')}/links")
    return maybe_known(read_table(spark, data_dir, "raw_listings"), known)


def repair_place_names(spark, data_dir):
    """City and district names as sellers type them, with the stored ones they mean."""
    return repaired_places(read_table(spark, data_dir, "listing_sightings"),
                           read_table(spark, data_dir, "known_locations"))


def price_level_breaks(spark, data_dir):
    """Periods of one price level per category and city."""
    return level_breaks(read_table(spark, data_dir, "listing_sightings"))


def collection_losses(spark, data_dir):
    """Listings that each night's collection misses by stopping where it does."""
    return losses(read_table(spark, data_dir, "nightly_pages"), read_table(spark, data_dir, "category_catalog"),
                  run_folder(spark, "collection_losses"))


def erase_seller_data(spark, data_dir):
    """Rows erased from all layers because they show the number of someone who asked."""
    archive = read_table(spark, data_dir, "listing_sightings").withColumnRenamed("sighting_id", "id")
    layers = {"staging": read_table(spark, data_dir, "raw_listings"), "archive": archive,
              "clean": read_table(spark, data_dir, "stored_listings")}
    return erase_sellers(layers, read_table(spark, data_dir, "erasure_requests"), run_folder(spark, "erasure"))


def relisted_properties(spark, data_dir):
    """Properties put up again under a new link, with how sure that is."""
    return relisted(read_table(spark, data_dir, "listing_sightings"), run_folder(spark, "relisted"))


SIGHTING_SQL = {"time_on_market": TIME_ON_MARKET, "price_against_market": PRICE_AGAINST_MARKET}
