"""Named jobs over a data folder: each takes ``(spark, data_dir)``, reads the
folder's tables, and returns a DataFrame.

The folder holds ``category_catalog``, ``known_locations``, ``result_pages``,
``listing_cards``, ``raw_listings`` (the staged batch) and ``stored_listings``
(the clean table as earlier runs left it), as ``<name>.parquet``. Jobs that
write create a fresh folder under the session's shared checkpoint folder and
return what they read back from it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from immoflow.functions import cards as fc
from immoflow.functions import values as fv
from immoflow.functions import warehouse as fw
from immoflow.functions.text import lines
from immoflow.operators import cards as card_ops
from immoflow.operators import cleaning, pages as page_ops, reports, warehouse
from immoflow.operators.comparables import appraise
from immoflow.operators.graph import shared_phone_clusters as phone_clusters
from immoflow.operators.history import price_history, rebuild_clean_rows
from immoflow.operators.ids import assign_ids as number_rows, id_offset
from immoflow.operators.model import holdout_predictions
from immoflow.operators.typed import type_listings as typed_batch
from immoflow.operators.validation import run_checks
from immoflow.plans import daily
from immoflow.plans.staging import pages_to_staging as stage_pages
from immoflow.session import run_folder
from immoflow.sources import csv_io
from immoflow.sources.store import (CLEAN, DIM_CATEGORY, DIM_DATE, DIM_LOCATION, FACT,
                                    FEATURES, STAGING, ListingStore)
from immoflow.sources.tables import read_table, table_path

# The run date and run time the stored tables were collected for.
AS_OF = dt.date(2026, 3, 31)
RUN_TS = dt.datetime(2026, 3, 31, 2, 12, 0)


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def _typed(spark, data_dir, keep_raw=()) -> DataFrame:
    return typed_batch(_t(spark, data_dir, "raw_listings"), AS_OF, keep_raw)


def _store(spark: SparkSession, purpose: str, earlier: dict[str, str] | None = None) -> ListingStore:
    store = ListingStore(spark, run_folder(spark, purpose), earlier or {})
    store.init_layers()
    return store


def stored_tables(data_dir: str) -> dict[str, str]:
    """Where earlier runs left the clean table and the location dimension."""
    return {CLEAN: table_path(data_dir, "stored_listings"),
            DIM_LOCATION: table_path(data_dir, "known_locations")}


# -- cards ---------------------------------------------------------------------

def _distinct_cards(spark, data_dir, *cols) -> DataFrame:
    return card_ops.distinct_cards(_t(spark, data_dir, "listing_cards"), *cols)


def card_lines(spark, data_dir):
    """Each distinct card's non-blank lines, stripped of Unicode white space."""
    return _distinct_cards(spark, data_dir, "card_text").select(
        "card_id", lines(F.col("card_text")).alias("lines"))


def extract_title(spark, data_dir):
    """Each card's title: its first line cut before any size, room or floor fragment."""
    return _distinct_cards(spark, data_dir, "card_text").select(
        "card_id", fc.extract_title(lines(F.col("card_text"))).alias("title"))


def extract_price(spark, data_dir):
    """Each card's price text: digits and spaces before the first 'DH', spaces removed."""
    return _distinct_cards(spark, data_dir, "card_text").select(
        "card_id", fc.extract_price(F.col("card_text")).alias("price"))


def extract_location(spark, data_dir):
    """Each card's city and district from its first 'dans City, District' phrase."""
    cards = _distinct_cards(spark, data_dir, "card_text")
    city, district = fc.extract_location(F.col("card_text"))
    return cards.select("card_id", city.alias("city"), district.alias("district"))


def extract_surface(spark, data_dir):
    """Each card's surface text: ASCII digits right before the first 'm²'."""
    return _distinct_cards(spark, data_dir, "card_text").select(
        "card_id", fc.extract_surface(F.col("card_text")).alias("surface"))


def extract_rooms(spark, data_dir):
    """Each card's room count text: digits before the first 'chambre', any case."""
    return _distinct_cards(spark, data_dir, "card_text").select(
        "card_id", fc.extract_rooms(F.col("card_text")).alias("rooms"))


def extract_bathrooms(spark, data_dir):
    """Each card's bathroom count text: digits before 'sdb' or 'salle(s) de bain'."""
    return _distinct_cards(spark, data_dir, "card_text").select(
        "card_id", fc.extract_bathrooms(F.col("card_text")).alias("bathrooms"))


def extract_floor(spark, data_dir):
    """Each card's floor text: digits before 'étage' or 'etage', any case."""
    return _distinct_cards(spark, data_dir, "card_text").select(
        "card_id", fc.extract_floor(F.col("card_text")).alias("floor"))


def extract_date_text(spark, data_dir):
    """Each card's date text: its last non-blank line."""
    return _distinct_cards(spark, data_dir, "card_text").select(
        "card_id", fc.extract_date_text(lines(F.col("card_text"))).alias("date_text"))


def repair_date_text(spark, data_dir):
    """Each card's date, taken from the page's date hint when the last line is the price."""
    cards = _distinct_cards(spark, data_dir, "card_text", "date_hint")
    date_text = fc.extract_date_text(lines(F.col("card_text")))
    return cards.select(
        "card_id", fc.repair_date_text(date_text, F.col("date_hint")).alias("date_posted"))


def skip_bad_cards(spark, data_dir):
    """Landed cards that can be read: href and text present (empty text kept)."""
    return card_ops.skip_bad_cards(_t(spark, data_dir, "listing_cards")).select(
        "card_id", "href", "card_text")


def filter_listing_links(spark, data_dir):
    """Landed cards whose href looks like a listing ('/vi/' or '.htm')."""
    return card_ops.filter_listing_links(_t(spark, data_dir, "listing_cards")).select(
        "card_id", "href")


def _readable_cards(spark, data_dir) -> DataFrame:
    return card_ops.filter_listing_links(
        card_ops.skip_bad_cards(_t(spark, data_dir, "listing_cards")))


def parse_cards(spark, data_dir):
    """Readable landed cards parsed into the 13 staged text columns."""
    return card_ops.parse_cards(_readable_cards(spark, data_dir), key="card_id")


def page_yield(spark, data_dir):
    """Listings per category and results page, each card id counted once."""
    return page_ops.page_yield(_readable_cards(spark, data_dir))


def assign_ids(spark, data_dir):
    """Gap-free ids for every landed card row in card order, after every stored id."""
    offset = id_offset(_t(spark, data_dir, "raw_listings"), _t(spark, data_dir, "stored_listings"))
    cards = _t(spark, data_dir, "listing_cards").select("card_id")
    return number_rows(cards, ["card_id"], offset).select("card_id", "id")


# -- pages -----------------------------------------------------------------------

def _labelled(spark, data_dir) -> DataFrame:
    return page_ops.label_pages(_t(spark, data_dir, "result_pages"),
                                _t(spark, data_dir, "category_catalog"))


def label_pages(spark, data_dir):
    """Category and page number of each stored results page (catalog pages 1 to 50)."""
    return _labelled(spark, data_dir).select("page_id", "category", "page_no")


def extract_cards(spark, data_dir):
    """Listing anchors of every stored page: position, absolute link and visible text."""
    return page_ops.extract_cards(_t(spark, data_dir, "result_pages"))


def extract_date_hint(spark, data_dir):
    """Date hint of every listing anchor: the first element mentioning 'il y a'."""
    return page_ops.extract_date_hints(_t(spark, data_dir, "result_pages"))


def cut_at_empty_page(spark, data_dir):
    """Labelled pages before each category's first page without cards."""
    catalog = _t(spark, data_dir, "category_catalog")
    rows = catalog.count()
    labelled = page_ops.label_pages(_t(spark, data_dir, "result_pages"), catalog, catalog_rows=rows)
    counted = page_ops.with_page_cards(labelled).withColumn("n_cards", F.size("cards"))
    return page_ops.cut_at_empty_page(counted, rows).select("page_id", "category", "page_no")


def pages_to_staging(spark, data_dir):
    """Stage the cards of stored pages into a new store and back them up."""
    store = _store(spark, "pages_to_staging")
    offset = id_offset(_t(spark, data_dir, "raw_listings"), _t(spark, data_dir, "stored_listings"))
    staged = stage_pages(_t(spark, data_dir, "result_pages"),
                         _t(spark, data_dir, "category_catalog"), offset, RUN_TS,
                         f"{store.root}/work")
    store.stage_load(staged, "pages")
    csv_io.append_raw_backup(store.read_load("pages"), f"{store.root}/backup", "pages")
    return store.read(STAGING)


# -- typing ------------------------------------------------------------------------

def _raw(spark, data_dir) -> DataFrame:
    return _t(spark, data_dir, "raw_listings")


def type_listings(spark, data_dir):
    """The staged batch typed in one pass: redacted title, numbers, age and date."""
    return _typed(spark, data_dir)


def redact_phones(spark, data_dir):
    """Staged titles trimmed, with every run of ten digits redacted."""
    return _raw(spark, data_dir).select("id", fv.redact_phones(F.col("title")).alias("title"))


def parse_price(spark, data_dir):
    """Staged prices as whole numbers from their ASCII digits."""
    return _raw(spark, data_dir).select("id", fv.parse_price(F.col("price")).alias("price_dh"))


def parse_counts(spark, data_dir):
    """Staged surface, rooms, bathrooms and floor as integers (unreadable ones NULL)."""
    return _raw(spark, data_dir).select(
        "id",
        fv.parse_count(F.col("surface")).alias("surface_m2"),
        fv.parse_count(F.col("rooms")).alias("rooms"),
        fv.parse_count(F.col("bathrooms")).alias("bathrooms"),
        fv.parse_count(F.col("floor")).alias("floor"),
    )


def property_age(spark, data_dir):
    """Staged property ages against the fixed base year, from four-digit build years."""
    return _raw(spark, data_dir).select(
        "id", fv.property_age(F.col("build_year")).alias("property_age_years"))


def price_per_m2(spark, data_dir):
    """Exact decimal price per m² of every staged row."""
    raw = _raw(spark, data_dir)
    return raw.select("id", fv.price_per_m2(
        fv.parse_price(F.col("price")), fv.parse_count(F.col("surface"))).alias("price_per_m2"))


def resolve_relative_date(spark, data_dir):
    """Announcement date of every staged row from its relative date text."""
    return _typed(spark, data_dir).select("id", "announcement_date")


def resolve_day_month(spark, data_dir):
    """Dates of staged 'day month' texts ('5 mars', '12 March') in the run year."""
    return _raw(spark, data_dir).select(
        "id", fv.resolve_day_month(F.col("date_posted"), AS_OF).alias("day_month_date"))


# -- cleaning ----------------------------------------------------------------------

def category_quartiles(spark, data_dir):
    """Exact interpolated p25 and p75 of prices above the floor per staged category."""
    return cleaning.category_quartiles(_typed(spark, data_dir))


def approx_category_quartiles(spark, data_dir):
    """Approximate p25 and p75 per staged category, for very large batches."""
    return cleaning.approx_category_quartiles(_typed(spark, data_dir))


def iqr_fences(spark, data_dir):
    """Lower and upper price fences per staged category (1.5 IQR around the quartiles)."""
    return cleaning.iqr_fences(cleaning.category_quartiles(_typed(spark, data_dir)))


def category_fence_report(spark, data_dir):
    """Per staged category: quartiles, fences and priced rows below, within, above."""
    return cleaning.fence_report(_typed(spark, data_dir))


def filter_outliers(spark, data_dir):
    """Typed staged rows priced within their category's fences."""
    typed = _typed(spark, data_dir)
    return cleaning.filter_outliers(typed, cleaning.batch_fences(typed)).select(
        "id", "category", "price_dh")


def filter_valid(spark, data_dir):
    """Typed staged rows with a price, a positive surface and a date."""
    return cleaning.filter_valid(_typed(spark, data_dir)).select("id")


def filter_price_floor(spark, data_dir):
    """Typed staged rows priced strictly above 100,000."""
    return cleaning.filter_price_floor(_typed(spark, data_dir)).select("id", "price_dh")


def filter_surface_rules(spark, data_dir):
    """Typed staged rows with a surface plausible for their category."""
    return cleaning.filter_surface_rules(_typed(spark, data_dir)).select(
        "id", "category", "surface_m2")


def _classified(spark, data_dir, keep_raw=()) -> DataFrame:
    typed = _typed(spark, data_dir, keep_raw)
    stored_links = cleaning.stored_link_set(_t(spark, data_dir, "stored_listings"))
    return cleaning.classify(typed, cleaning.batch_fences(typed), stored_links)


def dedup_by_link(spark, data_dir):
    """Rows passing every filter, one per link (lowest id), NULL links all kept."""
    return cleaning.dedup_by_link(_classified(spark, data_dir)).select("id", "link")


def clean_listings_batch(spark, data_dir):
    """The rows one staged batch adds to the clean table."""
    return cleaning.to_clean_rows(_classified(spark, data_dir), RUN_TS)


def cleaning_rejects_by_reason(spark, data_dir):
    """Staged rows per first failing cleaning rule, and how many were kept."""
    return cleaning.rejects_by_reason(_classified(spark, data_dir))


def quarantine_rejected_rows(spark, data_dir):
    """Write every rejected staged row with its reason to a quarantine table."""
    raw_cols = [c for c in _raw(spark, data_dir).columns if c != "id"]
    classified = _classified(spark, data_dir, tuple(raw_cols))
    rejected = classified.where(F.col("reason") != cleaning.KEPT).select(
        "id", *[F.col(f"raw_{c}").alias(c) for c in raw_cols], "reason")
    store = _store(spark, "quarantine")
    store.write_extra("staging.quarantine", rejected, mode="overwrite")
    return store.read_extra("staging.quarantine").select(
        "id", "reason", "link", "price", "date_posted")


def new_vs_known_links(spark, data_dir):
    """Per staged category: rows, distinct links, links already stored, new links."""
    return reports.new_vs_known_links(
        _raw(spark, data_dir), cleaning.stored_link_set(_t(spark, data_dir, "stored_listings")))


def stored_link_price_drift(spark, data_dir):
    """Staged links already stored, with stored and staged prices."""
    return reports.stored_link_price_drift(_raw(spark, data_dir),
                                           _t(spark, data_dir, "stored_listings"))


def duplicate_link_report(spark, data_dir):
    """Links on two or more staged rows, with copies and distinct prices."""
    return reports.duplicate_link_report(_raw(spark, data_dir))


def staging_marker_profile(spark, data_dir):
    """Per staged text column: NULLs, 'N/A' markers, empty and blank values."""
    return reports.staging_marker_profile(_raw(spark, data_dir))


def approx_distinct_links(spark, data_dir):
    """Approximate distinct links per staged category from a mergeable sketch."""
    return reports.approx_distinct_links(_raw(spark, data_dir))


def shared_phone_clusters(spark, data_dir):
    """Staged links connected through shared phone numbers, with cluster ids."""
    return phone_clusters(_raw(spark, data_dir), run_folder(spark, "phone_clusters"))


# -- warehouse -----------------------------------------------------------------------

def _clean(spark, data_dir) -> DataFrame:
    return _t(spark, data_dir, "stored_listings")


def fill_district(spark, data_dir):
    """Each clean row's district as the warehouse shows it (NULL as 'Unknown')."""
    return _clean(spark, data_dir).select(
        "id", fw.fill_district(F.col("district")).alias("district"))


def date_key(spark, data_dir):
    """Each clean row's yyyyMMdd date key."""
    return _clean(spark, data_dir).select(
        "id", fw.date_key(F.col("announcement_date")).alias("date_key"))


def dim_localisation(spark, data_dir):
    """New location pairs of the clean table, written to the dimension."""
    store = _store(spark, "dim_localisation")
    store.append(DIM_LOCATION, warehouse.new_locations(
        _clean(spark, data_dir), _t(spark, data_dir, "known_locations")))
    return store.read(DIM_LOCATION)


def dim_temps(spark, data_dir):
    """Date dimension rows for every observed announcement date, written insert-only."""
    store = _store(spark, "dim_temps")
    store.append(DIM_DATE, warehouse.new_dates(_clean(spark, data_dir), store.read(DIM_DATE)))
    return store.read(DIM_DATE)


def dim_categories(spark, data_dir):
    """Category dimension rows, written insert-only."""
    store = _store(spark, "dim_categories")
    store.append(DIM_CATEGORY,
                 warehouse.new_categories(_clean(spark, data_dir), store.read(DIM_CATEGORY)))
    return store.read(DIM_CATEGORY)


def fact_listings(spark, data_dir):
    """The fact table rebuilt in full from the clean table."""
    store = _store(spark, "fact_listings")
    store.replace(FACT, warehouse.fact_listings(_clean(spark, data_dir)))
    return store.read(FACT)


def feature_table(spark, data_dir):
    """The flat feature table rebuilt in full from the clean table."""
    store = _store(spark, "feature_table")
    store.replace(FEATURES, warehouse.feature_table(_clean(spark, data_dir)))
    return store.read(FEATURES)


def load_star_schema(spark, data_dir):
    """Dimensions extended insert-only, then the fact table replaced."""
    store = _store(spark, "star_schema", stored_tables(data_dir))
    daily.load_warehouse(store)
    return store.read(FACT)


def district_price_report(spark, data_dir):
    """Listings and rounded mean price per m² per city and district."""
    return reports.district_price_report(_clean(spark, data_dir))


def layer_counts(spark, data_dir):
    """Row counts of the clean layer and the fact table built from it."""
    clean = _clean(spark, data_dir)
    return reports.layer_counts(clean, warehouse.fact_listings(clean))


def district_missing_rate(spark, data_dir):
    """Per city: facts, facts with an 'Unknown' district, and their share."""
    return reports.district_missing_rate(warehouse.fact_listings(_clean(spark, data_dir)))


def orphaned_facts(spark, data_dir):
    """Facts whose city and district have no location dimension row."""
    return reports.orphaned_facts(warehouse.fact_listings(_clean(spark, data_dir)),
                                  _t(spark, data_dir, "known_locations"))


def price_sanity(spark, data_dir):
    """Min, max and mean price of the fact and feature tables."""
    clean = _clean(spark, data_dir)
    return reports.price_sanity(warehouse.fact_listings(clean), warehouse.feature_table(clean))


def check_keys(spark, data_dir):
    """Key violations of the clean table: NULL or repeated ids, repeated links, NULL cities."""
    return reports.check_keys(_clean(spark, data_dir))


def validation_suite(spark, data_dir):
    """Build fact, features and the extended location dimension, run the
    layer checks, and keep their results in the store."""
    store = _store(spark, "validation", stored_tables(data_dir))
    daily.load_warehouse(store)
    results = run_checks(store.read(CLEAN), store.read(FACT), store.read(FEATURES),
                         store.read(DIM_LOCATION), RUN_TS)
    store.write_extra("checks.validation_results", results)
    return store.read_extra("checks.validation_results").select(
        "check_name", "passed", "detail")


def monthly_category_prices(spark, data_dir):
    """Listings and mean price per m² by announcement month and category."""
    return reports.monthly_category_prices(_clean(spark, data_dir))


def top_districts_per_city(spark, data_dir):
    """The three priciest districts per m² of each city (five listings or more)."""
    return reports.top_districts_per_city(_clean(spark, data_dir))


def city_price_m2_quartiles(spark, data_dir):
    """Exact p25, median and p75 of price per m² per city."""
    return reports.city_price_m2_quartiles(_clean(spark, data_dir))


def approx_city_price_m2_median(spark, data_dir):
    """Approximate median price per m² per city."""
    return reports.approx_city_price_m2_median(_clean(spark, data_dir))


def price_m2_model(spark, data_dir):
    """Held-out predictions of a model trained on the feature table."""
    return holdout_predictions(warehouse.feature_table(_clean(spark, data_dir)))


# -- tables and runs ---------------------------------------------------------------

def init_layers(spark, data_dir):
    """Create the layers on a store whose clean table already holds the stored
    rows, create them again, and list every table with its row count: the
    second pass creates nothing and loses nothing."""
    store = _store(spark, "init_layers", stored_tables(data_dir))
    again = store.init_layers()
    rows = [(t, len(store.schema(t).fields), t in again) for t in store.tables()]
    listing = spark.createDataFrame(rows, "table_name string, columns int, created_again boolean")
    counts = None
    for t in store.tables():
        c = store.read(t).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(t).alias("table_name"), "row_count")
        counts = c if counts is None else counts.unionByName(c)
    return listing.join(counts, "table_name")


def purge_staging(spark, data_dir):
    """Stage the batch, then purge it: the table stays, empty, with its schema."""
    store = _store(spark, "purge")
    store.stage_load(_raw(spark, data_dir), "batch")
    removed = store.purge_staging()
    return spark.createDataFrame([(removed,)], "rows_removed bigint")


NEXT_LOAD_FROM = dt.datetime(2026, 2, 15)


def ids_after_purge(spark, data_dir):
    """Ids of two loads of cards, staged and purged one after the other: they
    rise from load to load, though no staged row shows the last id any more."""
    store = _store(spark, "ids_after_purge")
    store.stage_load(_raw(spark, data_dir), "1")
    store.purge_staging()
    cards = _t(spark, data_dir, "listing_cards")
    # Cards without an arrival time belong to the later load.
    late = F.coalesce(F.col("arrived_at") >= F.lit(NEXT_LOAD_FROM), F.lit(True))
    stored = id_offset(_clean(spark, data_dir))
    loads = []
    for load_no, rows in ((2, cards.where(~late)), (3, cards.where(late))):
        numbered = number_rows(rows.select("card_id", "category", "href", "card_text"), ["card_id"],
                               max(stored, daily.next_id_offset(store)))
        known = {"id": "id", "category": "category", "link": "href", "details": "card_text"}
        store.stage_load(numbered.select([
            (F.col(known[c]) if c in known else F.lit(None)).alias(c)
            for c in store.schema(STAGING).fieldNames()]), str(load_no))
        store.purge_staging()
        loads.append(numbered.select(F.lit(load_no).alias("load_no"), "card_id", "id"))
    return loads[0].unionByName(loads[1])


def backup_raw_csv(spark, data_dir):
    """Append the batch to a raw CSV backup and read this run's rows back."""
    store = _store(spark, "raw_backup")
    folder = csv_io.append_raw_backup(_raw(spark, data_dir), f"{store.root}/backup", "run-1")
    return csv_io.read_raw_backup(spark, folder)


def export_clean_csv(spark, data_dir):
    """Overwrite a clean CSV export with the whole clean table; returns rows written."""
    store = _store(spark, "clean_export")
    written = csv_io.export_clean_csv(_clean(spark, data_dir), f"{store.root}/export")
    return spark.createDataFrame([(written,)], "rows_written bigint")


def daily_listing_run(spark, data_dir):
    """The whole run over this folder's cards against its stored rows; returns
    the clean table after the run."""
    store = _store(spark, "daily_run", stored_tables(data_dir))
    daily.run_cards(store, _t(spark, data_dir, "listing_cards"), AS_OF, RUN_TS,
                    f"{store.root}/backup", f"{store.root}/export")
    return store.read(CLEAN)


def district_price_trend(spark, data_dir):
    """Monthly listings and mean price per m² per district, with the change from the previous month."""
    return reports.district_price_trend(_clean(spark, data_dir))


def listing_age_profile(spark, data_dir):
    """Clean listings per category by days since announcement."""
    return reports.listing_age_profile(_clean(spark, data_dir), AS_OF)


# -- history and market --------------------------------------------------------------

def rebuild_clean_history(spark, data_dir):
    """The clean table rebuilt from all staged rows as if each day's run had
    happened in turn, written to a new store."""
    store = _store(spark, "rebuilt_history")
    store.append(CLEAN, rebuild_clean_rows(_raw(spark, data_dir), f"{store.root}/work"))
    return store.read(CLEAN)


def listing_price_history(spark, data_dir):
    """Every asking price of each link, staged or stored, and from when to when it held."""
    typed = _typed(spark, data_dir, ("scraped_at",))
    believable = cleaning.filter_outliers(cleaning.filter_price_floor(typed), cleaning.batch_fences(typed))
    return price_history(believable.withColumnRenamed("raw_scraped_at", "seen_at"),
                         _clean(spark, data_dir))


def appraise_by_comparables(spark, data_dir):
    """Every clean listing's price beside the five of its district closest in size."""
    return appraise(_clean(spark, data_dir))


def market_price_index(spark, data_dir):
    """Monthly price index over categories and cities on offer in both months."""
    return reports.market_price_index(_clean(spark, data_dir))


def collection_health(spark, data_dir):
    """Rows staged and rows with unread fields per day and category, beside the week before."""
    return reports.collection_health(_raw(spark, data_dir))


def category_price_outlier_share(spark, data_dir):
    """Share of priced rows outside their category's fences, per staging load."""
    typed = _typed(spark, data_dir, ("scraped_at",))
    return reports.outlier_share_by_load(
        typed.withColumn("load_date", F.to_date("raw_scraped_at")), cleaning.batch_fences(typed))
