"""Explicit schemas of every stored table and landed input."""

from __future__ import annotations

from pyspark.sql import types as T

_S, _I, _L = T.StringType(), T.IntegerType(), T.LongType()
PRICE = T.DecimalType(20, 0)
RATIO = T.DecimalType(31, 11)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CATEGORY_CATALOG = _struct(("category", _S), ("base_url", _S))

RESULT_PAGES = _struct(
    ("page_id", _L), ("url", _S), ("html", _S), ("fetched_at", T.TimestampNTZType())
)

LISTING_CARDS = _struct(
    ("card_id", _L), ("category", _S), ("page_no", _I), ("card_pos", _I),
    ("href", _S), ("card_text", _S), ("date_hint", _S), ("landing_file", _S),
    ("captured_at", T.TimestampNTZType()), ("arrived_at", T.TimestampNTZType()),
)

RAW_TEXT = _struct(
    ("category", _S), ("title", _S), ("price", _S), ("city", _S), ("district", _S),
    ("surface", _S), ("rooms", _S), ("bathrooms", _S), ("floor", _S),
    ("build_year", _S), ("link", _S), ("date_posted", _S), ("details", _S),
)

RAW_LISTINGS = T.StructType(
    [T.StructField("id", _L, True)]
    + list(RAW_TEXT.fields)
    + [T.StructField("scraped_at", T.TimestampNTZType(), True)]
)

CLEAN_LISTINGS = _struct(
    ("id", _L), ("category", _S), ("title", _S), ("price_dh", PRICE), ("city", _S),
    ("district", _S), ("surface_m2", _I), ("rooms", _I), ("bathrooms", _I),
    ("floor", _I), ("property_age_years", _I), ("price_per_m2", RATIO),
    ("announcement_date", T.DateType()), ("link", _S),
    ("cleaned_at", T.TimestampNTZType()),
)

LISTING_SIGHTINGS = _struct(
    ("sighting_id", _L), ("link", _S), ("category", _S), ("title", _S), ("price_dh", PRICE),
    ("city", _S), ("district", _S), ("surface_m2", _I), ("rooms", _I), ("floor", _I), ("details", _S),
    ("seen_at", T.TimestampNTZType()), ("arrived_at", T.TimestampNTZType()),
)

DIM_LOCALISATION = _struct(("city", _S), ("district", _S))

DIM_TEMPS = _struct(
    ("date_key", _I), ("full_date", T.DateType()), ("year", _I), ("month", _I),
    ("month_name", _S),
)

DIM_CATEGORIES = _struct(("category_name", _S))

FACT_LISTINGS = _struct(
    ("id", _L), ("date_key", _I), ("category", _S), ("price_dh", PRICE),
    ("city", _S), ("district", _S), ("surface_m2", _I),
)

FEATURES = _struct(
    ("category", _S), ("price_dh", PRICE), ("city", _S), ("district", _S),
    ("surface_m2", _I), ("rooms", _I), ("bathrooms", _I), ("floor", _I),
    ("property_age_years", _I), ("price_per_m2", RATIO),
)

KNOWN_LOCATIONS = DIM_LOCALISATION

STORED_LISTINGS = CLEAN_LISTINGS

VALIDATION_RESULTS = _struct(
    ("check_name", _S), ("passed", T.BooleanType()), ("detail", _S),
    ("checked_at", T.TimestampNTZType()),
)

KEY_VIOLATIONS = _struct(
    ("key_name", _S), ("key_value", _S), ("problem", _S), ("rows", _L), ("load_id", _S),
)

LOAD_REJECTS = _struct(("load_id", _S), ("reason", _S), ("rows", _L))

# Schemas of the given input tables, by table name.
INPUT_TABLES = {
    "category_catalog": CATEGORY_CATALOG,
    "known_locations": KNOWN_LOCATIONS,
    "result_pages": RESULT_PAGES,
    "listing_cards": LISTING_CARDS,
    "raw_listings": RAW_LISTINGS,
    "stored_listings": STORED_LISTINGS,
    "listing_sightings": LISTING_SIGHTINGS,
}
