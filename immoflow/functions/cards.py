"""Field extraction from a card's visible text.

Each extractor takes the first match anywhere in the text and returns the
``N/A`` marker when there is none; all outputs are strings, as staged.
Digits are ASCII digits only.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from immoflow import config
from immoflow.functions.text import WS, WS_CHARS, first_or, last_or, lines, strip

# Title: from the first size, room or floor fragment to the end of the line.
TITLE_CUT = rf"(?iUd)[0-9]+{WS}*(?:m²|ch|sdb|étage).*"
# Price: a run of digits and white space before "DH", any case.
PRICE_RUN = rf"(?iU)([0-9{WS_CHARS}]+){WS}*dh"
# Location: "dans City" optionally followed by ", District".
LOCATION = rf"(?U)dans{WS}+([^,\n]+)(?:,{WS}*([^,\n]+))?"
SURFACE = rf"(?U)([0-9]+){WS}*m²"
ROOMS = rf"(?iU)([0-9]+){WS}*chambre"
BATHROOMS = rf"(?iU)([0-9]+){WS}*(?:sdb|salles?{WS}*de{WS}*bain)"
FLOOR = rf"(?iU)([0-9]+){WS}*[ée]tage"


def card_lines(text: Column) -> Column:
    """The card's non-blank lines, each stripped of Unicode white space."""
    return lines(text)


def _first_digits(text: Column, pattern: str) -> Column:
    found = F.regexp_extract(F.coalesce(text, F.lit("")), pattern, 1)
    return F.when(found != "", found).otherwise(F.lit(config.NOT_FOUND))


def extract_title(card_lines: Column) -> Column:
    """First line without its size/room/floor fragment; may end up empty."""
    first = first_or(card_lines, config.NOT_FOUND)
    return strip(F.regexp_replace(first, TITLE_CUT, ""))


def extract_price(text: Column) -> Column:
    """Digits and spaces before 'DH'; plain spaces removed, then stripped.

    The run may cross lines, so a line ending in a digit just above the price
    joins it ('3' over '850 000 DH' gives '3\\n850000'), and a word such as
    'Dhar' after a space gives an empty price.
    """
    t = F.coalesce(text, F.lit(""))
    run = F.regexp_extract(t, PRICE_RUN, 1)
    return F.when(t.rlike(PRICE_RUN), strip(F.replace(run, F.lit(" "), F.lit("")))).otherwise(
        F.lit(config.NOT_FOUND)
    )


def extract_location(text: Column) -> tuple[Column, Column]:
    """(city, district) from the first 'dans City, District' phrase."""
    t = F.coalesce(text, F.lit(""))
    whole = F.regexp_extract(t, LOCATION, 0)
    city_raw = F.regexp_extract(t, LOCATION, 1)
    district_raw = F.regexp_extract(t, LOCATION, 2)
    found = whole != ""
    city = F.when(found, strip(city_raw)).otherwise(F.lit(config.NOT_FOUND))
    district = (
        F.when(~found, F.lit(config.NOT_FOUND))
        .when(district_raw == "", F.lit(config.NO_DISTRICT))
        .otherwise(strip(district_raw))
    )
    return city, district


def extract_surface(text: Column) -> Column:
    """Digits right before 'm²' (case-sensitive; 'm2' does not count)."""
    return _first_digits(text, SURFACE)


def extract_rooms(text: Column) -> Column:
    return _first_digits(text, ROOMS)


def extract_bathrooms(text: Column) -> Column:
    return _first_digits(text, BATHROOMS)


def extract_floor(text: Column) -> Column:
    """Digits right before 'étage'/'etage'; 'Étage 3' does not count."""
    return _first_digits(text, FLOOR)


def extract_date_text(card_lines: Column) -> Column:
    """The card's last non-blank line, where the relative date usually is."""
    return last_or(card_lines, config.NOT_FOUND)


def repair_date_text(date_text: Column, date_hint: Column) -> Column:
    """Use the page's date hint when the last line is the price (contains 'DH')."""
    hint = F.coalesce(date_hint, F.lit(config.NO_DATE))
    return F.when((date_text == "") | date_text.contains("DH"), hint).otherwise(date_text)
