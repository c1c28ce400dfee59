"""Fixed values of the listing rules: markers, categories, thresholds, patterns."""

from __future__ import annotations

# Markers written by the card parser and the warehouse.
NOT_FOUND = "N/A"  # field not found on the card
NO_DISTRICT = "Autre secteur"  # a city was found without a district
NO_DATE = "Date Unknown"  # the card shows no relative date
RELATIVE_DATE_MARK = "il y a"
UNKNOWN_DISTRICT = "Unknown"  # a NULL district as the warehouse shows it
PHONE_MARKER = "[PHONE_REDACTED]"

MAX_PAGES = 50  # results pages read per category
MIN_PRICE = 100000  # prices at or below this are not listings for sale
IQR_K = 1.5  # fence width in interquartile ranges
BASE_YEAR = 2026  # property age is measured against this fixed year

# Plausible surfaces per category: (category, lowest allowed, highest allowed,
# lowest inclusive). None means unbounded. Categories not listed always pass.
SURFACE_RULES = (
    ("Appartement", 20, 1000, True),
    ("Villa_Riad", 80, None, False),
    ("Terrain_Ferme", 50, None, False),
    ("Bureau_Plateau", 10, None, False),
    ("Commerce", 10, None, False),
)

# Month names accepted in "day month" dates: French then English, lower case.
FRENCH_MONTHS = (
    "janvier", "février", "mars", "avril", "mai", "juin",
    "juillet", "août", "septembre", "octobre", "novembre", "décembre",
)
ENGLISH_MONTHS = (
    "january", "february", "march", "april", "may", "june",
    "july", "august", "september", "october", "november", "december",
)

# Column order of the raw CSV backup and of parsed cards.
RAW_TEXT_COLUMNS = (
    "category", "title", "price", "city", "district", "surface", "rooms",
    "bathrooms", "floor", "build_year", "link", "date_posted", "details",
)
