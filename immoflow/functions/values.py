"""Typing rules for staged text values: prices, counts, ages, dates, titles.

A value that cannot be read becomes NULL instead of failing the batch.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from immoflow import config, schemas
from immoflow.functions.text import WS, literal_map

PHONE = r"[0-9]{10}"
INTEGER_TEXT = rf"(?U)^{WS}*([+-]?[0-9]+){WS}*\z"
FOUR_DIGIT_YEAR = r"^[0-9]{4}\z"
DAY_MONTH = r"^([0-9]{1,2}) (\p{L}+)"
DAY_MONTH_START = r"^[0-9]{1,2} \p{L}"


def redact_phones(title: Column) -> Column:
    """Trim plain spaces, then replace each run of ten digits, left to right.

    Only titles are redacted; an eleventh digit stays and spaced numbers are
    left as they are.
    """
    return F.regexp_replace(F.trim(title), PHONE, config.PHONE_MARKER)


def parse_price(price: Column) -> Column:
    """All ASCII digits of the text as a whole number; none (or over 20) is NULL."""
    digits = F.regexp_replace(price, "[^0-9]", "")
    return F.when(F.length(digits) <= 20, digits.try_cast(schemas.PRICE))


def parse_count(value: Column) -> Column:
    """'N/A' and unreadable or out-of-range values become NULL."""
    number = F.regexp_extract(value, INTEGER_TEXT, 1)
    return F.when((value != config.NOT_FOUND) & (number != ""), number.try_cast("int"))


def property_age(build_year: Column, base_year: int = config.BASE_YEAR) -> Column:
    """Base year minus a build year of exactly four digits; may be negative."""
    return F.when(
        build_year.rlike(FOUR_DIGIT_YEAR), F.lit(base_year) - build_year.try_cast("int")
    )


def price_per_m2(price_dh: Column, surface_m2: Column) -> Column:
    """Exact decimal ratio, decimal(31,11), rounded half up; NULL for surface 0."""
    return F.try_divide(price_dh, surface_m2)


def _month_map() -> Column:
    return literal_map(
        (name, number)
        for names in (config.FRENCH_MONTHS, config.ENGLISH_MONTHS)
        for number, name in enumerate(names, start=1)
    )


def resolve_day_month(text: Column, as_of: dt.date | Column) -> Column:
    """'5 mars' or '12 March' as that day and month in the run date's year.

    French and English month names in any case are read; text after the month
    is ignored; an unknown word or an impossible day gives NULL.
    """
    day = F.regexp_extract(text, DAY_MONTH, 1).try_cast("int")
    month = F.try_element_at(_month_map(), F.lower(F.regexp_extract(text, DAY_MONTH, 2)))
    iso = F.concat_ws("-", F.year(F.lit(as_of)).cast("string"), month.cast("string"), day.cast("string"))
    return F.when(text.rlike(DAY_MONTH), F.try_to_date(iso, "yyyy-M-d"))


def joined_digits(text: Column) -> Column:
    """All ASCII digits of the text read as one number; NULL when there are
    none or when they exceed the 32-bit range (no such offset is a date)."""
    return F.regexp_replace(text, "[^0-9]", "").try_cast("int")


def relative_date_from_parts(text: Column, low: Column, n: Column,
                             as_of: dt.date | Column) -> Column:
    """:func:`resolve_relative_date` from the text, its lower-case form and
    its joined digits, each given as a column so it is computed once."""
    run_date = F.lit(as_of)
    max_days = F.datediff(run_date, F.to_date(F.lit("0001-01-01")))
    max_months = (F.year(run_date) - 1) * 12 + F.month(run_date) - 1
    days_back = F.when(n <= max_days, F.date_sub(run_date, n))
    months_back = F.when(n <= max_months, F.add_months(run_date, -n))
    return (
        F.when(low.contains("minute") | low.contains("heure"), run_date)
        .when(low.contains("jour"), days_back)
        .when(low.contains("mois"), months_back)
        .when(text.rlike(DAY_MONTH_START), resolve_day_month(text, as_of))
        .otherwise(run_date)
    )


def resolve_relative_date(text: Column, as_of: dt.date) -> Column:
    """Announcement date from French relative text, relative to ``as_of``.

    The first rule that applies wins (substring tests ignore case): minutes or
    hours give the run date; 'jour' subtracts N days and 'mois' N calendar
    months, N being all the digits of the text joined ('aujourd'hui' has none,
    so it is NULL); a leading 'day month' is read by :func:`resolve_day_month`;
    anything else, NULL included, is the run date. Dates before year 1 are NULL.
    """
    return relative_date_from_parts(text, F.lower(text), joined_digits(text), as_of)
