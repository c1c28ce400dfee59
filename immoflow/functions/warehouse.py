"""Column rules of the warehouse layer."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from immoflow import config


def fill_district(district: Column) -> Column:
    """NULL becomes 'Unknown'; 'N/A' and 'Autre secteur' stay as they are."""
    return F.coalesce(district, F.lit(config.UNKNOWN_DISTRICT))


def date_key(d: Column) -> Column:
    """The date as the integer yyyyMMdd."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def month_name(d: Column) -> Column:
    """English month name right-padded to nine characters ('May      ')."""
    return F.rpad(F.date_format(d, "MMMM"), 9, " ")
