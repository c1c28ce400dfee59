"""Mapping place names as people type them to the stored locations.

Names are compared in a plain form. Two names at most two edits apart have a
common form with at most two characters deleted from each, so an equi-join on
those forms finds all candidates, and only they are compared in full.
"""

from __future__ import annotations

import unicodedata
from itertools import combinations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MOST_EDITS = 2


def plain_form(name: str) -> str:
    """Without accents, in lower case, each run of other signs as one space."""
    bare = "".join(c for c in unicodedata.normalize("NFD", name) if not unicodedata.category(c).startswith("M"))
    return " ".join("".join(c if c.isalpha() or c.isdecimal() else " " for c in bare.lower()).split())


def shortened(name: str) -> list[str]:
    """The name and every form with up to MOST_EDITS characters deleted."""
    return sorted({"".join(c for i, c in enumerate(name) if i not in gone)
                   for n in range(MOST_EDITS + 1) for gone in combinations(range(len(name)), n)})


def _plain(name: Column) -> Column:
    return F.pandas_udf(lambda names: names.map(plain_form, na_action="ignore"), "string")(name)


def _shortened(name: Column) -> Column:
    return F.pandas_udf(lambda names: pd.Series([shortened(n) for n in names]), "array<string>")(name)


def nearest_names(typed: DataFrame, stored: DataFrame, within: list[str]) -> DataFrame:
    """For each row of ``typed`` (``plain`` and the columns ``within``) the
    ``name`` of ``stored`` with the smallest edit distance, at most MOST_EDITS, among those
    equal in ``within``; ties go to the smaller name. Both have distinct rows."""
    longest = stored.agg(F.max(F.length("plain"))).first()[0] or 0
    # Much longer names are too far from every stored one.
    forms = typed.where(F.length("plain").between(1, longest + MOST_EDITS)).withColumn(
        "form", F.explode(_shortened(F.col("plain"))))
    known = stored.where(F.length("plain") > 0).select(
        *within, "name", F.col("plain").alias("other"), F.explode(_shortened(F.col("plain"))).alias("form"))
    edits = F.levenshtein("plain", "other")
    return forms.join(known, [*within, "form"]).where(edits <= MOST_EDITS).groupBy(*within, "plain").agg(
        F.min(F.struct(edits.alias("edits"), "name")).alias("best")).select(*within, "plain", "best.name")


def repair_place_names(sightings: DataFrame, locations: DataFrame) -> DataFrame:
    """Each distinct (city, district) with its number of sightings and the stored
    city and district that it means, NULL where none is near enough."""
    typed = sightings.groupBy("city", "district").agg(F.count(F.lit(1)).alias("sightings")).select(
        "*", _plain(F.col("city")).alias("plain_city"), _plain(F.col("district")).alias("plain_district"))
    cities = locations.where(F.col("city").isNotNull()).select(F.col("city").alias("name")).distinct() \
        .withColumn("plain", _plain(F.col("name")))
    by_city = nearest_names(typed.select(F.col("plain_city").alias("plain")).distinct(), cities, [])
    found = typed.join(by_city.select(F.col("plain").alias("plain_city"), F.col("name").alias("known_city")),
                       "plain_city", "left")
    districts = locations.dropna().select(
        F.col("city").alias("known_city"), F.col("district").alias("name")).distinct().withColumn("plain", _plain(F.col("name")))
    asked = found.select("known_city", F.col("plain_district").alias("plain")).dropna().distinct()
    by_district = nearest_names(asked, districts, ["known_city"]).select(
        "known_city", F.col("plain").alias("plain_district"), F.col("name").alias("known_district"))
    return found.join(by_district, ["known_city", "plain_district"], "left").select(
        "city", "district", "sightings", "known_city", "known_district")
