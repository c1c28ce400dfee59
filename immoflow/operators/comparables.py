"""Appraising listings by similar ones nearby."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from immoflow.functions.warehouse import fill_district

PLACE = ("category", "city", "district")


def appraise(clean: DataFrame, k: int = 5) -> DataFrame:
    """Each listing with the mean price per m² of the ``k`` others of its
    category, city and district that are closest in surface (ties: smaller id).

    Listings are never paired with each other. Of every surface in a district
    only the k + 1 smallest ids can be anyone's comparables, and only the k next
    surfaces on either side can hold them. So each surface gets one short list
    of candidates, which all of its listings share, leaving out themselves. A
    listing without a city has no comparables.
    """
    rows = clean.select("id", "category", "city", fill_district(F.col("district")).alias("district"),
                        "surface_m2", "price_dh", F.col("price_per_m2").cast("double").alias("price_m2"))
    first_ids = Window.partitionBy(*PLACE, "surface_m2").orderBy("id")
    surfaces = (
        rows.where(F.col("city").isNotNull()).withColumn("_n", F.row_number().over(first_ids))
        .where(F.col("_n") <= k + 1)
        .groupBy(*PLACE, "surface_m2")
        .agg(F.collect_list(F.struct("surface_m2", "id", "price_m2")).alias("_own"))
    )
    around = Window.partitionBy(*PLACE).orderBy("surface_m2").rowsBetween(-k, k)
    nearest = F.slice(F.array_sort(F.transform(
        F.flatten(F.collect_list("_own").over(around)),
        lambda c: F.struct(F.abs(c["surface_m2"] - F.col("surface_m2")).alias("apart"),
                           c["id"].alias("id"), c["price_m2"].alias("price_m2")))), 1, k + 1)
    candidates = surfaces.select(*PLACE, "surface_m2", nearest.alias("_nearest"))
    own_id = F.col("id")
    others = F.slice(F.filter("_nearest", lambda c: c["id"] != own_id), 1, k)
    compared = rows.join(candidates, [*PLACE, "surface_m2"], "left").select(
        "id", "surface_m2", "price_dh", F.coalesce(others, F.array()).alias("_others"))
    total = F.aggregate("_others", F.lit(0.0), lambda sum_, c: sum_ + c["price_m2"])
    means = compared.select(
        "id", "surface_m2", "price_dh", F.size("_others").alias("comparables"),
        F.try_divide(total, F.size("_others")).alias("comparable_price_m2"))
    estimate = F.col("comparable_price_m2") * F.col("surface_m2")
    return means.select("id", "comparables", "comparable_price_m2", estimate.alias("estimated_price"),
                        F.try_divide(F.col("price_dh").cast("double"), estimate).alias("price_ratio"))
