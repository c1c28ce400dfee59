"""Finding properties that were taken down and put up again under a new link.

Pairs of an old and a new listing are compared field by field. How much each
agreement tells is learned from all pairs without labels, by expectation
maximisation over the counts of comparison patterns: there are a few hundred of
those, however many pairs there are.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from immoflow.sources.scratch import materialize

MOST_DAYS = 14
LEAST_CHANCE = 0.5
ROUNDS = 200
EXPECTED_PAIRS = 5
SAME = ["category", "city", "surface_m2"]
# Levels of agreement per field, the closest first; -1 where a value is missing.
LEVELS = {"district": 2, "rooms": 2, "floor": 2, "price": 4, "title": 4}


def last_states(sightings: DataFrame) -> DataFrame:
    """Each link as it was last seen, with its first and last day."""
    fields = [*SAME, "district", "rooms", "floor", "price_dh", "title"]
    return sightings.where(F.col("link").isNotNull()).groupBy("link").agg(
        F.max_by(F.struct(*fields), F.struct("seen_at", "sighting_id")).alias("last"),
        F.to_date(F.min("seen_at")).alias("first_day"), F.to_date(F.max("seen_at")).alias("last_day"),
    ).select("link", "last.*", "first_day", "last_day").dropna(subset=SAME)


def _level(distance: Column, bounds: list[float]) -> Column:
    """Number of the first bound that ``distance`` keeps; -1 if it is NULL."""
    level = F.when(distance.isNull(), -1)
    for number, bound in enumerate(bounds):
        level = level.when(distance <= bound, number)
    return level.otherwise(len(bounds))


def candidate_pairs(listings: DataFrame) -> DataFrame:
    """(old_link, new_link) and the agreement of their fields, for listings alike in
    SAME of which the new one appeared 1 to 14 days after the old one had gone.

    The days in between are spelled out, so the join has equal keys only."""
    old = listings.select(*SAME, F.struct("link", "district", "rooms", "floor", "price_dh", "title").alias("old"),
                          F.explode(F.sequence(F.date_add("last_day", 1), F.date_add("last_day", MOST_DAYS))).alias("day"))
    new = listings.select(*SAME, F.struct("link", "district", "rooms", "floor", "price_dh", "title").alias("new"),
                          F.col("first_day").alias("day"))

    def differs(field: str) -> Column:
        return (F.lower(F.trim(F.col(f"old.{field}").cast("string")))
                != F.lower(F.trim(F.col(f"new.{field}").cast("string")))).cast("int")

    # A price of 0 is none, so it tells nothing on either side.
    price = F.abs(F.log(F.col("old.price_dh").cast("double") / F.nullif(F.col("new.price_dh"), F.lit(0))))
    words = [F.array_distinct(F.split(F.lower(F.trim(f"{side}.title")), r"[^\p{L}\p{N}]+")) for side in ("old", "new")]
    title = 1 - F.size(F.array_intersect(*words)) / F.size(F.array_union(*words))
    title = F.when(F.col("old.title").isNotNull() & F.col("new.title").isNotNull(), title)
    return old.join(new, [*SAME, "day"]).where("old.link != new.link").select(
        F.col("old.link").alias("old_link"), F.col("new.link").alias("new_link"),
        *[_level(differs(f), [0]).alias(f) for f in ("district", "rooms", "floor")],
        _level(price, [0.001, 0.05, 0.2]).alias("price"), _level(title, [0.01, 0.4, 0.7]).alias("title"))


def match_chances(patterns: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The chance that pairs of each pattern are one property. Fields are taken to
    agree independently, given that a pair is one property or that it isn't."""
    sizes = list(LEVELS.values())
    # To begin with, one property mostly agrees, and two mostly don't.
    alike, unlike = ([np.r_[first, np.full(n - 1, (1 - first) / (n - 1))] for n in sizes] for first in (0.8, 0.2))
    same, other, share = list(alike), list(unlike), 0.3
    for _ in range(ROUNDS):
        odds = np.full(len(patterns), np.log(share / (1 - share)))
        for i in range(len(sizes)):
            known = patterns[:, i] >= 0
            odds[known] += np.log(same[i] / other[i])[patterns[known, i]]
        chance = 1 / (1 + np.exp(-odds))
        share = float(np.clip((chance * counts).sum() / counts.sum(), 1e-6, 0.5))
        for i, n in enumerate(sizes):
            known = patterns[:, i] >= 0
            # What is expected counts as a few pairs more, so that few pairs do.
            for table, weight, more in ((same, chance, alike[i]), (other, 1 - chance, unlike[i])):
                seen = np.bincount(patterns[known, i], (weight * counts)[known], n) + EXPECTED_PAIRS * more
                table[i] = seen / seen.sum()
    return chance


def relisted_properties(sightings: DataFrame, work_dir: str) -> DataFrame:
    """(old_link, new_link, match_probability) of listings that are one property.

    Each link is the old one at most once, and the new one at most once: of
    rival pairs the likeliest stays, then the one with the smaller links."""
    spark = sightings.sparkSession
    pairs = materialize(candidate_pairs(last_states(sightings)), f"{work_dir}/pairs")
    fields = list(LEVELS)
    seen = pairs.groupBy(*fields).count().collect()
    kind = ", ".join(f"{f} int" for f in fields) + ", chance double"
    rows = []
    if seen:
        patterns = np.array([[r[f] for f in fields] for r in seen])
        chances = match_chances(patterns, np.array([r["count"] for r in seen], float))
        rows = [(*p, c) for p, c in zip(patterns.tolist(), chances.tolist(), strict=True)]
    likely = materialize(pairs.join(F.broadcast(spark.createDataFrame(rows, kind)), fields)
                         .where(F.col("chance") >= LEAST_CHANCE).select("old_link", "new_link", "chance"), f"{work_dir}/0")
    found = likely.limit(0)
    number = 0
    while not likely.isEmpty():
        # A pair that is the best of both its links is settled; its rivals go.
        order = [F.desc("chance"), "old_link", "new_link"]
        number += 1
        best = materialize(likely.select(
            "*", F.row_number().over(Window.partitionBy("old_link").orderBy(*order)).alias("of_old"),
            F.row_number().over(Window.partitionBy("new_link").orderBy(*order)).alias("of_new"),
        ).where("of_old = 1 and of_new = 1").select("old_link", "new_link", "chance"), f"{work_dir}/best{number}")
        found = found.unionByName(best)
        likely = materialize(likely.join(best.select("old_link"), "old_link", "left_anti")
                             .join(best.select("new_link"), "new_link", "left_anti"), f"{work_dir}/{number}")
    return found.withColumnRenamed("chance", "match_probability")
