"""Days on which the price level of a market segment changed.

Listings are summed up by segment and day first, so one task handles at most one
row per calendar day of a segment, however many listings it has.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PENALTY = 3.0
PERIODS = ("category string, city string, period int, first_day date, last_day date, links bigint,"
           " price_m2 double")


def best_periods(links: np.ndarray, total: np.ndarray, squares: np.ndarray) -> list[int]:
    """Where each period begins, for days with so many links, sums of their log
    prices and of the squares.

    The periods' squared deviations, plus a penalty for each, are smallest. Ties
    go to fewer periods, then to the earlier first differing break."""
    days, n = len(links), links.sum()
    mean = total.sum() / n
    # Distances from the mean keep their digits when squared.
    squares = squares - 2 * mean * total + links * mean ** 2
    total = total - mean * links
    sums = [np.r_[0.0, np.cumsum(x)] for x in (links, total, squares)]
    penalty = PENALTY * max(0.0, sums[2][-1]) / n * np.log(n)
    same = 1e-9 * max(0.0, sums[2][-1])
    cost, periods, following = np.zeros(days + 1), np.zeros(days + 1, int), np.zeros(days, int)
    for begin in range(days - 1, -1, -1):
        size, away, square = (s[begin + 1:] - s[begin] for s in sums)
        choices = square - away ** 2 / size + penalty + cost[begin + 1:]
        near = np.flatnonzero(choices <= choices.min() + same)
        fewest = near[periods[begin + 1 + near].argmin()]
        following[begin] = begin + 1 + fewest
        cost[begin], periods[begin] = choices[fewest], periods[following[begin]] + 1
    begins = [0]
    while following[begins[-1]] < days:
        begins.append(int(following[begins[-1]]))
    return begins


def _segment_periods(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("day", ignore_index=True)
    level = rows["low"].min() == rows["high"].max()
    begins = [0] if level else best_periods(*(rows[c].to_numpy(float) for c in ("links", "total", "squares")))
    period = np.searchsorted(begins, np.arange(len(rows)), side="right")
    found = rows.groupby(period).agg(first_day=("day", "min"), last_day=("day", "max"),
                                     links=("links", "sum"), total=("total", "sum"))
    return pd.DataFrame({
        "category": rows["category"][0], "city": rows["city"][0], "period": found.index,
        "first_day": found["first_day"], "last_day": found["last_day"], "links": found["links"],
        "price_m2": np.exp(found["total"] / found["links"])})


def price_level_breaks(sightings: DataFrame) -> DataFrame:
    """Periods of one price level for each category and city (NULL is a city of
    its own), from the first priced sighting of every link."""
    priced = sightings.where("link is not null and price_dh > 0 and surface_m2 > 0")
    y = F.log(F.col("price_dh").cast("double") / F.col("surface_m2"))
    first = priced.groupBy("link").agg(F.min_by(
        F.struct("category", "city", F.to_date("seen_at").alias("day"), y.alias("y")),
        F.struct("seen_at", "sighting_id")).alias("first")).select("first.*")
    daily = first.groupBy("category", "city", "day").agg(
        F.count(F.lit(1)).alias("links"), F.sum("y").alias("total"), F.sum(F.col("y") * F.col("y")).alias("squares"),
        F.min("y").alias("low"), F.max("y").alias("high"))
    return daily.groupBy("category", "city").applyInPandas(_segment_periods, PERIODS)
