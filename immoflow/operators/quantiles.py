"""Exact and approximate percentiles per group.

Exact percentiles are continuous (linear interpolation between the values at
ranks floor and ceil of ``1 + f * (n - 1)``). Values are first counted per
group and value, so repeated values never grow a buffer. When every group has
at most ``max_group_values`` distinct values, Spark's ``percentile`` with a
frequency column finishes the job in one aggregation. Beyond that bound no
group is gathered into one task: distinct values are cut into buckets by
approximate splitters, bucket sizes give each bucket's rank range, and only
the few buckets that hold a wanted rank are ranked exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from immoflow.operators.joins import small_table

MAX_GROUP_VALUES = 1_000_000
BUCKETS = 64


def _value_counts(df: DataFrame, groups: list[str], value: str) -> DataFrame:
    return (
        df.where(F.col(value).isNotNull())
        .groupBy(*groups, value)
        .agg(F.count(F.lit(1)).alias("_c"))
    )


def _renamed(df: DataFrame, groups: list[str]) -> tuple[DataFrame, list[str]]:
    keys = [f"_g{i}" for i in range(len(groups))]
    return df.select(*[F.col(g).alias(k) for g, k in zip(groups, keys)],
                     *[c for c in df.columns if c not in groups]), keys


def _on(left: DataFrame, right: DataFrame, groups: list[str], keys: list[str]):
    cond = None
    for g, k in zip(groups, keys):
        c = left[g].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def exact_percentiles(df: DataFrame, groups: list[str], value: str,
                      fractions: dict[str, float],
                      max_group_values: int = MAX_GROUP_VALUES,
                      buckets: int = BUCKETS) -> DataFrame:
    """One row per group (NULL is a group) with a value among the non-NULL
    ``value``s; one double column per entry of ``fractions``."""
    counts = _value_counts(df, groups, value)
    stats = small_table(
        counts.groupBy(*groups).agg(
            F.count(F.lit(1)).alias("_distinct"), F.sum("_c").alias("_n")
        )
    )
    largest = stats.agg(F.max("_distinct")).first()[0] or 0
    names = list(fractions)
    if largest <= max_group_values:
        wanted = F.array(*[F.lit(float(f)) for f in fractions.values()])
        result = counts.groupBy(*groups).agg(
            F.percentile(F.col(value), wanted, F.col("_c")).alias("_p")
        )
        return result.select(
            *groups, *[F.col("_p")[i].cast("double").alias(n) for i, n in enumerate(names)]
        )
    # More buckets for larger groups, so that a bucket stays within the bound.
    buckets = max(buckets, 2 * -(-largest // max_group_values))
    return _bucketed_percentiles(counts, stats, groups, value, fractions, buckets)


def _bucketed_percentiles(counts: DataFrame, stats: DataFrame, groups: list[str],
                          value: str, fractions: dict[str, float],
                          buckets: int) -> DataFrame:
    splits_at = [i / buckets for i in range(1, buckets)]
    splits = small_table(
        _renamed(
            counts.groupBy(*groups).agg(
                F.percentile_approx(value, splits_at, 10000).alias("_splits")
            ),
            groups,
        )[0]
    )
    keys = [f"_g{i}" for i in range(len(groups))]
    v = F.col(value)
    bucketed = counts.join(splits, _on(counts, splits, groups, keys)).select(
        *groups, value, "_c", F.size(F.filter("_splits", lambda s: s < v)).alias("_b")
    )
    by_bucket = bucketed.groupBy(*groups, "_b").agg(F.sum("_c").alias("_bc"))
    before = F.sum("_bc").over(
        Window.partitionBy(*groups).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    )
    by_bucket = small_table(by_bucket.withColumn("_before", F.coalesce(before, F.lit(0))))

    targets = stats.select(
        *groups,
        F.explode(
            F.array(*[
                F.struct(F.lit(i).alias("_fi"),
                         ((F.col("_n") - 1) * F.lit(float(f))).alias("_pos"))
                for i, f in enumerate(fractions.values())
            ])
        ).alias("_t"),
    ).select(*groups, "_t._fi", "_t._pos")
    # 1-based ranks of the two values around each position.
    ranks = targets.select(
        *groups, "_fi", "_pos",
        F.explode(F.array_distinct(F.array(
            (F.floor("_pos") + 1).cast("long"), (F.ceil("_pos") + 1).cast("long")
        ))).alias("_r"),
    )
    bb, _ = _renamed(by_bucket, groups)
    located = ranks.join(
        bb,
        _on(ranks, bb, groups, keys)
        & (ranks["_r"] > bb["_before"]) & (ranks["_r"] <= bb["_before"] + bb["_bc"]),
    ).select(*groups, "_fi", "_pos", "_r", "_b", "_before")
    located = small_table(located)
    needed, _ = _renamed(located.select(*groups, "_b", "_before").distinct(), groups)
    needed = needed.withColumnRenamed("_b", "_nb")
    chosen = bucketed.join(
        F.broadcast(needed), _on(bucketed, needed, groups, keys) & (bucketed["_b"] == needed["_nb"])
    ).select(*groups, value, "_c", "_b", "_before")
    upto = F.sum("_c").over(
        Window.partitionBy(*groups, "_b").orderBy(value)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    ranked = chosen.withColumn("_hi", F.col("_before") + upto)
    ranked = ranked.withColumn("_lo", F.col("_hi") - F.col("_c") + 1)
    rk, _ = _renamed(ranked.select(*groups, "_b", value, "_lo", "_hi"), groups)
    picked = located.join(
        rk,
        _on(located, rk, groups, keys) & (located["_b"] == rk["_b"])
        & located["_r"].between(rk["_lo"], rk["_hi"]),
    ).select(*groups, "_fi", "_pos", "_r", F.col(value).cast("double").alias("_v"))
    lower_rank = (F.floor("_pos") + 1).cast("long")
    upper_rank = (F.ceil("_pos") + 1).cast("long")
    per_fraction = picked.groupBy(*groups, "_fi", "_pos").agg(
        F.min(F.when(F.col("_r") == lower_rank, F.col("_v"))).alias("_lv"),
        F.min(F.when(F.col("_r") == upper_rank, F.col("_v"))).alias("_uv"),
    )
    w = F.col("_pos") - F.floor("_pos")
    interpolated = per_fraction.select(
        *groups, "_fi",
        F.when(w == 0, F.col("_lv"))
        .otherwise((1 - w) * F.col("_lv") + w * F.col("_uv")).alias("_val"),
    )
    return interpolated.groupBy(*groups).agg(*[
        F.max(F.when(F.col("_fi") == i, F.col("_val"))).alias(n) for i, n in enumerate(fractions)
    ])


def approx_percentiles(df: DataFrame, groups: list[str], value: str,
                       fractions: dict[str, float], accuracy: int = 10000) -> DataFrame:
    """Percentiles that are values of the group, from a mergeable sketch.

    The result lies less than one rank, or about n / ``accuracy`` ranks, from
    ``1 + f * (n - 1)``; NULL values don't count, and a group without any has
    no row. Each task sends one sketch per group, so a hot group isn't gathered.
    """
    wanted = [float(f) for f in fractions.values()]
    return df.where(F.col(value).isNotNull()).groupBy(*groups).agg(
        F.percentile_approx(F.col(value), wanted, accuracy).alias("_p")
    ).select(*groups, *[F.col("_p")[i].cast("double").alias(n) for i, n in enumerate(fractions)])
