"""Spreading CPU-heavy row work over every core.

Parsing HTML and card text costs far more per byte than moving the bytes, so
when a scan yields fewer partitions than the cluster can run at once (a few
large files, a single row group), rows are hash-partitioned on a key before
the parsing. Hash partitioning keeps retries deterministic. On a large input
split into many files the scan already has enough partitions and nothing
changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, key: str, min_partitions: int | None = None) -> DataFrame:
    spark = df.sparkSession
    target = min_partitions or spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target, key)
