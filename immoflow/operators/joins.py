"""Broadcasting only what has a checked size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from immoflow.session import run_folder
from immoflow.sources.scratch import materialize

# Largest small side, in rows, that the jobs broadcast explicitly.
BROADCAST_MAX_ROWS = 200_000


def broadcast_if_within(df: DataFrame, known_rows: int,
                        max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint a broadcast when an upper bound on the rows is known and small;
    otherwise leave the join to a shuffle (and to adaptive execution)."""
    return F.broadcast(df) if known_rows <= max_rows else df


def small_table(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Write a small derived table once, count it, and broadcast it when it has
    at most ``max_rows`` rows; beyond that it joins by shuffle.

    It isn't cached: Spark would hand a cached table to later plans over the
    same path, even after the files there were replaced."""
    written = materialize(df, run_folder(df.sparkSession, "small_table"))
    return broadcast_if_within(written, written.count(), max_rows)
