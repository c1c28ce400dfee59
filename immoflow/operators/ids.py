"""Dense, gap-free 64-bit ids in a given order, without a global window.

Rows are range-partitioned and sorted on the order columns plus a tiebreaker
(the row's position in its input partition), so many rows sharing one key
are split over several ranges instead of one task. They are written once, with
their partition and place in it. A prefix sum over the partition sizes (one row
per partition) gives every partition its starting id. Sizes and ids both come
from the written rows: two plans of one range shuffle could sample different
ranges, and the ids would overlap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from immoflow.session import run_folder
from immoflow.sources.scratch import materialize

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def assign_ids(df: DataFrame, order: list[str], offset: int, id_col: str = "id",
               partitions: int | None = None) -> DataFrame:
    """Number rows ``offset + 1, offset + 2, ...`` in ``order``; rows equal in
    ``order`` get consecutive ids in an unspecified order."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [*order, "_tie"]
    placed = materialize(
        df.withColumn("_tie", F.monotonically_increasing_id())
        .repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright("_mid", _LOCAL_BITS))
        .withColumn("_idx", F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)))
        .drop("_tie", "_mid"),
        run_folder(spark, "ids"),
    )
    sizes = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    # One row per partition: the window below is over at most n rows.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_start"))
    return placed.join(F.broadcast(starts), "_part").withColumn(
        id_col, F.lit(offset) + F.col("_start") + F.col("_idx") + F.lit(1)
    ).drop("_part", "_idx", "_start")


def id_offset(*tables: DataFrame, id_col: str = "id") -> int:
    """The largest id across the given tables (0 when all are empty)."""
    best = 0
    for t in tables:
        v = t.agg(F.max(id_col)).first()[0]
        if v is not None and v > best:
            best = int(v)
    return best
