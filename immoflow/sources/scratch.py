"""Writing an intermediate result once so later steps read it instead of
recomputing it (and so its lineage ends there)."""

from __future__ import annotations

from pyspark.sql import DataFrame


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` (a folder this run owns) and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
