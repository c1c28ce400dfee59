"""Reading the input tables of a data folder with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from immoflow import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, cast to the table's declared schema
    when one is known (so timestamps are always without time zone)."""
    df = spark.read.parquet(table_path(data_dir, name))
    schema = schemas.INPUT_TABLES.get(name)
    if schema is None:
        return df
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
