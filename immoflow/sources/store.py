"""The layered table store: staging, clean, warehouse (bi_schema) and
features (ml_schema), as Parquet tables under one root folder.

Tables are plain Parquet folders with fixed schemas, so any session on the
cluster can read them by path. Writes follow the rules of each layer:
staging is appended per load and purged after a successful run; the clean
table and the dimensions are insert-only; the fact and feature tables are
replaced in full. Rows that earlier loads left in another folder are read where
they are, and never copied.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from immoflow import schemas

LAYERS = {
    "staging": {"raw_annonces": schemas.RAW_LISTINGS},
    "clean": {"annonces": schemas.CLEAN_LISTINGS},
    "bi_schema": {
        "dim_localisation": schemas.DIM_LOCALISATION,
        "dim_temps": schemas.DIM_TEMPS,
        "dim_categories": schemas.DIM_CATEGORIES,
        "fact_annonces": schemas.FACT_LISTINGS,
    },
    "ml_schema": {"obt_annonces": schemas.FEATURES},
}

STAGING = "staging.raw_annonces"
CLEAN = "clean.annonces"
DIM_LOCATION = "bi_schema.dim_localisation"
DIM_DATE = "bi_schema.dim_temps"
DIM_CATEGORY = "bi_schema.dim_categories"
FACT = "bi_schema.fact_annonces"
FEATURES = "ml_schema.obt_annonces"

# The highest staging id at each purge, so that ids keep rising after it.
HIGHEST_IDS = "checks.highest_ids"
# The highest clean id at each load of the warehouse: its dimensions cover that far.
LOADED_IDS = "checks.loaded_ids"

QUARANTINE_SCHEMA = T.StructType(
    list(schemas.RAW_LISTINGS.fields) + [T.StructField("reason", T.StringType(), True)]
)


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop_path(spark, path)
    return fs.exists(p)


def read_written(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows written at ``path`` so far: none if nothing was written yet."""
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


@dataclass
class ListingStore:
    """Tables of one deployment, under ``root``.

    ``earlier`` names, for some insert-only tables, a Parquet folder with rows of
    earlier loads. They belong to the table, but nothing is written there."""

    spark: SparkSession
    root: str
    earlier: dict[str, str] = field(default_factory=dict)

    def path(self, table: str) -> str:
        layer, name = table.split(".")
        return f"{self.root.rstrip('/')}/{layer}/{name}"

    def schema(self, table: str) -> T.StructType:
        layer, name = table.split(".")
        if table == "staging.quarantine":
            return QUARANTINE_SCHEMA
        if table == "checks.validation_results":
            return schemas.VALIDATION_RESULTS
        if table == "checks.key_violations":
            return schemas.KEY_VIOLATIONS
        if table in (HIGHEST_IDS, LOADED_IDS):
            return T.StructType([T.StructField("id", T.LongType())])
        if table == "checks.load_rejects":
            return schemas.LOAD_REJECTS
        return LAYERS[layer][name]

    def tables(self) -> list[str]:
        return [f"{layer}.{name}" for layer, names in LAYERS.items() for name in names]

    # -- layout -------------------------------------------------------------
    def init_layers(self) -> list[str]:
        """Create every missing table as an empty Parquet table; existing
        tables and their rows are left untouched. Returns the tables created."""
        created = []
        for table in self.tables():
            if not path_exists(self.spark, self.path(table)):
                self._write_empty(table)
                created.append(table)
        return created

    def _write_empty(self, table: str) -> None:
        columns = [F.lit(None).cast(f.dataType).alias(f.name) for f in self.schema(table).fields]
        empty = self.spark.range(0, numPartitions=1).select(*columns)
        empty.write.mode("overwrite").parquet(self.path(table))

    # -- reads ----------------------------------------------------------------
    def read(self, table: str) -> DataFrame:
        """All rows of a table."""
        if table not in self.earlier:
            return self.read_added(table)
        before = self._conform(self.spark.read.parquet(self.earlier[table]), table)
        return before.unionByName(self.read_added(table))

    def read_added(self, table: str) -> DataFrame:
        """The rows that were written to this store."""
        reader = self.spark.read.schema(self.schema(table))
        if table == STAGING:
            # Staging holds one sub-folder per load.
            reader = reader.option("recursiveFileLookup", "true")
        return reader.parquet(self.path(table))

    # -- writes ---------------------------------------------------------------
    def _conform(self, df: DataFrame, table: str) -> DataFrame:
        return df.select(
            [F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema(table).fields]
        )

    def append(self, table: str, df: DataFrame) -> int:
        """Append rows (columns by name, in table order); returns rows written."""
        obs = Observation(f"append_{table}")
        self._conform(df, table).observe(obs, F.count(F.lit(1)).alias("rows")).write.mode(
            "append"
        ).parquet(self.path(table))
        return int(obs.get["rows"])

    def replace(self, table: str, df: DataFrame) -> int:
        """Empty the table and load ``df`` in its place; returns rows written."""
        obs = Observation(f"replace_{table}")
        self._conform(df, table).observe(obs, F.count(F.lit(1)).alias("rows")).write.mode(
            "overwrite"
        ).parquet(self.path(table))
        return int(obs.get["rows"])

    def insert_if_absent(self, table: str, df: DataFrame, keys: list[str],
                         stored_filter=None) -> int:
        """Add rows whose key is not stored yet; stored rows are never changed
        and a NULL key never conflicts. ``stored_filter`` narrows the stored
        rows that can conflict (it reaches the scan). Returns rows added."""
        stored = self.read(table)
        if stored_filter is not None:
            stored = stored.where(stored_filter)
        return self.append(table, df.join(stored.select(*keys), keys, "left_anti"))

    def stage_load(self, df: DataFrame, load_id: str) -> int:
        """Write one load of staged rows; writing the same load again replaces
        it, so a retried load is never staged twice."""
        obs = Observation(f"stage_{load_id}")
        self._conform(df, STAGING).observe(obs, F.count(F.lit(1)).alias("rows")).write.mode(
            "overwrite"
        ).parquet(f"{self.path(STAGING)}/load={load_id}")
        return int(obs.get["rows"])

    def read_load(self, load_id: str) -> DataFrame:
        """The rows of one staged load."""
        return self.spark.read.schema(self.schema(STAGING)).parquet(
            f"{self.path(STAGING)}/load={load_id}"
        )

    def purge_staging(self) -> int:
        """Remove every staged row and keep the empty table; returns rows removed.
        The highest id given so far is kept, so later ids continue after it."""
        removed, highest = self.read(STAGING).agg(F.count(F.lit(1)), F.max("id")).first()
        self.note_id(HIGHEST_IDS, highest)
        self._write_empty(STAGING)
        return removed

    def purged_ids(self) -> DataFrame:
        """The highest staging id at each purge so far."""
        return self.noted_ids(HIGHEST_IDS)

    def note_id(self, table: str, value: int | None) -> None:
        """Add an id to one of the tables of ids reached so far."""
        if value is not None:
            self.write_extra(table, self.spark.range(1).select(F.lit(value).alias("id")))

    def noted_ids(self, table: str) -> DataFrame:
        if path_exists(self.spark, self.path(table)):
            return self.read_extra(table)
        return self.spark.range(0)

    def write_extra(self, table: str, df: DataFrame, mode: str = "append",
                    part: str | None = None) -> str:
        """Write a side table (quarantine, validation results) under the root.
        With ``part``, the rows replace those written before under that name."""
        path = f"{self.path(table)}/{part}" if part else self.path(table)
        self._conform(df, table).write.mode("overwrite" if part else mode).parquet(path)
        return path

    def read_extra(self, table: str) -> DataFrame:
        return self.spark.read.schema(self.schema(table)).option(
            "recursiveFileLookup", "true").parquet(self.path(table))
