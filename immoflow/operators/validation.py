"""Layer checks after a load, as one small result table.

Each check is an aggregate over a layer; the checks run as separate small
jobs and their outcomes are gathered into one row per check. A failing check
is reported with its detail, never hidden.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from immoflow.operators import reports
from immoflow.operators.cleaning import run_ts_literal


def run_checks(clean: DataFrame, fact: DataFrame, features: DataFrame, dim: DataFrame,
               checked_at: dt.datetime) -> DataFrame:
    """One row per check: layer_counts, orphaned_facts, price_sanity,
    key_violations, with ``passed`` and a free-text ``detail``."""
    spark = clean.sparkSession
    counts = {r["layer"]: r["row_count"] for r in reports.layer_counts(clean, fact).collect()}
    orphans = reports.orphaned_facts(fact, dim).first()["orphaned_records"]
    sanity = {r["source"]: (r["min_p"], r["max_p"], r["avg_p"])
              for r in reports.price_sanity(fact, features).collect()}
    violations = reports.check_keys(clean)
    # One row per key and problem, however many values are affected.
    kinds = violations.groupBy("key_name", "problem").agg(
        F.count(F.lit(1)).alias("values"), F.sum("rows").alias("rows")).orderBy("key_name", "problem").collect()
    n_violations = sum(k["values"] for k in kinds)
    rows = [
        ("layer_counts", counts.get("Clean Layer") == counts.get("Fact Table"),
         f"clean={counts.get('Clean Layer')} fact={counts.get('Fact Table')}"),
        ("orphaned_facts", orphans == 0, f"orphaned_records={orphans}"),
        ("price_sanity", sanity.get("Fact Table") == sanity.get("ML OBT"),
         f"fact={sanity.get('Fact Table')} features={sanity.get('ML OBT')}"),
        ("key_violations", n_violations == 0,
         f"violations={n_violations}"
         + "".join(f"; {k['key_name']} {k['problem']}: {k['values']} values, {k['rows']} rows"
                   for k in kinds)),
    ]
    return spark.createDataFrame(rows, "check_name string, passed boolean, detail string") \
        .withColumn("checked_at", run_ts_literal(checked_at))
