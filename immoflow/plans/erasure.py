"""Erasing every listing that shows the phone number of someone who asked for it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from immoflow.operators import warehouse
from immoflow.sources import csv_io
from immoflow.sources.scratch import materialize

# Ten digits with at most one sign between neighbours. Each place where they can
# begin is tried, as two numbers may overlap.
PHONE_AT = r"(?<![0-9])(?=([0-9](?:[ .-]?[0-9]){9})(?![0-9]))[0-9]"
TEXTS = ("title", "details")


def shown_numbers(text: Column) -> Column:
    """All ten-digit numbers that a text shows."""
    return F.transform(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(PHONE_AT), 1),
                       lambda number: F.regexp_replace(number, "[^0-9]", ""))


def rows_to_erase(layers: dict[str, DataFrame], requests: DataFrame, work_dir: str) -> DataFrame:
    """(layer, id) of the rows whose title or details show a requested number, and
    of every row in any layer with the link of such a row.

    ``layers`` have id, link and title, some details. Requests without exactly
    ten digits have no effect."""
    wanted = requests.select(F.regexp_replace("phone", "[^0-9]", "").alias("number")) \
        .where(F.length("number") == 10).distinct()
    rows = None
    for name, table in layers.items():
        numbers = F.array_distinct(F.flatten(F.array(*[shown_numbers(F.col(c)) for c in TEXTS if c in table.columns])))
        part = table.select(F.lit(name).alias("layer"), "id", "link", numbers.alias("numbers"))
        rows = part if rows is None else rows.unionByName(part)
    hits = materialize(rows.select("layer", "id", "link", F.explode("numbers").alias("number"))
                       .join(wanted, "number", "left_semi").drop("number").distinct(), f"{work_dir}/hits")
    keys = None
    for name, table in layers.items():
        part = table.select(F.lit(name).alias("layer"), "id", "link")
        keys = part if keys is None else keys.unionByName(part)
    linked = keys.join(hits.select("link").dropna().distinct(), "link", "left_semi")
    return materialize(hits.select("layer", "id").unionByName(linked.select("layer", "id")).distinct(),
                       f"{work_dir}/erased")


def erase_sellers(layers: dict[str, DataFrame], requests: DataFrame, root: str) -> DataFrame:
    """Rewrite the staging, archive and clean layers under ``root`` without the rows
    to erase, and with them the raw CSV backup, the fact and feature tables and
    the clean CSV export. Returns the erased rows as (layer, id).

    Nothing is changed in place: a deployment switches to the new folders once
    all are written, so an interrupted run leaves the old ones whole."""
    erased = rows_to_erase(layers, requests, f"{root}/work")
    kept = {name: materialize(table.join(erased.where(F.col("layer") == name).select("id"), "id", "left_anti")
                              .select(table.columns), f"{root}/{name}") for name, table in layers.items()}
    csv_io.append_raw_backup(kept["staging"], f"{root}/backup", "after_erasure")
    materialize(warehouse.fact_listings(kept["clean"]), f"{root}/fact")
    materialize(warehouse.feature_table(kept["clean"]), f"{root}/features")
    csv_io.export_clean_csv(kept["clean"], f"{root}/export")
    return erased
