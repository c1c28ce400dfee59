"""The daily batch run: stage, back up, clean, load the warehouse, export,
purge. Steps run in that order; the purge runs only after every load step
succeeded, so a failed load leaves staging in place and the next run cleans
the old and new staged rows together. A failed export is reported and does
not stop the purge.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass, field
from typing import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from immoflow import config
from immoflow.operators import cards as card_ops
from immoflow.operators import cleaning, reports, warehouse
from immoflow.operators.ids import assign_ids, id_offset
from immoflow.operators.typed import type_listings
from immoflow.session import run_folder
from immoflow.sources import csv_io
from immoflow.sources.scratch import materialize
from immoflow.sources.store import (CLEAN, DIM_CATEGORY, DIM_DATE, DIM_LOCATION, FACT,
                                    FEATURES, LOADED_IDS, STAGING, ListingStore)


@dataclass
class RunReport:
    """What one run did."""

    load_id: str
    staged_rows: int = 0
    clean_rows_added: int = 0
    dimension_rows_added: dict = field(default_factory=dict)
    fact_rows: int = 0
    feature_rows: int = 0
    export_rows: int | None = None
    export_error: str | None = None
    purged_rows: int | None = None
    key_violations: int | None = None


def cards_to_staging(cards: DataFrame, offset: int, run_ts: dt.datetime,
                     order: tuple[str, ...] = ("card_id",)) -> DataFrame:
    """Parse readable listing cards into staged rows with unique ids above
    ``offset`` (increasing with ``order``) and ``scraped_at = run_ts``.
    Repeated cards are staged repeatedly. Ids are given before parsing, so
    the range sampling behind them reads the raw cards only; unreadable
    cards leave gaps."""
    with_ids = assign_ids(cards, list(order), offset)
    readable = card_ops.filter_listing_links(card_ops.skip_bad_cards(with_ids))
    parsed = card_ops.parse_cards(readable, "id").select("id", *config.RAW_TEXT_COLUMNS)
    return cleaning.stamp_audit(parsed, "scraped_at", run_ts)


def next_id_offset(store: ListingStore) -> int:
    """Staging ids continue after every id ever staged or in the clean table."""
    return id_offset(store.read(STAGING), store.read(CLEAN), store.purged_ids())


def clean_staged(store: ListingStore, as_of: dt.date, run_ts: dt.datetime,
                 min_price: int = config.MIN_PRICE, k: float = config.IQR_K,
                 quarantine: bool = True, load_id: str | None = None) -> int:
    """Clean everything staged against the stored links and append the new
    rows to the clean table; with ``quarantine``, every rejected staged row is
    also kept with its reason. With ``load_id``, the staged rows per reason
    are kept for that load. Returns rows added."""
    staged = store.read(STAGING)
    raw_cols = [c for c in staged.columns if c != "id"]
    typed = type_listings(staged, as_of, tuple(raw_cols) if quarantine else ()).persist(
        StorageLevel.MEMORY_AND_DISK)
    classified = None
    try:
        fences = cleaning.batch_fences(typed, min_price, k)
        stored_links = cleaning.stored_link_set(store.read(CLEAN))
        classified = cleaning.classify(typed, fences, stored_links, min_price).persist(
            StorageLevel.MEMORY_AND_DISK)
        # The quarantine is written first: writing the clean table refreshes any
        # cached plan that reads it, so the classification must not be reused
        # after the append.
        lowest = typed.agg(F.min("id")).first()[0]
        recent = F.col("id") >= F.lit(lowest) if lowest is not None else F.lit(False)
        if quarantine:
            # All attempts between two purges share their lowest staged id, so a
            # retry replaces what a failed attempt set aside. Rows that it had
            # already added to the clean table were not rejected.
            rejected = classified.where(F.col("reason") != cleaning.KEPT).select(
                "id", *[F.col(f"raw_{c}").alias(c) for c in raw_cols], "reason"
            ).join(store.read(CLEAN).where(recent).select("id"), "id", "left_anti")
            store.write_extra("staging.quarantine", rejected, part=f"from={lowest}")
        if load_id is not None:
            store.write_extra("checks.load_rejects", cleaning.rejects_by_reason(classified)
                              .withColumn("load_id", F.lit(load_id)), part=f"run={load_id}")
        # Clean rows keep their staging id, so a replayed load is skipped by id
        # (rows without a link could not be recognised otherwise). Only stored
        # ids from the lowest staged id up can conflict, which prunes the scan.
        return store.insert_if_absent(
            CLEAN, cleaning.to_clean_rows(classified, run_ts), ["id"],
            stored_filter=recent if lowest is not None else None)
    finally:
        if classified is not None:
            classified.unpersist()
        typed.unpersist()


def loaded_up_to(store: ListingStore) -> int | None:
    """The clean id up to which earlier runs checked keys and extended the
    dimensions; None if no run did. Rows staged now are always beyond it."""
    loaded = store.noted_ids(LOADED_IDS).agg(F.max("id")).first()[0]
    lowest = store.read(STAGING).agg(F.min("id")).first()[0]
    return loaded if loaded is None or lowest is None else min(loaded, lowest - 1)


def rows_to_check(clean: DataFrame, after: int | None) -> DataFrame:
    """The clean rows whose keys new ones can violate: those with an id above
    ``after``, and older ones that share a link with them."""
    if after is None:
        return clean
    new, old = clean.where(F.col("id") > after), clean.where(F.col("id") <= after)
    return new.unionByName(old.join(new.select("link").distinct(), "link", "left_semi").select(clean.columns))


def record_key_violations(store: ListingStore, load_id: str, after: int | None = None) -> int:
    """Check the clean table's keys before the warehouse is written and keep
    the violations (NULL or repeated ids, repeated links, NULL cities) with
    the run; returns how many were found. A NULL city is then skipped by the
    location dimension while its fact stays. With ``after``, only violations in
    which rows above that id take part are looked for."""
    violations = reports.check_keys(rows_to_check(store.read(CLEAN), after)).withColumn(
        "load_id", F.lit(load_id))
    obs = Observation(f"keys_{load_id}")
    store.write_extra("checks.key_violations",
                      violations.observe(obs, F.count(F.lit(1)).alias("rows")), part=f"run={load_id}")
    return int(obs.get["rows"])


def load_warehouse(store: ListingStore, clean: DataFrame | None = None,
                   after: int | None = None) -> dict:
    """Extend the dimensions insert-only, then replace fact and features from the
    whole clean table (the store's own, or one kept elsewhere). A NULL city is
    never a location key.

    The dimensions are extended from clean rows with an id above ``after``, or
    from all of them. Those rows are read once, for their distinct keys."""
    clean = store.read(CLEAN) if clean is None else clean
    new = clean if after is None else clean.where(F.col("id") > after)
    keys = materialize(new.select("city", "district", "announcement_date", "category").distinct(),
                       run_folder(store.spark, "dimension_keys"))
    added = {
        DIM_LOCATION: store.append(
            DIM_LOCATION, warehouse.new_locations(keys, store.read(DIM_LOCATION))
        ),
        DIM_DATE: store.append(DIM_DATE, warehouse.new_dates(keys, store.read(DIM_DATE))),
        DIM_CATEGORY: store.append(
            DIM_CATEGORY, warehouse.new_categories(keys, store.read(DIM_CATEGORY))
        ),
    }
    added[FACT] = store.replace(FACT, warehouse.fact_listings(clean))
    added[FEATURES] = store.replace(FEATURES, warehouse.feature_table(clean))
    return added


def run_batch(store: ListingStore, batch: DataFrame, as_of: dt.date, run_ts: dt.datetime,
              backup_dir: str, export_dir: str, load_id: str | None = None,
              on_staged: Callable[[ListingStore], None] | None = None,
              purge: bool = True, check_keys: bool = True) -> RunReport:
    """One daily run over a batch of staged rows (15 staging columns).

    ``on_staged`` runs between staging and cleaning, for callers that check
    the batch before it is loaded; an exception there, or in any load step,
    propagates and leaves staging in place.
    """
    report = RunReport(load_id or uuid.uuid4().hex)
    store.init_layers()
    report.staged_rows = store.stage_load(batch, report.load_id)
    csv_io.append_raw_backup(store.read_load(report.load_id), backup_dir, report.load_id)
    if on_staged is not None:
        on_staged(store)
    report.clean_rows_added = clean_staged(store, as_of, run_ts, load_id=report.load_id)
    after = loaded_up_to(store)
    if check_keys:
        report.key_violations = record_key_violations(store, report.load_id, after)
    loaded = load_warehouse(store, after=after)
    store.note_id(LOADED_IDS, store.read(CLEAN).agg(F.max("id")).first()[0])
    report.fact_rows = loaded.pop(FACT)
    report.feature_rows = loaded.pop(FEATURES)
    report.dimension_rows_added = loaded
    try:
        report.export_rows = csv_io.export_clean_csv(store.read(CLEAN), export_dir)
    except Exception as exc:  # the export is best effort; the purge still runs
        report.export_error = f"{type(exc).__name__}: {exc}"
    if purge:
        report.purged_rows = store.purge_staging()
    return report


def run_cards(store: ListingStore, cards: DataFrame, as_of: dt.date, run_ts: dt.datetime,
              backup_dir: str, export_dir: str, load_id: str | None = None) -> RunReport:
    """The daily run from landed cards: stage them with ids above every stored
    id, then :func:`run_batch`."""
    store.init_layers()
    batch = cards_to_staging(cards, next_id_offset(store), run_ts)
    return run_batch(store, batch, as_of, run_ts, backup_dir, export_dir, load_id)
