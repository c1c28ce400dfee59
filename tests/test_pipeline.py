"""Batch and stream runs: replays, failures, restarts, CSV round trips and
layer invariants, on the sf0.001 tables and on small rows built here."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from immoflow import schemas
from immoflow.operators import cleaning
from immoflow.operators.typed import type_listings
from immoflow.plans import daily, jobs
from immoflow.sources.store import CLEAN, DIM_DATE, DIM_LOCATION, FACT, FEATURES, STAGING, ListingStore
from immoflow.sources.tables import read_table
from immoflow.streaming import ingest
from tests.compare import assert_same_rows, rows_of

AS_OF = dt.date(2026, 3, 31)
RUN_TS = dt.datetime(2026, 3, 31, 2, 12)


def _folder() -> str:
    return tempfile.mkdtemp(prefix="immoflow-run-")


def _store(spark, sf_dir) -> ListingStore:
    store = ListingStore(spark, _folder())
    store.init_layers()
    store.append(CLEAN, read_table(spark, sf_dir, "stored_listings"))
    store.append(DIM_LOCATION, read_table(spark, sf_dir, "known_locations"))
    return store


def _run(store, batch, **kw):
    return daily.run_batch(store, batch, AS_OF, RUN_TS, f"{store.root}/backup",
                           f"{store.root}/export", **kw)


def test_replay_adds_nothing_and_keeps_first_price(spark, sf0001):
    raw = read_table(spark, sf0001, "raw_listings")
    store = _store(spark, sf0001)
    first = _run(store, raw)
    expected = cleaning.clean_listings(type_listings(raw, AS_OF),
                                       read_table(spark, sf0001, "stored_listings"), RUN_TS)
    assert first.clean_rows_added == expected.count()
    clean_after_first = store.read(CLEAN).collect()
    assert _run(store, raw).clean_rows_added == 0
    # The same links again with other prices: stored rows are never updated.
    _run(store, raw.withColumn("price", F.lit("999 999 DH")).withColumn("id", F.col("id") + 10**6))
    stored_by_link = {r["link"]: r["price_dh"] for r in clean_after_first if r["link"]}
    for r in store.read(CLEAN).collect():
        if r["link"] in stored_by_link:
            assert r["price_dh"] == stored_by_link[r["link"]]
    assert store.read(STAGING).count() == 0
    assert store.read(FACT).count() == store.read(CLEAN).count()
    assert store.read(FEATURES).count() == store.read(CLEAN).count()
    dates = store.read(DIM_DATE)
    assert dates.count() == dates.select("date_key").distinct().count()


def test_failed_load_keeps_staging_and_next_run_cleans_both(spark, sf0001):
    raw = read_table(spark, sf0001, "raw_listings")
    store = _store(spark, sf0001)

    def abort(_):
        raise RuntimeError("made up for the test: load aborted")

    with pytest.raises(RuntimeError):
        _run(store, raw.where(F.col("id") % 2 == 0), load_id="a", on_staged=abort)
    assert store.read(STAGING).count() == raw.where(F.col("id") % 2 == 0).count()
    _run(store, raw.where(F.col("id") % 2 == 1), load_id="b")
    added = store.read(CLEAN).join(read_table(spark, sf0001, "stored_listings").select("id"),
                                   "id", "left_anti")
    expected = cleaning.clean_listings(type_listings(raw, AS_OF),
                                       read_table(spark, sf0001, "stored_listings"), RUN_TS)
    assert_same_rows(rows_of(added), rows_of(expected))
    assert store.read(STAGING).count() == 0


def test_retried_load_is_not_staged_twice(spark, sf0001):
    raw = read_table(spark, sf0001, "raw_listings")
    store = _store(spark, sf0001)
    store.stage_load(raw, "same")
    store.stage_load(raw, "same")
    assert store.read(STAGING).count() == raw.count()


def test_purge_keeps_empty_table_and_ids_continue(spark, sf0001):
    store = _store(spark, sf0001)
    raw = read_table(spark, sf0001, "raw_listings")
    store.stage_load(raw, "x")
    assert store.purge_staging() == raw.count()
    staged = store.read(STAGING)
    assert staged.count() == 0 and len(staged.columns) == 15
    assert daily.next_id_offset(store) >= raw.agg(F.max("id")).first()[0]


def test_init_layers_is_repeatable(spark):
    store = ListingStore(spark, _folder())
    assert len(store.init_layers()) == 7
    store.append(CLEAN, spark.createDataFrame([(1, "Maison")], "id long, category string")
                 .select("id", "category", *[F.lit(None).alias(c) for c in
                                             store.schema(CLEAN).fieldNames()[2:]]))
    assert store.init_layers() == []
    assert store.read(CLEAN).count() == 1


def _land(spark, sf_dir, landing, condition):
    read_table(spark, sf_dir, "listing_cards").where(condition).repartition(
        "landing_file").write.mode("append").partitionBy("landing_file").parquet(landing)


def test_stream_restart_stages_only_new_files(spark, sf0001):
    store = _store(spark, sf0001)
    landing, ckpt = f"{store.root}/landing", f"{store.root}/ckpt"
    day = F.regexp_extract("landing_file", r"([0-9]{4}-[0-9]{2}-[0-9]{2})", 1)
    args = (store, ckpt, AS_OF, RUN_TS, f"{store.root}/backup", f"{store.root}/export")
    _land(spark, sf0001, landing, day < "2026-02-15")
    first = ingest.ingest_new_files(spark, landing, *args)
    _land(spark, sf0001, landing, day >= "2026-02-15")
    second = ingest.ingest_new_files(spark, landing, *args)
    third = ingest.ingest_new_files(spark, landing, *args)
    cards = read_table(spark, sf0001, "listing_cards")
    readable = cards.where(F.col("href").isNotNull() & F.col("card_text").isNotNull()
                           & (F.col("href").contains("/vi/") | F.col("href").contains(".htm")))
    early = readable.where(day < "2026-02-15").count()
    assert [r.staged_rows for r in first] == [early]
    assert [r.staged_rows for r in second] == [readable.count() - early]
    assert third == []


def test_stream_page_yield_equals_batch(spark, sf0001):
    root = _folder()
    _land(spark, sf0001, f"{root}/landing", F.lit(True))
    streamed = ingest.running_page_yield(spark, f"{root}/landing", f"{root}/ckpt",
                                         f"{root}/out", max_files_per_trigger=7)
    assert_same_rows(rows_of(streamed), rows_of(jobs.page_yield(spark, sf0001)))


def test_page_counts_survive_restarts_and_retries(spark, tmp_path):
    """Made-up cards: the second arrival delivers half of the first again."""
    def land(ids):
        made = [{"card_id": i, "category": "Maison", "page_no": i % 2, "href": f"/vi/{i}.htm", "card_text": "x"} for i in ids]
        spark.createDataFrame([tuple(r.get(f.name) for f in schemas.LISTING_CARDS) for r in made],
                              schemas.LISTING_CARDS).write.mode("append").parquet(f"{tmp_path}/landing")

    def run():
        return rows_of(ingest.running_page_yield(spark, *(f"{tmp_path}/{d}" for d in ("landing", "state", "out"))))

    land(range(20))
    assert_same_rows(run(), [("Maison", 0, 10), ("Maison", 1, 10)])
    land(range(10, 26))
    assert_same_rows(run(), [("Maison", 0, 13), ("Maison", 1, 13)])
    # A batch that was written but not committed is done again.
    for name in ("1", ".1.crc"):
        (tmp_path / "state/commits" / name).unlink()
    assert_same_rows(run(), [("Maison", 0, 13), ("Maison", 1, 13)])
    # Only card ids are looked up in every batch, not the counts of all pages.
    assert [d.name for d in (tmp_path / "state/state").iterdir() if d.name.isdigit()] == ["0"]


def test_stream_link_first_sightings(spark, sf0001):
    root = _folder()
    _land(spark, sf0001, f"{root}/landing", F.lit(True))
    stored = cleaning.stored_link_set(read_table(spark, sf0001, "stored_listings"))
    got = ingest.link_first_sightings(spark, f"{root}/landing", stored, f"{root}/ckpt",
                                      f"{root}/out")
    known = {r["link"] for r in stored.collect()}
    best = {}
    for c in read_table(spark, sf0001, "listing_cards").collect():
        h = c["href"]
        if h is None or c["card_text"] is None or not ("/vi/" in h or ".htm" in h) or h in known:
            continue
        first, count = best.get(h, ((c["arrived_at"], c["card_id"]), 0))
        best[h] = (min(first, (c["arrived_at"], c["card_id"])), count + 1)
    expected = [(h, f[1], f[0], n) for h, (f, n) in best.items()]
    assert_same_rows(rows_of(got.select("href", "first_card_id", "first_arrived_at", "sightings")),
                     expected)


def test_daily_run_equals_stored_plus_clean_batch(spark, sf0001):
    result = jobs.daily_listing_run(spark, sf0001)
    stored = read_table(spark, sf0001, "stored_listings")
    new = result.join(stored.select("id"), "id", "left_anti")
    assert result.count() == stored.count() + new.count()
    assert new.agg(F.min("id")).first()[0] > stored.agg(F.max("id")).first()[0]
    assert new.where(F.col("cleaned_at") != F.lit("2026-03-31 02:12:00").cast("timestamp_ntz")).count() == 0
    links = [r["link"] for r in result.collect() if r["link"] is not None]
    assert len(links) == len(set(links))


def test_pages_to_staging_ids_and_rows(spark, sf0001):
    staged = jobs.pages_to_staging(spark, sf0001)
    offset = max(read_table(spark, sf0001, t).agg(F.max("id")).first()[0]
                 for t in ("raw_listings", "stored_listings"))
    ids = [r["id"] for r in staged.collect()]
    assert len(ids) == len(set(ids)) and min(ids) == offset + 1 and max(ids) == offset + len(ids)
    kept_pages = {r["page_id"] for r in jobs.cut_at_empty_page(spark, sf0001).collect()}
    cards = [r for r in jobs.extract_cards(spark, sf0001).collect() if r["page_id"] in kept_pages]
    assert len(ids) == len(cards)


def test_validation_suite_reports_every_check(spark, sf0001):
    rows = {r["check_name"]: r for r in jobs.validation_suite(spark, sf0001).collect()}
    assert set(rows) == {"layer_counts", "orphaned_facts", "price_sanity", "key_violations"}
    assert rows["layer_counts"]["passed"] and rows["price_sanity"]["passed"]


def test_orphan_is_counted_when_dimension_row_removed(spark, sf0001):
    from immoflow.operators import reports, warehouse

    clean = read_table(spark, sf0001, "stored_listings")
    fact = warehouse.fact_listings(clean)
    dim = warehouse.location_candidates(clean)
    assert reports.orphaned_facts(fact, dim).first()[0] == clean.where(F.col("city").isNull()).count()
    top = fact.where(F.col("city").isNotNull()).groupBy("city", "district").count() \
        .orderBy(F.desc("count")).first()
    fewer = dim.where(~((F.col("city") == top["city"]) & (F.col("district") == top["district"])))
    assert reports.orphaned_facts(fact, fewer).first()[0] == \
        clean.where(F.col("city").isNull()).count() + top["count"]


def test_daily_run_quarantines_every_rejected_row(spark, sf0001):
    raw = read_table(spark, sf0001, "raw_listings")
    store = _store(spark, sf0001)
    report = _run(store, raw)
    quarantined = store.read_extra("staging.quarantine")
    assert quarantined.count() + report.clean_rows_added == raw.count()
    assert quarantined.where(F.col("reason") == "kept").count() == 0
    assert len(quarantined.columns) == 16
