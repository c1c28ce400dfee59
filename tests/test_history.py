"""The clean table rebuilt at once equals daily runs one after the other."""

from __future__ import annotations

import datetime as dt
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from immoflow import schemas
from immoflow.operators import cleaning
from immoflow.operators.history import rebuild_clean_rows
from immoflow.operators.typed import type_listings
from immoflow.plans import jobs
from tests.compare import assert_same_rows, rows_of


def test_rebuilt_history_equals_daily_runs(spark, sf001, tmp_path):
    # Four loads: rows of other days are dealt to them, so that links and
    # categories repeat from load to load.
    shift = F.make_dt_interval(days=F.pmod("id", F.lit(4)).cast("int"))
    start = F.lit("2026-02-26 23:59:59").cast("timestamp_ntz")
    raw = spark.read.parquet(f"{sf001}/raw_listings.parquet").withColumn("scraped_at", start + shift)
    raw.write.parquet(f"{tmp_path}/raw")
    raw = spark.read.parquet(f"{tmp_path}/raw")
    kept, expected = spark.createDataFrame([], schemas.CLEAN_LISTINGS), []
    for number in range(4):
        day = dt.date(2026, 2, 26) + dt.timedelta(days=number)
        typed = type_listings(raw.where(F.to_date("scraped_at") == F.lit(day)), day)
        run_ts = dt.datetime.combine(day, dt.time(2, 12))
        expected += rows_of(cleaning.clean_listings(typed, kept, run_ts))
        kept = spark.createDataFrame(expected, schemas.CLEAN_LISTINGS)
    rebuilt = rebuild_clean_rows(raw, f"{tmp_path}/work")
    assert len({r[-1] for r in expected}) == 4
    assert_same_rows(rows_of(rebuilt), expected, context="rebuilt history")


def test_rebuilt_history_is_written_with_the_clean_columns(spark, odd):
    rebuilt = jobs.rebuild_clean_history(spark, odd)
    assert rebuilt.columns == [f.name for f in schemas.CLEAN_LISTINGS.fields]
    links = rebuilt.where("link IS NOT NULL")
    assert links.count() == links.select("link").distinct().count() > 0


def test_cards_without_arrival_time_get_ids_in_the_later_load(spark, sf0001, tmp_path):
    for table in ("raw_listings", "stored_listings"):
        shutil.copy(f"{sf0001}/{table}.parquet", tmp_path)
    cards = pq.read_table(f"{sf0001}/listing_cards.parquet").slice(0, 3)
    at = cards.schema.get_field_index("arrived_at")
    unknown = pa.nulls(3, cards.schema.field(at).type)
    pq.write_table(cards.set_column(at, cards.schema.field(at), unknown), tmp_path / "listing_cards.parquet")
    assert [r.load_no for r in jobs.ids_after_purge(spark, str(tmp_path)).collect()] == [3, 3, 3]
