"""Jobs over nightly sightings against SQL and plain Python."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from immoflow import schemas
from immoflow.operators.link_filter import build_link_filter, extend_link_filter, maybe_known
from immoflow.operators.places import plain_form, repair_place_names
from immoflow.plans import sighting_jobs
from immoflow.sources.tables import read_table
from immoflow.streaming.silence import silent_links
from tests.compare import assert_same_rows, rows_of
from tests.conftest import data_dir, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(sighting_jobs.SIGHTING_SQL))
def test_job_matches_sql(spark, name, folder):
    expected = duck(data_dir(folder)).sql(sighting_jobs.SIGHTING_SQL[name]).fetchall()
    assert_same_rows(rows_of(getattr(sighting_jobs, name)(spark, data_dir(folder))), expected, context=name)


def test_link_filter(spark, tmp_path):
    old = spark.range(20_000).select(F.concat(F.lit("https://a.example/"), "id").alias("link"))
    new = spark.range(20_000, 20_500).select(F.concat(F.lit("https://a.example/"), "id").alias("link"))
    known = build_link_filter(old.unionByName(old.limit(9)), f"{tmp_path}/one", capacity=20_500)
    assert known.agg(F.sum(F.octet_length("bits"))).first()[0] <= 2 * 20_000
    answers = {r.link: r.maybe_known for r in maybe_known(old.unionByName(new), known).collect()}
    assert len(answers) == 20_500
    added = {r.link for r in new.collect()}
    assert all(yes for link, yes in answers.items() if link not in added)
    assert sum(answers[link] for link in added) <= 10
    more = extend_link_filter(known, new, f"{tmp_path}/two")
    assert all(r.maybe_known for r in maybe_known(old.unionByName(new), more).collect())
    nothing = build_link_filter(old.limit(0), f"{tmp_path}/none")
    assert not any(r.maybe_known for r in maybe_known(new, nothing).collect())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_known_link_filter_job(spark, folder):
    found = {r.link: r.maybe_known for r in sighting_jobs.known_link_filter(spark, data_dir(folder)).collect()}
    links = {name: {r.link for r in read_table(spark, data_dir(folder), name).select("link").collect()} - {None}
             for name in ("raw_listings", "stored_listings")}
    assert set(found) == links["raw_listings"]
    assert all(found[link] for link in links["raw_listings"] & links["stored_listings"])
    new = links["raw_listings"] - links["stored_listings"]
    assert sum(found[link] for link in new) <= max(3, len(new) / 100)


def plain_silences(rows: list[tuple]) -> list[tuple]:
    """Silences of (sighting_id, link, price, seen_at) rows."""
    seen, week = defaultdict(dict), dt.timedelta(days=7)
    for number, link, price, at in sorted(rows, key=lambda r: r[0]):
        seen[link][at] = price
    latest, found = max(r[3] for r in rows), []
    for link, prices in seen.items():
        times = sorted(prices)
        for at, following in zip(times, [*times[1:], None], strict=True):
            if link is not None and (following or latest) - at > week:
                found.append((link, at, prices[at], following))
    return found


def test_silent_links_with_late_rows(spark, tmp_path):
    draw, start = random.Random(6), dt.datetime(2026, 1, 1, 2, 12)
    rows = [(i, draw.choice(["a", "b", "c", "d", None]), draw.choice([None, Decimal(5), Decimal(7)]),
             start + dt.timedelta(hours=draw.choice([0, 24 * draw.randint(0, 90), 168 * draw.randint(0, 9)])))
            for i in range(90)]

    def land(part: list[tuple]) -> None:
        spark.createDataFrame(part, "sighting_id long, link string, price_dh decimal(20,0), seen_at timestamp_ntz") \
            .select([F.col(f.name) if f.name in ("sighting_id", "link", "price_dh", "seen_at")
                     else F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.LISTING_SIGHTINGS]) \
            .coalesce(1).write.mode("append").parquet(f"{tmp_path}/landing")

    for begin, end in ((0, 50), (50, 90)):  # the second arrival fills gaps of the first
        land(rows[begin:end])
        found = silent_links(spark, f"{tmp_path}/landing", f"{tmp_path}/state", f"{tmp_path}/out")
        assert_same_rows(rows_of(found), plain_silences(rows[:end]))
    again = silent_links(spark, f"{tmp_path}/landing", f"{tmp_path}/state", f"{tmp_path}/out")
    assert_same_rows(rows_of(again), plain_silences(rows))


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def nearest(name: str | None, stored: set[str]) -> str | None:
    plain = plain_form(name or "")
    best = min(((edits(plain, plain_form(s)), s) for s in stored if plain_form(s)), default=(9, None)) if plain else (9, None)
    return best[1] if best[0] <= 2 else None


def test_place_names(spark, odd):
    sightings, stored = read_table(spark, odd, "listing_sightings"), read_table(spark, odd, "known_locations")
    places = rows_of(stored)
    extra = [("É-T.", None), ("  ", "x"), ("casablanca" * 9, "Maârif"), (None, None)]
    rows = sightings.select("city", "district").unionByName(spark.createDataFrame(extra, "city string, district string"))
    found = rows_of(repair_place_names(rows, stored))
    cities = {c for c, _ in places}
    named = {c: nearest(c, cities) for c, *_ in found}
    assert len(found) == rows.distinct().count() and sum(r[2] for r in found) == rows.count()
    for city, district, _, known_city, known_district in found:
        assert known_city == named[city]
        assert known_district == (nearest(district, {d for c, d in places if c == known_city}) if known_city else None)
