"""Level breaks, collection runs, losses and erasure against plain Python."""

from __future__ import annotations

import datetime as dt
import random
import re
from decimal import Decimal
from itertools import combinations
from math import log

import numpy as np

from immoflow import schemas
from immoflow.operators.level_breaks import best_periods, price_level_breaks
from immoflow.operators.losses import collection_losses
from immoflow.operators.relisted import candidate_pairs, last_states, relisted_properties
from immoflow.plans.erasure import erase_sellers
from immoflow.streaming.runs import collection_runs
from tests.compare import assert_same_rows, rows_of


def sightings(spark, rows: list[dict]):
    """A table of sightings from rows that name some columns."""
    table = spark.createDataFrame([tuple(r.get(f.name) for f in schemas.LISTING_SIGHTINGS) for r in rows],
                                  schemas.LISTING_SIGHTINGS)
    return table.repartition(3)


def cheapest(days: list[list[float]]) -> list[int]:
    """The best beginnings of periods, by trying all."""
    every = [y for day in days for y in day]
    penalty = 3 * np.var(every) * log(len(every))
    tried = []
    for n in range(len(days)):
        for breaks in combinations(range(1, len(days)), n):
            cuts = [0, *breaks, len(days)]
            parts = [[y for day in days[a:b] for y in day] for a, b in zip(cuts, cuts[1:], strict=False)]
            tried.append((round(sum(len(p) * np.var(p) + penalty for p in parts), 9), n, cuts[:-1]))
    return min(tried)[2]


def test_periods_are_the_cheapest():
    draw = random.Random(8)
    for _ in range(150):
        level = 9.0
        days = []
        for _ in range(draw.randint(1, 8)):
            level += draw.choice([0, 0, 0, 0.4, -0.7])
            days.append([level + draw.gauss(0, 0.05) for _ in range(draw.randint(1, 5))])
        sums = np.array([(len(d), sum(d), sum(y * y for y in d)) for d in days], float).T
        assert best_periods(*sums) == cheapest(days)


def test_level_breaks_use_first_sightings(spark):
    start = dt.datetime(2026, 1, 1, 3)
    rows = [{"sighting_id": i, "link": f"l{i % 60}", "category": "Maison", "city": None, "surface_m2": 100,
             "price_dh": Decimal((1_000_000 if i % 60 < 30 else 2_000_000) * (1 + i // 60)), "seen_at": start + dt.timedelta(days=i)}
            for i in range(120)]
    rows += [{"sighting_id": 900 + i, "link": f"e{i}", "category": "Autre", "city": "Fès", "surface_m2": 10,
              "price_dh": Decimal(300_000), "seen_at": start + dt.timedelta(days=i)} for i in range(5)]
    found = price_level_breaks(sightings(spark, rows)).orderBy("category", "period").collect()
    assert [(r.category, r.period, r.links, r.first_day.day, round(r.price_m2)) for r in found] == [
        ("Autre", 1, 5, 1, 30_000), ("Maison", 1, 30, 1, 10_000), ("Maison", 2, 30, 31, 20_000)]
    assert price_level_breaks(sightings(spark, [])).count() == 0


def test_collection_runs_with_late_rows(spark, tmp_path):
    draw, start = random.Random(4), dt.datetime(2026, 1, 1, 2, 12)
    rows = [{"sighting_id": i, "link": draw.choice(["a", "b", None]), "category": draw.choice("xy"),
             "seen_at": start + dt.timedelta(days=draw.randint(0, 3), minutes=draw.choice([0, 10, 30, 55, 85, 115]),
                                             microseconds=draw.choice([0, 0, 1]))} for i in range(60)]
    for begin, end in ((0, 20), (20, 60)):
        sightings(spark, rows[begin:end]).write.mode("append").parquet(f"{tmp_path}/landing")
        found = collection_runs(spark, f"{tmp_path}/landing", f"{tmp_path}/state", f"{tmp_path}/out")
        runs: list[list[dict]] = []
        for row in sorted(rows[:end], key=lambda r: r["seen_at"]):
            if runs and row["seen_at"] - runs[-1][-1]["seen_at"] <= dt.timedelta(minutes=30):
                runs[-1].append(row)
            else:
                runs.append([row])
        assert_same_rows(rows_of(found), [
            (r[0]["seen_at"], r[-1]["seen_at"], len(r), len({x["link"] for x in r} - {None}),
             len({x["category"] for x in r})) for r in runs])


def test_collection_losses(spark, tmp_path):
    base = "https://a.example/maisons"
    nights = [dt.datetime(2026, 1, 1, 2, 30), dt.datetime(2026, 1, 2, 2, 30)]

    def page(*links: str, hint: str = "il y a 2 jours") -> str:
        return "".join(f'<a href="/{x}.htm"><p>t</p><span>{hint}</span></a>' for x in links) + "<p>end</p>"

    pages = [(1, f"{base}?p=1", page("a", "b"), nights[0]), (2, f"{base}?p=2", page(), nights[0]),
             (3, f"{base}?p=3", page("b", "c"), nights[0]), (4, f"{base}?p=4", page("d", hint="il y a 3 Heures"), nights[0]),
             (5, f"{base}?p=1", page("c"), nights[1]), (6, f"{base}?p=51", page("e", "e"), nights[1]),
             (7, f"{base}?p=3", page("f"), nights[1]), (8, "https://a.example/other?p=1", page("g"), nights[1]),
             (9, f"{base}/villas?p=60", page("d", "c"), nights[1])]
    catalog = spark.createDataFrame([("Maison", base), ("Villa", f"{base}/villas")], "category string, base_url string")
    found = collection_losses(spark.createDataFrame(pages, schemas.RESULT_PAGES), catalog, str(tmp_path))
    assert_same_rows(rows_of(found), [(nights[0].date(), "Maison", 2, 2, 1), (nights[1].date(), "Maison", 2, 1, 0),
                                      (nights[1].date(), "Villa", 0, 1, 0)])


def test_erasure(spark, tmp_path):
    """Numbers and texts are made up for the test."""
    requests = ["0612345678", "06 11.22-33 44", "061234", None, "0612345678"]
    texts = ["tel 06 12 34 56 78", "x06.1234-5678.", "106 1234567 8", "06  12345678", "00612345678", "12 0611223344",
             "0611223344 0612345678", "0612345678x", "9 0611 223344", None, "plain"]
    wanted = {"0612345678", "0611223344"}
    raw = [{"id": i, "title": t, "details": None if i % 2 else "d", "link": f"r{i}" if i % 3 else None}
           for i, t in enumerate(texts)]
    clean = [{"id": i, "title": "t", "link": f"r{i}"} for i in range(12)]

    def table(rows, schema):
        return spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows], schema)

    layers = {"staging": table(raw, schemas.RAW_LISTINGS), "clean": table(clean, schemas.CLEAN_LISTINGS)}
    found = rows_of(erase_sellers(layers, spark.createDataFrame([(p,) for p in requests], "phone string"), str(tmp_path)))
    patterns = [r"(?<![0-9])" + "[ .-]?".join(n) + r"(?![0-9])" for n in wanted]
    hit = {r["id"] for r in raw if any(re.search(p, r["title"] or "") for p in patterns)}
    links = {r["link"] for r in raw if r["id"] in hit} - {None}
    expected = [("staging", i) for i in hit] + [("clean", r["id"]) for r in clean if r["link"] in links]
    assert len(hit) > 4 and sorted(found) == sorted(expected)
    for layer, rows in (("staging", raw), ("clean", clean)):
        left = {r.id for r in spark.read.parquet(f"{tmp_path}/{layer}").collect()}
        assert left == {r["id"] for r in rows} - {i for name, i in expected if name == layer}
    assert spark.read.parquet(f"{tmp_path}/fact").count() == spark.read.parquet(f"{tmp_path}/clean").count()
    again = {name: spark.read.parquet(f"{tmp_path}/{name}") for name in layers}
    assert erase_sellers(again, spark.createDataFrame([(p,) for p in requests], "phone string"),
                         f"{tmp_path}/again").count() == 0


def test_relisted_properties(spark, tmp_path):
    """Made-up listings: some return after a week with other words and a lower
    price, among others of the same size, place and category."""
    draw, start = random.Random(5), dt.datetime(2026, 1, 1, 3)
    words = [f"word{i}" for i in range(40)]

    def listing(link: str, day: int, like: dict | None = None) -> dict:
        made = {"category": "Maison", "city": draw.choice(["Fès", "Rabat"]), "surface_m2": draw.choice([80, 90]),
                "district": draw.choice("abcdefgh"), "rooms": draw.randint(1, 6), "floor": draw.choice([None, 0, 1, 2, 3]),
                "price_dh": Decimal(draw.randint(500, 3_000) * 1_000), "title": " ".join(draw.sample(words, 5))}
        if like:
            made = {k: like[k] for k in made} | {"price_dh": like["price_dh"] * 98 // 100, "title": like["title"] + " new"}
        return made | {"link": link, "sighting_id": draw.randint(1, 10**9), "seen_at": start + dt.timedelta(days=day)}

    old = [listing(f"old{i}", draw.randint(0, 60)) for i in range(120)]
    again = [listing(f"new{i}", (r["seen_at"] - start).days + 7, r) for i, r in enumerate(old[:50])]
    found = relisted_properties(sightings(spark, old + again), f"{tmp_path}/a").collect()
    right = {(f"old{i}", f"new{i}") for i in range(50)}
    pairs = {(r.old_link, r.new_link) for r in found}
    assert len(right & pairs) >= 45 and len(pairs - right) <= 5
    assert all(0.5 <= r.match_probability <= 1 for r in found)
    assert len({r.old_link for r in found}) == len({r.new_link for r in found}) == len(found)
    assert relisted_properties(sightings(spark, []), f"{tmp_path}/b").count() == 0


def test_a_price_of_zero_tells_nothing(spark):
    day = dt.datetime(2026, 1, 1, 3)
    prices = {"a": (0, 5), "b": (5, 0), "c": (0, 0), "d": (5, 5), "e": (None, 5)}
    rows = [{"link": f"{city}{i}", "sighting_id": i, "category": "Maison", "city": city, "surface_m2": 80, "title": "t",
             "price_dh": None if price is None else Decimal(price), "seen_at": day + dt.timedelta(days=3 * i)}
            for city, both in prices.items() for i, price in enumerate(both)]
    pairs = candidate_pairs(last_states(sightings(spark, rows))).collect()
    assert {r.old_link[0]: r.price for r in pairs} == {"a": -1, "b": -1, "c": -1, "d": 0, "e": -1}
