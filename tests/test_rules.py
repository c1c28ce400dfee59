"""Literal cases of the card, typing and cleaning rules on small rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from immoflow.functions import cards as fc
from immoflow.functions import html
from immoflow.functions import values as fv
from immoflow.functions import warehouse as fw
from immoflow.functions.text import lines
from immoflow.operators import cleaning
from immoflow.operators.typed import type_listings

AS_OF = dt.date(2026, 3, 31)
NNBSP = " "


def _one(spark, value, expr):
    df = spark.createDataFrame([(value,)], "v string")
    return df.select(expr(F.col("v")).alias("r")).first()["r"]


CARD_CASES = [
    ("Bel appartement 85 m² centre\nAppartements dans Rabat, Agdal\n2 chambres\n1 sdb\n3 étage\n"
     "950 000 DH\nil y a 2 jours",
     dict(title="Bel appartement", price="950000", city="Rabat", district="Agdal", surface="85",
          rooms="2", bathrooms="1", floor="3", date="il y a 2 jours")),
    ("Studio\nil y a 3 heures\ndans Fès\n40 m²\n300 000 DH",
     dict(price="300000", city="Fès", district="Autre secteur", date="il y a 3 heures")),
    ("Duplex\nÉtage 3\n850 000 DH",
     dict(price="3\n850000", floor="N/A", city="N/A", district="N/A", date="Date Unknown")),
    ("Maison\ndans Fès, Dhar Mehraz\n700 000 DH", dict(price="", district="Dhar Mehraz")),
    ("Terrain 1 200 m²\n1.250.000 DH", dict(title="Terrain 1", surface="200", price="000")),
    ("3 chambres dans résidence calme\ndans Rabat, Agdal\nDemander le prix",
     dict(title="", city="résidence calme", district="Autre secteur", rooms="3", price="N/A",
          date="Demander le prix")),
    (f"Villa\n2 Salles de bain\n1 ÉTAGE\n2{NNBSP}500{NNBSP}000 DH",
     dict(bathrooms="2", floor="1", price=f"2{NNBSP}500{NNBSP}000")),
    ("", dict(title="N/A", price="N/A", city="N/A", district="N/A", surface="N/A", rooms="N/A",
              bathrooms="N/A", floor="N/A", date="N/A")),
    # Made up for the test: CRLF line ends, padded lines and '85,5 m²'.
    ("  Loft 85,5 m²  \r\n dans Tanger ,  Malabata \r\n", dict(title="Loft 85,", surface="5",
                                                           city="Tanger", district="Malabata")),
]


HINTS = {"Studio\nil y a 3 heures\ndans Fès\n40 m²\n300 000 DH": "il y a 3 heures"}


@pytest.mark.parametrize("text,expected", CARD_CASES)
def test_card_fields(spark, text, expected):
    df = spark.createDataFrame([(text, HINTS.get(text))], "t string, hint string")
    t = F.col("t")
    city, district = fc.extract_location(t)
    row = df.select(
        fc.extract_title(lines(t)).alias("title"), fc.extract_price(t).alias("price"),
        city.alias("city"), district.alias("district"), fc.extract_surface(t).alias("surface"),
        fc.extract_rooms(t).alias("rooms"), fc.extract_bathrooms(t).alias("bathrooms"),
        fc.extract_floor(t).alias("floor"),
        fc.repair_date_text(fc.extract_date_text(lines(t)), F.col("hint")).alias("date"),
    ).first().asDict()
    for key, value in expected.items():
        assert row[key] == value, (key, row[key], value)


def test_card_lines_strip_unicode_space(spark):
    text = f"  Titre{NNBSP}\r\n\n\t\nfin "
    assert _one(spark, text, lines) == ["Titre", "fin"]
    assert _one(spark, None, lines) == []


@pytest.mark.parametrize("text,expected", [
    ("il y a 5 minutes", AS_OF), ("il y a 30 heures", AS_OF),
    ("il y a 2 jours", dt.date(2026, 3, 29)), ("IL Y A 2 JOURS", dt.date(2026, 3, 29)),
    ("il y a 1 mois", dt.date(2026, 2, 28)), ("il y a un mois", None), ("aujourd'hui", None),
    ("Aujourd'hui 14:30", dt.date(2022, 5, 1)), ("5 March", dt.date(2026, 3, 5)),
    ("5 December", dt.date(2026, 12, 5)), ("5 mars", dt.date(2026, 3, 5)),
    ("12 FÉVRIER", dt.date(2026, 2, 12)), ("3 chambres", None), ("31 February", None),
    ("31 février", None), ("hier", AS_OF), ("il y a 2 semaines", AS_OF), ("il y a 1 an", AS_OF),
    ("Date Unknown", AS_OF), (None, AS_OF), ("il y a 99999999999 jours", None),
    ("il y a 999999 jours", None), ("il y a 30000 mois", None), ("123 March", AS_OF),
])
def test_relative_dates(spark, text, expected):
    assert _one(spark, text, lambda c: fv.resolve_relative_date(c, AS_OF)) == expected


@pytest.mark.parametrize("title,expected", [
    ("tel 0600000001", "tel [PHONE_REDACTED]"), ("06000000012", "[PHONE_REDACTED]2"),
    ("06 00 00 00 01", "06 00 00 00 01"), ("  padded 0611223344  ", "padded [PHONE_REDACTED]"),
    ("\tkeeps tab\t", "\tkeeps tab\t"), (None, None),
    ("06000000010600000001", "[PHONE_REDACTED][PHONE_REDACTED]"),
])
def test_redact_phones(spark, title, expected):
    assert _one(spark, title, fv.redact_phones) == expected


@pytest.mark.parametrize("value,expected", [
    ("2000", 26), ("2030", -4), ("99", None), ("N/A", None), ("vers 1990", None), (None, None),
    ("1990\n", None),
])
def test_property_age(spark, value, expected):
    assert _one(spark, value, fv.property_age) == expected


@pytest.mark.parametrize("value,expected", [
    ("abc", None), ("3000000000", None), ("12a", None), ("N/A", None), (" 12 ", 12),
    ("+5", 5), ("-3", -3), ("0", 0), ("٣", None), ("2147483647", 2147483647), (None, None),
])
def test_parse_count(spark, value, expected):
    assert _one(spark, value, fv.parse_count) == expected


@pytest.mark.parametrize("value,expected", [
    ("2 500 000", Decimal(2500000)), ("000", Decimal(0)), ("N/A", None), ("", None),
    (f"1{NNBSP}390{NNBSP}000", Decimal(1390000)), ("3\n850000", Decimal(3850000)),
    ("1" * 21, None), ("9" * 20, Decimal("9" * 20)), (None, None),
])
def test_parse_price(spark, value, expected):
    assert _one(spark, value, fv.parse_price) == expected


def test_price_per_m2_is_exact_decimal(spark):
    df = spark.createDataFrame([(Decimal(1000000), 3), (Decimal(5), 0), (None, 4)],
                               "p decimal(20,0), s int")
    out = df.select(fv.price_per_m2(F.col("p"), F.col("s")).alias("r"))
    assert out.schema["r"].dataType.simpleString() == "decimal(31,11)"
    assert [r["r"] for r in out.collect()] == [Decimal("333333.33333333333"), None, None]


def test_month_name_and_date_key(spark):
    df = spark.createDataFrame([(dt.date(2026, 5, 1),), (dt.date(2025, 9, 30),)], "d date")
    rows = df.select(fw.date_key(F.col("d")).alias("k"), fw.month_name(F.col("d")).alias("m")).collect()
    assert [(r["k"], r["m"]) for r in rows] == [(20260501, "May      "), (20250930, "September")]


def _typed_rows(spark, rows):
    schema = ("id bigint, category string, title string, price string, city string, "
              "district string, surface string, rooms string, bathrooms string, floor string, "
              "build_year string, link string, date_posted string, details string")
    full = [(i, c, "t", p, "X", "Y", s, "N/A", "N/A", "N/A", "N/A", link, "il y a 1 jours", "d")
            for i, c, p, s, link in rows]
    return type_listings(spark.createDataFrame(full, schema), AS_OF)


def test_fences_of_worked_example(spark):
    prices = [150, 900, 1000, 1050, 1100, 1150, 1200, 1500, 9000]
    typed = _typed_rows(spark, [(i, "Maison", str(p * 1000), "100", f"l{i}")
                                for i, p in enumerate(prices)])
    q = cleaning.category_quartiles(typed).first()
    assert (q["p25"], q["p75"]) == (1000000.0, 1200000.0)
    f = cleaning.iqr_fences(cleaning.category_quartiles(typed)).first()
    assert (f["lower_bound"], f["upper_bound"]) == (700000.0, 1500000.0)
    kept = cleaning.filter_outliers(typed, cleaning.batch_fences(typed))
    assert sorted(r["price_dh"] // 1000 for r in kept.collect()) == prices[1:-1]


def test_lone_listing_and_floor(spark):
    typed = _typed_rows(spark, [(1, "Commerce", "500000", "50", "a"), (2, "Maison", "100000", "90", "b"),
                                (3, "Maison", "100001", "90", "c")])
    empty = spark.createDataFrame([], "link string")
    clean = cleaning.clean_listings(typed, empty, dt.datetime(2026, 3, 31, 2, 12))
    assert sorted(r["id"] for r in clean.collect()) == [1, 3]


def test_surface_rules(spark):
    cases = [("Appartement", s) for s in (19, 20, 1000, 1001)] + [("Villa_Riad", 80), ("Villa_Riad", 81),
             ("Terrain_Ferme", 50), ("Terrain_Ferme", 51), ("Commerce", 10), ("Commerce", 11),
             ("Bureau_Plateau", 10), ("Bureau_Plateau", 11), ("Maison", 0), ("Maison", 1),
             ("appartement", 5), (None, 3)]
    typed = _typed_rows(spark, [(i, c, "500000", str(s), f"l{i}") for i, (c, s) in enumerate(cases)])
    kept = {(r["category"], r["surface_m2"]) for r in cleaning.filter_surface_rules(typed).collect()}
    assert kept == {("Appartement", 20), ("Appartement", 1000), ("Villa_Riad", 81),
                    ("Terrain_Ferme", 51), ("Commerce", 11), ("Bureau_Plateau", 11),
                    ("Maison", 0), ("Maison", 1), ("appartement", 5), (None, 3)}


def test_dedup_after_filtering_and_null_links(spark):
    # Link "x": the first copy has no surface, so the second copy wins.
    typed = _typed_rows(spark, [(1, "Maison", "500000", "N/A", "x"), (2, "Maison", "500000", "90", "x"),
                                (3, "Maison", "500000", "90", None), (4, "Maison", "500000", "90", None),
                                (5, None, "500000", "90", "y"), (6, "Maison", "500000", "90", "stored")])
    stored = spark.createDataFrame([("stored",)], "link string")
    classified = cleaning.classify(typed, cleaning.batch_fences(typed), stored)
    reasons = {r["id"]: r["reason"] for r in classified.collect()}
    assert reasons == {1: "surface missing or not positive", 2: "kept", 3: "kept", 4: "kept",
                       5: "no category", 6: "link already stored"}
    counts = {r["reason"]: r["rows"] for r in cleaning.rejects_by_reason(classified).collect()}
    assert len(counts) == 11 and sum(counts.values()) == 6 and counts["kept"] == 3


def test_label_pages_edge_cases(spark):
    from immoflow.operators.pages import label_pages

    base = "https://annonces.example/fr/tout/maisons-a_vendre"
    pages = spark.createDataFrame([
        (1, f"{base}?p=3"), (2, f"{base}?o=1&p=4"), (3, f"{base}?p=4&o=1"), (4, f"{base}?p=abc"),
        (5, f"{base}?p=0"), (6, f"{base}?p=51"), (7, f"{base}/?p=2"), (8, f"{base}"),
        (9, f"{base}?p=007"), (10, f"{base.upper()}?p=1"), (11, f"{base}?pp=2"),
        (12, f"{base}?p=50"), (13, f"{base}?p=0000000000012"),
    ], "page_id long, url string")
    catalog = spark.createDataFrame([("Maison", base)], "category string, base_url string")
    got = {r["page_id"]: r["page_no"] for r in label_pages(pages, catalog).collect()}
    assert got == {1: 3, 2: 4, 3: 4, 9: 7, 12: 50, 13: 12}


@pytest.mark.parametrize("href,expected", [
    ("https://other.example/a.htm", "https://other.example/a.htm"),
    ("//cdn.example/x.htm", "https://cdn.example/x.htm"),
    ("/fr/vi/1.htm", "https://annonces.example/fr/vi/1.htm"),
    ("vi/2.htm", "https://annonces.example/fr/tout/vi/2.htm"),
    ("../vi/3.htm", "https://annonces.example/fr/vi/3.htm"),
    ("./a/../../b/4.htm?u=../x", "https://annonces.example/fr/b/4.htm?u=../x"),
    ("/../../5.htm", "https://annonces.example/5.htm"),
    ("../..", "https://annonces.example/"),
    ("?p=2", "https://annonces.example/fr/tout/maisons?p=2"),
    ("#top", "https://annonces.example/fr/tout/maisons?p=1#top"),
])
def test_resolve_url(spark, href, expected):
    from urllib.parse import urljoin

    from immoflow.functions.html import resolve_url

    page = "https://annonces.example/fr/tout/maisons?p=1"
    df = spark.createDataFrame([(href, page)], "h string, u string")
    got = df.select(resolve_url(F.col("h"), F.col("u")).alias("r")).first()["r"]
    assert got == expected == urljoin(page, href)


def test_cut_at_empty_page_on_built_pages(spark):
    from immoflow.operators.pages import cut_at_empty_page, label_pages, with_page_cards

    a, b = "https://x.example/a", "https://x.example/b"
    card = '<ul><li><a href="/vi/1.htm"><p>Maison</p><p>500 000 DH</p></a></li></ul>'
    empty = '<ul></ul><!-- <a href="/vi/2.htm">old</a> --><script>"<a href=\'/vi/3.htm\'>"</script>'
    pages = spark.createDataFrame([
        (1, f"{a}?p=1", card), (2, f"{a}?p=2", card), (3, f"{a}?p=3", empty), (4, f"{a}?p=4", card),
        (5, f"{b}?p=1", card), (6, f"{b}?p=2", card), (7, f"{b}?p=2", empty), (8, f"{b}?p=3", card),
        (9, f"{a}?p=60", empty),
    ], "page_id long, url string, html string")
    catalog = spark.createDataFrame([("A", a), ("B", b), ("C", "https://x.example/c")],
                                    "category string, base_url string")
    counted = with_page_cards(label_pages(pages, catalog)).withColumn("n_cards", F.size("cards"))
    kept = {r["page_id"] for r in cut_at_empty_page(counted, 3).collect()}
    assert kept == {1, 2, 5}


def test_cards_with_entities_and_marks_in_attributes(spark):
    from immoflow.operators.pages import extract_cards

    # A page made up for the test.
    page = ("""<a title="a > b" data-x='href=".htm"' href="../vi/1.htm?a=1&amp;b=2"><img alt="5 > 3" src=x.png>"""
            """<p class=big title='x>y'>Espa&ntilde;a &frac12; &bull; &#233; &amp;eacute; &nosuch;</p></a>"""
            """<a title="see >.htm" href="/other">no listing</a>""")
    pages = spark.createDataFrame([(1, "https://x.example/fr/tout/maisons?p=1", page)],
                                  "page_id long, url string, html string")
    assert [tuple(r) for r in extract_cards(pages).collect()] == [
        (1, 0, "https://x.example/fr/vi/1.htm?a=1&b=2", "España ½ • é &eacute; &nosuch;")]


@pytest.mark.parametrize("markup, hint", [
    ("<p>Publié <b>ici</b> il y a 2 jours</p>", "Date Unknown"),
    ("<span><i></i>il y a 2 jours</span>", "il y a 2 jours"),
    ("<p><b>Vu</b> il y a 2 jours</p>", "Vu il y a 2 jours"),
    ("<p><b>il y a 1 jour</b> il y a 2 jours</p>", "il y a 1 jour il y a 2 jours"),
    ("<div><p>Studio</p><p><i>x</i><span>&#105;l y a 3 mois<br></span></p></div>", "il y a 3 mois"),
    ("<p>neuf<!-- note -->il y a 2 jours</p>", "Date Unknown"),
    ("il y a 2 jours", "Date Unknown"), ("<p>Il y a 2 jours</p>", "Date Unknown"), ("", "Date Unknown"),
    ("<p>il y a 4 jours", "il y a 4 jours"),
])
def test_date_hint_reads_the_first_text_of_an_element(spark, markup, hint):
    row = spark.createDataFrame([(markup,)], "m string").select(
        html.date_element(html.strip_noise(F.col("m"))).alias("e"))
    assert row.select(html.date_hint(F.col("e"))).first()[0] == hint
