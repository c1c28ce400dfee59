"""Fields of single cards with the values they must give, and cards of whole
pages against Python's HTML parser."""

from __future__ import annotations

import pytest

from immoflow.operators.cards import parse_cards
from immoflow.plans import jobs
from tests import plain_rules as ref
from tests.compare import assert_same_rows, rows_of
from tests.conftest import data_dir

FOLDERS = ("sf0.01", "odd")

# Card texts made up for the test, and fields expected of them.
CARDS = [
    ("Appartement 3 chambres\n1 250 000 DH\ndans Rabat, Agdal\n85 m²\n3 chambres\n2 sdb\n4 étage\nil y a 2 jours",
     {"title": "Appartement", "price": "1250000", "city": "Rabat", "district": "Agdal", "surface": "85",
      "rooms": "3", "bathrooms": "2", "floor": "4", "date_posted": "il y a 2 jours"}),
    ("  Villa au calme \r\n\nPrix à consulter\ndans Tanger\n1 salle de bain\nhier",
     {"title": "Villa au calme", "price": "N/A", "city": "Tanger", "district": "Autre secteur",
      "surface": "N/A", "rooms": "N/A", "bathrooms": "1", "floor": "N/A", "date_posted": "hier"}),
    ("Terrain\n900 000 DH", {"title": "Terrain", "city": "N/A", "district": "N/A", "date_posted": "il y a 9 jours"}),
]


def test_fields_of_single_cards(spark):
    rows = [(i, "Maison", "/vi/1.htm", text, "il y a 9 jours") for i, (text, _) in enumerate(CARDS)]
    cards = spark.createDataFrame(rows, "id int, category string, href string, card_text string, date_hint string")
    found = {r["id"]: r.asDict() for r in parse_cards(cards, "id").collect()}
    for i, (_, expected) in enumerate(CARDS):
        assert {k: found[i][k] for k in expected} == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_extract_cards_and_hints(spark, folder):
    pages = spark.read.parquet(f"{data_dir(folder)}/result_pages.parquet").collect()
    expected_cards, expected_hints = [], []
    for p in pages:
        for pos, href, text, hint in ref.page_cards(p["url"], p["html"]):
            expected_cards.append((p["page_id"], pos, href, text))
            expected_hints.append((p["page_id"], pos, hint))
    assert_same_rows(rows_of(jobs.extract_cards(spark, data_dir(folder))), expected_cards)
    assert_same_rows(rows_of(jobs.extract_date_hint(spark, data_dir(folder))), expected_hints)
