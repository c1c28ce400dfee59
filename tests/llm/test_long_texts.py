"""Scans of very long or unusual texts. All secrets and numbers are invented for
the tests."""

from __future__ import annotations

import random
import string
import time
from collections import Counter
from math import log2

import pandas as pd
from pyspark.sql import functions as F

from immoflow.llm import language_id, personal_data, secrets, toxicity


def highest_entropy(text: str, window: int) -> float:
    windows = (Counter(text[i:i + window]).values() for i in range(len(text) - window + 1))
    return max(-sum(n / window * log2(n / window) for n in counts) for counts in windows)


def test_entropy_of_long_runs(spark):
    draw = random.Random(2)
    runs = ["".join(draw.choices("ab+Z9", k=size)) for size in (24, 255, 256, 257, 279, 280, 281, 1_000)]
    runs.append("a" * 700 + "".join(draw.choices(string.ascii_letters, k=40)) + "b" * 500)
    rows = spark.createDataFrame([(r,) for r in runs], "run string")
    for run, bits in rows.select("run", secrets.window_entropy(F.col("run"))).collect():
        assert abs(bits - highest_entropy(run, 24)) < 1e-9


def test_embedded_file(spark):
    image = "".join(random.Random(1).choices(string.ascii_letters + string.digits + "+/", k=1_000_000))
    rows = spark.createDataFrame([(1, f"data {image} end")], "doc_id long, text string")
    begin = time.monotonic()
    found = secrets.find_secrets(rows).select(secrets.span_list(F.col("secrets"))).first()[0]
    assert found == "entropy:5:1000005" and time.monotonic() - begin < 120


def test_long_text_of_numbers(monkeypatch):
    model = personal_data.SpanModel().fit(personal_data.made_up_examples(80))
    draw = random.Random(3)
    text = "  ".join("".join(draw.choices(string.digits, k=draw.choice((2, 3, 4, 10, 16)))) for _ in range(900))
    text += "  +33 1 23 45 67 89  (555) 123-4567  4000 0000 0000 0002"
    found = personal_data.find_personal_data(text, model)
    monkeypatch.setattr(personal_data, "PLACES_AT_ONCE", 7)
    assert personal_data.find_personal_data(text, model) == found
    known = [s for s in found if s["known"]]
    assert known and any(not s["known"] for s in found)
    assert all(s["known"] or s["end"] <= k["start"] or k["end"] <= s["start"] for s in found for k in known)


def test_number_signs_are_no_letters():
    model = language_id.fit(pd.DataFrame({"text": ["the word of the day", "le mot du jour"], "label": ["en", "fr"]}))
    found = language_id.identify(pd.Series(["² ½ ³", "Ⅷ 12", "½ the word", "一"]), model)
    assert found["lang"].tolist()[:3] == ["und", "und", "en"] and found["lang"][3] != "und"


def test_groups_in_the_plural_are_swapped():
    swapped = toxicity.swap_groups("muslims, jews and women met les femmes und die männer")
    assert not {"muslims", "jews", "women", "femmes", "männer"} & set(swapped.replace(",", "").split())
