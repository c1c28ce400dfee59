"""Licence phrases against a search word by word, and notices in altered copies.
All texts are made up for the tests."""

from __future__ import annotations

import random
import re

import pytest

from immoflow.llm import jobs
from immoflow.llm.license_scan import find_licenses
from immoflow.llm.license_texts import NOTICES

PHRASES = {"under the mit license": "mit", "cc by nc": "cc-by-nc", "the the": "double"}
SCHEMA = "doc_id long, text string, n_words string, label int"
SEPARATORS = " \n\t.,;-_/*#'\"(){}\x00\x7f"


def texts() -> list[str | None]:
    draw = random.Random(3)
    words = ["under", "the", "MIT", "license", "CC", "by", "nc", "licénse", "0", "Ünder", "word"]
    made = ["".join(draw.choice(words) + "".join(draw.choices(SEPARATORS, k=draw.randint(1, 3)))
                    for _ in range(draw.randint(1, 60))) for _ in range(150)]
    long = "under the mit " * 200_000 + "license"  # more than one piece
    return [*made, None, "", " \n", "x" * 2_000_000 + " CC-BY-NC", long, "Released under the MIT License.", made[0]]


def plain_places(text: str) -> list[tuple[str, int]]:
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    return sorted((at, label) for phrase, label in PHRASES.items() for at in range(len(words))
                  if words[at:at + len(phrase.split())] == phrase.split()), len(words)


def test_phrases(spark):
    made = texts()
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(made)], SCHEMA).repartition(6)
    found = {r.doc_id: r for r in find_licenses(docs, PHRASES).collect()}
    assert len(found) == len(made)
    for i, text in enumerate(made):
        places, n_words = plain_places(text or "")
        assert sorted((p.start, p.label) for p in found[i].places) == places
        assert found[i].n_words == n_words and {label for _, label in places} <= set(found[i].labels)
        assert (found[i].score == 1) if places else (found[i].score < 1)


@pytest.mark.parametrize("n", range(len(NOTICES)))
def test_notices_in_altered_copies(spark, n):
    label, notice, _ = NOTICES[n]
    wrapped = "/*\n * " + "\n * ".join(re.findall(r".{1,60}(?:\s|$)", re.sub(r"\s+", " ", notice))) + "\n */"
    words = notice.split()
    shuffled = words[:]
    random.Random(1).shuffle(shuffled)
    filler = "plain words that say nothing about any terms " * 30
    made = [notice, filler + wrapped.upper() + filler, " ".join(shuffled), filler, "license " * 500]
    docs = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(made)], SCHEMA).coalesce(2)
    found = {r.doc_id: r.labels for r in find_licenses(docs, {}).collect()}
    assert label in found[0] and label in found[1]
    assert found[2] == found[3] == found[4] == []


def test_empty_table_and_job(spark, tmp_path):
    assert find_licenses(spark.createDataFrame([], SCHEMA), PHRASES).collect() == []
    rows = [(7, "CC BY-NC, cc by nc; under the MIT license", None, None), (8, None, None, None)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    found = jobs.license_declarations(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [tuple(r) for r in found] == [
        (7, 10, 3, 0, 6, "cc-by-nc,mit", "cc-by-nc,mit", 1.0), (8, 0, 0, None, None, "", "", 0.0)]
