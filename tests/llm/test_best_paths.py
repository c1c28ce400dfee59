"""Searches by dynamic programming against trying every possibility. All numbers
and scores are invented for the tests."""

from __future__ import annotations

from itertools import product

import numpy as np
import pytest

from immoflow.llm import language_id, personal_data
from immoflow.llm.mixing import mix_sources


def every_cut(places: int, allowed: set[tuple[int, int]], begin: int = 0):
    """Every way to choose spans that don't overlap between ``places``."""
    if begin >= places - 1:
        yield []
        return
    yield from every_cut(places, allowed, begin + 1)
    for end in range(begin + 1, places):
        if (begin, end) in allowed:
            for rest in every_cut(places, allowed, end):
                yield [(begin, end), *rest]


@pytest.mark.parametrize("region", ["12 (34) 5-6", "a1@b.c 7", "+1 22.3", "1  2", "9"])
def test_spans_have_the_highest_score_of_all(region):
    draw = np.random.default_rng(len(region))
    model = personal_data.SpanModel()
    places = personal_data.places_between_atoms(region)
    pairs, rows = model.candidates(region, places, 1, len(places))
    for _ in range(20):
        model.weights = draw.normal(size=model.weights.shape)
        scores = dict(zip(map(tuple, pairs.tolist()), (rows @ model.weights).max(axis=1), strict=True))
        best = max(sum(scores[s] for s in cut) for cut in every_cut(len(places), set(scores)))
        at = {place: i for i, place in enumerate(places)}
        chances = dict(zip(map(tuple, pairs.tolist()), rows @ model.weights, strict=True))
        found = sum(chances[at[a], at[b]][kind] for kind, a, b in model.find(region))
        assert found == pytest.approx(best)


def test_languages_have_the_highest_score_of_all():
    draw = np.random.default_rng(5)
    for length in range(1, 7):
        scores = draw.normal(size=(length, 3)) * 4
        found = language_id.decode(scores, np.arange(length), np.array([length]), penalty=3.0)

        def total(path):
            return sum(scores[i, x] for i, x in enumerate(path)) - 3.0 * sum(a != b for a, b in zip(path, path[1:], strict=False))

        assert total(found.tolist()) == pytest.approx(max(map(total, product(range(3), repeat=length))), rel=1e-5)


def test_rows_of_one_id_are_drawn_in_turn(spark):
    rows = [(None if i % 2 else 7, "w w", "a") for i in range(600)] + [(i, "w w w", "b") for i in range(900)]
    mix = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    for source in "ab":
        own = [r for r in mix if r.source == source]
        assert abs(sum(r.copies * r.size for r in own) - own[0].target) <= 3
