"""Streams over a landing folder in which nothing has arrived yet."""

from __future__ import annotations

import pytest

from immoflow.streaming.ingest import link_first_sightings, running_page_yield
from immoflow.streaming.runs import collection_runs
from immoflow.streaming.silence import silent_links


@pytest.mark.parametrize("job", [running_page_yield, collection_runs, silent_links])
def test_nothing_landed(spark, tmp_path, job):
    (tmp_path / "landing").mkdir()
    assert job(spark, f"{tmp_path}/landing", f"{tmp_path}/state", f"{tmp_path}/out").count() == 0


def test_no_first_sightings(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    links = spark.createDataFrame([("a",)], "link string")
    assert link_first_sightings(spark, f"{tmp_path}/landing", links, f"{tmp_path}/state", f"{tmp_path}/out").count() == 0
