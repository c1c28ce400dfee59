"""Physical plans: no Python UDFs, pruned scans, pushed filters, bounded
broadcasts and no window over listing rows without a partition key."""

from __future__ import annotations

import re

import pytest

from immoflow.plans import jobs

PURE_JOBS = [
    "card_lines", "extract_title", "extract_price", "extract_location", "parse_cards",
    "page_yield", "label_pages", "extract_cards", "extract_date_hint", "cut_at_empty_page",
    "type_listings", "category_quartiles", "filter_outliers", "dedup_by_link",
    "clean_listings_batch", "cleaning_rejects_by_reason", "new_vs_known_links",
    "stored_link_price_drift", "duplicate_link_report", "staging_marker_profile",
    "approx_distinct_links", "district_price_report", "district_missing_rate",
    "orphaned_facts", "price_sanity", "check_keys", "monthly_category_prices",
    "top_districts_per_city", "city_price_m2_quartiles", "approx_city_price_m2_median",
    "approx_category_quartiles", "category_fence_report", "assign_ids",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PURE_JOBS)
def test_no_python_udf(spark, sf0001, name):
    plan = _plan(getattr(jobs, name)(spark, sf0001))
    assert not re.search(r"BatchEvalPython|ArrowEvalPython|PythonUDF|FlatMapGroupsInPandas", plan)


def test_window_without_partition_only_over_partition_sizes(spark, sf0001):
    for name in PURE_JOBS:
        plan = _plan(getattr(jobs, name)(spark, sf0001))
        for m in re.finditer(r"Window \[[^\n]*\], \[\]", plan):
            assert "_size" in m.group(0), (name, m.group(0))


def _formatted(df) -> str:
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_report_scans_read_only_needed_columns(spark, sf0001):
    text = _formatted(jobs.district_price_report(spark, sf0001))
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", text)
    assert schemas == ["struct<city:string,district:string,price_per_m2:decimal(31,11)>"]


def test_filters_reach_the_scan(spark, sf0001):
    text = _formatted(jobs.top_districts_per_city(spark, sf0001))
    assert re.search(r"PushedFilters: \[IsNotNull\(city\)\]", text)
    text = _formatted(jobs.filter_listing_links(spark, sf0001))
    assert "PushedFilters: [Or(StringContains(href,/vi/),StringContains(href,.htm))]" in text


def test_fences_are_broadcast_and_staged_rows_not_collected(spark, sf0001):
    plan = _plan(jobs.clean_listings_batch(spark, sf0001))
    assert "BroadcastExchange" in plan
    assert "CollectLimit" not in plan
