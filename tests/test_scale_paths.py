"""Operators whose large-data path differs from the small one, and sketches
held to their error bounds, over whole tables."""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql import types as T

from immoflow.functions.ratios import mean_half_away
from immoflow.operators.components import connected_components
from immoflow.operators.ids import assign_ids
from immoflow.operators.joins import small_table
from immoflow.operators.quantiles import exact_percentiles
from immoflow.plans import jobs
from tests.compare import assert_same_rows, rows_of
from tests.conftest import data_dir, duck


def test_bucketed_percentiles_equal_single_pass(spark, sf001):
    clean = spark.read.parquet(f"{sf001}/stored_listings.parquet")
    fr = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
    single = exact_percentiles(clean, ["city"], "price_per_m2", fr)
    bucketed = exact_percentiles(clean, ["city"], "price_per_m2", fr, max_group_values=3, buckets=8)
    assert_same_rows(rows_of(bucketed), rows_of(single), digits=6)


def test_bucketed_percentiles_with_repeated_values_and_null_group(spark):
    rows = [("a", v) for v in [1, 1, 1, 1, 2, 9, 9, 10]] + [(None, 5), (None, 7), ("b", 3)]
    df = spark.createDataFrame(rows, "g string, v int")
    fr = {"p25": 0.25, "p75": 0.75}
    single = exact_percentiles(df, ["g"], "v", fr)
    bucketed = exact_percentiles(df, ["g"], "v", fr, max_group_values=1, buckets=4)
    assert_same_rows(rows_of(bucketed), rows_of(single))
    assert {r["g"]: (r["p25"], r["p75"]) for r in single.collect()} == {
        "a": (1.0, 9.0), None: (5.5, 6.5), "b": (3.0, 3.0)}


def _rank_ok(values, got, f, slack):
    # Between two ranks, either neighbour is right.
    slack = max(slack, 0.999)
    values = sorted(values)
    n = len(values)
    target = 1 + f * (n - 1)
    lo = values.index(got) + 1
    hi = n - values[::-1].index(got)
    return lo - slack <= target <= hi + slack


def test_approx_category_quartiles_within_rank_error(spark):
    folder = data_dir("sf0.01")
    typed = duck(folder).sql(
        "SELECT category, CAST(regexp_replace(price, '[^0-9]', '', 'g') AS DOUBLE) p "
        "FROM raw_listings WHERE length(regexp_replace(price, '[^0-9]', '', 'g')) BETWEEN 1 AND 20"
    ).fetchall()
    groups = {}
    for c, p in typed:
        if p > 100000:
            groups.setdefault(c, []).append(p)
    got = {r["category"]: r for r in jobs.approx_category_quartiles(spark, folder).collect()}
    assert set(got) == set(groups)
    for c, vals in groups.items():
        for f, col in ((0.25, "p25"), (0.75, "p75")):
            assert _rank_ok(vals, got[c][col], f, 0.01 * len(vals)), (c, col)


def test_approx_city_median_within_rank_error(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/stored_listings.parquet").select(
        "city", F.col("price_per_m2").cast("double").alias("v")).collect()
    groups = {}
    for r in rows:
        if r["v"] is not None:
            groups.setdefault(r["city"], []).append(r["v"])
    got = {r["city"]: r["median_price_m2"]
           for r in jobs.approx_city_price_m2_median(spark, sf001).collect()}
    assert set(got) == set(groups)
    for c, vals in groups.items():
        assert _rank_ok(vals, got[c], 0.5, 0.01 * len(vals)), c


def test_approx_distinct_links(spark):
    for folder in ("sf0.01", "odd"):
        exact = dict(duck(data_dir(folder)).sql(
            "SELECT category, count(DISTINCT link) FROM raw_listings GROUP BY category").fetchall())
        got = {r["category"]: r["distinct_links"]
               for r in jobs.approx_distinct_links(spark, data_dir(folder)).collect()}
        assert set(got) == set(exact)
        for c, n in exact.items():
            assert got[c] == n if n < 100 else abs(got[c] - n) <= 0.05 * n, (c, got[c], n)


def test_assign_ids_dense_and_ordered(spark):
    rows = [(k,) for k in [5, 3, 3, 9, 1, 7, 3, 2, 8, 8]]
    df = spark.createDataFrame(rows, "k long").repartition(3)
    out = sorted((r["id"], r["k"]) for r in assign_ids(df, ["k"], 100, partitions=4).collect())
    assert [i for i, _ in out] == list(range(101, 111))
    assert [k for _, k in out] == sorted(k for (k,) in rows)


def test_phone_clusters_match_union_find(spark):
    import re

    for folder in ("sf0.01", "odd"):
        raw = spark.read.parquet(f"{data_dir(folder)}/raw_listings.parquet").select(
            "link", "title", "details").collect()
        parent = {}

        def find(x):
            while parent.setdefault(x, x) != x:
                parent[x] = parent[parent[x]]
                x = parent[x]
            return x

        phone_owner = {}
        for r in raw:
            if r["link"] is None:
                continue
            text = (r["title"] or "") + "\n" + (r["details"] or "")
            for phone in re.findall(r"(?<![0-9])[0-9]{10}(?![0-9])", text):
                find(r["link"])
                if phone in phone_owner:
                    a, b = find(phone_owner[phone]), find(r["link"])
                    if a != b:
                        parent[max(a, b)] = min(a, b)
                else:
                    phone_owner[phone] = r["link"]
        comps = {}
        for node in list(parent):
            comps.setdefault(find(node), []).append(node)
        expected = [(n, min(m), len(m)) for m in comps.values() if len(m) >= 2 for n in m]
        assert_same_rows(rows_of(jobs.shared_phone_clusters(spark, data_dir(folder))), expected,
                         context=folder)


def test_model_beats_mean_on_holdout(spark, sf001):
    rows = jobs.price_m2_model(spark, sf001).collect()
    assert len(rows) > 50
    actual = [r["price_per_m2"] for r in rows]
    mean = sum(actual) / len(actual)
    sse_model = sum((r["price_per_m2"] - r["predicted_price_per_m2"]) ** 2 for r in rows)
    sse_mean = sum((a - mean) ** 2 for a in actual)
    assert all(math.isfinite(r["predicted_price_per_m2"]) for r in rows)
    assert sse_model < sse_mean


def test_assign_ids_splits_a_hot_key(spark):
    # A third of the rows share one key.
    rows = [(7,)] * 300 + [(k,) for k in range(600)]
    df = spark.createDataFrame(rows, "k long").repartition(4)
    numbered = assign_ids(df, ["k"], 0, partitions=8)
    ids = sorted(r["id"] for r in numbered.collect())
    assert ids == list(range(1, 901))
    per_part = numbered.groupBy(F.spark_partition_id().alias("p")).count().collect()
    assert max(r["count"] for r in per_part) < 300
    order = sorted((r["id"], r["k"]) for r in numbered.collect())
    assert [k for _, k in order] == sorted(k for (k,) in rows)


def _union_find_clusters(rows):
    import re

    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owner = {}
    for link, title, details in rows:
        if link is None:
            continue
        for phone in re.findall(r"(?<![0-9])[0-9]{10}(?![0-9])", (title or "") + "\n" + (details or "")):
            find(link)
            if phone in owner:
                a, b = find(owner[phone]), find(link)
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                owner[phone] = link
    comps = {}
    for node in list(parent):
        comps.setdefault(find(node), []).append(node)
    return [(n, min(m), len(m)) for m in comps.values() if len(m) >= 2 for n in m]


def test_phone_clusters_on_chains_and_hubs(spark):
    import tempfile

    from immoflow.operators.graph import shared_phone_clusters

    # Made up for the test: phone numbers, chains of listings and one agency
    # number shared by many listings.
    rows = [
        ("l/a", "tel 0600000001", "x"), ("l/b", "t", "0600000001 et 0600000002"),
        ("l/c", "0600000002", None), ("l/d", "t", "appeler 0600000003"),
        ("l/e", None, "0600000003\n0600000004"), ("l/f", "0600000004", ""),
        ("l/g", "t", "06000000051"), ("l/h", "t", "0600000005"),
        (None, "0600000001", "no link"), ("l/a", "again 0699999999", "copy"),
        ("l/z", "t", "0699999999"),
    ] + [(f"l/hub{i:03d}", "agence", "0611111111") for i in range(60)] + [
        ("l/hub007", "t", "also 0622222222"), ("l/solo", "t", "0622222222"),
        ("l/é", "0633333333", ""), ("l/e2", "0633333333", ""),
    ]
    df = spark.createDataFrame(rows, "link string, title string, details string")
    got = shared_phone_clusters(df, tempfile.mkdtemp(prefix="phones-"))
    expected = _union_find_clusters(rows)
    assert_same_rows(rows_of(got), expected)
    sizes = {r["link"]: r["cluster_size"] for r in got.collect()}
    assert sizes["l/a"] == 4 and sizes["l/d"] == 3 and sizes["l/solo"] == 61
    assert "l/g" not in sizes and "l/h" not in sizes


def test_approx_percentiles_of_any_group_size(spark):
    from immoflow.operators.quantiles import approx_percentiles

    sizes = (1, 2, 3, 4, 5, 10, 99, 60_000)
    rows = spark.createDataFrame([(n,) for n in sizes], "n int").select(
        "n", F.explode(F.sequence(F.lit(1), F.col("n"))).alias("v")).repartition(4)
    got = approx_percentiles(rows, ["n"], "v", {"p25": 0.25, "p50": 0.5, "p75": 0.75}).collect()
    assert sorted(r["n"] for r in got) == list(sizes)
    for r in got:
        for f, value in ((0.25, r["p25"]), (0.5, r["p50"]), (0.75, r["p75"])):
            off = abs(value - (1 + f * (r["n"] - 1)))
            assert off < 1 or off <= 0.01 * r["n"], (r, f)


def test_ids_stay_unique_when_ranges_are_sampled(spark):
    text = F.repeat(F.lit("x"), 200)
    df = spark.range(0, 30_000, numPartitions=1).select((F.col("id") * 7919 % 30_011).alias("k"), text.alias("body"))
    row = assign_ids(df, ["k"], 5, partitions=8).agg(
        F.countDistinct("id"), F.min("id"), F.max("id")).first()
    assert tuple(row) == (30_000, 6, 30_005)


def test_small_table_follows_replaced_files(spark, tmp_path):
    path = str(tmp_path / "batch")
    for size in (3, 5):
        spark.range(size).write.mode("overwrite").parquet(path)
        assert small_table(spark.read.parquet(path)).count() == size


def test_mean_of_prices_beyond_64_bits(spark):
    prices = spark.sql("SELECT CAST('99999999999999999999' AS DECIMAL(20,0)) AS p")
    mean = prices.agg(F.sum("p").alias("s"), F.count("p").alias("n")).select(
        mean_half_away(F.col("s"), F.col("n"), 2, 21, T.DecimalType(31, 0)).alias("m")).first()[0]
    assert mean == Decimal("99999999999999999999.00")


def test_components_of_a_long_chain(spark, tmp_path):
    chain = spark.range(1_000).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    found = connected_components(chain, str(tmp_path))
    assert found.agg(F.count("node"), F.max("root")).first() == (1_001, 0)
    assert len(list(tmp_path.glob("round_*"))) <= 20
