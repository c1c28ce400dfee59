"""Listings connected through shared phone numbers.

Links and phones form a bipartite graph: a phone is a hub joined to every link
whose staged rows mention it, so no pairs of links are ever generated, however
many listings share one phone. The components of
that graph give the clusters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from immoflow.operators.components import connected_components
from immoflow.session import run_folder

# A phone: exactly ten ASCII digits, no digit right before or after.
PHONE_NUMBER = r"(?<![0-9])[0-9]{10}(?![0-9])"


def phone_edges(raw: DataFrame) -> DataFrame:
    """Distinct (link, phone) pairs from titles and card texts of staged rows."""
    text = F.concat_ws("\n", F.coalesce("title", F.lit("")), F.coalesce("details", F.lit("")))
    return (
        raw.where(F.col("link").isNotNull())
        .select("link", F.explode(F.array_distinct(
            F.regexp_extract_all(text, F.lit(PHONE_NUMBER), 0))).alias("phone"))
        .distinct()
    )


def shared_phone_clusters(raw: DataFrame, work_dir: str | None = None) -> DataFrame:
    """Links whose component (through shared phones) has two or more links:
    cluster_id is the component's smallest link, cluster_size its link count."""
    work_dir = work_dir or run_folder(raw.sparkSession, "phone_clusters")
    # Links sort before phones, so the smallest node of a component is a link.
    edges = phone_edges(raw).select(F.concat(F.lit("0"), "link").alias("link"),
                                    F.concat(F.lit("1"), "phone").alias("phone"))
    labels = connected_components(edges, work_dir).where(F.col("node").startswith("0")).select(
        F.expr("substring(node, 2)").alias("link"), F.expr("substring(root, 2)").alias("label"))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (
        labels.join(sizes.where(F.col("cluster_size") >= 2), "label")
        .select("link", F.col("label").alias("cluster_id"), "cluster_size")
    )
