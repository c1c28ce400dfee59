"""Finding documents with exactly the same text by sorting the content.

Rows are range-partitioned by sampled splitters and sorted, so equal texts lie
next to each other, and each run of equal neighbours is told apart by comparing
whole texts. Splitters hold only the first characters and a hash, never whole
texts. A text with very many copies is cut into slices by document id: each
slice is a run of its own, and the few runs of one text are put together
afterwards by its SHA-256 digest, without moving the text again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from immoflow.session import run_folder
from immoflow.sources.scratch import materialize

HEAD_CHARS = 32
SLICES = 64


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     normalise: Callable[[Column], Column] | None = None,
                     keep_largest: bool = False, slices: int = SLICES) -> DataFrame:
    """One row per row of ``docs``: doc_id, keep_id, group_size, kept, text_sha256.

    Of the rows whose texts are equal after ``normalise``, the one with the
    smallest id stays, or with ``keep_largest`` the largest. A NULL text counts
    as empty. Rows repeated with one id are one document: they stay or go
    together. A row without id stays only if no equal text has one. Columns of
    ``docs`` other than the two named are ignored; an empty table gives none.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    best = F.max if keep_largest else F.min
    rows = docs.select(
        F.col(id_col).alias("doc_id"),
        (normalise(text) if normalise else text).alias("content"),
    ).select(
        "doc_id", "content",
        F.substring("content", 1, HEAD_CHARS).alias("head"),
        F.xxhash64("content").alias("mark"),
        F.pmod(F.xxhash64("doc_id"), F.lit(slices)).alias("slice"),
    )
    # The range partitioning already keeps each run in one partition, so the
    # window below only sorts.
    run = Window.partitionBy("head", "mark", "slice", "content").orderBy("doc_id")
    whole = run.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    runs = rows.repartitionByRange("head", "mark", "slice").select(
        "doc_id", "slice",
        F.sha2("content", 256).alias("text_sha256"),
        (F.row_number().over(run) == 1).alias("first"),
        best("doc_id").over(whole).alias("run_keep"),
        F.count(F.lit(1)).over(whole).alias("run_size"),
    )
    folder = run_folder(docs.sparkSession, "exact_duplicates")
    runs = materialize(runs, f"{folder}/runs")
    heads = runs.where("first").select("text_sha256", "slice", "run_keep", "run_size")
    groups = heads.groupBy("text_sha256").agg(
        best("run_keep").alias("keep_id"), F.sum("run_size").alias("group_size")
    )
    by_run = heads.select("text_sha256", "slice").join(groups, "text_sha256")
    return runs.join(by_run, ["text_sha256", "slice"]).select(
        "doc_id", "keep_id", "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
    )
