"""A bounded, repeatable sample of labelled rows to fit a classifier on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, per_label: int, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """(text, label) of at most ``per_label`` documents of each label, whatever
    the labels' shares; ``labels`` has (doc_id, label).

    Ids are hashed into that many bins, and the one with the lowest hash of each
    bin is taken, so no label is gathered in one task, no text is shuffled and
    reruns agree. The chosen ids are broadcast: there are at most
    labels x ``per_label`` of them. NULL ids, texts and labels are left out.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).dropna()
    mark = F.xxhash64("doc_id")
    chosen = (
        labels.dropna().join(docs.select("doc_id"), "doc_id", "left_semi")
        .groupBy("label", F.pmod(mark, F.lit(per_label)).alias("bin"))
        .agg(F.min(F.struct(mark.alias("mark"), "doc_id")).alias("least"))
        .select(F.col("least.doc_id").alias("doc_id"), "label")
    )
    return docs.join(F.broadcast(chosen), "doc_id").select("text", "label")
