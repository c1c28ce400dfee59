"""From raw documents to token ids for training, stage by stage.

``run(spark, data_dir)`` takes ``documents`` through all STAGES: texts without a
language go, then copies, then near copies; the sources are mixed to their
target weights, and what the mix takes is encoded. Every stage reads what the
one before it wrote.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from immoflow.llm import byte_encoding, jobs, language_id
from immoflow.llm.exact_duplicates import exact_duplicates
from immoflow.llm.mixing import mix_sources
from immoflow.llm.near_duplicates import near_duplicates
from immoflow.session import run_folder
from immoflow.sources.scratch import materialize
from immoflow.sources.tables import table_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in no recognisable language: those without any letter."""
    model = language_id.learn(docs)
    if not model.languages:  # no document has a known language to learn from
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return docs.where(language_id.language(F.col("text"), model)["lang"] != language_id.UNKNOWN)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each text."""
    copies = exact_duplicates(docs, keep_largest=True).where("not kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    copies = near_duplicates(docs).where("doc_id != component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source gets its share of words.

    Rows that share an id, or have none, can't be told apart here: all of them
    are repeated as often as the one taken most."""
    taken = mix_sources(docs).where("copies > 0").groupBy(F.col("doc_id").alias("_taken_id")).agg(
        F.max("copies").alias("_copies"))
    return docs.join(taken, docs["doc_id"].eqNullSafe(F.col("_taken_id"))).withColumn(
        "_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, and the digest of the text they decode to."""
    ranks = byte_encoding.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], jobs.RANK_FILE))
    decoded = byte_encoding.decode(byte_encoding.encode(docs, ranks), ranks)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids",
                          F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("source_mix", mix_to_weights),
    ("byte_encoding", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``data_dir``."""
    folder = run_folder(spark, "corpus_pipeline")
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir), f"{folder}/{name}")
    return STAGES[-1][1](spark, docs, data_dir)
