"""The corpus operators applied to the tables of a data folder.

Each job takes ``(spark, data_dir)``, reads whole tables and returns one row
per document (or per query and neighbour), with digests in place of long texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from immoflow.llm import byte_encoding, language_id, personal_data, secrets, toxicity
from immoflow.llm.conversation_trie import id_list_digests, prefix_trie, turn_lists
from immoflow.llm.exact_duplicates import exact_duplicates
from immoflow.llm.language_model import score_documents
from immoflow.llm.license_scan import find_licenses
from immoflow.llm.mixing import mix_sources
from immoflow.llm.near_duplicates import near_duplicates
from immoflow.llm.vector_search import top_k
from immoflow.llm.whitening import whiten
from immoflow.sources.tables import table_path


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents grouped by identical text; the largest id of each group stays."""
    return exact_duplicates(_documents(spark, data_dir), keep_largest=True)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of the credentials in each document."""
    found = secrets.find_secrets(_documents(spark, data_dir))

    def count(kind: str):
        rank = secrets.KINDS.index(kind)
        return F.size(F.filter("secrets", lambda s: s["rank"] == rank)).cast("long")

    known = F.filter("secrets", lambda s: s["rank"] < secrets.KINDS.index("entropy"))
    return found.select(
        "doc_id",
        count("assign").alias("n_assign"), count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(secrets.span_list(known), 256).alias("base_sha256"),
        secrets.span_list(F.col("secrets")).alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix of sources takes from each document."""
    return mix_sources(_documents(spark, data_dir)).select(
        "doc_id", "size", "source_size", "target",
        (F.col("copies") * F.col("size")).alias("taken"), "source", "copies",
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of each document and the group of near copies it is in."""
    return near_duplicates(_documents(spark, data_dir)).select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


NEIGHBOURS = 5
QUERY_EVERY = 50


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one, by inner product of the
    components in steps of 1/256."""
    steps = F.transform("embedding", lambda x: F.floor(F.lit(256) * x.cast("double")))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x)
                      & (F.abs(x.cast("double")) < float("inf")))
    vectors = spark.read.parquet(table_path(data_dir, "embeddings")).where(
        F.col("embedding").isNotNull() & finite).select("vec_id", steps.alias("vec"))
    return top_k(vectors, vectors.where(F.col("vec_id") % QUERY_EVERY == 0), NEIGHBOURS)


def _held_out(folds: int, fold: int):
    """Whether a document is in the fold that models don't learn from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main language of each document, learned from four fifths of them."""
    docs = _documents(spark, data_dir).withColumn("held_out", _held_out(5, 0))
    model = language_id.learn(docs.where("not held_out"))
    found = docs.select("doc_id", "held_out", language_id.language(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


TOXIC_FROM = 0.7


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each document, learned from two thirds of the labelled ones."""
    docs = _documents(spark, data_dir).select("doc_id", "text", _held_out(3, 1).alias("held_out"))
    labels = spark.read.parquet(table_path(data_dir, "labels")).where(~_held_out(3, 1))
    model = toxicity.learn(docs.where("not held_out"), labels.select("doc_id", F.col("toxic").alias("label")))
    return docs.select("doc_id", "held_out", toxicity.toxicity(F.col("text"), model).alias("score")) \
        .withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of the personal data in each document."""
    found = _documents(spark, data_dir).select(
        "doc_id", personal_data.personal_data(F.col("text")).alias("spans"))
    known = F.filter("spans", lambda s: s["known"])

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def number_of(kind: str):
        return F.size(F.filter(known, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(number_of, personal_data.KINDS),
                        F.sha2(listed(known), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def encoded_digests(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode documents, decode the ids again, and return digests of both."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    ranks = byte_encoding.read_ranks(os.path.join(folder, RANK_FILE))
    decoded = byte_encoding.decode(byte_encoding.encode(docs, ranks), ranks)
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(ids, 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of each document and the text they decode to, as digests."""
    return encoded_digests(_documents(spark, data_dir))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of each document, learned from six sevenths of them."""
    docs = _documents(spark, data_dir).select("doc_id", "text", (~_held_out(7, 2)).alias("learn"))
    return score_documents(docs, "learn").select(
        "doc_id", (~F.col("learned_from")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
        "base_score", "score")


FAMILY = 5
MOST_SHARED_TURNS = 8


def branching_conversations(conversations: DataFrame) -> DataFrame:
    """(conv_id, turns): conversations as branches of the first of each five.

    Each takes up to eight first turns of that one, as many as a checksum of its
    id says, and goes on with its own turns after as many."""
    lists = turn_lists(conversations)
    own = lists.select(
        "conv_id", (F.col("conv_id") - F.col("conv_id") % FAMILY).alias("first_id"), "turns",
        (F.crc32(F.col("conv_id").cast("string").cast("binary")) % (MOST_SHARED_TURNS + 1)).cast("int").alias("shared"))
    first = lists.select(F.col("conv_id").alias("first_id"), F.slice("turns", 1, MOST_SHARED_TURNS).alias("lead"))
    lead = F.when(F.col("lead").isNotNull(), F.slice("lead", 1, F.col("shared"))).otherwise(F.slice("turns", 1, 0))
    rest = F.slice("turns", F.col("shared") + 1, F.size("turns"))
    return own.join(first, "first_id", "left").select("conv_id", F.concat(lead, rest).alias("turns"))


def conversation_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What branching conversations save by sharing their first turns, for every
    distinct beginning."""
    conversations = spark.read.parquet(table_path(data_dir, "conversations"))
    trie = prefix_trie(branching_conversations(conversations))
    ended = trie.nodes.where("path is not null").join(id_list_digests(trie.ends), "path", "left")
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
               F.col("saved").alias("saved_tokens")]
    return ended.select(*columns, F.col("sha256").alias("ends_sha256")).unionByName(
        trie.nodes.where("path is null").select(*columns, F.sha2(F.lit(""), 256).alias("ends_sha256")))


COMPONENTS = 32
VECTOR_STEPS, VECTOR_OFFSET = 64, 1_000_000


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whitened components of every vector, one a row. Components are taken
    in steps of 1/64, far from zero, which only a centred covariance gets right."""
    entry = F.col("embedding")
    finite = F.forall(entry, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < float("inf")))
    steps = F.transform(entry, lambda x: F.floor(F.lit(VECTOR_STEPS) * x.cast("double")) + VECTOR_OFFSET)
    vectors = spark.read.parquet(table_path(data_dir, "embeddings")).where(finite).select("vec_id", steps.alias("vec"))
    return whiten(vectors, COMPONENTS).select(
        "vec_id", "n", "deviation", "explained", "identity_error", F.posexplode("whitened").alias("at", "whitened")
    ).select("vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "whitened",
             F.col("explained")[F.col("at")].alias("explained"), "identity_error")


LICENSE_PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}


def license_declarations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that each document declares, and where common phrases do so."""
    found = find_licenses(_documents(spark, data_dir), LICENSE_PHRASES)
    starts = F.transform("places", lambda p: p["start"])
    base = F.array_sort(F.array_distinct(F.transform("places", lambda p: p["label"])))
    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), F.array_join(base, ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"), "score")
