"""Mixing sources to target weights by Pareto order sampling.

Every source gets a target in words. A document is first taken in whole as
often as the target holds its source's words; for what is left of the target,
documents are drawn with unequal chances, in proportion to their size. Pareto
order sampling does that for a sample of fixed size: each document is ranked by
its random odds divided by its inclusion odds, and the lowest ranks are taken
until the rest of the target is reached. The random numbers are hashes of the
document id, so a rerun takes the same documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from immoflow.session import run_folder
from immoflow.sources.scratch import materialize

WORD = r"[^\x20\x09-\x0D]+"
SOURCE_WEIGHTS = (5.0, 2.0, 1.0)
MAX_COPIES = 3
# Ranks are counted in this many bins per source; only the bin that holds the
# cut is put in full order.
RANK_BINS = 1 << 16
_SO_FAR = (Window.unboundedPreceding, 0)
_BEFORE = (Window.unboundedPreceding, -1)


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = SOURCE_WEIGHTS,
                   max_copies: int = MAX_COPIES) -> DataFrame:
    """source, source_size, target for a table of (source, source_size).

    Sources in code point order, NULL last, take the ``weights`` in turn and
    share the sum of all sizes. No target exceeds ``max_copies`` times its
    source; the excess goes to the others by weight.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.get(F.array(*[F.lit(w) for w in weights]), turn % len(weights))
    rows = sizes.select("source", "source_size", weight.alias("weight"),
                        (F.col("source_size") * float(max_copies)).alias("most"))
    # Fill the sources with the least room per weight first. The level reached
    # with any number of full sources never exceeds the true one.
    by_room = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    full = F.coalesce(F.sum("most").over(by_room.rowsBetween(*_BEFORE)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_room.rowsBetween(0, Window.unboundedFollowing))
    everything = F.sum("source_size").over(Window.partitionBy())
    level = rows.withColumn("level", (everything - full) / open_weight)
    level = level.withColumn("level", F.max("level").over(Window.partitionBy()))
    return level.select("source", "source_size",
                        F.least("most", F.col("level") * F.col("weight")).alias("target"))


def _same_source(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Join on ``source``, where NULL is a source like any other."""
    other = right.withColumnRenamed("source", "_source")
    return left.join(other, F.col("source").eqNullSafe(F.col("_source")), how).drop("_source")


def _draw_rates(words: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source: ``rate``, by which a document's size gives its chance, so
    that the expected words of the draw are what whole copies leave open."""
    # Documents whose chance would exceed 1 are taken for certain. Going down
    # from the largest size, the rate that leaves the ones above certain never
    # exceeds the true one.
    sizes = words.where("size > 0").groupBy("source", "size").agg(F.count(F.lit(1)).alias("n"))
    by_size = Window.partitionBy("source").orderBy(F.col("size").desc())
    mass = F.col("size").cast("double") * F.col("n")
    certain = F.coalesce(F.sum(mass).over(by_size.rowsBetween(*_BEFORE)), F.lit(0.0))
    square = F.sum(mass * F.col("size")).over(by_size.rowsBetween(0, Window.unboundedFollowing))
    steps = sizes.select("source", certain.alias("certain"), square.alias("square"))
    return (
        _same_source(steps, targets)
        .groupBy("source")
        .agg(F.max((F.col("rest") - F.col("certain")) / F.col("square")).alias("rate"))
    )


def _pareto_rank(chance: Column, seed: int) -> Column:
    """Random odds over inclusion odds, mapped to 0 .. 1 in the same order."""
    uniform = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    lost = uniform * (1 - chance)
    return F.when(chance >= 1, 0.0).otherwise(lost / (lost + chance * (1 - uniform)))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source", weights: tuple[float, ...] = SOURCE_WEIGHTS,
                max_copies: int = MAX_COPIES, seed: int = 7) -> DataFrame:
    """One row per row of ``docs``: doc_id, source, size, source_size, target, copies.

    ``size`` counts words; ``copies`` says how often the mix takes the document
    (0 to ``max_copies``). A NULL text has no words; documents without words are
    drawn only as whole copies. A NULL source is a source of its own. Rows
    repeated with one id, or without any, are documents of their own that are
    drawn in turn. Other columns are ignored; an empty table gives an empty mix.
    """
    folder = run_folder(docs.sparkSession, "mixing")
    words = materialize(docs.select(
        F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
        F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long")
        .alias("size"),
        F.monotonically_increasing_id().alias("row"),  # tells apart rows of one id; written once
    ), f"{folder}/words")
    targets = source_targets(words.groupBy("source").agg(F.sum("size").alias("source_size")),
                             weights, max_copies)
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    # A ratio a rounding error below a whole number counts as that number.
    whole = F.least(F.floor(ratio + 1e-9), F.lit(max_copies))
    targets = targets.withColumn("whole", whole).withColumn(
        "rest", F.greatest(F.col("target") - F.col("whole") * F.col("source_size"), F.lit(0.0)))
    rates = _draw_rates(words, targets)
    targets = materialize(_same_source(targets, rates, "left"), f"{folder}/targets")

    chance = F.least(F.coalesce(F.col("rate"), F.lit(0.0)) * F.col("size"), F.lit(1.0))
    ranked = _same_source(words, targets).withColumn("chance", chance)
    ranked = ranked.withColumn(
        "rank", F.when(F.col("chance") > 0, _pareto_rank(F.col("chance"), seed)).otherwise(1.0)
    ).withColumn("bin", F.floor(F.col("rank") * RANK_BINS))
    drawn = ranked.where("chance > 0")
    bins = drawn.groupBy("source", "bin").agg(F.sum("size").alias("words"),
                                              F.first("rest").alias("rest"))
    upto = F.sum("words").over(Window.partitionBy("source").orderBy("bin").rowsBetween(*_SO_FAR))
    # The first bin whose words reach past the rest holds the cut.
    cuts = (
        bins.withColumn("upto", upto).where("upto >= rest").groupBy("source")
        .agg(F.min(F.struct("bin", (F.col("upto") - F.col("words")).alias("before"))).alias("cut"))
        .select("source", F.col("cut.bin").alias("cut_bin"), "cut.before")
    )
    cut = _same_source(drawn.select("doc_id", "row", "source", "size", "rank", "bin", "rest"), cuts)
    order = Window.partitionBy("source").orderBy("rank", "doc_id", "row").rowsBetween(*_SO_FAR)
    inside = cut.where("bin = cut_bin").withColumn("upto", F.col("before") + F.sum("size").over(order))
    whole_fit = inside.where("upto <= rest").groupBy("source").agg(
        F.max(F.struct("rank", "doc_id", "row")).alias("last"), F.max("upto").alias("upto"))
    limits = _same_source(cuts, whole_fit, "left").select(
        "source", "cut_bin", "last", F.coalesce("upto", "before").alias("reached"))
    limits = materialize(limits, f"{folder}/limits")

    marked = _same_source(ranked, limits, "left").withColumn(
        "drawn", (F.col("chance") > 0) & (
            F.col("cut_bin").isNull() | (F.col("bin") < F.col("cut_bin"))
            | ((F.col("bin") == F.col("cut_bin")) & F.coalesce(
                F.struct("rank", "doc_id", "row") <= F.col("last"), F.lit(False)))))
    # The words still missing are less than the next document holds; the one
    # that comes closest to them is drawn last.
    missing = F.col("rest") - F.col("reached")
    closest = (
        marked.where("not drawn and chance > 0")
        .groupBy("source").agg(F.min(F.struct(
            F.abs(missing - F.col("size")).alias("off"), "rank", "doc_id", "row",
            missing.alias("missing"))).alias("next"))
        .where("next.off < next.missing").select("source", F.col("next.row").alias("last_row"))
    )
    drawn_last = F.coalesce(~F.col("drawn") & (F.col("row") == F.col("last_row")), F.lit(False))
    return _same_source(marked, closest, "left").select(
        "doc_id", "source", "size", "source_size", "target",
        (F.col("whole") + (F.col("drawn") | drawn_last).cast("int")).cast("int").alias("copies"),
    )
