"""Mixing sources to target weights by Pareto order sampling.

Each document's expected number of copies is its source's target divided by
the source's size.  Whole copies are certain.  For the remaining fraction,
documents are ranked by random odds divided by inclusion odds, and the ranking
is taken up to a fixed size in words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from custodia.session import cut

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST_COPIES = 2
WORD = r"[^\x20\x09-\x0D]+"
BINS = 1024
PASSES = 4


def word_count(text: Column) -> Column:
    """Number of words, which end at ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights=WEIGHTS, share: float = SHARE, most: int = MOST_COPIES) -> DataFrame:
    """Target words of each source: source, source_size, target.

    Sources in order of code points, null last, get the weights in turn.  They
    divide ``share`` of all words by weight.  A source stops at ``most`` times
    its size and the rest goes to the others.  The sources that stop are those
    with the least limit for their weight, so running sums in that order give
    the level at which the others share.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    ratio = Window.orderBy("ratio", "nth")
    before, everything = ratio.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.pmod("nth", F.lit(len(weights))) + 1)
    return (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("nth", F.row_number().over(order) - 1)
        .withColumn("weight", weight)
        .withColumn("limit", F.col("source_size") * float(most))
        .withColumn("ratio", F.col("limit") / F.col("weight"))
        .withColumn("left", share * F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
        .withColumn("sharing", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
        .withColumn("stops", F.col("left") / F.col("sharing") >= F.col("ratio"))
        # The first source that does not stop sets the level; behind it the sums are too low.
        .withColumn("level", F.max(F.when(~F.col("stops"), F.col("left") / F.col("sharing"))).over(everything))
        .select(
            "source", "source_size", F.when(F.col("stops"), F.col("limit")).otherwise(F.col("level") * F.col("weight")).alias("target")
        )
    )


def _take(ranked: DataFrame) -> DataFrame:
    """Add to ``copies`` the first documents of each source's ranking that fit ``gap``.

    Words are summed by bin of the ranking first, then within bins, so that no
    source's documents are sorted in one task.
    """
    same = F.col("s.source").eqNullSafe(F.col("t.source"))
    fits = ranked.filter("copies = certain and size > 0 and size <= gap")
    upto = Window.partitionBy("source").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    bins = fits.groupBy("source", "bin").agg(F.sum("size").alias("words"))
    bins = bins.withColumn("before", F.coalesce(F.sum("words").over(upto), F.lit(0)))
    within = Window.partitionBy("source", "bin").orderBy("odds", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    summed = fits.withColumn("running", F.sum("size").over(within)).alias("s")
    chosen = (
        summed.join(bins.alias("t"), same & (F.col("s.bin") == F.col("t.bin")))
        .filter(F.col("t.before") + F.col("s.running") <= F.col("s.gap"))
        .select("s.row")
    )
    marked = ranked.join(chosen.withColumn("more", F.lit(1)), "row", "left")
    return marked.withColumn("copies", F.col("copies") + F.coalesce("more", F.lit(0))).drop("more")


def mix(docs: DataFrame, weights=WEIGHTS, share: float = SHARE, most: int = MOST_COPIES, seed: int = 17, row: Column | None = None) -> DataFrame:
    """Number of copies of each document: row, doc_id, source, size, source_size, target, copies.

    The ranking is followed until the next document would exceed the target.
    The gap left is then filled from the documents after it that still fit,
    ``PASSES`` times in all, so that a source ends within a few words of its
    target where it has small documents left.  Random numbers depend on doc_id
    and ``seed`` alone, so reruns agree; rows that repeat an id are ranked
    together.  Documents without words are never taken.  ``row`` is a number of
    its own for each row of ``docs``, for callers that look the copies up by it.
    """
    sizes = cut(
        docs.select(
            "doc_id",
            "source",
            word_count(F.col("text")).alias("size"),
            (F.monotonically_increasing_id() if row is None else row).alias("row"),
        )
    )
    targets = source_targets(sizes, weights, share, most)
    random = (F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    fraction = F.col("rate") - F.floor("rate")
    state = (
        sizes.alias("s")
        .join(targets.alias("t"), F.col("s.source").eqNullSafe(F.col("t.source")))
        .select("s.row", "s.doc_id", "s.source", "s.size", "t.source_size", "t.target")
        .withColumn("rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))
        .withColumn("certain", F.when(F.col("size") > 0, F.floor("rate")).otherwise(0).cast("int"))
        .withColumn("copies", F.col("certain"))
        .withColumn("random", random)
        .withColumn("odds", F.when(fraction > 0, F.col("random") / (1 - F.col("random")) * (1 - fraction) / fraction))
        .withColumn("bin", F.floor(F.col("random") * BINS))
    )
    for _ in range(PASSES):
        taken = state.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"))
        state = (
            state.drop("gap")
            .alias("s")
            .join(taken.alias("t"), F.col("s.source").eqNullSafe(F.col("t.source")))
            .select("s.*", (F.col("target") - F.col("taken")).alias("gap"))
        )
        state = cut(_take(state))
    return state.select("row", "doc_id", "source", "size", "source_size", "target", "copies")


def mixture(docs: DataFrame, **settings) -> DataFrame:
    """Words the mix takes of every document."""
    return mix(docs, **settings).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )
