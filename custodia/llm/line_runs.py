"""Removal of repeated runs of lines.

Every line is a number, and each document a sequence of them.  Prefix doubling
names the first 1, 2, 4, ... lines of every suffix of these sequences.  The
suffixes that start with the same ``m`` lines lie side by side in the suffix
array and form one interval with a longest common prefix of at least ``m``;
two overlapping doubled names tell which interval a suffix is in.  ``m`` is
chosen for each suffix as the fewest lines that hold ``min_words`` words.  The
first suffix of an interval keeps its lines, the later copies lose them (but for
lines that they share with the first), and
lost lines next to each other make up the maximal repeated runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from custodia.llm.mixing import word_count
from custodia.session import cut

MIN_WORDS = 50


def _names(lines: DataFrame, order, levels: int) -> DataFrame:
    """Add ``name0``, ``name1``, ...: equal where the next 1, 2, 4, ... lines are."""
    for level in range(1, levels):
        before = F.col(f"name{level - 1}")
        lines = lines.withColumn(f"name{level}", F.xxhash64(before, F.lead(before, 2 ** (level - 1)).over(order)))
    return lines


def _interval(length: Column, order, min_words: int, backwards: bool) -> Column:
    """The interval of the ``length`` lines that start, or backwards end, at a line."""
    key = None
    for m in range(1, min_words + 1):
        level = m.bit_length() - 1
        name = F.col(f"name{level}")
        first, second = (m - 1, 2**level - 1) if backwards else (0, 2**level - m)
        value = F.xxhash64(F.lit(m), F.lag(name, first).over(order), F.lag(name, second).over(order))
        key = F.when(length == m, value) if key is None else key.when(length == m, value)
    return key


def repeated_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Maximal runs of later copies: doc_id, text_key, runs of first and last line, from 0.

    Copies are ordered by doc_id, null first, then by text and position.
    """
    parts = F.posexplode(F.split("text", "\n")).alias("at", "line")
    identity = ("doc_id", F.xxhash64("text").alias("text_key"), F.monotonically_increasing_id().alias("row"))
    line = F.trim(F.regexp_replace("line", r"[\x09-\x0D]+", " "))
    order = Window.partitionBy("row").orderBy("at")
    ahead = Window.partitionBy("row").orderBy("before").rangeBetween(0, min_words - 1)
    behind = Window.partitionBy("row").orderBy("upto").rangeBetween(1 - min_words, 0)
    lines = (
        docs.select(*identity, "text")
        .select("doc_id", "text_key", "row", parts)
        .select("doc_id", "text_key", "row", "at", F.xxhash64(line).alias("name0"), word_count(F.col("line")).alias("words"))
        .filter("words > 0")
        .withColumn("upto", F.sum("words").over(order.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("before", F.col("upto") - F.col("words"))
    )
    lines = (
        _names(lines, order, min_words.bit_length())
        .withColumn("n_ahead", F.when(F.max("upto").over(ahead) - F.col("before") >= min_words, F.count("*").over(ahead)))
        .withColumn("n_behind", F.when(F.col("upto") - F.min("before").over(behind) >= min_words, F.count("*").over(behind)))
        .withColumn("end", F.max("at").over(ahead))
        .withColumn("start", F.min("at").over(behind))
        .withColumn("ahead", _interval(F.col("n_ahead"), order, min_words, False))
        .withColumn("behind", _interval(F.col("n_behind"), order, min_words, True))
    )
    either = F.array(
        F.struct(F.col("ahead").alias("interval"), F.col("at").alias("start"), "end"),
        F.struct(F.col("behind").alias("interval"), "start", F.col("at").alias("end")),
    )
    place = F.struct("doc_id", "text_key", "start")
    suffixes = cut(
        lines.select("doc_id", "text_key", F.inline(either)).filter("interval is not null")
    )
    intervals = (
        suffixes.groupBy("interval")
        .agg(F.min(place).alias("kept"), F.max(place).alias("last"), F.min_by("end", place).alias("kept_end"))
        .filter("kept < last")
    )
    # A copy that overlaps the kept one in its document starts behind it.
    same = F.col("doc_id").eqNullSafe(F.col("kept.doc_id")) & (F.col("text_key") == F.col("kept.text_key"))
    start = F.when(same, F.greatest("start", F.col("kept_end") + 1)).otherwise(F.col("start"))
    copies = (
        suffixes.join(intervals, "interval")
        .filter(place > F.col("kept"))
        .select("doc_id", "text_key", start.alias("start"), "end")
        .filter("start <= end")
    )
    document = Window.partitionBy("doc_id", "text_key").orderBy("start", "end")
    reached = F.max("end").over(document.rowsBetween(Window.unboundedPreceding, -1))
    return (
        copies.distinct()
        .withColumn("new", F.coalesce(F.col("start") > reached + 1, F.lit(True)).cast("int"))
        .withColumn("run", F.sum("new").over(document.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("doc_id", "text_key", "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("doc_id", "text_key")
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("runs"))
    )


def deduplicate_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Delete later copies of line runs with ``min_words`` words or more.

    Returns all columns of ``docs`` with ``text`` replaced, and ``n_lines`` and
    ``removed`` (the deleted runs) beside them, which replace columns of these
    names.  Lines are compared without white space at their ends; blank lines
    neither count nor part a run.  A run that repeats within one document is
    a copy too.  A text that is a copy as a whole becomes empty, and a null
    text stays null.  Rows equal in doc_id and text count as one document.
    """
    runs = repeated_runs(docs, min_words).select(
        F.col("doc_id").alias("run_doc_id"), F.col("text_key").alias("run_text_key"), F.col("runs").alias("removed")
    )
    same = docs.doc_id.eqNullSafe(runs.run_doc_id) & (F.xxhash64(docs.text) == runs.run_text_key)
    lines, removed = F.split("text", "\n"), F.col("removed")

    def between(i):
        start = F.when(i == 0, 0).otherwise(F.get(removed, i - 1)["end"] + 1)
        end = F.when(i == F.size(removed), F.size(lines)).otherwise(F.get(removed, i)["start"])
        return F.slice(lines, start + 1, end - start)

    left = F.array_join(F.flatten(F.transform(F.sequence(F.lit(0), F.size(removed)), between)), "\n")
    kept = [name for name in docs.columns if name not in ("n_lines", "removed")]
    return (
        docs.select(*kept)
        .join(runs, same, "left")
        .withColumn("n_lines", F.size(lines))
        .withColumn("text", F.when(removed.isNull(), F.col("text")).otherwise(left))
        .select(*kept, "n_lines", "removed")
    )
