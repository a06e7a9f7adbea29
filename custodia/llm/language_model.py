"""Scores of documents under a unigram model and a byte model learned from the corpus.

The byte model is prediction by partial matching (see ``ppm``).  Its trie is a
table of n-grams.  The probability of a byte depends on the n-gram that ends
there, so each distinct n-gram is coded once, and a document's score is a sum.
"""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custodia.llm.batches import column
from custodia.llm.language import fold
from custodia.llm.ppm import END, ORDER, START, Trie, count_grams, longest_grams, needed_grams
from custodia.session import cut, prepare

SHARE = 1e-6
# N-grams are sent to every task down to this part of the share for tokens.
GRAM_PART = 0.2
TOKENS_AT_ONCE = 100_000
# Characters whose n-grams are counted or looked up together.
TEXT_AT_ONCE = 4_000_000
# N-grams without training occurrences that one task codes.
LOT_GRAMS = 100_000


def tokens_of(text: str | None) -> list[bytes]:
    """Words between ASCII white space with A-Z lower-cased, then one end."""
    return [*(text or "").encode().lower().split(), END]


def earlier_times(ids: np.ndarray) -> np.ndarray:
    """How often each value has occurred before its place."""
    order = np.argsort(ids, kind="stable")
    ranks = np.arange(len(ids))
    fresh = np.append(True, np.diff(ids[order]) != 0)
    times = np.empty(len(ids), np.int64)
    times[order] = ranks - np.maximum.accumulate(np.where(fresh, ranks, 0))
    return times


def _token_counts(batches):
    """Training occurrences of every token; tokens of other documents count 0."""
    counts: Counter[bytes] = Counter()
    for batch in batches:
        for text, held_out in zip(column(batch, "text"), column(batch, "held_out")):
            tokens = tokens_of(text)
            counts.update(dict.fromkeys(tokens, 0) if held_out else tokens)
            if len(counts) > 4 * TOKENS_AT_ONCE:
                yield pa.RecordBatch.from_pydict({"token": list(counts), "n": list(counts.values())})
                counts.clear()
    yield pa.RecordBatch.from_arrays([pa.array(counts, pa.binary()), pa.array(counts.values(), pa.int64())], ["token", "n"])


def _spelled(batches):
    """Some texts at a time as the byte model codes them, with the places of their rows in the batch."""
    for batch in batches:
        texts, places, size = [], [], 0
        for place, text in enumerate(column(batch, "text")):
            texts.append(b" ".join(tokens_of(text)))
            places.append(place)
            size += len(texts[-1])
            if size >= TEXT_AT_ONCE:
                yield batch, places, texts
                texts, places, size = [], [], 0
        if texts:
            yield batch, places, texts


def _gram_counts(batches):
    """Training occurrences of every n-gram; those of other documents count 0."""
    for batch, places, texts in _spelled(batches):
        held_out = column(batch, "held_out")
        grams, totals = count_grams(texts, [0 if held_out[place] else 1 for place in places])
        yield pa.RecordBatch.from_arrays([pa.array(grams), pa.array(totals)], ["gram", "n"])


def learn_contexts(grams: DataFrame) -> DataFrame:
    """Each context of ``grams (gram, n)`` with the sums that coding needs.

    ``n`` is how often it occurs, ``kinds`` how many bytes follow it, ``seen``
    how often they do and ``excluded`` how often they follow the shorter context.
    """
    known = grams.filter("n > 0")
    gram, tops = F.col("gram"), [1 << (8 * size) for size in range(ORDER + 1)]
    without_first = F.coalesce(*[F.when(gram < top << 16, gram.bitwiseAND(F.lit(top - 1)) + top) for top in tops])
    coded = F.col("own") != (START[0] | 1 << 8)
    sums = (
        known.select(gram.alias("own"), F.col("n").alias("times"), without_first.alias("shorter"))
        .join(known, F.col("shorter") == gram, "left")
        .groupBy(F.shiftright("own", 8).alias("gram"))
        .agg(
            F.count_if(coded).alias("kinds"),
            F.sum(F.when(coded, F.col("times"))).alias("seen"),
            F.sum(F.when(coded, F.col("n"))).alias("excluded"),
        )
    )
    return sums.join(known, "gram", "left").select("gram", F.coalesce("n", F.lit(0)).alias("n"), "kinds", "seen", "excluded")


def score_new(new: DataFrame, grams: DataFrame, contexts: DataFrame, lots: int) -> DataFrame:
    """(gram, score) of n-grams without training occurrences, whose bytes are coded by shorter contexts.

    They are dealt into lots.  What each lot looks up is joined to it, so no task
    holds the whole trie.
    """
    new = new.select(F.pmod(F.xxhash64("gram"), F.lit(lots)).alias("lot"), "gram")

    def wanted(table):
        found = needed_grams(table.column("gram").to_numpy())
        return pa.table({"lot": pa.repeat(table.column("lot")[0], len(found)), "gram": found})

    def score(table, nodes):
        names = ("gram", "n", "kinds", "seen", "excluded")
        own = table.column("gram").to_numpy()
        return pa.table({"gram": own, "score": Trie.part(*(nodes.column(name).to_numpy() for name in names)).code(own)})

    sums = ("kinds", "seen", "excluded")
    nodes = (
        new.groupBy("lot")
        .applyInArrow(wanted, "lot bigint, gram bigint")
        .join(grams.filter("n > 0"), "gram", "left")
        .join(contexts.select("gram", *sums), "gram", "left")
        .filter("n is not null or kinds is not null")
        .select("lot", "gram", *[F.coalesce(name, F.lit(0)).alias(name) for name in ("n", *sums)])
    )
    return new.groupBy("lot").cogroup(nodes.groupBy("lot")).applyInArrow(score, "gram bigint, score double")


def score_grams(grams: DataFrame) -> DataFrame:
    """(gram, n, score): log10 of the probability of each n-gram's last byte, for the longest n-grams.

    ``grams`` holds all n-grams with their training occurrences ``n``, which may be 0.
    """
    contexts = cut(learn_contexts(grams))
    begins = [F.shiftright("gram", 8 * size) == (START[0] | 1 << 8) for size in range(1, ORDER)]
    longest = grams.filter((F.col("gram") >= 1 << (8 * (ORDER + 1))) | F.greatest(*begins))
    known = longest.filter("n > 0").withColumn("context", F.shiftright("gram", 8))
    above = contexts.select(F.col("gram").alias("context"), (F.col("n") + F.col("kinds")).alias("all"))
    known = known.join(above, "context").select("gram", "n", F.log10(F.col("n") / F.col("all")).alias("score"))
    new = longest.filter("n = 0")
    coded = score_new(new, grams, contexts, new.count() // LOT_GRAMS + 1)
    return known.unionByName(coded.withColumn("n", F.lit(0).cast("bigint")))


def _byte_scores(marked: DataFrame, grams: DataFrame, share: float) -> DataFrame:
    """Parts of each row's score: (row, score), to be summed."""
    scored = cut(score_grams(grams))
    total = scored.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    is_frequent = F.col("n") >= max(1, share * total)
    table = scored.filter(is_frequent).select("gram", "score").toArrow()
    order = np.argsort(table.column("gram").to_numpy())
    frequent = marked.sparkSession.sparkContext.broadcast([table.column(name).to_numpy()[order] for name in ("gram", "score")])

    def look_up(batches):
        known, scores = frequent.value
        for batch, places, texts in _spelled(batches):
            rows = batch.column("row").to_numpy()[places]
            longest, starts = longest_grams(texts)
            index, distinct = pd.factorize(longest)
            at = np.searchsorted(known, distinct)
            found = np.append(known, 0)[at] == distinct
            logs = np.where(found, np.append(scores, 0)[at], 0)[index]
            # The mark that starts a text is not coded.
            found |= distinct == (START[0] | 1 << 8)
            rare = np.flatnonzero(~found[index])
            owners = np.repeat(rows, np.diff(starts))[rare]
            # One row for what is known of each text, under a number that is no n-gram, and one for each rare n-gram.
            values = [(rows, owners), (-1 - rows, longest[rare]), (np.add.reduceat(logs, starts[:-1]), np.zeros(len(rare)))]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(value)) for value in values], ["row", "gram", "own"])

    rare = scored.filter(~is_frequent).select("gram", F.col("score").alias("gram_score"))
    parts = marked.select("row", "text").mapInArrow(look_up, "row bigint, gram bigint, own double")
    return parts.join(rare, "gram", "left").select("row", (F.col("own") + F.coalesce("gram_score", F.lit(0.0))).alias("score"))


def score_documents(docs: DataFrame, folds: int = 7, held_out_fold: int = 2, share: float = SHARE) -> DataFrame:
    """Score every document after learning from those outside one fold.

    ``base_score`` is the log10 probability under token frequencies with one
    added to each count, ``score`` that under prediction by partial matching:
    every byte of the tokens, the spaces between them and the end is coded after
    the bytes before it, also across words.  A null text counts as empty and has
    the end as its only token.  Repeated rows are documents of their own.

    Tokens that make up at least ``share`` of the training tokens are sent to
    every task: at most ``1 / share``.  Rarer tokens are joined by a shuffle,
    where by this choice none is frequent.  So are n-grams, with ``GRAM_PART``
    of this share.
    """
    spark = prepare(docs.sparkSession)
    marked = docs.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "text", (fold(F.col("doc_id"), folds) == held_out_fold).alias("held_out")
    )
    texts = marked.select("text", "held_out")
    vocabulary = cut(texts.mapInArrow(_token_counts, "token binary, n bigint").groupBy("token").agg(F.sum("n").alias("n")))
    total, kinds = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    grams = cut(texts.mapInArrow(_gram_counts, "gram bigint, n bigint").groupBy("gram").agg(F.sum("n").alias("n")))

    is_frequent = F.col("n") >= max(1, share * total)
    table = vocabulary.filter(is_frequent).toArrow()
    logs = np.log10(table.column("n").to_numpy() + 1.0).tolist()
    frequent = spark.sparkContext.broadcast(dict(zip(table.column("token").to_pylist(), logs)))

    def partial_scores(batches):
        known = frequent.value
        for batch in batches:
            rows = []
            for text in column(batch, "text"):
                tokens = tokens_of(text)
                found = [known[token] for token in tokens if token in known]
                rare = Counter(token for token in tokens if token not in known) if len(found) < len(tokens) else {}
                rows.append((len(tokens), len(found), math.fsum(found), list(rare), list(rare.values())))
            values = [pa.array(list(value), kind) for value, kind in zip(zip(*rows), KINDS)] if rows else [pa.array([], kind) for kind in KINDS]
            yield pa.RecordBatch.from_arrays([batch.column(i) for i in range(3)] + values, NAMES)

    own = F.struct("doc_id", "held_out", "n_tokens", "n_known", "logs")
    parts = (
        marked.select("row", "doc_id", "held_out", "text")
        .mapInArrow(partial_scores, SCHEMA)
        .select("row", own.alias("own"), F.posexplode_outer(F.arrays_zip("rare", "times")).alias("at", "found"))
        .select(
            "row",
            F.when(F.coalesce("at", F.lit(0)) == 0, F.col("own")).alias("own"),
            "found.times",
            F.coalesce("found.rare", F.concat(F.lit(END * 2), F.col("row").cast("string").cast("binary"))).alias("token"),
        )
    )
    rare = vocabulary.filter(~is_frequent)
    tokens = parts.join(rare, "token", "left").select("row", "own", "times", "n", F.lit(None).cast("double").alias("score"))
    summed = (
        tokens.unionByName(_byte_scores(marked, grams, share * GRAM_PART), allowMissingColumns=True)
        .groupBy("row")
        .agg(
            F.first("own", ignorenulls=True).alias("own"),
            F.coalesce(F.sum(F.when(F.col("n") > 0, F.col("times"))), F.lit(0)).alias("n_known"),
            F.coalesce(F.sum(F.col("times") * F.log10(F.col("n") + 1)), F.lit(0.0)).alias("logs"),
            F.sum("score").alias("score"),
        )
    )
    return summed.select(
        "own.doc_id",
        "own.held_out",
        "own.n_tokens",
        (F.col("own.n_known") + F.col("n_known")).alias("n_known"),
        F.lit(total).cast("bigint").alias("train_tokens"),
        (F.col("own.logs") + F.col("logs") - F.col("own.n_tokens") * math.log10(total + kinds + 1)).alias("base_score"),
        "score",
    )


NAMES = ["row", "doc_id", "held_out", "n_tokens", "n_known", "logs", "rare", "times"]
KINDS = [pa.int64(), pa.int64(), pa.float64(), pa.list_(pa.binary()), pa.list_(pa.int64())]
SCHEMA = (
    "row bigint, doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, "
    "logs double, rare array<binary>, times array<bigint>"
)
