"""Winnowed document fingerprints and the likeness of neighbouring documents.

A text's k-grams are hashed, and in every window of consecutive hashes the
smallest is chosen, the rightmost among equals.  Two texts that share
``GRAM + WINDOW - 1`` characters in a row therefore share a chosen hash.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custodia.llm.batches import column, parts
from custodia.session import prepare

GRAM = 12
# Small enough that a text of a few dozen characters keeps several hashes.
WINDOW = 8
BASE = np.uint64(0x9E3779B97F4A7C15)
MIX = np.uint64(0xFF51AFD7ED558CCD)
DDL = (
    "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, "
    "edited_fingerprint string, near_edited double, near_next double"
)
RESULT = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("n_chars", pa.int64()),
        ("edited_sha256", pa.string()),
        ("fingerprint", pa.string()),
        ("edited_fingerprint", pa.string()),
        ("near_edited", pa.float64()),
        ("near_next", pa.float64()),
    ]
)


def winnow(text: str, gram: int = GRAM, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """Chosen 32-bit hashes and their positions, in order of position.

    A text shorter than ``gram`` is one k-gram, and one with fewer hashes than
    ``window`` is one window.  The empty text has no hash.
    """
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64)
    if not len(codes):
        return np.zeros(0, np.uint32), np.zeros(0, np.int64)
    gram = min(gram, len(codes))
    count = len(codes) - gram + 1
    hashes = np.zeros(count, np.uint64)
    for i in range(gram):
        hashes = hashes * BASE + codes[i : i + count]
    hashes = (((hashes ^ (hashes >> np.uint64(33))) * MIX) >> np.uint64(32)).astype(np.uint32)
    window = min(window, count)
    backwards = np.lib.stride_tricks.sliding_window_view(hashes[::-1], window).argmin(axis=1)
    chosen = np.unique(count - 1 - (backwards + np.arange(len(backwards))))
    return hashes[chosen], chosen


def as_text(hashes: np.ndarray, positions: np.ndarray) -> str:
    """``hash@position`` pairs, the hash in hexadecimal, joined by commas."""
    digits = hashes.astype(">u4").tobytes().hex(",", 4).split(",")
    return ",".join([f"{h}@{p}" for h, p in zip(digits, positions.tolist())])


def likeness(one: set[int], other: set[int]) -> float:
    """Share of common hashes among all hashes of both; 1 if neither has any."""
    either = len(one | other)
    return len(one & other) / either if either else 1.0


def _compare(batches):
    """Rows arrive in order; each document is done when its successor appears.

    Fingerprints take several times the memory of their texts, so rows are handed
    on after a few texts each.
    """
    waiting = None
    for batch in parts(batches):
        out = []
        for place, border, doc_id, text in zip(*(column(batch, c) for c in ("stretch", "border", "doc_id", "text"))):
            hashes, positions = winnow(text)
            own = set(hashes.tolist())
            if waiting and waiting[0] == place:
                _, before_id, before, fingerprint, before_own = waiting
                tail = len(before) // 4
                edited = before[: len(before) - tail] + text[:tail]
                edited_hashes, edited_positions = winnow(edited)
                out.append(
                    {
                        "doc_id": before_id,
                        "n_chars": len(before),
                        "edited_sha256": hashlib.sha256(edited.encode()).hexdigest(),
                        "fingerprint": fingerprint,
                        "edited_fingerprint": as_text(edited_hashes, edited_positions),
                        "near_edited": likeness(before_own, set(edited_hashes.tolist())),
                        "near_next": likeness(before_own, own),
                    }
                )
            waiting = None if border else (place, doc_id, text, as_text(hashes, positions), own)
        yield pa.RecordBatch.from_pylist(out, RESULT)


def document_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprint every document and compare it with an edited copy and its successor.

    The successor is the next document by ascending doc_id, and for the last
    one the first.  The edited copy ends in the successor's beginning instead
    of its own last quarter.  A null text counts as empty, null ids come
    first, and documents that share an id are ordered by text.

    Documents are dealt out in stretches of consecutive ids.  Each stretch
    also gets a copy of the document that follows it, so texts move once.
    """
    spark = prepare(docs.sparkSession)
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    pieces = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.approxQuantile("doc_id", [i / pieces for i in range(1, pieces)], 0.25 / pieces)
    bounds = F.array(*[F.lit(int(cut)) for cut in sorted(set(cuts))]) if cuts else F.array().cast("array<bigint>")
    below = F.size(F.filter(bounds, lambda cut: cut <= F.col("doc_id")))
    placed = docs.withColumn("stretch", F.when(F.col("doc_id").isNull(), -1).otherwise(below))
    firsts = sorted(placed.groupBy("stretch").agg(F.min(F.struct("doc_id")).alias("first")).collect())
    if not firsts:
        return spark.createDataFrame([], DDL)
    follows = [(before.stretch, after.first.doc_id) for before, after in zip(firsts, firsts[1:] + firsts[:1])]
    borders = F.broadcast(spark.createDataFrame(follows, "stretch int, first_id bigint"))
    copies = docs.join(borders, F.col("doc_id").eqNullSafe(F.col("first_id")))
    rows = placed.withColumn("border", F.lit(False)).unionByName(
        copies.select("doc_id", "text", "stretch", F.lit(True).alias("border"))
    )
    return (
        rows.repartition("stretch")
        .sortWithinPartitions("stretch", "border", "doc_id", "text")
        .mapInArrow(_compare, DDL)
    )
