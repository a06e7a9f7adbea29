"""Removal of long byte strings that occur more than once in a corpus.

A suffix array over a whole corpus would hold every byte position.  But a long
string that repeats also repeats the smallest hash among its short grams, its
anchor.  So each text is cut into overlapping contexts, one around each anchor,
and only contexts that share an anchor are compared.

Contexts that are equal as a whole repeat as a whole.  The others of an anchor
form an enhanced suffix array: their sorted suffixes and the common prefixes of
neighbours.  A stack scan finds its common-prefix intervals, the groups of
suffixes that start alike.  A group whose strings differ in the byte before them
is a maximal repeat, and all its occurrences are covered.  Anchors that very
many different contexts share are compared window by window instead, as counts
need no group in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custodia.llm import bitmaps
from custodia.llm.batches import column
from custodia.session import prepare, work_location

MIN_BYTES = 200
GRAM = 32
# Different contexts of one anchor that a single task compares.
MOST_CONTEXTS = 2000
# Windows hashed at once, and the bits that number them.
PIECE, NUMBER = 2**20, np.uint64(2**21 - 1)
_RANDOM = np.random.default_rng(5).integers(1, 2**63, 257, np.uint64) * np.uint64(2) + np.uint64(1)
SPANS = "array<struct<start:bigint,end:bigint>>"


def maximal_repeats(texts: list[bytes], least: int) -> Iterator[tuple[int, list[tuple[int, int]]]]:
    """Strings of ``least`` bytes or more that repeat and cannot be extended for all occurrences.

    Yields their length and all places (text, start).
    """
    suffixes = sorted(
        ((i, at) for i, text in enumerate(texts) for at in range(len(text) - least + 1)),
        key=lambda place: texts[place[0]][place[1] :],
    )
    opened: list[tuple[int, int]] = []
    before = b""
    for n in range(len(suffixes) + 1):
        own = texts[suffixes[n][0]][suffixes[n][1] :] if n < len(suffixes) else b""
        common = _common(before, own, least) if n else 0
        start = n - 1
        while opened and opened[-1][0] > common:
            length, start = opened.pop()
            group = suffixes[start:n]
            if len({texts[i][at - 1] if at else -1 - i for i, at in group}) > 1:
                yield length, group
        if common and (not opened or opened[-1][0] < common):
            opened.append((common, start))
        before = own


def _common(a: bytes, b: bytes, least: int) -> int:
    """Length of the common prefix, 0 if it is shorter than ``least``."""
    if a[:least] != b[:least] or len(a) < least:
        return 0
    low, high = least, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def contexts(raw: bytes, least: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Starts, ends and anchors of the contexts of a text.

    Every string of ``least`` bytes lies in the context of its smallest gram,
    the last one if it repeats, so equal strings have equal anchors.
    """
    for begin in range(0, len(raw) - least + 1, PIECE):
        part = np.frombuffer(raw, np.uint8, min(PIECE + least - 1, len(raw) - begin), begin)
        grams, width, factor = _RANDOM[part], 1, _RANDOM[256]
        while width < GRAM:
            grams = grams[:-width] * factor + grams[width:]
            width, factor = width * 2, factor * factor
        grams ^= grams >> np.uint64(31)
        grams *= _RANDOM[0]
        grams ^= grams >> np.uint64(29)
        numbered = (grams & ~NUMBER) | (NUMBER - np.arange(len(grams), dtype=np.uint64))
        window = least - GRAM + 1
        blocks = np.append(numbered, np.full(-len(grams) % window, ~np.uint64(0))).reshape(-1, window)
        ahead = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        behind = np.minimum.accumulate(blocks, axis=1).ravel()
        n_windows = len(part) - least + 1
        smallest = np.minimum(ahead[:n_windows], behind[window - 1 : window - 1 + n_windows])
        at = (NUMBER - (smallest & NUMBER)).astype(np.int64)
        starts = np.flatnonzero(np.diff(at, prepend=-1))
        ends = np.append(starts[1:], n_windows) - 1 + least
        yield begin + starts, begin + ends, grams[at[starts]].view(np.int64)


def _merged(spans) -> list[tuple[int, int]]:
    """Sorted spans, with those joined that overlap or touch."""
    joined: list[list[int]] = []
    for start, end in sorted(spans):
        if joined and start <= joined[-1][1]:
            joined[-1][1] = max(joined[-1][1], end)
        else:
            joined.append([start, end])
    return [(start, end) for start, end in joined]


def _raw(batch: pa.RecordBatch) -> Iterator[tuple[int, bytes]]:
    texts = batch.column(batch.schema.get_field_index("text"))
    for row, text in zip(batch.column(0).to_pylist(), texts):
        yield row, (text.as_py() or "").encode()


def repeated_spans(docs: DataFrame, least: int = MIN_BYTES) -> DataFrame:
    """Bytes covered by repeated strings of ``least`` bytes: row, spans (start, end), for ``docs (row, text)``.

    Strings are UTF-8 bytes and lie within one text; a string that starts
    elsewhere in the same text repeats too, also if both overlap.  Texts without
    such strings have no row.
    """
    spark = prepare(docs.sparkSession)
    folder = work_location(spark, "repeats")

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def cut(batches):
        for batch in batches:
            for row, raw in _raw(batch):
                for starts, ends, anchors in contexts(raw, least):
                    own = [xxhash.xxh3_64_intdigest(raw[a:b]) for a, b in zip(starts.tolist(), ends.tolist())]
                    values = [np.full(len(starts), row), starts, (ends - starts).astype(np.int32), anchors]
                    values.append(np.array(own, np.uint64).view(np.int64))
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, values)), ["row", "start", "length", "anchor", "context"])

    columns = "row bigint, start bigint, length int, anchor bigint, context bigint"
    anchored = stored(docs.select("row", "text").mapInArrow(cut, columns), "contexts")
    anchors = anchored.groupBy("anchor").agg(
        F.count(F.lit(1)).alias("n"), F.min("context").alias("context"), F.max("context").alias("last"), F.min("length").alias("length")
    )
    anchors = stored(anchors.where("n > 1"), "anchors")
    mixed = anchors.where("context <> last").select("anchor")
    n_cells = bitmaps.cells_for(mixed.count())
    cells = mixed.select(F.pmod("anchor", F.lit(n_cells)).alias("cell"))
    wanted = spark.sparkContext.broadcast(bitmaps.bitmap(cells, n_cells))

    def fetch(batches):
        for batch in batches:
            for row, raw in _raw(batch):
                for starts, ends, anchors in contexts(raw, least):
                    mine = np.flatnonzero(bitmaps.contains(wanted.value, anchors & (n_cells - 1)))
                    if len(mine):
                        bodies = [raw[a:b] for a, b in zip(starts[mine].tolist(), ends[mine].tolist())]
                        values = [np.full(len(mine), row), starts[mine], anchors[mine]]
                        yield pa.RecordBatch.from_arrays([*map(pa.array, values), pa.array(bodies, pa.binary())], ["row", "start", "anchor", "body"])

    place = F.struct("row", "start")
    bodies = (
        docs.select("row", "text").mapInArrow(fetch, "row bigint, start bigint, anchor bigint, body binary")
        .groupBy("anchor", "body").agg(F.min(place).alias("first"), F.max(place).alias("last"))
        .join(mixed, "anchor", "left_semi")
    )
    bodies = stored(bodies, "bodies")
    crowded = bodies.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > MOST_CONTEXTS).select("anchor")

    def compare(table: pa.Table) -> pa.Table:
        texts, first, last = (table.column(name).to_pylist() for name in ("body", "first", "last"))
        covered = [[(0, len(text))] if a != b else [] for text, a, b in zip(texts, first, last)]
        for length, group in maximal_repeats(texts, least):
            # Contexts of one text can overlap: the same place twice is no repeat.
            places = {(own[i]["row"], own[i]["start"] + at) for i, at in group for own in (first, last)}
            if len(places) > 1:
                for i, at in group:
                    covered[i].append((at, at + length))
        return _covered(table.column("anchor"), texts, covered)

    def windows(batches):
        for batch in batches:
            for row in batch.to_pylist():
                body = row["body"]
                found = [
                    {"anchor": row["anchor"], "context": _signed(body), "at": at, "window": xxhash.xxh3_128_digest(body[at : at + least]),
                     "first": {"row": row["first"]["row"], "start": row["first"]["start"] + at},
                     "last": {"row": row["last"]["row"], "start": row["last"]["start"] + at}}
                    for at in range(len(body) - least + 1)
                ]
                yield pa.RecordBatch.from_pylist(found, WINDOWS)

    spans = bodies.join(crowded, "anchor", "left_anti").groupBy("anchor").applyInArrow(compare, f"anchor bigint, context bigint, spans {SPANS}")
    if not crowded.isEmpty():
        kind = "struct<row:bigint,start:bigint>"
        each = bodies.join(F.broadcast(crowded), "anchor").mapInArrow(
            windows, f"anchor bigint, context bigint, at bigint, window binary, first {kind}, last {kind}"
        )
        each = stored(each, "windows")
        twice = each.groupBy("window").agg(F.min("first").alias("first"), F.max("last").alias("last")).where("first <> last")
        span = F.struct(F.col("at").alias("start"), (F.col("at") + least).alias("end"))
        spans = spans.unionByName(
            each.join(twice.select("window"), "window", "left_semi").groupBy("anchor", "context").agg(F.collect_list(span).alias("spans"))
        )
    whole = F.array(F.struct(F.lit(0).cast("bigint").alias("start"), F.col("length").cast("bigint").alias("end")))
    spans = spans.where(F.size("spans") > 0).unionByName(anchors.where("context = last").select("anchor", "context", whole.alias("spans")))
    found = anchored.join(spans, ["anchor", "context"]).select(
        "row", F.transform("spans", lambda s: F.struct((s["start"] + F.col("start")).alias("start"), (s["end"] + F.col("start")).alias("end"))).alias("spans")
    )
    return found.groupBy("row").agg(F.flatten(F.collect_list("spans")).alias("spans"))


PLACE = pa.struct([("row", pa.int64()), ("start", pa.int64())])
WINDOWS = pa.schema([
    ("anchor", pa.int64()), ("context", pa.int64()), ("at", pa.int64()), ("window", pa.binary()), ("first", PLACE), ("last", PLACE)
])


def _signed(body: bytes) -> int:
    value = xxhash.xxh3_64_intdigest(body)
    return value - 2**64 if value >= 2**63 else value


def _covered(anchors, texts: list[bytes], covered: list) -> pa.Table:
    spans = [[{"start": start, "end": end} for start, end in _merged(own)] for own in covered]
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    return pa.table({"anchor": anchors, "context": pa.array(list(map(_signed, texts)), pa.int64()), "spans": pa.array(spans, kind)})


def remove_repeats(docs: DataFrame, least: int = MIN_BYTES) -> DataFrame:
    """Every document without the bytes that repeated strings of ``least`` bytes cover.

    Returns doc_id, n_bytes, removed (spans in bytes, start and end) and kept
    (the bytes left, which need not be valid UTF-8).  All copies go, the first
    included.  A null text counts as empty; rows that repeat an id are documents
    of their own.
    """
    spark = prepare(docs.sparkSession)
    path = work_location(spark, "texts")
    docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("bigint"), "text").write.parquet(path)
    rows = spark.read.parquet(path)

    def remove(batches):
        for batch in batches:
            spans = column(batch, "spans")
            done = []
            for (_, raw), doc_id, own in zip(_raw(batch), column(batch, "doc_id"), spans):
                removed = _merged((span["start"], span["end"]) for span in own or [])
                edges = [0, *(edge for span in removed for edge in span), len(raw)]
                kept = b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2]))
                done.append({"doc_id": doc_id, "n_bytes": len(raw), "removed": [{"start": a, "end": b} for a, b in removed], "kept": kept})
            yield pa.RecordBatch.from_pylist(done, KEPT)

    both = rows.join(repeated_spans(rows, least), "row", "left")
    return both.mapInArrow(remove, f"doc_id bigint, n_bytes bigint, removed {SPANS}, kept binary")


KEPT = pa.schema([
    ("doc_id", pa.int64()), ("n_bytes", pa.int64()),
    ("removed", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), ("kept", pa.binary()),
])


def removal_digests(docs: DataFrame, least: int = MIN_BYTES) -> DataFrame:
    """How much ``remove_repeats`` removes from every document, and a digest of what it keeps."""
    removed = F.aggregate("removed", F.lit(0).cast("bigint"), lambda total, span: total + span["end"] - span["start"])
    return remove_repeats(docs, least).select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
