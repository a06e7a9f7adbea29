"""The prefix trie of conversations: which openings they share, and what sharing saves.

Every conversation has one digest for each of its prefixes.  A count-min sketch
counts them all in few cells.  A prefix that is alone in one of its cells is in
no other conversation, and neither are its extensions: this tail of the
conversation is emitted where it lies.  Only the prefixes before it are grouped
exactly.  The sketch needs no counts but "one" and "more", so it is a bitmap.

Values of whole subtrees need no walk over the tree: each node's value is booked
with its smallest member, whose own path runs through all nodes above.
"""

from __future__ import annotations

import hashlib
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from custodia.llm import bitmaps
from custodia.llm.batches import column
from custodia.session import prepare, work_location

MOST_CELLS = bitmaps.MOST_CELLS
SEEDS = (1, 2)
# Parents with more than this share of all children are looked up by broadcast; at most 1,000 can be.
HOT_SHARE = 0.001
PATHS = "conv_id bigint, digests array<binary>, sizes array<bigint>"
TURNS = "array<struct<role:string,text:string>>"


def gather_turns(rows: DataFrame) -> DataFrame:
    """One row per conversation, conv_id and turns, from one row per turn.

    Turns are ordered by ``turn``, null first, then by role and text; a null
    role or text counts as empty.
    """
    empty = [F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")]
    turns = F.sort_array(F.collect_list(F.struct("turn", *empty)))
    return rows.groupBy("conv_id").agg(turns.alias("turns")).select(
        "conv_id", F.transform("turns", lambda turn: F.struct(turn["role"].alias("role"), turn["text"].alias("text"))).alias("turns")
    )


def _digests(batches):
    """Digests of all prefixes, the empty one first, and the bytes of each prefix's last text."""
    for batch in batches:
        digests, sizes = [], []
        for turns in column(batch, "turns"):
            so_far, own, lengths = b"", [b""], [0]
            for turn in turns or []:
                role, text = ((turn[name] or "").encode() for name in ("role", "text"))
                so_far = hashlib.blake2b(b"%b%d:%b%b" % (so_far, len(role), role, text), digest_size=16).digest()
                own.append(so_far)
                lengths.append(len(text))
            digests.append(own)
            sizes.append(lengths)
        arrays = [batch.column(0), pa.array(digests, pa.list_(pa.binary())), pa.array(sizes, pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(arrays, ["conv_id", "digests", "sizes"])


def _cell(digest, seed: int, cells: int):
    return F.pmod(F.xxhash64(digest, F.lit(seed)), F.lit(cells))


def crowded_cells(paths: DataFrame, seed: int, cells: int) -> np.ndarray:
    """One row of the sketch: whether each cell counts more than one prefix."""
    cell = paths.select(F.explode("digests").alias("digest")).select(_cell("digest", seed, cells).alias("cell"))
    return bitmaps.bitmap(cell.groupBy("cell").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), cells)


def screened(paths: DataFrame) -> DataFrame:
    """Add ``n_shared``: how many leading prefixes may be in other conversations too."""
    spark = paths.sparkSession
    prefixes = paths.agg(F.sum(F.size("digests"))).first()[0] or 0
    cells = bitmaps.cells_for(prefixes, MOST_CELLS)
    sketch = spark.sparkContext.broadcast([crowded_cells(paths, seed, cells) for seed in SEEDS])

    def count(batches):
        for batch in batches:
            shared = np.ones(sum(map(len, column(batch, "cells0"))), bool)
            for i, crowded in enumerate(sketch.value):
                shared &= bitmaps.contains(crowded, batch.column(f"cells{i}").flatten().to_numpy())
            lengths = pa.compute.list_value_length(batch.column("cells0")).to_numpy(zero_copy_only=False)
            starts = np.cumsum(lengths) - lengths
            # The empty prefix leads every path, and is always grouped exactly.
            shared[starts] = True
            alone = np.flatnonzero(~shared)
            first = np.append(alone, len(shared))[np.searchsorted(alone, starts)]
            n_shared = np.minimum(first - starts, lengths)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n_shared, pa.int32())], ["conv_id", "n_shared"])

    def cells_of(seed):
        return F.transform("digests", lambda digest: _cell(digest, seed, cells))

    counted = paths.select("conv_id", *[cells_of(seed).alias(f"cells{i}") for i, seed in enumerate(SEEDS)])
    return paths.join(counted.mapInArrow(count, "conv_id bigint, n_shared int"), "conv_id")


def _ends_digest(batches):
    """SHA-256 of each node's ids, which arrive in order, joined by commas."""
    last, hasher = None, None
    for batch in batches:
        rows, done = zip(column(batch, "digest"), column(batch, "conv_id")), []
        for digest, group in groupby(rows, key=lambda row: row[0]):
            text = ",".join(str(conv_id) for _, conv_id in group)
            if digest == last:
                hasher.update(b"," + text.encode())
                continue
            if hasher:
                done.append((last, hasher.hexdigest()))
            last, hasher = digest, hashlib.sha256(text.encode())
        yield pa.RecordBatch.from_pylist([{"digest": d, "ends": e} for d, e in done], ENDS)
    if hasher:
        yield pa.RecordBatch.from_pylist([{"digest": last, "ends": hasher.hexdigest()}], ENDS)


ENDS = pa.schema([("digest", pa.binary()), ("ends", pa.string())])


def _with_parent(children: DataFrame, nodes: DataFrame, n_children: DataFrame) -> DataFrame:
    """Add the parent's conv_id to ``children``, which name its digest.

    Parents of very many children would be hot keys of the join; there are few
    of them at most, and their children look them up in a broadcast table.
    """
    total = n_children.agg(F.coalesce(F.sum("n_children"), F.lit(0))).first()[0]
    named = nodes.select(F.col("digest").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    hot = n_children.where(F.col("n_children") > HOT_SHARE * total).select(F.col("digest").alias("parent"))
    hot = F.broadcast(hot.join(named, "parent"))
    rest = children.join(hot, "parent", "left_anti").join(named, "parent", "left")
    return children.join(hot, "parent").unionByName(rest)


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """All nodes of the trie of ``conversations`` (conv_id, turns), the empty prefix first.

    A node is a distinct sequence of the first ``depth`` turns (role and text);
    its members are the conversations that start with it.  Returns per node
    conv_id (its smallest member), depth, parent_conv_id (null at the root),
    n_convs, n_children, n_leaves (nodes without children below or at it),
    saved_tokens (bytes of text that its subtree stores once instead of for each
    member) and ends_sha256 (digest of the ids that end here, in order).

    Null turns count as none, and null roles or texts as empty.  Rows without a
    conv_id take no part; of rows that repeat one, the first by content counts.
    Without conversations there is no node, not even a root.
    """
    spark = prepare(conversations.sparkSession)
    folder = work_location(spark, "trie")

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    given = conversations.select("conv_id", F.col("turns").cast(TURNS)).where("conv_id IS NOT NULL")
    own = F.min(F.struct("digests", "sizes")).alias("own")
    paths = stored(given.mapInArrow(_digests, PATHS).groupBy("conv_id").agg(own).select("conv_id", "own.*"), "paths")
    paths = stored(screened(paths).withColumn("n_turns", F.size("digests") - 1), "screened")
    has_tail = F.col("n_shared") <= F.col("n_turns")

    steps = F.posexplode(F.slice(F.arrays_zip("digests", "sizes"), 1, F.col("n_shared"))).alias("depth", "step")
    before = F.when(F.col("depth") > 0, F.get("digests", F.col("depth") - 1)).alias("parent")
    shared = paths.select("conv_id", "n_turns", has_tail.alias("has_tail"), "digests", steps).select(
        "conv_id", "n_turns", "has_tail", "depth", before, "step.digests", "step.sizes"
    ).withColumnsRenamed({"digests": "digest", "sizes": "size"})
    nodes = stored(
        shared.groupBy("digest").agg(
            F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.min("parent").alias("parent"),
            F.count(F.lit(1)).alias("n_convs"), F.min("size").alias("size"),
        ),
        "nodes",
    )
    tops = paths.where(has_tail).select("conv_id", F.get("digests", F.col("n_shared") - 1).alias("parent"))
    children = nodes.where("parent IS NOT NULL").select("parent").unionByName(tops.select("parent"))
    n_children = stored(
        children.groupBy(F.col("parent").alias("digest")).agg(F.count(F.lit(1)).alias("n_children")), "children"
    )

    booked = nodes.join(n_children, "digest", "left").select(
        "conv_id", "depth", ((F.col("n_convs") - 1) * F.col("size")).alias("value"), F.col("n_children").isNull().alias("leaf")
    )
    upwards = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    below = (
        shared.select("conv_id", "depth", "digest", "has_tail")
        .join(booked, ["conv_id", "depth"], "left")
        .select(
            "digest",
            F.sum(F.coalesce("value", F.lit(0))).over(upwards).alias("saved"),
            F.max(F.coalesce("leaf", F.lit(False)) | F.col("has_tail")).over(Window.partitionBy("conv_id")).alias("leaf"),
        )
        .groupBy("digest")
        .agg(F.sum("saved").alias("saved_tokens"), F.count_if("leaf").alias("n_leaves"))
    )
    ends = (
        shared.where("depth = n_turns").select("digest", "conv_id")
        .repartition("digest").sortWithinPartitions("digest", "conv_id").mapInArrow(_ends_digest, "digest binary, ends string")
    )
    nothing = F.sha2(F.lit(""), 256)
    columns = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
    top = nodes.where("parent IS NULL").withColumn("parent_conv_id", F.lit(None).cast("bigint"))
    exact = (
        _with_parent(nodes.where("parent IS NOT NULL"), nodes, n_children).unionByName(top)
        .join(n_children, "digest", "left").join(below, "digest").join(ends, "digest", "left")
        .withColumn("n_children", F.coalesce("n_children", F.lit(0)))
        .withColumn("ends_sha256", F.coalesce("ends", nothing))
    )
    tails = (
        _with_parent(tops, nodes, n_children).select("conv_id", F.col("parent_conv_id").alias("above"))
        .join(paths.where(has_tail).select("conv_id", "n_shared", "n_turns"), "conv_id")
        .withColumn("depth", F.explode(F.sequence("n_shared", "n_turns")))
        .withColumns({
            "parent_conv_id": F.when(F.col("depth") == F.col("n_shared"), F.col("above")).otherwise(F.col("conv_id")),
            "n_convs": F.lit(1),
            "n_children": (F.col("depth") < F.col("n_turns")).cast("int"),
            "n_leaves": F.lit(1),
            "saved_tokens": F.lit(0),
            "ends_sha256": F.when(F.col("depth") < F.col("n_turns"), nothing).otherwise(F.sha2(F.col("conv_id").cast("string"), 256)),
        })
    )
    long = [F.col(name).cast("bigint").alias(name) for name in columns[:-1]]
    return exact.select(*long, "ends_sha256").unionByName(tails.select(*long, "ends_sha256"))
