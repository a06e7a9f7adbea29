"""Near-duplicate groups by SimHash fingerprints within a few bits.

A fingerprint's segments of two bits are mapped to their bit counts.  The
Manhattan distance between two such vectors never exceeds the number of
differing bits, so it can rule pairs out.  Candidates come from a grid over
the vectors: cut into ``distance + 4`` groups of segments, two vectors within
the distance agree in at least four groups, and each choice of four groups is
one grid in which they share a cell.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custodia.llm.batches import column
from custodia.llm.components import components
from custodia.session import cut, prepare

SHINGLE = 4
DISTANCE = 4
SEED = 42
AGREEING = 4
BLOCK = 4096
LOW_BITS = 0x5555555555555555


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """64-bit SimHash of the word shingles of ``text``, 0 without words.

    A bit is set if over half of the shingle hashes have it.  Words end at
    ASCII white space, and only A-Z are lower-cased.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    total, ones = max(1, len(words) - shingle + 1), np.zeros(64, np.int64)
    for start in range(0, total, 65536):
        hashes = [
            xxhash.xxh64_intdigest(b" ".join(words[i : i + shingle]), SEED)
            for i in range(start, min(start + 65536, total))
        ]
        ones += np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(
            0, np.int64
        )
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def _fingerprints(batches):
    for batch in batches:
        values = np.array([fingerprint(text) for text in column(batch, "text")], np.uint64).view(np.int64)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values)], ["doc_id", "bits"])


def segment_counts(bits: Column) -> Column:
    """Bit counts of the two-bit segments, each written as that many low ones.

    Two such values differ in as many bits as the count vectors' Manhattan
    distance, and are equal in a segment where the counts are.
    """
    low, high = bits.bitwiseAND(LOW_BITS), F.shiftrightunsigned(bits, 1).bitwiseAND(LOW_BITS)
    return low.bitwiseOR(high).bitwiseOR(F.shiftleft(low.bitwiseAND(high), 1))


def group_masks(distance: int) -> list[int]:
    """For each choice of agreeing groups of segments, the bits they cover."""
    edges = np.linspace(0, 32, distance + AGREEING + 1).astype(int) * 2
    groups = [(1 << int(b)) - (1 << int(a)) for a, b in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(groups, AGREEING)]
    return [mask - (1 << 64) if mask >> 63 else mask for mask in masks]


def _spread_counts(bits: np.ndarray) -> np.ndarray:
    low, high = bits & np.uint64(LOW_BITS), (bits >> np.uint64(1)) & np.uint64(LOW_BITS)
    return low | high | ((low & high) << np.uint64(1))


def cell_links(cells: np.ndarray, bits: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (member, root) that join what is linked within each cell.

    ``cells`` is sorted.  All pairs of a cell are compared, first by segment
    counts and then bit by bit, but a set of linked fingerprints yields one
    pair a member, not one for each link.
    """
    parent = np.arange(len(cells))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    counts, left, step = _spread_counts(bits), np.arange(len(cells)), 0
    while True:
        step += 1
        left = left[left + step < len(cells)]
        left = left[cells[left] == cells[left + step]]
        if not len(left):
            break
        near = left[np.bitwise_count(counts[left] ^ counts[left + step]) <= distance]
        near = near[np.bitwise_count(bits[near] ^ bits[near + step]) <= distance]
        near = near[parent[near] != parent[near + step]]
        for i in near.tolist():
            one, other = root(i), root(i + step)
            parent[max(one, other)] = min(one, other)
            parent[i] = parent[i + step] = min(one, other)
    members = np.flatnonzero(parent != np.arange(len(cells)))
    return members, np.array([root(i) for i in members.tolist()], int)


def _links(distance: int):
    def search(cells, bits):
        members, roots = cell_links(cells, bits.view(np.uint64), distance)
        return pa.RecordBatch.from_arrays([pa.array(bits[members]), pa.array(bits[roots])], ["a", "b"])

    def run(batches):
        cells, bits = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            cells = np.concatenate([cells, batch.column(0).to_numpy()])
            bits = np.concatenate([bits, batch.column(1).to_numpy()])
            if len(cells):
                whole = np.searchsorted(cells, cells[-1])
                yield search(cells[:whole], bits[:whole])
                cells, bits = cells[whole:], bits[whole:]
        yield search(cells, bits)

    return run


def close_fingerprints(distinct: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Edges ``a, b`` that connect all distinct ``bits`` within ``distance``.

    A cell with more than ``BLOCK`` fingerprints is split into blocks, and
    each pair of its blocks is compared as a cell of its own.
    """
    prepare(distinct.sparkSession)
    counts = segment_counts(F.col("bits"))
    cells = [F.xxhash64(F.lit(i), counts.bitwiseAND(F.lit(mask))) for i, mask in enumerate(group_masks(distance))]
    shared = distinct.select("bits", F.explode(F.array(*cells)).alias("cell")).select(
        "cell", "bits", F.expr("count(*) over (partition by cell)").alias("size")
    ).filter("size > 1")
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("bits"), blocks).cast("int")
    partners = F.transform(
        F.sequence(F.lit(0), blocks - 1),
        lambda other: F.xxhash64("cell", F.least(own, other), F.greatest(own, other)),
    )
    pairs = shared.select(
        F.explode(F.when(blocks > 1, partners).otherwise(F.array("cell"))).alias("cell"), "bits"
    )
    return pairs.repartition("cell").sortWithinPartitions("cell").mapInArrow(_links(distance), "a bigint, b bigint")


def near_duplicates(docs: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Fingerprint every document and name its group by the smallest doc_id in it.

    Groups are the connected components of the links between fingerprints that
    differ in at most ``distance`` bits.  Texts without words, null ones too,
    have fingerprint zero and are linked like any other.  Rows that repeat an
    id each keep their own fingerprint.  A null doc_id joins groups but names
    none, unless its group has no other.
    """
    prepare(docs.sparkSession)
    marked = cut(docs.select("doc_id", "text").mapInArrow(_fingerprints, "doc_id bigint, bits bigint"))
    smallest = marked.groupBy("bits").agg(F.min("doc_id").alias("least_id"))
    roots = components(close_fingerprints(smallest.select("bits"), distance))
    rooted = smallest.join(roots, smallest.bits == roots.node, "left").select(
        "bits", "least_id", F.coalesce("root", "bits").alias("root")
    )
    groups = rooted.groupBy("root").agg(F.min("least_id").alias("component_id"))
    named = rooted.join(groups, "root").select("bits", "component_id")
    return marked.join(named, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )
