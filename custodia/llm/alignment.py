"""Alignment of two tokenizers' tokens over the same text.

A byte-level BPE and a SentencePiece model cut each text at different places.
Where both cut, a group of tokens ends.  The two sorted arrays of token ends are
compared at the current shift between their indexes: while tokens match one to
one, runs of doubling length are taken at once, and where a run fails it is
halved.  At an irregular group the side that lags steps on until both meet
again, which sets the new shift.

Tokens of one group are linked.  How many documents hold a link says how well
two vocabulary entries correspond.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from custodia.llm.batches import column, slices
from custodia.llm.sentencepieces import SPACE
from custodia.session import prepare, work_location

# How the byte-level vocabulary cuts texts into words before it merges bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# At most so many pairs are frequent; their counts are broadcast, and the others' joined.
FREQUENT = 2**21
REMEMBERED = 200_000
ROW = "row bigint, doc_id bigint, "
ALIGNED = ROW + "n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, pairs array<int>, times array<int>"


def align(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of tokens of each side up to the end of each group."""
    a, b = ends_a.tolist(), ends_b.tolist()
    raw_a, raw_b = (ends.astype(np.int64).tobytes() for ends in (ends_a, ends_b))
    starts_a, starts_b, lengths = [], [], []
    i, j, last = 0, 0, len(a)
    while i < last:
        start, run, grows = i, 1, True
        while run:
            same = raw_a[8 * i : 8 * (i + run)]
            if same and same == raw_b[8 * j : 8 * (j + run)]:
                i, j = i + len(same) // 8, j + len(same) // 8
                run = run * 2 if grows else run // 2
            else:
                run, grows = run // 2, False
        if i > start:
            starts_a.append(start)
            starts_b.append(j - i + start)
            lengths.append(i - start)
        if i < last:
            while a[i] != b[j]:
                if a[i] < b[j]:
                    i += 1
                else:
                    j += 1
            starts_a.append(i)
            starts_b.append(j)
            lengths.append(1)
            i, j = i + 1, j + 1
    runs = np.array(lengths, np.int64)
    nth = np.arange(1, runs.sum() + 1) - np.repeat(np.cumsum(runs) - runs, runs)
    return tuple(np.repeat(np.array(starts, np.int64), runs) + nth for starts in (starts_a, starts_b))


class Word(NamedTuple):
    """The aligned tokens of a word: its groups as text, its links as raw integers, and their numbers."""

    groups: str
    links: bytes
    n_a: int
    n_b: int
    n_groups: int


class Aligner:
    """Encodes texts with both tokenizers and aligns them."""

    def __init__(self, ranks: bytes, model: bytes):
        entries = {base64.b64decode(entry): int(rank) for entry, rank in map(bytes.split, ranks.splitlines())}
        self.a = tiktoken.Encoding("ranks", pat_str=WORDS, mergeable_ranks=entries, special_tokens={})
        self.b = SentencePieceProcessor(model_proto=model)
        self.size_b = self.b.get_piece_size()
        pieces = list(map(self.b.id_to_piece, range(self.size_b)))
        self.bytes_a = [entry for entry, _ in sorted(entries.items(), key=lambda item: item[1])]
        self.bytes_b = [
            bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace(SPACE, " ").encode()
            for i, piece in enumerate(pieces)
        ]
        self.lengths = [np.array(list(map(len, own))) for own in (self.bytes_a, self.bytes_b)]
        # Both tokenizers start a new token at a space before a visible character,
        # if no entry of the model holds a space behind another character.
        apart = all(SPACE not in piece.lstrip(SPACE) for piece in pieces)
        self.words = re.compile(r" \S[^ ]*" if apart else "(?s).+")
        # Decimal ids followed by each of the marks that can stand behind them.
        self.most = max(len(self.bytes_a), self.size_b)
        self.marked = [f"{i}{mark}" for mark in ",|;\n" for i in range(self.most)]
        self.known: dict[str, Word | None] = {}
        self.older: dict[str, Word | None] = {}

    def align_texts(self, texts: list[str]) -> list[list[Word]]:
        """The aligned words of each text; none where a tokenizer does not give back its bytes.

        Words met before are looked up; all others are joined and aligned as one
        text.  Where the tokenizers may join words, the whole text is one.
        """
        split = [self.words.findall(f" {text}") for text in texts]
        split = [own if sum(map(len, own)) == len(text) + 1 else [f" {text}"] for own, text in zip(split, texts)]
        wanted = set(chain.from_iterable(split))
        found = {word: self.known[word] for word in wanted & self.known.keys()}
        found |= {word: self.older[word] for word in (wanted - found.keys()) & self.older.keys()}
        found |= self.align_words(list(wanted - found.keys()))
        if len(self.known) > REMEMBERED:
            self.known, self.older = {}, self.known
        self.known |= {word: aligned for word, aligned in found.items() if len(word) < 64}
        aligned = (list(map(found.__getitem__, own)) if text else [] for own, text in zip(split, texts))
        return [[] if None in own else own for own in aligned]

    def align_words(self, words: list[str]) -> dict[str, Word | None]:
        """Each word's aligned tokens, or None if a tokenizer does not give back its bytes."""
        found: dict[str, Word | None] = dict.fromkeys(words)
        usable, ids = [], ([], [])
        for word, b in zip(words, self.b.encode([word[1:] for word in words], num_threads=1)):
            a, raw = self.a.encode_ordinary(word), word.encode()
            if all(b"".join(map(own.__getitem__, side)) == raw for own, side in ((self.bytes_a, a), (self.bytes_b, b))):
                usable.append(word)
                ids[0].append(a)
                ids[1].append(b)
        if not usable:
            return found
        a, b = (np.array(list(chain.from_iterable(side)), np.int64) for side in ids)
        cuts_a, cuts_b = (np.append(0, cuts) for cuts in align(np.cumsum(self.lengths[0][a]), np.cumsum(self.lengths[1][b])))
        n_a, n_b = (np.array(list(map(len, side))) for side in ids)
        # Words end at group ends, as both tokenizers end there.
        last_groups = np.searchsorted(cuts_a, np.cumsum(n_a))
        links, n_links = self.links(a, b, cuts_a, cuts_b)
        ends = np.cumsum(n_links)[last_groups - 1]
        parts = [links[start:end].tobytes() for start, end in zip(np.append(0, ends), ends)]
        groups = self.written(a, b, cuts_a, cuts_b, last_groups).split("\n")
        n_groups = np.diff(last_groups, prepend=0)
        found.update(zip(usable, map(Word, groups, parts, n_a.tolist(), n_b.tolist(), n_groups.tolist())))
        return found

    def links(self, a, b, cuts_a, cuts_b) -> tuple[np.ndarray, np.ndarray]:
        """Every link of two tokens in one group, as the number id_a * size_b + id_b, and each group's number of links."""
        n_b = np.diff(cuts_b)
        n_links = np.diff(cuts_a) * n_b
        group = np.repeat(np.arange(len(n_b)), n_links)
        nth = np.arange(len(group)) - np.repeat(np.cumsum(n_links) - n_links, n_links)
        links = a[cuts_a[group] + nth // n_b[group]] * self.size_b + b[cuts_b[group] + nth % n_b[group]]
        return links.astype(np.int32), n_links

    def written(self, a, b, cuts_a, cuts_b, last_groups) -> str:
        """The groups as text: ids joined by commas, sides by a bar, groups by semicolons, words by line ends."""
        text = np.empty(len(a) + len(b), np.int64)
        mark_a, mark_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        mark_a[cuts_a[1:] - 1], mark_b[cuts_b[1:] - 1] = 1, 2
        mark_b[cuts_b[last_groups] - 1] = 3
        text[np.arange(len(a)) + np.repeat(cuts_b[:-1], np.diff(cuts_a))] = a + self.most * mark_a
        text[np.arange(len(b)) + np.repeat(cuts_a[1:], np.diff(cuts_b))] = b + self.most * mark_b
        return "".join(map(self.marked.__getitem__, text.tolist()))


def read_tokenizers(folder: str | None = None) -> tuple[bytes, bytes]:
    """The rank file and the SentencePiece model, from ``folder`` or the one TOKENIZER_DIR names."""
    folder, found = folder or os.environ["TOKENIZER_DIR"], []
    for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model"):
        with open(os.path.join(folder, name), "rb") as file:
            found.append(file.read())
    return tuple(found)


_ALIGNERS: dict[bytes, Aligner] = {}


def aligner(tokenizers: tuple[bytes, bytes]) -> Aligner:
    """One aligner a worker and pair of tokenizers, kept between tasks."""
    key = hashlib.sha256(b"".join(tokenizers)).digest()
    if key not in _ALIGNERS:
        _ALIGNERS[key] = Aligner(*tokenizers)
    return _ALIGNERS[key]


def _run(docs: DataFrame, tokenizers: tuple[bytes, bytes], columns: str, result) -> DataFrame:
    """Align each text; ``result`` turns its words into the columns after row and doc_id."""
    sent = prepare(docs.sparkSession).sparkContext.broadcast(tokenizers)
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("bigint"), "text")
    names = [name.split()[0] for name in columns.split(", ")]
    kinds = [pa.string() if "string" in c else pa.list_(pa.int32()) if "array" in c else pa.int64() for c in columns.split(", ")]

    def run(batches):
        own = aligner(sent.value)
        for batch in batches:
            texts = [text or "" for text in column(batch, "text")]
            for part in slices(texts):
                found = map(result, own.align_texts(texts[part]))
                values = [pa.array(list(value), kind) for value, kind in zip(zip(*found), kinds[2:])]
                yield pa.RecordBatch.from_arrays([batch.column(0)[part], batch.column(1)[part], *values], names)

    return rows.mapInArrow(run, columns)


def _written(words: list[Word]) -> str:
    return ";".join([word.groups for word in words])


def aligned_groups(docs: DataFrame, tokenizers: tuple[bytes, bytes]) -> DataFrame:
    """The groups of each text's tokens: doc_id, groups.

    ``1,2|3;4|5`` has two groups: ids 1 and 2 of the first tokenizer cover the
    same bytes as id 3 of the second, and 4 the same as 5.  Texts that are null,
    empty or not given back byte for byte by both tokenizers have no groups.
    """
    return _run(docs, tokenizers, ROW + "groups string", lambda words: (_written(words),)).drop("row")


def _linked(words: list[Word]):
    if not words:
        return 0, 0, 0, 0, "", [], []
    links = np.frombuffer(b"".join([word.links for word in words]), np.int32)
    pairs, times = np.unique(links, return_counts=True)
    written = hashlib.sha256(_written(words).encode()).hexdigest()
    n_a, n_b, n_groups = (sum([word[i] for word in words]) for i in (2, 3, 4))
    return n_a, n_b, n_groups, len(links), written, pairs, times.astype(np.int32)


def alignment_scores(docs: DataFrame, tokenizers: tuple[bytes, bytes]) -> DataFrame:
    """How each document's tokens align, and how usual its links are in the corpus.

    Returns doc_id, n_a, n_b, n_groups, n_links, n_best (links that no other
    link of the same first id outnumbers in the corpus), count_sum (documents
    that hold each link, summed over links) and groups_sha256.  Texts without
    tokens (see ``aligned_groups``) have zeros and ''.  Rows that repeat an id
    are documents of their own.

    Counts of frequent pairs are looked up in a table of bounded size.  Rare
    pairs, none of them a hot key, are joined to their counts.
    """
    spark = prepare(docs.sparkSession)
    folder, size_b = work_location(spark, "alignment"), aligner(tokenizers).size_b

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.option("compression", "zstd").parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    aligned = stored(_run(docs, tokenizers, ALIGNED, _linked), "aligned")
    counted = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("n"))
    counted = stored(counted.withColumn("a", F.floor(F.col("pair") / size_b).cast("int")), "counted")
    # One row per entry of the first vocabulary.
    best = F.broadcast(counted.groupBy("a").agg(F.max("n").alias("most")))
    counts = counted.join(best, "a").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))
    held = counted.agg(F.sum("n")).first()[0] or 0
    frequent = counts.where(F.col("n") > held / FREQUENT)
    table = frequent.toArrow().sort_by("pair")
    sent = spark.sparkContext.broadcast([table.column(name).to_numpy() for name in ("pair", "n", "best")])

    def look_up(batches):
        known, n, is_best = sent.value
        for batch in batches:
            lengths = batch.column("pairs").value_lengths().to_numpy(zero_copy_only=False)
            pairs, times = (batch.column(name).flatten().to_numpy() for name in ("pairs", "times"))
            at = np.minimum(np.searchsorted(known, pairs), max(len(known) - 1, 0))
            found = known[at] == pairs if len(known) else np.zeros(len(pairs), bool)
            doc = np.repeat(np.arange(len(lengths)), lengths)
            sums = []
            for value in (n, is_best):
                total = np.zeros(len(lengths), np.int64)
                np.add.at(total, doc[found], times[found] * value[at[found]].astype(np.int64))
                sums.append(pa.array(total))
            ends = np.append(0, np.cumsum(np.bincount(doc[~found], minlength=len(lengths)))).astype(np.int32)
            rare = [pa.ListArray.from_arrays(pa.array(ends), pa.array(values[~found])) for values in (pairs, times)]
            yield pa.RecordBatch.from_arrays([batch.column("row"), *sums, *rare], ["row", "count_sum", "n_best", "pairs", "times"])

    sums = "row bigint, count_sum bigint, n_best bigint, pairs array<int>, times array<int>"
    looked_up = stored(aligned.select("row", "pairs", "times").mapInArrow(look_up, sums), "looked_up")
    rare = looked_up.select("row", F.inline(F.arrays_zip(F.col("pairs").alias("pair"), F.col("times").alias("times"))))
    rare = rare.join(counts.where(F.col("n") <= held / FREQUENT), "pair").select(
        "row", (F.col("times") * F.col("n")).alias("count_sum"), F.when(F.col("best"), F.col("times")).otherwise(0).alias("n_best")
    )
    total = [F.sum(name).alias(name) for name in ("count_sum", "n_best")]
    summed = looked_up.select("row", "count_sum", "n_best").unionByName(rare).groupBy("row").agg(*total)
    columns = ("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
    return aligned.drop("pairs", "times").join(summed, "row").select(*columns)
