"""Exact SentencePiece BPE encoding by backtracking over longest matches.

The encoder walks over a piece of text and takes the longest vocabulary entry
at each position.  Two neighbours are compatible if merging their joined text
from single characters gives back just these two; an encoding whose
neighbours are all compatible is the one that merging the whole text gives.
Where no entry fits, the position is marked as failed and the last entry is
replaced by its next shorter prefix.
"""

from __future__ import annotations

import hashlib
import heapq
import os
import re
from itertools import chain

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from custodia.llm.batches import column, slices
from custodia.session import prepare

SPACE = "▁"
LATIN = "A-Za-zÀ-ÖØ-öø-ɏ"
REMEMBERED = 150_000
REMEMBERED_PAIRS = 400_000
NO_ENTRY = float("-inf")


class Encoder:
    """Encodes and decodes texts with one SentencePiece BPE model."""

    def __init__(self, model: bytes):
        self.processor = SentencePieceProcessor(model_proto=model)
        ids = range(self.processor.get_piece_size())
        special = (self.processor.is_control, self.processor.is_unknown, self.processor.is_byte)
        self.ids = {self.processor.id_to_piece(i): i for i in ids if not any(kind(i) for kind in special)}
        self.bytes = [self.processor.piece_to_id(f"<0x{i:02X}>") for i in range(256)]
        self.scores = {piece: self.processor.get_score(i) for piece, i in self.ids.items()}
        self.characters = {piece for piece in self.ids if len(piece) == 1}
        self.matches = ahocorasick.Automaton()
        for piece in self.ids:
            self.matches.add_word(piece, (len(piece) - 1, piece))
        self.matches.make_automaton()
        self.shorter = {p: next((p[:n] for n in range(len(p) - 1, 0, -1) if p[:n] in self.ids), "") for p in self.ids}
        self.words = self._cutting(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
        self.parts = self._cutting(f"{SPACE}*[{LATIN}]+|{SPACE}*[^{SPACE}{LATIN}]+|{SPACE}+")
        self.fits: dict[tuple[str, str], bool] = {}
        self.known: dict[str, tuple[int, ...]] = {}
        self.older: dict[str, tuple[int, ...]] = {}

    def _cutting(self, kind: str) -> re.Pattern:
        """``kind`` if it cuts a text only where no vocabulary entry crosses, else no cut."""
        pattern = re.compile(kind)
        return pattern if all(pattern.fullmatch(piece) for piece in self.ids) else re.compile("(?s).+")

    def merge(self, text: str) -> list[str]:
        """Join the neighbours with the best score, leftmost first, until none is an entry."""
        symbols: list[str] = list(text)
        after, before = list(range(1, len(text) + 1)), list(range(-1, len(text) - 1))
        heap: list[tuple[float, int, str]] = []

        def offer(left: int) -> None:
            if left >= 0 and after[left] < len(symbols):
                pair = symbols[left] + symbols[after[left]]
                if pair in self.scores:
                    heapq.heappush(heap, (-self.scores[pair], left, pair))

        for i in range(len(symbols) - 1):
            offer(i)
        while heap:
            _, left, pair = heapq.heappop(heap)
            right = after[left]
            if not symbols[left] or right >= len(symbols) or symbols[left] + symbols[right] != pair:
                continue
            symbols[left], symbols[right] = pair, ""
            after[left] = after[right]
            if after[left] < len(symbols):
                before[after[left]] = left
            offer(before[left])
            offer(left)
        return [symbol for symbol in symbols if symbol]

    def merge_short(self, text: str) -> list[str]:
        """The same as ``merge``, faster for a text of one or two entries."""
        symbols, score = list(text), self.scores.get
        scores = [score(a + b, NO_ENTRY) for a, b in zip(text, text[1:])]
        while scores and (best := max(scores)) > NO_ENTRY:
            i = scores.index(best)
            symbols[i] += symbols.pop(i + 1)
            del scores[i]
            if i:
                scores[i - 1] = score(symbols[i - 1] + symbols[i], NO_ENTRY)
            if i < len(scores):
                scores[i] = score(symbols[i] + symbols[i + 1], NO_ENTRY)
        return symbols

    def compatible(self, left: str, right: str) -> bool:
        """Whether merging the joined text gives back just these two entries."""
        if len(self.fits) >= REMEMBERED_PAIRS:
            self.fits.clear()
        fits = self.merge_short(left + right) == ([left, right] if left else [right])
        self.fits[left, right] = fits
        return fits

    def backtrack(self, text: str) -> list[str]:
        """Encode ``text``, whose characters are all entries."""
        longest = [""] * (len(text) + 1)
        for end, (back, piece) in self.matches.iter(text):
            longest[end - back] = piece
        open_ends = bytearray(b"\1") * (len(text) + 1)
        known, taken, last = self.fits.get, [], ""
        at, piece = 0, longest[0]
        while at < len(text):
            while piece:
                if open_ends[at + len(piece)]:
                    fits = known((last, piece))
                    if fits or (fits is None and self.compatible(last, piece)):
                        break
                piece = self.shorter[piece]
            if piece:
                taken.append(piece)
                at += len(piece)
                last, piece = piece, longest[at]
            else:
                open_ends[at] = 0
                piece = taken.pop()
                at -= len(piece)
                last = taken[-1] if taken else ""
        return taken

    def split(self, text: str) -> list[str]:
        return self.merge(text) if SPACE * 2 in text else self.backtrack(text)

    def encode_part(self, part: str) -> tuple[int, ...]:
        """Ids of a part that no entry crosses; unknown characters become bytes.

        Runs of spaces have many entries of equal score, for which only the
        order of merges decides, so parts with such runs are merged directly.
        """
        if self.characters.issuperset(part):
            return tuple(map(self.ids.__getitem__, self.split(part)))
        ids: list[int] = []
        unknown = "|".join(re.escape(char) for char in sorted({*part} - self.characters))
        for run in re.split(f"({unknown})", part):
            if len(run) == 1 and run not in self.ids:
                ids += [self.bytes[byte] for byte in run.encode()]
            elif run:
                ids += [self.ids[piece] for piece in self.split(run)]
        return tuple(ids)

    def encode(self, text: str) -> list[int]:
        """The ids of a whole text.  Words met before are looked up."""
        words = self.words.findall(self.processor.normalize(text))
        found = list(map(self.known.get, words))
        if None in found:
            found = [self._recall(word) if ids is None else ids for word, ids in zip(words, found)]
        return list(chain.from_iterable(found))

    def _recall(self, text: str) -> tuple[int, ...]:
        """Ids of a word or part of one; those met longest ago are forgotten first."""
        ids = self.known.get(text) or self.older.get(text)
        if not ids:
            parts = self.parts.findall(text)
            ids = self.encode_part(text) if len(parts) == 1 else tuple(chain(*map(self._recall, parts)))
        if len(text) < 64:
            if len(self.known) >= REMEMBERED:
                self.older, self.known = self.known, {}
            self.known[text] = ids
        return ids

    def decode(self, ids: list[int]) -> str:
        return self.processor.decode(ids)


def read_model(folder: str | None = None, name: str = "piece_bpe_32k.model") -> bytes:
    """The model file's content, from ``folder`` or the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


_ENCODERS: dict[bytes, Encoder] = {}


def encoder(model: bytes) -> Encoder:
    """One encoder a worker and model, kept between tasks."""
    key = hashlib.sha256(model).digest()
    if key not in _ENCODERS:
        _ENCODERS[key] = Encoder(model)
    return _ENCODERS[key]


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def encode_documents(docs: DataFrame, model: bytes) -> DataFrame:
    """Ids and decoded text of every document: doc_id, ids, decoded.

    A null text counts as empty and has no ids.
    """
    return _encoded(docs, model, "ids array<int>, decoded string", lambda ids, decoded: (ids, decoded))


def encoded_digests(docs: DataFrame, model: bytes) -> DataFrame:
    """Number of ids and digests of ids and decoded text of every document."""
    decimal = [str(i) for i in range(encoder(model).processor.get_piece_size())]
    return _encoded(
        docs,
        model,
        "n_tokens bigint, ids_sha256 string, decoded_sha256 string",
        lambda ids, decoded: (len(ids), _digest(",".join(map(decimal.__getitem__, ids))), _digest(decoded)),
    )


def _encoded(docs: DataFrame, model: bytes, columns: str, result) -> DataFrame:
    spark = prepare(docs.sparkSession)
    sent = spark.sparkContext.broadcast(model)
    names = [column.split()[0] for column in columns.split(", ")]
    kinds = {"n_tokens": pa.int64(), "ids": pa.list_(pa.int32())}

    def run(batches):
        own = encoder(sent.value)
        for batch in batches:
            texts = [text or "" for text in column(batch, "text")]
            for part in slices(texts):
                rows = [result(ids, own.decode(ids)) for ids in map(own.encode, texts[part])]
                arrays = [pa.array(list(value), kinds.get(name, pa.string())) for name, value in zip(names, zip(*rows))]
                yield pa.RecordBatch.from_arrays([batch.column(0)[part], *arrays], ["doc_id", *names])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, " + columns)
