"""Shared helpers for operators that run Python over Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc


def column(batch: pa.RecordBatch, name: str) -> list:
    return batch.column(batch.schema.get_field_index(name)).to_pylist()


def slices(texts: list[str], max_texts: int = 256, max_chars: int = 1_000_000) -> Iterator[slice]:
    """Consecutive runs of ``texts`` within both limits; a longer text stands alone."""
    start = chars = 0
    for i, text in enumerate(texts):
        if i > start and (i - start >= max_texts or chars + len(text) > max_chars):
            yield slice(start, i)
            start, chars = i, 0
        chars += len(text)
    if start < len(texts):
        yield slice(start, len(texts))


def parts(batches: Iterator[pa.RecordBatch], name: str = "text", max_bytes: int = 1_000_000) -> Iterator[pa.RecordBatch]:
    """The rows of all batches in order, a few at a time by the bytes of their texts; a longer text stands alone."""
    for batch in batches:
        start = size = 0
        for i, length in enumerate(pc.binary_length(batch.column(name)).to_pylist()):
            length = length or 0
            if i > start and size + length > max_bytes:
                yield batch.slice(start, i - start)
                start, size = i, 0
            size += length
        yield batch.slice(start)
