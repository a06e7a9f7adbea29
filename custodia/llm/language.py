"""Language identification with hyperdimensional letter profiles.

Every letter has a random vector of +1 and -1.  A trigram is the product of
its letters' vectors, each permuted by its place; a text is the sum (bundle)
of its trigrams and a language the sum of its labelled texts.  A text gets the
language whose bundle has the largest cosine with its own.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custodia.llm.batches import column, slices
from custodia.session import prepare

DIMENSIONS = 1024
UNKNOWN = "und"
MAX_LANGUAGES = 4096


@lru_cache(maxsize=1)
def _is_letter() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


@lru_cache(maxsize=50_000)
def letter_vector(code: int) -> np.ndarray:
    """The fixed random vector of one letter; code 0 stands for a word's edge."""
    return np.random.default_rng([7, code]).integers(0, 2, DIMENSIONS, np.int8) * 2 - 1


def bundle(texts: list[str], groups: np.ndarray, n_groups: int) -> np.ndarray:
    """Sum the trigram vectors of ``texts`` by group: one row per group."""
    lowered = [text.lower() for text in texts]
    codes = np.frombuffer(("\0" + "\0".join(lowered) + "\0").encode("utf-32-le"), np.uint32)
    letters = np.where(_is_letter()[codes], codes, 0).astype(np.int64)
    owner = np.repeat(groups, [len(text) + 1 for text in lowered])
    middle = np.flatnonzero(letters)
    if not len(middle):
        return np.zeros((n_groups, DIMENSIONS), np.float32)
    grams = (letters[middle - 1] << 42) | (letters[middle] << 21) | letters[middle + 1]
    index, distinct = pd.factorize(grams)
    counts = np.bincount(owner[middle - 1] * len(distinct) + index, minlength=n_groups * len(distinct))
    places = np.stack([distinct >> 42, (distinct >> 21) & 0x1FFFFF, distinct & 0x1FFFFF])
    alphabet, at = np.unique(places, return_inverse=True)
    first, second, third = at.reshape(places.shape)
    vectors = np.stack([letter_vector(int(code)) for code in alphabet])
    bound = np.roll(vectors, 2, axis=1)[first] * np.roll(vectors, 1, axis=1)[second] * vectors[third]
    return counts.reshape(n_groups, -1).astype(np.float32) @ bound.astype(np.float32)


def _language_bundles(batches):
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        texts, langs = column(batch, "text"), column(batch, "lang")
        for part in slices(texts):
            groups, names = pd.factorize(np.array(langs[part], object))
            for name, row in zip(names, bundle(texts[part], groups, len(names))):
                totals[name] = totals.get(name, 0) + row.astype(np.int64)
    if totals:
        yield pa.RecordBatch.from_pydict({"lang": list(totals), "profile": [row.tolist() for row in totals.values()]})


def learn_profiles(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """Language names in order and their bundles, from all rows with text and lang.

    One bundle per language reaches the driver, so a label column with more
    than ``MAX_LANGUAGES`` values is refused.
    """
    prepare(labelled.sparkSession)
    partial = (
        labelled.select("text", "lang")
        .dropna()
        .mapInArrow(_language_bundles, "lang string, profile array<bigint>")
        .select("lang", F.posexplode("profile").alias("place", "value"))
        .groupBy("lang", "place")
        .agg(F.sum("value").alias("value"))
    )
    rows = partial.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("place", "value"))).alias("profile"))
    found = sorted(rows.limit(MAX_LANGUAGES + 1).collect(), key=lambda row: row.lang)
    if len(found) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} distinct values in lang")
    profiles = np.array([[x.value for x in row.profile] for row in found], float).reshape(-1, DIMENSIONS)
    return [row.lang for row in found], profiles


def identify(docs: DataFrame, names: list[str], profiles: np.ndarray) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (the cosine, 0 to 1) to doc_id and held_out.

    A null text, a text without a letter, and any text when no language was
    learned get ``und`` with score 0.  Equal cosines go to the first name.
    """
    prepare(docs.sparkSession)
    norms = np.linalg.norm(profiles, axis=1)
    unit = (profiles / np.where(norms > 0, norms, 1)[:, None]).astype(np.float32)

    def predict(batches):
        for batch in batches:
            texts = [text or "" for text in column(batch, "text")]
            preds, scores = [], []
            for part in slices(texts):
                n = len(texts[part])
                own = bundle(texts[part], np.arange(n), n)
                length = np.linalg.norm(own, axis=1)
                cosines = own @ unit.T / np.where(length > 0, length, 1)[:, None] if names else np.zeros((n, 1))
                best = cosines.argmax(axis=1)
                known = (length > 0) & bool(names)
                preds += [names[b] if k else UNKNOWN for b, k in zip(best, known)]
                scores += np.where(known, cosines.max(axis=1).clip(0, 1), 0).astype(float).tolist()
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(preds, pa.string()), pa.array(scores, pa.float64())],
                ["doc_id", "held_out", "lang_pred", "score"],
            )

    return docs.select("doc_id", "held_out", "text").mapInArrow(
        predict, "doc_id bigint, held_out boolean, lang_pred string, score double"
    )


def fold(doc_id: Column, folds: int) -> Column:
    """A document's fold, from the checksum of its id as text; a null id has fold 0."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds, F.lit(0))


def language_predictions(docs: DataFrame, folds: int = 3, held_out_fold: int = 1) -> DataFrame:
    """Learn from the labelled documents outside one fold and predict every document."""
    marked = docs.select("doc_id", "text", "lang", (fold(F.col("doc_id"), folds) == held_out_fold).alias("held_out"))
    return identify(marked, *learn_profiles(marked.filter(~F.col("held_out"))))
