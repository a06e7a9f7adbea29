"""Secrets in texts: credential patterns, and values too hard to guess to be words."""

from __future__ import annotations

import hashlib
import re
import string
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custodia.llm.batches import column
from custodia.llm.guess_cost import COMMON, Dictionary, guess_cost
from custodia.session import cut, prepare

# Kind, pattern, the group that must be long enough, and its least length.
PATTERNS = (
    (
        "assign",
        re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A),
        2,
        8,
    ),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    ("hex", re.compile(r"[0-9a-f]{32,}"), 0, 32),
)
# Other places where a credential is given, and its value up to a quote or white space.
CONTEXT = re.compile(
    r"""(?i:passphrase|password|passwd|pwd|secret|token|api[ _-]?key|access[ _-]?key|private[ _-]?key|credentials?|authorization|bearer)"""
    r"""["']?[\x20\t]*(?:[:=]|=>)[\x20\t]*(?:(?i:bearer|basic)\x20+)?["']?([^\s"'<>]+)""",
    re.A,
)
HARD = 9.0
# A word is ordinary from this share of all words and this number of places, and has some letters.
SHARE = 1e-6
PLACES = 5
LETTERS = 3
ORDER = {kind: i for i, (kind, *_) in enumerate(PATTERNS)} | {"guess": len(PATTERNS)}


def _word_counts(batches):
    """Places of each word of letters; values in a credential's place are no words."""
    for batch in batches:
        counts: Counter[str] = Counter()
        for text in column(batch, "text"):
            counts.update(CONTEXT.sub(" ", text or "").lower().split())
        words: Counter[str] = Counter()
        for word, n in counts.items():
            bare = word.strip(string.punctuation)
            if len(bare) >= LETTERS and bare.isalpha():
                words[bare] += n
        yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(words.values(), pa.int64())], ["word", "n"])


def ordinary_words(docs: DataFrame, share: float = SHARE) -> list[str]:
    """Words that make up at least ``share`` of all words, at most ``1 / share``, most frequent first."""
    counts = docs.select("text").mapInArrow(_word_counts, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    counts = cut(counts.filter(F.col("n") >= PLACES))
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    table = counts.filter(F.col("n") >= share * total).toArrow()
    return table.sort_by([("n", "descending"), ("word", "ascending")]).column("word").to_pylist()


def find_secrets(text: str, hard: float = HARD, words=COMMON) -> tuple[list[tuple[str, int, int]], float]:
    """Spans (kind, start, end) by start, and the largest guess cost of a credential's value.

    ``guess`` spans are values in a credential's place that no pattern covers
    and that take ``10 ** hard`` guesses or more.
    """
    spans = [
        (kind, match.start(), match.end())
        for kind, pattern, group, least in PATTERNS
        for match in pattern.finditer(text)
        if len(match[group]) >= least
    ]
    covered = sorted((start, end) for _, start, end in spans)
    hardest = 0.0
    for match in CONTEXT.finditer(text):
        cost = guess_cost(match[1], words)
        hardest = max(hardest, cost)
        start, end = match.span(1)
        if cost >= hard and not any(s < end and start < e for s, e in covered):
            spans.append(("guess", start, end))
    return sorted(spans, key=lambda span: (span[1], ORDER[span[0]])), hardest


def as_text(spans) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def scan_secrets(docs: DataFrame, hard: float = HARD) -> DataFrame:
    """Scan every whole text; a null text counts as empty and has no spans.

    The words that are ordinary in these texts are easy to guess, besides those of frequent passwords.
    """
    spark = prepare(docs.sparkSession)
    words = spark.sparkContext.broadcast(Dictionary.of(COMMON, ordinary_words(docs)))

    def run(batches):
        for batch in batches:
            rows = []
            for doc_id, text in zip(column(batch, "doc_id"), column(batch, "text")):
                spans, hardest = find_secrets(text or "", hard, words.value)
                base = [span for span in spans if span[0] != "guess"]
                kinds = [span[0] for span in spans]
                digest = hashlib.sha256(as_text(base).encode()).hexdigest()
                rows.append((doc_id, *map(kinds.count, ORDER), digest, as_text(spans), hardest))
            names = [field.name for field in RESULT]
            yield pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in rows], RESULT)

    return docs.select("doc_id", "text").mapInArrow(
        run,
        "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, n_guess bigint, "
        "base_sha256 string, spans string, hardest_guess double",
    )


RESULT = pa.schema(
    [("doc_id", pa.int64())]
    + [(f"n_{kind}", pa.int64()) for kind in ORDER]
    + [("base_sha256", pa.string()), ("spans", pa.string()), ("hardest_guess", pa.float64())]
)
