"""Exact token totals for every context limit from one histogram of lengths."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from custodia.llm.batches import column
from custodia.session import prepare


def encoded_lengths(docs: DataFrame, model: bytes) -> DataFrame:
    """Number of tokens of every whole text: doc_id, n_tokens; 0 for null."""
    sent = prepare(docs.sparkSession).sparkContext.broadcast(model)

    def run(batches):
        own = SentencePieceProcessor(model_proto=sent.value)
        for batch in batches:
            counts = [len(own.encode(text or "")) for text in column(batch, "text")]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64())], ["doc_id", "n_tokens"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, n_tokens bigint")


def length_histogram(lengths: DataFrame) -> DataFrame:
    """One row per distinct length, with what holds for a context limit of that length.

    ``docs`` and ``tokens`` belong to texts of exactly ``n_tokens``.
    ``docs_over`` and ``tokens_over`` are sums over longer texts.  With each
    text truncated to ``n_tokens``, ``truncated_total`` tokens are left of
    ``total``.  ``quantile`` is the share of texts that are no longer.  For a
    limit between two rows, add ``docs_over`` of the lower row for each token
    above it.  An empty table has no rows.

    Only distinct lengths reach the one task that sums them, and there are at
    most as many as the longest text has tokens.
    """
    longer = Window.orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    return (
        lengths.groupBy("n_tokens")
        .agg(F.count("*").alias("docs"))
        .withColumn("tokens", F.col("n_tokens") * F.col("docs"))
        .withColumn("docs_over", F.coalesce(F.sum("docs").over(longer), F.lit(0)))
        .withColumn("tokens_over", F.coalesce(F.sum("tokens").over(longer), F.lit(0)))
        .withColumn("total", F.sum("tokens").over(everything))
        .withColumn("truncated_total", F.expr("total - tokens_over + docs_over * n_tokens"))
        .withColumn("quantile", 1 - F.col("docs_over") / F.sum("docs").over(everything))
    )
