"""Prepares a text corpus for training: five stages from raw documents to token ids.

Each stage takes the rows that the one before it kept, as a table written to the
shared folder, so that a lost executor costs no earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custodia.llm.language import UNKNOWN, language_predictions
from custodia.llm.line_runs import deduplicate_lines
from custodia.llm.mixing import mix
from custodia.llm.sentencepieces import encode_documents, read_model
from custodia.llm.simhash import near_duplicates
from custodia.session import work_location


def numbered(docs: DataFrame) -> DataFrame:
    """Add ``_row``, which tells rows apart whose doc_id is null or repeated.

    The numbers are stored with the rows before anything reads them: numbered
    anew, rows would get others once the cluster has more or fewer cores.  This
    copy of all texts lasts as long as the job, so it is packed tightly.
    """
    path = work_location(docs.sparkSession, "rows")
    docs.withColumn("_row", F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(path)
    return docs.sparkSession.read.parquet(path)


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose text has a recognisable language; null and letterless texts go."""
    rows = numbered(docs)
    known = language_predictions(rows.withColumn("doc_id", F.col("_row"))).filter(F.col("lang_pred") != UNKNOWN)
    return rows.join(known.select(F.col("doc_id").alias("_row")), "_row", "left_semi").select(docs.columns)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete later copies of long line runs, and documents of which nothing is left."""
    left = deduplicate_lines(docs).filter("removed is null or trim(text) <> ''")
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates: that with the smallest id, or any if none has one."""
    rows = numbered(docs)
    groups = near_duplicates(rows.withColumn("doc_id", F.col("_row"))).select(F.col("doc_id").alias("_row"), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))["_row"]
    kept = rows.select("_row", "doc_id").join(groups, "_row").groupBy("component_id").agg(first.alias("_row"))
    return rows.join(kept, "_row", "left_semi").select(docs.columns)


def mixed_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take every document as often as the mix of sources asks for."""
    rows = numbered(docs)
    copies = mix(rows, row=F.col("_row")).filter("copies > 0").select(F.col("row").alias("_row"), F.col("copies").alias("_copies"))
    return rows.join(copies, "_row").withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts: doc_id, ids and the text that the ids decode to."""
    return encode_documents(docs, read_model())


STAGES = [
    ("language ID", known_language),
    ("line dedup", without_repeated_lines),
    ("SimHash near-dedup", one_of_each_group),
    ("source mixing", mixed_by_source),
    ("SentencePiece encoding", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    folder = work_location(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
