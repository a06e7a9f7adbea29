"""Streaming ingest of landed result pages.

Pages arrive as Parquet files in a landing folder.  A file-source stream
with a fixed schema hands each micro-batch to ``foreachBatch``, which runs
the batch ingest against the store.  It reads only the key buckets that the
batch's bookings fall into and adds only the rows it changes, so a batch costs
in proportion to its pages.  The store knows which entry (fetched_at, page_id,
entry_pos) each row came from and an entry only applies when it is newer, so:

* a page that lands late loses to pages fetched after it,
* a replayed page, or a micro-batch re-run after a restart (the sink
  committed but the stream offset did not), changes nothing,
* the final store does not depend on arrival order or batch boundaries.

The stream's own checkpoint records which files were consumed, so a
stopped job resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from custodia.operators import extract as extract_ops
from custodia.operators import upsert as ops
from custodia.plans.ingest import SEARCH_TYPES, run_ingest
from custodia.session import prepare, work_location
from custodia.sources.store import latest_version, read_store
from custodia.sources.tables import RESULT_PAGES, is_folder, read_tables, table_path


def landed_pages(
    spark: SparkSession, landing: str, pattern: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """A stream of the result pages landed in a folder, with a fixed schema."""
    reader = spark.readStream.schema(RESULT_PAGES)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing).where(F.col("search_type").isin(*SEARCH_TYPES))


def table_pages(spark: SparkSession, location: str) -> DataFrame:
    """A stream of the ``result_pages`` table of a folder, which is one file or a folder of files."""
    path = table_path(location, "result_pages")
    if is_folder(spark, path):
        return landed_pages(spark, path)
    return landed_pages(spark, location, pattern=path.rsplit("/", 1)[1])


def process_pages(pages: DataFrame, apply, checkpoint: str) -> StreamingQuery:
    """Hand every micro-batch to ``apply``; stops when no file is left."""
    return pages.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def finish(query: StreamingQuery) -> None:
    """Wait until a stream has ended, and raise its error if it failed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _upsert(spark: SparkSession, initial: str, store: str):
    def apply(pages: DataFrame, batch_id: int) -> None:
        run_ingest(spark, extract_ops.landed_entries(pages), read_tables(spark, initial), store)

    return apply


def start_ingest_stream(
    spark: SparkSession,
    landing: str,
    initial: str,
    store: str,
    checkpoint: str,
    pattern: str | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Start the stream over ``landing``; it stops when no file is left.

    ``initial`` holds the four tables to start from when ``store`` has no
    committed version yet.  ``pattern`` restricts the landed file names.
    """
    pages = landed_pages(prepare(spark), landing, pattern, files_per_batch)
    return process_pages(pages, _upsert(spark, initial, store), checkpoint)


def ingest_stream(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Stream the landed ``result_pages`` of ``location`` into a new store.

    Returns one row per jail_id of the final store, like the batch ingest: the
    initial tables if no page has landed.
    """
    spark = prepare(spark)
    output = output or work_location(spark, "stream")
    store = f"{output}/store"
    finish(process_pages(table_pages(spark, location), _upsert(spark, location, store), f"{output}/checkpoint"))
    return ops.store_rows(read_store(spark, store) if latest_version(spark, store) else read_tables(spark, location))
