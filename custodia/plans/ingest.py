"""Ingest jobs: typed, validated entries upserted into the four tables.

Every distinct page_id is one batch.  By default a batch with any invalid
entry (or a page-level extraction error) changes nothing; the lenient mode
applies the valid entries of every page and sets the invalid ones aside in
a quarantine table.  Each run commits one version of the store (see
``custodia.sources.store``), so readers never see a half-applied run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custodia.operators import entries as entry_ops
from custodia.operators import extract as extract_ops
from custodia.operators import upsert as ops
from custodia.session import cut, prepare, work_location
from custodia.sources.store import latest_version, merge_small_versions, read_store, stored_keys, write_store
from custodia.sources.tables import read_table, read_tables, spread, table_path

ON_ERROR = ("fail", "quarantine")
# The two kinds of search whose result pages are landed.
SEARCH_TYPES = ("latest", "current")


def latest_applied(typed: DataFrame, on_error: str = "fail") -> DataFrame:
    """The last applied entry per jail_id.

    The result is checkpointed: the id assignment and all four tables read
    it, and cutting its lineage keeps a lost executor from re-running the
    whole extraction.
    """
    if on_error not in ON_ERROR:
        raise ValueError(f"on_error must be one of {ON_ERROR}, not {on_error!r}")
    return cut(ops.latest_entries(ops.gate_pages(typed) if on_error == "fail" else typed.where("valid")))


def with_ids(latest: DataFrame, booking: DataFrame, top_id: int | None = None) -> DataFrame:
    """Latest entries with their booking ids, checkpointed for the tables built from them."""
    return cut(latest.join(ops.assign_booking_ids(latest, booking, top_id=top_id), "jail_id"))


def quarantine_rows(typed: DataFrame) -> DataFrame:
    """Distinct invalid entries with the raw jail id and the rules broken."""
    return (
        typed.where(~F.col("valid"))
        .dropDuplicates(["page_id", "entry_pos"])
        .select(
            "page_id", "entry_pos", "jail_id", "fetched_at",
            F.array_sort(F.array_distinct("rules")).alias("rules"),
        )
    )


def page_summary(pages: DataFrame, on_error: str) -> DataFrame:
    """One row: pages accepted and rejected, entries applied and invalid."""
    if on_error == "fail":
        applied = F.when(F.col("accepted"), F.col("entries"))
    else:
        applied = F.col("entries") - F.col("invalid_entries")
    return pages.agg(
        F.count_if("accepted").alias("accepted_pages"),
        F.count_if(~F.col("accepted")).alias("rejected_pages"),
        F.coalesce(F.sum(applied), F.lit(0)).alias("applied_entries"),
        F.coalesce(F.sum("invalid_entries"), F.lit(0)).alias("invalid_entries"),
    )


def typed_landing(entries: DataFrame) -> DataFrame:
    """Typed entries; those of a page that failed to extract are invalid."""
    typed = entry_ops.typed_entries(entries)
    if "error" in entries.columns:
        typed = typed.withColumn("valid", F.col("valid") & F.col("error").isNull())
    return typed


def run_ingest(
    spark: SparkSession, entries: DataFrame, tables: dict[str, DataFrame], output: str, on_error: str = "fail"
) -> str:
    """Apply extracted entries to the store at ``output`` and commit a version.

    ``entries`` has page_id, entry_pos, fetched_at, fields, charges, and
    optionally an ``error`` column (page-level extraction errors, which
    reject the page).  A store without versions starts from ``tables``, which
    are written whole once; later runs write only the rows they change.  An
    entry applies when it is newer than the one its booking's rows come from,
    so pages that land late or twice change nothing.

    Returns the committed version folder, which also holds the per-page
    report (``pages``), a one-row ``summary`` (pages accepted and rejected,
    entries applied and invalid) and, in quarantine mode, ``quarantine``.
    """
    spark = prepare(spark)
    # Typing is the costly per-row step and three outputs read it (the
    # applied batch, the page report, the quarantine): type once.
    typed = cut(typed_landing(entries))
    pages = ops.accepted_pages(typed)
    extra = {"pages": pages, "summary": page_summary(pages, on_error)}
    if on_error == "quarantine":
        extra["quarantine"] = quarantine_rows(typed)
    latest = latest_applied(typed, on_error)
    if latest_version(spark, output) is None:
        batch = with_ids(latest, tables["booking"])
        return write_store(spark, ops.apply_batch(tables, batch), output, extra, batch.select("jail_id", *ops.VERSION))
    known, top_id = stored_keys(spark, output, latest)
    batch = with_ids(ops.newer_than(latest, known), known.withColumnRenamed("booking_id", "id"), top_id)
    version = write_store(
        spark, ops.changed_rows(batch), output, extra, batch.select("jail_id", *ops.VERSION), changes=True
    )
    merge_small_versions(spark, output)
    return version


def ingest_raw_entries(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Validate, type and upsert already-extracted entries, all-or-nothing per page."""
    spark = prepare(spark)
    output = output or work_location(spark, "store")
    raw = spread(read_table(spark, location, "raw_entries"))
    run_ingest(spark, raw, read_tables(spark, location), output)
    return ops.store_rows(read_store(spark, output))


def quarantine_invalid_entries(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Lenient ingest: apply valid entries of every page, quarantine the rest."""
    spark = prepare(spark)
    output = output or work_location(spark, "store")
    raw = spread(read_table(spark, location, "raw_entries"))
    version = run_ingest(spark, raw, read_tables(spark, location), output, on_error="quarantine")
    return spark.read.parquet(f"{version}/quarantine")


def read_pages(spark: SparkSession, location: str, search_types=SEARCH_TYPES) -> DataFrame:
    """Landed result pages of the given search kinds, with a fixed schema."""
    kinds = [search_types] if isinstance(search_types, str) else list(search_types)
    unknown = sorted(set(kinds) - set(SEARCH_TYPES))
    if unknown or not kinds:
        raise ValueError(f"search types must be among {SEARCH_TYPES}, got {kinds}")
    pages = read_table(prepare(spark), location, "result_pages").where(F.col("search_type").isin(*kinds))
    return spread(pages)


def ingest_result_pages(
    spark: SparkSession, location: str, output: str | None = None, search_types=SEARCH_TYPES
) -> DataFrame:
    """Extract, validate, type and upsert landed pages, all-or-nothing per page."""
    spark = prepare(spark)
    output = output or work_location(spark, "store")
    entries = extract_ops.landed_entries(read_pages(spark, location, search_types))
    run_ingest(spark, entries, read_tables(spark, location), output)
    return ops.store_rows(read_store(spark, output))


def extract_entries(spark: SparkSession, location: str) -> DataFrame:
    return extract_ops.extract_entries(read_pages(spark, location))


def extract_kv_tables(spark: SparkSession, location: str) -> DataFrame:
    return extract_ops.extract_kv_tables(read_pages(spark, location))


def extract_grid_tables(spark: SparkSession, location: str) -> DataFrame:
    return extract_ops.extract_grid_tables(read_pages(spark, location))


def coerce_entries(spark: SparkSession, location: str) -> DataFrame:
    # The de-duplication shuffle already spreads the typing over all cores.
    return entry_ops.coerce_entries(read_table(prepare(spark), location, "raw_entries"))


def validate_entries(spark: SparkSession, location: str) -> DataFrame:
    return entry_ops.validate_entries(read_table(prepare(spark), location, "raw_entries"))


def _single_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Run the batch for one table alone and write it; returns it with jail_id."""
    spark = prepare(spark)
    booking = read_table(spark, location, "booking")
    typed = entry_ops.typed_entries(spread(read_table(spark, location, "raw_entries")))
    batch = with_ids(latest_applied(typed), booking)
    path = table_path(work_location(spark, f"upsert_{name}"), name)
    ops.upsert(read_table(spark, location, name), batch, name).write.parquet(path)
    written = spark.read.parquet(path)
    return written if name == "booking" else ops.with_jail_id(written, ops.upsert(booking, batch, "booking"))


def upsert_booking(spark: SparkSession, location: str) -> DataFrame:
    """The booking table after all accepted batches."""
    return _single_table(spark, location, "booking").select("id", "jail_id", *ops.BOOKING_COLS)


def upsert_arrests(spark: SparkSession, location: str) -> DataFrame:
    """The arrests table after all accepted batches."""
    return _single_table(spark, location, "arrests").select("jail_id", "booking_id", *ops.ARREST_COLS)


def upsert_inmates(spark: SparkSession, location: str) -> DataFrame:
    """The inmates table after all accepted batches."""
    return _single_table(spark, location, "inmates").select("jail_id", "booking_id", *ops.INMATE_COLS)


def upsert_charges(spark: SparkSession, location: str) -> DataFrame:
    """The charges table after all accepted batches."""
    return _single_table(spark, location, "charges").select("jail_id", "booking_id", "recorded")


def assign_booking_ids(spark: SparkSession, location: str) -> DataFrame:
    """Booking ids of the jail_ids in accepted batches (known keep theirs)."""
    spark = prepare(spark)
    typed = entry_ops.typed_entries(spread(read_table(spark, location, "raw_entries")))
    booking = read_table(spark, location, "booking")
    return ops.assign_booking_ids(ops.gate_pages(typed), booking)
