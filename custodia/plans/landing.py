"""Landing-process monitoring jobs over a table location."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from custodia.operators import landing as ops
from custodia.session import cut, prepare
from custodia.sources.tables import read_table


def fetch_lag(spark: SparkSession, location: str) -> DataFrame:
    """Per booking: time from its booking to the first fetch listing it."""
    return ops.fetch_lag(read_table(prepare(spark), location, "raw_entries"))


def custody_spans(spark: SparkSession, location: str) -> DataFrame:
    """Per booking: first and last custody-wide fetch listing it."""
    return ops.custody_spans(read_table(prepare(spark), location, "raw_entries"))


def late_pages(spark: SparkSession, location: str) -> DataFrame:
    """Fetches that landed after fetches made later than them."""
    return ops.late_pages(read_table(prepare(spark), location, "raw_entries").select("page_id", "fetched_at"))


def charge_changes(spark: SparkSession, location: str) -> DataFrame:
    """Charges added and removed between consecutive listings of a booking.

    Typing is the costly step and several steps read its result: it is kept.
    """
    from custodia.operators.entries import distinct_entries, typed_entries
    from custodia.operators.history import charge_changes as changes
    from custodia.operators.upsert import VERSION

    raw = read_table(prepare(spark), location, "raw_entries")
    typed = typed_entries(distinct_entries(raw)).select("jail_id", *VERSION, "recorded", "valid")
    return changes(cut(typed))
