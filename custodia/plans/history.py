"""Jobs over every landed listing of a booking, not only the last."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from custodia.functions import coerce as C
from custodia.operators import history, reconcile
from custodia.operators import upsert as ops
from custodia.operators.extract import extract_kv_tables, landed_entries
from custodia.plans.arrivals import daily_arrivals
from custodia.plans.ingest import SEARCH_TYPES, read_pages, typed_landing
from custodia.session import cut, prepare
from custodia.sources.tables import read_table, read_tables, spread

LANDED = ("page_id", "fetched_at", "entry_pos", "fields", "charges")


def typed_listings(spark: SparkSession, location: str, search_types=SEARCH_TYPES) -> DataFrame:
    """Typed entries of both landed tables, valid or not."""
    raw = spread(read_table(prepare(spark), location, "raw_entries").where(F.col("search_type").isin(*search_types)))
    pages = landed_entries(read_pages(spark, location, search_types))
    return typed_landing(raw.select(*LANDED, F.lit(None).cast("string").alias("error")).unionByName(pages))


def accepted_listings(spark: SparkSession, location: str) -> DataFrame:
    """Typed entries of all accepted pages; landed copies of a page count once."""
    return ops.gate_pages(typed_listings(spark, location)).dropDuplicates(["page_id", "entry_pos"])


def booking_history(spark: SparkSession, location: str) -> DataFrame:
    """Every version of each booking that the landed pages showed, with its period of validity."""
    return history.booking_history(cut(accepted_listings(spark, location)))


def reconcile_store(spark: SparkSession, location: str) -> DataFrame:
    """Stored values that differ from the last accepted listing of their booking.

    Only the last listing counts, so landed copies of a page need no sorting out before.
    """
    return reconcile.reconcile_store(read_tables(spark, location), ops.gate_pages(typed_listings(spark, location)))


def lost_bookings(spark: SparkSession, location: str) -> DataFrame:
    """Bookings that landed pages show, but only pages that ingest rejects.

    Pages that fail to extract as a whole still name bookings in their tables.
    """
    typed = typed_listings(spark, location)
    accepted = F.min("valid").over(Window.partitionBy("page_id"))
    columns = ("jail_id", "page_id", "fetched_at", "valid", "accepted")
    entries = cut(typed.withColumn("accepted", accepted).select(*columns, "error"))
    failed = entries.where("error IS NOT NULL").select("page_id", "fetched_at").distinct()
    pages = read_pages(spark, location).join(failed.select("page_id"), "page_id", "left_semi")
    named = extract_kv_tables(pages).join(failed, "page_id").select(
        C.lookup(C.labels(F.col("fields")), "jail_id").alias("jail_id"), "page_id", "fetched_at",
        F.lit(False).alias("valid"), F.lit(False).alias("accepted"),
    )
    listings = entries.where("error IS NULL").select(*columns).unionByName(named)
    return reconcile.lost_bookings(listings, read_table(spark, location, "booking"))


def arrival_coverage(spark: SparkSession, location: str) -> DataFrame:
    """Daily arrivals, telling days without bookings from days that no search covered."""
    rejected = typed_listings(spark, location, ["latest"]).where(~F.col("valid")).select("page_id").distinct()
    landed = [read_table(spark, location, name).where("search_type = 'latest'") for name in ("raw_entries", "result_pages")]
    fetches = landed[0].select("page_id", "fetched_at").unionByName(landed[1].select("page_id", "fetched_at"))
    return reconcile.arrival_coverage(daily_arrivals(spark, location), fetches.join(rejected, "page_id", "left_anti"))
