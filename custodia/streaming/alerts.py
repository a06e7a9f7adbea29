"""Alerts on bookings with violent charges, as result pages land.

Each micro-batch appends the alerts that its pages raise, or move to an earlier
fetch.  Readers take the earliest alert of each booking, so late or repeated
pages, other batches and a batch run twice after a restart give the same alerts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custodia.functions import rules
from custodia.operators.extract import landed_entries
from custodia.operators.upsert import VERSION, gate_pages
from custodia.plans.ingest import typed_landing
from custodia.session import prepare, work_location
from custodia.sources.tables import is_folder
from custodia.streaming.ingest import finish, process_pages, table_pages

ALERT = "jail_id string, page_id bigint, fetched_at timestamp, entry_pos int, name string, violent_charges array<string>"


def earliest(alerts: DataFrame) -> DataFrame:
    """The alert of each booking's first listing."""
    first = F.min_by(F.struct(*[c for c in alerts.columns if c != "jail_id"]), F.struct(*VERSION))
    return alerts.groupBy("jail_id").agg(first.alias("first")).select("jail_id", "first.*")


def violent_listings(typed: DataFrame) -> DataFrame:
    """Each booking that accepted pages list with a violent charge, as first listed so."""
    violent = F.filter("recorded", lambda charge: rules.violent(F.lower(charge["charge"]), F.lower(charge["description"])))
    listed = gate_pages(typed).select(
        "jail_id", "page_id", "fetched_at", "entry_pos", "name",
        F.transform(violent, lambda charge: charge["description"]).alias("violent_charges"),
    )
    return earliest(listed.where(F.size("violent_charges") > 0))


def read_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """One alert per booking raised so far."""
    raised = spark.read.schema(ALERT).parquet(folder) if is_folder(spark, folder) else spark.createDataFrame([], ALERT)
    return earliest(raised)


def raise_alerts(spark: SparkSession, pages: DataFrame, folder: str) -> None:
    """Append the alerts of ``pages`` that are new, or earlier than those raised."""
    found = violent_listings(typed_landing(landed_entries(pages)))
    raised = read_alerts(spark, folder).select("jail_id", F.struct(*VERSION).alias("raised"))
    earlier = F.col("raised").isNull() | (F.struct(*VERSION) < F.col("raised"))
    found.join(raised, "jail_id", "left").where(earlier).drop("raised").write.mode("append").parquet(folder)


def violent_booking_alerts(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Stream the landed ``result_pages`` of ``location`` and report violent bookings once.

    With the ``output`` of an earlier run, only pages landed since are processed.
    """
    spark = prepare(spark)
    output = output or work_location(spark, "alerts")
    folder = f"{output}/alerts"
    apply = lambda pages, batch_id: raise_alerts(spark, pages, folder)
    finish(process_pages(table_pages(spark, location), apply, f"{output}/checkpoint"))
    return read_alerts(spark, folder).select("jail_id", "page_id", "fetched_at", "name", "violent_charges")
