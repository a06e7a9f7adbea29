"""The store held against the landed pages it was built from, and the days these pages cover."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from custodia.operators.upsert import ARREST_COLS, BOOKING_COLS, INMATE_COLS, latest_entries

# A search of the latest bookings shows those of so many hours before it.
SEARCH_HOURS = 48
DAY_MICROS = 24 * 3600 * 1_000_000
CHILDREN = {"arrests": ARREST_COLS, "inmates": INMATE_COLS, "charges": ("recorded",)}


def reconcile_store(tables: dict[str, DataFrame], listings: DataFrame) -> DataFrame:
    """Stored values that differ from the booking's last accepted listing.

    One row per jail_id and ``item``: a stored column, a table that lacks the
    booking, or ``booking`` if none has this jail id.  Times are compared to the
    minute, as pages show no seconds.  It is empty once every listing is applied.
    """

    def differs(name: str):
        listed, stored = F.col(f"listed.{name}"), F.col(f"{name}_stored")
        if name in (*BOOKING_COLS, "arrest_date"):
            listed, stored = F.date_trunc("minute", listed), F.date_trunc("minute", stored)
        return F.when(~listed.eqNullSafe(stored), F.lit(name))

    def stored(name: str, key: str, columns) -> DataFrame:
        renamed = [F.col(column).alias(f"{column}_stored") for column in columns]
        return tables[name].select(key, *renamed, F.lit(True).alias(f"has_{name}"))

    latest = latest_entries(listings)
    latest = latest.select("jail_id", "page_id", "fetched_at", F.struct(*[c for c in latest.columns if c != "jail_id"]).alias("listed"))
    booking = stored("booking", "jail_id", ("id", *BOOKING_COLS)).withColumnRenamed("id_stored", "booking_id")
    both = latest.join(booking, "jail_id", "left")
    items = [differs(name) for name in BOOKING_COLS]
    for name, columns in CHILDREN.items():
        both = both.join(stored(name, "booking_id", columns), "booking_id", "left")
        missing = F.col(f"has_{name}").isNull()
        items += [F.when(missing, F.lit(name)), *[F.when(~missing, differs(column)) for column in columns]]
    found = F.when(F.col("has_booking").isNull(), F.array(F.lit("booking"))).otherwise(F.array_compact(F.array(*items)))
    return both.select("jail_id", F.explode(found).alias("item"), "page_id", "fetched_at").distinct()


def lost_bookings(listings: DataFrame, booking: DataFrame) -> DataFrame:
    """Bookings that only rejected pages list, so that the store never got them.

    ``listings`` has jail_id, page_id, fetched_at, ``valid`` (the entry by
    itself) and ``accepted`` (its page).  ``recoverable`` bookings have a valid
    listing that only other entries of its page kept out.
    """
    seen = listings.where("jail_id <> ''").groupBy("jail_id").agg(
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
        F.count_distinct("page_id").alias("n_pages"),
        F.bool_or("valid").alias("recoverable"),
        F.bool_or("accepted").alias("accepted"),
    )
    return seen.where("NOT accepted").drop("accepted").join(booking.select("jail_id"), "jail_id", "left_anti")


def covered_hours(fetches: DataFrame, hours: int = SEARCH_HOURS) -> DataFrame:
    """Hours of each UTC day that lie within ``hours`` before some fetch: day, hours_covered.

    Fetches of one day are less than ``hours`` apart, so what they cover
    together is one span, and a day of fetches is reduced to one row at once.
    """
    at, length = F.unix_micros("fetched_at"), hours * 3600 * 1_000_000
    spans = fetches.groupBy(F.to_date("fetched_at")).agg((F.min(at) - length).alias("start"), F.max(at).alias("end"))
    first, last = F.floor(F.col("start") / DAY_MICROS), F.floor(F.col("end") / DAY_MICROS)
    cut = spans.select("start", "end", F.explode(F.sequence(first, last)).alias("day")).select(
        "day",
        F.greatest("start", F.col("day") * DAY_MICROS).alias("start"),
        F.least("end", (F.col("day") + 1) * DAY_MICROS).alias("end"),
    )
    reached = F.max("end").over(Window.partitionBy("day").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1))
    new = F.greatest(F.col("end") - F.greatest("start", reached), F.lit(0))
    return (
        cut.withColumn("new", new)
        .groupBy(F.date_from_unix_date(F.col("day").cast("int")).alias("booking_date"))
        .agg((F.sum("new") / (DAY_MICROS / 24)).alias("hours_covered"))
    )


def arrival_coverage(daily: DataFrame, fetches: DataFrame) -> DataFrame:
    """Daily arrivals, with the part of each day that ``fetches`` would have shown.

    A day without bookings has 0 arrivals if it is covered whole, else NULL.
    """
    hours = F.coalesce("hours_covered", F.lit(0.0))
    return daily.join(covered_hours(fetches), "booking_date", "left").select(
        "booking_date",
        F.coalesce("n", F.when(hours >= 24, F.lit(0))).cast("bigint").alias("n"),
        hours.alias("hours_covered"),
        (hours >= 24).alias("covered"),
    )
