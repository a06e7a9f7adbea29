"""Changes between consecutive listings of the same booking, and its versions.

A booking is listed once per fetch while it is in custody, so one booking
can hold a large share of all listings.  A window over each booking's
listings would give that booking's whole history to one task.  Instead,
listings are ranked within (jail_id, fetch day) — groups no bigger than
one day of fetches — and offset by the listings of the booking's earlier
days (a table of one row per booking and day).  Consecutive listings are
then paired by an equi-join on (jail_id, rank), which spreads a long
history over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from custodia.functions.coerce import TYPED_COLUMNS
from custodia.operators.upsert import VERSION

# What a listing says of a booking.
LISTED = tuple(name for name in (*TYPED_COLUMNS, "recorded") if name != "jail_id")


def ranked_listings(typed: DataFrame) -> DataFrame:
    """Listings with ``listing``: 1, 2, ... per jail_id in version order."""
    with_day = typed.where(F.col("jail_id").isNotNull()).withColumn("_day", F.to_date("fetched_at"))
    per_day = with_day.groupBy("jail_id", "_day").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("jail_id").orderBy("_day")
    offsets = per_day.select("jail_id", "_day", (F.sum("_n").over(earlier) - F.col("_n")).alias("_off"))
    in_day = F.row_number().over(Window.partitionBy("jail_id", "_day").orderBy(*VERSION))
    return (
        with_day.withColumn("_r", in_day)
        .join(offsets, ["jail_id", "_day"])
        .withColumn("listing", F.col("_off") + F.col("_r"))
        .drop("_day", "_r", "_off")
    )


def _sorted(charges):
    """Charges in the order of their JSON text (NULL fields written out)."""
    keyed = F.transform(
        charges, lambda c: F.struct(F.to_json(c, {"ignoreNullFields": "false"}).alias("k"), c.alias("v"))
    )
    return F.transform(F.array_sort(keyed), lambda kv: kv["v"])


def _numbered(charges):
    """Each charge with how often it has occurred so far, so that repeats differ."""
    seen = lambda c, i: F.size(F.filter(F.slice(charges, 1, i + 1), lambda other: other.eqNullSafe(c)))
    return F.transform(charges, lambda c, i: F.struct(c.alias("charge"), seen(c, i).alias("nth")))


def _more(charges, than):
    """Charges that occur more often in the first list, once for each time."""
    return F.transform(F.array_except(_numbered(F.col(charges)), _numbered(F.col(than))), lambda c: c["charge"])


def charge_changes(typed: DataFrame) -> DataFrame:
    """Charges added and removed from one valid listing of a booking to the next.

    One row per listing after a booking's first whose charges differ from
    the previous listing's.  A charge listed twice and then once counts as
    removed once.  ``added`` and ``removed`` are in the order of their JSON
    text.
    """
    ranked = ranked_listings(typed.where("valid")).select("jail_id", "listing", *VERSION, "recorded")
    previous = ranked.select(
        "jail_id", (F.col("listing") + 1).alias("listing"), F.col("recorded").alias("_before")
    )
    paired = ranked.join(previous, ["jail_id", "listing"])
    added = _sorted(_more("recorded", "_before"))
    removed = _sorted(_more("_before", "recorded"))
    return (
        paired.select("jail_id", *VERSION, added.alias("added"), removed.alias("removed"))
        .where((F.size("added") > 0) | (F.size("removed") > 0))
    )


def booking_history(listings: DataFrame) -> DataFrame:
    """Every version of each booking that its listings showed, with its period of validity.

    A version is a longest run of successive listings that agree in every
    column.  Listings are compared within each day of fetches, and each day's
    first one with the last of the day before, so a task holds one day of a
    booking's listings, or one row for each of its days.
    """
    day, booking = ("jail_id", "day"), Window.partitionBy("jail_id").orderBy("day")
    in_day = Window.partitionBy(*day).orderBy(*VERSION)
    rows = listings.select(
        "jail_id", F.to_date("fetched_at").alias("day"), *VERSION, F.struct(*LISTED).alias("listed")
    )
    days = rows.groupBy(*day).agg(F.count(F.lit(1)).alias("n"), F.max_by("listed", F.struct(*VERSION)).alias("last"))
    days = days.select(
        *day,
        F.lag("last").over(booking).alias("day_before"),
        (F.sum("n").over(booking) - F.col("n")).alias("earlier"),
        F.sum("n").over(Window.partitionBy("jail_id")).alias("total"),
    )
    starts = (
        rows.withColumns({"nth": F.row_number().over(in_day), "before": F.lag("listed").over(in_day)})
        .join(days, list(day))
        .withColumn("before", F.when(F.col("nth") == 1, F.col("day_before")).otherwise(F.col("before")))
        .where(~F.col("listed").eqNullSafe(F.col("before")))
        .withColumn("start", F.struct((F.col("earlier") + F.col("nth")).alias("nth"), "fetched_at"))
        .select(*day, "start", "listed", "total")
    )
    in_day = Window.partitionBy(*day).orderBy("start.nth")
    later = starts.groupBy(*day).agg(F.count(F.lit(1)).alias("n"), F.min("start").alias("first"))
    later = later.select(
        *day, (F.sum("n").over(booking) - F.col("n")).alias("earlier"), F.lead("first").over(booking).alias("day_after")
    )
    return (
        starts.withColumns({"nth": F.row_number().over(in_day), "next": F.lead("start").over(in_day)})
        .join(later, list(day))
        .withColumn("next", F.coalesce("next", "day_after"))
        .select(
            "jail_id",
            (F.col("earlier") + F.col("nth")).cast("int").alias("version"),
            F.col("start.fetched_at").alias("valid_from"),
            F.col("next.fetched_at").alias("valid_to"),
            (F.coalesce("next.nth", F.col("total") + 1) - F.col("start.nth")).alias("n_listings"),
            "listed.*",
        )
    )


def _sorted_sql(charges: str) -> str:
    keyed = f"list_transform({charges}, lambda c: {{'k': CAST(to_json(c) AS VARCHAR), 'v': c}})"
    return f"list_transform(list_sort({keyed}), lambda kv: kv.v)"


def _more_sql(charges: str, than: str) -> str:
    same = "lambda y: y IS NOT DISTINCT FROM x"
    return (
        f"list_filter({charges}, lambda x, i: len(list_filter({charges}[1:i], {same})) > len(list_filter({than}, {same})))"
    )


def _changes_sql() -> str:
    from custodia.operators.entries import _TYPED_SQL

    order = "ORDER BY " + ", ".join(VERSION)
    return f"""
WITH t AS ({_TYPED_SQL}),
r AS (
  SELECT jail_id, fetched_at, page_id, entry_pos, recorded,
         lag(recorded) OVER (PARTITION BY jail_id {order}) AS before,
         row_number() OVER (PARTITION BY jail_id {order}) AS rn
  FROM t WHERE jail_id IS NOT NULL AND len(rules) = 0
), d AS (
  SELECT jail_id, fetched_at, page_id, entry_pos,
         {_sorted_sql(_more_sql("recorded", "before"))} AS added,
         {_sorted_sql(_more_sql("before", "recorded"))} AS removed
  FROM r WHERE rn > 1
)
SELECT * FROM d WHERE len(added) > 0 OR len(removed) > 0
"""


# DuckDB statement of the same changes over `raw_entries`.
CHARGE_CHANGES_SQL = _changes_sql()
