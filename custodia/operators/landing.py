"""Monitoring of the landing process: lag to first listing, late fetches.

Both read the landed raw entries.  Fetch ids grow in fetch order, so a
fetch whose id is larger than that of a fetch made after it landed late.
Finding those needs, for each fetch, the latest fetch time among smaller
ids: a running maximum in id order.  It is computed per id range (bucket)
and completed with the maxima of all earlier buckets (a table of at most
``buckets`` rows), so no single task orders every fetch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from custodia.functions import coerce as C

# Id ranges of the running maximum.
BUCKETS = 256


def fetch_lag(raw: DataFrame) -> DataFrame:
    """Per jail_id: its booking time and the first fetch that listed it.

    Only valid-looking listings count: the entry must carry a Jail Id.  The
    booking time is the one shown on that first listing.  ``lag_hours`` is
    NULL when that time is unreadable.
    """
    view = C.labels(F.col("fields"))
    listed = raw.select(
        C.lookup(view, "jail_id").alias("jail_id"),
        "fetched_at",
        F.struct("fetched_at", "page_id", "entry_pos").alias("place"),
        C.page_time(C.lookup(view, "orig_booking_date")).alias("orig_booking_date"),
    ).where(F.col("jail_id").isNotNull())
    first = listed.groupBy("jail_id").agg(
        F.min("fetched_at").alias("first_fetched_at"),
        # A struct keeps an unreadable (NULL) time of the first listing.
        F.min_by(F.struct("orig_booking_date"), "place")["orig_booking_date"].alias("orig_booking_date"),
    )
    lag = (F.col("first_fetched_at").cast("double") - F.col("orig_booking_date").cast("double")) / 3600.0
    return first.select("jail_id", "orig_booking_date", "first_fetched_at", lag.alias("lag_hours"))


def custody_spans(raw: DataFrame) -> DataFrame:
    """Per jail_id: first and last "everyone in custody" fetch listing it.

    The span between them is a lower bound of the time held.  One partially
    aggregated ``groupBy``, so a booking listed in every fetch is reduced
    map-side.
    """
    view = C.labels(F.col("fields"))
    listed = raw.where(F.col("search_type") == "current").select(
        C.lookup(view, "jail_id").alias("jail_id"), "fetched_at"
    ).where(F.col("jail_id").isNotNull())
    spans = listed.groupBy("jail_id").agg(
        F.min("fetched_at").alias("first_listed"),
        F.max("fetched_at").alias("last_listed"),
        F.count_distinct("fetched_at").alias("fetches"),
    )
    hours = (F.col("last_listed").cast("double") - F.col("first_listed").cast("double")) / 3600.0
    return spans.select("jail_id", "first_listed", "last_listed", "fetches", hours.alias("span_hours"))


def late_pages(raw: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """Fetches made before a fetch with a smaller id, with their delay.

    ``delay_hours``: how much later than this fetch the latest fetch with a
    smaller id was made.
    """
    pages = raw.groupBy("page_id").agg(F.min("fetched_at").alias("fetched_at"))
    span = pages.agg(F.min("page_id").alias("_lo"), F.max("page_id").alias("_hi")).withColumn("_k", F.lit(1))
    width = F.greatest(F.ceil((F.col("_hi") - F.col("_lo") + 1) / F.lit(buckets)), F.lit(1))
    bucketed = (
        pages.withColumn("_k", F.lit(1))
        .join(F.broadcast(span), "_k")
        .withColumn("_b", F.floor((F.col("page_id") - F.col("_lo")) / width))
        .select("page_id", "fetched_at", "_b")
    )
    # At most ``buckets`` rows: the latest fetch time of all earlier buckets.
    tops = bucketed.groupBy("_b").agg(F.max("fetched_at").alias("_top"))
    before = tops.select(
        "_b", F.max("_top").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)).alias("_earlier")
    )
    inside = F.max("fetched_at").over(
        Window.partitionBy("_b").orderBy("page_id").rowsBetween(Window.unboundedPreceding, -1)
    )
    seen = bucketed.withColumn("_inside", inside).join(F.broadcast(before), "_b")
    latest_before = F.greatest("_inside", "_earlier")
    delay = (latest_before.cast("double") - F.col("fetched_at").cast("double")) / 3600.0
    return seen.where(latest_before > F.col("fetched_at")).select(
        "page_id", "fetched_at", latest_before.alias("later_fetch_at"), delay.alias("delay_hours")
    )


def _lookup_sql(key: str) -> str:
    return (
        "list_last(list_transform(list_filter(map_entries(fields), "
        f"lambda e: replace(lower(e.key), ' ', '_') = '{key}'), lambda e: e.value))"
    )


FETCH_LAG_SQL = f"""
WITH listed AS (
  SELECT {_lookup_sql("jail_id")} AS jail_id, fetched_at, page_id, entry_pos,
         {_lookup_sql("orig_booking_date")} AS booking_text
  FROM raw_entries
), parsed AS (
  SELECT jail_id, fetched_at, {{'f': fetched_at, 'p': page_id, 'e': entry_pos}} AS place,
         timezone('America/Los_Angeles',
           try_strptime(regexp_replace(trim(booking_text), '\\s+', ' ', 'g'), '%m/%d/%Y %I:%M %p')) AS booking_time
  FROM listed WHERE jail_id IS NOT NULL
)
SELECT jail_id, first.t AT TIME ZONE 'UTC' AS orig_booking_date, first_fetched_at AT TIME ZONE 'UTC' AS first_fetched_at,
       (epoch(first_fetched_at) - epoch(first.t)) / 3600.0 AS lag_hours
FROM (
  SELECT jail_id, arg_min({{'t': booking_time}}, place) AS first,
         min(fetched_at) AS first_fetched_at
  FROM parsed GROUP BY jail_id
)
"""

LATE_PAGES_SQL = """
WITH pages AS (SELECT page_id, min(fetched_at) AS fetched_at FROM raw_entries GROUP BY page_id),
seen AS (
  SELECT page_id, fetched_at,
         max(fetched_at) OVER (ORDER BY page_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS later_fetch_at
  FROM pages
)
SELECT page_id, fetched_at AT TIME ZONE 'UTC' AS fetched_at, later_fetch_at AT TIME ZONE 'UTC' AS later_fetch_at,
       (epoch(later_fetch_at) - epoch(fetched_at)) / 3600.0 AS delay_hours
FROM seen WHERE later_fetch_at > fetched_at
"""

CUSTODY_SPANS_SQL = f"""
SELECT jail_id, min(fetched_at) AT TIME ZONE 'UTC' AS first_listed, max(fetched_at) AT TIME ZONE 'UTC' AS last_listed,
       COUNT(DISTINCT fetched_at) AS fetches,
       (epoch(max(fetched_at)) - epoch(min(fetched_at))) / 3600.0 AS span_hours
FROM (SELECT {_lookup_sql("jail_id")} AS jail_id, fetched_at FROM raw_entries WHERE search_type = 'current')
WHERE jail_id IS NOT NULL GROUP BY jail_id
"""
