"""Daily arrivals: bookings per day over a gap-preserving calendar.

The series is tiny (one row per calendar day) however many bookings there
are: the booking scan is reduced by a partial aggregate before its only
shuffle, and everything after works on day rows.  Gap days stay NULL,
because a day without rows may mean no arrivals or no collected data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Default cut-off: the first day of regular collection.
REGULAR_COLLECTION_START = "2016-08-01"
# The published wall clock is Pacific; day labels are moved back this much.
DAY_SHIFT_HOURS = 8


def daily_counts(booking: DataFrame, tz: str | None = None) -> DataFrame:
    """Bookings per calendar date of ``orig_booking_date`` (UTC dates).

    ``tz`` gives true local days instead (use it with a zero shift in
    :func:`arrivals_since`).  NULL booking times form one NULL-date row.
    """
    ts = F.col("orig_booking_date")
    if tz is not None:
        ts = F.from_utc_timestamp(ts, tz)
    return booking.groupBy(F.to_date(ts).alias("booking_date")).agg(F.count(F.lit(1)).alias("n"))


def daily_arrivals(booking: DataFrame) -> DataFrame:
    """Every date from the first to the last booking day, n NULL on gaps."""
    counts = daily_counts(booking).where(F.col("booking_date").isNotNull())
    bounds = counts.agg(F.min("booking_date").alias("lo"), F.max("booking_date").alias("hi"))
    calendar = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi")).alias("booking_date")
    )
    # Both sides are one row per day; the span, not the data, bounds them.
    return calendar.join(counts, "booking_date", "left").select(
        "booking_date", F.col("n").cast("bigint").alias("n")
    )


def arrivals_since(
    daily: DataFrame,
    start: str | dt.date = REGULAR_COLLECTION_START,
    shift_hours: int = DAY_SHIFT_HOURS,
) -> DataFrame:
    """Relabel each day by ``shift_hours`` back and keep days from ``start``.

    The cut-off applies after the calendar is built, so leading gaps of the
    kept period survive.
    """
    shifted = F.to_date(
        F.col("booking_date").cast("timestamp") - F.make_dt_interval(F.lit(0), F.lit(shift_hours))
    )
    start_date = F.lit(str(start)).cast("date")
    return (
        daily.select(shifted.alias("booking_date"), F.col("n").alias("counts"))
        .where(F.col("booking_date") >= start_date)
    )


def arrival_distribution(arrivals: DataFrame) -> DataFrame:
    """Number of days per daily count; gap days are left out."""
    return (
        arrivals.where(F.col("counts").isNotNull())
        .groupBy("counts")
        .agg(F.count(F.lit(1)).alias("n_days"))
    )


def arrival_spread(arrivals: DataFrame) -> DataFrame:
    """Exact median of the daily counts and mean absolute deviation from it.

    The median must be known before deviations are averaged.  It is a global
    aggregate, exactly one row, so it is attached with a broadcast equi-join
    on a constant key and the day rows are reduced again.  Both values are
    NULL when no day has a count.
    """
    known = arrivals.where(F.col("counts").isNotNull()).select("counts")
    med = known.agg(F.median("counts").alias("median")).withColumn("_k", F.lit(1))
    dev = (
        known.withColumn("_k", F.lit(1))
        .join(F.broadcast(med), "_k")
        .agg(F.avg(F.abs(F.col("counts") - F.col("median"))).alias("spread"))
        .withColumn("_k", F.lit(1))
    )
    return med.join(F.broadcast(dev), "_k").select(
        F.col("median").cast("double").alias("median"),
        F.col("spread").cast("double").alias("spread"),
    )


def arrivals_by_weekday(arrivals: DataFrame) -> DataFrame:
    """Total arrivals per weekday, Monday = 0; gap days add 0."""
    return arrivals.groupBy(F.weekday("booking_date").alias("dow")).agg(
        F.coalesce(F.sum("counts"), F.lit(0)).cast("bigint").alias("total")
    )


# DuckDB statements stating the same results over the stored `booking` table.
DAILY_COUNTS_SQL = """
SELECT CAST(orig_booking_date AT TIME ZONE 'UTC' AS DATE) AS booking_date, COUNT(*) AS n
FROM booking GROUP BY 1
"""

DAILY_ARRIVALS_SQL = """
WITH counts AS (
  SELECT CAST(orig_booking_date AT TIME ZONE 'UTC' AS DATE) AS booking_date, COUNT(*) AS n
  FROM booking WHERE orig_booking_date IS NOT NULL GROUP BY 1
), cal AS (
  SELECT CAST(UNNEST(generate_series(MIN(booking_date), MAX(booking_date), INTERVAL 1 DAY)) AS DATE) AS booking_date
  FROM counts HAVING COUNT(*) > 0
)
SELECT cal.booking_date, counts.n FROM cal LEFT JOIN counts USING (booking_date)
"""

ARRIVALS_SINCE_SQL = f"""
WITH daily AS ({DAILY_ARRIVALS_SQL})
SELECT CAST(CAST(booking_date AS TIMESTAMP) - INTERVAL 8 HOUR AS DATE) AS booking_date, n AS counts
FROM daily
WHERE CAST(CAST(booking_date AS TIMESTAMP) - INTERVAL 8 HOUR AS DATE) >= DATE '2016-08-01'
"""

ARRIVAL_DISTRIBUTION_SQL = f"""
WITH a AS ({ARRIVALS_SINCE_SQL})
SELECT counts, COUNT(*) AS n_days FROM a WHERE counts IS NOT NULL GROUP BY counts
"""

ARRIVAL_SPREAD_SQL = f"""
WITH a AS ({ARRIVALS_SINCE_SQL}), m AS (
  SELECT CAST(median(counts) AS DOUBLE) AS median FROM a WHERE counts IS NOT NULL
)
SELECT m.median, (SELECT AVG(ABS(counts - m.median)) FROM a WHERE counts IS NOT NULL) AS spread FROM m
"""

ARRIVALS_BY_WEEKDAY_SQL = f"""
WITH a AS ({ARRIVALS_SINCE_SQL})
SELECT CAST((dayofweek(booking_date) + 6) % 7 AS INTEGER) AS dow,
       CAST(COALESCE(SUM(counts), 0) AS BIGINT) AS total
FROM a GROUP BY 1
"""
