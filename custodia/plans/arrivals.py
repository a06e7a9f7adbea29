"""Daily-arrivals jobs over a table location."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from custodia.operators import arrivals as ops
from custodia.session import prepare, work_location
from custodia.sources.tables import read_table


def _booking(spark: SparkSession, location: str) -> DataFrame:
    return read_table(prepare(spark), location, "booking").select("orig_booking_date")


def daily_counts(spark: SparkSession, location: str) -> DataFrame:
    """Bookings per UTC calendar date, NULL dates as one row."""
    return ops.daily_counts(_booking(spark, location))


def daily_arrivals(spark: SparkSession, location: str) -> DataFrame:
    """Bookings per day over the full calendar, gaps NULL."""
    return ops.daily_arrivals(_booking(spark, location))


def arrivals_since(
    spark: SparkSession, location: str, start=ops.REGULAR_COLLECTION_START, shift_hours: int = ops.DAY_SHIFT_HOURS
) -> DataFrame:
    """The series relabelled by ``shift_hours``, from ``start`` on."""
    return ops.arrivals_since(ops.daily_arrivals(_booking(spark, location)), start, shift_hours)


def arrival_distribution(spark: SparkSession, location: str) -> DataFrame:
    """Number of days per daily arrival count."""
    return ops.arrival_distribution(arrivals_since(spark, location))


def arrival_spread(spark: SparkSession, location: str) -> DataFrame:
    """Median daily arrivals and the mean absolute deviation from it."""
    return ops.arrival_spread(arrivals_since(spark, location))


def arrivals_by_weekday(spark: SparkSession, location: str) -> DataFrame:
    """Total arrivals per weekday, Monday = 0."""
    return ops.arrivals_by_weekday(arrivals_since(spark, location))


def arrivals_report(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Whole daily-arrivals job.

    Builds the relabelled series once, writes it, then writes its
    distribution, median/spread and weekday totals next to it.  The summaries
    read the written series, so the booking scan runs once.  Returns the
    written series.
    """
    spark = prepare(spark)
    output = output or work_location(spark, "arrivals_report")
    series = arrivals_since(spark, location)
    series.write.mode("errorifexists").parquet(f"{output}/series")
    written = spark.read.parquet(f"{output}/series")
    ops.arrival_distribution(written).write.parquet(f"{output}/distribution")
    ops.arrival_spread(written).write.parquet(f"{output}/spread")
    ops.arrivals_by_weekday(written).write.parquet(f"{output}/weekday")
    return written
