"""Fixed schemas of the stored tables and landed inputs, and their reader.

Reading with an explicit schema skips inference, keeps column pruning and
filter push-down at the Parquet scan, and makes a drifted file fail loudly
instead of silently changing types downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CHARGE = T.StructType(
    [
        T.StructField("charge", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("level", T.StringType()),
        T.StructField("bail", T.IntegerType()),
        T.StructField("charge_authority", T.StringType()),
    ]
)
RECORDED = T.ArrayType(CHARGE)

BOOKING = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("jail_id", T.StringType()),
        T.StructField("orig_booking_date", T.TimestampType()),
        T.StructField("latest_charge_date", T.TimestampType()),
    ]
)

ARRESTS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("booking_id", T.LongType()),
        T.StructField("arrest_date", T.TimestampType()),
        T.StructField("agency", T.StringType()),
        T.StructField("location", T.StringType()),
    ]
)

INMATES = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("booking_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("dob", T.DateType()),
        T.StructField("eye_color", T.StringType()),
        T.StructField("hair_color", T.StringType()),
        T.StructField("height", T.IntegerType()),
        T.StructField("weight", T.IntegerType()),
        T.StructField("race", T.StringType()),
        T.StructField("sex", T.StringType()),
        T.StructField("occupation", T.StringType()),
    ]
)

CHARGES = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("booking_id", T.LongType()),
        T.StructField("recorded", RECORDED),
    ]
)

RAW_ENTRIES = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("entry_pos", T.IntegerType()),
        T.StructField("search_type", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("fields", T.MapType(T.StringType(), T.StringType())),
        T.StructField("charges", T.ArrayType(T.MapType(T.StringType(), T.StringType()))),
    ]
)

RESULT_PAGES = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("search_type", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("html", T.StringType()),
    ]
)

# Which landed entry the stored rows of a jail id come from.
KEYS = T.StructType(
    [
        T.StructField("jail_id", T.StringType()),
        T.StructField("booking_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("page_id", T.LongType()),
        T.StructField("entry_pos", T.IntegerType()),
    ]
)

SCHEMAS = {
    "booking": BOOKING,
    "arrests": ARRESTS,
    "inmates": INMATES,
    "charges": CHARGES,
    "raw_entries": RAW_ENTRIES,
    "result_pages": RESULT_PAGES,
}

STORED = ("booking", "arrests", "inmates", "charges")


def table_path(location: str, name: str) -> str:
    return f"{location.rstrip('/')}/{name}.parquet"


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a table is a folder of files rather than one file."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.exists(hadoop_path) and files.getFileStatus(hadoop_path).isDirectory()


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Load one stored table or landed input by name with its fixed schema."""
    if name not in SCHEMAS:
        raise ValueError(f"unknown table {name!r}; expected one of {sorted(SCHEMAS)}")
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(location, name))


def read_tables(spark: SparkSession, location: str, names=STORED) -> dict[str, DataFrame]:
    return {name: read_table(spark, location, name) for name in names}


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan over every core before heavy per-row work.

    A small input stored as one Parquet row group is read by one task; a
    round-robin repartition then lets typing, page parsing or stemming use
    all cores.  Large inputs already split into at least that many
    partitions and pass through unchanged, without a shuffle.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)
