"""A versioned store of the four tables with all-or-nothing batches.

Plain Parquet can neither replace single rows nor commit four tables together.
So every run adds one version folder, which holds only the rows it changed in
each table, and a ``_COMMITTED`` marker, written last.  Readers lay the
versions over each other, the newest row of a key on top, and never see a
version without its marker: a job that dies while writing changes nothing.

Beside the tables, a version holds ``keys``: the booking id of each of its jail
ids, and which landed entry its rows come from.  It is split into hash buckets,
so that a run looks up its own jail ids in their buckets only.

Small versions are merged into larger ones as they add up, much like the digits
of a counter: a store of n versions is read from about log2(n) folders, and a
row is rewritten about as often.  One job at a time may write to a store.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from custodia.sources.tables import KEYS, SCHEMAS, STORED, table_path

MARKER = "_COMMITTED"
# Keys per hash bucket, the least that a lookup reads for one jail id.
BUCKET_ROWS = 1_000_000
STATE = "rows bigint, top_id bigint, buckets int"


def _glob(spark: SparkSession, pattern: str) -> list[str]:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return [status.getPath().getParent().getName() for status in found or []]


def committed_versions(spark: SparkSession, location: str) -> list[str]:
    """Committed version folders under ``location``, in the order of their runs."""
    root = location.rstrip("/")
    return [f"{root}/{name}" for name in sorted(_glob(spark, f"{root}/v-*/{MARKER}"))]


def latest_version(spark: SparkSession, location: str) -> str | None:
    """The folder of the last run, with its reports."""
    versions = committed_versions(spark, location)
    return versions[-1] if versions else None


def _span(version: str) -> tuple[int, int]:
    """The first and the last run whose changes a version holds."""
    last, first = version.rsplit("/", 1)[1].split("-")[1:3]
    return int(first), int(last)


def live_versions(spark: SparkSession, location: str) -> list[str]:
    """The fewest versions that hold the whole store, newest first."""
    widest: dict[int, str] = {}
    for version in committed_versions(spark, location):
        first, last = _span(version)
        if last not in widest or first < _span(widest[last])[0]:
            widest[last] = version
    live, last = [], max(widest, default=0)
    while last in widest:
        live.append(widest[last])
        last = _span(widest[last])[0] - 1
    return live


def superseded_versions(spark: SparkSession, location: str) -> list[str]:
    """Versions that no new reader needs, as larger ones hold their rows.

    They can be removed once the jobs that still read them have ended; their
    reports go with them.
    """
    live = set(live_versions(spark, location))
    return [version for version in committed_versions(spark, location) if version not in live]


def _overlaid(spark: SparkSession, versions: list[str], name: str) -> DataFrame:
    """The newest row of each key among ``versions``, newest first, of one table or ``keys``."""
    if name == "keys":
        schema, key, paths = KEYS, "jail_id", [f"{v}/keys" for v in versions]
    else:
        schema, key = SCHEMAS[name], "jail_id" if name == "booking" else "booking_id"
        paths = [table_path(v, name) for v in versions]
    *newer, oldest = [spark.read.schema(schema).parquet(path) for path in paths]
    if not newer:
        return oldest
    changes = None
    for age, rows in enumerate(newer):
        rows = rows.select(key, F.struct(*schema.fieldNames()).alias("row"), F.lit(age).alias("age"))
        changes = rows if changes is None else changes.unionByName(rows)
    changes = changes.groupBy(key).agg(F.min_by("row", "age").alias("row")).select("row.*")
    return oldest.join(changes.select(key), key, "left_anti").select(*schema.fieldNames()).unionByName(changes)


def read_store(spark: SparkSession, location: str) -> dict[str, DataFrame]:
    """The four tables as the last committed run left them."""
    live = live_versions(spark, location)
    if not live:
        raise FileNotFoundError(f"no committed version under {location}")
    return {name: _overlaid(spark, live, name) for name in STORED}


def _states(spark: SparkSession, versions: list[str]) -> list:
    """One row per version, in the given order: its rows, largest booking id and buckets."""
    return [spark.read.schema(STATE).parquet(f"{version}/state").first() for version in versions]


def _bucket(buckets: int):
    return F.pmod(F.xxhash64("jail_id"), F.lit(buckets)).cast("int")


def stored_keys(spark: SparkSession, location: str, jail_ids: DataFrame) -> tuple[DataFrame, int]:
    """What the store knows of ``jail_ids``: their rows of ``keys``, and its largest booking id.

    Only the buckets that these jail ids fall into are read.
    """
    live = live_versions(spark, location)
    states = _states(spark, live)
    finest = max(state["buckets"] for state in states)
    # At most one row per bucket; counts are powers of two, so coarser buckets follow.
    touched = {row[0] for row in jail_ids.select(_bucket(finest)).distinct().collect()} if finest > 1 else {0}
    known = None
    for age, (version, state) in enumerate(zip(live, states)):
        wanted = sorted({bucket % state["buckets"] for bucket in touched})
        rows = (
            spark.read.schema(T.StructType([*KEYS, T.StructField("bucket", T.IntegerType())]))
            .parquet(f"{version}/keys")
            .where(F.col("bucket").isin(wanted))
            .withColumn("age", F.lit(age))
        )
        known = rows if known is None else known.unionByName(rows)
    known = known.join(jail_ids.select("jail_id"), "jail_id", "left_semi")
    newest = known.groupBy("jail_id").agg(F.min_by(F.struct(*KEYS.fieldNames()), "age").alias("row"))
    return newest.select("row.*"), max(state["top_id"] for state in states)


def write_store(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    location: str,
    extra: dict[str, DataFrame] | None = None,
    entries: DataFrame | None = None,
    changes: bool = False,
) -> str:
    """Write a new version and commit it; returns its folder.

    ``tables`` are the whole tables or, with ``changes``, the changed rows only.
    ``entries`` (jail_id, fetched_at, page_id, entry_pos) tells which landed
    entry their rows come from.  ``extra`` holds further outputs of the run
    (reports, quarantine), committed with it.  Versions are numbered one above
    the last committed one, so their order needs no clock.
    """
    newest = latest_version(spark, location)
    number = _span(newest)[1] + 1 if newest else 1
    return _write(spark, tables, entries, extra or {}, location, number if changes else 1, number)


def _write(spark, tables, entries, extra, location, first: int, last: int) -> str:
    version = f"{location.rstrip('/')}/v-{last:015d}-{first:015d}-{uuid.uuid4().hex[:8]}"
    for name, df in extra.items():
        df.write.parquet(f"{version}/{name}")
    for name in STORED:
        tables[name].select(*SCHEMAS[name].fieldNames()).write.parquet(table_path(version, name))
    booking = spark.read.schema(SCHEMAS["booking"]).parquet(table_path(version, "booking"))
    rows, top_id = booking.agg(F.count("id"), F.coalesce(F.max("id"), F.lit(0))).first()
    buckets = 1 << max(0, -(-rows // BUCKET_ROWS) - 1).bit_length()
    keys = booking.where("jail_id IS NOT NULL").groupBy("jail_id").agg(F.min("id").alias("booking_id"))
    if entries is None:
        entries = keys.where("false").select("jail_id", *[F.lit(None).alias(name) for name in KEYS.fieldNames()[2:]])
    keys = keys.join(entries, "jail_id", "left").select(*KEYS.fieldNames(), _bucket(buckets).alias("bucket"))
    keys.repartition(buckets, "bucket").write.partitionBy("bucket").parquet(f"{version}/keys")
    one_row = spark.range(0, 1, 1, 1)
    state = {"rows": F.lit(rows).cast("bigint"), "top_id": F.lit(top_id).cast("bigint"), "buckets": F.lit(buckets)}
    one_row.select(*[value.alias(name) for name, value in state.items()]).write.parquet(f"{version}/state")
    one_row.select(F.lit(version).alias("version")).write.text(f"{version}/{MARKER}")
    return version


def merge_small_versions(spark: SparkSession, location: str) -> str | None:
    """Merge the newest versions while the one before holds no more rows than they do.

    Returns the merged version's folder, if there was anything to merge.
    """
    live = live_versions(spark, location)
    count = rows = 0
    for version in live:
        own = _states(spark, [version])[0]["rows"]
        if count and own > rows:
            break
        count, rows = count + 1, rows + own
    if count < 2:
        return None
    merged = live[:count]
    tables = {name: _overlaid(spark, merged, name) for name in STORED}
    entries = _overlaid(spark, merged, "keys").drop("booking_id")
    return _write(spark, tables, entries, {}, location, _span(merged[-1])[0], _span(merged[0])[1])
