"""Keyed upserts of typed entries into the four stored tables.

Semantics: entries apply in (fetched_at, page_id, entry_pos) order and the
last entry per jail_id replaces the whole stored row of every table, NULLs
included; the charge array is replaced, never merged.  Rows not named by
any applied entry stay as stored.

Plan shape: the "last entry per jail_id" is one ``max_by`` aggregate, which
Spark computes partially on the map side, so a booking listed in every
fetch (a hot key) is reduced to one row per task before its shuffle.
New booking ids are numbered per hash bucket with bucket offsets, so no
single task ever orders all new keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from custodia.functions.coerce import TYPED_COLUMNS

VERSION = ("fetched_at", "page_id", "entry_pos")
# Hash buckets for numbering new ids: each bucket's keys are ranked by one
# task, so the count bounds that task's share of a large first load.
ID_BUCKETS = 1024
BOOKING_COLS = ("orig_booking_date", "latest_charge_date")
ARREST_COLS = ("arrest_date", "agency", "location")
INMATE_COLS = ("name", "dob", "eye_color", "hair_color", "height", "weight", "race", "sex", "occupation")


def accepted_pages(typed: DataFrame) -> DataFrame:
    """Per page_id batch: whether every entry is valid, and entry counts."""
    return typed.groupBy("page_id").agg(
        F.bool_and("valid").alias("accepted"),
        F.count_distinct("entry_pos").alias("entries"),
        F.count_distinct(F.when(~F.col("valid"), F.col("entry_pos"))).alias("invalid_entries"),
        F.min("fetched_at").alias("fetched_at"),
    )


def gate_pages(typed: DataFrame) -> DataFrame:
    """Entries of pages whose every entry is valid (all-or-nothing batches)."""
    page_ok = F.min(F.col("valid").cast("int")).over(Window.partitionBy("page_id")) == 1
    return typed.withColumn("_page_ok", page_ok).where("_page_ok").drop("_page_ok")


def latest_entries(applied: DataFrame) -> DataFrame:
    """The last applied entry per jail_id, with its version."""
    version = F.struct(*[F.col(c) for c in VERSION])
    payload = F.struct(*[F.col(c) for c in (*VERSION, *TYPED_COLUMNS, "recorded") if c != "jail_id"])
    return (
        applied.groupBy("jail_id")
        .agg(F.max_by(payload, version).alias("e"))
        .select("jail_id", "e.*")
    )


def newer_than(latest: DataFrame, known: DataFrame) -> DataFrame:
    """Latest entries that are newer than the entry the store's rows come from."""
    stored = known.where("fetched_at IS NOT NULL").select("jail_id", F.struct(*VERSION).alias("_stored"))
    return (
        latest.join(stored, "jail_id", "left")
        .where(F.col("_stored").isNull() | (F.struct(*VERSION) > F.col("_stored")))
        .drop("_stored")
    )


def dense_numbers(keys: DataFrame, key: str, buckets: int) -> DataFrame:
    """Number distinct ``key`` values 1..n, deterministically.

    Keys are hashed into ``buckets``; bucket sizes (a ``buckets``-row table)
    give each bucket an offset, and keys are ranked inside their bucket.
    The numbering depends only on the key set, not on partitioning.
    """
    hashed = keys.select(key).withColumn("_b", F.pmod(F.xxhash64(key), F.lit(buckets)))
    sizes = hashed.groupBy("_b").agg(F.count(F.lit(1)).alias("_n"))
    # The offsets table has at most ``buckets`` rows, so this ordered window
    # and the broadcast below are bounded by the bucket count, not the data.
    offsets = sizes.select(
        "_b", (F.sum("_n").over(Window.orderBy("_b")) - F.col("_n")).alias("_off")
    )
    ranked = hashed.withColumn("_r", F.row_number().over(Window.partitionBy("_b").orderBy(key)))
    return ranked.join(F.broadcast(offsets), "_b").select(
        key, (F.col("_off") + F.col("_r")).cast("bigint").alias("number")
    )


def assign_booking_ids(
    keys: DataFrame, booking: DataFrame, buckets: int = ID_BUCKETS, top_id: int | None = None
) -> DataFrame:
    """(jail_id, booking_id, is_new) for every distinct jail_id of ``keys``.

    A stored jail_id keeps its id (the smallest one, should the store hold
    it twice); new ones are numbered above ``top_id``, by default the largest
    id of ``booking``.
    """
    known = booking.where(F.col("jail_id").isNotNull()).groupBy("jail_id").agg(F.min("id").alias("booking_id"))
    distinct = keys.select("jail_id").where(F.col("jail_id").isNotNull()).distinct()
    matched = distinct.join(known, "jail_id", "left")
    fresh = dense_numbers(matched.where(F.col("booking_id").isNull()), "jail_id", buckets)
    if top_id is None:
        top = booking.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_top")).withColumn("_k", F.lit(1))
        fresh = fresh.withColumn("_k", F.lit(1)).join(F.broadcast(top), "_k")
    else:
        fresh = fresh.withColumn("_top", F.lit(top_id))
    fresh_ids = fresh.select("jail_id", (F.col("_top") + F.col("number")).alias("booking_id"), F.lit(True).alias("is_new"))
    old_ids = matched.where(F.col("booking_id").isNotNull()).select(
        "jail_id", "booking_id", F.lit(False).alias("is_new")
    )
    return old_ids.unionByName(fresh_ids)


def changed_rows(batch: DataFrame) -> dict[str, DataFrame]:
    """The rows of each table that ``batch`` (latest entries with ids) inserts or replaces."""
    own_id = F.col("booking_id").alias("id")
    return {
        "booking": batch.select(own_id, "jail_id", *BOOKING_COLS),
        "arrests": batch.select(own_id, "booking_id", *ARREST_COLS),
        "inmates": batch.select(own_id, "booking_id", *INMATE_COLS),
        "charges": batch.select(own_id, "booking_id", "recorded"),
    }


def upsert(stored: DataFrame, batch: DataFrame, name: str) -> DataFrame:
    """Table ``name`` after ``batch``: rows whose key it does not name, and its own."""
    rows, key = changed_rows(batch)[name], "jail_id" if name == "booking" else "booking_id"
    kept = stored.join(rows.select(key), key, "left_anti")
    return kept.unionByName(rows.select(*stored.columns))


def apply_batch(tables: dict[str, DataFrame], batch: DataFrame) -> dict[str, DataFrame]:
    """The four tables after applying ``batch`` (latest entries with ids)."""
    return {name: upsert(tables[name], batch, name) for name in ("booking", "arrests", "inmates", "charges")}


STORE_ROW_COLUMNS = (
    "jail_id", "booking_id", *BOOKING_COLS, *ARREST_COLS, *INMATE_COLS, "recorded",
)


def store_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """One wide row per stored booking: dates, arrest, person and charges."""
    b = tables["booking"].select(F.col("id").alias("booking_id"), "jail_id", *BOOKING_COLS)
    a = tables["arrests"].select("booking_id", *ARREST_COLS)
    i = tables["inmates"].select("booking_id", *INMATE_COLS)
    c = tables["charges"].select("booking_id", "recorded")
    return (
        b.join(a, "booking_id", "left").join(i, "booking_id", "left").join(c, "booking_id", "left")
        .select(*STORE_ROW_COLUMNS)
    )


def with_jail_id(child: DataFrame, booking: DataFrame) -> DataFrame:
    """A child table with its booking's jail_id in front (orphans get NULL)."""
    ids = booking.select(F.col("id").alias("booking_id"), "jail_id")
    return child.join(ids, "booking_id", "left")
