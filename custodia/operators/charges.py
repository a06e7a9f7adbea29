"""Flat views of the stored charge arrays and their rule labels.

A booking's charges are one array column, so flattening is a generator
over each row: no shuffle, and the nested fields a query does not use are
pruned at the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custodia.functions import rules

CHARGE_FIELDS = ("charge", "description", "level", "bail", "charge_authority")


def _exploded(charges: DataFrame) -> DataFrame:
    return charges.select("booking_id", F.posexplode("recorded").alias("charge_pos", "c"))


def charges_flat(charges: DataFrame) -> DataFrame:
    """One row per recorded charge, integer bail and lower-cased text."""
    return _exploded(charges).select(
        "booking_id",
        F.col("charge_pos").cast("int").alias("charge_pos"),
        F.col("c.bail").alias("bail"),
        F.lower("c.level").alias("level"),
        F.lower("c.charge").alias("charge"),
        F.lower("c.description").alias("description"),
        F.lower("c.charge_authority").alias("charge_authority"),
    )


def charge_records(charges: DataFrame) -> DataFrame:
    """One row per recorded charge with case kept and bail as text."""
    return _exploded(charges).select(
        "booking_id",
        F.col("charge_pos").cast("int").alias("charge_pos"),
        F.col("c.bail").cast("string").alias("bail"),
        F.col("c.level").alias("level"),
        F.col("c.description").alias("description"),
        F.col("c.charge_authority").alias("authority"),
    )


def charges_to_json(charges: DataFrame) -> DataFrame:
    """Each booking's array as JSON text, explicit nulls kept."""
    return charges.select(
        "booking_id",
        F.to_json("recorded", {"ignoreNullFields": "false"}).alias("recorded_json"),
    )


def label_charges(flat: DataFrame) -> DataFrame:
    """Add the drug and violent rule labels to flat charges."""
    return flat.withColumns(
        {
            "drug": rules.drug(F.col("charge"), F.col("description")),
            "violent": rules.violent(F.col("charge"), F.col("description")),
        }
    )


CHARGES_FLAT_SQL = """
SELECT booking_id, CAST(pos - 1 AS INTEGER) AS charge_pos, recorded[pos].bail AS bail,
       lower(recorded[pos].level) AS level, lower(recorded[pos].charge) AS charge,
       lower(recorded[pos].description) AS description,
       lower(recorded[pos].charge_authority) AS charge_authority
FROM charges, LATERAL (SELECT UNNEST(generate_series(1, len(recorded))) AS pos)
"""

CHARGE_RECORDS_SQL = """
SELECT booking_id, CAST(pos - 1 AS INTEGER) AS charge_pos, CAST(recorded[pos].bail AS VARCHAR) AS bail,
       recorded[pos].level AS level, recorded[pos].description AS description,
       recorded[pos].charge_authority AS authority
FROM charges, LATERAL (SELECT UNNEST(generate_series(1, len(recorded))) AS pos)
"""

LABEL_CHARGES_SQL = f"""
SELECT *, {rules.DRUG_SQL} AS drug, {rules.VIOLENT_SQL} AS violent
FROM ({CHARGES_FLAT_SQL})
"""

CHARGES_TO_JSON_SQL = "SELECT booking_id, CAST(to_json(recorded) AS VARCHAR) AS recorded_json FROM charges"
