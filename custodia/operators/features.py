"""Per-booking feature table behind the clustering.

The charge roll-up is one ``groupBy(booking_id)`` with conditional counts
(partial + final aggregation, no pivot), joined once to the inmate
features.  Every booking_id is unique on both sides of that join.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custodia.functions import rules
from custodia.operators import profile
from custodia.operators.charges import LABEL_CHARGES_SQL, charges_flat, label_charges

# Charge level codes (lower-cased) and the names of their count columns.
LEVEL_NAMES = {"f": "felonies", "m": "misdemeanors", "i": "infractions", "x": "level_unknowns"}

# The eight clustering features, in their fixed order.
FEATURES = ("age", "drug", "felonies", "infractions", "male", "misdemeanors", "unemployed", "violent")
# The discrete ones, whose joint frequencies back a scatter matrix.
DISCRETE = ("drug", "felonies", "infractions", "male", "misdemeanors", "unemployed", "violent")


def charge_rollup(flagged: DataFrame) -> DataFrame:
    """Per booking: counts per level, charge count, bail total, any-flags.

    All four level columns are always present (0 when absent); an unknown
    or NULL level counts only in ``n_charges``.  ``total_bail`` is 0 when
    every bail is NULL.
    """
    level = F.lower("level")
    counts = [
        F.count_if(level == code).cast("bigint").alias(name) for code, name in LEVEL_NAMES.items()
    ]
    return flagged.groupBy("booking_id").agg(
        counts[0],
        counts[1],
        counts[2],
        counts[3],
        F.count(F.lit(1)).alias("n_charges"),
        F.coalesce(F.sum(F.col("bail").cast("bigint")), F.lit(0)).cast("bigint").alias("total_bail"),
        rules.any_true(F.col("drug")).alias("drug"),
        rules.any_true(F.col("violent")).alias("violent"),
    ).select(
        "booking_id", "felonies", "misdemeanors", "infractions", "level_unknowns",
        "n_charges", "total_bail", "drug", "violent",
    )


def booking_features(rollup: DataFrame, inmates: DataFrame) -> DataFrame:
    """Join the roll-up to the inmate features and add the two person flags."""
    people = inmates.drop("jail_id").withColumns(
        {
            "unemployed": rules.unemployed(F.col("occupation")),
            "male": rules.male(F.col("sex")),
        }
    )
    return rollup.join(people, "booking_id").select(
        "booking_id", "age", "race", "sex", "occupation", "unemployed", "male",
        "felonies", "misdemeanors", "infractions", "level_unknowns", "n_charges",
        "total_bail", "drug", "violent",
    )


def complete_feature_rows(features: DataFrame, cols=FEATURES) -> DataFrame:
    """The clustering features as doubles, for rows with none missing."""
    return features.dropna(subset=list(cols)).select(
        "booking_id", *[F.col(c).cast("double").alias(c) for c in cols]
    )


def feature_pair_counts(complete: DataFrame, cols=DISCRETE) -> DataFrame:
    """Joint value counts for every unordered pair of ``cols``.

    All pairs are unpivoted in one generator and counted by one aggregate,
    so the table is scanned once whatever the number of pairs.
    """
    pairs = [tuple(sorted(p)) for p in combinations(cols, 2)]
    structs = [
        F.struct(
            F.lit(a).alias("col_x"), F.lit(b).alias("col_y"),
            F.col(a).cast("double").alias("x"), F.col(b).cast("double").alias("y"),
        )
        for a, b in pairs
    ]
    return (
        complete.select(F.inline(F.array(*structs)))
        .groupBy("col_x", "col_y", "x", "y")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def rule_rollup(charges: DataFrame) -> DataFrame:
    """The roll-up fed by rule labels (the classifiers' training labels)."""
    return charge_rollup(label_charges(charges_flat(charges)))


def booking_features_from_tables(booking, arrests, inmates, charges) -> DataFrame:
    return booking_features(rule_rollup(charges), profile.inmate_features(booking, arrests, inmates))


CHARGE_ROLLUP_SQL = f"""
SELECT booking_id,
  CAST(COUNT(*) FILTER (WHERE lower(level) = 'f') AS BIGINT) AS felonies,
  CAST(COUNT(*) FILTER (WHERE lower(level) = 'm') AS BIGINT) AS misdemeanors,
  CAST(COUNT(*) FILTER (WHERE lower(level) = 'i') AS BIGINT) AS infractions,
  CAST(COUNT(*) FILTER (WHERE lower(level) = 'x') AS BIGINT) AS level_unknowns,
  CAST(COUNT(*) AS BIGINT) AS n_charges,
  CAST(COALESCE(SUM(bail), 0) AS BIGINT) AS total_bail,
  CASE WHEN bool_or(drug) THEN true WHEN COUNT(*) FILTER (WHERE drug IS NULL) > 0 THEN NULL
       ELSE false END AS drug,
  CASE WHEN bool_or(violent) THEN true WHEN COUNT(*) FILTER (WHERE violent IS NULL) > 0 THEN NULL
       ELSE false END AS violent
FROM ({LABEL_CHARGES_SQL}) GROUP BY booking_id
"""

BOOKING_FEATURES_SQL = f"""
SELECT f.booking_id, f.age, f.race, f.sex, f.occupation,
  CASE WHEN f.occupation IS NULL OR f.occupation = '' THEN NULL
       ELSE (contains(f.occupation, 'nempl') OR starts_with(f.occupation, 'unem')
             OR f.occupation IN ('none', 'non', 'never had a job', 'nothing', 'homeless')) END AS unemployed,
  lower(f.sex) = 'm' AS male,
  r.felonies, r.misdemeanors, r.infractions, r.level_unknowns, r.n_charges, r.total_bail, r.drug, r.violent
FROM ({CHARGE_ROLLUP_SQL}) r JOIN ({profile.INMATE_FEATURES_SQL}) f ON f.booking_id = r.booking_id
"""

COMPLETE_FEATURE_ROWS_SQL = f"""
SELECT booking_id, CAST(age AS DOUBLE) AS age, CAST(drug AS DOUBLE) AS drug,
  CAST(felonies AS DOUBLE) AS felonies, CAST(infractions AS DOUBLE) AS infractions,
  CAST(male AS DOUBLE) AS male, CAST(misdemeanors AS DOUBLE) AS misdemeanors,
  CAST(unemployed AS DOUBLE) AS unemployed, CAST(violent AS DOUBLE) AS violent
FROM ({BOOKING_FEATURES_SQL})
WHERE age IS NOT NULL AND drug IS NOT NULL AND felonies IS NOT NULL AND infractions IS NOT NULL
  AND male IS NOT NULL AND misdemeanors IS NOT NULL AND unemployed IS NOT NULL AND violent IS NOT NULL
"""

FEATURE_PAIR_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{a}' AS col_x, '{b}' AS col_y, {a} AS x, {b} AS y, COUNT(*) AS n "
    f"FROM ({COMPLETE_FEATURE_ROWS_SQL}) GROUP BY {a}, {b}"
    for a, b in combinations(DISCRETE, 2)
)
