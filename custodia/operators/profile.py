"""Descriptive profiles of people, ages and charges.

All of these are scans with partial aggregation, or one equi-join of two
tables keyed by booking_id (unique on both sides, so no key is hot).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custodia.functions import rules

# The five race codes analysed as groups of their own.
MAIN_RACES = ("H", "W", "B", "O", "A")
# Race codes recorded for Asian sub-groups, folded into "a" for analysis.
ASIAN_SUBGROUPS = ("v", "k")


def age_in_years(on_date: Column, dob: Column) -> Column:
    """Whole days from ``dob`` to ``on_date``, integer-divided by 365.

    Truncates toward zero.  The age therefore rises a few days before a
    birthday, which is how the profiles have always counted it.
    """
    days = F.datediff(on_date, dob).cast("bigint")
    return (F.signum(days) * F.floor(F.abs(days) / 365)).cast("int")


def demographic_columns() -> list:
    """Race lower-cased with sub-groups folded, sex lower-cased, and
    occupation lower-cased with the empty string as NULL."""
    low_race = F.lower("race")
    return [
        F.when(low_race.isin(*ASIAN_SUBGROUPS), F.lit("a")).otherwise(low_race).alias("race"),
        F.lower("sex").alias("sex"),
        F.when(F.col("occupation") == "", F.lit(None)).otherwise(F.lower("occupation")).alias("occupation"),
    ]


def normalize_demographics(inmates: DataFrame) -> DataFrame:
    return inmates.select("booking_id", *demographic_columns())


def uncommon_race_rows(inmates: DataFrame) -> DataFrame:
    return inmates.where(F.col("race").isNotNull() & ~F.col("race").isin(*MAIN_RACES)).select("name", "race")


def rows_for_race(inmates: DataFrame, code: str = "A") -> DataFrame:
    return inmates.where(F.col("race") == code)


def unemployed_spellings(inmates: DataFrame) -> DataFrame:
    low = F.lower("occupation")
    return inmates.where(low.contains("nempl") | low.startswith("unem")).select("occupation").distinct()


def flag_unemployed(inmates: DataFrame) -> DataFrame:
    return inmates.select("booking_id", "occupation", rules.unemployed(F.col("occupation")).alias("unemployed"))


def ages_at_arrest(inmates: DataFrame, arrests: DataFrame) -> DataFrame:
    """Age at the arrest date, with no fallback: NULL date gives NULL age."""
    return inmates.select("booking_id", "dob").join(
        arrests.select("booking_id", "arrest_date"), "booking_id"
    ).select("booking_id", age_in_years(F.to_date("arrest_date"), F.col("dob")).alias("age"))


def inmate_features(booking: DataFrame, arrests: DataFrame, inmates: DataFrame) -> DataFrame:
    """Per booking: age at arrest (else at booking) and normalised codes.

    One pass over each table: the normalised codes are a projection of the
    inmates rows, not a second join against them.
    """
    people = inmates.select("booking_id", "dob", *demographic_columns())
    joined = (
        booking.select(F.col("id").alias("booking_id"), "jail_id", "orig_booking_date")
        .join(arrests.select("booking_id", "arrest_date"), "booking_id")
        .join(people, "booking_id")
    )
    on_date = F.coalesce(F.to_date("arrest_date"), F.to_date("orig_booking_date"))
    return joined.select(
        "jail_id", "booking_id", age_in_years(on_date, F.col("dob")).alias("age"), "race", "sex", "occupation"
    )


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    return df.select(column).distinct()


def distinct_occupations(inmates: DataFrame) -> DataFrame:
    return inmates.select(F.lower("occupation").alias("occupation")).distinct()


def race_counts(inmates: DataFrame) -> DataFrame:
    return inmates.where(F.col("race").isin(*MAIN_RACES)).groupBy("race").agg(F.count(F.lit(1)).alias("n"))


def value_counts(df: DataFrame, column: str, alias: str | None = None) -> DataFrame:
    return df.groupBy(F.col(column).alias(alias or column)).agg(F.count(F.lit(1)).alias("n"))


def age_range(ages: DataFrame) -> DataFrame:
    return ages.agg(F.min("age").alias("min_age"), F.max("age").alias("max_age"))


def age_sex_counts(inmates: DataFrame, ages: DataFrame) -> DataFrame:
    return (
        inmates.select("booking_id", "sex")
        .join(ages, "booking_id")
        .groupBy("age", "sex")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def bail_range(records: DataFrame) -> DataFrame:
    bail = F.col("bail").cast("int")
    return records.agg(F.min(bail).alias("min_bail"), F.max(bail).alias("max_bail"))


def mean_total_bail(records: DataFrame) -> DataFrame:
    """Mean of per-booking bail sums; all-NULL bookings are left out."""
    totals = records.groupBy("booking_id").agg(F.sum(F.col("bail").cast("bigint")).alias("total"))
    return totals.agg(F.avg("total").cast("double").alias("mean_total_bail"))


def unknown_level_descriptions(records: DataFrame) -> DataFrame:
    return records.where(F.col("level") == "X").select("description").distinct()


def authority_counts(records: DataFrame) -> DataFrame:
    return (
        records.where(F.col("authority").isNotNull() & (F.col("authority") != ""))
        .groupBy("authority")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def description_cardinality(records: DataFrame) -> DataFrame:
    return records.agg(F.count_distinct(F.lower("description")).alias("n_descriptions"))


def approx_description_cardinality(records: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate; with rsd 0.01 a 5% error is a 5-sigma event."""
    return records.agg(
        F.approx_count_distinct(F.lower("description"), rsd).cast("bigint").alias("n_descriptions")
    )


AGES_SQL = """
SELECT i.booking_id,
       CAST(trunc((CAST(a.arrest_date AT TIME ZONE 'UTC' AS DATE) - i.dob) / 365) AS INTEGER) AS age
FROM inmates i JOIN arrests a ON a.booking_id = i.booking_id
"""
NORMALIZE_DEMOGRAPHICS_SQL = """
SELECT booking_id,
       CASE WHEN lower(race) IN ('v', 'k') THEN 'a' ELSE lower(race) END AS race,
       lower(sex) AS sex,
       CASE WHEN occupation = '' THEN NULL ELSE lower(occupation) END AS occupation
FROM inmates
"""
INMATE_FEATURES_SQL = f"""
SELECT b.jail_id, b.id AS booking_id,
       CAST(trunc((coalesce(CAST(a.arrest_date AT TIME ZONE 'UTC' AS DATE),
                            CAST(b.orig_booking_date AT TIME ZONE 'UTC' AS DATE)) - i.dob) / 365) AS INTEGER) AS age,
       n.race, n.sex, n.occupation
FROM booking b JOIN arrests a ON a.booking_id = b.id JOIN inmates i ON i.booking_id = b.id
JOIN ({NORMALIZE_DEMOGRAPHICS_SQL}) n ON n.booking_id = b.id
"""
FLAG_UNEMPLOYED_SQL = """
SELECT booking_id, occupation,
  CASE WHEN occupation IS NULL OR occupation = '' THEN NULL
       ELSE (contains(lower(occupation), 'nempl') OR starts_with(lower(occupation), 'unem')
             OR lower(occupation) IN ('none', 'non', 'never had a job', 'nothing', 'homeless')) END AS unemployed
FROM inmates
"""
RECORDS_SQL = """
SELECT booking_id, CAST(r.bail AS VARCHAR) AS bail, r.level AS level, r.description AS description,
       r.charge_authority AS authority
FROM (SELECT booking_id, UNNEST(recorded) AS r FROM charges)
"""
DISTINCT_AGENCIES_SQL = "SELECT DISTINCT agency FROM arrests"
DISTINCT_RACES_SQL = "SELECT DISTINCT race FROM inmates"
DISTINCT_SEXES_SQL = "SELECT DISTINCT sex FROM inmates"
DISTINCT_OCCUPATIONS_SQL = "SELECT DISTINCT lower(occupation) AS occupation FROM inmates"
RACE_COUNTS_SQL = "SELECT race, COUNT(*) AS n FROM inmates WHERE race IN ('H','W','B','O','A') GROUP BY race"
UNCOMMON_RACE_ROWS_SQL = "SELECT name, race FROM inmates WHERE race NOT IN ('H','W','B','O','A')"
ROWS_FOR_RACE_SQL = "SELECT * FROM inmates WHERE race = 'A'"
SEX_COUNTS_SQL = "SELECT sex, COUNT(*) AS n FROM inmates GROUP BY sex"
UNEMPLOYED_SPELLINGS_SQL = """
SELECT DISTINCT occupation FROM inmates
WHERE contains(lower(occupation), 'nempl') OR starts_with(lower(occupation), 'unem')
"""
AGE_RANGE_SQL = f"SELECT MIN(age) AS min_age, MAX(age) AS max_age FROM ({AGES_SQL})"
AGE_COUNTS_SQL = f"SELECT age, COUNT(*) AS n FROM ({AGES_SQL}) GROUP BY age"
AGE_SEX_COUNTS_SQL = f"""
SELECT g.age, i.sex, COUNT(*) AS n FROM inmates i JOIN ({AGES_SQL}) g ON g.booking_id = i.booking_id
GROUP BY g.age, i.sex
"""
BAIL_RANGE_SQL = f"SELECT CAST(MIN(CAST(bail AS INTEGER)) AS INTEGER) AS min_bail, CAST(MAX(CAST(bail AS INTEGER)) AS INTEGER) AS max_bail FROM ({RECORDS_SQL})"
MEAN_TOTAL_BAIL_SQL = f"""
SELECT CAST(AVG(total) AS DOUBLE) AS mean_total_bail
FROM (SELECT booking_id, SUM(CAST(bail AS BIGINT)) AS total FROM ({RECORDS_SQL}) GROUP BY booking_id)
"""
LEVEL_COUNTS_SQL = f"SELECT level, COUNT(*) AS n FROM ({RECORDS_SQL}) GROUP BY level"
UNKNOWN_LEVEL_DESCRIPTIONS_SQL = f"SELECT DISTINCT description FROM ({RECORDS_SQL}) WHERE level = 'X'"
AUTHORITY_COUNTS_SQL = f"""
SELECT authority, COUNT(*) AS n FROM ({RECORDS_SQL}) WHERE authority <> '' GROUP BY authority
"""
DESCRIPTION_CARDINALITY_SQL = f"SELECT COUNT(DISTINCT lower(description)) AS n_descriptions FROM ({RECORDS_SQL})"


def repeat_bookings(inmates: DataFrame, booking: DataFrame) -> DataFrame:
    """People (same name and birth date) booked more than once.

    Rows without a birth date are left out: the name alone does not tell
    people apart.  One partially aggregated ``groupBy`` after one join.
    """
    people = inmates.where(F.col("dob").isNotNull() & F.col("name").isNotNull()).select("booking_id", "name", "dob")
    times = booking.select(F.col("id").alias("booking_id"), "orig_booking_date")
    return (
        people.join(times, "booking_id")
        .groupBy("name", "dob")
        .agg(
            F.count(F.lit(1)).alias("bookings"),
            F.min("orig_booking_date").alias("first_booking"),
            F.max("orig_booking_date").alias("last_booking"),
        )
        .where(F.col("bookings") > 1)
    )


def agency_key(agency: Column) -> Column:
    """Agency name folded for comparison: lower case, single inner spaces, trimmed."""
    return F.trim(F.regexp_replace(F.lower(agency), r"\s+", " "))


def agency_variants(arrests: DataFrame) -> DataFrame:
    """Each recorded agency spelling with its folded name and row count."""
    return arrests.groupBy(agency_key(F.col("agency")).alias("agency_key"), "agency").agg(
        F.count(F.lit(1)).alias("n")
    )


def arrivals_by_hour(booking: DataFrame, tz: str = "America/Los_Angeles") -> DataFrame:
    """Bookings per hour of the local wall clock; unknown times left out."""
    local = F.from_utc_timestamp("orig_booking_date", tz)
    return (
        booking.where(F.col("orig_booking_date").isNotNull())
        .groupBy(F.hour(local).alias("hour"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


REPEAT_BOOKINGS_SQL = """
SELECT i.name, i.dob, COUNT(*) AS bookings, MIN(b.orig_booking_date) AT TIME ZONE 'UTC' AS first_booking,
       MAX(b.orig_booking_date) AT TIME ZONE 'UTC' AS last_booking
FROM inmates i JOIN booking b ON b.id = i.booking_id
WHERE i.dob IS NOT NULL AND i.name IS NOT NULL
GROUP BY i.name, i.dob HAVING COUNT(*) > 1
"""
AGENCY_VARIANTS_SQL = r"""
SELECT trim(regexp_replace(lower(agency), '\s+', ' ', 'g')) AS agency_key, agency, COUNT(*) AS n
FROM arrests GROUP BY 1, 2
"""
ARRIVALS_BY_HOUR_SQL = """
SELECT CAST(hour(timezone('America/Los_Angeles', orig_booking_date)) AS INTEGER) AS hour, COUNT(*) AS n
FROM booking WHERE orig_booking_date IS NOT NULL GROUP BY 1
"""
