"""Descriptive jobs over a table location: people, ages, charges, features.

Each job reads only the tables (and, through pruning, the columns) it
needs; see ``custodia.operators`` for what each computes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from custodia.operators import audit as audit_ops
from custodia.operators import charges as charge_ops
from custodia.operators import features as feature_ops
from custodia.operators import profile as ops
from custodia.session import prepare
from custodia.sources.tables import read_table


def _t(spark: SparkSession, location: str, name: str) -> DataFrame:
    return read_table(prepare(spark), location, name)


def _ages(spark, location):
    return ops.ages_at_arrest(_t(spark, location, "inmates"), _t(spark, location, "arrests"))


def _records(spark, location):
    return charge_ops.charge_records(_t(spark, location, "charges"))


# People
def normalize_demographics(spark: SparkSession, location: str) -> DataFrame:
    """Race, sex and occupation of every inmate row, normalised for analysis."""
    return ops.normalize_demographics(_t(spark, location, "inmates"))


def inmate_features(spark: SparkSession, location: str) -> DataFrame:
    """Per booking: jail id, age at arrest (else at booking) and normalised codes."""
    return ops.inmate_features(
        _t(spark, location, "booking"), _t(spark, location, "arrests"), _t(spark, location, "inmates")
    )


def ages_at_arrest(spark: SparkSession, location: str) -> DataFrame:
    """Age of each person at the arrest date, NULL without one."""
    return _ages(spark, location)


def flag_unemployed(spark: SparkSession, location: str) -> DataFrame:
    """Whether each inmate's recorded occupation means unemployed."""
    return ops.flag_unemployed(_t(spark, location, "inmates"))


def distinct_agencies(spark: SparkSession, location: str) -> DataFrame:
    """The distinct arresting agency values, compared exactly."""
    return ops.distinct_values(_t(spark, location, "arrests"), "agency")


def distinct_races(spark: SparkSession, location: str) -> DataFrame:
    """The distinct race codes as stored."""
    return ops.distinct_values(_t(spark, location, "inmates"), "race")


def distinct_sexes(spark: SparkSession, location: str) -> DataFrame:
    """The distinct sex codes as stored."""
    return ops.distinct_values(_t(spark, location, "inmates"), "sex")


def distinct_occupations(spark: SparkSession, location: str) -> DataFrame:
    """The distinct occupations, ignoring case."""
    return ops.distinct_occupations(_t(spark, location, "inmates"))


def race_counts(spark: SparkSession, location: str) -> DataFrame:
    """Inmate rows for each of the five main race codes."""
    return ops.race_counts(_t(spark, location, "inmates"))


def uncommon_race_rows(spark: SparkSession, location: str) -> DataFrame:
    """Names and codes of inmates outside the five main race codes."""
    return ops.uncommon_race_rows(_t(spark, location, "inmates"))


def rows_for_race(spark: SparkSession, location: str, code: str = "A") -> DataFrame:
    """All inmate columns for one race code."""
    return ops.rows_for_race(_t(spark, location, "inmates"), code)


def sex_counts(spark: SparkSession, location: str) -> DataFrame:
    """Inmate rows per sex code."""
    return ops.value_counts(_t(spark, location, "inmates"), "sex")


def unemployed_spellings(spark: SparkSession, location: str) -> DataFrame:
    """Recorded spellings of unemployed, for review of the rule."""
    return ops.unemployed_spellings(_t(spark, location, "inmates"))


def age_range(spark: SparkSession, location: str) -> DataFrame:
    """Youngest and oldest age at arrest."""
    return ops.age_range(_ages(spark, location))


def age_counts(spark: SparkSession, location: str) -> DataFrame:
    """Bookings per age at arrest, unknown age included."""
    return ops.value_counts(_ages(spark, location), "age")


def age_sex_counts(spark: SparkSession, location: str) -> DataFrame:
    """Bookings per age at arrest and sex."""
    return ops.age_sex_counts(_t(spark, location, "inmates"), _ages(spark, location))


# Charges
def charges_flat(spark: SparkSession, location: str) -> DataFrame:
    """One row per recorded charge, integer bail and lower-cased text."""
    return charge_ops.charges_flat(_t(spark, location, "charges"))


def charge_records(spark: SparkSession, location: str) -> DataFrame:
    """One row per recorded charge, case kept and bail as text."""
    return _records(spark, location)


def charges_to_json(spark: SparkSession, location: str) -> DataFrame:
    """Each booking's charge array as JSON text for export."""
    return charge_ops.charges_to_json(_t(spark, location, "charges"))


def label_charges(spark: SparkSession, location: str) -> DataFrame:
    """Flat charges with their drug and violent rule labels."""
    return charge_ops.label_charges(charges_flat(spark, location))


def bail_range(spark: SparkSession, location: str) -> DataFrame:
    """Smallest and largest bail of any single charge."""
    return ops.bail_range(_records(spark, location))


def mean_total_bail(spark: SparkSession, location: str) -> DataFrame:
    """Average total bail per booking with a known bail."""
    return ops.mean_total_bail(_records(spark, location))


def level_counts(spark: SparkSession, location: str) -> DataFrame:
    """Charges per level code as stored."""
    return ops.value_counts(_records(spark, location), "level")


def unknown_level_descriptions(spark: SparkSession, location: str) -> DataFrame:
    """Distinct descriptions of charges of unknown level."""
    return ops.unknown_level_descriptions(_records(spark, location))


def authority_counts(spark: SparkSession, location: str) -> DataFrame:
    """Charges per charge authority, blanks left out."""
    return ops.authority_counts(_records(spark, location))


def description_cardinality(spark: SparkSession, location: str) -> DataFrame:
    """Exact number of distinct descriptions, ignoring case."""
    return ops.description_cardinality(_records(spark, location))


def approx_description_cardinality(spark: SparkSession, location: str) -> DataFrame:
    """Estimated number of distinct descriptions, for very large stores."""
    return ops.approx_description_cardinality(_records(spark, location))


# Booking features
def charge_rollup(spark: SparkSession, location: str) -> DataFrame:
    """Per booking: charges per level, bail total and any-flags."""
    return feature_ops.rule_rollup(_t(spark, location, "charges"))


def booking_features(spark: SparkSession, location: str) -> DataFrame:
    """One clustering feature row per booking."""
    return feature_ops.booking_features(charge_rollup(spark, location), inmate_features(spark, location))


def complete_feature_rows(spark: SparkSession, location: str) -> DataFrame:
    """The eight clustering features of bookings with none missing."""
    return feature_ops.complete_feature_rows(booking_features(spark, location))


def feature_pair_counts(spark: SparkSession, location: str) -> DataFrame:
    """Joint value counts of every pair of discrete features."""
    return feature_ops.feature_pair_counts(complete_feature_rows(spark, location))


# Store quality
def audit_constraints(spark: SparkSession, location: str) -> DataFrame:
    """Key, uniqueness, reference, not-null and width violations per table."""
    return audit_ops.audit_constraints({name: _t(spark, location, name) for name in ("booking", "arrests", "inmates", "charges")})


# Added reviews
def repeat_bookings(spark: SparkSession, location: str) -> DataFrame:
    """People with more than one booking, with first and last booking times."""
    return ops.repeat_bookings(_t(spark, location, "inmates"), _t(spark, location, "booking"))


def agency_variants(spark: SparkSession, location: str) -> DataFrame:
    """Agency spellings grouped by their folded name."""
    return ops.agency_variants(_t(spark, location, "arrests"))


def arrivals_by_hour(spark: SparkSession, location: str) -> DataFrame:
    """Bookings per hour of the Pacific wall clock."""
    return ops.arrivals_by_hour(_t(spark, location, "booking"))
