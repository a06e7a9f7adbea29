"""Rule flags for charges and people, as native column expressions.

Each pattern list is folded into one case-insensitive alternation per input
column, so a charge is scanned once per column inside whole-stage codegen
instead of once per pattern in Python.  The flags are heuristics used as
training labels, not legal classifications.  NULL inputs follow SQL
three-valued logic: NULL unless the other input decides true.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Description substrings that mark a violent offence (matched anywhere).
VIOLENT_DESCRIPTIONS = (
    "murder",
    "voluntary manslaughter",
    "mayhem",
    "rape",
    "sodomy",
    "oral copulation",
    "lewd/lascivious|l/l act",
    "robbery",
    "arson",
    "penetration",
    "attempted murder",
    "kidnapping",
    "carjacking",
    "extortion",
)

# Statute-code patterns that mark a violent offence (anchored at the start;
# a dot matches any one character).
VIOLENT_CODES = (
    "^261[^0-9]",
    "^262[^0-9]",
    "^288[ab].*?",
    "^12022.7[^0-9]",
    "^12022.8[^0-9]",
    "^12022.9[^0-9]",
    "^451[^0-9]",
    "^289[^0-9]",
    "^12308[^0-9]",
    "^12309[^0-9]",
    "^12310[^0-9]",
    "^220[^0-9]",
    "^215[^0-9]",
    "^264.1[^0-9]",
    "^136.1[^0-9]",
    "^182.66[^0-9]",
    "^460[^0-9]",
    "^12022.53[^0-9]",
    r"^11418\(B\)",
    r"^11418\(C\)",
)

# Description pattern of a drug offence: spellings of "controlled" and "substance".
DRUG_DESCRIPTION = "cntl|cntrd|contld|contrld|controlled|substance"

# Statute-code patterns of a drug offence (matched anywhere).
DRUG_CODES = ("113[0-9]{2}.+?", "381B.+?")

# Occupations that count as unemployed when they are the whole text.
UNEMPLOYED_EXACT = ("none", "non", "never had a job", "nothing", "homeless")


def any_of(patterns) -> str:
    """One case-insensitive (Unicode-aware) alternation of ``patterns``."""
    return "(?iu)" + "|".join(f"(?:{p})" for p in patterns)


def violent(charge: Column, description: Column) -> Column:
    return description.rlike(any_of(VIOLENT_DESCRIPTIONS)) | charge.rlike(any_of(VIOLENT_CODES))


def drug(charge: Column, description: Column) -> Column:
    return description.rlike(any_of([DRUG_DESCRIPTION])) | charge.rlike(any_of(DRUG_CODES))


def unemployed(occupation: Column) -> Column:
    """NULL for NULL or empty text; misspellings of unemployed count."""
    low = F.lower(occupation)
    hit = low.contains("nempl") | low.startswith("unem") | low.isin(*UNEMPLOYED_EXACT)
    return F.when(occupation.isNull() | (occupation == ""), F.lit(None).cast("boolean")).otherwise(hit)


def male(sex: Column) -> Column:
    return F.lower(sex) == "m"


def any_true(flag: Column) -> Column:
    """Group OR that is NULL when no member is true and one is NULL."""
    return (
        F.when(F.bool_or(flag), F.lit(True))
        .when(F.count_if(flag.isNull()) > 0, F.lit(None).cast("boolean"))
        .otherwise(F.lit(False))
    )


# DuckDB forms of the same rules, over columns named charge and description.
def _duck_any(patterns) -> str:
    return "(?i)" + "|".join(f"(?:{p})" for p in patterns)


VIOLENT_SQL = (
    f"(regexp_matches(description, '{_duck_any(VIOLENT_DESCRIPTIONS)}') "
    f"OR regexp_matches(charge, '{_duck_any(VIOLENT_CODES)}'))"
)
DRUG_SQL = (
    f"(regexp_matches(description, '{_duck_any([DRUG_DESCRIPTION])}') "
    f"OR regexp_matches(charge, '{_duck_any(DRUG_CODES)}'))"
)
