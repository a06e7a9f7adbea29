"""Typed, validated entries from extracted label -> text entries.

Input rows carry ``page_id, entry_pos, fetched_at, fields, charges`` (the
landed raw entries, or the output of page extraction).  Typing is a single
projection; only the de-duplication of exact replays shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custodia.functions import coerce as C

ENTRY_KEY = ("page_id", "entry_pos")


def distinct_entries(raw: DataFrame) -> DataFrame:
    """One row per (page_id, entry_pos): replayed copies count once."""
    return raw.dropDuplicates(list(ENTRY_KEY))


def typed_entries(raw: DataFrame) -> DataFrame:
    """Type every entry and list the rules it breaks (no de-duplication).

    Adds the typed person columns, ``recorded`` and ``rules``; ``valid`` is
    true when no rule is broken.  ``jail_id`` is the Jail Id text as
    extracted (reports of invalid entries show it unchanged).
    """
    # Normalise labels once per entry and per charge; later projections
    # only look values up.
    staged = raw.withColumns(
        {"_f": C.labels(F.col("fields")), "_c": C.charge_views(F.col("charges"))}
    )
    f, c = F.col("_f"), F.col("_c")
    return staged.select(
        *[col for col in raw.columns if col not in ("fields", "charges")],
        *C.typed_person(f),
        C.typed_charges(c).alias("recorded"),
        C.broken_rules(f, c).alias("rules"),
    ).withColumn("valid", F.size("rules") == 0)


def coerce_entries(raw: DataFrame) -> DataFrame:
    """Typed entries, one row per distinct (page_id, entry_pos)."""
    typed = typed_entries(distinct_entries(raw))
    return typed.select("page_id", "entry_pos", "fetched_at", *C.TYPED_COLUMNS, "recorded", "valid")


def validate_entries(raw: DataFrame) -> DataFrame:
    """One row per distinct (page_id, entry_pos, rule) broken."""
    typed = typed_entries(distinct_entries(raw))
    # A plain explode first filters on the rules, which works them out a second time.
    broken = typed.select("page_id", "entry_pos", F.col("jail_id"), F.explode_outer("rules").alias("rule"))
    return broken.where("rule IS NOT NULL")


# DuckDB statements of the same typing and validation, over `raw_entries`.
def _get(m: str, key: str) -> str:
    return (
        f"list_last(list_transform(list_filter(map_entries({m}), "
        f"lambda e: replace(lower(e.key), ' ', '_') = '{key}'), lambda e: e.value))"
    )


def _present(m: str, keys) -> str:
    return " AND ".join(
        f"len(list_filter(map_entries({m}), lambda e: replace(lower(e.key), ' ', '_') = '{k}' "
        f"AND e.value IS NOT NULL)) > 0"
        for k in keys
    )


def _is_int(x: str) -> str:
    digits = f"coalesce(regexp_matches({x}, '^\\s*[+-]?[0-9]+\\s*$'), false)"
    return f"({digits} AND TRY_CAST(trim({x}) AS INTEGER) IS NOT NULL)"


def _to_int(x: str) -> str:
    return f"CASE WHEN {_is_int(x)} THEN CAST(trim({x}) AS INTEGER) END"


def _time(x: str) -> str:
    return (
        f"timezone('America/Los_Angeles', try_strptime(regexp_replace(trim({x}), '\\s+', ' ', 'g'), "
        f"'%m/%d/%Y %I:%M %p')) AT TIME ZONE 'UTC'"
    )


def _height(x: str) -> str:
    cut = f"position('''' IN {x})"
    feet = f"substr({x}, 1, {cut} - 1)"
    inches = f"replace(replace(substr({x}, {cut} + 1), '''', ''), '\"', '')"
    return f"CASE WHEN {cut} > 0 THEN {_to_int(feet)} * 12 + {_to_int(inches)} END"


def _bail_text(x: str) -> str:
    return f"replace(split_part(regexp_replace({x}, '^\\$+', ''), '.', 1), ',', '')"


def _any(charges: str, cond: str) -> str:
    return f"coalesce(list_bool_or(list_transform({charges}, lambda c: {cond})), false)"


def _rules_sql() -> str:
    f = "fields"
    long_text = " OR ".join(
        f"coalesce(length({_get(f, k)}) > 256, false)" for k in ("name", "arrest_agency", "arrest_location", "occupation")
    )
    rules = {
        "missing_field": f"NOT ({_present(f, C.REQUIRED_FIELDS)})",
        "missing_charge_key": _any("charges", f"NOT ({_present('c', C.CHARGE_KEYS)})"),
        "jail_id_length": f"coalesce(length({_get(f, 'jail_id')}) > 9, false)",
        "text_length": long_text,
        "sex_length": f"coalesce(length({_get(f, 'sex')}) <> 1, false)",
        "race_length": f"coalesce(length({_get(f, 'race')}) <> 1, false)",
        "eye_color_length": f"coalesce(length({_get(f, 'eye_color')}) <> 3, false)",
        "hair_color_length": f"coalesce(length({_get(f, 'hair_color')}) <> 3, false)",
        "weight_not_integer": f"({_get(f, 'weight')} IS NOT NULL AND NOT {_is_int(_get(f, 'weight'))})",
        "level_length": _any("charges", f"{_get('c', 'level')} IS NOT NULL AND length({_get('c', 'level')}) <> 1"),
        "bail_not_integer": _any(
            "charges",
            f"{_get('c', 'bail')} IS NOT NULL AND NOT ({_bail_text(_get('c', 'bail'))} = '' "
            f"OR {_is_int(_bail_text(_get('c', 'bail')))})",
        ),
    }
    items = ", ".join(f"CASE WHEN {cond} THEN '{name}' END" for name, cond in rules.items())
    return f"list_filter([{items}], lambda r: r IS NOT NULL)"


def _recorded_sql() -> str:
    bail = _get("c", "bail")
    amount = f"CASE WHEN {_bail_text(bail)} <> '' THEN {_to_int(_bail_text(bail))} END"
    fields = ", ".join(
        f"'{k}': {_get('c', k)}" for k in ("charge", "description", "level")
    )
    return (
        f"list_transform(charges, lambda c: {{{fields}, 'bail': {amount}, "
        f"'charge_authority': {_get('c', 'charge_authority')}}})"
    )


_TYPED_SQL = f"""
WITH raw AS (SELECT DISTINCT ON (page_id, entry_pos) * FROM raw_entries)
SELECT page_id, entry_pos, fetched_at AT TIME ZONE 'UTC' AS fetched_at,
  {_get('fields', 'jail_id')} AS jail_id,
  {_time(_get('fields', 'orig_booking_date'))} AS orig_booking_date,
  {_time(_get('fields', 'latest_charge_date'))} AS latest_charge_date,
  {_time(_get('fields', 'arrest_date'))} AS arrest_date,
  {_get('fields', 'arrest_agency')} AS agency,
  {_get('fields', 'arrest_location')} AS location,
  {_get('fields', 'name')} AS name,
  CAST(try_strptime(trim({_get('fields', 'date_of_birth')}), '%m/%d/%Y') AS DATE) AS dob,
  {_get('fields', 'eye_color')} AS eye_color,
  {_get('fields', 'hair_color')} AS hair_color,
  {_height(_get('fields', 'height'))} AS height,
  {_to_int(_get('fields', 'weight'))} AS weight,
  {_get('fields', 'race')} AS race,
  {_get('fields', 'sex')} AS sex,
  {_get('fields', 'occupation')} AS occupation,
  {_recorded_sql()} AS recorded,
  {_rules_sql()} AS rules
FROM raw
"""

COERCE_ENTRIES_SQL = f"""
SELECT * EXCLUDE (rules), len(rules) = 0 AS valid FROM ({_TYPED_SQL})
"""

VALIDATE_ENTRIES_SQL = f"""
SELECT page_id, entry_pos, jail_id, UNNEST(rules) AS rule FROM ({_TYPED_SQL})
"""
