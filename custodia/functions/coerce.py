"""Typing and validation of extracted entries as native column expressions.

An extracted entry is a label -> text map of person and arrest fields plus
an ordered list of label -> text charge maps.  Everything here is a Spark
expression (no UDF), so typing runs inside whole-stage codegen and needs
no shuffle.  Parsing never throws: malformed dates, times and heights
become NULL, and the rules an entry breaks are listed by name.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Time zone of the wall clock shown on the published pages.
PAGE_TIME_ZONE = "America/Los_Angeles"
# Wall-clock formats of booking/arrest times and of birth dates.
TIME_FORMAT = "M/d/yyyy h:m a"
DATE_FORMAT = "M/d/yyyy"

# The sixteen person and arrest fields every entry must carry (normalised labels).
REQUIRED_FIELDS = (
    "address",
    "arrest_agency",
    "arrest_date",
    "arrest_location",
    "date_of_birth",
    "eye_color",
    "hair_color",
    "height",
    "jail_id",
    "latest_charge_date",
    "name",
    "occupation",
    "orig_booking_date",
    "race",
    "sex",
    "weight",
)
# The five keys every charge must carry (normalised labels).
CHARGE_KEYS = ("bail", "charge", "charge_authority", "description", "level")

# Stored column widths that an over-long value would break.
JAIL_ID_MAX = 9
TEXT_MAX = 256

# Rule names reported for an entry, in a fixed order.
RULES = (
    "missing_field",
    "missing_charge_key",
    "jail_id_length",
    "text_length",
    "sex_length",
    "race_length",
    "eye_color_length",
    "hair_color_length",
    "weight_not_integer",
    "level_length",
    "bail_not_integer",
)

ENTRIES = "array<struct<k:string,v:string>>"
_INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"


def normalize_label(label: Column) -> Column:
    """Lower-case a page label and turn each space into an underscore."""
    return F.replace(F.lower(label), F.lit(" "), F.lit("_"))


def normalized_entries(labels: Column) -> Column:
    """A map as an ordered array of (k, v) with normalised keys.

    Keeping the array (instead of rebuilding a map) lets a later duplicate
    win after normalisation without tripping Spark's duplicate-key check.
    """
    return F.transform(
        F.map_entries(labels),
        lambda e: F.struct(normalize_label(e["key"]).alias("k"), e["value"].alias("v")),
    )


def labels(m: Column) -> Column:
    """Normalised view of a label -> text map.

    ``m`` is the keyed map when normalisation creates no duplicate label
    (the usual case, looked up by key), else NULL and ``e`` holds the
    ordered normalised entries in which the later duplicate wins.
    """
    entries = F.struct(F.lit(None).cast("map<string,string>").alias("m"), normalized_entries(m).alias("e"))

    def view(keys: Column) -> Column:
        keyed = F.struct(F.map_from_arrays(keys, F.map_values(m)).alias("m"), F.lit(None).cast(ENTRIES).alias("e"))
        return F.when(F.size(F.array_distinct(keys)) == F.size(keys), keyed).otherwise(entries)

    # An array of one, so that the labels are normalised once for all that reads them.
    return F.get(F.transform(F.array(F.transform(F.map_keys(m), normalize_label)), view), F.lit(0))


def lookup(view: Column, key: str) -> Column:
    """Value of ``key`` in a normalised view (the later duplicate wins)."""
    by_scan = F.try_element_at(F.filter(view["e"], lambda e: e["k"] == key), F.lit(-1))["v"]
    return F.when(view["m"].isNotNull(), F.try_element_at(view["m"], F.lit(key))).otherwise(by_scan)


def _all_present(view: Column, keys) -> Column:
    """Every key is present with a value.  A NULL value counts as missing."""
    wanted = F.array(*[F.lit(k) for k in keys])
    keyed = F.map_keys(F.map_filter(view["m"], lambda k, v: v.isNotNull()))
    scanned = F.transform(F.filter(view["e"], lambda e: e["v"].isNotNull()), lambda e: e["k"])
    present = F.when(view["m"].isNotNull(), keyed).otherwise(scanned)
    return F.coalesce(F.size(F.array_except(wanted, present)) == 0, F.lit(False))


def update_field(df, column: str, key: str, fn):
    """Replace one value of a map or struct column with ``fn(value)``.

    The key must exist: a struct without the field fails at analysis, and
    a map row without the key fails when evaluated.
    """
    kind = df.schema[column].dataType.typeName()
    if kind == "struct":
        return df.withColumn(column, F.col(column).withField(key, fn(F.col(column)[key])))
    if kind == "map":
        present = F.map_contains_key(column, F.lit(key))
        updated = F.transform_values(column, lambda k, v: F.when(k == key, fn(v)).otherwise(v))
        missing = F.raise_error(F.concat(F.lit("missing key "), F.lit(key)))
        return df.withColumn(column, F.when(present, updated).otherwise(missing))
    raise TypeError(f"{column} is a {kind}, not a map or struct")


def is_integer_text(text: Column) -> Column:
    return F.coalesce(text.rlike(_INTEGER_TEXT), F.lit(False))


def to_int(text: Column) -> Column:
    """Integer value of text such as ``' 07'`` or ``'+5'``; NULL otherwise.

    A number beyond the stored 32-bit columns is no integer here either."""
    return F.when(is_integer_text(text), F.trim(text).try_cast("int"))


def page_time(text: Column, tz: str = PAGE_TIME_ZONE) -> Column:
    """Wall-clock text ``M/d/yyyy h:mm AM`` in ``tz`` to an instant.

    Runs of white space are collapsed first.  In the repeated autumn hour
    the wall clock is read as standard time (the later instant); in the
    spring gap the conversion moves forward, as standard time does.
    """
    clean = F.regexp_replace(F.trim(text), r"\s+", " ")
    wall = F.try_to_timestamp(clean, F.lit(TIME_FORMAT))
    first = F.to_utc_timestamp(wall, tz)
    later = first + F.expr("INTERVAL 1 HOUR")
    repeated = F.from_utc_timestamp(later, tz) == wall
    return F.when(repeated, later).otherwise(first)


def birth_date(text: Column) -> Column:
    return F.try_to_date(F.trim(text), DATE_FORMAT)


def height_inches(text: Column) -> Column:
    """``5' 07''`` or ``5' 7"`` to inches; NULL when malformed (``6'``, ``UNK``)."""
    parts = F.split(text, "'", 2)
    feet = F.when(F.size(parts) == 2, parts.getItem(0))
    inches = F.when(F.size(parts) == 2, F.translate(parts.getItem(1), "'\"", ""))
    return to_int(feet) * 12 + to_int(inches)


def bail_text(text: Column) -> Column:
    """Bail text with leading ``$`` signs, anything from the first dot, and
    commas removed.  Cents are truncated, not rounded."""
    dollars = F.substring_index(F.regexp_replace(text, r"^\$+", ""), ".", 1)
    return F.replace(dollars, F.lit(","), F.lit(""))


def bail_amount(text: Column) -> Column:
    """Whole-dollar bail; empty text is NULL (no bail recorded)."""
    amount = bail_text(text)
    return F.when(amount != "", to_int(amount))


def bail_ok(text: Column) -> Column:
    amount = bail_text(text)
    return text.isNull() | (amount == "") | to_int(amount).isNotNull()


def charge_views(charges: Column) -> Column:
    """Each charge map as a normalised view, computed once per charge."""
    return F.transform(charges, labels)


def typed_charges(views: Column) -> Column:
    """Charge views to typed structs, in page order with duplicates kept."""
    return F.transform(
        views,
        lambda v: F.struct(
            lookup(v, "charge").alias("charge"),
            lookup(v, "description").alias("description"),
            lookup(v, "level").alias("level"),
            bail_amount(lookup(v, "bail")).alias("bail"),
            lookup(v, "charge_authority").alias("charge_authority"),
        ),
    )


def charge_rule_flags(views: Column) -> dict[str, Column]:
    """Per-entry flags of the charge rules (true = rule broken)."""

    def bad_level(v: Column) -> Column:
        level = lookup(v, "level")
        return level.isNotNull() & (F.length(level) != 1)

    def bad_bail(v: Column) -> Column:
        bail = lookup(v, "bail")
        return bail.isNotNull() & ~bail_ok(bail)

    safe = F.coalesce(views, F.array())
    return {
        "missing_charge_key": F.exists(safe, lambda v: ~_all_present(v, CHARGE_KEYS)),
        "level_length": F.exists(safe, bad_level),
        "bail_not_integer": F.exists(safe, bad_bail),
    }


def field_rule_flags(e: Column) -> dict[str, Column]:
    """Per-entry flags of the person/arrest field rules (true = broken)."""

    def too_long(key: str, limit: int) -> Column:
        v = lookup(e, key)
        return F.coalesce(F.length(v) > limit, F.lit(False))

    def not_len(key: str, n: int) -> Column:
        v = lookup(e, key)
        return F.coalesce(F.length(v) != n, F.lit(False))

    weight = lookup(e, "weight")
    return {
        "missing_field": ~_all_present(e, REQUIRED_FIELDS),
        "jail_id_length": too_long("jail_id", JAIL_ID_MAX),
        "text_length": too_long("name", TEXT_MAX)
        | too_long("arrest_agency", TEXT_MAX)
        | too_long("arrest_location", TEXT_MAX)
        | too_long("occupation", TEXT_MAX),
        "sex_length": not_len("sex", 1),
        "race_length": not_len("race", 1),
        "eye_color_length": not_len("eye_color", 3),
        "hair_color_length": not_len("hair_color", 3),
        "weight_not_integer": weight.isNotNull() & to_int(weight).isNull(),
    }


def broken_rules(fields_view: Column, charge_views_col: Column) -> Column:
    """Array of the names of every rule the entry breaks, in rule order."""
    flags = {**field_rule_flags(fields_view), **charge_rule_flags(charge_views_col)}
    return F.filter(
        F.array(*[F.when(flags[name], F.lit(name)) for name in RULES]), lambda r: r.isNotNull()
    )


def typed_person(e: Column) -> list[Column]:
    """The typed person and arrest columns of an entry."""
    return [
        lookup(e, "jail_id").alias("jail_id"),
        page_time(lookup(e, "orig_booking_date")).alias("orig_booking_date"),
        page_time(lookup(e, "latest_charge_date")).alias("latest_charge_date"),
        page_time(lookup(e, "arrest_date")).alias("arrest_date"),
        lookup(e, "arrest_agency").alias("agency"),
        lookup(e, "arrest_location").alias("location"),
        lookup(e, "name").alias("name"),
        birth_date(lookup(e, "date_of_birth")).alias("dob"),
        lookup(e, "eye_color").alias("eye_color"),
        lookup(e, "hair_color").alias("hair_color"),
        height_inches(lookup(e, "height")).alias("height"),
        to_int(lookup(e, "weight")).alias("weight"),
        lookup(e, "race").alias("race"),
        lookup(e, "sex").alias("sex"),
        lookup(e, "occupation").alias("occupation"),
    ]


TYPED_COLUMNS = (
    "jail_id", "orig_booking_date", "latest_charge_date", "arrest_date", "agency", "location",
    "name", "dob", "eye_color", "hair_color", "height", "weight", "race", "sex", "occupation",
)
