"""Typing, validation and extraction of entries."""

import datetime as dt

import pytest
from pages import  person
from pyspark.sql import functions as F

from custodia.functions import coerce as C
from custodia.operators import entries as E
from custodia.sources.tables import RAW_ENTRIES, RESULT_PAGES


def one(spark, expr, values, kind="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {kind}")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["coerce_entries", "validate_entries"])
def test_typing_matches_sql(spark, scale, name):
    import os

    from conftest import assert_same, duck

    from custodia.plans import ingest as jobs

    location = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    sql = {"coerce_entries": E.COERCE_ENTRIES_SQL, "validate_entries": E.VALIDATE_ENTRIES_SQL}[name]
    assert_same(getattr(jobs, name)(spark, location), duck(location), sql)


def test_bail(spark):
    values = ["", "220.00", "1,222,222.00", "13,333,333.13", "$9.99", "$.50", "$0.00", None]
    assert one(spark, C.bail_amount, values) == [None, 220, 1222222, 13333333, 9, None, 0, None]
    assert one(spark, C.bail_ok, ["NO BAIL", "$1,000.00", ""]) == [False, True, True]


def test_height(spark):
    values = ["5' 11''", '5\' 10"', "6'", "5' 13''", "UNK", "prose here", "5' 07''"]
    assert one(spark, C.height_inches, values) == [71, 70, None, 73, None, None, 67]


def test_birth_date(spark):
    assert one(spark, C.birth_date, ["9/15/1987", "9/150/1987", "09/05/1987"]) == [
        dt.date(1987, 9, 15), None, dt.date(1987, 9, 5)
    ]


def utc(s):
    return dt.datetime.fromisoformat(s)


def test_page_time_pacific_with_standard_time_in_repeated_hour(spark):
    values = [
        "9/15/2016 4:15 AM",
        "9/15/2016 4:15 PM",
        "9/15/2016  4:15 pm",
        "11/6/2016 1:30 AM",
        "3/13/2016 2:30 AM",
        "Sep/15/2016 4:15 AM",
        "",
    ]
    got = one(spark, C.page_time, values)
    # The session is UTC, so collected values are UTC wall clocks.
    assert got == [
        utc("2016-09-15 11:15"),
        utc("2016-09-15 23:15"),
        utc("2016-09-15 23:15"),
        utc("2016-11-06 09:30"),
        utc("2016-03-13 10:30"),
        None,
        None,
    ]


def raw_frame(spark, rows):
    return spark.createDataFrame(rows, RAW_ENTRIES)


def charge_map(**over):
    base = {"Charge": "459 PC", "Description": "BURGLARY", "Level": "F", "Bail": "$1,000.00", "Charge Authority": ""}
    base.update(over)
    return base


def test_validation_rules(spark):
    when = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)
    missing = person("000000003")
    del missing["Address"]
    rows = [
        (1, 0, "latest", when, person("000000001"), [charge_map(), charge_map(Bail="")]),
        (1, 1, "latest", when, person("000000002", Weight=""), [charge_map(Bail="NO BAIL", Level="")]),
        (1, 2, "latest", when, missing, [{"Charge": "x"}]),
        (1, 3, "latest", when, person("0000000004", **{"Eye Color": "BL", "Sex": "MM"}), []),
    ]
    got = {(r["entry_pos"], r["rule"]) for r in E.validate_entries(raw_frame(spark, rows)).collect()}
    assert got == {
        (1, "weight_not_integer"), (1, "bail_not_integer"), (1, "level_length"),
        (2, "missing_field"), (2, "missing_charge_key"),
        (3, "jail_id_length"), (3, "eye_color_length"), (3, "sex_length"),
    }
    typed = {r["entry_pos"]: r for r in E.coerce_entries(raw_frame(spark, rows)).collect()}
    assert typed[0]["valid"] and not typed[1]["valid"]
    assert [c["bail"] for c in typed[0]["recorded"]] == [1000, None]
    assert typed[0]["weight"] == 180 and typed[0]["height"] == 70
    assert typed[3]["recorded"] == []


def test_later_label_wins_after_normalising(spark):
    # Python dicts lose their order on the way into Spark, so the map is
    # built from ordered arrays, as a Parquet map keeps its stored order.
    when = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)
    fields = person("000000001")
    keys, values = list(fields) + ["weight"], list(fields.values()) + ["200"]
    raw = raw_frame(spark, [(1, 0, "latest", when, {}, [])]).withColumn(
        "fields", F.map_from_arrays(F.array(*map(F.lit, keys)), F.array(*map(F.lit, values)))
    )
    typed = E.coerce_entries(raw).first()
    assert typed["weight"] == 200 and typed["valid"]


def pages_frame(spark, pages):
    when = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(pid, "current", when, html) for pid, html in pages], RESULT_PAGES)


def test_update_field_on_map_and_struct(spark):
    df = spark.createDataFrame([({"a": 1, "b": 2},)], "m map<string,int>")
    got = C.update_field(df, "m", "b", lambda v: v + 10).first()["m"]
    assert got == {"a": 1, "b": 12}
    assert df.first()["m"] == {"a": 1, "b": 2}
    st = spark.createDataFrame([((1, 2),)], "s struct<a:int,b:int>")
    assert C.update_field(st, "s", "b", lambda v: v + 10).first()["s"]["b"] == 12
    with pytest.raises(Exception):
        C.update_field(df, "m", "c", lambda v: v).collect()


def test_numbers_too_large_for_the_store_break_their_rule(spark):
    from custodia.functions import coerce as C

    views = spark.range(1).select(
        C.labels(F.create_map(F.lit("Weight"), F.lit("99999999999"))).alias("f"),
        C.charge_views(F.array(F.create_map(F.lit("Bail"), F.lit("$9,000,000,000.00")))).alias("c"),
    )
    rules = views.select(C.broken_rules(F.col("f"), F.col("c")).alias("r")).first().r
    assert {"weight_not_integer", "bail_not_integer"} <= set(rules)


def test_rules_are_worked_out_once(spark):
    """Listing the broken rules adds no filter that repeats the typing."""
    plan = E.validate_entries(spark.createDataFrame([], RAW_ENTRIES))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("missing_charge_key") == 1
