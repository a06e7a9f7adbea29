import datetime as dt

import pytest
from conftest import assert_same, duck

from custodia.operators import landing as ops
from custodia.plans import landing as jobs


@pytest.mark.parametrize(
    "name,sql",
    [("fetch_lag", ops.FETCH_LAG_SQL), ("late_pages", ops.LATE_PAGES_SQL), ("custody_spans", ops.CUSTODY_SPANS_SQL)],
)
def test_matches_sql(spark, scale_dir, name, sql):
    assert_same(getattr(jobs, name)(spark, scale_dir), duck(scale_dir), sql)


def test_late_pages_across_buckets(spark):
    def at(h):
        return dt.datetime(2020, 1, 1, h, tzinfo=dt.timezone.utc)

    # Fetch 3 was made before fetch 2; fetch 9 before everything from 5 on.
    rows = [(1, at(1)), (2, at(5)), (3, at(3)), (4, at(6)), (5, at(8)), (6, at(9)), (9, at(2)), (10, at(10))]
    raw = spark.createDataFrame(rows, "page_id bigint, fetched_at timestamp")
    got = {r["page_id"]: r["delay_hours"] for r in ops.late_pages(raw, buckets=3).collect()}
    assert got == {3: 2.0, 9: 7.0}


def test_listing_ranks_match_a_plain_ranking_without_a_per_booking_window(spark, scale_dir):
    import re

    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from custodia.operators.entries import distinct_entries, typed_entries
    from custodia.operators.history import ranked_listings
    from custodia.sources.tables import read_table

    typed = typed_entries(distinct_entries(read_table(spark, scale_dir, "raw_entries")))
    ranked = ranked_listings(typed).select("jail_id", "page_id", "entry_pos", "listing")
    plain = typed.where("jail_id IS NOT NULL").select(
        "jail_id", "page_id", "entry_pos",
        F.row_number().over(Window.partitionBy("jail_id").orderBy("fetched_at", "page_id", "entry_pos")).alias("listing"),
    )
    assert ranked.exceptAll(plain).count() == 0 and plain.exceptAll(ranked).count() == 0
    plan = ranked._jdf.queryExecution().executedPlan().toString()
    row_number_keys = re.findall(r"row_number\(\) windowspecdefinition\(([^,]+), ([^,]+),", plan)
    assert row_number_keys and all("_day" in k for pair in row_number_keys for k in pair[1:])


def test_charge_changes_match_sql(spark, scale_dir):
    from custodia.operators.history import CHARGE_CHANGES_SQL

    assert_same(jobs.charge_changes(spark, scale_dir), duck(scale_dir), CHARGE_CHANGES_SQL)


def test_a_repeated_charge_listed_once_less_is_a_change(spark):
    import datetime as dt

    from custodia.operators.history import charge_changes

    theft, battery = ("484 PC", "THEFT", "M", None, ""), ("242 PC", "BATTERY", "M", 500, "")
    listings = [
        ("1", 1, [theft, theft, battery], True),
        ("1", 2, [battery], False),
        ("1", 3, [battery, theft], True),
        ("1", 4, [theft, battery, battery], True),
    ]
    table = spark.createDataFrame(
        [(j, dt.datetime(2020, 1, n), n, 0, charges, valid) for j, n, charges, valid in listings],
        "jail_id string, fetched_at timestamp, page_id bigint, entry_pos int, recorded array<struct<charge string, "
        "description string, level string, bail int, charge_authority string>>, valid boolean",
    )
    found = {r.page_id: ([tuple(c) for c in r.added], [tuple(c) for c in r.removed]) for r in charge_changes(table).collect()}
    assert found == {3: ([], [theft]), 4: ([battery], [])}


def test_charge_changes_type_each_entry_once(spark, small_dir):
    plan = jobs.charge_changes(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert "map_from_arrays" not in plan
