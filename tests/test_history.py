"""Versions of bookings, reconciliation, coverage and alerts against plain versions."""

import datetime as dt
import os
from itertools import groupby

import pytest
from ingest_brute_force import typed, valid
from pages import page, person

from custodia.operators import reconcile
from custodia.plans import history as jobs
from custodia.plans import ingest
from custodia.sources.store import read_store
from custodia.sources.tables import RESULT_PAGES, STORED
from custodia.streaming import alerts

UTC = dt.timezone.utc


def landed_listings(spark, location):
    """Accepted entries of both landed tables, ordered by jail id and fetch, as (jail_id, place, typed)."""
    raw = spark.read.parquet(f"{location}/raw_entries.parquet").selectExpr("page_id", "entry_pos", "fetched_at", "fields", "charges", "null AS error")
    fetched = spark.read.parquet(f"{location}/result_pages.parquet").select("page_id", "fetched_at").distinct()
    found = ingest.extract_entries(spark, location).join(fetched, "page_id").select(raw.columns)
    entries = {(r.page_id, r.entry_pos): r for r in raw.collect() + found.collect()}
    ok = lambda r: r.error is None and valid(r.fields, r.charges)
    rejected = {r.page_id for r in entries.values() if not ok(r)}
    listed = [(r.fields["Jail Id"], (r.fetched_at, r.page_id, r.entry_pos), typed(r.fields, r.charges)) for r in entries.values() if r.page_id not in rejected]
    return sorted(listed, key=lambda row: row[:2])


def naive(value):
    return value.astimezone(UTC).replace(tzinfo=None) if isinstance(value, dt.datetime) else value


def comparable(values: dict) -> tuple:
    return tuple(tuple(map(tuple, v)) if k == "recorded" else naive(v) for k, v in values.items())


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_history_keeps_every_version(spark, scale):
    location = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    want = []
    for jail_id, listings in groupby(landed_listings(spark, location), key=lambda row: row[0]):
        runs = [list(run) for _, run in groupby(listings, key=lambda row: row[2])]
        starts = [naive(run[0][1][0]) for run in runs] + [None]
        want += [(jail_id, i + 1, starts[i], starts[i + 1], len(run), *comparable(run[0][2])) for i, run in enumerate(runs)]
    found = jobs.booking_history(spark, location).collect()
    got = [(*map(naive, tuple(row)[:5]), *comparable(dict(list(row.asDict().items())[5:]))) for row in found]
    assert len(want) > 300 and max(row[1] for row in want) > 5
    assert sorted(got, key=lambda row: row[:2]) == sorted(want, key=lambda row: row[:2])


def test_reconciling_sorts_out_no_copies_first(spark, small_dir):
    plan = jobs.reconcile_store(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert "first(" not in plan and plan.count("max_by(") == 1


def test_store_reconciles_with_its_source(spark, small_dir, tmp_path):
    last = {jail_id: (place, values) for jail_id, place, values in landed_listings(spark, small_dir)}
    names = {"booking": ("orig_booking_date", "latest_charge_date"), "arrests": ("arrest_date", "agency", "location"), "charges": ("recorded",)}
    stored = {name: {r["id" if name == "booking" else "booking_id"]: r for r in spark.read.parquet(f"{small_dir}/{name}.parquet").collect()} for name in STORED}
    ids = {r.jail_id: r.id for r in stored["booking"].values()}
    minute = lambda v: naive(v).replace(second=0, microsecond=0) if isinstance(v, dt.datetime) else v
    want = set()
    for jail_id, (place, values) in last.items():
        if jail_id not in ids:
            want.add((jail_id, "booking", place[1]))
            continue
        for column, value in values.items():
            table = next((name for name, columns in names.items() if column in columns), "inmates")
            kept = stored[table][ids[jail_id]][column]
            kept = [tuple(c) for c in kept] if column == "recorded" else minute(kept)
            if kept != minute(value):
                want.add((jail_id, column, place[1]))
    assert {(r.jail_id, r.item, r.page_id) for r in jobs.reconcile_store(spark, small_dir).collect()} == want
    # Applied in any order, the landed batches leave nothing to report.
    out = str(tmp_path)
    ingest.ingest_result_pages(spark, small_dir, out)
    ingest.run_ingest(spark, spark.read.parquet(f"{small_dir}/raw_entries.parquet"), {}, out)
    tables = read_store(spark, out)
    listings = jobs.accepted_listings(spark, small_dir)
    assert reconcile.reconcile_store(tables, listings).isEmpty()
    tables["arrests"] = tables["arrests"].where("false")
    found = reconcile.reconcile_store(tables, listings)
    assert [r.item for r in found.select("item").distinct().collect()] == ["arrests"] and found.count() == len(last)


def test_days_count_as_covered_only_when_fetches_reach_them(spark):
    hours = [0, 5, 60, 61.5, 200, 290, 290, 337.25]
    start = dt.datetime(2021, 2, 26, tzinfo=UTC)
    fetches = spark.createDataFrame([(start + dt.timedelta(hours=h),) for h in hours], "fetched_at timestamp")
    quarter = lambda i: any(h - 48 <= i / 4 < h for h in hours)
    want = {start.date() + dt.timedelta(days=day): sum(map(quarter, range(96 * day, 96 * day + 96))) / 4 for day in range(-2, 16)}
    daily = spark.createDataFrame([(day, 7 if day.day == 3 else None) for day in want], "booking_date date, n bigint")
    for row in reconcile.arrival_coverage(daily, fetches).collect():
        assert (row.hours_covered, row.covered) == (want[row.booking_date], want[row.booking_date] == 24)
        assert row.n == (7 if row.booking_date.day == 3 else 0 if row.covered else None)
    assert {24, 0} < set(want.values()) and any(hours % 1 for hours in want.values())


def test_coverage_ignores_rejected_pages(spark, small_dir):
    rows = jobs.arrival_coverage(spark, small_dir).collect()
    assert len({row.booking_date for row in rows}) == len(rows) > 2000
    assert {row.n is None for row in rows if row.covered} == {False}
    assert any(row.n is None for row in rows) and any(row.n == 0 for row in rows)


def test_alerts_do_not_depend_on_arrival_or_restarts(spark, tmp_path):
    at = lambda hour: dt.datetime(2021, 3, 1, hour, tzinfo=UTC)
    robbery, theft = ("211 PC", "Robbery, second degree", "F", "$5", ""), ("459 PC", "BURGLARY", "F", "", "")
    pages = [
        (1, at(5), [(person("1"), [theft, robbery, robbery]), (person("2"), [theft])]),
        (2, at(3), [(person("1", Name="EARLIER, NAME"), [robbery])]),
        (3, at(1), [(person("1"), [robbery]), (person("4", Weight="heavy"), [robbery])]),
        (4, at(7), [(person("2"), [robbery]), (person("1"), [theft])]),
        (4, at(7), [(person("2"), [robbery]), (person("1"), [theft])]),
    ]

    def final(order, name):
        location, results = f"{tmp_path}/{name}", []
        for i in order:
            page_id, when, entries = pages[i]
            landed = spark.createDataFrame([(page_id, "latest", when, page(entries))], RESULT_PAGES)
            landed.coalesce(1).write.mode("append").parquet(f"{location}/result_pages.parquet")
            if i % 2 == 0:
                results = alerts.violent_booking_alerts(spark, location, f"{location}/out").collect()
        return {row.jail_id: (row.page_id, row.name, row.violent_charges) for row in results}

    text = "Robbery, second degree"
    want = {"1": (2, "EARLIER, NAME", [text]), "2": (4, "QUILLFEATHER, ROWAN", [text])}
    assert final([0, 1, 2, 3, 4], "a") == want == final([3, 1, 4, 2, 0], "b")


def test_lost_bookings_are_those_of_rejected_pages_alone(spark, small_dir, tmp_path):
    at = lambda hour: dt.datetime(2021, 3, 1, hour, tzinfo=UTC)
    heavy, stored = person("bad", Weight="heavy"), spark.read.parquet(f"{small_dir}/booking.parquet").first()["jail_id"]
    broken = page([(person("in table"), []), (person(""), [])]).replace('id="sec2"', 'id="other"', 1)
    pages = [
        (1, at(1), page([(heavy, []), (person("lost"), []), (person("later"), []), (person(stored), [])])),
        (2, at(2), page([(person("later"), [])])),
        (3, at(3), page([(person("lost"), []), (heavy, [])])),
        (4, at(4), broken),
        (4, at(4), broken),
    ]
    spark.createDataFrame([(i, "latest", when, html) for i, when, html in pages], RESULT_PAGES).write.parquet(f"{tmp_path}/result_pages.parquet")
    spark.read.parquet(f"{small_dir}/raw_entries.parquet").where("false").write.parquet(f"{tmp_path}/raw_entries.parquet")
    spark.read.parquet(f"{small_dir}/booking.parquet").write.parquet(f"{tmp_path}/booking.parquet")
    found = {(r.jail_id, naive(r.first_seen).hour, naive(r.last_seen).hour, r.n_pages, r.recoverable) for r in jobs.lost_bookings(spark, str(tmp_path)).collect()}
    assert found == {("bad", 1, 3, 2, False), ("lost", 1, 3, 2, True), ("in table", 4, 4, 1, False)}
