"""Ingest: all-or-nothing page batches, upserts, ids, quarantine, stream."""

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from ingest_brute_force import ingest as brute_force_ingest
from pages import page, person

from custodia.operators import upsert as U
from custodia.plans import ingest as jobs
from custodia.sources.store import committed_versions, read_store
from custodia.sources.tables import RESULT_PAGES
from custodia.streaming import ingest as stream

COLUMNS = (
    "orig_booking_date", "latest_charge_date", "arrest_date", "agency", "location", "name", "dob",
    "eye_color", "hair_color", "height", "weight", "race", "sex", "occupation", "recorded",
)


def naive(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def arrow_rows(location, name):
    return pq.read_table(os.path.join(location, f"{name}.parquet")).to_pylist()


def stored_rows(location):
    booking = {r["id"]: r for r in arrow_rows(location, "booking")}
    arrests = {r["booking_id"]: r for r in arrow_rows(location, "arrests")}
    inmates = {r["booking_id"]: r for r in arrow_rows(location, "inmates")}
    charges = {r["booking_id"]: r for r in arrow_rows(location, "charges")}
    out, ids = {}, {}
    for bid, b in booking.items():
        row = {"orig_booking_date": b["orig_booking_date"], "latest_charge_date": b["latest_charge_date"]}
        a, i, c = arrests.get(bid, {}), inmates.get(bid, {}), charges.get(bid, {})
        row.update({k: a.get(k) for k in ("arrest_date", "agency", "location")})
        row.update({k: i.get(k) for k in ("name", "dob", "eye_color", "hair_color", "height", "weight", "race", "sex", "occupation")})
        row["recorded"] = [tuple(x.values()) for x in c["recorded"]] if c.get("recorded") is not None else None
        out[b["jail_id"]], ids[b["jail_id"]] = row, bid
    return out, ids


def normalised(row):
    out = tuple(naive(row[c]) for c in COLUMNS[:-1])
    rec = row["recorded"]
    return out + (None if rec is None else tuple(tuple(x) for x in rec),)


def check_against_brute_force(result, location, all_or_nothing=True):
    raw = arrow_rows(location, "raw_entries")
    stored, ids = stored_rows(location)
    want = brute_force_ingest(raw, stored, all_or_nothing)
    got = {r["jail_id"]: r for r in result.collect()}
    assert set(got) == set(want)
    for jail_id, row in want.items():
        assert normalised(got[jail_id].asDict()) == normalised(row), jail_id
    for jail_id, bid in ids.items():
        assert got[jail_id]["booking_id"] == bid
    new_ids = [r["booking_id"] for j, r in got.items() if j not in ids]
    assert len(set(new_ids)) == len(new_ids) and not set(new_ids) & set(ids.values())


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_raw_entry_ingest_matches_brute_force(spark, scale, tmp_path):
    location = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    result = jobs.ingest_raw_entries(spark, location, str(tmp_path / "store"))
    check_against_brute_force(result, location)


def test_quarantine_applies_valid_entries_of_every_page(spark, small_dir, tmp_path):
    out = str(tmp_path / "store")
    quarantine = jobs.quarantine_invalid_entries(spark, small_dir, out)
    check_against_brute_force(U.store_rows(read_store(spark, out)), small_dir, all_or_nothing=False)
    rows = quarantine.collect()
    assert rows and all(r["rules"] == sorted(set(r["rules"])) and r["rules"] for r in rows)
    (version,) = committed_versions(spark, out)
    summary = spark.read.parquet(f"{version}/summary").first()
    assert summary["invalid_entries"] == len(rows)
    raw = spark.read.parquet(os.path.join(small_dir, "raw_entries.parquet")).dropDuplicates(["page_id", "entry_pos"])
    assert summary["applied_entries"] == raw.count() - len(rows)
    assert len({(r["page_id"], r["entry_pos"]) for r in rows}) == len(rows)


def test_each_run_commits_one_complete_version(spark, small_dir, tmp_path):
    out = str(tmp_path / "store")
    jobs.ingest_raw_entries(spark, small_dir, out)
    (version,) = committed_versions(spark, out)
    summary = spark.read.parquet(f"{version}/summary").first()
    assert summary["accepted_pages"] > 0 and summary["rejected_pages"] > 0
    pages = spark.read.parquet(f"{version}/pages")
    assert pages.where("NOT accepted").count() == summary["rejected_pages"]


def test_single_table_upserts_agree_with_whole_ingest(spark, small_dir, tmp_path):
    whole = {r["jail_id"]: r for r in jobs.ingest_raw_entries(spark, small_dir, str(tmp_path / "s")).collect()}
    booking = {r["jail_id"]: r for r in jobs.upsert_booking(spark, small_dir).collect()}
    arrests = {r["jail_id"]: r for r in jobs.upsert_arrests(spark, small_dir).collect()}
    inmates = {r["jail_id"]: r for r in jobs.upsert_inmates(spark, small_dir).collect()}
    charges = {r["jail_id"]: r for r in jobs.upsert_charges(spark, small_dir).collect()}
    assert set(booking) == set(whole) == set(arrests) == set(inmates) == set(charges)
    for jail_id, row in whole.items():
        assert booking[jail_id]["id"] == row["booking_id"]
        assert booking[jail_id]["orig_booking_date"] == row["orig_booking_date"]
        assert arrests[jail_id]["booking_id"] == row["booking_id"]
        assert (arrests[jail_id]["arrest_date"], arrests[jail_id]["agency"]) == (row["arrest_date"], row["agency"])
        assert (inmates[jail_id]["weight"], inmates[jail_id]["dob"]) == (row["weight"], row["dob"])
        assert charges[jail_id]["recorded"] == row["recorded"]


def test_assigned_ids_keep_known_and_number_new(spark, small_dir):
    ids = jobs.assign_booking_ids(spark, small_dir).collect()
    stored = {r["jail_id"]: r["id"] for r in arrow_rows(small_dir, "booking")}
    for r in ids:
        assert r["is_new"] == (r["jail_id"] not in stored)
        if not r["is_new"]:
            assert r["booking_id"] == stored[r["jail_id"]]
    again = {(r["jail_id"], r["booking_id"]) for r in jobs.assign_booking_ids(spark, small_dir).collect()}
    assert again == {(r["jail_id"], r["booking_id"]) for r in ids}


def test_dense_numbers_ignore_partitioning(spark):
    keys = spark.range(0, 500).selectExpr("CAST(id * 7 AS STRING) AS k")
    a = {tuple(r) for r in U.dense_numbers(keys.repartition(3), "k", 8).collect()}
    b = {tuple(r) for r in U.dense_numbers(keys.repartition(11), "k", 5).collect()}
    assert sorted(n for _, n in a) == list(range(1, 501))
    assert {k for k, _ in a} == {k for k, _ in b}


def pages_frame(spark, rows):
    return spark.createDataFrame(rows, RESULT_PAGES)


def at(hour):
    return dt.datetime(2021, 3, 1, hour, tzinfo=dt.timezone.utc)


def landed(spark, tmp_path, order):
    """Land the same made-up pages in the given order, one file each."""
    entries = {
        20: (at(1), [(person("000888001", Weight="150"), [])]),
        21: (at(5), [(person("000888001", Weight="170"), []), (person("000888002"), [])]),
        22: (at(3), [(person("000888001", Weight="160"), [])]),
    }
    land = tmp_path / "land"
    for i, pid in enumerate(order):
        when, es = entries[pid]
        pages_frame(spark, [(pid, "latest", when, page(es))]).coalesce(1).write.parquet(str(land / f"p{i:03d}"))
    return str(land)


def test_stream_is_order_free_and_survives_restart(spark, small_dir, tmp_path):
    from custodia.sources.tables import read_tables

    def final(order, tag, restart):
        base = tmp_path / tag
        land = landed(spark, base, order)
        store, ckpt = str(base / "store"), str(base / "ckpt")
        if restart:
            q = stream.start_ingest_stream(spark, land + "/p000", small_dir, store, ckpt + "0")
            q.awaitTermination()
        q = stream.start_ingest_stream(spark, land + "/*", small_dir, store, ckpt, files_per_batch=1)
        q.awaitTermination()
        # Running again after everything landed changes nothing.
        q = stream.start_ingest_stream(spark, land + "/*", small_dir, store, ckpt, files_per_batch=1)
        q.awaitTermination()
        return {r["jail_id"]: (r["weight"], r["booking_id"] is not None) for r in U.store_rows(read_store(spark, store)).collect()}

    a = final([20, 21, 22], "a", restart=False)
    b = final([22, 21, 20], "b", restart=True)
    assert a["000888001"] == (170, True) and a == b
    assert set(read_tables(spark, small_dir)["booking"].select("jail_id").toPandas()["jail_id"]) <= set(a)


def test_unknown_search_type_is_an_error(spark, small_dir):
    with pytest.raises(ValueError):
        jobs.read_pages(spark, small_dir, ["everyone"])


def test_result_page_ingest_equals_stream(spark, small_dir, tmp_path):
    batch = jobs.ingest_result_pages(spark, small_dir, str(tmp_path / "b"))
    streamed = stream.ingest_stream(spark, small_dir, str(tmp_path / "s"))
    assert batch.exceptAll(streamed).count() == 0 and streamed.exceptAll(batch).count() == 0


def test_ingest_ignores_partitioning(spark, small_dir, tmp_path):
    from custodia.plans.ingest import run_ingest
    from custodia.sources.tables import read_table, read_tables

    raw = read_table(spark, small_dir, "raw_entries")
    out = []
    for parts in (1, 7):
        store = str(tmp_path / f"p{parts}")
        run_ingest(spark, raw.repartition(parts), read_tables(spark, small_dir), store)
        out.append(U.store_rows(read_store(spark, store)))
    assert out[0].exceptAll(out[1]).count() == 0 and out[1].exceptAll(out[0]).count() == 0


def test_stream_reads_folder_tables_and_none_at_all(spark, small_dir, tmp_path):
    for name in ("booking", "arrests", "inmates", "charges"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").write.parquet(f"{tmp_path}/full/{name}.parquet")
        spark.read.parquet(f"{small_dir}/{name}.parquet").write.parquet(f"{tmp_path}/none/{name}.parquet")
    pages = spark.read.schema(RESULT_PAGES).parquet(f"{small_dir}/result_pages.parquet")
    pages.repartition(3).write.parquet(f"{tmp_path}/full/result_pages.parquet")
    pages.limit(0).write.parquet(f"{tmp_path}/none/result_pages.parquet")
    batch = jobs.ingest_result_pages(spark, small_dir, str(tmp_path / "batch"))
    streamed = stream.ingest_stream(spark, str(tmp_path / "full"), str(tmp_path / "streamed"))
    assert batch.exceptAll(streamed).count() == 0 and streamed.exceptAll(batch).count() == 0
    untouched = stream.ingest_stream(spark, str(tmp_path / "none"), str(tmp_path / "untouched"))
    stored = U.store_rows({n: spark.read.parquet(f"{small_dir}/{n}.parquet") for n in ("booking", "arrests", "inmates", "charges")})
    assert untouched.exceptAll(stored).count() == 0 and untouched.count() == stored.count()
