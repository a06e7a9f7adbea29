import datetime as dt
import shutil

from conftest import local_table

from custodia.sources import store as S
from custodia.sources.store import committed_versions, latest_version, read_store, write_store
from custodia.sources.tables import STORED


def test_each_version_follows_the_last_committed_one_whatever_the_clock(spark, tmp_path):
    tables = {name: local_table(spark, [], name) for name in STORED}
    # A version that a machine with a clock far ahead could have named.
    ahead = tmp_path / "v-900000000000000-00000000" / "_COMMITTED"
    ahead.mkdir(parents=True)
    written = [write_store(spark, tables, str(tmp_path)) for _ in range(2)]
    assert committed_versions(spark, str(tmp_path))[1:] == written
    assert latest_version(spark, str(tmp_path)) == written[-1]


def changed(spark, rows: dict, at: int):
    """Tables and source entries that give each jail id of ``rows`` the (id, weight) it names."""
    people = [(i, i, f"N {i}", None, "BRO", "BLK", 70, weight, "W", "M", "") for i, weight in rows.values()]
    tables = {
        "booking": local_table(spark, [(i, jail_id, None, None) for jail_id, (i, _) in rows.items()], "booking"),
        "arrests": local_table(spark, [(i, i, None, "A", "B") for i, _ in rows.values()], "arrests"),
        "inmates": local_table(spark, people, "inmates"),
        "charges": local_table(spark, [(i, i, []) for i, _ in rows.values()], "charges"),
    }
    when = dt.datetime(2021, 1, at, tzinfo=dt.timezone.utc)
    entries = [(jail_id, when, at, 0) for jail_id in rows]
    return tables, spark.createDataFrame(entries, "jail_id string, fetched_at timestamp, page_id bigint, entry_pos int")


def weights(spark, location):
    tables = read_store(spark, location)
    assert {name: table.count() for name, table in tables.items()} == dict.fromkeys(STORED, tables["booking"].count())
    rows = tables["booking"].join(tables["inmates"].drop("id"), tables["booking"].id == tables["inmates"].booking_id)
    return {row.jail_id: (row.booking_id, row.weight) for row in rows.collect()}


def test_changes_lie_over_older_versions_and_small_ones_are_merged(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(S, "BUCKET_ROWS", 4)
    root = str(tmp_path)
    want = {f"j{i:02d}": (i, 100) for i in range(1, 41)}
    tables, entries = changed(spark, want, 1)
    write_store(spark, tables, root, entries=entries)
    for run in range(2, 6):
        rows = {f"j{run:02d}": (run, 100 + run), "j40": (40, run), f"new{run}": (50 + run, run)}
        tables, entries = changed(spark, rows, run)
        version = write_store(spark, tables, root, entries=entries, changes=True)
        assert spark.read.parquet(f"{version}/inmates.parquet").count() == 3
        S.merge_small_versions(spark, root)
        want |= rows
        assert weights(spark, root) == want
        assert latest_version(spark, root) == version
    live = S.live_versions(spark, root)
    assert len(live) <= 3 and len(committed_versions(spark, root)) > 5
    # The store is whole without the versions it calls superseded.
    kept = tmp_path / "kept"
    for version in set(committed_versions(spark, root)) - set(S.superseded_versions(spark, root)):
        shutil.copytree(version, kept / version.rsplit("/", 1)[1])
    assert weights(spark, str(kept)) == want
    asked = spark.createDataFrame([("j40",), ("j39",), ("unknown",)], "jail_id string")
    known, top_id = S.stored_keys(spark, root, asked)
    assert {(row.jail_id, row.booking_id, row.page_id) for row in known.collect()} == {("j40", 40, 5), ("j39", 39, 1)}
    assert top_id == 55


def test_lookups_read_only_the_buckets_of_their_jail_ids(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(S, "BUCKET_ROWS", 8)
    tables, entries = changed(spark, {f"j{i}": (i, 1) for i in range(1, 100)}, 1)
    version = write_store(spark, tables, str(tmp_path), entries=entries)
    keys = spark.read.parquet(f"{version}/keys")
    assert keys.count() == keys.select("jail_id").distinct().count() == 99
    own = keys.where("jail_id = 'j7'").first()["bucket"]
    others = [f for f in tmp_path.glob("v-*/keys/bucket=*/*.parquet") if f.parent.name != f"bucket={own}"]
    assert len(others) > 8
    # Files that cannot be read show that no other bucket is opened.
    for file in others:
        file.write_bytes(b"unreadable")
        file.with_name(f".{file.name}.crc").unlink(missing_ok=True)
    known, top_id = S.stored_keys(spark, str(tmp_path), spark.createDataFrame([("j7",)], "jail_id string"))
    assert [row.booking_id for row in known.collect()] == [7] and top_id == 99
