import datetime as dt

from conftest import assert_same, duck, local_table, rows_of

from custodia.operators import arrivals as ops
from custodia.plans import arrivals as plans


def ts(s):
    return dt.datetime.fromisoformat(s).replace(tzinfo=dt.timezone.utc)


def test_daily_series_match_sql(spark, scale_dir):
    con = duck(scale_dir)
    assert_same(plans.daily_counts(spark, scale_dir), con, ops.DAILY_COUNTS_SQL)
    assert_same(plans.daily_arrivals(spark, scale_dir), con, ops.DAILY_ARRIVALS_SQL)
    assert_same(plans.arrivals_since(spark, scale_dir), con, ops.ARRIVALS_SINCE_SQL)


def test_summaries_match_sql(spark, scale_dir):
    con = duck(scale_dir)
    assert_same(plans.arrival_distribution(spark, scale_dir), con, ops.ARRIVAL_DISTRIBUTION_SQL)
    assert_same(plans.arrival_spread(spark, scale_dir), con, ops.ARRIVAL_SPREAD_SQL)
    assert_same(plans.arrivals_by_weekday(spark, scale_dir), con, ops.ARRIVALS_BY_WEEKDAY_SQL)


def test_gap_day_is_null_and_null_dates_ignored(spark):
    booking = local_table(
        spark,
        [
            (1, "a", ts("2020-01-01 10:00"), None),
            (2, "b", ts("2020-01-03 23:59"), None),
            (3, "c", ts("2020-01-03 00:00"), None),
            (4, "d", None, None),
        ],
        "booking",
    )
    assert rows_of(ops.daily_arrivals(booking)) == [
        (dt.date(2020, 1, 1), 1),
        (dt.date(2020, 1, 2), None),
        (dt.date(2020, 1, 3), 2),
    ]
    counts = rows_of(ops.daily_counts(booking))
    assert (None, 1) in counts


def test_no_known_date_gives_no_rows(spark):
    booking = local_table(spark, [(1, "a", None, None)], "booking")
    assert ops.daily_arrivals(booking).count() == 0


def test_spread_skips_gaps(spark):
    days = spark.createDataFrame(
        [(dt.date(2020, 1, d), c) for d, c in [(1, 1), (2, 2), (3, 9), (4, None)]],
        "booking_date date, counts bigint",
    )
    (median, spread), = [tuple(r) for r in ops.arrival_spread(days).collect()]
    assert median == 2.0
    assert abs(spread - 8 / 3) < 1e-12
    empty = days.where("counts > 100")
    assert [tuple(r) for r in ops.arrival_spread(empty).collect()] == [(None, None)]


def test_shift_relabels_day_before_and_cuts(spark):
    daily = spark.createDataFrame(
        [(dt.date(2016, 8, 1), 3), (dt.date(2016, 8, 2), None), (dt.date(2016, 8, 3), 5)],
        "booking_date date, n bigint",
    )
    got = rows_of(ops.arrivals_since(daily))
    assert got == [(dt.date(2016, 8, 1), None), (dt.date(2016, 8, 2), 5)]


def test_weekday_monday_is_zero(spark):
    days = spark.createDataFrame(
        [(dt.date(2024, 1, 1), 4), (dt.date(2024, 1, 7), None)], "booking_date date, counts bigint"
    )
    assert rows_of(ops.arrivals_by_weekday(days)) == [(0, 4), (6, 0)]


def test_report_writes_all_parts(spark, small_dir, tmp_path):
    out = str(tmp_path / "report")
    series = plans.arrivals_report(spark, small_dir, out)
    assert series.count() == plans.arrivals_since(spark, small_dir).count()
    for part in ("distribution", "spread", "weekday"):
        assert spark.read.parquet(f"{out}/{part}").count() > 0
