import datetime as dt

from conftest import  norm
from custodia.operators.classify import booking_evaluation
from custodia.plans import text as text_jobs

UTC = dt.timezone.utc


def test_booking_evaluation_has_a_row_for_each_model_and_method(spark):
    columns = "drug boolean, drug_merged boolean, drug_any boolean, violent boolean, violent_merged boolean, violent_any boolean"
    rows = [(True, False, True, None, True, True), (False, False, True, None, False, False)]
    got = [tuple(r) for r in booking_evaluation(spark.createDataFrame(rows, columns)).collect()]
    assert sorted(got, key=lambda r: r[:2]) == [
        ("drug", "any", 2, 1, 0, 1, 0, 0.5),
        ("drug", "merged", 2, 0, 1, 0, 1, 0.5),
        ("violent", "any", 0, 0, 0, 0, 0, None),
        ("violent", "merged", 0, 0, 0, 0, 0, None),
    ]


def test_predictions_for_whole_bookings(spark, small_dir):
    found = {(r.model, r.method): r for r in text_jobs.evaluate_booking_predictions(spark, small_dir).collect()}
    assert len(found) == 4
    for model in ("drug", "violent"):
        one, other = found[model, "any"], found[model, "merged"]
        assert one.accuracy >= 0.9 and (one.n, one.tp + one.fn) == (other.n, other.tp + other.fn)


def test_predicted_features_differ_only_in_the_two_flags(spark, small_dir):
    rule = {r.booking_id: r for r in text_jobs.booking_features(spark, small_dir).collect()}
    got = text_jobs.predicted_booking_features(spark, small_dir).collect()
    assert len(got) == len(rule) and all(tuple(r)[:-2] == tuple(rule[r.booking_id])[:-2] for r in got)
    known = [r for r in got if r.drug is not None and rule[r.booking_id].drug is not None]
    assert sum(r.drug == rule[r.booking_id].drug for r in known) >= 0.9 * len(known)
