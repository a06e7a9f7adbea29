"""Plan shape: native operators stay in the JVM and scans are pruned."""

import re

import pytest

from custodia.operators import entries as E
from custodia.operators import upsert as U
from custodia.plans import arrivals, profile, text
from custodia.sources.tables import read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

NATIVE = [
    (profile, "inmate_features"),
    (profile, "ages_at_arrest"),
    (profile, "label_charges"),
    (profile, "charge_rollup"),
    (profile, "complete_feature_rows"),
    (profile, "feature_pair_counts"),
    (profile, "audit_constraints"),
    (profile, "mean_total_bail"),
    (arrivals, "arrivals_since"),
    (arrivals, "arrival_spread"),
    (text, "tfidf_weights"),
]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module,name", NATIVE, ids=[n for _, n in NATIVE])
def test_no_python_in_native_operators(spark, small_dir, module, name):
    plan = plan_of(getattr(module, name)(spark, small_dir))
    assert not [node for node in PYTHON_NODES if node in plan]


def test_typing_is_native(spark, small_dir):
    plan = plan_of(E.typed_entries(read_table(spark, small_dir, "raw_entries")))
    assert not [node for node in PYTHON_NODES if node in plan]


def test_scans_read_only_needed_columns(spark, small_dir):
    plan = plan_of(profile.race_counts(spark, small_dir))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert schema == "race:string"
    assert "PushedFilters: [In(race" in plan


def test_windows_over_entries_are_partitioned(spark, small_dir):
    typed = E.typed_entries(read_table(spark, small_dir, "raw_entries"))
    plan = plan_of(U.gate_pages(typed))
    windows = re.findall(r"Window \[.*?\], \[(.*?)\]", plan)
    assert windows and all(w.strip() for w in windows)


def test_hot_key_is_reduced_before_its_shuffle(spark, small_dir):
    typed = E.typed_entries(read_table(spark, small_dir, "raw_entries"))
    plan = plan_of(U.latest_entries(typed))
    assert "partial_max_by" in plan
