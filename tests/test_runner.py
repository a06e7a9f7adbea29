import os

from custodia.__main__ import main


def test_runner_writes_a_result(spark, small_dir, tmp_path):
    out = str(tmp_path / "race_counts")
    assert main(["race_counts", small_dir, "--output", out]) == 0
    assert spark.read.parquet(out).count() == 5
    assert os.path.isdir(out)
