"""Stages of the corpus pipeline on rows whose ids are missing or repeated."""

import os
import random
from collections import Counter

import corpus_pipeline

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def test_stages_tell_rows_apart(spark):
    rng = random.Random(12)
    words = ["".join(rng.choices("aeilnorst", k=rng.randint(2, 8))) for _ in range(900)]
    texts = [" ".join(rng.choices(words, k=60)) for _ in range(12)]
    ids = [None, None, 3, 3, *range(4, 12)]
    rows = [(i, text, "en", "a", len(text)) for i, text in zip(ids, texts)]
    odd = [(None, "12 34", "en", "a", 5), (3, None, "en", "a", None), (3, texts[2], "en", "a", len(texts[2])), (None, texts[5], "en", "a", len(texts[5]))]

    def after(stage, given):
        found = stage(spark, spark.createDataFrame(given, SCHEMA), "")
        assert found.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        return Counter((row.doc_id, row.text) for row in found.collect())

    plain = Counter((i, text) for i, text, *_ in rows)
    assert after(corpus_pipeline.known_language, rows + odd[:2]) == plain
    assert after(corpus_pipeline.without_repeated_lines, rows) == plain
    assert after(corpus_pipeline.one_of_each_group, rows + odd[2:]) == plain
    mixed = after(corpus_pipeline.mixed_by_source, rows)
    assert set(mixed) == set(plain) and sum(mixed.values()) == 18
    encoded = corpus_pipeline.token_ids(spark, spark.createDataFrame(rows, SCHEMA), "")
    assert Counter(row.doc_id for row in encoded.collect()) == Counter(ids)


def test_stages_do_not_depend_on_the_number_of_cores(spark, tmp_path, monkeypatch):
    rng = random.Random(6)
    texts = ["".join(rng.choices("aeilnorst ", k=150)) for _ in range(300)]
    rows = [(i, texts[i % 250], "en", "ab"[i % 2], 150) for i in range(300)]
    spark.createDataFrame(rows, SCHEMA).repartition(12, "doc_id").write.parquet(str(tmp_path / "docs"))
    docs = spark.read.parquet(str(tmp_path / "docs"))

    def grown(work):
        def run(*args, **options):
            found = work(*args, **options)
            # Other executors join while the stage runs.
            spark.conf.set("spark.sql.leafNodeDefaultParallelism", 3)
            return found

        return run

    for stage, name in ((corpus_pipeline.one_of_each_group, "near_duplicates"), (corpus_pipeline.known_language, "language_predictions")):
        want = sorted(map(tuple, stage(spark, docs, "").collect()))
        with monkeypatch.context() as patch:
            patch.setattr(corpus_pipeline, name, grown(getattr(corpus_pipeline, name)))
            assert sorted(map(tuple, stage(spark, docs, "").collect())) == want
        spark.conf.unset("spark.sql.leafNodeDefaultParallelism")
    assert len(want) == 300


def test_numbered_rows_are_packed_tightly(spark, tmp_path):
    words = [f"word{i * i % 997}" for i in range(5000)]
    docs = spark.createDataFrame([(i, " ".join(words[i:] + words[:i])) for i in range(50)], "doc_id bigint, text string").coalesce(1)
    docs.write.option("compression", "snappy").parquet(str(tmp_path / "plain"))
    plain, packed = (
        sum(os.path.getsize(name.removeprefix("file://")) for name in table.inputFiles())
        for table in (spark.read.parquet(str(tmp_path / "plain")), corpus_pipeline.numbered(docs))
    )
    assert packed < 0.8 * plain
