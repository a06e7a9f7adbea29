"""Text and classifier jobs over a table location."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custodia.operators import charges as charge_ops
from custodia.operators import classify as ops
from custodia.operators import text as text_ops
from custodia.plans.profile import booking_features
from custodia.session import cut, prepare, work_location
from custodia.sources.tables import read_table, spread


def _labelled(spark: SparkSession, location: str) -> DataFrame:
    flat = charge_ops.charges_flat(spread(read_table(prepare(spark), location, "charges")))
    return charge_ops.label_charges(flat)


def _tokens(spark: SparkSession, location: str, stop_words=()) -> DataFrame:
    flat = charge_ops.charges_flat(spread(read_table(prepare(spark), location, "charges")))
    return text_ops.charge_tokens(flat, stop_words)


def charge_tokens(spark: SparkSession, location: str, stop_words=()) -> DataFrame:
    """Terms of every charge description, without ``stop_words``."""
    return _tokens(spark, location, stop_words)


def stem_tokens(spark: SparkSession, location: str) -> DataFrame:
    return text_ops.stem_tokens(_tokens(spark, location))


def term_counts(spark: SparkSession, location: str, max_terms: int = text_ops.MAX_TERMS) -> DataFrame:
    """Counts of the ``max_terms`` most frequent terms in every description."""
    return text_ops.term_counts(_tokens(spark, location), max_terms)


def tfidf_weights(spark: SparkSession, location: str) -> DataFrame:
    return text_ops.tfidf_weights(_tokens(spark, location))


def stratified_split(spark: SparkSession, location: str, test: float = 0.3, seed: int = 13) -> DataFrame:
    """A seeded split with a share of ``test`` rows that keeps the share of violent charges."""
    return text_ops.stratified_split(_labelled(spark, location), test=test, seed=seed)


def booking_documents(spark: SparkSession, location: str) -> DataFrame:
    return text_ops.booking_documents(_labelled(spark, location))


def train_and_save(spark: SparkSession, location: str, models_root: str | None = None) -> str:
    """Fit both classifiers on all labelled charges and save them by name."""
    models_root = models_root or work_location(prepare(spark), "models")
    for name, model in ops.train_classifiers(_labelled(spark, location)).items():
        ops.persist_classifier(model, models_root, name)
    return models_root


def train_charge_classifiers(spark: SparkSession, location: str, models_root: str | None = None) -> DataFrame:
    """Whole training job; returns training rows scored by the reloaded models."""
    root = train_and_save(spark, location, models_root)
    loaded = {name: ops.load_classifier(root, name) for name in ops.MODEL_NAMES}
    rows = _labelled(spark, location).dropna(subset=["description", *ops.MODEL_NAMES])
    return ops.score(rows, loaded).select("booking_id", "charge_pos", "drug", "violent", "drug_pred", "violent_pred")


def score_charges(spark: SparkSession, location: str, models_root: str | None = None) -> DataFrame:
    """Predictions of the saved models for every flat charge.

    Without ``models_root`` the models are trained and saved first.
    """
    root = models_root or train_and_save(spark, location)
    loaded = {name: ops.load_classifier(root, name) for name in ops.MODEL_NAMES}
    flat = charge_ops.charges_flat(spread(read_table(prepare(spark), location, "charges")))
    return ops.score(flat.select("booking_id", "charge_pos", "description"), loaded).select(
        "booking_id", "charge_pos", "drug_pred", "violent_pred"
    )


def booking_predictions(spark: SparkSession, location: str, models_root: str | None = None) -> DataFrame:
    return ops.booking_predictions(score_charges(spark, location, models_root))


def predicted_booking_features(spark: SparkSession, location: str, models_root: str | None = None) -> DataFrame:
    """Clustering features with the drug and violent flags predicted from the descriptions."""
    features = booking_features(spark, location)
    flags = booking_predictions(spark, location, models_root).select(
        "booking_id", F.col("drug_pred").alias("drug"), F.col("violent_pred").alias("violent")
    )
    return features.drop("drug", "violent").join(flags, "booking_id", "left").select(features.columns)


def evaluate_booking_predictions(spark: SparkSession, location: str) -> DataFrame:
    """Judge the classifiers on whole bookings: on their joined text, and charge by charge.

    The models are fitted on the training charges of the split only.
    """
    labelled = _labelled(spark, location)
    train = text_ops.stratified_split(labelled).where(~F.col("is_test")).select(*text_ops.DOC)
    models = ops.train_classifiers(labelled.join(train, list(text_ops.DOC), "left_semi"))
    single = ops.booking_predictions(ops.score(labelled.select(*text_ops.DOC, "description"), models))
    merged = ops.score(text_ops.booking_documents(labelled), models)
    described = single.where("drug_pred IS NOT NULL").select(
        "booking_id", *[F.col(f"{name}_pred").alias(f"{name}_any") for name in ops.MODEL_NAMES]
    )
    return ops.booking_evaluation(
        merged.withColumnsRenamed({f"{name}_pred": f"{name}_merged" for name in ops.MODEL_NAMES}).join(described, "booking_id")
    )


def held_out(spark: SparkSession, location: str) -> DataFrame:
    """Test rows of the split, scored by models fitted on the training rows.

    The split is stratified on ``violent`` and reused for ``drug``.
    """
    labelled = _labelled(spark, location)
    split = text_ops.stratified_split(labelled)
    # Read by the fit and by the scoring: written once to the checkpoint folder.
    rows = cut(labelled.join(split.select(*text_ops.DOC, "is_test"), list(text_ops.DOC)))
    models = ops.train_classifiers(rows.where(~F.col("is_test")))
    return ops.score(rows.where(F.col("is_test")), models)


def _per_model(scored: DataFrame, fn) -> DataFrame:
    parts = [fn(scored, name, f"{name}_pred").select(F.lit(name).alias("model"), "*") for name in ops.MODEL_NAMES]
    return parts[0].unionByName(parts[1])


def classifier_accuracy(spark: SparkSession, location: str) -> DataFrame:
    return _per_model(held_out(spark, location), ops.accuracy)


def confusion_counts(spark: SparkSession, location: str) -> DataFrame:
    return _per_model(held_out(spark, location), ops.confusion_counts)


def _misclassified(scored: DataFrame) -> DataFrame:
    def one(df, label, pred):
        return ops.misclassified(df, label, pred).select(
            "booking_id", "charge_pos", "charge", "description",
            F.col(label).alias("label"), F.col(pred).alias("prediction"), "error_kind",
        )

    return _per_model(scored, one)


def misclassified_charges(spark: SparkSession, location: str) -> DataFrame:
    return _misclassified(held_out(spark, location))


def evaluate_charge_classifiers(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Whole evaluation job: held-out accuracy and confusion counts per model.

    The scored test rows are written once; the report and the list of
    misclassified rows are computed from the written copy.
    """
    spark = prepare(spark)
    output = output or work_location(spark, "evaluation")
    held_out(spark, location).write.parquet(f"{output}/scored")
    scored = spark.read.parquet(f"{output}/scored")
    _misclassified(scored).write.parquet(f"{output}/misclassified")

    def report(df, label, pred):
        y, p = F.col(label), F.col(pred)
        known = df.where(y.isNotNull() & p.isNotNull())
        return known.agg(
            F.count(F.lit(1)).alias("n_test"),
            F.avg((y == p).cast("double")).alias("accuracy"),
            F.count_if(y & p).alias("tp"),
            F.count_if(y & ~p).alias("fn"),
            F.count_if(~y & p).alias("fp"),
            F.count_if(~y & ~p).alias("tn"),
        )

    _per_model(scored, report).write.parquet(f"{output}/report")
    return spark.read.parquet(f"{output}/report")
