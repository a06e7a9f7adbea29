"""Drug and violent text classifiers over charge descriptions.

The model is an MLlib ``PipelineModel`` whose stages include the text
preparation, so a saved model scores raw descriptions:

    normalise (native regex) -> tokenise (native regex) -> Porter stem
    (pandas UDF) -> drop stop words -> counts over the 500 most frequent
    terms -> smoothed IDF weights, no row normalisation -> L2 logistic
    regression with inverse strength C = 1.

Text is featurised once and both labels are fitted on the same cached
features.  The fitted stages are built-in MLlib models (CountVectorizer,
ElementwiseProduct, LogisticRegression) plus two small text stages that
save and load with the default parameter writer.
"""

from __future__ import annotations

import numpy as np
from pyspark import keyword_only
from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Binarizer, CountVectorizerModel, ElementwiseProduct, StopWordsRemover
from pyspark.ml.linalg import Vectors
from pyspark.ml.stat import Summarizer
from pyspark.ml.param.shared import HasInputCol, HasOutputCol, Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custodia.functions import text as T
from custodia.operators import text as text_ops
from custodia.session import ship_package

MODEL_NAMES = ("drug", "violent")
# Regularisation of the logistic regression: inverse strength C.
INVERSE_REGULARISATION = 1.0


class DescriptionTokenizer(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Normalised tokens of a text column.

    NULL text gives no tokens, and ``_has_text`` remembers it so that the
    prediction for a NULL description is NULL.
    """

    @keyword_only
    def __init__(self, inputCol="description", outputCol="tokens"):
        super().__init__()
        self._set(inputCol=inputCol, outputCol=outputCol)

    def _transform(self, df: DataFrame) -> DataFrame:
        text = F.col(self.getInputCol())
        tokens = T.tokenize(T.normalize_text(F.coalesce(text, F.lit(""))))
        return df.withColumns({self.getOutputCol(): tokens, "_has_text": text.isNotNull()})


class TokenStemmer(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Porter stems of a token-array column."""

    @keyword_only
    def __init__(self, inputCol="tokens", outputCol="stems"):
        super().__init__()
        self._set(inputCol=inputCol, outputCol=outputCol)

    def _transform(self, df: DataFrame) -> DataFrame:
        ship_package(df.sparkSession)
        return df.withColumn(self.getOutputCol(), T.stem_tokens(F.col(self.getInputCol())))


class TopTermsVectorizer(Estimator, HasInputCol, HasOutputCol):
    """Counts over the ``maxTerms`` most frequent terms (ties by term).

    Each row stands for ``_weight`` equal ones.
    """

    maxTerms = Param(Params._dummy(), "maxTerms", "vocabulary size", TypeConverters.toInt)

    @keyword_only
    def __init__(self, inputCol="terms", outputCol="counts", maxTerms=text_ops.MAX_TERMS):
        super().__init__()
        self._set(inputCol=inputCol, outputCol=outputCol, maxTerms=maxTerms)

    def _fit(self, df: DataFrame) -> CountVectorizerModel:
        tokens = df.select(F.col(self.getInputCol()).alias("tokens"), "_weight")
        # The vocabulary is capped at maxTerms rows by construction.
        vocab = [r["term"] for r in text_ops.vocabulary(tokens, self.getOrDefault(self.maxTerms), "_weight").collect()]
        return CountVectorizerModel.from_vocabulary(
            vocab or ["<none>"], inputCol=self.getInputCol(), outputCol=self.getOutputCol()
        )


class SmoothIdf(Estimator, HasInputCol, HasOutputCol):
    """Scale counts by ln((1 + N) / (1 + df)) + 1 (the +1 keeps common terms).

    N and df count each row ``_weight`` times.
    """

    @keyword_only
    def __init__(self, inputCol="counts", outputCol="features"):
        super().__init__()
        self._set(inputCol=inputCol, outputCol=outputCol)

    def _fit(self, df: DataFrame) -> ElementwiseProduct:
        present = Binarizer(inputCol=self.getInputCol(), outputCol="_present").transform(df)
        row = present.select(
            Summarizer.sum(F.col("_present"), F.col("_weight")).alias("df"), F.sum("_weight").alias("n")
        ).first()
        n, df_counts = row["n"] or 0, row["df"].toArray()
        idf = np.log((1.0 + n) / (1.0 + df_counts)) + 1.0
        return ElementwiseProduct(scalingVec=Vectors.dense(idf), inputCol=self.getInputCol(), outputCol=self.getOutputCol())


def text_stages(stop_words=None) -> list:
    """The transformer stages that turn a description into terms."""
    if stop_words is None:
        stop_words = StopWordsRemover.loadDefaultStopWords("english")
    return [
        DescriptionTokenizer(inputCol="description", outputCol="_tokens"),
        TokenStemmer(inputCol="_tokens", outputCol="_stems"),
        StopWordsRemover(
            inputCol="_stems", outputCol="_terms", stopWords=T.prepare_stop_words(stop_words), caseSensitive=True
        ),
    ]


def fit_features(rows: DataFrame, stop_words=None):
    """Fit the TF-IDF stages once; returns (fitted stages, featured rows).

    The terms are computed once and kept while the vocabulary and the
    document frequencies are fitted, so stemming runs a single time.  The
    returned rows are persisted; the caller unpersists them.
    """
    stages = text_stages(stop_words)
    terms = PipelineModel(stages=stages).transform(rows).persist()
    vectorizer = TopTermsVectorizer(inputCol="_terms", outputCol="_counts").fit(terms)
    counted = vectorizer.transform(terms)
    weights = SmoothIdf(inputCol="_counts", outputCol="features").fit(counted)
    featured = weights.transform(counted).drop("_tokens", "_stems", "_terms", "_counts").persist()
    featured.count()
    terms.unpersist()
    return [*stages, vectorizer, weights], featured


def _classifier(label: str, n_rows: float) -> LogisticRegression:
    # sum(log-loss) + ||w||^2 / (2C) equals Spark's mean(log-loss) +
    # regParam / 2 * ||w||^2 with regParam = 1 / (C * n).
    return LogisticRegression(
        featuresCol="features",
        labelCol="_label",
        weightCol="_weight",
        predictionCol=f"{label}_pred_raw",
        probabilityCol=f"{label}_probability",
        rawPredictionCol=f"{label}_raw",
        regParam=1.0 / (INVERSE_REGULARISATION * max(n_rows, 1)),
        elasticNetParam=0.0,
        standardization=False,
        maxIter=100,
        tol=1e-6,
    )


def train_classifiers(labelled: DataFrame, labels=MODEL_NAMES, stop_words=None) -> dict[str, PipelineModel]:
    """Fit one text classifier per label on rows with text and that label.

    Returns ``{label: PipelineModel}``; each model maps a ``description``
    column to a boolean ``<label>_pred`` column.  Charges that share their
    description and labels are one row with their number as its weight, so
    the fit reads the distinct descriptions only and has the same optimum.
    A label that no row has gives a model that always predicts false.
    """
    rows = (
        labelled.where(F.col("description").isNotNull())
        .groupBy("description", *labels)
        .agg(F.count(F.lit(1)).alias("_weight"))
    )
    if rows.isEmpty():
        rows = rows.sparkSession.createDataFrame([("", *[None] * len(labels), 1)], rows.schema)
    stages, featured = fit_features(rows, stop_words)
    try:
        models = {}
        for label in labels:
            train = featured.where(F.col(label).isNotNull()).withColumn("_label", F.col(label).cast("double"))
            n_rows = train.agg(F.sum("_weight")).first()[0]
            lr = _classifier(label, n_rows or 0).fit(train if n_rows else featured.withColumn("_label", F.lit(0.0)))
            models[label] = PipelineModel(stages=[*stages, lr, PredictionFlag(label=label)])
        return models
    finally:
        featured.unpersist()


class PredictionFlag(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Boolean ``<label>_pred`` from the regression output; drops work columns."""

    label = Param(Params._dummy(), "label", "label name", TypeConverters.toString)

    @keyword_only
    def __init__(self, label="drug"):
        super().__init__()
        self._set(label=label)

    def _transform(self, df: DataFrame) -> DataFrame:
        label = self.getOrDefault(self.label)
        pred = F.when(F.col("_has_text"), F.col(f"{label}_pred_raw") == 1.0)
        work = [
            "_has_text", "_tokens", "_stems", "_terms", "_counts", "features",
            f"{label}_raw", f"{label}_probability", f"{label}_pred_raw",
        ]
        return df.withColumn(f"{label}_pred", pred).drop(*work)


def persist_classifier(model: PipelineModel, root: str, name: str) -> str:
    if name not in MODEL_NAMES:
        raise ValueError(f"unknown model {name!r}; expected one of {MODEL_NAMES}")
    path = f"{root.rstrip('/')}/{name}"
    model.write().overwrite().save(path)
    return path


def load_classifier(root: str, name: str) -> PipelineModel:
    if name not in MODEL_NAMES:
        raise ValueError(f"unknown model {name!r}; expected one of {MODEL_NAMES}")
    return PipelineModel.load(f"{root.rstrip('/')}/{name}")


def _feature_key(model: PipelineModel):
    """What the text and TF-IDF stages of a fitted model compute."""
    stages = model.stages[:-2]
    key = []
    for stage in stages:
        if isinstance(stage, CountVectorizerModel):
            key.append(("vocabulary", tuple(stage.vocabulary)))
        elif isinstance(stage, ElementwiseProduct):
            key.append(("weights", tuple(stage.getScalingVec().toArray())))
        elif isinstance(stage, StopWordsRemover):
            key.append(("stop", tuple(stage.getStopWords())))
        else:
            key.append((type(stage).__name__, stage.getInputCol(), stage.getOutputCol()))
    return tuple(key)


def score(flat: DataFrame, models: dict[str, PipelineModel]) -> DataFrame:
    """Add ``<label>_pred`` for each model; NULL description, NULL prediction.

    Models fitted together share their text and TF-IDF stages; then the
    descriptions are featurised once and every regression reads the same
    features, instead of tokenising and stemming once per model.
    """
    fitted = list(models.items())
    if len(fitted) > 1 and len({_feature_key(m) for _, m in fitted}) == 1:
        out = PipelineModel(stages=fitted[0][1].stages[:-2]).transform(flat)
        for _, model in fitted:
            out = model.stages[-2].transform(out)
        preds = {f"{label}_pred": F.when(F.col("_has_text"), F.col(f"{label}_pred_raw") == 1.0) for label, _ in fitted}
        work = ["_has_text", "_tokens", "_stems", "_terms", "_counts", "features"]
        for label, _ in fitted:
            work += [f"{label}_raw", f"{label}_probability", f"{label}_pred_raw"]
        return out.withColumns(preds).drop(*work)
    out = flat
    for _label, model in fitted:
        out = model.transform(out)
    return out


def accuracy(df: DataFrame, label: str, pred: str) -> DataFrame:
    """Share of rows with a label whose prediction equals it.

    A missing prediction (no description) counts as wrong.
    """
    known = df.where(F.col(label).isNotNull())
    right = F.coalesce(F.col(label) == F.col(pred), F.lit(False))
    return known.agg(F.avg(right.cast("double")).alias("accuracy"))


def confusion_counts(df: DataFrame, label: str, pred: str) -> DataFrame:
    y, p = F.col(label), F.col(pred)
    known = df.where(y.isNotNull() & p.isNotNull())
    return known.agg(
        F.count_if(y & p).alias("tp"),
        F.count_if(y & ~p).alias("fn"),
        F.count_if(~y & p).alias("fp"),
        F.count_if(~y & ~p).alias("tn"),
    )


def misclassified(df: DataFrame, label: str, pred: str) -> DataFrame:
    y, p = F.col(label), F.col(pred)
    return df.where(y.isNotNull() & p.isNotNull() & (y != p)).withColumn(
        "error_kind", F.when(y, F.lit("false_negative")).otherwise(F.lit("false_positive"))
    )


def booking_predictions(scored: DataFrame) -> DataFrame:
    """A booking is predicted true when any of its charges is."""
    return scored.groupBy("booking_id").agg(
        F.bool_or("violent_pred").alias("violent_pred"), F.bool_or("drug_pred").alias("drug_pred")
    )


def booking_evaluation(judged: DataFrame, labels=MODEL_NAMES, methods=("merged", "any")) -> DataFrame:
    """Confusion counts and accuracy of booking-level predictions, per model and method.

    ``judged`` holds each label and its predictions ``<label>_<method>``.
    Bookings without the label or without a description to predict from are
    left out.  Every model and method has a row, also when no booking is left.
    """

    def counts(label: str, method: str):
        y, p = F.col(label), F.col(f"{label}_{method}")
        right, n = F.count_if(y == p), F.count_if(y.isNotNull() & p.isNotNull())
        return F.struct(
            F.lit(label).alias("model"),
            F.lit(method).alias("method"),
            n.alias("n"),
            F.count_if(y & p).alias("tp"),
            F.count_if(y & ~p).alias("fn"),
            F.count_if(~y & p).alias("fp"),
            F.count_if(~y & ~p).alias("tn"),
            F.try_divide(right, n).alias("accuracy"),
        )

    return judged.agg(F.array(*[counts(label, method) for label in labels for method in methods]).alias("rows")).select(
        F.inline("rows")
    )
