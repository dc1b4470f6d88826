"""Sentiment pipelines: build, fit, persist, reload and score.

Every model is saved as one fitted ``PipelineModel`` (cleaning, tokens, stop words,
hashed term counts, IDF where used, classifier), so scoring reuses the fitted feature
stages instead of refitting them on the rows being scored.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark import keyword_only
from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import GBTClassifier, LinearSVC, NaiveBayes
from pyspark.ml.feature import HashingTF, IDF, StopWordsRemover, Tokenizer, VarianceThresholdSelector
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param.shared import HasInputCol, HasOutputCol, Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions.hashing import NUM_BUCKETS
from reviewlens.functions.text import clean_text
from reviewlens.session import materialize, path_exists

MODEL_KINDS = {
    "linear_svc": "org.apache.spark.ml.classification.LinearSVCModel",
    "naive_bayes": "org.apache.spark.ml.classification.NaiveBayesModel",
    "gbt": "org.apache.spark.ml.classification.GBTClassificationModel",
}


CLEAN_TEXT = "clean_text"


class ReviewCleaner(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Pipeline stage that writes the cleaned review text (letters only, word tokens,
    lower case, cleaning stop words removed).  NULL text becomes ""."""

    stopWords = Param(Params._dummy(), "stopWords", "cleaning stop words (lower case)",
                      typeConverter=TypeConverters.toListString)

    @keyword_only
    def __init__(self, inputCol: str = "text", outputCol: str = CLEAN_TEXT,
                 stopWords: list[str] | None = None):
        super().__init__()
        self._setDefault(stopWords=[])
        kwargs = self._input_kwargs
        self._set(**kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        words = self.getOrDefault(self.stopWords)
        text = F.coalesce(F.col(self.getInputCol()), F.lit(""))
        return dataset.withColumn(self.getOutputCol(), clean_text(text, words))


def feature_stages(feature_stop_words: list[str], cleaning_stop_words: list[str] | None,
                   use_idf: bool, num_features: int = NUM_BUCKETS) -> list:
    stages = []
    text_col = "text"
    if cleaning_stop_words is not None:
        stages.append(ReviewCleaner(inputCol="text", outputCol=CLEAN_TEXT,
                                    stopWords=sorted(set(cleaning_stop_words))))
        text_col = CLEAN_TEXT
    stages += [
        Tokenizer(inputCol=text_col, outputCol="words"),
        StopWordsRemover(inputCol="words", outputCol="filtered",
                         stopWords=sorted(set(feature_stop_words)), caseSensitive=False),
        HashingTF(inputCol="filtered", outputCol="tf" if use_idf else "features",
                  numFeatures=num_features),
    ]
    if use_idf:
        stages.append(IDF(inputCol="tf", outputCol="features"))
    return stages


def svm(reg_param: float = 0.1) -> LinearSVC:
    return LinearSVC(featuresCol="features", labelCol="label", maxIter=10, regParam=reg_param)


def svm_pipeline(feature_stop_words, cleaning_stop_words=None) -> Pipeline:
    clf = svm()
    return Pipeline(stages=feature_stages(feature_stop_words, cleaning_stop_words, True) + [clf])


def naive_bayes_pipeline(feature_stop_words) -> Pipeline:
    clf = NaiveBayes(featuresCol="features", labelCol="label", smoothing=1.0, modelType="multinomial")
    return Pipeline(stages=feature_stages(feature_stop_words, None, False) + [clf])


def gbt_pipeline(feature_stop_words, cleaning_stop_words=None, seed: int = 42) -> Pipeline:
    """Boosted trees on the TF-IDF features.

    Spark's tree learner stores every training row as a dense array of binned values, so columns
    that are constant on the training rows are left out first: no tree can split on them.
    """
    selector = VarianceThresholdSelector(featuresCol="features", outputCol="selected", varianceThreshold=0.0)
    clf = GBTClassifier(featuresCol="selected", labelCol="label", maxIter=10, maxDepth=5, seed=seed)
    return Pipeline(stages=feature_stages(feature_stop_words, cleaning_stop_words, True) + [selector, clf])


def term_counts(stages: list, rows: DataFrame) -> tuple[list, list, DataFrame]:
    """Clean, tokenise and count the terms of all texts once, and store the counts.

    ``stages`` are those of a pipeline.  Returns the ones that need no fitting, the rest, and the stored
    rows: the columns of ``rows`` with the counts in place of ``text``.  NULL text counts as empty.
    """
    split = next(i for i, stage in enumerate(stages) if isinstance(stage, Estimator))
    fixed, rest = stages[:split], stages[split:]
    counted = PipelineModel(stages=fixed).transform(rows.withColumn("text", F.coalesce("text", F.lit(""))))
    kept = [c for c in rows.columns if c != "text"]
    return fixed, rest, materialize(rows.sparkSession, counted.select(*kept, fixed[-1].getOutputCol()))


def fit_counted(stages: list, counts: DataFrame, most_cells: int = 1 << 28) -> list:
    """Fit the last stages of a pipeline on stored term counts; returns the fitted stages.

    Tree learners keep every training row as a dense array of whole numbers.  They are fitted on a sample
    of rows when rows times columns exceed ``most_cells`` (4 bytes each, over the whole cluster); no
    column is ever left out for size.  Other classifiers always see all rows.
    """
    *features, classifier = stages
    fitted = Pipeline(stages=features).fit(counts)
    rows = fitted.transform(counts)
    if isinstance(classifier, GBTClassifier):
        rows = within_cells(rows, classifier.getFeaturesCol(), most_cells)
    return fitted.stages + [classifier.fit(rows)]


def within_cells(rows: DataFrame, features: str, most_cells: int) -> DataFrame:
    """``rows``, or an even sample of them that holds about ``most_cells`` values of ``features``."""
    first = rows.select(features).first()
    cells = rows.count() * first[0].size if first else 0
    return rows if cells <= most_cells else rows.sample(most_cells / cells, seed=42)


def fit(pipeline: Pipeline, train: DataFrame) -> PipelineModel:
    """Fit on training rows.  Later passes over them read stored term counts, not texts."""
    rows = train.select("text", F.col("label").cast("double").alias("label"))
    fixed, rest, counts = term_counts(pipeline.getStages(), rows)
    return PipelineModel(stages=fixed + fit_counted(rest, counts))


def score_counted(stages: list, counts: DataFrame, score_kind: str = "raw") -> DataFrame:
    """Add ``score`` to stored term counts by the fitted last stages of a pipeline."""
    scored = PipelineModel(stages=stages).transform(counts)
    vector = "probability" if score_kind == "probability" else "rawPrediction"
    return scored.select(*counts.columns, vector_to_array(F.col(vector))[1].alias("score"))


def out_of_fold_scores(pipeline: Pipeline, rows: DataFrame, folds: int) -> DataFrame:
    """Add ``score`` to labelled rows, each by a model whose stages were all fitted on the other folds.

    ``rows`` has ``fold`` from 0 to ``folds`` - 1, and ``label``.  The score is NULL if the other folds lack a class.
    Texts are cleaned and counted once for all models.
    """
    _, rest, counts = term_counts(pipeline.getStages(), rows.withColumn("_text", F.col("text")))
    held = {(r.fold, r.label) for r in counts.select("fold", "label").distinct().collect()}  # at most two for each fold
    scored = []
    for fold in range(folds):
        own = counts.filter(F.col("fold") == fold)
        if len({label for other, label in held if other != fold}) == 2:
            own = score_counted(fit_counted(rest, counts.filter(F.col("fold") != fold)), own)
        else:
            own = own.withColumn("score", F.lit(None).cast("double"))
        scored.append(own.withColumn("text", F.col("_text")).select(*rows.columns, "score"))
    return reduce(DataFrame.unionByName, scored)


def cleans(model: PipelineModel) -> bool:
    """Whether the pipeline starts by cleaning the text."""
    return isinstance(model.stages[0], ReviewCleaner)


def score(model: PipelineModel, df: DataFrame, score_kind: str = "raw", also: Sequence[str] = ()) -> DataFrame:
    """Add ``prediction`` and ``score`` (raw class-1 score, or class-1 probability).

    NULL text is scored as "" and then given NULL prediction and score.  ``also`` names columns that
    the pipeline makes on the way and that stay in the result.
    """
    keep = df.columns
    prepared = df.withColumn("_text_missing", F.col("text").isNull()).withColumn(
        "text", F.coalesce("text", F.lit("")))
    out = model.transform(prepared)
    vec = "probability" if score_kind == "probability" else "rawPrediction"
    s = vector_to_array(F.col(vec))[1]
    return out.select(
        *[F.col(c) for c in keep if c != "text"],
        F.when(~F.col("_text_missing"), F.col("text")).alias("text"),
        F.when(~F.col("_text_missing"), F.col("prediction")).alias("prediction"),
        F.when(~F.col("_text_missing"), s).alias("score"), *also).select(*keep, "prediction", "score", *also)


def save(model: PipelineModel, path: str, overwrite: bool) -> str:
    """Persist a fitted pipeline; without ``overwrite`` an existing path is an error."""
    if overwrite:
        model.write().overwrite().save(path)
    else:
        model.save(path)
    return path


def classifier_kind(model: PipelineModel) -> str:
    last = model.stages[-1]
    return last._java_obj.getClass().getName() if hasattr(last, "_java_obj") else type(last).__name__


def load(path: str, expected_kind: str | None = None) -> PipelineModel:
    """Reload a saved pipeline; with ``expected_kind`` a model of another kind is an error."""
    model = PipelineModel.load(path)
    if expected_kind is not None:
        want = MODEL_KINDS[expected_kind]
        got = classifier_kind(model)
        if got != want:
            raise TypeError(f"model at {path} is a {got.rsplit('.', 1)[-1]}, expected {want.rsplit('.', 1)[-1]}")
    return model


def exists(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, path)
