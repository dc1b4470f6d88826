"""Model jobs: train and evaluate the sentiment classifiers, persist and reload the
fitted pipelines, and score reviews, requests and the corpus with them.

Fitted pipelines live below ``<spark.checkpoint.dir>/models/<kind>/<input>``; the
kind is part of the path so different classifiers never overwrite each other.
"""

from __future__ import annotations

import time
import uuid
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions.labels import label_ge4, sentiment_name
from reviewlens.operators import corpus as C
from reviewlens.operators import models as MD
from reviewlens.operators import naive_bayes as NB
from reviewlens.operators import terms as TM
from reviewlens.operators.evaluation import auc_by_part, binned_auc
from reviewlens.plans.corpus import corpus
from reviewlens.plans.messages import latest_review_versions
from reviewlens.session import materialize, slug, storage_path
from reviewlens.sources.tables import read_corpus_json, read_table, stop_word_list


def model_path(spark: SparkSession, kind: str, folder: str, version: str | None = None) -> str:
    parts = ["models", kind, slug(folder)]
    if version:
        parts.append(version)
    return storage_path(spark, *parts)


def _new_version() -> str:
    return time.strftime("%Y%m%dT%H%M%S", time.gmtime()) + "-" + uuid.uuid4().hex[:8]


def _labelled(spark, folder, chunk_files=None) -> DataFrame:
    """Labelled reviews of the corpus table, or of JSON chunk files if their paths are given."""
    reviews = corpus(spark, folder) if chunk_files is None else C.training_corpus(read_corpus_json(spark, chunk_files))
    return reviews.select("review_id", "text", "stars", label_ge4("stars").alias("label"))


def _stops(spark, folder):
    return stop_word_list(spark, folder, "features"), stop_word_list(spark, folder, "cleaning")


def _svm(spark, folder):
    feats, cleaning = _stops(spark, folder)
    return MD.svm_pipeline(feats, cleaning)


def _fit_and_report(pipeline: Pipeline, rows: DataFrame, parts: list[str], score_kind: str = "raw",
                    fitted_on: str | None = "train") -> tuple[PipelineModel, DataFrame]:
    """Fit on the rows of one part (or all) and report every part; each text is cleaned and counted once."""
    labelled = rows.select("part", "text", F.col("label").cast("double").alias("label"))
    fixed, rest, counts = MD.term_counts(pipeline.getStages(), labelled)
    fitted = MD.fit_counted(rest, counts if fitted_on is None else counts.filter(F.col("part") == fitted_on))
    scored = MD.score_counted(fitted, counts, score_kind).select("part", "label", "score")
    return PipelineModel(stages=fixed + fitted), auc_by_part(materialize(rows.sparkSession, scored), parts)


def fit_sentiment_svm(spark, folder, rows: DataFrame | None = None) -> PipelineModel:
    return MD.fit(_svm(spark, folder), _labelled(spark, folder) if rows is None else rows)


def train_svm_sentiment(spark, folder, chunk_files=None):
    """Fit cleaning + TF-IDF + linear SVM on all reviews, save it (overwrite), report in-sample AUC."""
    rows = _labelled(spark, folder, chunk_files).withColumn("part", F.lit("train"))
    model, report = _fit_and_report(_svm(spark, folder), rows, ["train"])
    MD.save(model, model_path(spark, "linear_svc", folder), overwrite=True)
    return report


def sentiment_model(spark, folder) -> PipelineModel:
    """The saved production pipeline; trained and saved first when none exists yet."""
    path = model_path(spark, "linear_svc", folder)
    if not MD.exists(spark, path):
        MD.save(fit_sentiment_svm(spark, folder), path, overwrite=True)
    return MD.load(path, expected_kind="linear_svc")


def train_svm_one_file(spark, folder, source_file: str | None = None):
    """Fit on one chunk file and report AUC on the same rows (an in-sample figure); not saved."""
    one = C.one_file(read_table(spark, folder, "review_corpus"), source_file)
    rows = one.select("review_id", "text", label_ge4("stars").alias("label")).withColumn("part", F.lit("train"))
    return _fit_and_report(_svm(spark, folder), rows, ["train"])[1]


def train_svm_holdout(spark, folder, chunk_files=None):
    """60/20/20 split; every stage fitted on train; strict save to a new model version."""
    rows = C.train_validation_test(_labelled(spark, folder, chunk_files))
    model, report = _fit_and_report(_svm(spark, folder), rows, ["train", "validation", "test"])
    MD.save(model, model_path(spark, "linear_svc_holdout", folder, _new_version()), overwrite=False)
    return report


def tune_svm_sentiment(spark, folder, reg_params=(0.0, 0.01, 0.1, 1.0)):
    """Fit the SVM with each regularisation on train rows and choose by AUC on validation rows.

    The chosen pipeline is saved and alone meets the test rows.  All models share one set of features.
    Ties go to the stronger regularisation; without both classes among the validation rows none is chosen.
    """
    rows = C.train_validation_test(_labelled(spark, folder)).select("part", "text", F.col("label").cast("double").alias("label"))
    fixed, (idf, _), counts = MD.term_counts(_svm(spark, folder).getStages(), rows)
    train, held_out = counts.filter("part = 'train'"), counts.filter("part = 'validation'")
    idf = idf.fit(train)
    fitted = {reg: [idf, MD.svm(reg).fit(idf.transform(train))] for reg in map(float, reg_params)}
    scored = reduce(DataFrame.unionByName, [
        MD.score_counted(stages, held_out).select(F.lit(str(reg)).alias("part"), "label", "score") for reg, stages in fitted.items()])
    found = {float(r.part): r.auc_roc for r in auc_by_part(materialize(spark, scored), [str(reg) for reg in fitted]).collect()}
    chosen = max((reg for reg in found if found[reg] is not None), key=lambda reg: (found[reg], reg), default=None)
    test_auc = None
    if chosen is not None:
        MD.save(PipelineModel(stages=fixed + fitted[chosen]), model_path(spark, "linear_svc_tuned", folder), overwrite=True)
        last = MD.score_counted(fitted[chosen], counts.filter("part = 'test'")).select("part", "label", "score")
        test_auc = auc_by_part(materialize(spark, last), ["test"]).first().auc_roc
    return spark.createDataFrame([(reg, auc, reg == chosen, test_auc if reg == chosen else None) for reg, auc in found.items()],
                                 "reg_param double, validation_auc double, chosen boolean, test_auc double")


def retrain_with_delivered_reviews(spark, folder, test_days: int = 30):
    """Would delivered reviews improve the model?  Fit with and without them, compare on the newest ones.

    Delivered reviews that the corpus lacks are split by when they were first seen: those of the last
    ``test_days`` days test both models and take no part in fitting.  The retrained pipeline is saved
    beside the current one, which stays in place.
    """
    known = read_table(spark, folder, "review_corpus").select("review_id")
    delivered = materialize(spark, latest_review_versions(spark, folder, write=False).filter("rating is not null")
                            .join(known, "review_id", "left_anti")
                            .select("text", label_ge4("rating").alias("label"), "first_seen"))
    cutoff = delivered.agg(F.max("first_seen") - F.make_dt_interval(hours=F.lit(24 * test_days))).scalar()
    fresh = delivered.select("text", "label", F.when(F.col("first_seen") > cutoff, "test").otherwise("fresh").alias("part"))
    rows = _labelled(spark, folder).select("text", "label", F.lit("corpus").alias("part")).unionByName(fresh)
    fixed, rest, counts = MD.term_counts(_svm(spark, folder).getStages(), rows.withColumn("label", F.col("label").cast("double")))
    test, scored = counts.filter("part = 'test'"), []
    for name, parts in (("current", ["corpus"]), ("retrained", ["corpus", "fresh"])):
        fitted = MD.fit_counted(rest, counts.filter(F.col("part").isin(parts)))
        scored.append(MD.score_counted(fitted, test).select(F.lit(name).alias("part"), "label", "score"))
    MD.save(PipelineModel(stages=fixed + fitted), model_path(spark, "linear_svc_retrained", folder), overwrite=True)
    report = auc_by_part(materialize(spark, scored[0].unionByName(scored[1])), ["current", "retrained"])
    n_fresh = counts.filter("part = 'fresh'").count()
    return report.select(F.col("part").alias("model"),
                         F.when(F.col("part") == "retrained", n_fresh).otherwise(0).cast("bigint").alias("n_fresh"),
                         F.col("n_rows").alias("n_test"), F.col("n_positive").alias("n_test_positive"), "auc_roc")


def train_from_json_chunks(spark, folder, chunk_files):
    """Fit the SVM pipeline on all lines with text of JSON chunk files; report lines and in-sample AUC per file."""
    lines = read_corpus_json(spark, chunk_files)
    rows = lines.filter(F.col("text").isNotNull()).select(
        "review_id", "text", label_ge4("stars").alias("label"), F.col("source_file").alias("part"))
    names = [r.source_file for r in lines.select("source_file").distinct().collect()]  # as many as files
    model, report = _fit_and_report(_svm(spark, folder), rows, names, fitted_on=None)
    MD.save(model, model_path(spark, "linear_svc_chunks", folder), overwrite=True)
    sizes = lines.groupBy("source_file").agg(F.count("*").alias("n_lines"))
    return sizes.join(report.withColumnRenamed("part", "source_file"), "source_file").select("source_file", "n_lines", "n_rows", "n_positive", "auc_roc")


def model_comparison(spark, folder):
    """Held-out AUC of the three classifiers, fitted on the train rows of one shared 60/20/20 split."""
    rows = materialize(spark, C.train_validation_test(_labelled(spark, folder)))
    feats, cleaning = _stops(spark, folder)
    sizes = rows.agg(*[F.count(F.when(F.col("part") == p, 1)).alias(f"n_{p}") for p in ("train", "validation", "test")])
    reports = []
    for name, pipeline, score in [("linear_svm", MD.svm_pipeline(feats, cleaning), "raw"),
                                  ("naive_bayes", MD.naive_bayes_pipeline(feats), "probability"),
                                  ("boosted_trees", MD.gbt_pipeline(feats, cleaning, seed=42), "raw")]:
        _, report = _fit_and_report(pipeline, rows, ["validation", "test"], score)
        reports.append(report.agg(*[F.max(F.when(F.col("part") == p, F.col("auc_roc"))).alias(f"{p}_auc")
                                    for p in ("validation", "test")]).select(F.lit(name).alias("model"), "*"))
    found = reports[0].unionByName(reports[1]).unionByName(reports[2])
    return found.crossJoin(F.broadcast(sizes)).select(  # sizes is one row
        "model", "n_train", "n_validation", "n_test", "validation_auc", "test_auc")


def train_naive_bayes(spark, folder, train_fraction: float = 0.8, chunk_files=None):
    """Hashed term counts + multinomial naive Bayes, ranked by class-1 posterior."""
    feats, _ = _stops(spark, folder)
    rows = C.train_test(_labelled(spark, folder, chunk_files), train_fraction)
    model, report = _fit_and_report(MD.naive_bayes_pipeline(feats), rows, ["train", "test"], "probability")
    MD.save(model, model_path(spark, "naive_bayes", folder), overwrite=True)
    return report


def _gbt(spark, folder, rows, parts):
    feats, cleaning = _stops(spark, folder)
    return _fit_and_report(MD.gbt_pipeline(feats, cleaning, seed=42), rows, parts)


def train_gbt(spark, folder, train_fraction: float = 0.6, chunk_files=None):
    rows = C.train_test(_labelled(spark, folder, chunk_files), train_fraction)
    model, report = _gbt(spark, folder, rows, ["train", "test"])
    MD.save(model, model_path(spark, "gbt", folder), overwrite=True)
    return report


def train_gbt_holdout(spark, folder, chunk_files=None):
    rows = C.train_validation_test(_labelled(spark, folder, chunk_files))
    model, report = _gbt(spark, folder, rows, ["train", "validation", "test"])
    MD.save(model, model_path(spark, "gbt_holdout", folder, _new_version()), overwrite=False)
    return report


def _nb_inputs(spark, folder):
    feats, _ = _stops(spark, folder)
    labelled = _labelled(spark, folder)
    toks = TM.filtered_tokens(labelled, feats, keep=("label",))
    counts = TM.hashed_counts(toks, keep=("label",))
    return labelled.select("review_id", "label"), counts


def naive_bayes_weights(spark, folder):
    labelled, counts = _nb_inputs(spark, folder)
    return NB.weights(counts, labelled.select("review_id", "label"))


def business_sentiment_drivers(spark, folder, k: int = 10):
    """The words in each business's delivered reviews that speak most for it and most against it."""
    feats, _ = _stops(spark, folder)
    reviews = C.distinct_versions(read_table(spark, folder, "review_corpus")).withColumn("label", label_ge4("stars"))
    counts = TM.hashed_counts(TM.filtered_tokens(reviews, feats, keep=("label",)), keep=("label",))
    w = materialize(spark, NB.weights(counts, reviews.select("review_id", "label")))
    tokens = TM.filtered_tokens(latest_review_versions(spark, folder, write=False), feats, keep=("title",))
    return NB.sentiment_drivers(TM.term_counts(tokens, keep=("title",), one_row_each=True).filter("term <> ''"), w, k)


def suspect_star_labels(spark, folder, folds: int = 5):
    """Historical reviews with the verdict of a model that never saw their text, to find stars that contradict it."""
    rows = (C.distinct_versions(read_table(spark, folder, "review_corpus").filter(F.col("stars").isNotNull()))
            .withColumn("label", label_ge4("stars").cast("double"))
            .withColumn("fold", C.split_bucket("text", folds).cast("int")))
    scored = MD.out_of_fold_scores(_svm(spark, folder), rows, folds)
    prediction = F.when(F.col("score") > 0, 1.0).when(F.col("score").isNotNull(), 0.0)
    return scored.withColumn("prediction", prediction).select(
        "review_id", "stars", "text", F.col("label").cast("int").alias("label"), "fold", "score", "prediction",
        (F.col("prediction") != F.col("label")).alias("suspect"))


def naive_bayes_score_requests(spark, folder):
    feats, _ = _stops(spark, folder)
    w = materialize(spark, naive_bayes_weights(spark, folder))
    req = read_table(spark, folder, "score_requests").select(
        F.col("request_id").alias("review_id"), "text")
    counts = TM.hashed_counts(TM.filtered_tokens(req.fillna({"text": ""}), feats))
    docs = req.select("review_id", F.col("text").isNotNull().alias("has_text"))
    scored = NB.score(docs, counts, w, "review_id")
    return scored.select(F.col("review_id").alias("request_id"), "probability", "prediction",
                         sentiment_name("prediction").alias("sentiment"))


def approx_auc_roc(spark, folder, bins: int = 1000):
    labelled, counts = _nb_inputs(spark, folder)
    w = materialize(spark, NB.weights(counts, labelled))
    docs = labelled.select("review_id", "label", F.lit(True).alias("has_text"))
    scored = NB.score(docs, counts.select("review_id", "bucket", "count"), w, "review_id")
    scored = materialize(spark, scored.select(F.col("probability").alias("score"), "label"))
    return binned_auc(scored, bins=bins)


def persist_sentiment_model(spark, folder, overwrite: bool = True):
    """Fit the production pipeline and save it; without overwrite a new version folder is used."""
    model = fit_sentiment_svm(spark, folder)
    path = model_path(spark, "linear_svc", folder) if overwrite else \
        model_path(spark, "linear_svc_versions", folder, _new_version())
    MD.save(model, path, overwrite=overwrite)
    reloaded = MD.load(path, expected_kind="linear_svc")
    return spark.createDataFrame(
        [(path, "linear_svc", bool(overwrite), len(reloaded.stages),
          ",".join(type(s).__name__ for s in reloaded.stages))],
        "path string, model_kind string, overwrite boolean, n_stages int, stages string")


def reload_model_check(spark, folder):
    """Score requests, save strictly, reload as the expected kind, score again, compare."""
    model = fit_sentiment_svm(spark, folder)
    req = read_table(spark, folder, "score_requests").select("request_id", "text")
    before = MD.score(model, req).select("request_id", F.col("prediction").alias("prediction_before"))
    path = model_path(spark, "linear_svc_versions", folder, _new_version())
    MD.save(model, path, overwrite=False)
    again = MD.load(path, expected_kind="linear_svc")
    after = MD.score(again, req).select("request_id", F.col("prediction").alias("prediction_after"))
    return (before.join(after, "request_id")
                  .withColumn("same", F.col("prediction_before").eqNullSafe(F.col("prediction_after"))))


def score_requests_adhoc(spark, folder):
    model = sentiment_model(spark, folder)
    req = read_table(spark, folder, "score_requests").select("request_id", "text")
    scored = MD.score(model, req)
    return scored.select("request_id", "text", "prediction", sentiment_name("prediction").alias("sentiment"))


def score_sentences(spark, folder, sentences: list[str]) -> DataFrame:
    """Score a few literal sentences with the saved pipeline: text, prediction, sentiment."""
    model = sentiment_model(spark, folder)
    df = spark.createDataFrame([(t,) for t in sentences], "text string")
    scored = MD.score(model, df)
    return scored.select("text", "prediction", sentiment_name("prediction").alias("sentiment"))


def score_review_corpus(spark, folder, write: bool = True):
    """Backfill predictions for every training review; written to a predictions table."""
    model = sentiment_model(spark, folder)
    rows = _labelled(spark, folder)
    scored = MD.score(model, rows.select("review_id", "stars", "label", "text"))
    out = scored.select("review_id", "stars", "label", "prediction",
                        sentiment_name("prediction").alias("sentiment"))
    if not write:
        return out
    path = storage_path(spark, "tables", "corpus_predictions", slug(folder))
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
