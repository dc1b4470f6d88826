"""Pipelines: planted corpus, persistence, kind check, closed-form naive Bayes."""

import math
import os
import uuid

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayesModel
from pyspark.sql import functions as F

from reviewlens.functions.hashing import NUM_BUCKETS
from reviewlens.operators import models as MD
from reviewlens.operators import naive_bayes as NB
from reviewlens.operators import terms as TM
from reviewlens.session import storage_path


def planted(spark, n=120):
    # Made-up two-word corpus: positives say "good", negatives say "bad".
    rows = []
    for i in range(n):
        lab = i % 2
        word = "good" if lab else "bad"
        rows.append((f"r{i}", f"{word} pizza {word} place number{i % 7}", lab))
    return spark.createDataFrame(rows, "review_id string, text string, label int")


@pytest.fixture(scope="module")
def corpus(spark):
    df = planted(spark)
    held_out = F.col("review_id").substr(-1, 1).isin("0", "5")
    train = df.filter(~held_out)
    test = df.filter(held_out)
    return train, test


def test_save_reload_same_predictions_and_strict_save(spark, corpus):
    train, test = corpus
    model = MD.fit(MD.svm_pipeline(["the"], ["the"]), train)
    path = storage_path(spark, "test-models", uuid.uuid4().hex)
    MD.save(model, path, overwrite=False)
    with pytest.raises(Exception):
        MD.save(model, path, overwrite=False)
    MD.save(model, path, overwrite=True)
    again = MD.load(path, expected_kind="linear_svc")
    a = MD.score(model, test).select("review_id", "prediction", "score")
    b = MD.score(again, test).select("review_id", "prediction", "score")
    assert sorted(a.collect()) == sorted(b.collect())
    with pytest.raises(TypeError, match="LinearSVCModel"):
        MD.load(path, expected_kind="naive_bayes")


def test_svm_prediction_is_margin_sign(spark, corpus):
    train, test = corpus
    model = MD.fit(MD.svm_pipeline([], None), train)
    for r in MD.score(model, test).collect():
        assert r.prediction == (1.0 if r.score > 0 else 0.0)


def test_null_text_scores_null(spark, corpus):
    train, _ = corpus
    model = MD.fit(MD.svm_pipeline([], ["the"]), train)
    df = spark.createDataFrame([("a", None, 0), ("b", "", 0), ("c", "good", 1)],
                               "review_id string, text string, label int")
    got = {r.review_id: r.prediction for r in MD.score(model, df).collect()}
    assert got["a"] is None and got["b"] in (0.0, 1.0) and got["c"] == 1.0


def test_closed_form_naive_bayes_equals_ml_stage(spark, corpus):
    train, _ = corpus
    model = MD.fit(MD.naive_bayes_pipeline(["the"]), train)
    nb: NaiveBayesModel = model.stages[-1]
    toks = TM.filtered_tokens(train, ["the"], keep=("label",))
    counts = TM.hashed_counts(toks, keep=("label",))
    w = NB.weights(counts, train.select("review_id", "label")).collect()
    theta = nb.theta.toArray()
    pi = nb.pi.toArray()
    for r in w:
        assert math.isclose(r.log_theta, theta[r.label][r.bucket], rel_tol=1e-9, abs_tol=1e-12)
        assert math.isclose(r.log_prior, pi[r.label], rel_tol=1e-12)
    unseen = [b for b in range(NUM_BUCKETS) if b not in {r.bucket for r in w}][:5]
    for b in unseen:
        for lab in (0, 1):
            assert math.isclose([r.log_unseen for r in w if r.label == lab][0], theta[lab][b], rel_tol=1e-9)
    # Scores by the closed form pick the same class and probability as the fitted stage.
    docs = train.select("review_id", F.lit(True).alias("has_text"))
    ours = {r.review_id: r for r in NB.score(docs, counts.select("review_id", "bucket", "count"),
                                             NB.weights(counts, train.select("review_id", "label")),
                                             "review_id").collect()}
    for r in MD.score(model, train, "probability").collect():
        assert ours[r.review_id].prediction == r.prediction
        assert math.isclose(ours[r.review_id].probability, r.score, abs_tol=1e-9)


def test_trees_get_every_column_that_varies(spark, corpus):
    train, _ = corpus
    model = MD.fit(MD.gbt_pipeline(["the"], ["the"]), train)
    vectors = [r.features for r in model.transform(train).select("features").collect()]
    columns = {int(i) for v in vectors for i in v.indices}
    varying = {i for i in columns if len({float(v[i]) for v in vectors}) > 1}
    assert set(model.stages[-2].selectedFeatures) == varying


def test_texts_are_read_once_for_a_fit(spark, corpus):
    train, _ = corpus
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(len(batch))
            yield batch
    MD.fit(MD.svm_pipeline(["the"], ["the"]), train.mapInPandas(count, train.schema))
    assert seen.value == train.count()


def test_trees_see_a_sample_of_rows_beyond_their_bound(spark, corpus):
    train, _ = corpus
    fixed, rest, counts = MD.term_counts(MD.gbt_pipeline([], [], seed=1).getStages(), train.select("text", F.col("label").cast("double").alias("label")))
    *_, selector, trees = MD.fit_counted(rest, counts)
    columns = len(selector.selectedFeatures)
    rows = PipelineModel(stages=[MD.IDF(inputCol="tf", outputCol="features").fit(counts), selector]).transform(counts)
    assert MD.within_cells(rows, "selected", columns * train.count()) is rows
    assert 0 < MD.within_cells(rows, "selected", columns * train.count() // 2).count() < 0.8 * train.count()
    assert trees.numFeatures == columns
