"""Jobs whose result has no exact SQL statement: checked against brute force, laws and bounds."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from reviewlens.functions.text import clean_text
from reviewlens.operators import corpus as C
from reviewlens.operators import models as MD
from reviewlens.plans import corpus as PC
from reviewlens.plans import messages as PM
from reviewlens.plans import models as PMod
from reviewlens.plans import streams as PS
from reviewlens.sources.tables import read_table, stop_word_list


def test_splits_stable_and_sized(spark, sf001):
    a = {r.review_id: r.part for r in PC.split_train_test(spark, sf001).collect()}
    b = {r.review_id: r.part for r in
         C.train_test(PC.corpus(spark, sf001).repartition(3).select("review_id"), 0.8).collect()}
    assert a == b
    n = len(a)
    k = sum(1 for p in a.values() if p == "train")
    assert abs(k - 0.8 * n) <= 3 * math.sqrt(n * 0.8 * 0.2)
    three = Counter(r.part for r in PC.split_train_validation_test(spark, sf001).collect())
    for part, frac in [("train", 0.6), ("validation", 0.2), ("test", 0.2)]:
        assert abs(three[part] - frac * n) <= 3 * math.sqrt(n * frac * (1 - frac))


def test_approx_distinct_reviewers_within_bound(spark, sf001):
    raw = read_table(spark, sf001, "review_corpus")
    exact = {r.business_id: (r.r, r.u) for r in raw.groupBy("business_id").agg(
        F.countDistinct("review_id").alias("r"), F.countDistinct("user_id").alias("u")).collect()}
    for r in PC.approx_distinct_reviewers(spark, sf001).collect():
        reviews, users = exact[r.business_id]
        assert r.exact_reviews == reviews
        assert abs(r.approx_users - users) <= (2 if users < 40 else 0.05 * users)


def test_length_quantiles_rank_error(spark, sf001):
    lengths = {}
    for r in PC.corpus(spark, sf001).select("business_id", F.char_length("text").alias("n")).collect():
        lengths.setdefault(r.business_id, []).append(r.n)
    for r in PC.approx_review_length_quantiles(spark, sf001).collect():
        xs = sorted(lengths[r.business_id])
        n = len(xs)
        assert r.n_reviews == n
        tol = max(1, 0.01 * n)
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            lo = sum(1 for x in xs if x < v)
            hi = sum(1 for x in xs if x <= v)
            assert lo - tol <= q * n <= hi + tol


def test_frequent_terms_against_exact_counts(spark, sf001):
    k = 50
    got = {r.term: r.approx_count for r in PM.approx_frequent_terms(spark, sf001, k).collect()}
    stop = stop_word_list(spark, sf001, "cleaning")
    flat = PM.flatten_review_messages(spark, sf001)
    words = Counter()
    for r in flat.select(clean_text("text", stop).alias("c")).collect():
        if r.c:
            words.update(w for w in r.c.split(" ") if w)
    total = sum(words.values())
    assert len(got) <= k
    for w, c in words.items():
        if c > total / k:
            assert w in got
    for w, c in got.items():
        assert words[w] - total / k <= c <= words[w]


def test_scoring_job_laws(spark, sf001):
    res = PS.score_review_messages(spark, sf001)
    flat = PM.flatten_review_messages(spark, sf001)
    assert res.count() == flat.count()
    assert res.select("message_id", "position").distinct().count() == res.count()
    again = PS.score_review_messages(spark, sf001)
    assert again.count() == res.count()
    share = {r.rating: r.s for r in res.groupBy("rating").agg(
        F.avg((F.col("sentiment") == "Positive").cast("double")).alias("s")).collect()}
    assert share[5] > share[1]
    trend = PS.business_sentiment_trend(spark, sf001)
    assert trend.agg(F.sum("n_reviews")).first()[0] == res.count()
    agree = PS.rating_sentiment_agreement(spark, sf001)
    rated = Counter(r.sentiment for r in PM.rating_sentiment(spark, sf001).collect())
    summed = Counter()
    for r in agree.collect():
        summed[r.rating_sentiment] += r.n_reviews
    assert summed == rated


def test_reload_and_adhoc_scoring(spark, sf001):
    rows = PMod.reload_model_check(spark, sf001).collect()
    assert rows and all(r.same for r in rows)
    allrows = {r.request_id: r.prediction for r in PMod.score_requests_adhoc(spark, sf001).collect()}
    one_id, one_pred = next((k, v) for k, v in allrows.items() if v is not None)
    text = read_table(spark, sf001, "score_requests").filter(F.col("request_id") == one_id).first().text
    alone = PMod.score_sentences(spark, sf001, [text]).first()
    assert alone.prediction == one_pred


def test_corpus_backfill_laws(spark, sf001):
    out = PMod.score_review_corpus(spark, sf001)
    texts = PC.corpus(spark, sf001).select("review_id", "text")
    j = out.join(texts, "review_id")
    per_text = j.groupBy("text").agg(F.countDistinct("prediction").alias("k"))
    assert per_text.filter(F.col("k") > 1).count() == 0
    share = {r.label: r.s for r in out.groupBy("label").agg(F.avg("prediction").alias("s")).collect()}
    assert share[1] > share[0]


def test_tuning_chooses_on_validation_rows_and_saves(spark, sf001):
    rows = PMod.tune_svm_sentiment(spark, sf001, (0.1, 1.0)).collect()
    best = max(rows, key=lambda r: (r.validation_auc, r.reg_param))
    assert [r.reg_param for r in rows if r.chosen] == [best.reg_param]
    assert all((r.test_auc is not None) == r.chosen for r in rows)
    # The same regularisation fitted by the hold-out job gives the same figures.
    holdout = {r.part: r.auc_roc for r in PMod.train_svm_holdout(spark, sf001).collect()}
    assert next(r.validation_auc for r in rows if r.reg_param == 0.1) == pytest.approx(holdout["validation"], abs=1e-3)
    saved = MD.load(PMod.model_path(spark, "linear_svc_tuned", sf001), expected_kind="linear_svc")
    assert saved.stages[-1].getRegParam() == best.reg_param


def test_retraining_leaves_the_current_model_in_place(spark, sf001):
    PMod.sentiment_model(spark, sf001)
    path = PMod.model_path(spark, "linear_svc", sf001)
    before = MD.load(path).stages[-1].coefficients
    current, retrained = sorted(PMod.retrain_with_delivered_reviews(spark, sf001).collect())
    latest = PM.latest_review_versions(spark, sf001, write=False).filter("rating is not null").join(
        read_table(spark, sf001, "review_corpus"), "review_id", "left_anti")
    assert current.n_fresh == 0 and retrained.n_fresh + retrained.n_test == latest.count()
    assert (current.n_test, current.n_test_positive) == (retrained.n_test, retrained.n_test_positive)
    assert MD.load(path).stages[-1].coefficients == before
    assert MD.load(PMod.model_path(spark, "linear_svc_retrained", sf001)).stages[-1].coefficients != before
