"""Words that drive a business's sentiment, and stars that contradict their text."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.ml.feature import HashingTF
from pyspark.sql import functions as F

from reviewlens.functions.hashing import NUM_BUCKETS
from reviewlens.functions.text import feature_tokens
from reviewlens.operators import corpus as C
from reviewlens.operators import models as MD
from reviewlens.plans import messages as PM
from reviewlens.plans import models as PMod
from reviewlens.sources.tables import read_table, stop_word_list


def test_drivers_equal_plain_counting(spark, sf001):
    stop, place = set(stop_word_list(spark, sf001, "features")), HashingTF(numFeatures=NUM_BUCKETS)
    buckets = {}

    def terms(rows, *keep):
        for *kept, words in rows.select(*keep, feature_tokens("text")).collect():
            yield *kept, [w for w in words if w not in stop]
    hits = {0: Counter(), 1: Counter()}
    corpus = read_table(spark, sf001, "review_corpus").filter("text is not null").select("review_id", "stars", "text").distinct()
    for stars, words in terms(corpus, "stars"):
        for word in words:
            if word not in buckets:
                buckets[word] = place.indexOf(word)
            hits[int((stars or 0) >= 4)][buckets[word]] += 1
    totals = {label: sum(own.values()) + NUM_BUCKETS for label, own in hits.items()}
    said, reviews = defaultdict(Counter), defaultdict(Counter)
    for title, words in terms(PM.latest_review_versions(spark, sf001, write=False), "title"):
        said[title].update(w for w in words if w)
        reviews[title].update({w for w in words if w})
    want = {}
    for title, counts in said.items():
        found = {"for": [], "against": []}
        for word, n in counts.items():
            bucket = buckets.get(word, place.indexOf(word) if word not in buckets else None)
            if hits[0][bucket] + hits[1][bucket]:
                impact = n * (math.log((hits[1][bucket] + 1) / totals[1]) - math.log((hits[0][bucket] + 1) / totals[0]))
                found["for" if impact > 0 else "against"].append((-round(abs(impact), 6), word, n))
        for direction, own in found.items():
            for rank, (size, word, n) in enumerate(sorted(own)[:10], 1):
                want[title, direction, rank] = (word, n, reviews[title][word], -size if direction == "for" else size)
    got = {(r.title, r.direction, r["rank"]): (r.term, r.occurrences, r.n_reviews, r.impact)
           for r in PMod.business_sentiment_drivers(spark, sf001).collect()}
    assert got.keys() == want.keys() and len(got) > 100
    assert {k: v[:3] for k, v in got.items()} == {k: v[:3] for k, v in want.items()}
    assert all(got[k][3] == pytest.approx(want[k][3], abs=2e-6) for k in want)


def test_planted_wrong_stars_are_found_and_missing_classes_give_no_verdict(spark):
    # Made-up reviews; r7 and r60 have stars that their words contradict.
    rows = [(f"r{i}", float((i % 2) ^ (i in (7, 60))), f"{'good fine' if i % 2 else 'bad awful'} pizza number{i}") for i in range(120)]
    df = spark.createDataFrame(rows, "review_id string, label double, text string").withColumn("fold", C.split_bucket("text", 4).cast("int"))
    scored = MD.out_of_fold_scores(MD.svm_pipeline([]), df, 4)
    assert {r.review_id for r in scored.filter("double(score > 0) <> label").collect()} == {"r7", "r60"}
    one_class = MD.out_of_fold_scores(MD.svm_pipeline([]), df.withColumn("label", F.lit(1.0)), 4)
    assert one_class.filter("score is not null").isEmpty() and one_class.count() == 120
    assert MD.out_of_fold_scores(MD.svm_pipeline([]), df.limit(0), 2).count() == 0
