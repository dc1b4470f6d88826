"""Hashed term buckets equal HashingTF; term statistics laws."""

import random
import re
from collections import Counter

import pytest
from pyspark.ml.feature import HashingTF
from pyspark.sql import functions as F

from reviewlens.functions.hashing import NUM_BUCKETS
from reviewlens.operators import terms as TM
from reviewlens.operators.reviews import frequent_terms
from reviewlens.plans import terms as PT


def murmur3(data, seed=42):
    """32-bit MurmurHash3 (x86) as a signed integer, one byte string at a time."""
    full = 0xFFFFFFFF

    def turn(x, r):
        return (x << r | x >> 32 - r) & full

    def mix(k):
        return turn(k * 0xCC9E2D51 & full, 15) * 0x1B873593 & full

    h, body = seed, len(data) // 4 * 4
    for i in range(0, body, 4):
        h = turn(h ^ mix(int.from_bytes(data[i:i + 4], "little")), 13) * 5 + 0xE6546B64 & full
    h ^= mix(int.from_bytes(data[body:], "little")) ^ len(data)
    h = (h ^ h >> 16) * 0x85EBCA6B & full
    h = (h ^ h >> 13) * 0xC2B2AE35 & full
    h ^= h >> 16
    return h - (1 << 32) if h >> 31 else h


def test_buckets_are_murmur3_of_the_terms(spark):
    rnd = random.Random(7)
    alphabet = "abcxyz éü美味🍕 ,.'"
    terms = ["", "a", "ab", "abc", "abcd", "pizza", "naïve", "美味しい"]
    terms += ["".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 40))) for _ in range(300)]
    df = spark.createDataFrame([(str(i), [t]) for i, t in enumerate(terms)] + [("none", None)],
                               "review_id string, filtered array<string>")
    got = {r.review_id: (r.bucket, r["count"]) for r in TM.hashed_counts(df).collect()}
    assert got == {str(i): (murmur3(t.encode()) % NUM_BUCKETS, 1) for i, t in enumerate(terms)}


def test_hashed_counts_sum_to_token_count(spark):
    df = spark.createDataFrame([("r1", ["a", "b", "a", ""]), ("r2", []), ("r3", ["pizza"] * 5)],
                               "review_id string, filtered array<string>")
    counts = TM.hashed_counts(df).groupBy("review_id").agg(F.sum("count").alias("n"))
    got = {r.review_id: r.n for r in counts.collect()}
    assert got == {"r1": 4, "r3": 5}
    h = HashingTF(inputCol="filtered", outputCol="v", numFeatures=NUM_BUCKETS).transform(df)
    vec = {r.review_id: r.v for r in h.collect()}
    for r in TM.hashed_counts(df).collect():
        assert vec[r.review_id][r.bucket] == r["count"]


def test_tf_idf_and_hot_term_split(spark):
    # Every review holds the empty token, so it is a hot key of the join.
    rows = [(f"r{i}", "x", "" + " word" + str(i % 3) + " common") for i in range(50)]
    corpus = spark.createDataFrame(rows, "review_id string, business_id string, text string")
    toks = TM.filtered_tokens(corpus, [])
    tf = TM.term_counts(toks)
    dft = TM.document_frequency(tf, 50)
    out = TM.tf_idf(tf, dft)
    assert out.count() == tf.count()
    common = out.filter(F.col("term") == "common").collect()
    assert len(common) == 50 and all(abs(r.weight) < 1e-12 for r in common)


def test_terms_are_counted_inside_rows(spark):
    rows = [("a", ["b", "", "b", "a", None, None, "b"]), ("b", []), (None, ["x", "é"]), ("c", None), ("d", [""])]
    tokens = spark.createDataFrame(rows, "review_id string, filtered array<string>")
    got = [tuple(r) for r in TM.term_counts(tokens, one_row_each=True).collect()]
    want = [(i, term, n) for i, terms in rows for term, n in Counter(terms or []).items()]
    assert Counter(got) == Counter(want)
    # Without that promise, rows of one id are counted together.
    assert {(r.term, r.tf) for r in TM.term_counts(tokens.union(tokens)).filter("review_id = 'a'").collect()} == {
        ("b", 6), ("", 2), ("a", 2), (None, 4)}


@pytest.mark.parametrize("job", [PT.tf_idf_terms, PT.count_vector_features, PT.count_vocabulary, PT.term_document_frequency])
def test_no_task_holds_the_terms_of_all_its_reviews(spark, tmp_path, monkeypatch, capsys, job):
    rows = [(f"r{i % 9}", f"good  pizza good w{i % 9}") for i in range(12)]
    spark.createDataFrame(rows, "review_id string, text string").write.parquet(f"{tmp_path}/review_corpus.parquet")
    spark.createDataFrame([("features", "the")], "list_name string, word string").write.parquet(f"{tmp_path}/stop_words.parquet")
    for module in (PT, TM):  # nothing is stored, so the plan of the result shows every step
        monkeypatch.setattr(module, "materialize", lambda spark, df: df)
    result = job(spark, str(tmp_path))
    result.explain()
    plan = capsys.readouterr().out
    assert not re.search(r"keys=\[review_id#\d+, term#", plan)
    assert {r.term for r in result.collect()} == {"", "good", "pizza", *(f"w{i}" for i in range(9))}


def test_terms_counted_inside_a_review_equal_grouped_ones(spark, capsys):
    rows = [("a", ["b", "", "a", "b", "", "b"]), ("b", []), ("c", None), (None, ["x", "x"]), ("d", ["x"]), ("e", [None, "y", None])]
    tokens = spark.createDataFrame(rows, "review_id string, filtered array<string>")
    inside = TM.term_counts(tokens, one_row_each=True)
    assert Counter(map(tuple, inside.collect())) == Counter(map(tuple, TM.term_counts(tokens).collect()))
    inside.explain()
    # A row is made for each distinct term, not for each token.
    assert capsys.readouterr().out.count("struct(") == 1


def test_frequent_terms_bounds(spark):
    rnd = random.Random(3)
    words = [f"w{min(int(rnd.expovariate(0.3)), 60)}" for _ in range(5000)]
    texts = [" ".join(words[i:i + 10]) for i in range(0, len(words), 10)]
    df = spark.createDataFrame([(t,) for t in texts], "c string").repartition(4)
    k = 20
    got = {r.term: r.approx_count for r in frequent_terms(df, "c", k).collect()}
    true = {}
    for w in words:
        true[w] = true.get(w, 0) + 1
    total = len(words)
    assert len(got) <= k
    for w, c in true.items():
        if c > total / k:
            assert w in got
    for w, c in got.items():
        assert true[w] - total / k <= c <= true[w]


def test_vocabulary_drift(spark):
    schema = "review_id string, text string"
    old = spark.createDataFrame([("a", "Good the pizza good"), ("a", "pasta"), ("b", "good"), ("c", None)], schema)
    new = spark.createDataFrame([("x", "sushi  good"), ("a", "")], schema)
    got = {r.term: tuple(r)[1:] for r in TM.vocabulary_drift(old, new, ["the"]).collect()}
    assert got == {"good": (2, 1, 1.0, 0.5, 0.5), "pizza": (1, 0, 0.5, 0.0, 0.0), "pasta": (1, 0, 0.5, 0.0, 0.0),
                   "sushi": (0, 1, 0.0, 0.5, None)}
    none = TM.vocabulary_drift(old, new.limit(0), []).filter("term = 'good'").first()
    assert tuple(none) == ("good", 2, 0, 1.0, 0.0, 0.0)


def test_vocabulary_drift_tells_only_repeated_reviews_apart(spark, capsys):
    rows = [("a", "good pizza"), ("a", "good pasta good"), ("a", "good pizza"), ("a", None), ("b", "good  pizza"),
            ("c", ""), ("d", "   "), (None, "good pizza"), *((f"r{i}", "good") for i in range(2000)), ("r7", "good sushi")]
    reviews = spark.createDataFrame(rows, "review_id string, text string")
    want = {"good": 2002, "pizza": 2, "pasta": 1, "sushi": 1}
    drift = TM.vocabulary_drift(reviews, reviews, [])
    assert {r.term: (r.historical_reviews, r.delivered_reviews) for r in drift.collect()} == {t: (n, n) for t, n in want.items()}
    assert drift.filter("term = 'pizza'").first().historical_share == 2 / 2004
    drift.explain()
    assert not re.search(r"keys=\[review_id#\d+, term#", capsys.readouterr().out)

    once = reviews.groupBy("review_id").agg(F.min("text").alias("text"))
    told, found = (TM.vocabulary_drift(reviews, once, [], delivered_once=x).orderBy("term").collect() for x in (True, False))
    assert told == found
