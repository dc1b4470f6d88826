"""Text cleaning and tokenising edge rows."""

from pyspark.ml.feature import StopWordsRemover, Tokenizer
from pyspark.sql import functions as F

from reviewlens.functions.labels import label_ge4, label_gt3, rating_code, sentiment_name
from reviewlens.functions.text import (clean_text, feature_tokens, remove_stop_words,
                                       strip_non_letters, word_tokens)

NBSP = " "


def one(spark, expr, value, schema="t string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("x")).first().x


def test_feature_tokens_match_tokenizer(spark):
    texts = ["  A  b,c \t D \n", "", "Hello World", "x" + NBSP + "y z", "tail   ", "\tlead", "   ",
             "Größe ÜBER naïve", "a\x0bb\x0cc\rd"]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    ml = Tokenizer(inputCol="text", outputCol="w").transform(df).select("text", "w")
    ours = df.select("text", feature_tokens("text").alias("w"))
    assert sorted(map(tuple, ml.collect())) == sorted(map(tuple, ours.collect()))
    assert one(spark, feature_tokens("t"), "  A  b,c \t D \n") == ["", "", "a", "", "b,c", "", "", "d"]
    assert one(spark, feature_tokens("t"), "") == [""]


def test_strip_non_letters(spark):
    assert one(spark, strip_non_letters("t"), "It's 5 star, don't!") == "Its  star dont"
    assert one(spark, strip_non_letters("t"), "x" + NBSP + "y-z") == "x" + NBSP + "yz"
    assert one(spark, strip_non_letters("t"), "10/10") == ""
    assert one(spark, strip_non_letters("t"), "naïve café 🍕\tok") == "nave caf \tok"
    assert one(spark, strip_non_letters("t"), None) is None


def test_word_tokens(spark):
    assert one(spark, word_tokens(F.col("t")), "I cannot  GONNA\tgo" + NBSP + "Wanna") == \
        ["I", "can", "not", "GON", "NA", "go", "Wan", "na"]
    assert one(spark, word_tokens(F.col("t")), "") == []
    assert one(spark, word_tokens(F.col("t")), "   ") == []
    assert one(spark, word_tokens(F.col("t")), None) is None


def test_clean_text_laws(spark):
    stop = ["the", "is", "not"]
    rows = [("The pizza IS great, isn't it?  Cannot wait!",), ("",), ("   ",), (None,),
            ("!!! 123",), ("the is not",), ("Dough" + NBSP + "good\tgood",)]
    df = spark.createDataFrame(rows, "t string")
    once = df.select("t", clean_text("t", stop).alias("c"))
    twice = once.select("t", "c", clean_text("c", stop).alias("c2"), clean_text(F.upper("t"), stop).alias("cu"))
    for r in twice.collect():
        if r.t is None:
            assert r.c is None
            continue
        assert r.c == r.c2 == r.cu
        assert r.c == r.c.strip() and "  " not in r.c
        assert all(ch.islower() or ch == " " for ch in r.c)
    got = dict((r.t, r.c) for r in once.collect())
    assert got["The pizza IS great, isn't it?  Cannot wait!"] == "pizza great isnt it can wait"
    assert got["the is not"] == ""
    assert got[""] == "" and got["   "] == ""


def test_remove_stop_words_matches_ml_stage(spark):
    stop = ["the", "a", "don't"]
    df = spark.createDataFrame([(["The", "pizza", "", "a", "Don't", "pizza"],), ([],)], "w array<string>")
    ml = StopWordsRemover(inputCol="w", outputCol="f", stopWords=stop, caseSensitive=False).transform(df)
    ours = df.select(remove_stop_words(F.col("w"), stop).alias("f"))
    assert [r.f for r in ml.collect()] == [r.f for r in ours.collect()]
    assert ours.first().f == ["pizza", "", "pizza"]


def test_labels_and_names(spark):
    df = spark.createDataFrame([(3.0,), (3.5,), (4.0,), (None,), (0.0,)], "s double")
    rows = df.select(label_ge4("s").alias("a"), label_gt3("s").alias("b")).collect()
    assert [r.a for r in rows] == [0, 0, 1, 0, 0]
    assert [r.b for r in rows] == [0.0, 1.0, 1.0, 0.0, 0.0]
    p = spark.createDataFrame([(0.0,), (1.0,), (2.0,), (None,)], "p double")
    assert [r.n for r in p.select(sentiment_name("p").alias("n")).collect()] == \
        ["Negative", "Positive", "Unknown", "Unknown"]
    r = spark.createDataFrame([(1,), (3,), (4,), (5,), (0,), (None,)], "r int")
    assert [x.c for x in r.select(rating_code("r").alias("c")).collect()] == [0, 0, 1, 1, None, None]
