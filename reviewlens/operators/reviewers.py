"""Reviewers across the historical corpus and delivered messages: shared texts, and erasure on request."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.functions import json as J
from reviewlens.operators import messages as M
from reviewlens.operators.components import components
from reviewlens.session import materialize


def copied_text_rings(raw: DataFrame, min_length: int = 200) -> DataFrame:
    """Reviewers tied together by equal texts: ``user_id, ring_id, ring_size, shared_texts, n_reviews``.

    Texts of at least ``min_length`` characters link all who posted them.  Only digests of texts are
    shuffled, and each holder of a text is linked to its first one, so links grow with reviews and not
    with pairs of reviewers.
    """
    spark = raw.sparkSession
    posts = (raw.filter(F.char_length("text") >= min_length)
             .select("user_id", "review_id", F.sha2("text", 256).alias("digest")).distinct())
    shared = (posts.groupBy("digest").agg(F.min("user_id").alias("first"), F.max("user_id").alias("last"))
              .filter("first < last").drop("last"))
    posts = materialize(spark, posts.join(shared, "digest"))
    rings = materialize(spark, components(posts.select(F.col("user_id").alias("a"), F.col("first").alias("b")),
                                          lambda df: materialize(spark, df)))
    # The first reviewer of a ring hangs below no one.
    members = rings.unionByName(rings.select(F.col("root").alias("id"), "root")).distinct()
    sizes = members.groupBy("root").agg(F.count("*").alias("ring_size"))
    own = posts.groupBy("user_id").agg(F.count_distinct("digest").alias("shared_texts"),
                                       F.count_distinct("review_id").alias("n_reviews"))
    return (own.join(members.withColumnRenamed("id", "user_id"), "user_id").join(sizes, "root")
            .select("user_id", F.col("root").alias("ring_id"), "ring_size", "shared_texts", "n_reviews"))


def listed_reviews(raw: DataFrame) -> DataFrame:
    """Who wrote each review element of distinct messages: ``message_id, place`` (from 0), ``user_id, has_user,
    review_id, rating``.  Elements of any form count, also those of messages that cannot be scored."""
    found = M.dedupe_parsed(raw.select("message_id", "data"))
    e, user = F.col("e"), J.get(F.col("e"), "$.user.id")
    return (found.select("message_id", F.posexplode(J.as_list(F.col("_v"), "$.reviews")).alias("place", "e"))
            .select("message_id", "place", J.string_or_null(user).alias("user_id"), (~J.is_null_or_absent(user)).alias("has_user"),
                    J.string_or_null(J.get(e, "$.id")).alias("review_id"), J.integer_or_null(J.get(e, "$.rating")).alias("rating")))


def busiest_reviewers(corpus: DataFrame, listed: DataFrame) -> list[str]:
    """The reviewer with most rows in the corpus and the one with most listed reviews."""
    most = [rows.filter("user_id is not null").groupBy("user_id").count().orderBy(F.desc("count"), "user_id").select("user_id").first()
            for rows in (corpus, listed)]
    return sorted({row.user_id for row in most if row})


def message_erasures(raw: DataFrame, listed: DataFrame, users: DataFrame, corpus_reviews: DataFrame) -> DataFrame:
    """The messages that change when ``users`` are erased: ``message_id, erased, kept, average_rating, places``.

    Reviews by these users go, and so do reviews that name no user but have the id of one that goes
    elsewhere; ``corpus_reviews`` has the ids that go in the corpus.  ``places`` are those of the erased
    elements.  A message that is no JSON object and holds an erased id loses all its data; its other
    columns are NULL here.
    """
    by_user = listed.join(users, "user_id", "left_semi")
    gone = materialize(raw.sparkSession, by_user.select("review_id").unionByName(corpus_reviews.select("review_id"))
                       .filter("review_id is not null").distinct())
    nameless = listed.filter(~F.col("has_user")).join(gone, "review_id", "left_semi")
    erased = by_user.select("message_id", "place").unionByName(nameless.select("message_id", "place")).withColumn("gone", F.lit(True))
    stays = F.col("gone").isNull()
    changed = (listed.join(erased.select("message_id").distinct(), "message_id", "left_semi")
               .join(erased, ["message_id", "place"], "left").groupBy("message_id")
               .agg(F.count("gone").alias("erased"), F.count(F.when(stays, 1)).alias("kept"),
                    F.coalesce(F.avg(F.when(stays, F.col("rating"))), F.lit(0.0)).alias("average_rating"),
                    F.collect_list(F.when(~stays, F.col("place"))).alias("places")))
    ids = users.select(F.col("user_id").alias("piece")).unionByName(gone.select(F.col("review_id").alias("piece"))).filter("piece <> ''")
    return changed.unionByName(broken_messages_with(raw, ids), allowMissingColumns=True)


def broken_messages_with(raw: DataFrame, ids: DataFrame) -> DataFrame:
    """``message_id`` of the messages whose data is no JSON object and contains one of the ids in ``piece``.

    All pieces of such a text that are as long as an id are compared with the ids, so it takes one join.
    """
    lengths = ids.agg(F.array_sort(F.collect_set(F.char_length("piece")))).first()[0]  # as many as id lengths
    broken = (M.dedupe_parsed(raw.select("message_id", "data")).filter(~J.is_object(F.col("_v")) & F.col("data").isNotNull())
              .select("message_id", F.split("data", "").alias("chars")))

    def pieces(n: int) -> Column:
        places = F.when(F.size("chars") >= n, F.sequence(F.lit(1), F.size("chars") - n + 1)).otherwise(F.array().cast("array<int>"))
        return F.transform(places, lambda i: F.array_join(F.slice("chars", i, n), ""))
    parts = F.concat(F.array().cast("array<string>"), *[pieces(n) for n in lengths])
    return (broken.select("message_id", F.explode(F.array_distinct(parts)).alias("piece"))
            .join(ids, "piece", "left_semi").select("message_id").distinct())


def without_places(raw: DataFrame, changes: DataFrame) -> DataFrame:
    """The raw messages with the changes of ``message_erasures`` made in ``data``; all copies change alike."""
    v = J.parse(F.col("data"))
    kept = F.filter(J.as_list(v, "$.reviews"), lambda e, i: ~F.array_contains("places", i))
    fields = F.map_filter(J.get(v, "$", "map<string,variant>"), lambda name, _: ~name.isin("reviews", "average_rating"))
    new = F.map_concat(fields, F.create_map(F.lit("average_rating"), F.col("average_rating").cast("variant"),
                                            F.lit("reviews"), kept.cast("variant")))
    data = F.when(~F.col("changed"), F.col("data")).when(F.col("places").isNotNull(), F.to_json(new))
    marked = raw.join(changes.select("message_id", "places", "average_rating", F.lit(True).alias("changed")), "message_id", "left")
    return marked.withColumn("changed", F.coalesce("changed", F.lit(False))).withColumn("data", data).select(raw.columns)
