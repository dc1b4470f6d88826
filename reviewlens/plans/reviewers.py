"""Jobs about the people who write reviews."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.operators import reviewers as RV
from reviewlens.operators import scoring as S
from reviewlens.session import materialize, slug, storage_path
from reviewlens.sources import versioned as V
from reviewlens.sources.tables import read_table

#: The jobs whose results hold delivered reviews under their message id and position.
SCORING_JOBS = ("score_review_messages", "stream_score_messages")


def copied_review_rings(spark: SparkSession, folder: str, min_length: int = 200) -> DataFrame:
    """Groups of reviewers who posted the same long texts, a sign of bought reviews."""
    return RV.copied_text_rings(read_table(spark, folder, "review_corpus"), min_length)


def reviewers_erased_path(spark: SparkSession, folder: str, table: str) -> str:
    """Where ``erase_reviewers`` keeps its versions of a table."""
    return storage_path(spark, "tables", "reviewers_erased", slug(folder), table)


def erase_reviewers(spark: SparkSession, folder: str, user_ids: Sequence[str] | None = None) -> DataFrame:
    """Erase reviewers from historical reviews, messages and scored results; report each changed record.

    Without ``user_ids`` the busiest reviewers of the corpus and of the messages are erased.  Both tables are
    written without the erased reviews, and a later run starts from the tables written last.  Results are
    cleaned first and the corpus last, so a run that was broken off can be repeated.  The landed tables and
    earlier versions are not touched: whoever keeps them deletes them.
    """
    paths = {name: reviewers_erased_path(spark, folder, name) for name in ("review_corpus", "review_messages")}
    landed = {name: read_table(spark, folder, name) for name in paths}
    corpus, raw = (now if (now := V.read_current(spark, paths[name])) is not None else landed[name] for name in paths)
    if user_ids is None:
        user_ids = RV.busiest_reviewers(landed["review_corpus"], RV.listed_reviews(landed["review_messages"]))
    users = spark.createDataFrame([(user,) for user in sorted(set(user_ids))], "user_id string")

    listed = materialize(spark, RV.listed_reviews(raw))
    gone = corpus.join(users, "user_id", "left_semi").groupBy("review_id").agg(F.count("*").alias("erased"))
    left = corpus.join(users, "user_id", "left_anti")
    kept = left.join(gone, "review_id", "left_semi").groupBy("review_id").agg(F.count("*").alias("kept"))
    gone = materialize(spark, gone.join(kept, "review_id", "left").fillna(0, ["kept"]))
    changes = materialize(spark, RV.message_erasures(raw, listed, users, gone))

    if not changes.isEmpty():
        places = changes.select("message_id", F.explode("places").alias("place")).select("message_id", (F.col("place") + 1).alias("position"))
        for job in SCORING_JOBS:
            S.erase_results(spark, storage_path(spark, "state", job, slug(folder), "log"), places)
        V.write_next(spark, RV.without_places(raw, changes), paths["review_messages"])
    if not gone.isEmpty():
        V.write_next(spark, left, paths["review_corpus"])
    of_corpus = gone.select(F.lit("corpus").alias("store"), F.col("review_id").alias("record_id"), "erased", "kept",
                            F.lit(None).cast("double").alias("average_rating"))
    return of_corpus.unionByName(changes.select(F.lit("messages").alias("store"), F.col("message_id").alias("record_id"),
                                                "erased", "kept", "average_rating"))


# Reference SQL (DuckDB) over the landed tables.

COPIED_REVIEW_RINGS_SQL = """
WITH RECURSIVE posts AS (SELECT DISTINCT user_id, review_id, text FROM review_corpus WHERE length(text) >= 200),
shared AS (SELECT text, min(user_id) AS first FROM posts GROUP BY text HAVING count(DISTINCT user_id) > 1),
own AS (SELECT p.*, s.first FROM posts p JOIN shared s ON s.text = p.text),
links AS (SELECT user_id AS a, first AS b FROM own UNION SELECT first, user_id FROM own),
reached AS (SELECT a AS user_id, a AS other FROM links
            UNION SELECT r.user_id, l.b FROM reached r JOIN links l ON l.a = r.other),
rings AS (SELECT user_id, min(other) AS ring_id, count(*) AS ring_size FROM reached GROUP BY user_id)
SELECT o.user_id, any_value(r.ring_id) AS ring_id, any_value(r.ring_size)::BIGINT AS ring_size,
       count(DISTINCT o.text)::BIGINT AS shared_texts, count(DISTINCT o.review_id)::BIGINT AS n_reviews
FROM own o JOIN rings r ON r.user_id = o.user_id GROUP BY o.user_id"""
