"""Jobs over the raw review-message table.

Each job takes the Spark session and the folder holding the tables and returns a
lazy DataFrame.  Redelivered copies are dropped before parsing, every payload is
parsed once, and invalid messages go to a quarantine instead of failing the batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions.labels import rating_code, sentiment_name
from reviewlens.functions.text import clean_text, strip_non_letters, word_tokens
from reviewlens.operators import messages as M
from reviewlens.operators import reviews as R
from reviewlens.operators.evaluation import auc_counts
from reviewlens.session import materialize, slug, storage_path
from reviewlens.sources import versioned as V
from reviewlens.sources.tables import read_table, stop_word_list


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "review_messages")


def _parsed_distinct(spark, folder):
    return M.parse(M.dedupe_parsed(_raw(spark, folder)))


def select_message_payloads(spark: SparkSession, folder: str, view_name: str = "reviews") -> DataFrame:
    """Register the raw table as a view and select its payload column with SQL."""
    _raw(spark, folder).createOrReplaceTempView(view_name)
    return spark.sql(f"SELECT data FROM `{view_name}`")


def parse_review_messages(spark, folder):
    return M.parsed_view(_raw(spark, folder))


def dedupe_review_messages(spark, folder):
    return M.dedupe(_raw(spark, folder)).select(
        "message_id", "publish_time", "data", "attributes", "subscription_name")


def quarantine_review_messages(spark, folder, write: bool = True):
    """Invalid distinct messages with a reason; written to the quarantine table."""
    q = M.quarantine(_parsed_distinct(spark, folder))
    if not write:
        return q
    path = storage_path(spark, "tables", "quarantine_review_messages", slug(folder))
    q.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


SALVAGED_COLUMNS = ["message_id", "position", "title", "review_id", "name", "text", "rating", "outcome"]


def salvage_quarantined_reviews(spark, folder, write: bool = True):
    """Every listed review of the messages that one bad review sent to quarantine, and what became of it.

    Intact and repaired reviews are appended to a table in the form of the flat reviews.  Messages whose
    reviews it already holds are left out, so a second run adds nothing.
    """
    rows = M.salvage(_parsed_distinct(spark, folder))
    if write:
        path = storage_path(spark, "tables", "salvaged_reviews", slug(folder))
        won = rows.filter("outcome <> 'lost'").select(*M.FLAT_COLUMNS)
        held = V.read_batches(spark, path, won.schema)
        new = materialize(spark, won.join(held.select("message_id").distinct(), "message_id", "left_anti"))
        if not new.isEmpty():
            batches = V.committed_batches(spark, path)
            new.write.mode("overwrite").parquet(V.batch_path(path, max(batches, default=0) + 1))
    return rows.select(*SALVAGED_COLUMNS)


def flatten_review_messages(spark, folder):
    return M.flatten(M.valid_messages(_parsed_distinct(spark, folder))).select(*M.FLAT_COLUMNS)


def flat_reviews(spark, folder, keep=()):
    return M.flatten(M.valid_messages(_parsed_distinct(spark, folder)), keep=keep)


def message_rating_lists(spark, folder):
    return M.rating_lists(_parsed_distinct(spark, folder))


def message_average_check(spark, folder):
    return M.average_check(M.valid_messages(_parsed_distinct(spark, folder)))


def strip_non_letters_job(spark, folder):
    flat = flatten_review_messages(spark, folder)
    return flat.select("message_id", "position", strip_non_letters("text").alias("stripped"))


def word_tokens_job(spark, folder):
    flat = flatten_review_messages(spark, folder)
    return flat.select("message_id", "position", word_tokens(strip_non_letters("text")).alias("tokens"))


def clean_review_text(spark, folder):
    stop = stop_word_list(spark, folder, "cleaning")
    flat = flatten_review_messages(spark, folder)
    return flat.select("message_id", "position", "review_id", clean_text("text", stop).alias("clean_text"))


def rating_sentiment(spark, folder):
    flat = flatten_review_messages(spark, folder)
    code = rating_code("rating")
    return flat.select("message_id", "position", "rating", code.alias("code"),
                       sentiment_name(code).alias("sentiment"))


def auc_roc_of_ratings(spark, folder):
    flat = flatten_review_messages(spark, folder).filter(F.col("rating").isNotNull())
    scored = flat.select(F.col("average_rating").alias("score"),
                         F.when(F.col("rating") >= 4, 1).otherwise(0).alias("label"))
    return auc_counts(scored)


def latest_review_versions(spark, folder, write: bool = True):
    """Current row per review id, merged into the reviews table (a rerun leaves it unchanged)."""
    latest = R.latest_versions(flat_reviews(spark, folder, keep=("publish_time",)))
    if not write:
        return latest
    path = storage_path(spark, "tables", "reviews_by_id", slug(folder))
    return R.merge_reviews_table(spark, latest, path)


def reviews_seen_again(spark, folder):
    return R.seen_again(flat_reviews(spark, folder, keep=("publish_time",)))


def business_review_rollup(spark, folder):
    parsed = _parsed_distinct(spark, folder)
    valid = M.valid_messages(parsed)
    latest = R.latest_versions(M.flatten(valid, keep=("publish_time",)))
    return R.rollup(valid, latest)


def approx_frequent_terms(spark, folder, k: int = 1000):
    stop = stop_word_list(spark, folder, "cleaning")
    flat = flatten_review_messages(spark, folder)
    cleaned = flat.select(clean_text("text", stop).alias("c")).filter(F.col("c").isNotNull())
    return R.frequent_terms(cleaned, "c", k)


# Reference SQL (DuckDB) over the landed tables, used by the tests as an independent
# statement of what each job returns.

# Unicode white space as Java's (?U)\s matches it.
_WS = r"[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

_INT = "('UBIGINT', 'BIGINT')"

_REVIEW_OK = f"""(json_type(e) = 'OBJECT' AND coalesce(json_type(e, '$.id') = 'VARCHAR', false)
  AND coalesce(json_type(e, '$.text') = 'VARCHAR', false)
  AND (json_type(e, '$.rating') IS NULL OR json_type(e, '$.rating') IN ('NULL', 'UBIGINT', 'BIGINT'))
  AND coalesce(json_type(e, '$.user') = 'OBJECT', false)
  AND coalesce(json_type(e, '$.user.name') = 'VARCHAR', false))"""

_MESSAGES_CTE = f"""
WITH distinct_msgs AS (SELECT DISTINCT ON (message_id) * FROM review_messages),
parsed AS (
  SELECT m.*, o AS is_obj,
         CASE WHEN o THEN json_type(data, '$.title') END AS t_type,
         CASE WHEN o THEN json_type(data, '$.average_rating') END AS a_type,
         CASE WHEN o AND json_type(data, '$.reviews') = 'ARRAY'
              THEN json_extract(data, '$.reviews[*]') END AS elems
  FROM (SELECT *, coalesce(json_valid(data) AND json_type(data) = 'OBJECT', false) AS o FROM distinct_msgs) m
),
checked AS (
  SELECT *, coalesce(is_obj AND t_type = 'VARCHAR' AND a_type IN ('UBIGINT', 'BIGINT', 'DOUBLE')
                     AND elems IS NOT NULL
                     AND coalesce(list_bool_and(list_transform(elems, lambda e: {_REVIEW_OK})), true), false) AS valid
  FROM parsed
),
flat AS (
  SELECT message_id, publish_time, i::INTEGER AS position,
         json_extract_string(data, '$.title') AS title,
         json_extract(data, '$.average_rating')::DOUBLE AS average_rating,
         json_extract_string(elems[i], '$.id') AS review_id,
         json_extract_string(elems[i], '$.user.name') AS name,
         json_extract_string(elems[i], '$.text') AS text,
         CASE WHEN json_type(elems[i], '$.rating') IN {_INT}
              THEN json_extract(elems[i], '$.rating')::INTEGER END AS rating
  FROM checked, range(1, len(elems) + 1) AS r(i)
  WHERE valid
)"""

FLATTEN_REVIEW_MESSAGES_SQL = _MESSAGES_CTE + """
SELECT message_id, position, title, average_rating, review_id, name, text, rating FROM flat"""

DEDUPE_REVIEW_MESSAGES_SQL = """
SELECT DISTINCT ON (message_id) message_id, publish_time, data, attributes, subscription_name
FROM review_messages"""

SELECT_MESSAGE_PAYLOADS_SQL = "SELECT data FROM review_messages"

QUARANTINE_REVIEW_MESSAGES_SQL = _MESSAGES_CTE + f"""
SELECT message_id, publish_time, data,
       CASE WHEN data IS NULL OR regexp_matches(data, '^{_WS}*$') THEN 'empty'
            WHEN NOT is_obj THEN 'not_json'
            WHEN t_type IS NULL OR t_type = 'NULL' OR a_type IS NULL
                 OR json_type(data, '$.reviews') IS NULL THEN 'missing_field'
            ELSE 'bad_review' END AS reason
FROM checked WHERE NOT valid"""

SALVAGE_QUARANTINED_REVIEWS_SQL = _MESSAGES_CTE + f""",
listed AS (
  SELECT message_id, CASE WHEN t_type = 'VARCHAR' THEN json_extract_string(data, '$.title') END AS title,
         unnest(elems) AS e, generate_subscripts(elems, 1)::INTEGER AS position
  FROM checked
  WHERE NOT valid AND is_obj AND t_type <> 'NULL' AND a_type IS NOT NULL AND elems IS NOT NULL),
fields AS (
  SELECT message_id, position, title, json_type(e, '$.rating') AS r_type, json_extract_string(e, '$.rating') AS sent,
         CASE WHEN json_type(e, '$.id') = 'VARCHAR' THEN json_extract_string(e, '$.id') END AS review_id,
         CASE WHEN json_type(e, '$.user.name') = 'VARCHAR' THEN json_extract_string(e, '$.user.name') END AS name,
         CASE WHEN json_type(e, '$.text') = 'VARCHAR' THEN json_extract_string(e, '$.text') END AS text
  FROM listed)
SELECT message_id, position, title, review_id, name, text,
       CASE WHEN r_type IN {_INT} OR r_type = 'VARCHAR' AND sent IN ('1', '2', '3', '4', '5')
            THEN sent::INTEGER END AS rating,
       CASE WHEN review_id IS NULL OR text IS NULL THEN 'lost'
            WHEN name IS NOT NULL AND (r_type IS NULL OR r_type = 'NULL' OR r_type IN {_INT}) THEN 'intact'
            ELSE 'repaired' END AS outcome
FROM fields"""

MESSAGE_RATING_LISTS_SQL = _MESSAGES_CTE + f"""
SELECT message_id, ratings, len(ratings)::INTEGER AS n_reviews,
       len(list_filter(ratings, lambda x: x IS NOT NULL))::INTEGER AS n_rated
FROM (SELECT message_id,
             coalesce(list_transform(elems, lambda e: CASE WHEN json_type(e, '$.rating') IN {_INT}
                                                      THEN json_extract(e, '$.rating')::INTEGER END),
                      []::INTEGER[]) AS ratings
      FROM checked WHERE is_obj)"""

MESSAGE_AVERAGE_CHECK_SQL = _MESSAGES_CTE + f""",
r AS (
  SELECT message_id, json_extract_string(data, '$.title') AS title,
         json_extract(data, '$.average_rating')::DOUBLE AS sent_average,
         list_filter(list_transform(elems, lambda e: CASE WHEN json_type(e, '$.rating') IN {_INT}
                                                     THEN json_extract(e, '$.rating')::BIGINT END),
                     lambda x: x IS NOT NULL) AS rs
  FROM checked WHERE valid)
SELECT message_id, title, sent_average,
       CASE WHEN len(rs) = 0 THEN 0.0 ELSE list_sum(rs) / len(rs) END::DOUBLE AS computed_average,
       len(rs)::INTEGER AS n_rated,
       abs(sent_average - CASE WHEN len(rs) = 0 THEN 0.0 ELSE list_sum(rs) / len(rs) END) <= 1e-9 AS agrees
FROM r"""

PARSE_REVIEW_MESSAGES_SQL = f"""
WITH p AS (
  SELECT *, coalesce(json_valid(data) AND json_type(data) = 'OBJECT', false) AS o FROM review_messages),
q AS (
  SELECT *, CASE WHEN o AND json_type(data, '$.reviews') = 'ARRAY'
                 THEN json_extract(data, '$.reviews[*]') END AS elems FROM p)
SELECT message_id, publish_time,
       CASE WHEN o AND json_type(data, '$.title') = 'VARCHAR' THEN json_extract_string(data, '$.title') END AS title,
       CASE WHEN o AND json_type(data, '$.average_rating') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
            THEN json_extract(data, '$.average_rating')::DOUBLE END AS average_rating,
       len(elems)::INTEGER AS n_reviews,
       coalesce(o AND json_type(data, '$.title') = 'VARCHAR'
                AND json_type(data, '$.average_rating') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
                AND elems IS NOT NULL
                AND coalesce(list_bool_and(list_transform(elems, lambda e: {_REVIEW_OK})), true), false) AS valid
FROM q"""

STRIP_NON_LETTERS_SQL = _MESSAGES_CTE + f"""
SELECT message_id, position, regexp_replace(text, '[^a-zA-Z{_WS[1:-1]}]', '', 'g') AS stripped FROM flat"""

_TOKENS = f"""list_filter(regexp_split_to_array(regexp_replace(text, '[^a-zA-Z{_WS[1:-1]}]', '', 'g'), '{_WS}+'),
                          lambda t: t <> '')"""

_SPLIT = """flatten(list_transform({toks}, lambda t: CASE WHEN lower(t) IN ('cannot', 'gonna', 'gotta', 'wanna', 'gimme', 'lemme')
                                   THEN [t[1:3], t[4:]] ELSE [t] END))"""

WORD_TOKENS_SQL = _MESSAGES_CTE + f"""
SELECT message_id, position, {_SPLIT.format(toks=_TOKENS)} AS tokens FROM flat"""

CLEAN_REVIEW_TEXT_SQL = _MESSAGES_CTE + f""",
stop AS (SELECT coalesce(list(DISTINCT lower(word)), []) AS words FROM stop_words WHERE list_name = 'cleaning')
SELECT message_id, position, review_id,
       array_to_string(list_filter(list_transform({_SPLIT.format(toks=_TOKENS)}, lambda t: lower(t)),
                                   lambda t: NOT list_contains(stop.words, t)), ' ') AS clean_text
FROM flat, stop"""

RATING_SENTIMENT_SQL = _MESSAGES_CTE + """
SELECT message_id, position, rating,
       CASE WHEN rating IN (4, 5) THEN 1 WHEN rating IN (1, 2, 3) THEN 0 END::INTEGER AS code,
       CASE WHEN rating IN (4, 5) THEN 'Positive' WHEN rating IN (1, 2, 3) THEN 'Negative' ELSE 'Unknown' END AS sentiment
FROM flat"""

AUC_ROC_OF_RATINGS_SQL = _MESSAGES_CTE + """,
s AS (SELECT average_rating AS score, CASE WHEN rating >= 4 THEN 1 ELSE 0 END AS label
      FROM flat WHERE rating IS NOT NULL AND average_rating IS NOT NULL),
pos AS (SELECT score FROM s WHERE label = 1), neg AS (SELECT score FROM s WHERE label = 0),
wins AS (SELECT sum(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0.0 END) AS w
         FROM pos p, neg n)
SELECT (SELECT count(*) FROM pos)::BIGINT AS n_positive, (SELECT count(*) FROM neg)::BIGINT AS n_negative,
       CASE WHEN (SELECT count(*) FROM pos) > 0 AND (SELECT count(*) FROM neg) > 0
            THEN (SELECT w FROM wins) / ((SELECT count(*) FROM pos) * (SELECT count(*) FROM neg))::DOUBLE END AS auc_roc"""

_LATEST_CTE = """,
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY publish_time DESC, message_id DESC, position ASC) AS rn,
         count(DISTINCT message_id) OVER (PARTITION BY review_id) AS times_seen,
         min(publish_time) OVER (PARTITION BY review_id) AS first_seen,
         max(publish_time) OVER (PARTITION BY review_id) AS last_seen
  FROM flat WHERE review_id IS NOT NULL),
latest AS (SELECT review_id, title, name, text, rating, message_id, times_seen::BIGINT AS times_seen,
                  first_seen, last_seen FROM ranked WHERE rn = 1)"""

LATEST_REVIEW_VERSIONS_SQL = _MESSAGES_CTE + _LATEST_CTE + """
SELECT * FROM latest"""

REVIEWS_SEEN_AGAIN_SQL = _MESSAGES_CTE + """
SELECT review_id, count(DISTINCT message_id)::BIGINT AS n_messages,
       count(DISTINCT coalesce('v' || text, 'null')) > 1 AS text_changed,
       count(DISTINCT coalesce(CAST(rating AS VARCHAR), 'null')) > 1 AS rating_changed
FROM flat WHERE review_id IS NOT NULL
GROUP BY review_id HAVING count(DISTINCT message_id) >= 2"""

BUSINESS_REVIEW_ROLLUP_SQL = _MESSAGES_CTE + _LATEST_CTE + """,
msgs AS (SELECT json_extract_string(data, '$.title') AS title, count(*) AS n_messages FROM checked WHERE valid GROUP BY 1),
revs AS (SELECT title, count(*) AS n_reviews, avg(rating) AS avg_rating,
                count(*) FILTER (WHERE rating = 1) AS ones, count(*) FILTER (WHERE rating = 2) AS twos,
                count(*) FILTER (WHERE rating = 3) AS threes, count(*) FILTER (WHERE rating = 4) AS fours,
                count(*) FILTER (WHERE rating = 5) AS fives
         FROM latest GROUP BY title)
SELECT m.title, m.n_messages::BIGINT AS n_messages, coalesce(r.n_reviews, 0)::BIGINT AS n_reviews, r.avg_rating,
       coalesce(r.ones, 0)::BIGINT AS ones, coalesce(r.twos, 0)::BIGINT AS twos,
       coalesce(r.threes, 0)::BIGINT AS threes, coalesce(r.fours, 0)::BIGINT AS fours,
       coalesce(r.fives, 0)::BIGINT AS fives
FROM msgs m LEFT JOIN revs r ON r.title = m.title"""

NEGATIVE_STREAKS_SQL = _MESSAGES_CTE + _LATEST_CTE + """,
placed AS (SELECT *, count(*) FILTER (WHERE rating >= 4) OVER (PARTITION BY title ORDER BY first_seen, review_id) AS place,
                  count(*) FILTER (WHERE rating >= 4) OVER (PARTITION BY title) AS total
           FROM latest WHERE rating BETWEEN 1 AND 5)
SELECT title, arg_min(review_id, (first_seen, review_id)) AS first_review_id, count(*)::BIGINT AS n_reviews,
       min(first_seen) AS started_at, max(first_seen) AS ended_at, place = total AS is_open
FROM placed WHERE rating <= 3 GROUP BY title, place, total HAVING count(*) >= 3"""

HOURLY_RATINGS_SQL = _MESSAGES_CTE + """,
per_msg AS (SELECT json_extract_string(data, '$.title') AS title, date_trunc('hour', publish_time) AS hour,
                   message_id, len(elems) AS n_rev FROM checked WHERE valid),
m AS (SELECT title, hour, count(*)::BIGINT AS n_messages, sum(n_rev)::BIGINT AS n_reviews FROM per_msg GROUP BY 1, 2),
r AS (SELECT title, date_trunc('hour', publish_time) AS hour, avg(rating) AS avg_rating FROM flat GROUP BY 1, 2)
SELECT m.title, m.hour, m.n_messages, m.n_reviews, r.avg_rating
FROM m LEFT JOIN r ON r.title IS NOT DISTINCT FROM m.title AND r.hour = m.hour"""
