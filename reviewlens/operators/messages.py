"""Review messages: parse, validate, quarantine, de-duplicate and flatten.

A message is one JSON object per business, ``{"title", "average_rating", "reviews":
[{id, text, rating, time_created, user: {id, name}}]}``, delivered as a row of a raw
table (``message_id, publish_time, data, attributes, subscription_name``).  Queues
redeliver (exact copies under the same message_id) and some payloads are broken, so
every job first drops copies, parses once into a VARIANT, and splits valid messages
from a quarantine with a reason, instead of failing the whole batch.

A message is valid when ``data`` is a JSON object with a non-NULL string title, a
numeric average_rating and a reviews list whose every element is an object with a
string id, a string text, a rating that is a JSON integer or NULL, and a non-NULL user
object with a string name.  An empty reviews list is valid.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.functions import json as J

QUARANTINE_COLUMNS = ["message_id", "publish_time", "data", "reason"]
FLAT_COLUMNS = ["message_id", "position", "title", "average_rating", "review_id", "name", "text", "rating"]


def dedupe(raw: DataFrame) -> DataFrame:
    """One row per message_id; redelivered rows are exact copies so any copy serves."""
    return raw.dropDuplicates(["message_id"])


def dedupe_parsed(raw: DataFrame, data_col: str = "data") -> DataFrame:
    """``dedupe`` plus the parsed payload ``_v``, parsed once per distinct message.

    The parse sits in the aggregate's result, so filters on validity stay above it
    instead of being pushed below and re-parsing the text once per check.
    """
    others = [c for c in raw.columns if c != "message_id"]
    return raw.groupBy("message_id").agg(
        *[F.first(c).alias(c) for c in others],
        J.parse(F.first(data_col)).alias("_v"))


def _review_ok(e: Column) -> Column:
    user = J.get(e, "$.user")
    rating = J.get(e, "$.rating")
    return (J.is_object(e)
            & J.is_string(J.get(e, "$.id"))
            & J.is_string(J.get(e, "$.text"))
            & (J.is_integer(rating) | J.is_null_or_absent(rating))
            & J.is_object(user)
            & J.is_string(J.get(user, "$.name")))


def parse(raw: DataFrame, data_col: str = "data") -> DataFrame:
    """Add the parsed message and its validity to each raw row.

    New columns: ``_v`` (VARIANT of data), ``_reviews`` (array<variant> or NULL),
    ``title``, ``average_rating``, ``n_reviews``, ``valid`` and ``reason`` (NULL when
    valid; else empty, not_json, missing_field or bad_review, the first that applies).
    """
    df = raw if "_v" in raw.columns else raw.withColumn("_v", J.parse(F.col(data_col)))
    v = F.col("_v")
    title_v = J.get(v, "$.title")
    avg_v = J.get(v, "$.average_rating")
    reviews = J.as_list(v, "$.reviews")
    df = (df.withColumn("_obj", J.is_object(v))
            .withColumn("_reviews", F.when(F.col("_obj"), reviews)))
    all_ok = F.coalesce(F.forall(F.col("_reviews"), _review_ok), F.lit(False))
    valid = (F.col("_obj") & J.is_string(title_v) & J.is_number(avg_v)
             & F.col("_reviews").isNotNull() & all_ok)
    reason = (F.when(F.col(data_col).isNull() | F.col(data_col).rlike(r"(?U)^\s*$"), F.lit("empty"))
              .when(~F.col("_obj"), F.lit("not_json"))
              .when(J.is_null_or_absent(title_v) | avg_v.isNull()
                    | J.get(v, "$.reviews").isNull(), F.lit("missing_field"))
              .when(~valid, F.lit("bad_review")))
    return (df.withColumn("title", F.when(F.col("_obj"), J.string_or_null(title_v)))
              .withColumn("average_rating",
                          F.when(F.col("_obj") & J.is_number(avg_v), J.get(avg_v, "$", "double")))
              .withColumn("n_reviews", F.size(F.col("_reviews")))
              .withColumn("n_reviews", F.when(F.col("_reviews").isNotNull(), F.col("n_reviews")))
              .withColumn("valid", F.coalesce(valid, F.lit(False)))
              .withColumn("reason", F.when(~F.col("valid"), reason))
              .drop("_obj"))


def parsed_view(raw: DataFrame) -> DataFrame:
    """Typed fields and validity of every raw row, redeliveries kept."""
    p = parse(raw)
    return p.select("message_id", "publish_time", "title", "average_rating",
                    F.col("n_reviews").cast("int").alias("n_reviews"), "valid")


def quarantine(parsed: DataFrame) -> DataFrame:
    """Messages that cannot be scored, with raw data and reason."""
    return parsed.filter(~F.col("valid")).select(*QUARANTINE_COLUMNS)


def valid_messages(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("valid"))


def flatten(valid: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per review element of valid messages, 1-based position in the list."""
    exploded = valid.select("message_id", "title", "average_rating", *keep,
                            F.posexplode("_reviews").alias("_pos", "_e"))
    e = F.col("_e")
    return exploded.select(
        "message_id",
        (F.col("_pos") + 1).cast("int").alias("position"),
        "title", "average_rating",
        J.get(e, "$.id", "string").alias("review_id"),
        J.get(e, "$.user.name", "string").alias("name"),
        J.get(e, "$.text", "string").alias("text"),
        J.integer_or_null(J.get(e, "$.rating")).alias("rating"),
        *keep)


def salvage(parsed: DataFrame) -> DataFrame:
    """One row per listed review of messages that single bad reviews made invalid.

    Fields of the wrong type are NULL, but a rating sent as the text of one digit from 1 to 5 counts as that
    number.  ``outcome`` is intact for a review that is valid as sent, repaired for another that has id and text,
    and lost for the rest.  Each message must occur once.
    """
    reviews = parsed.filter((F.col("reason") == "bad_review") & F.col("_reviews").isNotNull()).select(
        "message_id", "title", "average_rating", F.posexplode("_reviews").alias("_pos", "_e"))
    e = F.col("_e")
    sent = J.get(e, "$.rating")
    digit = F.regexp_extract(J.string_or_null(sent), "^([1-5])$", 1)
    rows = reviews.select(
        "message_id", (F.col("_pos") + 1).cast("int").alias("position"), "title", "average_rating",
        J.string_or_null(J.get(e, "$.id")).alias("review_id"), J.string_or_null(J.get(e, "$.user.name")).alias("name"),
        J.string_or_null(J.get(e, "$.text")).alias("text"),
        F.coalesce(J.integer_or_null(sent), F.when(digit != "", digit).cast("int")).alias("rating"),
        (J.is_integer(sent) | J.is_null_or_absent(sent)).alias("_rating_ok"))
    usable = F.col("review_id").isNotNull() & F.col("text").isNotNull()
    outcome = (F.when(usable & F.col("name").isNotNull() & F.col("_rating_ok"), "intact")
               .when(usable, "repaired").otherwise("lost"))
    return rows.withColumn("outcome", outcome).drop("_rating_ok")


def rating_lists(parsed: DataFrame) -> DataFrame:
    """Per message whose data is a JSON object: its ratings in list order (JSON integers, else NULL)."""
    objs = parsed.filter(J.is_object(F.col("_v")))
    ratings = F.transform(
        F.coalesce(F.col("_reviews"), F.array().cast("array<variant>")),
        lambda e: J.integer_or_null(J.get(e, "$.rating")))
    return (objs.select("message_id", ratings.alias("ratings"))
                .select("message_id", "ratings",
                        F.size("ratings").cast("int").alias("n_reviews"),
                        F.size(F.filter("ratings", lambda r: r.isNotNull())).cast("int").alias("n_rated")))


def average_check(valid: DataFrame) -> DataFrame:
    """Sent average vs the mean of the non-NULL review ratings (0.0 when none)."""
    ratings = F.filter(F.transform("_reviews", lambda e: J.integer_or_null(J.get(e, "$.rating"))),
                       lambda r: r.isNotNull())
    df = valid.select("message_id", "title", F.col("average_rating").alias("sent_average"),
                      ratings.alias("_r"))
    n = F.size("_r")
    total = F.aggregate("_r", F.lit(0).cast("bigint"), lambda acc, r: acc + r)
    computed = F.when(n == 0, F.lit(0.0)).otherwise(total.cast("double") / n)
    return (df.withColumn("computed_average", computed)
              .withColumn("n_rated", n.cast("int"))
              .withColumn("agrees", F.abs(F.col("sent_average") - F.col("computed_average")) <= 1e-9)
              .select("message_id", "title", "sent_average", "computed_average", "n_rated", "agrees"))


def read_valid_flat(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Distinct valid messages flattened to reviews (the common start of scoring jobs)."""
    return flatten(valid_messages(parse(dedupe_parsed(raw))), keep=keep)
