"""Jobs over the historical review corpus and the business directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions.labels import label_ge4, label_gt3
from reviewlens.operators import corpus as C
from reviewlens.session import slug, storage_path
from reviewlens.sources.tables import read_table

CORPUS_COLUMNS = ["review_id", "business_id", "user_id", "stars", "text"]


def raw_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """The chunk files read together with the declared schema."""
    return read_table(spark, folder, "review_corpus")


def corpus(spark: SparkSession, folder: str) -> DataFrame:
    return C.training_corpus(raw_corpus(spark, folder))


def training_corpus(spark, folder):
    return corpus(spark, folder).select(*CORPUS_COLUMNS)


def corpus_one_file(spark, folder, source_file: str | None = None):
    return C.one_file(raw_corpus(spark, folder), source_file).select("review_id", "stars", "text")


def label_ge4_job(spark, folder):
    return corpus(spark, folder).select("review_id", "stars", label_ge4("stars").alias("label"))


def label_gt3_job(spark, folder):
    return corpus(spark, folder).select("review_id", "stars", label_gt3("stars").alias("label"))


def label_distribution(spark, folder):
    return C.label_distribution(corpus(spark, folder).select("review_id", "stars"))


def split_train_test(spark, folder, train_fraction: float = 0.8):
    return C.train_test(corpus(spark, folder).select("review_id"), train_fraction).select("review_id", "part")


def split_train_validation_test(spark, folder, fractions=(0.6, 0.2, 0.2)):
    return C.train_validation_test(corpus(spark, folder).select("review_id"), fractions).select(
        "review_id", "part")


def duplicate_review_texts(spark, folder):
    return C.duplicate_texts(corpus(spark, folder))


def business_average_stars(spark, folder):
    return C.business_average_stars(read_table(spark, folder, "businesses"),
                                    corpus(spark, folder).select("review_id", "business_id", "stars"))


def approx_distinct_reviewers(spark, folder):
    return C.distinct_reviewers(raw_corpus(spark, folder))


def approx_review_length_quantiles(spark, folder):
    return C.length_quantiles(corpus(spark, folder))


def validate_training_corpus(spark, folder, write: bool = True):
    """Per-chunk quality report, written next to the training run's outputs."""
    report = C.validate_files(raw_corpus(spark, folder))
    if not write:
        return report
    path = storage_path(spark, "reports", "validate_training_corpus", slug(folder))
    report.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def category_sentiment(spark, folder):
    return C.category_sentiment(read_table(spark, folder, "businesses"),
                                corpus(spark, folder).select("review_id", "business_id", "stars"))


def monthly_business_stars(spark, folder):
    return C.monthly_stars(corpus(spark, folder).select("review_id", "business_id", "stars", "date"))


def reviewer_activity(spark, folder):
    return C.reviewer_activity(raw_corpus(spark, folder))


# Reference SQL (DuckDB) over the landed tables, used by the tests as an independent
# statement of what each job returns.

_CORPUS_CTE = """
WITH corpus AS (
  SELECT DISTINCT ON (review_id) review_id, business_id, user_id, stars, text, date
  FROM review_corpus WHERE text IS NOT NULL
)"""

TRAINING_CORPUS_SQL = _CORPUS_CTE + """
SELECT review_id, business_id, user_id, stars, text FROM corpus"""

CORPUS_ONE_FILE_SQL = """
SELECT DISTINCT ON (review_id) review_id, stars, text FROM review_corpus
WHERE text IS NOT NULL AND source_file = (SELECT min(source_file) FROM review_corpus)"""

LABEL_GE4_SQL = _CORPUS_CTE + """
SELECT review_id, stars, CAST(CASE WHEN stars >= 4 THEN 1 ELSE 0 END AS INTEGER) AS label FROM corpus"""

LABEL_GT3_SQL = _CORPUS_CTE + """
SELECT review_id, stars, CASE WHEN stars > 3 THEN 1.0 ELSE 0.0 END::DOUBLE AS label FROM corpus"""

LABEL_DISTRIBUTION_SQL = _CORPUS_CTE + """
SELECT stars, count(*)::BIGINT AS n_reviews,
       CAST(CASE WHEN stars >= 4 THEN 1 ELSE 0 END AS INTEGER) AS label_ge4,
       CAST(CASE WHEN stars > 3 THEN 1 ELSE 0 END AS INTEGER) AS label_gt3,
       count(*) / (SELECT count(*) FROM corpus)::DOUBLE AS share
FROM corpus GROUP BY stars"""

_BUCKET = "(('0x' || substr(md5(review_id), 1, 8))::BIGINT % 10000)"

SPLIT_TRAIN_TEST_SQL = _CORPUS_CTE + f"""
SELECT review_id, CASE WHEN {_BUCKET} < 8000 THEN 'train' ELSE 'test' END AS part FROM corpus"""

SPLIT_TRAIN_VALIDATION_TEST_SQL = _CORPUS_CTE + f"""
SELECT review_id, CASE WHEN {_BUCKET} < 6000 THEN 'train' WHEN {_BUCKET} < 8000 THEN 'validation'
                       ELSE 'test' END AS part FROM corpus"""

# Unicode white space as Java's (?U)\\s matches it.
_BLANK = r"'^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$'"

DUPLICATE_REVIEW_TEXTS_SQL = _CORPUS_CTE + f"""
SELECT text, count(DISTINCT review_id)::BIGINT AS n_reviews,
       count(DISTINCT business_id)::BIGINT AS n_businesses,
       list_sort(list(DISTINCT review_id)) AS review_ids
FROM corpus WHERE NOT regexp_matches(text, {_BLANK})
GROUP BY text HAVING count(DISTINCT review_id) >= 2"""

BUSINESS_AVERAGE_STARS_SQL = _CORPUS_CTE + """
SELECT b.business_id, b.name, count(c.review_id)::BIGINT AS n_reviews,
       count(c.stars)::BIGINT AS n_rated, coalesce(avg(c.stars), 0.0) AS avg_stars
FROM businesses b LEFT JOIN corpus c ON c.business_id = b.business_id
GROUP BY b.business_id, b.name"""

_DATE = r"""CASE WHEN regexp_matches(date, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$')
            THEN try_strptime(date, '%Y-%m-%d %H:%M:%S') END"""

VALIDATE_TRAINING_CORPUS_SQL = f"""
WITH rep AS (SELECT review_id FROM review_corpus GROUP BY review_id HAVING count(*) > 1),
ids AS (
  SELECT f.source_file, count(*)::BIGINT AS distinct_reviews,
         count(rep.review_id)::BIGINT AS repeated_ids
  FROM (SELECT DISTINCT source_file, review_id FROM review_corpus) f
  LEFT JOIN rep ON rep.review_id = f.review_id GROUP BY f.source_file)
SELECT r.source_file, count(*)::BIGINT AS rows, any_value(ids.distinct_reviews) AS distinct_reviews,
       any_value(ids.repeated_ids) AS repeated_ids,
       count(*) FILTER (WHERE text IS NULL)::BIGINT AS null_text,
       count(*) FILTER (WHERE text IS NOT NULL AND regexp_matches(text, {_BLANK}))::BIGINT AS blank_text,
       count(*) FILTER (WHERE text IS NOT NULL AND NOT regexp_matches(text, {_BLANK})
                        AND NOT regexp_matches(text, '\\pL'))::BIGINT AS no_letter_text,
       count(*) FILTER (WHERE stars IS NULL)::BIGINT AS null_stars,
       count(*) FILTER (WHERE stars IS NOT NULL AND (stars < 1.0 OR stars > 5.0))::BIGINT AS bad_stars,
       count(*) FILTER (WHERE date IS NULL)::BIGINT AS null_date,
       count(*) FILTER (WHERE date IS NOT NULL AND ({_DATE}) IS NULL)::BIGINT AS bad_date
FROM review_corpus r JOIN ids ON ids.source_file = r.source_file
GROUP BY r.source_file"""

CATEGORY_SENTIMENT_SQL = _CORPUS_CTE + """,
cats AS (SELECT DISTINCT business_id, unnest(categories) AS category FROM businesses)
SELECT k.category, count(DISTINCT k.business_id)::BIGINT AS businesses, count(*)::BIGINT AS reviews,
       count(*) FILTER (WHERE c.stars >= 4)::BIGINT AS positive,
       (count(*) FILTER (WHERE c.stars >= 4)) / count(*)::DOUBLE AS positive_share,
       avg(c.stars) AS avg_stars
FROM cats k JOIN corpus c ON c.business_id = k.business_id
WHERE k.category IS NOT NULL
GROUP BY k.category"""

MONTHLY_BUSINESS_STARS_SQL = _CORPUS_CTE + f""",
dated AS (SELECT *, CAST(date_trunc('month', {_DATE}) AS DATE) AS month FROM corpus)
SELECT business_id, month, count(*)::BIGINT AS reviews, count(stars)::BIGINT AS rated,
       avg(stars) AS avg_stars, count(*) FILTER (WHERE stars >= 4)::BIGINT AS positive
FROM dated WHERE month IS NOT NULL GROUP BY business_id, month"""

REVIEWER_ACTIVITY_SQL = f"""
WITH r AS (SELECT DISTINCT ON (review_id) * FROM review_corpus)
SELECT user_id, count(*)::BIGINT AS reviews, count(DISTINCT business_id)::BIGINT AS businesses,
       avg(stars) AS avg_stars, sum(useful)::BIGINT AS useful, sum(funny)::BIGINT AS funny,
       sum(cool)::BIGINT AS cool, min({_DATE}) AS first_review, max({_DATE}) AS last_review
FROM r GROUP BY user_id"""
