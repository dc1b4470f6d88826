"""Term-level feature jobs over the training corpus."""

from __future__ import annotations

from pyspark.sql import functions as F

from reviewlens.functions.hashing import NUM_BUCKETS
from reviewlens.operators import terms as TM
from reviewlens.session import materialize
from reviewlens.plans.corpus import corpus
from reviewlens.plans.messages import latest_review_versions
from reviewlens.sources.tables import read_table, stop_word_list


def _filtered(spark, folder, keep=()):
    stop = stop_word_list(spark, folder, "features")
    return TM.filtered_tokens(corpus(spark, folder), stop, keep=keep)


def _tf_and_df(spark, folder, read_again=True):
    """Term counts and document frequencies; the counts are stored if the caller reads them again."""
    c = corpus(spark, folder)
    n_docs = c.select(F.count("*")).scalar()
    tf = TM.term_counts(TM.filtered_tokens(c, stop_word_list(spark, folder, "features")), one_row_each=True)
    if read_again:
        tf = materialize(spark, tf)
    return tf, TM.document_frequency(tf, n_docs)


def tokenize_corpus(spark, folder):
    return TM.tokenize(corpus(spark, folder))


def remove_feature_stopwords(spark, folder):
    return _filtered(spark, folder)


def term_document_frequency(spark, folder):
    return _tf_and_df(spark, folder, read_again=False)[1]


def tf_idf_terms(spark, folder):
    tf, dft = _tf_and_df(spark, folder)
    return TM.tf_idf(tf, dft)


def count_vocabulary(spark, folder, vocab_size: int = NUM_BUCKETS):
    _, dft = _tf_and_df(spark, folder, read_again=False)
    return TM.vocabulary(dft, vocab_size).select("term", "total_count", "index")


def count_vector_features(spark, folder, vocab_size: int = NUM_BUCKETS):
    tf, dft = _tf_and_df(spark, folder)
    return TM.count_vectors(tf, TM.vocabulary(dft, vocab_size))


def hashed_term_counts(spark, folder, num_buckets: int = NUM_BUCKETS):
    return TM.hashed_counts(_filtered(spark, folder), num_buckets)


def vocabulary_drift(spark, folder):
    """Has delivered text moved away from the historical reviews that the model learned from?"""
    return TM.vocabulary_drift(read_table(spark, folder, "review_corpus"), latest_review_versions(spark, folder, write=False),
                               stop_word_list(spark, folder, "features"), delivered_once=True)


def top_terms_by_label(spark, folder, k: int = 20):
    return TM.top_terms_by_label(corpus(spark, folder), stop_word_list(spark, folder, "features"), k)


# Reference SQL (DuckDB) over the landed tables, used by the tests as an independent
# statement of what each job returns.

_ASCII_WS = r"[ \t\n\x0B\f\r]"

_TOKENS_CTE = f"""
WITH corpus AS (
  SELECT DISTINCT ON (review_id) review_id, stars, text FROM review_corpus WHERE text IS NOT NULL),
words AS (
  SELECT review_id, stars,
         CASE WHEN regexp_matches(lower(text), '^{_ASCII_WS}+$') THEN []::VARCHAR[]
              ELSE string_split_regex(regexp_replace(lower(text), '{_ASCII_WS}+$', ''), '{_ASCII_WS}') END AS words
  FROM corpus),
stop AS (SELECT coalesce(list(DISTINCT lower(word)), []) AS sw FROM stop_words WHERE list_name = 'features'),
filtered AS (
  SELECT review_id, stars, list_filter(words, lambda t: NOT list_contains(stop.sw, lower(t))) AS filtered
  FROM words, stop),
tf AS (
  SELECT review_id, term, count(*) AS tf
  FROM (SELECT review_id, unnest(filtered) AS term FROM filtered) GROUP BY review_id, term),
dfreq AS (
  SELECT term, count(*)::BIGINT AS doc_freq, sum(tf)::BIGINT AS total_count,
         ln(((SELECT count(*) FROM corpus) + 1) / (count(*) + 1)::DOUBLE) AS idf
  FROM tf GROUP BY term)"""

TOKENIZE_CORPUS_SQL = _TOKENS_CTE + """
SELECT review_id, words FROM words"""

REMOVE_FEATURE_STOPWORDS_SQL = _TOKENS_CTE + """
SELECT review_id, filtered FROM filtered"""

TERM_DOCUMENT_FREQUENCY_SQL = _TOKENS_CTE + """
SELECT term, doc_freq, total_count, idf FROM dfreq"""

TF_IDF_TERMS_SQL = _TOKENS_CTE + """
SELECT tf.review_id, tf.term, tf.tf::INTEGER AS tf, d.idf, tf.tf * d.idf AS weight
FROM tf JOIN dfreq d ON d.term = tf.term"""

COUNT_VOCABULARY_SQL = _TOKENS_CTE + """
SELECT term, total_count, (row_number() OVER (ORDER BY total_count DESC, term) - 1)::INTEGER AS index
FROM dfreq ORDER BY total_count DESC, term LIMIT 262144"""

COUNT_VECTOR_FEATURES_SQL = _TOKENS_CTE + """,
vocab AS (SELECT term, (row_number() OVER (ORDER BY total_count DESC, term) - 1)::INTEGER AS index
          FROM dfreq ORDER BY total_count DESC, term LIMIT 262144)
SELECT tf.review_id, tf.term, v.index, tf.tf::BIGINT AS count FROM tf JOIN vocab v ON v.term = tf.term"""

TOP_TERMS_BY_LABEL_SQL = _TOKENS_CTE + """,
labelled AS (SELECT review_id, CASE WHEN stars >= 4 THEN 1 ELSE 0 END AS label, filtered FROM filtered),
n AS (SELECT label, count(*) AS n FROM labelled GROUP BY label),
dfl AS (SELECT label, term, count(*)::BIGINT AS doc_freq
        FROM (SELECT DISTINCT review_id, label, unnest(filtered) AS term FROM labelled)
        WHERE term <> '' GROUP BY label, term),
ranked AS (SELECT *, row_number() OVER (PARTITION BY label ORDER BY doc_freq DESC, term) AS rank FROM dfl)
SELECT r.label::INTEGER AS label, r.rank::INTEGER AS rank, r.term, r.doc_freq, r.doc_freq / n.n::DOUBLE AS share
FROM ranked r JOIN n ON n.label = r.label WHERE r.rank <= 20"""
