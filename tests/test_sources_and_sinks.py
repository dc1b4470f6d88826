"""JSON chunk files as one input, literal sentences, JSON-lines publishing."""

import json
import os
import tempfile

from pyspark.sql import functions as F

from reviewlens.operators import corpus as C
from reviewlens.plans import models as PM
from reviewlens.plans.models import score_sentences
from reviewlens.sources.tables import read_corpus_json, read_format, read_table, write_format


def test_json_chunks_read_as_one_input(spark, tiny):
    raw = read_table(spark, tiny, "review_corpus")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    files = [r.source_file for r in raw.select("source_file").distinct().collect()]
    for name in files:
        rows = raw.filter(F.col("source_file") == name).drop("source_file").collect()
        with open(os.path.join(out, name), "w") as fh:
            for r in rows:
                fh.write(json.dumps(r.asDict()) + "\n")
    back = read_corpus_json(spark, os.path.join(out, "*.json"))
    assert sorted(back.collect()) == sorted(raw.select(*back.columns).collect())
    a = C.training_corpus(back).select("review_id", "text", "stars")
    b = C.training_corpus(raw).select("review_id", "text", "stars")
    assert sorted(a.collect()) == sorted(b.collect())
    one = read_corpus_json(spark, os.path.join(out, sorted(files)[0]))
    assert one.select("source_file").distinct().count() == 1


def test_read_any_format(spark, tiny):
    df = read_format(spark, "parquet", f"{tiny}/stop_words.parquet")
    assert set(df.columns) == {"word", "list_name"}


def test_score_literal_sentences(spark, tiny):
    out = score_sentences(spark, tiny, ["the pizza was great", "", None]).collect()
    assert [r.text for r in out] == ["the pizza was great", "", None]
    assert out[0].prediction in (0.0, 1.0) and out[2].prediction is None and out[2].sentiment == "Unknown"


def test_train_from_json_chunks_and_write_results_as_json(spark, tiny):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    chunks, report = os.path.join(base, "chunks"), os.path.join(base, "report")
    write_format(read_table(spark, tiny, "review_corpus").drop("source_file"), "json", chunks)
    from_json = PM.train_naive_bayes(spark, tiny, chunk_files=os.path.join(chunks, "*.json"))
    write_format(from_json, "json", report)
    got = {r.part: r.auc_roc for r in read_format(spark, "json", report).collect()}
    want = {r.part: r.auc_roc for r in PM.train_naive_bayes(spark, tiny).collect()}
    assert set(got) == {"train", "test"} and all(abs(got[p] - want[p]) < 1e-6 for p in want)
