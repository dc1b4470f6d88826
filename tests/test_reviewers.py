"""Rings of reviewers with equal texts, and erasure of reviewers."""

import datetime as dt
import json
import os

import pytest

from oracle_compare import compare, duck
from reviewlens import schemas
from reviewlens.operators import scoring as S
from reviewlens.operators.reviewers import copied_text_rings
from reviewlens.plans import reviewers as PR
from reviewlens.session import slug, storage_path
from reviewlens.sources import versioned as V


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_rings_equal_reference_sql(spark, data_dir, name):
    folder = os.path.join(data_dir, name)
    if not os.path.isdir(folder):
        pytest.skip(f"{folder} missing")
    ok, message = compare(PR.copied_review_rings(spark, folder), duck(folder), PR.COPIED_REVIEW_RINGS_SQL)
    assert ok, message


def test_chains_of_shared_texts_form_one_ring(spark):
    a, b, c = "a" * 200, "b" * 200, "É" * 200
    posts = [("u3", "r1", a), ("u2", "r2", a), ("u2", "r3", b), ("u1", "r4", b), ("u1", "r4", b), ("u9", "r5", c), ("u9", "r6", c),
             ("u8", "r7", "short"), ("u7", "r8", "short"), ("u6", "r9", None), ("u5", "r10", c.lower())]
    raw = spark.createDataFrame(posts, "user_id string, review_id string, text string")
    assert sorted(map(tuple, copied_text_rings(raw).collect())) == [("u1", "u1", 3, 1, 1), ("u2", "u1", 3, 2, 2), ("u3", "u1", 3, 1, 1)]
    assert copied_text_rings(raw.limit(0)).count() == 0


def message(number, *reviews, **others):
    data = json.dumps({"title": "Biz", "average_rating": 1, "reviews": list(reviews)} | others)
    return (str(number), dt.datetime(2025, 3, 1), data, None, "sub")


def review(name, rating, user):
    return {"id": name, "text": f"text of {name}", "rating": rating} | ({"user": {"id": user, "name": "A"}} if user else {})


@pytest.fixture()
def landed(spark, tmp_path):
    # Made-up reviews and messages: u1 and u2 ask to be erased.
    corpus = [("r1", "u1", 5.0), ("r1", "u3", 4.0), ("r2", "u1", 1.0), ("r2", "u1", 1.0), ("r3", "u3", 2.0)]
    rows = [dict.fromkeys(schemas.REVIEW_CORPUS.names) | {"review_id": r, "user_id": u, "stars": s, "text": "x"} for r, u, s in corpus]
    spark.createDataFrame(rows, schemas.REVIEW_CORPUS).write.parquet(f"{tmp_path}/review_corpus.parquet")
    broken = [(str(n), dt.datetime(2025, 3, 1), data, None, "sub")
              for n, data in ((20, '{"reviews": [{"id": "r2"'), (21, "nothing here"), (22, None), (23, '["u1"]'), (24, ""))]
    messages = [message(10, review("m1", 5, "u2"), review("m2", 2, "u4"), review("m3", None, "u5"), extra={"b": [1, 2.5, None]}),
                message(10, review("m1", 5, "u2"), review("m2", 2, "u4"), review("m3", None, "u5"), extra={"b": [1, 2.5, None]}),
                message(11, review("m1", 4, None), review("r2", 3, None), review("r2", 3, "u4"), review("m9", 4, None)),
                message(12, review("m5", 4, "u1")), message(13, review("m6", 4, "u6")), message(14), *broken]
    spark.createDataFrame(messages, schemas.REVIEW_MESSAGES).write.parquet(f"{tmp_path}/review_messages.parquet")
    return str(tmp_path)


def test_erased_reviewers_leave_both_tables_and_the_results(spark, landed):
    raw = spark.read.parquet(f"{landed}/review_messages.parquet")
    log = storage_path(spark, "state", "score_review_messages", slug(landed), "log")
    S.drain_once(spark, raw, log, None)
    before = {(r.message_id, r.position) for r in S.results(S.read_log(spark, log)).collect()}

    report = {tuple(r) for r in PR.erase_reviewers(spark, landed, ["u1", "u2"]).collect()}
    assert report == {("corpus", "r1", 1, 1, None), ("corpus", "r2", 2, 0, None), ("messages", "10", 1, 2, 2.0),
                      ("messages", "11", 2, 2, 3.5), ("messages", "12", 1, 0, 0.0),
                      ("messages", "20", None, None, None), ("messages", "23", None, None, None)}
    corpus, messages = (V.read_current(spark, PR.reviewers_erased_path(spark, landed, t)) for t in ("review_corpus", "review_messages"))
    assert sorted((r.review_id, r.user_id) for r in corpus.collect()) == [("r1", "u3"), ("r3", "u3")]
    old, new = ({}, {})
    for rows, found in ((raw, old), (messages, new)):
        for r in rows.collect():
            found.setdefault(r.message_id, []).append(r.data)
    assert {m for m in old if old[m] != new[m]} == {"10", "11", "12", "20", "23"} and len(new["10"]) == 2
    want = json.loads(old["10"][0])
    del want["reviews"][0]
    assert [json.loads(x) for x in new["10"]] == [want | {"average_rating": 2.0}] * 2
    assert new["20"] == new["23"] == [None]

    after = {(r.message_id, r.position) for r in S.results(S.read_log(spark, log)).collect()}
    assert before - after == {("10", 1), ("12", 1)} and after < before
    assert PR.erase_reviewers(spark, landed, ["u1", "u2"]).count() == 0
    assert V.committed_versions(spark, PR.reviewers_erased_path(spark, landed, "review_messages")) == [1]
    # Messages whose results are gone still count as consumed.
    assert S.unconsumed(raw, S.read_log(spark, log)).count() == 0


def test_the_busiest_reviewers_are_erased_by_default(spark, landed):
    report = {(r.store, r.record_id) for r in PR.erase_reviewers(spark, landed).collect()}
    assert report == {("corpus", "r1"), ("corpus", "r2"), ("messages", "11"), ("messages", "12"), ("messages", "10"),
                      ("messages", "20"), ("messages", "23")}
    assert PR.erase_reviewers(spark, landed).count() == 0
