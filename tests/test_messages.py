"""Message parsing, validity, quarantine reasons and flattening on made-up messages."""

import datetime as dt
import json

from reviewlens.operators import messages as M
from reviewlens import schemas


def review(i, **over):
    r = {"id": f"r{i}", "text": f"text {i}", "rating": 5, "time_created": "2025-01-01 00:00:00",
         "user": {"id": f"u{i}", "name": f"User {i}"}}
    r.update(over)
    return r


def msg(title="Pizza Place", avg=5.0, reviews=None, **drop):
    d = {"title": title, "average_rating": avg, "reviews": [review(1)] if reviews is None else reviews}
    for k in drop:
        d.pop(k)
    return json.dumps(d)


# Made-up message rows for the test: valid ones, broken JSON, missing keys, wrong types.
CASES = [
    ("m1", msg(), None),
    ("m2", msg(reviews=[]), None),
    ("m3", msg(avg=4, reviews=[review(1), review(2, rating=None), review(3, rating=3)]), None),
    ("m4", "{bad", "not_json"),
    ("m5", "[]", "not_json"),
    ("m6", None, "empty"),
    ("m7", "", "empty"),
    ("m8", "  \t ", "empty"),
    ("m9", json.dumps({"title": "T"}), "missing_field"),
    ("m10", msg(title=None), "missing_field"),
    ("m11", msg(reviews=[review(1, rating="5")]), "bad_review"),
    ("m12", msg(reviews=[review(1, rating=4.0)]), "bad_review"),
    ("m13", msg(reviews=[review(1, user=None)]), "bad_review"),
    ("m14", msg(reviews=[review(1, text=None)]), "bad_review"),
    ("m15", msg(title=7), "bad_review"),
    ("m16", msg(avg="4.5"), "bad_review"),
    ("m17", json.dumps({"title": "T", "average_rating": 1}), "missing_field"),
    ("m18", msg(reviews={"a": 1}), "bad_review"),
    ("m19", "42", "not_json"),
]


def raw_frame(spark, cases=CASES, copies=("m1",)):
    t = dt.datetime(2025, 1, 1)
    rows = [(mid, t, data, None, "sub") for mid, data, _ in cases]
    rows += [(mid, t, data, None, "sub") for mid, data, _ in cases if mid in copies]
    return spark.createDataFrame(rows, schemas.REVIEW_MESSAGES)


def test_reasons(spark):
    q = M.quarantine(M.parse(M.dedupe(raw_frame(spark))))
    got = {r.message_id: r.reason for r in q.collect()}
    want = {mid: reason for mid, _, reason in CASES if reason is not None}
    assert got == want


def test_parsed_view_keeps_redeliveries(spark):
    rows = M.parsed_view(raw_frame(spark)).collect()
    assert len(rows) == len(CASES) + 1
    by_id = {r.message_id: r for r in rows}
    assert by_id["m3"].average_rating == 4.0 and by_id["m3"].n_reviews == 3 and by_id["m3"].valid
    assert by_id["m15"].title is None and by_id["m18"].n_reviews is None
    assert by_id["m5"].title is None and not by_id["m5"].valid


def test_flatten(spark):
    flat = M.read_valid_flat(raw_frame(spark)).collect()
    assert sorted((r.message_id, r.position) for r in flat) == [("m1", 1), ("m3", 1), ("m3", 2), ("m3", 3)]
    m3 = {r.position: r for r in flat if r.message_id == "m3"}
    assert m3[2].rating is None and m3[3].rating == 3 and m3[1].name == "User 1"
    assert m3[1].review_id == "r1" and m3[1].title == "Pizza Place"


def test_empty_input_has_schema(spark):
    empty = raw_frame(spark).limit(0)
    flat = M.read_valid_flat(empty)
    assert flat.count() == 0
    assert flat.columns == M.FLAT_COLUMNS


def test_rating_lists_and_average(spark):
    p = M.parse(M.dedupe(raw_frame(spark)))
    lists = {r.message_id: r for r in M.rating_lists(p).collect()}
    assert lists["m3"].ratings == [5, None, 3] and lists["m3"].n_rated == 2
    assert lists["m9"].ratings == [] and lists["m11"].ratings == [None]
    assert "m4" not in lists and "m6" not in lists
    avg = {r.message_id: r for r in M.average_check(M.valid_messages(p)).collect()}
    assert avg["m3"].computed_average == 4.0 and avg["m3"].agrees
    assert avg["m2"].computed_average == 0.0 and not avg["m2"].agrees


def test_salvage_gives_one_row_for_each_listed_review(spark):
    # Made-up messages in which single reviews are broken.
    cases = [("a", msg(reviews=[review(1), review(2, rating="4"), review(3, rating="10"), review(4, text=None), 7]), None),
             ("b", msg(title=7, reviews=[review(5, rating=None), review(6, user=None), review(7, text="", rating=2.5)]), None),
             ("c", msg(), None), ("d", "{bad", None), ("e", msg(reviews={"a": 1}), None)]
    rows = M.salvage(M.parse(M.dedupe_parsed(raw_frame(spark, cases, copies=("a",))))).collect()
    assert sorted((r.message_id, r.position, r.title, r.review_id, r.rating, r.outcome) for r in rows if r.message_id == "a") == [
        ("a", 1, "Pizza Place", "r1", 5, "intact"), ("a", 2, "Pizza Place", "r2", 4, "repaired"),
        ("a", 3, "Pizza Place", "r3", None, "repaired"), ("a", 4, "Pizza Place", "r4", 5, "lost"),
        ("a", 5, "Pizza Place", None, None, "lost")]
    assert sorted((r.position, r.title, r.rating, r.outcome) for r in rows if r.message_id == "b") == [
        (1, None, None, "intact"), (2, None, 5, "repaired"), (3, None, None, "repaired")]
    assert len(rows) == 8
