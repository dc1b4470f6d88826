"""Streams and the draining batch job: each message once, across stops and restarts."""

import datetime as dt
import json
import os
import random
import re
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from reviewlens import schemas
from reviewlens.operators import messages as M
from reviewlens.operators import models as MD
from reviewlens.operators import reviews as R
from reviewlens.operators import scoring as S
from reviewlens.sources import versioned as V
from reviewlens.streaming import messages as SM
from reviewlens.streaming import review_tables as RT


def made_up_messages(n=12):
    # Made-up raw message rows for the test, with a broken payload, a redelivery and a late row.
    t0 = dt.datetime(2025, 3, 1, 12, 0)
    rows = []
    for i in range(n):
        reviews = [{"id": f"r{i % 5}", "text": f"good pizza {i}" if i % 2 else f"bad pizza {i}",
                    "rating": 5 if i % 2 else 1, "time_created": "2025-01-01 00:00:00",
                    "user": {"id": "u", "name": f"User {i}"}}]
        data = json.dumps({"title": f"Biz {i % 3}", "average_rating": 5 if i % 2 else 1, "reviews": reviews})
        rows.append((f"{1000 + i}", t0 + dt.timedelta(hours=i), data, None, "sub"))
    rows.append(("2000", t0, "{bad", None, "sub"))
    rows.append(("1003", rows[3][1], rows[3][2], None, "sub"))          # redelivered copy
    rows.append(("3000", t0 - dt.timedelta(days=2), rows[5][2], None, "sub"))  # late row
    return rows


def write_arrivals(spark, rows, folder, parts):
    """Land the raw rows as ``parts`` files, one per arrival."""
    size = (len(rows) + parts - 1) // parts
    paths = []
    for k in range(parts):
        chunk = rows[k * size:(k + 1) * size]
        path = os.path.join(folder, f"arrival-{k}")
        spark.createDataFrame(chunk, schemas.REVIEW_MESSAGES).coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def land(spark, src, arrival_path, k):
    for f in os.listdir(arrival_path):
        if f.endswith(".parquet"):
            os.link(os.path.join(arrival_path, f), os.path.join(src, f"a{k}-{f}"))


@pytest.fixture()
def work(spark):
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_outcome_stream_resumes_without_duplicates(spark, work):
    rows = made_up_messages()
    arrivals = write_arrivals(spark, rows, os.path.join(work, "arrivals"), 3)
    src = os.path.join(work, "raw")
    os.makedirs(src)
    log, ckpt = os.path.join(work, "log"), os.path.join(work, "ckpt")
    for k, a in enumerate(arrivals):
        land(spark, src, a, k)
        SM.run_outcome_stream(spark, src, log, ckpt)
        SM.run_outcome_stream(spark, src, log, ckpt)   # restart with nothing new
    out = S.read_log(spark, log)
    flat = S.results(out, with_sentiment=False)
    raw = spark.createDataFrame(rows, schemas.REVIEW_MESSAGES)
    batch = M.read_valid_flat(raw).select(*M.FLAT_COLUMNS)
    assert sorted(flat.collect()) == sorted(batch.collect())
    assert flat.select("message_id", "position").distinct().count() == flat.count()
    q = S.quarantine(out).collect()
    assert [r.message_id for r in q] == ["2000"]


def test_drain_twice_adds_nothing_and_skips_uncommitted(spark, work):
    rows = made_up_messages()
    raw = spark.createDataFrame(rows, schemas.REVIEW_MESSAGES)
    log = os.path.join(work, "drain-log")
    first = raw.filter(F.col("publish_time") < dt.datetime(2025, 3, 1, 18))
    S.drain_once(spark, first, log, None)
    # A batch folder without a commit marker, as a crash mid-write leaves it.
    spark.createDataFrame([], S.OUTCOME_SCHEMA).write.parquet(V.batch_path(log, 2))
    os.remove(os.path.join(V.batch_path(log, 2), "_SUCCESS"))
    S.drain_once(spark, raw, log, None)
    S.drain_once(spark, raw, log, None)
    got = S.results(S.read_log(spark, log), with_sentiment=False)
    want = M.read_valid_flat(raw).select(*M.FLAT_COLUMNS)
    assert sorted(got.collect()) == sorted(want.collect())


def changing_messages():
    # Made-up deliveries: r0 changes its rating, then its title; r1 comes back late and unchanged.
    t0 = dt.datetime(2025, 3, 1, 12, 0)

    def message(number, hours, title, *reviews):
        listed = [{"id": i, "text": f"text {rating}", "rating": rating, "user": {"name": "A"}} for i, rating in reviews]
        data = json.dumps({"title": title, "average_rating": 3, "reviews": listed})
        return (str(number), t0 + dt.timedelta(hours=hours), data, None, "sub")
    return [message(1, 0, "Old", ("r0", 5), ("r1", 4)), message(2, 30, "Old", ("r2", None)),
            message(3, 60, "Old", ("r0", 1)), message(3, 60, "Old", ("r0", 1)),
            message(4, 90, "New", ("r0", 2)), message(5, -50, "Old", ("r1", 1), ("r3", 3)),
            message(6, 95, "Empty"), message(7, 96, "New", ("r2", 5), ("r2", 4)), message(8, 10, "Late", ("r0", 5))]


@pytest.mark.parametrize("rows", [made_up_messages(), changing_messages()])
def test_streamed_tables_equal_the_batch_jobs(spark, work, rows):
    arrivals = write_arrivals(spark, rows, os.path.join(work, "arrivals"), 4)
    src = os.path.join(work, "raw")
    os.makedirs(src)
    table, ckpt = os.path.join(work, "tables"), os.path.join(work, "ckpt")
    for k, a in enumerate(arrivals):
        land(spark, src, a, k)
        RT.run_review_tables(spark, src, table, ckpt)
    # A batch that ran before a crash runs again when the stream restarts.
    RT.add_batch(spark.read.schema(schemas.REVIEW_MESSAGES).parquet(arrivals[-1]), table, len(arrivals))
    raw = spark.createDataFrame(rows, schemas.REVIEW_MESSAGES)
    valid = M.valid_messages(M.parse(M.dedupe_parsed(raw)))
    want = R.latest_versions(M.flatten(valid, keep=("publish_time",)))
    assert sorted(RT.read_reviews(spark, table).collect()) == sorted(want.select(*R.LATEST_COLUMNS).collect())
    assert sorted(map(str, RT.read_rollup(spark, table).collect())) == sorted(map(str, R.rollup(valid, want).collect()))


def test_streaks_follow_late_and_changed_reviews(spark, work):
    # Made-up deliveries: ratings, titles and first days of few reviews change all the time.
    random.seed(5)
    t0, current, first = dt.datetime(2025, 3, 1, 12, 0), {}, {}
    table = os.path.join(work, "tables")
    for number in range(1, 7):
        rows = []
        for k in range(8):
            name, rating, title = f"r{random.randrange(30):02}", random.choice([1, 1, 2, 3, 5, None]), random.choice("AAAB")
            time = t0 + dt.timedelta(hours=random.randrange(100))
            body = {"title": title, "average_rating": 3, "reviews": [{"id": name, "text": "x", "rating": rating, "user": {"name": "A"}}]}
            rows.append((f"{number}{k}", time, json.dumps(body), None, "sub"))
            current[name] = max(current.get(name, (dt.datetime.min, "")), (time, f"{number}{k}", title, rating), key=lambda x: x[:2])
            first[name] = min(first.get(name, time), time)
        RT.add_batch(spark.createDataFrame(rows + rows[:2], schemas.REVIEW_MESSAGES), table, number)
        RT.merge_changes(spark, table)
        want = set()
        for title in "AB":
            run = []
            own = sorted((first[name], name, rating) for name, (_, _, t, rating) in current.items() if t == title and rating)
            for time, name, rating in [*own, (None, None, None)]:
                if rating and rating < 4:
                    run.append((time, name))
                    continue
                if len(run) > 1:
                    want.add((title, run[0][1], len(run), run[0][0], run[-1][0], rating is None))
                run = []
        assert {tuple(r) for r in RT.read_streaks(spark, table, min_reviews=2).collect()} == want


def test_changes_are_appended_and_merged_at_times(spark, work):
    table = os.path.join(work, "tables")
    merged = []
    for number, row in enumerate(made_up_messages()[:8], 1):
        RT.add_batch(spark.createDataFrame([row], schemas.REVIEW_MESSAGES), table, number)
        merged.append(RT.merge_changes(spark, table))
    assert merged[0] is False and 1 <= sum(merged) < 5
    assert RT.read_reviews(spark, table).count() == 5


def test_a_batch_reads_no_texts_of_held_reviews(spark, work, monkeypatch, capsys):
    table, rows = os.path.join(work, "tables"), made_up_messages()
    RT.add_batch(spark.createDataFrame(rows[:7], schemas.REVIEW_MESSAGES), table, 1)
    votes = RT.ST.votes
    monkeypatch.setattr(RT.ST, "votes", lambda changed: changed.explain() or votes(changed))
    RT.add_batch(spark.createDataFrame(rows[7:], schemas.REVIEW_MESSAGES), table, 2)
    held = [x for x in re.findall("ReadSchema: (.*)", capsys.readouterr().out) if "rating:" in x]
    assert held and not any("text:" in x or "name:" in x for x in held)
    assert {r.review_id: r.text for r in RT.read_reviews(spark, table).collect()} == {
        "r0": "bad pizza 10", "r1": "good pizza 11", "r2": "good pizza 7", "r3": "bad pizza 8", "r4": "good pizza 9"}


def test_versions_merge_the_same_without_texts(spark):
    day = dt.datetime(2025, 3, 1)
    rows = spark.createDataFrame(
        [("a", "T", "n", "old", 1, "1", 1, day, day), ("a", None, None, None, None, "2", 2, day, day + dt.timedelta(1)),
         ("b", "T", "n", "x", 5, "1", 1, day, day), ("b", "U", "n", "y", 4, "10", 1, day, day)],
        RT.CHANGE_SCHEMA[:len(R.LATEST_COLUMNS)])
    whole, short = R.merge_versions(rows), R.merge_versions(rows.drop("name", "text"))
    assert sorted(map(str, short.collect())) == sorted(map(str, whole.drop("name", "text").collect()))
    assert {(r.review_id, r.text, r.times_seen) for r in whole.collect()} == {("a", None, 3), ("b", "y", 2)}


def test_a_batch_reads_only_its_own_dates(spark, work):
    log = os.path.join(work, "log")
    raw = spark.createDataFrame(made_up_messages(), schemas.REVIEW_MESSAGES)
    S.drain_once(spark, raw, log, None)
    days = [dt.date(2025, 3, 1)]
    marks = S.consumed_ids(S.read_log(spark, log), days)
    assert {p.split("publish_date=")[1][:10] for p in marks.select(F.input_file_name()).distinct().toPandas().iloc[:, 0]} == {"2025-03-01"}

    # Only the date with a new row is read again, and nothing is written without new rows.
    late = spark.createDataFrame([("4000", dt.datetime(2025, 2, 27, 1), "{bad", None, "sub")], schemas.REVIEW_MESSAGES)
    before, now = S.delivered_days(raw), S.delivered_days(raw.unionByName(late))
    assert [day for day in now if now[day] != before.get(day)] == ["2025-02-27"]
    assert S.drain_once(spark, raw.unionByName(late), log, None) == 2
    assert S.drain_once(spark, raw.unionByName(late), log, None) == 2
    assert S.quarantine(S.read_log(spark, log)).count() == 2


def test_hourly_stream_counts_late_rows(spark, work):
    rows = made_up_messages()
    arrivals = write_arrivals(spark, rows, os.path.join(work, "arrivals"), 3)
    src = os.path.join(work, "raw")
    os.makedirs(src)
    table, ckpt = os.path.join(work, "hourly"), os.path.join(work, "ckpt")
    for k, a in enumerate(arrivals):
        land(spark, src, a, k)
        SM.run_hourly_stream(spark, src, table, ckpt)
    got = SM.read_hourly(spark, table)
    assert got.agg(F.sum("n_messages")).first()[0] == 13   # 12 distinct valid + the late one
    assert got.filter(F.col("hour") == dt.datetime(2025, 2, 27, 12)).count() == 1
