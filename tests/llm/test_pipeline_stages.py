"""Each stage that prepares documents for training, on made-up rows with odd ones among them."""

import os
import random

import pytest

import corpus_pipeline as stages
from reviewlens.llm.exact_dedup import mark_exact_copies
from reviewlens.llm.personal_data import extract_identifiers
from reviewlens.session import storage_path

PASSAGE = "Which of the following rivers flows through the largest number of countries in the whole world?"
ODD = [(901, None), (902, ""), (903, " \n"), (None, "A text without an id."), (904, "one"), (904, "one")]


@pytest.fixture(scope="module")
def words():
    random.seed(21)
    common = [f"plain{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(300)]
    return lambda n: " ".join(random.choices(common, k=n))


def table(spark, rows):
    """Documents with columns whose names the stages use for themselves."""
    return (spark.createDataFrame(rows + ODD, "doc_id long, text string")
            .selectExpr("*", "'x' as _drops", "7L as n_lines", "1 as key", "'en' as lang", "2L as component_id", "3 as item_id"))


def texts(docs, before):
    assert docs.schema.names == before.schema.names
    rows = docs.collect()
    assert {(r._drops, r.n_lines, r.key, r.lang, r.component_id, r.item_id) for r in rows} == {("x", 7, 1, "en", 2, 3)}
    return sorted(((r.doc_id, r.text) for r in rows), key=repr)


def test_toxic_documents_go(spark, tmp_path, words):
    rows = [(i, words(20) + " nastyword" * (i % 4 == 0)) for i in range(400)]
    spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = table(spark, rows)
    assert texts(stages.without_toxic(spark, docs, str(tmp_path)), docs) == sorted([r for r in rows if r[0] % 4] + ODD, key=repr)


def test_lines_of_earlier_documents_go(spark, tmp_path):
    docs = table(spark, [(1, "A line of both texts.\nfirst"), (2, "second\na line of both texts. "), (3, "A line of both texts.")])
    want = [(1, "A line of both texts.\nfirst"), (2, "second"), (3, ""), *ODD]
    assert texts(stages.without_repeated_lines(spark, docs, str(tmp_path)), docs) == sorted(want, key=repr)


def test_one_of_each_group_of_near_copies_stays(spark, tmp_path, words):
    text, other = words(100), words(100)
    rows = [(1, other), (5, text), (6, text.upper()), (7, f"{text} more"), (8, f"{words(100)}")]
    docs = table(spark, rows)
    assert texts(stages.without_near_copies(spark, docs, str(tmp_path)), docs) == sorted([rows[0], rows[1], rows[4], *ODD], key=repr)


def test_documents_with_benchmark_text_go(spark, tmp_path, words):
    spark.createDataFrame([(1, PASSAGE), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(1, words(30)), (2, f"{words(30)} {PASSAGE.replace('largest', 'largst')} {words(5)}")]
    docs = table(spark, rows)
    assert texts(stages.without_benchmark_text(spark, docs, str(tmp_path)), docs) == sorted([rows[0], *ODD], key=repr)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="packing needs the tokenizer")
def test_every_document_is_packed(spark, tmp_path, words):
    docs = table(spark, [(1, words(3000))])
    pieces = stages.packed(spark, docs, str(tmp_path)).collect()
    own = [p for p in pieces if p.doc_id == 1]
    assert sum(p.length for p in own) == own[0].doc_tokens > 2048 and len(own) > 1
    assert len(pieces) == len(own) + len(ODD)


def tables_of(spark):
    folder = storage_path(spark, "tables").removeprefix("file:")
    return set(os.listdir(folder)) if os.path.isdir(folder) else set()


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="packing needs the tokenizer")
def test_a_run_leaves_only_its_result(spark, tmp_path, words):
    rows = [(i, words(40) + " nastyword" * (i % 4 == 0)) for i in range(200)]
    rows += [(301, rows[1][1]), (302, f"{words(10)} {PASSAGE}")]
    table(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, PASSAGE)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    before = tables_of(spark)
    pieces = stages.run(spark, str(tmp_path))
    assert [name.rsplit("-", 1)[0] for name in tables_of(spark) - before] == ["prepared-documents"]
    tokens = {p.doc_id: p.doc_tokens for p in pieces.collect()}
    # The copy lost its only line to the earlier document, so nothing but the end is left of it.
    assert tokens[301] == 1 and tokens.keys() == {i for i, _ in rows[:200] if i % 4} | {301} | {i for i, _ in ODD}


def test_copies_and_identifiers_leave_only_their_results(spark):
    docs, before = table(spark, [(1, "Write to a@b.c"), (2, "write to A@b.c")]), tables_of(spark)
    assert mark_exact_copies(docs).count() == extract_identifiers(docs).count() == 2 + len(ODD)
    assert sorted(name.rsplit("-", 1)[0] for name in tables_of(spark) - before) == ["exact-copies", "personal-data"]
