"""The text-collection operators on small made-up rows, odd ones included, against plain Python."""

import hashlib
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from reviewlens.llm.decontamination import PassageIndex, benchmark_passages
from reviewlens.llm.exact_dedup import FuseFilter, mark_exact_copies
from reviewlens.llm.language_id import LanguageModel, identify_languages
from reviewlens.llm.learning import labelled_sample
from reviewlens.llm.line_dedup import drop_repeated_lines
from reviewlens.llm.line_quality import LineChain, line_features, score_quality
from reviewlens.llm.packing import best_fit_plan, pack_collection
from reviewlens.llm.personal_data import extract_identifiers
from reviewlens.llm.shingle_join import dealt_in_blocks, near_duplicate_groups, near_in_blocks, shingle_sets, signatures
from reviewlens.llm.token_counts import count_tokens
from reviewlens.llm.toxicity import NearestExamples, score_toxicity

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


@pytest.fixture(scope="module")
def library():
    if not os.path.exists(TOKENIZER):
        pytest.skip("TOKENIZER_DIR names no folder with the tokenizer")
    return Tokenizer.from_file(TOKENIZER)


def test_token_counts_equal_the_library(spark, odd_documents, library):
    random.seed(1)
    pieces = ["Don't", " ", "é", "É", "<|endoftext|>", "...", "42", "\n", "日本", "it's", "\x1c", "straße", "🙂", "unbelievable"]
    made = ["".join(random.choices(pieces, k=random.randint(1, 20))) for _ in range(200)]
    docs = spark.createDataFrame(list(enumerate(made)), "doc_id long, text string").unionByName(odd_documents.select("doc_id", "text"))
    texts = [r.text or "" for r in docs.collect()]
    want = sorted((len(t.encode()), len(library.encode(t, add_special_tokens=False).ids)) for t in texts)
    for chunk in (7, 1 << 20):
        assert sorted((r.n_bytes, r.n_tokens) for r in count_tokens(docs, TOKENIZER, chunk).collect()) == want


def test_packing_is_best_fit_decreasing_and_keeps_every_id(spark, odd_documents, library):
    rooms, lengths = [], [random.Random(4).randint(1, 50) for _ in range(300)]
    for length in sorted(lengths, reverse=True):
        room = min((r for r in rooms if r >= length), default=None)
        if room is not None:
            rooms.remove(room)
        rooms.append((50 if room is None else room) - length)
    plan = best_fit_plan({n: lengths.count(n) for n in lengths}, 50)
    used = {}
    for length, _, n, first, each, _ in plan:
        for i in range(n):
            used[first + i // each] = used.get(first + i // each, 0) + length
    assert sorted(50 - u for u in used.values()) == sorted(rooms)

    pieces = pack_collection(odd_documents.filter("doc_id < 5"), TOKENIZER, 16).collect()
    places = {}
    for p in pieces:
        places.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for own in places.values():
        ends = [a + n for a, n in sorted(own)]
        assert [a for a, _ in sorted(own)] == [0, *ends[:-1]] and ends[-1] <= 16
    for row in odd_documents.filter("doc_id < 5").collect():
        ids = np.array([*library.encode(row.text or "", add_special_tokens=False).ids, 1], "<u4")
        own = sorted((p.start, p.length, p.ids_crc32) for p in pieces if p.doc_id == row.doc_id)
        assert own == [(a, len(ids[a:a + n]), zlib.crc32(ids[a:a + n].tobytes())) for a, n, _ in own]
        assert sum(n for _, n, _ in own) == len(ids)


def test_exact_copies(spark, odd_documents):
    keys = np.random.default_rng(1).integers(-2**62, 2**62, 5000)
    held = FuseFilter.build(keys)
    assert held.may_hold(keys).all() and held.may_hold(keys + 1).mean() < 0.02
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(["Same", "sAME", "É", "é", None, ""])], "doc_id long, text string")
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in mark_exact_copies(docs).collect()}
    assert got == {0: (1, 2, False), 1: (1, 2, True), 2: (2, 1, True), 3: (3, 1, True), 4: (5, 2, False), 5: (5, 2, True)}
    assert mark_exact_copies(odd_documents).count() == 7
    assert mark_exact_copies(docs.limit(0)).count() == 0


def test_lines_of_earlier_documents_go(odd_documents):
    out = drop_repeated_lines(odd_documents)
    assert out.columns == ["doc_id", "text", "lang", "n_lines", "n_dropped"]
    got = {r.doc_id: r for r in out.collect()}
    assert got[4].text == "Ça va? 4111 1111 1111 1111" and got[4].n_dropped == 1
    assert got[1].n_dropped == 0 and got[2].text is None and got[5].n_dropped == 0 and got[None].n_lines == 1


def test_links_connect_step_by_step(spark, odd_documents):
    random.seed(5)
    words = [f"w{i}" for i in range(500)]
    text, texts = random.choices(words, k=120), []
    for _ in range(20):
        texts.append(" ".join(text))
        text[random.randrange(120)] = random.choice(words)
    texts += [" ".join(random.choices(words, k=60)) for _ in range(20)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_duplicate_groups(docs).collect()}
    assert got == {i: 0 if i < 20 else i for i in range(40)}
    odd = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(odd_documents).collect()}
    assert odd[2] == odd[3][:1] + (2,) == (0, 2) and odd[5] == (1, 5) and odd[None][1] is None


def test_a_large_part_is_compared_in_small_places(spark):
    texts = [" ".join(f"w{i // 2}x{k}" for k in range(14)) for i in range(600)]  # two of each
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    parts = docs.selectExpr("1L as key", "doc_id as id", "doc_id as root")
    sizes = [r["count"] for r in dealt_in_blocks(parts, 20, most=1000).groupBy("place").count().collect()]
    assert sum(sizes) == 600 * 30 and max(sizes) < 3000
    pairs = near_in_blocks(parts, signatures(docs, 5, 80), 80, block=20).collect()
    assert sorted((r.a, r.b) for r in pairs) == [(i, i + 1) for i in range(0, 600, 2)]


def test_edited_passages_are_found(spark, odd_documents):
    passage = "Which of the following rivers flows through the largest number of countries in the whole world?"
    edited = passage.replace("largest", "largst").replace("whole ", "")[:-1]
    docs = spark.createDataFrame([(1, f"Some text before. {passage.upper()} And after."), (2, "x" * 500), (3, f"zz {passage.replace('rivers', 'rivrs')}")],
                                 "doc_id long, text string").unionByName(odd_documents.select("doc_id", "text"))
    items = spark.createDataFrame([(7, passage), (8, None), (9, "short")], "item_id long, text string")
    got = {r.doc_id: (r.item_id, r.start, r.edits) for r in benchmark_passages(docs, items).collect()}
    assert got == {1: (7, 18, 0), 3: (7, 3, 1)}
    assert benchmark_passages(docs, items.limit(0)).count() == 0
    assert PassageIndex([(7, passage)]).find([edited]) == []  # seven edits are over the budget


def test_every_excerpt_of_an_item_is_found(spark):
    random.seed(6)
    items = [" ".join("".join(random.choices("abcdefghijklmnop", k=6)) for _ in range(60))[:n] + "-" * 60 for n in (60, 120, 340)]
    excerpts = [(f"{n} {i}", f"Before: {item[i:i + 49]} 0 after.") for n, item in enumerate(items) for i in range(len(item) - 108)]
    docs = spark.createDataFrame([*excerpts, ("rule", "-" * 80)], "doc_id string, text string")
    found = benchmark_passages(docs, spark.createDataFrame(list(enumerate(items)), "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(i, int(i.split()[0])) for i, _ in excerpts}


def test_short_items_are_found_word_for_word():
    index = PassageIndex([(1, "Who wrote Emma?"), (2, " 6 x 7\n"), (3, None), (4, " ")])
    found = index.find(["who wrote\nemma?", "So 6 x 7, or 16 x 7 and 6 x 70.", "Who wrote Emmas?", "", "Is 6 x 7"])
    assert sorted(found) == [(0, 1, 0, 15, 0, False), (1, 2, 3, 8, 0, False), (4, 2, 3, 8, 0, False)]


def test_personal_data(spark, odd_documents):
    texts = ["a@b.c_x@y.z", "1.2.3.4 300.1.1.1", "+1 (040) 555-0631 and 4111 1111 1111 1112", "😀 x@y.de " + "1" * 20_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.base] for r in extract_identifiers(docs).collect()}
    assert got == {0: [("email", 0, 5), ("email", 5, 11)], 1: [("ip", 0, 7)], 2: [("phone", 0, 17)], 3: [("email", 2, 8)]}
    odd = extract_identifiers(odd_documents).collect()
    assert len(odd) == 7 and {r.doc_id for r in odd if r.base} == {4, None}


def test_spaced_numbers_beside_learned_words(spark):
    # Made-up numbers: twelve that the fixed pattern knows teach the word, the others are local ones.
    known = [f"Tel: +49 40 555 06{i}" for i in range(10, 22)]
    local = {"040 555 0631": "Tel: {}, or write", "(040) 555-0632": "Tel: {}", "040 5550633": "Tel: {} 2 rooms", "5550634": "Tel: {} 20 rooms"}
    texts = [*known, *(text.format(number) for number, text in local.items()), "rows 040 555 0635 of it"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: [(s.kind, texts[r.doc_id][s.start:s.end]) for s in r.spans] for r in extract_identifiers(docs).collect()}
    assert [got[i] for i in range(12, 17)] == [*([("phone", number)] for number in local), []]


def test_models_learn_and_take_odd_rows(odd_documents):
    random.seed(2)
    common = [f"plain{chr(97 + i)}{chr(97 + i)}" for i in range(20)]
    rows = [(i, " ".join(random.choices(common, k=20) + ["nastyword"] * (i % 4 == 0)), int(i % 4 == 0)) for i in range(400)]
    examples = NearestExamples(rows)
    assert examples.score("plainaa nastyword plainbb", {})[0] > 0.7 > 0.3 > examples.score("plainaa plainbb", {})[0]
    languages = LanguageModel([(i, t, x) for i in range(60) for t, x in (("the house and the tree " * 3, "en"), ("das haus und der baum " * 3, "de"))])
    chain = LineChain(line_features([b""])[0].shape[1])
    texts = [b"A fine line here.\nAnd one more.", b"BUY!! NOW!!\nBUY!! NOW!!"] * 20
    features, _, counts = line_features(texts)
    chain.fit(features, counts, np.array([1, 0] * 20))
    good, bad = chain.raw_scores(texts[:2])
    assert good > 0.8 and bad < 0.2
    for scored in (score_toxicity(odd_documents, examples), score_quality(odd_documents, chain), identify_languages(odd_documents, languages)):
        found = scored.collect()
        assert len(found) == 7 and all(0 <= r.score <= 1 for r in found)
    assert {r.doc_id for r in found if r.lang_pred == "und"} == {2, 3}


def test_a_sample_has_one_row_for_each_id(spark):
    docs = spark.createDataFrame([(1, "b"), (1, "a"), (1, None), (2, None), (3, "c")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (1, 1), (2, 0)], "doc_id long, label int")
    assert labelled_sample(docs, labels, 10) == [(1, "a", 1), (2, "", 0)]


def test_digest_of_kept_text(odd_documents):
    row = next(r for r in mark_exact_copies(odd_documents).collect() if r.doc_id == 2)
    assert row.text_sha256 == hashlib.sha256(b"").hexdigest()


def test_near_duplicates_sign_large_batches_in_pieces(spark, monkeypatch):
    docs = spark.createDataFrame([], "doc_id long, text string")
    monkeypatch.setattr(type(docs), "mapInArrow", lambda self, function, schema: function)
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(12)), "text": [f"w{i} " * 300_000 for i in range(12)]})
    for step in (signatures(docs, 4, 85), shingle_sets(docs, 4)):
        pieces = list(step([batch]))
        assert max(piece.num_rows for piece in pieces) <= 4  # a piece holds about 4 MB of text
        assert [i for piece in pieces for i in piece.column(0).to_pylist()] == list(range(12))
