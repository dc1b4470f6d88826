"""The text-collection operators on random made-up rows, compared with slow and simple versions."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from reviewlens.llm.exact_dedup import mark_exact_copies
from reviewlens.llm.line_dedup import drop_repeated_lines
from reviewlens.llm.personal_data import PATTERNS, extract_identifiers
from reviewlens.llm.shingle_join import near_duplicate_groups
from reviewlens.llm.toxicity import NearestExamples

ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def table(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_exact_copies_of_every_batch(spark):
    random.seed(11)
    texts = [random.choice([None, "", "É", "é", "a B", "A b", *(f"Text {i}" for i in range(60))]) for _ in range(400)]
    groups = {}
    for i, text in enumerate(texts):
        groups.setdefault((text or "").translate(ASCII_LOWER), []).append(i)
    want = {(i, max(own), len(own), i == max(own), hashlib.sha256(text.encode()).hexdigest()) for text, own in groups.items() for i in own}
    assert {tuple(r) for r in mark_exact_copies(table(spark, texts), n_batches=3).collect()} == want


def test_lines_that_earlier_documents_hold(spark):
    random.seed(12)
    lines = ["", " ", "short", "exactly 10", "Exactly 10 \t", "ünïcödé li", *(f"a longer line {i}" for i in range(80)), "A LONGER line 7\r"]
    texts = [None, "", *("\n".join(random.choices(lines, k=random.randint(1, 6))) for _ in range(200))]

    def key(line):
        return line.strip(" \t\n\v\f\r").translate(ASCII_LOWER)
    first, want = {}, {}
    for i, text in enumerate(texts):
        own = (text or "").split("\n")
        left = [x for x in own if len(key(x)) < 10 or first.setdefault(key(x), i) == i]
        want[i] = ("\n".join(left) if text is not None else None, len(own), len(own) - len(left), "kept")
    docs = table(spark, texts).selectExpr("*", "'kept' as _drops")  # a name that the operator would like to use
    got = {r.doc_id: (r.text, r.n_lines, r.n_dropped, r._drops) for r in drop_repeated_lines(docs).collect()}
    assert got == want


@pytest.mark.parametrize(("words", "percent"), [(4, 85), (5, 80)])
def test_links_close_to_the_bound(spark, words, percent):
    random.seed(13)
    texts = [None, "", " \n", "One word", "one  WORD", "one"]
    for _ in range(25):
        base = [f"w{random.randrange(3000)}" for _ in range(random.choice([8, 30, 90, 300]))]
        for _ in range(5):  # a share of edits that leaves the similarity on either side of the bound
            own = list(base)
            for _ in range(random.randint(0, 1 + len(base) // 30)):
                own[random.randrange(len(own))] = f"w{random.randrange(3000)}"
            texts.append(" ".join(own))

    def shingles(text):
        own = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWER))
        return {tuple(own[i:i + words]) for i in range(max(1, len(own) - words + 1))} if own else set()
    sets = [shingles(text) for text in texts]
    root = list(range(len(texts)))
    for i, x in enumerate(sets):
        for j, y in enumerate(sets[:i]):
            if x and y and 100 * len(x & y) >= percent * len(x | y):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(table(spark, texts), words, percent).collect()}
    assert got == {i: (len(x), root[i]) for i, x in enumerate(sets)}
    assert 20 < len(set(root)) < len(texts) - 20


def luhn(digits):
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def base_spans(text):
    """What the fixed patterns find, by plain expressions and checks."""
    rules = {"email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m.split("."))),
             "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(d := re.sub("[^0-9]", "", m)) <= 19 and luhn(d)),
             "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(re.sub("[^0-9]", "", m)) <= 15)}
    assert list(rules) == list(PATTERNS)
    return sorted((m.start(), rank, m.end(), kind) for rank, (kind, (pattern, valid)) in enumerate(rules.items())
                  for m in re.finditer(pattern, text) if valid(m[0]))


def test_places_of_fixed_patterns_in_dense_texts(spark):
    random.seed(14)
    pieces = ["a@b.c", "x@y", "@", "1.2.3.4", "1.2.3.400", "4111 1111 1111 1111", "4111-1111-1111-1112", "+49 (40) 555-0631",
              "+1", ".", "-", " ", "\n", "é", "🙂", "word", "7", "%", "("]  # made-up identifiers
    texts = [None, "", *("".join(random.choices(pieces, k=random.randint(1, 40))) for _ in range(300)),
             " ".join(random.choices(pieces, k=6000))]  # more matches than are placed in one step
    got = {r.doc_id: [tuple(s) for s in r.base] for r in extract_identifiers(table(spark, texts)).collect()}
    assert got == {i: base_spans(text or "") for i, text in enumerate(texts)}


def test_nearest_examples_are_the_nearest():
    random.seed(15)
    plain, bad = [f"plain{chr(97 + i)}{chr(110 - i)}" for i in range(12)], [f"{c * 2}nasty{c}" for c in "bcdfgh"]
    rows = [(i, " ".join(random.choices(plain, k=9) + random.choices(bad, k=random.randint(1, 4)) * (i % 4 == 0)), int(i % 4 == 0))
            for i in range(500)]
    examples = NearestExamples(rows)
    assert len(examples.terms) > 3
    every = np.concatenate(list(examples.weights), axis=1)[:, :len(rows)]
    for _, text, _ in rows[:80]:
        at, weights = examples._vector(Counter(text.split()))
        _, cosines = examples._nearest(at, weights)
        np.testing.assert_allclose(cosines, np.sort(weights @ every[at])[::-1][:examples.neighbours], atol=1e-6)
