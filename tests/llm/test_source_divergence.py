"""The audit of sources against plain Python integers, on made-up rows."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from reviewlens.llm.source_divergence import audit_sources, count_terms, shares

CAPITALS = {c: c + 32 for c in range(65, 91)}


def audited(rows, least_docs, top):
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(CAPITALS))
        counts[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    out = set()
    for lang, held in docs.items():
        kept = [t for t, n in held.items() if n >= least_docs]
        by_source = {s: c for (of, s), c in counts.items() if of == lang}

        def parts(count):
            total = sum(count[t] for t in kept) + len(kept)
            return [1 + 10**9 * (count[t] + 1) // total for t in kept]
        whole, own = parts(sum(by_source.values(), Counter())), {s: parts(c) for s, c in by_source.items()}
        for s, p in own.items():
            pairs = [(sum((a - b) ** 2 // b for a, b in zip(p, q)), o) for o, q in own.items() if o != s]
            terms = [((a - b) ** 2 // b, t) for a, b, t in zip(p, whole, kept) if by_source[s][t] and a > b]
            for part, found, most in (("pair", pairs, None), ("term", terms, top)):
                ordered = sorted(found, key=lambda x: (-x[0], x[1].encode()))[:most]
                out |= {(lang, s, part, item, value, i) for i, (value, item) in enumerate(ordered, 1)}
    return out


def rows_of(df):
    return [tuple(r) for r in df.select("lang", "source", "part", "item", "value", "rank").collect()]


def test_audit_equals_plain_integers(spark):
    random.seed(5)
    words = ["Alpha", "alpha", "béta", "ÉTA", "étA", "x", "中文", "don't", "a1b", "\n", "\x7f", "omega"]
    rows = [(" ".join(random.choices(words, k=random.randint(0, 9))), random.choice(["en", "fr", None]),
             random.choice(["web", "news", "", None, "été"])) for _ in range(150)]
    rows += [(None, "en", "empty"), ("only here", "xx", "one"), ("", "xx", "two"), ("", "yy", "alone")]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "text string, lang string, source string, term string")
    for cells in (1 << 20, 4):
        found = rows_of(audit_sources(docs, top=3, cells=cells))
        assert len(found) == len(set(found)) and set(found) == audited(rows, 3, 3)
    assert audit_sources(docs.limit(0)).count() == 0


def test_partial_counts_keep_their_sum(spark):
    docs = spark.createDataFrame([("a b a", "en", "s"), ("B c", "en", "s")] * 50, "text string, lang string, source string")
    found = count_terms(docs.repartition(3), most_rows=1).groupBy("term").sum("n", "docs").collect()
    assert {tuple(r) for r in found} == {("a", 100, 50), ("b", 100, 100), ("c", 50, 50)}


def test_shares_stay_exact_for_large_counts():
    counts, total = np.array([0, 7, 10**13, 9 * 10**14]), 10**15 + 7
    assert shares(counts, total).tolist() == [1 + 10**9 * (int(c) + 1) // total for c in counts]
