"""Spelling variants against a comparison of all words, on made-up words."""

import random

import pytest

from reviewlens.llm.spelling_variants import count_words, find_words, group_variants, number_nodes


def one_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[i + 1:] == b[i + 1:] if len(a) == len(b) else a[i:] == b[i + 1:])


def grouped(counts, times):
    near = {w: [x for x in counts if one_apart(w, x)] for w in counts}
    form = {}
    for word in counts:
        best = min(near[word], key=lambda x: (-counts[x], x), default=None)
        form[word] = best if best and counts[best] >= times * counts[word] else None
    out = set()
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        out.add((word, form[word], root, counts[word], len(near[word]), counts.get(form[word])))
    return out


def test_variants_equal_a_comparison_of_all_words(spark):
    random.seed(2)
    words = {"".join(random.choices("abé", k=random.randint(1, 7))) for _ in range(500)} | {"a" * 3000, "a" * 3001, "b😀b", "bb"}
    counts = {w: random.choice([1, 2, 3, 5, 30, 400]) for w in words}
    df = spark.createDataFrame([(w, n, 0) for w, n in counts.items()], "word string, n long, id long")
    found = [tuple(r) for r in group_variants(df, 3).collect()]
    assert len(found) == len(counts) and set(found) == grouped(counts, 3)
    assert any(form and root != form for _, form, root, *_ in found)
    assert group_variants(df.limit(0)).count() == 0
    with pytest.raises(ValueError):
        group_variants(df, 1)


def test_ranges_number_one_trie(spark):
    random.seed(4)
    words = sorted({"".join(random.choices("abc", k=random.randint(1, 8))) for _ in range(400)})
    rows = number_nodes(spark.createDataFrame([(w,) for w in words], "word string"), "word", "path", each=30).collect()
    node = {}
    for row in rows:
        for i, number in enumerate(row.path):
            assert node.setdefault(row.word[:i], number) == number
    assert len(set(node.values())) == len(node)
    assert [r.word for r in sorted(rows, key=lambda r: r.id)] == words


def test_words_are_whole_runs_of_latin_letters(spark):
    docs = spark.createDataFrame([(1, "Éclairs are GREATEST, greatest; unbe-lievable"), (2, None), (3, ""), (4, "greatest")],
                                 "doc_id long, text string")
    assert sorted(r.word for r in find_words(docs).collect()) == ["greatest"] * 3 + ["lievable", "Éclairs"]
    assert [tuple(r) for r in count_words(find_words(docs)).collect()] == [("greatest", 3)]
