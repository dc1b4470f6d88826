"""Byte-pair encoding against the tokenizer's own library, on made-up texts."""

import os
import random
from array import array

import pytest
from tokenizers import Tokenizer

from reviewlens.llm.byte_pair import FragmentEncoder, decode, encode

PIECES = [*" \t\n\r\v\f\x1c\x1f\x00\x85\xa0 　abeslltrvdm'''!.,-0123XQZqjzé×ÀñЖ中日😀́​",
          "<|endoftext|>", "'s", "'ll", "  ", "\n\n", " unbelievable", "straße"]


@pytest.fixture(scope="module")
def path():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no folder of tokenizer files")
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_fragments_are_encoded_as_the_whole_text(path):
    random.seed(3)
    library, small = Tokenizer.from_file(path), FragmentEncoder(path, most_bytes=40_000)
    for _ in range(5000):
        text = "".join(random.choices(PIECES, k=random.randint(0, 15)))
        ids = library.encode(text, add_special_tokens=False).ids
        assert list(array("I", small.encode(text.encode()))) == ids, repr(text)
        assert small.decode(array("I", ids).tobytes()) == library.decode(ids, skip_special_tokens=False)
    assert small.known.held <= 40_000


def test_blocks_do_not_change_the_fragments(path):
    tokens = FragmentEncoder(path)
    text = ("A few words, écrits ici.\n\nAnd 中文 " * 40).encode()
    whole = [f for part in tokens.fragments(text) for f in part]
    assert b"".join(whole) == text
    for block in (1, 7, 64):
        assert [f for part in tokens.fragments(text, block) for f in part] == whole


def test_round_trip_of_odd_rows(spark, odd_documents, path):
    library = Tokenizer.from_file(path)
    rows = decode(encode(odd_documents, path), path).collect()
    texts = [(r.doc_id, r.text or "") for r in odd_documents.collect()]
    assert sorted(((r.doc_id or 0, r.text) for r in rows)) == sorted((i or 0, t) for i, t in texts)
    for row in rows:
        assert list(array("I", bytes(row.ids))) == library.encode(row.text, add_special_tokens=False).ids
    assert encode(odd_documents.limit(0), path).count() == 0


def test_other_kinds_of_tokenizers_are_refused(path):
    with pytest.raises(ValueError, match="byte-level"):
        FragmentEncoder(path.replace("byte_bpe_50k", "word_bpe_49k"))
