"""Byte-pair encoding against the tokenizers library, and decoding as an exact round trip."""

import hashlib
import os
import random

import numpy as np
import pytest

from reelstats.llm import byte_pairs

SPECIAL = "<|endoftext|>"


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library(path):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    pieces = ["the", " the", "ing", "'s", "'re", "''ll", " 'd", "I'M", " ", "  ", "\n", "\t\n ", " ", "é", "ß", "漢字", "😀", "1", "²3", "...", "$", "\0", SPECIAL, "<|endof", "aaaa", "\x1c", "​", "'", "s"]
    made = ["".join(rng.choices(pieces, k=rng.randrange(1, 30))) for _ in range(1500)]
    return made + [None, "", " ", SPECIAL, SPECIAL * 2, "a" * 300_001, "ab " * 50_000, " " * 5000 + "x", "'"]


def test_ids_and_texts_equal_the_library(spark, path, library, texts):
    rows = [*enumerate(texts), (3, texts[3]), (None, "no id")]
    docs = spark.createDataFrame([(i, t, "x", [1]) for i, t in rows], "doc_id long, text string, ids string, token array<int>")
    found = byte_pairs.round_trip_digests(docs.repartition(3), path).collect()
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    want = []
    for i, text in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        want.append((i, len(ids), sha(",".join(map(str, ids))), sha(library.decode(ids, skip_special_tokens=False))))
    order = lambda row: (row[0] is not None, row)
    assert sorted(map(tuple, found), key=order) == sorted(want, key=order)
    assert byte_pairs.round_trip_digests(docs.limit(0), path).count() == 0


def test_every_character_is_cut_and_encoded_as_in_the_library(path, library):
    coder = byte_pairs.coder(open(path, encoding="utf-8").read())
    codes = [c for c in range(1, 0x3000)] + list(range(0x3000, 0xD800, 97)) + list(range(0xE000, 0x110000, 997))
    texts = [f"a{chr(c)}1 {chr(c)}{chr(c)} .{chr(c)}" for c in codes]
    found = [np.frombuffer(ids, "<i4").tolist() for ids in coder.encode_all(texts)]
    assert found == [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    assert [coder.decode(ids) for ids in found] == texts


def test_words_with_equal_sums_are_still_told_apart(path, library, monkeypatch):
    monkeypatch.setattr(byte_pairs.np, "cumprod", lambda ones: np.zeros(len(ones), np.uint64))  # every word has the sum 0
    coder = byte_pairs.coder(open(path, encoding="utf-8").read())
    text = "all words look alike here, all of them"
    assert np.frombuffer(coder.encode_all([text])[0], "<i4").tolist() == library.encode(text, add_special_tokens=False).ids
