"""The token ids that packing gives to words."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from reelstats.llm.jobs import tokenizer_path
from reelstats.llm.packing import WordEncoder


def test_words_that_differ_in_case_and_marks_are_encoded_once():
    with open(tokenizer_path(), encoding="utf-8") as file:
        encoder = WordEncoder(file.read())
    encoder.encode_all(pa.array(["Word word, WORD!\nword."]))
    assert set(encoder) == {"word", "", ",", "!", "."}


def test_ids_equal_the_tokenizers():
    # Made-up words around the places where letters, marks and special tokens meet.
    ends = ["", "'", "'s", "'LL", "..", "&&", "≠", ".́", "́", "<|endoftext|>", "<|ENDOFTEXT|>", "|>", "\t", "\xa0x", "7", "_"]
    texts = [f"{word}{end} {end}{word}\n{word}.{end}," for word in ["", "Été", "ÿß", "İ", "ΣΑΣ", "a×b", "漢字", "don't"] for end in ends]
    with open(tokenizer_path(), encoding="utf-8") as file:
        encoder = WordEncoder(file.read())
    tokenizer = Tokenizer.from_file(tokenizer_path())
    for _ in range(2):  # unknown parts first, then remembered ones
        found = [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode_all(pa.array(texts))]
        assert found == [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
