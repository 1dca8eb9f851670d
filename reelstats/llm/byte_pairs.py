"""Byte-level BPE encoding and decoding with a pair occurrence index.

The distinct words of a batch of documents are laid end to end as bytes. An
index maps every mergeable pair of neighbours to all its positions, the pairs
present are applied in ascending rank, each at all its positions at once, and
the lists of the pairs that a merge creates are extended. One pass over the
ranks thus encodes all documents of the batch, and nothing is remembered
between batches.
"""

from __future__ import annotations

import heapq
import json

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.llm.text_batches import forget_after_use, map_texts, texts_of

# Kinds of characters. A word is a run of one kind, with a space before it if there is one.
OTHER, LETTER, NUMBER, BLANK, BORDER = range(5)
KIND_PATTERNS = {LETTER: r"\p{L}+", NUMBER: r"\p{N}+", BLANK: r"\s+"}
# Endings that are words of their own right after another word.
ENDINGS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
GONE = -1
# More text at once shares more words; a batch takes about 40 times its bytes of memory.
BATCH_BYTES = 4 << 20


def byte_letters() -> dict[str, int]:
    """The letter that a vocabulary writes for each byte: visible Latin-1 characters stand for themselves, and the other
    bytes, in ascending order, are the characters from U+0100 on."""
    visible = {b for b in range(256) if chr(b).isprintable() and chr(b) != " "}
    others = (b for b in range(256) if b not in visible)
    return {chr(b): b for b in visible} | {chr(0x100 + k): b for k, b in enumerate(others)}


def character_kinds() -> np.ndarray:
    """The kind of every Unicode character."""
    kinds = np.full(0x110000, OTHER, np.uint8)
    for low, high in ((0, 0xD800), (0xE000, 0x110000)):  # without the surrogates
        characters = "".join(map(chr, range(low, high)))
        for kind, pattern in KIND_PATTERNS.items():
            for run in regex.finditer(pattern, characters):
                kinds[low + run.start() : low + run.end()] = kind
    return kinds


def word_starts(characters: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    """Where words start among ``characters``, which begin and end with a border; each border is a word, too."""
    blank = kinds == BLANK
    start = np.ones(len(kinds), bool)
    # A space belongs to the word after it, and the last blank before a word is apart from the ones before it.
    start[1:] = (kinds[1:] != kinds[:-1]) & ((characters[:-1] != ord(" ")) | (kinds[:-1] == BORDER) | (kinds[1:] == BORDER))
    start[:-1] |= blank[:-1] & ~blank[1:] & (kinds[1:] != BORDER)
    start |= kinds == BORDER
    quotes = np.flatnonzero(start & (characters == ord("'")) & (kinds == OTHER))
    for ending in ENDINGS:
        at = quotes
        for k, letter in enumerate(ending[1:], 1):
            at = at[characters[np.minimum(at + k, len(kinds) - 1)] == ord(letter)]
        start[at + 1] = False
        start[at + len(ending)] = True
    return start


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All places of several ranges, one range after another."""
    shift = starts - (np.cumsum(lengths) - lengths)
    return np.arange(lengths.sum()) + np.repeat(shift, lengths)


def distinct_words(text: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For words in the bytes ``text``: the numbers of one word of each spelling, and the spelling of every word."""
    if not len(starts):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    places, inside = ranges(starts, lengths), ranges(np.zeros_like(starts), lengths)
    powers = np.cumprod(np.full(lengths.max(), 0x9E3779B97F4A7C15, np.uint64))
    sums = np.add.reduceat((text[places] + np.uint64(1)) * powers[inside], np.cumsum(lengths) - lengths)
    _, first, same = np.unique(sums, return_index=True, return_inverse=True)
    twins = first[same]
    if (lengths[twins] != lengths).any() or (text[np.repeat(starts[twins], lengths) + inside] != text[places]).any():
        return np.arange(len(starts)), np.arange(len(starts))  # two spellings with one sum: encode every word by itself
    return first, same


class BytePairs:
    """Encoder and decoder for a byte-level BPE tokenizer file (JSON text)."""

    def __init__(self, tokenizer_json: str):
        about = json.loads(tokenizer_json)
        vocabulary, letters = about["model"]["vocab"], byte_letters()
        self.token_bytes = {i: bytes(letters[c] for c in token) for token, i in vocabulary.items()}
        self.byte_ids = np.zeros(256, np.int32)
        for letter, byte in letters.items():
            self.byte_ids[byte] = vocabulary[letter]

        merges = [m if isinstance(m, list) else m.split(" ") for m in about["model"]["merges"]]
        self.left, self.right, self.made = (
            np.array([vocabulary[part(m)] for m in merges], np.int32) for part in (lambda m: m[0], lambda m: m[1], "".join)
        )
        born = np.full(max(vocabulary.values()) + 1, -1)
        born[self.made] = np.arange(len(merges))
        if (np.maximum(born[self.left], born[self.right]) >= np.arange(len(merges))).any():
            raise ValueError("a merge uses a token that only a later merge makes")
        keys = self.left.astype(np.int64) << 32 | self.right
        self.ranks = np.argsort(keys)
        self.keys = keys[self.ranks]

        # Tokens that are cut out of a text as they stand, such as <|endoftext|>.
        self.added = {token["content"]: token["id"] for token in about.get("added_tokens", [])}
        self.token_bytes |= {i: content.encode() for content, i in self.added.items()}
        longest_first = sorted(self.added, key=len, reverse=True)
        self.cuts = regex.compile("(" + "|".join(map(regex.escape, longest_first)) + ")") if self.added else None

        self.kinds = character_kinds()

    def _ranks_at(self, places: np.ndarray, ids: np.ndarray, after: np.ndarray) -> np.ndarray:
        """The rank of the pair that starts at each place, or -1 if it never merges."""
        pairs = ids[places].astype(np.int64) * (1 << 32) + ids[after[places]]
        at = np.minimum(np.searchsorted(self.keys, pairs), len(self.keys) - 1)
        return np.where(self.keys[at] == pairs, self.ranks[at], -1)

    def merge(self, ids: np.ndarray) -> np.ndarray:
        """Merge neighbours in ``ids`` as far as the ranks go; negative ids separate words and merge with nothing.

        ``ids`` starts and ends with a negative one. Merged-away places hold ``GONE``.
        """
        after = np.minimum(np.arange(1, len(ids) + 1), len(ids) - 1)
        before = np.maximum(np.arange(-1, len(ids) - 1), 0)
        index: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def add(places: np.ndarray) -> None:
            ranks = self._ranks_at(places, ids, after)
            places, ranks = places[ranks >= 0], ranks[ranks >= 0]
            if not len(ranks):
                return
            order = np.argsort(ranks, kind="stable")
            places, ranks = places[order], ranks[order]
            starts = np.flatnonzero(np.diff(ranks, prepend=-1)).tolist()
            for a, b, rank in zip(starts, [*starts[1:], len(ranks)], ranks[starts].tolist()):
                if rank not in index:
                    index[rank] = []
                    heapq.heappush(active, rank)
                index[rank].append(places[a:b])

        add(np.arange(1, len(ids) - 1))
        while active:
            rank = heapq.heappop(active)
            lists = index.pop(rank)
            places = np.concatenate(lists) if len(lists) > 1 else lists[0]
            left, right, made = self.left[rank], self.right[rank], self.made[rank]
            places = places[(ids[places] == left) & (ids[after[places]] == right)]
            if left == right and len(places) > 1:  # of overlapping pairs, every other one merges, from the left
                places, k = np.sort(places), np.arange(len(places))
                first = np.r_[True, places[1:] != after[places[:-1]]]
                places = places[(k - np.maximum.accumulate(np.where(first, k, 0))) % 2 == 0]
            if not len(places):
                continue
            swallowed = after[places]
            ids[places], ids[swallowed] = made, GONE
            following = after[swallowed]
            after[places], before[following] = following, places
            previous = before[places]
            add(np.concatenate([places, previous[ids[previous] != made]]))
        return ids

    def merge_words(self, text: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the words at ``starts`` in the bytes ``text``, end to end, and how many each word has."""
        ends = np.cumsum(np.r_[0, lengths + 1])
        ids = np.full(ends[-1] + 1, GONE, np.int32)
        ids[ranges(ends[:-1] + 1, lengths)] = self.byte_ids[text[ranges(starts, lengths)]]
        merged = self.merge(ids) != GONE
        return ids[merged], np.diff(np.cumsum(merged)[ends])

    def encode_plain(self, texts: list[str]) -> list[bytes]:
        """The ids of texts in which no added token is looked for."""
        joined = "\0" + "\0".join(texts) + "\0"
        characters = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        borders = np.cumsum([0] + [len(text) + 1 for text in texts])
        kinds = self.kinds[characters]
        kinds[borders] = BORDER
        starts = np.flatnonzero(word_starts(characters, kinds))
        is_word = kinds[starts] != BORDER
        widths = np.ones(len(characters), np.uint8)
        for least in (0x80, 0x800, 0x10000):
            widths += characters >= least
        places = (np.cumsum(widths, dtype=np.int64) - widths)[starts]
        text = np.frombuffer(joined.encode(), np.uint8)
        lengths = np.diff(places, append=len(text))
        first, same = distinct_words(text, places[is_word], lengths[is_word])
        ids, counts = self.merge_words(text, places[is_word][first], lengths[is_word][first])

        n = counts[same]
        packed = ids[ranges((np.cumsum(counts) - counts)[same], n)].astype("<i4").tobytes()
        per_start = np.zeros(len(starts), np.int64)
        per_start[is_word] = n
        ends = (4 * np.cumsum(per_start)[~is_word]).tolist()
        return [packed[a:b] for a, b in zip(ends, ends[1:])]

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit bytes."""
        parts = [self.cuts.split(text) if self.cuts else [text] for text in texts]  # every other part is an added token
        plain = iter(self.encode_plain([part for split in parts for part in split[::2]]))
        return [
            b"".join(np.array([self.added[part]], "<i4").tobytes() if k % 2 else next(plain) for k, part in enumerate(split))
            for split in parts
        ]

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``; bytes that are not UTF-8 become U+FFFD."""
        return b"".join(map(self.token_bytes.__getitem__, ids)).decode("utf-8", "replace")


_coders: dict[int, BytePairs] = {}
forget_after_use(__name__, _coders.clear)


def coder(tokenizer_json: str) -> BytePairs:
    """The coder of this worker process for a tokenizer, made once; another tokenizer replaces it."""
    key = hash(tokenizer_json)
    if key not in _coders:
        _coders.clear()
        _coders[key] = BytePairs(tokenizer_json)
    return _coders[key]


def _shared_file(df: DataFrame, path: str):
    with open(path, encoding="utf-8") as file:
        return df.sparkSession.sparkContext.broadcast(file.read())


def encode_texts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Token ids of every whole text: (doc_id, ids).

    Added tokens such as ``<|endoftext|>`` are recognised in texts. Null and
    empty texts have no ids. Repeated rows and null doc_ids are kept as they
    are; an empty table gives no rows. Other columns of ``docs`` don't matter.
    """
    tokenizer = _shared_file(docs, tokenizer_path)

    def encode(part: pa.RecordBatch) -> pa.RecordBatch:
        found = coder(tokenizer.value).encode_all(part.column(1).to_pylist())
        ends = np.cumsum([0] + [len(ids) // 4 for ids in found]).astype(np.int32)
        ids = pa.ListArray.from_arrays(ends, pa.array(np.frombuffer(b"".join(found), "<i4")))
        return pa.RecordBatch.from_arrays([part.column(0), ids], ["doc_id", "ids"])

    return map_texts(texts_of(docs), encode, "doc_id long, ids array<int>", BATCH_BYTES)


def decode_ids(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """``encoded`` (doc_id, ids) with the text that its ids spell, special tokens included: (doc_id, ids, text)."""
    tokenizer = _shared_file(encoded, tokenizer_path)

    def decode(part: pa.RecordBatch) -> pa.RecordBatch:
        texts = [coder(tokenizer.value).decode(ids.tolist()) for ids in _lists(part.column(1))]
        return pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return map_texts(encoded.select("doc_id", "ids"), decode, "doc_id long, ids array<int>, text string")


def _lists(column: pa.ListArray) -> list[np.ndarray]:
    ends = column.offsets.to_numpy()
    values = column.values.to_numpy()
    return [values[a:b] for a, b in zip(ends, ends[1:])]


def round_trip_digests(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Encode and decode every text, and say by digests what came out.

    One row per document: doc_id, n_tokens, ids_sha256 (of the decimal ids,
    joined by commas) and decoded_sha256 (of the decoded text).
    """
    return decode_ids(encode_texts(docs, tokenizer_path), tokenizer_path).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
