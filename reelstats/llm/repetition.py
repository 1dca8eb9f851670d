"""Quality rules on repetition inside a document, by suffix arrays of its words.

The words of many documents are sorted as one suffix array by prefix
doubling; suffixes of different documents never share a rank. The longest
common prefix with a neighbour in that order gives, for each word, the longest
substring starting there that occurs twice in its document. The union of these
maximal repeats is the repeated part of the text.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reelstats.llm.text_batches import as_bytes, map_texts, texts_of

SPACES = b" \t\n\x0b\x0c\r"
SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 50
MAX_SHORT_REPEATS_PCT = 50

# A repeated passage counts from this many words on.
MIN_REPEAT = 8
# A document is dropped when repeated passages cover more than this share of its words ...
MAX_COVERED = 0.3
# ... or when one repeated passage has more words than this.
MAX_LONGEST = 100

SCHEMA = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, longest_repeat long, covered_fraction double"
)


def longest_repeats(words: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """For each word, the length of the longest substring from it that also starts elsewhere in its document.

    ``words`` and ``docs`` are non-negative integers by position; a document's words are adjacent.
    """
    n = len(words)
    if not n:
        return np.zeros(0, np.int64)

    def first_of_equals(keys: np.ndarray) -> np.ndarray:
        """Where each run of equal ``keys`` (sorted) begins."""
        new = np.r_[True, keys[1:] != keys[:-1]]
        return np.maximum.accumulate(np.where(new, np.arange(len(keys)), 0))

    key = docs.astype(np.int64) * (int(words.max()) + 1) + words
    order = np.argsort(key, kind="stable")
    rank = np.empty(n, np.int64)
    rank[order] = first_of_equals(key[order])
    levels, h = [rank], 1
    while True:
        open_ = np.flatnonzero(np.bincount(rank, minlength=n)[rank] > 1)  # not yet told from all others
        if not len(open_):
            break
        after = open_ + h
        inside = after < n
        inside[inside] = docs[after[inside]] == docs[open_[inside]]
        key = rank[open_] * (n + 1)
        key[inside] += rank[after[inside]] + 1
        by = np.argsort(key, kind="stable")
        old, key = rank[open_[by]], key[by]
        rank = rank.copy()
        rank[open_[by]] = old + first_of_equals(key) - first_of_equals(old)
        levels.append(rank)
        h *= 2
    order = np.empty(n, np.int64)
    order[rank] = np.arange(n)
    a, b = order[:-1].copy(), order[1:].copy()
    common = np.zeros(n - 1, np.int64)
    for k in range(len(levels) - 1, -1, -1):
        level = np.r_[levels[k], -1]
        same = (level[a] == level[b]) & (b < n) & (a < n)
        common += same << k
        a, b = np.minimum(a + (same << k), n), np.minimum(b + (same << k), n)
    longest = np.zeros(n, np.int64)
    longest[order[1:]] = common
    longest[order[:-1]] = np.maximum(longest[order[:-1]], common)
    return longest


def covered_by(longest: np.ndarray, least: int) -> np.ndarray:
    """Which words lie in a repeated substring of ``least`` words or more."""
    starts = np.flatnonzero(longest >= least)
    edges = np.zeros(len(longest) + 1, np.int64)
    edges[starts] += 1
    np.subtract.at(edges, starts + longest[starts], 1)
    return np.cumsum(edges[:-1]) > 0


def repetition_rules(
    docs: DataFrame, min_repeat: int = MIN_REPEAT, max_covered: float = MAX_COVERED, max_longest: int = MAX_LONGEST
) -> DataFrame:
    """Word statistics and the verdict of the repetition rules for every document.

    ``base_failed`` marks documents under 50 words, or with over half their
    words in repeated three-word windows; ``kept`` needs a pass there, at most
    ``max_covered`` of the words in repeats of ``min_repeat`` words or more, and
    no repeat of over ``max_longest`` words. Null and empty texts have no words
    and fail; repeated rows are judged one by one; an empty table gives no rows.
    """

    def judge(part: pa.RecordBatch) -> dict:
        texts = as_bytes(part.column(1))
        split = [text.split() for text in texts]
        sizes = np.array([len(words) for words in split], np.int64)
        numbers: dict[bytes, int] = defaultdict(count().__next__)
        words = np.fromiter((numbers[w] for ws in split for w in ws), np.int64, sizes.sum())
        longest = longest_repeats(words, np.repeat(np.arange(len(split)), sizes))
        short, long = covered_by(longest, 3), covered_by(longest, min_repeat)
        ends = np.cumsum(sizes)

        def per_doc(values: np.ndarray) -> np.ndarray:
            sums = np.r_[0, np.cumsum(values)]
            return sums[ends] - sums[ends - sizes]

        top = np.array([longest[e - n : e].max(initial=0) for e, n in zip(ends, sizes)], np.int64)
        top[top < min_repeat] = 0
        repeated, covered = per_doc(short), per_doc(long) / np.maximum(sizes, 1)
        failed = (sizes < MIN_WORDS) | (100 * repeated > MAX_SHORT_REPEATS_PCT * sizes)
        lines = [[line for line in text.split(b"\n") if line.strip(SPACES)] if b"\n" in text else [] for text in texts]
        return {
            "doc_id": part.column(0),
            "n_words": sizes,
            "word_chars": [len(t.translate(None, SPACES).decode()) for t in texts],
            "n_symbols": [len(t) - len(t.translate(None, SYMBOLS)) for t in texts],
            "n_dup_lines": [len(x) - len(set(x)) for x in lines],
            "n_repeat_words": repeated,
            "base_failed": failed,
            "kept": ~failed & (covered <= max_covered) & (top <= max_longest),
            "longest_repeat": top,
            "covered_fraction": covered,
        }

    return map_texts(texts_of(docs), judge, SCHEMA)
