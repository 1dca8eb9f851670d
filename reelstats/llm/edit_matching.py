"""Finding benchmark passages in documents, also when they were edited.

By the q-gram lemma, a passage of m characters with at most e edits still
shares m - q + 1 - q * e of its q-grams with the original, all on diagonals
(position in the document less position in the passage) that differ by at most
e. Shared q-grams are counted in overlapping bands of diagonals; bands that
reach the bound are verified by an alignment confined to the band.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.llm.text_batches import map_rows, map_texts, texts_of

Q = 8
# A passage may differ from the benchmark by this share of its characters.
EDIT_SHARE = 0.06
# Benchmark characters that one pass over the documents looks for; a larger benchmark takes several passes.
BLOCK_CHARS = 8_000_000
TABLE_BITS = 24
REPEATS = 3

SCHEMA = "doc_id long, item_id long, start long, end long, edits long"


def folded(text: str) -> str:
    """Lower case, with each run of white space as one space, so that layout is no edit."""
    return " ".join(text.lower().split())


def codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def grams(chars: np.ndarray, q: int = Q) -> np.ndarray:
    """Hashes of all ``q``-grams of ``chars``, by start."""
    n = len(chars) - q + 1
    if n <= 0:
        return np.zeros(0, np.uint32)
    h = chars[:n].copy()
    for k in range(1, q):
        h *= np.uint32(0x01000193)
        h ^= chars[k : k + n]
    h ^= h >> np.uint32(15)
    h *= np.uint32(0x2C1B3C6D)
    h ^= h >> np.uint32(12)
    return h >> np.uint32(32 - TABLE_BITS)


def unrepeated(found: np.ndarray) -> np.ndarray:
    """The places of those q-grams that an item has at most ``REPEATS`` times.

    The others, as in a line of dashes, would match every place of such a line in a text.
    """
    _, same, counts = np.unique(found, return_inverse=True, return_counts=True)
    return np.flatnonzero(counts[same] <= REPEATS)


def banded_edits(passage: np.ndarray, text: np.ndarray, diagonal: int, reach: int, most: int) -> tuple[int, int, int] | None:
    """The cheapest alignment of the whole ``passage`` inside ``text`` near one diagonal.

    Cells lie on diagonals from ``diagonal - reach`` to ``diagonal + reach``.
    Returns (edits, start, end) in ``text``, or None beyond ``most`` edits.
    """
    width = 2 * reach + 1
    far = most + 1
    offset = np.arange(width) + diagonal - reach  # text position that row 0 of each diagonal starts at
    valid = (offset >= 0) & (offset <= len(text))
    cost = np.where(valid, 0, far)
    begin = offset.copy()
    steps = np.arange(width)
    padded = np.full(len(passage) + width + len(text), 0xFFFFFFFF, np.uint32)  # no character
    shift = max(0, -int(offset[0]))
    padded[shift : shift + len(text)] = text
    up, below = np.empty(width, np.int64), np.zeros(width, np.int64)
    for i, char in enumerate(passage):
        row = int(offset[0]) + i + shift
        across = cost + (padded[row : row + width] != char)
        up[:-1], up[-1] = cost[1:], far
        up += 1  # the passage's character is missing in the text
        below[:-1] = begin[1:]
        source = np.where(across <= up, begin, below)
        # characters added in the text: the best cell to the left, one edit a step
        left = np.minimum(across, up) - steps
        best = np.minimum.accumulate(left)
        begin = source[np.maximum.accumulate(np.where(left == best, steps, 0))]
        cost = np.minimum(best + steps, far)
        if cost.min() > most:
            return None
    k = int(np.argmin(cost))
    return int(cost[k]), int(begin[k]), min(int(offset[k] + len(passage)), len(text))


class PassageIndex:
    """The q-grams of a block of benchmark items, and the search for the items in one text."""

    def __init__(self, items: list[tuple[int, str]], edit_share: float = EDIT_SHARE):
        self.ids = [i for i, _ in items]
        self.items = [codes(folded(t)) for _, t in items]
        found = [grams(c) for c in self.items]
        kept = [unrepeated(g) for g in found]
        # Fewer edits where the bound of the lemma would fall under a quarter of an item's q-grams.
        self.edits = [min(int(edit_share * len(c)), (len(k) - len(k) // 4) // Q) for c, k in zip(self.items, kept)]
        self.needed = np.array([len(k) - Q * e for k, e in zip(kept, self.edits)])
        # By class of similar lengths: a match of one of its items puts this many known q-grams into a window of this length.
        reach = np.array([len(g) + e for g, e in zip(found, self.edits)])
        classes = np.ceil(np.log(reach) / np.log(1.35)).astype(int)
        self.windows = [(int(reach[classes == c].max()), int(self.needed[classes == c].min())) for c in np.unique(classes)]
        gram = np.concatenate([*(g[k] for g, k in zip(found, kept)), np.zeros(0, np.uint32)])
        order = np.argsort(gram, kind="stable")
        self.gram = gram[order]
        self.item = np.repeat(np.arange(len(items)), [len(k) for k in kept])[order]
        self.place = np.concatenate([*kept, np.zeros(0, np.int64)])[order].astype(np.int64)
        self.known = np.zeros(1 << TABLE_BITS, bool)
        self.known[self.gram] = True

    def search(self, text: str) -> list[tuple[int, int, int, int]]:
        """(item id, start, end, edits) in the folded ``text``, the best place of each item in each band."""
        chars = codes(text)
        hashes = grams(chars)
        hits = self.known[hashes]
        sums = np.zeros(len(hits) + 1, np.int32)
        np.cumsum(hits, out=sums[1:])
        near = np.zeros(len(hits) + 1, np.int32)
        for window, needed in self.windows:
            window = min(window, len(hits))
            dense = np.flatnonzero(sums[window:] - sums[:-window] >= needed) if window else ()
            if len(dense):
                near[dense] += 1
                near[dense + window] -= 1
        if not near.any():
            return []
        at = np.flatnonzero(hits & (np.cumsum(near[:-1]) > 0))
        first = np.searchsorted(self.gram, hashes[at], "left")
        n = np.searchsorted(self.gram, hashes[at], "right") - first
        entry = np.repeat(first - np.r_[0, np.cumsum(n)[:-1]], n) + np.arange(n.sum())
        item, diagonal = self.item[entry], np.repeat(at, n) - self.place[entry]
        found: dict[tuple[int, int], tuple[int, int, int, int]] = {}
        order = np.lexsort((diagonal, item))
        item, diagonal = item[order], diagonal[order]
        for i in np.unique(item):
            own = diagonal[item == i]
            needed, edits = int(self.needed[i]), self.edits[i]
            if len(own) < needed:
                continue
            # bands of 2e + 1 diagonals, each half overlapped by the next
            step = edits + 1
            band = (own + len(self.items[i])) // step
            bands, counts = np.unique(band, return_counts=True)
            together = counts + np.where(np.r_[bands[1:] == bands[:-1] + 1, False], np.r_[counts[1:], 0], 0)
            before = np.r_[False, bands[1:] == bands[:-1] + 1]
            single = np.where(before, 0, counts)
            for b in bands[np.maximum(together, single) >= needed]:
                usual, votes = np.unique(own[(band == b) | (band == b + 1)], return_counts=True)
                straight = int(usual[np.argmax(votes)])
                if straight >= 0 and np.array_equal(chars[straight : straight + len(self.items[i])], self.items[i]):
                    hit = (0, straight, straight + len(self.items[i]))
                else:
                    middle = int((b + 1) * step - len(self.items[i]))
                    hit = banded_edits(self.items[i], chars, middle, 2 * step, edits)
                if hit:
                    key = (i, hit[2])
                    value = (self.ids[i], hit[1], hit[2], hit[0])
                    found[key] = min(found.get(key, value), value, key=lambda v: v[3])
        return sorted(found.values())


def benchmark_blocks(benchmark: DataFrame, block_chars: int = BLOCK_CHARS):
    """The benchmark's items, ``(item_id, text)``, in lists of at most ``block_chars`` characters.

    Items shorter than ``Q`` characters or of one short pattern throughout (a
    line of dashes), null texts and null ids can't be searched for.
    """
    block, size = [], 0
    rows = benchmark.select("item_id", "text").where(F.col("item_id").isNotNull() & F.col("text").isNotNull()).distinct()
    for item_id, text in rows.orderBy("item_id", "text").toLocalIterator():
        if not len(unrepeated(grams(codes(folded(text))))):
            continue
        if block and size + len(text) > block_chars:
            yield block
            block, size = [], 0
        block.append((item_id, text))
        size += len(text)
    if block:
        yield block


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, edit_share: float = EDIT_SHARE) -> DataFrame:
    """Every place where a document contains a benchmark item with at most ``edit_share`` of it edited.

    ``start`` and ``end`` count characters of the text in lower case with white
    space runs as one space. Documents without a passage, with null or empty
    texts give no row; an empty benchmark gives none at all.
    """
    rows = texts_of(docs)
    found = docs.sparkSession.createDataFrame([], SCHEMA)
    for items in benchmark_blocks(benchmark):
        block = docs.sparkSession.sparkContext.broadcast(items)
        index: list[PassageIndex] = []

        def search(part: pa.RecordBatch, block=block, index=index) -> dict:
            if not index:
                index.append(PassageIndex(block.value, edit_share))
            hits = [
                (doc_id, *hit)
                for doc_id, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist())
                for hit in index[0].search(folded(text))
            ]
            return dict(zip(("doc_id", "item_id", "start", "end", "edits"), zip(*hits) if hits else [[]] * 5))

        found = found.unionByName(map_texts(rows, search, SCHEMA))
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, edit_share: float = EDIT_SHARE) -> DataFrame:
    """The rows of ``docs``, with all their columns, that contain no benchmark item."""
    for items in benchmark_blocks(benchmark):
        block = docs.sparkSession.sparkContext.broadcast(items)
        index: list[PassageIndex] = []

        def clean(part: pa.RecordBatch, texts: pa.Array, block=block, index=index) -> pa.RecordBatch:
            if not index:
                index.append(PassageIndex(block.value, edit_share))
            return part.filter(pa.array([not index[0].search(folded(t)) for t in texts.to_pylist()], pa.bool_()))

        docs = map_rows(docs, clean)
    return docs
