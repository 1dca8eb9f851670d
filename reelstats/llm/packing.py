"""Packing tokenised documents into sequences of a fixed length.

The plan is made on the histogram of piece lengths, never on the pieces, by
the linear grouping scheme: large lengths are put into groups of equal
cardinality and rounded up to the largest length of their group; with the few
sizes that leaves, configurations are optimised one after another; the actual
pieces then take the places of the rounded ones, and small pieces go where
they fit best. A histogram has at most ``capacity`` entries, so the plan costs
the same for any number of documents.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstats.llm.text_batches import forget_after_use, map_texts, texts_of
from reelstats.session import materialize

CAPACITY = 4096
END_OF_TEXT = 1
# Lengths above capacity / SMALL_SHARE are grouped and rounded; the rest are fitted afterwards.
SMALL_SHARE = 3
GROUPS = 200
# Parts of words whose ids a worker remembers, those it met first; the rest are encoded anew in each batch.
REMEMBERED_WORDS = 450_000
LATIN_LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
# The marks are without < = > |, which can belong to a special token or take a combining character.
LETTERS_AND_MARKS = r"^(?P<letters>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<marks>[!-/:;?@\[-`{}~]*)$"

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"

_encoders: dict[int, "WordEncoder"] = {}
forget_after_use(__name__, _encoders.clear)


class WordEncoder(dict):
    """Token ids, as little-endian unsigned 32-bit bytes, of texts whose tokens never span a space.

    The tokenizer drops white space and encodes each word by itself, so a
    text's ids are those of its space-separated words in order. It also ignores
    case and starts a new token where letters end, so that a word in Latin
    letters and the marks after it ("Word,") are two parts, each encoded once
    for all words that hold it. Any other word is one part.
    """

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        split = self.tokenizer.pre_tokenizer.pre_tokenize_str
        self.spelling = {ord(c): "".join(piece for piece, _ in split(c)) for c in LATIN_LETTERS}

    def encode_letters(self, parts: list[str]) -> dict[str, bytes]:
        """Encode lower-case Latin letters, which the model takes as they are: there is nothing to normalise or split."""
        tokenize = self.tokenizer.model.tokenize
        ids, ends = [], [0]
        for part in parts:
            ids += [token.id for token in tokenize(part.translate(self.spelling))]
            ends.append(4 * len(ids))
        joined = np.array(ids, "<u4").tobytes()
        return {part: joined[a:b] for part, a, b in zip(parts, ends, ends[1:])}

    def encode_others(self, parts: list[str]) -> dict[str, bytes]:
        """Encode any parts in one call; where a token starts tells whose it is."""
        ends = np.cumsum([len(part) + 1 for part in parts])
        found = self.tokenizer.encode(" ".join(parts), add_special_tokens=False)
        owner = np.searchsorted(ends, [start for start, _ in found.offsets], side="right")
        joined = np.array(found.ids, "<u4").tobytes()
        bounds = (4 * np.searchsorted(owner, np.arange(len(parts) + 1))).tolist()
        return {part: joined[a:b] for part, a, b in zip(parts, bounds, bounds[1:])}

    def encode_parts(self, parts: list[str]) -> list[bytes]:
        """The ids of each of ``parts``, which are all different."""
        new = [part for part in parts if part not in self]
        found = self.encode_letters([part for part in new if not part.strip(LATIN_LETTERS)])
        found |= self.encode_others([part for part in new if part.strip(LATIN_LETTERS)])
        if len(self) + len(found) <= REMEMBERED_WORDS:
            self.update(found)
        return [found[part] if part in found else self[part] for part in parts]

    def encode_all(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text; a word is looked up once, however often the texts repeat it."""
        split = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        words = split.flatten().dictionary_encode()
        matched = pc.extract_regex(words.dictionary, LETTERS_AND_MARKS)
        letters = pc.coalesce(pc.utf8_lower(pc.struct_field(matched, "letters")), words.dictionary)
        marks = pc.fill_null(pc.struct_field(matched, "marks"), "")
        parts = pa.concat_arrays([letters, marks]).dictionary_encode()
        ids = self.encode_parts(parts.dictionary.to_numpy(zero_copy_only=False).tolist())

        # All parts of all texts in order, and the place of each one's ids in those of the different parts.
        order = parts.indices.to_numpy().reshape(2, -1).T[words.indices.to_numpy()].ravel()
        sizes = np.array([len(x) // 4 for x in ids], np.int64)
        ends = np.concatenate([[0], np.cumsum(sizes[order])])
        shift = (np.cumsum(sizes) - sizes)[order] - ends[:-1]
        tokens = np.frombuffer(b"".join(ids), "<u4")[np.repeat(shift, sizes[order]) + np.arange(ends[-1])].tobytes()
        of_text = np.concatenate([[0], np.cumsum(pc.list_value_length(split).to_numpy())])
        bounds = (4 * ends[2 * of_text]).tolist()
        return [tokens[a:b] for a, b in zip(bounds, bounds[1:])]


def encoder(tokenizer_json: str) -> WordEncoder:
    """The encoder of this worker process for a tokenizer, made once."""
    key = hash(tokenizer_json)
    if key not in _encoders:
        _encoders[key] = WordEncoder(tokenizer_json)
    return _encoders[key]


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """Tokenise whole texts, end each with the end id, and cut those longer than ``capacity``.

    One row per piece: its number, the tokens before it in its document, its
    length and the CRC-32 of its ids. A null text counts as empty, which gives
    one piece holding the end id alone.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = docs.sparkSession.sparkContext.broadcast(file.read())
    step = 4 * capacity
    end = np.array([END_OF_TEXT], "<u4").tobytes()

    def cut(part: pa.RecordBatch) -> dict:
        words = encoder(tokenizer.value)
        out: dict[str, list] = {"doc_id": [], "piece": [], "start": [], "length": [], "ids_crc32": []}
        for doc_id, ids in zip(part.column(0).to_pylist(), words.encode_all(part.column(1))):
            ids += end
            for k, at in enumerate(range(0, len(ids), step)):
                piece = ids[at : at + step]
                for name, value in zip(out, (doc_id, k, at // 4, len(piece) // 4, zlib.crc32(piece))):
                    out[name].append(value)
        return out

    return map_texts(texts_of(docs), cut, PIECES)


def _fullest(room: int, sizes: list[int], left: list[int]) -> list[int]:
    """Indices of sizes, each used at most ``left`` times, whose sum comes closest to ``room`` from below."""
    last = {0: (-1, -1)}  # reachable sum: the size added last, and the sum before it
    for i, (size, n) in enumerate(zip(sizes, left)):
        if not size <= room or not n:
            continue
        for total in sorted(last):
            for _ in range(min(n, (room - total) // size)):
                if total + size in last:
                    break
                last[total + size] = (i, total)
                total += size
        if room in last:
            break
    total, used = max(last), []
    while total:
        i, total = last[total]
        used.append(i)
    return used


def packing_plan(counts: dict[int, int], capacity: int = CAPACITY, groups: int = GROUPS) -> np.ndarray:
    """Places for all pieces of a histogram of lengths.

    Rows of the result are runs: the pieces of ``length`` ranked ``first`` to
    ``first + n - 1`` among their equals go, one each, to the sequences from
    ``sequence`` on, at ``offset``.
    """
    runs: list[tuple[int, int, int, int, int]] = []  # length, first, n, sequence, offset
    taken = dict.fromkeys(counts, 0)
    sequences = 0

    def place(length: int, n: int, sequence: int, offset: int) -> None:
        runs.append((length, taken[length], n, sequence, offset))
        taken[length] += n

    large = sorted((k for k in counts if k * SMALL_SHARE > capacity and counts[k]), reverse=True)
    per_group = max(1, -(-sum(counts[k] for k in large) // groups))
    members: list[list[list[int]]] = []  # by group: [length, pieces left], longest first
    room_left = 0
    for length in large:
        n = counts[length]
        while n:
            if not room_left:
                members.append([])
                room_left = per_group
            k = min(n, room_left)
            members[-1].append([length, k])
            n, room_left = n - k, room_left - k
    sizes, left = [m[0][0] for m in members], [sum(n for _, n in m) for m in members]

    free: dict[int, list[tuple[int, int]]] = {}  # by room left: (first sequence, how many)
    for g, size in enumerate(sizes):
        while left[g]:
            left[g] -= 1
            slots = [g, *_fullest(capacity - size, sizes, left)]
            left[g] += 1
            times = min(left[i] // slots.count(i) for i in slots)
            for i in slots:
                left[i] -= times
            while times:
                # as many sequences as hold the same actual lengths
                taking: list[list[int]] = []
                n = times
                for i in dict.fromkeys(slots):
                    k = slots.count(i)
                    length, there = members[i][0]
                    if there >= k:
                        n = min(n, there // k)
                        taking += [[i, length]] * k
                    else:  # the next sequence takes pieces of several lengths from this group
                        n = 1
                        flat = [x for x, m in members[i] for _ in range(min(m, k))][:k]
                        taking += [[i, x] for x in flat]
                offset = 0
                for i, length in taking:
                    place(length, n, sequences, offset)
                    offset += length
                    entry = next(m for m in members[i] if m[0] == length)
                    entry[1] -= n
                    if not entry[1]:
                        members[i].remove(entry)
                free.setdefault(capacity - offset, []).append((sequences, n))
                sequences, times = sequences + n, times - n

    rooms = sorted(free)
    for length in sorted((k for k in counts if k * SMALL_SHARE <= capacity), reverse=True):
        n = counts[length]
        while n:
            at = bisect_left(rooms, length)
            if at == len(rooms):  # open new sequences, as many as these pieces fill
                new = -(-n // (capacity // length))
                free.setdefault(capacity, []).append((sequences, new))
                sequences += new
                if capacity not in rooms:
                    insort(rooms, capacity)
                continue
            room = rooms[at]
            sequence, there = free[room].pop()
            k = min(n, there)
            place(length, k, sequence, capacity - room)
            if there > k:
                free[room].append((sequence + k, there - k))
            if not free[room]:
                del free[room], rooms[at]
            if room - length not in free:
                insort(rooms, room - length)
            free.setdefault(room - length, []).append((sequence, k))
            n -= k
    return np.array(sorted(runs), np.int64).reshape(-1, 5)


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces`` (columns as of ``token_pieces``).

    Pieces of equal length are ranked within shares of them dealt by hash, and
    each share starts where the ones before it end, so no length, however
    common, is ranked in one task. ``pieces`` is read twice: pass a written table.
    """
    spark = pieces.sparkSession
    shares = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = pieces.withColumn("share", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(shares)).cast("int"))
    by_share = dealt.groupBy("length", "share").agg(F.count(F.lit(1)).alias("n"))
    by_share = materialize(by_share, "piece-lengths")
    counts = {int(r["length"]): int(r["n"]) for r in by_share.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = packing_plan(counts, capacity)

    before = Window.partitionBy("length").orderBy("share").rowsBetween(Window.unboundedPreceding, -1)
    begins = by_share.select("length", "share", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("begin"))
    equals = Window.partitionBy("length", "share").orderBy("doc_id", "piece", "start", "ids_crc32")
    ranked = (
        dealt.withColumn("rank", F.row_number().over(equals) - 1)
        .join(begins, ["length", "share"])
        .select(*pieces.columns, (F.col("begin") + F.col("rank")).alias("rank"))
    )
    runs = spark.sparkContext.broadcast(plan)
    names = pieces.columns

    def locate(batches):
        plan = runs.value
        lengths, firsts = plan[:, 0], plan[:, 1]
        for batch in batches:
            table = {name: batch.column(k) for k, name in enumerate(names)}
            length, rank = table["length"].to_numpy(), batch.column(len(names)).to_numpy()
            at = np.searchsorted(lengths * (1 << 44) + firsts, length * (1 << 44) + rank, side="right") - 1
            table["sequence_id"] = pa.array(plan[at, 3] + rank - firsts[at])
            table["offset"] = pa.array(plan[at, 4])
            yield pa.RecordBatch.from_pydict(table)

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return ranked.mapInArrow(locate, f"{schema}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """Pack all documents into as few sequences of at most ``capacity`` tokens as the plan finds.

    Returns one row per piece with its place. Null texts are empty documents;
    repeated rows are packed as often as they occur; an empty table gives no rows.
    """
    return pack_pieces(materialize(token_pieces(docs, tokenizer_path, capacity), "pieces"), capacity)
