"""Removing every byte of long strings that occur more than once in a corpus.

Suffixes are compared bucket by bucket. A cover of sampled positions stands for
all of them: every string of ``LENGTH`` bytes covers the one place whose
``GRAM`` bytes hash lowest in it, and equal strings choose the same place. So
suffixes that may agree for ``LENGTH`` bytes share the cover position's gram,
their bucket, and each bucket is sorted by itself. Strings around a position
that are copies as a whole are settled by their precomputed hashes alone; the
bytes of only one string of each kind, and of those in mixed buckets only, are
brought together and sorted. Buckets of very many kinds are never brought
together: Spark counts the hashes of their strings of ``LENGTH`` bytes.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.llm.byte_hashes import prefix_sums, rolling_hashes, span_hashes
from reelstats.llm.text_batches import as_bytes, map_texts
from reelstats.session import materialize

LENGTH = 200
GRAM = 32
# Long texts are sampled in parts of this many starts.
PART = 1 << 20
# Buckets of more kinds of strings than this are settled by counted hashes, so no task holds more strings at once.
LARGE_BUCKET = 20_000
# Tables of up to this many 8-byte values go to every task; larger ones are joined by a shuffle.
BROADCAST_VALUES = 4_000_000


def cover(data: np.ndarray, length: int = LENGTH) -> list[np.ndarray]:
    """For each run of starts with the same cover position: gram hash, hash of the run's whole string, first start, starts."""
    gram = min(GRAM, length)
    width = length - gram + 1
    out: list[list[np.ndarray]] = [[], [], [], []]
    for begin in range(0, max(0, len(data) - length + 1), PART):
        part = data[begin : begin + PART + length - 1]
        sums = prefix_sums(part)
        grams = rolling_hashes(sums, gram)
        low = np.uint64((1 << 24) - 1)
        least = (grams & ~low) | np.arange(len(grams), dtype=np.uint64)
        span = 1
        while span < width:  # least value of windows twice as wide, up to the full width
            step = min(span, width - span)
            least = np.minimum(least[:-step], least[step:])
            span += step
        place = (least & low).astype(np.int64)
        first = np.flatnonzero(np.r_[True, place[1:] != place[:-1]])
        n = np.diff(np.r_[first, len(place)])
        for k, values in enumerate((grams[place[first]], span_hashes(sums, first, first + n + length - 1), first + begin, n)):
            out[k].append(values)
    return [np.concatenate([*values, np.zeros(0, np.int64)]) if values else np.zeros(0, np.int64) for values in out]


def repeated_in_bucket(strings: list[bytes], length: int = LENGTH) -> list[np.ndarray]:
    """Which starts of each string begin ``length`` bytes that another of the strings has, too."""
    sizes = np.array([len(s) for s in strings], np.int64)
    starts = np.repeat(np.cumsum(sizes) - sizes, sizes - length + 1)
    counts = sizes - length + 1
    starts += np.arange(len(starts)) - np.repeat(np.cumsum(counts) - counts, counts)
    hashes = span_hashes(prefix_sums(np.frombuffer(b"".join(strings), np.uint8)), starts, starts + length)
    _, which, times = np.unique(hashes, return_inverse=True, return_counts=True)
    return np.split(times[which] > 1, np.cumsum(counts)[:-1])


def _runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edges = np.flatnonzero(np.diff(np.r_[0, mask.astype(np.int8), 0]))
    return edges[::2], edges[1::2]


def merged_spans(runs: list[int], length: int = LENGTH) -> np.ndarray:
    """Starts and ends, in turn, of the bytes covered by runs of starts (first * 2**21 + how many)."""
    ordered = np.sort(np.array(runs, np.int64))
    first = ordered >> 21
    end = np.maximum.accumulate(first + (ordered & 0x1FFFFF) + length - 1)
    apart = first[1:] > end[:-1]
    return np.stack([first[np.r_[True, apart]], end[np.r_[apart, True]]], 1).ravel()


def _small_to_all(df: DataFrame, *lists: str) -> DataFrame:
    """``df`` (a key and lists of numbers), to be broadcast if it is small."""
    values = df.agg(F.sum(sum((F.size(c) for c in lists), F.lit(3)))).first()[0]
    return F.broadcast(df) if (values or 0) <= BROADCAST_VALUES else df


def repeated_starts(texts: DataFrame, length: int = LENGTH) -> DataFrame:
    """(text_key, first, n): runs of starts in ``texts`` (text_key, text) whose next ``length`` bytes also start elsewhere."""

    def sample(part: pa.RecordBatch) -> dict:
        found = [cover(np.frombuffer(t, np.uint8), length) for t in as_bytes(part.column(1))]
        keys = np.repeat(part.column(0).to_numpy(), [len(f[0]) for f in found])
        gram, whole, first, n = (np.concatenate([f[k] for f in found]).astype(np.uint64).view(np.int64) for k in range(4))
        return {"text_key": keys, "gram": gram, "whole": whole, "first": first, "n": n.astype(np.int32)}

    places = materialize(map_texts(texts, sample, "text_key long, gram long, whole long, first long, n int"), "cover")
    # Most grams occur once; what follows only handles the others.
    shared = materialize(places.groupBy("gram").agg(F.count(F.lit(1)).alias("members")).where("members > 1").select("gram"), "shared-grams")
    live = materialize(places.join(shared, "gram"), "live-places")
    kinds = live.groupBy("gram", "whole").agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct("text_key", "first", "n")).alias("one"))
    kinds = materialize(kinds.select("gram", "whole", "copies", "one.*"), "kinds")
    # All places are spread like the texts; among the live ones, a frequent gram's lie together and couldn't be dealt out.
    copied = places.join(kinds.where("copies > 1").select("gram", "whole"), ["gram", "whole"]).select("text_key", "first", "n")
    buckets = kinds.groupBy("gram").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1")

    # A run of starts as one number: the first, how many, whether it is settled, whether its bucket is large.
    run = F.col("first") * (1 << 23) + F.col("n") * 4 + (F.col("copies") > 1).cast("int") * 2 + (F.col("kinds") > LARGE_BUCKET).cast("int")
    wanted = F.collect_list(F.struct("gram", run.alias("run")))
    mixed = kinds.join(buckets, "gram").groupBy("text_key").agg(wanted.alias("w")).select("text_key", F.col("w.gram").alias("grams"), F.col("w.run").alias("runs"))
    mixed = materialize(mixed, "mixed-buckets")

    def texts_in(large: int) -> DataFrame:
        """The texts with runs in large (1) or in other (0) buckets, with all their runs."""
        return texts.join(_small_to_all(mixed.where(F.exists("runs", lambda r: r.bitwiseAND(F.lit(1)) == large)), "grams", "runs"), "text_key")

    def cut(part: pa.RecordBatch) -> dict:
        out: dict[str, list] = {"bucket": [], "string": [], "text_key": [], "first": [], "settled": []}
        for key, text, grams, runs in zip(part.column(0).to_pylist(), as_bytes(part.column(1)), *(c.to_pylist() for c in part.columns[2:])):
            for gram, run in zip(grams, runs):
                if not run & 1:
                    first, n = run >> 23, run >> 2 & 0x1FFFFF
                    for name, value in zip(out, (gram, text[first : first + n + length - 1], key, first, bool(run & 2))):
                        out[name].append(value)
        return out

    strings = map_texts(texts_in(large=0), cut, "bucket long, string binary, text_key long, first long, settled boolean")
    strings = strings.dropDuplicates(["bucket", "text_key", "first"]).repartition("bucket").sortWithinPartitions("bucket")

    def compare(batches):
        def judge(rows: pa.Table) -> pa.RecordBatch:
            keys, firsts, settled = (rows[c].to_pylist() for c in ("text_key", "first", "settled"))
            out: list[tuple[int, int, int]] = []
            for key, first, done, again in zip(keys, firsts, settled, repeated_in_bucket(rows["string"].to_pylist(), length)):
                if not done:
                    out += [(key, first + int(a), int(b - a)) for a, b in zip(*_runs(again))]
            columns = list(zip(*out)) or [[], [], []]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int32()))], ["text_key", "first", "n"])

        held: list[pa.RecordBatch] = []  # rows of a bucket that the next batch may continue
        for batch in batches:
            if not batch.num_rows:
                continue
            buckets = batch.column(0).to_numpy()
            last = int(np.searchsorted(buckets, buckets[-1]))
            if last or (held and held[-1].column(0)[-1].as_py() != buckets[0]):
                whole = pa.Table.from_batches([*held, batch.slice(0, last)], schema=batch.schema)
                if whole.num_rows:
                    yield judge(whole)
                held = []
            held.append(batch.slice(last))
        if held:
            yield judge(pa.Table.from_batches(held))

    found = copied.unionByName(strings.mapInArrow(compare, "text_key long, first long, n int"))
    if mixed.where(F.exists("runs", lambda r: r.bitwiseAND(F.lit(1)) == 1)).isEmpty():
        return found
    return found.unionByName(_repeated_by_count(texts_in(large=1), length))


def _repeated_by_count(texts: DataFrame, length: int) -> DataFrame:
    """(text_key, first, n) for the unsettled starts in large buckets whose next ``length`` bytes also start elsewhere.

    Only hashes leave the texts, and they are counted before they are shuffled,
    so a string that very many texts share costs a task one row.
    """

    def starts(part: pa.RecordBatch) -> dict:
        out: dict[str, list] = {"hash": [], "text_key": [], "first": [], "settled": []}
        for key, text, runs in zip(part.column(0).to_pylist(), as_bytes(part.column(1)), part.column(3).to_pylist()):
            for run in runs:
                if run & 1:
                    first, n = run >> 23, run >> 2 & 0x1FFFFF
                    hashes = rolling_hashes(prefix_sums(np.frombuffer(text, np.uint8, n + length - 1, first)), length)
                    for name, values in zip(out, (hashes.view(np.int64), np.full(n, key), np.arange(first, first + n), np.full(n, bool(run & 2)))):
                        out[name].append(values)
        return {name: np.concatenate(values) if values else [] for name, values in out.items()}

    # An unsettled start lies in a text without copies, so whatever else has its hash is another place.
    places = map_texts(texts, starts, "hash long, text_key long, first long, settled boolean")
    again = places.groupBy("hash").agg(F.count(F.lit(1)).alias("times")).where("times > 1").select("hash")
    again = _small_to_all(materialize(again, "repeated-hashes"))
    return places.where("NOT settled").join(again, "hash").select("text_key", "first", F.lit(1).alias("n"))


def remove_repeated_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """What is left of every text without the bytes of strings of ``length`` bytes that also start elsewhere.

    Returns doc_id, n_bytes, n_removed, n_spans (maximal removed runs),
    kept_sha256 and the removed runs as (start, end) byte positions. Strings are
    judged on the input and never span two texts. Null texts are empty;
    repeated rows are texts of their own and repeat each other.
    """
    text = F.coalesce("text", F.lit(""))
    texts = docs.select(F.xxhash64(text).alias("text_key"), text.alias("text"))
    found = repeated_starts(texts, length).groupBy("text_key").agg(F.collect_set(F.col("first") * (1 << 21) + F.col("n")).alias("runs"))

    def merge(batches):
        for batch in batches:
            spans = [merged_spans(runs, length) for runs in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, pa.list_(pa.int64()))], ["text_key", "spans"])

    found = _small_to_all(materialize(found.mapInArrow(merge, "text_key long, spans array<long>"), "repeated"), "spans")
    rows = docs.select("doc_id", text.alias("text"), F.xxhash64(text).alias("text_key")).join(found, "text_key", "left")

    def cut(part: pa.RecordBatch) -> dict:
        out: dict[str, list] = {"doc_id": part.column(0), "n_bytes": [], "n_removed": [], "n_spans": [], "kept_sha256": [], "removed": []}
        for data, bounds in zip(as_bytes(part.column(1)), part.column(2).to_pylist()):
            spans = list(zip(bounds[::2], bounds[1::2])) if bounds else []
            digest, at = hashlib.sha256(), 0
            for first, end in spans:
                digest.update(data[at:first])
                at = end
            digest.update(data[at:])
            removed = sum(end - first for first, end in spans)
            for name, value in zip(list(out)[1:], (len(data), removed, len(spans), digest.hexdigest(), spans)):
                out[name].append(value)
        return out

    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, removed array<array<long>>"
    return map_texts(rows.select("doc_id", "text", "spans"), cut, schema)
