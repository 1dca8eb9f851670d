"""Near-duplicate documents by bottom-k sketches from one hash function.

A document is its set of distinct five-word shingles; its sketch keeps the
``SKETCH`` smallest shingle hashes. Inverted lists of the retained values give
candidate pairs, the sketch of a pair's union estimates its similarity, and the
full shingle sets confirm it. Documents with equal sets are one class from the
start, so copies never meet each other in a list.

Rare values come first: two similar sets share so many retained values that
they must meet in one of the rarest few of either, which keeps lists of common
passages short. Every member of a list meets one leader, the text that has
most in common with all, which joins most of them. A large group of near copies
has the same leader in most lists and costs as much as its number of members.

Where members of a list stay apart, sketches are too coarse to tell a passage
that fills half of many texts from near copies. Those documents, and only
those, get lists from their full shingle sets, again the rarest first. A
similar pair's smaller set shares six sevenths of its shingles and the larger
one three quarters, so a passage that fills less brings nobody together.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstats.llm.text_batches import as_bytes, forget_after_use, map_texts, texts_of
from reelstats.session import bounded_broadcast, materialize

SHINGLE_WORDS = 5
SIMILAR_PCT = 75
SKETCH = 48
# Similar documents share at least this many retained values, but for a chance of about one in a million. That is
# so for a shortened copy, too, whose values are all among the longer text's.
SHARED = 21
# Sets up to this size are similar only if they share this percentage of the larger one.
WHOLE_SETS = 36
# A pair's similarity is estimated with a standard error of 0.06; this lets through all that may reach 0.75.
ESTIMATE = SHARED / SKETCH
REMEMBERED_WORDS = 100_000
# Shingles in this many of the documents that stayed apart are common. The most common ones are told to every task, at
# most 32 MB of them. They decide only in which order a set's shingles are looked at, not which pairs are found.
COMMON = 8
MOST_COMMON = 2_000_000
EARLIER = 16
# Logarithms of counts are added up as whole numbers of this many steps, so that sums don't depend on their order.
FINE = 1024
# Members of a list that those outside its leading group meet before they meet all.
DRAWN = 64


class WordHashes(dict):
    """64-bit hashes of words, each computed once while there is room."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


_words = WordHashes()
forget_after_use(__name__, _words.clear)


def shingles(text: bytes) -> np.ndarray:
    """Sorted distinct hashes of the five-word shingles of ``text``, A-Z in lower case.

    A text of fewer words is one shingle; without words there is none.
    """
    words = text.lower().split()
    if not words:
        return np.zeros(0, np.int64)
    hashes = np.fromiter(map(_words.__getitem__, words), np.uint64, len(words))
    width = min(SHINGLE_WORDS, len(words))
    n = len(words) - width + 1
    sums = np.full(n, width, np.uint64)
    for k in range(width):
        sums = (sums ^ hashes[k : k + n]) * np.uint64(0x9E3779B97F4A7C15)
        sums ^= sums >> np.uint64(29)
    return np.unique(sums.view(np.int64))


def similar(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two shingle sets reach the similarity, exactly."""
    if not len(a) or not len(b) or 100 * min(len(a), len(b)) < SIMILAR_PCT * max(len(a), len(b)):
        return False
    both = np.sort(np.concatenate([a, b]), kind="stable")
    shared = int(np.count_nonzero(both[1:] == both[:-1]))
    return 100 * shared >= SIMILAR_PCT * (len(both) - shared)


def sketches(docs: DataFrame) -> DataFrame:
    """doc_id, size of the shingle set, a hash of the whole set, and the retained values."""

    def sketch(part: pa.RecordBatch) -> dict:
        sets = [shingles(text) for text in as_bytes(part.column(1))]
        return {
            "doc_id": part.column(0),
            "n_shingles": [len(s) for s in sets],
            "set_hash": np.array([xxhash.xxh3_64_intdigest(s.tobytes()) for s in sets], np.uint64).view(np.int64),
            "retained": [s[:SKETCH] for s in sets],
        }

    return map_texts(texts_of(docs), sketch, "doc_id long, n_shingles long, set_hash long, retained array<long>")


def rare_values(classes: DataFrame) -> DataFrame:
    """The inverted lists: (value, id, central) for the rarest retained values of each class, as far as others share them.

    ``central`` says how common the class's retained values are on the whole.
    """
    values = classes.select("id", F.size("retained").alias("kept"), F.explode("retained").alias("value"))
    shared = values.groupBy("value").agg(F.count(F.lit(1)).alias("sharers")).where("sharers > 1")
    found = values.join(shared, "value")
    needed = F.when(F.col("kept") <= WHOLE_SETS, F.ceil(F.col("kept") * SIMILAR_PCT / 100)).otherwise(
        F.ceil(F.col("kept") * SHARED / SKETCH)
    )
    # Values that nobody shares are the rarest and fill the first places.
    own = Window.partitionBy("id")
    place = F.col("kept") - F.count(F.lit(1)).over(own) + F.row_number().over(own.orderBy("sharers", "value"))
    central = F.sum((FINE * F.log2("sharers")).cast("long")).over(own) / F.col("kept")
    found = found.withColumn("place", place).withColumn("central", central)
    return found.where(F.col("place") <= F.col("kept") - needed + 1).select("value", "id", "central")


def likely(a: str, b: str):
    """Whether two sketches (columns of arrays) may belong to similar sets, by the sketch of their union."""
    union = F.slice(F.array_sort(F.array_union(a, b)), 1, SKETCH)
    shared = F.size(F.array_intersect(F.array_intersect(F.col(a), F.col(b)), union))
    return shared >= ESTIMATE * F.size(union)


def confirm(pairs: DataFrame, classes: DataFrame, docs: DataFrame) -> DataFrame:
    """Those of ``pairs`` (a, b) whose full shingle sets are similar."""
    sides = classes.select("id", "n_shingles", "retained")
    near = (
        pairs.join(sides.toDF("a", "n_a", "r_a"), "a")
        .join(sides.toDF("b", "n_b", "r_b"), "b")
        .where(100 * F.least("n_a", "n_b") >= SIMILAR_PCT * F.greatest("n_a", "n_b"))
        .where(likely("r_a", "r_b"))
        .select("a", "b")
    )
    near = materialize(near, "likely-pairs")
    needed, _ = bounded_broadcast(materialize(near.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "needed"))
    texts = texts_of(docs).join(needed, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    both = near.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")

    def check(part: pa.RecordBatch) -> pa.RecordBatch:
        sets: dict[int, np.ndarray] = {}
        for ids, texts in ((2, 1), (3, 4)):
            for key, text in zip(part.column(ids).to_pylist(), as_bytes(part.column(texts))):
                if key not in sets:
                    sets[key] = shingles(text)
        a, b = part.column(2), part.column(3)
        linked = pa.array([similar(sets[x], sets[y]) for x, y in zip(a.to_pylist(), b.to_pylist())], pa.bool_())
        return pa.RecordBatch.from_pydict({"a": pc.filter(a, linked), "b": pc.filter(b, linked)})

    return map_texts(both.select(F.lit(0).alias("_"), "text_a", "a", "b", "text_b"), check, "a long, b long")


def with_leaders(lists: DataFrame) -> DataFrame:
    """Pairs (a, b) of each list's leader with every member of another ``group``.

    The leader is the most ``central`` member. Near copies differ from each other
    in both their changes, but from the least changed one only in their own, so it
    is similar to the most of them. It also leads most of their other lists, and
    each of them meets few leaders.
    """
    who = F.struct("id", "group")
    leaders = lists.groupBy("value").agg(F.max(F.struct("central", (-F.col("id")).alias("first"), who.alias("who")))["who"].alias("a"))
    pairs = lists.join(leaders, "value").where("group <> a.group")
    return pairs.select(F.least("id", "a.id").alias("a"), F.greatest("id", "a.id").alias("b")).distinct()


def with_groups(lists: DataFrame, groups: DataFrame) -> DataFrame:
    """``lists`` with each member's ``group``, its own id where ``groups`` has none."""
    return lists.join(groups, "id", "left").withColumn("group", F.coalesce("group", "id"))


def full_lists(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Inverted lists of the rarest shingles of the documents ``ids``: (value, id, n_shingles, central, place, short, earlier).

    ``place`` counts from the set's rarest shingle, and ``earlier`` holds a few of the listed ones before it. A similar pair meets in a
    list where the smaller set's entry is ``short``, among its rarest seventh;
    the larger set's rarest quarter is listed.
    """
    ids, _ = bounded_broadcast(ids.withColumnRenamed("id", "doc_id"))
    texts = texts_of(docs).join(ids, "doc_id", "left_semi").dropDuplicates(["doc_id"])

    def whole(part: pa.RecordBatch) -> dict:
        return {"id": part.column(0), "shingles": [shingles(text) for text in as_bytes(part.column(1))]}

    sets = materialize(map_texts(texts, whole, "id long, shingles array<long>"), "whole-sets")
    counts = sets.select(F.explode("shingles").alias("value")).groupBy("value").agg(F.count(F.lit(1)).alias("n"))
    common = counts.where(F.col("n") >= COMMON).orderBy(F.desc("n"), "value").limit(MOST_COMMON).toArrow()
    values, n = common["value"].to_numpy(), common["n"].to_numpy()
    order = np.argsort(values)
    table = docs.sparkSession.sparkContext.broadcast((np.r_[values[order], np.iinfo(np.int64).max], np.r_[n[order], 0]))

    def rarest(batches):
        values, counts = table.value
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                out: list[list] = [[], [], [], [], [], []]
                part = batch.slice(start, 500)
                for key, found in zip(part.column(0).to_pylist(), part.column(1)):
                    found = found.values.to_numpy()
                    at = np.searchsorted(values, found)
                    carriers = np.where(values[at] == found, counts[at], 0)
                    size = len(found)
                    kept = size - -(-SIMILAR_PCT * size // 100) + 1
                    smaller = size - -(-2 * SIMILAR_PCT * size // (100 + SIMILAR_PCT)) + 1
                    places = np.arange(kept)
                    central = np.log2(np.maximum(carriers, 1)).mean()
                    columns = found[np.lexsort((found, carriers))[:kept]], *(np.full(kept, x) for x in (key, size, central)), places, places < smaller
                    for column, values_ in zip(out, columns):
                        column.append(values_)
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in out], ["value", "id", "n_shingles", "central", "place", "short"])

    lists = materialize(sets.mapInArrow(rarest, "value long, id long, n_shingles long, central double, place long, short boolean"), "full-lists")
    shared = lists.groupBy("value").agg(F.count(F.lit(1)).alias("n"), F.max("short").alias("met")).where("n > 1 AND met")
    earlier = F.collect_list("value").over(Window.partitionBy("id").orderBy("place").rowsBetween(-EARLIER, -1))
    return materialize(lists.join(shared.select("value"), "value", "left_semi").withColumn("earlier", earlier), "shared-lists")


def still_apart(lists: DataFrame, groups: DataFrame, drawn: int | None = None) -> DataFrame:
    """Pairs (a, b) from ``lists`` (see ``full_lists``) of different groups that may be similar.

    The members of each list's leading group, that of its smallest set, meet
    only the others, never each other. With ``drawn``, the others meet about so
    many members of each list instead of all.
    """
    member = materialize(with_groups(lists, groups), "members")
    lead = member.groupBy("value").agg(
        F.min(F.struct("n_shingles", "id", "group"))["group"].alias("lead"), F.min("group").alias("low"), F.max("group").alias("high"), F.count(F.lit(1)).alias("n")
    )
    member = materialize(member.join(lead.where("low < high").select("value", "lead", "n"), "value"), "members")
    own = ("id", "n_shingles", "place", "short", "earlier", "group")
    a = member.where("group <> lead").select("value", *[F.col(c).alias(f"{c}_a") for c in own])
    met = member if drawn is None else member.where(F.pmod(F.xxhash64("id", "value"), "n") < drawn)
    b = met.select("value", (F.col("group") == F.col("lead")).alias("leads"), *[F.col(c).alias(f"{c}_b") for c in own])
    n_a, n_b = F.col("n_shingles_a"), F.col("n_shingles_b")
    # The pair's rarest common shingle is in both sets' lists; all others they share come after it in either.
    left = F.least(n_a - F.col("place_a"), n_b - F.col("place_b"))
    near = (
        (F.col("group_a") != F.col("group_b"))
        & (F.col("leads") | (F.col("id_a") < F.col("id_b")))
        & F.when(n_a < n_b, F.col("short_a")).when(n_a > n_b, F.col("short_b")).otherwise(F.col("short_a") & F.col("short_b"))
        & ((100 + SIMILAR_PCT) * left >= SIMILAR_PCT * (n_a + n_b))
        & ~F.arrays_overlap("earlier_a", "earlier_b")  # else the pair is found in the list of that value
    )
    return a.join(b, (a["value"] == b["value"]) & near).select(F.least("id_a", "id_b").alias("a"), F.greatest("id_a", "id_b").alias("b")).distinct()


def smallest_reachable(links: DataFrame) -> DataFrame:
    """(id, group): for every id in ``links`` (a, b), the smallest id that links lead to.

    Every round hands each id's smallest neighbour to its larger neighbours and
    to itself, which shortens all paths; it ends when every id hangs directly
    on its group's smallest one.
    """
    links = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "links")
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        down = large.where("a > b")
        least = down.groupBy("a").agg(F.min("b").alias("m"))
        small = down.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        after = materialize(small.select("e.*").where("a > b").distinct(), "links")
        if not after.exceptAll(links).take(1) and not links.exceptAll(after).take(1):
            return after.select(F.col("a").alias("id"), F.col("b").alias("group"))
        links = after


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Group documents linked by a shingle similarity of at least 0.75, directly or through others.

    One row per document: doc_id, n_shingles, component_id (the smallest id of
    its group) and kept (true for that one). Documents without words, and null
    texts, stay alone. Rows with a null id are groups of their own, with a null
    component_id, and are kept. Rows that repeat an id count as one document in
    the links of either text.
    """
    found = materialize(sketches(docs), "sketches")
    usable = found.where("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = usable.groupBy("set_hash", "n_shingles").agg(F.min(F.struct("doc_id", "retained")).alias("first"))
    classes = materialize(classes.select(F.col("first.doc_id").alias("id"), "set_hash", "n_shingles", "first.retained"), "classes")
    lists = materialize(rare_values(classes), "rare-values")

    alone = classes.select("id", "n_shingles", F.col("id").alias("group"))
    met = materialize(with_leaders(lists.join(alone, "id")), "pairs")
    links = materialize(confirm(met, classes, docs), "links")

    # What no leader joined: members of lists of three or more that are still in several groups.
    groups = smallest_reachable(links)
    member = materialize(with_groups(lists, groups), "members")
    split = member.groupBy("value").agg(F.min("group").alias("low"), F.max("group").alias("high"), F.count(F.lit(1)).alias("n"))
    apart = member.join(split.where("n > 2 AND low < high").select("value"), "value", "left_semi").select("id").distinct()
    full = full_lists(docs, materialize(apart, "apart"))

    def compare(pairs: DataFrame) -> None:
        """Add the similar ones of ``pairs`` to the links; no pair is compared twice."""
        nonlocal met, links
        pairs = materialize(pairs.join(met, ["a", "b"], "left_anti"), "pairs")
        met, links = met.union(pairs), materialize(links.union(confirm(pairs, classes, docs)), "links")

    compare(with_leaders(with_groups(full.where("short"), groups)))
    # Most of those that belong to a large group join it by its leader or by some of its members; only the rest meet them all.
    for drawn in (DRAWN, None):
        compare(still_apart(full, smallest_reachable(links), drawn))

    copies = usable.join(classes.select("id", "set_hash", "n_shingles"), ["set_hash", "n_shingles"]).where("doc_id <> id")
    groups = smallest_reachable(links.union(copies.select("id", "doc_id")))
    result = found.select("doc_id", "n_shingles").join(groups.withColumnRenamed("id", "doc_id"), "doc_id", "left")
    component = F.coalesce("group", "doc_id")
    return result.select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept")
    )
