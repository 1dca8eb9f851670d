"""What each of five text filters removes, in every order they could run in.

Counting documents by which filters they fail gives, per part of the corpus, a
contingency tensor with one axis of length two per filter. Every figure of the
audit is a contraction of that tensor: at each step, one selects on each axis
those that pass, those that fail, or all. So the documents are read once,
however many orders there are.
"""

from __future__ import annotations

import hashlib
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.llm.text_batches import as_bytes, map_texts, texts_of
from reelstats.session import bounded_broadcast, materialize

FILTERS = "ABCDE"
MIN_WORDS = 50
MIN_DISTINCT_PCT = 65
MAX_CAPITALS_PCT = 5
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
SYMBOLS = b"#$%&*|"
CONTINUATION = bytes(range(0x80, 0xC0))  # bytes of UTF-8 that don't start a character
PASS, FAIL, ALL = (1, 0), (0, 1), (1, 1)
PARTS_AT_ONCE = 50
WEIGHTS = ("n", "good", "toxic")
FIGURES = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
REPORT = "part string, filter_order string, step int, " + ", ".join(f"{name} long" for name in FIGURES)


def failed_rules(text: bytes) -> int:
    """The filters A to D that ``text`` fails, as bits from the lowest on."""
    words = text.split()
    few = len(words) < MIN_WORDS
    repetitive = 100 * len(set(words)) < MIN_DISTINCT_PCT * len(words)
    capitals = len(text) - len(text.translate(None, CAPITALS))
    loud = 100 * capitals > MAX_CAPITALS_PCT * len(text.translate(None, CONTINUATION))
    marked = len(text) > len(text.translate(None, SYMBOLS))
    return few | repetitive << 1 | loud << 2 | marked << 3


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents by part and failed filters: (part, fails, n, good, toxic), ``fails`` being bits in the order of ``FILTERS``.

    A text's copies fail E, all but the one with the smallest doc_id. They are
    found by counting all documents and taking off each text's first ones, so
    no copy of a common text ever meets another.
    """

    def judge(part: pa.RecordBatch) -> dict:
        texts = as_bytes(part.column(1))
        return {
            "doc_id": part.column(0),
            "text_key": [hashlib.sha256(text).digest() for text in texts],
            "part": part.column(2),
            "fails": [failed_rules(text) for text in texts],
        }

    judged = map_texts(
        texts_of(docs, "doc_id", "text", F.coalesce("source", F.lit("")).alias("part")), judge, "doc_id long, text_key binary, part string, fails int"
    )
    marks = labels.where("doc_id IS NOT NULL").groupBy("doc_id").agg(
        F.max(F.coalesce(F.col("quality") == 1, F.lit(False)).cast("int")).alias("good"),
        F.max(F.coalesce(F.col("toxic") == 1, F.lit(False)).cast("int")).alias("toxic"),
    )
    marks, _ = bounded_broadcast(materialize(marks, "label-marks"))
    traits = ["part", "fails", F.coalesce("good", F.lit(0)).alias("good"), F.coalesce("toxic", F.lit(0)).alias("toxic")]
    judged = materialize(judged.join(marks, "doc_id", "left").select("text_key", "doc_id", *traits), "judged-texts")

    names = ["part", "fails", "good", "toxic"]
    every = judged.groupBy(*names).agg(F.count(F.lit(1)).alias("n"))
    # Rows that repeat a doc_id and text are first together.
    same_id = judged.groupBy("text_key", "doc_id", *names).agg(F.count(F.lit(1)).alias("n"))
    same_id = same_id.groupBy("text_key", "doc_id").agg(F.collect_list(F.struct(*names, "n")).alias("rows"))
    missing_last = F.struct(F.col("doc_id").isNull(), "doc_id", "rows")
    first = same_id.groupBy("text_key").agg(F.min(missing_last)["rows"].alias("rows")).select(F.inline("rows"))
    first = first.groupBy(*names).agg(F.sum("n").alias("n"))
    copy = 1 << FILTERS.index("E")
    moved = first.select("part", "fails", "good", "toxic", "n").union(
        first.select("part", F.col("fails") + copy, "good", "toxic", -F.col("n"))
    )
    counts = every.withColumn("fails", F.col("fails") + copy).unionByName(moved.toDF(*names, "n"))
    n = F.col("n")
    return counts.groupBy("part", "fails").agg(F.sum("n").alias("n"), F.sum(n * F.col("good")).alias("good"), F.sum(n * F.col("toxic")).alias("toxic"))


def selections(figure: str) -> np.ndarray:
    """What ``figure`` selects, by order of filters, step, filter and pass or fail."""
    chosen = []
    for order in permutations(range(len(FILTERS))):
        for step, now in enumerate(order):
            earlier = order[:step]
            axes = {
                "kept": {**dict.fromkeys(earlier, PASS), now: PASS},
                "removed": {**dict.fromkeys(earlier, PASS), now: FAIL},
                "failed": {now: FAIL},
                "unique_fails": {**dict.fromkeys(order, PASS), now: FAIL},
            }[figure]
            chosen.append([axes.get(k, ALL) for k in range(len(FILTERS))])
    return np.array(chosen, np.int64)


def contract(tensor: np.ndarray, figure: str) -> np.ndarray:
    """Sums of the selected cells of ``tensor`` (parts, then an axis per filter), by part and step of every order."""
    axes = np.moveaxis(selections(figure), 1, 0)
    return np.einsum("pabcde,sa,sb,sc,sd,se->ps", tensor, *axes, optimize=True)


def audit_rows(parts: list[str], cells: np.ndarray) -> dict[str, list]:
    """The report of ``parts`` from their ``cells``: counts by part, weight and failed filters."""
    # Reversed bits: the first filter, the lowest bit, becomes the first axis.
    tensors = cells.reshape(len(parts), len(WEIGHTS), *[2] * len(FILTERS)).transpose(1, 0, *range(len(FILTERS) + 1, 1, -1))
    removed = contract(tensors[0], "removed")
    orders = list(permutations(FILTERS))
    letters = np.array([FILTERS.index(letter) for order in orders for letter in order])
    in_all_orders = np.stack([removed[:, letters == k].sum(1) for k in range(len(FILTERS))], 1)
    figures = {
        "kept": contract(tensors[0], "kept"),
        "removed": removed,
        "redundant": contract(tensors[0], "failed") - removed,
        "unique_fails": contract(tensors[0], "unique_fails"),
        "good_lost": contract(tensors[1], "removed"),
        "toxic_lost": contract(tensors[2], "removed"),
        "shapley": in_all_orders[:, letters],
    }
    steps = len(letters)
    named = ["".join(order) for order in orders for _ in order]
    return {
        "part": [part for part in parts for _ in range(steps)],
        "filter_order": named * len(parts),
        "step": list(range(1, len(FILTERS) + 1)) * (factorial(len(FILTERS)) * len(parts)),
        **{name: values.ravel() for name, values in figures.items()},
    }


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Audit the filters A to E over all documents, per source, for every order and step.

    A fails texts of under 50 words, B those with under 65% distinct words, C
    those with over 5% capitals A-Z, D those with a symbol of ``#$%&*|``, and E
    copies of a text with a smaller doc_id anywhere in the table.

    Columns: part (source; null is empty), filter_order, step, kept (documents
    left after the step), removed (by it), redundant (failing its filter but
    removed earlier), unique_fails (failing its filter only), good_lost and
    toxic_lost (removed ones with that label) and shapley (what its filter
    removes, summed over all orders).

    Null texts are empty. Rows that repeat a doc_id are documents each, and none
    is a copy of another with the same id; a missing doc_id counts as the
    largest, and no label belongs to it. Labels that contradict each other all count. An empty table gives
    no rows. Other columns don't matter.
    """
    counts = failure_counts(docs, labels)
    filled = counts.groupBy("part").agg(F.collect_list(F.struct("fails", *WEIGHTS)).alias("cells"))

    def report(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, PARTS_AT_ONCE):
                some = batch.slice(start, PARTS_AT_ONCE)
                cells = np.zeros((some.num_rows, len(WEIGHTS), 1 << len(FILTERS)), np.int64)
                for k, found in enumerate(some.column(1).to_pylist()):
                    for cell in found:
                        cells[k, :, cell["fails"]] = [cell[name] for name in WEIGHTS]
                rows = audit_rows(some.column(0).to_pylist(), cells)
                rows["step"] = np.array(rows["step"], np.int32)
                yield pa.RecordBatch.from_pydict(rows)

    return filled.mapInArrow(report, REPORT)
