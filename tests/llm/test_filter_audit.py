"""The filter audit against filters that run one after another on every document."""

import random
import re
from collections import Counter
from itertools import permutations

from reelstats.llm.filter_audit import FIGURES, audit_filters

DOCS = "doc_id long, text string, source string, part string, good int"


def failures(rows):
    """The filters that each row fails."""
    first = {}
    for doc_id, text, *_ in rows:
        first[text or ""] = min(first.get(text or "", float("inf")), float("inf") if doc_id is None else doc_id)
    found = []
    for doc_id, text, *_ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = "A" * (len(words) < 50) + "B" * (100 * len(set(words)) < 65 * len(words))
        fails += "C" * (100 * len(re.findall("[A-Z]", text)) > 5 * len(text)) + "D" * bool(re.search(r"[#$%&*|]", text))
        found.append(fails + "E" * (first[text] < (float("inf") if doc_id is None else doc_id)))
    return found


def expected(rows, labels):
    good, toxic = ({d for d, *marks in labels if marks[k] == 1 and d is not None} for k in range(2))
    fails, out, shapley = failures(rows), {}, Counter()
    parts = {r[2] or "" for r in rows}
    for part in parts:
        here = [(r[0], f) for r, f in zip(rows, fails) if (r[2] or "") == part]
        for order in permutations("ABCDE"):
            left = here
            for step, now in enumerate(order):
                gone = [d for d in left if now in d[1]]
                left = [d for d in left if now not in d[1]]
                shapley[part, now] += len(gone)
                redundant = sum(now in f for _, f in here) - len(gone)
                unique = sum(f == now for _, f in here)
                out[part, "".join(order), step + 1] = [len(left), len(gone), redundant, unique, *(sum(d in s for d, _ in gone) for s in (good, toxic))]
    return {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


def test_audit_matches_filters_run_in_every_order(spark):
    rng = random.Random(4)
    texts = [None, "", "  \n", "SHOUT", "é x " * 60, "word\x1cword " * 55]
    for _ in range(80):
        words = [f"w{rng.randrange(rng.choice([20, 900]))}" for _ in range(rng.randrange(30, 120))]
        words = [w.upper() if rng.random() < rng.choice([0, 0.1]) else w for w in words]
        texts.append(" ".join(words) + rng.choice(["", "", " #", "|"]))
    rows = [(i, rng.choice(texts), rng.choice([None, "", "a", "b"]), "p", 5) for i in range(300)]
    rows += [rows[7], rows[7], (rows[7][0], rows[7][1], "c", "p", 5), (None, rows[3][1], "a", None, None), (None, "only here", "a", None, None)]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, 400, 2)] + [(None, 1, 1)]
    found = audit_filters(
        spark.createDataFrame(rows, DOCS).repartition(4), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    ).collect()
    want = expected(rows, labels)
    assert len(found) == len(want) == 4 * 600
    assert {(r["part"], r["filter_order"], r["step"]): tuple(r[f] for f in FIGURES) for r in found} == want


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert audit_filters(none, labels).count() == 0
    one = audit_filters(spark.createDataFrame([(1, "x", "s", "", 0)], DOCS), labels).collect()
    assert len(one) == 600 and {r["kept"] for r in one if r["step"] == 5} == {0}
