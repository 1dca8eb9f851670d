"""The Merkle manifest against a tree built node by node in Python."""

import hashlib
import random
import zlib

import pytest

from reelstats.llm import manifest

DOCS = "doc_id long, source string, lang string, n_chars int, text string, hash string, rank int, top string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(doc_id, source, lang, n_chars, text):
    values = [None if v is None else str(v) for v in (doc_id, source, lang, n_chars, text)]
    return sha("".join("-" if v is None else f"{len(v.encode())}:{v}" for v in values))


def climb(hashes):
    """The top of a tree and, for each leaf, the hashes to its left and right at every level."""
    paths, owners = [[] for _ in hashes], [[i] for i in range(len(hashes))]
    while len(hashes) > 1:
        runs = [range(i, min(i + 3, len(hashes))) for i in range(0, len(hashes), 3)]
        for run in runs:
            for k in run:
                for i in owners[k]:
                    paths[i].append(("".join(hashes[j] for j in run if j < k), "".join(hashes[j] for j in run if j > k)))
        owners = [[i for k in run for i in owners[k]] for run in runs]
        hashes = [sha("".join(hashes[k] for k in run)) for run in runs]
    return hashes[0], paths


def expected(rows):
    by_source = {}
    for row in rows:
        by_source.setdefault(row[1], []).append(row)
    sources = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    inner = {}
    for source in sources:
        by_source[source].sort(key=lambda r: (r[0] is not None, r[0] or 0, leaf(*r[:5])))
        inner[source] = climb([leaf(*r[:5]) for r in by_source[source]])
    root, upper = climb([inner[s][0] for s in sources])
    out = []
    for source, above in zip(sources, upper):
        subroot, paths = inner[source]
        for row, path in zip(by_source[source], paths):
            damaged = row[0] is not None and zlib.crc32(str(row[0]).encode()) % 2 == 0 and row[4] is not None
            node = leaf(*row[:4], row[4].replace("\n", "") if damaged else row[4])
            for left, right in path + above:
                node = sha(left + node + right)
            proof = sha("".join(left + right for left, right in path + above))
            out.append((row[0], leaf(*row[:5]), subroot, root, proof, node, node == root))
    return out


def key(row):
    return tuple((v is not None, v) for v in row)


@pytest.mark.parametrize("digits", [1, 2, 6])
def test_manifest_matches_a_tree_built_by_hand(spark, monkeypatch, digits):
    monkeypatch.setattr(manifest, "DIGITS", digits)
    rng = random.Random(3)
    sizes = {None: 2, "": 1, "a": 3, "é": 4, "big": 120, "z": 10, "ab": 28}
    rows, ids = [], list(range(-5, 400))
    rng.shuffle(ids)
    for source, n in sizes.items():
        for _ in range(n):
            text = rng.choice([None, "", "one line", "two\nlines é😀", "\n", "x" * 2000])
            rows.append((ids.pop(), source, rng.choice([None, "en"]), rng.choice([None, 7]), text, "h", 1, "t"))
    rows += [rows[5], rows[5], (None, "a", None, None, "no id\n", None, None, None)]
    found = manifest.check_received_texts(spark.createDataFrame(rows, DOCS).repartition(5))
    assert sorted(map(tuple, found.collect()), key=key) == sorted(expected([r[:5] for r in rows]), key=key)


def test_one_document_is_its_own_root_and_an_empty_table_has_none(spark):
    row = (3, "s", "en", 4, "text", "", 0, "")
    (found,) = manifest.check_received_texts(spark.createDataFrame([row], DOCS)).collect()
    assert found["leaf"] == found["root"] == found["folded_root"] == leaf(*row[:5]) and found["proof_sha256"] == sha("")
    assert manifest.check_received_texts(spark.createDataFrame([], DOCS)).count() == 0
