"""The corpus pipeline and each of its stages on small made-up documents and odd rows."""

import random

import pytest

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars int, `a.b` string, kept boolean, id long"


def prose(rng, n):
    return " ".join(f"w{rng.randrange(5000)}" for _ in range(n)) + "."


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A folder of tables: 200 good texts, shouting junk, copies, benchmark passages, made-up personal data and odd rows."""
    rng = random.Random(6)
    root = str(tmp_path_factory.mktemp("corpus"))
    good = [prose(rng, 80) for _ in range(200)]
    junk = [" ".join(["BUY!!", "$$$"] * rng.randrange(20, 60)) + str(i) for i in range(60)]
    items = [prose(rng, 30) for _ in range(5)]
    texts = {i: t for i, t in enumerate(good)} | {1000 + i: t for i, t in enumerate(junk)}
    texts |= {2000: good[3], 2001: good[3], 3000: f"{prose(rng, 60)} {items[2]} {prose(rng, 60)}"}
    texts |= {4000: f"{prose(rng, 60)} write to jane@example.org now", 5000: None, 5001: "", 5002: prose(rng, 9000)}
    rows = [(i, t, None, "s", 1, "x", True, 7) for i, t in texts.items()]
    rows.append(rows[10])
    labels = [(i, int(i < 1000), 0) for i in texts if i < 2000]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame(enumerate(items), "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


def test_each_stage_takes_effect_and_keeps_the_columns(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, ids = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder)
        if name != "packing":
            assert docs.columns == columns
        ids[name] = {r["doc_id"] for r in docs.select("doc_id").collect()}
        if name == "personal_data":
            (text,) = [r["text"] for r in docs.where("doc_id = 4000").collect()]
            assert "jane@" not in text
    good = set(range(200))
    assert good <= ids["quality"] and not any(1000 <= i < 2000 for i in ids["quality"])
    assert good <= ids["near_duplicates"] and not {2000, 2001} & ids["near_duplicates"]
    assert ids["near_duplicates"] - ids["benchmark"] == {3000}
    assert ids["packing"] == ids["personal_data"] == ids["benchmark"]


def test_an_empty_table_runs_through(spark, folder, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
