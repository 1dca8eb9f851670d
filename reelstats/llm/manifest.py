"""A Merkle manifest of a table of documents: per-document proofs under one root.

Every document is a leaf. The leaves of a source, in the order of doc_id, are
hashed three at a time until one node, the subroot, is left; the subroots of
all sources are hashed likewise into the root. A document's proof holds the
hashes beside its path, so the root can be recomputed from the document alone.

The tree is built by grouping, not by joining leaves with nodes. A leaf's rank
within its source is written in digits of base three. Within blocks of
``3 ** DIGITS`` leaves, the last digit is grouped away first, then the next,
and each step nests the child nodes in their parent. Once a block is a single
row, one expression walks down the nested nodes and emits every leaf with the
hashes beside its path. The blocks' own hashes are the leaves of the next,
much smaller layer; only whole blocks meet what is above them.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats.operators.ranking import with_ranks
from reelstats.session import bounded_broadcast, materialize

FAN_OUT = 3
# Levels in one block: 729 leaves, or about 200 kB, are the most that one row holds.
DIGITS = 6
PATH = "array<struct<left:string,right:string>>"


def sha256_of(values: list[Column]) -> Column:
    """SHA-256 of values that are told apart by their lengths in bytes; a null is a dash."""

    def framed(value: Column) -> Column:
        value = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(framed, values)), 256)


def height(size: Column) -> Column:
    """How many times ``size`` nodes are grouped by three until one is left."""
    levels = [FAN_OUT**k for k in range(40)]
    return reduce(lambda found, k: found + (size > levels[k]).cast("int"), range(len(levels)), F.lit(0))


def blocks_of(nodes: DataFrame, group: str) -> DataFrame:
    """One row per block of ``nodes`` (group, rank, levels, hash, ...): group, rank, levels, hash, the nested ``node``
    and ``hashed``, the levels of this block that hash.

    ``levels`` says how many levels are left to the top; above it, a node is passed on as it is.
    """
    keys = [group, "block", "levels"]
    inner = [F.pmod(F.floor(F.col("rank") / FAN_OUT**k), F.lit(FAN_OUT)).cast("int").alias(f"digit_{k}") for k in range(DIGITS)]
    leaf = F.struct(*[c for c in nodes.columns if c not in (group, "rank", "levels")])
    rows = nodes.select(group, F.floor(F.col("rank") / FAN_OUT**DIGITS).alias("block"), "levels", *inner, leaf.alias("node"))
    rows = rows.repartition(group, "block")
    for k in range(DIGITS):
        upper = [f"digit_{j}" for j in range(k + 1, DIGITS)]
        rows = rows.groupBy(*keys, *upper).agg(F.array_sort(F.collect_list(F.struct(f"digit_{k}", "node"))).alias("children"))
        children = F.transform("children", lambda child: child["node"])
        joined = F.sha2(F.array_join(F.transform(children, lambda child: child["hash"]), ""), 256)
        hashed = F.when(F.col("levels") > k, joined).otherwise(children[0]["hash"])
        rows = rows.select(*keys, *upper, F.struct(hashed.alias("hash"), children.alias("children")).alias("node"))
    left = F.greatest(F.col("levels") - DIGITS, F.lit(0)).alias("levels")
    return rows.select(group, F.col("block").alias("rank"), left, "node.hash", "node", F.col("levels").alias("hashed"))


def beside(children: Column, at: Column) -> Column:
    """The hashes to the left and to the right of one of the ``children``."""
    hashes = F.transform(children, lambda child: child["hash"])
    left = F.array_join(F.slice(hashes, F.lit(1), at), "")
    right = F.array_join(F.slice(hashes, at + 2, F.lit(FAN_OUT)), "")
    return F.struct(left.alias("left"), right.alias("right"))


def leaves_with_paths(emit: Callable[[Column, Column], Column]) -> Column:
    """An array of ``emit(leaf, path)`` for all leaves of a block; paths lead from the leaf to the top, which ``above`` tells."""

    def walk(node: Column, path: Column, depth: int) -> Column:
        if not depth:
            return F.array(emit(node, path))

        def down(child: Column, at: Column) -> Column:
            step = F.when(F.col("hashed") >= depth, F.array(beside(node["children"], at))).otherwise(F.array().cast(PATH))
            return walk(child, F.concat(step, path), depth - 1)

        return F.flatten(F.transform(node["children"], down))

    return walk(F.col("node"), F.col("above"), DIGITS)


def tree(nodes: DataFrame, group: str) -> DataFrame:
    """The tree over ``nodes`` (group, rank, size, hash, ...) of each group.

    Returns the nodes' columns but rank and size, with ``top`` (the hash that
    is left of the group) and ``path`` (from the node upwards, the hashes to
    its left and right at each level).
    """
    layer = nodes.withColumn("levels", height(F.col("size"))).drop("size")
    own = [c for c in layer.columns if c not in (group, "rank", "levels")]
    layers = []
    while not layers or layers[-1].where("levels > 0").take(1):
        layers.append(materialize(blocks_of(layer, group), "manifest-blocks"))
        layer = layers[-1].select(group, "rank", "levels", "hash")
    above = layer.select(F.col(group).alias("_group"), F.col("rank").alias("_rank"), F.col("hash").alias("top"), F.array().cast(PATH).alias("above"))
    for depth, blocks in reversed(list(enumerate(layers))):
        # One row per 729 nodes meets what is above it; the nodes themselves never take part in a join.
        met = blocks.join(above, blocks[group].eqNullSafe(above["_group"]) & (blocks["rank"] == above["_rank"]))
        if not depth:
            found = leaves_with_paths(lambda leaf, path: F.struct(*[leaf[c].alias(c) for c in own], path.alias("path")))
            return met.select(group, "top", F.explode(found).alias("found")).select(group, "top", "found.*")
        paths = met.select(group, "rank", "top", F.posexplode(leaves_with_paths(lambda _, path: path)).alias("at", "above"))
        rank = F.col("rank") * FAN_OUT**DIGITS + F.col("at")
        above = paths.select(F.col(group).alias("_group"), rank.alias("_rank"), "top", "above")


def folded(start: Column, path: Column) -> Column:
    """The hash that ``start`` leads to along ``path``."""
    return F.aggregate(path, start, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def build_manifest(docs: DataFrame, received: Column | None = None) -> DataFrame:
    """The manifest of ``docs`` (doc_id, source, lang, n_chars, text), checked against received texts.

    One row per document: doc_id, leaf, subroot, root, proof (an array with the
    hashes to the left and right of the path at each level), folded_root (what
    the received text leads to with this proof) and verified. ``received`` is a
    column over ``docs`` with the texts to check; by default the texts themselves.

    Nulls are values of their own. A null source is a source and comes first.
    Rows that repeat a doc_id are ordered by their leaf; equal rows are leaves
    each. An empty table gives no rows. Other columns of ``docs`` don't matter.
    """
    received = F.col("text") if received is None else received
    others = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    leaves = docs.select(
        "doc_id", "source", sha256_of([*others, F.col("text")]).alias("hash"), sha256_of([*others, received]).alias("received")
    )
    leaves = materialize(leaves, "leaf-hashes")  # so that each text is read once
    sources = tree(with_ranks(leaves, ["doc_id", "hash"], within=["source"]), "source")
    sources = materialize(sources, "manifest-leaves")
    subroots = sources.groupBy("source").agg(F.first("top").alias("hash")).withColumn("table", F.lit(0))
    whole = tree(with_ranks(materialize(subroots, "subroots"), ["source"], within=["table"]), "table")
    upper, _ = bounded_broadcast(
        materialize(whole.select(F.col("source").alias("_source"), F.col("top").alias("root"), F.col("path").alias("upper")), "manifest-sources")
    )
    found = sources.join(upper, sources["source"].eqNullSafe(upper["_source"])).withColumn("proof", F.concat("path", "upper"))
    return found.select(
        "doc_id",
        F.col("hash").alias("leaf"),
        F.col("top").alias("subroot"),
        "root",
        "proof",
        folded(F.col("received"), F.col("proof")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def check_received_texts(docs: DataFrame) -> DataFrame:
    """Check the proofs of ``docs`` on texts of which every other one, chosen by a checksum of doc_id, lost its line breaks.

    One row per document: doc_id, leaf, subroot, root, proof_sha256 (of the
    proof's hashes from left to right, level by level), folded_root and verified.
    """
    damaged = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    received = F.when(damaged, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    beside_path = F.array_join(F.transform("proof", lambda step: F.concat(step["left"], step["right"])), "")
    return build_manifest(docs, received).select(
        "doc_id", "leaf", "subroot", "root", F.sha2(beside_path, 256).alias("proof_sha256"), "folded_root", "verified"
    )
