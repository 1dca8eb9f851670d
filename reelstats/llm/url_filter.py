"""Judging page addresses by rules and, where none fits, by two character models.

One model is trained on addresses with an unwanted term in their host, the
other on all others. Both predict each character from up to ``ORDER``
characters before it, backing off smoothly to shorter contexts. An address is
blocked when the unwanted model explains it better, per character, than a bound
calibrated on the accepted ones, so spellings that no list names are found too.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats.llm.byte_hashes import mix
from reelstats.llm.text_batches import as_bytes, map_texts

# (verdict, host and path): for the host with all its subdomains, and paths that begin so. The longest wins.
RULES = [
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
]
UNWANTED_TERMS = ["adult", "bets", "casino", "escort", "gambling", "jackpot", "pills", "poker", "porn", "spam", "viagra", "xxx"]

ORDER = 4
SMOOTHING = 2.0
# This share of the accepted addresses may score beyond the bound.
FALSE_ALARMS = 0.001


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The lower-case host and the path of an address; both empty without ``://`` or for null."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, url.substr(at + 3, F.char_length(url))).otherwise(F.lit(""))
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str]] = RULES) -> Column:
    """The longest rule that fits, as a struct (rule, verdict) of nulls where none does."""
    found = F.struct(F.lit(None).cast("string").alias("rule"), F.lit(None).cast("string").alias("verdict"))
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        own_host, slash, own_path = rule.partition("/")
        fits = ((host == own_host) | host.endswith(f".{own_host}")) & path.startswith(slash + own_path)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _keys(addresses: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of every character with its context and of the context alone, by order, and the characters' addresses."""
    sizes = np.array([len(a) + 1 for a in addresses], np.int64)
    pad = b"\x02" * ORDER
    chars = np.frombuffer(b"".join(pad + a + b"\x03" for a in addresses), np.uint8).astype(np.uint64)
    owner = np.repeat(np.arange(len(addresses)), sizes)
    at = np.arange(sizes.sum()) + ORDER * (owner + 1)
    context = np.full(len(at), 0x9E3779B97F4A7C15, np.uint64)
    pairs, contexts = [], []

    def key(h: np.ndarray, kind: int) -> np.ndarray:
        """The last four bits tell the orders, and pairs from contexts."""
        return (mix(h * np.uint64(0xBF58476D1CE4E5B9)) & ~np.uint64(15) | np.uint64(kind)).view(np.int64)

    for order in range(ORDER + 1):
        if order:
            context = mix((context ^ chars[at - order]) * np.uint64(0x9E3779B97F4A7C15))
        contexts.append(key(context, 2 * order))
        pairs.append(key(context ^ (chars[at] + np.uint64(256)), 2 * order + 1))
    return np.array(pairs), np.array(contexts), owner


def count_contexts(addresses: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Exact character counts over all ``addresses`` (unwanted boolean, address string).

    Returns the sorted hashes of all contexts and pairs, and their counts by
    model (0 accepted, 1 unwanted). Tasks count their own rows and Spark adds
    the counts up. The result grows with the distinct sequences of up to
    ``ORDER`` + 1 characters, not with the addresses.
    """

    def count(part: pa.RecordBatch) -> dict:
        unwanted = np.array(part.column(0).to_pylist(), bool)
        pairs, contexts, owner = _keys(as_bytes(part.column(1)))
        keys, counts = zip(*(np.unique(np.concatenate([pairs[:, own], contexts[:, own]]), return_counts=True) for own in (~unwanted[owner], unwanted[owner])))
        nothing = [np.zeros(len(k), np.int64) for k in keys]
        return {
            "key": np.concatenate(keys),
            "accepted": np.concatenate([counts[0], nothing[1]]),
            "unwanted": np.concatenate([nothing[0], counts[1]]),
        }

    found = map_texts(addresses, count, "key long, accepted long, unwanted long")
    sums = found.groupBy("key").agg(F.sum("accepted").alias("accepted"), F.sum("unwanted").alias("unwanted")).toArrow()
    keys = sums["key"].to_numpy()
    order = np.argsort(keys)
    # The last entry is larger than any hash, so that every search ends at an entry.
    counts = np.array([np.append(sums[c].to_numpy()[order], 0) for c in ("accepted", "unwanted")], np.float64)
    return np.append(keys[order], np.iinfo(np.int64).max), counts


def preference(addresses: list[bytes], model: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Log-likelihood of each address under the unwanted model less that under the other, per character."""
    known, counts = model
    pairs, contexts, owner = _keys(addresses)

    def count(keys: np.ndarray) -> np.ndarray:
        place = np.searchsorted(known, keys)
        return np.where(known[place] == keys, counts[:, place], 0)

    chance = np.full((2, len(owner)), 1 / 256)
    for pair, context in zip(pairs, contexts):
        chance = (count(pair) + SMOOTHING * chance) / (count(context) + SMOOTHING)
    accepted, unwanted = np.log(chance)
    return np.bincount(owner, unwanted - accepted, len(addresses)) / np.maximum(np.bincount(owner, minlength=len(addresses)), 1)


def filter_urls(
    pages: DataFrame,
    rules: list[tuple[str, str]] = RULES,
    unwanted_terms: list[str] = UNWANTED_TERMS,
    false_alarms: float = FALSE_ALARMS,
) -> DataFrame:
    """Allow or block every row of ``pages`` (page_id, url) by its address.

    Returns page_id, host, path, the rule that decided (null where none fits),
    the verdict and the models' score. Null addresses and those without a
    host have an empty host and path, fit no rule, and are allowed.
    """
    url = F.col("url")
    host, path = host_and_path(url)
    parsed = pages.select("page_id", host.alias("host"), path.alias("path"))
    term = F.lit(False)
    for word in unwanted_terms:
        term = term | F.col("host").contains(word)
    address = F.concat("host", "path")
    contexts = count_contexts(parsed.select(term.alias("unwanted"), address.alias("address")).where("address <> ''"))
    model = pages.sparkSession.sparkContext.broadcast(contexts)

    def judge(part: pa.RecordBatch) -> pa.RecordBatch:
        rows = part.column(0)
        columns = {f.name: rows.field(k) for k, f in enumerate(rows.type)}
        columns["score"] = pa.array(preference(as_bytes(part.column(1)), model.value))
        return pa.RecordBatch.from_pydict(columns)

    rows = parsed.select(F.struct("page_id", "host", "path", term.alias("unwanted")).alias("row"), address.alias("address"))
    kind = pages.schema["page_id"].dataType.simpleString()
    scored = map_texts(rows, judge, f"page_id {kind}, host string, path string, unwanted boolean, score double")
    # Both models lean to what they were trained on, so 0 is the least bound.
    accepted = scored.where(~F.col("unwanted") & (F.col("host") != ""))
    bound = accepted.agg(F.percentile_approx("score", 1 - false_alarms, 10_000)).first()[0]
    blocked = (F.col("score") > max(0.0, bound or 0.0)) & (F.col("host") != "")
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    return scored.withColumn("found", rule).select(
        "page_id",
        "host",
        "path",
        F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", F.when(blocked, "block").otherwise("allow")).alias("verdict"),
        "score",
    )
