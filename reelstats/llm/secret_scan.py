"""Finding credentials in texts, also those that only their neighbourhood gives away.

Assigned passwords, access key ids and long hexadecimal strings are reported
wherever they stand. A random-looking string alone is weak evidence, and so is
a user name or an address of a service. These parts are linked by an interval
join: a weak candidate is reported when a complementary part, weak or not, lies
within the same scope of the text. All of it runs as built-in column functions and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters between two parts of one credential.
SCOPE = 300

# A look at the next character spares most places the list of words.
ASSIGNED = r"""(?=[pstaPSTA])(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
LEAST_VALUE = 6
ACCESS = "AKIA[A-Z0-9]{16,}"
HEX = "[0-9a-f]{24,}"
# Parts of a credential that mean little alone: (kind, whether it is the secret part, pattern).
PARTS = [
    ("key", True, r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z0-9+/_=-]{20})(?=[a-z0-9+/_=-]*[A-Z])(?=[A-Z0-9+/_=-]*[a-z])(?=[A-Za-z+/_=-]*[0-9])[A-Za-z0-9+/_=-]{20,}"),
    ("login", False, r"""(?=[ckaulCKAUL])(?i:client_?id|key_?id|account|username|user|login)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@._-]{3,}"""),
    ("endpoint", False, r"(?<![a-z0-9+.-])[a-z][a-z0-9+.-]{1,15}://[^\s\"'<>]+"),
]
# Text that every match of a kind contains; finding it is cheaper than any pattern.
CONTAINED = {"access": "AKIA", "endpoint": "://"}
PORTION = 256
KINDS = ["assign", "access", "hex", *(kind for kind, _, _ in PARTS)]

_SPAN = "struct<start:bigint,rank:int,end:bigint>"


def spans(text: Column, pattern: str, kind: str, value_length: int = 0) -> Column:
    """All matches of ``pattern`` as (start, rank of the kind, end) in code points.

    The text is split at the matches, and the lengths of pieces and matches
    add up to positions. With ``value_length``, matches whose first group is
    shorter are dropped.
    """
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    sizes = F.transform(whole, F.char_length)
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(1)) if value_length else whole
    gaps = F.transform(F.split(text, pattern, -1), F.char_length)
    steps = F.arrays_zip(gaps.alias("gap"), sizes.alias("size"), F.transform(values, F.char_length).alias("value"))
    nothing = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(f"array<{_SPAN}>").alias("found"))

    def add(state: Column, step: Column) -> Column:
        start = state["at"] + step["gap"]
        end = start + F.coalesce(step["size"], F.lit(0))
        span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("rank"), end.alias("end"))
        fits = step["size"].isNotNull() & (step["value"] >= value_length)
        return F.struct(end.alias("at"), F.when(fits, F.concat(state["found"], F.array(span))).otherwise(state["found"]).alias("found"))

    def add_some(state: Column, some: Column) -> Column:
        done = F.aggregate(some, F.struct(state["at"].alias("at"), nothing["found"].alias("found")), add)
        return F.struct(done["at"].alias("at"), F.concat(state["found"], F.array(done["found"])).alias("found"))

    def located(steps: Column) -> Column:
        # Each addition copies the list, so long ones are put together from short ones.
        last = (F.size(steps) / PORTION).cast("int")
        portions = F.transform(F.sequence(F.lit(0), last), lambda k: F.slice(steps, k * PORTION + 1, F.lit(PORTION)))
        start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(f"array<array<{_SPAN}>>").alias("found"))
        return F.flatten(F.aggregate(portions, start, add_some)["found"])

    present = text.rlike(pattern)
    if kind in CONTAINED:
        present = text.contains(CONTAINED[kind]) & present
    return F.when(present, F.transform(F.array(steps), located)[0]).otherwise(nothing["found"])


def written(found: Column) -> Column:
    """Spans as ``kind:start:end``, by start, then kind, comma-joined."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(F.array_sort(found), lambda s: F.concat_ws(":", F.element_at(kinds, s["rank"] + 1), s["start"], s["end"])), ",")


def linked_parts(parts: DataFrame, scope: int = SCOPE) -> DataFrame:
    """The weak parts with a complementary part within ``scope`` characters, collected by text.

    ``parts`` has text_key, span and secret (whether it is the secret part).
    The text is divided into tiles as long as a scope. A part meets the outermost
    ends of the other side's parts in its own and both neighbouring tiles, so the
    join grows with the number of parts, not of pairs.
    """
    tile = F.floor(F.col("span.start") / scope)
    ends = parts.groupBy("text_key", F.col("secret").alias("other"), tile.alias("tile")).agg(
        F.min("span.start").alias("low"), F.max("span.start").alias("high")
    )
    near = parts.withColumn("tile", F.explode(F.sequence(tile - 1, tile + 1))).join(ends, ["text_key", "tile"])
    start = F.col("span.start")
    together = (F.col("secret") != F.col("other")) & (
        F.col("low").between(start - scope, start + scope) | F.col("high").between(start - scope, start + scope)
    )
    return near.where(together).groupBy("text_key").agg(F.collect_set("span").alias("linked"))


def scan_secrets(docs: DataFrame, scope: int = SCOPE) -> DataFrame:
    """Credentials in every whole text of ``docs`` (doc_id, text).

    Counts and ``base_sha256`` cover assignments, access key ids and
    hexadecimal strings; ``spans`` also lists linked weak parts that do not lie
    in one of those. Null texts are empty and hold none; repeated rows are
    searched one by one; an empty table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))

    def as_parts(found: Column, secret: bool) -> Column:
        return F.transform(found, lambda s: F.struct(s.alias("span"), F.lit(secret).alias("secret")))

    weak = [as_parts(spans(text, pattern, kind), secret) for kind, secret, pattern in PARTS]
    found = docs.select(
        "doc_id",
        F.xxhash64(text).alias("text_key"),
        spans(text, ASSIGNED, "assign", LEAST_VALUE).alias("assign"),
        spans(text, ACCESS, "access").alias("access"),
        spans(text, HEX, "hex").alias("hex"),
        F.concat(*weak).alias("weak"),
    )
    base = F.concat("assign", "access", "hex")
    # The plain explode would first filter by the list's size, and so search every text twice.
    strong = [as_parts(F.col(kind), secret) for kind, secret in (("access", False), ("assign", True), ("hex", True))]
    parts = found.select("text_key", F.explode_outer(F.concat("weak", *strong)).alias("part"))
    parts = parts.where("part IS NOT NULL").select("text_key", "part.*").distinct()
    joined = found.join(linked_parts(parts, scope), "text_key", "left")
    outside = F.filter(
        F.coalesce("linked", F.array().cast(f"array<{_SPAN}>")),
        lambda s: ~F.exists(base, lambda b: (b["start"] <= s["start"]) & (s["end"] <= b["end"])),
    )
    return joined.select(
        "doc_id",
        *(F.size(kind).cast("long").alias(f"n_{kind}") for kind in ("assign", "access", "hex")),
        F.sha2(written(base), 256).alias("base_sha256"),
        written(F.concat(base, outside)).alias("spans"),
    )
