"""Finding license notices in texts by MinHash over overlapping windows.

Texts and notices are sequences of five-word shingles. Every window of
``WINDOW`` shingles keeps its smallest hash under each of ``BANDS`` hash
functions, and a text retrieves the notices it shares such a value with. Where
a text repeats a window of a notice, all its values agree, so an unchanged
notice is always retrieved, and an edited one as long as one window is intact.
Notices shorter than a window are retrieved by their single shingles. The share
of a notice's shingles that the text contains then decides; what tells a notice
from a similar one of another license must be there in full. Lines with an SPDX
identifier are read as they are. All of it runs as built-in column functions and
joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
WINDOW = 4
BANDS = 2
CONTAINED = 0.75

_GNU = "you can redistribute it and/or modify it under the terms of the {} as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version"
_GRANTS = ["Licensed under the", "Released under the", "Distributed under the", "Available under the", "Published under the", "Provided under the", "terms of the"]

# The usual notices, and the titles and openings of the license texts, by SPDX identifier. "BSD" is the part that all of them share.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "under the Apache License 2.0"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("BSD-2-Clause", "provided with the distribution. THIS SOFTWARE IS PROVIDED"),
    ("BSD-2-Clause", "under the BSD 2-Clause License"),
    ("BSD-3-Clause", "may be used to endorse or promote products derived from this software without specific prior written permission"),
    ("BSD-3-Clause", "under the BSD 3-Clause License"),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0"),
    ("BSL-1.0", "Boost Software License - Version 1.0 - August 17th, 2003"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-NC-4.0", "under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-SA-4.0", "under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("CC0-1.0", "Creative Commons Legal Code CC0 1.0 Universal"),
    ("EPL-2.0", "under the terms of the Eclipse Public License 2.0"),
    ("EPL-2.0", "Eclipse Public License - v 2.0"),
    ("AGPL-3.0-only", "GNU AFFERO GENERAL PUBLIC LICENSE Version 3"),
    ("AGPL-3.0-or-later", _GNU.format("GNU Affero General Public License", "3")),
    ("GPL-2.0-only", "GNU General Public License, version 2"),
    ("GPL-2.0-or-later", _GNU.format("GNU General Public License", "2")),
    ("GPL-3.0-only", "GNU General Public License, version 3"),
    ("GPL-3.0-or-later", _GNU.format("GNU General Public License", "3")),
    ("LGPL-2.1-only", "GNU Lesser General Public License, version 2.1"),
    ("LGPL-2.1-or-later", _GNU.format("GNU Lesser General Public License", "2.1")),
    ("LGPL-3.0-only", "GNU Lesser General Public License, version 3"),
    ("LGPL-3.0-or-later", _GNU.format("GNU Lesser General Public License", "3")),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice"),
    *(("ISC", f"{grant} ISC License") for grant in _GRANTS),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    *(("MIT", f"{grant} MIT License") for grant in _GRANTS),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("Zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable"),
]
_ID = r"\(*[A-Za-z0-9.+-]*[A-Za-z0-9+]"
SPDX_LINE = rf"SPDX-License-Identifier:\s*({_ID}(?:\)*\s+(?:AND|OR|WITH)\s+{_ID})*)"


def _once(value: Column, use) -> Column:
    """``use(value)``, with ``value`` computed once however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def shingle_hashes(text: Column) -> Column:
    """Hashes of the five-word shingles of ``text`` in order; case, and punctuation and comment signs around words, don't matter."""
    words = F.split(F.trim(F.regexp_replace(F.lower(text), r"[.,;:()\"*#/]*\s[\s.,;:()\"*#/]*|[.,;:()\"*#/]+$", " ")), " ")

    def hashes(words: Column) -> Column:
        places = F.sequence(F.lit(0), F.size(words) - SHINGLE_WORDS)
        found = F.transform(places, lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(SHINGLE_WORDS))))
        return F.when(F.size(words) >= SHINGLE_WORDS, found).otherwise(F.array().cast("array<bigint>"))

    return _once(words, hashes)


def band_values(shingles: Column) -> Column:
    """The smallest hashes of all windows of ``shingles`` under each hash function."""

    def least(band: int):
        flip = F.lit(0x5DEECE66D1234567 * band)
        return lambda i: F.least(*(F.get(shingles, i + k).bitwiseXOR(flip) for k in range(WINDOW)))

    places = F.sequence(F.lit(0), F.size(shingles) - WINDOW)
    found = F.concat(*(F.transform(places, least(band)) for band in range(BANDS)))
    return F.when(F.size(shingles) >= WINDOW, found).otherwise(F.array().cast("array<bigint>"))


def telling(notices: list[tuple[str, list[int]]], contained: float) -> list[list[int]]:
    """For each notice (license, shingles), those of its shingles that a similar notice of another license lacks."""
    sets = [(name, set(shingles)) for name, shingles in notices]
    return [
        sorted(set().union(*(own - other for name, other in sets if name != license and len(own & other) >= contained * len(own))))
        for license, own in sets
    ]


def identifiers(docs: DataFrame) -> DataFrame:
    """(doc_id, license, containment) for the licenses that SPDX lines name; exceptions are left out."""
    found = F.flatten(F.transform(F.regexp_extract_all("text", F.lit(SPDX_LINE), F.lit(1)), lambda line: F.split(line, r"\s+(?:AND|OR)\s+")))
    names = docs.where(F.col("text").contains("SPDX-License-Identifier:")).select("doc_id", F.explode(found).alias("name"))
    return names.select("doc_id", F.regexp_replace("name", r"\s+WITH\s.*|[()]", "").alias("license"), F.lit(1.0).cast("double").alias("containment"))


def find_licenses(docs: DataFrame, notices: list[tuple[str, str]] = NOTICES, contained: float = CONTAINED) -> DataFrame:
    """Every license notice of which a text contains at least ``contained`` of the shingles.

    Returns doc_id, license and the largest containment of its notices. Texts
    without a notice, of under five words, and null texts give no row.
    """
    spark: SparkSession = docs.sparkSession
    hashed = spark.createDataFrame(notices, "license string, text string").select("license", shingle_hashes(F.col("text")).alias("notice"))
    values = F.when(F.size("notice") < WINDOW, F.col("notice")).otherwise(band_values(F.col("notice")))
    rows = [tuple(r) for r in hashed.select("license", "notice", values).collect()]  # as many as the caller's list
    own = telling([row[:2] for row in rows], contained)
    wanted = F.array(*(F.lit(v) for v in sorted({v for _, _, values in rows for v in values})))
    table = spark.createDataFrame([(*row, t) for row, t in zip(rows, own)], "license string, notice array<bigint>, values array<bigint>, own array<bigint>")

    def retrieve(shingles: Column) -> Column:
        met = F.array_intersect(F.concat(shingles, band_values(shingles)), wanted)
        return F.struct(met.alias("met"), F.array_distinct(shingles).alias("shingles"))

    text = F.coalesce("text", F.lit(""))
    found = docs.select("doc_id", F.inline(F.transform(F.array(shingle_hashes(text)), retrieve)))
    values = table.withColumn("value", F.explode("values"))
    pairs = found.withColumn("value", F.explode("met")).join(F.broadcast(values), "value")
    share = F.size(F.array_intersect("notice", "shingles")) / F.size(F.array_distinct("notice"))
    told = F.size(F.array_except("own", "shingles")) == 0
    matches = pairs.where(told).select("doc_id", "license", share.alias("containment")).where(F.col("containment") >= contained)
    return matches.unionByName(identifiers(docs)).groupBy("doc_id", "license").agg(F.max("containment").alias("containment"))
