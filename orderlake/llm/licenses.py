"""License notices inside texts, by MinHash bands over overlapping windows.

Texts and notices are cut into windows of a few word shingles. Each window has
``BANDS`` min-hashes, each a band of one row. A document window is a candidate if
one of them equals that of a notice's window. A shared shingle lies in two windows, and
goes unnoticed only if in every band it is above both neighbours: with probability
(1/3)^8, less than 0.02%, for a notice of one shingle, and far less for longer ones.
Exact shingle containment around the candidate place then decides.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.text import alphanumeric_words

WORDS_PER_SHINGLE = 5
SHINGLES = 2
BANDS = 8
MAX_NOTICE_WORDS = 50_000

# Wording of common license notices.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "MIT": "Released under the MIT License.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted "
           "provided that the following conditions are met",
    "MIT-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
                 "and associated documentation files",
}


def _shingle_hashes(words: Column) -> Column:
    """The hash of each word shingle in order; the last places hash fewer words and match nothing."""
    return F.transform(words, lambda word, i: F.xxhash64(word, *[F.get(words, i + k) for k in range(1, WORDS_PER_SHINGLE)]))


def _band(hashes: list[Column], band: int) -> Column:
    """The min-hash of a window: each band hashes the shingles anew, so their orders are independent."""
    return F.least(*[F.when(h.isNotNull(), F.xxhash64(h, F.lit(band))) for h in hashes])


def _shingle_texts(words: Column) -> Column:
    """The distinct shingles of a short word list as texts."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(words) - WORDS_PER_SHINGLE + 1, F.lit(1)))
    return F.array_distinct(F.transform(starts, lambda i: F.array_join(F.slice(words, i, WORDS_PER_SHINGLE), " ")))


def scan_licenses(docs: DataFrame, notices: Mapping[str, str] = NOTICES, min_containment: float = 0.8) -> DataFrame:
    """Which notices each text holds: ``doc_id, license, places, word_start, containment``.

    One row per document id and notice of which at least ``min_containment`` of the
    distinct five-word shingles occur together. ``places`` counts the word positions
    where a copy begins, ``word_start`` is the first of them, and ``containment`` the
    best value. Case and punctuation don't matter. Null, empty and very short texts
    give no row; rows repeating an id are reported together; other columns are ignored.
    Every notice needs five words or more, and all together at most
    ``MAX_NOTICE_WORDS`` words, as they are sent to every executor.
    """
    if sum(len(t.split()) for t in notices.values()) > MAX_NOTICE_WORDS:
        raise ValueError(f"notices may have {MAX_NOTICE_WORDS} words together; scan with several smaller sets")
    spark = docs.sparkSession
    listed = spark.createDataFrame(list(notices.items()), "license string, text string") \
        .select("license", F.transform(alphanumeric_words(F.col("text")), F.lower).alias("words"))
    if short := [r.license for r in listed.where(F.size("words") < WORDS_PER_SHINGLE).collect()]:
        raise ValueError(f"notices of fewer than {WORDS_PER_SHINGLE} words: {short}")
    window = [F.get("hashes", F.col("offset")), F.get("hashes", F.col("offset") + 1)]
    last = F.greatest(F.size("words") - WORDS_PER_SHINGLE - 1, F.lit(0))
    index = listed.select("license", "words", F.slice(_shingle_hashes(F.col("words")), 1, F.size("words") - WORDS_PER_SHINGLE + 1).alias("hashes"),
                          F.explode(F.sequence(F.lit(0), last)).alias("offset")) \
        .select("license", F.col("words").alias("notice"), "offset", F.posexplode(F.array(*[_band(window, k) for k in range(BANDS)])).alias("band", "value"))
    values = {}
    for r in index.select("band", "value").distinct().collect():
        values.setdefault(r.band, []).append(r.value)

    words = docs.select("doc_id", alphanumeric_words(F.lower("text")).alias("words"))
    hashed = words.select("doc_id", "words", _shingle_hashes(F.col("words")).alias("hashes"))

    def known(first: Column, second: Column) -> Column:
        return reduce(Column.__or__, [_band([first, second], k).isin(found) for k, found in sorted(values.items())])

    starts = F.array_compact(F.transform("hashes", lambda h, i: F.when(known(h, F.get("hashes", i + 1)), i)))
    places = hashed.select("doc_id", "words", "hashes", F.explode_outer(starts).alias("start")).where("start IS NOT NULL")
    window = [F.get("hashes", F.col("start")), F.get("hashes", F.col("start") + 1)]
    candidates = places.select("doc_id", "words", "start", F.posexplode(F.array(*[_band(window, k) for k in range(BANDS)])).alias("band", "value")) \
        .join(F.broadcast(index), ["band", "value"]) \
        .select("doc_id", "words", "license", "notice", (F.col("start") - F.col("offset")).alias("begin"))

    # The notice may begin anywhere within a window's length of the aligned place.
    begin = F.greatest(F.col("begin") - SHINGLES, F.lit(0))
    region = F.slice("words", begin + 1, F.size("notice") + 2 * SHINGLES)
    wanted = _shingle_texts(F.col("notice"))
    common = F.array_intersect(_shingle_texts(F.col("region")), wanted)
    first = F.array_min(F.transform(common, lambda s: F.array_position(_all_shingles(F.col("region")), s)))
    return (
        candidates.select("doc_id", "license", "notice", begin.alias("begin"), region.alias("region"))
        .select("doc_id", "license", (F.size(common) / F.size(wanted)).alias("containment"),
                (F.col("begin") + first - 1).alias("word_start"))
        .where(F.col("containment") >= min_containment)
        .groupBy("doc_id", "license")
        .agg(F.count_distinct("word_start").alias("places"), F.min("word_start").alias("word_start"),
             F.max("containment").alias("containment"))
    )


def _all_shingles(words: Column) -> Column:
    starts = F.sequence(F.lit(1), F.greatest(F.size(words) - WORDS_PER_SHINGLE + 1, F.lit(1)))
    return F.transform(starts, lambda i: F.array_join(F.slice(words, i, WORDS_PER_SHINGLE), " "))
