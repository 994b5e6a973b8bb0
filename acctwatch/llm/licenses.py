"""Find licence notices in texts: MinHash bands pick templates, exact containment confirms them."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from acctwatch.llm.common import saved

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
# Chance that all one-row MinHash bands miss a window with just enough of a notice.
MISS_CHANCE = 1e-4
MAX_BANDS = 24

# The usual header of the GNU licences, and the short form of the same.
_GNU = ("redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software "
        "Foundation, either version {} of the License")
_GNU_SHORT = "licensed under the GNU {}, version {}."
_CC = "This work is licensed under a Creative Commons {} International License."

# Notices as authors put them into their works, per licence and version.
NOTICES = [
    ("AGPL-3.0", _GNU.format("Affero General Public License", 3)),
    ("AGPL-3.0", _GNU_SHORT.format("Affero General Public License", 3)),
    ("All rights reserved", "All rights reserved."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "you may not use this file except in compliance with the License. You may obtain a "
                   "copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are "
            "permitted provided that the following conditions are met"),
    ("BSD", "licensed under the BSD License."),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("CC0-1.0", "has waived all copyright and related or neighboring rights to this work"),
    ("CC-BY-4.0", _CC.format("Attribution 4.0")),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-NC-4.0", _CC.format("Attribution-NonCommercial 4.0")),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", _CC.format("Attribution-ShareAlike 4.0")),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("GPL-2.0", _GNU.format("General Public License", 2)),
    ("GPL-2.0", _GNU_SHORT.format("General Public License", 2)),
    ("GPL-3.0", _GNU.format("General Public License", 3)),
    ("GPL-3.0", _GNU_SHORT.format("General Public License", 3)),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
            "without fee is hereby granted"),
    ("LGPL-2.1", _GNU.format("Lesser General Public License", "2.1")),
    ("LGPL-2.1", _GNU_SHORT.format("Lesser General Public License", "2.1")),
    ("LGPL-3.0", _GNU.format("Lesser General Public License", 3)),
    ("LGPL-3.0", _GNU_SHORT.format("Lesser General Public License", 3)),
    ("MIT", "under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            "software and associated documentation files"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
]


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(F.regexp_replace(text, r"[^\p{L}\p{N}]+", " ")), " "),
                    lambda w: w != "")


def _shingles(words: Column, size: Column | int = SHINGLE_WORDS) -> Column:
    """Hashes of each run of ``size`` words; of the whole sequence if it is shorter."""
    size = F.lit(size) if isinstance(size, int) else size
    last = F.greatest(F.size(words) - size + 1, F.lit(1))
    return F.transform(F.sequence(F.lit(1), last),
                       lambda i: F.xxhash64(F.array_join(F.slice(words, i, size), " ")))


def _minima(hashes: Column, bands: int = MAX_BANDS) -> Column:
    """The smallest value of each band's hash function over a set of shingles."""
    def smallest(band: int) -> Column:
        return F.array_min(F.transform(hashes, lambda h: F.xxhash64(h, F.lit(band))))

    return F.array(*[smallest(band) for band in range(bands)])


def _templates(spark: SparkSession, notices: list[tuple[str, str]]) -> list:
    """The notices with their shingles; one of under five words is one shingle of its own length."""
    rows = spark.createDataFrame([(i, *n) for i, n in enumerate(notices)], "id int, license string, notice string")
    return (rows.withColumn("words", _words(F.col("notice")))
            .withColumn("run", F.least(F.size("words"), F.lit(SHINGLE_WORDS)))
            .withColumn("shingles", F.array_distinct(_shingles(F.col("words"), F.col("run"))))
            .withColumn("minima", _minima(F.col("shingles"))).collect())


def _cue_words(templates: list) -> list[str]:
    """Words without which no text can hold enough of any notice.

    Each notice adds its longest words until they touch more than a fifth of its
    shingles; a text without them lacks those shingles and falls below 0.8.
    """
    cues: set[str] = set()
    for t in templates:
        runs = [set(t.words[i:i + SHINGLE_WORDS])
                for i in range(max(len(t.words) - SHINGLE_WORDS + 1, 1))]
        for word in sorted(set(t.words), key=lambda w: (-len(w), w)):
            if sum(bool(r & cues) for r in runs) > (1 - MIN_CONTAINMENT) * len(runs):
                break
            cues.add(word)
    return sorted(cues)


def _size_classes(templates: list) -> list[list]:
    """Templates of similar length, which share one window size."""
    classes: list[list] = []
    for t in sorted(templates, key=lambda t: (t.run, len(t.shingles))):
        if classes and t.run == classes[-1][0].run and len(t.shingles) <= 1.25 * len(classes[-1][0].shingles):
            classes[-1].append(t)
        else:
            classes.append([t])
    return classes


def _windows(members: list) -> tuple[int, int, int]:
    """Width, stride and number of bands of the windows for templates of similar length.

    Each place that the longest template can take lies within one window. The
    bands follow from the lowest similarity at which the shortest must be found.
    """
    longest, shortest = len(members[-1].shingles), len(members[0].shingles)
    stride = max(longest // 4, 1)
    width = longest + stride - 1
    held = math.ceil(MIN_CONTAINMENT * shortest)
    similarity = held / (width + shortest - held)
    bands = 1 if similarity == 1 else math.ceil(math.log(MISS_CHANCE) / math.log(1 - similarity))
    return width, stride, min(bands, MAX_BANDS)


def _longs(values) -> Column:
    return F.array(*[F.lit(v).cast("long") for v in values])


def _rivals(template, templates: list) -> list[int]:
    """Notices of other licences that share most of their shingles with this one, such as other versions."""
    own = set(template.shingles)
    return [t.id for t in templates if t.license != template.license and 2 * len(own & set(t.shingles)) > len(own)]


def _notices_of_class(hashed: DataFrame, members: list) -> DataFrame:
    width, stride, bands = _windows(members)
    # A hash value tells its band, so one overlap test looks into all of them.
    banded = _longs(sorted({m for t in members for m in t.minima[:bands]}))
    # Windows are cut and tested inside the text's row: rows of their own would each carry all its hashes.
    hashes = f"hashes{members[0].run}"
    near = F.filter(F.transform(F.sequence(F.lit(1), F.size(hashes), F.lit(stride)),
                                lambda at: F.slice(hashes, at, width)),
                    lambda window: F.arrays_overlap(_minima(window, bands), banded))
    retrieved = hashed.select("doc_id", F.explode(near).alias("window"))
    held = F.array(*[
        F.struct(F.lit(t.id).alias("notice"),
                 (F.size(F.array_intersect("window", _longs(t.shingles))) / len(t.shingles))
                 .alias("containment")) for t in members])
    return retrieved.select("doc_id", F.inline(held)).where(F.col("containment") >= MIN_CONTAINMENT)


def license_notices(docs: DataFrame, notices: list[tuple[str, str]] | None = None) -> DataFrame:
    """(doc_id, license, containment): the licences that each text of ``docs`` (doc_id, text) names.

    A notice counts when at least 0.8 of its five-word shingles lie in one
    window of the text; ``containment`` is the best share found. Of notices that
    are mostly alike, as those of two versions, only the best match counts. Windows overlap
    so that every place a notice can take lies within one. Texts without a
    notice, null and empty ones give no row. Repeated rows with one doc_id count
    as one document.
    """
    templates = _templates(docs.sparkSession, notices or NOTICES)
    lowered = F.lower("text")
    cue = F.lit(False)
    for word in _cue_words(templates):
        cue = cue | lowered.contains(word)
    runs = sorted({t.run for t in templates})
    hashed = saved(docs.where(cue).select("doc_id", _words(F.col("text")).alias("words"))
                   .select("doc_id", *[_shingles(F.col("words"), run).alias(f"hashes{run}") for run in runs]))
    found = [_notices_of_class(hashed, members) for members in _size_classes(templates)]
    best = (reduce(DataFrame.unionByName, found).groupBy("doc_id", "notice").agg(F.max("containment").alias("containment"))
            .groupBy("doc_id").agg(F.map_from_entries(F.collect_list(F.struct("notice", "containment"))).alias("held")))
    named = F.array_compact(F.array(*[
        F.when(F.greatest(F.lit(0.0), F.lit(0.0), *[F.coalesce(F.col("held")[r], F.lit(0.0)) for r in _rivals(t, templates)])
               <= F.col("held")[t.id],
               F.struct(F.lit(t.license).alias("license"), F.col("held")[t.id].alias("containment")))
        for t in templates]))
    return (best.select("doc_id", F.inline(named))
            .groupBy("doc_id", "license").agg(F.max("containment").alias("containment")))
