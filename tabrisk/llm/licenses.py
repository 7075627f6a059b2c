"""Licences of files in a tree: their own notices, or those of the nearest directory above.

Lines and paragraphs of each file are compared with known notices by the cosine of sparse
TF-IDF vectors. The document frequencies behind the weights come from all files. A file without
a notice of its own takes the licence of the nearest directory above it that holds a licence
file, found by joining paths.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabrisk.llm.components import saved

MIN_SIMILARITY = 0.6
# Source files such as license.py hold no terms for their folder.
LICENCE_FILE = (
    r"(?i)^(licen[cs]es?|copying|copyright|notice|unlicen[cs]e)([._-].*)?$"
    r"(?<!\.(py|js|ts|go|rs|cc|cs|rb|sh|c|h|pyi|jsx|tsx|mjs|cpp|hpp|php|css|xml|yml|java|json|yaml|toml|scala|swift|kt))"
)
NOTICE_FILE = r"(?i)^notice([._-].*)?$"  # names authors, and terms only at times

# Common licence notices: the short statements, and the headers that the licences recommend.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
      compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"""),
    ("MIT", "Released under the MIT License."),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
      documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
      rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"""),
    ("BSD-3-Clause", "Licensed under the 3-clause BSD License."),
    ("BSD-3-Clause", """Redistribution and use in source and binary forms, with or without modification, are permitted
      provided that the following conditions are met"""),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General
      Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any
      later version."""),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
      not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"),
    ("GPL-2.0", """This program is free software; you can redistribute it and/or modify it under the terms of the GNU General
      Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any
      later version."""),
    ("LGPL-3.0", "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("LGPL-2.1", "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999"),
    ("AGPL-3.0", "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("EPL-2.0", "Eclipse Public License - v 2.0"),
    ("BSL-1.0", "Boost Software License - Version 1.0 - August 17th, 2003"),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
      granted, provided that the above copyright notice and this permission notice appear in all copies."""),
    ("Zlib", """This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held
      liable for any damages arising from the use of this software."""),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "This work is dedicated to the public domain under CC0 1.0 Universal."),
]

_TERM = re.compile(r"[a-z]+|[0-9]+(?:\.[0-9]+)*")


def terms(text: str) -> list[str]:
    return _TERM.findall(text.lower())


class NoticeIndex:
    """TF-IDF vectors of the notices, with unit length, by term."""

    def __init__(self, notices: list[tuple[str, str]], frequency: dict[str, int], files: int, least: float):
        self.least = least
        self.rare = math.log(1 + files)
        self.idf = {t: math.log((1 + files) / (1 + n)) + 1e-3 for t, n in frequency.items()}
        self.names = [name for name, _ in notices]
        self.weights: dict[str, list[tuple[int, float]]] = {}
        self.anchors: set[str] = set()
        for k, (_, text) in enumerate(notices):
            vector = {t: n * self.idf.get(t, self.rare) for t, n in Counter(terms(text)).items()}
            length = math.sqrt(sum(w * w for w in vector.values())) or 1.0
            left = 1.0
            for t, w in sorted(vector.items(), key=lambda x: (-x[1], x[0])):
                self.weights.setdefault(t, []).append((k, w / length))
                # Without any of its heaviest terms a text cannot come close to the notice.
                if left >= least * least:
                    self.anchors.add(t)
                    left -= (w / length) ** 2

    def closest(self, text: str) -> tuple[float, str] | None:
        """The highest similarity that reaches the limit, and its licence; ties go by name."""
        counts = Counter(terms(text))
        if self.anchors.isdisjoint(counts):
            return None
        scores: dict[int, float] = {}
        square = 0.0
        for t, n in counts.items():
            weight = n * self.idf.get(t, self.rare)
            square += weight * weight
            for k, w in self.weights.get(t, ()):
                scores[k] = scores.get(k, 0.0) + weight * w
        best = min(((-s / math.sqrt(square or 1.0), self.names[k]) for k, s in scores.items()), default=(0.0, ""))
        return (min(1.0, -best[0]), best[1]) if -best[0] >= self.least else None

    def scan(self, text: str | None) -> tuple[str | None, float | None]:
        """Licence of the best line or paragraph of a text."""
        found = []
        for paragraph in re.split(r"\n\s*\n", text or ""):
            lines = paragraph.split("\n")
            for part in [paragraph, *lines] if len(lines) > 1 else lines:
                if (hit := self.closest(part)) is not None:
                    found.append(hit)
        if not found:
            return None, None
        similarity, name = min(found, key=lambda h: (-h[0], h[1]))
        return name, similarity


def term_frequencies(files: DataFrame, text: str, vocabulary: set[str]) -> tuple[dict[str, int], int]:
    """In how many files each notice term occurs, and the number of files."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: Counter[str] = Counter()
        for batch in batches:
            totals[""] += len(batch)
            for value in batch["text"]:
                totals.update(vocabulary.intersection(terms(value or "")))
        yield pd.DataFrame({"term": list(totals), "n": list(totals.values())})

    rows = files.select(F.col(text).alias("text")).mapInPandas(count, "term string, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()
    found = {r.term: r.n for r in rows}
    return found, found.pop("", 0)


def own_licences(files: DataFrame, text: str, notices: list[tuple[str, str]], least: float) -> Column:
    """Struct of licence and similarity for a text column."""
    vocabulary = {t for _, notice in notices for t in terms(notice)}
    index = NoticeIndex(notices, *term_frequencies(files, text, vocabulary), least)

    @F.pandas_udf("licence string, similarity double")
    def run(batch: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([index.scan(t) for t in batch], columns=["licence", "similarity"])

    return run(F.col(text))


def scan_licences(
    files: DataFrame,
    path: str = "path",
    text: str = "text",
    notices: list[tuple[str, str]] = NOTICES,
    least: float = MIN_SIMILARITY,
) -> DataFrame:
    """Licence of every file: path, licence, similarity, and `origin`, the file that states it.

    `origin` is the file itself or a licence file in the nearest directory above it that has
    one; of several there, the most similar counts, then the first by path. A licence file with terms
    that match no notice is an origin with a null licence, so nothing is taken from farther above. A
    `NOTICE` file counts only if it states a known licence and no other licence file is beside it.
    Files without either have nulls, and so do null paths without an own notice. Null and empty texts state nothing.
    A repeated row stays repeated. Directories are separated by `/`.
    """
    found = saved(files.select(F.col(path).alias("path"), own_licences(files, text, notices, least).alias("own")).select("path", "own.*"))
    parts = F.split("path", "/")
    folder = F.array_join(F.slice(parts, 1, F.size(parts) - 1), "/")
    name = F.element_at(parts, -1)
    notice = name.rlike(NOTICE_FILE)
    rank = F.coalesce(-F.col("similarity"), F.lit(0.0))  # unknown terms come after known ones
    stated = (
        found.where(name.rlike(LICENCE_FILE) & (F.col("licence").isNotNull() | ~notice))
        .groupBy(folder.alias("folder"))
        .agg(F.min(F.struct(notice.alias("notice"), rank.alias("rank"), "path", "licence", "similarity")).alias("best"))
    )
    # Directories are resolved first, so that only they, not all files, meet at the root.
    bare = found.where(F.col("licence").isNull() & F.col("path").isNotNull()).select(folder.alias("within")).distinct()
    names = F.split("within", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(names)), lambda n: F.array_join(F.slice(names, 1, n), "/"))
    inherited = (
        bare.select("within", F.posexplode(above).alias("depth", "folder"))
        .join(stated, "folder")
        .groupBy("within")
        .agg(F.max_by("best", "depth").alias("best"))
    )
    return (
        found.withColumn("within", folder).join(inherited, "within", "left")
        .select(
            F.col("path").alias(path),
            F.coalesce("licence", "best.licence").alias("licence"),
            F.coalesce("similarity", "best.similarity").alias("similarity"),
            F.when(F.col("licence").isNotNull(), F.col("path")).otherwise(F.col("best.path")).alias("origin"),
        )
    )
