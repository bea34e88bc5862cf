"""Licences of files: TF-IDF similarity to templates, then inheritance by directory.

Short licence notices are compared with every run of as many words in a file, by
the cosine of their TF-IDF vectors, so what stands beside a notice, or a line
break inside it, changes nothing; the best run above the threshold gives the
file's own licence.  A file without one takes that of the nearest directory above
it that holds a licence file; if no text there is known, its licence is UNKNOWN.  Document frequencies of all words are counted over
all files.  Only the templates' words go to every task: runs that hold other words
and may still reach the threshold get those words' weights by a join.

A match must also hold the words that name the licence, its version and its
variant.  Of equal scores the longer notice counts, so a full text is known by its
title and telling passages rather than by licences that it mentions.

Directories, not files, are expanded into their ancestors, so a directory with
very many files is looked up once; joining files to directories is left to
adaptive execution, which splits a frequent directory.

Defined results: a null or empty text has no licence of its own; a null path
has no directory and inherits nothing; repeated rows are judged alike; an empty
table gives an empty result.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from math import log, sqrt

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracksift.sources.storage import store

THRESHOLD = 0.6
UNKNOWN = "unknown"
LICENSE_FILE = r"(?i)(^|/)(licen[sc]e|copying)(\.[a-z]+)?$"


def _templates() -> dict[str, str]:
    """Licences by the notices, titles and telling passages of full texts, and tag lines that name them."""
    out = {
        "Licensed under the Apache License, Version 2.0": "Apache-2.0",
        "Apache License Version 2.0, January 2004": "Apache-2.0",
        "Released under the MIT License": "MIT",
        "Licensed under the MIT License": "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files": "MIT",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted": "ISC",
        "Redistribution and use in source and binary forms, with or without modification, are permitted": "BSD-2-Clause",
        "nor the names of its contributors may be used to endorse or promote products derived from this software without "
        "specific prior written permission": "BSD-3-Clause",
        "This is free and unencumbered software released into the public domain": "Unlicense",
        "CC0 1.0 Universal": "CC0-1.0",
    }
    for name, title, versions in (
        ("GPL", "GNU General Public License", ("2", "3")), ("LGPL", "GNU Lesser General Public License", ("2.1", "3")),
        ("AGPL", "GNU Affero General Public License", ("3",)),
    ):
        for v in versions:
            of = f"{name}-{v}" if "." in v else f"{name}-{v}.0"
            out |= dict.fromkeys((
                f"This work is licensed under the {title}, version {v}", f"{title} version {v}", f"version {v} of the {title}",
                f"{title} as published by the Free Software Foundation, either version {v} of the License",
                *(f"SPDX-License-Identifier: {of}{end}" for end in ("-only", "-or-later")),
            ), of)
    for title, of in (
        ("GNU General Public License Version 2, June 1991", "GPL-2.0"), ("GNU General Public License Version 3, 29 June 2007", "GPL-3.0"),
        ("GNU Lesser General Public License Version 2.1, February 1999", "LGPL-2.1"),
        ("GNU Lesser General Public License Version 3, 29 June 2007", "LGPL-3.0"),
        ("GNU Affero General Public License Version 3, 19 November 2007", "AGPL-3.0"),
        ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", "MPL-2.0"),
    ):
        out[title] = of
    for v in ("1.1", "2.0"):
        out |= dict.fromkeys((f"Mozilla Public License Version {v}", f"Mozilla Public License, v. {v}"), f"MPL-{v}")
    for v in ("1.0", "2.0"):
        out |= dict.fromkeys((f"Eclipse Public License v {v}", f"Eclipse Public License Version {v}"), f"EPL-{v}")
    for kind, title in (
        ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"),
        ("BY-NC", "Attribution-NonCommercial"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
        ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
    ):
        for v in ("3.0", "4.0"):
            out |= dict.fromkeys((f"Licensed under CC {kind} {v}", f"Creative Commons {title} {v}"), f"CC-{kind}-{v}")
    return out | {f"SPDX-License-Identifier: {of}": of for of in out.values()}


TEMPLATES = _templates()
# Words that tell licences and variants apart, besides those with digits: a match must hold the template's.
_NAMES = re.compile(r".*\d.*|apache|mit|isc|unlicense|gnu|lesser|affero|mozilla|eclipse|cc|by(-.*)?|attribution(-.*)?")
# Words that make another licence of one whose template lacks them.
_OTHERWISE = frozenset({"lesser", "library", "affero"})
_TERM = re.compile(r"[a-z0-9]+(?:[.-][a-z0-9]+)*")

_BEST = pa.struct([("score", pa.float64()), ("words", pa.int64()), ("name", pa.string())])
_UNSURE = pa.list_(pa.struct([
    ("words", pa.int64()), ("name", pa.string()), ("product", pa.float64()), ("squares", pa.float64()),
    ("others", pa.list_(pa.struct([("term", pa.string()), ("times", pa.int64())]))),
]))


def terms(line: str) -> list[str]:
    """Words and version numbers of a line in lower case."""
    return _TERM.findall(line.lower())


def weights(frequencies: dict[str, int], files: int) -> dict[str, float]:
    return {t: log((1 + files) / (1 + n)) + 1 for t, n in frequencies.items()}


class Matcher:
    """Compares runs of words with the templates; idf holds the weights of the templates' words."""

    def __init__(self, templates: dict[str, str], idf: dict[str, float], threshold: float):
        self.idf, self.threshold = idf, threshold
        self.vectors, self.lengths, self.told_by = {}, {}, defaultdict(list)
        self.licenses, self.names = templates, {}
        for name in templates:
            self.names[name] = {t for t in terms(name) if _NAMES.fullmatch(t)}
            found = {t: n * idf[t] for t, n in Counter(terms(name)).items()}
            size = sqrt(sum(w * w for w in found.values()))
            self.vectors[name] = vector = {t: w / size for t, w in found.items()}
            self.lengths[name] = len(terms(name))
            # A run that shares only the lightest terms, up to this sum, stays below the threshold.
            below = 0.0
            for term in sorted(vector, key=vector.get):
                below += vector[term] ** 2
                if below >= threshold ** 2 - 1e-9:
                    self.told_by[term].append(name)
        self.telling = re.compile("|".join(sorted(map(re.escape, self.told_by))))

    def _possible(self, words: set[str]) -> set[str]:
        """Templates that some run of these words may match."""
        return {
            name for name, vector in self.vectors.items()
            if self.names[name] <= words and sum(w * w for t, w in vector.items() if t in words) >= self.threshold ** 2 - 1e-6
        }

    def compare(self, text: str | None) -> tuple[tuple[float, int, str], list[dict]]:
        """The best score, its template's length and licence among runs of known words, and other runs that may score higher."""
        lower = (text or "").lower()
        if not self.telling.search(lower):
            return (0.0, 0, ""), []
        words, runs = _TERM.findall(lower), set()
        possible = self._possible(set(words))
        told_by = {t: [n for n in names if n in possible] for t, names in self.told_by.items()} if possible else {}
        for at, word in enumerate(words if possible else ()):
            for name in told_by.get(word, ()):
                last = max(0, len(words) - self.lengths[name])
                runs.update((name, i) for i in range(min(last, max(0, at - self.lengths[name] + 1)), min(at, last) + 1))
        top, unsure = (0.0, 0, ""), {}
        for name, begin in runs:
            found = Counter(words[begin:begin + self.lengths[name]])
            if not self.names[name] <= found.keys() or any(t in found and t not in self.vectors[name] for t in _OTHERWISE):
                continue
            vector, length, of = self.vectors[name], self.lengths[name], self.licenses[name]
            product = sum(n * self.idf[t] * vector[t] for t, n in found.items() if t in vector)
            squares = sum((n * self.idf[t]) ** 2 for t, n in found.items() if t in self.idf)
            others = sorted((t, n) for t, n in found.items() if t not in self.idf)
            most = round(product / sqrt(squares + sum(n * n for _, n in others)), 6)  # no word weighs less than 1
            if most < self.threshold:
                continue
            if others:
                unsure[length, of, product, squares, tuple(others)] = most
            else:
                top = max(top, (most, length, of))
        keys = ("words", "name", "product", "squares", "others")
        return top, [dict(zip(keys, run)) for run, most in unsure.items() if most >= top[0]]


def scan_licenses(
    files: DataFrame, path: str = "path", text: str = "text",
    templates: dict[str, str] = TEMPLATES, threshold: float = THRESHOLD,
) -> DataFrame:
    """Per file, with templates as licences by notice: path, own_license, score, license, and the directory it is inherited from, if any."""
    texts = files.select(F.col(path).alias("path"), F.col(text).alias("text"))
    vocabulary = sorted({t for notice in templates for t in terms(notice)})
    n_files = texts.count()
    in_file = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(_TERM.pattern), F.lit(0)))
    counted = store(texts.select(F.explode(in_file).alias("term")).groupBy("term").agg(F.count("*").alias("n")), "word-frequencies")
    # One row for each template term.
    idf = weights(dict.fromkeys(vocabulary, 0) | dict(counted.where(F.col("term").isin(vocabulary)).collect()), n_files)

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = Matcher(templates, idf, threshold)
        for batch in batches:
            found = [matcher.compare(t) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("file"), batch.column("path"), pa.array([{"score": s, "words": w, "name": n} for (s, w, n), _ in found], _BEST),
                 pa.array([[r | {"others": [{"term": t, "times": k} for t, k in r["others"]]} for r in runs] for _, runs in found], _UNSURE)],
                ["file", "path", "best", "unsure"],
            )

    compared = store(
        texts.withColumn("file", F.monotonically_increasing_id()).mapInArrow(
            match, "file long, path string, best struct<score: double, words: long, name: string>, unsure array<struct<"
            "words: long, name: string, product: double, squares: double, others: array<struct<term: string, times: long>>>>",
        ), "compared-files",
    )
    weight = F.log((1 + n_files) / (1 + F.col("n"))) + 1
    score = F.round(F.col("product") / F.sqrt(F.col("squares") + F.col("more")), 6).alias("score")
    weighed = (
        compared.select("file", F.posexplode("unsure").alias("run", "of")).select("file", "run", "of.*")
        .select("file", "run", "words", "name", "product", "squares", F.explode("others").alias("other"))
        .join(counted, F.col("other.term") == F.col("term"))
        .groupBy("file", "run", "words", "name", "product", "squares").agg(F.sum(F.pow(F.col("other.times") * weight, 2)).alias("more"))
        .groupBy("file").agg(F.max(F.struct(score, "words", "name")).alias("weighed"))
    )
    best = F.greatest("best", "weighed")
    own = store(
        compared.select("file", "path", "best").join(weighed, "file", "left").select("path", best.alias("best")).select(
            "path", *(F.when(F.col("best.score") >= threshold, F.col("best")[c]).alias(a) for c, a in (("name", "own_license"), ("score", "score")))
        ), "own-licenses",
    ).withColumn("directory", F.regexp_replace("path", r"(^|/)[^/]*$", ""))
    granted = store(
        own.where(F.col("path").rlike(LICENSE_FILE))
        .groupBy(F.col("directory").alias("ancestor"))
        .agg(F.coalesce(F.max(F.struct("score", "own_license"))["own_license"], F.lit(UNKNOWN)).alias("granted")), "licensed-directories",
    )
    parts = F.split("directory", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    nearest = store(
        own.select("directory").where("directory is not null").distinct()
        .select("directory", F.explode(F.array_distinct(above)).alias("ancestor")).join(granted, "ancestor")
        .groupBy("directory").agg(F.max(F.struct(F.length("ancestor").alias("depth"), "ancestor", "granted")).alias("nearest")),
        "inherited-licenses",
    )
    return own.join(nearest, "directory", "left").select(
        "path", "own_license", "score", F.coalesce("own_license", "nearest.granted").alias("license"),
        F.when(F.col("own_license").isNull(), F.col("nearest.ancestor")).alias("inherited_from"),
    )
