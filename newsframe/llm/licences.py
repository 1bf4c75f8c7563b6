"""Licence texts and notices in texts, found by similarity to templates.

A text is lower-cased and reduced to its runs of letters and digits.  Windows of
each template's length, across line breaks, are compared with the template by the
Dice coefficient of their sets of word bigrams.  A text is compared only with
templates of which it holds enough bigrams to reach the wanted coefficient, and that
is counted only if it holds one of the few that no match can do without.  All of
it is column expressions on each row: no shuffle, no Python.

Defined results: a null or empty text has no matches; of overlapping matches the
most similar one counts, and of equally similar ones the last by name; rows keep all
their other columns.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsframe.llm.tables import without

# Notices by which works commonly state their licence.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "MIT": "Released under the MIT License.",
    "BSD-3-Clause": "Released under the BSD 3-Clause License.",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "LGPL-3.0": "This work is licensed under the GNU Lesser General Public License, version 3.",
    "AGPL-3.0": "This work is licensed under the GNU Affero General Public License, version 3.",
    "MPL-2.0": "This work is subject to the terms of the Mozilla Public License, version 2.0.",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
}

# Names that running text gives them, with their article.
TITLES = {
    "Apache-2.0": ["the Apache License 2.0", "the Apache 2.0 License"],
    "MIT": ["the MIT License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "GPL-2.0": ["the GPL v2", "the GNU General Public License v2.0"],
    "GPL-3.0": ["the GPL v3", "the GNU General Public License v3.0"],
    "LGPL-3.0": ["the LGPL v3", "the GNU Lesser General Public License v3.0"],
    "AGPL-3.0": ["the AGPL v3", "the GNU Affero General Public License v3.0"],
    "MPL-2.0": ["the Mozilla Public License 2.0"],
    "CC-BY-4.0": ["a Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["a Creative Commons Attribution-NonCommercial 4.0 International License"],
}

# Headers that licences recommend for source files.
_GNU = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} "
        "as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version.")
HEADERS = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                  "compliance with the License. You may obtain a copy of the License at",
    "GPL-2.0": _GNU.format("General Public License", 2),
    "GPL-3.0": _GNU.format("General Public License", 3),
    "LGPL-3.0": _GNU.format("Lesser General Public License", 3),
    "AGPL-3.0": _GNU.format("Affero General Public License", 3),
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
}
# Windows begin at every word, or for long templates at so many places in a template's length.
PLACES = 64


def known_templates() -> list[tuple[str, str]]:
    """Name and text of every notice, tag, header and full licence text."""
    texts = sorted((Path(__file__).parent / "licence_texts").iterdir())
    named = [(name, f"Licensed under {title}") for name, titles in TITLES.items() for title in titles]
    tags = [(name, f"SPDX-License-Identifier: {name}") for name in NOTICES]
    return [*NOTICES.items(), *named, *tags, *HEADERS.items(), *((p.name, p.read_text("utf-8")) for p in texts)]


def words_of(text: Column) -> Column:
    """Runs of letters and digits, lower-cased."""
    words = F.split(F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), " ")
    return F.array_remove(words, "")


def bigrams_of(words: Column) -> Column:
    """Hashes of all pairs of neighbouring words."""
    rest = F.greatest(F.size(words) - 1, F.lit(0))
    return F.zip_with(F.slice(words, 1, rest), F.slice(words, 2, rest), lambda a, b: F.xxhash64(a, b))


def _comparison(name: str, length: int, size: int, every: Column, step: int) -> Callable[[Column], Column]:
    """Compares a template with the window of ``_pairs`` that begins at a place."""
    def compare(at: Column) -> Column:
        # A window is longer by the words up to the next one, which don't count against it.
        window = F.array_distinct(F.slice("_pairs", at, length + step - 1))
        shared = F.size(F.array_intersect(window, every))
        return F.struct((2 * shared / (size + F.greatest(F.size(window) - (step - 1), shared))).alias("dice"),
                        F.lit(name).alias("licence"), (-at).alias("at"), F.lit(length + 1).alias("words"))

    return compare


def scan_licences(docs: DataFrame, templates: dict[str, str] | None = None, least: float = 0.8,
                  text_col: str = "text", separator: str = r"\r?\n") -> DataFrame:
    """Add ``licences``: the ``dice``, ``licence`` and first ``line`` number of every match.

    ``templates`` are texts by licence name; ``separator`` is the pattern between lines.
    """
    known = list(templates.items()) if templates else known_templates()
    spark = docs.sparkSession
    made = spark.createDataFrame([(k, text) for k, (_, text) in enumerate(known)], "k int, text string").select(
        "k", words_of(F.col("text")).alias("words")).select("k", "words", bigrams_of(F.col("words")).alias("pairs"))
    table = {row["k"]: row for row in made.collect()}

    def longs(values: list[int]) -> Column:
        return F.lit(values).cast("array<bigint>")

    needed, matches = set(), []
    for k, (name, _) in enumerate(known):
        words, pairs = table[k]["words"], table[k]["pairs"]
        length, size = len(pairs), len(set(pairs))
        # 2 * common / (a + b) >= least needs common >= a * least / (2 - least), so of any
        # size - common + 1 bigrams of the template a match has one; long words are the rarest.
        common = max(1, math.ceil(size * least / (2 - least) - 1e-9))
        letters = {pair: len(a) + len(b) for pair, a, b in zip(pairs, words, words[1:])}
        rare = sorted(letters, key=lambda pair: (-letters[pair], pair))[: size - common + 1]
        needed.update(rare)
        every, step = longs(sorted(letters)), max(1, length // PLACES)

        fits = F.arrays_overlap("_pairs", longs(rare)) & (F.size(F.array_intersect("_pairs", every)) >= common)
        found = F.filter(F.transform(F.sequence(F.lit(1), F.size("_pairs"), F.lit(step)),
                                     _comparison(name, length, size, every, step)),
                         lambda m: m["dice"] >= least)
        matches.append(F.when(fits, found))

    kind = "array<struct<dice: double, licence: string, at: int, words: int>>"
    none = F.array().cast(kind)
    lines = F.transform(F.split(F.coalesce(F.col(text_col), F.lit("")), separator), words_of)
    steps = docs.withColumn("_lines", lines).withColumn("_pairs", bigrams_of(F.flatten("_lines")))
    every = F.flatten(F.array(*[F.coalesce(m.cast(kind), none) for m in matches]))
    steps = steps.withColumn("_all", F.when(F.arrays_overlap("_pairs", longs(sorted(needed))), every).otherwise(none))
    # From the most similar on, those that don't overlap one already taken.
    taken = F.aggregate(F.sort_array("_all", asc=False), none, lambda kept, m: F.when(
        F.exists(kept, lambda o: (-o["at"] < -m["at"] + m["words"]) & (-m["at"] < -o["at"] + o["words"])), kept)
        .otherwise(F.concat(kept, F.array(m))))
    steps = steps.withColumn("_taken", taken)
    line_of = F.flatten(F.transform("_lines", lambda words, at: F.array_repeat(at + 1, F.size(words))))
    steps = steps.withColumn("_line_of", F.when(F.size("_taken") > 0, line_of))
    found = F.array_sort(F.transform("_taken", lambda m: F.struct(
        F.get("_line_of", -m["at"] - 1).alias("line"), (-m["at"]).alias("at"), m["dice"].alias("dice"), m["licence"].alias("licence"))))
    found = F.transform(found, lambda m: F.struct(m["dice"].alias("dice"), m["licence"].alias("licence"), m["line"].alias("line")))
    helpers = ["licences", "_lines", "_pairs", "_all", "_taken", "_line_of"]
    return without(steps.withColumn("_found", found), helpers).withColumnRenamed("_found", "licences")
