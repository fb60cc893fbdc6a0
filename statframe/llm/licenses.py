"""License scan: passages of a text compared with licence templates.

Lines, sentences and paragraphs are passages.  So are windows as long as a
template, laid around its telling words, which find a notice among other words.

A passage and a template are compared by the Dice coefficient of their sets of
word pairs, after lower-casing and dropping punctuation.  A coefficient of t
needs sizes within a factor (2 - t) / t of each other, so most templates are
ruled out by size alone.  It also needs most of the template's word pairs, and
so at least one of a few telling pairs and one of a few telling words.  Most
documents have no telling pair, and most passages no telling word; they go no
further.  All of it runs as DataFrame expressions.
"""

from __future__ import annotations

import math
import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import load

# Licence names (SPDX where one exists) and wordings that grant or reserve rights.
TEMPLATES: dict[str, tuple[str, ...]] = {
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in'
        " compliance with the License. You may obtain a copy of the License at"
        " http://www.apache.org/licenses/LICENSE-2.0",
    ),
    "MIT": (
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and"
        ' associated documentation files (the "Software"), to deal in the Software without restriction, including'
        " without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell"
        " copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the"
        " following conditions:",
    ),
    "GPL-3.0": (
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General"
        " Public License as published by the Free Software Foundation, either version 3 of the License, or (at your"
        " option) any later version.",
    ),
    "BSD-3-Clause": (
        "Licensed under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided"
        " that the following conditions are met:",
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL"
        " was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    ),
    "CC-BY-4.0": (
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ),
    "CC-BY-SA-4.0": (
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ),
    "CC-BY-NC-4.0": (
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ),
    "BSD-2-Clause": ("Licensed under the BSD 2-Clause License.",),
    "ISC": (
        "Licensed under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby"
        " granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    "EPL-2.0": (
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License"
        " 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/",
    ),
    "BSL-1.0": ("Distributed under the Boost Software License, Version 1.0.",),
    "Unlicense": ("This is free and unencumbered software released into the public domain.",),
    "all-rights-reserved": ("All rights reserved.",),
}
for _name, _title, _version in (
    ("GPL-2.0", "General", "2"), ("LGPL-2.1", "Lesser General", "2.1"), ("LGPL-3.0", "Lesser General", "3"),
    ("AGPL-3.0", "Affero General", "3"),
):
    TEMPLATES[_name] = (
        f"This work is licensed under the GNU {_title} Public License, version {_version}.",
        f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {_title}"
        f" Public License as published by the Free Software Foundation, either version {_version} of the License, or"
        " (at your option) any later version.",
    )
for _code, _title in (
    ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"),
    ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
):
    for _version, _scope in (("4.0", "International"), ("3.0", "Unported")):
        TEMPLATES.setdefault(f"CC-{_code}-{_version}", (
            f"Licensed under CC {_code} {_version}.",
            f"This work is licensed under a Creative Commons {_title} {_version} {_scope} License.",
        ))


def _words(text: str) -> list[str]:
    return re.sub(r"[\W_]+", " ", text.lower()).split()


def _pairs(text: str) -> list[str]:
    words = _words(text)
    return sorted({f"{a} {b}" for a, b in zip(words, words[1:])})


def _needed(pairs: list[str], least: float) -> int:
    """How many of a template's pairs a passage has at least if it is similar enough."""
    return math.ceil(least * (1 + least / (2 - least)) / 2 * len(pairs) - 1e-9)


def _telling_pairs(pairs: list[str], least: float) -> list[str]:
    """Pairs of which every passage similar enough to the template has one: all but ``needed - 1``.

    Pairs of two long words come first, as few other texts have them.
    """
    rarest = sorted(pairs, key=lambda p: (-min(map(len, p.split())), -len(p), p))
    return rarest[: len(pairs) - _needed(pairs, least) + 1]


def _telling_words(pairs: list[str], least: float) -> set[str]:
    """Words of which every passage similar enough to the template has one.

    Longest words come first, until too few pairs are without any of them.
    """
    needed = _needed(pairs, least)
    chosen: set[str] = set()
    for word in sorted({w for p in pairs for w in p.split()}, key=lambda w: (-len(w), w)):
        if sum(not chosen & set(p.split()) for p in pairs) < needed:
            break
        chosen.add(word)
    return chosen


def _windows(words: Column, known: list[tuple[list[str], list[str]]], least: float) -> Column:
    """Word lists of template size that match their template; of overlapping ones the best.

    ``known`` holds the words and word pairs of each template.
    """
    places: dict[str, list[Column]] = {}
    for own, pairs in known:
        for word in sorted(_telling_words(pairs, least)):
            places.setdefault(word, []).append(F.struct(
                F.lit(own.index(word)).alias("before"), F.lit(len(own)).alias("size"), F.array(*map(F.lit, pairs)).alias("pairs")))
    anchors = F.create_map(*[c for word, found in places.items() for c in (F.lit(word), F.array(*found))])
    telling = F.array(*map(F.lit, places))
    at = F.array_compact(F.transform(words, lambda w, i: F.when(F.array_contains(telling, w), i)))
    laid = F.flatten(F.transform(at, lambda i: F.transform(
        F.element_at(anchors, F.get(words, i)), lambda a: F.struct(
            F.greatest(i - a["before"], F.lit(0)).alias("begin"), a["pairs"].alias("pairs"),
            F.slice(words, F.greatest(i - a["before"], F.lit(0)) + 1, a["size"]).alias("words")))))

    def score(x: Column) -> Column:
        own = _word_pairs(x["words"])
        shared = F.size(F.array_intersect(own, x["pairs"]))
        return F.struct((-2 * shared / (F.size(own) + F.size(x["pairs"]))).alias("below"), x["begin"].alias("begin"),
                        (x["begin"] + F.size(x["words"])).alias("end"), x["words"].alias("words"))

    hits = F.array_sort(F.filter(F.transform(F.filter(laid, lambda x: F.size(x["words"]) > 1), score), lambda h: h["below"] <= -least))
    none = F.array().cast("array<struct<below:double,begin:int,end:int,words:array<string>>>")
    best = F.aggregate(hits, none, lambda kept, h: F.when(
        F.exists(kept, lambda k: (k["begin"] < h["end"]) & (h["begin"] < k["end"])), kept).otherwise(F.concat(kept, F.array(h))))
    return F.transform(best, lambda h: h["words"])


def _neighbours(words: Column) -> Column:
    """Every word with the next one; the last word has none and gives null."""
    return F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words), F.lit(1))), lambda a, b: F.concat(a, F.lit(" "), b))


def _word_pairs(words: Column) -> Column:
    return F.array_distinct(F.zip_with(F.slice(words, 1, F.size(words) - 1), F.slice(words, 2, F.size(words) - 1),
                                       lambda a, b: F.concat_ws(" ", a, b)))


def license_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: float = 0.8,
                     templates: Mapping[str, tuple[str, ...]] = TEMPLATES) -> DataFrame:
    """Passages whose wording matches a licence template.

    Returns, per matching passage: the id column, ``license``, ``score`` (the
    Dice coefficient, ``least`` or more) and ``passage`` (lower case, without
    punctuation).  Of several templates the most similar counts, then the first
    by name.  A passage that occurs several times in a document is listed once.
    A line that matches as a whole may be listed beside the notice within it.
    Null, empty and one-word texts match nothing; rows with null or repeated ids
    are scanned like any other.
    """
    known = [(name, _pairs(text)) for name, texts in templates.items() for text in texts]
    ratio = (2 - least) / least
    low, high = min(len(p) for _, p in known) / ratio, max(len(p) for _, p in known) * ratio
    most_words = 4 * int(high)  # repeated pairs count once, so a passage may have more words than pairs
    table = F.array(*[F.struct(F.lit(name).alias("license"), F.array(*map(F.lit, pairs)).alias("pairs"))
                      for name, pairs in known])
    telling = F.array(*map(F.lit, sorted(set().union(*(_telling_words(pairs, least) for _, pairs in known)))))
    telling_pairs = F.array(*map(F.lit, sorted({p for _, pairs in known for p in _telling_pairs(pairs, least)})))
    flat = F.regexp_replace(F.lower(F.coalesce(text_col, F.lit(""))), r"[^\p{L}\p{N}]+", " ")
    # a list of one, so that the words are split once for all of the test
    promising = F.exists(F.array(F.split(flat, " ")), lambda w: F.arrays_overlap(_neighbours(w), telling_pairs))
    plain = F.regexp_replace(F.lower(F.coalesce(text_col, F.lit(""))), r"[^\p{L}\p{N}\n]+", " ")
    paragraphs = F.transform(F.split("plain", r"\n ?\n"), lambda p: F.replace(p, F.lit("\n"), F.lit(" ")))
    sentences = F.transform(F.split(F.lower(F.coalesce(text_col, F.lit(""))), r"[.!?]\s+"),
                            lambda p: F.regexp_replace(p, r"[^\p{L}\p{N}]+", " "))
    word_lists = F.transform(F.concat(F.split("plain", "\n"), paragraphs, "sentences"),
                             lambda p: F.array_remove(F.split(F.trim(p), " ", most_words + 1), ""))
    candidates = (
        docs.where(promising).select(F.col(id_col).alias("id"), plain.alias("plain"), sentences.alias("sentences"))
        .withColumn("all", F.array_remove(F.split("plain", "[ \n]+"), ""))
        .select("id", F.explode(F.array_distinct(F.concat(F.filter(
            word_lists, lambda w: F.size(w).between(low + 1, most_words) & F.arrays_overlap(w, telling)),
            _windows(F.col("all"), [(_words(t), _pairs(t)) for texts in templates.values() for t in texts], least)))).alias("words"))
        .withColumn("pairs", _word_pairs(F.col("words")))
    )

    def score(t: Column) -> Column:
        n, m = F.size("pairs"), F.size(t["pairs"])
        shared = F.size(F.array_intersect(F.col("pairs"), t["pairs"]))
        near = (n <= m * ratio) & (m <= n * ratio)
        return F.struct(F.when(near, -2 * shared / (n + m)).otherwise(0.0).alias("below"), t["license"].alias("license"))

    return (
        candidates.withColumn("best", F.array_min(F.transform(table, score)))
        .where(F.col("best.below") <= -least)
        .select(F.col("id").alias(id_col), "best.license", (-F.col("best.below")).alias("score"),
                F.array_join("words", " ").alias("passage"))
    )


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence passages of all ``documents``."""
    return license_passages(load(spark, base_dir, "documents"))
