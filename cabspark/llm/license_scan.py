"""Licence scan: passages compared to licence notices by the Dice coefficient.

A text's passages are itself, its paragraphs, its lines and its sentences, also
those wrapped over lines or written as comments.
They are normalised to lower-case words and compared to each notice by the
share of common word pairs. Two sets can only reach a Dice coefficient if their
sizes are close, so size bounds drop most notices before any pair is compared.
For the same reason a matching passage holds at least two thirds of a notice's
pairs, hence one of a few of its words: texts with none of these words are
left out first.

Licences of one family differ in few words. So a passage speaks only for the
licence it comes nearest to, part of a passage never outweighs the whole, and a
licence that is another one with a further clause is told by that clause.
All of it runs as column expressions inside Spark.
"""

from __future__ import annotations

import json
import re
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabspark.llm.words import read_corpus, texts

#: Least Dice coefficient of a match.
SIMILARITY = 0.8

MIT_GRANT = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the Software), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so"
ISC_GRANT = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"

#: Licences of the GNU family: identifier, name, version, and what their notices call the work.
GNU = [
    ("GPL-2.0", "General", "2", "program"),
    ("GPL-3.0", "General", "3", "program"),
    ("LGPL-2.1", "Lesser General", "2.1", "library"),
    ("LGPL-3.0", "Lesser General", "3", "library"),
    ("AGPL-3.0", "Affero General", "3", "program"),
]

#: Creative Commons licences of version 4.0: short and long name.
CREATIVE_COMMONS = [
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
]

#: Wording by which texts state their licence, by SPDX identifier.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the MIT License."),
    ("MIT", f"{MIT_GRANT}, subject to the following conditions:"),
    ("MIT-0", f"{MIT_GRANT}."),
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."),
    ("ISC", f"{ISC_GRANT}, provided that the above copyright notice and this permission notice appear in all copies."),
    ("0BSD", f"{ISC_GRANT}."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    *[(key, f"This work is licensed under the GNU {name} Public License, version {version}.") for key, name, version, _ in GNU],
    *[
        (key, f"This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {name} Public License as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version.")
        for key, name, version, work in GNU
    ],
    *[(f"CC-{short}-4.0", f"Licensed under CC {short} 4.0.") for short, _ in CREATIVE_COMMONS],
    *[(f"CC-{short}-4.0", f"This work is licensed under a Creative Commons {long} 4.0 International License.") for short, long in CREATIVE_COMMONS],
]

#: Licences that consist of another one and further clauses, and that other one.
EXTENDED = {"BSD-3-Clause": "BSD-2-Clause"}


def notice_words(notice: str) -> list[str]:
    return re.findall(r"[^\W_]+", notice.lower())


def word_pairs(words: list[str]) -> list[str]:
    return sorted({f"{a} {b}" for a, b in zip(words, words[1:])})


def needed_words(notices: list[tuple[str, str]], similarity: float) -> list[str]:
    """Words of which every passage that matches any notice holds one.

    A match has at least s/(2-s) of the notice's pairs. So words that touch
    more than the rest of the pairs cannot all be missing. Long words are
    taken first, as they are rare in other texts, and "by" last.
    """
    needed: set[str] = set()
    for _, notice in notices:
        pairs = [p.split() for p in word_pairs(notice_words(notice))]
        spare = len(pairs) * (1 - similarity / (2 - similarity))
        chosen: set[str] = set()
        for word in sorted({w for p in pairs for w in p}, key=lambda w: (w not in needed, w == "by", -len(w), w)):
            if sum(not chosen.isdisjoint(p) for p in pairs) > spare:
                break
            chosen.add(word)
        needed |= chosen
    return sorted(needed)


def holds(low: Column, word: str) -> Column:
    """Whether a lower-case text holds ``word``; short words stand in many others, so they must stand alone."""
    alone = low.rlike(rf"(?<![\p{{L}}\p{{N}}]){word}(?![\p{{L}}\p{{N}}])")
    return low.contains(word) & alone if len(word) < 4 else low.contains(word)


def passages(text: str) -> Column:
    """Stretches of column ``text`` that may state a licence, each once."""
    # Comment and list signs at the start of lines go, so that comments read like other text.
    plain = F.regexp_replace(text, r"(?m)^[ \t]*+[-#/*;%!<>]++[ \t]*+", "")
    paragraphs = F.split(plain, r"\n(?:[ \t\r]*+\n)++")
    sentences = F.flatten(F.transform(paragraphs, lambda part: F.split(part, r"(?<=[.!?:])\s+")))
    return F.array_distinct(F.concat(F.array(text), paragraphs, sentences, F.split(plain, r"\n"), F.split(plain, r"(?<=[.!?:])\s+|\n")))


def license_notices(docs: DataFrame, notices: list[tuple[str, str]] = NOTICES, similarity: float = SIMILARITY) -> DataFrame:
    """Licences stated in texts: ``doc_id``, ``license``, ``similarity`` and the ``passage`` that comes nearest.

    One row per document id and licence; texts that are null, empty or state
    none have no row. A passage equally near to several licences, as one that
    names no version, counts for each. A notice needs two words at least.
    """
    table = [{"license": name, "pairs": word_pairs(notice_words(notice))} for name, notice in notices]
    known = F.from_json(F.lit(json.dumps(table)), "array<struct<license:string,pairs:array<string>>>")
    # As a lambda's argument, the lower-case text is made once and not for every word.
    needed = needed_words(notices, similarity)
    found = texts(docs).where(F.exists(F.array(F.lower("text")), lambda low: reduce(or_, [holds(low, w) for w in needed])))
    found = found.select("doc_id", F.explode(passages("text")).alias("passage"))
    words = F.filter(F.split(F.lower("passage"), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    found = found.withColumn("words", words).where(F.size("words") > 1)
    # Sizes first: the number of words bounds the number of pairs from above.
    least = min(len(n["pairs"]) for n in table) * similarity / (2 - similarity)
    found = found.where(F.size("words") - 1 >= least)
    pairs = F.array_distinct(F.zip_with(F.slice("words", 1, F.size("words") - 1), F.slice("words", 2, F.size("words")), lambda a, b: F.concat_ws(" ", a, b)))
    found = found.withColumn("pairs", pairs).withColumn("size", F.size("pairs"))

    def in_bounds(notice: Column) -> Column:
        share = similarity / (2 - similarity)
        return (F.col("size") >= F.size(notice["pairs"]) * share) & (F.size(notice["pairs"]) >= F.col("size") * share)

    def dice(notice: Column) -> Column:
        return 2 * F.size(F.array_intersect("pairs", notice["pairs"])) / (F.col("size") + F.size(notice["pairs"]))

    near = F.transform(F.filter(known, in_bounds), lambda n: F.struct(dice(n).alias("similarity"), n["license"].alias("license")))
    # Exploding a single element keeps Spark from comparing anew wherever the result is used.
    found = found.select("doc_id", "passage", "words", F.explode(F.array(near)).alias("near")).where(F.array_max("near.similarity") >= similarity)
    found = found.withColumn("nearest", F.array_max("near.similarity")).select("*", F.explode("near").alias("match")).where("match.similarity = nearest")
    wording = F.concat(F.lit(" "), F.array_join("words", " "), F.lit(" "))
    found = found.select("doc_id", "match.license", F.struct("match.similarity", "passage", wording.alias("wording")).alias("match"))
    best = found.groupBy("doc_id", "license").agg(F.max("match").alias("best")).select("doc_id", F.struct("license", "best.*").alias("match"))

    def outweighed(match: Column, other: Column) -> Column:
        """Whether ``match`` is part of a passage, or of a licence, that ``other`` states."""
        nearer = (other["similarity"] >= match["similarity"]) & (other["wording"] != match["wording"])
        extended = [(other["license"] == longer) & (match["license"] == shorter) for longer, shorter in EXTENDED.items()]
        return reduce(or_, extended, nearer & F.contains(other["wording"], match["wording"]))

    # At most one match per licence and id is compared here.
    matches = best.groupBy("doc_id").agg(F.collect_list("match").alias("matches"))
    whole = F.filter("matches", lambda m: ~F.exists("matches", lambda other: outweighed(m, other)))
    return matches.select("doc_id", F.explode(whole).alias("match")).select("doc_id", "match.license", "match.similarity", "match.passage")


def stated_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that each document states, with the passage that says so."""
    return license_notices(read_corpus(spark, data_dir))
