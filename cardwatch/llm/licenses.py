"""Licence texts and notices inside documents, by their likeness to templates.

A template and a stretch of a document of as many words are compared by the
Dice coefficient of their word bigrams: twice the common ones, divided by the
sum of both numbers. Line breaks, case and punctuation don't count. A document
that shares too few bigrams with a template to reach the limit is never
compared with it, and most share none at all.
"""

from __future__ import annotations

import re
from collections import Counter
from pathlib import Path

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.llm.tables import stored

#: Short notices by licence, as authors put them into files and pages.
NOTICES = [
    ("all-rights-reserved", "All rights reserved."),
    ("apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ("cc-by-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("cc-by-4.0", "Licensed under CC BY 4.0."),
    ("cc-by-nc-4.0", "Licensed under CC BY-NC 4.0."),
    ("cc-by-sa-4.0", "Licensed under CC BY-SA 4.0."),
    ("gpl-2.0", "it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."),
    ("gpl-3.0", "it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("gpl-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("mit", "Released under the MIT License."),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files."),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
]


def license_templates(folder: str | Path = Path(__file__).parent / "license_texts") -> list[tuple[str, str]]:
    """The notices, and the whole text of each ``<licence>.txt`` in ``folder``."""
    return NOTICES + [(p.stem, p.read_text(encoding="utf-8")) for p in sorted(Path(folder).glob("*.txt"))]


def template_bigrams(text: str) -> list[str]:
    """The pairs of neighbouring words of a template, in order."""
    words = re.findall(r"[^\W_]+", text.lower())
    return [f"{a} {b}" for a, b in zip(words, words[1:])]


def _bigrams(words: str) -> Column:
    return F.zip_with(F.expr(f"slice({words}, 1, greatest(size({words}) - 1, 0))"), F.expr(f"slice({words}, 2, size({words}))"), lambda a, b: F.concat_ws(" ", a, b))


def _among(bigrams: set[str]) -> str:
    return "in (" + ", ".join(f"'{b}'" for b in sorted(bigrams)) + ")"


def _once(value: Column) -> Column:
    """``value``, worked out once however often later columns use it."""
    return F.explode(F.array(value))


def _shared_bigrams(docs: DataFrame, templates: list[list[str]], bound: float) -> DataFrame:
    """Places of bigrams that a document shares with each ``template`` it may hold."""
    every = _among(set().union(*templates))
    may_hold = []
    for i, own in enumerate(templates):
        # Bigrams that the template repeats may be missing without lowering the number of different ones.
        least = max(1, len(own) * bound - (len(own) - len(set(own))))
        may_hold.append(f"if(size(bigrams) >= {len(own) * bound} and size(shared) >= {least} and size(filter(shared, b -> b {_among(set(own))})) >= {least}, {i}, null)")
    words = F.array_remove(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"), "")
    rows = docs.where("text is not null").select("doc_id", _once(words).alias("words"))
    rows = rows.select("doc_id", _once(_bigrams("words")).alias("bigrams"))
    rows = rows.select("doc_id", "bigrams", _once(F.expr(f"array_distinct(filter(bigrams, b -> b {every}))")).alias("shared")).where(F.size("shared") > 0)
    rows = rows.select("doc_id", "bigrams", _once(F.expr(f"array_compact(array({', '.join(may_hold)}))")).alias("templates")).where(F.size("templates") > 0)
    places = F.expr(f"filter(transform(bigrams, (b, i) -> struct(i as place, b as bigram)), x -> x.bigram {every})")
    key = F.sha2(F.concat_ws("|", F.col("doc_id").cast("string"), F.array_join("bigrams", " ")), 256)
    rows = rows.select("doc_id", key.alias("key"), (F.size("bigrams") + 1).alias("n_words"), "templates", places.alias("places")).dropDuplicates(["key"])
    return rows.select("doc_id", "key", "n_words", "places", F.explode("templates").alias("template")).select("doc_id", "key", "n_words", "template", F.inline("places"))


def _without_overlaps(found: DataFrame) -> DataFrame:
    """Of stretches that overlap, those that share most with their templates."""
    ordered = Window.partitionBy("key").orderBy("first_word", "end_word", "template")
    reached = F.max("end_word").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    runs = found.withColumn("apart", (F.col("first_word") >= F.coalesce(reached, F.lit(0))).cast("int"))
    runs = runs.withColumn("run", F.sum("apart").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
    best_first = F.sort_array(F.collect_list(F.struct((-F.col("common")).alias("order"), (-F.col("likeness")).alias("unlike"), "license", "first_word", "end_word")))
    runs = runs.groupBy("doc_id", "key", "run").agg(best_first.alias("found"))
    kept = F.expr(
        "aggregate(found, filter(found, x -> false), (kept, x) -> "
        "if(exists(kept, k -> k.first_word < x.end_word and x.first_word < k.end_word), kept, concat(kept, array(x))))"
    )
    return runs.select("doc_id", F.inline(kept)).select("doc_id", "license", "first_word", (F.col("end_word") - F.col("first_word")).alias("n_words"), (-F.col("unlike")).alias("likeness"))


def license_texts(docs: DataFrame, templates: list[tuple[str, str]] | None = None, least: float = 0.8) -> DataFrame:
    """One row per licence text or notice in a document.

    Columns: ``doc_id``, ``license``, ``first_word`` (from 0), ``n_words`` and
    ``likeness``. ``templates`` are (licence, text) pairs, by default those of
    ``license_templates``; their bigrams become part of the plan, so they are
    meant to be some hundred texts at most.

    A stretch begins where most of a template's bigrams put its beginning, one
    for each template's length of text, and counts if its Dice coefficient is
    at least ``least``. Of overlapping stretches, the one that shares most
    bigrams with its template stays. NULL and empty texts, and texts of one
    word, have none. Rows that repeat both id and text count as one; an empty
    table gives an empty result.
    """
    named = [(name, own) for name, text in (license_templates() if templates is None else templates) if (own := template_bigrams(text))]
    table = []
    for i, (name, own) in enumerate(named):
        last = {b: place for place, b in enumerate(own)}
        table += [(i, b, name, len(own) + 1, times, last[b] if times == 1 else None) for b, times in Counter(own).items()]
    postings = docs.sparkSession.createDataFrame(table, "template int, bigram string, license string, length int, times int, offset int")
    shared = stored(_shared_bigrams(docs, [own for _, own in named], least / (2 - least)).join(postings, ["template", "bigram"]), "license-bigrams")

    text = ["doc_id", "key", "n_words", "template", "license", "length"]
    starts = shared.where("offset is not null").groupBy(*text, (F.col("place") - F.col("offset")).alias("start")).count()
    starts = starts.groupBy(*text, F.floor(F.col("start") / F.col("length")).alias("part")).agg(F.max_by("start", F.struct("count", -F.col("start"))).alias("start"))
    part = F.floor(F.col("place") / F.col("length"))
    near = shared.select("key", "template", "bigram", "times", "place", F.explode(F.array(part - 1, part)).alias("part"))
    inside = starts.join(near, ["key", "template", "part"]).where("place between start and start + length - 2")
    common = inside.groupBy(*text, "start", "bigram", "times").count().groupBy(*text, "start").agg(F.sum(F.least("count", "times")).alias("common"))
    found = common.withColumn("first_word", F.greatest("start", F.lit(0))).withColumn("end_word", F.least(F.col("start") + F.col("length"), "n_words"))
    found = found.withColumn("likeness", 2 * F.col("common") / (F.col("end_word") - F.col("first_word") + F.col("length") - 2))
    return _without_overlaps(found.where(F.col("likeness") >= least))
