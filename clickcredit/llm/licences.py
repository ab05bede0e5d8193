"""Find the licence of every file: stated in it, or inherited from its folder.

Notices, file headers and whole licence files are compared with the wording of known
ones by TF-IDF cosine. A file that states no licence takes that of the nearest
folder above it that has a licence file. Everything is DataFrame operations.
"""

from __future__ import annotations

import math
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcredit.llm.store import saved

# Usual wordings of licence notices.
NOTICES = [
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3"),
    ("AGPL-3.0", "Licensed under the GNU Affero General Public License, version 3"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0"),
    ("Proprietary", "Copyright. All rights reserved"),
]
# The paragraph of each standard file header that names the licence.
_GNU = (
    "This {} is free software: you can redistribute it and/or modify it under the terms of the GNU {} License "
    "as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
)
HEADERS = [
    ("GPL-2.0", _GNU.format("program", "General Public", "2")),
    ("GPL-3.0", _GNU.format("program", "General Public", "3")),
    ("LGPL-2.1", _GNU.format("library", "Lesser General Public", "2.1")),
    ("LGPL-3.0", _GNU.format("program", "Lesser General Public", "3")),
    ("AGPL-3.0", _GNU.format("program", "Affero General Public", "3")),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
        "with the License. You may obtain a copy of the License at",
    ),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without limitation the '
        "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
        "persons to whom the Software is furnished to do so, subject to the following conditions:",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    (
        "CC0-1.0",
        "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to "
        "this software to the public domain worldwide. This software is distributed without any warranty.",
    ),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
]
LEAST_COSINE = 0.6
LICENCE_FILE = r"(?i)^(licen[cs]e|copying|notice|unlicense)\b"
_SPEAKS = r"(?i)licen[cs]e|copyright|public domain|permission is hereby|redistribution and use|all rights reserved"
_PARAGRAPHS = r"\n(?:[^\p{L}\p{N}\n]*+\n)++"  # lines of comment marks alone are blank
_SENTENCES = r"\n|(?<=[.;:])\s+"
_WORD = r"[a-z0-9]+(?:\.[0-9]+)*"


def _words(column: Column) -> Column:
    return F.regexp_extract_all(F.lower(column), F.lit(_WORD), F.lit(0))


def _speaking(parts: Column, kind: int) -> Column:
    """The parts that speak of rights, each with its kind."""
    return F.transform(F.filter(parts, lambda p: p.rlike(_SPEAKS)), lambda p: F.struct(F.lit(kind).alias("kind"), p.alias("part")))


def full_texts() -> list[tuple[str, str]]:
    """The whole texts of common licences, as published."""
    texts = (resources.files(__package__) / "licence_texts").iterdir()
    return sorted((text.name.removesuffix(".txt"), text.read_text("utf-8")) for text in texts if text.name.endswith(".txt"))


def template_words(spark: SparkSession, notices=NOTICES, headers=HEADERS, texts=None) -> DataFrame:
    """``kind, word, rarity, uses``: TF-IDF values of all words of the templates, each template of length one.

    Words are as rare as few templates of their kind have them. There is a row per kind and word of the templates.
    """
    kinds = (notices, headers, full_texts() if texts is None else texts)
    rows = [(kind, at, *template) for kind, templates in enumerate(kinds) for at, template in enumerate(templates)]
    rows = spark.createDataFrame(rows, "kind int, template int, licence string, wording string")
    number = rows.groupBy("kind").agg(F.count(F.lit(1)).alias("templates"))
    words = rows.select("kind", "template", "licence", F.explode(_words(F.col("wording"))).alias("word"))
    words = words.groupBy("kind", "template", "licence", "word").agg(F.count(F.lit(1)).alias("times"))
    rare = words.groupBy("kind", "word").agg(F.count(F.lit(1)).alias("having")).join(number, "kind")
    words = words.join(rare.select("kind", "word", F.log((F.col("templates") + 1) / F.col("having")).alias("rarity")), ["kind", "word"])
    words = words.withColumn("value", F.col("times") * F.col("rarity"))
    length = words.groupBy("kind", "template").agg(F.sqrt(F.sum(F.col("value") ** 2)).alias("length"))
    use = F.struct("template", "licence", (F.col("value") / F.col("length")).alias("value"))
    return words.join(length, ["kind", "template"]).groupBy("kind", "word", "rarity").agg(F.collect_list(use).alias("uses"))


def stated(files: DataFrame, notices=NOTICES, headers=HEADERS, texts=None) -> DataFrame:
    """``file_no, licence, similarity``: the template closest to any part of a file, for files that have one.

    Sentences are compared with notices, paragraphs with headers, and whole licence files with whole texts.
    """
    texts = full_texts() if texts is None else texts
    known = template_words(files.sparkSession, notices, headers, texts)
    speaks = F.col("text").rlike(_SPEAKS)
    name = F.regexp_extract("path", r"([^/]*)$", 1)
    parts = [
        F.split("text", _SENTENCES),
        F.split("text", _PARAGRAPHS),
        F.when(name.rlike(LICENCE_FILE), F.array("text")).otherwise(F.array().cast("array<string>")),
    ]
    parts = F.flatten(F.array(*[_speaking(part, kind) for kind, part in enumerate(parts)]))
    parts = files.where(speaks).select("file_no", F.posexplode(parts).alias("at", "of"))
    words = parts.select("file_no", "at", "of.kind", F.explode(_words(F.col("of.part"))).alias("word"))
    words = words.groupBy("file_no", "at", "kind", "word").agg(F.count(F.lit(1)).alias("times"))
    # A word in no template is as rare as can be.
    unknown = F.element_at(F.array(*[F.lit(math.log(len(t) + 1)) for t in (notices, headers, texts)]), F.col("kind") + 1)
    words = words.join(F.broadcast(known), ["kind", "word"], "left").withColumn("weight", F.col("times") * F.coalesce("rarity", unknown))
    # Each part is multiplied with the templates and, as template -1, with itself, which gives its length.
    itself = F.struct(F.lit(-1).alias("template"), F.lit(None).cast("string").alias("licence"), F.col("weight").alias("value"))
    uses = F.concat(F.array(itself), F.coalesce("uses", F.array().cast(known.schema["uses"].dataType)))
    products = words.select("file_no", "at", "kind", "weight", F.inline(uses)).groupBy("file_no", "at", "kind", "template", "licence")
    products = products.agg(F.sum(F.col("weight") * F.col("value")).alias("dot"))
    closest = products.groupBy("file_no", "at", "kind").agg(
        F.max(F.when(F.col("template") < 0, F.sqrt("dot"))).alias("length"),
        F.max(F.when(F.col("template") >= 0, F.struct(F.round("dot", 6).alias("dot"), "licence"))).alias("best"),
    )
    found = closest.select("file_no", F.round(F.col("best.dot") / F.col("length"), 6).alias("similarity"), "kind", "best.licence")
    best = found.where(F.col("similarity") >= LEAST_COSINE).groupBy("file_no").agg(F.max(F.struct("similarity", "kind", "licence")).alias("best"))
    return best.select("file_no", "best.licence", "best.similarity")


def licences(files: DataFrame, notices=NOTICES, headers=HEADERS, texts=None) -> DataFrame:
    """``file_no, path, licence, similarity, stated_in`` for each row of ``files`` (``file_no``, ``path``, ``text``).

    ``stated_in`` is the file's own path, or the folder whose licence file covers it
    (the top one is empty, or ``/`` for absolute paths); all three are NULL if nothing does. Among several templates the most similar
    counts, then the longer kind, then the later name. ``texts`` are (licence, whole text), by default those
    that come with the library. Rows with the same number share a licence. A NULL
    path lies in no folder; a NULL text states nothing. Other columns are ignored.
    """
    files = files.select("file_no", "path", "text")
    own = saved(stated(files, notices, headers, texts), "licences")
    top = F.when(F.col("path").startswith("/"), "/").when(F.col("path").isNotNull(), "").alias("top")
    places = files.select("file_no", "path", top).withColumn("folder", F.regexp_extract("path", r"^(.*)/[^/]*$", 1))
    places = places.withColumn("folder", F.when(F.col("folder") == "", F.col("top")).otherwise(F.col("folder")))
    found = places.join(own, "file_no", "left")

    name = F.regexp_extract("path", r"([^/]*)$", 1)
    covering = found.where(F.col("licence").isNotNull() & name.rlike(LICENCE_FILE))
    covering = covering.groupBy(F.col("folder").alias("above")).agg(F.max(F.struct("similarity", "licence")).alias("given"))
    # Every folder is paired with the folders above it, itself included; the longest path is the nearest.
    folders = places.select("folder").where("folder is not null").distinct()
    parts = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    covered = folders.select("folder", F.explode(F.filter(above, lambda x: x != "")).alias("above")).join(covering, "above")
    covered = covered.groupBy("folder").agg(F.max(F.struct(F.length("above").alias("depth"), "above", "given")).alias("nearest"))
    # The top folders lie above everything, so their two rows at most are sent to all files.
    tops = covering.where(F.col("above").isin("", "/")).select(F.col("above").alias("top"), F.struct("above", "given").alias("last"))
    inherited = found.join(covered, "folder", "left").join(F.broadcast(tops), "top", "left")
    nearest = F.coalesce("nearest.given", "last.given")
    alone = F.col("licence").isNotNull()
    return inherited.select(
        "file_no",
        "path",
        F.coalesce("licence", nearest["licence"]).alias("licence"),
        F.coalesce("similarity", nearest["similarity"]).alias("similarity"),
        F.when(alone, F.col("path")).otherwise(F.coalesce("nearest.above", "last.above")).alias("stated_in"),
    )
