"""Standard file headers and whole licence texts are told apart."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest

from clickcredit.llm import licences as module
from clickcredit.llm.licences import HEADERS, NOTICES, full_texts, licences

SCHEMA = "file_no long, path string, text string"

GPL_HEADER = """/*
 * Copyright (C) 2021 A. Writer
 *
 * This program is free software; you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation; either version {} of the License, or
 * (at your option) any later version.
 *
 * This program is distributed in the hope that it will be useful,
 * but WITHOUT ANY WARRANTY; without even the implied warranty of
 * MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
 * GNU General Public License for more details.
 */

int main() { return 0; }
"""
LESSER_HEADER = """# This library is free software; you can redistribute it and/or
# modify it under the terms of the GNU Lesser General Public
# License as published by the Free Software Foundation; either
# version 2.1 of the License, or (at your option) any later version.
#

x = 1
"""
CC0_HEADER = """// Written in 2020 by A. Writer
//
// To the extent possible under law, the author(s) have dedicated all copyright
// and related and neighboring rights to this software to the public domain
// worldwide. This software is distributed without any warranty.
//
"""


def found(spark, rows):
    return {r.file_no: r.licence for r in licences(spark.createDataFrame(rows, SCHEMA)).collect()}


def test_standard_headers(spark):
    texts = {
        1: ("GPL-2.0", GPL_HEADER.replace("{}", "2", 1)), 2: ("GPL-3.0", GPL_HEADER.replace("{}", "3", 1)),
        3: ("LGPL-2.1", LESSER_HEADER), 4: ("CC0-1.0", CC0_HEADER), 5: (None, "A text about the licence of a driver, and how to get one."),
    }
    assert found(spark, [(k, f"{k}/a.c", text) for k, (_, text) in texts.items()]) == {k: name for k, (name, _) in texts.items()}


def test_whole_texts_with_a_holder_and_other_line_breaks(spark):
    texts = full_texts()
    assert {"MIT", "Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "MPL-2.0", "BSD-2-Clause", "BSD-3-Clause", "CC0-1.0"} <= dict(texts).keys()
    rows = [(k, f"{k}/LICENSE", "Copyright (c) 2021 A. Writer\n\n" + text) for k, (_, text) in enumerate(texts)]
    rows += [(100 + k, f"{100 + k}/COPYING", re.sub(r"\s+", " ", text)) for k, (_, text) in enumerate(texts)]
    expected = {k: name for k, (name, _) in enumerate(texts)}
    assert found(spark, rows) == expected | {100 + k: name for k, name in expected.items()}


def brute_force(path, text, kinds):
    """The best template by plain loops over word counts."""

    def words(t):
        return Counter(re.findall(module._WORD, t.lower()))

    best = None
    parts = [re.split(module._SENTENCES, text), re.split(r"\n(?:[^\w\n]*\n)+", text), [text] if path.endswith("LICENSE") else []]
    for kind, (templates, units) in enumerate(zip(kinds, parts, strict=True)):
        counted = [(name, words(t)) for name, t in templates]
        having = Counter(w for _, c in counted for w in c)
        rarity = {w: math.log((len(templates) + 1) / n) for w, n in having.items()}

        def vector(c, rarity=rarity, unknown=math.log(len(templates) + 1)):
            return {w: n * rarity.get(w, unknown) for w, n in c.items()}

        for unit in units:
            u = vector(words(unit))
            if not u or not re.search(module._SPEAKS, unit):
                continue
            for name, c in counted:
                t = vector(c)
                cosine = sum(v * t.get(w, 0) for w, v in u.items()) / math.hypot(*u.values()) / math.hypot(*t.values())
                if cosine >= module.LEAST_COSINE:
                    best = max(best or (0, 0, ""), (round(cosine, 5), kind, name))
    return best


def test_similarity_equals_plain_loops(spark):
    texts = [(name, text) for name, text in full_texts() if len(text) < 9000]
    rows = [(1, "a/LICENSE", dict(texts)["MIT"]), (2, "b/LICENSE", dict(texts)["BSD-2-Clause"] + "\nAnd more words.")]
    rows += [(3, "c/x.c", GPL_HEADER.replace("{}", "3", 1)), (4, "d/x", "Licensed under CC BY 4.0.\n\nLicence, licence."), (5, "e/x", CC0_HEADER)]
    got = {r.file_no: r for r in licences(spark.createDataFrame(rows, SCHEMA), texts=texts).collect()}
    for number, path, text in rows:
        similarity, _, name = brute_force(path, text, (NOTICES, HEADERS, texts))
        assert got[number].licence == name
        assert got[number].similarity == pytest.approx(similarity, abs=2e-5)


def test_odd_files(spark):
    # Made-up rows: missing values, one number twice, a very long text, and columns named like those of the result.
    rows = [
        (1, None, None, "x"), (1, "a/b", "", "x"), (None, "a/c", "Released under the MIT License", "x"),
        (2, "a/LICENSE", "word " * 300_000 + "\nLicensed under CC BY 4.0", "x"), (3, "a/d", "©", "x"),
    ]
    got = licences(spark.createDataFrame(rows, f"{SCHEMA}, licence string")).collect()
    assert sorted((str(r.file_no), str(r.path), r.licence) for r in got) == [
        ("1", "None", None), ("1", "a/b", "CC-BY-4.0"), ("2", "a/LICENSE", "CC-BY-4.0"), ("3", "a/d", "CC-BY-4.0"), ("None", "a/c", "CC-BY-4.0"),
    ]
    assert licences(spark.createDataFrame([], SCHEMA)).isEmpty()
