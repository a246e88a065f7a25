"""Find licence notices in documents by conditional compression.

A passage that repeats a known notice shrinks far more when the compressor has
that notice as its dictionary. The words around every cue are compressed with each
notice as a raw zstandard dictionary, and the notices are ranked by the bytes that
they save. The first one whose wording the block confirms is found: a block that
differs from it in too many words, or in one that names another licence, holds
another notice or none. The differences in wording are returned.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter
from difflib import SequenceMatcher
from functools import lru_cache

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Short notices of common licences, as their publishers word them.
_GNU = ("This {0} is free software: you can redistribute it and/or modify it under the terms of the GNU {1} as published by "
        "the Free Software Foundation, either version {2} of the License, or (at your option) any later version.")
NOTICES = {
    "AGPL-3.0": (
        "This work is licensed under the GNU Affero General Public License, version 3.",
        _GNU.format("program", "Affero General Public License", "3"),
    ),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0",
    ),
    "BSD-3-Clause": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met:",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
    ),
    "CC-BY-4.0": (
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ),
    "CC-BY-NC-4.0": (
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ),
    "CC-BY-SA-4.0": (
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ),
    "GPL-2.0": (
        "This work is licensed under the GNU General Public License, version 2.",
        _GNU.format("program", "General Public License", "2"),
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License version 2 as published by the Free Software Foundation.",
    ),
    "GPL-3.0": (
        "This work is licensed under the GNU General Public License, version 3.",
        _GNU.format("program", "General Public License", "3"),
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    "LGPL-2.0": (_GNU.format("library", "Library General Public License", "2"),),
    "LGPL-2.1": (
        "This work is licensed under the GNU Lesser General Public License, version 2.1.",
        _GNU.format("library", "Lesser General Public License", "2.1"),
    ),
    "LGPL-3.0": (
        "This work is licensed under the GNU Lesser General Public License, version 3.",
        _GNU.format("library", "Lesser General Public License", "3"),
    ),
    "MIT": (
        "Distributed under the MIT License.",
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the \"Software\"), to deal in the Software without restriction",
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
        "was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    ),
}

#: One-line notices that name a licence by its identifier; the GNU licences have identifiers of their own.
_LINES = ("SPDX-License-Identifier: {}", "License: {}")
_GNU_SUFFIXES = ("", "-only", "-or-later")

#: Least share of a notice's words that a block must repeat in order.
MIN_MATCH = 0.85
#: Every notice has one of these; blocks without any are no candidates.
_CUE = re.compile(r"licen[sc]e|permission|permitted|redistribut", re.I)
#: Words that tell licences apart: a notice that differs in one of them is another licence's.
_NAMES = frozenset("affero apache attribution bsd by commons isc lesser mit mozilla mpl nc nd noderivatives noncommercial sa "
                   "sharealike".split())
#: After the conditions that all BSD licences share: the third one, or the disclaimer that follows the last.
_BSD_NEXT = re.compile(r"neither[\W_]+the[\W_]+names?\b|this[\W_]+software[\W_]+is[\W_]+provided", re.I)
#: Words that a notice in a text may have, and those that a block has before and after its cue.
NOTICE_WORDS = 70
BLOCK_WORDS = 140
_WORD = re.compile(r"[\w+]+(?:[.\-/][\w]+)*")


def _words(text: str) -> list[str]:
    return _WORD.findall(text.lower())


def _all_notices() -> list[tuple[str, str]]:
    """(licence, notice) of all notices, one-line forms included."""
    lines = [(name, line.format(name + suffix)) for name in NOTICES for line in _LINES
             for suffix in (_GNU_SUFFIXES if "GPL" in name else ("",))]
    return [(name, notice) for name, notices in NOTICES.items() for notice in notices] + lines


@lru_cache(1)
def _compressors() -> list[tuple[str, list[str], zstandard.ZstdCompressor]]:
    """(licence, words of a notice, compressor that knows the notice)."""
    return [
        (name, _words(notice), zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(
            " ".join(_words(notice)).encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)))
        for name, notice in _all_notices()
    ]


@lru_cache(1)
def _bare_compressor() -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(level=3)


def savings(block: str) -> list[tuple[int, str, list[str]]]:
    """(bytes saved, licence, words of the notice) of all notices that shorten a block, the most useful first."""
    data = block.encode()
    alone = len(_bare_compressor().compress(data))
    found = [(alone - len(compressor.compress(data)), name, words) for name, words, compressor in _compressors()]
    return sorted((saving for saving in found if saving[0] > 0), key=lambda saving: -saving[0])


def _names(words: list[str]) -> set[str]:
    """The words, or parts of words, that tell licences and their versions apart."""
    return {part for word in words for part in (word, *re.split(r"[-/]", word))
            if part in _NAMES or any(map(str.isdigit, part))}


def _compare(wanted: list[str], words: list[str]) -> tuple[float, tuple[str, ...], int, int] | None:
    """(match, differences, first word, words up to the end) of the place in a block that is most like a notice."""
    if sum((Counter(wanted) & Counter(words)).values()) < MIN_MATCH * len(wanted):
        return None
    core = SequenceMatcher(None, wanted, words, autojunk=False).find_longest_match()
    slack = len(wanted) // 2 + 5
    low = max(0, core.b - core.a - slack)
    near = words[low : core.b - core.a + len(wanted) + slack]
    steps = SequenceMatcher(None, wanted, near, autojunk=False)
    same = [m for m in steps.get_matching_blocks() if m.size]
    match = sum(m.size for m in same) / len(wanted)
    if match < MIN_MATCH:
        return None
    differences = []
    for kind, a, b, c, d in steps.get_opcodes():
        # Before the notice and after it the text is its own, but for as many words as the notice has there.
        c, d = (max(c, d - (b - a)), d) if a == 0 else (c, min(d, c + b - a)) if b == len(wanted) else (c, d)
        if kind != "equal" and (a < b or c < d):
            if _names(wanted[a:b]) != _names(near[c:d]):
                return None
            differences.append(f"{' '.join(wanted[a:b])} -> {' '.join(near[c:d])}")
    return match, tuple(differences), low + same[0].b, low + same[-1].b + same[-1].size


@lru_cache(100_000)
def notices_in(block: str) -> tuple[tuple[str, float, int, tuple[str, ...], int, int], ...]:
    """(licence, match, bytes saved, wording differences, first word, end) of the notices in a block of plain words.

    ``match`` is the share of the notice's words that the block repeats in order. The notice that saves most bytes and
    whose wording is confirmed comes first; then the words before and after it are searched in the same way.
    """
    if not _CUE.search(block):
        return ()
    words = block.split()
    for saving, name, notice in savings(block):
        if compared := _compare(notice, words):
            match, differences, first, end = compared
            later = [(*found[:4], found[4] + end, found[5] + end) for found in notices_in(" ".join(words[end:]))]
            return (*notices_in(" ".join(words[:first])), (name, match, saving, differences, first, end), *later)
    return ()


def _around(text: str, words: list[re.Match], cue: int, low: int) -> tuple[int, int]:
    """The words around one with a cue, from ``low`` on and within its paragraph, as first one and end."""
    apart = lambda k: "\n\n" in text[words[k - 1].end() : words[k].start()]
    first, end = cue, cue + 1
    while first > max(low, cue - BLOCK_WORDS) and not apart(first):
        first -= 1
    while end < min(len(words), cue + BLOCK_WORDS) and not apart(end):
        end += 1
    return first, end


def scan(text: str) -> list[dict]:
    """The licence notices of a text, in order; ``position`` is that of the first word."""
    cues = [cue.start() for cue in _CUE.finditer(text)]
    words = list(_WORD.finditer(text)) if cues else []
    starts = [word.start() for word in words]
    # What follows the conditions of a BSD licence tells which one it is.
    after_bsd = [(match.start(), match[0][0] in "nN") for match in _BSD_NEXT.finditer(text)] if cues else []
    found, read, searched = [], 0, 0
    for cue in cues:
        place = bisect_right(starts, cue) - 1
        if place < max(read, searched):
            continue
        low, high = _around(text, words, place, read)
        # A notice around a later cue may reach beyond the block, unless the paragraph ends there.
        searched = high - NOTICE_WORDS if high == place + BLOCK_WORDS else high
        for name, match, saving, differences, first, end in notices_in(" ".join(w[0].lower() for w in words[low:high])):
            read = low + end
            if name == "BSD-3-Clause":
                following = bisect_right(after_bsd, (words[read - 1].end(), False))
                name = name if following == len(after_bsd) or after_bsd[following][1] else "BSD-2-Clause"
            found.append({"licence": name, "position": starts[low + first], "match": match,
                          "saved_bytes": saving, "differences": list(differences)})
    return found


NOTICE_TYPE = "array<struct<licence: string, position: int, match: double, saved_bytes: int, differences: array<string>>>"


def licence_notices(text: Column) -> Column:
    """The licence notices of a string column: licence, position in the text, match, saving and differences."""
    fields = pa.struct([("licence", pa.string()), ("position", pa.int32()), ("match", pa.float64()),
                        ("saved_bytes", pa.int32()), ("differences", pa.list_(pa.string()))])

    @F.arrow_udf(NOTICE_TYPE)
    def scanned(texts: pa.Array) -> pa.Array:
        return pa.array([scan((text or b"").decode("utf-8", "replace")) for text in texts.cast(pa.binary()).to_pylist()],
                        pa.list_(fields))

    return scanned(text)


def scan_licences(docs: DataFrame) -> DataFrame:
    """All rows and columns of ``docs`` plus ``notices`` and ``licences`` (distinct names, sorted).

    Both are empty for null and empty texts and for texts without a notice. Older columns of these names are replaced.
    """
    return docs.drop("notices", "licences").withColumn("notices", licence_notices(F.col("text"))).withColumn(
        "licences", F.array_sort(F.array_distinct("notices.licence")))
