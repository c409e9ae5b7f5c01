"""License notices found by conditional compression.

Each license has a template, its usual notices, headers and names, which serves as a raw dictionary.
The text around every word that notices have is a candidate block: compressed alone and with each
template, it is ranked by the bytes that the template saves.  The licenses that save any are then
confirmed by wording: their notices are laid against the words of the text, wherever its lines
break, and only few differences are allowed.  Where several confirmed licenses claim the same
words, the one that saves the most bytes is the source of the block.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from annexa.llm.common import documents, whole_text

_GPL = ("This program is free software; you can redistribute it and/or modify it under the terms of the {} as published "
        "by the Free Software Foundation; either version {} of the License, or (at your option) any later version.")
_GPL_ONLY = ("This program is free software; you can redistribute it and/or modify it under the terms of {} as published "
             "by the Free Software Foundation{}.")
_CC = "This work is licensed under a Creative Commons {} 4.0 International License."
_CC_LINK = "This work is licensed under the Creative Commons {} 4.0 International License. To view a copy of this license, visit"


def _gpl(version: str, name: str = "GNU General Public License") -> list[str]:
    return [_GPL.format(name, version), _GPL_ONLY.format(f"the {name} version {version}", ""),
            _GPL_ONLY.format(f"version {version} of the {name}", ""),
            _GPL_ONLY.format(f"the {name}", f", version {version} of the License"),
            f"This work is licensed under the {name}, version {version}."]


_BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met:")
_BSD_TWO = (_BSD + " {}Redistributions of source code must retain the above copyright notice, this list of conditions and the "
            "following disclaimer. {}Redistributions in binary form must reproduce the above copyright notice, this list of "
            "conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.")
_BSD_NAMES = (" {}Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
              "products derived from this software without specific prior written permission.")
_BSD_END = " THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS"


# Usual notices and file headers of common licenses, by SPDX identifier.
TEMPLATES = {
    "Apache-2.0": [
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, "
        'software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS '
        "OF ANY KIND, either express or implied. See the License for the specific language governing permissions and "
        "limitations under the License.",
    ],
    # The first sentence of both licenses, and headers that leave open which one is meant.
    "BSD-2-Clause OR BSD-3-Clause": [
        _BSD, "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."],
    "BSD-2-Clause": [_BSD_TWO.format("1. ", "2. ") + _BSD_END, _BSD_TWO.format("", "") + _BSD_END],
    "BSD-3-Clause": [_BSD_TWO.format("1. ", "2. ") + _BSD_NAMES.format("3. "), _BSD_TWO.format("", "") + _BSD_NAMES.format("")],
    "CC-BY-4.0": [_CC.format("Attribution"), _CC_LINK.format("Attribution")],
    "CC-BY-SA-4.0": [_CC.format("Attribution-ShareAlike"), _CC_LINK.format("Attribution-ShareAlike")],
    "CC-BY-NC-4.0": [_CC.format("Attribution-NonCommercial"), _CC_LINK.format("Attribution-NonCommercial")],
    "CC-BY-ND-4.0": [_CC.format("Attribution-NoDerivatives"), _CC_LINK.format("Attribution-NoDerivatives")],
    "CC-BY-NC-SA-4.0": [_CC.format("Attribution-NonCommercial-ShareAlike"), _CC_LINK.format("Attribution-NonCommercial-ShareAlike")],
    "CC-BY-NC-ND-4.0": [_CC.format("Attribution-NonCommercial-NoDerivatives"),
                        _CC_LINK.format("Attribution-NonCommercial-NoDerivatives")],
    "EPL-2.0": [
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License v. 2.0"],
    "GPL-2.0": _gpl("2"),
    "GPL-3.0": _gpl("3"),
    "LGPL-2.1": _gpl("2.1", "GNU Lesser General Public License"),
    "LGPL-3.0": _gpl("3", "GNU Lesser General Public License"),
    "AGPL-3.0": _gpl("3", "GNU Affero General Public License"),
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of "
        "the Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions:",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    ],
}
# What the licenses are called.  A name is a notice after one of LEADS, after another notice and one
# of JOINTS, or alone on its lines, as a heading.
NAMES = {
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache License Version 2.0, January 2004"],
    "BSD-2-Clause OR BSD-3-Clause": ["BSD License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License"],
    "CC-BY-4.0": ["CC BY 4.0", "CC-BY-4.0", "CC-BY 4.0"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "CC-BY-SA-4.0", "CC-BY-SA 4.0"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "CC-BY-NC-4.0", "CC-BY-NC 4.0"],
    "CC-BY-ND-4.0": ["CC BY-ND 4.0", "CC-BY-ND-4.0", "CC-BY-ND 4.0"],
    "CC-BY-NC-SA-4.0": ["CC BY-NC-SA 4.0", "CC-BY-NC-SA-4.0", "CC-BY-NC-SA 4.0"],
    "CC-BY-NC-ND-4.0": ["CC BY-NC-ND 4.0", "CC-BY-NC-ND-4.0", "CC-BY-NC-ND 4.0"],
    "EPL-2.0": ["Eclipse Public License 2.0", "Eclipse Public License, version 2.0", "Eclipse Public License v2.0"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1", "GNU Lesser General Public License v2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "GNU Lesser General Public License v3.0"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "GNU Affero General Public License v3.0"],
    "ISC": ["ISC License"],
    "GPL-2.0": ["GNU General Public License, version 2", "GNU General Public License v2.0",
                "GNU General Public License Version 2, June 1991"],
    "GPL-3.0": ["GNU General Public License, version 3", "GNU General Public License v3.0",
                "GNU General Public License Version 3, 29 June 2007"],
    "MIT": ["MIT License", "MIT License (MIT)"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0", "Mozilla Public License, v. 2.0"],
}
LEADS = ["licensed under", "released under", "distributed under", "available under", "under the terms of",
         "licensed under either of"]
JOINTS = ["or", "and", "or under", "and under"]
# Names that may not differ inside a notice: a word more or less names another license.
_FIXED = ["gnu general public license", "gnu lesser general public license", "gnu affero general public license",
          "eclipse public license", "mozilla public license", "apache license", "mit license", "isc license", "bsd license"]
_KINDS = re.compile("attribution|(2|3)-clause")  # nor may these words
# Before a notice in the same sentence they turn it around.
_DENIED = re.compile(r"(?i)\b(?:not|never|neither|nor|no longer|cannot)\b|n['\u2019]t\b")
# Every template has one of these words, so that other texts need no search.
CANDIDATE = r"(?i)licen[sc]e|hereby|redistribution|\bcc\b"
MAX_DIFFERENCE = 0.15
RANKING_LEVEL = 3
NEAR_WORDS = (4, 12)  # on either side, of the shorter candidate blocks
_WORDS = re.compile(r"[A-Za-z0-9]+(?:[.-][A-Za-z0-9]+)*")
_ANCHOR = re.compile(r"licen[sc]e|hereby|redistribution|^cc\b")


class Template(NamedTuple):
    license: str
    words: list[str]
    distinct: frozenset[str]
    kind: str  # notice, joined or heading
    slack: int  # words that may differ
    anchors: list[int]
    fixed: list[tuple[int, int]]


class Notice(NamedTuple):
    start: int  # words of the text
    end: int
    template: Template
    differences: list[str]
    bytes_saved: int
    saved: float
    block: str


def _words(text: str) -> list[str]:
    return [w.lower() for w in _WORDS.findall(text)]


@lru_cache(1)
def _templates() -> list[Template]:
    made = {}
    for name, notices in TEMPLATES.items():
        short = [("notice", f"{lead} {the}{n}") for n in NAMES[name] for lead in LEADS for the in ("", "the ")]
        short += [("joined", f"{joint} {the}{n}") for n in NAMES[name] for joint in JOINTS for the in ("", "the ")]
        short += [("heading", f"{the}{n}") for n in NAMES[name] for the in ("", "the ")]
        for kind, text in [*(("notice", t) for t in notices), *short]:
            words = _words(text)
            fixed = [(i, i + len(f)) for f in map(str.split, _FIXED) for i in range(len(words)) if words[i:i + len(f)] == f]
            fixed += [(i, i + 1) for i, w in enumerate(words) if _KINDS.match(w)]
            made.setdefault((kind, *words), Template(
                name, words, frozenset(words), kind, int(MAX_DIFFERENCE * len(words)) if kind == "notice" else 0,
                [i for i, w in enumerate(words) if _ANCHOR.search(w)], fixed))
    return list(made.values())


@lru_cache(1)
def _compressors() -> dict[str, zstandard.ZstdCompressor]:
    """For each license a compressor that knows its template; one without a template under the empty name."""
    made = {"": zstandard.ZstdCompressor(level=RANKING_LEVEL)}
    for name, notices in TEMPLATES.items():
        text = "\n".join([*(f"{lead} the {n}" for n in NAMES[name] for lead in LEADS[:1]), *NAMES[name], *notices]).lower()
        raw = zstandard.ZstdCompressionDict(text.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        raw.precompute_compress(level=RANKING_LEVEL)
        made[name] = zstandard.ZstdCompressor(level=RANKING_LEVEL, dict_data=raw)
    return made


@lru_cache(20_000)
def savings(block: str) -> dict[str, tuple[int, float]]:
    """Bytes of ``block`` that each license's template saves, and their share, for those that save any."""
    data = block.lower().encode()
    sizes = {name: len(c.compress(data)) for name, c in _compressors().items()}
    alone = sizes.pop("")
    return {name: (alone - n, round((alone - n) / alone, 4)) for name, n in sizes.items() if n < alone}


def _differences(template: Template, words: list[str]) -> tuple[int, int, list[str]] | None:
    """Where in ``words`` the template's wording starts and ends, and the words that differ, or
    None if they are too many, change a number or change a license's name."""
    if len(template.distinct.difference(words)) > template.slack:
        return None
    steps = [list(s) for s in SequenceMatcher(None, template.words, words, autojunk=False).get_opcodes()]
    # Words before and after the notice belong to the text around it.
    steps[0][3] = max(steps[0][3], steps[0][4] - (steps[0][2] - steps[0][1]))
    steps[-1][4] = min(steps[-1][4], steps[-1][3] + (steps[-1][2] - steps[-1][1]))
    changed = []
    for kind, a, b, c, d in steps:
        if kind != "equal" and (a < b or c < d):
            changed += [*(f"-{x}" for x in template.words[a:b]), *(f"+{x}" for x in words[c:d])]
            if any((a < end and b > start) if a < b else start < a < end for start, end in template.fixed):
                return None
    if len(changed) > template.slack or any(ch.isdigit() for w in changed for ch in w):
        return None
    return steps[0][3], steps[-1][4], changed


def _sized(words: list[str], starts: array, text: str, first: int, end: int) -> str:
    first, end = max(0, first), min(end, len(words))
    return text[starts[first]:starts[end - 1] + len(words[end - 1])]


def _confirmed(text: str, words: list[str], starts: array) -> Iterator[Notice]:
    """The notices in ``text``, whose words start at ``starts``, of all licenses whose templates save
    bytes around them."""
    templates = _templates()
    reach = max(len(t.words) + t.slack for t in templates)
    done = [0] * len(templates)  # the end of each template's last notice
    for at in (i for i, w in enumerate(words) if _ANCHOR.search(w)):
        # A short name would drown in a long block, a long notice be cut by a short one.
        ranked = set().union(*(savings(_sized(words, starts, text, at - n, at + n)) for n in (*NEAR_WORDS, reach)))
        near = set(words[max(0, at - reach):at + reach])
        for k, t in enumerate(templates):
            if t.license not in ranked or at < done[k] or len(t.distinct - near) > t.slack:
                continue
            for anchor in t.anchors:
                first, found = at - anchor, None
                if first >= 0 and words[first:first + len(t.words)] == t.words:
                    found = 0, len(t.words), []
                elif t.slack:
                    first = max(0, first - t.slack)
                    found = _differences(t, words[first:at - anchor + len(t.words) + t.slack])
                if found:
                    start, end = first + found[0], first + found[1]
                    done[k] = end
                    stop = starts[end - 1] + len(words[end - 1])
                    stop += len(re.match(r"\S*", text[stop:stop + 3])[0])  # closing punctuation
                    block = text[starts[start]:stop]
                    yield Notice(start, end, t, found[2], *savings(block).get(t.license, (0, 0.0)), block)
                    break


def _denied(text: str, begin: int) -> bool:
    """Whether the few words before ``begin`` in its sentence say that the notice does not hold."""
    before = re.split(r"[.;:!?\n]", text[max(0, begin - 40):begin])[-1]
    return bool(_DENIED.search(before))


def _alone(text: str, begin: int, end: int) -> bool:
    """Whether no other word stands on the lines from ``begin`` to ``end``."""
    after = text.find("\n", end)
    return not (_WORDS.search(text, text.rfind("\n", 0, begin) + 1, begin)
                or _WORDS.search(text, end, len(text) if after < 0 else after))


def notices(text: str) -> list[tuple[int, str, str, float, list[str]]]:
    """line, block, license, saved and differences of the notices in ``text``, in order."""
    words, starts = _words(text), array("q", (m.start() for m in _WORDS.finditer(text)))
    kept: list[Notice] = []
    joined: list[Notice] = []
    taken = bytearray(len(words))
    for n in sorted(_confirmed(text, words, starts), key=lambda n: (-n.bytes_saved, len(n.differences), n.start - n.end, n.start)):
        if _denied(text, starts[n.start]):
            continue
        if n.template.kind == "joined":
            joined.append(n)
        elif not any(taken[n.start:n.end]) and (
                n.template.kind == "notice" or _alone(text, starts[n.start], starts[n.end - 1] + len(words[n.end - 1]))):
            kept.append(n)
            taken[n.start:n.end] = b"\1" * (n.end - n.start)
    for n in sorted(joined, key=lambda n: (n.start, -n.end)):
        if n.start and taken[n.start - 1] and not any(taken[n.start:n.end]):
            kept.append(n)
            taken[n.start:n.end] = b"\1" * (n.end - n.start)
    return [(text.count("\n", 0, starts[n.start]), n.block, n.template.license, n.saved, n.differences)
            for n in sorted(kept)]


_FOUND = pa.list_(pa.struct([("line", pa.int32()), ("block", pa.string()), ("license", pa.string()),
                             ("saved", pa.float64()), ("differences", pa.list_(pa.string()))]))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [[dict(zip(("line", "block", "license", "saved", "differences"), n)) for n in notices(text.as_py())]
                 for text in batch.column("_text")]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, _FOUND)], names=["doc_id", "found"])


def license_notices(docs: DataFrame) -> DataFrame:
    """License notices in ``docs`` (doc_id, text): doc_id, line (from 0), block, license, saved and
    differences.

    A block is the text of one notice, which may run over several lines; line is its first.
    Wording of no known license gives no row, nor do empty and missing texts.  A document has a row
    for each of its notices, and repeated rows give repeated notices.  Other columns don't matter."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("_text"))
    fields = "line:int,block:string,license:string,saved:double,differences:array<string>"
    return (texts.where(F.col("_text").rlike(CANDIDATE)).mapInArrow(_scan, f"doc_id long, found array<struct<{fields}>>")
            .select("doc_id", F.inline("found")))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices in all documents."""
    return license_notices(documents(spark, tables_dir))
