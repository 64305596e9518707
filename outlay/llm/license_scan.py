"""License scans by patience alignment.

A license template is aligned with a passage of a text: words that occur once in
both are anchors, the longest run of anchors in the same order in both is kept,
and the gaps between them are aligned in the same way.  The share of the
template's words that find a partner is its coverage.  Short notices are words that also
stand in ordinary sentences, so theirs must follow each other closely in one sentence;
full texts may be interrupted by any number of other words.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from importlib.resources import files

import pandas as pd
from pyspark.sql import DataFrame

WORD = re.compile(r"[^\W_]+(?:[.'-][^\W_]+)*")

#: Usual notices of public licenses, by SPDX identifier. Those that name a version or variant
#: are kept too short to match without it, or stand beside their siblings.
NOTICES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "under the Apache License 2.0",
        "under the Apache 2.0 License",
        "under the Apache-2.0 License",
    ],
    "BSD-2-Clause": ["under the BSD 2-Clause License", "under the 2-Clause BSD License", "under the Simplified BSD License"],
    "BSD-3-Clause": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        "under the BSD 3-Clause License",
        "under the 3-Clause BSD License",
        "under the New BSD License",
    ],
    "ISC": ["under the ISC License"],
    "MIT": ["Released under the MIT License.", "Licensed under the MIT License", "Distributed under the MIT License", "under the terms of the MIT License", "available under the MIT License"],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "under the Mozilla Public License 2.0",
        "under the Mozilla Public License, version 2.0",
    ],
}
for _name, _title in {"GPL": "GNU General", "LGPL": "GNU Lesser General", "AGPL": "GNU Affero General"}.items():
    for _version in {"GPL": ("2", "3"), "LGPL": ("2.1", "3"), "AGPL": ("3",)}[_name]:
        _spdx = f"{_name}-{_version}" + ("" if "." in _version else ".0")
        _notice = f"is free software you can redistribute it and/or modify it under the terms of the {_title} Public License as published by the Free Software Foundation"
        NOTICES[f"{_spdx}-only"] = [
            f"This work is licensed under the {_title} Public License, version {_version}.",
            f"under the {_title} Public License version {_version}",
            f"under the {_title} Public License v{_version}",
            f"{_notice} version {_version} of the License",
        ]
        NOTICES[f"{_spdx}-or-later"] = [f"{_notice} either version {_version} of the License or at your option any later version"]
for _code, _title in {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}.items():
    for _version, _scope in {"4.0": "International", "3.0": "Unported"}.items():
        NOTICES[f"CC-{_code}-{_version}"] = [
            f"Licensed under CC {_code} {_version}.",
            f"under CC {_code} {_version}",
            f"under a Creative Commons {_title} {_version} {_scope} License",
            f"under the Creative Commons {_title} {_version} {_scope} License",
            f"Creative Commons {_title} {_version}",
        ]


#: Names by which short declarations call a license, beside its identifier.
SHORT_NAMES = {"GPL-2.0-only": "GNU GPL", "GPL-3.0-only": "GNU GPL", "LGPL-2.1-only": "GNU LGPL", "LGPL-3.0-only": "GNU LGPL", "AGPL-3.0-only": "GNU AGPL"}
#: Templates of at most so many words are notices, whose words must stand together.
NOTICE_WORDS = 20
#: Other words that may stand between two neighbouring words of a notice.
NOTICE_GAP = 1
SENTENCE_END = re.compile(r"[.!?]\s+(?=[^\W\d_])|[;]|\n\s*\n")


def all_templates() -> dict[str, list[str]]:
    """Notices and declarations, and the full license texts with and without what follows their terms."""
    found = {name: list(notices) for name, notices in NOTICES.items()}
    for name, notices in found.items():
        notices += [f"SPDX-License-Identifier: {name}", f"License: {name}"]
        if name in SHORT_NAMES:
            version = name.split("-")[1].removesuffix(".0")
            notices += [f"{SHORT_NAMES[name]} {form}" for form in (f"v{version}", f"version {version}", version)]
    for file in (files("outlay.llm") / "licenses").iterdir():
        if file.name.endswith(".txt"):
            text = file.read_text(encoding="utf-8")
            found.setdefault(file.name.removesuffix(".txt"), []).extend(dict.fromkeys((text, text.partition("END OF TERMS AND CONDITIONS")[0])))
    return found


def find_licenses(documents: DataFrame, key: str, text: str, templates: dict[str, list[str]] | None = None, coverage: float = 0.9) -> DataFrame:
    """Passages of each text that cover at least ``coverage`` of a template's words.

    Returns one row per passage: ``doc_id``, ``license``, ``start`` and ``end``
    (code points, end exclusive), ``coverage`` and ``passage``.  Case and
    punctuation between words don't count.  Where templates claim overlapping
    passages, the one with most matched words less missing ones wins, then the higher
    coverage, the shorter passage and the name.  Null, empty and unlicensed texts give no rows; repeated rows repeat theirs.
    """
    wanted = [Template(name, words(notice)[0]) for name, notices in (templates or all_templates()).items() for notice in notices]

    def scan(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = [(doc, *found) for doc, body in zip(frame.doc, frame.body, strict=True) for found in passages(body or "", wanted, coverage)]
            yield pd.DataFrame(rows, columns=["doc_id", "license", "start", "end", "coverage", "passage"])

    kept = documents.select(documents[f"`{key}`"].alias("doc"), documents[f"`{text}`"].alias("body"))
    kind = dict(kept.dtypes)["doc"]
    return kept.mapInPandas(scan, f"doc_id {kind}, license string, start long, end long, coverage double, passage string")


def words(text: str) -> tuple[list[str], list[tuple[int, int]]]:
    """Lower-case words and their spans."""
    found = list(WORD.finditer(text))
    return [m[0].lower() for m in found], [m.span() for m in found]


class Template:
    """A notice's words and where each kind of word stands in it."""

    def __init__(self, name: str, template: list[str]) -> None:
        self.name, self.words = name, template
        self.places: dict[str, list[int]] = {}
        for place, word in enumerate(template):
            self.places.setdefault(word, []).append(place)
        self.kinds, self.counts = frozenset(template), Counter(template)
        self.notice = len(template) <= NOTICE_WORDS
        #: Words between two neighbours over which a passage grows word by word.
        self.gap = NOTICE_GAP if self.notice else 30


def passages(text: str, templates: list[Template], coverage: float) -> list[tuple]:
    """The best non-overlapping passages of a text, in order."""
    tokens, spans = words(text)
    present, found = set(tokens), []
    places: dict[str, list[int]] = {}
    for template in templates:
        size = len(template.words)
        spare = int((1 - coverage) * size + 1e-9)
        if not size or len(template.kinds) - len(template.kinds & present) > spare:
            continue
        if not places:
            for place, word in enumerate(tokens):
                places.setdefault(word, []).append(place)
        for pairs in aligned(tokens, places, template, spare):
            if template.notice and any(SENTENCE_END.search(text, spans[i][1], spans[j][0] + 1) for (i, _), (j, _) in zip(pairs, pairs[1:], strict=False)):
                continue
            low, high = pairs[0][0], pairs[-1][0]
            found.append((size - 2 * len(pairs), -len(pairs) / size, high - low, template.name, low, high))
    taken: list[tuple[int, int]] = []
    out = []
    for _, share, _, name, low, high in sorted(found):
        if all(high < a or low > b for a, b in taken):
            taken.append((low, high))
            start, end = spans[low][0], spans[high][1]
            out.append((name, start, end, -share, text[start:end]))
    return sorted(out, key=lambda row: row[1])


def aligned(tokens: list[str], places: dict[str, list[int]], template: Template, spare: int) -> Iterator[list[tuple[int, int]]]:
    """Alignments that leave at most ``spare`` of the template's words without a partner.

    Of any ``spare + 1`` kinds of words, each such passage holds one.  The rarest
    serve as anchors, and from each the passage reaches as far as the template's
    next words follow in the text.  What stands apart further than that is found by aligning
    the whole stretch between passages, whose anchors bridge any distance.
    """
    size, done = len(template.words), []
    rarest = sorted(template.kinds, key=lambda word: (len(places.get(word, ())) * len(template.places[word]), word))
    for word in rarest[: spare + 1]:
        for at in places.get(word, ()):
            for place in template.places[word]:
                if any(low <= at <= high for low, high, _ in done):
                    break
                low = reach(places, template, at, range(place - 1, -1, -1), -1)
                high = reach(places, template, at, range(place + 1, size), 1)
                if high - low + 1 < size - spare or (Counter(tokens[low : high + 1]) & template.counts).total() < size - spare:
                    continue
                pairs = align(tokens, template.words, low, at, 0, place)
                pairs += [(at, place), *align(tokens, template.words, at + 1, high + 1, place + 1, size)]
                found = len(pairs) >= size - spare
                # Where half of a long text fits, its other words would lead to the same alignment.
                if found or not template.notice and len(pairs) > size // 2:
                    done.append((pairs[0][0], pairs[-1][0], found))
                if found:
                    yield pairs
    if not template.notice:
        taken = sorted((low, high) for low, high, found in done if found)
        starts, ends = [0, *(high + 1 for _, high in taken)], [*(low for low, _ in taken), len(tokens)]
        for low, high in zip(starts, ends, strict=True):
            if high - low >= size - spare and (Counter(tokens[low:high]) & template.counts).total() >= size - spare:
                pairs = align(tokens, template.words, low, high, 0, size)
                if len(pairs) >= size - spare:
                    yield pairs


def reach(places: dict[str, list[int]], template: Template, at: int, order: range, step: int) -> int:
    """The last place in the text, in one direction, that the template's words lead to."""
    for number in order:
        there = places.get(template.words[number], ())
        near = bisect_left(there, at + 1) if step > 0 else bisect_left(there, at) - 1
        if 0 <= near < len(there) and abs(there[near] - at) <= template.gap + 1:
            at = there[near]
    return at


def align(a: list[str], b: list[str], a_from: int, a_to: int, b_from: int, b_to: int) -> list[tuple[int, int]]:
    """Pairs of equal words, ascending in both lists."""
    pairs, work = [], [(a_from, min(a_to, len(a)), b_from, b_to)]
    while work:
        a_from, a_to, b_from, b_to = work.pop()
        while a_from < a_to and b_from < b_to and a[a_from] == b[b_from]:
            pairs.append((a_from, b_from))
            a_from, b_from = a_from + 1, b_from + 1
        while a_from < a_to and b_from < b_to and a[a_to - 1] == b[b_to - 1]:
            a_to, b_to = a_to - 1, b_to - 1
            pairs.append((a_to, b_to))
        anchors = ascending(unique_in_both(a, b, a_from, a_to, b_from, b_to))
        if anchors:
            edges = [(a_from - 1, b_from - 1), *anchors, (a_to, b_to)]
            pairs += anchors
            work += [(i + 1, k, j + 1, m) for (i, j), (k, m) in zip(edges, edges[1:], strict=False) if k > i + 1 and m > j + 1]
    return sorted(pairs)


def unique_in_both(a: list[str], b: list[str], a_from: int, a_to: int, b_from: int, b_to: int) -> list[tuple[int, int]]:
    in_a, in_b = Counter(a[a_from:a_to]), Counter(b[b_from:b_to])
    places = {b[j]: j for j in range(b_from, b_to) if in_b[b[j]] == 1}
    return [(i, places[a[i]]) for i in range(a_from, a_to) if in_a[a[i]] == 1 and a[i] in places]


def ascending(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest subsequence whose second numbers ascend, by patience sorting."""
    tops: list[int] = []
    piles: list[int] = []
    before: list[int] = []
    for at, (_, j) in enumerate(pairs):
        pile = bisect_left(tops, j)
        before.append(piles[pile - 1] if pile else -1)
        tops[pile : pile + 1], piles[pile : pile + 1] = [j], [at]
    out, at = [], piles[-1] if piles else -1
    while at >= 0:
        out.append(pairs[at])
        at = before[at]
    return out[::-1]
