"""Finding licence texts and notices in documents.

A passage and a template are compared by the Dice coefficient of their sets of
word bigrams, after case, punctuation and line ends are put aside.  A passage may
begin and end at any word.  A matching bigram at either end only raises the
coefficient, so the best passages begin and end with runs of matching bigrams,
and only those are compared, within the size bounds that follow from a template.

Where passages of several templates overlap, the one that exceeds the threshold
by most bigrams counts, so near relatives are told apart.  A notice also needs the name and version that
tell its licence from others.

Defined results: a document that is NULL, empty or has no passage near enough has
one row with no licence (NULL); another has a row for each licence found, with its
best passage.  Of equal passages the template listed first wins, then the first one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from importlib.resources import files

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.bpe import pieces
from ledgerlens.llm.shingles import word_hashes

#: Least Dice coefficient of a passage that counts as a licence.
THRESHOLD = 0.8

#: Licence notices and short licence texts that follow no pattern, by licence name.
_LISTED = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and limitations under the License."""),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License for more details."""),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
]

#: Names by which notices call a licence.
_NAMES = {
    "MIT": ["MIT License"],
    "ISC": ["ISC License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License"],
    "MPL-1.1": ["Mozilla Public License, Version 1.1", "Mozilla Public License 1.1"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0", "Mozilla Public License, v. 2.0", "Mozilla Public License 2.0"],
    "Unlicense": ["The Unlicense"],
    "CC0-1.0": ["CC0 1.0 Universal"],
}

#: The GNU licences and their versions.
_GNU = {
    "GPL": ("General Public License", ["1", "2", "3"]),
    "LGPL": ("Lesser General Public License", ["2.1", "3"]),
    "AGPL": ("Affero General Public License", ["3"]),
}
_GNU_NOTICE = """This program is free software; you can redistribute it and/or modify it under the terms of the GNU {name} as published by the Free Software Foundation; either version {version} of the License, or (at your option) any later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} for more details."""
_MPL_NOTICE = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""

#: The parts of Creative Commons licences, and how each version calls itself.
_COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
_COMMONS_VERSIONS = {"2.0": "Generic", "2.5": "Generic", "3.0": "Unported", "4.0": "International"}

#: What a passage must hold to be one of the listed notices, where other licences or versions are worded alike.
_TELLING = {
    "MIT": ["MIT License"],
    "Apache-2.0": ["Version 2.0"],
    "GPL-3.0": ["GNU General Public License", "version 3"],
    "CC-BY-NC-4.0": ["BY-NC 4.0"],
    "CC-BY-4.0": ["Attribution 4.0"],
    "CC-BY-SA-4.0": ["Attribution-ShareAlike 4.0"],
}
#: The same for full texts.
_TELLING_TEXT = {"CC-BY-SA-4.0": ["Attribution-ShareAlike 4.0"], "MPL-1.1": ["Version 1.1"]}


def _templates() -> list[tuple[str, str, list[str]]]:
    """All templates: licence, text, and the phrases of the text that a passage must hold."""
    found = [(licence, text, [] if text.startswith("Permission") else _TELLING[licence]) for licence, text in _LISTED]
    names = [(licence, name) for licence, all_names in _NAMES.items() for name in all_names]
    for short, (name, versions) in _GNU.items():
        for version in versions:
            licence = f"{short}-{version}" if "." in version else f"{short}-{version}.0"
            names += [(licence, f"GNU {name}, version {version}"), (licence, f"GNU {name} v{version}"), (licence, f"GNU {short} v{version}"), (licence, f"GNU {short} version {version}"), (licence, f"GNU {short}v{version}")]
            found.append((licence, _GNU_NOTICE.format(name=name, version=version), [f"GNU {name}", f"version {version} of"]))
    for part, name in _COMMONS.items():
        for version, kind in _COMMONS_VERSIONS.items():
            names += [(f"CC-{part}-{version}", f"Creative Commons {name} {version} {kind} License"), (f"CC-{part}-{version}", f"CC {part} {version}")]
            found.append((f"CC-{part}-{version}", f"Creative Commons {name} {version} {kind} Public License", [f"{name} {version}"]))
    found.append(("MPL-2.0", _MPL_NOTICE, ["v. 2.0"]))
    for licence, name in names:
        found += [(licence, f"Licensed under {name}", [name]), (licence, f"Licensed under the {name}", [name]), (licence, f"Under the terms of the {name}", [name])]
    for file in sorted(files("ledgerlens.llm").joinpath("licence_texts").iterdir(), key=lambda f: f.name):
        licence = file.name.removesuffix(".txt")
        found.append((licence, file.read_text(encoding="utf-8"), _TELLING_TEXT.get(licence, [])))
    return found


#: Licence notices and full texts, each with the phrases that a passage must hold.
TEMPLATES = _templates()

#: Bytes that part words, besides white space: ASCII punctuation.
_PUNCTUATION = bytes([*range(0x21, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x7F)])
_PLAIN = bytes.maketrans(_PUNCTUATION, b" " * len(_PUNCTUATION))


def _bigrams(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The word bigrams of a text, and where the first word of each starts."""
    hashes, starts = word_hashes(text.lower().translate(_PLAIN))
    return hashes[:-1] * np.uint64(0xD6E8FEB86659FD93) + hashes[1:], starts[:-1]


def size_bounds(size: int | np.ndarray, threshold: float) -> tuple[float, float] | tuple[np.ndarray, np.ndarray]:
    """The sizes that a set may have to reach a Dice coefficient of ``threshold`` with one of ``size``."""
    return size * threshold / (2 - threshold), size * (2 - threshold) / threshold


@dataclass(frozen=True)
class Match:
    licence: str
    score: float
    first_line: int
    last_line: int


@dataclass(frozen=True)
class _Passage:
    """The bigrams from ``begin`` to ``end``, both included; ``excess`` is how far they exceed the threshold."""

    template: int
    score: float
    excess: float
    begin: int
    end: int


def _apart(passages: list[_Passage]) -> list[_Passage]:
    """The passages, in the given order, that share no word with one before them."""
    kept: list[_Passage] = []
    for one in passages:
        if all(one.begin > k.end + 1 or k.begin > one.end + 1 for k in kept):
            kept.append(one)
    return kept


class LicenceScanner:
    """Compares the passages of documents with licence templates."""

    def __init__(self, templates: list[tuple[str, str, list[str]]] = TEMPLATES, threshold: float = THRESHOLD):
        self.threshold = threshold
        self.names = [name for name, _, _ in templates]
        sets = [np.unique(_bigrams(text.encode())[0]) for _, text, _ in templates]
        self.sizes = np.array([len(s) for s in sets])
        self.known = np.unique(np.concatenate(sets))
        self.within = np.zeros((len(self.known), len(sets)), dtype=bool)
        for i, own in enumerate(sets):
            self.within[np.searchsorted(self.known, own), i] = True
        self.telling = [np.unique(np.concatenate([_bigrams(p.encode())[0] for p in phrases])) if phrases else None for _, _, phrases in templates]

    def _passages(self, template: int, grams: np.ndarray, matches: np.ndarray, before: np.ndarray) -> list[_Passage]:
        """The passages near enough to a template, given which bigrams match it and where each last stood before."""
        size, telling = int(self.sizes[template]), self.telling[template]
        tells = None if telling is None else np.isin(grams, telling)
        if tells is not None and len(np.unique(grams[tells])) < len(telling):
            return []
        most = size_bounds(size, self.threshold)[1]
        found = []
        for begin in np.flatnonzero(matches & ~np.concatenate([[False], matches[:-1]])).tolist():
            span = 2 * size + 8
            while True:
                new = before[begin : begin + span] < begin
                sizes = np.cumsum(new)
                if sizes[-1] > most or begin + span >= len(matches):
                    break
                span *= 2
            shared = np.cumsum(new & matches[begin : begin + span])
            scores = 2 * shared / (sizes + size)
            if tells is not None:
                scores[np.cumsum(new & tells[begin : begin + span]) < len(telling)] = 0
            best = int(np.argmax(scores))
            if scores[best] >= self.threshold:
                excess = float(2 * shared[best] - self.threshold * (sizes[best] + size))
                found.append(_Passage(template, float(scores[best]), excess, begin, begin + best))
        return _apart(sorted(found, key=lambda p: (-p.score, p.begin)))

    def find(self, text: bytes) -> list[Match]:
        """The licences that a text states, in the order of their best passages."""
        grams, starts = _bigrams(text)
        if not len(grams):
            return []
        at = np.minimum(np.searchsorted(self.known, grams), len(self.known) - 1)
        hits = self.known[at] == grams
        # A passage holds no more of a template than the whole text does.
        shared = self.within[np.unique(at[hits])].sum(axis=0)
        able = np.flatnonzero(shared >= size_bounds(self.sizes, self.threshold)[0])
        if not len(able):
            return []
        order = np.argsort(grams, kind="stable")
        before = np.full(len(grams), -1)
        again = grams[order[1:]] == grams[order[:-1]]
        before[order[1:][again]] = order[:-1][again]
        found = [p for t in able.tolist() for p in self._passages(t, grams, hits & self.within[at, t], before)]
        best: dict[str, _Passage] = {}
        for passage in _apart(sorted(found, key=lambda p: (-round(p.excess, 6), -p.score, p.template, p.begin))):
            best.setdefault(self.names[passage.template], passage)
        breaks = np.flatnonzero(np.frombuffer(text, np.uint8) == 0x0A)
        words = word_hashes(text.lower().translate(_PLAIN))[1]
        line = lambda word: int(np.searchsorted(breaks, words[word]))
        return [Match(name, p.score, line(p.begin), line(p.end + 1)) for name, p in sorted(best.items(), key=lambda x: x[1].begin)]


def licence_column(text: Column | str, threshold: float = THRESHOLD) -> Column:
    """The licences that a text column states: an array of ``licence``, ``score``, ``first_line`` and ``last_line``."""
    fields = pa.list_(pa.struct([("licence", pa.string()), ("score", pa.float64()), ("first_line", pa.int32()), ("last_line", pa.int32())]))

    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = LicenceScanner(threshold=threshold)
        for texts in batches:
            yield pa.array([[vars(m) for m in scanner.find(t)] for piece in pieces(texts) for t in piece], fields)

    return F.arrow_udf(scan, "array<struct<licence string, score double, first_line int, last_line int>>")(text)


def find_licences(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Each ``doc_id`` with every ``licence`` it states, the match's ``score`` and the lines it spans."""
    found = docs.select("doc_id", licence_column("text", threshold).alias("matches"))
    return found.select("doc_id", F.explode_outer("matches").alias("match")).select("doc_id", "match.*")
