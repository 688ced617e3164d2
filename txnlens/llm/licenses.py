"""License notices in texts, matched against templates with optional and replaceable wording.

A template is the wording of a notice in a small markup: ``[...]`` is wording that
may be left out, ``{n}`` stands for up to n words of any kind (a name, a year).
All templates are compiled into one automaton over words. A notice is accepted
only if every mandatory word stands where the template has it.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlens.llm.textmap import map_texts
from txnlens.sources.tables import read_table

#: Phrases that name a license family, and its label.
FAMILY_PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Labels of the Creative Commons licenses, and their names as spelled out in notices.
CREATIVE_COMMONS = (
    ("cc-by", "attribution"),
    ("cc-by-sa", "attribution sharealike"),
    ("cc-by-sa", "attribution share alike"),
    ("cc-by-nd", "attribution noderivatives"),
    ("cc-by-nd", "attribution noderivs"),
    ("cc-by-nd", "attribution no derivative works"),
    ("cc-by-nc", "attribution noncommercial [sharealike] [share alike] [noderivatives] [noderivs] [no derivative works]"),
)
GPL_HEADER = "redistribute [it] and or modify [it] under the terms [and conditions] of the [gnu] {kind}general public license [as published by the free software foundation] [either]"

#: Whole license texts. Names, clause numbers and a few common variants are free; every condition must be there.
MIT_TEXT = """
    permission is hereby granted free of charge to any person obtaining a copy of this software [and associated documentation files] [the software]
    to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense
    and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions
    the above copyright notice and this permission notice [including the next paragraph] shall be included in all copies or substantial portions of the software
    the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of merchantability
    fitness for a particular purpose and noninfringement in no event shall {12} be liable for any claim damages or other liability
    whether in an action of contract tort or otherwise arising from out of or in connection with the software or the use or other dealings in the software
"""
BSD_CONDITIONS = """
    redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met
    [1] redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer
    [2] redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer
    in the documentation and or other materials provided with the distribution
"""
BSD_NAMES = """
    [3] neither the name of {12} nor the names of [its] [other] contributors may be used to endorse or promote products derived from this software
    without specific prior written permission
"""
BSD_DISCLAIMER = """
    this software is provided by {12} as is and any express or implied warranties including but not limited to the implied warranties of merchantability
    and fitness for a particular purpose are disclaimed in no event shall {12} be liable for any direct indirect incidental special exemplary
    or consequential damages including but not limited to procurement of substitute goods or services loss of use data or profits or business interruption
    however caused and on any theory of liability whether in contract strict liability or tort including negligence or otherwise arising in any way
    out of the use of this software even if advised of the possibility of such damage
"""
ISC_TEXT = """
    permission to use copy modify and [or] distribute this software for any purpose with or without fee is hereby granted
    provided that the above copyright notice and this permission notice appear in all copies
    the software is provided as is and {12} disclaims all warranties with regard to this software including all implied warranties of merchantability and fitness
    in no event shall {12} be liable for any special direct indirect or consequential damages or any damages whatsoever resulting from loss of use data or profits
    whether in an action of contract negligence or other tortious action arising out of or in connection with the use or performance of this software
"""

#: Labels by the identifier that source files give after "SPDX-License-Identifier:".
SPDX = {
    "mit": "mit-notice",
    "apache 2 0": "apache-2.0",
    "gpl 2 0": "gpl-2.0",
    "gpl 3 0": "gpl-3.0",
    "lgpl 2 1": "lgpl-2.1",
    "lgpl 3 0": "lgpl-3.0",
    "agpl 3 0": "agpl-3.0",
    "mpl 2 0": "mpl-2.0",
    "bsd 2 clause": "bsd-2-clause",
    "bsd 3 clause": "bsd-3-clause",
    "isc": "isc",
    "cc by 4 0": "cc-by",
    "cc by sa 4 0": "cc-by-sa",
}

#: Label and wording of notices: license texts, the headers and short forms that stand for them. Each begins with a mandatory word.
NOTICES = (
    ("mit-notice", "released under the [terms of the] mit license"),
    ("mit-notice", MIT_TEXT),
    ("apache-2.0", "licensed under the [terms of the] apache license [version] 2 0"),
    ("gpl-3.0", "licensed under the [terms of the] [gnu] general public license [as published by the free software foundation] [either] version 3 [of the license]"),
    ("gpl-2.0", "licensed under the [terms of the] [gnu] general public license [as published by the free software foundation] [either] version 2 [of the license]"),
    *((f"{name}-{version}.0", f"{GPL_HEADER.format(kind=kind)} version {version}") for name, kind, version in (("gpl", "", 2), ("gpl", "", 3), ("lgpl", "lesser ", 3), ("agpl", "affero ", 3))),
    ("lgpl-2.1", f"{GPL_HEADER.format(kind='lesser ')} version 2 1"),
    ("mpl-2.0", "subject to the terms of the mozilla public license v 2 0"),
    ("bsd-2-clause", BSD_CONDITIONS + BSD_DISCLAIMER),
    ("bsd-3-clause", BSD_CONDITIONS + BSD_NAMES + BSD_DISCLAIMER),
    ("isc", ISC_TEXT),
    *((label, f"spdx license identifier {name}") for name, label in SPDX.items()),
    ("cc-by", "licensed under [a] [the] [creative commons] [cc] [attribution] by 4 0"),
    ("cc-by-sa", "licensed under [a] [the] [creative commons] [cc] by sa 4 0"),
    ("cc-by-nd", "licensed under [a] [the] [creative commons] [cc] by nd 4 0"),
    ("cc-by-nc", "licensed under [a] [the] [creative commons] [cc] by nc [sa] [nd] 4 0"),
    *((label, f"under [the terms of] [a] [the] creative commons {name} {version}") for label, name in CREATIVE_COMMONS for version in ("4 0", "3 0", "2 5", "2 0", "1 0")),
    ("rights-reserved", "copyright {6} all rights reserved"),
)

ANY = None  # the transition that any word takes
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
#: For each byte of lower-cased UTF-8, whether it belongs to a word.
IS_WORD = np.array([48 <= b <= 57 or 97 <= b <= 122 or b >= 128 for b in range(256)])


class Automaton:
    """States with word transitions; ``skips`` are transitions that read nothing."""

    def __init__(self) -> None:
        self.moves: list[dict[bytes | None, list[int]]] = []
        self.skips: list[list[int]] = []
        self.labels: list[str | None] = []
        self.starts: list[int] = []

    def state(self) -> int:
        self.moves.append({})
        self.skips.append([])
        self.labels.append(None)
        return len(self.moves) - 1

    def add(self, label: str, wording: str) -> None:
        """Compile one template and accept it under ``label``."""
        at = self.state()
        self.starts.append(at)
        opened: list[int] = []
        for part in re.findall(r"\[|\]|\{\d+\}|[^\s\[\]{}]+", wording):
            if part == "[":
                opened.append(at)
            elif part == "]":
                self.skips[opened.pop()].append(at)
            elif part[0] == "{":
                end = self.state()
                self.skips[at].append(end)
                for _ in range(int(part[1:-1])):
                    after = self.state()
                    self.moves[at].setdefault(ANY, []).append(after)
                    self.skips[after].append(end)
                    at = after
                at = end
            else:
                after = self.state()
                self.moves[at].setdefault(part.encode(), []).append(after)
                at = after
        self.labels[at] = label

    def closed(self, states: set[int]) -> set[int]:
        """``states`` and all that can be reached from them without reading a word."""
        todo, seen = list(states), set(states)
        while todo:
            for after in self.skips[todo.pop()]:
                if after not in seen:
                    seen.add(after)
                    todo.append(after)
        return seen

    def first_words(self) -> set[bytes]:
        return {word for s in self.closed(set(self.starts)) for word in self.moves[s] if word is not ANY}

    def accepted(self, data: bytes, at: int) -> set[str]:
        """Labels of all templates whose wording begins with the word at byte ``at``."""
        states, found = self.closed(set(self.starts)), set()
        for m in WORD.finditer(data, at):
            states = self.closed({after for s in states for word in (m[0], ANY) for after in self.moves[s].get(word, ())})
            if not states:
                break
            found.update(self.labels[s] for s in states if self.labels[s])
        return found


def compile_templates(templates: tuple[tuple[str, str], ...]) -> tuple[Automaton, re.Pattern]:
    """The automaton of all templates and a pattern for words that can begin one."""
    automaton = Automaton()
    for label, wording in templates:
        automaton.add(label, wording)
    words = b"|".join(sorted(map(re.escape, automaton.first_words())))
    return automaton, re.compile(rb"(?<![0-9a-z\x80-\xff])(?:" + words + rb")(?![0-9a-z\x80-\xff])")


def find_licenses(docs: DataFrame, notices: tuple[tuple[str, str], ...] = NOTICES) -> DataFrame:
    """License wording in every whole text: where families are named and which full notices stand in it.

    Columns: ``doc_id``; ``n_words``; ``places``, the number of family phrases;
    ``first_word`` and ``last_word``, where the first and the last of them begin
    (words from 0, null without any); ``families`` and ``notices``, arrays of distinct sorted labels.
    Case is ignored for A-Z. Null and empty texts have no words. Repeated rows each get their own result.
    """

    def start() -> Callable[[str | None], tuple]:
        families = set(FAMILY_PHRASES.values())
        automaton, begins = compile_templates((*((label, phrase) for phrase, label in FAMILY_PHRASES.items()), *notices))

        def scan(text: str | None) -> tuple:
            data = (text or "").encode("utf-8", "surrogatepass").lower()  # bytes.lower changes A-Z only
            inside = IS_WORD[np.frombuffer(data, np.uint8)]
            word_starts = np.flatnonzero(inside & ~np.concatenate(([False], inside[:-1]))) if data else inside
            places, labels = [], set()
            for m in begins.finditer(data):
                found = automaton.accepted(data, m.start())
                labels |= found
                places += [int(np.searchsorted(word_starts, m.start()))] * len(found & families)
            named = sorted(labels & families)
            return (len(word_starts), len(places), places[0] if places else None, places[-1] if places else None, ",".join(named), ",".join(sorted(labels - families)))

        return scan

    columns = {"n_words": "long", "places": "long", "first_word": "long", "last_word": "long", "families": "string", "notices": "string"}
    listed = lambda name: F.filter(F.split(name, ","), lambda x: x != "").alias(name)
    return map_texts(docs, start, columns).select("doc_id", "n_words", "places", "first_word", "last_word", listed("families"), listed("notices"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which licenses does each document name?

    ``score`` is 1 with a full notice, 0.5 where a license family is only named, else 0.
    """
    found = find_licenses(read_table(spark, data_dir, "documents"))
    return found.select(
        "doc_id",
        "n_words",
        F.col("places").alias("n_base"),
        "first_word",
        "last_word",
        F.array_join("families", ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("families", "notices")), ",").alias("labels"),
        F.when(F.size("notices") > 0, 1.0).when(F.size("families") > 0, 0.5).otherwise(0.0).alias("score"),
    )
