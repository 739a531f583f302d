"""Finds licence texts and notices by marked-up templates.

A template is a licence's wording in which `<<optional>>...<<end>>` may be missing and
`<<any N>>` stands for up to N words of the licensor's own. It compiles into an automaton
over words; a text holds the licence where all mandatory words follow each other exactly.
Case, punctuation and line breaks don't count.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pluvio.llm import text

#: Phrases that name a licence, with its label.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Label and wording of licence texts and of the notices that refer to them.
TEMPLATES = [
    ("mit", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
    associated documentation files (the "Software"), to deal in the Software without restriction, including without
    limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
    Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
    The above copyright notice and this permission notice <<optional>>(including the next paragraph)<<end>> shall be
    included in all copies or substantial portions of the Software.
    The software is provided "as is", without warranty of any kind, express or implied, including but not limited to the
    warranties of merchantability, fitness for a particular purpose and noninfringement. In no event shall the <<any 8>>
    be liable for any claim, damages or other liability, whether in an action of contract, tort or otherwise, arising
    from, out of or in connection with the software or the use or other dealings in the software."""),
    ("mit", "<<optional>>Released<<end>> <<optional>>Licensed<<end>> under the MIT License"),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("gpl", "licensed under the <<optional>>terms of the<<end>> GNU General Public License, version <<any 1>>"),
    ("gpl", """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General
    Public License as published by the Free Software Foundation, either version <<any 4>> or (at your option) any later
    version. This program is distributed in the hope that it will be useful, but without any warranty; without even the
    implied warranty of merchantability or fitness for a particular purpose."""),
    ("bsd", """Redistribution and use in source and binary forms, with or without modification, are permitted provided
    that the following conditions are met: <<optional>>1.<<end>> Redistributions of source code must retain the above
    copyright notice, this list of conditions and the following disclaimer. <<optional>>2.<<end>> Redistributions in
    binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the
    documentation and/or other materials provided with the distribution. <<optional>>3. Neither the name of <<any 12>>
    nor the names of its contributors may be used to endorse or promote products derived from this software without
    specific prior written permission.<<end>>
    This software is provided by <<any 12>> "as is" and any express or implied warranties, including, but not limited to,
    the implied warranties of merchantability and fitness for a particular purpose are disclaimed. In no event shall
    <<any 12>> be liable for any direct, indirect, incidental, special, exemplary, or consequential damages (including,
    but not limited to, procurement of substitute goods or services; loss of use, data, or profits; or business
    interruption) however caused and on any theory of liability, whether in contract, strict liability, or tort
    (including negligence or otherwise) arising in any way out of the use of this software, even if advised of the
    possibility of such damage."""),
    ("isc", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
    hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
    The software is provided "as is" and <<any 8>> disclaims all warranties with regard to this software including all
    implied warranties of merchantability and fitness. In no event shall <<any 8>> be liable for any special, direct,
    indirect, or consequential damages or any damages whatsoever resulting from loss of use, data or profits, whether in
    an action of contract, negligence or other tortious action, arising out of or in connection with the use or
    performance of this software."""),
    ("cc-by-nc", """Licensed under <<optional>>a<<end>> <<optional>>the<<end>> <<optional>>Creative Commons<<end>> CC BY-NC
    <<optional>>SA<<end>> <<optional>>ND<<end>> <<any 2>>"""),
    ("cc-by", "Licensed under <<optional>>the<<end>> CC BY 4.0"),
]


def word_hashes(body: str) -> np.ndarray:
    data = np.frombuffer(body.encode(), np.uint8)
    words = text.find_words(data, np.array([0, len(data)]), text.PUNCTUATION)
    return text.hash_spans(data, words.starts, words.ends)


@dataclass
class Automaton:
    """States 0 to `end`; a state moves on a given word, on any word, or without one."""

    word: dict[int, tuple[int, int]] = field(default_factory=dict)
    wild: dict[int, int] = field(default_factory=dict)
    free: dict[int, list[int]] = field(default_factory=dict)
    end: int = 0

    def closure(self, states: set[int]) -> set[int]:
        """The states and all that they reach without a word."""
        todo, reached = list(states), set(states)
        while todo:
            for state in self.free.get(todo.pop(), ()):
                if state not in reached:
                    reached.add(state)
                    todo.append(state)
        return reached

    def starts(self) -> set[int]:
        """Words that a match can begin with."""
        return {self.word[s][0] for s in self.closure({0}) if s in self.word}

    def match(self, words: np.ndarray) -> int | None:
        """Number of words of the longest match that begins at the first word."""
        states, longest = self.closure({0}), None
        for n in range(len(words) + 1):
            if self.end in states:
                longest = n
            if n == len(words) or not states:
                break
            word = int(words[n])
            moved = {self.word[s][1] for s in states if s in self.word and self.word[s][0] == word}
            states = self.closure(moved | {self.wild[s] for s in states if s in self.wild})
        return longest


def compile_template(template: str) -> Automaton:
    """The automaton of a template; optional regions may hold others."""
    machine, opened = Automaton(), []
    for mark, number, wording in re.findall(r"<<(optional|end|any (\d+))>>|((?:(?!<<).)+)", template, re.DOTALL):
        if mark == "optional":
            opened.append(machine.end)
        elif mark == "end":
            machine.free.setdefault(opened.pop(), []).append(machine.end)
        elif mark:
            first = machine.end
            for state in range(first, first + int(number)):
                machine.wild[state] = state + 1
                machine.free.setdefault(state, []).append(first + int(number))
            machine.end += int(number)
        for word in word_hashes(wording).tolist():
            machine.word[machine.end] = word, machine.end + 1
            machine.end += 1
    if opened:
        raise ValueError(f"an optional region does not end: {template[:60]}")
    return machine


def phrase_places(hashes: np.ndarray, phrase: np.ndarray) -> np.ndarray:
    """Word numbers where a phrase's words stand consecutively."""
    at = np.flatnonzero(hashes[: max(0, len(hashes) - len(phrase) + 1)] == phrase[0])
    for k in range(1, len(phrase)):
        at = at[hashes[at + k] == phrase[k]]
    return at


SCAN = "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"


def scan_licenses(docs: DataFrame, templates: list[tuple[str, str]] | None = None) -> DataFrame:
    """Licences named or granted in each text, one row per document.

    `docs` has an integer doc_id and a text. n_base counts the places of licence phrases,
    first_word and last_word are the smallest and largest (NULL without one), base_labels
    are the phrases' labels and labels also those of matching templates. score is 1 if a
    template matches, 0.5 if only a phrase occurs, else 0. NULL counts as empty text.
    """
    machines = [(label, compile_template(t)) for label, t in templates or TEMPLATES]
    compiled = [(label, machine, machine.starts()) for label, machine in machines]
    phrases = [(label, word_hashes(phrase)) for phrase, label in PHRASES.items()]
    starts = np.array(sorted({w for _, _, own in compiled for w in own}), np.uint64)

    def row(hashes: np.ndarray, candidates: np.ndarray) -> tuple:
        found = [(label, phrase_places(hashes, phrase)) for label, phrase in phrases]
        places = np.concatenate([at for _, at in found])
        base = {label for label, at in found if len(at)}
        matched = {label for label, machine, own in compiled
                   if any(int(hashes[c]) in own and machine.match(hashes[c:]) for c in candidates)}
        return (len(hashes), len(places), int(places.min()) if len(places) else None, int(places.max()) if len(places) else None,
                ",".join(sorted(base)), ",".join(sorted(base | matched)), 1.0 if matched else 0.5 if base else 0.0)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.split()[0] for c in SCAN.split(", ")]
        kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
        for batch in batches:
            rows = []
            for begin, end, data, offsets in text.slices(batch.column(1)):
                words = text.find_words(data, offsets, text.PUNCTUATION)
                hashes = text.hash_spans(data, words.starts, words.ends)
                candidates = np.flatnonzero(np.isin(hashes, starts))
                low = np.searchsorted(candidates, words.first)
                for i in range(end - begin):
                    own = hashes[words.first[i] : words.first[i + 1]]
                    rows.append(row(own, candidates[low[i] : low[i + 1]] - words.first[i]))
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array([r[k] for r in rows], t) for k, t in enumerate(kinds))], names)

    return docs.selectExpr("cast(doc_id AS long) doc_id", "text").mapInArrow(scan, SCAN)
