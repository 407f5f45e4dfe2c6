"""Licence notices in whole texts.

All notice templates go into one suffix automaton over word numbers, with the
templates a state occurs in. A text is streamed through it: at each word the
automaton knows the longest stretch of words ending there that stands in some
template. Long stretches that follow each other in the same template are
chained, also across small edits, and the share of the template that a chain
covers decides whether the text carries that licence. Set phrases are looked
up word by word beside that.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Callable
from itertools import repeat

import numpy as np
from pyspark.sql import Column

from recordyard.llm.words import plain_words, text_function

# Phrases that name a licence by themselves.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# The usual wording of notices, as published with the licences.
TEMPLATES = [
    ("mit", "Released under the MIT License."),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("apache-2", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file "
                 "except in compliance with the License."),
    ("apache-2", "Licensed under the Apache License, Version 2.0."),
    ("apache-1.1", "Licensed under the Apache License, Version 1.1."),
    ("gpl", "This work is licensed under the GNU General Public License"),
    ("lgpl", "This work is licensed under the GNU Lesser General Public License"),
    ("agpl", "This work is licensed under the GNU Affero General Public License"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "General Public License as published by the Free Software Foundation"),
    ("lgpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
             "Lesser General Public License as published by the Free Software Foundation"),
    ("agpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
             "Affero General Public License as published by the Free Software Foundation"),
    ("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
            "is hereby granted"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("cc-by-nd", "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License"),
    ("cc-by-nc", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("cc-by-nc-sa", "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 "
                    "International License"),
    ("cc-by-nc-nd", "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 "
                    "International License"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0."),
]

_FOUND = ("n_words long, n_base long, first_word long, last_word long, base_labels array<string>, "
          "labels array<string>, score double, "
          "spans array<struct<label: string, start: int, stop: int, covered: double>>")


class SuffixAutomaton:
    """The shared suffix automaton of several sequences of word numbers."""

    def __init__(self, sequences: list[list[int]]) -> None:
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.ends: list[dict[int, int]] = [{}]  # per state: sequence -> first place where it ends
        for number, sequence in enumerate(sequences):
            last = 0
            for place, word in enumerate(sequence, 1):
                last = self._extend(last, word)
                self.ends[last].setdefault(number, place)
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__, reverse=True):
            above = self.ends[self.link[state]]
            for number, place in self.ends[state].items():
                above[number] = min(place, above.get(number, place))

    def _add(self, length: int, link: int, following: dict[int, int]) -> int:
        self.next.append(dict(following))
        self.link.append(link)
        self.length.append(length)
        self.ends.append({})
        return len(self.next) - 1

    def _split(self, state: int, word: int) -> int:
        """The state for exactly the longest stretch at ``state`` plus ``word``."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        short = self._add(self.length[state] + 1, self.link[target], self.next[target])
        self.link[target] = short
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = short
            state = self.link[state]
        return short

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new, state = self._add(self.length[last] + 1, 0, {}), last
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._split(state, word)
        return new

    def matches(self, words: list[int], least: int) -> list[tuple[int, int, dict[int, int]]]:
        """Longest stretches of at least ``least`` words that occur in a
        sequence: (start, stop, sequence -> its first end there)."""
        out, state, length = [], 0, 0
        for place, word in enumerate([*words, -1]):
            if word not in self.next[state] and length >= least:
                out.append((place - length, place, self.ends[state]))
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
        return out


def _scanner(phrases: dict[str, str], templates: list[tuple[str, str]], least: int, gap: int,
             share: float) -> Callable[[bytes], tuple]:
    numbers: dict[bytes, int] = {}

    def numbered(text: str) -> list[int]:
        return [numbers.setdefault(w, len(numbers) + 1) for w in plain_words(text.encode())]

    sequences = [numbered(text) for _, text in templates]
    automaton = SuffixAutomaton(sequences)
    fixed = [(np.array(numbered(phrase)), label) for phrase, label in phrases.items()]

    def chained(ids: np.ndarray) -> list[tuple[str, int, int, float]]:
        """Template spans: matches in the same order in text and template. Of
        spans that overlap, only the best covered one counts."""
        known = np.flatnonzero(np.diff(np.concatenate(([0], ids > 0, [0]))))
        chains: dict[int, list[int]] = {}  # sequence -> [start, stop, end in it, words covered]
        spans = []

        def close(number: int) -> None:
            start, stop, _, covered = chains.pop(number)
            score = covered / (len(sequences[number]) + stop - start - covered)  # inserted words count against it
            if covered >= least and score >= share:
                spans.append((templates[number][0], start, stop, score))

        for begin, end in known.reshape(-1, 2).tolist():
            if end - begin < least:
                continue
            for start, stop, ends in automaton.matches(ids[begin:end].tolist(), least):
                start, stop = start + begin, stop + begin
                for number, place in ends.items():
                    chain = chains.get(number)
                    if chain and start - chain[1] <= gap and place > chain[2]:
                        fresh = min(stop - max(start, chain[1]), place - chain[2])
                        chains[number] = [chain[0], stop, place, chain[3] + fresh]
                        continue
                    if chain:
                        close(number)
                    chains[number] = [start, stop, place, stop - start]
        for number in list(chains):
            close(number)
        kept: list[tuple[int, int, str, float]] = []
        for label, start, stop, score in sorted(spans, key=lambda s: (-s[3], s[1] - s[2], s[1], s[0])):
            at = bisect(kept, (start, stop))
            if (at == 0 or kept[at - 1][1] <= start) and (at == len(kept) or kept[at][0] >= stop):
                kept.insert(at, (start, stop, label, score))
        return [(label, start, stop, score) for start, stop, label, score in kept]

    def scan(text: bytes) -> tuple:
        words = plain_words(text)
        ids = np.fromiter(map(numbers.get, words, repeat(0)), np.int64, len(words))
        places, base = [], set()
        for phrase, label in fixed:
            if len(ids) < len(phrase):
                continue
            starts = np.flatnonzero(np.all([ids[k:len(ids) - len(phrase) + 1 + k] == word
                                            for k, word in enumerate(phrase)], axis=0)).tolist()
            if starts:
                places += starts
                base.add(label)
        spans = chained(ids)
        return (len(words), len(places), min(places, default=None), max(places, default=None), sorted(base),
                sorted(base | {s[0] for s in spans}), max([float(bool(base)), *(s[3] for s in spans)]), spans)

    return scan


def license_notices(text: Column, phrases: dict[str, str] = PHRASES, templates: list[tuple[str, str]] = TEMPLATES,
                    least: int = 4, gap: int = 6, share: float = 0.75) -> Column:
    """What licences a text names or quotes.

    A struct: ``n_words``; ``n_base``, ``first_word``, ``last_word`` and
    ``base_labels`` for set phrases (word positions from 0, null without one);
    ``labels`` with those found by templates too; ``spans`` in words; and
    ``score``, the largest covered share, 1 with a set phrase. A chain joins
    stretches of at least ``least`` words with gaps of up to ``gap`` words and
    counts if it covers ``share`` of its template and of the words inserted into
    it. Null and empty texts have no words and score 0; texts of any length are
    scanned whole.
    """
    return text_function(_FOUND, lambda: _scanner(phrases, templates, least, gap, share))(text)
