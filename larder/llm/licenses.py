"""Licence scans: which licence texts a document quotes, wholly or in part.

The words of all licence templates form one suffix automaton. Documents are
read through it word by word, which gives at every word the longest template
passage that ends there. Long passages of one template, in its order and close
together, chain into a span; a span that covers enough of the template labels
the document.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from importlib import resources

import numpy as np
from pyspark.sql import DataFrame

from larder.llm.textblock import ALNUM_WORD, TextBlock, grams, map_blocks

# Phrases that name a licence by themselves, and the label of each.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Notices and first conditions of common licences, as their publishers word them. The
# whole texts are in ``license_texts``, a file for each label.
TEMPLATES = (
    ("mit", "Released under the MIT License."),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the "
                   "License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3."),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "General Public License as published by the Free Software Foundation"),
    ("lgpl", "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted"),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("unlicense", "This is free and unencumbered software released into the public domain."),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0."),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0."),
)
MIN_MATCH = 4     # words of the shortest passage that counts
MAX_GAP = 8       # words that may lie between two passages of a span
MIN_COVERED = 0.6  # share of a template that a span must cover
MIN_PARAGRAPH = 12  # words; shorter ones, such as headings, belong to the next


def paragraphs() -> list[tuple[str, str]]:
    """Label and text of every paragraph of the whole licence texts."""
    found = []
    for file in sorted(resources.files("larder.llm").joinpath("license_texts").iterdir(), key=lambda f: f.name):
        text = ""
        for part in re.split(r"\n\s*\n", file.read_text(encoding="utf-8")):
            text = f"{text} {part}"
            if len(re.findall(r"\w+", text)) >= MIN_PARAGRAPH:
                found.append((file.name.removesuffix(".txt"), text))
                text = ""
    return list(dict.fromkeys(found))


def _word_hashes(texts: list[str]) -> list[np.ndarray]:
    block = TextBlock.of(texts).lowered()
    start, end, owner = block.words(ALNUM_WORD)
    return np.split(block.hashes(start, end), np.searchsorted(owner, np.arange(1, len(texts))))


class SuffixAutomaton:
    """All passages of several word sequences, each found in one step per word."""

    def __init__(self, sequences: list[list[int]]):
        self.steps: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.ends: list[set[tuple[int, int]]] = [set()]
        for which, words in enumerate(sequences):
            last = 0
            for at, word in enumerate(words):
                last = self._extend(last, word)
                self.ends[last].add((which, at + 1))
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__, reverse=True):
            self.ends[self.link[state]] |= self.ends[state]

    def _state(self, length: int, steps: dict[int, int], link: int) -> int:
        self.steps.append(steps)
        self.length.append(length)
        self.link.append(link)
        self.ends.append(set())
        return len(self.link) - 1

    def _split(self, before: int, word: int) -> int:
        """The state of exactly the passages that extend ``before`` by ``word``."""
        after = self.steps[before][word]
        if self.length[after] == self.length[before] + 1:
            return after
        copy = self._state(self.length[before] + 1, dict(self.steps[after]), self.link[after])
        self.link[after] = copy
        while before >= 0 and self.steps[before].get(word) == after:
            self.steps[before][word] = copy
            before = self.link[before]
        return copy

    def _extend(self, last: int, word: int) -> int:
        if word in self.steps[last]:
            return self._split(last, word)
        new = self._state(self.length[last] + 1, {}, 0)
        while last >= 0 and word not in self.steps[last]:
            self.steps[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def passages(self, words: list[int]) -> Iterator[tuple[int, int, int]]:
        """(end, length, state) of every longest passage that the next word doesn't continue."""
        state = length = 0
        for at, word in enumerate(words):
            if word not in self.steps[state] and length >= MIN_MATCH:
                yield at, length, state
            while state and word not in self.steps[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.steps[state]:
                state, length = self.steps[state][word], length + 1
        if length >= MIN_MATCH:
            yield len(words), length, state


class LicenseScanner:
    """Finds phrases and template spans in blocks of texts."""

    def __init__(self, templates: tuple[tuple[str, str], ...] | None = None, phrases: dict[str, str] = PHRASES):
        templates = templates or (*TEMPLATES, *paragraphs())
        words = _word_hashes([text for _, text in templates])
        self.labels, self.sizes = [label for label, _ in templates], [len(w) for w in words]
        self.automaton = SuffixAutomaton([w.tolist() for w in words])
        self.seeds = np.unique(np.concatenate([grams(w, np.zeros(len(w)), MIN_MATCH)[0] for w in words]))
        self.phrases = list(zip(_word_hashes(list(phrases)), phrases.values()))

    def spans(self, words: np.ndarray, seeds: np.ndarray) -> list[tuple[str, float, int, int]]:
        """(label, share covered, first word, end word) of the template spans of one text.

        ``seeds`` are the places where ``MIN_MATCH`` words stand as in some template;
        only passages through them can be long enough. Licences share wordings: of spans
        that overlap, those of the licence that covers most of the text count.
        """
        chains: dict[int, list[tuple[int, int, int, int]]] = {}
        found, covers = [], Counter()

        def close(which: int, chain: tuple[int, int, int, int]) -> None:
            first, end, _, covered = chain
            if covered >= MIN_COVERED * self.sizes[which]:
                found.append((self.labels[which], covered / self.sizes[which], first, end))
                covers[self.labels[which]] += covered

        for run in np.split(seeds, np.flatnonzero(np.diff(seeds) > 1) + 1):
            first = int(run[0])
            for end, length, state in self.automaton.passages(words[first:int(run[-1]) + MIN_MATCH].tolist()):
                end += first
                for which, to in self.automaton.ends[state]:
                    # Each template keeps its open chains; a passage continues the fullest that it fits.
                    fits, rest = [], []
                    for chain in chains.get(which, []):
                        (fits if chain[2] < to and chain[1] < end else rest).append(chain)
                    near = [c for c in fits if end - length - c[1] <= MAX_GAP]
                    for c in fits:
                        if c not in near:
                            close(which, c)
                    best = max(near, key=lambda c: c[3], default=(end - length, 0, 0, 0))
                    new = min(length, to - best[2], end - best[1])
                    chains[which] = [c for c in near if c is not best] + [
                        c for c in rest if end - c[1] <= MAX_GAP + self.sizes[which]] + [
                        (best[0], end, to, best[3] + new)]
        for which, open_chains in chains.items():
            for chain in open_chains:
                close(which, chain)
        most = np.zeros(len(words), np.int64)
        for label, _, first, end in found:
            most[first:end] = np.maximum(most[first:end], covers[label])
        return [s for s in found if most[s[2]:s[3]].max() == covers[s[0]]]

    def scan(self, block: TextBlock) -> dict[str, list | np.ndarray]:
        """Phrase places and template spans of every text of a block."""
        low = block.lowered()
        start, end, owner = low.words(ALNUM_WORD)
        words = low.hashes(start, end)
        begins = np.searchsorted(owner, np.arange(block.n + 1))
        places: list[list[tuple[int, str]]] = [[] for _ in range(block.n)]
        for phrase, label in self.phrases:
            m = max(0, len(words) - len(phrase) + 1)
            hit = np.flatnonzero(words[:m] == phrase[0])
            hit = hit[owner[hit] == owner[hit + len(phrase) - 1]]
            for k, word in enumerate(phrase):
                hit = hit[words[hit + k] == word]
            for at, text in zip(hit.tolist(), owner[hit].tolist()):
                places[text].append((at - int(begins[text]), label))
        codes, first = grams(words, owner, MIN_MATCH)
        slot = np.minimum(np.searchsorted(self.seeds, codes), len(self.seeds) - 1)
        seeds = first[self.seeds[slot] == codes]
        spans: list[list[tuple[str, float, int, int]]] = [[] for _ in range(block.n)]
        for text in np.unique(owner[seeds]).tolist():
            own = seeds[np.searchsorted(seeds, begins[text]):np.searchsorted(seeds, begins[text + 1])]
            spans[text] = self.spans(words[begins[text]:begins[text + 1]], own - begins[text])
        return {"n_words": block.count(owner),
                "phrases": [[{"label": label, "word": at} for at, label in sorted(p)] for p in places],
                "spans": [[dict(zip(("label", "covered", "first_word", "end_word"), s)) for s in sorted(x)]
                          for x in spans]}


def scan_licenses(documents: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  scanner: LicenseScanner | None = None) -> DataFrame:
    """Licence phrases and quoted licence texts of every row, in one pass without a shuffle.

    Columns: ``doc_id``, ``n_words``, ``phrases`` (label and first word of each
    place) and ``spans`` (label, share of the template covered, first and end word).
    Words are runs of letters and digits without regard to the case of A-Z. A null
    text counts as empty; repeated rows are scanned each; null ids stay null.
    """
    scanner = scanner or LicenseScanner()
    return map_blocks(documents, text, [doc_id],
                      "n_words long, phrases array<struct<label:string,word:long>>, "
                      "spans array<struct<label:string,covered:double,first_word:long,end_word:long>>", scanner.scan)
