"""Licence notices in texts, found with a generalised suffix automaton.

The automaton holds every run of words of all templates. Streaming a text
through it gives, at each word, the longest run of template words that ends
there (the matching statistics). Long runs that follow one another in a
template are chained into spans, so a notice is found despite small edits.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from blotter.llm import text as tx

#: Exact phrases that name a licence.
PHRASES = {"mit": "under the mit license", "apache-2": "apache license version 2", "cc-by-nc": "cc by nc"}

#: Conditions of Creative Commons licences, as they are written.
_CONDITIONS = (
    ("", "", "-noncommercial -non -nc -sharealike -share -sa -noderivatives -noderivs -no -nd"),
    *(("-nc", w, "-sharealike -share -sa -noderivatives -noderivs -no -nd") for w in ("noncommercial", "non commercial")),
    *(("-sa", w, "-noncommercial -non -nc -noderivatives -noderivs -no -nd") for w in ("sharealike", "share alike")),
    *(("-nd", w, "-noncommercial -non -nc -sharealike -share -sa") for w in ("noderivatives", "no derivatives")),
    *(("-nc-sa", w, "-noderivatives -noderivs -no -nd") for w in ("noncommercial sharealike", "non commercial share alike")),
    *(("-nc-nd", w, "-sharealike -share -sa") for w in ("noncommercial noderivatives", "non commercial no derivatives")),
)

#: Notices whose wording may vary a little, but for the words in brackets. Words after a minus tell of another licence.
NOTICES = (
    ("gpl-2", "licensed under the gnu general public license [version 2]"),
    ("gpl-3", "licensed under the gnu general public license [version 3]"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the [gnu general public license]"),
    ("lgpl", "under the terms of the gnu [lesser] general public license as published by the free software foundation"),
    ("lgpl", "under the terms of the gnu [library] general public license as published by the free software foundation"),
    ("agpl", "under the terms of the gnu [affero] general public license as published by the free software foundation"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("apache-2", "licensed under the [apache] license version 2 0 the license you may not use this file except in compliance with the license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("mpl-2", "this source code form is subject to the terms of the [mozilla] public license v 2 0"),
    *((f"cc-by{label}", f"{'' if label else 'this work is '}licensed under a creative commons [attribution {words}".rstrip() + f"] 4 0 international license {others}") for label, words, others in _CONDITIONS),
)

SPANS = "array<struct<label:string,first_word:bigint,end_word:bigint,coverage:double>>"
_SPANS = pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("end_word", pa.int64()), ("coverage", pa.float64())]))


@dataclass
class _State:
    length: int
    link: int = -1
    following: dict[int, int] = field(default_factory=dict)
    #: For each template that holds the state's runs, where one of them ends.
    ends: dict[int, int] = field(default_factory=dict)
    #: Templates that end with the state's longest run or a suffix of it.
    whole: list[int] = field(default_factory=list)


class SuffixAutomaton:
    """All runs of consecutive words of several templates."""

    def __init__(self, templates: Sequence[Sequence[int]]):
        self.states = [_State(0)]
        self.sizes = [len(t) for t in templates]
        for number, words in enumerate(templates):
            last = 0
            for i, word in enumerate(words):
                last = self._extend(last, word)
                self.states[last].ends.setdefault(number, i + 1)
        order = sorted(range(1, len(self.states)), key=lambda s: -self.states[s].length)
        for s in order:
            above = self.states[self.states[s].link]
            for number, end in self.states[s].ends.items():
                above.ends[number] = min(end, above.ends.get(number, end))
        for number, words in enumerate(templates):
            s = 0
            for word in words:
                s = self.states[s].following[word]
            self.states[s].whole.append(number)
        for s in order[::-1]:
            self.states[s].whole += [n for n in self.states[self.states[s].link].whole if n not in self.states[s].whole]

    def _extend(self, last: int, word: int) -> int:
        states = self.states
        old = states[last].following.get(word)
        if old is not None and states[old].length == states[last].length + 1:
            return old
        new = -1
        if old is None:
            new = len(states)
            states.append(_State(states[last].length + 1))
            while last >= 0 and word not in states[last].following:
                states[last].following[word] = new
                last = states[last].link
            if last < 0:
                states[new].link = 0
                return new
            old = states[last].following[word]
            if states[old].length == states[last].length + 1:
                states[new].link = old
                return new
        copy = len(states)
        states.append(_State(states[last].length + 1, states[old].link, dict(states[old].following), dict(states[old].ends)))
        while last >= 0 and states[last].following.get(word) == old:
            states[last].following[word] = copy
            last = states[last].link
        states[old].link = copy
        if new >= 0:
            states[new].link = copy
            return new
        return copy

    def statistics(self, words: Sequence[int]) -> Iterator[tuple[int, int]]:
        """For each word the state and length of the longest template run that ends there."""
        s = length = 0
        states = self.states
        for word in words:
            while s and word not in states[s].following:
                s = states[s].link
                length = states[s].length
            if word in states[s].following:
                s = states[s].following[word]
                length += 1
            yield s, length


class LicenseScanner:
    """Finds phrases and notices in the words of a slice of texts."""

    def __init__(self, phrases: Mapping[str, str], notices: Sequence[tuple[str, str]], least_run: int, gap: int, coverage: float):
        self.labels = [*phrases, *(label for label, _ in notices)]
        self.exact, self.least_run, self.gap, self.coverage = len(phrases), least_run, gap, coverage
        texts = [*phrases.values(), *(t for _, t in notices)]
        templates = [[w.strip("[]") for w in t.split() if w[0] != "-"] for t in texts]
        needed = [t[t.find("[") + 1 : t.find("]")].split() if "[" in t else [] for t in texts]
        others = [[w[1:] for w in t.split() if w[0] == "-"] for t in texts]
        if min(map(len, templates)) < 2:
            raise ValueError("a licence template needs two words at least")
        names = sorted({w for t in (*templates, *others) for w in t})
        _, _, data, at = next(tx.slices(pa.array(names)))
        hashes, _ = tx.word_hashes(data, at, tx.NOT_ALPHANUMERIC)
        self.ids, self.hashes = np.argsort(hashes), np.sort(hashes)
        number = {w: i for i, w in enumerate(names)}
        coded, self.needed, self.others = ([[number[w] for w in t] for t in words] for words in (templates, needed, others))
        self.automaton, self.vocabulary = SuffixAutomaton(coded), len(names)
        self.pairs = np.unique([a * len(names) + b for t in coded for a, b in zip(t, t[1:], strict=False)])

    def scan(self, hashes: np.ndarray, rows: np.ndarray) -> dict[int, tuple[list[tuple[int, int]], list[tuple[str, int, int, float]]]]:
        """By row, for rows with a find: places of phrases (first word in the slice, phrase) and spans of notices."""
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        ids = np.where(self.hashes[at] == hashes, self.ids[at], -1)
        # Runs of two and more words lie where neighbours are neighbours in a template, too.
        pair = np.where((ids[:-1] >= 0) & (ids[1:] >= 0) & (rows[:-1] == rows[1:]), ids[:-1] * self.vocabulary + ids[1:], -1)
        hit = np.r_[False, np.isin(pair, self.pairs), False]
        begins, ends = np.flatnonzero(hit[1:] & ~hit[:-1]), np.flatnonzero(hit[:-1] & ~hit[1:]) + 1
        found: dict[int, tuple[list, list]] = {}
        runs: dict[int, list[tuple[int, int, int]]] = {}
        states, sizes = self.automaton.states, self.automaton.sizes
        for begin, end in zip(begins.tolist(), ends.tolist(), strict=True):
            row, before = int(rows[begin]), (0, 0)
            for i, (s, length) in enumerate([*self.automaton.statistics(ids[begin:end].tolist()), (0, 0)]):
                if length <= before[1] and before[1] >= self.least_run:
                    runs.setdefault(row, []).append((begin + i - before[1], before[1], before[0]))
                for number in states[s].whole:
                    if number < self.exact and length >= sizes[number]:
                        found.setdefault(row, ([], []))[0].append((begin + i + 1 - sizes[number], number))
                before = (s, length)
        for row, matches in runs.items():
            if spans := self._chain(matches, ids):
                found.setdefault(row, ([], []))[1].extend(spans)
        return found

    def _tells(self, number: int, words: list[int]) -> bool:
        """Whether the words hold those that set the notice apart, in a row, and none that tell of another licence."""
        needed = self.needed[number]
        return not set(words) & set(self.others[number]) and any(words[i : i + len(needed)] == needed for i in range(len(words) - len(needed) + 1))

    def _chain(self, matches: list[tuple[int, int, int]], ids: np.ndarray) -> list[tuple[str, int, int, float]]:
        """Join runs that follow one another in the text and in a template; keep spans that cover enough of it and tell the licence."""
        spans = []
        open_spans: dict[int, list[int]] = {}  # template: first word, end word, end in the template, words covered

        def close(number: int) -> None:
            first, end, _, covered = open_spans.pop(number)
            if covered >= self.coverage * self.automaton.sizes[number] and self._tells(number, ids[first:end].tolist()):
                spans.append((self.labels[number], first, end, covered / self.automaton.sizes[number]))

        for start, length, state in matches:
            for number, end in self.automaton.states[state].ends.items():
                if number < self.exact:
                    continue
                if number in open_spans:
                    span = open_spans[number]
                    new = min(start + length - span[1], end - span[2], length)
                    if start - span[1] <= self.gap and new > 0:
                        span[1], span[2], span[3] = start + length, end, span[3] + new
                        continue
                    if new <= 0 and start + length <= span[1]:
                        continue
                    close(number)
                open_spans[number] = [start, start + length, end, length]
        for number in list(open_spans):
            close(number)
        return spans


def scan_licenses(
    docs: DataFrame, phrases: Mapping[str, str] = PHRASES, notices: Sequence[tuple[str, str]] = NOTICES,
    least_run: int = 3, gap: int = 8, coverage: float = 0.8,
) -> DataFrame:
    """Licences named in every text, one row per row of ``docs``.

    Words are runs of letters and digits, ASCII in lower case. Returns
    ``doc_id``, ``n_words``, ``n_base`` (places of phrases), ``first_word`` and
    ``last_word`` (smallest and largest word at which one starts, from 0, else
    null), ``base_labels`` (of the phrases), ``labels`` (of phrases and notices;
    both distinct, sorted, joined by commas, empty if there are none), ``score``
    (1 with a phrase, else the largest share of a notice that is covered) and
    ``spans`` (of notices). Notices are chained from runs of ``least_run`` words
    with at most ``gap`` other words between them. Words of a notice in brackets
    have to stand in the text as they are, those after a minus must not stand
    within the notice. A null text is empty.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = LicenseScanner(phrases, notices, least_run, gap, coverage)
        for batch in batches:
            out: list[tuple] = []
            for begin, end, data, at in tx.slices(batch.column(1)):
                hashes, rows = tx.word_hashes(data, at, tx.NOT_ALPHANUMERIC)
                sizes = np.bincount(rows, minlength=end - begin)
                first = (np.cumsum(sizes) - sizes).tolist()
                found = scanner.scan(hashes, rows)
                for row, n in enumerate(sizes.tolist()):
                    if row not in found:
                        out.append((n, 0, None, None, "", "", 0.0, []))
                        continue
                    places, spans = found[row]
                    starts = [p - first[row] for p, _ in places]
                    base = {scanner.labels[k] for _, k in places}
                    every = base | {s[0] for s in spans}
                    score = 1.0 if base else max(s[3] for s in spans)
                    shown = [{"label": s[0], "first_word": s[1] - first[row], "end_word": s[2] - first[row], "coverage": s[3]} for s in sorted(spans, key=lambda s: s[1:3])]
                    out.append((n, len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted(base)), ",".join(sorted(every)), score, shown))
            kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64(), _SPANS]
            columns = zip(*out, strict=True) if out else [[]] * 8
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(list(c), k) for c, k in zip(columns, kinds, strict=True))], ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "spans"])

    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double, spans {SPANS}")
