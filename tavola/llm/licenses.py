"""License notices in texts, by an exact set-similarity join with notice templates.

A text is cut into overlapping blocks, twice as long as a template. A block
meets a template if it holds at least the template's share of distinct words.
All template words are put in one order, the rarest of the corpus first. A
block that meets a template must then hold one of the template's first few
words (prefix filter), enough template words at all (length filter), and enough
of them from the first common word on (positional filter). Only blocks that
pass are compared word by word, so no block that meets a template is missed.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Lower-cases A-Z and turns ASCII signs into spaces; bytes of other characters stay.
PLAIN = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 0x20 for b in range(0x80)) + bytes(range(0x80, 0x100))


def words_of(text: str | None) -> list[bytes]:
    return text.encode().translate(PLAIN).split() if text else []


@dataclass(frozen=True)
class Template:
    """A notice to look for.

    A block meets it with ``containment`` of its distinct words. A ``phrase``
    must also stand there word for word.
    """

    label: str
    text: str
    containment: float = 0.8
    phrase: bool = False

    @property
    def words(self) -> list[bytes]:
        return words_of(self.text)


#: Short statements that name a license outright.
STATEMENTS = (
    Template("mit", "under the mit license", 1.0, phrase=True),
    Template("apache-2", "apache license version 2", 1.0, phrase=True),
    Template("cc-by-nc", "cc by nc", 1.0, phrase=True),
)
#: Customary notices of widespread licenses, which authors shorten and adapt.
NOTICES = (
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files, to deal in the Software without restriction",
    ),
    Template(
        "apache-2",
        "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance with the License",
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
    ),
    # These two differ in one word, so all are needed.
    Template("cc-by-nc", "Creative Commons Attribution NonCommercial", 1.0),
    Template("cc-by-sa", "Creative Commons Attribution ShareAlike", 1.0),
    Template("gpl", "Licensed under the GNU General Public License, version"),
    Template("gpl", "under the terms of the GNU General Public License as published by the Free Software Foundation"),
    Template("mpl-2", "subject to the terms of the Mozilla Public License, v. 2.0"),
)


@dataclass(frozen=True)
class _Rule:
    """A template with its words as places in the common order."""

    template: Template
    words: list[bytes]
    order: list[int]
    least: int

    @property
    def prefix(self) -> list[int]:
        """Places of the rarest words; a block without any of them holds too few of the rest."""
        return self.order[: len(self.order) - self.least + 1]


@dataclass
class Finder:
    """Finds the blocks of texts that meet a template; ``counts`` has the texts that hold each template word."""

    templates: Iterable[Template]
    counts: dict[bytes, int]
    place: dict[bytes, int] = field(init=False)
    rules: list[_Rule] = field(init=False)
    first_words: dict[bytes, list[int]] = field(init=False)

    def __post_init__(self) -> None:
        templates = [t for t in self.templates if t.words]
        known = {word for t in templates for word in t.words}
        self.place = {w: i for i, w in enumerate(sorted(known, key=lambda w: (self.counts.get(w, 0), w)))}
        self.rules, self.first_words = [], {}
        for template in templates:
            order = sorted({self.place[w] for w in template.words})
            # Less a hair, so that 0.8 of 10 words is 8 and not 9.
            least = max(1, math.ceil(template.containment * len(order) - 1e-9))
            rule = _Rule(template, template.words, order, least)
            self.rules.append(rule)
            names = {self.place[w]: w for w in rule.words}
            for place in rule.prefix:
                self.first_words.setdefault(names[place], []).append(len(self.rules) - 1)

    def share(self, rule: _Rule, block: list[bytes]) -> float:
        """Share of the template's distinct words in the block, 0 below the template's own limit."""
        held = {self.place[w] for w in block if w in self.place}
        first = next((place for place in rule.prefix if place in held), None)
        if first is None or len(held) < rule.least:
            return 0.0
        behind = min(len(rule.order) - bisect_left(rule.order, first), sum(place >= first for place in held))
        if behind < rule.least:
            return 0.0
        common = len(held.intersection(rule.order))
        return common / len(rule.order) if common >= rule.least else 0.0

    def find(self, words: list[bytes]) -> list[tuple[str, bool, int, int, float]]:
        """Label, whether a phrase, start and length in words, and share of the template's words, in text order.

        A phrase is listed once for each place where it stands, a notice once
        for each block that meets it.
        """
        if self.first_words.keys().isdisjoint(words):
            return []
        candidates = {
            (max(at // len(self.rules[number].words) - back, 0), number)
            for at, word in enumerate(words) if word in self.first_words
            for number in self.first_words[word] for back in (0, 1)
        }
        found = []
        for block, number in candidates:
            rule = self.rules[number]
            size = len(rule.words)
            start = block * size
            held = words[start : start + 2 * size]
            share = self.share(rule, held)
            if share and rule.template.phrase:
                found += [
                    (rule.template.label, True, start + at, size, share)
                    for at in range(size) if held[at : at + size] == rule.words
                ]
            elif share:
                found.append((rule.template.label, False, start, len(held), share))
        return sorted(found, key=lambda f: (f[2], f[0], f[1], f[3], f[4]))


def _count_words(docs: DataFrame, words: set[bytes]) -> dict[bytes, int]:
    """How many texts hold each of these words; the result is no larger than the templates."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                seen.update(words.intersection(words_of(text)))
        yield pd.DataFrame({"word": list(seen.keys()), "n": list(seen.values())})

    counted = docs.select("text").mapInPandas(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {bytes(row["word"]): row["n"] for row in counted.collect()}


def find_notices(
    docs: DataFrame, templates: Iterable[Template] = STATEMENTS + NOTICES, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``id``, ``n_words`` and ``notices`` of every row.

    ``notices`` lists ``label``, ``phrase``, ``start``, ``words`` and ``share``
    of every place where a phrase stands and of every block that meets another
    template, in text order. Words are runs of ASCII letters and digits and of
    characters beyond ASCII, with A-Z lower-cased. NULL, empty and wordless
    texts have none; NULL and repeated ids stay. The templates go to every
    executor, so they should be some thousands at most.
    """
    templates = tuple(templates)
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    finder = Finder(templates, _count_words(source, {word for t in templates for word in t.words}))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sizes, notices = [], []
            for text in batch["text"]:
                words = words_of(text)
                sizes.append(len(words))
                notices.append([
                    {"label": label, "phrase": phrase, "start": start, "words": size, "share": share}
                    for label, phrase, start, size, share in finder.find(words)
                ])
            yield pd.DataFrame({"id": batch["id"], "n_words": sizes, "notices": notices})

    kind = source.schema["id"].dataType.simpleString()
    return source.mapInPandas(
        run, f"id {kind}, n_words long, notices array<struct<label:string,phrase:boolean,start:long,words:long,share:double>>"
    )
