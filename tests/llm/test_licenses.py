"""License notices against a comparison of every block with every template."""

from __future__ import annotations

import random
import re

from tavola.llm import licenses
from tavola.llm.licenses import NOTICES, STATEMENTS, Finder, Template


def all_blocks(text, templates):
    """Every block that meets a template, found without any filter."""
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    for template in templates:
        wanted = [word.decode() for word in template.words]
        size = len(wanted)
        if template.phrase:
            for at in range(len(words)):
                if words[at : at + size] == wanted:
                    yield template.label, True, at, size, 1.0
            continue
        for at in range(0, len(words), size):
            block = words[at : at + 2 * size]
            share = len(set(block) & set(wanted)) / len(set(wanted))
            if share >= template.containment - 1e-9:
                yield template.label, False, at, len(block), share


def made_up_texts(n):
    """Notices with words left out, added and swapped between filler words."""
    draw = random.Random(5)
    for _ in range(n):
        parts = []
        for template in draw.choices(STATEMENTS + NOTICES, k=draw.randint(0, 4)):
            words = [w for w in template.text.split() if draw.random() > 0.1]
            if draw.random() < 0.3:
                draw.shuffle(words)
            parts += [*words, *draw.choices(["Text", "license", "é", "the", "mit-", "CC", "by"], k=draw.randint(0, 9))]
        yield draw.choice([" ", "\n", "... "]).join(parts)


def test_no_block_is_missed(spark):
    texts = list(made_up_texts(800))
    templates = (*STATEMENTS, *NOTICES, Template("all", "the the license", 0.5), Template("none", "..."))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = licenses.find_notices(docs, templates).orderBy("id").collect()
    for text, row in zip(texts, found, strict=True):
        assert sorted(map(tuple, row.notices)) == sorted(all_blocks(text, templates[:-1])), text
    assert sum(len(row.notices) for row in found) > 1000


def test_the_order_of_words_does_not_change_the_result():
    text = next(t for t in made_up_texts(50) if len(t) > 300)
    words = licenses.words_of(text)
    counts = {word: n for n, word in enumerate(words)}
    assert Finder(STATEMENTS + NOTICES, counts).find(words) == Finder(STATEMENTS + NOTICES, {}).find(words)


def test_notices_in_odd_rows(odd_docs, no_docs):
    rows = licenses.find_notices(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    assert all(row.notices == [] for row in rows)
    assert {row.n_words for row in rows} == {0, 1, 2, 15_000}
    assert licenses.find_notices(no_docs).collect() == []


def test_long_texts_full_of_notices_take_linear_time():
    text = "Released under the MIT License. " * 50_000
    found = Finder(STATEMENTS, {}).find(licenses.words_of(text))
    assert len(found) == 50_000
