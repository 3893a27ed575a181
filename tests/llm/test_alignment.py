"""Token alignment against its definition, text by text."""

from __future__ import annotations

import random
from bisect import bisect_left
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest

from tavola.llm import alignment

PARTS = ["a", "B", "12", " ", "  ", "\n", "\t", "é", "'s", "!", "the", "ing", "中文", "<s>", "<|endoftext|>", "🎉", " hello", " x", " ", "▁"]


def made_up_texts(n: int) -> list[str | None]:
    draw = random.Random(3)
    texts = ["".join(draw.choices(PARTS, [5] * 19 + [1], k=draw.randint(0, 15))) for _ in range(n)]
    return [*texts, None, "", " ", "  ", "a ", "ab" * 3000, "one two three " * 500]


@pytest.fixture(scope="module")
def files():
    return alignment.read_vocabularies()


@pytest.mark.parametrize("steps", [1, 3, 256])
def test_merge_path_groups_tokens_at_common_ends(steps):
    draw = random.Random(steps)
    for size in [0, 1, 2, 5, 50, 700]:
        a, b = (sorted({*draw.sample(range(1, 2 * size + 2), size), 3 * size + 3}) for _ in range(2))
        common = sorted(set(a) & set(b))
        for found, ends in zip(alignment.merge_path(np.array(a), np.array(b), steps), (a, b), strict=True):
            assert found.tolist() == [bisect_left(common, end) for end in ends]


def by_definition(texts, files):
    """Rows of the alignment, from the whole texts and one token at a time."""
    tokens = alignment.Tokens(files)
    aligned = []
    for text in texts:
        a = tokens.a.encode(" " + text, add_special_tokens=False).ids if text else []
        b = tokens.b.encode(text) if text else []
        if text and not tokens.whole(text, a, b):
            a = b = []
        ends = [np.cumsum([len(side[n]) for n in ids]).tolist() for side, ids in ((tokens.a_bytes, a), (tokens.b_bytes, b))]
        groups = defaultdict(lambda: ([], []))
        common = sorted(set(ends[0]) & set(ends[1]))
        for side, ids in enumerate((a, b)):
            for n, end in zip(ids, ends[side], strict=True):
                groups[bisect_left(common, end)][side].append(n)
        aligned.append((len(a), len(b), [groups[g] for g in sorted(groups)]))
    links = [Counter((x, y) for a, b in groups for x in a for y in b) for _, _, groups in aligned]
    texts_with = Counter(pair for found in links for pair in found)
    most = defaultdict(int)
    for (x, _), n in texts_with.items():
        most[x] = max(most[x], n)
    for (n_a, n_b, groups), found in zip(aligned, links, strict=True):
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        yield (
            n_a, n_b, len(groups), sum(found.values()),
            sum(n for pair, n in found.items() if texts_with[pair] == most[pair[0]]),
            sum(n * texts_with[pair] for pair, n in found.items()),
            sha256(text.encode()).hexdigest() if text else "",
        )


@pytest.mark.parametrize("common_pairs", [0, 50, 1 << 20])
def test_alignment_agrees_with_its_definition(spark, files, common_pairs):
    texts = made_up_texts(600)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = sorted(alignment.align(docs, files, common_pairs=common_pairs).collect())
    assert [tuple(row[1:]) for row in rows] == list(by_definition(texts, files))


def test_alignment_keeps_odd_rows(files, odd_docs, no_docs):
    rows = alignment.align(odd_docs, files).collect()
    assert len(rows) == odd_docs.count()
    assert all((row.n_a == 0) == (row.groups_sha256 == "") for row in rows)
    assert alignment.align(no_docs, files).collect() == []
