"""Near duplicates against brute force on small rows made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tavola.llm import embeddings, minhash, passages, simhash
from tavola.llm.components import connected_components


def components(close: np.ndarray) -> list[int]:
    root = np.arange(len(close))
    close = close | np.eye(len(close), dtype=bool)
    while True:
        low = np.array([root[row].min() for row in close])
        if (low == root).all():
            return root.tolist()
        root = low


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, k) for k in range(101, 140)] + [(200, 201), (201, 200), (5, 5), (None, 7)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect())
    assert found == {**{i: 0 for i in range(21)}, **{k: 100 for k in range(100, 140)}, 200: 200, 201: 200}


def test_fingerprints_link_at_two_bits_in_small_and_large_buckets(spark):
    draw = random.Random(3)
    prints = []
    for size in (1, 5, 400):
        centre = draw.getrandbits(64)
        prints += [centre] + [centre ^ sum(1 << b for b in draw.sample(range(64), draw.randint(1, 4))) for _ in range(size)]
    prints = list(dict.fromkeys(prints))
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    rows = spark.createDataFrame(list(enumerate(signed)), "rep long, fingerprint long")
    values = np.array(prints, dtype=np.uint64)
    for distance in (1, 2):
        links = simhash.near_links(rows, distance)
        found = {i: i for i in range(len(prints))} | dict(connected_components(links, "a", "b").collect())
        close = np.bitwise_count(values[:, None] ^ values) <= distance
        assert [found[i] for i in range(len(prints))] == components(close)


def test_simhash_of_odd_rows(odd_docs, no_docs):
    rows = simhash.near_duplicates(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    found = {r.id: r for r in rows if r.id is not None}
    assert found[0].fingerprint == 0 and found[2].component == 0 and found[4].component == 3
    kept = simhash.keep_one_of_each_group(odd_docs)
    assert kept.columns == odd_docs.columns and kept.where("doc_id = 4").count() == 0
    assert kept.where("doc_id = 3").count() == 2
    assert simhash.near_duplicates(no_docs).count() == 0


def test_vectors_against_brute_force(spark):
    rng = np.random.default_rng(5)
    base = rng.normal(size=(150, 16))
    near = base[:80] + rng.normal(size=(80, 16)) * rng.choice([0.05, 0.3, 0.5], (80, 1))
    vectors = np.concatenate([base, near, base[:10]])
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0] * 3, []]
    rows = [(i, v) for i, v in enumerate(vectors.tolist() + odd)]
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    close = unit @ unit.T >= 0.9
    found = {r.id: r for r in embeddings.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert [found[i].component for i in range(len(vectors))] == components(close)
    assert [found[i].n_links for i in range(len(vectors))] == (close.sum(1) - 1).tolist()
    assert all(found[i].n_links == 0 and found[i].component == i for i in range(len(vectors), len(rows)))
    none = spark.createDataFrame([], "vec_id long, embedding array<double>")
    assert embeddings.near_duplicates(none).count() == 0


@pytest.mark.parametrize("in_block", [1, 3, 20])
def test_blocks_of_tiles_give_all_links(spark, monkeypatch, in_block):
    """Small tiles; a third of the vectors are equal in the first component, where all others are near."""
    monkeypatch.setattr(embeddings, "TILE_ROWS", 40)
    monkeypatch.setattr(embeddings, "tiles_in_block", lambda *_: in_block)
    draw = np.random.default_rng(5)
    vectors = np.repeat(draw.normal(size=(100, 6)), 4, axis=0) + draw.normal(size=(400, 6)) * 0.2
    vectors[::3, 0] = 0
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    close = unit @ unit.T >= 0.9
    rows = spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, embedding array<double>")
    found = {r.id: r for r in embeddings.near_duplicates(rows).collect()}
    assert [found[i].n_links for i in range(400)] == (close.sum(1) - 1).tolist()
    assert [found[i].component for i in range(400)] == components(close)


def test_vectors_of_every_length_are_compared(spark):
    rows = [(i, [float(i == k) for k in range(8)]) for i in range(8)] + [(8, [1.0, 2.0, 3.0]), (9, [1.0, 2.0, 3.0]), (10, [1.0, 2.0, 3.1]), (11, [-1.0, 0.0, 0.0])]
    found = embeddings.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {r.id: (r.n_links, r.component) for r in found} == {
        **{i: (0, i) for i in (*range(8), 11)}, **{i: (2, 8) for i in (8, 9, 10)}
    }


def words(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghij", k=5)) for _ in range(n))


def test_minhash_estimates_jaccard():
    a, b = words(1, 300), words(2, 300)
    assert minhash.likeness(minhash.fingerprint(a), minhash.fingerprint(a)) == 1
    assert minhash.likeness(minhash.fingerprint(a), minhash.fingerprint(b)) < 0.12
    half = minhash.likeness(minhash.fingerprint(a), minhash.fingerprint(a + " " + b))
    assert abs(half - 0.5) < 0.1
    assert minhash.likeness(minhash.fingerprint(""), minhash.fingerprint(None)) == 1
    assert minhash.likeness(minhash.fingerprint(""), minhash.fingerprint(a)) == 0


def test_edit_response_follows_id_order(odd_docs, no_docs):
    rows = minhash.edit_response(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    assert {r.id: r.near_next for r in rows if r.id in (0, 1)} == {0: 1.0, 1: 1.0}
    assert minhash.edit_response(no_docs).count() == 0


def test_repeated_passage_is_cut_once(spark, odd_docs, no_docs):
    shared = words(9, 90)
    texts = [f"{words(i, 60)} {shared} {words(i + 50, 60)}" if i % 3 == 0 else words(i, 150) for i in range(12)]
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in enumerate(texts)], "doc_id long, text string, n_chars long")
    found = passages.repeated_passages(docs).collect()
    assert {r.id for r in found} == {0, 3, 6, 9} and {r.kept_id for r in found} == {0}
    cut = {r.doc_id: r for r in passages.remove_repeats(docs).collect()}
    middle = " ".join(shared.split()[30:60])
    assert [i for i in cut if middle in cut[i].text] == [0]
    assert all(cut[i].text == t for i, t in enumerate(texts) if i % 3 or i == 0)
    assert all(r.n_chars == len(r.text) for r in cut.values())
    assert words(3, 50) in cut[3].text and words(53 + 0, 60)[-200:] in cut[3].text
    assert passages.remove_repeats(odd_docs).count() == odd_docs.count()
    assert passages.remove_repeats(no_docs).columns == odd_docs.columns


def test_a_passage_has_the_same_seeds_anywhere():
    shared = words(4, 200)
    _, alone = passages.seeds(passages.word_hashes(shared))
    _, inside = passages.seeds(passages.word_hashes(f"{words(5, 33)} {shared} {words(6, 17)}"))
    assert len(alone) > 20 and np.isin(alone, inside).all()


def test_every_variant_of_a_much_used_template_is_found(spark):
    template = words(7, 60).split()
    variants = [" ".join([*template[:at], f"changed{i}", *template[at + 1 :]]) for i, at in enumerate([*range(60)] * 5)]
    docs = spark.createDataFrame([(i, f"{words(1000 + i, 40)} {t} {words(2000 + i, 40)}") for i, t in enumerate(variants)], "doc_id long, text string")
    removed = {r.id for r in passages.repeated_passages(docs).where("removed").collect()}
    assert removed == set(range(1, len(variants)))


def copies_within(spark, length: int, changed: int, n: int = 60):
    """Pairs of documents that share a passage of which some words differ; 50 words of their own on each side."""
    rows, draw = [], random.Random(1)
    for i in range(n):
        first = words(10_000 + i, length).split()
        second = list(first)
        for at in draw.sample(range(length), changed):
            second[at] = "changed"
        for k, passage in enumerate((first, second)):
            rows.append((2 * i + k, " ".join([words(20_000 + 4 * i + k, 50), *passage, words(20_002 + 4 * i + k, 50)])))
    return spark.createDataFrame(rows, "doc_id long, text string")


def test_passages_with_altered_words_are_found(spark):
    for length, changed in ((60, 1), (100, 2)):
        found = passages.repeated_passages(copies_within(spark, length, changed)).where("removed").collect()
        assert {r.id for r in found} == set(range(1, 120, 2))
        assert sum(r.words for r in found) > 0.95 * 60 * length


def test_passages_reach_to_their_ends(spark):
    for length in (20, 51):
        found = passages.repeated_passages(copies_within(spark, length, 0)).collect()
        assert sorted((r.id, r.start, r.words, r.kept_id, r.removed) for r in found) == [
            (i, 50, length, i - i % 2, i % 2 == 1) for i in range(120)
        ]


def test_passages_are_found_where_an_earlier_text_holds_their_middle(spark):
    """For each passage, a first document has only 19 words from its middle, in other surroundings."""
    rows = []
    for i in range(100):
        length = (20, 24, 30, 36)[i % 4]
        passage = words(30_000 + i, length).split()
        at = (length - 19) // 2
        for k, shared in enumerate((passage[at : at + 19], passage, passage)):
            rows.append((3 * i + k, " ".join([words(40_000 + 6 * i + k, 50), *shared, words(40_003 + 6 * i + k, 50)])))
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.id, r.start, r.words) for r in found if r.removed) == [
        (3 * i + 2, 50, (20, 24, 30, 36)[i % 4]) for i in range(100)
    ]
    assert {r.kept_id for r in found if r.removed} == set(range(1, 300, 3))


def test_long_passages_are_found_to_an_end_with_many_altered_words(spark):
    """340 equal words, then 50 of which every seventh differs: 0.83 of the shingles agree."""
    rows = []
    for i in range(20):
        first = words(50_000 + i, 390).split()
        second = ["changed" if at >= 340 and at % 7 == 0 else word for at, word in enumerate(first)]
        for k, passage in enumerate((first, second)):
            rows.append((2 * i + k, " ".join([words(60_000 + 4 * i + k, 50), *passage, words(60_002 + 4 * i + k, 50)])))
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).where("removed").collect()
    assert {r.id for r in found} == set(range(1, 40, 2))
    assert all(r.start == 50 and r.words >= 385 for r in found)


def test_columns_named_like_those_of_the_cut_are_kept(spark):
    docs = spark.createDataFrame([(1, words(1, 60), 7, 8), (2, words(1, 60), 9, None)], "doc_id long, text string, _id int, _cuts int")
    assert [tuple(r) for r in passages.remove_repeats(docs).orderBy("doc_id").collect()] == [(1, words(1, 60), 7, 8), (2, "", 9, None)]
