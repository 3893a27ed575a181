"""SimHash near-duplicates found through Golay-code keys.

A 64-bit fingerprint is cut into three segments. The perfect (23, 12) Golay
code assigns every 23-bit word to one codeword at most three bits away, so a
segment and its one-bit neighbours name a few codewords (one or six), and two
segments at most two bits apart always name a common one. Of two differing
bits in a fingerprint, at least one segment has none; that segment taken
exactly, with a codeword of the next one, is a join key that two linked
fingerprints are sure to share and that others rarely do.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.functions import pandas_udf
from xxhash import xxh64_intdigest

from tavola.llm.components import connected_components
from tavola.llm.storage import durable
from tavola.llm.workers import forget

#: (first bit, number of bits) of the segments of a fingerprint.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
#: Generator polynomial of the (23, 12) Golay code.
GENERATOR = 0b101011100011
#: The widest bit distance that codeword keys are sure to find.
MAX_DISTANCE = 2
#: Buckets with up to this many fingerprints compare all their pairs.
PAIR_BUCKET = 32
SEED = 42


def fingerprint(text: bytes | None, words: int = 3) -> int:
    """Majority vote over the bits of the XXH64 hashes of all word shingles."""
    tokens = text.lower().split() if text else []
    if not tokens:
        return 0
    if len(tokens) <= words:
        shingles: Iterator[bytes] = iter([b" ".join(tokens)])
    else:
        shingles = map(b" ".join, zip(*(islice(tokens, k, None) for k in range(words)), strict=False))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), dtype=np.uint64)
    votes = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, words: int = 3) -> DataFrame:
    """``id`` and 64-bit ``fingerprint`` (as a signed long) of every row."""

    @pandas_udf("long")
    def of_text(texts: pd.Series) -> pd.Series:
        forget()
        return pd.Series(np.array([fingerprint(t, words) for t in texts], dtype=np.uint64).view(np.int64))

    return docs.select(
        F.col(id_col).alias("id"), of_text(F.col(text_col).cast("binary")).alias("fingerprint")
    )


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit words after division by the generator."""
    left = words.copy()
    for bit in range(22, 10, -1):
        left ^= np.where(left >> bit & 1, GENERATOR << (bit - 11), 0)
    return left


def _error_table() -> np.ndarray:
    """The unique error of at most three bits behind each of the 2,048 syndromes."""
    bits = [1 << k for k in range(23)]
    errors = [0, *bits]
    errors += [a | b for i, a in enumerate(bits) for b in bits[:i]]
    errors += [a | b | c for i, a in enumerate(bits) for j, b in enumerate(bits[:i]) for c in bits[:j]]
    found = np.array(errors, dtype=np.int64)
    table = np.zeros(1 << 11, dtype=np.int64)
    table[_syndromes(found)] = found
    return table


ERRORS = _error_table()


def codewords(segment: np.ndarray, width: int) -> np.ndarray:
    """12-bit codeword indices of each segment and its one-bit neighbours, repeats as -1."""
    near = segment[:, None] ^ np.array([0, *(1 << k for k in range(width))], dtype=np.int64)
    index = np.sort((near ^ ERRORS[_syndromes(near)]) >> 11, axis=1)
    index[:, 1:][index[:, 1:] == index[:, :-1]] = -1
    index = -np.sort(-index, axis=1)
    return index[:, : int((index >= 0).sum(axis=1).max(initial=1))]


def golay_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and join keys of signed 64-bit fingerprints."""
    unsigned = prints.view(np.uint64)
    parts = [(unsigned >> np.uint64(at) & np.uint64((1 << n) - 1)).astype(np.int64) for at, n in SEGMENTS]
    near = [codewords(p, n) for p, (_, n) in zip(parts, SEGMENTS, strict=True)]
    rows, keys = [], []
    for exact in range(3):
        code = near[(exact + 1) % 3]
        rows.append(np.nonzero(code >= 0)[0])
        keys.append(((parts[exact] << 14 | exact << 12)[:, None] | code)[code >= 0])
    return np.concatenate(rows), np.concatenate(keys)


def near_links(prints: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """Links ``a``, ``b`` between the ``rep`` of fingerprints at most ``distance`` bits apart.

    ``prints`` holds distinct fingerprints with one representative id each.
    The links join everything that all close pairs would join. Fingerprints
    that share a bucket are compared pair by pair while it is small. In larger
    ones each fingerprint is filed under itself and its one-bit neighbours:
    two that meet there are at most two bits apart, and two that are so far
    apart always meet, so a link to the smallest one there is enough.
    """
    if not 0 < distance <= MAX_DISTANCE:
        raise ValueError(f"the bit distance must be from 1 to {MAX_DISTANCE}")

    def to_keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 10_000):
                part = batch.iloc[at : at + 10_000]
                rows, keys = golay_keys(part["fingerprint"].to_numpy(np.int64))
                yield pd.DataFrame({
                    "key": keys,
                    "fingerprint": part["fingerprint"].to_numpy()[rows],
                    "rep": part["rep"].to_numpy()[rows],
                })

    keyed = prints.mapInPandas(to_keys, "key long, fingerprint long, rep long")
    shared = keyed.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    met = durable(keyed.join(shared, "key"))
    small = met.where(F.col("size") <= PAIR_BUCKET)
    pairs = (
        small.alias("x").join(small.alias("y"), "key")
        .where("x.rep < y.rep")
        .where(F.bit_count(F.expr("x.fingerprint ^ y.fingerprint")) <= distance)
        .select(F.col("x.rep").alias("a"), F.col("y.rep").alias("b"))
    )
    crowded = met.where(F.col("size") > PAIR_BUCKET).select("fingerprint", "rep").distinct()
    if distance == 1:
        # One bit apart: the two meet under the one of them that is filed as itself.
        filed = crowded.select("fingerprint", "rep", F.explode(_neighbours()).alias("place"))
        close = filed.alias("x").join(crowded.alias("y"), F.col("x.place") == F.col("y.fingerprint"))
        return pairs.union(close.where("x.rep != y.rep").select("x.rep", "y.rep")).distinct()
    filed = crowded.select("rep", F.explode(_neighbours()).alias("place"))
    first = filed.groupBy("place").agg(F.min("rep").alias("first"), F.count("*").alias("n")).where("n > 1")
    stars = filed.join(first, "place").where("rep != first").select("rep", "first")
    return pairs.union(stars).distinct()


def _neighbours():
    return F.expr("transform(sequence(-1, 63), k -> if(k < 0, fingerprint, fingerprint ^ shiftleft(1L, k)))")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3, distance: int = MAX_DISTANCE
) -> DataFrame:
    """``id``, ``fingerprint`` (long) and ``component`` of every row of ``docs``.

    Words are runs of non-space bytes with A-Z lower-cased; shingles hold
    ``words`` of them and count as often as they occur. A shorter text is one
    shingle; NULL and wordless texts have fingerprint 0, and are linked like
    any other. ``component`` is the smallest id reachable over links of at
    most ``distance`` bits, the row's own id included. Rows with a NULL id get
    the component of their fingerprint, or NULL if only they have it. Repeated
    rows are returned as often as they occur.
    """
    prints = durable(fingerprints(docs, id_col, text_col, words))
    distinct = durable(
        prints.where("id is not null").groupBy("fingerprint").agg(F.min("id").alias("rep"))
    )
    linked = connected_components(near_links(distinct, distance), "a", "b")
    places = (
        distinct.join(linked, F.col("rep") == F.col("node"), "left")
        .select(F.col("fingerprint").alias("of_print"), F.coalesce("component", "rep").alias("component"))
    )
    return (
        prints.join(places, F.col("fingerprint") == F.col("of_print"), "left")
        .select("id", "fingerprint", "component")
    )


def keep_one_of_each_group(docs: DataFrame, words: int = 3, distance: int = MAX_DISTANCE) -> DataFrame:
    """``docs`` without documents whose near-duplicate group has a smaller ``doc_id``.

    All columns stay as they are. Rows with a NULL id, and repeated rows of a
    document that stays, are kept.
    """
    dropped = (
        near_duplicates(docs, "doc_id", "text", words, distance)
        .where("id != component").select(F.col("id").alias("dropped_id")).distinct()
    )
    return docs.join(dropped, docs["doc_id"] == dropped["dropped_id"], "left_anti")
