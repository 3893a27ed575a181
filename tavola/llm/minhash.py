"""Document fingerprints by one-permutation MinHash with optimal densification.

The hashes of a text's word shingles fall into bins once; each bin keeps its
smallest. An empty bin takes the value of the first full bin in a random order
of its own (Shrivastava, "Optimal Densification for Fast and Accurate Minwise
Hashing"). Only the low bits of every bin are stored; the share of bins that
agree by chance is taken out of the likeness.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

WORDS = 5
BIN_BITS = 9
BINS = 1 << BIN_BITS
#: Stored bits of every bin; two bins share a byte.
BITS = 4
ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """The finishing steps of a 64-bit hash."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


#: For every bin, the place of each other bin in the order in which it asks them for a value.
ORDER = np.argsort(
    np.argsort(mix(np.arange(BINS * BINS, dtype=np.uint64) + ODD).reshape(BINS, BINS), axis=1), axis=1
).astype(np.uint16)


def fingerprint(text: str | None) -> bytes:
    """Packed low bits of all bins; empty for a text without words.

    A text of fewer than five words is one shingle.
    """
    words = text.encode().split() if text else []
    if not words:
        return b""
    hashes = np.fromiter(map(xxh64_intdigest, words), dtype=np.uint64, count=len(words))
    size = min(WORDS, len(words))
    shingles = np.zeros(len(words) - size + 1, dtype=np.uint64)
    for at in range(size):
        shingles = shingles * ODD + hashes[at : at + len(shingles)]
    shingles = np.sort(mix(shingles))
    bins = (shingles >> np.uint64(64 - BIN_BITS)).astype(np.int64)
    first = np.concatenate([[True], bins[1:] != bins[:-1]])
    full = bins[first]
    values = np.zeros(BINS, dtype=np.uint8)
    values[full] = (mix(shingles[first]) & np.uint64((1 << BITS) - 1)).astype(np.uint8)
    if len(full) < BINS:
        empty = np.ones(BINS, dtype=bool)
        empty[full] = False
        values[empty] = values[full[ORDER[np.ix_(empty, full)].argmin(axis=1)]]
    return (values[0::2] << BITS | values[1::2]).tobytes()


def likeness(a: bytes, b: bytes) -> float:
    """Estimated Jaccard similarity of the shingles behind two fingerprints, 0 to 1.

    Two texts without words are alike; one with and one without are not.
    """
    if a == b:
        return 1.0
    if not a or not b:
        return 0.0
    differ = np.frombuffer(a, np.uint8) ^ np.frombuffer(b, np.uint8)
    equal = (np.count_nonzero(differ >> BITS == 0) + np.count_nonzero(differ & ((1 << BITS) - 1) == 0)) / BINS
    chance = 1 / (1 << BITS)
    return max(0.0, (equal - chance) / (1 - chance))


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``fingerprint`` of every row; a NULL text counts as empty."""

    @F.pandas_udf("binary")
    def of_text(texts: pd.Series) -> pd.Series:
        return texts.map(fingerprint)

    return docs.select(F.col(id_col).alias("id"), of_text(F.coalesce(F.col(text_col), F.lit(""))).alias("fingerprint"))


def _with_successors(rows: DataFrame) -> DataFrame:
    """``key``, ``text`` rows in key order, each partition ending with its successor's first row.

    That row has ``extra`` set; the last partition gets the very first row.
    Only one key per partition passes through the driver.
    """
    spark = rows.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = rows.select(F.col("key").cast("double").alias("at"), "key")
    bounds = keys.approxQuantile("at", [k / parts for k in range(1, parts)], 0.2 / parts) if parts > 1 else []
    ranges = Bucketizer(splits=[-np.inf, *sorted(set(bounds)), np.inf], inputCol="at", outputCol="place")
    firsts = sorted(r["first"] for r in ranges.transform(keys).groupBy("place").agg(F.min("key").alias("first")).collect())
    # The first key of each range, beside the first key of the range before it.
    follows = spark.createDataFrame(
        list(zip(firsts, firsts[-1:] + firsts[:-1], strict=True)), "first long, previous long"
    ).select("first", F.col("previous").cast("double").alias("at"))
    extra = rows.join(F.broadcast(follows), F.col("key") == F.col("first")).select(*rows.columns, "at", F.lit(True).alias("extra"))
    own = rows.select("*", F.col("key").cast("double").alias("at"), F.lit(False).alias("extra"))
    return (
        ranges.transform(own.union(extra)).withColumn("place", F.col("place").cast("int"))
        .repartitionById(parts, "place").sortWithinPartitions("extra", "key", "text")
    )


def edit_response(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of every text and of an edited version, and how alike they are.

    The edited text has its last quarter (rounded down) replaced by as many
    code points from the start of the next document's text, in ascending order
    of the integer id; the first follows the last. Returns ``id``, ``n_chars``,
    ``edited_sha256``, ``fingerprint``, ``edited_fingerprint`` (hexadecimal),
    ``near_edited`` and ``near_next``, the likeness to the edited and to the
    next text. A NULL text is empty, a NULL id comes first, and rows with equal
    ids follow each other by text.
    """
    rows = docs.select(
        F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
        F.coalesce(F.col(id_col).cast("long"), F.lit(-(1 << 63))).alias("key"),
    )
    if rows.isEmpty():
        return docs.sparkSession.createDataFrame([], RESPONSE)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        before = None
        for batch in batches:
            found = []
            for name, text, extra in zip(batch["id"].astype(object), batch["text"], batch["extra"], strict=True):
                if before and before[3]:
                    break
                now = (None if pd.isna(name) else int(name), text, fingerprint(text), extra)
                if before:
                    found.append(_response(*before[:3], *now[1:3]))
                before = now
            yield pd.DataFrame(found, columns=[c.split()[0] for c in RESPONSE.split(", ")]).astype({"id": "Int64"})

    return _with_successors(rows).select("id", "text", "extra").mapInPandas(run, RESPONSE)


RESPONSE = (
    "id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double"
)


def _response(name: int | None, text: str, own: bytes, following: str, next_print: bytes) -> tuple:
    cut = len(text) // 4
    edited = text[: len(text) - cut] + following[:cut]
    changed = own if edited == text else fingerprint(edited)
    return (
        name, len(text), sha256(edited.encode()).hexdigest(), own.hex(), changed.hex(),
        likeness(own, changed), likeness(own, next_print),
    )
