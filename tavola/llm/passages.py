"""Passages that repeat across documents, and their removal.

Every text marks some runs of ``SEED_WORDS`` words as seeds: those whose hash is
the smallest among ``WINDOW`` neighbours (Schleimer et al., "Winnowing: Local
Algorithms for Document Fingerprinting"). Two texts that share ``PASSAGE_WORDS``
words in a row therefore share a seed, wherever the words stand. Each seed
points to its first occurrence; from there the match grows word by word on both
sides, over altered words too while the two passages stay alike.

The first occurrence of a seed may stand in other surroundings than a later one,
so that two later texts have more in common with each other. Every
``PASSAGE_WORDS`` words in a row that reach over an end of a match are therefore
looked up as a whole as well.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tavola.llm.minhash import ODD, WORDS, mix
from tavola.llm.storage import durable
from tavola.llm.workers import forget

#: Repeated text in a row that counts as a passage.
PASSAGE_WORDS = 20
#: Neighbouring seeds of a shared run touch, because no two are further apart than WINDOW.
SEED_WORDS = 11
WINDOW = PASSAGE_WORDS - SEED_WORDS + 1
#: Share of word shingles that two passages have in common.
SIMILARITY = 0.8
#: Fewest words on either side of matching seeds that are compared one by one.
CONTEXT = 40
WORD_BYTES = 4
#: Bytes of packed words that a task hands on at a time.
PART_BYTES = 1 << 24


def word_hashes(text: str | None) -> np.ndarray:
    words = text.encode().split() if text else []
    return np.fromiter(map(xxh64_intdigest, words), dtype=np.uint64, count=len(words))


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = np.minimum(values[:-step], values[step:])
        span += step
    return values


def _runs(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all runs of ``width`` words."""
    runs, span = words, 1
    while span < width:
        step = min(span, width - span)
        runs = mix(runs[:-step] * ODD + runs[step:])
        span += step
    return runs


def seeds(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the seeds of a text, given the hashes of its words."""
    if len(words) < PASSAGE_WORDS:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
    grams = _runs(words, SEED_WORDS)
    around = np.zeros(len(grams) + WINDOW - 1, dtype=np.uint64)
    around[WINDOW - 1 : len(grams)] = _lowest(grams, WINDOW)
    places = np.flatnonzero(~_lowest(~around, WINDOW) == grams)
    return places, grams[places]


def _seeds(docs: DataFrame) -> DataFrame:
    """``seed``, ``id`` and ``at`` (in words) of every seed."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        forget()
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.iloc[at : at + 1000]
                found = [seeds(word_hashes(text)) for text in part["text"]]
                yield pd.DataFrame({
                    "seed": np.concatenate([values for _, values in found]).view(np.int64),
                    "id": np.repeat(part["id"].to_numpy(), [len(places) for places, _ in found]),
                    "at": np.concatenate([places for places, _ in found]),
                })

    return docs.where("id is not null").select("id", "text").mapInPandas(run, "seed long, id long, at int")


def _matches(seeds: DataFrame) -> DataFrame:
    """Every seed that stands elsewhere before (``id``, ``at``), with its first place (``kept_id``, ``kept_at``)."""
    # Kept apart from the join, which can then be split where one seed has very many occurrences.
    first = durable(
        seeds.groupBy(F.col("seed").alias("of_seed"))
        .agg(F.min(F.struct("id", "at")).alias("kept"), F.count("*").alias("n")).where("n > 1").drop("n")
    )
    return (
        seeds.join(first, F.col("seed") == F.col("of_seed"))
        .select("id", "at", F.col("kept.id").alias("kept_id"), F.col("kept.at").alias("kept_at"))
        # Within a document, a passage that overlaps its own repeat stays for its full length.
        .where((F.col("id") != F.col("kept_id")) | (F.col("at") - F.col("kept_at") >= PASSAGE_WORDS))
    )


def _stretches(found: DataFrame, width: int) -> DataFrame:
    """Touching seeds of ``width`` words as one stretch from ``start`` to ``end``, with its ``first`` and ``last`` seed."""
    in_doc = Window.partitionBy("id").orderBy("at")
    breaks = F.coalesce(F.col("at") - F.lag("at").over(in_doc) > width, F.lit(True))
    seed = F.struct("at", "kept_id", "kept_at")
    return (
        found.withColumn("breaks", breaks.cast("int")).withColumn("run", F.sum("breaks").over(in_doc))
        .groupBy("id", "run").agg(F.min(seed).alias("first"), F.max(seed).alias("last"))
        .select("id", F.col("first.at").alias("start"), (F.col("last.at") + width).alias("end"), "first", "last")
    )


def _surroundings(docs: DataFrame, edges: DataFrame) -> DataFrame:
    """What stands around the ends of stretches.

    ``words`` has the packed hashes of the ``size`` words ``after`` a place or
    else before it, the nearest first; ``runs`` the hashes of all
    ``PASSAGE_WORDS`` words in a row that begin at ``runs_at`` or later and reach
    over that end of a stretch with a seed inside it.
    """
    columns = ["id", "at", "after", "size", "words", "runs_at", "runs"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows, held = [], 0
        for batch in batches:
            for name, text, asked in zip(batch["id"], batch["text"], batch["asked"], strict=True):
                words = word_hashes(text)
                runs = (_runs(words, PASSAGE_WORDS) if len(words) >= PASSAGE_WORDS else words[:0]).view(np.int64)
                words = words.astype(np.uint32)
                for edge in asked:
                    at, after, size = edge["at"], edge["after"], edge["size"]
                    near = words[at : at + size] if after else words[max(at - size, 0) : at][::-1]
                    first = max(at - (PASSAGE_WORDS if after else WINDOW) + 1, 0)
                    over = runs[first : at - SEED_WORDS + 1 if after else at]
                    rows.append((name, at, after, size, near.tobytes(), first, over))
                    held += near.nbytes
                    if held > PART_BYTES:
                        yield pd.DataFrame(rows, columns=columns)
                        rows, held = [], 0
        yield pd.DataFrame(rows, columns=columns)

    asked = edges.distinct().groupBy(F.col("id").alias("of_id")).agg(
        F.collect_list(F.struct("at", "after", "size")).alias("asked")
    )
    return docs.join(asked, F.col("id") == F.col("of_id")).select("id", "text", "asked").mapInPandas(
        run, "id long, at int, after boolean, size int, words binary, runs_at int, runs array<long>"
    )


def _equal_words(a: bytes, b: bytes, i: int, j: int) -> int:
    """How many words are equal from word ``i`` of ``a`` and word ``j`` of ``b`` on."""
    n = 0
    while (word := a[(i + n) * WORD_BYTES : (i + n + 1) * WORD_BYTES]) and word == b[(j + n) * WORD_BYTES : (j + n + 1) * WORD_BYTES]:
        n += 1
    return n


def _shingles(words: bytes, start: int) -> set[bytes]:
    size = WORDS * WORD_BYTES
    return {words[at : at + size] for at in range(start * WORD_BYTES, len(words) - size + 1, WORD_BYTES)}


def grow(a: bytes, b: bytes, sizes: tuple[int, int, int]) -> tuple[int, int, tuple[int, int, int]]:
    """How many words of ``a`` and ``b`` continue a match on one side.

    ``sizes`` has the words of both passages so far and their common shingles;
    the new sizes are returned too.
    """
    i = j = _equal_words(a, b, 0, 0)
    left, right, common = sizes[0] + i, sizes[1] + j, sizes[2] + i
    best = i, j, (left, right, common)
    if _shingles(a, i).isdisjoint(_shingles(b, j)):
        return best
    longest = max(len(a), len(b)) // WORD_BYTES
    while True:
        for skip in range(1, longest):
            steps = [(skip, skip), (skip, 0), (0, skip)]
            n, x, y = max((_equal_words(a, b, i + x, j + y), x, y) for x, y in steps)
            if n >= WORDS:
                break
            # No end behind so many altered words can be alike enough.
            if (common + longest) < SIMILARITY * (common + longest + skip):
                return best
        else:
            return best
        i, j, left, right, common = i + x + n, j + y + n, left + x + n, right + y + n, common + n - WORDS + 1
        if common >= SIMILARITY * (left + right - 2 * (WORDS - 1) - common):
            best = i, j, (left, right, common)


def _context(room: Column) -> Column:
    """How many words beyond a stretch to compare, given those up to the next one.

    Words without a stretch of their own share at most 0.6 of their shingles, so
    a stretch can make up for fewer such words than it has itself; twice as many
    leave room for what it gains on its other side. Rounded up to a power of two,
    which keeps the number of different sizes at one place small.
    """
    words = F.least(2 * (F.col("end") - F.col("start")), F.coalesce(room, F.lit(2**30)))
    return F.greatest(F.lit(CONTEXT), F.pow(F.lit(2), F.ceil(F.log2(F.greatest(words, F.lit(1)))))).cast("int")


def _edges(stretches: DataFrame) -> DataFrame:
    """Both ends of every stretch, with the place that each matches and the ``size`` of the context to compare."""
    in_doc = Window.partitionBy("id").orderBy("start")
    sized = stretches.withColumns({
        "before": _context(F.col("start") - F.lag("end").over(in_doc)),
        "behind": _context(F.lead("start").over(in_doc) - F.col("end")),
    })
    return sized.select(
        "id", "start", "end", F.col("start").alias("at"), F.lit(False).alias("after"), F.col("before").alias("size"),
        F.col("first.kept_id").alias("kept_id"), F.col("first.kept_at").alias("kept_at"),
    ).union(sized.select(
        "id", "start", "end", "end", F.lit(True), "behind", "last.kept_id", F.col("last.kept_at") + SEED_WORDS,
    ))


def _grown(edges: DataFrame, around: DataFrame) -> DataFrame:
    """Stretches in full length, and what they have grown by at the places that stay."""
    kept_around = around.select(
        F.col("id").alias("kept_id"), F.col("at").alias("kept_at"), "after", "size", F.col("words").alias("kept_words")
    )
    side = F.struct("kept_id", "kept_at", "words", "kept_words")
    both = (
        edges.join(around, ["id", "at", "after", "size"]).join(kept_around, ["kept_id", "kept_at", "after", "size"])
        .groupBy("id", "start", "end")
        .agg(F.max(F.when(~F.col("after"), side)).alias("left"), F.max(F.when(F.col("after"), side)).alias("right"))
        .select("id", "start", "end", *[
            F.col(f"{at}.{name}").alias(f"{at}_{name}") for at in ("left", "right") for name in ("kept_id", "kept_at", "words", "kept_words")
        ])
    )

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for m in batch.itertuples(index=False):
                words = m.end - m.start
                a, b, sizes = grow(m.left_words, m.left_kept_words, (words, words, words - WORDS + 1))
                c, d, _ = grow(m.right_words, m.right_kept_words, sizes)
                # Of two first occurrences, only the later one can hold both seeds.
                rows.append((m.id, m.start - a, m.end + c, max(m.left_kept_id, m.right_kept_id), True))
                rows.append((m.left_kept_id, m.left_kept_at - b, m.left_kept_at, m.left_kept_id, False))
                rows.append((m.right_kept_id, m.right_kept_at, m.right_kept_at + d, m.right_kept_id, False))
            yield pd.DataFrame(rows, columns=["id", "start", "end", "kept_id", "removed"]).drop_duplicates()

    return both.mapInPandas(run, "id long, start int, end int, kept_id long, removed boolean")


def _joined(spans: DataFrame) -> DataFrame:
    """Touching and overlapping spans of a document as one; what is removed does not count as kept."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for name, found in zip(batch["id"], batch["spans"], strict=True):
                state = np.zeros(max(s["end"] for s in found) + 2, dtype=np.int8)
                for s in sorted(found, key=lambda s: s["removed"]):
                    state[s["start"] + 1 : s["end"] + 1] = 1 + s["removed"]
                edges = np.flatnonzero(np.diff(state))
                for start, end in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
                    removed = state[start + 1] == 2
                    if state[start + 1] and end - start >= PASSAGE_WORDS:
                        _, kept = max(
                            (s["end"] - s["start"], s["kept_id"])
                            for s in found if s["removed"] == removed and s["start"] < end and s["end"] > start
                        )
                        rows.append((name, start, end - start, kept, removed))
            yield pd.DataFrame(rows, columns=["id", "start", "words", "kept_id", "removed"])

    return (
        spans.distinct().groupBy("id").agg(F.collect_list(F.struct("start", "end", "kept_id", "removed")).alias("spans"))
        .mapInPandas(run, "id long, start int, words int, kept_id long, removed boolean")
    )


def _first_places(matches: DataFrame, width: int) -> DataFrame:
    """The places that matching seeds point to, as spans that stay."""
    first = matches.select(F.col("kept_id").alias("id"), F.col("kept_at").alias("at"), "kept_id", "kept_at").distinct()
    return _stretches(first, width).select("id", "start", "end", F.col("id").alias("kept_id"), F.lit(False).alias("removed"))


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every occurrence of a passage that also stands elsewhere.

    Returns ``id``, ``start`` and ``words`` (the passage's place, counted in
    words), ``kept_id`` (the document with the occurrence that stays; of the
    longest match where a passage has several) and ``removed``, false for that
    occurrence itself. The first in order of the
    integer id and of place stays. A passage is at least ``PASSAGE_WORDS``
    words that each belong to a match: text that equals an earlier one or
    shares ``SIMILARITY`` of its word shingles. NULL texts have none; rows with
    a NULL id are left out, and rows with equal ids count as one document,
    whose repeats among them are not seen.
    """
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    matches = durable(_matches(_seeds(source)))
    edges = durable(_edges(_stretches(matches, SEED_WORDS)))
    around = durable(_surroundings(
        source, edges.select("id", "at", "after", "size").union(edges.select("kept_id", "kept_at", "after", "size"))
    ))
    over_ends = durable(_matches(
        around.select("id", "runs_at", F.posexplode("runs").alias("n", "seed"))
        .select("seed", "id", (F.col("runs_at") + F.col("n")).alias("at"))
    ))
    whole = _stretches(over_ends, PASSAGE_WORDS).select(
        "id", "start", "end", F.greatest("first.kept_id", "last.kept_id").alias("kept_id"), F.lit(True).alias("removed")
    )
    return _joined(
        _grown(edges, around).union(_first_places(matches, SEED_WORDS))
        .union(whole).union(_first_places(over_ends, PASSAGE_WORDS))
    )


def without(text: str, spans: list[tuple[int, int]]) -> str:
    """The text without the given runs of words (start, count) and the space after them."""
    data = text.encode()
    starts = [match.start() for match in re.finditer(rb"\S+", data)] + [len(data)]
    kept, at = [], 0
    for start, count in sorted(spans):
        kept.append(data[at : starts[start]])
        at = starts[min(start + count, len(starts) - 1)]
    return b"".join([*kept, data[at:]]).decode().rstrip()


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages taken out of ``text``, all but their first occurrences.

    ``n_chars``, if there is such a column, follows the text. No row is
    dropped; all other columns and untouched texts stay as they are.
    """
    apart = "_" * max(map(len, docs.columns))
    cut_id, cuts = "_id" + apart, "_cuts" + apart
    spans = (
        repeated_passages(docs).where("removed").groupBy(F.col("id").alias(cut_id))
        .agg(F.collect_list(F.struct("start", "words")).alias(cuts))
    )

    @F.pandas_udf("string")
    def trimmed(texts: pd.Series, cuts: pd.Series) -> pd.Series:
        return pd.Series([
            text if text is None or found is None else without(text, [(s["start"], s["words"]) for s in found])
            for text, found in zip(texts, cuts, strict=True)
        ], dtype=object)

    joined = docs.join(spans, F.col("doc_id") == F.col(cut_id), "left").withColumn("text", trimmed("text", cuts))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        joined = joined.withColumn("n_chars", F.when(F.col(cuts).isNotNull(), length).otherwise(F.col("n_chars")))
    return joined.select(*docs.columns)
