"""Alignment of the tokens that two tokenizers make of the same texts.

The byte offsets where tokens of both end cut a text into groups; tokens of a
group stand for the same bytes. The two sorted lists of ends are merged along
their merge path (Odeh et al., "Merge Path - Parallel Merging Made Simple"):
binary searches on evenly spaced diagonals divide the path into pieces of equal
work, which are merged side by side and then joined into groups.

Both tokenizers work on chunks of text that neither of them ever joins, so each
distinct chunk is encoded and aligned once and looked up after that.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tavola.llm.storage import durable, new_folder
from tavola.llm.token_files import load
from tavola.llm.workers import once

PIECE_FILE = "piece_bpe_32k.model"
#: Steps of the merge path in one piece.
PIECE_STEPS = 256
#: Places where a text can be cut before a space: a single one, or the first of several after a character.
CUT = re.compile(r"(?<! )(?= (?!\s))|(?<=\S)(?= )")
LOOSE_SPACE = re.compile(r" \s")
CHUNKS_KEPT = 1 << 18
#: Characters of text that are looked up at once.
STEP_CHARS = 1 << 21
#: Pairs that are counted on every executor; rarer ones are joined.
COMMON_PAIRS = 1 << 20


def merge_path(a: np.ndarray, b: np.ndarray, steps: int = PIECE_STEPS) -> tuple[np.ndarray, np.ndarray]:
    """The group of every token, given the ascending ends of the tokens of both sides.

    Groups are numbered from 0. An empty token at a common end belongs to the
    group before it.
    """
    total = len(a) + len(b)
    if not total:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    # Where the path crosses each diagonal: the number of ends of ``a`` among the first of both; equal ends, ``a`` first.
    diagonal = np.arange(0, total, steps)
    low, high = np.maximum(0, diagonal - len(b)), np.minimum(diagonal, len(a))
    while (open_ := low < high).any():
        middle = (low + high) // 2
        taken = open_ & (a[np.minimum(middle, len(a) - 1)] <= b[diagonal - middle - 1])
        low, high = np.where(taken, middle + 1, low), np.where(open_ & ~taken, middle, high)
    i, j = low, diagonal - low
    never = np.iinfo(np.int64).max
    a_ends, b_ends = np.append(a, never), np.append(b, never)
    from_a = np.zeros((steps, len(diagonal)), bool)
    ends = np.full((steps, len(diagonal)), never)
    for step in range(steps):
        x, y = a_ends[i], b_ends[j]
        first = (x <= y) & (x < never)
        from_a[step], ends[step] = first, np.minimum(x, y)
        i, j = i + first, j + (~first & (y < never))
    # The pieces in a row are the merged ends; an end that both sides have closes a group.
    from_a, ends = from_a.T.ravel()[:total], ends.T.ravel()[:total]
    new = np.append(True, ends[1:] != ends[:-1])
    last_of_end = np.append(np.flatnonzero(new)[1:], total) - 1
    common = from_a[new] & ~from_a[last_of_end]
    group = np.append(0, np.cumsum(common)[:-1])[np.cumsum(new) - 1]
    return group[from_a], group[~from_a]


@dataclass(frozen=True)
class Vocabulary:
    """Contents of a byte-level BPE tokenizer file and of a sentence-piece model."""

    bytes_file: str
    piece_model: bytes


def read_vocabularies(folder: str | None = None) -> Vocabulary:
    """The two files in ``folder``, by default in ``TOKENIZER_DIR``."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as a, open(os.path.join(folder, PIECE_FILE), "rb") as b:
        return Vocabulary(a.read(), b.read())


def byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte.

    Printable bytes stand for themselves, the others follow from code point 256 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(others)}


class Tokens:
    """Ids and token bytes of chunks under both vocabularies."""

    def __init__(self, files: Vocabulary) -> None:
        # Spark runs a task per core already.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.a = load(files.bytes_file)
        self.b = SentencePieceProcessor(model_proto=files.piece_model)
        letters = byte_letters()
        self.a_bytes = [b""] * self.a.get_vocab_size()
        for token, number in self.a.get_vocab().items():
            self.a_bytes[number] = bytes(map(letters.__getitem__, token)) if set(token) <= letters.keys() else token.encode()
        self.b_bytes = [
            bytes([int(piece[3:5], 16)]) if self.b.is_byte(n) else piece.replace("▁", " ").encode()
            for n, piece in enumerate(self.b.id_to_piece(n) for n in range(len(self.b)))
        ]
        self.a_sizes, self.b_sizes = (np.array([len(t) for t in side]) for side in (self.a_bytes, self.b_bytes))

    def encode(self, chunks: list[str]) -> list[tuple[list[int], list[int]]]:
        """Ids of both for each chunk with a space before it."""
        a = self.a.encode_batch_fast([" " + chunk for chunk in chunks], add_special_tokens=False)
        b = self.b.encode(chunks, num_threads=1)
        space = [self.b.piece_to_id("▁")]
        return [(x.ids, y if chunk else space) for chunk, x, y in zip(chunks, a, b, strict=True)]

    def whole(self, chunk: str, a: list[int], b: list[int]) -> bool:
        """Whether the tokens of both sides stand for exactly the chunk with a space before it."""
        text = b" " + chunk.encode()
        return b"".join([self.a_bytes[n] for n in a]) == text == b"".join([self.b_bytes[n] for n in b])


def split(text: str) -> list[str]:
    """Chunks of the text with a space before it, each without its first space."""
    if not LOOSE_SPACE.search(" " + text):
        return text.split(" ")
    return [chunk[1:] for chunk in CUT.split(" " + text) if chunk]


def _grouped_sums(keys: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in ascending order with the sums of their weights."""
    if not len(keys):
        return keys, weights
    order = np.argsort(keys)
    keys, weights = keys[order], weights[order]
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[starts], np.add.reduceat(weights, starts)


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All places of several ranges, one range after the other."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - sizes), sizes)


class Aligner:
    """Aligned chunks, each with its row in several arrays.

    A row of ``numbers`` has the tokens of both sides, the groups, the links
    and whether the chunk can't be aligned. ``pairs`` and ``weights`` from
    ``starts`` on list its linked id pairs and how often each is linked.
    """

    def __init__(self, files: Vocabulary) -> None:
        self.tokens = Tokens(files)
        self.clear()

    def clear(self) -> None:
        self.rows: dict[str, int] = {}
        self.texts: list[str] = []
        self.numbers = np.zeros((0, 5), np.int64)
        self.starts = np.zeros(1, np.int64)
        self.pairs = np.zeros(0, np.int64)
        self.weights = np.zeros(0, np.int64)

    def learn(self, chunks: list[str]) -> None:
        """Encodes and aligns new chunks, all in one merge."""
        coded = self.tokens.encode(chunks)
        broken = np.array([not self.tokens.whole(chunk, a, b) for chunk, (a, b) in zip(chunks, coded, strict=True)])
        coded = [([], []) if bad else ids for ids, bad in zip(coded, broken.tolist(), strict=True)]
        sizes_a, sizes_b = (np.array([len(ids[side]) for ids in coded]) for side in (0, 1))
        a, b = (np.fromiter((n for ids in coded for n in ids[side]), np.int64) for side in (0, 1))
        group_a, group_b = merge_path(np.cumsum(self.tokens.a_sizes[a]), np.cumsum(self.tokens.b_sizes[b]))
        n_groups = int(group_a[-1]) + 1 if len(group_a) else 0
        in_a, in_b = np.bincount(group_a, minlength=n_groups), np.bincount(group_b, minlength=n_groups)
        chunk_of_group = np.zeros(n_groups, np.int64)
        chunk_of_group[group_a] = np.repeat(np.arange(len(chunks)), sizes_a)
        groups = np.bincount(chunk_of_group, minlength=len(chunks))
        links = np.bincount(chunk_of_group, in_a * in_b, minlength=len(chunks)).astype(np.int64)
        self._add_pairs(a, b, in_a, in_b, chunk_of_group, len(chunks))
        self.numbers = np.concatenate([self.numbers, np.column_stack([sizes_a, sizes_b, groups, links, broken])])
        a_text, b_text = list(map(str, a.tolist())), list(map(str, b.tolist()))
        ends_a, ends_b = np.cumsum(in_a).tolist(), np.cumsum(in_b).tolist()
        parts, i, j = [], 0, 0
        for x, y in zip(ends_a, ends_b, strict=True):
            parts.append(",".join(a_text[i:x]) + "|" + ",".join(b_text[j:y]))
            i, j = x, y
        at = 0
        for chunk, n in zip(chunks, groups.tolist(), strict=True):
            self.rows[chunk] = len(self.texts)
            self.texts.append(";".join(parts[at : at + n]))
            at += n

    def _add_pairs(
        self, a: np.ndarray, b: np.ndarray, in_a: np.ndarray, in_b: np.ndarray, chunk: np.ndarray, n_chunks: int
    ) -> None:
        """Appends the linked id pairs of each chunk; of ids repeated in a long group, each pair is listed once."""
        start_a, start_b = np.cumsum(in_a) - in_a, np.cumsum(in_b) - in_b
        long = in_a * in_b > 1024
        n = np.where(long, 0, in_a * in_b)
        of = np.repeat(np.arange(len(n)), n)
        nth = _ranges(np.zeros_like(n), n)
        found = [(chunk[of], self.pair(a[start_a[of] + nth // in_b[of]], b[start_b[of] + nth % in_b[of]]), np.ones(len(of), np.int64))]
        for group in np.flatnonzero(long).tolist():
            x, times_x = np.unique(a[start_a[group] :][: in_a[group]], return_counts=True)
            y, times_y = np.unique(b[start_b[group] :][: in_b[group]], return_counts=True)
            pairs = self.pair(x[:, None], y[None, :]).ravel()
            found.append((np.full(len(pairs), chunk[group]), pairs, np.outer(times_x, times_y).ravel()))
        chunks, pairs, weights = (np.concatenate(part) for part in zip(*found, strict=True))
        order = np.argsort(chunks, kind="stable")
        self.starts = np.append(self.starts, self.starts[-1] + np.cumsum(np.bincount(chunks, minlength=n_chunks)))
        self.pairs = np.append(self.pairs, pairs[order])
        self.weights = np.append(self.weights, weights[order])

    def pair(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """One number for an id of each side."""
        return a * len(self.tokens.b_bytes) + b

    def align(self, texts: list[str]) -> Iterator[tuple]:
        """Tokens of both sides, groups, links, the groups' digest, and packed id pairs and their links, of each text."""
        if len(self.rows) > CHUNKS_KEPT:
            self.clear()
        cut = [split(text) if text else [] for text in texts]
        new = {chunk for chunks in cut for chunk in chunks}.difference(self.rows)
        if new:
            self.learn(sorted(new))
        for chunks in cut:
            rows = list(map(self.rows.__getitem__, chunks))
            held, times = np.unique(np.array(rows, np.int64), return_counts=True)
            *numbers, broken = (self.numbers[held] * times[:, None]).sum(axis=0).tolist()
            if not rows or broken:
                yield 0, 0, 0, 0, "", b"", b""
                continue
            sizes = self.starts[held + 1] - self.starts[held]
            at = _ranges(self.starts[held], sizes)
            pairs, weights = _grouped_sums(self.pairs[at], self.weights[at] * np.repeat(times, sizes))
            digest = sha256(";".join(map(self.texts.__getitem__, rows)).encode()).hexdigest()
            yield *numbers, digest, pairs.astype("<u4" if pairs[-1] < 1 << 32 else "<u8").tobytes(), weights.astype("<u4").tobytes()


def _parts(batch: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """Rows of a batch with about ``STEP_CHARS`` characters at a time."""
    sizes = batch["text"].str.len().fillna(0).cumsum() // STEP_CHARS
    for _, part in batch.groupby(sizes.to_numpy()):
        yield part


def _unpacked(batch: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Place of the row, id pair and links of all pairs in a batch."""
    weights = [np.frombuffer(w, "<u4") for w in batch["weights"]]
    pairs = [
        np.frombuffer(p, "<u4" if len(p) == 4 * len(w) else "<u8").astype(np.int64)
        for p, w in zip(batch["pairs"], weights, strict=True)
    ]
    rows = np.repeat(np.arange(len(batch)), [len(w) for w in weights])
    return rows, np.concatenate(pairs), np.concatenate(weights).astype(np.int64)


def _count_texts(aligned: DataFrame) -> DataFrame:
    """``pair`` and ``n``, the texts that hold it linked."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pairs, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            _, more, _ = _unpacked(batch)
            pairs, counts = _grouped_sums(np.append(pairs, more), np.append(counts, np.ones(len(more), np.int64)))
            if len(pairs) > 4 * COMMON_PAIRS:
                yield pd.DataFrame({"pair": pairs, "n": counts})
                pairs, counts = pairs[:0], counts[:0]
        yield pd.DataFrame({"pair": pairs, "n": counts})

    counted = aligned.where("n_links > 0").select("pairs", "weights").mapInPandas(run, "pair long, n long")
    return counted.groupBy("pair").agg(F.sum("n").alias("n"))


def align(
    docs: DataFrame, files: Vocabulary, id_col: str = "doc_id", text_col: str = "text", common_pairs: int = COMMON_PAIRS
) -> DataFrame:
    """How the tokens of two tokenizers fit together in every text, and how usual their links are.

    The byte-level tokenizer gets a space before the text, as the other one
    adds it itself; special tokens count as ordinary text. Returns ``id``,
    ``n_a``, ``n_b`` (tokens), ``n_groups``, ``n_links`` (pairs of tokens in
    one group), ``n_best`` (links whose id pair stands in most texts among all
    pairs of the byte-level id, ties included), ``count_sum`` (texts that hold
    the id pair linked, summed over links) and ``groups_sha256``.

    Texts that are NULL, empty or not exactly restored by both have no tokens.
    Rows keep NULL and repeated ids, and each counts as a text. The
    ``common_pairs`` most widespread id pairs are sent to the executors, and
    only the other links are shuffled.
    """
    sent = docs.sparkSession.sparkContext.broadcast(files)
    key = str(zlib.crc32(files.piece_model, zlib.crc32(files.bytes_file.encode())))

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner = once("aligner", key, lambda: Aligner(sent.value))
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for part in _parts(batch):
                found = pd.DataFrame(
                    aligner.align(part["text"].tolist()),
                    columns=["n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "weights"],
                )
                yield found.assign(id=part["id"].to_numpy(), row=np.arange(row, row + len(part)))
                row += len(part)

    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    columns = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
    path = new_folder(docs.sparkSession, "alignment")
    source.mapInPandas(encode, f"row long, id long, {columns}, pairs binary, weights binary").write.parquet(path)
    aligned = docs.sparkSession.read.parquet(path)

    pieces = SentencePieceProcessor(model_proto=files.piece_model).get_piece_size()
    counted = durable(_count_texts(aligned))
    # One row for each id of the byte-level vocabulary.
    highest = counted.groupBy(F.expr(f"pair div {pieces}").alias("a")).agg(F.max("n").alias("most"))
    rated = durable(
        counted.join(F.broadcast(highest), F.expr(f"pair div {pieces}") == F.col("a"))
        .select("pair", "n", (F.col("n") == F.col("most")).cast("long").alias("best"))
    )
    # At most ``common_pairs`` pairs can each make up so large a part of the whole.
    total = rated.agg(F.sum("n")).first()[0] or 0
    is_common = F.col("n") * common_pairs >= total
    common = rated.where(is_common).toPandas().sort_values("pair")
    table = docs.sparkSession.sparkContext.broadcast(
        tuple(np.append(common[name].to_numpy(np.int64), last) for name, last in (("pair", -1), ("n", 0), ("best", 0)))
    )

    def look_up(batch: pd.DataFrame) -> tuple[np.ndarray, ...]:
        rows, pairs, weights = _unpacked(batch)
        known, n, best = table.value
        at = np.searchsorted(known[:-1], pairs)
        return rows, pairs, weights, known[at] == pairs, n[at], best[at]

    def add_common(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows, _, weights, found, n, best = look_up(batch)
            sums = [
                np.bincount(rows, weights * found * value, minlength=len(batch)).astype(np.int64) for value in (best, n)
            ]
            yield batch.drop(columns=["pairs", "weights"]).assign(n_best=sums[0], count_sum=sums[1])

    def rest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows, pairs, weights, found, _, _ = look_up(batch)
            yield pd.DataFrame({
                "of_row": batch["row"].to_numpy()[rows[~found]], "pair": pairs[~found], "links": weights[~found],
            })

    sums = (
        aligned.select("row", "pairs", "weights").mapInPandas(rest, "of_row long, pair long, links long")
        .join(rated.where(~is_common), "pair").groupBy("of_row")
        .agg(F.sum(F.col("links") * F.col("best")).alias("more_best"), F.sum(F.col("links") * F.col("n")).alias("more_count"))
    )
    return (
        aligned.mapInPandas(add_common, f"row long, id long, {columns}, n_best long, count_sum long")
        .join(sums, F.col("row") == F.col("of_row"), "left")
        .select(
            "id", "n_a", "n_b", "n_groups", "n_links",
            (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
            (F.col("count_sum") + F.coalesce("more_count", F.lit(0))).alias("count_sum"), "groups_sha256",
        )
    )
