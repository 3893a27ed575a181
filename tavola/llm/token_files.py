"""Token ids of a corpus written as compressed blocks, and read back.

A store is a Parquet table with one row per block, so Spark commits its files
and splits its reads. ``part`` numbers the writing tasks in document order,
``block`` the blocks of a part; ``before`` counts the part's ids ahead of the
block. ``doc_ids`` holds the documents of the block (NULL for a NULL id) and
``data`` their ids as laid out in :mod:`tavola.llm.range_coder`.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from tavola.llm.chunks import LONGEST_KEPT, LOOSE_SPACE
from tavola.llm.range_coder import decode_block, encode_block
from tavola.llm.workers import once

TOKENIZER_FILE = "byte_bpe_50k.json"
#: A block is closed once it has this many ids; documents are never divided.
BLOCK_IDS = 1 << 20
#: Characters of the texts that are encoded together.
TEXTS_AT_ONCE = 1 << 23
CHUNKS_KEPT = 1 << 19
#: The split pattern of byte-level BPE for ASCII and Latin letters; other characters are ``RARE``.
LETTERS = "A-Za-zÀ-ÖØ-öø-ɏ"
PIECES = re.compile(
    rf"'(?:s|t|re|ve|m|ll|d)| ?[{LETTERS}]+| ?[0-9]+| ?[^\s{LETTERS}0-9]+|\s+(?!\S)|\s+", re.ASCII
)
RARE = re.compile(rf"[^\t\n -~{LETTERS}]")
STORE = "part int, block int, before long, n_ids long, vocabulary int, doc_ids array<long>, data binary"


def read_tokenizer(path: str | None = None) -> str:
    """The tokenizer file's contents; by default the one in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


def load(contents: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(contents)
    tokenizer.encode_special_tokens = True
    return tokenizer


class TextEncoder:
    """Ids of whole texts by the byte-level BPE tokenizer with these file contents.

    No match of the split pattern crosses from a character into a following
    single space, so texts are cut before each such space, and every different
    chunk is encoded once. Texts with other runs of white space are encoded as
    a whole.
    """

    def __init__(self, contents: str) -> None:
        self.tokenizer = load(contents)
        # The same model for pieces that are already split and in the byte-level alphabet, one a line.
        self.lines = Tokenizer(self.tokenizer.model)
        self.lines.pre_tokenizer = pre_tokenizers.Split("\n", "removed")
        vocabulary = self.tokenizer.get_vocab()
        self.letters = np.zeros(max(vocabulary.values()) + 1, dtype=np.int64)
        self.letters[list(vocabulary.values())] = list(map(len, vocabulary))
        seen = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [byte for byte in range(256) if byte not in seen]
        self.alphabet = {byte: 256 + i for i, byte in enumerate(hidden) if byte != ord("\n")}
        self.kept: dict[str, bytes] = {}

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype=np.uint32).tobytes()

    def _pieces(self, pieces: list[str]) -> list[bytes]:
        """Packed ids of pieces without line ends, each a match of the split pattern."""
        lines = "\n".join(pieces)
        if lines.isascii() and "\t" not in lines:
            lines = lines.replace(" ", "Ġ")
        else:
            lines = lines.encode().decode("latin-1").translate(self.alphabet)
        ids = np.array(self.lines.encode_batch_fast([lines], add_special_tokens=False)[0].ids, dtype=np.uint32)
        sizes = np.fromiter(map(len, lines.split("\n")), np.int64, len(pieces))
        ends = 4 * (np.searchsorted(np.cumsum(self.letters[ids]), np.cumsum(sizes)) + 1)
        packed, ends = ids.tobytes(), ends.tolist()
        return [packed[start:end] for start, end in zip([0, *ends[:-1]], ends, strict=True)]

    def _chunks(self, chunks: list[str]) -> list[bytes]:
        """Packed ids of different chunks; short ones are remembered."""
        if len(self.kept) > CHUNKS_KEPT:
            self.kept.clear()
        found = list(map(self.kept.get, chunks))
        new = [chunk for chunk, ids in zip(chunks, found, strict=True) if ids is None]
        coded = {chunk: self._whole(chunk) for chunk in new if RARE.search(chunk)}
        cut = {chunk: PIECES.findall(chunk) for chunk in new if chunk not in coded and not chunk.lstrip(" ").isalpha()}
        pieces = {piece for parts in cut.values() for piece in parts}
        pieces.update(chunk for chunk in new if chunk not in coded and chunk not in cut)
        for plain in (True, False):
            if some := [piece for piece in pieces if piece.isascii() == plain and "\n" not in piece]:
                coded.update(zip(some, self._pieces(some), strict=True))
        for piece in pieces:
            if piece not in coded:
                coded[piece] = self._whole(piece)
        for chunk, parts in cut.items():
            coded[chunk] = b"".join([coded[part] for part in parts])
        self.kept.update((chunk, coded[chunk]) for chunk in new if len(chunk) <= LONGEST_KEPT)
        return [coded[chunk] if ids is None else ids for chunk, ids in zip(chunks, found, strict=True)]

    def __call__(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after the other, and their number in each text."""
        loose = [LOOSE_SPACE.search(text) is not None for text in texts]
        parts = pc.split_pattern(
            pa.array(["" if whole else text for text, whole in zip(texts, loose, strict=True)], pa.large_string()), " "
        )
        starts = parts.offsets.to_numpy()[:-1]
        words = parts.flatten().dictionary_encode()
        # The first part of a text has no space before it.
        firsts = parts.flatten().take(pa.array(starts)).to_pylist()
        nothing, space = pa.scalar("", pa.large_string()), pa.scalar(" ", pa.large_string())
        spaced = pc.binary_join_element_wise(nothing, words.dictionary, space).to_numpy(zero_copy_only=False).tolist()
        different = list(dict.fromkeys(firsts))
        number = {first: len(spaced) + i for i, first in enumerate(different)}
        which = words.indices.to_numpy().astype(np.int64)
        which[starts] = [number[first] for first in firsts]
        coded = self._chunks(spaced + different)
        for i in np.flatnonzero(loose).tolist():
            which[starts[i]] = len(coded)
            coded.append(self._whole(texts[i]))
        sizes = np.array(list(map(len, coded))) // 4
        lengths = sizes[which]
        shift = (np.cumsum(sizes) - sizes)[which] - (np.cumsum(lengths) - lengths)
        ids = np.frombuffer(b"".join(coded), dtype=np.uint32)[np.repeat(shift, lengths) + np.arange(lengths.sum())]
        return ids, np.add.reduceat(lengths, starts)


def _together(texts: list[str]) -> Iterator[slice]:
    """Runs of texts with about ``TEXTS_AT_ONCE`` characters, or one longer text."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > TEXTS_AT_ONCE:
            yield slice(start, i)
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield slice(start, len(texts))


def write(
    docs: DataFrame, path: str, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Writes the ids of all texts, each followed by ``end_id``, in ascending id order.

    ``tokenizer`` is the contents of a byte-level BPE tokenizer file whose
    special tokens count as ordinary text. A NULL text is empty; NULL ids come
    first; rows with equal ids are all kept, ordered by text. Fails if
    ``path`` exists.
    """
    vocabulary = max(load(tokenizer).get_vocab_size(), end_id + 1)
    sent = docs.sparkSession.sparkContext.broadcast(tokenizer)
    key = str(zlib.crc32(tokenizer.encode()))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = once("tokenizer", key, lambda: TextEncoder(sent.value))
        end = np.array([end_id], dtype=np.uint32)
        part, block, before = TaskContext.get().partitionId(), 0, 0
        names, coded, size = [], [], 0

        def close() -> pd.DataFrame:
            ids = np.concatenate([x for document in coded for x in (document, end)])
            data = encode_block(ids, np.array([len(x) + 1 for x in coded]), vocabulary)
            return pd.DataFrame({
                "part": [part], "block": [block], "before": [before], "n_ids": [len(ids)],
                "vocabulary": [vocabulary], "doc_ids": [names], "data": [data],
            })

        for batch in batches:
            keys = [None if pd.isna(name) else int(name) for name in batch["id"].astype(object)]
            texts = [text or "" for text in batch["text"]]
            for some in _together(texts):
                ids, lengths = encode(texts[some])
                for name, document in zip(keys[some], np.split(ids, np.cumsum(lengths)[:-1]), strict=True):
                    names.append(name)
                    coded.append(document)
                    size += len(document) + 1
                    if size >= BLOCK_IDS:
                        yield close()
                        block, before = block + 1, before + size
                        names, coded, size = [], [], 0
        if names:
            yield close()

    (
        docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
        .repartitionByRange("id").sortWithinPartitions("id", "text")
        .mapInPandas(run, STORE)
        .write.parquet(path)
    )


def read(spark: SparkSession, path: str) -> DataFrame:
    """``id``, ``start``, ``n_tokens`` and packed ``ids`` of every stored document.

    ``start`` counts the ids of all documents before it; ids are little-endian
    32-bit integers.
    """
    blocks = spark.read.schema(STORE).parquet(path)
    sizes = blocks.groupBy(F.col("part").alias("of_part")).agg(F.sum("n_ids").alias("size"))
    earlier = Window.orderBy("of_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("of_part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("offset"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                ids, lengths = decode_block(row.data, row.vocabulary)
                ends = np.cumsum(lengths)
                packed = ids.astype("<u4").tobytes()
                yield pd.DataFrame({
                    "id": pd.array(row.doc_ids, dtype="Int64"),
                    "start": row.offset + row.before + ends - lengths,
                    "n_tokens": lengths,
                    "ids": [packed[4 * (e - n) : 4 * e] for e, n in zip(ends.tolist(), lengths.tolist(), strict=True)],
                })

    return (
        blocks.join(offsets, F.col("part") == F.col("of_part"))
        .select("vocabulary", "before", "offset", "doc_ids", "data")
        .mapInPandas(run, "id long, start long, n_tokens long, ids binary")
    )
