"""Byte-level BPE encoding by merge ranks, and decoding.

The ranks come from a ``.tiktoken`` file: one token a line, its bytes in
base64 and its rank, which is also its id.
"""

from __future__ import annotations

import base64
import os
import zlib
from array import array
from collections.abc import Iterator

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tavola.llm.chunks import ChunkedEncoder, ChunkStore
from tavola.llm.workers import once

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"
NO_PAIR = 1 << 62
ROWS_OUT = 500
#: Bytes from which a piece's numbers are packed: slower, but in a fifth of the memory.
LONG_PIECE = 1 << 16
#: A piece takes long to merge anew, a chunk of known pieces does not.
PIECES_KEPT, CHUNKS_KEPT = 3 << 17, 1 << 17


def read_ranks(path: str | None = None) -> bytes:
    """The rank file's contents; by default the one in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as file:
        return file.read()


def parse_ranks(contents: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, contents.splitlines()) if token}


def merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one piece: always merges the leftmost pair of the lowest rank.

    A segment tree over the byte positions holds the rank of the pair that
    starts at each live position, with the position as tie-break, so its root
    is the next merge. A merge changes three leaves.
    """
    if piece in ranks:
        return [ranks[piece]]
    n = len(piece)
    leaves = 1 << (n - 1).bit_length()
    numbers = list if n < LONG_PIECE else lambda values: array("q", values)
    tree = numbers([NO_PAIR]) * (2 * leaves)
    rank_of = ranks.get
    for at in range(n - 1):
        rank = rank_of(piece[at : at + 2])
        if rank is not None:
            tree[leaves + at] = rank << 32 | at
    for node in range(leaves - 1, 0, -1):
        left, right = tree[2 * node], tree[2 * node + 1]
        tree[node] = left if left < right else right
    after = numbers(range(1, n + 2))
    before = numbers(range(-1, n))
    while (first := tree[1]) < NO_PAIR:
        at = first & 0xFFFFFFFF
        gone = after[at]
        end = after[at] = after[gone]
        before[end] = at
        changed = [(gone, NO_PAIR), (at, NO_PAIR)]
        if end < n and (rank := rank_of(piece[at : after[end]])) is not None:
            changed[1] = (at, rank << 32 | at)
        if (left := before[at]) >= 0:
            rank = rank_of(piece[left:end])
            changed.append((left, NO_PAIR if rank is None else rank << 32 | left))
        for leaf, value in changed:
            node = leaves + leaf
            while tree[node] != value:
                tree[node] = value
                if node == 1:
                    break
                other = tree[node ^ 1]
                if other < value:
                    value = other
                node >>= 1
    ids, at = [], 0
    while at < n:
        ids.append(ranks[piece[at : after[at]]])
        at = after[at]
    return ids


class Codec:
    """Encodes and decodes texts; ids are packed as little-endian 32-bit integers."""

    def __init__(self, contents: bytes) -> None:
        self.ranks = parse_ranks(contents)
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.pieces = ChunkStore(lambda piece: array("I", merge(piece.encode(), self.ranks)).tobytes(), PIECES_KEPT)
        self.find = regex.compile(PATTERN).findall
        self.encode = ChunkedEncoder(
            lambda text: b"".join(map(self.pieces.__getitem__, self.find(text))), CHUNKS_KEPT
        )

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, memoryview(ids).cast("I")))


def encode(
    docs: DataFrame, ranks: bytes, id_col: str = "doc_id", text_col: str = "text", decoded: bool = False
) -> DataFrame:
    """``id``, ``n_tokens`` and packed ``ids`` of every row, special tokens not recognised.

    A NULL text counts as empty and has no ids. Rows keep NULL and repeated
    ids. ``ranks`` is the contents of a rank file, sent once to each executor.
    With ``decoded`` the ids are decoded in the same pass, as :func:`decode`
    does, which takes half the workers and their memory.
    """
    sent = docs.sparkSession.sparkContext.broadcast(ranks)
    key = str(zlib.crc32(ranks))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = once("codec", key, lambda: Codec(sent.value))
        for batch in batches:
            for at in range(0, len(batch), ROWS_OUT):
                part = batch.iloc[at : at + ROWS_OUT]
                ids = [codec.encode(text or "") for text in part["text"]]
                found = pd.DataFrame({"id": part["id"], "n_tokens": [len(x) // 4 for x in ids], "ids": ids})
                yield found.assign(decoded=list(map(codec.decode, ids))) if decoded else found

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    columns = f"id {source.schema['id'].dataType.simpleString()}, n_tokens long, ids binary"
    return source.mapInPandas(run, f"{columns}, decoded binary" if decoded else columns)


def decode(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """The rows of :func:`encode` with the bytes their ids stand for as ``decoded``."""
    sent = encoded.sparkSession.sparkContext.broadcast(ranks)
    key = str(zlib.crc32(ranks))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = once("codec", key, lambda: Codec(sent.value))
        for batch in batches:
            for at in range(0, len(batch), ROWS_OUT):
                part = batch.iloc[at : at + ROWS_OUT]
                yield part.assign(decoded=[codec.decode(ids) for ids in part["ids"]])

    kind = encoded.schema["id"].dataType.simpleString()
    return encoded.select("id", "n_tokens", "ids").mapInPandas(
        run, f"id {kind}, n_tokens long, ids binary, decoded binary"
    )
