"""Context-mixing range coder for blocks of token ids.

A block's ids are cut into lanes of equal length that are coded side by side,
each with its own range coder; numpy handles one step of all lanes at a time.
The lanes share one adaptive model, which starts afresh in every block:

* order 2 and order 1 predict the id that last followed the same two ids or
  the same id, with a confidence that grows with hits;
* order 0 holds the frequency of every id.

How much each order's prediction is trusted is learned for every combination
of confidences. The first coding step says whose prediction holds, the second,
if neither held, gives the id by its frequency.

Layout of a block, little-endian: magic ``TIB1``, CRC-32 of everything after
it, number of documents, number of ids, number of lanes (32-bit unsigned
each), the documents' id counts, the lanes' word counts, and the lanes' 16-bit
words one lane after the other.
"""

from __future__ import annotations

import zlib

import numpy as np

MAGIC = b"TIB1"
LANE_IDS = 512
#: Steps between rebuilds of the order-0 intervals.
REBUILD = 16
TRUST_BITS = 3
LEVELS = 1 << TRUST_BITS
TABLE_BITS = 18
ROUTE_BITS, ID_BITS = 16, 24
#: Targets that differ only in these lowest bits share an entry of the table that finds ids.
NEAR_BITS = 8
WORD_BITS, TOP = 16, 32
LOW, LEAST = (1 << 48) - 1, 1 << TOP


class Model:
    """Adaptive predictions for the next id of every lane."""

    def __init__(self, lanes: int, vocabulary: int) -> None:
        self.last = np.full(lanes, vocabulary, dtype=np.int64)
        self.older = self.last.copy()
        # An entry is a guessed id and, in its lowest bits, the trust in it; 0 has no guess yet.
        self.table1 = np.zeros(vocabulary + 1, dtype=np.int32)
        self.table2 = np.zeros(1 << TABLE_BITS, dtype=np.int32)
        self.routes = np.ones((LEVELS * LEVELS * 2, 3), dtype=np.int64)
        self.cuts = np.zeros((len(self.routes), 4), dtype=np.int64)
        self.cuts[:, 3] = 1 << ROUTE_BITS
        self.counts = np.ones(vocabulary, dtype=np.int64)
        self.steps = 0

    def predict(self) -> None:
        """Sets both guesses, and in ``cuts`` from ``row`` on the interval ends of the routes."""
        if self.steps % REBUILD == 0:
            # Every id needs an interval of its own, however long the block.
            while self.counts.sum() > 1 << ID_BITS:
                self.counts = (self.counts + 1) >> 1
            sums = np.concatenate([[0], np.cumsum(self.counts)])
            self.ends = ((sums << ID_BITS) // sums[-1]).astype(np.int32)
            self.near = None
        self.steps += 1
        self.place = (self.older * 0x2C1B3C6D + self.last * 0x297A2D39 >> 7) & ((1 << TABLE_BITS) - 1)
        self.entry2, self.entry1 = self.table2[self.place], self.table1[self.last]
        self.second, self.first = self.entry2 >> TRUST_BITS, self.entry1 >> TRUST_BITS
        sure = (self.entry2 & (LEVELS - 1)) << TRUST_BITS | self.entry1 & (LEVELS - 1)
        self.row = (sure << 1 | (self.second == self.first)).astype(np.int64) << 2
        share = 1 + self.routes * ((1 << ROUTE_BITS) - 3) // self.routes.sum(axis=1, keepdims=True)
        self.cuts[:, 1] = share[:, 0]
        self.cuts[:, 2] = share[:, 0] + share[:, 1]

    def route(self, ids: np.ndarray) -> np.ndarray:
        """0 where order 2 is right, 1 where order 1 is, else 2."""
        ids = ids.astype(np.int32)
        return np.where((ids == self.second) & (self.entry2 > 0), 0, 2 - ((ids == self.first) & (self.entry1 > 0)))

    def route_at(self, target: np.ndarray) -> np.ndarray:
        """The route whose interval holds the target."""
        cuts = self.cuts.reshape(-1)
        return (target >= cuts[self.row + 1]).astype(np.int64) + (target >= cuts[self.row + 2])

    def route_interval(self, route: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        cuts, at = self.cuts.reshape(-1), self.row + route
        start = cuts[at]
        return start, cuts[at + 1] - start

    def id_at(self, target: np.ndarray) -> np.ndarray:
        """The id whose order-0 interval holds the target."""
        if self.near is None:
            self.near = np.repeat(np.arange(len(self.counts)), np.diff(-(-self.ends >> NEAR_BITS)))
        target = target.astype(np.int32)
        found = self.near[target >> NEAR_BITS]
        further = np.flatnonzero(self.ends[found + 1] <= target)
        found[further] = np.searchsorted(self.ends, target[further], side="right") - 1
        return found

    def id_interval(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        start = self.ends[ids]
        return start, self.ends[ids + 1] - start

    def learn(self, ids: np.ndarray, route: np.ndarray) -> None:
        self.routes += np.bincount(self.row + route, minlength=self.cuts.size).reshape(-1, 4)[:, :3]
        np.add.at(self.counts, ids, 1)
        same = ids.astype(np.int32)
        fresh = same << TRUST_BITS | 1
        for table, at, entry, was in (
            (self.table2, self.place, self.entry2, self.second), (self.table1, self.last, self.entry1, self.first),
        ):
            sure = entry & (LEVELS - 1)
            table[at] = np.where(was == same, entry + (sure < LEVELS - 1), np.where(sure > 1, entry - 1, fresh))
        self.older, self.last = self.last, ids


class Writer:
    """Range coders of all lanes.

    Each row of ``words`` has a word of every lane, of which those in ``kept``
    count. A carry goes to the last word that its lane kept before.
    """

    def __init__(self, lanes: int, steps: int) -> None:
        rows = steps * (-(-ROUTE_BITS // WORD_BITS) + -(-ID_BITS // WORD_BITS)) + 3
        self.low = np.zeros(lanes, dtype=np.int64)
        self.range = np.full(lanes, LOW, dtype=np.int64)
        self.words = np.zeros((rows, lanes), dtype=np.uint16)
        self.kept = np.zeros((rows, lanes), dtype=bool)
        self.size = np.zeros(lanes, dtype=np.int64)
        self.carries: list[tuple[np.ndarray, np.ndarray]] = []
        self.row = 0

    def put(self, start: np.ndarray, width: np.ndarray, bits: int, only: np.ndarray | None = None) -> None:
        """Codes an interval in every lane, or in those where ``only`` holds."""
        unit = self.range >> bits
        low, spread = self.low + unit * start, unit * width
        if only is not None:
            low, spread = np.where(only, low, self.low), np.where(only, spread, self.range)
        if len(over := np.flatnonzero(low > LOW)):
            self.carries.append((over, self.size[over] - 1))
            low &= LOW
        for _ in range(0, bits, WORD_BITS):
            short = np.less(spread, LEAST, out=self.kept[self.row])
            self.words[self.row] = low >> TOP
            self.row += 1
            self.size += short
            shift = short * np.int64(WORD_BITS)
            low = low << shift & LOW
            spread <<= shift
        self.low, self.range = low, spread

    def finish(self) -> tuple[np.ndarray, np.ndarray]:
        """The words, one lane after the other, and their number in each lane."""
        for shift in (32, 16, 0):
            self.words[self.row] = self.low >> shift & 0xFFFF
            self.kept[self.row] = True
            self.row += 1
        size = self.size + 3
        words = np.ascontiguousarray(self.words[: self.row].T)[self.kept[: self.row].T].astype(np.int32)
        if self.carries:
            lanes, at = map(np.concatenate, zip(*self.carries, strict=True))
            at += (np.cumsum(size) - size)[lanes]
            while len(at):
                np.add.at(words, at, 1)
                at = np.unique(at)
                at = at[words[at] >> WORD_BITS > 0]
                words[at] -= 1 << WORD_BITS
                at -= 1
        return words.astype("<u2"), size


class Reader:
    """Range decoders of all lanes; ``words`` holds one lane after the other."""

    def __init__(self, words: np.ndarray, size: np.ndarray) -> None:
        self.words = np.concatenate([words, np.zeros(4, dtype=np.uint16)])
        self.at = np.cumsum(size) - size
        self.range = np.full(len(size), LOW, dtype=np.int64)
        self.code = np.zeros(len(size), dtype=np.int64)
        for _ in range(3):
            self.code = self.code << WORD_BITS | self.words[self.at]
            self.at += 1

    def target(self, bits: int, lanes: np.ndarray | slice = slice(None)) -> np.ndarray:
        return self.code[lanes] // (self.range[lanes] >> bits)

    def take(self, start: np.ndarray, width: np.ndarray, bits: int, only: np.ndarray | None = None) -> None:
        """Removes what :meth:`Writer.put` coded with the same arguments."""
        unit = self.range >> bits
        code, spread = self.code - unit * start, unit * width
        if only is not None:
            code, spread = np.where(only, code, self.code), np.where(only, spread, self.range)
        for _ in range(0, bits, WORD_BITS):
            short = spread < LEAST
            shift = short * np.int64(WORD_BITS)
            code = code << shift | self.words[self.at] * short
            self.at += short
            spread <<= shift
        self.code, self.range = code, spread


def _lanes(ids: int) -> tuple[int, int]:
    """Number of lanes of a block, and ids in each but the last ones."""
    lanes = max(1, -(-ids // LANE_IDS))
    return lanes, -(-ids // lanes)


def encode_block(ids: np.ndarray, lengths: np.ndarray, vocabulary: int) -> bytes:
    """One block of the ids of whole documents, whose id counts are ``lengths``."""
    lanes, steps = _lanes(len(ids))
    padded = np.zeros(lanes * steps, dtype=np.int64)
    padded[: len(ids)] = ids
    grid = padded.reshape(lanes, steps)
    model, writer = Model(lanes, vocabulary), Writer(lanes, steps)
    for step in range(steps):
        now = np.ascontiguousarray(grid[:, step])
        model.predict()
        route = model.route(now)
        writer.put(*model.route_interval(route), ROUTE_BITS)
        writer.put(*model.id_interval(now), ID_BITS, route == 2)
        model.learn(now, route)
    words, size = writer.finish()
    body = b"".join((
        np.array([len(lengths), len(ids), lanes], dtype="<u4").tobytes(),
        np.asarray(lengths, dtype="<u4").tobytes(),
        size.astype("<u4").tobytes(),
        words.tobytes(),
    ))
    return MAGIC + zlib.crc32(body).to_bytes(4, "little") + body


def decode_block(block: bytes, vocabulary: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and documents' id counts of a block; a damaged block raises ValueError."""
    if block[:4] != MAGIC or zlib.crc32(block[8:]) != int.from_bytes(block[4:8], "little"):
        raise ValueError("damaged block of token ids")
    n_docs, n_ids, lanes = np.frombuffer(block, "<u4", 3, 8).tolist()
    lengths = np.frombuffer(block, "<u4", n_docs, 20)
    size = np.frombuffer(block, "<u4", lanes, 20 + 4 * n_docs).astype(np.int64)
    words = np.frombuffer(block, "<u2", int(size.sum()), 20 + 4 * (n_docs + lanes))
    steps = _lanes(n_ids)[1]
    grid = np.zeros((steps, lanes), dtype=np.int64)
    model, reader = Model(lanes, vocabulary), Reader(words, size)
    for step in range(steps):
        model.predict()
        route = model.route_at(reader.target(ROUTE_BITS))
        reader.take(*model.route_interval(route), ROUTE_BITS)
        now = np.where(route == 0, model.second, model.first).astype(np.int64)
        rest = np.flatnonzero(route == 2)
        now[rest] = model.id_at(reader.target(ID_BITS, rest))
        reader.take(*model.id_interval(now), ID_BITS, route == 2)
        model.learn(now, route)
        grid[step] = now
    return grid.T.reshape(-1)[:n_ids].astype(np.uint32), lengths.astype(np.int64)
