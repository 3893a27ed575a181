"""Encoding a text chunk by chunk, with the ids of chunks seen before at hand."""

from __future__ import annotations

import re
from collections.abc import Callable
from itertools import islice

#: Spaces that the split pattern joins with other white space.
LOOSE_SPACE = re.compile(r" \s")
#: Longer chunks are encoded anew each time.
LONGEST_KEPT = 64


class ChunkStore(dict):
    """Packed ids by chunk; ``encode`` is asked for those not yet seen.

    Beyond ``capacity`` chunks, of about 200 bytes each, the store starts anew.
    """

    def __init__(self, encode: Callable[[str], bytes], capacity: int) -> None:
        super().__init__()
        self.capacity = capacity
        self.encode = encode

    def __missing__(self, chunk: str) -> bytes:
        ids = self.encode(chunk)
        if len(chunk) <= LONGEST_KEPT:
            if len(self) >= self.capacity:
                self.clear()
            self[chunk] = ids
        return ids


class ChunkedEncoder:
    """Packed ids of whole texts under a byte-level split pattern.

    No match of the pattern crosses from a character into a following single
    space, so a text can be cut before each such space and its parts encoded
    separately. Texts with other runs of white space are encoded as a whole.
    """

    def __init__(self, encode: Callable[[str], bytes], capacity: int) -> None:
        self.encode = encode
        self.spaced = ChunkStore(lambda chunk: encode(" " + chunk), capacity)

    def __call__(self, text: str) -> bytes:
        if not text or LOOSE_SPACE.search(text):
            return self.encode(text) if text else b""
        parts = text.split(" ")
        return self.encode(parts[0]) + b"".join(map(self.spaced.__getitem__, islice(parts, 1, None)))
