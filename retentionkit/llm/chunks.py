"""Tokenising texts by their distinct chunks.

Where a tokenizer never joins characters across a chunk's edge, a text's ids are its chunks'
ids one after another. Chunks repeat a lot, so a worker encodes each only once, in batches,
and remembers the results until they reach a bound in bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

import numpy as np


#: Chunks handed to the tokenizer together; its results take far more memory than the ids.
ENCODE_AT_ONCE = 8192
#: Longer chunks hardly repeat and are not remembered.
LONGEST_REMEMBERED = 100
#: What a remembered chunk takes in memory besides its characters and ids.
ENTRY_BYTES = 200


class ChunkEncoder:
    """Joins remembered chunk encodings. ``encode`` turns distinct chunks into their ids."""

    def __init__(self, encode: Callable[[list], Iterable[Sequence[int]]], dtype: str,
                 max_bytes: int = 96 << 20):
        self._encode, self._dtype, self._max_bytes = encode, np.dtype(dtype), max_bytes
        self._known: dict[bytes | str, bytes] = {}
        self._held = 0

    def ids(self, texts: list[list]) -> list[np.ndarray]:
        """The ids of each text, given as its chunks in order (all bytes or all strings)."""
        missing = list(set().union(*texts).difference(self._known))
        long = {}
        for start in range(0, len(missing), ENCODE_AT_ONCE):
            part = missing[start:start + ENCODE_AT_ONCE]
            for chunk, ids in zip(part, self._encode(part), strict=True):
                packed = np.asarray(ids, self._dtype).tobytes()
                if len(chunk) > LONGEST_REMEMBERED:
                    long[chunk] = packed
                else:
                    self._known[chunk] = packed
                    self._held += ENTRY_BYTES + len(chunk) + len(packed)
        known = self._known
        look_up = (lambda chunk: long[chunk] if chunk in long else known[chunk]) if long else known.__getitem__
        found = [np.frombuffer(b"".join(map(look_up, chunks)), self._dtype) for chunks in texts]
        if self._held > self._max_bytes:
            known.clear()
            self._held = 0
        return found
