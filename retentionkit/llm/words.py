"""Words of a text column, as Arrow and NumPy arrays.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed
and carriage return. Whole batches are split and dictionary-encoded at once, so tasks
never loop over single words in Python.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

#: Text handled at once inside a task; bounds the memory of a Python worker.
SLICE_BYTES = 4 << 20


class Words(NamedTuple):
    vocabulary: pa.Array    # the distinct words of the batch
    codes: np.ndarray       # per word of the batch: its index in the vocabulary
    document: np.ndarray    # per word of the batch: the row it stands in


def text_slices(batch: pa.RecordBatch, column: str = "text",
                slice_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of a batch with about ``slice_bytes`` of text each (one row at least)."""
    size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(size, dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + slice_bytes, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """The words of all texts in order; a null text has none. ``lower`` folds A-Z only."""
    texts = pc.fill_null(texts, "")
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    words, document = lists.flatten(), pc.list_parent_indices(lists)
    real = pc.not_equal(words, "")
    encoded = words.filter(real).dictionary_encode()
    return Words(encoded.dictionary, encoded.indices.to_numpy(zero_copy_only=False),
                 document.filter(real).to_numpy(zero_copy_only=False))


def stable_hashes(vocabulary: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word that is the same in every process."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary.to_pylist()), np.uint64,
                       len(vocabulary))


def window_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every run of ``width`` consecutive words; entry i starts at word i."""
    n = max(0, len(word_hashes) - width + 1)
    out = np.zeros(n, np.uint64)
    for i in range(width):
        out ^= word_hashes[i:i + n]
        out *= np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return out
