"""Checksums of all runs of one to three words, without building their text.

A CRC-32 can be continued: the checksum of "a b" follows from that of "a" and that of " b".
Each distinct word is therefore read once, and the runs of a whole batch come from array
look-ups.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa

from retentionkit.llm.words import split_words

#: Longest run of words that counts as a feature.
LONGEST_RUN = 3


def _byte_table() -> np.ndarray:
    """What A-Z, and all ASCII characters but letters and digits, become before words are split."""
    table = np.arange(256, dtype=np.uint8)
    letters = [*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B)]
    table[np.setdiff1d(np.arange(128), letters)] = 0x20
    table[0x41:0x5B] += 0x20
    return table


def _zero_byte_tables(powers: int = 31) -> np.ndarray:
    """Entry [k, j, v]: the checksum with byte ``j`` equal to ``v``, after 2**k more zero bytes."""
    values = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        values = np.where(values & 1, (values >> 1) ^ np.uint32(0xEDB88320), values >> 1)
    states = np.arange(256, dtype=np.uint32) << (8 * np.arange(4, dtype=np.uint32))[:, None]
    tables = [(states >> 8) ^ values[states & 255]]
    while len(tables) < powers:
        tables.append(_advance(tables[-1], tables[-1]))
    return np.stack(tables)


def _advance(sums: np.ndarray, table: np.ndarray) -> np.ndarray:
    return table[0][sums & 255] ^ table[1][(sums >> 8) & 255] ^ table[2][(sums >> 16) & 255] ^ table[3][sums >> 24]


PLAIN_BYTES = _byte_table()
ZERO_BYTES = _zero_byte_tables()


def continue_checksums(sums: np.ndarray, following: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Checksums of texts with checksums ``sums``, each followed by ``length`` bytes of checksum ``following``."""
    sums = sums.copy()
    for power in range(int(length.max(initial=0)).bit_length()):
        moved = np.flatnonzero((length >> power) & 1)
        sums[moved] = _advance(sums[moved], ZERO_BYTES[power])
    return sums ^ following


def plain_words(texts: pa.StringArray) -> pa.StringArray:
    """The texts with A-Z in lower case and a space for every other ASCII character but a-z and 0-9."""
    texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    if data is None:
        return texts
    places = np.frombuffer(offsets, np.int32)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8)[places[0]:places[-1]]
    return pa.StringArray.from_buffers(len(texts), pa.py_buffer(places - places[0]), pa.py_buffer(PLAIN_BYTES[data]))


def run_checksums(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """CRC-32 and document of every run of words, and the number of words per document.

    Runs have one to ``LONGEST_RUN`` words of one document, joined by single spaces.
    """
    words = split_words(plain_words(texts))
    vocabulary = [w.encode() for w in words.vocabulary.to_pylist()]
    count = len(vocabulary)
    alone = np.fromiter(map(zlib.crc32, vocabulary), np.uint32, count)
    after = np.fromiter((zlib.crc32(b" " + w) for w in vocabulary), np.uint32, count)
    length = np.fromiter((1 + len(w) for w in vocabulary), np.int64, count)

    sums, documents = [alone[words.codes]], [words.document]
    for extra in range(1, LONGEST_RUN):
        shorter, start = sums[-1][:-1], documents[-1][:-1]
        codes = words.codes[extra:][:len(shorter)]
        runs = continue_checksums(shorter, after[codes], length[codes])
        # A run that leaves its document is kept for the alignment of places, and marked.
        inside = words.document[extra:][:len(shorter)] == start
        sums.append(runs)
        documents.append(np.where(inside, start, -1))
    documents = np.concatenate(documents)
    inside = documents >= 0
    return (np.concatenate(sums)[inside], documents[inside],
            np.bincount(words.document, minlength=len(texts)))
