"""How the tokens of two tokenizers line up over a corpus.

Both tokenizers cut the same bytes, so a token of one is linked with every token of the other
that it shares bytes with. How often each pair of ids is linked decides which id of the first
tokenizer stands best for an id of the second.

The counts never need all links in one place. Tasks that encode documents deal their records
(pair, document, links) over ``RADICES`` parts by the second tokenizer's id and write them as
sorted, compressed runs, each with its sums by pair. One part's sums are then merged from a heap
of runs, the smallest first; equal pairs merge at once, so a task holds a few times the part's
distinct pairs at most, however many runs there are. In merged order all pairs of a second id
stand together, which gives its highest count. A last pass reads the runs again beside those
totals and adds up what each document has of them.
"""

from __future__ import annotations

import hashlib
import heapq
import os
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentionkit.llm.chunks import ChunkEncoder
from retentionkit.llm.sentencepiece_codec import BYTE, MARKER, cut_at_spaces, joins_words, parse_model
from retentionkit.llm.words import text_slices
from retentionkit.session import ship_package
from retentionkit.sources.store import TableStore

#: Parts that the pairs are counted in. Raise it with the number of distinct pairs.
RADICES = 16
#: Runs merged at a time.
MERGED_RUNS = 16
#: Compressed records that one task of the last pass reads; larger parts are split by document.
GROUP_BYTES = 32 << 20
#: Text aligned at once, and encoded chunks remembered by each side; a worker holds both sides.
SLICE_BYTES = 1 << 20
REMEMBERED_BYTES = 40 << 20
#: Characters that the byte-level tokenizer takes for white space.
WHITE_SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
#: A word with the space before it, or white space up to that space: no token crosses their edges.
CHUNK = re.compile(f" ?[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+(?![^{WHITE_SPACE}])|[{WHITE_SPACE}]+")
#: Columns of the tables that tasks write: one row per document, or per run of records.
ENCODED = {"row": pa.int64(), "id": pa.null(), "n_first": pa.int64(), "n_second": pa.int64(),
           "n_groups": pa.int64(), "n_links": pa.int64(), "groups_sha256": pa.string(),
           "radix": pa.int32(), "texts": pa.int32(), "records": pa.binary(), "sums": pa.binary()}
TOTALS = {"radix": pa.int32(), "totals": pa.binary()}
PAIRS = {"first_id": pa.int64(), "second_id": pa.int64(), "links": pa.int64(), "best": pa.bool_()}


def _record_batch(columns: dict, types: dict[str, pa.DataType], size: int) -> pa.RecordBatch:
    """A batch of ``types``; columns not given are null."""
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[n], t) if n in columns else pa.nulls(size, t) for n, t in types.items()], list(types))


class Side(NamedTuple):
    """One tokenizer: the ids of texts, and the bytes that each id stands for."""

    encode: Callable[[list[str]], list[np.ndarray]]
    token_bytes: list[bytes]


class Alignment(NamedTuple):
    documents: DataFrame
    pairs: DataFrame


def _byte_characters() -> dict[str, int]:
    """The printable characters by which byte-level tokenizers write the 256 bytes."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


@lru_cache(maxsize=1)
def byte_level_side(definition: str) -> Side:
    """A byte-level tokenizer for texts with a space before them; special tokens are plain text."""
    from tokenizers import Tokenizer

    # Spark's tasks keep all cores busy already; threads of the tokenizer's own only cost time.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    characters = _byte_characters()
    token_bytes = [b""] * tokenizer.get_vocab_size()
    for token, i in tokenizer.get_vocab().items():
        token_bytes[i] = bytes(characters[c] for c in token)
    encoder = ChunkEncoder(lambda chunks: (found.ids for found in tokenizer.encode_batch_fast(
        chunks, add_special_tokens=False)), "<i4", REMEMBERED_BYTES)
    return Side(lambda texts: encoder.ids([CHUNK.findall(" " + text) for text in texts]), token_bytes)


@lru_cache(maxsize=1)
def piece_side(model: bytes) -> Side:
    """A SentencePiece model, which puts a space before a text itself."""
    import sentencepiece

    processor, pieces = sentencepiece.SentencePieceProcessor(model_proto=model), parse_model(model)
    whole = joins_words(pieces)
    lone_space = [processor.piece_to_id(MARKER)]

    def encode(chunks: list[bytes]) -> Iterator[list[int]]:
        found = processor.encode([chunk.decode() for chunk in chunks], num_threads=1)
        return (ids if chunk or whole else lone_space for chunk, ids in zip(chunks, found, strict=True))

    encoder = ChunkEncoder(encode, "<i4", REMEMBERED_BYTES)
    token_bytes = [bytes([int(piece[3:5], 16)]) if kind == BYTE else piece.replace(MARKER, " ").encode()
                   for piece, _, kind in pieces.pieces]
    return Side(lambda texts: encoder.ids([[text.encode()] if whole else cut_at_spaces(text.encode())
                                           for text in texts]), token_bytes)


class Codes(NamedTuple):
    """Numbers for (radix, second id, first id) that sort in this order."""

    first: int      # size of the first vocabulary
    second: int     # size of the second vocabulary
    radices: int

    @property
    def per_radix(self) -> int:
        return -(-self.second // self.radices) * self.first

    def pack(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        second = second.astype(np.int64)
        return second % self.radices * self.per_radix + second // self.radices * self.first + first

    def unpack(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        radix, rest = np.divmod(codes, self.per_radix)
        second, first = np.divmod(rest, self.first)
        return first, second * self.radices + radix


def pack_run(keys: np.ndarray, counts: np.ndarray) -> bytes:
    """Sorted keys and their counts, compressed."""
    return zstandard.compress(np.concatenate([np.diff(keys, prepend=0), counts]).astype("<i8").tobytes())


def unpack_run(run: bytes) -> tuple[np.ndarray, np.ndarray]:
    both = np.frombuffer(zstandard.decompress(run), "<i8")
    half = len(both) // 2
    return np.cumsum(both[:half]), both[half:]


def add_equal(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order and the sum of their counts."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[starts], np.add.reduceat(counts[order], starts) if len(keys) else counts


def merge_runs(runs: Iterable[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """The sum of all runs, merged from a heap with the smallest on top."""
    heap: list[tuple[int, int, np.ndarray, np.ndarray]] = []
    number = 0

    def merge_smallest(count: int) -> None:
        taken = [heapq.heappop(heap) for _ in range(min(count, len(heap)))]
        keys, counts = add_equal(np.concatenate([t[2] for t in taken]), np.concatenate([t[3] for t in taken]))
        heapq.heappush(heap, (len(keys), taken[0][1], keys, counts))

    for keys, counts in runs:
        heapq.heappush(heap, (len(keys), number, keys, counts))
        number += 1
        if len(heap) > 2 * MERGED_RUNS:
            merge_smallest(MERGED_RUNS)
    while len(heap) > 1:
        merge_smallest(MERGED_RUNS)
    return heap[0][2:]


@lru_cache(maxsize=4)
def _id_texts(size: int, last: str) -> np.ndarray:
    """Every id as text, followed by a comma (row 0) or by ``last`` (row 1)."""
    return np.array([[f"{i}{mark}".encode() for i in range(size)] for mark in (",", last)])


class LinkedTexts:
    """The links between both sides' tokens over a few texts, laid end to end.

    Texts that either side does not give back byte for byte have no tokens.
    """

    def __init__(self, first: Side, second: Side, texts: list[str]):
        ids = [side.encode(texts) for side in (first, second)]
        self.texts = len(texts)
        kept, size = np.zeros(len(texts), bool), np.zeros(len(texts), np.int64)
        for i, text in enumerate(texts):
            spaced = b" " + text.encode()
            kept[i] = bool(text) and all(
                b"".join(map(side.token_bytes.__getitem__, found[i].tolist())) == spaced
                for side, found in zip((first, second), ids, strict=True))
            size[i] = len(spaced) * kept[i]
        empty = [np.zeros(0, np.int32)]
        self.ids = [np.concatenate(empty + [found[i] for i in np.flatnonzero(kept)]) for found in ids]
        self._cuts = np.concatenate([[0], np.cumsum(size)])     # bytes before each text

        # Per byte position: whether a token ends there, and how many have ended so far.
        self._ends = []
        for side, found in zip((first, second), self.ids, strict=True):
            length = np.fromiter(map(len, side.token_bytes), np.int64, len(side.token_bytes))
            ends = np.zeros(self._cuts[-1] + 1, bool)
            ends[np.cumsum(length[found])] = True
            self._ends.append(ends)
        self._ended = [np.cumsum(ends, dtype=np.int32) for ends in self._ends]
        self._vocabulary = [len(side.token_bytes) for side in (first, second)]

        # Two tokens share the bytes between two neighbouring ends, and no two pairs the same ones.
        stretches = np.flatnonzero(self._ends[0] | self._ends[1])
        self.linked = [found[ended[stretches] - ends[stretches]]
                       for found, ended, ends in zip(self.ids, self._ended, self._ends, strict=True)]
        self.n_links = np.diff(np.searchsorted(stretches, self._cuts, side="right"))
        self.document = np.repeat(np.arange(self.texts), self.n_links)

    def per_text(self) -> dict[str, np.ndarray]:
        first, second = (np.diff(ended[self._cuts]) for ended in self._ended)
        groups = np.cumsum(self._ends[0] & self._ends[1])[self._cuts]
        return {"n_first": first, "n_second": second, "n_groups": np.diff(groups), "n_links": self.n_links}

    def group_digests(self) -> list[str]:
        """SHA-256 of every text's groups, such as ``12,7|30;5|9,11``; empty without tokens."""
        shared = self._ends[0] & self._ends[1]
        group_edges = np.concatenate([[0], np.flatnonzero(shared)])
        groups_before = np.cumsum(shared) - shared
        places, tokens = [], []
        for side, mark in ((0, "|"), (1, ";")):
            end = np.flatnonzero(self._ends[side])
            # Before a token stand those of its side, and the other side's up to its group.
            edge = group_edges[groups_before[end] + side]
            places.append(np.arange(len(end)) + self._ended[1 - side][edge])
            tokens.append(_id_texts(self._vocabulary[side], mark)[shared[end].astype(int), self.ids[side]])
        line = np.zeros(len(places[0]) + len(places[1]), max(t.dtype for t in tokens))
        line[places[0]], line[places[1]] = tokens
        characters = line.view(np.uint8).reshape(len(line), line.itemsize)
        used = characters != 0
        written = characters[used].tobytes()
        before = np.concatenate([[0], np.cumsum(used.sum(axis=1))])
        cuts = before[self._ended[0][self._cuts] + self._ended[1][self._cuts]].tolist()
        return [hashlib.sha256(written[start:stop - 1]).hexdigest() if stop > start else ""
                for start, stop in zip(cuts, cuts[1:])]


def record_runs(linked: LinkedTexts, codes: Codes) -> Iterator[dict]:
    """Per radix: how often each document links each pair, and the sums by pair, as sorted runs."""
    pairs = codes.pack(*linked.linked)
    keys, counts = add_equal(pairs * linked.texts + linked.document, np.ones(len(pairs), np.int64))
    edges = np.searchsorted(keys, np.arange(codes.radices + 1) * codes.per_radix * linked.texts)
    for radix, (start, stop) in enumerate(zip(edges, edges[1:])):
        if stop > start:
            part = keys[start:stop], counts[start:stop]
            yield {"radix": radix, "texts": linked.texts, "records": pack_run(*part),
                   "sums": pack_run(*add_equal(part[0] // linked.texts, part[1]))}


def most_frequent(keys: np.ndarray, counts: np.ndarray, codes: Codes) -> np.ndarray:
    """Whether each pair, given in order, has the highest count of its second id."""
    starts = np.flatnonzero(np.diff(codes.unpack(keys)[1], prepend=-1))
    return counts == np.repeat(np.maximum.reduceat(counts, starts), np.diff(starts, append=len(keys)))


def align_tokenizers(docs: DataFrame, byte_level_file: str, piece_model_file: str,
                     id_column: str = "doc_id", text_column: str = "text",
                     radices: int = RADICES) -> Alignment:
    """Align a byte-level tokenizer (first) with a SentencePiece model (second) on all texts.

    ``documents``, one row per row of ``docs``: id, ``n_first``, ``n_second`` (tokens),
    ``n_groups`` (cuts at the bytes where tokens of both end), ``n_links``, ``n_best`` (links
    whose pair is the most frequent of its second id, ties included), ``count_sum`` (the corpus
    counts of its links) and ``groups_sha256``. Null and empty texts, and those that a tokenizer
    does not give back exactly, count no tokens. Rows that repeat an id count each; other columns
    are dropped. ``pairs``: ``first_id``, ``second_id``, ``links`` and ``best``.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(byte_level_file, encoding="utf-8") as source:
        definition = source.read()
    with open(piece_model_file, "rb") as source:
        model = source.read()
    codes = Codes(len(byte_level_side(definition).token_bytes), len(parse_model(model).pieces), radices)
    shipped = spark.sparkContext.broadcast((definition, model))
    store = TableStore.fresh(spark, "token-alignment")

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"),
                       F.col(text_column).alias("text"))
    schema = (f"row long, id {rows.schema['id'].dataType.simpleString()}, n_first long, n_second long, "
              "n_groups long, n_links long, groups_sha256 string, radix int, texts int, records binary, sums binary")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sides = byte_level_side(shipped.value[0]), piece_side(shipped.value[1])
        for batch in batches:
            types = ENCODED | {"id": batch.schema.field("id").type}
            for part in text_slices(batch, slice_bytes=SLICE_BYTES):
                linked = LinkedTexts(*sides, [t or "" for t in part.column("text").to_pylist()])
                rows_read = part.column("row")
                yield _record_batch({"row": rows_read, "id": part.column("id"), **linked.per_text(),
                                     "groups_sha256": linked.group_digests()}, types, part.num_rows)
                runs = [{"row": rows_read[0].as_py(), **run} for run in record_runs(linked, codes)]
                if runs:
                    yield _record_batch({n: [run[n] for run in runs] for n in runs[0]}, types, len(runs))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = (run for batch in batches for run in zip(*(batch.column(c).to_pylist() for c in ("radix", "sums"))))
        for radix, part in groupby(runs, key=itemgetter(0)):
            merged = merge_runs(unpack_run(run) for _, run in part)
            yield _record_batch({"radix": [radix], "totals": [pack_run(*merged)]}, TOTALS, 1)

    def contribute(runs: pa.Table, totals: pa.Table) -> pa.Table:
        keys, counts = unpack_run(totals.column("totals")[0].as_py())
        best = most_frequent(keys, counts, codes)
        parts = []
        for first_row, texts, records in zip(*(runs.column(c).to_pylist() for c in ("row", "texts", "records"))):
            found, links = unpack_run(records)
            pair, document = np.divmod(found, texts)
            pair = np.searchsorted(keys, pair)
            sums = np.zeros((2, texts), np.int64)
            np.add.at(sums[0], document, links * best[pair])
            np.add.at(sums[1], document, links * counts[pair])
            present = np.flatnonzero(sums[1])
            parts.append(pa.table({"row": first_row + present, "n_best": sums[0][present], "count_sum": sums[1][present]}))
        return pa.concat_tables(parts)

    def list_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in batch.column("totals").to_pylist():
                keys, counts = unpack_run(run)
                first, second = codes.unpack(keys)
                yield _record_batch({"first_id": first, "second_id": second, "links": counts,
                                     "best": most_frequent(keys, counts, codes)},
                                    PAIRS, len(keys))

    encoded = store.write(rows.mapInArrow(encode, schema), "alignment", "encoded")
    runs = encoded.filter("radix IS NOT NULL")
    totals = store.write(
        runs.select("radix", "sums").repartition("radix").sortWithinPartitions("radix").mapInArrow(
            add_up, "radix int, totals binary"), "alignment", "totals")
    # One row per radix: how many groups its records are split into.
    split = runs.groupBy("radix").agg(
        F.ceil(F.sum(F.octet_length("records")) / GROUP_BYTES).cast("int").alias("groups"))
    records = runs.join(F.broadcast(split), "radix").select(
        "row", "texts", "records", "radix", F.pmod(F.xxhash64("row"), F.col("groups")).cast("int").alias("group"))
    numbers = split.select("radix", F.explode(F.sequence(F.lit(0), F.col("groups") - 1)).alias("group"))
    shares = store.write(
        records.groupBy("radix", "group").cogroup(
            totals.join(F.broadcast(numbers), "radix").groupBy("radix", "group")).applyInArrow(
            contribute, "row long, n_best long, count_sum long").groupBy("row").agg(
            F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")), "alignment", "shares")

    documents = encoded.filter("radix IS NULL").join(shares, "row", "left").select(
        F.col("id").alias(id_column), "n_first", "n_second", "n_groups", "n_links",
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_best", "count_sum")], "groups_sha256")
    return Alignment(documents, totals.select("totals").mapInArrow(
        list_pairs, "first_id long, second_id long, links long, best boolean"))
