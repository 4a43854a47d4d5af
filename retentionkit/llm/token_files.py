"""Token ids in Arrow files of equal-length sequences.

Documents are tokenised in the order of their ids and laid end to end, each closed by an end
id. The stream is cut into sequences of one length, stored as fixed-size lists beside a mask
that marks the padding of a file's last sequence. All record batches but the last hold the
same number of sequences, so the place of any token follows from its number, and a reader
maps the file and slices it without copying. An index table says where each document lies.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retentionkit.llm.chunks import ChunkEncoder
from retentionkit.llm.words import text_slices
from retentionkit.session import run_folder, ship_package

SEQUENCE_TOKENS = 1024
BATCH_SEQUENCES = 256


@lru_cache(maxsize=2)
def word_encoder(definition: str) -> tuple[ChunkEncoder, Callable[[bytes], list[bytes]]]:
    """An encoder of words for a tokenizer that drops white space, and what splits texts for it."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    model = tokenizer.model

    def whole(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    def plain(text: str) -> list[int]:
        return [token.id for token in model.tokenize(text)]

    # Where the steps before the model only fold case and part letters from marks, a plain word
    # can go to the model directly, which takes a third of the time.
    direct = whole("Plain, words!!") == [i for part in ("plain", ",", "words", "!!") for i in plain(part)]

    def encode(words: list[bytes]) -> Iterator[list[int]]:
        bodies = [w.rstrip(b".,;:!?") for w in words]
        simple = [direct and b.isalpha() for b in bodies]
        others = iter(tokenizer.encode_batch_fast(
            [w.decode() for w, s in zip(words, simple, strict=True) if not s], add_special_tokens=False))
        for word, body, is_simple in zip(words, bodies, simple, strict=True):
            if is_simple:
                marks = word[len(body):].decode()
                yield plain(body.lower().decode()) + (plain(marks) if marks else [])
            else:
                yield next(others).ids

    special = [token.content.encode() for token in tokenizer.get_added_tokens_decoder().values()]

    def split(text: bytes) -> list[bytes]:
        # Folding A-Z first leaves fewer distinct words, unless it would spell a special token.
        folded = text.lower() if direct else text
        return (text if any(token in folded for token in special) else folded).split()

    return ChunkEncoder(encode, _id_type(tokenizer.get_vocab_size()), 176 << 20), split


def _id_type(vocabulary: int) -> str:
    return "<u2" if vocabulary <= 1 << 16 else "<u4"


class SequenceWriter:
    """Appends ids to one Arrow file as sequences of ``SEQUENCE_TOKENS``."""

    def __init__(self, path: str, dtype: np.dtype):
        self._ids = pa.list_(pa.from_numpy_dtype(dtype), SEQUENCE_TOKENS)
        self._schema = pa.schema([("ids", self._ids), ("mask", pa.list_(pa.bool_(), SEQUENCE_TOKENS))])
        store, name = fs.FileSystem.from_uri(path)
        self._sink = store.open_output_stream(name)
        self._file = pa.ipc.new_file(self._sink, self._schema)
        self._waiting: list[np.ndarray] = []
        self._held = 0
        self.position = 0

    def append(self, ids: np.ndarray) -> None:
        self._waiting.append(ids)
        self._held += len(ids)
        self.position += len(ids)
        full = SEQUENCE_TOKENS * BATCH_SEQUENCES
        if self._held >= full:
            held = np.concatenate(self._waiting)
            whole = len(held) // full * full
            for start in range(0, whole, full):
                self._write(held[start:start + full], full)
            self._waiting, self._held = [held[whole:]], len(held) - whole

    def _write(self, ids: np.ndarray, length: int) -> None:
        padded = np.zeros(length, ids.dtype)
        padded[:len(ids)] = ids
        columns = [pa.array(padded), pa.array(np.arange(length) < len(ids))]
        lists = [pa.FixedSizeListArray.from_arrays(c, SEQUENCE_TOKENS) for c in columns]
        self._file.write_batch(pa.RecordBatch.from_arrays(lists, schema=self._schema))

    def close(self) -> None:
        if self._held:
            rest = np.concatenate(self._waiting)
            self._write(rest, -(-len(rest) // SEQUENCE_TOKENS) * SEQUENCE_TOKENS)
        self._file.close()
        self._sink.close()


class SequenceReader:
    """Random access to the tokens of a file; local files are mapped, not read."""

    def __init__(self, path: str):
        store, name = fs.FileSystem.from_uri(path)
        local = isinstance(store, fs.LocalFileSystem)
        self._file = pa.ipc.open_file(pa.memory_map(name) if local else store.open_input_file(name))
        self._number, self._ids = -1, np.zeros(0, np.uint16)

    def _batch(self, number: int) -> np.ndarray:
        if number != self._number:
            self._ids = self._file.get_batch(number).column("ids").flatten().to_numpy()
            self._number = number
        return self._ids

    def tokens(self, first: int, count: int) -> np.ndarray:
        size, parts = SEQUENCE_TOKENS * BATCH_SEQUENCES, []
        while count:
            number, offset = divmod(first, size)
            parts.append(self._batch(number)[offset:offset + count])
            first, count = first + len(parts[-1]), count - len(parts[-1])
        return parts[0] if len(parts) == 1 else np.concatenate([self._ids[:0], *parts])


def write_token_files(docs: DataFrame, tokenizer_file: str, end_id: int, folder: str,
                      id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Tokenise ``docs`` into files under ``folder``; returns the index table, written there too.

    Index: id, ``file``, ``first`` (place of the document's first token in its file),
    ``n_tokens`` with the end id, and ``start`` (tokens of all documents before it). Null and
    empty texts consist of the end id. Rows without an id come first; rows that repeat an id
    are stored each. Other columns are not stored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer_file, encoding="utf-8") as source:
        definition = spark.sparkContext.broadcast(source.read())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (encoder, split), task = word_encoder(definition.value), TaskContext.get()
        # A task that runs again writes another file; the index names that of the one that counted.
        name = f"part-{task.partitionId():06d}-{task.taskAttemptId()}.arrow"
        writer = None
        for batch in batches:
            for part in text_slices(batch):
                texts = [split((t or "").encode()) for t in part.column("text").to_pylist()]
                first, count = [], []
                for ids in encoder.ids(texts):
                    writer = writer or SequenceWriter(f"{folder}/{name}", ids.dtype)
                    first.append(writer.position)
                    count.append(len(ids) + 1)
                    writer.append(np.append(ids, ids.dtype.type(end_id)))
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array([name] * len(first)), pa.array(first, pa.int64()),
                     pa.array(count, pa.int64())], ["id", "file", "first", "n_tokens"])
        if writer:
            writer.close()

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    written = rows.repartitionByRange("id").sortWithinPartitions("id").mapInArrow(
        write, f"id {id_type}, file string, first long, n_tokens long")
    written.write.parquet(f"{folder}/index")
    index = spark.read.parquet(f"{folder}/index")
    before = F.coalesce(F.sum("tokens").over(
        Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    files = index.groupBy("file").agg(F.sum("n_tokens").alias("tokens")).select(
        "file", before.alias("before"))
    return index.join(files, "file").select(
        F.col("id").alias(id_column), "file", "first", "n_tokens",
        (F.col("before") + F.col("first")).alias("start"))


def checksum_documents(index: DataFrame, folder: str, id_column: str = "doc_id") -> DataFrame:
    """Read every document's ids back from the files: id, ``start``, ``n_tokens``, ``ids_crc32``.

    The checksum is that of the ids as little-endian unsigned 32-bit integers.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, reader = None, None
        for batch in batches:
            sums = []
            places = zip(*(batch.column(c).to_pylist() for c in ("file", "first", "n_tokens")), strict=True)
            for file, first, count in places:
                if file != name:
                    name, reader = file, SequenceReader(f"{folder}/{file}")
                sums.append(zlib.crc32(reader.tokens(first, count).astype("<u4").tobytes()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(id_column), batch.column("start"), batch.column("n_tokens"),
                 pa.array(sums, pa.int64())], [id_column, "start", "n_tokens", "ids_crc32"])

    id_type = index.schema[id_column].dataType.simpleString()
    return index.repartition("file").sortWithinPartitions("file", "first").mapInArrow(
        read, f"{id_column} {id_type}, start long, n_tokens long, ids_crc32 long")


def new_folder(docs: DataFrame) -> str:
    return run_folder(docs.sparkSession, "token-files")
