"""SentencePiece encoding and decoding on the tokenizers library.

The model file is read directly: its pieces, scores and normaliser settings are rebuilt as a
``tokenizers`` pipeline (marker for spaces, unigram scores or merges, byte fallback). Every
distinct chunk that a worker encodes is also encoded by SentencePiece itself, so the result
says for each document whether both agree, and decoding its ids must give back its text.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentionkit.llm.chunks import ChunkEncoder
from retentionkit.llm.words import text_slices
from retentionkit.session import ship_package

MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
#: Values in the model file: kinds of pieces, and the two supported algorithms.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM, BPE = 1, 2
#: Chunks are encoded this many to a text, with a character between them that no longer piece contains.
JOINED_CHUNKS = 256
SEPARATOR = "\x01"


class Model(NamedTuple):
    pieces: list[tuple[str, float, int]]    # piece, score, kind; the place is the id
    algorithm: int
    byte_fallback: bool
    charsmap: bytes                         # compiled normalisation rules; empty: none
    add_prefix: bool
    squeeze_spaces: bool


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Field numbers and raw values of a protobuf message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        key = varint()
        if key & 7 == 0:
            yield key >> 3, varint()
            continue
        size = {1: 8, 2: None, 5: 4}[key & 7]
        size = varint() if size is None else size
        yield key >> 3, data[at:at + size]
        at += size


def parse_model(data: bytes) -> Model:
    pieces, trainer, rules = [], {}, {}
    for number, value in _fields(data):
        if number == 1:
            piece = dict(_fields(value))
            score = struct.unpack("<f", piece[2])[0] if 2 in piece else 0.0
            pieces.append((piece[1].decode(), score, piece.get(3, NORMAL)))
        elif number == 2:
            trainer = dict(_fields(value))
        elif number == 3:
            rules = dict(_fields(value))
    return Model(pieces, trainer.get(3, UNIGRAM), bool(trainer.get(35, 0)), rules.get(2, b""),
                 bool(rules.get(3, 1)), bool(rules.get(4, 1)))


def build_tokenizer(model: Model):
    """The ``tokenizers`` pipeline that encodes as the SentencePiece model does."""
    from tokenizers import Regex, Tokenizer, decoders, models, normalizers

    ids = {piece: i for i, (piece, _, _) in enumerate(model.pieces)}
    unknown = next((i for i, p in enumerate(model.pieces) if p[2] == UNKNOWN), 0)
    if model.algorithm == UNIGRAM:
        core = models.Unigram([(p, s) for p, s, _ in model.pieces], unknown, model.byte_fallback)
    elif model.algorithm == BPE:
        core = models.BPE(ids, _merges(model, ids), unk_token=model.pieces[unknown][0],
                          fuse_unk=True, byte_fallback=model.byte_fallback)
    else:
        raise ValueError(f"only unigram and BPE models are supported, not type {model.algorithm}")
    steps = [normalizers.Precompiled(model.charsmap)] if model.charsmap else []
    if model.squeeze_spaces:
        steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
    steps += [normalizers.Prepend(MARKER)] if model.add_prefix else []
    tokenizer = Tokenizer(core)
    tokenizer.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", MARKER)])
    tokenizer.decoder = decoders.Sequence([
        decoders.Replace(MARKER, " "), decoders.ByteFallback(), decoders.Fuse(),
        *([decoders.Strip(" ", 1, 0)] if model.add_prefix else [])])
    return tokenizer


def _merges(model: Model, ids: dict[str, int]) -> list[tuple[str, str]]:
    """All ways to join two pieces into a third, best result first."""
    found = []
    for piece, score, kind in model.pieces:
        if kind == NORMAL:
            halves = ((piece[:i], piece[i:]) for i in range(1, len(piece)))
            found += [(-score, ids[a], ids[b], a, b) for a, b in halves if a in ids and b in ids]
    return [(a, b) for *_, a, b in sorted(found)]


def joins_words(model: Model) -> bool:
    """Whether a piece or rule may reach across the space between two words."""
    return bool(model.charsmap) or model.squeeze_spaces or not model.add_prefix or any(
        MARKER in piece.lstrip(MARKER) for piece, _, kind in model.pieces if kind == NORMAL)


def cut_at_spaces(text: bytes) -> list[bytes]:
    """The text cut before each run of spaces; the first space of a chunk is left out."""
    if b"  " in text or text[:1] == b" " or text[-1:] == b" ":
        return [c[1:] for c in re.findall(rb" +[^ ]*", b" " + text)]
    return text.split(b" ") if text else []


class Codec:
    """Encodes and decodes texts; remembers chunks on which SentencePiece disagrees."""

    def __init__(self, data: bytes):
        import sentencepiece

        model = parse_model(data)
        self._tokenizer = build_tokenizer(model)
        self._reference = sentencepiece.SentencePieceProcessor(model_proto=data)
        self._whole = joins_words(model)
        self._bytes = [bytes([int(p[3:5], 16)]) if kind == BYTE else p.replace(MARKER, " ").encode()
                       for p, _, kind in model.pieces]
        self._lone_space = [self._tokenizer.token_to_id(MARKER)]
        self._prefix = model.add_prefix
        # The separator must keep an id of its own: as a piece, or else as a byte.
        joinable = not self._whole and not any(
            SEPARATOR in piece and piece != SEPARATOR for piece, _, _ in model.pieces)
        ids = {piece: i for i, (piece, _, _) in enumerate(model.pieces)}
        byte = ids.get(f"<0x{ord(SEPARATOR):02X}>") if model.byte_fallback else None
        self._separator = ids.get(SEPARATOR, byte) if joinable else None
        self._encoder = ChunkEncoder(self._encode, "<i4")
        self.differing: set[bytes] = set()

    def _encode(self, chunks: list[bytes]) -> Iterator[np.ndarray | list[int]]:
        if self._separator is None:
            yield from self._encode_each(chunks)
            return
        groups = [chunks[i:i + JOINED_CHUNKS] for i in range(0, len(chunks), JOINED_CHUNKS)]
        texts = ["".join(f"{SEPARATOR} {c.decode()}" for c in group) for group in groups]
        ours = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        theirs = self._reference.encode(texts, num_threads=1)
        for group, own, reference in zip(groups, ours, theirs, strict=True):
            ids = np.array(own.ids, np.int32)
            cuts = np.flatnonzero(ids == self._separator)
            if len(cuts) != len(group) or own.ids != reference:
                # A chunk contains the separator, or the encoders differ somewhere.
                yield from self._encode_each(group)
                continue
            ends = [*cuts[1:].tolist(), len(ids)]
            yield from (ids[cut + 1:end] for cut, end in zip(cuts.tolist(), ends, strict=True))

    def _encode_each(self, chunks: list[bytes]) -> Iterator[list[int]]:
        texts = [c.decode() for c in chunks]
        ours = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        theirs = self._reference.encode(texts, num_threads=1)
        for chunk, own, reference in zip(chunks, ours, theirs, strict=True):
            if not chunk and not self._whole:
                yield self._lone_space
                continue
            ids = own.ids
            if ids != reference:
                self.differing.add(chunk)
            yield ids

    def chunks(self, text: bytes) -> list[bytes]:
        """The parts of a text that are encoded by themselves."""
        return cut_at_spaces(text) if not self._whole else [text] if text else []

    def encode(self, texts: list[list[bytes]]) -> list[np.ndarray]:
        return self._encoder.ids(texts)

    def decode(self, ids: np.ndarray) -> bytes:
        text = b"".join(map(self._bytes.__getitem__, ids.tolist()))
        return text[1:] if self._prefix else text


@lru_cache(maxsize=2)
def codec(data: bytes) -> Codec:
    return Codec(data)


def encode_documents(docs: DataFrame, model_file: str, id_column: str = "doc_id",
                     text_column: str = "text") -> DataFrame:
    """Per document: id, ``ids``, ``n_tokens``, ``round_trip`` and ``matches_reference``.

    ``round_trip``: decoding the ids gives the text. ``matches_reference``: SentencePiece
    encodes every chunk of the text to the same ids. A null or empty text has no ids. Each row
    is encoded by itself, whatever its id; other columns are dropped.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(model_file, "rb") as source:
        data = spark.sparkContext.broadcast(source.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(data.value)
        for batch in batches:
            for part in text_slices(batch):
                texts = [(t or "").encode() for t in part.column("text").to_pylist()]
                chunks = [own.chunks(t) for t in texts]
                found = own.encode(chunks)
                counts = np.array([len(ids) for ids in found], np.int32)
                offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
                same = [own.decode(ids) == text for ids, text in zip(found, texts, strict=True)]
                agree = [own.differing.isdisjoint(c) for c in chunks]
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.ListArray.from_arrays(offsets, np.concatenate(found)),
                     pa.array(counts), pa.array(same), pa.array(agree)],
                    ["id", "ids", "n_tokens", "round_trip", "matches_reference"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(encode, f"id {id_type}, ids array<int>, n_tokens int, round_trip boolean, "
                                   "matches_reference boolean").withColumnRenamed("id", id_column)
