"""Byte-level BPE with a sentencepiece model made straight from a rank file.

A rank file lists byte strings in the order in which they were merged.  Every
byte is mapped to one letter, so each entry becomes a text piece; its score is
its negative rank, so sentencepiece merges in the order of the ranks.  Texts
are split into pre-tokens first and each distinct pre-token is encoded once.
Decoding maps the ids back to their bytes.
"""

from __future__ import annotations

import base64
import os
import struct
from collections.abc import Callable
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from freightlens.llm.texts import map_texts, text_table
from freightlens.sources.tables import read_table

RANK_FILE = "byte_bpe_50k.tiktoken"
# The split pattern that belongs to the rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Byte b stands as the letter with code point 256 + b.
_LETTERS = {b: 256 + b for b in range(256)}
# Distinct pre-tokens whose ids a task remembers before it starts afresh.
CACHE_SIZE = 400_000


def read_ranks(path: str) -> list[bytes]:
    """The byte strings of a rank file, by rank."""
    with open(path, "rb") as lines:
        ranked = {int(rank): base64.b64decode(text) for text, rank in map(bytes.split, filter(bytes.strip, lines))}
    return [ranked[i] for i in range(len(ranked))]


def as_letters(data: bytes) -> str:
    return data.decode("latin-1").translate(_LETTERS)


def _field(number: int, value: bytes | int | float) -> bytes:
    """One field of a protocol buffer message: bytes, an integer or a 32-bit float."""

    def varint(n: int) -> bytes:
        out = bytearray()
        while n > 127:
            out.append(n & 127 | 128)
            n >>= 7
        return bytes([*out, n])

    if isinstance(value, bytes):
        return varint(number << 3 | 2) + varint(len(value)) + value
    if isinstance(value, float):
        return varint(number << 3 | 5) + struct.pack("<f", value)
    return varint(number << 3) + varint(value)


def sentencepiece_model(ranked: list[bytes]) -> bytes:
    """A serialised sentencepiece BPE model whose piece ids are the ranks; the last piece is the unknown one."""
    pieces = [_field(1, _field(1, as_letters(p).encode()) + _field(2, float(-i))) for i, p in enumerate(ranked)]
    pieces.append(_field(1, _field(1, b"<unk>") + _field(2, 0.0) + _field(3, 2)))
    trainer = _field(3, 2) + _field(40, len(ranked))  # model type BPE; id of the unknown piece
    # No added first space, no white space removed, none escaped.
    normalizer = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join(pieces) + _field(2, trainer) + _field(3, normalizer)


class PreTokenIds(dict):
    """Ids of pre-tokens, encoded when first asked for."""

    def __init__(self, model: bytes, ranked: list[bytes]):
        from sentencepiece import SentencePieceProcessor

        super().__init__()
        self.encode = SentencePieceProcessor(model_proto=model).encode
        self.whole = {p: i for i, p in enumerate(ranked)}

    def __missing__(self, word: str) -> list[int]:
        if len(self) >= CACHE_SIZE:
            self.clear()
        data = word.encode()
        rank = self.whole.get(data)
        ids = self[word] = [rank] if rank is not None else self.encode(as_letters(data))
        return ids


def encoder(model: bytes, ranked: list[bytes]) -> Callable[[str], list[int]]:
    """A function from a text to its ids."""
    import regex

    split, ids = regex.compile(SPLIT_PATTERN).findall, PreTokenIds(model, ranked)
    return lambda text: list(chain.from_iterable(map(ids.__getitem__, split(text))))


def decode(ids: list[int], ranked: list[bytes]) -> bytes:
    return b"".join(map(ranked.__getitem__, ids))


def encode_and_decode(docs: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``ids`` (array of int) and ``decoded`` (the bytes that these ids stand for).

    Every input row gives one row.  A NULL text counts as an empty one: no ids,
    no bytes.  Repeated rows are encoded like any other; other columns are
    ignored.  ``rank_file`` is read once, where the job starts.
    """
    sc = docs.sparkSession.sparkContext
    ranked = read_ranks(rank_file)
    shared = sc.broadcast((sentencepiece_model(ranked), ranked))  # a vocabulary: about a megabyte

    def start() -> Callable[[str | None], tuple]:
        import numpy as np

        model, pieces = shared.value
        encode = encoder(model, pieces)

        def one(text: str | None) -> tuple:
            ids = encode(text or "")
            return np.array(ids, "int32"), decode(ids, pieces)

        return one

    fields = [T.StructField("ids", T.ArrayType(T.IntegerType())), T.StructField("decoded", T.BinaryType())]
    return map_texts(text_table(docs, id_col, text_col), fields, start)


def vocabulary_file(name: str) -> str:
    """Path of a public vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_digests(encoded: DataFrame) -> DataFrame:
    """Number of tokens and digests of the ids and the decoded bytes."""
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def encoding_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded and decoded again, as token count and digests that show a lossless round trip."""
    return token_digests(encode_and_decode(read_table(spark, data_dir, "documents"), vocabulary_file(RANK_FILE)))
