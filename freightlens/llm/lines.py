"""Removing lines that many documents share, by probing a perfect hash instead of joining lines.

One pass counts in how many documents each distinct line occurs, by a 128-bit
hash of the line.  The lines found too often are indexed in shards: a minimal
perfect hash gives each one a place of its own in two compact arrays, a
fingerprint and a count.  Documents then look their lines up in these arrays.  Shards
are shared with the tasks up to a fixed number of bytes at a time; if there are
more, the documents, already shortened, pass by the next ones.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from freightlens.llm.storage import stored
from freightlens.llm.texts import map_texts, slices, text_table
from freightlens.sources.tables import read_table

MIN_CHARS = 1
MIN_DOCUMENTS = 10
# Lines in one shard, and shards shared with the tasks at a time (about 17 bytes a line: 70 MB).
SHARD_LINES = 500_000
SHARDS_AT_ONCE = 8

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def line_keys(text: str | None) -> list[bytes]:
    """The key of every line: stripped of ASCII white space at both ends, A-Z in lower case."""
    return [line.strip() for line in (text or "").encode().translate(_LOWER).split(b"\n")]


def _long_enough(key: bytes, min_chars: int) -> bool:
    return len(key) >= min_chars and (min_chars <= 1 or len(key.decode()) >= min_chars)


def _hashes(keys: list[bytes]) -> np.ndarray:
    """Two 64-bit hashes of every key, as columns."""
    from xxhash import xxh3_128_digest

    return np.frombuffer(b"".join(map(xxh3_128_digest, keys)), "<i8").reshape(-1, 2)


@dataclass(frozen=True)
class LineIndex:
    """A minimal perfect hash over one shard, with the fingerprint and the count of each line.

    Each level is a row of bits.  A key that meets no other at its place of a
    level sets the bit there; the others go on to the next level.  The number of
    set bits before its own is the key's place in the arrays.
    """

    levels: list[int]
    bits: np.ndarray  # packed
    fingerprints: np.ndarray
    counts: np.ndarray

    @staticmethod
    def place(keys: np.ndarray, fingerprints: np.ndarray, level: int, size: int) -> np.ndarray:
        # Lines that agree in one half of the hash are told apart by the other from the second level on.
        mixed = (keys.view("uint64") + np.uint64(level) * fingerprints.view("uint64")) * np.uint64(0x9E3779B97F4A7C15)
        return ((mixed ^ (mixed >> np.uint64(32))) % np.uint64(size)).astype("int64")

    @classmethod
    def build(cls, keys: np.ndarray, fingerprints: np.ndarray, counts: np.ndarray) -> LineIndex:
        levels, rows, order, left = [], [], [], np.arange(len(keys))
        while len(left):
            levels.append(size := 2 * len(left) + len(levels))
            at = cls.place(keys[left], fingerprints[left], len(levels) - 1, size)
            alone = np.bincount(at, minlength=size)[at] == 1
            bits = np.zeros(size, bool)
            bits[at[alone]] = True
            rows.append(bits)
            order.append(left[alone][np.argsort(at[alone])])
            left = left[~alone]
        order = np.concatenate(order)
        return cls(levels, np.packbits(np.concatenate(rows)), fingerprints[order], counts[order])

    def opened(self) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
        """A function from keys and fingerprints to counts, 0 for lines that are not in the index."""
        bits = np.unpackbits(self.bits, count=sum(self.levels)).astype(bool)
        before = np.cumsum(bits, dtype="int32") - 1

        def count(keys: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
            found, left, start = np.zeros(len(keys), "int64"), np.arange(len(keys)), 0
            for level, size in enumerate(self.levels):
                at = self.place(keys[left], fingerprints[left], level, size) + start
                hit = bits[at]
                place = before[at[hit]]
                same = self.fingerprints[place] == fingerprints[left[hit]]
                found[left[hit]] = np.where(same, self.counts[place], 0)
                left, start = left[~hit], start + size
            return found

        return count


def frequent_lines(docs: DataFrame, min_documents: int, min_chars: int) -> DataFrame:
    """``key``, ``print`` and ``documents`` of every line found in enough documents, counted over all of them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in slices(batch.column(0)):
                seen: Counter[bytes] = Counter()
                for text in texts:
                    seen.update({k for k in line_keys(text) if _long_enough(k, min_chars)})
                keys, prints = _hashes(list(seen)).T
                columns = [pa.array(keys), pa.array(prints), pa.array(list(seen.values()), pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["key", "print", "documents"])

    counted = docs.select("text").mapInArrow(run, "key long, print long, documents long")
    counted = counted.groupBy("key", "print").agg(F.sum("documents").alias("documents"))
    return counted.where(F.col("documents") >= min_documents)


def _indexes(lines: DataFrame, shards: int) -> DataFrame:
    """One row for each shard: its number and the parts of its index. Hashes deal lines out evenly."""

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        made = LineIndex.build(rows["key"].to_numpy(), rows["print"].to_numpy(), rows["documents"].to_numpy())
        parts = made.levels, made.bits.tobytes(), made.fingerprints.tobytes(), made.counts.tobytes()
        return pd.DataFrame([(rows["shard"].iloc[0], *parts)], columns=["shard", "levels", "bits", "prints", "counts"])

    sharded = lines.withColumn("shard", F.pmod("key", F.lit(shards)))
    schema = "shard long, levels array<long>, bits binary, prints binary, counts binary"
    return stored(sharded.groupBy("shard").applyInPandas(build, schema), "lines")


def _drop_lines(docs: DataFrame, shards: int, indexes: dict[int, LineIndex], min_chars: int) -> DataFrame:
    """Leave out the lines that these shards hold; ``dropped`` counts them and ``lines`` all that were there."""
    shared = docs.sparkSession.sparkContext.broadcast(indexes)  # at most SHARDS_AT_ONCE shards

    def start() -> Callable[[str | None], tuple]:
        count = {number: index.opened() for number, index in shared.value.items()}

        def one(text: str | None) -> tuple:
            keys = line_keys(text)
            hashes, prints = _hashes(keys).T
            shard, common = np.mod(hashes, shards), np.zeros(len(keys), bool)
            for number, counts in count.items():
                at = np.flatnonzero(shard == number)
                common[at] = counts(hashes[at], prints[at]) > 0
            dropped = {i for i in np.flatnonzero(common).tolist() if _long_enough(keys[i], min_chars)}
            if not dropped:
                return text or "", len(keys), 0
            kept = "\n".join(line for i, line in enumerate(text.split("\n")) if i not in dropped)
            return kept, len(keys), len(dropped)

        return one

    fields = [T.StructField("text", T.StringType()), *(T.StructField(n, T.LongType()) for n in ("lines", "dropped"))]
    return map_texts(docs.select("doc_id", "text"), fields, start)


def without_common_lines(
    docs: DataFrame,
    min_documents: int = MIN_DOCUMENTS,
    min_chars: int = MIN_CHARS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``doc_id``, ``text`` (the lines that stay), ``n_lines`` (before) and ``n_dropped`` for every input row.

    Lines whose key has at least ``min_chars`` characters and occurs in at least
    ``min_documents`` rows are left out everywhere.  A NULL or empty text is one
    empty line and comes back empty.  Repeated rows count as documents of their
    own; other columns are ignored.
    """
    docs = text_table(docs, id_col, text_col)
    lines = stored(frequent_lines(docs, min_documents, min_chars), "lines")
    shards = max(1, -(-lines.count() // SHARD_LINES))
    indexes = _indexes(lines, shards)
    # The counts so far travel with the key.
    key = F.struct("doc_id", F.lit(None).cast("long").alias("lines"), F.lit(0).cast("long").alias("dropped"))
    left = docs.select(key.alias("doc_id"), "text")
    for first in range(0, shards, SHARDS_AT_ONCE):
        rows = indexes.where(F.col("shard").between(first, first + SHARDS_AT_ONCE - 1)).collect()
        held = {
            r.shard: LineIndex(
                r.levels, np.frombuffer(r.bits, "u1"), np.frombuffer(r.prints, "i8"), np.frombuffer(r.counts, "i8")
            )
            for r in rows
        }
        left = left if first == 0 else stored(left, "lines")
        passed = _drop_lines(left, shards, held, min_chars)
        key = F.struct(
            F.col("doc_id.doc_id").alias("doc_id"),
            F.coalesce("doc_id.lines", "lines").alias("lines"),
            (F.col("doc_id.dropped") + F.col("dropped")).alias("dropped"),
        )
        left = passed.select(key.alias("doc_id"), "text")
    counts = F.col("doc_id.lines").alias("n_lines"), F.col("doc_id.dropped").alias("n_dropped")
    return left.select("doc_id.doc_id", "text", *counts)


def common_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document loses when lines found in many documents are removed."""
    kept = without_common_lines(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
