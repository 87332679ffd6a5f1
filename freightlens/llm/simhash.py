"""Near-duplicate documents by SimHash, found with a self-join of binary tries.

The fingerprints form a binary trie.  The self-join walks pairs of its nodes
down together, adds up the bits in which they differ, and leaves a pair as soon
as these exceed the allowed distance.  To spread the work, fingerprints are
first grouped by equal blocks of bits: with one block more than bits may differ,
two near fingerprints agree in at least one block, so no pair is missed.  Groups
too large for one task are split into pairs of subtrees until they fit.  Tasks
report only links that join parts not yet connected, never all pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from freightlens.llm.components import components
from freightlens.llm.storage import stored
from freightlens.llm.texts import map_texts, text_table
from freightlens.sources.tables import read_table

SHINGLE_WORDS = 4
MAX_BITS = 4
BITS = 64
# Fingerprints that one trie may hold; larger groups are split into pairs of subtrees.
TRIE_SIZE = 50_000
# Trie levels by which such a group is split at a time.
SPLIT_LEVELS = 3
# Node pairs that a task follows at a time; the others wait.
FRONTIER = 1_000_000

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def fingerprint(text: str | None, words_each: int = SHINGLE_WORDS) -> int:
    """SimHash of a whole text over its word shingles (XXH64, seed 42), as an unsigned number; 0 without words."""
    from xxhash import xxh64_intdigest

    words = (text or "").encode().translate(_LOWER).split()  # bytes split at ASCII white space only
    if not words:
        return 0
    line = b" ".join(words)
    sizes = np.fromiter(map(len, words), "int64", len(words))
    ends = np.cumsum(sizes + 1) - 1
    starts, ends = (ends - sizes)[: max(1, len(words) - words_each + 1)].tolist(), ends[words_each - 1 :].tolist()
    ends = ends or [len(line)]
    ones = np.zeros(BITS, "int64")
    for at in range(0, len(starts), 1 << 16):
        part = [xxh64_intdigest(line[a:b], 42) for a, b in zip(starts[at : at + (1 << 16)], ends[at : at + (1 << 16)])]
        bits = np.unpackbits(np.array(part, "<u8").view("u1").reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype="int64")
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<u8")[0])


def trie_links(groups: np.ndarray, prints: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of positions, within one group, whose fingerprints differ in at most ``max_bits`` bits.

    Rows are sorted by group and fingerprint and distinct, so every trie node is a range of rows.
    """
    edges = np.flatnonzero(np.concatenate(([True], groups[1:] != groups[:-1], [True])))
    roots = np.stack([edges[:-1], edges[1:], edges[:-1], edges[1:], np.zeros(len(edges) - 1, "int64")])
    ones: dict[int, np.ndarray] = {}
    waiting = [(0, roots[:, roots[1] - roots[0] > 1])]
    while waiting:
        level, pairs = waiting.pop()
        if pairs.shape[1] > FRONTIER:
            half = pairs.shape[1] // 2
            waiting += [(level, pairs[:, :half]), (level, pairs[:, half:])]
            continue
        a, a_end, b, b_end, differing = pairs
        single = (a_end - a == 1) & (b_end - b == 1)
        if single.any():
            x, y = a[single], b[single]
            near = np.bitwise_count(prints[x] ^ prints[y]) <= max_bits
            yield x[near], y[near]
            a, a_end, b, b_end, differing = pairs[:, ~single]
        if not len(a):
            continue
        if level not in ones:
            bit = (prints >> np.uint64(BITS - 1 - level)) & np.uint64(1)
            ones[level] = np.concatenate(([0], np.cumsum(bit.astype("int64"))))
        count = ones[level]
        a_mid, b_mid = a_end - (count[a_end] - count[a]), b_end - (count[b_end] - count[b])
        other = a != b  # a node paired with itself has one mixed pair of children, not two
        children = np.concatenate(
            [
                np.stack([a, a_mid, b, b_mid, differing]),
                np.stack([a_mid, a_end, b_mid, b_end, differing]),
                np.stack([a, a_mid, b_mid, b_end, differing + 1]),
                np.stack([a_mid, a_end, b, b_mid, differing + 1])[:, other],
            ],
            axis=1,
        )
        x, x_end, y, y_end, differing = children
        alone = (x == y) & (x_end - x == 1)
        waiting.append((level + 1, children[:, (x_end > x) & (y_end > y) & (differing <= max_bits) & ~alone]))


def _hook(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the trees of ``roots`` (each row points to its smallest connected one) that the links a-b connect."""
    while len(a):
        low, high = np.minimum(roots[a], roots[b]), np.maximum(roots[a], roots[b])
        apart = low != high
        a, b = a[apart], b[apart]
        np.minimum.at(roots, high[apart], low[apart])
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _spanning_links(groups: np.ndarray, prints: np.ndarray, max_bits: int) -> pa.RecordBatch:
    """Links that connect all near fingerprints of each group, one for each but the first of a connected part."""
    roots, found, size = np.arange(len(prints)), [], 0
    for link in trie_links(groups, prints, max_bits):
        found.append(link)
        size += len(link[0])
        if size > FRONTIER:
            roots, found, size = _hook(roots, *map(np.concatenate, zip(*found))), [], 0
    if found:
        roots = _hook(roots, *map(np.concatenate, zip(*found)))
    at = np.flatnonzero(roots != np.arange(len(roots)))
    columns = [pa.array(prints[i].view("int64")) for i in (at, roots[at])]
    return pa.RecordBatch.from_arrays(columns, ["high", "low"])


def _blocks(max_bits: int) -> list[tuple[int, int]]:
    """First bit and width of each block, one more block than bits may differ."""
    edges = [BITS * i // (max_bits + 1) for i in range(max_bits + 2)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def _bits(first: int, width: int) -> Column:
    return F.shiftrightunsigned("fingerprint", first).bitwiseAND(F.lit((1 << width) - 1))


def _split_large(grouped: DataFrame) -> DataFrame:
    """Replace each group above TRIE_SIZE by groups for the pairs of its subtrees, as often as needed."""
    for level in range(0, BITS - SPLIT_LEVELS + 1, SPLIT_LEVELS):
        large = grouped.groupBy("part").count().where(F.col("count") > TRIE_SIZE).select("part")
        if large.isEmpty():
            break
        node = _bits(BITS - level - SPLIT_LEVELS, SPLIT_LEVELS).alias("node")
        inside = grouped.join(large, "part", "left_semi").select("part", "fingerprint", node)
        # A subtree meets each other one that its group has, or only itself if it is the only one.
        others = inside.groupBy("part").agg(F.collect_set("node").alias("nodes"))
        pairs = inside.join(others, "part").withColumn("partner", F.explode("nodes"))
        pairs = pairs.where((F.col("node") != F.col("partner")) | (F.size("nodes") == 1))
        key = F.xxhash64("part", F.lit(level), F.least("node", "partner"), F.greatest("node", "partner"))
        grouped = grouped.join(large, "part", "left_anti").union(pairs.select(key.alias("part"), "fingerprint"))
        grouped = stored(grouped, "simhash")
    return grouped


def near_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (``high``, ``low``) that connect all distinct values of ``fingerprint`` at most ``max_bits`` apart."""
    blocks = [F.struct(F.lit(i).alias("block"), _bits(*b).alias("value")) for i, b in enumerate(_blocks(max_bits))]
    grouped = prints.select("fingerprint", F.explode(F.array(*blocks)).alias("at"))
    grouped = _split_large(grouped.select(F.xxhash64("at.block", "at.value").alias("part"), "fingerprint"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = np.zeros((2, 0), "int64")
        for batch in batches:
            kept = np.concatenate([kept, np.stack([c.to_numpy() for c in batch.columns])], axis=1)
            if kept.shape[1] > 2 * TRIE_SIZE:  # the last group may go on in the next batch
                full = int(np.searchsorted(kept[0], kept[0, -1]))
                yield links(kept[:, :full])
                kept = kept[:, full:]
        yield links(kept)

    def links(rows: np.ndarray) -> pa.RecordBatch:
        parts, values = rows[0], rows[1].view("uint64")
        order = np.lexsort((values, parts))
        return _spanning_links(parts[order], values[order], max_bits)

    return grouped.repartition("part").sortWithinPartitions("part").mapInArrow(run, "high long, low long")


def near_duplicates(
    docs: DataFrame,
    words_each: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``doc_id``, ``fingerprint`` (a signed long) and ``component_id`` for every input row.

    Documents are linked when their fingerprints differ in at most ``max_bits``
    bits; ``component_id`` is the smallest ``doc_id`` reachable over such links.
    NULL, empty and blank texts have fingerprint 0 and are linked like any
    other.  Repeated rows share their component; other columns are ignored.
    """

    def start() -> Callable[[str | None], tuple]:
        return lambda text: (int(np.uint64(fingerprint(text, words_each)).view("int64")),)

    marked = map_texts(text_table(docs, id_col, text_col), [T.StructField("fingerprint", T.LongType())], start)
    marked = stored(marked, "simhash")
    first = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "simhash")
    joined = components(near_links(first.select("fingerprint"), max_bits))
    rooted = first.join(joined.withColumnRenamed("high", "fingerprint"), "fingerprint", "left")
    rooted = rooted.select("fingerprint", "first_id", F.coalesce("low", "fingerprint").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    member = stored(rooted.join(smallest, "root").select("fingerprint", "component_id"), "simhash")
    return marked.join(member, "fingerprint").select("doc_id", "fingerprint", "component_id")


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its fingerprint in hexadecimal digits and its group of near duplicates."""
    found = near_duplicates(read_table(spark, data_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
