"""Finding short benchmark items inside long documents, with DataFrame operations alone.

An item is contained in a document when at least a given share of the item's
distinct five-word shingles occur in it.  Items are partitioned by their size,
because it fixes how many shingles may be missing.  The MinHash sketch of an
item holds one shingle more than that, those with the smallest hashes; a document
that contains the item must hold at least one of them.  Documents that do are
candidates, and all shingles of the item are then compared word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from freightlens.llm.storage import stored
from freightlens.sources.tables import read_table

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
# Scripts written without spaces between words.
UNSPACED = "".join(rf"\p{{Is{script}}}" for script in ("Han", "Hiragana", "Katakana", "Thai", "Lao", "Khmer", "Myanmar"))
# Benchmark shingles up to this number are sent to every task; more are joined by shuffling.
BROADCAST_SHINGLES = 2_000_000


def _words(text: str) -> Column:
    """Lower-case words of letters and digits; punctuation and line ends don't matter.

    In scripts without spaces each character is a word.
    """
    spaced = F.regexp_replace(F.lower(F.col(text).cast("string")), f"([{UNSPACED}])", " $1 ")
    return F.array_remove(F.split(spaced, r"[^\p{L}\p{N}]+"), "")


def _shingles(texts: DataFrame, key: str) -> DataFrame:
    """Every shingle of every text: the key, its words from ``at`` on, and its hash. Shorter texts have none."""
    worded = texts.select(key, _words("text").alias("words")).where(F.size("words") >= SHINGLE_WORDS)
    placed = worded.select(key, "words", F.explode(F.sequence(F.lit(0), F.size("words") - SHINGLE_WORDS)).alias("at"))
    parts = [F.col("words")[F.col("at") + i] for i in range(SHINGLE_WORDS)]
    return placed.select(key, F.xxhash64(*parts).alias("hash"), F.concat_ws(" ", *parts).alias("shingle"))


def _small(table: DataFrame) -> DataFrame:
    """The table, marked to be broadcast if it has few enough rows."""
    return F.broadcast(table) if table.count() <= BROADCAST_SHINGLES else table


def contained_items(
    docs: DataFrame,
    items: DataFrame,
    min_containment: float = MIN_CONTAINMENT,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``doc_id``, ``item_id``, ``n_shingles``, ``n_found`` and ``containment`` of every item found in a document.

    ``items`` has ``item_id`` and ``text``.  NULL texts and texts with fewer than
    five words have no shingle: such items are found nowhere and such documents
    contain nothing.  Rows that repeat an id count as one text with the
    shingles of all of them.  Other columns are ignored; without documents or
    items the result is empty.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    wanted = _shingles(items.select("item_id", "text"), "item_id").distinct()
    sized = wanted.groupBy("item_id").agg(F.count("*").alias("n_shingles"))
    needed = F.ceil(F.col("n_shingles") * F.lit(min_containment) - 1e-9)
    smallest = F.row_number().over(Window.partitionBy("item_id").orderBy("hash", "shingle"))
    wanted = wanted.join(sized.withColumn("needed", needed), "item_id").withColumn("place", smallest)
    in_sketch = F.col("place") <= F.col("n_shingles") - F.col("needed") + 1
    wanted = stored(wanted.withColumn("in_sketch", in_sketch), "items")

    sketch = _small(wanted.where("in_sketch").select("item_id", "hash"))
    candidates = _shingles(docs, "doc_id").select("doc_id", "hash").join(sketch, "hash")
    candidates = stored(candidates.select("doc_id", "item_id").distinct(), "candidates")

    near = docs.join(candidates.select("doc_id").distinct(), "doc_id", "left_semi")
    shared = _shingles(near, "doc_id").join(_small(wanted.drop("place", "in_sketch")), ["hash", "shingle"])
    found = shared.join(candidates, ["doc_id", "item_id"], "left_semi")
    found = found.groupBy("doc_id", "item_id", "n_shingles", "needed").agg(F.countDistinct("shingle").alias("n_found"))
    share = (F.col("n_found") / F.col("n_shingles")).alias("containment")
    return found.where("n_found >= needed").select("doc_id", "item_id", "n_shingles", "n_found", share)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that documents contain."""
    return contained_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
