"""Nearest vectors by inner product, with multiprobe p-stable hashing.

Each hash table draws a few directions at random (normal, so 2-stable) and cuts
them into cells of equal width.  A query visits, in each table, the cells around
its own in the order of their estimated success: the nearer the borders to cross,
the sooner.  What the tables offer is merged and ranked by the exact inner
product.  To make the largest product the smallest distance, vectors are scaled
by the largest norm among those of similar norm and lengthened to norm one by an
extra component.  How many cells are visited follows from the true neighbours of
sampled queries.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from freightlens.llm.storage import stored
from freightlens.sources.tables import read_table


@dataclass(frozen=True)
class Probing:
    """Tables, directions in each, width of a cell, and the share of true neighbours that the visited cells must hold."""

    tables: int = 2
    directions: int = 6
    width: float = 2.0
    recall: float = 0.95
    seed: int = 5


NEIGHBOURS = 20
# Queries sent to every task at a time, and the sides of the blocks in which tasks compare.
QUERY_BLOCK, QUERIES_AT_ONCE, VECTORS_AT_ONCE = 20_000, 1024, 4096
# Norms of one band differ by less than this factor.
BAND = 1.1
# Queries whose true neighbours tell how many cells to visit.
SAMPLED_QUERIES = 256


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``vec_id``, ``vector`` (doubles) and ``norm`` of the rows that can take part.

    Left out are vectors that are NULL, empty, zero or hold a NULL or non-finite
    component, and those of another length than most.
    """
    value = F.col(vector_col).cast("array<double>")
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), value.alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    rows = rows.where(F.coalesce(finite, F.lit(False))).withColumn("norm", norm).where("norm > 0")
    usual = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vector") == (usual["n"] if usual else 0))


class Tables:
    """The hash tables: cells of vectors, and the cells that queries visit."""

    def __init__(self, length: int, settings: Probing, probes: int | None = None):
        draw = np.random.default_rng(settings.seed)
        shape = settings.tables, length + 1, settings.directions
        self.directions, self.width = draw.normal(size=shape), settings.width
        self.shifts = draw.uniform(0, settings.width, (settings.tables, 1, settings.directions))
        self.steps = np.array(list(itertools.product((-1, 0, 1), repeat=settings.directions)))
        self.probes = probes or len(self.steps)

    def _places(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors @ self.directions + self.shifts) / self.width

    @staticmethod
    def _codes(cells: np.ndarray) -> np.ndarray:
        return cells.astype("int64") @ (np.int64(1009) ** np.arange(cells.shape[-1]))

    def cells(self, vectors: np.ndarray, largest: np.ndarray) -> np.ndarray:
        """The cell of each vector in each table, given the largest norm of its band."""
        scaled = vectors / largest[:, None]
        rest = np.sqrt(np.maximum(0, 1 - (scaled**2).sum(axis=1, keepdims=True)))
        return self._codes(np.floor(self._places(np.hstack([scaled, rest]))))

    def visited(self, queries: np.ndarray) -> np.ndarray:
        """The cells that each query visits in each table, likeliest first."""
        unit = queries / np.linalg.norm(queries, axis=1, keepdims=True)
        places = self._places(np.pad(unit, ((0, 0), (0, 1))))
        own = np.floor(places)
        below = (places - own)[:, :, None]
        cost = np.where(self.steps < 0, below, np.where(self.steps > 0, 1 - below, 0))
        order = np.argsort((cost**2).sum(axis=-1), axis=-1, kind="stable")[:, :, : self.probes]
        return self._codes(own[:, :, None] + self.steps[order])


def _scores(
    tables: Tables | None, queries: np.ndarray, visits: np.ndarray | None, vectors: np.ndarray, cells: np.ndarray | None
) -> np.ndarray:
    """Inner products of the queries with the vectors in cells that they visit; minus infinity elsewhere."""
    if tables is None:
        return queries @ vectors.T
    found = np.full((len(queries), len(vectors)), -np.inf)
    for visit, cell in zip(visits, cells):
        order = np.argsort(visit, axis=None, kind="stable")
        codes, askers = visit.ravel()[order], order // visit.shape[1]
        names, inverse = np.unique(cell, return_inverse=True)
        members = np.split(np.argsort(inverse, kind="stable"), np.cumsum(np.bincount(inverse))[:-1])
        for a, b, inside in zip(np.searchsorted(codes, names), np.searchsorted(codes, names, "right"), members):
            if a < b:
                found[np.ix_(askers[a:b], inside)] = queries[askers[a:b]] @ vectors[inside].T
    return found


def _search(vectors: DataFrame, queries: tuple, k: int, tables: Tables | None) -> DataFrame:
    """For each task and query the ``k`` best vectors of that task, with their exact products; of all without tables."""
    shared = vectors.sparkSession.sparkContext.broadcast(queries)  # at most QUERY_BLOCK vectors

    def best(ids: np.ndarray, block: np.ndarray, own: np.ndarray, asked: np.ndarray, scores: np.ndarray) -> tuple:
        scores[own[:, None] == ids] = -np.inf
        least = np.partition(scores, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(own), -np.inf)
        # Products of a block may differ in their last digits, so near ties are kept and computed anew.
        q, v = np.nonzero((scores >= least[:, None] - 1e-9 * (1 + np.abs(least[:, None]))) & (scores > -np.inf))
        return own[q], ids[v], np.einsum("ij,ij->i", asked[q], block[v])

    def trim(rows: list[tuple]) -> list[tuple]:
        own, ids, scores = map(np.concatenate, zip(*rows))
        order = np.lexsort((ids, -scores, own))
        own = own[order]
        place = np.arange(len(own)) - np.searchsorted(own, own)
        return [(own[place < k], ids[order][place < k], scores[order][place < k])]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_ids, asked = shared.value
        length = asked.shape[1]
        parts = [slice(at, at + QUERIES_AT_ONCE) for at in range(0, len(query_ids), QUERIES_AT_ONCE)]
        visits = [tables.visited(asked[p]) if tables else None for p in parts]
        found: list[list[tuple]] = [[] for _ in parts]
        for batch in batches:
            all_ids = batch.column(0).to_numpy()
            values = batch.column(1).flatten().to_numpy().reshape(-1, length)
            largest = batch.column(2).to_numpy()
            for at in range(0, len(all_ids), VECTORS_AT_ONCE):
                ids, block = all_ids[at : at + VECTORS_AT_ONCE], values[at : at + VECTORS_AT_ONCE]
                cells = tables.cells(block, largest[at : at + VECTORS_AT_ONCE]) if tables else None
                for i, part in enumerate(parts):
                    scores = _scores(tables, asked[part], visits[i], block, cells)
                    found[i] = trim([*found[i], best(ids, block, query_ids[part], asked[part], scores)])
        for rows in itertools.chain.from_iterable(found):
            yield pa.RecordBatch.from_arrays(list(map(pa.array, rows)), ["query_id", "vec_id", "score"])

    return vectors.select("vec_id", "vector", "largest").mapInArrow(run, "query_id long, vec_id long, score double")


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")


def _collected(queries: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of different queries, at most about QUERY_BLOCK."""
    columns = queries.select("vec_id", "vector").distinct().toArrow()
    ids = columns["vec_id"].to_numpy()
    return ids, columns["vector"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1 if len(ids) else 0)


def _with_largest(vectors: DataFrame) -> DataFrame:
    """Add ``largest``, the largest norm in the band of similar norms to which a vector belongs."""
    banded = vectors.withColumn("band", F.floor(F.log("norm") / math.log(BAND)))
    bands = stored(banded.groupBy("band").agg(F.max("norm").alias("largest")), "neighbours")
    return banded.join(F.broadcast(bands), "band")


def tables_for(vectors: DataFrame, asking: DataFrame, k: int, settings: Probing) -> Tables | None:
    """Tables with as many visited cells as sampled queries need; None if all cells would be too few.

    The true neighbours of the sample come from a search of all rows.
    """
    ids, asked = _collected(asking.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLED_QUERIES))
    if not len(ids):
        return None
    true = stored(_ranked(_search(vectors, (ids, asked), k, None), k), "neighbours")
    met = vectors.join(F.broadcast(true.select("vec_id").distinct()), "vec_id", "left_semi")
    met = met.groupBy("vec_id").agg(F.min(F.struct("vector", "largest")).alias("met"))  # one of repeated ids
    pairs = true.join(met, "vec_id").select("query_id", "met.vector", "met.largest").toArrow()
    if not pairs.num_rows:
        return None
    tables = Tables(asked.shape[1], settings)
    order = np.argsort(ids, kind="stable")
    query = order[np.searchsorted(ids, pairs["query_id"].to_numpy(), sorter=order)]
    found = pairs["vector"].combine_chunks().flatten().to_numpy().reshape(len(query), -1)
    cells = tables.cells(found, pairs["largest"].to_numpy())
    same = tables.visited(asked)[:, query] == cells[:, :, None]
    needed = np.where(same.any(axis=-1), same.argmax(axis=-1) + 1, len(tables.steps) + 1).min(axis=0)
    probes = int(np.sort(needed)[math.ceil(settings.recall * len(needed)) - 1])
    return Tables(asked.shape[1], settings, probes) if probes <= len(tables.steps) else None


def nearest(
    vectors: DataFrame,
    is_query: Column,
    k: int = NEIGHBOURS,
    settings: Probing = Probing(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score``: the ``k`` largest inner products found for each query.

    Queries are the usable rows where ``is_query`` (on ``vec_id``) holds, in
    blocks of a fixed size; each is compared with the rows of other ids.  Ties go to
    the smaller id.  Where no number of cells reaches the wanted recall, all rows are
    compared.  A query for which the visited cells hold fewer than ``k``
    vectors is searched once more against all rows.  Unusable vectors neither ask
    nor answer; repeated rows stay rows of their own; without usable rows the
    result is empty.
    """
    vectors = _with_largest(stored(usable(vectors, id_col, vector_col), "neighbours"))
    asking = vectors.where(is_query)
    blocks = max(1, -(-asking.count() // QUERY_BLOCK))

    def search(asking: DataFrame, tables: Tables | None) -> Iterator[DataFrame]:
        for block in range(blocks):
            queries = _collected(asking.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block))
            if len(queries[0]):
                yield _search(vectors, queries, k, tables)

    empty = vectors.sparkSession.createDataFrame([], "query_id long, vec_id long, score double")
    found = empty
    for part in search(asking, tables_for(vectors, asking, k, settings)):
        found = found.union(part)
    found = stored(_ranked(found, k), "neighbours")
    complete = found.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"))
    again = empty
    for part in search(asking.join(complete, "vec_id", "left_anti"), None):
        again = again.union(part)
    return found.join(complete, found["query_id"] == complete["vec_id"], "left_semi").union(_ranked(again, k))


def neighbour_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest vectors of every twentieth embedding."""
    return nearest(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)
