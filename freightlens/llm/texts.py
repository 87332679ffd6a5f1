"""Running a plain function over the texts of a table, Arrow batch by Arrow batch."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

# Texts are worked off in slices of about so many characters, so memory follows the slice and not the batch.
SLICE_CHARS = 4_000_000


def text_table(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only the key and the text; other columns, whatever their names, play no part."""
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))


def slices(texts: pa.Array) -> Iterator[tuple[int, list[str | None]]]:
    """Python strings of an Arrow column in slices bounded by their size, each with its first position."""
    if len(texts) == 0:
        return
    import numpy as np
    import pyarrow.compute as pc

    sizes = np.asarray(pc.fill_null(pc.binary_length(texts), 0))
    step = np.cumsum(sizes) // SLICE_CHARS
    edges = [0, *(np.flatnonzero(np.diff(step)) + 1).tolist(), len(texts)]
    for start, end in zip(edges, edges[1:]):
        yield start, texts.slice(start, end - start).to_pylist()


def map_texts(
    docs: DataFrame, fields: list[T.StructField], start: Callable[[], Callable[[str | None], tuple]]
) -> DataFrame:
    """One output row per row of ``text_table``: its key and the values that a function gives for its text.

    ``start`` runs once in each task and returns that function, so models and caches are built once per task.
    A NULL text reaches the function as None.
    """
    types = [to_arrow_type(f.dataType) for f in fields]
    names = ["doc_id", *(f.name for f in fields)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one = start()
        for batch in batches:
            for at, texts in slices(batch.column(1)):
                columns = zip(*map(one, texts))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(texts)), *(pa.array(c, t) for c, t in zip(columns, types))], names
                )

    return docs.mapInArrow(run, T.StructType([docs.schema["doc_id"], *fields]))
