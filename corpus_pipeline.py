"""From raw documents to training tokens: the stages, in order, and a run over a folder of tables.

Every stage takes the session, the documents that the stage before kept, and the
folder of tables.  It returns documents with the same columns; the last one returns tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from freightlens.llm import stages
from freightlens.llm.storage import stored
from freightlens.sources.tables import read_table

STAGES = [
    ("language", stages.keep_known_languages),
    ("lines", stages.drop_common_lines),
    ("near duplicates", stages.keep_one_of_each_group),
    ("benchmark", stages.drop_benchmark_leaks),
    ("tokens", stages.encode_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents; what each one keeps is written and read again by the next."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"corpus/{name.replace(' ', '-')}")
    return docs
