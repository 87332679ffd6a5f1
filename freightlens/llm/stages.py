"""The text operators as stages that take documents and return those that stay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens.llm.byte_bpe import RANK_FILE, encode_and_decode, vocabulary_file
from freightlens.llm.decontamination import contained_items
from freightlens.llm.language import UNDETERMINED, held_out, lettered, predict, train
from freightlens.llm.lines import without_common_lines
from freightlens.llm.simhash import near_duplicates
from freightlens.llm.storage import stored
from freightlens.sources.tables import read_table


def _whole_rows(docs: DataFrame) -> DataFrame:
    """The text beside the whole row, so results come back with all columns and need no join."""
    return docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"), docs["text"])


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in which no language can be told: those without any letter.

    Without labelled documents to learn from there is no model, and the letters alone decide.
    """
    model = train(docs, ~held_out())
    if not model.languages:
        return lettered(_whole_rows(docs), id_col="row").where("has_letter").select("doc_id.*")
    judged = predict(_whole_rows(docs), model, id_col="row")
    return judged.where(F.col("lang_pred") != UNDETERMINED).select("doc_id.*")


def drop_common_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take lines that many documents share out of all of them; ``n_chars`` follows the text."""
    kept = without_common_lines(_whole_rows(docs), id_col="row")
    changed = {"text": F.col("text"), "n_chars": F.char_length("text").cast("long")}
    return kept.select(*(changed.get(c, F.col("doc_id")[c]).alias(c) for c in docs.columns))


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """All documents but those; the stored list has a known size, so a short one is broadcast and no text moves."""
    dropped = stored(dropped.select("doc_id").distinct(), "dropped")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of near duplicates keep the document with the smallest id."""
    return _without(docs, near_duplicates(docs).where(F.col("doc_id") != F.col("component_id")))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark."""
    return _without(docs, contained_items(docs, read_table(spark, data_dir, "benchmark")))


def encode_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``ids`` of every document; the ids must decode to the same text."""
    encoded = encode_and_decode(_whole_rows(docs), vocabulary_file(RANK_FILE), id_col="row")
    same = F.col("decoded") == F.coalesce(F.col("doc_id.text"), F.lit("")).cast("binary")
    return encoded.select("doc_id.doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", same.alias("lossless"))
