"""Language identification by logistic regression on character n-grams.

Features are hashed n-grams of one to three letters, word edges included,
weighted by TF-IDF.  Document frequencies come from all labelled texts; the
weights are fitted with follow-the-regularised-leader on a bounded sample, with
an L1 and an L2 penalty, so most stay zero.  The scores are then calibrated with
one temperature, found on sampled texts that the fit did not see.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from freightlens.llm.texts import map_texts, slices, text_table
from freightlens.sources.tables import read_table

UNDETERMINED = "und"
FEATURES = 1 << 15
# The fit uses at most so many texts of each language, and at most so many in all.
SAMPLE_PER_LANGUAGE = 400
# Each language is sampled in so many parts, so that no task ranks all texts of a frequent one.
SAMPLE_PARTS = 50
SAMPLE_ROWS = 20_000
# Texts are turned into features in pieces of so many characters.
PIECE = 1 << 20


@dataclass(frozen=True)
class Training:
    """Settings of the fit: learning rate, its offset, the penalties and passes over the sample."""

    alpha: float = 0.5
    beta: float = 1.0
    l1: float = 0.01
    l2: float = 0.01
    passes: int = 4


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    idf: np.ndarray
    weights: np.ndarray  # features x languages, divided by the temperature
    bias: np.ndarray


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For every code point the lower-case letter it stands for, or 0 where it is no letter."""
    fold = np.zeros(0x110000, "uint32")
    for code in range(0x110000):
        if (c := chr(code)).isalpha():
            fold[code] = ord(c.lower()[0])
    return fold


def ngram_counts(text: str | None) -> np.ndarray | None:
    """Counts of the hashed n-grams of a whole text; None if it has no letter."""
    counts, any_letter = np.zeros(FEATURES, "int64"), False
    text = text or ""
    for at in range(0, len(text), PIECE):
        folded = _letters()[np.frombuffer(text[at : at + PIECE].encode("utf-32-le"), "uint32")]
        folded = np.concatenate(([0], folded, [0])).astype("uint32")
        folded = folded[np.concatenate(([True], (folded[1:] != 0) | (folded[:-1] != 0)))]  # one 0 between words
        any_letter = any_letter or bool(folded.any())
        two = folded[:-1] * np.uint32(0x9E3779B1) + folded[1:]
        three = two[:-1] * np.uint32(0x85EBCA77) + folded[2:]
        for gram in (folded, two, three):
            mixed = (gram ^ (gram >> np.uint32(15))) * np.uint32(0xC2B2AE3D)
            counts += np.bincount(mixed >> np.uint32(17), minlength=FEATURES)
    return counts if any_letter else None


def weighted(counts: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and values of the TF-IDF features, scaled to length one."""
    at = np.flatnonzero(counts)
    values = (1 + np.log(counts[at])) * idf[at]
    return at, values / max(np.sqrt(values @ values), 1e-12)


def _softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fit_weights(
    rows: list[tuple[np.ndarray, np.ndarray, int]], classes: int, settings: Training
) -> tuple[np.ndarray, np.ndarray]:
    """Weights and bias fitted row by row with follow-the-regularised-leader (per-coordinate rates)."""
    z, n = np.zeros((FEATURES + 1, classes)), np.zeros((FEATURES + 1, classes))  # the last row is the bias

    def current(at: np.ndarray | slice) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - settings.l1, 0)
        return -shrunk / ((settings.beta + np.sqrt(n[at])) / settings.alpha + settings.l2)

    order = np.random.default_rng(0)
    for _ in range(settings.passes):
        for i in order.permutation(len(rows)):
            at, values, label = rows[i]
            at, values = np.append(at, FEATURES), np.append(values, 1.0)
            w = current(at)
            error = _softmax(values @ w)
            error[label] -= 1
            slope = values[:, None] * error
            step = (np.sqrt(n[at] + slope**2) - np.sqrt(n[at])) / settings.alpha
            z[at] += slope - step * w
            n[at] += slope**2
    w = current(slice(None))
    return w[:-1], w[-1]


def best_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The temperature with the smallest log loss, from a fixed grid between 1/20 and 20.

    Each label counts as slightly uncertain, the less so the more rows there
    are; otherwise rows without any error would ask for boundless confidence.
    """
    if not len(labels):
        return 1.0
    doubt = 1 / (len(labels) + 2)
    target = np.full(scores.shape, doubt / scores.shape[1])
    target[np.arange(len(labels)), labels] += 1 - doubt

    def loss(t: float) -> float:
        return float(-(target * np.log(np.maximum(_softmax(scores / t), 1e-300))).sum(axis=1).mean())

    return min(np.geomspace(0.05, 20, 121).tolist(), key=loss)


def _sample(labelled: DataFrame) -> DataFrame:
    """Keys of a bounded sample, taken evenly from the languages in an order that does not follow the table's."""
    order = [F.xxhash64("doc_id"), "doc_id"]
    part = F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(SAMPLE_PARTS))
    place = F.row_number().over(Window.partitionBy("lang", part).orderBy(*order))
    ranked = labelled.select("doc_id", "lang").withColumn("n", place)
    return ranked.where(F.col("n") <= SAMPLE_PER_LANGUAGE // SAMPLE_PARTS).orderBy("n", *order).limit(SAMPLE_ROWS).select("doc_id")


def _document_frequencies(labelled: DataFrame) -> tuple[np.ndarray, int]:
    """In how many labelled texts each feature occurs, over all of them, and how many texts there are."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(FEATURES + 1, "int64")  # the last one counts the texts
        for batch in batches:
            for _, texts in slices(batch.column(0)):
                for counts in map(ngram_counts, texts):
                    if counts is not None:
                        seen[:-1] += counts > 0
                        seen[-1] += 1
        at = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(seen[at])], ["feature", "texts"])

    parts = labelled.select("text").mapInArrow(run, "feature long, texts long")
    found = parts.groupBy("feature").agg(F.sum("texts").alias("texts")).collect()  # at most FEATURES + 1 rows
    seen = np.zeros(FEATURES + 1, "int64")
    for feature, texts in found:
        seen[feature] = texts
    return seen[:-1], int(seen[-1])


def train(docs: DataFrame, learn: Column, lang_col: str = "lang", settings: Training = Training()) -> LanguageModel:
    """Fit a model on the rows of ``docs`` (doc_id, text, language) where ``learn`` holds and the language is known."""
    labelled = docs.where(learn & F.col(lang_col).isNotNull() & F.col("text").isNotNull())
    labelled = labelled.select("doc_id", "text", F.col(lang_col).alias("lang"))
    seen, texts = _document_frequencies(labelled)
    idf = np.log((1 + texts) / (1 + seen)) + 1

    def start() -> Callable[[str | None], tuple]:
        def one(text: str | None) -> tuple:
            counts = ngram_counts(text)
            at = np.flatnonzero(counts) if counts is not None else np.zeros(0, "int64")
            return at.astype("int32"), counts[at].astype("int32") if len(at) else at.astype("int32")

        return one

    chosen = labelled.join(F.broadcast(_sample(labelled)), "doc_id", "left_semi").select("doc_id", "text", "lang")
    # The language travels with the key, so one pass gives the features beside their label.
    keyed = chosen.select(F.struct(F.xxhash64("doc_id").alias("order"), "lang").alias("doc_id"), "text")
    ints = T.ArrayType(T.IntegerType())
    features = map_texts(keyed, [T.StructField("at", ints), T.StructField("counts", ints)], start)
    found = sorted((r for r in features.collect() if r["at"]), key=lambda r: (r[0]["order"], r[0]["lang"], r["at"]))
    languages = tuple(sorted({r[0]["lang"] for r in found}))
    if not languages:
        return LanguageModel((), idf, np.zeros((FEATURES, 0)), np.zeros(0))
    rows = []
    for key, at, counts in found:
        dense = np.zeros(FEATURES, "int64")
        dense[at] = counts
        rows.append((*weighted(dense, idf), languages.index(key["lang"])))
    held = rows[::5] if len(rows) >= 5 * len(languages) else []
    fitted = [r for i, r in enumerate(rows) if i % 5] if held else rows
    weights, bias = fit_weights(fitted, len(languages), settings)
    scores = np.array([values @ weights[at] + bias for at, values, _ in held])
    t = best_temperature(scores, np.array([label for *_, label in held], "int64"))
    return LanguageModel(languages, idf, weights / t, bias / t)


def predict_one(model: LanguageModel, text: str | None) -> tuple[str, float]:
    """The likeliest language of a text and its calibrated probability."""
    counts = ngram_counts(text) if model.languages else None
    if counts is None:
        return UNDETERMINED, 0.0
    at, values = weighted(counts, model.idf)
    p = _softmax(values @ model.weights[at] + model.bias)
    return model.languages[best := int(p.argmax())], float(p[best])


def predict(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` for every input row, from the whole text alone.

    A NULL text, an empty one or one without any letter gives ``und`` with score
    0, as does a model that had nothing to learn from.  Ties go to the language
    first in alphabetical order.  Repeated rows are judged like any other; other
    columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # FEATURES numbers a language

    def start() -> Callable[[str | None], tuple]:
        return lambda text: predict_one(shared.value, text)

    fields = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]
    return map_texts(text_table(docs, id_col, text_col), fields, start)


def lettered(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``has_letter`` for every input row: whether ``predict`` could tell a language with some model."""
    fields = [T.StructField("has_letter", T.BooleanType())]
    return map_texts(text_table(docs, id_col, text_col), fields, lambda: lambda text: (any(map(str.isalpha, text or "")),))


def held_out() -> Column:
    """Documents that no model learns from, a third chosen by their id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, predicted by a model that has not learnt from the held-out third."""
    docs = read_table(spark, data_dir, "documents")
    found = predict(docs, train(docs, ~held_out()))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
