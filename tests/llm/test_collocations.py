"""Phrase mining against plain counting, on small tables with odd rows."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from freightlens.llm import collocations

SCHEMA = "doc_id long, text string, lang string, word string, n long, words string"


def expected(rows, min_count, top):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i:j]) for i in range(len(words)) for j in range(i + 1, min(i + 5, len(words)) + 1))
    found = []
    for lang, count in counts.items():
        phrases = {p: a for p, a in count.items() if len(p) > 1 and a >= min_count}
        inner = {p[i:j] for p, a in phrases.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if p[i:j] != p and a >= count[p[i:j]]}
        rows = []
        for p, a in phrases.items():
            n = totals[lang]
            score, k = min((1000 * a * n // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
            if p not in inner:
                rows.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]], n))
        for rank, (score, a, phrase, left, right, n) in enumerate(sorted(rows)[:top], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, n, -score))
    return sorted(found)


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(3)
    pool = "Port of call the ship left port of call é 日本 a,b x\x1cy ? \n \t wind\xa0speed".split(" ")
    texts = [" ".join(draw.choices(pool, k=draw.randint(0, 40))) for _ in range(150)] + ["the ship left port of call today"] * 9
    languages = [None, "en", "de"]
    return [(t, languages[i % 3]) for i, t in enumerate(texts)] + [(None, "en"), ("", None), (" " * 50, "fr"), ("up and down " * 20_000, "en")]


@pytest.mark.parametrize("trie", [1_000_000, 20])
def test_phrases_equal_plain_counts(spark, monkeypatch, rows, trie):
    monkeypatch.setattr(collocations, "TRIE_PHRASES", trie)
    docs = spark.createDataFrame([(i, t, lang, "x", 1, "y") for i, (t, lang) in enumerate(rows)], SCHEMA)
    got = sorted(map(tuple, collocations.collocations(docs, 5, 25).collect()))
    assert got == expected(rows, 5, 25)


def test_small_memory_change_nothing(spark, monkeypatch, rows):
    for name in ("WORDS_AT_ONCE", "POSITIONS_AT_ONCE"):
        monkeypatch.setattr(collocations, name, 30)
    docs = spark.createDataFrame([(i, t, lang, "x", 1, "y") for i, (t, lang) in enumerate(rows[:160])], SCHEMA)
    assert sorted(map(tuple, collocations.collocations(docs, 5, 25).collect())) == expected(rows[:160], 5, 25)


def test_a_task_sends_each_phrase_once(spark):
    docs = spark.createDataFrame([("en", "red fish blue fish")] * 60, "lang string, text string").coalesce(1)
    every = np.full(collocations.BITS >> 6, 2**64 - 1, "uint64")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        hashed = collocations.stored(collocations.hashed_words(docs, every), "word-hashes")
        share = spark.sparkContext.broadcast
        sent = collocations.counts_by_task(hashed, 2, share(None), share(every)).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert [r.n for r in sent] == [60, 60, 60]


def test_one_of_many_tasks_sends_a_phrase(spark, monkeypatch):
    sent, counts_by_task = [], collocations.counts_by_task
    monkeypatch.setattr(collocations, "counts_by_task", lambda *given: sent.append(counts_by_task(*given)) or sent[-1])
    docs = spark.createDataFrame([("en", "red fish blue fish")] * 60, "lang string, text string").repartition(4)
    every = np.full(collocations.BITS >> 6, 2**64 - 1, "uint64")
    hashed = collocations.stored(collocations.hashed_words(docs, every), "word-hashes")
    assert hashed.rdd.getNumPartitions() == 4
    assert collocations.longer_by_one(hashed, 2, None, 50).count() == 3
    assert sum(frame.count() for frame in sent) == 3


@pytest.mark.parametrize("numbers", [4_000_000, 1])
def test_phrases_with_the_same_short_number_are_all_found(spark, monkeypatch, numbers):
    monkeypatch.setattr(collocations, "NUMBERS_AT_ONCE", numbers)
    first, last, other = 5 << 40, [7 << 40 | 1, 7 << 40 | 2, 7 << 40 | 3], 9 << 40
    texts = [[first, word, 0] for word in last[:2] for _ in range(30)] + [[first, last[2], 0]] + [[other, first, 0]] * 30
    rows = [(np.array(text, "uint64").tobytes(),) for text in texts]
    hashed = collocations.stored(spark.createDataFrame(rows, "codes binary").repartitionByRange(4, "codes"), "word-hashes")
    found = {tuple(row) for row in collocations.longer_by_one(hashed, 2, None, 20).collect()}
    assert found - {(first, last[2])} == {(first, last[0]), (first, last[1]), (other, first)}


def test_no_documents_or_no_frequent_phrase(spark):
    assert collocations.collocations(spark.createDataFrame([], SCHEMA)).count() == 0
    assert collocations.collocations(spark.createDataFrame([(1, "a b c", "en", "", 0, "")], SCHEMA), 2).count() == 0


def test_trie_knows_its_phrases_only():
    draw = np.random.default_rng(1)
    whole = np.unique(draw.integers(1, 40, (3000, 5)).astype("uint64"), axis=0)
    tables = [np.unique(whole[:, :size], axis=0) for size in range(2, 6)]
    trie = collocations.Trie(tables)
    for table in tables:
        ends = trie.ends(trie.numbered(table))
        assert (ends > 0).all() and len(np.unique(ends)) == len(table)
    other = draw.integers(1, 40, (3000, 3)).astype("uint64")
    known = set(map(tuple, tables[1].tolist()))
    assert [e > 0 for e in trie.ends(trie.numbered(other))] == [tuple(o) in known for o in other.tolist()]
