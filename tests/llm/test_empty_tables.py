"""Every text job over empty tables: an empty result with its usual columns."""

from __future__ import annotations

import pytest

import corpus_pipeline
from freightlens.llm import byte_bpe, collocations, decontamination, language, lines, main_text, neighbours, secrets, simhash, token_budget, urls
from freightlens.sources.tables import read_table

JOBS = {
    "secrets": secrets.secret_report,
    "near duplicates": simhash.near_duplicate_report,
    "neighbours": neighbours.neighbour_report,
    "lines": lines.common_line_report,
    "benchmark": decontamination.benchmark_leaks,
    "byte tokens": byte_bpe.encoding_report,
    "languages": language.language_report,
    "urls": urls.url_report,
    "token counts": token_budget.token_count_report,
    "collocations": collocations.collocation_report,
    "main text": main_text.main_text_report,
    "pipeline": corpus_pipeline.run,
}


@pytest.fixture(scope="module")
def empty_dir(spark, sf001, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for name in ("documents", "embeddings", "pages", "benchmark", "labels", "conversations"):
        read_table(spark, sf001, name).limit(0).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("job", JOBS.values(), ids=JOBS)
def test_empty_tables_give_no_rows(spark, empty_dir, job):
    found = job(spark, empty_dir)
    assert found.columns and found.count() == 0


def test_each_stage_takes_effect_and_keeps_clean_documents(spark, sf001, tmp_path):
    """Made-up documents: a text without letters, two near copies, a benchmark passage and a clean text."""
    docs = read_table(spark, sf001, "documents")
    item = read_table(spark, sf001, "benchmark").where("length(text) > 200").first().text
    clean = " ".join(f"harbour{i} crane{i * 7} berth{i * 3}" for i in range(150))
    copy = " ".join(f"vessel{i} cargo{i * 5} storm{i * 11}" for i in range(300))
    texts = ["12345 !!", copy, copy + " late", clean + " " + item + " " + clean, clean[::-1]]
    rows = [(i, text, "en", "made up", len(text)) for i, text in enumerate(texts)]
    kept = spark.createDataFrame(rows, docs.schema)
    seen = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, sf001)
        assert kept.columns == docs.columns
        kept.write.parquet(f"{tmp_path}/{name}")
        kept = spark.read.parquet(f"{tmp_path}/{name}")
        seen[name] = {r.doc_id for r in kept.select("doc_id").collect()}
    assert seen["language"] == seen["lines"] == {1, 2, 3, 4}
    assert len(seen["near duplicates"] & {1, 2}) == 1 and {3, 4} <= seen["near duplicates"]
    assert seen["benchmark"] == seen["near duplicates"] - {3}
