"""The jobs over stored tables and the whole pipeline, on rows made up for these tests."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from martworks.llm import jobs


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    """Documents with copies, near copies, insults, NULLs and a column that is called ``copy``."""
    rng, root = random.Random(4), str(tmp_path_factory.mktemp("corpus"))
    words = [f"{a}{b}" for a in ("ba", "ke", "lo", "mu", "ri") for b in ("ton", "mer", "lin", "sa", "go", "pel")]
    texts = [" ".join(rng.choices(words, k=60)) for _ in range(120)]
    texts = [t + " idiot scum" * (i % 5 == 0) for i, t in enumerate(texts)]
    texts += [texts[1], texts[1], texts[2] + "  ", "", "", None]
    rows = [(i, t, "en", ("a", "b", None)[i % 3], len(t or ""), i) for i, t in enumerate(texts)] + [(None,) * 6]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, copy long").write.parquet(f"{root}/documents.parquet")
    labels = [(i, 1, int(i % 5 == 0)) for i in range(120)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([(1, "http://www.example.org/es/1", "x"), (2, None, None)], "page_id long, url string, html string").write.parquet(f"{root}/pages.parquet")
    turns = [(1, 0, "user", "hi"), (1, 1, "assistant", "hello")]
    spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").write.parquet(f"{root}/conversations.parquet")
    return root


def test_pipeline_stages(spark, folder):
    docs = jobs.table(spark, folder, "documents")
    columns, kept = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, folder), "stage")
        kept[name] = docs.collect()
        if name != "encoding":
            assert docs.columns == columns, name
    ids = {name: {r.doc_id for r in rows} for name, rows in kept.items()}
    assert not ids["toxicity"] & set(range(0, 120, 5)) and ids["toxicity"] >= {i for i in range(120) if i % 5}
    texts = Counter(r.text or "" for r in kept["exact deduplication"])
    assert max(texts.values()) == 1 and texts.keys() == {r.text or "" for r in kept["toxicity"]}
    assert len({1, 120, 121} & ids["near-deduplication"]) == 1 and len({2, 122} & ids["near-deduplication"]) == 1
    assert max(Counter(r.doc_id for r in kept["mixing"]).values()) == 2
    assert len(kept["encoding"]) == len(kept["mixing"]) and all(r.lossless for r in kept["encoding"])
    twice = [i for i, n in Counter(r.doc_id for r in kept["encoding"]).items() if n == 2]
    assert len({str(r.piece_ids) for r in kept["encoding"] if r.doc_id in twice}) > len(twice), "copies get their own pieces"


def test_pipeline_runs_whole(spark, folder):
    assert corpus_pipeline.run(spark, folder).columns == ["doc_id", "source", "piece_ids", "lossless"]


#: Each job with its columns and whether it returns a row for each document.
JOBS = {
    "encode_documents": ("doc_id piece_ids n_pieces lossless", True),
    "search_documents": ("query_id rank doc_id score", False),
    "judge_page_urls": ("page_id host path rule verdict", False),
    "find_licenses": ("doc_id license containment first_word", False),
    "near_duplicate_groups": ("doc_id fingerprint component_id", True),
    "score_documents": ("doc_id held_out score predicted", True),
    "exact_duplicate_groups": ("doc_id keep_id group_size kept text_sha256", True),
    "remove_repeated_passages": ("doc_id n_words n_removed kept_sha256", True),
    "mix_sources": ("doc_id size source_size target taken", True),
    "format_conversations": ("conv_id position turn role action rendered", False),
    "align_tokens": ("doc_id n_a n_b n_groups n_links n_best count_sum groups_sha256", True),
}


@pytest.mark.parametrize("name", JOBS)
def test_job(spark, folder, name):
    columns, whole = JOBS[name]
    got = getattr(jobs, name)(spark, folder)
    assert set(columns.split()) <= set(got.columns)
    rows = got.collect()
    if whole:
        docs = jobs.table(spark, folder, "documents")
        assert Counter(r.doc_id for r in rows) == Counter(r.doc_id for r in docs.collect())
    if name == "near_duplicate_groups":
        assert all(len(r.fingerprint) == 16 for r in rows)
    if name == "score_documents":
        held = jobs.table(spark, folder, "documents").where(F.expr("crc32(cast(cast(doc_id as string) as binary)) % 4 = 2")).collect()
        assert {r.doc_id for r in rows if r.held_out} == {r.doc_id for r in held}
