"""Prepare a corpus for training: drop toxic and repeated documents, mix the sources, encode.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame; ``run`` stores the result
of each as Parquet and hands it to the next. All but the last return the columns of
``documents``, whatever they are called. Missing texts count as empty, and repeated rows
as copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martworks.llm import exact_dedup, jobs, mixing, simhash, subword, toxicity
from martworks.llm.rows import on_files, stored, table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the corpus's toxicity model doesn't reject."""
    model = jobs.fitted_toxicity(spark, sf_dir)
    return docs.where(toxicity.score(docs["text"], model) < toxicity.THRESHOLD)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.keep_one_each(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.keep_one_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that each source comes to its share of words."""
    return mixing.mix(docs, jobs.MIX_WEIGHTS, jobs.MIX_SHARE, jobs.MIX_COPIES)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """doc_id, source, piece_ids and lossless: whether the ids decode to the text.

    Copies of a document differ in their place in the files, so each gets its own pieces.
    """
    pieces, docs = subword.load_pieces(), on_files(docs)
    row = F.xxhash64(docs["doc_id"], docs.metadataColumn("_metadata")["row_index"])
    encoded = docs.select("doc_id", "source", subword.encode_checked(docs["text"], pieces, row=row).alias("e"))
    return encoded.select("doc_id", "source", "e.piece_ids", "e.lossless")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact deduplication", drop_copies),
    ("near-deduplication", drop_near_copies),
    ("mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
