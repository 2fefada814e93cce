"""Jobs that apply each corpus operator to a folder of tables.

``documents(doc_id, text, lang, source, n_chars)``, ``labels(doc_id, quality, toxic)``,
``pages(page_id, url, html)`` and ``conversations(conv_id, turn, role, text)`` are Parquet
tables. Every job reads its whole table and returns a row for each result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martworks.llm import (
    alignment,
    chat,
    divergence,
    exact_dedup,
    license_scan,
    license_templates,
    mixing,
    search,
    simhash,
    substring_dedup,
    subword,
    toxicity,
    url_filter,
)
from martworks.llm.rows import stored, table

#: Hosts and path starts to allow or block; the longest that fits a URL decides.
URL_RULES = (
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
)
#: Relative weights that sources take in turn, and the size of the mix against its input.
MIX_WEIGHTS, MIX_SHARE, MIX_COPIES = (5, 2, 1), 1.5, 2


def held_out(doc_id: Column) -> Column:
    """The quarter of documents whose labels no model learns from."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(4)) == 2, F.lit(False))


def fitted_toxicity(spark: SparkSession, source_dir: str) -> toxicity.ToxicityModel:
    """The toxicity model of a corpus, fitted on its labels that aren't held out."""
    return toxicity.fit(table(spark, source_dir, "documents"), table(spark, source_dir, "labels"), ~held_out(F.col("doc_id")))


def encode_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """SentencePiece ids of every document under merge-dropout, checked by decoding them.

    Columns: doc_id, piece_ids, n_pieces, lossless (whether the ids decode to the text).
    """
    pieces = subword.load_pieces()
    checked = subword.encode_checked(F.col("text"), pieces, row=F.xxhash64("doc_id"))
    encoded = table(spark, source_dir, "documents").select("doc_id", checked.alias("e"))
    return encoded.select("doc_id", "e.piece_ids", F.size("e.piece_ids").alias("n_pieces"), "e.lossless")


def search_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten documents most similar to every twentieth document, by BM25 over all documents."""
    return search.search(table(spark, source_dir, "documents"), F.col("doc_id") % 20 == 0)


def judge_page_urls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    rules = spark.createDataFrame(list(URL_RULES), "rule string, verdict string")
    return url_filter.judge(table(spark, source_dir, "pages"), rules)


def find_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licence texts and notices in each document."""
    templates = spark.createDataFrame(list(license_templates.TEMPLATES.items()), "license string, text string")
    return license_scan.scan(table(spark, source_dir, "documents"), templates)


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of each document."""
    found = simhash.near_duplicates(table(spark, source_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def score_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity score of each document, and whether its label was held out."""
    model = fitted_toxicity(spark, source_dir)
    scored = table(spark, source_dir, "documents").select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity.score(F.col("text"), model).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int"))


def exact_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """The group of equal texts that each document belongs to, and which one stays."""
    found = exact_dedup.exact_duplicates(table(spark, source_dir, "documents"))
    kept = (F.col("locator") == F.col("keep_locator")).alias("kept")
    return found.select("doc_id", "keep_id", "group_size", kept, F.col("digest").alias("text_sha256"))


def remove_repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words in each document, how many belong to repeated passages, and the digest of the rest."""
    found = substring_dedup.remove_repeats(table(spark, source_dir, "documents").select("doc_id", "text"))
    return found.select("row.doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def mix_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words the mix takes from each document, and its source's target."""
    mixed = mixing.mixed_sizes(table(spark, source_dir, "documents"), MIX_WEIGHTS, MIX_SHARE, MIX_COPIES)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def format_conversations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Conversations with repaired roles, rendered as chat text turn by turn."""
    return chat.format_chats(table(spark, source_dir, "conversations"))


def audit_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far apart the sources of each language are, and the terms that mark each source."""
    return divergence.audit(table(spark, source_dir, "documents"))


def align_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """How two tokenizers cut each document, and how common its overlapping token pairs are."""
    both = alignment.align(F.col("text"), *alignment.read_tokenizers())
    digest = F.when(F.col("t.n_a") > 0, F.sha2("t.groups", 256)).otherwise("").alias("groups_sha256")
    counts = [F.col(f"t.{n}").cast("long").alias(n) for n in ("n_a", "n_b", "n_groups")]
    rows = table(spark, source_dir, "documents").select("doc_id", both.alias("t"))
    rows = stored(rows.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), *counts, digest, "t.links"), "aligned-tokens")
    found = rows.drop("links").join(alignment.score_links(rows), "row", "left").fillna(0, ["n_links", "n_best", "count_sum"])
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
