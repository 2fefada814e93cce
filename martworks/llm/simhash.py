"""SimHash fingerprints of word shingles and exact linking within a Hamming distance.

Two fingerprints differ in at most ``d`` of 64 bits. Cut the bits into ``d + 1`` segments
on a ring. Some segment then starts a chain whose differences stay within the
proportional budget at every length: none in the first segment, at most one over the
first two, at most two over three, and so on. The first two budgets are part of the join
key (one side also lists the second segment with each single bit changed), so the index
compares only fingerprints that agree on almost two whole segments. The longer chains
are tested next, and the full distance last. No pair within the distance is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martworks.llm.components import connected_components
from martworks.llm.rows import located, on_files, stored

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
#: Hashes whose bits are unpacked at a time, to bound the memory of very long texts.
CHUNK = 1 << 16


def fingerprint(text: bytes | None, shingle: int = SHINGLE_WORDS) -> int:
    """The signed 64-bit SimHash of a UTF-8 text; 0 for a text without words.

    ``bytes.lower`` changes only A-Z and ``bytes.split`` cuts at exactly the separators
    named in ``rows.SPACES``.
    """
    words = text.lower().split() if text else []
    if not words:
        return 0
    parts = [words[i:] for i in range(min(shingle, len(words)))]
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(s), 42) for s in zip(*parts)), np.uint64)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), CHUNK):
        bits = np.unpackbits(hashes[i : i + CHUNK].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprint_column(text: Column, shingle: int = SHINGLE_WORDS) -> Column:
    @F.pandas_udf("long")
    def simhash(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([fingerprint(t, shingle) for t in batch], dtype="int64")

    return simhash(text.cast("binary"))


def _segments(distance: int) -> list[tuple[int, int]]:
    """(first bit, width) of each segment."""
    cuts = [64 * i // (distance + 1) for i in range(distance + 2)]
    return [(a, b - a) for a, b in zip(cuts, cuts[1:])]


def _cut(value: Column, segment: tuple[int, int]) -> Column:
    return F.shiftrightunsigned(value, segment[0]).bitwiseAND(F.lit((1 << segment[1]) - 1))


def link_fingerprints(prints: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """Pairs (a, b), a < b, of distinct ``prints.fp`` values at most ``distance`` bits apart."""
    if not 1 <= distance <= 7:
        raise ValueError("distance must be between 1 and 7")
    segments = _segments(distance)
    ring = len(segments)

    def keys(changed: bool) -> Column:
        """A row per start of a chain; ``changed`` also lists the second segment's one-bit changes."""
        return F.inline(F.flatten(F.array(*[chain(i, changed) for i in range(ring)])))

    def chain(i: int, changed: bool) -> Column:
        head, follow = (_cut(F.col("fp"), segments[j % ring]) for j in (i, i + 1))
        flips = [0] + [1 << b for b in range(segments[(i + 1) % ring][1])] * changed
        return F.transform(
            F.array(*[F.lit(f).cast("long") for f in flips]),
            lambda f: F.struct(F.lit(i).alias("start"), head.alias("head"), follow.bitwiseXOR(f).alias("next")),
        )

    left = prints.select(F.col("fp").alias("a"), keys(True))
    right = prints.select(F.col("fp").alias("b"), keys(False))
    pairs = left.join(right, ["start", "head", "next"]).where("a < b")
    differ = F.col("a").bitwiseXOR(F.col("b"))
    within = F.bit_count(differ) <= distance
    for length in range(3, ring):
        chains = F.lit(None).cast("boolean")
        for i in range(ring):
            spent = sum((F.bit_count(_cut(differ, segments[(i + j) % ring])) for j in range(length)), F.lit(0))
            chains = F.when(F.col("start") == i, spent <= length * distance // ring).otherwise(chains)
        within = chains & within
    return pairs.where(within).select("a", "b").distinct()


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """One row per row of ``docs(doc_id, text)``: locator, doc_id, fp, component_id, keep_locator.

    Rows are in one component when a chain of links joins their fingerprints;
    ``component_id`` is its least doc_id, and ``keep_locator`` names the row with that
    id (of several, the first by locator). A NULL or empty text has fingerprint 0 and is
    linked like any other. Rows with NULL ids take part; a component of only such rows
    has a NULL id. An empty table gives an empty result.
    """
    rows = located(docs.select("doc_id", "text"))
    prints = stored(
        rows.select("locator", F.col("row.doc_id").alias("doc_id"), fingerprint_column(F.col("row.text"), shingle).alias("fp")),
        "simhash",
    )
    # Ids sort before NULL, so a row with an id represents the component if there is one.
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "locator")).alias("first")
    distinct = stored(prints.groupBy("fp").agg(first), "simhash-distinct")
    parts = connected_components(link_fingerprints(distinct.select("fp"), distance))
    labelled = distinct.join(parts, distinct.fp == parts.node, "left").select(
        "fp", "first", F.coalesce("component", "fp").alias("component")
    )
    heads = labelled.groupBy("component").agg(F.min("first").alias("head"))
    classes = stored(
        labelled.join(heads, "component").select(
            "fp", F.col("head.doc_id").alias("component_id"), F.col("head.locator").alias("keep_locator")
        ),
        "simhash-classes",
    )
    return prints.join(classes, "fp").select("locator", "doc_id", "fp", "component_id", "keep_locator")


def keep_one_each(docs: DataFrame, shingle: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """``docs`` without near-duplicates: of each component the row with the least doc_id stays."""
    docs = on_files(docs)
    dropped = near_duplicates(docs, shingle, distance).where("locator <> keep_locator").select("locator")
    return located(docs).join(dropped, "locator", "left_anti").select("row.*")
