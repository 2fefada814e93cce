"""How far apart the sources of a language are in the words they use.

A source's share of a term is its smoothed count over all its terms, in parts of
``SCALE``. Two sources are as far apart as the shares of all terms of their language
differ. Terms are numbered in blocks, and each source keeps a sorted array of (term number,
count) for a block, so no array grows with the vocabulary. Packs of sources meet in tasks;
there the arrays of every unordered pair are merged by a galloping intersection, which
prices the terms that both, one or none of the two use. All arithmetic is on whole numbers.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martworks.llm.rows import stored

SCALE, SMOOTHING = 1_000_000_000, 5
#: Terms in a block and sources in a pack on average; they bound the memory of a task.
BLOCK_TERMS, PACK_SOURCES = 50_000, 12
#: Distinct terms that a task counts before it hands them on.
HELD_TERMS = 200_000
#: Neighbouring terms that start their gallop from the same place.
STRIDE = 64

#: Terms are runs of ASCII letters and non-ASCII characters; A-Z are lower-cased.
FOLD = bytes(c if c >= 128 or chr(c).islower() else c + 32 if chr(c).isupper() else 32 for c in range(256))

COUNTS = "lang string, source string, term binary, count long, docs long"


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of terms and documents that hold them, summed over many texts of a source."""

    def summed() -> Iterator[pa.RecordBatch]:
        for (lang, source), found in counts.items():
            holders = np.fromiter(map(docs[lang, source].__getitem__, found), np.int64, len(found))
            columns = [pa.array(found.keys(), pa.binary()), pa.array(found.values(), pa.int64()), pa.array(holders)]
            group = [pa.array([x] * len(found), pa.string()) for x in (lang, source)]
            yield pa.RecordBatch.from_arrays(group + columns, ["lang", "source", "term", "count", "docs"])

    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for batch in batches:
        for lang, source, text in zip(*(column.to_pylist() for column in batch.columns)):
            terms = text.translate(FOLD).split()
            counts[lang, source].update(terms)
            docs[lang, source].update(set(terms))
        if sum(map(len, counts.values())) > HELD_TERMS:
            yield from summed()
            counts.clear(), docs.clear()
    yield from summed()


def shares(counts: np.ndarray, total: int) -> np.ndarray:
    """1 + floor(SCALE * (counts + SMOOTHING) / total), by long division in steps of 1000.

    This stays within 64 bits for totals up to 9e15.
    """
    left, found = counts + SMOOTHING, 0
    for _ in range(3):
        left = left * 1000
        found, left = found * 1000 + left // total, left % total
    return found + 1


def gallop(wanted: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each of the sorted numbers ``wanted``, its place in the sorted array ``ids``.

    That is the first place whose number isn't smaller. All searches run together: each
    doubles its stride until it has passed its number, then halves the range it crossed.
    """
    low = np.repeat(np.searchsorted(ids, wanted[::STRIDE]), STRIDE)[: len(wanted)]
    high, stride, live = low.copy(), 1, np.arange(len(wanted))
    while len(live := live[high[live] < len(ids)]) and len(live := live[ids[high[live]] < wanted[live]]):
        low[live] = high[live] + 1
        high[live] = np.minimum(high[live] + stride, len(ids))
        stride *= 2
    while len(live := np.flatnonzero(low < high)):
        middle = (low[live] + high[live]) // 2
        short = ids[middle] < wanted[live]
        low[live[short]], high[live[~short]] = middle[short] + 1, middle[~short]
    return low


def distance(a: tuple, b: tuple, terms: int) -> int:
    """Summed difference of the shares of ``terms`` terms.

    Each side is (ids, shares, share of a term it doesn't use), with ids in order.
    """
    (ids, mine, none), (more_ids, other, other_none) = sorted((a, b), key=lambda side: len(side[0]))
    place = gallop(ids, more_ids)
    both = np.zeros(len(ids), bool)
    inside = place < len(more_ids)
    both[inside] = more_ids[place[inside]] == ids[inside]
    alone = np.ones(len(more_ids), bool)
    alone[place[both]] = False
    priced = np.abs(mine[both] - other[place[both]]).sum() + np.abs(mine[~both] - other_none).sum() + np.abs(other[alone] - none).sum()
    return int(priced) + (terms - len(ids) - int(alone.sum())) * abs(int(none) - int(other_none))


def price_pairs(table: pa.Table) -> pa.Table:
    """The distance of each pair of sources that meets in a task, over one block of terms.

    The lesser name of a pair comes first in every block, so that its distances add up.
    """
    lang, terms, low, high = (table.column(n)[0].as_py() for n in ("lang", "terms", "low", "high"))
    sides = []
    for row in table.select(["source", "pack", "total", "vector"]).to_batches():
        for source, pack, total, vector in zip(*row.columns):
            ids, counts = (vector.values.field(i).to_numpy() if vector.is_valid else np.empty(0, np.int64) for i in (0, 1))
            total = max(total.as_py(), 1)
            sides.append((source.as_py(), pack.as_py(), (ids, shares(counts, total), shares(np.zeros(1, np.int64), total)[0])))
    sides.sort(key=lambda side: side[0])
    found = [
        (lang, a, b, distance(one, other, terms))
        for (a, pack, one), (b, other_pack, other) in combinations(sides, 2) if low == high or pack != other_pack
    ]
    return pa.table([pa.array(c, t) for c, t in zip(zip(*found) if found else [()] * 4, [pa.string()] * 3 + [pa.int64()])], ["lang", "a", "b", "value"])


def _share(count: str, total: str) -> Column:
    return 1 + F.expr(f"(cast({count} + {SMOOTHING} as decimal(20, 0)) * {SCALE}) div cast({total} as decimal(20, 0))")


def audit(docs: DataFrame, min_docs: int = 30, top: int = 50) -> DataFrame:
    """How much each (lang, source) of ``docs(lang, source, text)`` differs from its language.

    Only terms in at least ``min_docs`` documents of a language count. Columns: lang,
    source, part, item, value, rank. Rows of part ``pair`` give the distance to each other
    source of the language. Rows of part ``term`` give the ``top`` terms that the source
    uses and that have a greater share there than in the whole language, by how much.
    Equal values rank by item. NULLs count as empty strings, repeated rows as documents;
    a source without terms has distances too. An empty table gives no rows.
    """
    read = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    found = read.withColumn("text", F.col("text").cast("binary")).mapInArrow(count_terms, COUNTS)
    counts = found.groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))
    counts = stored(counts.withColumn("term", F.col("term").cast("string")), "term-counts")

    kept = counts.groupBy("lang", "term").agg(F.sum("count").alias("lang_count"), F.sum("docs").alias("docs")).where(F.col("docs") >= min_docs)
    kept = stored(kept.drop("docs"), "kept-terms")
    langs = kept.groupBy("lang").agg((F.sum("lang_count") + SMOOTHING * F.count("*")).alias("lang_total"), F.count("*").alias("kept"))
    block = F.pmod(F.xxhash64("term"), F.ceil(F.col("kept") / BLOCK_TERMS)).alias("block")
    numbered = kept.join(langs, "lang").select("*", block)
    numbered = numbered.withColumn("id", F.row_number().over(Window.partitionBy("lang", "block").orderBy("term")).cast("long"))
    used = stored(counts.drop("docs").join(numbered, ["lang", "term"]), "used-terms")

    sizes = used.groupBy("lang", "source").agg(F.sum("count").alias("n"))
    groups = read.select("lang", "source").distinct().join(sizes, ["lang", "source"], "left").join(langs.drop("lang_total"), "lang", "left")
    total = F.coalesce("n", F.lit(0)) + SMOOTHING * F.coalesce("kept", F.lit(0))
    groups = stored(groups.select("lang", "source", total.alias("total")), "sources")

    packs = groups.groupBy("lang").agg(F.ceil(F.count("*") / PACK_SOURCES).alias("packs"))
    blocks = numbered.groupBy("lang", "block").agg(F.count("*").alias("terms"))
    vectors = used.groupBy("lang", "source", "block").agg(F.sort_array(F.collect_list(F.struct("id", "count"))).alias("vector"))
    sides = groups.join(packs, "lang").join(blocks, "lang", "left").fillna(0, ["block", "terms"]).join(vectors, ["lang", "source", "block"], "left")
    sides = sides.withColumn("pack", F.pmod(F.xxhash64("source"), F.col("packs"))).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("packs") - 1)))
    met = sides.select("*", F.least("pack", "other").alias("low"), F.greatest("pack", "other").alias("high")).drop("packs", "other")
    priced = met.groupBy("lang", "block", "low", "high").applyInArrow(price_pairs, "lang string, a string, b string, value long")
    both = F.explode(F.array(F.struct(F.col("a").alias("source"), F.col("b").alias("item")), F.struct(F.col("b").alias("source"), F.col("a").alias("item"))))
    pairs = priced.groupBy("lang", "a", "b").agg(F.sum("value").alias("value")).select("lang", both.alias("way"), "value")
    pairs = pairs.select("lang", "way.source", F.lit("pair").alias("part"), "way.item", "value")

    more = _share("count", "total") - _share("lang_count", "lang_total")
    terms = used.join(groups, ["lang", "source"]).select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), more.alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    ranked = terms.where("value > 0").withColumn("rank", rank).where(F.col("rank") <= top)
    return pairs.withColumn("rank", rank).union(ranked)
