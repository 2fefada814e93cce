"""Exact BM25 top-k search with block-max pruning over sharded inverted indexes.

Documents are dealt into shards. The most frequent words hold most postings, so a shard
keeps their weights as rows of a table, one row for each document, and the greatest
weight in every block of documents. Posting lists hold all other words. As in WAND, the
lists of the rarer words are read first. What a block's documents gain from them, plus the
block's greatest weights for the frequent words, is the most that any of its documents can
score. Blocks that can't reach the k-th best score found so far are skipped, which loses no
result. Queries with like words are answered together, as they need much the same blocks.

Word weights come from the whole corpus, so scores of different shards compare, and
merging the shards' best k gives the exact answer. Shards and queries are both stored once
and paired as they are read, so disk use grows with the corpus and not with its square. A
task that reads several shards skips blocks by the best scores of those before.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martworks.llm.rows import stored

K1, B = 1.2, 0.75
BLOCK = 16
#: Documents in a shard on average; bounds the memory of a task.
SHARD_DOCS = 5_000
#: The most frequent words go by a short number, and the first of these have table columns.
NUMBERED, COLUMNS = 1 << 15, 512
#: Queries answered together, stored in one row, and held by one task.
TOGETHER, PACKED, HELD = 64, 1024, 20_000
#: Bytes of text split into words at a time.
SLICE = 3_000_000
#: Relative error allowed for sums of single-precision weights when blocks are skipped.
SLACK = 1e-4

BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Runs of consecutive texts of about ``SLICE`` bytes; a longer text is one of its own."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy().astype(np.int64)) // SLICE
    starts = np.r_[0, np.flatnonzero(np.diff(sizes)) + 1, len(texts)] if len(texts) else [0, 0]
    return (texts[a:b] for a, b in zip(starts[:-1], starts[1:]))


def term_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct words of each text (A-Z lower-cased): hashes, how often each occurs, and list offsets."""
    words = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, b"").cast(pa.string(), safe=False)))
    coded = words.flatten().dictionary_encode()
    known = [w.as_buffer() for w in coded.dictionary.cast(pa.binary())]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, known), np.uint64, len(known)) >> np.uint64(1)
    codes, owner = coded.indices.to_numpy().astype(np.int64), np.repeat(np.arange(len(texts)), pc.list_value_length(words).to_numpy())
    filled = (np.fromiter(map(len, known), np.int64, len(known)) > 0)[codes] if len(codes) else np.empty(0, bool)
    width = max(len(known), 1)
    found, counts = np.unique(owner[filled] * width + codes[filled], return_counts=True)
    return hashes.astype(np.int64)[found % width], counts, np.searchsorted(found, np.arange(len(texts) + 1) * width)


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    ends = np.cumsum(sizes)
    return np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)


def _kth(values: np.ndarray, k: int) -> float:
    return float(np.partition(values, -k)[-k]) if len(values) >= k else 0.0


class Index:
    """The inverted index of one shard. Words below ``COLUMNS`` are columns of its table."""

    def __init__(self, ids: np.ndarray, sizes: np.ndarray, terms: np.ndarray, counts: np.ndarray, mean: float):
        """``sizes`` says how many of ``terms`` and their ``counts`` each document has, at least one."""
        starts = np.cumsum(sizes) - sizes
        lengths = np.add.reduceat(counts, starts, dtype=float)
        order = np.lexsort((ids, lengths, np.minimum.reduceat(terms, starts)))  # like documents have tighter bounds
        self.blocks = -(-len(ids) // BLOCK)
        self.ids = ids[order]
        docs = np.repeat(np.arange(len(order), dtype=np.int32), sizes[order])
        places = _ranges(starts[order], sizes[order])
        flat, often = terms[places], counts[places]
        weights = (K1 + 1) * often / (often + K1 * (1 - B + B * lengths[order][docs] / mean))
        column = flat < COLUMNS
        # Two single-precision tables hold a weight and what rounding took from it.
        self.table, self.rest = (np.zeros((self.blocks * BLOCK, COLUMNS), np.float32) for _ in range(2))
        at = docs[column], flat[column]
        self.table[at] = weights[column]
        self.rest[at] = weights[column] - self.table[at]
        self.most = self.table.reshape(self.blocks, BLOCK, COLUMNS).max(1)
        docs, weights, flat = docs[~column], weights[~column], flat[~column]
        by_term = np.argsort(flat, kind="stable")
        self.docs, self.weights = docs[by_term], weights[by_term]
        self.terms, start = np.unique(flat[by_term], return_index=True)
        self.start = np.r_[start, len(flat)]

    def _listed(self, owner: np.ndarray, terms: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
        """What each document scores for the words with posting lists, for each of ``n`` queries."""
        width = self.blocks * BLOCK
        at = np.searchsorted(self.terms, terms)
        known = np.flatnonzero(np.r_[self.terms, -1][at] == terms)
        at = at[known]
        sizes = self.start[at + 1] - self.start[at]
        places = _ranges(self.start[at], sizes)
        cells = self.docs[places] + np.repeat(owner[known] * width, sizes)
        return np.bincount(cells, self.weights[places] * np.repeat(values[known], sizes), n * width).reshape(n, self.blocks, BLOCK)

    def top(self, sizes: np.ndarray, terms: np.ndarray, values: np.ndarray, k: int, known: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ids and scores of the best ``k`` documents for each query; ties go to the smaller id.

        ``sizes`` says how many of ``terms`` and their ``values`` each query has. Documents
        below its ``known`` score may be left out.
        """
        n = len(sizes)
        owner = np.repeat(np.arange(n), sizes)
        column = terms < COLUMNS
        asked = np.zeros((n, COLUMNS))
        asked[owner[column], terms[column]] = values[column]
        short = asked.astype(np.float32)
        listed = self._listed(owner[~column], terms[~column], values[~column], n)
        bound = short @ self.most.T + listed.max(2)

        table = self.table.reshape(self.blocks, BLOCK, COLUMNS)
        first = min(self.blocks, 1 + -(-k // BLOCK))
        best = np.argpartition(-bound, first - 1, axis=1)[:, :first]
        floor = np.array([_kth((listed[i, b] + table[b] @ short[i]).ravel(), k) for i, b in enumerate(best)])
        floor = np.maximum(floor, known) * (1 - SLACK)
        needed = np.flatnonzero((bound * (1 + SLACK) >= floor[:, None]).any(0))
        rows = (needed[:, None] * BLOCK + np.arange(BLOCK)).ravel()
        scores = short @ self.table[rows].T
        scores += listed.reshape(n, -1)[:, rows]
        for i in range(n):
            near = np.flatnonzero((scores[i] >= floor[i]) & (scores[i] > 0))
            near = rows[near[scores[i, near] >= _kth(scores[i, near], k) * (1 - SLACK)]]
            exact = listed[i].ravel()[near] + ((self.table[near] + self.rest[near].astype(float)) * asked[i]).sum(1)
            order = np.lexsort((self.ids[near], -exact))[:k]
            yield self.ids[near[order]], exact[order]


def _packed(batches: Iterator[pa.RecordBatch], rows: int | None = None) -> Iterator[pa.RecordBatch]:
    """Up to ``rows`` rows (by default all) of an id and two lists as one row: ids, list sizes and both lists' values."""
    def packed(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        lists = [pa.concat_arrays([b.column(i) for b in held]) for i in (1, 2)]
        columns = [pa.concat_arrays([b.column(0) for b in held]), pc.list_value_length(lists[0]), *(x.flatten() for x in lists)]
        return pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c) for c in columns], ["ids", "sizes", "first", "second"])

    held, size = [], 0
    for batch in batches:
        while batch.num_rows:
            part = batch if rows is None else batch.slice(0, rows - size)
            batch = batch.slice(part.num_rows)
            held.append(part)
            size += part.num_rows
            if size == rows:
                yield packed(held)
                held, size = [], 0
    if held:
        yield packed(held)


def _word_statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts with each word; a row without a word counts the texts that have any, and all their words."""
    for texts in (part for batch in batches for part in slices(batch.column(0))):
        terms, counts, offsets = term_counts(texts)
        found, docs = np.unique(terms, return_counts=True)
        filled = int((np.diff(offsets) > 0).sum())
        columns = [pa.array([*found.tolist(), None], pa.int64()), pa.array(np.r_[docs, filled]), pa.array(np.r_[docs * 0, counts.sum()].astype(np.int64))]
        yield pa.RecordBatch.from_arrays(columns, ["term", "docs", "words"])


def search(docs: DataFrame, is_query, k: int = 10) -> DataFrame:
    """query_id, rank, doc_id and score of the best ``k`` documents for each query.

    The rows of ``docs(doc_id, text)`` that meet the condition ``is_query`` are the
    queries, with all their distinct words; all rows with an id are searched. Equal
    scores rank by id. NULL and empty texts find nothing and are never found; repeated
    rows count as documents. Queries with the same words are asked once, and each id gets
    the answer; an id with several texts gets one for each.
    """
    docs = docs.where("doc_id is not null")
    text = F.col("text").cast("binary").alias("text")
    counted = docs.select(text).mapInArrow(_word_statistics, "term long, docs long, words long")
    holders = stored(counted.groupBy("term").agg(F.sum("docs").alias("docs"), F.sum("words").alias("words")), "search-words")
    total, words = holders.where("term is null").agg(F.coalesce(F.sum("docs"), F.lit(0)), F.coalesce(F.sum("words"), F.lit(0))).first()
    mean, shards = max(words, 1) / max(total, 1), max(1, -(-total // SHARD_DOCS))
    holders = holders.where("term is not null").select("term", "docs")
    most = holders.orderBy(F.desc("docs"), "term").limit(NUMBERED).collect()
    frequent, spread = (np.array([r[i] for r in most], np.int64) for i in (0, 1))
    number = np.argsort(frequent)
    hashes = np.r_[frequent[number], -1]

    def renamed(texts: pa.Array) -> pa.Array:
        terms, counts, offsets = term_counts(texts)
        at = np.searchsorted(hashes[:-1], terms)
        terms = np.where(hashes[at] == terms, np.r_[number, -1][at], terms)
        lists = [pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(x)) for x in (terms, counts.astype(np.int32))]
        return pa.StructArray.from_arrays(lists, ["terms", "counts"])

    @F.arrow_udf("terms array<long>, counts array<int>")
    def numbered(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([renamed(part) for part in slices(texts)])

    def rows(of: DataFrame) -> DataFrame:
        found = of.select(F.col("doc_id").cast("long").alias("doc_id"), numbered(text).alias("t"))
        return found.select("doc_id", "t.terms", "t.counts").where("size(terms) > 0")

    queries = stored(rows(docs.where(is_query)).select("doc_id", F.xxhash64(F.array_sort("terms")).alias("query"), "terms"), "search-queries")
    asked = queries.groupBy("query").agg(F.first("terms").alias("terms")).select("query", F.explode("terms").alias("term"))
    # Every shard knows how many texts hold a numbered word, so only the others carry it.
    known = F.coalesce("docs", F.lit(0)).cast("int").alias("docs")
    asked = asked.join(holders, "term", "left").groupBy("query").agg(F.collect_list(F.struct("term", known)).alias("t"))

    packed = "ids array<long>, sizes array<int>, first array<long>, second array<int>"
    shard = F.pmod(F.xxhash64("doc_id"), F.lit(shards)).cast("int")
    indexed = stored(rows(docs).repartitionById(shards, shard).mapInArrow(_packed, packed), "search-shards")
    sent = asked.select("query", F.col("t.term").alias("terms"), F.col("t.docs").alias("docs")).sortWithinPartitions(F.array_min("terms"))
    sent = stored(sent.mapInArrow(lambda batches: _packed(batches, PACKED), packed), "search-asked")
    holding = sent.agg(F.coalesce(F.sum(F.size("ids")), F.lit(0))).first()[0]

    def value(terms: np.ndarray, docs: np.ndarray) -> np.ndarray:
        docs = np.where(terms < len(spread), spread[np.minimum(terms, len(spread) - 1)], docs)
        return np.log(1 + (total - docs + 0.5) / (docs + 0.5))

    def answered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The best of all shards that this task reads; one index is in memory at a time."""
        number, index, best = None, None, {}
        for batch in batches:
            for row in range(batch.num_rows):
                shard, *cells = (c[row].as_py() if i == 0 else c[row].values.to_numpy() for i, c in enumerate(batch.columns))
                if shard != number:
                    number, index = shard, None
                    index = Index(*cells[:4], mean)
                queries, sizes, terms, holders = cells[4:]
                ends = np.cumsum(sizes)
                for at in range(0, len(queries), TOGETHER):
                    some = slice(at, at + TOGETHER)
                    words = slice(ends[at] - sizes[at], ends[some][-1])
                    earlier = [best.get(q) for q in queries[some]]
                    known = np.array([e[1][-1] if e and len(e[1]) == k else 0.0 for e in earlier])
                    # A list, as an unfinished generator would keep its shard in memory.
                    found = list(index.top(sizes[some], terms[words], value(terms[words], holders[words]), k, known))
                    for query, old, new in zip(queries[some], earlier, found):
                        if old:
                            ids, scores = (np.concatenate(x) for x in zip(old, new))
                            order = np.lexsort((ids, -scores))[:k]
                            new = ids[order], scores[order]
                        best[query] = new
        if best:
            ids = np.repeat(np.array(list(best)), [len(x[0]) for x in best.values()])
            columns = [ids, *(np.concatenate([x[i] for x in best.values()]) for i in (0, 1))]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["query", "doc_id", "score"])

    # Every task pairs some shards with some queries; neither side is copied for the other.
    left = indexed.select(F.monotonically_increasing_id().alias("shard"), *[F.col(c).alias(f"doc_{c}") for c in indexed.columns])
    near = left.hint("shuffle_replicate_nl").crossJoin(sent.coalesce(max(1, -(-holding // HELD))))
    before = docs.sparkSession.conf.get(BATCH_ROWS)
    docs.sparkSession.conf.set(BATCH_ROWS, "1")  # a row holds a whole shard
    try:
        found = stored(near.mapInArrow(answered, "query long, doc_id long, score double"), "search-found")
    finally:
        docs.sparkSession.conf.set(BATCH_ROWS, before)
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
    found = found.withColumn("rank", rank).where(F.col("rank") <= k)
    return queries.select(F.col("doc_id").alias("query_id"), "query").distinct().join(found, "query").select("query_id", "rank", "doc_id", "score")
