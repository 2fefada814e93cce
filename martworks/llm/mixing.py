"""Mix sources to target sizes by entropy balancing.

Each source has a target number of words. Among all ways to give its documents a rate
between 0 and ``max_copies`` that meet the target, the one of greatest entropy tilts the
rates exponentially by document size:

    rate = max_copies / (1 + exp(-tilt * size / mean size))

One tilt per source solves the convex dual. Newton's method finds it over the table of
distinct sizes, so an iteration costs a small aggregation however many documents there
are. The rates are then rounded into whole copies: running totals of the rates in order
of size are rounded, which keeps a source's error below its largest document, and single
copies are then moved where that brings the source closer to its target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martworks.llm.rows import WORD, located, on_files, stored

#: Newton stops when every source is this close to its target, as a share of it.
TOLERANCE = 1e-7
MAX_STEPS = 80
REPAIRS = 3
#: Documents of one source and size are ranked by hash within this many ranges.
RANGE_BITS = 10


def _keyed(docs: DataFrame) -> DataFrame:
    """row, locator, source_key (text; empty for a NULL source), size in words and draw, a 63-bit hash of the id."""
    rows = located(docs)
    return rows.select(
        "*",
        F.coalesce(F.concat(F.lit("="), F.col("row.source").cast("string")), F.lit("")).alias("source_key"),
        F.coalesce(F.regexp_count("row.text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.shiftrightunsigned(F.xxhash64("row.doc_id"), 1).alias("draw"),
    )


def _in_order(sources: DataFrame) -> DataFrame:
    """Add ``place``, the number of each source from 0 in code-point order, NULL last.

    Sources are sorted in ranges; only the sizes of the ranges are summed in one task.
    """
    order = [F.col("source_key") == "", F.col("source_key")]
    at = F.monotonically_increasing_id()
    ranged = sources.repartitionByRange(*order).sortWithinPartitions(*order)
    ranged = stored(ranged.select("*", F.shiftright(at, 33).alias("range"), at.bitwiseAND(F.lit((1 << 33) - 1)).alias("nth")), "mix-sources")
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    before = ranged.groupBy("range").count().select("range", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    return ranged.join(before, "range").withColumn("place", F.col("before") + F.col("nth")).drop("range", "nth", "before")


def share_targets(sources: DataFrame, weights: Sequence[float], share: float, max_copies: int) -> DataFrame:
    """Add ``target`` to ``sources(source_key, source_size)``.

    Sources in code-point order, NULL last, take ``weights`` in turn and split ``share``
    of all words by them. A target stops at ``max_copies`` times its source's size; what
    is over goes to the others by weight. The level that fills the rest only rises as
    sources turn out to be full, so a few sums over all sources find it.
    """
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("place") % len(weights) + 1).cast("int"))
    limit = (F.col("source_size") * max_copies).cast("double")
    sources = stored(_in_order(sources).select("source_key", "source_size", weight.alias("weight"), limit.alias("limit")), "mix-limits")
    total = sources.agg(F.coalesce(F.sum("source_size"), F.lit(0)) * share).first()[0]
    level, known = 0.0, -1
    while True:
        full = F.col("limit") / F.col("weight") < F.lit(level)
        taken, left, count = sources.agg(
            F.coalesce(F.sum(F.when(full, F.col("limit"))), F.lit(0.0)), F.sum(F.when(~full, F.col("weight"))), F.count_if(full)
        ).first()
        if count == known or left is None:
            break
        level, known = (float(total) - taken) / left, count
    return sources.select("source_key", "source_size", F.when(full, F.col("limit")).otherwise(F.lit(level) * F.col("weight")).alias("target"))


def _rate(max_copies: int) -> Column:
    tilted = max_copies / (1 + F.exp(-F.col("tilt") * F.col("size") / F.col("mean")))
    return (
        F.when(F.col("size") == 0, 1.0)
        .when(F.col("target") >= F.col("source_size") * max_copies, float(max_copies))
        .otherwise(tilted)
    )


def solve_tilts(cells: DataFrame, targets: DataFrame, max_copies: int) -> DataFrame:
    """Newton iterations for each source's tilt over ``cells(source_key, size, docs)``.

    A step that leaves the interval known to hold the solution is replaced by its middle.
    """
    mean = cells.where("size > 0").groupBy("source_key").agg((F.sum(F.col("size") * F.col("docs")) / F.sum("docs")).alias("mean"))
    state = targets.join(mean, "source_key", "left").select(
        "source_key", "source_size", "target", F.coalesce("mean", F.lit(1.0)).alias("mean"),
        F.lit(0.0).alias("tilt"), F.lit(-1e4).alias("low"), F.lit(1e4).alias("high"),
    )
    known = state.columns
    for _ in range(MAX_STEPS):
        state = stored(state.select(*known), "mix-tilts")
        rate, words = _rate(max_copies), F.col("size") * F.col("docs")
        slope = F.col("size") / F.col("mean") * rate * (1 - rate / max_copies)
        sums = cells.join(state, "source_key").groupBy(*known).agg(
            (F.sum(words * rate) - F.col("target")).alias("gap"), F.sum(words * slope).alias("slope")
        )
        low = F.when(F.col("gap") < 0, F.col("tilt")).otherwise(F.col("low"))
        high = F.when(F.col("gap") < 0, F.col("high")).otherwise(F.col("tilt"))
        step = F.col("tilt") - F.try_divide(F.col("gap"), F.col("slope"))
        sums = stored(
            sums.select(
                "source_key", "source_size", "target", "mean", "gap",
                F.when((step >= low) & (step <= high), step).otherwise((low + high) / 2).alias("tilt"),
                low.alias("low"), high.alias("high"), F.col("tilt").alias("solved"),
            ),
            "mix-step",
        )
        worst = sums.agg(F.max(F.abs("gap") / F.greatest("target", F.lit(1.0)))).first()[0]
        if worst is None or worst < TOLERANCE:
            return state
        state = sums
    raise RuntimeError(f"the tilts of the sources did not settle in {MAX_STEPS} steps")


def round_copies(cells: DataFrame, tilts: DataFrame, max_copies: int) -> DataFrame:
    """Add ``copies``, the copies taken from all documents of a cell together."""
    by_size = Window.partitionBy("source_key").orderBy("size")
    upto = F.sum(F.col("docs") * _rate(max_copies)).over(by_size)
    whole = F.floor(F.col("upto") + 0.5)
    cells = (
        cells.join(tilts, "source_key")
        .withColumn("upto", upto)
        .withColumn("copies", whole - F.coalesce(F.lag(whole).over(by_size), F.lit(0)))
        .withColumn("copies", F.greatest(F.lit(0), F.least("copies", F.col("docs") * max_copies)).cast("long"))
        .select("source_key", "source_size", "target", "size", "docs", "copies")
    )
    for _ in range(REPAIRS):
        cells = stored(cells, "mix-copies")
        gaps = cells.groupBy("source_key").agg((F.first("target") - F.sum(F.col("size") * F.col("copies"))).alias("gap"))
        movable = F.when(F.col("gap") > 0, F.col("copies") < F.col("docs") * max_copies).otherwise(F.col("copies") > 0)
        off = F.abs(F.abs("gap") - F.col("size"))
        moves = (
            cells.join(gaps, "source_key")
            .where(movable & (off < F.abs("gap")))
            .groupBy("source_key")
            .agg(F.min(F.struct(off.alias("off"), F.col("size"), F.signum("gap").cast("long").alias("change"))).alias("move"))
            .select("source_key", "move.size", "move.change")
        )
        cells = cells.join(moves, ["source_key", "size"], "left").select(
            *cells.columns[:-1], (F.col("copies") + F.coalesce("change", F.lit(0))).alias("copies")
        )
    return stored(cells, "mix-copies")


def _cuts(sized: DataFrame, cells: DataFrame) -> DataFrame:
    """For each cell whose copies don't divide evenly: the last draw that gets one more.

    Documents are counted per range of draws first, so only the range in which the cut
    falls is ranked.
    """
    cell = ["source_key", "size"]
    uneven = cells.select(*cell, (F.col("copies") % F.col("docs")).alias("more")).where("more > 0")
    ranged = sized.withColumn("range", F.shiftright("draw", 63 - RANGE_BITS))
    upto = F.sum("count").over(Window.partitionBy(*cell).orderBy("range"))
    cut = (
        ranged.groupBy(*cell, "range").count()
        .withColumn("upto", upto)
        .join(uneven, cell)
        .where("upto >= more and upto - count < more")
        .select(*cell, "range", (F.col("more") - F.col("upto") + F.col("count")).alias("rank"))
    )
    place = F.row_number().over(Window.partitionBy(*cell).orderBy("draw", "locator"))
    return (
        ranged.join(cut, [*cell, "range"]).withColumn("place", place).where("place = rank")
        .select(*cell, F.struct("draw", "locator").alias("last"))
    )


def _planned(docs: DataFrame, weights: Sequence[float], share: float, max_copies: int) -> tuple[DataFrame, DataFrame]:
    """The sizes of all documents, and per source and size: source_size, target, copies for every document, and the last draw that gets one more."""
    sized = stored(_keyed(docs.select("doc_id", "text", "source")).select("row.doc_id", "*").drop("row"), "mix-sizes")
    cells = stored(sized.groupBy("source_key", "size").agg(F.count(F.lit(1)).alias("docs")), "mix-cells")
    sources = cells.groupBy("source_key").agg(F.sum(F.col("size") * F.col("docs")).alias("source_size"))
    targets = share_targets(sources, weights, share, max_copies)
    cells = round_copies(cells, solve_tilts(cells, targets, max_copies), max_copies)
    each = F.floor(F.col("copies") / F.col("docs")).alias("each")
    plan = cells.select("source_key", "size", "source_size", "target", each).join(_cuts(sized, cells), ["source_key", "size"], "left")
    return sized, stored(plan, "mix-plan")


def _copies() -> Column:
    more = F.coalesce(F.struct("draw", "locator") <= F.col("last"), F.lit(False)).cast("long")
    return F.col("each") + more


def mixed_sizes(docs: DataFrame, weights: Sequence[float], share: float = 1.0, max_copies: int = 2) -> DataFrame:
    """What the mix takes from each row of ``docs(doc_id, text, source)``.

    Columns: doc_id, locator, source_key, draw, size, source_size, target, copies. Sizes are
    words; a NULL text has none. Documents without words are taken once. The choice
    depends only on the ids, so reruns agree; rows with the same id are told apart by
    their place in the files. An empty table gives an empty result.
    """
    sized, plan = _planned(on_files(docs), weights, share, max_copies)
    return sized.join(plan, ["source_key", "size"]).withColumn("copies", _copies())


def mix(docs: DataFrame, weights: Sequence[float], share: float = 1.0, max_copies: int = 2, number: str | None = None) -> DataFrame:
    """``docs`` with each row repeated as often as the mix takes it; rows it doesn't take go.

    A column named ``number``, if given, counts the copies of a row from 1.
    """
    docs = on_files(docs)
    _, plan = _planned(docs, weights, share, max_copies)
    copies = F.explode(F.sequence(F.lit(1), _copies()))
    taken = _keyed(docs).join(plan, ["source_key", "size"]).where(_copies() > 0)
    return taken.select("row", copies.alias("copy")).select("row.*", *([F.col("copy").alias(number)] if number else []))
