"""Find licence texts and notices inside documents.

Documents are read in overlapping windows about as long as a template. A window and a
template that share most of their five-word shingles agree, with high probability, on
the least of them under at least one of ``BANDS`` hash orders. With one order per band
and a similarity ``s``, the chance that all bands miss is ``(1 - s) ** BANDS``: below one
in 300,000 at the similarity that 0.8 containment leaves in a window. Windows retrieved
this way are then checked by exact containment of the template's shingles.

A band can only agree if the window holds the very shingle that is the template's least,
so only windows around such shingles are hashed.

A template of fewer than five words is a single shingle of all its words, and is looked
up among the documents' runs of as many words.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martworks.llm.rows import stored

SHINGLE = 5
CONTAINMENT = 0.8
BANDS = 16
TERM = r"[\p{L}\p{N}]+"


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(TERM), F.lit(0))


def _places(size: Column) -> Column:
    """The numbers from 1 to ``size``; none if it is less."""
    return F.when(size > 0, F.sequence(F.lit(1), size)).otherwise(F.array().cast("array<int>"))


def _shingles(words: Column, join, width: int = SHINGLE) -> Column:
    """``join`` of each ``width`` consecutive words; none if there are fewer."""
    return F.transform(_places(F.size(words) - width + 1), lambda i: join(*[F.element_at(words, i + k) for k in range(width)]))


def _widest(words: Column, join) -> Column:
    """The shingles of SHINGLE words, or the only one of all words if there are fewer."""
    short = [F.when(F.size(words) == n, _shingles(words, join, n)) for n in range(1, SHINGLE)]
    return F.coalesce(*short, _shingles(words, join))


def _least(hashes: Column, order: Column) -> Column:
    """The least hash in the order that flipping the bits of ``order`` gives."""
    return F.array_min(F.transform(hashes, lambda h: h.bitwiseXOR(order)))


def signatures(templates: DataFrame) -> DataFrame:
    """Per template: words in a shingle, shingle texts, window and step in shingles, and (order, least) of each band."""
    orders = F.array(*[F.xxhash64(F.lit(i)) for i in range(BANDS)])
    size = F.size("hashes")
    step = F.greatest(F.floor(size / 4), F.lit(1)).cast("int")
    return (
        templates.where("license is not null").select("license", _words(F.col("text")).alias("words"))
        .select(
            "license",
            F.least(F.size("words"), F.lit(SHINGLE)).alias("width"),
            _widest(F.col("words"), F.xxhash64).alias("hashes"),
            F.array_distinct(_widest(F.col("words"), lambda *w: F.concat_ws(" ", *w))).alias("shingles"),
        )
        .where("size(hashes) > 0")
        .select(
            "license", "width", "shingles", step.alias("step"), (size + step - 1).alias("window"),
            F.transform(orders, lambda o: F.struct(o.alias("order"), _least(F.col("hashes"), o).alias("least"))).alias("bands"),
        )
    )


def scan(docs: DataFrame, templates: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """doc_id, license, containment and first_word of the best match of each licence in each document.

    ``docs(doc_id, text)`` are read whole; ``templates(license, text)`` is a reference
    list of at most some thousand entries. Words are runs of letters and digits,
    lower-cased. A template of fewer than five words has to occur as a whole. Rows with
    the same doc_id, or a NULL one, report together.
    """
    known = stored(signatures(templates), "license-signatures")
    keyed = known.select("*", F.explode("bands").alias("band")).groupBy(
        F.col("band.least").bitwiseXOR(F.col("band.order")).alias("hash"), "license", "width", "shingles", "step", "window"
    ).agg(F.collect_list("band").alias("bands"))
    # BANDS values per template, and one number for each width.
    wanted = defaultdict(list)
    for width, value in keyed.select("width", "hash").distinct().collect():
        wanted[width].append(value)
    reach = dict(known.groupBy("width").agg(F.max("window")).collect()) or {SHINGLE: 1}

    texts = docs.select("doc_id", _words(F.col("text")).alias("words"))
    texts = texts.select("doc_id", "words", *[_shingles(F.col("words"), F.xxhash64, n).alias(f"hashes_{n}") for n in reach])

    def around(width: int) -> Column:
        """The places of wanted shingles of ``width`` words, with what any window over them can hold."""
        hashes, far = F.col(f"hashes_{width}"), reach[width]
        places = F.filter(_places(F.size(hashes)), lambda i: F.element_at(hashes, i).isin(wanted[width]))

        def low(place: Column) -> Column:
            return F.greatest(place - far + 1, F.lit(1))

        return F.transform(
            places,
            lambda i: F.struct(
                F.lit(width).alias("width"), i.alias("place"), F.element_at(hashes, i).alias("hash"), low(i).alias("low"),
                F.slice(hashes, low(i), F.lit(2 * far)).alias("hashes"),
                F.slice("words", low(i), F.lit(2 * far + width - 1)).alias("words"),
            ),
        )

    near = F.concat(*[around(n) for n in reach])
    # The outer form keeps Spark from testing the array in the scan, which would build it twice.
    found = texts.select("doc_id", F.explode_outer(near).alias("near")).select("doc_id", "near.*")
    # The templates are a reference list of bounded size.
    found = found.join(F.broadcast(keyed), ["width", "hash"])
    first = F.ceil((F.col("place") - F.col("window")) / F.col("step")) * F.col("step") + 1
    starts = F.sequence(F.greatest(first, F.lit(1)).cast("int"), F.col("place"), F.col("step"))
    found = found.select("*", F.explode(starts).alias("start"))
    inside = F.slice("hashes", F.col("start") - F.col("low") + 1, F.col("window"))
    found = found.where(F.exists("bands", lambda b: _least(inside, b["order"]) == b["least"]))
    passage = F.slice("words", F.col("start") - F.col("low") + 1, F.col("window") + F.col("width") - 1)
    shared = F.array_intersect("shingles", _widest(F.col("passage"), lambda *w: F.concat_ws(" ", *w)))
    return (
        found.withColumn("passage", passage)
        .select("doc_id", "license", "start", (F.size(shared) / F.size("shingles")).alias("containment"))
        .where(F.col("containment") >= containment)
        .groupBy("doc_id", "license")
        .agg(F.max(F.struct("containment", (-F.col("start")).alias("back"))).alias("best"))
        .select("doc_id", "license", "best.containment", (-F.col("best.back")).alias("first_word"))
    )
