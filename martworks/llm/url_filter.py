"""Judge URLs by a list of host and path prefixes.

The canonical form of a URL is its host and path. Each URL has a few prefixes that a
listed entry could equal. A blocked Bloom filter of the entries (every key sets one bit
in each of eight words of one block) lets possible hits through; an exact hash join with
the list then removes the false positives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martworks.llm.rows import ascii_lower

#: Blocks of the filter, at most. With 72 bytes a block it never exceeds 2.4 MB, so it
#: can be broadcast however long the list is; a very long list only lets more through.
BLOCKS = 1 << 15
WORDS = 8
ALLOW, BLOCK = "allow", "block"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host: after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased.
    Path: from there up to ``?``, ``#`` or the end. A NULL or a URL without ``://`` has neither."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, url.substr(start + 3, F.length(url))).otherwise("")
    return (
        ascii_lower(F.regexp_extract(rest, r"^([^/?#]*)", 1)),
        F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1),
    )


def _labels(host: Column) -> Column:
    return F.length(host) - F.length(F.replace(host, F.lit("."))) + 1


def _block(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(BLOCKS))


def _bit(key: str, word: int) -> Column:
    """The bit that a key sets in one word of its block."""
    place = F.shiftrightunsigned(F.xxhash64(F.lit(1), key), 6 * word).bitwiseAND(F.lit(63)).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("long"), place)


def bloom_filter(keys: DataFrame) -> DataFrame:
    """The non-empty blocks of the filter of ``keys(key)``: block, w0 to w7."""
    return keys.groupBy(_block("key").alias("block")).agg(*[F.bit_or(_bit("key", i)).alias(f"w{i}") for i in range(WORDS)])


def possible_hits(candidates: DataFrame, blocks: DataFrame) -> DataFrame:
    """The rows of ``candidates(key, ...)`` that the filter lets through."""
    inside = F.lit(True)
    for i in range(WORDS):
        inside = inside & (F.col(f"w{i}").bitwiseAND(_bit("key", i)) != 0)
    found = candidates.withColumn("block", _block("key")).join(F.broadcast(blocks), "block").where(inside)
    return found.select(*candidates.columns)


def judge(pages: DataFrame, rules: DataFrame, otherwise: str = ALLOW) -> DataFrame:
    """page_id, host, path, rule and verdict for every row of ``pages(page_id, url)``.

    ``rules(rule, verdict)`` lists entries such as ``example.org/en/``: a host and the
    start of a path. A rule fits its host and all subdomains if the path starts with the
    rule's. The longest rule wins; of equally long ones the longer host, then the
    greater verdict (block before allow). Where no rule fits, ``rule`` is NULL and the verdict is ``otherwise``.
    NULL urls and repeated rows are judged like any other row.
    """
    host, path = host_and_path(F.col("url"))
    pages = pages.select("page_id", host.alias("host"), path.alias("path"))
    cut = F.instr("rule", "/")
    rules = rules.where("rule is not null and verdict is not null").select(
        "rule", "verdict", F.substring_index("rule", "/", 1).alias("rule_host"), F.col("rule").substr(cut, F.length("rule")).alias("rule_path")
    )
    rules = rules.select("rule", "verdict", _labels(F.col("rule_host")).alias("labels"), F.length("rule_path").alias("path_chars"))
    # A host has at most 127 labels and listed paths are short, so there are few shapes.
    shapes = rules.select("labels", "path_chars").distinct().collect()
    listed = rules.withColumnRenamed("rule", "key")

    urls = pages.where("host <> ''").select("host", "path").distinct()
    possible = F.array(*[F.struct(F.lit(s.labels).alias("labels"), F.lit(s.path_chars).alias("path_chars")) for s in shapes])
    fits = F.filter(possible, lambda s: (_labels(F.col("host")) >= s.labels) & (F.length("path") >= s.path_chars)) if shapes else F.array()
    keys = F.transform(
        fits,
        lambda s: F.concat(F.call_function("substring_index", F.col("host"), F.lit("."), -s.labels), F.col("path").substr(F.lit(1), s.path_chars)),
    ) if shapes else F.array().cast("array<string>")
    candidates = urls.select("host", "path", F.explode(keys).alias("key"))
    best = F.max(F.struct(F.length("key").alias("size"), "labels", "verdict", F.col("key").alias("rule"))).alias("best")
    hits = possible_hits(candidates, bloom_filter(listed.select("key"))).join(listed, "key").groupBy("host", "path").agg(best)
    return pages.join(hits, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict")
    )
