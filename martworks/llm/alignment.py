"""Alignment of the tokens that two tokenizers cut the same text into.

Tokens of different tokenizers overlap where they cover the same bytes. Every token points
to its farthest-right overlapping token of the other side. Doubling these pointers (each
takes over its target's pointer) leads all tokens of a connected group to the group's last
token in logarithmically many steps, which then names the group. The smallest passages
that both tokenizers cut alike are these groups. All texts of a batch are aligned at once.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martworks.llm.rows import stored

#: How byte-level BPE models cut a text before merging.
WORDS = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Bytes of text aligned together, to bound memory.
CHUNK = 1_000_000
ALIGNED = "n_a int, n_b int, n_groups int, groups string, links array<struct<a: int, b: int, n: int>>"


class Tokens(NamedTuple):
    """Token ids of many texts, one after another, and the number of ids of each text."""

    ids: np.ndarray
    sizes: np.ndarray


class ByteLevelBpe:
    """A byte-level BPE tokenizer read from its JSON file; special tokens count as plain text."""

    def __init__(self, data: bytes):
        import tiktoken

        model = json.loads(data)["model"]
        plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
        others = [b for b in range(256) if b not in plain]
        byte = {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(others)}
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        ranks = {bytes(map(byte.__getitem__, t)): i for t, i in model["vocab"].items() if len(t) == 1 or i < 256 + len(merges)}
        if any(model["vocab"][a + b] != 256 + n for n, (a, b) in enumerate(merges)):
            raise ValueError("the ids of this tokenizer don't follow the order of its merges")
        self.model = tiktoken.Encoding("byte level", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self.spelled = pa.array(sorted(ranks, key=ranks.get), pa.large_binary())

    def encode(self, texts: list[str]) -> Tokens:
        """Ids of the texts, each with a space before it unless it is empty."""
        return _flat([self.model.encode_ordinary(" " + t) if t else [] for t in texts])


class SentencePieceBpe:
    """A SentencePiece tokenizer with byte fallback, which puts a space before a text itself."""

    def __init__(self, data: bytes):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_proto=data)
        pieces = [(self.model.id_to_piece(i), self.model.is_byte(i)) for i in range(self.model.get_piece_size())]
        self.spelled = pa.array([bytes([int(p[3:5], 16)]) if raw else p.replace("▁", " ").encode() for p, raw in pieces], pa.large_binary())

    def encode(self, texts: list[str]) -> Tokens:
        return _flat(self.model.encode(texts, num_threads=1))


def _flat(ids: list[list[int]]) -> Tokens:
    sizes = np.fromiter(map(len, ids), np.int64, len(ids))
    return Tokens(np.concatenate([np.empty(0, np.int64), *map(np.asarray, filter(None, ids))]).astype(np.int64), sizes)


@cache
def _decimals(size: int) -> pa.Array:
    """Every id below ``size`` followed by each of the separators of a group's text."""
    return pa.array([f"{i}{after}" for i in range(size) for after in (",", "|", ";", "")], pa.large_string())


def _joined(parts: pa.Array, sizes: np.ndarray) -> pa.Array:
    """Concatenate runs of ``parts``, which lie one after another in its data."""
    _, ends, data = parts.buffers()
    at = np.frombuffer(ends, np.int64)[np.r_[0, np.cumsum(sizes)]] if len(parts) else np.zeros(len(sizes) + 1, np.int64)
    return pa.Array.from_buffers(parts.type, len(sizes), [None, pa.py_buffer(at.copy()), data])


def _only(tokens: Tokens, texts: np.ndarray) -> Tokens:
    return Tokens(tokens.ids[np.repeat(texts, tokens.sizes)], tokens.sizes * texts)


def last_tokens(ends_a: np.ndarray, ends_b: np.ndarray) -> np.ndarray:
    """The last token of each token's group, for all A tokens and then all B tokens.

    A number counts A tokens first. Where two tokens end a group together, B's is the last.
    """
    size, own = len(ends_a), np.arange(len(ends_b))
    over_b = np.searchsorted(ends_a, ends_b)
    after = np.r_[size + np.searchsorted(ends_b, ends_a), np.where(ends_a[over_b] > ends_b, over_b, size + own)]
    while (further := after[after]).tobytes() != after.tobytes():
        after = further
    return after


def align_texts(texts: list[str], a: ByteLevelBpe | SentencePieceBpe, b: ByteLevelBpe | SentencePieceBpe) -> pa.StructArray:
    """One struct of the fields in ``ALIGNED`` for each text."""
    one, two = a.encode(texts), b.encode(texts)
    whole = pa.array([" " + t if t else "" for t in texts], pa.large_string()).cast(pa.large_binary())
    same = [pc.equal(_joined(v.spelled.take(pa.array(t.ids)), t.sizes), whole) for v, t in ((a, one), (b, two))]
    same = pc.and_(*same).to_numpy(zero_copy_only=False)
    one, two = _only(one, same), _only(two, same)
    # Both sides cover the same bytes, so ends that are counted over all texts line up.
    lengths_a, lengths_b = (pc.binary_length(v.spelled).to_numpy()[t.ids] for v, t in ((a, one), (b, two)))
    ends_a, ends_b = np.cumsum(lengths_a), np.cumsum(lengths_b)
    last = last_tokens(ends_a, ends_b)
    closing = np.zeros(len(last) + 1, np.int64)
    closing[last] = 1
    number = np.cumsum(closing)[last] - 1
    group_a, group_b = number[: len(ends_a)], number[len(ends_a) :]
    groups = int(closing.sum())

    # A's tokens of each group, then B's, each followed by its separator.
    in_a, in_b = np.bincount(group_a, minlength=groups), np.bincount(group_b, minlength=groups)
    written = np.empty(len(last), np.int64)
    written[np.arange(len(group_a)) + (np.cumsum(in_b) - in_b)[group_a]] = one.ids * 4 + (np.diff(group_a, append=-1) != 0)
    after_b = 2 * (np.diff(group_b, append=-1) != 0)
    after_b[np.cumsum(two.sizes)[two.sizes > 0] - 1] = 3
    written[np.arange(len(group_b)) + np.cumsum(in_a)[group_b]] = two.ids * 4 + after_b
    spelled = _joined(_decimals(max(len(a.spelled), len(b.spelled))).take(pa.array(written)), one.sizes + two.sizes)

    text_a, text_b = (np.repeat(np.arange(len(texts)), t.sizes) for t in (one, two))
    first, final = np.searchsorted(ends_b, ends_a - lengths_a, "right"), np.searchsorted(ends_b, ends_a)
    count = final - first + 1
    upto = np.cumsum(count)
    linked = np.repeat(first - upto + count, count) + np.arange(upto[-1] if len(upto) else 0)
    size_a, size_b = len(a.spelled), len(b.spelled)
    key, times = np.unique((np.repeat(text_a * size_a + one.ids, count)) * size_b + two.ids[linked], return_counts=True)
    owner, id_a, id_b = key // size_b // size_a, key // size_b % size_a, key % size_b
    links = pa.StructArray.from_arrays([pa.array(x.astype(np.int32)) for x in (id_a, id_b, times)], ["a", "b", "n"])
    starts = np.r_[0, np.cumsum(np.bincount(owner, minlength=len(texts)))].astype(np.int32)
    n_groups = np.bincount(text_b[last[last == np.arange(len(last))] - len(ends_a)], minlength=len(texts))
    numbers = [pa.array(x.astype(np.int32)) for x in (one.sizes, two.sizes, n_groups)]
    return pa.StructArray.from_arrays(
        [*numbers, spelled.cast(pa.string()), pa.ListArray.from_arrays(pa.array(starts), links)],
        ["n_a", "n_b", "n_groups", "groups", "links"],
    )


def read_tokenizers(folder: str | None = None) -> tuple[bytes, bytes]:
    """The files of a byte-level BPE and a SentencePiece model; by default from TOKENIZER_DIR."""
    folder, found = folder or os.environ["TOKENIZER_DIR"], []
    for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"):
        with open(os.path.join(folder, name), "rb") as file:
            found.append(file.read())
    return tuple(found)


def align(text: Column, byte_level: bytes, pieces: bytes) -> Column:
    """A struct that aligns each text's tokens by a byte-level BPE (A) and a SentencePiece model (B).

    ``groups`` spells the ids of all groups in order, as in ``a1,a2|b1;a3|b2,b3``.
    ``links`` holds the id pairs of overlapping tokens and how often each occurs. NULL and
    empty texts have no tokens, nor do texts that either model changes (such as those with
    a "▁", which SentencePiece takes for a space).
    """

    @F.arrow_udf(ALIGNED)
    def aligned(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        a, b = ByteLevelBpe(byte_level), SentencePieceBpe(pieces)
        for batch in batches:
            ends = np.cumsum(pc.binary_length(batch).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
            cuts = [0, *(np.flatnonzero(np.diff(ends // CHUNK)) + 1).tolist(), len(batch)]
            for start, end in zip(cuts, cuts[1:]):
                yield align_texts(batch.slice(start, end - start).fill_null("").to_pylist(), a, b)

    return aligned(text)


def score_links(aligned: DataFrame) -> DataFrame:
    """How common the links of each text are in the corpus, for a stored table with ``row`` and ``links``.

    Columns: row, n_links, n_best (links whose id pair is the most common one of its B id)
    and count_sum (over the links, how often the corpus holds each). Rows without links are
    left out. The table of id pairs is stored, so it is broadcast only while its files are
    small enough for that.
    """
    links = aligned.select("row", F.explode("links").alias("l")).select("row", "l.*")
    pairs = links.groupBy("a", "b").agg(F.sum("n").alias("count"))
    best = F.col("count") == F.max("count").over(Window.partitionBy("b"))
    pairs = stored(pairs.withColumn("best", best), "token-pairs")
    return links.join(pairs, ["a", "b"]).groupBy("row").agg(
        F.sum("n").alias("n_links"),
        F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"),
        F.sum(F.col("n") * F.col("count")).alias("count_sum"),
    )
