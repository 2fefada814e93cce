"""Remove passages that occur more than once anywhere in a corpus.

A window is ``length`` consecutive words. A word goes if some window over it has a word
sequence that also starts at another place, in the same document or in any other.

Comparing every window would move the whole corpus many times over. Instead, shorter
anchors are hashed only at places that belong to a difference cover: residues modulo a
period such that for any two places some shift below the period brings both onto the
cover. Two equal windows therefore always share an anchor at the same offset. Only
windows around anchors that occur again are then extended to the full length and
compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martworks.llm.rows import located, on_files, stored

LENGTH = 35
#: Period: residues. Each set's differences give every residue exactly once.
COVERS = {1: (0,), 7: (0, 1, 3), 13: (0, 1, 3, 9), 21: (0, 1, 4, 14, 16), 31: (0, 1, 3, 8, 12, 18)}
#: Anchors are at least this long, so that chance repeats stay few.
MIN_ANCHOR = 12
BASES = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))


def cover_for(length: int) -> tuple[int, tuple[int, ...]]:
    """The longest period that leaves anchors of a useful length."""
    period = max((p for p in COVERS if length - p + 1 >= MIN_ANCHOR), default=1)
    return period, COVERS[period]


def word_hashes(text: bytes) -> np.ndarray:
    words = text.split()
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def window_hashes(words: np.ndarray, width: int, base: np.uint64) -> np.ndarray:
    """A 64-bit hash of every ``width`` consecutive words."""
    count = max(len(words) - width + 1, 0)
    out = np.zeros(count, np.uint64)
    for i in range(width if count else 0):
        out = out * base + words[i : i + count]
    out ^= out >> np.uint64(29)
    return (out * np.uint64(0xBF58476D1CE4E5B9)).view(np.int64)


def anchors(words: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places on the cover and the hashes of the anchors that start there."""
    period, residues = cover_for(length)
    if len(words) < length:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    hashes = window_hashes(words, length - period + 1, BASES[0])
    places = np.flatnonzero(np.isin(np.arange(period), residues)[np.arange(len(hashes)) % period])
    return places, hashes[places]


def windows_near(places: np.ndarray, count: int, length: int) -> np.ndarray:
    """Starts, of ``count`` windows, of those that hold an anchor at one of ``places``."""
    edge = np.zeros(count + 1, np.int64)
    np.add.at(edge, np.minimum(np.maximum(places - cover_for(length)[0] + 1, 0), count), 1)
    np.add.at(edge, np.minimum(places + 1, count), -1)
    return np.flatnonzero(np.cumsum(edge[:-1]) > 0)


def without_windows(text: bytes | None, starts: np.ndarray, length: int) -> tuple[int, int, str]:
    """Number of words, number removed, and the kept words joined by one space."""
    words = (text or b"").split()
    edge = np.zeros(len(words) + 1, np.int64)
    edge[starts] += 1
    edge[starts + length] -= 1
    kept = np.cumsum(edge[:-1]) == 0
    return len(words), int((~kept).sum()), b" ".join([w for w, k in zip(words, kept.tolist()) if k]).decode()


def _flat(columns: dict[str, list], sizes: list[int], names: dict[str, pa.DataType]) -> pa.RecordBatch:
    """One row per value: arrays are chained, other values repeated for each."""
    out = []
    for name, kind in names.items():
        values = columns[name]
        if values and isinstance(values[0], np.ndarray):
            out.append(pa.array(np.concatenate(values), kind))
        else:
            out.append(pa.array(values, kind).take(pa.array(np.repeat(np.arange(len(values)), sizes))))
    return pa.RecordBatch.from_arrays(out, list(names))


def _anchor_rows(texts: DataFrame, length: int, placed: bool) -> DataFrame:
    """anchor, and with ``placed`` also text_hash and place, for ``texts(text_hash, text)``."""
    names = {"anchor": pa.int64()} | ({"text_hash": pa.int64(), "place": pa.int32()} if placed else {})

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [anchors(word_hashes(t), length) for t in batch.column("text").to_pylist()]
            columns = {"anchor": [h for _, h in found], "place": [p for p, _ in found], "text_hash": batch.column("text_hash").to_pylist()}
            if found:
                yield _flat(columns, [len(h) for _, h in found], names)

    return texts.mapInArrow(rows, "anchor long" + ", text_hash long, place int" * placed)


def _window_rows(near: DataFrame, length: int, placed: bool) -> DataFrame:
    """first and second hash of each candidate window, and with ``placed`` also digest and start."""
    names = {"first": pa.int64(), "second": pa.int64()} | ({"digest": pa.string(), "start": pa.int32()} if placed else {})

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns: dict[str, list] = {"first": [], "second": [], "start": [], "digest": batch.column("digest").to_pylist()}
            for text, places in zip(batch.column("text").to_pylist(), batch.column("places").to_pylist()):
                words = word_hashes(text)
                starts = windows_near(np.array(places), len(words) - length + 1, length)
                columns["start"].append(starts)
                for name, base in zip(("first", "second"), BASES):
                    columns[name].append(window_hashes(words, length, base)[starts])
            if columns["start"]:
                yield _flat(columns, [len(s) for s in columns["start"]], names)

    return near.mapInArrow(rows, "first long, second long" + ", digest string, start int" * placed)


def repeated_windows(texts: DataFrame, length: int = LENGTH) -> DataFrame:
    """(digest, starts): for each distinct text of ``texts(digest, text_hash, text)``, where repeated windows start.

    ``text_hash`` only narrows the search; ``digest`` must tell texts apart. Texts
    without a repeated window don't appear.
    """
    again = F.count(F.lit(1)) > 1
    common = stored(_anchor_rows(texts, length, False).groupBy("anchor").agg(again.alias("again")).where("again").select("anchor"), "anchors")
    places = stored(
        _anchor_rows(texts, length, True).join(common, "anchor").groupBy("text_hash").agg(F.collect_set("place").alias("places")),
        "anchor-places",
    )
    near = stored(texts.join(places, "text_hash"), "anchored-texts").select("digest", "text", "places")
    twice = stored(_window_rows(near, length, False).groupBy("first", "second").agg(again.alias("again")).where("again").drop("again"), "windows")
    found = _window_rows(near, length, True).join(twice, ["first", "second"])
    return stored(found.groupBy("digest").agg(F.collect_set("start").alias("starts")), "window-starts")


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``row`` (the input columns), n_words, n_removed and kept_text for every row of ``docs``.

    Windows are judged on the input, so all copies of a passage go. Words are runs of
    anything but spaces and the control characters tab to carriage return; a NULL text
    has none. Texts shorter than ``length`` words stay whole.
    """
    docs = on_files(docs)
    body = F.coalesce("row.text", F.lit("")).cast("binary")
    rows = located(docs).select("row", body.alias("text"), F.xxhash64(body).alias("text_hash"), F.md5(body).alias("digest"))
    starts = repeated_windows(rows.drop("row"), length)

    @F.pandas_udf("n_words long, n_removed long, kept_text string")
    def cleaned(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, starts in batches:
            done = [without_windows(t, np.array([] if s is None else s, int), length) for t, s in zip(texts, starts)]
            yield pd.DataFrame(done, columns=["n_words", "n_removed", "kept_text"])

    return rows.join(starts, "digest", "left").select("row", cleaned("text", "starts").alias("cleaned")).select("row", "cleaned.*")
