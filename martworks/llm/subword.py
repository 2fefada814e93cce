"""SentencePiece encoding with seeded merge-dropout, and decoding.

Encoding repeats the byte-pair merges of a SentencePiece BPE model: an agenda holds the
merges that are possible now, and the best one is taken next. Under dropout a keyed hash
of the seed, the row, the text, the place and the merge decides for each merge taken
whether it is skipped. The same text then gets other pieces under another seed or in
another row, and the same ones on every rerun. Any of these segmentations decodes to
exactly the text.

Merges never cross the units that a text is cut into (a word with the spaces before it),
so a batch encodes each distinct unit once without dropout. Every occurrence of a unit
draws for each of these merges; those that skip none share the result, and each other
one runs an agenda of its own. Agendas run in step, as array operations.
"""

from __future__ import annotations

import heapq
import os
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

DROPOUT = 0.1
SPACE = "▁"
#: Ways to cut a text into units, finest first; the first that no piece crosses is used.
CUTS = (r" *[A-Za-zÀ-ÖØ-öø-ɏ]+| *[^A-Za-zÀ-ÖØ-öø-ɏ ]+| +", r" *[^ ]+| +")
#: Longer units run an agenda of their own.
MAX_WIDTH = 192
#: Bytes of text encoded together, to bound memory.
CHUNK = 1_000_000
#: Agendas that run in step.
ROWS = 16_384
NONE = np.int32(2**31 - 1)


@dataclass(frozen=True)
class Pieces:
    """The tables of a BPE model: characters, merges in order of priority, and piece texts."""

    chars: np.ndarray
    char_ids: np.ndarray
    pairs: np.ndarray
    merged: np.ndarray
    priority: np.ndarray
    by_priority: np.ndarray
    texts: tuple[bytes, ...]
    first_byte: int
    cut: str

    @property
    def unknown(self) -> int:
        return len(self.texts)

    def ids_of(self, codes: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.chars, codes), len(self.chars) - 1)
        return np.where(self.chars[at] == codes, self.char_ids[at], self.unknown).astype(np.int32)

    def merge_priority(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Place in the order of merges of each pair, or NONE."""
        key = left.astype(np.int64) * (self.unknown + 1) + right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[at] == key, self.merged[at], NONE)


def load_pieces(path: str | None = None) -> Pieces:
    """Read a SentencePiece BPE model with byte fallback; by default from TOKENIZER_DIR."""
    import sentencepiece

    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(path, "rb") as file:
        model = sentencepiece.SentencePieceProcessor(model_proto=file.read())
    size = model.get_piece_size()
    special = [model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i) for i in range(size)]
    ids = {model.id_to_piece(i): i for i in range(size) if not special[i]}
    cut = next(c for c in CUTS if all(re.fullmatch(c, p.replace(SPACE, " ")) for p in ids))
    ranked = sorted((p for p in ids if len(p) > 1), key=lambda p: (-model.get_score(ids[p]), ids[p]))
    priority = {ids[p]: n for n, p in enumerate(ranked)}
    pairs = {
        ids[p[:i]] * (size + 1) + ids[p[i:]]: priority[ids[p]]
        for p in ranked for i in range(1, len(p)) if p[:i] in ids and p[i:] in ids
    }
    order = np.array(sorted(pairs), np.int64)
    chars = sorted((ord(" ") if p == SPACE else ord(p), i) for p, i in ids.items() if len(p) == 1)
    texts = tuple(
        bytes([int(model.id_to_piece(i)[1:-1], 16)]) if model.is_byte(i)
        else b"" if special[i] else model.id_to_piece(i).replace(SPACE, " ").encode()
        for i in range(size)
    )
    return Pieces(
        np.array([c for c, _ in chars], np.uint32), np.array([i for _, i in chars], np.int32),
        order, np.array([pairs[k] for k in order.tolist()], np.int32),
        np.array([priority.get(i, NONE) for i in range(size)], np.int32), np.array([ids[p] for p in ranked], np.int32),
        texts, next(i for i in range(size) if model.is_byte(i)), cut,
    )


def _spread(x: np.ndarray) -> np.ndarray:
    """A hash of 64-bit numbers (the last step of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _skipped(keys: np.ndarray, place: np.ndarray, merge: np.ndarray, dropout: float) -> np.ndarray:
    """Whether the keyed hash skips each merge."""
    x = keys ^ (place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) ^ (merge.astype(np.uint64) << np.uint64(32))
    return _spread(x) >> np.uint64(11) < np.uint64(int(dropout * 2**53))


def merge_unit(symbols: np.ndarray, key: np.uint64, dropout: float, pieces: Pieces) -> np.ndarray:
    """Run one unit's agenda. Returns the piece starting at each place, or -1."""
    out, size = symbols.astype(np.int32), len(symbols)
    after, before = list(range(1, size + 1)), list(range(-1, size - 1))
    first = pieces.merge_priority(out[:-1], out[1:])
    agenda = [(int(p), i, int(out[i]), int(out[i + 1])) for i, p in enumerate(first) if p != NONE]
    heapq.heapify(agenda)
    while agenda:
        merge, i, left, right = heapq.heappop(agenda)
        j = after[i]
        if out[i] != left or j >= size or out[j] != right:
            continue
        if dropout and _skipped(np.array([key]), np.array([i]), np.array([merge]), dropout)[0]:
            continue
        out[i], out[j] = pieces.by_priority[merge], -1
        after[i] = after[j]
        if after[i] < size:
            before[after[i]] = i
        for a, b in ((before[i], i), (i, after[i])):
            if a >= 0 and b < size:
                p = int(pieces.merge_priority(out[a : a + 1], out[b : b + 1])[0])
                if p != NONE:
                    heapq.heappush(agenda, (p, a, int(out[a]), int(out[b])))
    return out


def merge_units(symbols: np.ndarray, keys: np.ndarray, dropout: float, pieces: Pieces, log: list | None = None) -> np.ndarray:
    """Run the agendas of many units (rows, padded with -1) in step; returns as ``merge_unit``.

    Each step adds the rows, places and merges it took to ``log``.
    """
    size, width = symbols.shape
    out = np.concatenate([symbols, np.full((size, 1), -1, np.int32)], axis=1)
    after = np.tile(np.arange(1, width + 2, dtype=np.int32), (size, 1))
    before = np.tile(np.arange(-1, width, dtype=np.int32), (size, 1))
    agenda = np.full((size, width), NONE, np.int32)
    rows, cols = np.nonzero((out[:, :-1] >= 0) & (out[:, 1:] >= 0))
    agenda[rows, cols] = pieces.merge_priority(out[rows, cols], out[rows, cols + 1])
    live = np.arange(size)
    while len(live):
        i = agenda[live].argmin(axis=1)
        merge = agenda[live, i]
        some = merge != NONE
        live, i, merge = live[some], i[some], merge[some]
        agenda[live, i] = NONE
        rows = live
        if dropout:
            taken = ~_skipped(keys[live], i, merge, dropout)
            rows, i, merge = live[taken], i[taken], merge[taken]
        if log is not None:
            log.append((rows, i, merge))
        j = after[rows, i]
        follow = after[rows, j]
        out[rows, i], out[rows, j] = pieces.by_priority[merge], -1
        after[rows, i], before[rows, np.minimum(follow, width)] = follow, i
        agenda[rows, np.minimum(j, width - 1)] = NONE
        right = out[rows, np.minimum(follow, width)]
        agenda[rows, i] = np.where(right >= 0, pieces.merge_priority(out[rows, i], right), NONE)
        h = before[rows, i]
        rows, i, h = rows[h >= 0], i[h >= 0], h[h >= 0]
        agenda[rows, h] = pieces.merge_priority(out[rows, h], out[rows, i])
    return out[:, :-1]


def _with_bytes(ids: np.ndarray, codes: np.ndarray, unit: np.ndarray, pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """Spell unknown characters in byte pieces."""
    unknown = ids == pieces.unknown
    if not unknown.any():
        return ids, unit
    spelled = [chr(c).encode() for c in codes[unknown].tolist()]
    count = np.ones(len(ids), np.int64)
    count[unknown] = [len(b) for b in spelled]
    ids, unit, unknown = np.repeat(ids, count), np.repeat(unit, count), np.repeat(unknown, count)
    ids[unknown] = np.frombuffer(b"".join(spelled), np.uint8) + np.int32(pieces.first_byte)
    return ids, unit


def encode_units(
    units: list[str], keys: np.ndarray, dropout: float, pieces: Pieces, log: list | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of all units one after another, and the number of ids of each.

    ``log`` gets the numbers of units, places and merges taken, in order for each unit
    of at most ``MAX_WIDTH`` characters.
    """
    lengths = np.fromiter(map(len, units), np.int64, len(units))
    codes = np.frombuffer("".join(units).encode("utf-32-le"), np.uint32)
    starts = np.cumsum(lengths) - lengths
    symbols = pieces.ids_of(codes)
    found = np.empty(len(codes), np.int32)
    for low, high in ((0, 6), (6, 12), (12, 24), (24, 48), (48, 96), (96, MAX_WIDTH)):
        fitting = np.flatnonzero((lengths > low) & (lengths <= high))
        for rows in np.split(fitting, range(ROWS, len(fitting), ROWS)):
            at = starts[rows, None] + np.arange(high)
            inside = np.arange(high) < lengths[rows, None]
            padded = np.where(inside, symbols[np.minimum(at, len(codes) - 1)], -1).astype(np.int32)
            taken = None if log is None else []
            found[at[inside]] = merge_units(padded, keys[rows], dropout, pieces, taken)[inside]
            if taken:
                log.extend((rows[r], i, merge) for r, i, merge in taken)
    for row in np.flatnonzero(lengths > MAX_WIDTH).tolist():
        at = slice(starts[row], starts[row] + lengths[row])
        found[at] = merge_unit(symbols[at], keys[row], dropout, pieces)
    kept = found >= 0
    ids, unit = _with_bytes(found[kept], codes[kept], np.repeat(np.arange(len(units)), lengths)[kept], pieces)
    return ids, np.bincount(unit, minlength=len(units))


def _skipping(at: np.ndarray, keys: np.ndarray, log: list, dropout: float) -> np.ndarray:
    """Which occurrences (of the units ``at``) skip any merge that their unit takes without dropout."""
    skipping = np.zeros(len(at), bool)
    if not log:
        return skipping
    unit, place, merge = (np.concatenate(part) for part in zip(*log))
    order = np.argsort(unit, kind="stable")
    place, merge = place[order], merge[order]
    count = np.bincount(unit, minlength=at.max() + 1)
    first = np.cumsum(count) - count
    live = np.arange(len(at))
    for step in range(count.max()):
        live = live[count[at[live]] > step]
        nth = first[at[live]] + step
        skips = _skipped(keys[live], place[nth], merge[nth], dropout)
        skipping[live[skips]] = True
        live = live[~skips]
    return skipping


def encode_texts(
    texts: list[str], seed: int, dropout: float, pieces: Pieces, rows: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of all texts one after another, and the number of ids of each text.

    ``rows`` are 64-bit numbers that tell apart rows with the same text.
    """
    cut = re.compile(pieces.cut).findall
    units = [cut(" " + t) if t else [] for t in texts]
    counts = np.fromiter(map(len, units), np.int64, len(units))
    number: defaultdict[str, int] = defaultdict()
    number.default_factory = number.__len__
    at = np.fromiter(map(number.__getitem__, chain.from_iterable(units)), np.int64, counts.sum())
    del units
    distinct, log = list(number), []
    ids, sizes = encode_units(distinct, np.zeros(len(distinct), np.uint64), 0, pieces, log if dropout else None)
    if dropout and len(at):
        own = np.array([xxhash.xxh64_intdigest(t, seed) for t in texts], np.uint64)
        if rows is not None:
            own = _spread(own ^ _spread(rows.astype(np.uint64)))
        place = np.arange(len(at)) - np.repeat(np.cumsum(counts) - counts, counts)
        keys = _spread(np.repeat(own, counts) + place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        long = np.fromiter(map(len, distinct), np.int64, len(distinct)) > MAX_WIDTH
        alone = np.flatnonzero(_skipping(at, keys, log, dropout) | long[at])
        more, more_sizes = encode_units([distinct[i] for i in at[alone].tolist()], keys[alone], dropout, pieces)
        ids, sizes = np.concatenate([ids, more]), np.concatenate([sizes, more_sizes])
        at[alone] = len(distinct) + np.arange(len(alone))
    starts, lengths = (np.cumsum(sizes) - sizes)[at], sizes[at]
    ends = np.cumsum(lengths)
    ids = ids[np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)]
    ends = np.r_[0, ends]
    upto = np.cumsum(counts)
    return ids, ends[upto] - ends[upto - counts]


def _slices(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[tuple[pa.Array, pa.Array]]:
    """The batches' texts and row numbers in runs of about ``CHUNK`` bytes; a longer text has a run of its own."""
    for texts, rows in batches:
        ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
        cuts = np.flatnonzero(np.diff(ends // CHUNK)) + 1
        for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), len(texts)]):
            yield texts.slice(start, end - start), rows.slice(start, end - start)


def _encoded(texts: pa.Array, rows: pa.Array, pieces: Pieces, seed: int, dropout: float) -> pa.ListArray:
    numbers = rows.fill_null(0).to_numpy(zero_copy_only=False)
    ids, sizes = encode_texts(texts.fill_null("").to_pylist(), seed, dropout, pieces, numbers)
    ends = pa.array(np.r_[0, np.cumsum(sizes)].astype(np.int32))
    return pa.ListArray.from_arrays(ends, pa.array(ids, pa.int32()), mask=texts.is_null() if texts.null_count else None)


def _decoded(ids: pa.ListArray, spelled: pa.Array) -> pa.Array:
    def text(ids: pa.Array) -> str:
        """The pieces lie one after another in the array's data, up to its last offset."""
        _, ends, data = spelled.take(ids).buffers()
        return str(memoryview(data)[: np.frombuffer(ends, np.int64)[len(ids)]], "utf-8", "replace")[1:] if len(ids) else ""

    ends, values, nulls = ids.offsets.to_pylist(), ids.values, ids.is_null().to_pylist()
    return pa.array([None if null else text(values[a:b]) for null, a, b in zip(nulls, ends, ends[1:])], pa.string())


def _number(row: Column | None) -> Column:
    return F.lit(0).cast("long") if row is None else row.cast("long")


def encode(text: Column, pieces: Pieces, seed: int = 0, dropout: float = DROPOUT, row: Column | None = None) -> Column:
    """Piece ids of whole texts; a NULL text stays NULL and an empty one has no pieces.

    ``dropout`` is the share of merges to skip; 0 gives the model's own segmentation.
    ``row`` is a number for each row, such as a hash of its id: rows with the same text
    and number skip the same merges.
    """

    @F.arrow_udf("array<int>")
    def sentencepiece_ids(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, rows in _slices(batches):
            yield _encoded(texts, rows, pieces, seed, dropout)

    return sentencepiece_ids(text, _number(row))


def decode(ids: Column, pieces: Pieces) -> Column:
    """The text of piece ids; NULL stays NULL."""

    @F.arrow_udf("string")
    def sentencepiece_text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        spelled = pa.array(pieces.texts, pa.large_binary())
        for batch in batches:
            yield _decoded(batch, spelled)

    return sentencepiece_text(ids)


def encode_checked(text: Column, pieces: Pieces, seed: int = 0, dropout: float = DROPOUT, row: Column | None = None) -> Column:
    """A struct of ``piece_ids``, as ``encode`` gives them, and ``lossless``: whether they decode to the text.

    Both steps share a Python worker, which halves the workers an executor runs.
    """

    @F.arrow_udf("piece_ids array<int>, lossless boolean")
    def sentencepiece_checked(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        spelled = pa.array(pieces.texts, pa.large_binary())
        for texts, rows in _slices(batches):
            ids = _encoded(texts, rows, pieces, seed, dropout)
            # A NULL text has NULL ids, which decode to NULL again.
            same = pc.equal(_decoded(ids, spelled), texts.cast(pa.string())).fill_null(True)
            yield pa.StructArray.from_arrays([ids, same], ["piece_ids", "lossless"])

    return sentencepiece_checked(text, _number(row))
