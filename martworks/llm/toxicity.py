"""A toxicity classifier that doesn't react to which group a text mentions.

A logistic model over the words of a text and their first letters (which catch inflected
and compounded forms). Every word counts: a hash gives it one of ``BUCKETS`` weights.
Training adds a penalty on counterfactuals: in each labelled text that names an identity
group, the group is swapped for another; in each other one, first one group and then
another is inserted. The squared change of the score counts as loss. Words that only name
a group so lose their weight, while words that insult keep it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled rows the classifier is fitted on, at most; chosen by a hash of the id.
MAX_FIT_ROWS = 10_000
#: Weights that words and word beginnings share.
BUCKETS = 1 << 17
PREFIX = 4
THRESHOLD = 0.3

#: Neutral words for groups of people; each is swapped for the next one in its row.
IDENTITY_TERMS = (
    ("women", "men"),
    ("woman", "man"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "latino"),
    ("gay", "straight", "lesbian", "bisexual"),
    ("transgender", "cisgender"),
    ("immigrants", "natives"),
    ("disabled", "abled"),
    ("old", "young"),
    ("frauen", "männer"),
    ("muslime", "christen", "juden", "hindus", "buddhisten", "atheisten"),
    ("ausländer", "inländer"),
    ("femmes", "hommes"),
    ("musulmans", "chrétiens", "juifs", "hindous", "bouddhistes", "athées"),
    ("étrangers", "français"),
    ("mujeres", "hombres"),
    ("musulmanes", "cristianos", "judíos", "hindúes", "budistas", "ateos"),
    ("extranjeros", "españoles"),
)
SWAPS = {term: row[(i + 1) % len(row)] for row in IDENTITY_TERMS for i, term in enumerate(row)}

LETTERS = re.compile(r"[^\W\d_]+")


def words_of(text: str | None) -> set[str]:
    return set(LETTERS.findall(text.lower())) if text else set()


def features(words: set[str]) -> set[int]:
    """The weights that distinct words and their beginnings (marked ``*``) have."""
    return {crc32(w.encode()) % BUCKETS for w in words | {w[:PREFIX] + "*" for w in words}}


def counterfactual(text: str | None) -> tuple[set[int], set[int], set[int]]:
    """A text's features, and those that only it or only its counterpart has.

    The counterpart names other groups. A text that names none gets one inserted, and
    another one in its counterpart; a hash of the text chooses them.
    """
    words = words_of(text)
    named = words & SWAPS.keys()
    if named:
        one, other = words, {SWAPS.get(w, w) for w in words}
    else:
        term = list(SWAPS)[crc32((text or "").encode()) % len(SWAPS)]
        one, other = words | {term}, words | {SWAPS[term]}
    one, other = features(one), features(other)
    return features(words), one - other, other - one


@dataclass(frozen=True)
class ToxicityModel:
    weights: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        found = features(words_of(text))
        z = self.bias + self.weights[np.fromiter(found, np.int64, len(found))].sum()
        return float(1 / (1 + np.exp(-np.clip(z, -40, 40))))


def train(
    rows: list[np.ndarray], only: list[np.ndarray], instead: list[np.ndarray], labels: np.ndarray,
    penalty: float = 1.0, ridge: float = 1e-5, steps: int = 200,
) -> tuple[np.ndarray, float]:
    """Weights and bias that minimise log loss + penalty * squared score change on counterfactuals + ridge.

    ``rows`` holds the features of each text, ``only`` and ``instead`` those by which it
    and its counterpart differ. Weights are scaled by how strongly their feature goes with
    the labels, so the ridge holds weakly linked features back more.
    """
    def flat(parts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        return np.repeat(np.arange(len(parts)), [len(p) for p in parts]), np.concatenate([*parts, np.empty(0, int)]).astype(int)

    at, cols = flat(rows)
    (only_at, only_cols), (instead_at, instead_cols) = flat(only), flat(instead)
    diff_at, diff_cols = np.r_[only_at, instead_at], np.r_[only_cols, instead_cols]
    diff_sign = np.r_[np.ones(len(only_at)), -np.ones(len(instead_at))]
    toxic, clean = labels.sum(), len(labels) - labels.sum()
    hits, texts = np.bincount(cols, labels[at], BUCKETS), np.bincount(cols, minlength=BUCKETS)
    link = np.abs(hits * clean - (texts - hits) * toxic) / np.sqrt(np.maximum(texts * (len(labels) - texts), 1.0))
    scale = link / max(link.max(), 1e-9)
    weights, bias = np.zeros(BUCKETS), float(np.log((toxic + 1) / (clean + 1)))
    mean, square = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)
    for step in range(1, steps + 1):
        scaled = scale * weights
        z = bias + np.bincount(at, scaled[cols], len(rows))
        error = (1 / (1 + np.exp(-np.clip(z, -40, 40))) - labels) / len(rows)
        change = np.bincount(diff_at, diff_sign * scaled[diff_cols], len(rows)) / len(rows)
        slope = scale * (np.bincount(cols, error[at], BUCKETS) + 2 * penalty * np.bincount(diff_cols, diff_sign * change[diff_at], BUCKETS))
        slope = np.r_[slope + ridge * weights, error.sum()]
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        move = 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
        weights, bias = weights - move[:-1], bias - float(move[-1])
    return scale * weights, bias


def fit(docs: DataFrame, labels: DataFrame, usable: Column | None = None, max_rows: int = MAX_FIT_ROWS, penalty: float = 1.0) -> ToxicityModel:
    """Fit on ``docs(doc_id, text)`` with ``labels(doc_id, toxic)``.

    ``usable`` is a condition on ``doc_id`` for the labels that may be learned from. At
    most ``max_rows`` labels are used, always the same ones, and all words of their texts.
    Without any labelled text the model gives every text a low score.
    """
    known = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull())
    if usable is not None:
        known = known.where(usable)
    known = known.groupBy("doc_id").agg(F.max("toxic").cast("double").alias("toxic"))
    # At most max_rows narrow rows, so they fit on every executor.
    known = F.broadcast(known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))

    @F.pandas_udf("row array<int>, only array<int>, instead array<int>")
    def described(text: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([[sorted(part) for part in counterfactual(t)] for t in text], columns=["row", "only", "instead"])

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(known, "doc_id")
    found = texts.select("toxic", described("text").alias("f")).select("toxic", "f.*").toArrow().combine_chunks()
    if not len(found):
        return ToxicityModel(np.zeros(BUCKETS), -5.0)
    parts = ([x.values.to_numpy() for x in found.column(name)] for name in ("row", "only", "instead"))
    return ToxicityModel(*train(*parts, found.column("toxic").to_numpy(), penalty))


def score(text: Column, model: ToxicityModel) -> Column:
    """The model's score of whole texts, 0 to 1; an empty or NULL text gets the score of no words."""

    @F.pandas_udf("double")
    def toxicity(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(model.score).astype("float64") if len(batch) else pd.Series([], dtype="float64")

    return toxicity(F.coalesce(text, F.lit("")))
