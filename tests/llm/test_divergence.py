"""The divergence of sources against a plain count, on small rows made up for these tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from martworks.llm import divergence

SCHEMA = "doc_id long, text string, lang string, source string, term string, count long"


def made_up_rows() -> list[tuple]:
    rng = random.Random(8)
    words = [f"{a}{b}" for a in "abcdEFGÉ" for b in ("x", "Yy", "ß", "-q", "7", "")]
    rows = []
    for i in range(400):
        text = " ".join(rng.choices(words, [1 + n % 7 * (i % 5) for n in range(len(words))], k=rng.randint(0, 30)))
        rows.append((i, text, ("en", "de")[i % 3 == 0], f"s{i % 5 + i % 2}", "x", 1))
    rows += rows[:3] + [(1, " ".join(rng.choices(words, k=20_000)), "en", "s1", None, None)]
    return rows + [(None, None, None, None, None, None), (1, "7 - 7", "en", "no terms", "", 0), (2, "rare", "fr", "a", "", 0), (3, "", "fr", "b", "", 0)]


def expected(rows: list[tuple], min_docs: int, top: int) -> Counter:
    counts, holders = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        terms = [re.sub("[A-Z]", lambda c: c[0].lower(), t) for t in terms]
        counts[lang or "", source or ""].update(terms)
        holders[lang or ""].update(set(terms))
    found = []
    for lang in holders:
        kept = [t for t, n in holders[lang].items() if n >= min_docs]
        groups = {s: c for (own, s), c in counts.items() if own == lang}
        share = lambda c: {t: 1 + 10**9 * (c[t] + 5) // (sum(c[k] for k in kept) + 5 * len(kept)) for t in kept}
        whole, shares = share(sum(groups.values(), Counter())), {s: share(c) for s, c in groups.items()}
        for s, mine in shares.items():
            pairs = [(o, sum(abs(mine[t] - q[t]) for t in kept)) for o, q in shares.items() if o != s]
            terms = [(t, mine[t] - whole[t]) for t in kept if groups[s][t] and mine[t] > whole[t]]
            for part, items, most in (("pair", pairs, None), ("term", terms, top)):
                ranked = sorted(items, key=lambda x: (-x[1], x[0].encode()))[:most]
                found += [(lang, s, part, item, value, n) for n, (item, value) in enumerate(ranked, 1)]
    return Counter(found)


@pytest.mark.parametrize("small", [False, True])
def test_divergence_equals_a_plain_count(spark, monkeypatch, small):
    if small:  # many blocks of terms and packs of sources
        monkeypatch.setattr(divergence, "BLOCK_TERMS", 4)
        monkeypatch.setattr(divergence, "PACK_SOURCES", 2)
    rows = made_up_rows()
    got = divergence.audit(spark.createDataFrame(rows, SCHEMA).repartition(3), min_docs=25, top=6)
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert Counter(map(tuple, got.collect())) == expected(rows, 25, 6)


def test_a_pair_has_one_name_whatever_the_order_of_its_sources():
    sides = [{"lang": "en", "terms": 3, "low": 0, "high": 1, "source": s, "pack": i % 2, "total": 20 + i, "vector": [{"id": 1 + i % 3, "count": 4}]} for i, s in enumerate("cabd")]
    one, other = (divergence.price_pairs(pa.Table.from_pylist(rows)).to_pylist() for rows in (sides, sides[::-1]))
    assert {(r["a"], r["b"]) for r in one} == {("a", "b"), ("a", "c"), ("b", "d"), ("c", "d")}
    assert sorted(map(str, one)) == sorted(map(str, other))


def test_no_documents_give_no_rows(spark):
    assert divergence.audit(spark.createDataFrame([], SCHEMA)).count() == 0


def test_gallop_finds_places():
    rng = np.random.default_rng(2)
    for size, wanted in ((0, 5), (1, 200), (1000, 300), (50_000, 700), (9, 0)):
        ids, some = (np.sort(rng.choice(100_000, n, replace=False)) for n in (size, wanted))
        assert (divergence.gallop(some, ids) == np.searchsorted(ids, some)).all()


def test_shares_are_exact_for_huge_counts():
    counts, total = np.array([0, 7, 10**15]), 3 * 10**15
    assert divergence.shares(counts, total).tolist() == [1 + 10**9 * (int(c) + 5) // total for c in counts]
