"""Token alignment against a search over the overlap graph, on texts made up for these tests."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from martworks.llm import alignment

TEXTS = [
    "Tokenizers cut internationalization apart.", "", None, " leading  and   inner spaces ", "naïve café über 😀👍🏽 東京都", "tab\tand\r\nlines\n\n",
    "a<|endoftext|>b </s> <unk> <0x41>", "under▁score", "\x00 control \x07", "don't we'll 12345 3.14159", "x", " ", "don't we'll 12345 3.14159", "é" * 5000, "ab" * 9000, " " * 3000,
]


def spans(ids: list[int], spelled: list[bytes]) -> list[tuple[int, int, int]]:
    at, found = 0, []
    for i in ids:
        found.append((i, at, at + len(spelled[i])))
        at += len(spelled[i])
    return found


@pytest.fixture(scope="module")
def expected() -> list[tuple]:
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    spelled = [v.spelled.to_pylist() for v in (t(d) for t, d in zip((alignment.ByteLevelBpe, alignment.SentencePieceBpe), alignment.read_tokenizers()))]
    texts = []
    for text in TEXTS:
        mine = spans(a.encode(" " + text, add_special_tokens=False).ids if text else [], spelled[0])
        other = spans(b.encode(text) if text else [], spelled[1])
        whole = (" " + text).encode() if text else b""
        if any(b"".join(s[i] for i, *_ in side) != whole for s, side in zip(spelled, (mine, other))):
            mine = other = []
        texts.append((mine, other, [(x, y) for x in mine for y in other if x[1] < y[2] and y[1] < x[2]] if len(mine) < 4000 else None))
    texts = [(m, o, _merged_links(m, o) if links is None else links) for m, o, links in texts]
    count = Counter((x[0], y[0]) for *_, links in texts for x, y in links)
    most = defaultdict(int)
    for (_, y), n in count.items():
        most[y] = max(most[y], n)
    out = []
    for mine, other, links in texts:
        cuts = sorted({e for *_, e in mine} & {e for *_, e in other})
        groups = [
            "|".join(",".join(str(i) for i, s, e in side if start <= s < end) for side in (mine, other))
            for start, end in zip([0, *cuts], cuts)
        ] if len(cuts) < 4000 else None
        scores = [(count[x[0], y[0]], most[y[0]]) for x, y in links]
        out.append((len(mine), len(other), len(cuts), len(links), sum(n == m for n, m in scores), sum(n for n, _ in scores), None if groups is None else ";".join(groups)))
    return out


def _merged_links(mine, other):
    i = j = 0
    found = []
    while i < len(mine) and j < len(other):
        found.append((mine[i], other[j]))
        a, b = mine[i][2], other[j][2]
        i, j = i + (a <= b), j + (b <= a)
    return found


def test_alignment_equals_overlaps(spark, expected):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "row long, text string").repartition(3)
    rows = docs.select("row", alignment.align(F.col("text"), *alignment.read_tokenizers()).alias("t")).select("row", "t.*")
    scores = {r.row: r for r in alignment.score_links(rows).collect()}
    for r in rows.collect():
        s = scores.get(r.row)
        got = (r.n_a, r.n_b, r.n_groups, *((s.n_links, s.n_best, s.count_sum) if s else (0, 0, 0)))
        assert got == expected[r.row][:6], TEXTS[r.row]
        assert expected[r.row][6] is None or r.groups == expected[r.row][6], TEXTS[r.row]


def test_groups_are_components_of_the_overlap_graph():
    rng = random.Random(4)
    for _ in range(50):
        length = rng.randint(1, 60)
        cuts = [sorted({length, *rng.sample(range(1, length + 1), rng.randint(0, length // 2))}) for _ in range(2)]
        last = alignment.last_tokens(*cuts_as_arrays(cuts)).tolist()
        common = sorted(set(cuts[0]) & set(cuts[1]))
        group = [next(n for n, c in enumerate(common) if e <= c) for side in cuts for e in side]
        assert [group[t] for t in last] == group and len(set(last)) == len(common)


def cuts_as_arrays(cuts):
    import numpy as np

    return [np.array(c) for c in cuts]


def test_byte_level_ids_equal_the_tokenizers_library():
    folder, rng = os.environ["TOKENIZER_DIR"], random.Random(6)
    known = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    known.encode_special_tokens = True
    mine = alignment.ByteLevelBpe(alignment.read_tokenizers()[0])
    letters = "aeinrst  \n'.,09éß東😀 ​<|>"
    texts = ["".join(rng.choices(letters, k=rng.randint(1, 300))) for _ in range(500)]
    ids, sizes = mine.encode(texts)
    want = [e.ids for e in known.encode_batch([" " + t for t in texts], add_special_tokens=False)]
    assert ids.tolist() == [i for w in want for i in w] and sizes.tolist() == list(map(len, want))


def test_digest_columns_of_the_job(spark, tmp_path):
    from martworks.llm import jobs

    rows = [(1, "plain words", 5), (None, None, None), (1, "", 1)]
    spark.createDataFrame(rows, "doc_id long, text string, row long").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.groups_sha256: r for r in jobs.align_tokens(spark, str(tmp_path)).collect()}
    assert len(got) == 2 and got[""].n_a == got[""].count_sum == 0
    text = alignment.align_texts(["plain words"], *(t(d) for t, d in zip((alignment.ByteLevelBpe, alignment.SentencePieceBpe), alignment.read_tokenizers())))[0]
    assert hashlib.sha256(text["groups"].as_py().encode()).hexdigest() in got
