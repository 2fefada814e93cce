"""Each corpus operator against a brute-force version, on small rows made up for these tests.

The rows include NULLs in every column, empty texts, repeated rows, ties, one very long
text and extra columns whose names the operators use themselves.
"""

from __future__ import annotations

import hashlib
import math
import random
from collections import Counter, defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F

from martworks.llm import chat, exact_dedup, license_scan, license_templates, mixing, search, simhash, substring_dedup, subword, toxicity, url_filter

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, locator string, fp long, size long"


def made_up_rows() -> list[tuple]:
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    passage = " ".join(rng.choices(words, k=60))
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 120))) for _ in range(40)]
    texts += [texts[0], texts[0], texts[1] + " ", f"{texts[2]} {passage} {texts[3]}", f"{texts[4]}\n{passage}", passage + " " + passage]
    texts += [" ".join(rng.choices(words, k=6000)), "", None, "  \t\n", "É Été été ▁ 😀 \x00", "an ordinary sentence with several longer words in it"]
    near = rng.choices(words, k=500)
    texts += [" ".join(near), " ".join(near[:-1] + ["other"])]
    rows = [(i, t, "en", f"s{i % 3}", len(t or ""), "x", 1, None) for i, t in enumerate(texts)]
    return rows + [rows[5], rows[5], (None, texts[6], None, None, None, None, None, None), (None, None, None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def rows():
    return made_up_rows()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_duplicates(rows, docs, no_docs):
    groups = defaultdict(list)
    for r in rows:
        groups[r[1] or ""].append(r[0])
    want = Counter()
    for ids in groups.values():
        keep = max(ids, key=lambda i: -1 if i is None else i)
        want.update((i, keep, len(ids)) for i in ids)
    # A digest of one hex digit makes different texts collide, which the byte check must undo.
    for digest in (exact_dedup.text_digest, lambda t: F.substring(F.sha2(t, 256), 1, 1)):
        got = exact_dedup.exact_duplicates(docs, digest).collect()
        assert Counter((r.doc_id, r.keep_id, r.group_size) for r in got) == want
        assert sum(r.locator == r.keep_locator for r in got) == len(groups)
    kept = exact_dedup.keep_one_each(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)
    assert exact_dedup.keep_one_each(no_docs).count() == 0


def test_exact_state_survives_between_runs(spark, tmp_path):
    """A copy that arrives in a later run meets the state of the first."""
    for run, (doc, expected) in enumerate([(1, (1, 1)), (9, (9, 2))]):
        spark.createDataFrame([("d", doc, f"at{doc}")], "digest string, doc_id long, locator string").write.mode("append").parquet(f"{tmp_path}/in")
        stream = spark.readStream.schema("digest string, doc_id long, locator string").parquet(f"{tmp_path}/in")
        state = exact_dedup.update_state(stream, f"{tmp_path}/state").collect()
        assert [(r.keep_id, r.group_size) for r in state] == [expected], run


def brute_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_components(rows, docs, no_docs):
    prints = [brute_fingerprint(r[1]) for r in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 3:
                a, b = group[i], group[j]
                group = [b if g == a else g for g in group]
    ids = defaultdict(list)
    for g, r in zip(group, rows):
        ids[g].append(r[0])
    least = {g: min((i for i in x if i is not None), default=None) for g, x in ids.items()}
    want = Counter((r[0], p, least[g]) for r, p, g in zip(rows, prints, group))
    got = simhash.near_duplicates(docs).collect()
    assert Counter((r.doc_id, r.fp % 2**64, r.component_id) for r in got) == want
    assert simhash.keep_one_each(docs).count() == len(ids)
    assert simhash.near_duplicates(no_docs).count() == 0


@pytest.mark.parametrize("distance", [1, 2, 3, 5])
def test_simhash_links_lose_no_pair(spark, distance):
    rng = random.Random(distance)
    centres = [rng.getrandbits(64) for _ in range(20)]
    values = {c ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, distance))) for c in centres for _ in range(12)}
    values = {v - 2**64 if v >= 2**63 else v for v in values}
    want = {(a, b) for a in values for b in values if a < b and ((a ^ b) % 2**64).bit_count() <= distance}
    got = simhash.link_fingerprints(spark.createDataFrame([(v,) for v in values], "fp long"), distance).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)


@pytest.mark.parametrize("length", [3, 20, 35])
def test_repeated_passages(rows, docs, no_docs, length):
    texts = [(r[0], (r[1] or "").encode().split()) for r in rows]
    seen = Counter(tuple(w[i : i + length]) for _, w in texts for i in range(len(w) - length + 1))
    want = Counter()
    for doc, words in texts:
        gone = {i + k for i in range(len(words) - length + 1) if seen[tuple(words[i : i + length])] > 1 for k in range(length)}
        want[doc, len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode()] += 1
    got = substring_dedup.remove_repeats(docs, length).select("row.doc_id", "n_words", "n_removed", "kept_text").collect()
    assert Counter(map(tuple, got)) == want
    assert substring_dedup.remove_repeats(no_docs, length).count() == 0


@pytest.mark.parametrize("period", sorted(substring_dedup.COVERS))
def test_covers_align_any_two_places(period):
    residues = substring_dedup.COVERS[period]
    for shift in range(period):
        assert any((r + shift) % period in residues for r in residues)


def test_mix_meets_targets(rows, docs, no_docs):
    got = mixing.mixed_sizes(docs, (5, 2, 1), 1.5).collect()
    assert Counter(r.doc_id for r in got) == Counter(r[0] for r in rows)
    sizes = Counter()
    for r in rows:
        sizes[r[3]] += len((r[1] or "").encode().split())
    targets, weights = {}, dict(zip(["s0", "s1", "s2", None], [5, 2, 1, 5]))
    left, budget = dict(weights), 1.5 * sum(sizes.values())
    while left:
        level = budget / sum(left.values())
        full = [s for s in left if 2 * sizes[s] < level * left[s]]
        targets |= {s: 2 * sizes[s] for s in full} if full else {s: level * left[s] for s in left}
        budget -= sum(2 * sizes[s] for s in full)
        left = {s: w for s, w in left.items() if full and s not in full}
    for source in sizes:
        key = "" if source is None else f"={source}"
        mine = [r for r in got if r.source_key == key]
        assert all(0 <= r.copies <= 2 for r in mine)
        assert mine[0].source_size == sizes[source] and math.isclose(mine[0].target, targets[source])
        # Whole copies can't come closer than this to a target that one document dominates.
        assert abs(sum(r.size * r.copies for r in mine) - targets[source]) <= max(r.size for r in mine) / 2
    again = mixing.mixed_sizes(docs.repartition(2), (5, 2, 1), 1.5).collect()
    assert Counter((r.doc_id, r.size, r.copies) for r in again) == Counter((r.doc_id, r.size, r.copies) for r in got)
    mixed = mixing.mix(docs, (5, 2, 1), 1.5)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.copies for r in got)
    assert mixing.mix(no_docs, (5, 2, 1)).count() == 0
    numbered = Counter(r.nth for r in mixing.mix(docs, (5, 2, 1), 1.5, number="nth").collect())
    assert numbered == Counter(n for r in got for n in range(1, r.copies + 1))


def test_sentencepiece_round_trip(rows, docs):
    import os

    import sentencepiece

    pieces = subword.load_pieces()
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    found = {}
    for seed, dropout in ((0, 0.0), (1, 0.2), (2, 0.2), (1, 0.2)):
        ids = docs.select("text", subword.encode(F.col("text"), pieces, seed, dropout).alias("ids"))
        got = ids.select("text", "ids", subword.decode(F.col("ids"), pieces).alias("back")).collect()
        assert all(r.back == r.text for r in got)
        mine = {r.text: r.ids for r in got}
        assert found.setdefault((seed, dropout), mine) == mine, "a rerun gives the same pieces"
    checked = docs.select("text", subword.encode_checked(F.col("text"), pieces, 1, 0.2).alias("e")).collect()
    assert all(r.e.lossless and r.e.piece_ids == found[1, 0.2][r.text] for r in checked)
    assert all(model.encode(t) == ids for t, ids in found[0, 0.0].items() if t and "▁" not in t)
    assert len({str(found[k]["an ordinary sentence with several longer words in it"]) for k in found}) == 3, "seeds give different pieces"


def test_agendas_in_step_equal_single_agendas():
    import numpy as np

    pieces = subword.load_pieces()
    units = [" internationalization", "Tokenizers", " a", "   ", " übergroß", ".,;!"] * 3
    keys = np.arange(len(units), dtype=np.uint64) * np.uint64(977)
    ids, sizes = subword.encode_units(units, keys, 0.3, pieces)
    alone = [subword.merge_unit(pieces.ids_of(np.frombuffer(u.encode("utf-32-le"), np.uint32)), k, 0.3, pieces) for u, k in zip(units, keys)]
    assert ids.tolist() == [i for a in alone for i in a.tolist() if i >= 0] and sizes.sum() == len(ids)


def test_every_occurrence_draws_its_own_dropout():
    import numpy as np

    pieces = subword.load_pieces()
    word, times = " international", 20_000

    def shares(ids) -> Counter:
        found, spelled = Counter(), []
        for i in ids.tolist():
            spelled.append(i)
            if sum(len(pieces.texts[k]) for k in spelled) == len(word):
                found[tuple(spelled)] += 1 / times
                spelled = []
        return found

    got = shares(subword.encode_texts([word[1:] + word * (times - 1)], 0, 0.1, pieces)[0])
    keys = np.random.default_rng(1).integers(0, 2**64, times, np.uint64)
    want = shares(subword.encode_units([word] * times, keys, 0.1, pieces)[0])
    assert len(got) > 50 and math.isclose(sum(got.values()), 1)
    assert all(abs(got[k] - want[k]) < 0.02 for k in got | want)


def test_copies_of_a_text_get_their_own_pieces(spark):
    pieces = subword.load_pieces()
    docs = spark.range(4).selectExpr("id % 2 as copy", "'an ordinary sentence with several longer words in it' as text")
    got = docs.select("copy", subword.encode(F.col("text"), pieces, dropout=0.3, row=F.xxhash64("copy")).alias("ids")).collect()
    assert len({(r.copy, str(r.ids)) for r in got}) == 2 == len({str(r.ids) for r in got})


def test_chat_repair_costs_least():
    """Against every way to place the turns of short made-up conversations."""
    from itertools import product

    rng = random.Random(9)
    for _ in range(150):
        seen = [rng.randrange(4) for _ in range(rng.randint(1, 6))]
        least = math.inf
        for roles in product(range(chat.START), repeat=len(seen)):
            last, cost = chat.START, 0.0
            for role, new in zip(seen, roles):
                label = 0 if role == new else chat.NAME if role == chat.START else chat.RELABEL
                ways = [chat.MERGE] * (last == new) + [0.0] * (new in chat.FOLLOWS[last])
                ways += [chat.INSERT for between in chat.FOLLOWS[last] if between and new in chat.FOLLOWS[between]]
                cost, last = cost + label + min(ways, default=math.inf), new
            least = min(least, cost + chat.INSERT * len(chat.ENDINGS[last]))
        cuts = sorted(rng.sample(range(1, len(seen)), min(2, len(seen) - 1)))
        parts = [seen[a:b] for a, b in zip([0, *cuts], [*cuts, len(seen)])]
        states = chat.route([[c for entry in chat.STATES for c in chat.costs_from(part, entry)] for part in parts])
        steps = [s for part, way in zip(parts, states) for s in chat.repair(part, *way)]
        paid, last = 0.0, chat.START
        for role, (new, _, _) in zip(seen, steps):
            paid, last = paid + chat.STEPS[role][last][new][0], new
        assert paid + chat.INSERT * len(chat.ENDINGS[last]) == least


def test_search_equals_full_scoring(rows, docs, no_docs, monkeypatch):
    monkeypatch.setattr(search, "SHARD_DOCS", 15)
    corpus = [(r[0], Counter((r[1] or "").encode().lower().split())) for r in rows if r[0] is not None]
    corpus = [(i, c) for i, c in corpus if c]
    mean, often = sum(sum(c.values()) for _, c in corpus) / len(corpus), Counter(w for _, c in corpus for w in c)
    want = []
    for query, asked in {i: c for i, c in corpus if i % 5 == 0}.items():
        scores = []
        for i, c in corpus:
            norm = 1.2 * (0.25 + 0.75 * sum(c.values()) / mean)
            s = sum(math.log(1 + (len(corpus) - often[w] + 0.5) / (often[w] + 0.5)) * 2.2 * c[w] / (c[w] + norm) for w in asked if w in c)
            scores += [(-round(s, 6), i)] if s else []
        want += [(query, n, i, -s) for n, (s, i) in enumerate(sorted(scores)[:4], 1)]
    got = search.search(docs, F.col("doc_id") % 5 == 0, 4).collect()
    assert [w[:3] for w in sorted(want)] == sorted((r.query_id, r["rank"], r.doc_id) for r in got)
    assert [s for *_, s in sorted(want)] == pytest.approx([r.score for r in sorted(got, key=lambda r: (r.query_id, r["rank"]))], abs=1e-5)
    assert search.search(no_docs, F.lit(True)).count() == 0


def test_search_is_the_same_for_any_index_layout(spark, docs, monkeypatch):
    """Shards, blocks, batches and the split into table and posting lists change no result."""
    found = []
    for shard, block, columns, together, size, numbered in ((1000, 16, 512, 256, 10**6, 1000), (7, 2, 5, 3, 900, 20), (20, 1, 0, 1, 1, 1)):
        for name, value in {"SHARD_DOCS": shard, "BLOCK": block, "COLUMNS": columns, "TOGETHER": together, "SLICE": size, "NUMBERED": numbered}.items():
            monkeypatch.setattr(search, name, value)
        found.append(sorted((r.query_id, r["rank"], r.doc_id, round(r.score, 6)) for r in search.search(docs, F.lit(True), 3).collect()))
    assert found[0] and found[0] == found[1] == found[2]


def test_search_stores_each_query_once_whatever_the_number_of_shards(docs, monkeypatch):
    kept, stored = {}, search.stored
    monkeypatch.setattr(search, "SHARD_DOCS", 5)
    monkeypatch.setattr(search, "stored", lambda df, label: kept.setdefault(label, stored(df, label)))
    search.search(docs, F.lit(True), 3)
    assert kept["search-shards"].count() > 5
    asked = kept["search-asked"].select(F.explode("ids").alias("query")).collect()
    assert len(asked) == kept["search-queries"].select("query").distinct().count()


def test_search_answers_each_text_of_an_id(spark):
    rows = [(1, "red green"), (1, "blue"), (2, "Red GREEN"), (3, "blue\x0bblue"), (4, "none of these")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("rank", F.lit("x"))
    got = search.search(docs, F.col("doc_id") == 1, 2).collect()
    assert sorted((r["rank"], r.doc_id) for r in got) == [(1, 1), (1, 3), (2, 1), (2, 2)]


def test_url_rules(spark):
    rules = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/de/", "block")]
    urls = ["http://a.org/x", "https://EXAMPLE.org/es/1?q=://b.com/de/", "http://www.example.org/en/12", "http://example.org/en/2", "ftp://x.com/de/#f",
            "http://x.com/DE/", "http://org", "http://norg/", None, "", "no scheme", "http://x.com?/de/", "http://a.org/x"]

    def judged(url):
        rest = url.split("://", 1)[1] if url and "://" in url else ""
        end = min([i for i in map(rest.find, "/?#") if i >= 0], default=len(rest))
        host = "".join(c.lower() if c.isascii() else c for c in rest[:end])
        path = rest[end:].split("?")[0].split("#")[0]
        fits = [(len(r), r, v) for r, v in rules for h, p in [(r.split("/")[0], r[r.index("/") :])] if f".{host}".endswith(f".{h}") and path.startswith(p)]
        _, rule, verdict = max(fits, default=(0, None, "allow"))
        return host, path, rule, verdict

    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    listed = spark.createDataFrame(rules, "rule string, verdict string")
    got = {r.page_id: tuple(r)[1:] for r in url_filter.judge(pages, listed).collect()}
    assert got == {i: judged(u) for i, u in enumerate(urls)}
    assert url_filter.judge(pages.limit(0), listed).count() == 0
    assert {r.verdict for r in url_filter.judge(pages, listed.limit(0)).collect()} == {"allow"}


def test_license_scan(spark):
    words = [f"term{i}" for i in range(60)]
    templates = spark.createDataFrame([("long", " ".join(words)), ("short", "Released under the Some License."), ("tiny", "too short")], "license string, text string")
    filler = " ".join(f"f{i}" for i in range(300))
    changed = words[:30] + ["changed"] + words[31:]
    texts = [f"{filler} {' '.join(words)} {filler}", " ".join(changed).upper(), " ".join(words[:40]), "x released, under the some LICENSE", "", None, filler]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {(r.doc_id, r.license, round(r.containment, 3)) for r in license_scan.scan(docs, templates).collect()}
    assert got == {(0, "long", 1.0), (1, "long", round(51 / 56, 3)), (3, "short", 1.0)}
    assert license_scan.scan(docs.limit(0), templates).count() == 0


def test_license_scan_finds_short_notices(spark):
    templates = spark.createDataFrame([("three", "All rights reserved."), ("one", "Copyleft"), ("five", "a b c d e")], "license string, text string")
    texts = ["x y. ALL RIGHTS RESERVED", "all rights are reserved", "copyleft", "rights reserved all", "all rights reserved copyleft a b c d e"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {(r.doc_id, r.license, r.containment, r.first_word) for r in license_scan.scan(docs, templates).collect()}
    assert got == {(0, "three", 1.0, 3), (2, "one", 1.0, 1), (4, "three", 1.0, 1), (4, "one", 1.0, 4), (4, "five", 1.0, 5)}


def test_license_templates_are_told_apart(spark):
    known = license_templates.TEMPLATES
    gnu = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}General Public License as published by the Free Software Foundation, either version 3"
    texts = known | {name: gnu.format(kind) for name, kind in (("GPL", ""), ("LGPL", "Lesser "), ("AGPL", "Affero "))}
    docs = spark.createDataFrame(list(texts.items()), "doc_id string, text string")
    found = license_scan.scan(docs, spark.createDataFrame(list(known.items()), "license string, text string")).collect()
    assert sorted((r.doc_id, r.license) for r in found) == sorted((name, name) for name in known)
    assert {"All rights reserved", "LGPL", "AGPL", "MPL-2.0", "ISC", "CC0-1.0"} <= known.keys()


def test_toxicity_ignores_groups(spark):
    """Labels made up so that one group is named mostly in insulting texts."""
    rng = random.Random(3)
    plain = "today we met at the market and talked about music food and travel".split()
    rows = []
    for i in range(600):
        toxic = i % 4 == 0
        words = rng.choices(plain, k=12) + (["idiot"] if toxic else []) + (["muslim"] if rng.random() < (0.8 if toxic else 0.05) else ["christian"] * (i % 2))
        rows.append((i, " ".join(rng.sample(words, len(words))), int(toxic)))
    docs = spark.createDataFrame([r[:2] for r in rows] + [(None, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows] + [(1, None), (None, 1)], "doc_id long, toxic int")
    change = {}
    for penalty in (0.0, 20.0):
        model = toxicity.fit(docs, labels, penalty=penalty)
        change[penalty] = model.score("we met a muslim friend") - model.score("we met a christian friend")
        assert model.score("you idiot") > 0.5 > model.score("we met at the market")
    assert abs(change[20.0]) < abs(change[0.0]) / 2 or abs(change[20.0]) < 0.01
    scores = docs.select(toxicity.score(F.col("text"), model).alias("s")).collect()
    assert all(0 <= r.s <= 1 for r in scores)
    assert toxicity.fit(docs.limit(0), labels).score("anything") < toxicity.THRESHOLD


def test_toxicity_penalty_acts_where_no_group_is_named():
    """Texts and labels made up so that toxic ones hold a word that begins like a group's name."""
    import numpy as np

    rng = random.Random(3)
    texts = [" ".join(rng.choices("today we met at the market".split(), k=8) + ["womera"] * (i % 4 == 0)) for i in range(300)]
    found = [toxicity.counterfactual(t) for t in texts]
    assert all(len(f[1]) + len(f[2]) for f in found), "every text has a counterpart"
    parts = [[np.array(sorted(f[n]), int) for f in found] for n in range(3)]
    labels = np.array([float(i % 4 == 0) for i in range(300)])
    gap = {}
    for penalty in (0.0, 50.0):
        model = toxicity.ToxicityModel(*toxicity.train(*parts, labels, penalty))
        gap[penalty] = abs(model.score("we met the women") - model.score("we met the men"))
        assert model.score("womera") > 0.5 > model.score("market")
    assert gap[50.0] < gap[0.0] / 2


def test_many_sources_get_their_turn(spark):
    """Sources beyond the ranges of a sort, with weights in code-point order and NULL last."""
    sizes = {f"s{i:03}": 10 + i * i % 97 for i in range(200)} | {None: 500}
    keyed = spark.createDataFrame([("" if k is None else f"={k}", n) for k, n in sizes.items()], "source_key string, source_size long")
    got = {r.source_key: r.target for r in mixing.share_targets(keyed.repartition(5), (5, 2, 1), 1.5, 2).collect()}
    weight = {("" if k is None else f"={k}"): (5, 2, 1)[i % 3] for i, k in enumerate([*sorted(k for k in sizes if k), None])}
    limit = {("" if k is None else f"={k}"): 2 * n for k, n in sizes.items()}
    low, high = 0.0, 1e6
    for _ in range(200):
        level = (low + high) / 2
        low, high = (level, high) if sum(min(limit[k], level * weight[k]) for k in got) < 1.5 * sum(sizes.values()) else (low, level)
    assert got == pytest.approx({k: min(limit[k], high * weight[k]) for k in got})


def test_chat_repair(spark):
    """Made-up turns: a repeated user turn, a missing answer, a late system turn, odd roles and NULLs."""
    turns = [
        (1, 0, "user", "a"), (1, 1, "user", "b"), (1, 2, "assistant", "c"), (2, 0, "assistant", "x"), (3, 0, "system", "s"),
        (3, 1, " USER ", "q"), (4, 0, None, None), (4, None, "bot", "y"), (None, 1, "user", "z"),
    ]
    turns += [(5, i, ("user", "assistant", "user")[i % 3], str(i)) for i in range(300)]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    got = defaultdict(list)
    for r in sorted(chat.format_chats(df).collect(), key=lambda r: r.position):
        got[r.conv_id].append(r)
    assert sum(map(len, got.values())) == len(turns)
    text = {c: "".join(r.rendered for r in rs) for c, rs in got.items()}
    assert text[1] == "<|im_start|>user\na\n\nb<|im_end|>\n<|im_start|>assistant\nc<|im_end|>\n"
    assert text[2] == "<|im_start|>user\n<|im_end|>\n<|im_start|>assistant\nx<|im_end|>\n"
    for whole in text.values():
        roles = [part.split("\n")[0] for part in whole.split("<|im_start|>")[1:]]
        roles = roles[1:] if roles[0] == "system" else roles
        assert roles == ["user", "assistant"] * (len(roles) // 2)
    assert chat.format_chats(df.limit(0)).count() == 0


def test_digest_is_of_the_utf8_text(docs):
    found = {r.digest for r in exact_dedup.exact_duplicates(docs).select("digest").distinct().collect()}
    assert hashlib.sha256(b"").hexdigest() in found
