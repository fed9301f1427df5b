"""SimHash groups against a comparison of all pairs on small made-up texts."""

import random

import numpy as np
import pytest
import xxhash

from circula.llm.near_copies import MAX_DISTANCE, _at_anchors, near_copy_groups, simhash, without_near_copies
from circula.operators.components import _large_star


def plain_simhash(text, k=3):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\x0b\x0c\r":
        words = words.replace(space, " ")
    words = [w for w in words.split(" ") if w]
    shingles = [" ".join(words[i:i + k]) for i in range(len(words) - k + 1)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0


def plain_groups(rows):
    prints = [plain_simhash(t) for _, t in rows]
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            if bin(prints[i] ^ prints[j]).count("1") <= MAX_DISTANCE:
                root[find(i)] = find(j)
    least = {}
    for i, (d, _) in enumerate(rows):
        least[find(i)] = min(d, least.get(find(i), d))
    return sorted((d, prints[i], least[find(i)]) for i, (d, _) in enumerate(rows))


@pytest.fixture(scope="module")
def rows():
    # Made-up texts: originals, copies, copies with a few changed words, odd ones.
    rnd = random.Random(5)
    vocabulary = [f"w{i}é" for i in range(400)]
    texts = []
    for _ in range(12):
        words = rnd.choices(vocabulary, k=rnd.randint(150, 400))
        for _ in range(12):
            copy = list(words)
            for _ in range(rnd.randint(0, 3)):
                copy[rnd.randrange(len(copy))] = "Changed"
            texts.append(" ".join(copy))
    texts += ["", None, " \t\n", "One", "one", "One two", "one two three", "A\x0bb\x0cc D", "x " * 30_000]
    ids = rnd.sample(range(10_000), len(texts))
    return list(zip(ids, texts))


@pytest.mark.parametrize("piece_rows", [20_000, 2])
def test_groups_equal_all_pairs(spark, rows, piece_rows, monkeypatch):
    monkeypatch.setattr("circula.llm.near_copies.CROWD_SAMPLE", 1)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    got = sorted((r[0], r[1] % 2**64, r[2]) for r in near_copy_groups(docs, piece_rows=piece_rows).collect())
    assert got == plain_groups(rows)
    assert len({r[2] for r in got}) < len(got) - 50


def test_anchors_cover_all_close_pairs(spark):
    rnd = random.Random(1)
    pairs = []
    for i in range(300):
        a = rnd.getrandbits(64)
        b = a
        for bit in rnd.sample(range(64), 3):
            b ^= 1 << bit
        pairs += [(a - 2**64 if a >= 2**63 else a, i), (b - 2**64 if b >= 2**63 else b, i)]
    spots = _at_anchors(spark.createDataFrame(pairs, "fingerprint long, first_doc long"))
    assert spots.groupBy("first_doc", "anchor").count().where("count > 1").select("first_doc").distinct().count() == 300
    assert spots.count() < 35 * 600


def test_odd_rows(spark):
    docs = spark.createDataFrame(
        [(None, "a b c d"), (7, "a b c d"), (7, "a b c d"), (9, "A B c d"), (3, None)],
        "doc_id long, text string").selectExpr("*", "1 as fingerprint", "'x' as anchor", "2 as component_id")
    got = sorted(map(tuple, near_copy_groups(docs).select("doc_id", "component_id").collect()), key=str)
    assert got == [(3, 3), (7, 7), (7, 7), (9, 7), (None, 7)]
    kept = without_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [3, 7]  # the row without a doc_id is a copy of 7
    assert near_copy_groups(docs.limit(0)).collect() == []


@pytest.mark.parametrize("broadcast", [200_000, 0])
def test_one_row_stays_per_group_whatever_the_ids(spark, rows, broadcast, monkeypatch):
    monkeypatch.setattr("circula.llm.near_copies.BROADCAST_KEYS", broadcast)
    # Made-up ids: some name several texts, some are missing.
    mixed = [(None if i % 5 == 0 else i % 40, t) for i, (_, t) in enumerate(rows)] * 2
    group = {t: g for (_, t), (_, _, g) in zip(rows, sorted(plain_groups(rows), key=lambda r: [d for d, _ in rows].index(r[0])))}
    least = {}
    for d, t in mixed:
        least[group[t]] = min(least.get(group[t], (True, 0)), (d is None, d or 0))
    kept = without_near_copies(spark.createDataFrame(mixed, "doc_id long, text string").repartition(4)).collect()
    assert sorted(group[r.text] for r in kept) == sorted(least)
    assert all((r.doc_id is None, r.doc_id or 0) == least[group[r.text]] for r in kept)


def test_simhash_is_the_majority_of_shingle_hashes():
    texts = ["a b c d e", "Straße GROSS é", "", "x"]
    assert simhash([t.encode() for t in texts]).tolist() == [plain_simhash(t) for t in texts]
    assert simhash([]).dtype == np.uint64


def test_repeated_rows_are_settled_by_their_other_columns(spark):
    text = "one two three four"
    made = [(1, text, "b"), (1, text, "a"), (1, text, None), (2, text, "0"), (5, "something else altogether", "z"), (5, "something else altogether", "z")]
    for order in (made, made[::-1]):
        docs = spark.createDataFrame(order, "doc_id long, text string, source string").repartition(3)
        assert sorted(map(tuple, without_near_copies(docs).select("doc_id", "source").collect())) == [(1, "a"), (5, "z")]


def test_links_of_a_hub_are_divided(spark):
    # Made-up links: one node that half of all links lead to.
    links = spark.range(20_000).selectExpr("if(id % 2 = 0, id + 100000, id + 1) as high", "if(id % 2 = 0, 0, id) as low").checkpoint()
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2"}
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        hung = _large_star(links)
        assert hung.count() > 0
        counted = hung.groupBy().count()
        counted.collect()
        assert "skew=true" in counted._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
