"""Recovered differences against plain sets, and edited versions against plain Python."""

import hashlib
import random

import numpy as np

from circula.llm.paragraph_sketch import compare_versions, differences, digests, fingerprint_documents, fingerprint_versions, fingerprints, likeness


def test_differences_equal_sets_at_any_size():
    rnd = np.random.default_rng(3)
    old, new = [], []
    for size, changed in [(0, 0), (1, 0), (1, 1), (5, 2), (40, 40), (3000, 10), (3000, 2900)]:
        keys = rnd.integers(1, 2**63, size + changed, dtype=np.uint64)
        old.append(keys[:size])
        new.append(keys[changed:])
    for a, b, (gone, come) in zip(old, new, differences(old, new)):
        assert set(gone.tolist()) == set(a.tolist()) - set(b.tolist())
        assert set(come.tolist()) == set(b.tolist()) - set(a.tolist())


def test_digests_do_not_depend_on_neighbours():
    texts = [b"one\ntwo\ntwo\n", b"", b"a b c d e " * 500, b"\n", "é ü\n".encode()]
    alone = [digests([t])[0].tolist() for t in texts]
    assert [d.tolist() for d in digests(texts)] == alone
    assert len(set(alone[0])) == 4 and not alone[1]


def test_short_texts_on_one_line_keep_likeness_when_edited():
    rnd = random.Random(8)
    texts = [" ".join("".join(rnd.choices("abdeiklmnorstu", k=rnd.randint(2, 8))) for _ in range(30)) for _ in range(300)]
    edited = [t[:len(t) - len(t) // 4] + other[:len(t) // 4] for t, other in zip(texts, texts[1:] + texts[:1])]
    known, new = (fingerprints(digests([t.encode() for t in side])) for side in (texts, edited))
    assert (likeness(known, new) > 0).mean() > 0.98
    assert likeness(known, known[1:] + known[:1]).mean() < 0.02


def test_changed_paragraph_is_found(spark):
    text = "first\nsecond\nthird"
    pairs = spark.createDataFrame([(1, text, text), (2, text, "first\nother\nthird"), (3, None, ""), (4, None, text)],
                                  "doc_id long, old_text string, new_text string")
    got = {r.doc_id: (len(r.removed), len(r.added), r.likeness) for r in compare_versions(pairs).collect()}
    assert got == {1: (0, 0, 1.0), 2: (1, 1, 0.5), 3: (0, 0, 1.0), 4: (0, 3, 0.0)}


def test_every_document_meets_the_next(spark):
    rnd = random.Random(2)
    rows = [(i * 7, "".join(rnd.choices("ab é\n", k=rnd.randint(0, 300)))) for i in range(200)] + [(-5, None), (3, "x" * 50_000)]
    ordered = sorted(rows)
    want = {}
    for (doc, text), (_, following) in zip(ordered, ordered[1:] + ordered[:1]):
        text, changed = text or "", len(text or "") // 4
        edited = text[:len(text) - changed] + (following or "")[:changed]
        want[doc] = (len(text), hashlib.sha256(edited.encode()).hexdigest())
    rnd.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "0 as guest", "1 as n_chars").repartition(5)
    got = fingerprint_versions(docs).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: (r.n_chars, r.edited_sha256) for r in got} == want
    assert all(0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1 for r in got)


def test_few_and_odd_rows(spark):
    schema = "doc_id long, text string"
    assert fingerprint_versions(spark.createDataFrame([], schema)).collect() == []
    alone = fingerprint_versions(spark.createDataFrame([(4, "abcdefgh")], schema)).first()
    assert alone.edited_sha256 == hashlib.sha256(b"abcdefab").hexdigest() and alone.near_next == 1
    odd = spark.createDataFrame([(4, "same"), (4, "same"), (None, "no id"), (None, None)], schema)
    got = fingerprint_versions(odd).collect()
    assert sorted((str(r.doc_id), r.n_chars) for r in got) == [("4", 4), ("4", 4), ("None", 0), ("None", 5)]
    assert len({r.fingerprint for r in got}) == 3


def test_likeness_of_fingerprints_is_close_to_that_of_sets():
    rnd = np.random.default_rng(4)
    old, new, want = [], [], []
    for size, changed in [(0, 0), (0, 3), (6, 1), (40, 1), (60, 20), (2000, 2), (2000, 600), (3000, 1500), (3000, 3000)] * 8:
        keys = rnd.integers(1, 2**63, size + changed, dtype=np.uint64)
        old.append(keys[:size])
        new.append(keys[changed:])
        a, b = set(old[-1].tolist()), set(new[-1].tolist())
        want.append(len(a & b) / len(a | b) if a | b else 1.0)
    got = likeness(fingerprints(old), fingerprints(new))
    assert np.abs(got - want).max() < 0.25 and np.sqrt(((got - want) ** 2).mean()) < 0.05
    few = [i % 9 in (0, 2, 3, 5) for i in range(len(want))]
    assert np.allclose(got[few], np.array(want)[few])  # few differences are counted exactly


def test_job_keeps_large_and_missing_ids_and_compares_stored_fingerprints(spark, tmp_path):
    rnd = random.Random(6)
    text = lambda: " ".join(rnd.choices(["mole", "otter", "heron", "vole", "newt", "toad"], k=rnd.randint(0, 400)))
    rows = [(2**53 + i, text()) for i in range(300)] + [(None, text()), (5, None)]
    spark.createDataFrame(rows, "doc_id long, text string").repartition(4).write.parquet(f"{tmp_path}/documents.parquet")
    got = fingerprint_documents(spark, str(tmp_path)).collect()
    ordered = sorted(rows, key=lambda r: (r[0] is None, r[0] or 0))
    want = {}
    for (doc, own), (_, following) in zip(ordered, ordered[1:] + ordered[:1]):
        changed = len(own or "") // 4
        want[doc] = len(own or ""), hashlib.sha256(((own or "")[:len(own or "") - changed] + (following or "")[:changed]).encode()).hexdigest()
    assert len(got) == len(rows) and {r.doc_id: (r.n_chars, r.edited_sha256) for r in got} == want
    by_id = {r.doc_id: r for r in got}
    pieces = {doc: set(digests([(own or "").encode()])[0].tolist()) for doc, own in rows}
    share = lambda a, b: len(a & b) / len(a | b) if a | b else 1.0
    for (doc, own), (after, following) in zip(ordered, ordered[1:] + ordered[:1]):
        changed = len(own or "") // 4
        edited = (own or "")[:len(own or "") - changed] + (following or "")[:changed]
        row = by_id[doc]
        assert row.edited_fingerprint == fingerprints(digests([edited.encode()]))[0]
        assert row.near_edited == share(pieces[doc], set(digests([edited.encode()])[0].tolist()))
        assert row.near_next == share(pieces[doc], pieces[after])
