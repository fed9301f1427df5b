"""Each corpus job on small made-up tables, every column against plain Python."""

import hashlib
import math
import random
import zlib

import numpy as np
import pytest
import sentencepiece

from circula.llm import mixing, near_copies, personal_data, pieces, quality_model, quality_rules, sharding, warc
from tests.llm.test_mixing import plain_targets
from tests.llm.test_near_copies import plain_groups
from tests.llm.test_quality import plain_counts
from tests.llm.test_texts import plain_spans

corpus_pipeline = pytest.importorskip("corpus_pipeline")


@pytest.fixture(scope="module")
def rows():
    # Made-up documents: prose, junk, near copies, personal data, and odd rows.
    rnd = random.Random(12)
    word = lambda: "".join(rnd.choices("aeilnorstu", k=rnd.randint(2, 8)))
    made = []
    for i in range(260):
        text = " ".join(word() for _ in range(rnd.randint(1, 160)))
        if i % 5 == 0:
            text = " ".join(f"{w}%$#" for w in text.split())
        if i % 7 == 0:
            text += f" write to {word()}@{word()}.org or +44 20 7946 {rnd.randint(1000, 9999)}"
        made.append((i * 3, text, "en", rnd.choice(["web", "web", "web", "books", "é", None]), len(text)))
    made += [(2000 + k, made[k][1] + (" end" if k % 2 else ""), "en", "web", None) for k in range(30)]
    return made + [(5001, None, None, "web", None), (5002, "", "en", "web", 0), (5003, " \n", "en", None, 2), (2**54 + 1, "w " * 30_000, "en", "books", 60_000)]


@pytest.fixture(scope="module")
def location(spark, rows, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").repartition(3).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int("%$#" not in (t or "%$#")), 0) for i, t, *_ in rows]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def by_id(df):
    found = {r.doc_id: r for r in df.collect()}
    return found


def test_groups_of_near_copies(spark, rows, location):
    got = by_id(near_copies.group_near_copies(spark, location))
    want = {d: (f"{p:016x}", g) for d, p, g in plain_groups([(d, t) for d, t, *_ in rows])}
    assert {d: (r.fingerprint, r.component_id) for d, r in got.items()} == want


def test_mixed_sources(spark, rows, location):
    got = by_id(mixing.mix_sources(spark, location))
    words = {}
    for _, text, _, source, _ in rows:
        words[source] = words.get(source, 0) + len((text or "").split())
    order = sorted(s for s in words if s is not None) + [None]
    want = plain_targets(words, {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}, 1.5 * sum(words.values()))
    taken = dict.fromkeys(words, 0)
    for doc, text, _, source, _ in rows:
        r = got[doc]
        assert (r.size, r.source_size) == (len((text or "").split()), words[source]) and math.isclose(r.target, want[source], rel_tol=1e-6)
        assert 0 <= r.taken <= 2 * r.size
        taken[source] += r.taken
    assert len(got) == len(rows) and all(abs(taken[s] - want[s]) <= 1 for s in words)


def test_personal_data(spark, rows, location):
    got = by_id(personal_data.list_personal_data(spark, location))
    for doc, text, *_ in rows:
        spans, r = plain_spans(text or ""), got[doc]
        assert [r[f"n_{k}"] for k in personal_data.KINDS] == [sum(s[2] == k for s in spans) for k in personal_data.KINDS]
        listed = [f"{k}:{a}:{b}" for a, b, k in spans]
        assert r.base_sha256 == hashlib.sha256(",".join(listed).encode()).hexdigest() and set(listed) <= set(r.spans.split(",")) | {""}


def test_quality_scores(spark, rows, location):
    got = by_id(quality_model.score_documents(spark, location))
    assert len(got) == len(rows)
    held = {d: zlib.crc32(str(d).encode()) % 3 == 1 for d in got}
    assert all(r.held_out == held[d] and 0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for d, r in got.items())
    judged = [r.predicted == ("%$#" not in text) for d, text, *_ in rows if held[d] and len((text or "").split()) > 5 for r in [got[d]]]
    assert len(judged) > 50 and np.mean(judged) > 0.95


def test_scores_follow_the_densities():
    rng = np.random.default_rng(2)
    width = quality_model.STATISTICS
    x = rng.normal(size=(400, width)) @ rng.normal(size=(width, width)) * 0.3
    y = rng.integers(0, 2, 400)
    x[y == 1] += 0.2
    model = quality_model.fit(x, y)
    logs = []
    for c in (0, 1):
        half = np.linalg.inv(model.factors[c])
        cov, away = half @ half.T, x - x[y == c].mean(axis=0)
        density = -0.5 * np.einsum("ni,ij,nj->n", away, np.linalg.inv(cov), away) - 0.5 * np.linalg.slogdet(cov)[1]
        logs.append(density + np.log(((y == c).sum() + 1) / (len(y) + 2)))
        own = np.cov(x[y == c].T, bias=True)
        assert np.abs(cov - own).max() < 0.5 * np.abs(own).max()  # shrunk, not another shape
    assert np.allclose(model.score(x), 1 / (1 + np.exp(logs[0] - logs[1])), atol=1e-6)


def test_shards(spark, rows, location):
    got = by_id(sharding.shard_documents(spark, location))
    shards = {}
    for doc, text, *_ in rows:
        r, data = got[doc], (text or "").encode()
        assert (r["size"], r.text_crc32) == (len(data) + 8, zlib.crc32(data)) and 0 <= r.shard <= 23
        shards.setdefault(r.shard, []).append(r.slot)
    assert len(got) == len(rows) and all(sorted(slots) == list(range(len(slots))) for slots in shards.values())
    assert {r.law for r in got.values()} == {"bytes"}


def test_quality_rules(spark, rows, location):
    got = by_id(quality_rules.judge_documents(spark, location))
    for doc, text, *_ in rows:
        r, (n, *rest) = got[doc], plain_counts(text or "")
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (n, *rest)
        assert r.base_failed == (n < 50 or 100 * rest[3] > 50 * n) and r.kept == (not r.base_failed and "%$#" not in text)


def test_pieces(spark, rows, location):
    peer = sentencepiece.SentencePieceProcessor(model_file=pieces.default_model())
    got = by_id(pieces.encode_corpus(spark, location))
    for doc, text, *_ in rows:
        assert got[doc].tokens == peer.encode(text or "") and got[doc].n_tokens == len(got[doc].tokens) and got[doc].agrees and got[doc].restored


@pytest.mark.parametrize("broadcast", [100_000, 0])
def test_archived_pages(spark, tmp_path, broadcast, monkeypatch):
    monkeypatch.setattr(warc, "BROADCAST_PAYLOADS", broadcast)
    html = ["<p>made up</p>" * 100, "é" * 700, "short", None, ""]
    pages = [(i, f"http://site.test/{i}", html[i % 5] if i % 3 else f"{i} " * 400) for i in range(60)]
    spark.createDataFrame(pages, "page_id long, url string, html string").repartition(2).write.parquet(f"{tmp_path}/pages.parquet")
    got = {r.page_id: tuple(r)[1:] for r in warc.archive_pages(spark, str(tmp_path)).collect()}
    last = {h: i for i, _, h in pages}
    for i, _, text in pages:
        data = (text or "").encode()
        revisit = len(data) >= 1000 and last[text] != i
        assert got[i] == (len(data), hashlib.sha1(data).hexdigest(), "revisit" if revisit else "response", last[text] if revisit else None)


def test_pipeline_stages(spark, rows, location):
    docs = spark.read.parquet(f"{location}/documents.parquet")
    stages = dict(corpus_pipeline.STAGES)
    good = stages["quality"](spark, docs, location)
    assert good.columns == docs.columns
    kept, long = {r.doc_id for r in good.collect()}, {d for d, t, *_ in rows if len((t or "").split()) > 20 and d < 5000}
    junk = {d for d, t, *_ in rows if "%$#" in (t or "")}
    assert len(kept & junk & long) < 0.05 * len(junk) and len((long - junk) - kept) < 0.05 * len(long)

    single = stages["near_copies"](spark, docs, location)
    groups = {d: g for d, _, g in plain_groups([(d, t) for d, t, *_ in rows])}
    assert single.columns == docs.columns and sorted(r.doc_id for r in single.collect()) == sorted(set(groups.values()))

    masked = {r.doc_id: r for r in stages["personal_data"](spark, docs, location).collect()}
    for doc, text, *_ in rows:
        new = masked[doc].text
        assert (new is None) == (text is None) and masked[doc].n_chars == (None if new is None else len(new))
        assert not plain_spans(new or "") and (new == text) == (not plain_spans(text or ""))

    mixed = stages["mix"](spark, docs, location)
    assert mixed.columns == docs.columns and {r.doc_id for r in mixed.collect()} <= {d for d, *_ in rows}
    coded = stages["encode"](spark, docs, location)
    assert coded.count() == len(rows) and coded.where("text is null" if "text" in coded.columns else "n_tokens < 0").count() == 0


def test_pipeline_leaves_its_result_only(spark, location):
    from circula.session import shared_dir
    from circula.sources.storage import list_dirs

    base = shared_dir(spark)
    before = set(list_dirs(spark, base)), set(list_dirs(spark, f"{base}/circula"))
    coded = corpus_pipeline.run(spark, location)
    assert coded.count() > 0 and coded.where("agrees and restored").count() == coded.count()
    new = [n for n in set(list_dirs(spark, base)) - before[0] if n.startswith("_scratch")]
    assert new == [] and len(set(list_dirs(spark, f"{base}/circula")) - before[1]) == 1
