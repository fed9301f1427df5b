"""Ranked search against plain scoring of every document for every query."""

import math
import random
import re
from collections import Counter

import pytest

from circula.llm import lexical_search
from circula.llm.lexical_search import rank_documents, rank_for_benchmark, share_sums, terms

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_terms(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def plain_ranking(docs, items, k=10):
    held = [(d, Counter(plain_terms(t))) for d, t in docs]
    n_docs, n_terms = sum(bool(c) for _, c in held), sum(c.total() for _, c in held)
    df = Counter(w for _, c in held for w in c)
    rows = []
    for item, text in items:
        scored = []
        for doc, c in held:
            m = 25 + (75 * c.total() * n_docs) // n_terms if n_terms else 25
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 8 * m))
                        for w in plain_terms(text) if w in c)
            if score > 0 and doc is not None:
                scored.append((-score, doc))
        rows += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scored)[:k], 1)]
    return sorted(rows)


@pytest.fixture(scope="module")
def tables():
    # Made-up texts over a small vocabulary, so that queries share many terms; some are odd.
    rnd = random.Random(11)
    words = [f"w{i}" for i in range(60)] + ["É", "straße", "x-y", "A1", "日本", " ", "a_b"]
    text = lambda n: " ".join(rnd.choices(words, weights=[1 / (i + 1) for i in range(len(words))], k=n))
    docs = [(i * 3 % 400, text(rnd.randint(1, 120))) for i in range(400)]
    docs += [(1000, None), (1001, ""), (1002, "w1 " * 50_000), (1003, docs[0][1]), (1004, docs[0][1]), (1004, docs[0][1]), (None, docs[0][1]), (1005, "-- \n")]
    items = [(i, text(rnd.randint(3, 30))) for i in range(40)] + [(50, None), (51, "unheard of"), (52, "W1 w1 w1 É"), (53, "w1 w2")]
    return docs, items


@pytest.mark.parametrize("pairs", [500_000, 300])
def test_ranking_equals_plain_scoring(spark, tables, pairs, monkeypatch):
    monkeypatch.setattr(lexical_search, "PASS_PAIRS", pairs * 5)
    monkeypatch.setattr(lexical_search, "SUM_BYTES", pairs * 100)
    docs, items = tables
    frame = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 as item_id", "2L as score").repartition(3)
    got = rank_documents(frame, spark.createDataFrame(items, "item_id long, text string"))
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect())) == plain_ranking(docs, items)


def test_benchmark_job_reads_the_tables(spark, tables, tmp_path):
    docs, items = tables
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert sorted(map(tuple, rank_for_benchmark(spark, str(tmp_path)).collect())) == plain_ranking(docs, items)


def test_empty_tables(spark, tables):
    docs = spark.createDataFrame(tables[0], "doc_id long, text string")
    items = spark.createDataFrame(tables[1], "item_id long, text string")
    assert rank_documents(docs.limit(0), items).collect() == []
    assert rank_documents(docs, items.limit(0)).collect() == []
    assert rank_documents(docs.where("text is null"), items).collect() == []


def test_shared_sums_keep_every_leaf_and_save_additions(tables):
    queries = [Counter(plain_terms(t)) for _, t in tables[1]]
    plan = share_sums([Counter({w.encode(): n for w, n in q.items()}) for q in queries])

    def leaves(node):
        if node < len(plan.leaves):
            return [plan.leaves[node]]
        a, b = plan.sums[node - len(plan.leaves)]
        return leaves(a) + leaves(b)

    for query, nodes in zip(queries, plan.queries):
        assert sorted(leaf for n in nodes for leaf in leaves(n)) == sorted((w.encode(), n) for w, n in query.items())
    apart = sum(max(0, len(q) - 1) for q in queries)
    assert len(plan.sums) + sum(max(0, len(n) - 1) for n in plan.queries) < 0.8 * apart


def test_terms_of_a_text_cut_in_pieces():
    text = "Grün-GRÜN a1_b2  x\x00y " * 20
    assert [w.decode() for words in terms(text.encode(), 7) for w in words] == plain_terms(text)
