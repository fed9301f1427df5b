"""Quality counts against plain Python, and the classifier on held-out made-up texts."""

import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from circula.llm.quality_model import fit, held_out, statistics, train, with_quality
from circula.llm.quality_rules import cascade_order, first_rejection, judge

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text):
    words = WORD.findall(text)
    windows = list(zip(words, words[1:], words[2:]))
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered)


def test_counts_equal_plain_python(spark):
    rnd = random.Random(4)
    texts = ["".join(rnd.choices(["a ", "b ", "é", "\n", "x# ", "\t", "|", "\x0b", " ", "long "], k=rnd.randint(0, 200))) for _ in range(150)]
    texts += [None, "", " ", "a", "a b c", "a b c d", "a a a a", "w " * 20_000, "x y z\n" * 60]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string").selectExpr("*", "1 as n_words", "2 as kept", "'r' as row")
    got = judge(docs).collect()
    assert len(got) == len(texts)
    for r in got:
        n, *rest = plain_counts(texts[r.row.doc_id] or "")
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (n, *rest)
        assert r.base_failed == (n < 50 or 100 * rest[3] > 50 * n) and not (r.base_failed and r.kept)
    assert judge(docs.limit(0)).collect() == []


def test_order_changes_no_verdict(spark):
    rows = spark.range(1000).selectExpr("id as n_words")
    rejects = {"few": F.col("n_words") < 10, "most": F.col("n_words") > 100}
    assert sorted(cascade_order(rows, rejects)) == ["few", "most"]
    for order in (["few", "most"], ["most", "few"]):
        assert rows.where(first_rejection(rejects, order).isNull()).count() == 91


def test_classifier_on_held_out_texts(spark):
    # Made-up texts: prose of random words, and the same with symbols or repeated words.
    rnd = random.Random(8)
    rows = []
    for i in range(900):
        words = ["".join(rnd.choices("aeiounrst", k=rnd.randint(2, 9))) for _ in range(rnd.randint(20, 200))]
        good = i % 4 != 0
        rows.append((i, " ".join(words) if good else " ".join(w + "%%%" for w in words) if i % 8 else " ".join(words[:3] * 40), int(good)))
    rows += [(None, "no id", 1), (9001, None, 1), (9002, "", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    docs, labels = table.select("doc_id", "text"), table.select("doc_id", "quality")
    model = train(docs, labels)
    scored = with_quality(docs, model).join(labels, "doc_id").where(held_out() & (F.col("doc_id") < 900)).collect()
    assert len(scored) > 200 and np.mean([(r.quality_score >= 0.5) == r.quality for r in scored]) > 0.97
    everything = with_quality(docs, train(docs, labels.limit(0))).collect()
    assert len(everything) == len(rows) and all(0 <= r.quality_score <= 1 for r in everything)


def test_constant_statistics_stay_finite():
    x = np.array([statistics(b"same text")] * 5)
    assert np.isfinite(fit(x, np.array([0, 1, 1, 1, 1])).score(x)).all()
