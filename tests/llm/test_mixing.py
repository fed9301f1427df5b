"""Mixed words against a plain water-filling, on made-up sources."""

import math

from circula.llm.mixing import mix, repeated_documents


def plain_targets(words, weights, budget, epochs=2):
    """Raises the water level until all sources are at their share or their cap."""
    low, high = 0.0, 1e12
    for _ in range(200):
        level = (low + high) / 2
        total = sum(min(epochs * w, level * weights[s]) for s, w in words.items())
        low, high = (level, high) if total < budget else (low, level)
    return {s: min(epochs * w, low * weights[s]) for s, w in words.items()}


def test_mix_meets_its_targets(spark):
    rows = [(i, "w " * (1 + i * 7 % 90), "é" if i % 3 == 0 else ("a", "b", None, "z")[i % 4]) for i in range(900)]
    rows += [(1000, None, "a"), (1001, "", "b"), (1002, "long " * 20_000, "b"), (5, "again again", "a"), (5, "again again", "a"), (None, "no id", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr("*", "1 as size", "2 as whole", "'x' as row")
    got = mix(docs.repartition(6)).collect()
    assert len(got) == len(rows)
    words = {}
    for _, text, source in rows:
        words[source] = words.get(source, 0) + len((text or "").split())
    order = sorted(s for s in words if s is not None) + [None]
    want = plain_targets(words, {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}, 1.5 * sum(words.values()))
    taken = {s: 0 for s in words}
    for r in got:
        assert r.whole * r.size + r.part <= 2 * r.size and math.isclose(r.target, want[r.row.source], rel_tol=1e-6)
        taken[r.row.source] += r.whole * r.size + r.part
    assert all(abs(taken[s] - want[s]) <= 1 for s in words)
    again = mix(docs.repartition(2)).collect()
    key = lambda r: (str(r.row), r.whole, r.part)
    assert sorted(map(key, got)) == sorted(map(key, again))
    repeated = repeated_documents(docs)
    assert repeated.columns == docs.columns and repeated.count() > len(rows)
    assert mix(docs.limit(0)).collect() == []
