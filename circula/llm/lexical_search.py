"""Ranks all documents for many query texts at once, sharing the sums that queries have in common.

A document's score for a query is a sum over the query's terms. Queries that
share terms share partial sums: pairs of summands that occur together in
several queries are replaced by one new summand, the most frequent first. This
gives a graph in which every node is the sum of two others. For a batch of
documents each node is computed once, and each query adds up what is left of
its own.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heapify, heappop, heappush, nsmallest
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from circula.llm.batches import text_slices, utf8
from circula.session import run_dir
from circula.sources.tables import table_path

# Queries are ranked in passes over the documents. A pass ends when the pairs of
# terms of its queries exceed this number, which bounds the graph and its search.
PASS_PAIRS = 500_000
# Bytes of partial sums held at once in a task.
SUM_BYTES = 32 * 1024 * 1024

# ASCII letters (lower-cased), digits and all bytes of other characters; else a space.
_TERM_BYTES = bytes(ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b >= 128 else 32 for b in range(256))


def terms(text: bytes, piece_bytes: int = 1024 * 1024) -> Iterator[list[bytes]]:
    """The terms of a UTF-8 text, in lists for pieces of about `piece_bytes`."""
    text, start = text.translate(_TERM_BYTES), 0
    while start < len(text):
        end = text.find(b" ", start + piece_bytes)
        end = len(text) if end < 0 else end
        yield text[start:end].split()
        start = end


@dataclass
class SharedSums:
    """Node i < `len(leaves)` is a leaf `(term, times)`; later nodes are sums of two earlier ones."""

    leaves: list[tuple[bytes, int]]
    sums: list[tuple[int, int]]
    queries: list[list[int]]


def share_sums(queries: list[Counter]) -> SharedSums:
    """Mines the summands that queries have in common."""
    number = {leaf: i for i, leaf in enumerate(sorted({leaf for q in queries for leaf in q.items()}))}
    left = [{number[leaf] for leaf in q.items()} for q in queries]
    users = Counter(node for nodes in left for node in nodes)
    together = defaultdict(set)
    for i, nodes in enumerate(left):
        for pair in combinations(sorted(n for n in nodes if users[n] > 1), 2):
            together[pair].add(i)
    waiting = [(-len(s), pair) for pair, s in together.items() if len(s) > 1]
    heapify(waiting)
    sums = []
    while waiting:
        count, pair = heappop(waiting)
        shared = together[pair]
        if len(shared) < 2:
            continue
        if len(shared) < -count:
            heappush(waiting, (-len(shared), pair))
            continue
        node = len(number) + len(sums)
        sums.append(pair)
        fresh = set()
        for i in list(shared):
            left[i] -= set(pair)
            for other in left[i]:
                for old in pair:
                    together.get((min(old, other), max(old, other)), set()).discard(i)
                if other >= len(number) or users[other] > 1:
                    together[other, node].add(i)
                    fresh.add((other, node))
            left[i].add(node)
        del together[pair]
        for new in fresh:
            if len(together[new]) > 1:
                heappush(waiting, (-len(together[new]), new))
    return SharedSums(list(number), sums, [sorted(nodes) for nodes in left])


def _occurrences(texts: list[bytes], number: dict[bytes, int]) -> tuple[list[int], np.ndarray, np.ndarray, np.ndarray]:
    """Terms per text, and `(text, term, times)` for every wanted term in every text."""
    lengths, found, counts = [], [], []
    for text in texts:
        length, before = 0, len(found)
        for words in terms(text):
            length += len(words)
            found += [n for n in map(number.get, words) if n is not None]
        lengths.append(length)
        counts.append(len(found) - before)
    keys = np.repeat(np.arange(len(texts)) * len(number), counts) + np.array(found, np.int64)
    keys, times = np.unique(keys, return_counts=True)
    return lengths, keys // max(len(number), 1), keys % max(len(number), 1), times


def _statistics(docs: DataFrame, number: dict[bytes, int]) -> tuple[int, int, np.ndarray]:
    """Documents with a term, terms in all, and documents per wanted term; each task adds up its own first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(number) + 2, np.int64)
        for part in text_slices(batches):
            lengths, _, term, _ = _occurrences(utf8(part["text"]), number)
            total[:-2] += np.bincount(term, minlength=len(number))
            total[-2:] += sum(n > 0 for n in lengths), sum(lengths)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["place", "n"])

    total = np.zeros(len(number) + 2, np.int64)
    for place, n in docs.select("text").mapInArrow(run, "place long, n long").groupBy("place").agg(F.sum("n")).collect():
        total[place] = n
    return int(total[-2]), int(total[-1]), total[:-2]


def _rank(plan: SharedSums, number: dict[bytes, int], weights: np.ndarray, n_docs: int, n_terms: int, k: int):
    """Scores batches of documents and keeps each query's k best of the task."""
    leaf_term = np.array([number[t] for t, _ in plan.leaves], np.int64)
    leaf_times = np.array([times for _, times in plan.leaves], np.int64)
    by_term = np.argsort(leaf_term, kind="stable")
    first = np.searchsorted(leaf_term[by_term], np.arange(len(number) + 1))
    nodes = len(plan.leaves) + len(plan.sums)

    def score(texts: list[bytes]) -> np.ndarray:
        lengths, text, term, tf = _occurrences(texts, number)
        m = np.array([25 + 75 * n * n_docs // max(n_terms, 1) for n in lengths], np.int64)
        value = weights[term] * (1_000_000_000 * tf // (1000 * tf + 8 * m[text]))
        sums = np.zeros((nodes, len(texts)), np.int64)
        uses = np.diff(first)[term]  # a term is a leaf for each number of times that queries hold it
        place = np.repeat(first[term] - np.cumsum(uses) + uses, uses) + np.arange(uses.sum())
        leaf = by_term[place]
        sums[leaf, np.repeat(text, uses)] = np.repeat(value, uses) * leaf_times[leaf]
        for node, (a, b) in enumerate(plan.sums, len(plan.leaves)):
            np.add(sums[a], sums[b], out=sums[node])
        return np.array([sums[own].sum(0) for own in plan.queries], np.int64).reshape(len(plan.queries), len(texts))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [[] for _ in plan.queries]
        least = np.ones(len(best), np.int64)
        for part in text_slices(batches):
            step = max(1, SUM_BYTES // (8 * nodes + 8))
            for at in range(0, part.num_rows, step):
                docs = part.slice(at, step)
                ids, scores = docs["doc_id"].to_numpy(), score(utf8(docs["text"]))
                possible = scores >= least[:, None]
                for query in np.flatnonzero(possible.any(1)):
                    own = possible[query]
                    best[query] = nsmallest(k, best[query] + list(zip((-scores[query][own]).tolist(), ids[own].tolist())))
                    if len(best[query]) == k:
                        least[query] = -best[query][-1][0]
        rows = [(query, doc, -score) for query, found in enumerate(best) for score, doc in found]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)] or [pa.array([], pa.int64())] * 3, ["query", "doc_id", "score"])

    return run


def _passes(queries: DataFrame) -> Iterator[list[tuple[int, Counter]]]:
    """Queries with the counts of their terms, as many at once as a pass takes."""
    block, pairs = [], 0
    for item, text in queries.toLocalIterator():
        held = Counter(w for words in terms((text or "").encode()) for w in words)
        if block and pairs + len(held) ** 2 // 2 > PASS_PAIRS:
            yield block
            block, pairs = [], 0
        block.append((item, held))
        pairs += len(held) ** 2 // 2
    yield block


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """`(item_id, rank, doc_id, score)`: the k best of `docs(doc_id, text)` for each row of `queries(item_id, text)`.

    Terms are runs of ASCII letters and digits and all other characters beyond
    ASCII; only A-Z are lower-cased. Scores are whole numbers in the manner of
    BM25: rare terms weigh more, repeats add less and less, and long documents
    count less. Only scores above 0 rank, and equal ones go to the smaller
    doc_id. NULL texts have no terms. Documents without a doc_id count in the
    statistics but are no results; repeated rows are documents of their own. Of
    queries that share an item_id the greatest text asks, and those without
    one are left out.

    The documents are read twice for each pass of queries, and only counts and
    each task's best are shuffled.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "ranked")
    asked = (queries.select(F.col("item_id").cast("long"), "text").where("item_id is not null")
             .groupBy("item_id").agg(F.max("text").alias("text")).orderBy("item_id"))
    for block in _passes(asked):
        number = {t: i for i, t in enumerate(sorted({t for _, held in block for t in held}))}
        n_docs, n_terms, df = _statistics(docs, number)
        weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * d + 1))) for d in df.tolist()], np.int64)
        plan = share_sums([held for _, held in block])
        named = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
        found = named.mapInArrow(_rank(plan, number, weights, n_docs, n_terms, k), "query long, doc_id long, score long")
        order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
        item = F.element_at(F.lit([i for i, _ in block]).cast("array<long>"), F.col("query").cast("int") + 1)
        best = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        best.select(item.alias("item_id"), "rank", "doc_id", "score").write.mode("append").parquet(folder)
    return spark.read.parquet(folder)


def rank_for_benchmark(spark: SparkSession, location: str) -> DataFrame:
    """The ten best of all documents for every benchmark item."""
    return rank_documents(spark.read.parquet(table_path(location, "documents")), spark.read.parquet(table_path(location, "benchmark")))
