"""Near-duplicate documents by SimHash, with candidates found at covering-code anchors.

A document's 64-bit fingerprint holds, per bit, the majority over the hashes
of its word shingles. Two fingerprints link when they differ in at most
`MAX_DISTANCE` bits. To find links without comparing all pairs, a fingerprint
is cut into two 32-bit halves: of two linked fingerprints, one half differs in
at most one bit. The anchors of a half are the words of a code that covers it
with radius 1 (the Hamming code of length 31, and one free bit). A half is
sent to every anchor within radius + 1, so both halves of a pair meet at the
anchor nearest to either, and fingerprints are compared there only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from circula.llm.batches import text_slices, utf8
from circula.operators.components import connected_components
from circula.session import shared_dir
from circula.sources.tables import table_path

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42

# Members of an anchor compared in one piece. An anchor that is expected to
# hold more is laid out as a grid of pieces over several tasks.
ANCHOR_PIECE = 20_000
# One fingerprint in so many is counted to find crowded anchors. The count
# only decides how comparisons are spread over tasks, never which are made.
CROWD_SAMPLE = 64
# Digests of 32 bytes that are broadcast at most, about 10 MB.
BROADCAST_KEYS = 200_000


def simhash(texts: list[bytes], shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """Unsigned 64-bit fingerprints of UTF-8 texts.

    Words are runs of characters other than ASCII white space, with A-Z
    lower-cased. A text with fewer words than a shingle is one shingle; one
    without words has fingerprint zero.
    """
    hashes, counts = [], []
    for text in texts:
        words = text.lower().split()
        if len(words) >= shingle_words:
            shingles = zip(*(words[i:] for i in range(shingle_words)))
            own = [xxhash.xxh64_intdigest(b" ".join(s), HASH_SEED) for s in shingles]
        else:
            own = [xxhash.xxh64_intdigest(b" ".join(words), HASH_SEED)] if words else []
        counts.append(len(own))
        hashes += own
    prints = np.zeros(len(texts), np.uint64)
    n = np.array(counts, np.int64)
    full = np.flatnonzero(n)
    if len(full):
        values = np.array(hashes, np.uint64)
        starts = (np.cumsum(n) - n)[full]
        for bit in range(64):
            ones = np.add.reduceat((values >> np.uint64(bit)) & np.uint64(1), starts, dtype=np.int64)
            prints[full] |= (2 * ones > n[full]).astype(np.uint64) << np.uint64(bit)
    return prints


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """`(doc_id, fingerprint)` of every row; the fingerprint is a signed long with the same bits.

    `doc_id` may be of any type.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            prints = simhash(utf8(part["text"]), shingle_words).view(np.int64)
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(prints)], ["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(run, StructType([docs.schema["doc_id"], StructField("fingerprint", LongType())]))


def _anchors(half: Column) -> Column:
    """All anchors within distance 2 of a 32-bit half (a long), as an array of longs.

    Bits 1 to 31 form the Hamming code: the exclusive or of the positions of
    set bits is zero for a code word, and else the position whose flip gives
    the nearest one. Code words at distance 2 flip two positions with that
    exclusive or. The free bit may differ only beside the nearest word.
    """
    checks = [sum(1 << (p - 1) for p in range(1, 32) if p >> j & 1) for j in range(5)]
    syndrome = sum(((F.bit_count(half.bitwiseAND(F.lit(m))) % 2) * (1 << j) for j, m in enumerate(checks)), F.lit(0))

    def around(known: Column) -> Column:
        s, bits = known["s"], known["half"]
        flip = lambda p: F.when(p > 0, F.call_function("shiftleft", F.lit(1).cast("long"), p - 1)).otherwise(F.lit(0).cast("long"))
        nearest = bits.bitwiseXOR(flip(s))
        pairs = F.filter(F.sequence(F.lit(1), F.lit(31)), lambda p: (s > 0) & (p < p.bitwiseXOR(s)))
        return F.concat(F.array(nearest, nearest.bitwiseXOR(F.lit(1 << 31))),
                        F.transform(pairs, lambda p: bits.bitwiseXOR(flip(p)).bitwiseXOR(flip(p.bitwiseXOR(s)))))

    return F.transform(F.array(F.struct(syndrome.cast("int").alias("s"), half.alias("half"))), around)[0]


def _at_anchors(prints: DataFrame) -> DataFrame:
    """Every fingerprint once per anchor of either half; `anchor` also tells the half."""
    low = F.col("fingerprint").bitwiseAND(F.lit(0xFFFFFFFF))
    high = F.shiftrightunsigned("fingerprint", 32)
    anchors = F.concat(_anchors(low), F.transform(_anchors(high), lambda a: a.bitwiseOR(F.lit(1 << 32))))
    return prints.select("fingerprint", "first_doc", F.explode(anchors).alias("anchor"))


def _links_of_group(prints: np.ndarray, docs: np.ndarray, max_distance: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """A spanning forest of the links within one anchor's fingerprints: fewer links than members."""
    found = []
    waiting_prints, waiting_docs = prints, docs
    while len(waiting_prints) > 1:
        queue = [(waiting_prints[0], waiting_docs[0])]
        waiting_prints, waiting_docs = waiting_prints[1:], waiting_docs[1:]
        while queue and len(waiting_prints):
            fingerprint, doc = queue.pop()
            near = np.bitwise_count(waiting_prints ^ fingerprint) <= max_distance
            if near.any():
                found.append((np.full(int(near.sum()), doc), waiting_docs[near]))
                queue += zip(waiting_prints[near], waiting_docs[near])
                waiting_prints, waiting_docs = waiting_prints[~near], waiting_docs[~near]
    return found


def _links_at_anchors(max_distance: int, pairwise: int = 8):
    """Compares fingerprints that share an anchor, in rows sorted by anchor and piece."""

    def compare(anchor: np.ndarray, piece: np.ndarray, prints: np.ndarray, docs: np.ndarray):
        new = np.flatnonzero(np.r_[True, (anchor[1:] != anchor[:-1]) | (piece[1:] != piece[:-1])])
        size = np.diff(np.r_[new, len(anchor)])
        left = np.repeat(np.where(size <= pairwise, size, 0), size) - (np.arange(len(anchor)) - np.repeat(new, size))
        found = []
        for step in range(1, pairwise):  # groups of a few members: all of them at once
            i = np.flatnonzero(left > step)
            i = i[np.bitwise_count(prints[i] ^ prints[i + step]) <= max_distance]
            found.append((docs[i], docs[i + step]))
        for at, n in zip(new[size > pairwise], size[size > pairwise]):
            found += _links_of_group(prints[at:at + n], docs[at:at + n], max_distance)
        return [np.concatenate(side) for side in zip(*found)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = None
        for batch in batches:
            columns = [c.to_numpy() for c in batch.columns]
            columns[2] = columns[2].view(np.uint64)
            if kept is not None:
                columns = [np.concatenate(c) for c in zip(kept, columns)]
            anchor, piece = columns[:2]
            last = np.flatnonzero((anchor != anchor[-1]) | (piece != piece[-1]))
            cut = last[-1] + 1 if len(last) else 0  # the last group may go on in the next batch
            if cut:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in compare(*(c[:cut] for c in columns))], ["a", "b"])
            kept = [c[cut:] for c in columns]
        if kept is not None:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in compare(*kept)], ["a", "b"])

    return run


def _in_pieces(members: DataFrame, piece_rows: int) -> DataFrame:
    """Adds `piece`, so that crowded anchors are compared by several tasks.

    The members of a crowded anchor fall into k groups by hash. There is a
    piece for each pair of groups, and a member goes to the k pieces of its
    group: every two members still meet.
    """
    sampled = members.where(F.pmod(F.xxhash64("fingerprint"), F.lit(CROWD_SAMPLE)) == 0)
    crowded = (sampled.groupBy("anchor").agg((F.count("*") * CROWD_SAMPLE).alias("n")).where(F.col("n") > piece_rows)
               .select("anchor", F.ceil(F.col("n") / piece_rows).cast("int").alias("groups")))
    own = F.pmod(F.hash("fingerprint"), F.col("groups"))
    pieces = F.when(F.col("groups").isNull(), F.array(F.lit(0).cast("long"))).otherwise(
        F.transform(F.sequence(F.lit(0), F.col("groups") - 1),
                    lambda g: F.least(g, own).cast("long") * F.col("groups") + F.greatest(g, own)))
    return members.join(crowded, "anchor", "left").select("anchor", F.explode(pieces).alias("piece"), "fingerprint", "first_doc")


def _linked(distinct: DataFrame, max_distance: int = MAX_DISTANCE, piece_rows: int = ANCHOR_PIECE) -> DataFrame:
    """`(fingerprint, component_id)` for `distinct(fingerprint, first_doc)`: the smallest `first_doc` reachable over links."""
    members = _in_pieces(_at_anchors(distinct), piece_rows)
    links = (members.repartition("anchor", "piece").sortWithinPartitions("anchor", "piece")
             .mapInArrow(_links_at_anchors(max_distance), "a long, b long"))
    roots = connected_components(links)
    return distinct.join(roots, distinct.first_doc == roots.node, "left").select(
        "fingerprint", F.coalesce("root", "first_doc").alias("component_id"))


def near_copy_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE,
                     piece_rows: int = ANCHOR_PIECE) -> DataFrame:
    """`(doc_id, fingerprint, component_id)` for every row of `docs(doc_id, text)`.

    `component_id` is the smallest doc_id reachable over links, the row's own
    included. `max_distance` may be 0 to 3, which the anchors cover. Equal
    texts have equal fingerprints and are one member, so groups of copies do
    not add comparisons. NULL texts count as empty; empty texts share the
    fingerprint zero. Repeated rows keep a row each. Rows without a doc_id
    make no links; their component is that of their fingerprint, or NULL.
    Other columns are ignored.
    """
    if not 0 <= max_distance <= 3:
        raise ValueError("the anchors cover distances of 0 to 3 bits")
    shared_dir(docs.sparkSession)
    prints = fingerprints(docs.select(F.col("doc_id").cast("long"), "text"), shingle_words).checkpoint()
    distinct = prints.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc")).checkpoint()
    groups = _linked(distinct, max_distance, piece_rows)
    return prints.join(groups, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def without_near_copies(docs: DataFrame) -> DataFrame:
    """Keeps one row per group of near-copies: the one with the smallest doc_id.

    Rows are told apart by doc_id and text together, so different texts with
    the same doc_id both stay. A row without a doc_id is kept only if no row of
    its group has one. NULL texts count as empty. Of rows with equal doc_id and
    text the first by its other columns, as JSON, stays.

    Which rows go is decided on digests. If few go, their digests are sent to
    the texts, else rows and digests are shuffled to meet; only rows whose
    doc_id and text repeat are grouped whole.
    """
    shared_dir(docs.sparkSession)
    doc_id = F.col("doc_id").cast("long")
    key = F.unhex(F.sha2(F.concat(F.coalesce(doc_id.cast("string"), F.lit("")), F.lit(":"), F.coalesce("text", F.lit(""))), 256))
    rows = docs.select(F.struct(doc_id.isNull().alias("unnamed"), doc_id.alias("doc_id"), key.alias("key")).alias("doc_id"), "text")
    prints = (fingerprints(rows).groupBy(F.col("doc_id").alias("row"), "fingerprint").agg(F.count("*").alias("n")).checkpoint())
    first = prints.groupBy("fingerprint").agg(F.min("row").alias("row")).checkpoint()
    groups = _linked(first.select("fingerprint", F.col("fingerprint").alias("first_doc")))
    kept = first.join(groups, "fingerprint").groupBy("component_id").agg(F.min("row").alias("row")).select("row.key", F.lit(True).alias("stays"))
    fate = prints.select("row.key", "n").join(kept, "key", "left").where("stays is null or n > 1").checkpoint()

    def small(keys: DataFrame) -> DataFrame:
        return F.broadcast(keys) if few else keys

    few = fate.count() <= BROADCAST_KEYS
    keyed = docs.select(F.struct("*").alias("row"), key.alias("key"))
    single = keyed.join(small(fate.select("key")), "key", "left_anti").select("row.*")
    repeated = keyed.join(small(fate.where("stays").select("key")), "key", "left_semi").groupBy("key").agg(F.min_by("row", F.to_json("row")).alias("row"))
    return single.unionByName(repeated.select("row.*"))


def group_near_copies(spark: SparkSession, location: str) -> DataFrame:
    """Groups all documents by SimHash; the fingerprint is given as 16 hex digits."""
    docs = spark.read.parquet(table_path(location, "documents"))
    return near_copy_groups(docs).withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
