"""Document fingerprints that tell which paragraphs differ: invertible Bloom lookup sketches.

A sketch is a row of cells. Every paragraph digest is added to a few cells,
which hold a count, the exclusive or of the digests and that of their check
values. Subtracting two sketches cancels what the versions share, and peeling
cells with a single digest recovers the rest. If too much differs for the
number of cells, a larger sketch of both texts is tried.

A stored fingerprint is a small sketch, the number of digests, and the least
hash of the digests in each of some bins. Two stored fingerprints are enough
to tell how alike their texts are: exactly if their sketches can be peeled,
else by the share of bins that agree. Where the texts are at hand, larger
sketches take the place of that estimate.

Long paragraphs are cut at places that depend on the text around them only, so
an edit changes the pieces near it and no others.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from circula.llm.batches import text_slices
from circula.sources.tables import table_path

# Cells of a stored fingerprint, and how much larger each retry is.
CELLS = 12
GROWTH = 16
PLACES = 3
# Bins of the estimate for texts that differ in more than the cells can tell.
BINS = 64
# A paragraph is cut after about so many spaces: few enough that a short text on
# one line has several pieces, too many for pieces to be common phrases.
SPACES_PER_CUT = 4

_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5, 0x85EBCA77C2B2AE63], np.uint64)


_FINGERPRINT = np.dtype([("size", "<u4"), ("least", "<u2", BINS), ("count", "<i4", CELLS), ("keys", "<u8", CELLS), ("checks", "<u4", CELLS)])


def _mix(values: np.ndarray, which: int) -> np.ndarray:
    """One of a few independent hashes of 64-bit values."""
    x = (values ^ (values >> np.uint64(31))) * _MIX[which]
    x = (x ^ (x >> np.uint64(29))) * _MIX[(which + 1) % len(_MIX)]
    return x ^ (x >> np.uint64(32))


def digests(texts: list[bytes]) -> list[np.ndarray]:
    """Per text, distinct 64-bit digests of its paragraphs; the nth repetition of one has its own."""
    if not any(texts):
        return [np.empty(0, np.uint64) for _ in texts]
    joined = b"\n".join(texts) + b"\n"
    data, view = np.frombuffer(joined, np.uint8), memoryview(joined)
    text_ends = np.cumsum([len(t) + 1 for t in texts]) - 1
    text_starts = np.r_[0, text_ends[:-1] + 1]
    spaces = np.flatnonzero(data == 32)
    spaces = spaces[spaces - text_starts[np.searchsorted(text_ends, spaces)] >= 4]
    around = sum((data[spaces - k].astype(np.uint64) << np.uint64(8 * (k - 1)) for k in range(1, 5)), np.zeros(len(spaces), np.uint64))
    ends = np.sort(np.r_[np.flatnonzero(data == 10), spaces[_mix(around, 0) % np.uint64(SPACES_PER_CUT) == 0]])
    starts = np.r_[0, ends[:-1] + 1]
    owner = np.searchsorted(text_ends, ends)
    own = (text_ends > text_starts)[owner]  # an empty text has no paragraph
    owner = owner[own]
    found = np.array([xxhash.xxh3_64_intdigest(view[a:b]) for a, b in zip(starts[own].tolist(), ends[own].tolist())], np.uint64)
    order = np.lexsort((found, owner))
    found, place = found[order], np.arange(len(found))
    new = np.r_[True, (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])]
    nth = place - np.maximum.accumulate(np.where(new, place, 0))
    keys = np.where(nth > 0, _mix(found + nth.astype(np.uint64), 3), found)
    return np.split(keys, np.searchsorted(owner, np.arange(1, len(texts))))


def _check(keys: np.ndarray) -> np.ndarray:
    return _mix(keys, 4) & np.uint64(0xFFFFFFFF)


class Sketches:
    """Sketches of one size for many texts at once: arrays of shape (texts, cells)."""

    def __init__(self, count: np.ndarray, keys: np.ndarray, checks: np.ndarray):
        self.count, self.keys, self.checks = count, keys, checks

    @staticmethod
    def places(keys: np.ndarray, cells: int) -> np.ndarray:
        """The cells of each digest, one in every third of the sketch."""
        part = cells // PLACES
        return np.stack([(_mix(keys, k) % np.uint64(part)).astype(np.int64) + k * part for k in range(PLACES)])

    @classmethod
    def of(cls, keys: np.ndarray, owner: np.ndarray, texts: int, cells: int) -> Sketches:
        """`owner` gives the text of each digest."""
        sketch = cls(np.zeros(texts * cells, np.int32), np.zeros(texts * cells, np.uint64), np.zeros(texts * cells, np.uint64))
        sketch._add(keys, owner, np.ones(len(keys), np.int32), cells)
        return cls(*(x.reshape(texts, cells) for x in (sketch.count, sketch.keys, sketch.checks)))

    def _add(self, keys: np.ndarray, owner: np.ndarray, signs: np.ndarray, cells: int) -> np.ndarray:
        """Adds digests, or takes them out with sign -1; returns the cells changed."""
        at = (owner * cells + self.places(keys, cells)).ravel()
        np.add.at(self.count, at, np.tile(signs, PLACES))
        np.bitwise_xor.at(self.keys, at, np.tile(keys, PLACES))
        np.bitwise_xor.at(self.checks, at, np.tile(_check(keys), PLACES))
        return at

    def minus(self, other: Sketches) -> Sketches:
        return Sketches(self.count - other.count, self.keys ^ other.keys, self.checks ^ other.checks)

    def peel(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Recovers the digests of differences: keys, signs, owners, and whether each text is done.

        A sign is 1 for a digest of the first version and -1 for one of the second.
        """
        texts, cells = self.count.shape
        rest = Sketches(self.count.ravel().copy(), self.keys.ravel().copy(), self.checks.ravel().copy())
        found = [(np.empty(0, np.uint64), np.empty(0, np.int32), np.empty(0, np.int64))]
        touched = np.arange(len(rest.count))
        for _ in range(4 * cells):  # each round peels something, or ends
            pure = touched[np.abs(rest.count[touched]) == 1]
            pure = pure[rest.checks[pure] == _check(rest.keys[pure])]
            if not len(pure):
                break
            keys, signs, owner = rest.keys[pure], rest.count[pure], pure // cells
            order = np.lexsort((keys, owner))  # a digest may be alone in several cells, and a cell touched twice
            new = np.r_[True, np.diff(keys[order]) != 0] | np.r_[True, np.diff(owner[order]) != 0]
            keys, signs, owner = (x[order][new] for x in (keys, signs, owner))
            found.append((keys, signs, owner))
            touched = rest._add(keys, owner, -signs, cells)
        done = ~((rest.count != 0) | (rest.keys != 0)).reshape(texts, cells).any(axis=1)
        return *map(np.concatenate, zip(*found)), done


def _flat(lists: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    return np.concatenate([np.empty(0, np.uint64), *lists]), np.repeat(np.arange(len(lists)), [len(x) for x in lists])


def differences(old: list[np.ndarray], new: list[np.ndarray], cells: int = CELLS) -> list[tuple[np.ndarray, np.ndarray]]:
    """Per pair of versions, the digests only in the first and only in the second.

    Pairs that a sketch cannot tell apart are tried again with more cells.
    """
    result: list = [None] * len(old)
    left = np.arange(len(old))
    while len(left):
        sketch = lambda side: Sketches.of(*_flat([side[i] for i in left]), len(left), cells)
        keys, signs, owner, done = sketch(old).minus(sketch(new)).peel()
        order = np.argsort(owner, kind="stable")
        keys, signs = keys[order], signs[order]
        ends = np.searchsorted(owner[order], np.arange(len(left) + 1))
        for k in np.flatnonzero(done):
            own, sign = keys[ends[k]:ends[k + 1]], signs[ends[k]:ends[k + 1]]
            result[left[k]] = (own[sign > 0], own[sign < 0])
        left, cells = left[~done], cells * GROWTH
    return result


def fingerprints(texts: list[np.ndarray]) -> list[str]:
    """A printable fingerprint of each text, given by its digests."""
    keys, owner = _flat(texts)
    sketch = Sketches.of(keys, owner, len(texts), CELLS)
    least = np.full(len(texts) * BINS, 0xFFFF, np.uint16)
    spread = _mix(keys, 2)
    np.minimum.at(least, owner * BINS + (spread % np.uint64(BINS)).astype(np.int64), (spread >> np.uint64(32)).astype(np.uint16) & np.uint16(0xFFFE))
    packed = np.zeros(len(texts), _FINGERPRINT)
    packed["size"], packed["least"] = [len(t) for t in texts], least.reshape(-1, BINS)
    packed["count"], packed["keys"], packed["checks"] = sketch.count, sketch.keys, sketch.checks
    return [base64.b64encode(row.tobytes()).decode() for row in packed]


def _shares(old: list[np.ndarray], changes: list[tuple[np.ndarray, np.ndarray]]) -> list[float]:
    """Per pair of versions, the digests in both among all of their digests; 1 for two empty texts."""
    shared = [len(a) - len(gone) for a, (gone, _) in zip(old, changes)]
    return [n / (n + len(gone) + len(come)) if n or len(gone) or len(come) else 1.0 for n, (gone, come) in zip(shared, changes)]


def likeness(first: list[str], second: list[str], texts: tuple[list[np.ndarray], list[np.ndarray]] | None = None) -> np.ndarray:
    """Shared paragraphs among all paragraphs of two texts, 0 to 1, from their fingerprints.

    Exact for texts that differ in a few paragraphs only. If more differ, larger
    sketches of both texts give the exact share where `texts` has their digests;
    from the fingerprints alone it is an estimate with a standard error of 0.06
    at most. Two empty texts are alike.
    """
    a, b = (np.frombuffer(b"".join(map(base64.b64decode, side)), _FINGERPRINT) for side in (first, second))
    sketch = lambda side: Sketches(side["count"], side["keys"], side["checks"].astype(np.uint64))
    _, signs, owner, done = sketch(a).minus(sketch(b)).peel()
    gone = np.bincount(owner[signs > 0], minlength=len(a))
    come = np.bincount(owner[signs < 0], minlength=len(a))
    shared = a["size"].astype(np.int64) - gone
    exact = np.where(shared + gone + come > 0, shared / np.maximum(shared + gone + come, 1), 1.0)
    if texts:
        left = np.flatnonzero(~done)
        old, new = ([side[i] for i in left] for side in texts)
        exact[left] = _shares(old, differences(old, new, CELLS * GROWTH))
        return exact
    used = (a["least"] != 0xFFFF) | (b["least"] != 0xFFFF)
    estimate = (used & (a["least"] == b["least"])).sum(1) / np.maximum(used.sum(1), 1)
    return np.where(done, exact, estimate)


def compare_versions(pairs: DataFrame) -> DataFrame:
    """`(doc_id, removed, added, likeness)` for `pairs(doc_id, old_text, new_text)`.

    `removed` and `added` hold the digests of all differing paragraphs, and
    `likeness` is the exact share of common ones. NULL texts
    count as empty; repeated rows each give a row; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "old_text"):
            old, new = (digests([(t or "").encode() for t in part[c].to_pylist()]) for c in ("old_text", "new_text"))
            found = differences(old, new)
            lists = [pa.array([d[side].view(np.int64) for d in found], pa.list_(pa.int64())) for side in (0, 1)]
            yield pa.RecordBatch.from_arrays([part["doc_id"], *lists, pa.array(_shares(old, found), pa.float64())], ["doc_id", "removed", "added", "likeness"])

    return pairs.select(F.col("doc_id").cast("long"), "old_text", "new_text").mapInArrow(
        run, "doc_id long, removed array<long>, added array<long>, likeness double")


def with_next(docs: DataFrame) -> DataFrame:
    """Lays `docs(doc_id, text)` out so that every document is followed by the next one by doc_id.

    Documents are cut into ranges of doc_id, a task each and sorted. The first
    document of a range is also sent behind the last one of the range before,
    marked `guest`; the very first follows the very last. Rows without a doc_id come
    last, and rows with the same doc_id lie in the order of a hash of the text.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    ids = docs.select("doc_id")
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    firsts = [r[0] for r in ids.where("doc_id is not null").repartitionByRange(parts, "doc_id")
              .groupBy(F.spark_partition_id()).agg(F.min("doc_id").alias("first")).orderBy("first").select("first").collect()]
    starts = np.array(firsts or [0], np.int64)

    @F.arrow_udf("array<int>")
    def ranges(doc_id: pa.Array) -> pa.Array:
        known = doc_id.is_valid().to_numpy(zero_copy_only=False)
        values = doc_id.fill_null(int(starts[-1])).to_numpy()
        own = np.maximum(np.searchsorted(starts, values, "right") - 1, 0)
        first = (starts[own] == values) & (known | (not firsts))
        return pa.array([[r, (r - 1) % len(starts)] if f else [r] for r, f in zip(own.tolist(), first)], pa.list_(pa.int32()))

    spread = docs.select("doc_id", "text", F.posexplode(ranges("doc_id")).alias("guest", "range"))
    return (spread.repartitionById(len(starts), "range")
            .sortWithinPartitions("guest", F.col("doc_id").asc_nulls_last(), F.xxhash64("text")))


def fingerprint_versions(docs: DataFrame) -> DataFrame:
    """Fingerprints each whole text and an edited version of it, and compares them.

    In the edited version the last quarter of the characters is replaced by as
    many from the start of the next document by doc_id. Returns `doc_id`,
    `n_chars`, `edited_sha256`, both fingerprints, and the exact likeness (0 to 1)
    to the edited version and to the next document. NULL texts count as empty.
    """

    def rows(texts: list[str], ids: list[int | None]) -> pa.RecordBatch:
        edited = []
        for text, following in zip(texts, texts[1:]):
            changed = len(text) // 4
            edited.append((text[:len(text) - changed] + following[:changed]).encode())
        found, changed_to = digests([t.encode() for t in texts]), digests(edited)
        known, new = fingerprints(found), fingerprints(changed_to)
        old = known[:-1]
        return pa.RecordBatch.from_arrays(
            [pa.array(ids[:-1], pa.int64()), pa.array([len(t) for t in texts[:-1]], pa.int64()),
             pa.array([hashlib.sha256(t).hexdigest() for t in edited]), pa.array(old), pa.array(new),
             pa.array(likeness(old, new, (found[:-1], changed_to))), pa.array(likeness(old, known[1:], (found[:-1], found[1:])))],
            ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, ids, over = [], [], False
        for part in text_slices(batches):
            for text, doc_id, guest in zip(*(part[c].to_pylist() for c in ("text", "doc_id", "guest"))):
                if not over:
                    texts.append(text or "")
                    ids.append(doc_id)
                over = over or guest == 1  # only the first guest follows the last document
            if len(texts) > 1:
                yield rows(texts, ids)
                texts, ids = texts[-1:], ids[-1:]

    return with_next(docs).mapInArrow(
        run, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")


def fingerprint_documents(spark: SparkSession, location: str) -> DataFrame:
    """Fingerprints of all documents and of an edited version of each."""
    return fingerprint_versions(spark.read.parquet(table_path(location, "documents")).select("doc_id", "text"))
