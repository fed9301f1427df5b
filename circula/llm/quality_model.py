"""A quality score for documents from a regularised quadratic discriminant.

Each class of labelled documents is a normal distribution over transformed
statistics of the text. The covariances are shrunk towards the pooled one and
towards its diagonal, so rare classes and constant statistics stay invertible.
The score compares the two log densities, from Mahalanobis distances to the
cached Cholesky factors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from circula.llm.batches import text_slices, utf8
from circula.sources.tables import table_path

# Labelled rows that the model is fitted on at most, picked by hash of the id.
TRAIN_ROWS = 20_000
SHRINK_TO_POOLED = 0.1
SHRINK_TO_DIAGONAL = 0.1
LEAST_VARIANCE = 0.01

SYMBOLS = b"#*$%&|<>"
CAPITALS = bytes(range(65, 91))
LETTERS = CAPITALS + bytes(range(97, 123))
DIGITS = bytes(range(48, 58))
STATISTICS = 9


def statistics(text: bytes) -> tuple[float, ...]:
    """Transformed statistics of a whole UTF-8 text; the empty text has them too."""
    share = lambda part, whole: (part + 0.1) / (whole + 1.0)
    count = lambda characters: len(text) - len(text.translate(None, characters))
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    n = len(words)
    return (
        np.log1p(n),
        np.log(share(count(SYMBOLS), n)),
        np.log(share(text.count(b"!"), n)),
        np.log(share(count(CAPITALS), count(LETTERS))),
        np.log(share(count(DIGITS), len(text))),
        np.log(share(len(text), n)),
        share(n - len(set(words)), n),
        share(n - 1 - len(set(zip(words, words[1:]))), n) if n else 0.1,
        share(len(lines) - len(set(lines)), len(lines)),
    )


@dataclass(frozen=True)
class Discriminant:
    """Class means, inverse Cholesky factors of the covariances, and log weights (0: low, 1: high)."""

    means: np.ndarray
    factors: np.ndarray
    constants: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of statistics."""
        away = np.einsum("cij,cnj->cni", self.factors, x[None] - self.means[:, None])
        low, high = self.constants[:, None] - 0.5 * (away ** 2).sum(axis=2)
        return 1 / (1 + np.exp(np.clip(low - high, -700, 700)))


def fit(x: np.ndarray, y: np.ndarray) -> Discriminant:
    """Fits both classes. A class without rows takes the pooled shape and loses by its weight."""
    width = STATISTICS
    centre = x.mean(axis=0) if len(x) else np.zeros(width)
    groups = [x[y == c] for c in (0, 1)]
    means = np.array([g.mean(axis=0) if len(g) else centre for g in groups])
    scatters = [(g - m).T @ (g - m) for g, m in zip(groups, means)]
    pooled = sum(scatters) / max(1, len(x))
    factors, constants = [], []
    for g, scatter in zip(groups, scatters):
        own = (scatter + width * pooled) / (len(g) + width)
        own = (1 - SHRINK_TO_POOLED) * own + SHRINK_TO_POOLED * pooled
        own = (1 - SHRINK_TO_DIAGONAL) * own + SHRINK_TO_DIAGONAL * np.diag(np.diag(own)) + LEAST_VARIANCE * np.eye(width)
        lower = np.linalg.cholesky(own)
        factors.append(np.linalg.inv(lower))
        constants.append(np.log((len(g) + 1) / (len(x) + 2)) - np.log(np.diag(lower)).sum())
    return Discriminant(means, np.array(factors), np.array(constants))


def held_out() -> Column:
    """Marks the third of documents whose labels are never learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, max_rows: int = TRAIN_ROWS) -> Discriminant:
    """Fits on at most `max_rows` labelled documents outside the held-out third.

    Rows without a label, id or text are left out. If an id has several
    labels, the lowest counts. Only the statistics reach the driver.
    """
    known = (labels.where(~held_out() & F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
             .groupBy("doc_id").agg(F.min("quality").alias("quality"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    texts = docs.where("text is not null").select("doc_id", "text").join(F.broadcast(known), "doc_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            rows = pa.array([statistics(t) for t in utf8(part["text"])], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([part["doc_id"], rows, part["quality"].cast(pa.int32())], ["doc_id", "x", "quality"])

    found = texts.mapInArrow(run, "doc_id long, x array<double>, quality int")
    rows = sorted(found.groupBy("doc_id").agg(F.min("x").alias("x"), F.min("quality").alias("quality")).collect())  # one per label, if ids repeat
    x = np.array([r.x for r in rows]).reshape(-1, STATISTICS)
    return fit(x, np.array([r.quality for r in rows], int))


def with_quality(docs: DataFrame, model: Discriminant) -> DataFrame:
    """`docs` with `quality_score` from 0 to 1, from the whole text alone; NULL counts as empty."""

    @F.pandas_udf("double")
    def scored(texts):
        encoded = (t.encode() if isinstance(t, str) else b"" for t in texts)
        return pd.Series(model.score(np.array([statistics(t) for t in encoded]).reshape(-1, STATISTICS)))

    return docs.withColumn("quality_score", scored("text"))


def score_documents(spark: SparkSession, location: str) -> DataFrame:
    """Scores every document; labels are learned outside the held-out third only."""
    docs = spark.read.parquet(table_path(location, "documents")).select("doc_id", "text")
    model = train(docs, spark.read.parquet(table_path(location, "labels")))
    scored = with_quality(docs, model)
    return scored.select("doc_id", held_out().alias("held_out"), F.col("quality_score").alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))
