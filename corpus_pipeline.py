"""Turns raw documents into token ids for training, in five stages.

Each stage takes `(spark, docs, location)` and returns a DataFrame; all but
the last keep the columns of `docs`. `run` writes every stage's result and
reads it back for the next one, so a lost executor costs one stage at most.
What the earlier stages wrote is deleted at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from circula.llm.mixing import repeated_documents
from circula.llm.near_copies import without_near_copies
from circula.llm.personal_data import mask_personal_data
from circula.llm.pieces import default_model, encode_documents
from circula.llm.quality_model import train, with_quality
from circula.session import run_dir, shared_dir
from circula.sources.storage import scratch_dir
from circula.sources.tables import table_path

LEAST_QUALITY = 0.5


def keep_good_documents(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Drops documents that the quality classifier, fitted on the table `labels`, scores low.

    NULL and empty texts are scored alike, as texts without words.
    """
    model = train(docs, spark.read.parquet(table_path(location, "labels")))
    rows = docs.select(F.struct("*").alias("row"), "text")
    return with_quality(rows, model).where(F.col("quality_score") >= LEAST_QUALITY).select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Keeps one document of each group of near-copies; all NULL, empty and blank texts are one group."""
    return without_near_copies(docs)


def mask_people(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Masks personal data in the texts; `n_chars` follows the new text. NULL texts stay NULL, with a NULL `n_chars`."""
    masked = mask_personal_data(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_by_weight(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Takes sources by their target weights; a document occurs as often as the mix repeats it.

    NULL and empty texts add no words to a source and are not repeated.
    """
    return repeated_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Token ids of every remaining text; NULL and empty texts have none."""
    return encode_documents(docs, default_model())


STAGES = [
    ("quality", keep_good_documents),
    ("near_copies", drop_near_copies),
    ("personal_data", mask_people),
    ("mix", mix_by_weight),
    ("encode", encode),
]


def run(spark: SparkSession, location: str) -> DataFrame:
    """All stages over the table `documents`; the result is read from its written files."""
    result = run_dir(spark, "corpus")
    docs = spark.read.parquet(table_path(location, "documents"))
    with scratch_dir(spark, shared_dir(spark)) as folder:
        for name, stage in STAGES:
            path = result if name == STAGES[-1][0] else f"{folder}/{name}"
            stage(spark, docs, location).write.parquet(path)
            docs = spark.read.parquet(path)
    return docs
