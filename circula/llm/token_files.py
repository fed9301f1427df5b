"""Flat token files without an index: writing them, and counting the tokens of each document.

A flat file holds token ids of a fixed width, with a separator id at the end
of each document. Files are cut into blocks; every block is searched for
separators on its own, and a running maximum over the blocks' last separators
tells where the document that enters a block began.
"""

from __future__ import annotations

import base64
import os
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from circula.llm.batches import open_store, strings, text_slices
from circula.session import shared_dir
from circula.sources.storage import scratch_dir
from circula.sources.tables import table_path

# Where the byte-pair vocabulary lets a text be cut before pieces are merged.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SEPARATOR = 50256

BLOCK_TOKENS = 32 * 1024 * 1024
READ_TOKENS = 2 * 1024 * 1024


@lru_cache(maxsize=1)
def encoding(vocabulary: bytes) -> tiktoken.Encoding:
    """The encoding of a vocabulary file with lines of a base64 piece and its rank."""
    ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, vocabulary.splitlines())}
    return tiktoken.Encoding("documents", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def write_token_files(docs: DataFrame, folder: str, vocabulary: bytes) -> DataFrame:
    """Writes the token ids of all texts, 16 bits each, to one flat file per task.

    A separator follows each text; NULL and empty texts have no tokens before
    theirs. Returns `(doc_id, name, document)`, the file and place of each row.
    A repeated task leaves a file that no row names.
    """
    shared_dir(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_store(folder)
        store.create_dir(path)
        name, written, coder = f"{uuid.uuid4().hex}.bin", 0, encoding(vocabulary)
        with store.open_output_stream(f"{path}/{name}") as out:
            for part in text_slices(batches):
                for text in strings(part["text"]):
                    out.write(np.array([*coder.encode_ordinary(text), SEPARATOR], "<u2").tobytes())
                rows = part.num_rows
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array([name] * rows), pa.array(range(written, written + rows), pa.int64())],
                                                 ["doc_id", "name", "document"])
                written += rows

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, name string, document long").checkpoint()


def _separators(batches: Iterator[pa.RecordBatch], separator: int, width: int, read_tokens: int) -> Iterator[pa.RecordBatch]:
    """Positions of the separators in each block, in tokens from the start of the file."""
    for batch in batches:
        for row in batch.to_pylist():
            store, path = open_store(row["file"])
            found = [np.empty(0, np.int64)]
            with store.open_input_file(path) as source:
                for at in range(row["first"], row["last"], read_tokens):
                    size = min(read_tokens, row["last"] - at)
                    ids = np.frombuffer(source.read_at(size * width, at * width), f"<u{width}")
                    found.append(np.flatnonzero(ids == separator) + at)
            ends = np.concatenate(found)
            yield pa.RecordBatch.from_pylist([{"file": row["file"], "first": row["first"], "ends": ends}],
                                             pa.schema([("file", pa.string()), ("first", pa.int64()), ("ends", pa.list_(pa.int64()))]))


def document_lengths(spark: SparkSession, path: str, separator: int, width: int = 2, block_tokens: int = BLOCK_TOKENS,
                     read_tokens: int = READ_TOKENS) -> DataFrame:
    """`(file, document, n_tokens, complete)` for every document in the token files under `path`.

    `document` counts from 0 in each file, `n_tokens` leaves the separator out,
    and empty documents count. Tokens after a file's last separator are a last
    document with `complete` false. Ids are unsigned, little-endian and `width`
    bytes wide (1, 2, 4 or 8); a file that ends within an id stops the job. Empty
    files have no documents.
    """
    shared_dir(spark)
    cut = F.raise_error(F.concat(F.lit("not a whole number of tokens: "), "path"))
    tokens = F.when(F.col("length") % width != 0, cut.cast("long")).otherwise(F.floor(F.col("length") / width))
    files = spark.read.format("binaryFile").load(path).select(F.col("path").alias("file"), tokens.alias("tokens")).where("tokens > 0")
    blocks = files.select("file", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tokens") - 1, F.lit(block_tokens).cast("long"))).alias("first"),
                          F.col("tokens").alias("last")).withColumn("last", F.least("last", F.col("first") + block_tokens))
    spread = blocks.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")))
    found = spread.mapInArrow(lambda b: _separators(b, separator, width, read_tokens), "file string, first long, ends array<long>").checkpoint()

    earlier = Window.partitionBy("file").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    scan = found.select("file", "first", F.array_max("ends").alias("final"), F.size("ends").alias("n")).select(
        "file", "first", F.coalesce(F.max("final").over(earlier), F.lit(-1)).alias("entered"), F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    ended = found.join(scan, ["file", "first"]).select("file", "before", F.posexplode(
        F.zip_with("ends", F.concat(F.array("entered"), "ends"), lambda end, start: end - start - 1)).alias("nth", "n_tokens")).where("n_tokens is not null")
    whole = ended.select("file", (F.col("before") + F.col("nth")).alias("document"), "n_tokens", F.lit(True).alias("complete"))

    last = found.groupBy("file").agg(F.max(F.array_max("ends")).alias("final"), F.sum(F.size("ends")).alias("document"))
    open_end = files.join(last, "file").select("file", "document", (F.col("tokens") - 1 - F.coalesce("final", F.lit(-1))).alias("n_tokens"), F.lit(False).alias("complete"))
    return whole.unionByName(open_end.where("n_tokens > 0"))


def count_document_tokens(spark: SparkSession, location: str) -> DataFrame:
    """Tokens of every document, counted in flat files made from the whole table.

    NULL and empty texts have 0 tokens; repeated rows each give a row. The
    vocabulary lies in the folder that TOKENIZER_DIR names. The files are
    deleted once they are counted.
    """
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        vocabulary = file.read()
    with scratch_dir(spark, shared_dir(spark)) as folder:
        places = write_token_files(spark.read.parquet(table_path(location, "documents")), folder, vocabulary)
        counts = document_lengths(spark, folder, SEPARATOR).withColumn("name", F.element_at(F.split("file", "/"), -1))
        return places.join(counts, ["name", "document"]).select("doc_id", "n_tokens", "name", "document").checkpoint()
