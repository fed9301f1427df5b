"""Helpers for Arrow-batched work on text columns inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs

# Bytes of text handled at once; a single longer text makes a slice of its own.
SLICE_BYTES = 4 * 1024 * 1024


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text",
                max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about `max_bytes` of the text column."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        start, held = 0, 0
        for i, n in enumerate(lengths):
            if held and held + n > max_bytes:
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += int(n)
        if start < batch.num_rows:
            yield batch.slice(start)


def utf8(column: pa.Array) -> list[bytes]:
    """The texts of a string column as UTF-8 bytes; NULL becomes the empty text."""
    return pc.fill_null(column.cast(pa.binary()), b"").to_pylist()


def strings(column: pa.Array) -> list[str]:
    """The texts of a string column; NULL becomes the empty text."""
    return pc.fill_null(column, "").to_pylist()


def arrow_uri(path: str) -> str:
    """A path as Arrow's file systems know it: Spark says s3a:// for S3."""
    scheme, found, rest = path.partition("://")
    return f"s3://{rest}" if found and scheme.lower() in ("s3a", "s3n") else path


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system that holds `path`, and the path within it."""
    return fs.FileSystem.from_uri(arrow_uri(path))
