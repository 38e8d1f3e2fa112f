"""Helpers for processing Arrow batches in Spark tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

SLICE_SIZE = 2**19
BATCH_BYTES = 2**22
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the session's Arrow batch size unless it was set explicitly.

    Text data fills the default 64 MB, and both the JVM and Python retain their largest buffers.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, BATCH_BYTES)


def split_batch(
    batch: pa.Array, sizes: pa.Array, target_size: int = SLICE_SIZE
) -> Iterator[pa.Array]:
    """Split a batch at row boundaries into slices whose `sizes` sum to about `target_size`.

    Spark sizes batches for transport; this bounds the arrays that are derived from them.
    """
    slice_ids = np.cumsum(sizes.fill_null(0).to_numpy(), dtype=np.int64) // target_size
    boundaries = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1), len(batch)]
    for start, end in zip(boundaries, boundaries[1:]):
        yield batch[start:end]


def get_bytes_and_offsets(batch: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a binary array's bytes and offsets: the start of each row and the end of the last."""
    batch = batch.fill_null(b"").cast(pa.large_binary())
    _, offsets_buffer, data_buffer = batch.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(batch) + 1, batch.offset * 8)
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
