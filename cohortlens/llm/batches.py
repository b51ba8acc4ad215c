"""Helpers for running vectorized kernels over text columns in size-bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

# Vectorized kernels use tens of bytes of memory per byte of text, plus a per-row overhead.
SLICE_BYTES = 1 << 20
ROW_BYTES = 1 << 10

# By default Spark allows batches of up to 64 MB, and the JVM and Python each hold several copies.
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20

Kernel = Callable[..., Sequence]


def make_text_udf(kernel: Kernel, schema_ddl: str) -> Callable[..., Column]:
    """Wrap ``kernel`` in an Arrow UDF that returns a struct with the schema ``schema_ddl``.

    ``kernel`` takes one Arrow array per argument and returns one sequence per field. Its first
    argument must contain non-null texts or lists and determines how batches are sliced. Slices end
    on row boundaries, so the kernel always receives whole texts. Sets the session's Arrow batch
    size limit to ``BATCH_BYTES`` unless it is already configured.
    """
    conf = SparkSession.active().conf
    conf.set(BATCH_BYTES_CONFIG_KEY, conf.get(BATCH_BYTES_CONFIG_KEY, str(BATCH_BYTES)))
    schema = StructType.fromDDL(schema_ddl)
    arrow_fields = list(to_arrow_type(schema))

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in iter_slices(batch.field(0)):
                results = zip(
                    kernel(*batch[row_slice].flatten()), arrow_fields, strict=True
                )
                columns = [pa.array(values, field.type) for values, field in results]
                yield pa.StructArray.from_arrays(columns, fields=arrow_fields)
        # The Python worker is reused by later tasks, which may need far less memory.
        pa.default_memory_pool().release_unused()

    # Mark as nondeterministic so that filter pushdown does not evaluate the kernel twice.
    udf = arrow_udf(apply, schema).asNondeterministic()
    return lambda *columns: udf(
        struct(*(c.alias(f"_{i}") for i, c in enumerate(columns)))
    )


def iter_slices(values: pa.Array) -> Iterator[slice]:
    """Split rows into consecutive slices of at most ``SLICE_BYTES``, excluding each first row."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    slice_ids = (
        np.cumsum(length_fn(values).to_numpy() + np.int64(ROW_BYTES)) // SLICE_BYTES
    )
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(values)])


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of ``texts`` and their ``len(texts) + 1`` offsets."""
    binary = texts.cast(pa.large_binary())
    _, offsets_buffer, data = binary.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets without copying the bytes."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and position within that run."""
    run_ids = np.repeat(np.arange(len(counts)), counts)
    return run_ids, np.arange(len(run_ids)) - counts_to_offsets(counts)[run_ids]
