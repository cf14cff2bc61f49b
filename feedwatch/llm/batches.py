"""Helpers for vectorized text processing in Python workers, in size-bounded batches."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from feedwatch.llm.documents import sanitize_text

BATCH_BYTES = 4 << 20

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Reduce the session's Arrow batch size unless the user has configured it.

    A task holds several off-heap copies of a batch and its result. At Spark's 64 MB default, that
    exceeds the spare memory of a small executor.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, BATCH_BYTES)


def map_text_batches(
    func: Callable[..., pa.Array],
    return_type: str,
    *text_cols: Column | str,
    beside: Sequence[Column] = (),
    slice_bytes: int = 1 << 18,
) -> Column:
    """Apply ``func`` to text columns as an Arrow UDF, treating null texts as empty strings.

    Each call receives about ``slice_bytes`` of text: one array per text column, followed by one per
    extra column in ``beside``. A row that exceeds the limit is never split.
    """
    limit_arrow_batch_size(SparkSession.active())
    num_text_cols = len(text_cols)

    def process_batch(*arrays: pa.Array) -> pa.Array:
        sizes = np.sum(
            [pc.binary_length(array) for array in arrays[:num_text_cols]], axis=0
        )
        results = [
            func(*(array[rows] for array in arrays))
            for rows in slice_by_size(sizes, slice_bytes)
        ]
        # Workers are reused across tasks, and Arrow would otherwise retain its peak allocation.
        pa.default_memory_pool().release_unused()
        return pa.concat_arrays(results)

    return arrow_udf(process_batch, return_type)(
        *map(sanitize_text, text_cols), *beside
    )


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices totaling at most ``limit``; an oversized item gets its own slice."""
    item_offsets, start = offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(item_offsets, item_offsets[start] + limit, "right"))
            - 1,
        )
        yield slice(start, stop)
        start = stop


def offsets(sizes: np.ndarray) -> np.ndarray:
    """Return each item's start offset after concatenation, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def flatten_utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of non-null texts and their ``offsets``."""
    _, byte_offsets, data = (binary := texts.cast(pa.large_binary())).buffers()
    byte_offsets = np.frombuffer(byte_offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[byte_offsets[0] : byte_offsets[-1]],
        byte_offsets - byte_offsets[0],
    )


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of non-null texts and the length of each text."""
    codepoints = np.frombuffer(
        str(flatten_utf8_bytes(texts)[0], "utf-8").encode("utf-32-le"), "<u4"
    )
    return codepoints, pc.utf8_length(texts).to_numpy().astype(np.int64)


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    row_offsets = np.arange(0, matrix.size + 1, matrix.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(row_offsets, matrix.ravel())
