"""Small helpers that the corpus operators share."""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Iterator, Sequence
from functools import wraps

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from apirisk.session import ship_library_code
from apirisk.sources.tables import table_path

SLICE_CHARS = 2_000_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def text_slices(texts: Sequence[str | None], max_chars: int = SLICE_CHARS) -> Iterator[slice]:
    """Cut a batch into runs of whole texts of about ``max_chars`` characters.

    Word lists take many times the memory of the text they come from; working
    run by run keeps a task's memory near that of its longest text.
    """
    start = size = 0
    for i, text in enumerate(texts):
        n = len(text) if text else 0
        if i > start and size + n > max_chars:
            yield slice(start, i)
            start, size = i, 0
        size += n
    if start < len(texts):
        yield slice(start, len(texts))


def batch_parts(batches: Iterator[pa.RecordBatch], column: int, max_bytes: int = 8_000_000) -> Iterator[pa.RecordBatch]:
    """The batches in runs of whole rows of about ``max_bytes``, so that few texts are unpacked at once."""
    for batch in batches:
        step = max(1, int(len(batch) * max_bytes / max(batch.column(column).nbytes, 1)))
        for first in range(0, len(batch), step):
            yield batch.slice(first, step)


def tidy(run: Callable) -> Callable:
    """Let a task's function give its memory back when it ends.

    Python workers wait for further tasks; what their allocators keep meanwhile is
    missing to the executor.
    """
    @wraps(run)
    def wrapped(*args):
        yield from run(*args)
        gc.collect()
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
        if trim:
            trim(0)
    return wrapped


def starts_of(lengths: np.ndarray) -> np.ndarray:
    """Where each run begins when runs of these lengths lie end to end."""
    return np.concatenate(([0], np.cumsum(lengths)[:-1])).astype(np.int64) if len(lengths) else lengths


def sum_runs(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum of each run's rows; 0 for an empty run."""
    total = np.concatenate((np.zeros((1, *values.shape[1:])), np.cumsum(values, axis=0, dtype=np.float64)))
    ends = np.cumsum(lengths)
    return total[ends] - total[ends - lengths]


def with_fields(columns: DataFrame, added: str) -> StructType:
    """The schema of ``columns`` followed by the fields of a DDL text."""
    return StructType(columns.schema.fields + StructType.fromDDL(added).fields)


def ready(spark: SparkSession) -> None:
    """Let Python workers run this library's functions without installing it."""
    ship_library_code()


__all__ = ["SLICE_CHARS", "batch_parts", "read_table", "ready", "starts_of", "sum_runs", "text_slices", "tidy", "with_fields"]
