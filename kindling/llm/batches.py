"""How much text Spark hands to a Python worker at once, and how much memory the worker keeps."""

from __future__ import annotations

import ctypes
import sys

import pyarrow as pa
from pyspark.sql import SparkSession

SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20


def bound_text_batches(spark: SparkSession) -> None:
    """Ends the session's batches by their size. By default they end after a number of rows, and texts differ widely in
    length; both the executor and its Python workers hold a few copies of a batch."""
    spark.conf.set(SETTING, BATCH_BYTES)


#: glibc's number for the size from which blocks are returned to the system when freed, and that size in bytes.
M_MMAP_THRESHOLD, RETURNED_BYTES = -3, 256 << 10


def return_freed_memory() -> None:
    """Gives freed Arrow buffers back to the system, and from now on every large block that this process frees.

    A Python worker outlives its tasks. By default it would keep most of what any of them has used, and the executor has to
    have room for it.
    """
    pa.default_memory_pool().release_unused()
    mallopt = getattr(ctypes.CDLL(None), "mallopt", None) if sys.platform == "linux" else None
    if mallopt:
        mallopt(M_MMAP_THRESHOLD, RETURNED_BYTES)
