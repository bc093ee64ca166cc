"""Intermediate tables in the folder that all executors share, and what Python workers may hold."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from postpulse.session import run_dir


def saved(rows: DataFrame, name: str) -> DataFrame:
    """Write ``rows`` as Parquet below the checkpoint folder and read them back.

    This cuts the lineage: what follows neither repeats the work above it nor
    depends on an executor that has gone since.
    """
    path = run_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def limit_batches(spark: SparkSession, rows: int = 2000, megabytes: int = 4) -> None:
    """Hand at most ``rows`` texts or about so many ``megabytes`` to Python at a time.

    Spark's own limits suit narrow rows; batches of so many documents would
    take much of an executor's memory, in the JVM and in each Python worker.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(rows))
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(megabytes << 20))


def release_memory() -> None:
    """Give back what this Python worker has freed but still holds.

    Workers outlive their tasks, and an executor can keep more of them than it
    has cores; what each holds after its largest task adds up.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def tidy(work: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]):
    """``work`` on batches, after which the worker releases memory."""

    @wraps(work)
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            yield from work(batches)
        finally:
            release_memory()

    return run
