"""Intermediate tables and files in the folder that all executors share."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The folder in ``spark.checkpoint.dir``, else the one set on the context, else the warehouse."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return (folder or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")


def new_folder(spark: SparkSession, name: str) -> str:
    return f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Compute ``df`` once into a new Parquet table and read it from there.

    Later steps all see the same rows, and an executor's loss never reaches
    back beyond the table.
    """
    path = new_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """What opens ``path`` from a task, and the path as it takes it.  Works for every store that pyarrow knows."""
    return fs.FileSystem.from_uri(re.sub("^file:/+", "/", path))


@contextmanager
def new_file(folder: str, suffix: str):
    """A file of its own for one attempt of a task: yields its path and the open stream.

    A failed or repeated attempt leaves a file that no index names.
    """
    path = f"{folder}/{uuid.uuid4().hex}{suffix}"
    store, at = file_system(path)
    store.create_dir(at.rpartition("/")[0], recursive=True)
    with store.open_output_stream(at, compression=None) as out:
        yield path, out


def save_batch(folder: str, batch: pa.RecordBatch) -> str:
    """Write ``batch`` into a new compressed file under ``folder``; returns its path."""
    with new_file(folder, ".arrow") as (path, out), pa.ipc.new_file(out, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_batch(batch)
    return path


def load_batch(path: str) -> pa.RecordBatch:
    store, at = file_system(path)
    with store.open_input_file(at) as file:
        return pa.ipc.open_file(file).get_batch(0)


def packed(column: pa.Array) -> bytes:
    """A compressed column, for one cell of a table."""
    sink, batch = pa.BufferOutputStream(), pa.RecordBatch.from_arrays([column], ["column"])
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def unpacked(cell: bytes) -> pa.Array:
    return pa.ipc.open_stream(cell).read_next_batch().column(0)


def each_row(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Rows one by one, for cells too large to convert many at once."""
    return (row for batch in batches for i in range(batch.num_rows) for row in batch.slice(i, 1).to_pylist())


def spread(df: DataFrame, per_task: int) -> DataFrame:
    """``df`` dealt out with about ``per_task`` rows a task, for small rows that stand for much work."""
    return df.repartition(max(1, -(-df.count() // per_task)))
