"""Files that tasks write below the shared folder and other tasks read or map into memory.

Every write goes to a name of its own and is reported in the task's output
row; only names in committed rows are ever read, so a task that runs again
after a lost executor leaves nothing wrong behind.
"""

from __future__ import annotations

import mmap
import tempfile
import uuid
from collections.abc import Iterator
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyarrow.parquet import ParquetFile
from pyspark.sql import SparkSession

from ledgerstar.session import ship_package

BATCH_ROWS = 2000


def _located(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri if urlsplit(uri).scheme else f"file://{uri}")


def new_file(folder: str, suffix: str) -> str:
    return f"{folder}/{uuid.uuid4().hex}{suffix}"


def open_output(uri: str):
    """A binary stream to a new file; parent folders are made."""
    system, path = _located(uri)
    system.create_dir(path.rpartition("/")[0], recursive=True)
    return system.open_output_stream(path, compression=None)


def open_input(uri: str):
    """A seekable binary file."""
    system, path = _located(uri)
    return system.open_input_file(path)


def stream_rows(folder: str, rows: int) -> Iterator[pa.RecordBatch]:
    """The rows of a Parquet folder that a finished job wrote, so many at a time."""
    system, path = _located(folder)
    for name in sorted(f.path for f in system.get_file_info(fs.FileSelector(path)) if f.path.endswith(".parquet")):
        with system.open_input_file(name) as file:
            yield from ParquetFile(file).iter_batches(rows)


def write_array(folder: str, array: np.ndarray) -> str:
    """Write the array's bytes to a new file and return its name."""
    uri = new_file(folder, ".bin")
    with open_output(uri) as out:
        out.write(np.ascontiguousarray(array).view(np.uint8).data if len(array) else b"")
    return uri


def map_array(uri: str, dtype) -> np.ndarray:
    """The file's values as a read-only array mapped into memory, not loaded.

    A file in a store without memory maps is first copied to an unnamed local file.
    """
    system, path = _located(uri)
    size = system.get_file_info(path).size
    if not size:
        return np.zeros(0, dtype=dtype)
    if isinstance(system, fs.LocalFileSystem):
        with open(path, "rb") as f:
            return np.frombuffer(mmap.mmap(f.fileno(), 0, access=mmap.ACCESS_READ), dtype=dtype)
    with tempfile.TemporaryFile() as local, system.open_input_stream(path) as f:
        while block := f.read(8 << 20):
            local.write(block)
        local.flush()
        return np.frombuffer(mmap.mmap(local.fileno(), 0, access=mmap.ACCESS_READ), dtype=dtype)


def prepare(spark: SparkSession) -> None:
    """Make this package importable on the executors, and keep Arrow batches small.

    Batches are cut by rows, whatever their texts weigh, and both the JVM and the
    Python worker hold a whole one; a smaller setting of the session stays.
    """
    ship_package(spark)
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= BATCH_ROWS:
        spark.conf.set(setting, str(BATCH_ROWS))
