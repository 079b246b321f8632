"""Read directories of text files as (file_name, content) rows.

Spark's file sources skip names that start with a dot or an underscore, cannot open names with a colon, and treat
brackets as a glob. File names are data here, so directories are listed with PyArrow and tasks read the files by name.
"""

import fnmatch
import posixpath
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from wishlens.scaling.folders import Folder
from wishlens.scaling.sizes import BYTES_PER_TASK
from wishlens.sources.inputs import MAX_FILE_AGE_OPTIONS

# Target size of the Arrow batches passed between Python and Spark, regardless of partition size.
BATCH_BYTES = 2**20

# Checksum and marker files that Hadoop writers create alongside the data.
_METADATA_FILE_PATTERNS = (".*.crc", "_SUCCESS")

# Estimated cost of opening a file, as the equivalent number of bytes read.
_FILE_OPEN_COST_BYTES = 2**16

_FILE_NAME_SCHEMA = "file_name string"


class TextFolder:
    """List and read a directory's files (non-recursively), or those matching a glob in the last path segment.

    Instances can be serialized to executors. Supports HDFS, object stores and filesystems shared by all nodes.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._store, self._root = fs.FileSystem.from_uri(
            Folder(spark, location).uri().replace("s3a://", "s3://", 1)
        )
        self._pattern = "*"
        file_type = self._store.get_file_info(self._root).type
        if file_type != fs.FileType.Directory:
            self._root, self._pattern = posixpath.split(self._root)
            if file_type == fs.FileType.NotFound and set(self._pattern).isdisjoint(
                "*?["
            ):
                raise FileNotFoundError(location)

    def sizes(self) -> dict[str, int]:
        """Return the size in bytes of each non-empty file, ordered by file name."""
        entries = sorted(
            self._store.get_file_info(fs.FileSelector(self._root)),
            key=lambda entry: entry.path,
        )
        return {
            file.base_name: file.size
            for file in entries
            if file.size and self._is_wanted(file.base_name)
        }

    def open(self, name: str) -> pa.NativeFile:
        """Open a file for random-access reads."""
        return self._store.open_input_file(posixpath.join(self._root, name))

    def read(self, name: str, start: int = 0, stop: int | None = None) -> bytes:
        """Read a whole file, or the byte range ``[start, stop)``."""
        with self.open(name) as file:
            return file.read_at((file.size() if stop is None else stop) - start, start)

    def _is_wanted(self, name: str) -> bool:
        is_metadata_file = any(
            fnmatch.fnmatchcase(name, pattern) for pattern in _METADATA_FILE_PATTERNS
        )
        return fnmatch.fnmatchcase(name, self._pattern) and not is_metadata_file


def read_text_files(spark: SparkSession, location: str) -> DataFrame:
    """Read each non-empty file at ``location`` into a single row."""
    folder = TextFolder(spark, location)
    sizes = folder.sizes()
    files = pa.table(
        {
            "file_name": pa.array(sizes, pa.string()),
            "size": pa.array(sizes.values(), pa.int64()),
        }
    )
    return _read_file_contents(partition_by_size(spark, files).drop("size"), folder)


def register_new_files(spark: SparkSession, location: str, manifest_path: str) -> None:
    """Append new file names to the Parquet manifest at ``manifest_path``, skipping those already registered."""
    Folder(spark, manifest_path).create()
    file_names = spark.createDataFrame(
        pa.table(
            {"file_name": pa.array(TextFolder(spark, location).sizes(), pa.string())}
        )
    )
    new_files = file_names.join(
        spark.read.schema(_FILE_NAME_SCHEMA).parquet(manifest_path),
        "file_name",
        "left_anti",
    )
    if not new_files.isEmpty():
        new_files.write.parquet(manifest_path, mode="append")


def stream_text_files(
    spark: SparkSession, location: str, manifest_path: str
) -> DataFrame:
    """Stream the files that :func:`register_new_files` adds to the manifest, emitting each once as a single row."""
    Folder(spark, manifest_path).create()
    file_names = (
        spark.readStream.schema(_FILE_NAME_SCHEMA)
        .options(**MAX_FILE_AGE_OPTIONS)
        .parquet(manifest_path)
    )
    repartitioned = file_names.repartition(
        spark.sparkContext.defaultParallelism, "file_name"
    )
    return _read_file_contents(repartitioned, TextFolder(spark, location))


def partition_by_size(spark: SparkSession, work_items: pa.Table) -> DataFrame:
    """Balance rows across partitions by bytes to read (``size``), with at least one partition per core if possible."""
    costs = work_items["size"].to_numpy() + _FILE_OPEN_COST_BYTES
    num_partitions = max(
        1,
        min(
            len(work_items),
            max(
                spark.sparkContext.defaultParallelism,
                int(costs.sum()) // BYTES_PER_TASK,
            ),
        ),
    )
    partition_ids = pa.array(
        ((np.cumsum(costs) - costs) / costs.sum() * num_partitions).astype(np.int32)
    )
    return (
        spark.createDataFrame(work_items.append_column("task", partition_ids))
        .repartitionById(num_partitions, "task")
        .drop("task")
    )


def attach_text_column(
    batch: pa.RecordBatch, column: str, texts: Iterable[bytes]
) -> Iterator[pa.RecordBatch]:
    """Append ``texts`` as a binary column, yielding a batch whenever the buffer reaches ``BATCH_BYTES``."""
    buffer, buffered_bytes = [], 0
    for row_count, text in enumerate(texts, 1):
        buffer.append(text)
        buffered_bytes += len(text)
        if buffered_bytes >= BATCH_BYTES or row_count == len(batch):
            yield batch[row_count - len(buffer) : row_count].append_column(
                column, pa.array(buffer, pa.binary())
            )
            buffer, buffered_bytes = [], 0


def _read_file_contents(file_names: DataFrame, folder: TextFolder) -> DataFrame:
    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from attach_text_column(
                batch, "content", map(folder.read, batch["file_name"].to_pylist())
            )

    files = file_names.mapInArrow(
        read_partition, f"{_FILE_NAME_SCHEMA}, content binary"
    )
    return files.selectExpr("file_name", "string(content) AS content")
