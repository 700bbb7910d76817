"""Read a directory tree of documents as a ``source_files`` table, and write rows back as files."""

import posixpath
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substr, try_validate_utf8

from casewright.operators.frames import empty_frame
from casewright.sources import storage
from casewright.sources.layouts import TABLE_SCHEMAS


def scan_file_store(spark: SparkSession, root: str) -> DataFrame:
    """Return every file under ``root`` with its relative path and full ``uri``; non-UTF-8 content is null.

    Files are opened only if the ``content`` column is used. A missing root returns an empty DataFrame.
    """
    if not storage.exists(spark, root):
        return empty_frame(spark, TABLE_SCHEMAS["source_files"].schema)
    prefix = storage.qualify_path(spark, root).rstrip("/") + "/"
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(root)
        .select(
            substr("path", lit(len(prefix) + 1)).alias("file_path"),
            col("modificationTime").alias("modified_at"),
            col("length").alias("size_bytes"),
            try_validate_utf8(col("content").cast("string")).alias("content"),
            col("path").alias("uri"),
        )
    )


def _write_atomically(
    file_system: pyarrow.fs.FileSystem, root: str, file_path: str, content: str
) -> None:
    """Write to a hidden temporary file and then rename it, so readers never see a partial write."""
    if ".." in file_path.split("/"):
        raise ValueError(f"{file_path} lies outside the store")
    target_path = f"{root}/{file_path}"
    parent_dir = posixpath.dirname(target_path)
    temp_path = f"{parent_dir}/.{uuid.uuid4().hex}"
    file_system.create_dir(parent_dir)
    with file_system.open_output_stream(temp_path) as stream:
        stream.write(content.encode())
    file_system.move(temp_path, target_path)


def write_files(files: DataFrame, root: str) -> DataFrame:
    """Write each row's ``content`` to ``root/file_path`` on the executors; return ``file_path`` and ``write_error``.

    Writes are lazy and run when the result is evaluated. Task retries are idempotent.
    """
    root_uri = (
        storage.qualify_path(files.sparkSession, root)
        .replace("%", "%25")
        .replace(" ", "%20")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root_path = pyarrow.fs.FileSystem.from_uri(root_uri)
        for batch in batches:
            errors = []
            for row in batch.to_pylist():
                try:
                    _write_atomically(
                        file_system, root_path, row["file_path"], row["content"]
                    )
                    errors.append(None)
                except (OSError, ValueError) as error:
                    errors.append(f"{type(error).__name__}: {error}")
            yield pa.record_batch(
                {
                    "file_path": batch["file_path"],
                    "write_error": pa.array(errors, pa.string()),
                }
            )

    return files.select("file_path", "content").mapInArrow(
        write_partition, "file_path string, write_error string"
    )
