"""Stream binary files within tasks, because Spark's ``binaryFile`` source loads each file fully into memory.

Spark lists the files. Tasks open them through Arrow, which supports mounted folders, HDFS, S3, GCS and Azure.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit

from casewright.llm.tasks import Batches
from casewright.plans.lineage import checkpoint_frame
from casewright.sources import storage


def _resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith(("file:", "/")):
        return fs.LocalFileSystem(), re.sub(r"^file:(//)?", "", uri)
    return fs.FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", uri), safe=":/@"))


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reading."""
    filesystem, path = _resolve_uri(uri)
    return filesystem.open_input_file(path)


def list_files(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """Recursively list the ``path`` and ``length`` of the files in a folder, skipping hidden and empty files."""
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter=pattern, recursiveFileLookup=True
    )
    return (
        reader.load(storage.escape_glob(folder))
        .select("path", "length")
        .filter("length > 0")
    )


def write_files(
    df: DataFrame,
    folder: str,
    suffix: str,
    writer: Callable[[Batches, pa.NativeFile], Batches],
    metadata_schema: str,
) -> DataFrame:
    """Write one file per partition to a new folder and return the metadata rows ``writer`` yields, plus ``path``.

    Each task attempt writes its own hidden file. Only files from the attempts that Spark accepted are committed by
    renaming them, so executor loss and speculative execution never expose partial or duplicate data.
    """
    spark = df.sparkSession
    if storage.exists(spark, folder):
        raise FileExistsError(f"{folder} exists already; name a new folder.")
    folder = storage.qualify_path(spark, folder)

    def write_partition(batches: Batches) -> Batches:
        if (first_batch := next(batches, None)) is None:
            return
        name = f"part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}{suffix}"
        filesystem, path = _resolve_uri(folder)
        filesystem.create_dir(path)
        with filesystem.open_output_stream(
            f"{path}/_{name}", compression=None, buffer_size=2**20
        ) as stream:
            for metadata in writer(chain([first_batch], batches), stream):
                yield metadata.append_column("name", pa.repeat(name, len(metadata)))

    def commit_files(batches: Batches) -> Batches:
        filesystem, path = _resolve_uri(folder)
        for batch in batches:
            for name in batch["name"].to_pylist():
                if not filesystem.get_file_info(f"{path}/{name}").is_file:
                    filesystem.move(f"{path}/_{name}", f"{path}/{name}")
            yield batch

    manifest = checkpoint_frame(
        df.mapInArrow(write_partition, f"{metadata_schema}, name string")
    )
    manifest.select("name").distinct().mapInArrow(
        commit_files, "name string"
    ).write.format("noop").mode("append").save()
    storage.create_text_file(spark, f"{folder}/_SUCCESS", "")
    return manifest.withColumn("path", concat(lit(f"{folder}/"), "name")).drop("name")
