"""Versioned Parquet tables with atomic commits.

Each version is a new directory, committed once its numbered marker file points to it. Nothing is overwritten or
deleted: an interrupted write leaves an uncommitted directory that readers ignore, and old versions are left to the
store's retention policy. A marker can be created only once, so if two writers start from the same version, one fails.
"""

from __future__ import annotations

import uuid
from bisect import bisect_left
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, pmod
from pyspark.sql.types import StructType

from casewright.operators.frames import empty_frame, union_by_name
from casewright.operators.keyed import first_per_key
from casewright.sources import storage

WRITE_MODES = ("overwrite", "append", "ignore", "errorifexists")

_NUM_BUCKETS = 4096


class ConcurrentWriteError(ValueError):
    """Raised when another job has committed a version of the table since this job read it."""


class VersionedTable:
    """A table stored as numbered versions under one directory. Each has ``rows`` and optionally other named parts."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._version_read: int | None = None

    def versions(self) -> range:
        """Return the committed version numbers. They are contiguous, so a binary search avoids a directory listing."""

        def is_uncommitted(version: int) -> bool:
            return not storage.exists(self.spark, self._marker(version))

        upper_bound = 1
        while not is_uncommitted(upper_bound):
            upper_bound *= 2
        return range(
            1,
            bisect_left(
                range(upper_bound), True, upper_bound // 2 + 1, key=is_uncommitted
            ),
        )

    def _marker(self, version: int) -> str:
        return f"{self.path}/_versions/{version:010d}"

    def _folder(self, version: int) -> str:
        return f"{self.path}/{storage.read_text(self.spark, self._marker(version))}"

    def commit(
        self, rows: DataFrame, version: int | None = None, **parts: DataFrame
    ) -> None:
        """Commit ``rows`` and any other parts atomically, by default as the version after the one last read."""
        if version is None:
            version = (
                len(self.versions())
                if self._version_read is None
                else self._version_read
            ) + 1
        self._version_read = None
        version_dir = f"v{version:010d}-{uuid.uuid4().hex[:8]}"
        for name, df in {"rows": rows, **parts}.items():
            df.write.parquet(f"{self.path}/{version_dir}/{name}")
        try:
            storage.create_text_file(self.spark, self._marker(version), version_dir)
        except FileExistsError:
            raise ConcurrentWriteError(
                f"Another job has changed {self.path} meanwhile. Run this one again."
            ) from None

    def save(self, rows: DataFrame, mode: str) -> None:
        """Write the rows in one of Spark's ``WRITE_MODES``. Overwrite and append each commit a new version."""
        if mode not in WRITE_MODES:
            raise ValueError(
                f"Unknown write mode {mode!r}; use one of {', '.join(WRITE_MODES)}."
            )
        current = self.latest()
        if current is None or mode == "overwrite":
            self.commit(rows)
        elif mode == "append":
            self.commit(current.unionByName(rows))
        elif mode == "errorifexists":
            raise ValueError(
                f"The table {self.path} exists already. Write in mode overwrite, append or ignore."
            )

    def latest_folder(self) -> str | None:
        """Return the Parquet directory holding the latest version's rows, or None if the table does not exist."""
        self._version_read = len(self.versions())
        return (
            f"{self._folder(self._version_read)}/rows" if self._version_read else None
        )

    def latest(self) -> DataFrame | None:
        """Return the latest version's rows, or None if the table does not exist."""
        rows_dir = self.latest_folder()
        return self.spark.read.parquet(rows_dir) if rows_dir else None

    def expose(self, name: str) -> None:
        """Create or replace a catalog view over the latest version, for SQL-only consumers."""
        rows_dir = self.latest_folder().replace("`", "``")
        self.spark.sql(
            f"create or replace view {name} as select * from parquet.`{rows_dir}`"
        )

    def read(self, schema: StructType, part: str = "rows", since: int = 1) -> DataFrame:
        """Read ``part`` from version ``since`` onwards, skipping versions that do not contain it."""
        candidate_paths = (
            f"{self._folder(version)}/{part}"
            for version in self.versions()[since - 1 :]
        )
        paths = [path for path in candidate_paths if storage.exists(self.spark, path)]
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else empty_frame(self.spark, schema)
        )


def compute_bucket_id(key: str) -> Column:
    """Compute a key's hash bucket. Files are sorted by bucket so key lookups can skip unrelated Parquet pages."""
    return pmod(F.hash(key), lit(_NUM_BUCKETS))


class KeyedTable:
    """A merge-on-read table with one row per key, maintained by streaming upserts.

    Each micro-batch commits only its changed rows as the next version, and readers take the latest row per key.
    Compaction writes a full snapshot every ``compact_every`` batches, so readers open at most that many versions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        ddl: str,
        keys: Sequence[str],
        compact_every: int = 64,
    ):
        self._log = VersionedTable(spark, path)
        self._schema = StructType.fromDDL(
            f"{ddl}, _batch bigint, _removed boolean, _bucket int"
        )
        self._keys = keys
        self._compact_every = compact_every

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the batch has already been applied."""
        return batch_id < len(self._log.versions())

    def apply(
        self, batch_id: int, rows: DataFrame, removed_keys: DataFrame | None = None
    ) -> None:
        """Delete ``removed_keys``, then upsert ``rows``. Idempotent for a given ``batch_id``."""
        if self.has_batch(batch_id):
            # A replayed batch must still be evaluated, or the stream's state store would miss its updates.
            rows.write.format("noop").mode("append").save()
            return
        changes = [rows.withColumn("_removed", lit(False))]
        if removed_keys is not None:
            changes.append(
                removed_keys.select(*self._keys, lit(True).alias("_removed"))
            )
        metadata_columns = {
            "_batch": lit(batch_id),
            "_bucket": compute_bucket_id(self._keys[0]),
        }
        version_df = (
            union_by_name(changes).withColumns(metadata_columns).to(self._schema)
        )
        if batch_id and batch_id % self._compact_every == 0:
            version_df = self._newest(union_by_name([self._changes(), version_df]))
        self._log.commit(version_df.sortWithinPartitions("_bucket"), batch_id + 1)

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read the current rows. If ``near`` is given, read only the buckets that its first key column hashes to."""
        changes = self._changes()
        if near is not None and self._log.versions():
            bucket_ids = [
                bucket
                for (bucket,) in near.select(compute_bucket_id(self._keys[0]))
                .distinct()
                .collect()
            ]
            changes = changes.filter(
                f"_bucket in ({', '.join(map(str, bucket_ids)) or 'null'})"
            )
        return self._newest(changes).drop("_batch", "_removed", "_bucket")

    def _changes(self) -> DataFrame:
        last_batch = max(len(self._log.versions()) - 1, 0)
        return self._log.read(
            self._schema, since=last_batch - last_batch % self._compact_every + 1
        )

    def _newest(self, changes: DataFrame) -> DataFrame:
        return first_per_key(changes, self._keys, [desc("_batch"), "_removed"]).filter(
            ~col("_removed")
        )
