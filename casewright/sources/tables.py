"""Resolve a job's input and output tables by name."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from casewright.operators.frames import empty_frame
from casewright.session import apply_required_settings
from casewright.sources import storage
from casewright.sources.files import (
    format_of,
    read_catalog_table,
    read_file,
    repartition_large_file,
)
from casewright.sources.layouts import TABLE_SCHEMAS, SourceError
from casewright.sources.versioned import VersionedTable

# Tables whose rows hold entire documents, which cost far more to parse than to shuffle.
DOCUMENT_TABLES = ("discharge_notes", "source_files", "search_chunks", "agent_traces")


class Tables:
    """Resolves tables by name and conforms them to their declared schema: ``tables["diagnoses"]``.

    Tables are looked up in this order:

    1. ``store``, the directory where jobs persist the tables they modify;
    2. ``sources``, which maps a name to a DataFrame, a catalog table or a file;
    3. ``folder``, as ``<name>.parquet``.

    Jobs therefore never modify their inputs: the first change to a table writes it to the store.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        store: str | None = None,
        sources: Mapping[str, DataFrame | str] | None = None,
    ):
        self.spark = apply_required_settings(spark)
        self.folder = folder
        self.store = store
        self.sources = dict(sources or {})
        self.origins: dict[str, str] = {}
        self._fitted: dict[str, DataFrame] = {}
        self._stored: dict[str, VersionedTable] = {}

    def __getitem__(self, name: str) -> DataFrame:
        df = self.as_found(name)
        if name not in TABLE_SCHEMAS:
            return df
        self._fitted[name] = df
        return TABLE_SCHEMAS[name].conform(df, f"Table {name} ({self.origins[name]})")

    def __contains__(self, name: str) -> bool:
        in_store = self.store is not None and bool(self.stored(name).versions())
        return (
            in_store
            or name in self.sources
            or bool(self.folder and storage.exists(self.spark, self.path(name)))
        )

    def as_found(self, name: str) -> DataFrame:
        """Read the table without applying its declared schema, and record its location in ``origins``."""
        if (
            self.store is not None
            and (latest := self.stored(name).latest()) is not None
        ):
            self.origins[name] = self.stored(name).path
            return latest
        source = self.sources.get(name)
        if isinstance(source, DataFrame):
            self.origins[name] = "a DataFrame"
            return source
        self.origins[name] = location = self.path(name)
        is_file = not re.fullmatch(r"[\w.]+", location) or location.lower().endswith(
            f".{format_of(location)}"
        )
        if not is_file:
            return read_catalog_table(self.spark, location)
        df = read_file(self.spark, location)
        return repartition_large_file(df, location) if name in DOCUMENT_TABLES else df

    def misfits(self) -> dict[str, DataFrame]:
        """Return the values cast to null, for each table read so far whose types differ from its declared schema."""
        invalid_by_table = {
            name: TABLE_SCHEMAS[name].misfits(df) for name, df in self._fitted.items()
        }
        return {
            name: values
            for name, values in invalid_by_table.items()
            if values is not None
        }

    def or_empty(self, name: str) -> DataFrame:
        """Return the table, or an empty DataFrame with its declared schema if it does not exist yet."""
        return (
            self[name]
            if name in self
            else empty_frame(self.spark, TABLE_SCHEMAS[name].schema)
        )

    def path(self, name: str) -> str:
        """Return the table's input location."""
        source = self.sources.get(name)
        if isinstance(source, str):
            return source
        if self.folder is None:
            raise SourceError(
                f"No location is known for table {name}. Give a tables folder or a source for it."
            )
        return f"{self.folder}/{name}.parquet"

    def stored(self, name: str) -> VersionedTable:
        """Return the writable ``VersionedTable`` for ``name`` in the store."""
        if self.store is None:
            raise SourceError(f"Writing table {name} needs a store folder.")
        return self._stored.setdefault(
            name, VersionedTable(self.spark, f"{self.store}/{name}")
        )
