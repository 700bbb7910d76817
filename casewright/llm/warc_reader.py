"""Read WARC files sequentially, one gzip member per record, validating each record's length and digests.

Files are distributed across tasks. Each task buffers one chunk of compressed input and one batch of records at a time.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, isnull, lit, try_element_at, when
from pyspark.sql.pandas.types import from_arrow_schema

from casewright.llm.files import open_file
from casewright.llm.salting import salted_join
from casewright.llm.tasks import Batches
from casewright.plans.concurrency import repartition_across_cores

CHUNK_BYTES = 2**20
# Small inputs limit the output of each decompress call and the unused data zlib copies after a short member.
_STEP_BYTES = 2**14
_BATCH_BYTES = 8 * 2**20
# The magic bytes that start every gzip member, and the blank line that terminates a header or a record.
_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"

RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to": pa.string(),
        "url": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "error": pa.string(),
    }
)


def _find_next_gzip_magic(file: pa.NativeFile, offset: int, chunk_bytes: int) -> int:
    """Return the offset of the next candidate gzip member, or the file size if there is none."""
    while offset < file.size():
        if (
            index := file.read_at(chunk_bytes + len(_GZIP_MAGIC), offset).find(
                _GZIP_MAGIC
            )
        ) >= 0:
            return offset + index
        offset += chunk_bytes
    return file.size()


def iter_gzip_members(
    file: pa.NativeFile, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[int, bytes | None]]:
    """Yield ``(offset, content)`` per member. A corrupt or truncated range yields ``(offset, None)`` once."""
    size = file.size()
    position = 0
    buffer = memoryview(b"")
    in_corrupt_range = False
    while (start := position) < size:
        decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
        parts = []
        while not decompressor.eof and position < size:
            buffer = buffer or memoryview(file.read_at(chunk_bytes, position))
            compressed = buffer[:_STEP_BYTES]
            try:
                parts.append(decompressor.decompress(compressed))
            except zlib.error:
                break
            consumed = len(compressed) - len(decompressor.unused_data)
            position = position + consumed
            buffer = buffer[consumed:]
        if decompressor.eof:
            yield start, b"".join(parts)
        else:
            if not in_corrupt_range:
                yield start, None
            position = _find_next_gzip_magic(file, start + 1, chunk_bytes)
            buffer = memoryview(b"")
        in_corrupt_range = not decompressor.eof


def _verify_digest(fields: dict[str, str], name: str, content: bytes) -> None:
    """Verify a digest field if present. WARC writers encode digests as either hex or base32."""
    if name not in fields:
        return
    algorithm, _, expected = fields[name].lower().replace("-", "").partition(":")
    if algorithm not in ("md5", "sha1", "sha224", "sha256", "sha384", "sha512"):
        raise ValueError(f"{name} has an unknown algorithm")
    digest = hashlib.new(algorithm, content).digest()
    if expected != digest.hex() and expected.rstrip("=") != base64.b32encode(
        digest
    ).decode().lower().rstrip("="):
        raise ValueError(f"{name} does not match")


def _parse_header_fields(header: bytes) -> dict[str, str]:
    version, *lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split(
        "\r\n"
    )
    if not version.startswith("WARC/"):
        raise ValueError("the member is no WARC record")
    return {
        name.strip().lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }


def _extract_payload(fields: dict[str, str], body: bytes) -> bytes | None:
    """Extract and verify the payload from ``body``, the bytes after the header. Return None for revisit records."""
    length = fields.get("content-length", "")
    if not length.isdecimal() or body[int(length) :] != _BLANK_LINE:
        raise ValueError("content-length does not frame the record")
    payload = body[: int(length)]
    _verify_digest(fields, "warc-block-digest", payload)
    if fields.get("warc-type") == "revisit":
        return None
    if fields.get("content-type", "").lower().startswith("application/http"):
        payload = payload.partition(_BLANK_LINE)[2]
    _verify_digest(fields, "warc-payload-digest", payload)
    return payload


def _parse_record(member: bytes | None) -> dict[str, Any]:
    if member is None:
        return {"error": "the gzip member is damaged or cut off"}
    header, _, body = member.partition(_BLANK_LINE)
    fields, payload, error = {}, None, None
    try:
        fields = _parse_header_fields(header)
        payload = _extract_payload(fields, body)
    except ValueError as exc:
        error = str(exc)
    return {
        "record_type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id"),
        "refers_to": fields.get("warc-refers-to"),
        "url": fields.get("warc-target-uri"),
        "fields": fields,
        "payload": payload,
        "payload_bytes": None if payload is None else len(payload),
        "payload_digest": (
            None if payload is None else hashlib.sha256(payload).hexdigest()
        ),
        "error": error,
    }


def read_warc(
    files: DataFrame, keep_payloads: bool = True, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read the files in the ``path`` column into one row per record, using ``RECORD_SCHEMA``.

    ``fields`` holds all header fields keyed by lowercase name, and ``payload_digest`` is the hex SHA-256 of the payload
    as read. Revisit records have no payload; see ``resolve_revisits``. A record that is corrupt, has an invalid length
    or fails a digest check gets an ``error`` instead of a payload, and reading resumes at the next member. Null paths
    and empty files produce no rows, and duplicate paths are read once.
    """

    def read_partition(batches: Batches) -> Batches:
        records, buffered_bytes = [], 0
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            with open_file(path) as file:
                for offset, member in iter_gzip_members(file, chunk_bytes):
                    record = {"path": path, "offset": offset, **_parse_record(member)}
                    records.append(
                        record if keep_payloads else record | {"payload": None}
                    )
                    if (
                        buffered_bytes := buffered_bytes
                        + len(member or b"")
                        + len(path)
                    ) >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)
                        records, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)

    return repartition_across_cores(
        files.select("path").dropna().distinct()
    ).mapInArrow(read_partition, from_arrow_schema(RECORD_SCHEMA))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Join each revisit to its original record to populate the payload columns and ``original_fields``.

    A revisit gets an ``error`` if its original is missing, corrupt or declares a different payload digest. ``records``
    is scanned more than once, so materialise or checkpoint it first.
    """
    payload_cols = ["payload", "payload_bytes", "payload_digest"]
    is_revisit = col("record_type").eqNullSafe("revisit") & isnull("error")
    header_digest = try_element_at("fields", lit("warc-payload-digest"))
    revisits = (
        records.where(is_revisit)
        .drop(*payload_cols)
        .withColumn("reference", array("refers_to", header_digest))
    )
    originals = records.where(
        "payload_digest is not null and record_id is not null"
    ).select(
        array("record_id", header_digest).alias("reference"),
        col("fields").alias("original_fields"),
        *payload_cols,
    )
    resolved = salted_join(
        revisits, originals.dropDuplicates(["reference"]), "reference", "offset", "left"
    )
    resolved = resolved.withColumn(
        "error", when(isnull("payload_digest"), "the original record is missing")
    )
    return records.where(~is_revisit).unionByName(
        resolved.drop("reference"), allowMissingColumns=True
    )
