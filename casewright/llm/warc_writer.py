"""Write web pages to WARC 1.1 files with one gzip member per record, deduplicating identical payloads."""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Mapping
from datetime import UTC, datetime
from string import punctuation
from typing import Any
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, length, lit, sha2

from casewright.llm.documents import null_safe_key
from casewright.llm.files import write_files
from casewright.llm.salting import with_group_aggregates
from casewright.llm.tasks import Batches, slice_texts_by_bytes
from casewright.operators.keyed import broadcast_if_small
from casewright.plans.lineage import checkpoint_frame

MIN_REVISIT_BYTES = 100
PAGE_ID_FIELD = "Page-ID"
# The profile URI that the WARC standard defines for revisit records with an identical payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def build_gzip_member(fields: Mapping[str, Any], block: bytes) -> bytes:
    """Build a gzipped WARC record, adding its content length and block digest and omitting fields set to None."""
    digest = hashlib.sha256(block).hexdigest()
    fields = {
        **fields,
        "WARC-Block-Digest": f"sha256:{digest}",
        "Content-Length": len(block),
    }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return zlib.compress(
        b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header.encode(), block),
        wbits=zlib.MAX_WBITS | 16,
    )


def _target_uri(url: str | None) -> str:
    return quote(url or "about:blank", safe=punctuation)


def _record_id(page: Mapping[str, Any], digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr((page['page_id'], page['url'], digest))).urn}>"


def _build_page_record(row: Mapping[str, Any], date: str) -> bytes:
    page = row["page"]
    original = row["original"]
    payload = row["payload"]
    digest = row["digest"]
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha256:{digest}",
        PAGE_ID_FIELD: page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = _HTTP_HEADER_TEMPLATE % len(payload)
    if not original:
        return build_gzip_member(fields, http_header + payload)
    revisit_fields = {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(original, digest),
        "WARC-Refers-To-Target-URI": _target_uri(original["url"]),
        "WARC-Refers-To-Date": date,
    }
    return build_gzip_member(fields | revisit_fields, http_header)


def write_warc(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> DataFrame:
    """Write one record per page to ``.warc.gz`` files in a new directory; return each ``path`` and ``records`` count.

    The payload is the UTF-8 encoded ``html``, or empty if null. Identical payloads of at least ``min_revisit_bytes``
    are deduplicated: the page with the smallest ``page_id`` (nulls last, ties broken by ``url``) becomes a response
    record and the rest become revisit records. Duplicate rows produce duplicate records. A null id is omitted from the
    record, a null URL becomes ``about:blank``, and invalid URI characters are percent-encoded. Empty input produces
    no files.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = coalesce("html", lit("")).cast("binary")
    page_key = null_safe_key("page_id", "url")
    rows = pages.select(
        page_key.alias("page"),
        sha2(payload, 256).alias("digest"),
        payload.alias("payload"),
    )

    digests = checkpoint_frame(
        rows.filter(length("payload") >= min_revisit_bytes).drop("payload")
    )
    duplicates = with_group_aggregates(
        digests, ["digest"], "page", min_size=2, original=F.min("page")
    )
    revisits = (
        duplicates.filter("not page <=> original")
        .select("page", "digest", "original")
        .distinct()
    )

    def write_batches(batches: Batches, stream: pa.NativeFile) -> Batches:
        record_count = 0
        for batch in batches:
            for row_slice in slice_texts_by_bytes(batch["payload"]):
                stream.write(
                    b"".join(
                        _build_page_record(row, date)
                        for row in batch[row_slice].to_pylist()
                    )
                )
            record_count += len(batch)
        yield pa.record_batch({"records": [record_count]})

    rows = rows.join(broadcast_if_small(revisits), ["page", "digest"], "left")
    return write_files(
        rows, output_dir, ".warc.gz", write_batches, "records bigint"
    ).select("path", "records")
