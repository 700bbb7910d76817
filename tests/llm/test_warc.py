"""Pages round-trip through WARC archives, and a corrupt record does not affect other records."""

import base64
import gzip
import hashlib
import random

import pyarrow as pa
import pytest

from casewright.llm.files import list_files
from casewright.llm.warc_reader import iter_gzip_members, read_warc, resolve_revisits
from casewright.llm.warc_writer import build_gzip_member, write_warc
from casewright.plans.lineage import checkpoint_frame
from tests.llm.support import create_df, sort_rows, generate_text, collect_tuples

PAGE_SCHEMA = "page_id bigint, url string, html string"


def test_pages_round_trip_and_payloads_are_deduplicated(spark, tmp_path):
    shared_html, small_html = "é" * 50, "x" * 99
    warc_like_html = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    responses = [
        (2, "http://a/", shared_html),
        (3, None, small_html),
        (4, "", small_html),
        (5, "http://b/\r\nX: é", warc_like_html),
    ]
    responses += [
        (6, "u", None),
        (7, "u", ""),
        *[(8, "u", generate_text(1, 300_000))] * 2,
    ]
    revisits = [
        (None, "u", shared_html),
        *((page_id, "u", shared_html) for page_id in range(10, 400)),
    ]
    output_dir = tmp_path / "my archives"
    written_df = write_warc(
        create_df(spark, revisits + responses, PAGE_SCHEMA), str(output_dir)
    )
    records_df = resolve_revisits(
        checkpoint_frame(read_warc(list_files(spark, str(output_dir))))
    )
    page_id_exprs = ["int(fields['page-id'])", "original_fields['page-id']"]
    actual_df = records_df.selectExpr(*page_id_exprs, "record_type", "payload", "error")
    assert collect_tuples(actual_df) == sort_rows(
        (page_id, original_page_id, record_type, (html or "").encode(), None)
        for record_type, original_page_id, pages in [
            ("response", None, responses),
            ("revisit", "2", revisits),
        ]
        for page_id, _, html in pages
    )
    assert sum(count for _, count in collect_tuples(written_df)) == len(
        responses + revisits
    )
    assert (
        b"".join(
            gzip.decompress(file.read_bytes()) for file in output_dir.glob("*.warc.gz")
        ).count(shared_html.encode())
        == 1
    )


def test_reports_corrupt_records_and_reads_adjacent_records(spark, tmp_path):
    # The corruption in these records is synthetic.
    sha1 = base64.b32encode(hashlib.sha1(b"body").digest()).decode()
    valid_member = build_gzip_member(
        {"WARC-Type": "resource", "WARC-Payload-Digest": f"sha1:{sha1}"}, b"body"
    )
    members = [
        (valid_member, None),
        (
            gzip.compress(gzip.decompress(valid_member).replace(b"body", b"bent")),
            "warc-block-digest does not match",
        ),
        (
            build_gzip_member({"WARC-Payload-Digest": f"sha1:{sha1}"}, b"other"),
            "warc-payload-digest does not match",
        ),
        (
            gzip.compress(b"WARC/1.0\r\nContent-Length: 9\r\n\r\nb\r\n\r\n"),
            "content-length does not frame the record",
        ),
        (gzip.compress(b"WARC/1.0\r\ncontent-length:\r\n 4\r\n\r\nbody\r\n\r\n"), None),
        (gzip.compress(b"plain text"), "the member is no WARC record"),
        (
            valid_member[:30] + bytes(10) + valid_member[40:],
            "the gzip member is damaged or cut off",
        ),
        (
            build_gzip_member(
                {"WARC-Type": "revisit", "WARC-Refers-To": "<urn:gone>"}, b""
            ),
            "the original record is missing",
        ),
        (valid_member[:-5], "the gzip member is damaged or cut off"),
    ]
    (tmp_path / "faulty").write_bytes(b"".join(member for member, _ in members))
    (tmp_path / "empty").touch()
    files_df = create_df(
        spark,
        [(str(tmp_path / name),) for name in ("faulty", "faulty", "empty")] + [(None,)],
        "path string",
    )
    records = (
        resolve_revisits(checkpoint_frame(read_warc(files_df)))
        .orderBy("offset")
        .collect()
    )
    assert [(record.error, record.payload) for record in records] == [
        (error, None if error else b"body") for _, error in members
    ]


@pytest.mark.parametrize("chunk_bytes", [1, 7, 2**20])
def test_gzip_members_and_offsets_are_independent_of_chunk_size(chunk_bytes):
    contents = [b"", random.Random(0).randbytes(40_000), b"\x1f\x8b\x08" * 9]
    members = [gzip.compress(content) for content in contents]
    offsets = [0, len(members[0]), len(members[0]) + len(members[1])]
    assert list(
        iter_gzip_members(pa.BufferReader(b"".join(members)), chunk_bytes)
    ) == list(zip(offsets, contents))


def test_empty_input_yields_no_records(spark, tmp_path):
    assert write_warc(
        create_df(spark, [], PAGE_SCHEMA), str(tmp_path / "none")
    ).isEmpty()
    assert resolve_revisits(
        read_warc(list_files(spark, str(tmp_path / "none")))
    ).isEmpty()
