"""Tests that line deduplication removes only repeated three-line windows, keeping the first occurrence."""

from casewright.llm.line_dedup import deduplicate_lines, drop_duplicate_lines
from tests.llm.support import create_df, sort_rows, collect_tuples

LONG_TEXT = "\n".join(f"line {number}" for number in range(30_000))
# (input row, expected text, expected removed line spans)
CASES = [
    ((1, "a\nb\nc\nd"), "a\nb\nc\nd", []),
    ((1, "a\nb\nc\nd"), "a\nb\nc\nd", []),
    ((2, "x\na\nb\nc\nd\ny\nb\nc\nd"), "x\ny", [(1, 5), (6, 9)]),
    ((3, "a\nb\nz\nc\nd"), "a\nb\nz\nc\nd", []),
    ((4, "\n a\r\n\nb\t\nc\n\nrest"), "\n\nrest", [(1, 5)]),
    ((5, "p\nq\nr\np\nq\nr"), "p\nq\nr", [(3, 6)]),
    ((6, "a\nb"), "a\nb", []),
    ((None, "a\nb\nc"), "", [(0, 3)]),
    ((None, "only\nin\nhere"), "only\nin\nhere", []),
    ((7, None), None, []),
    ((8, ""), "", []),
    ((9, "\n\n\n\n\n"), "\n\n\n\n\n", []),
    ((10, LONG_TEXT), LONG_TEXT, []),
    ((11, f"{LONG_TEXT}\nend"), "end", [(0, 30_000)]),
]


def test_dedup_returns_expected_text_and_removed_spans(spark):
    docs = create_df(spark, [row for row, _, _ in CASES])
    assert collect_tuples(
        deduplicate_lines(docs), "doc_id", "text", "removed"
    ) == sort_rows(
        (row[0], text, [{"start": start, "end": end} for start, end in spans])
        for row, text, spans in CASES
    )
    deduplicated = drop_duplicate_lines(docs)
    assert deduplicated.columns == docs.columns
    assert collect_tuples(deduplicated, "doc_id", "text") == sort_rows(
        (row[0], text) for row, text, spans in CASES if text or not spans
    )


def test_shared_window_is_kept_only_in_first_document(spark):
    docs = create_df(
        spark, [(doc_id, f"own {doc_id}\na\nb\nc") for doc_id in range(3000, 0, -1)]
    )
    assert collect_tuples(
        deduplicate_lines(docs).filter("n_removed != 3"),
        "doc_id",
        "n_lines",
        "n_removed",
    ) == [(1, 4, 0)]


def test_dedup_scales_to_many_lines_and_spans(spark):
    text = "\n".join(f"{number}\na\nb\nc" for number in range(100_000))
    expected = "\n".join(["0\na\nb\nc", *map(str, range(1, 100_000))])
    assert collect_tuples(
        drop_duplicate_lines(create_df(spark, [(1, text)])), "text"
    ) == [(expected,)]


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_lines(create_df(spark, [])).isEmpty()
