"""Tests that indexed phrase and proximity search returns the same matches as a brute-force scan."""

import re

import pytest

from casewright.llm.decontamination import (
    build_index,
    compute_contamination,
    find_matches,
    without_contaminated,
)
from tests.llm.support import create_df, sort_rows, generate_text, collect_tuples

BENCHMARK_ITEM = generate_text(1, 30)


def tokenize_words(text):
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def find_phrase_matches(words, phrase, slop):
    for start in (position for position, word in enumerate(words) if word == phrase[0]):
        matched = 0
        for end, word in enumerate(
            words[start : start + len(phrase) + slop], start + 1
        ):
            matched += word == phrase[matched]
            if matched == len(phrase):
                yield start, end
                break


@pytest.mark.parametrize("slop", [0, 2])
def test_matches_equal_brute_force_on_small_vocabulary(spark, tmp_path, slop):
    docs = [
        (doc_id, generate_text(doc_id, doc_id % 50, vocabulary=4))
        for doc_id in range(120)
    ]
    items = [
        (item_id, generate_text(500 + item_id, item_id, vocabulary=5))
        for item_id in range(12)
    ]
    expected = {
        (doc_id, str(item_id), *span)
        for doc_id, text in docs
        for item_id, item in items
        for offset in range(max(item_id - 3, item_id > 0))
        for span in find_phrase_matches(
            tokenize_words(text), tokenize_words(item)[offset : offset + 4], slop
        )
    }
    index = build_index(create_df(spark, docs), str(tmp_path / "index"))
    benchmark = create_df(spark, items, "item_id bigint, text string")
    assert collect_tuples(
        find_matches(index, benchmark, window=4, slop=slop, block_bytes=100)
    ) == sort_rows(expected)


def test_multi_block_benchmark_uses_single_scan_without_collect_or_broadcast(
    spark, tmp_path, monkeypatch
):
    texts = [(doc_id, generate_text(doc_id, 12)) for doc_id in range(20)]
    index = build_index(create_df(spark, texts), str(tmp_path / "index"))
    benchmark = create_df(spark, texts, "item_id bigint, text string")
    with monkeypatch.context() as patch:
        patch.setattr(
            type(benchmark),
            "toArrow",
            lambda _: pytest.fail("the benchmark was collected"),
        )
        patch.setattr(
            spark.sparkContext,
            "broadcast",
            lambda _: pytest.fail("the benchmark was broadcast"),
        )
        matches = find_matches(index, benchmark, block_bytes=300)
    assert matches._jdf.queryExecution().optimizedPlan().collectLeaves().size() == 1
    expected = (
        (doc_id, str(doc_id), start, start + 10)
        for doc_id, _ in texts
        for start in range(3)
    )
    assert collect_tuples(matches) == sort_rows(expected)


def test_block_without_tokens_has_no_matches(spark):
    benchmark = create_df(spark, [(1, "?!")], "item_id bigint, text string")
    assert find_matches(
        build_index(create_df(spark, [(1, BENCHMARK_ITEM)])), benchmark
    ).isEmpty()


def test_handles_edge_case_documents_and_benchmark_items(spark):
    ten_gram = BENCHMARK_ITEM.split()[5:15]
    words = BENCHMARK_ITEM.split()
    items = [
        (10, BENCHMARK_ITEM),
        (10, BENCHMARK_ITEM),
        (9, " ".join(ten_gram)),
        (None, "Ünder ten"),
        (3, None),
        (4, "?!"),
        (5, "echo " * 40),
    ]
    cases = [
        ((1, "x " + ",\n".join(ten_gram).upper()), (11, 10, ["10", "9"])),
        ((2, " ".join(ten_gram[:9])), (9, 0, [])),
        ((3, " ".join(ten_gram[9:] + words[15:23])), (9, 0, [])),
        (
            (4, f"{generate_text(2, 400_000)} {BENCHMARK_ITEM} gap {BENCHMARK_ITEM}"),
            (400_061, 60, ["10", "9"]),
        ),
        ((None, "Ünder_TEN, ünder ten"), (4, 2, [""])),
        ((None, "clean"), (1, 0, [])),
        *[((5, BENCHMARK_ITEM), (30, 30, ["10", "9"]))] * 2,
        ((8, "echo " * 200_000), (200_000, 200_000, ["5"])),
        ((6, None), (0, 0, [])),
        ((7, ""), (0, 0, [])),
    ]
    docs = create_df(spark, [row for row, _ in cases])
    benchmark = create_df(spark, items, "item_id bigint, text string")
    actual = compute_contamination(build_index(docs), benchmark)
    assert collect_tuples(
        actual, "doc_id", "n_words", "n_hit", "item_ids"
    ) == sort_rows((row[0], *expected) for row, expected in cases)
    clean_docs = without_contaminated(docs, benchmark)
    assert clean_docs.columns == docs.columns
    assert collect_tuples(clean_docs, "doc_id", "text") == sort_rows(
        row for row, expected in cases if not expected[1]
    )


@pytest.mark.parametrize(
    ("docs", "items"),
    [
        ([], [(1, BENCHMARK_ITEM)]),
        ([(1, BENCHMARK_ITEM)], []),
        ([(1, None)], [(1, BENCHMARK_ITEM)]),
    ],
)
def test_empty_corpus_or_benchmark_has_no_matches(spark, tmp_path, docs, items):
    index = build_index(create_df(spark, docs), str(tmp_path / "index"))
    actual = compute_contamination(
        index, create_df(spark, items, "item_id bigint, text string")
    )
    assert collect_tuples(actual, "doc_id", "n_hit") == [
        (doc_id, 0) for doc_id, _ in docs
    ]
