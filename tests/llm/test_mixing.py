"""Tests that mix targets respect weights and caps, and rounding preserves source totals and sampling probabilities."""

import math
import random
from collections import Counter, defaultdict

import pytest

from casewright.llm.mixing import (
    MixConfig,
    assign_cyclic_weights,
    build_mix_plan,
    mix_sources,
)
from tests.llm.support import create_df, sort_rows, collect_tuples

SOURCE_DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"
WEIGHT_SCHEMA = "source string, weight double"


def expected_targets(sizes):
    """Compute per-source targets by water-filling, capping one source per iteration."""
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: index % 3 + 1 for index, name in enumerate(names)}
    targets = {}
    while True:
        remaining = sum(sizes.values()) - sum(targets.values())
        allocations = {
            name: remaining * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        over_cap = [name for name in allocations if allocations[name] > 3 * sizes[name]]
        if not over_cap:
            return targets | allocations
        targets[over_cap[0]] = 3 * sizes[over_cap[0]]
        del weights[over_cap[0]]


def assert_valid_plan(plan, rows):
    assert sort_rows((row.doc_id, row.size, row.source) for row in plan) == sort_rows(
        (doc_id, len((text or "").encode().split()), source)
        for doc_id, text, source in rows
    )
    by_source = defaultdict(list)
    for row in plan:
        by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in by_source.items()
    }
    for source, target in expected_targets(sizes).items():
        source_rows, rate = by_source[source], target / (sizes[source] or 1)
        assert all(
            row.source_size == sizes[source] and row.target == pytest.approx(target)
            for row in source_rows
        )
        assert all(
            row.taken in (row.size * math.floor(rate), row.size * math.ceil(rate))
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2 + 1e-6
        )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    sources = (
        ["hot"] * 900
        + ["B"] * 300
        + ["a"] * 200
        + ["😀"] * 150
        + ["～"] * 60
        + [None] * 100
        + ["tiny"] * 3
    )
    edge_cases = [
        (None, "no id", "a"),
        (-1, None, "a"),
        (-2, " \t\r\n", "blank"),
        (-3, "a\xa0b\x0bc", ""),
    ]
    edge_cases += [(-4, "re peat", "B")] * 3
    return [
        (doc_id, "w " * rng.randint(1, 60), source)
        for doc_id, source in enumerate(sources)
    ] + edge_cases


def test_source_totals_are_within_half_a_document_of_target_regardless_of_partitioning(
    spark, rows
):
    docs = create_df(spark, rows, SOURCE_DOCUMENT_SCHEMA)
    config = MixConfig(fan_in=12)
    weights = assign_cyclic_weights(docs, [1, 2, 3])
    plan = build_mix_plan(docs, weights, config).collect()
    assert_valid_plan(plan, rows)
    mixed = mix_sources(
        create_df(spark, rows[::-1], SOURCE_DOCUMENT_SCHEMA).repartition(5),
        weights,
        config,
    )
    assert mixed.columns == [*docs.columns, "copy"]
    expected = sort_rows(
        (row.doc_id, copy + 1) for row in plan for copy in range(row.copies)
    )
    assert collect_tuples(mixed, "doc_id", "copy") == expected


def test_sampling_rate_is_independent_of_document_length(spark):
    docs = create_df(
        spark,
        [(doc_id, "w " * (1, 40)[doc_id % 2], "only") for doc_id in range(8000)],
        SOURCE_DOCUMENT_SCHEMA,
    )
    plan = build_mix_plan(
        docs, create_df(spark, [("only", 1.0)], WEIGHT_SCHEMA), MixConfig(share=1.3)
    )
    doc_counts = Counter(collect_tuples(plan, "size", "copies"))
    assert [doc_counts[size, 2] / 4000 for size in (1, 40)] == pytest.approx(
        [0.3, 0.3], abs=0.025
    )


def test_sources_without_valid_weight_are_excluded_and_others_are_capped(spark):
    docs = create_df(
        spark,
        [
            (1, "w " * 300_000, "none"),
            (2, "w", "nan"),
            (3, "w", "below"),
            (4, "w w", "twice"),
        ],
        SOURCE_DOCUMENT_SCHEMA,
    )
    weights = [
        ("nan", math.nan),
        ("below", -1.0),
        ("twice", None),
        ("twice", 2.0),
        ("absent", 5.0),
    ]
    assert collect_tuples(
        build_mix_plan(docs, create_df(spark, weights, WEIGHT_SCHEMA)),
        "doc_id",
        "taken",
    ) == [(1, 0), (2, 0), (3, 0), (4, 6)]


def test_empty_input_returns_empty_plan(spark):
    docs = create_df(spark, [], SOURCE_DOCUMENT_SCHEMA)
    assert build_mix_plan(docs, assign_cyclic_weights(docs, [1])).isEmpty()
