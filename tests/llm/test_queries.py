"""Tests for corpus queries on the sample tables against reference SQL, brute force or held-out accuracy targets."""

import html
import re

import duckdb
import pyarrow.parquet as pq
import pytest

from casewright.llm import queries, sql
from tests.llm.support import collect_tuples
from tests.llm.test_mixing import assert_valid_plan
from tests.llm.test_neighbours import brute_force_neighbours
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def folder(samples):
    return samples / "sf0.01"


def table(folder, name, *columns):
    return [
        tuple(row.values())
        for row in pq.read_table(folder / f"{name}.parquet").select(columns).to_pylist()
    ]


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        pytest.param(
            queries.near_duplicate_classes,
            sql.NEAR_DUPLICATE_CLASSES,
            id="near duplicates",
        ),
        pytest.param(
            queries.benchmark_overlap, sql.BENCHMARK_OVERLAP, id="benchmark overlap"
        ),
        pytest.param(queries.deduplicated_lines, sql.DEDUPLICATED_LINES, id="lines"),
        pytest.param(queries.archived_pages, sql.ARCHIVED_PAGES, id="archives"),
    ],
)
def test_query_matches_reference_sql(spark, folder, query, statement):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "pages"):
            connection.read_parquet(str(folder / f"{name}.parquet")).create_view(name)
        expected = connection.sql(statement).to_arrow_table()
    actual = query(spark, str(folder)).toArrow()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


def test_main_text_matches_article_element(spark, folder):
    def extract_article_text(markup):
        blocks = re.split(
            r"</?\w+>", re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    expected = {
        page_id: extract_article_text(markup)
        for page_id, markup in table(folder, "pages", "page_id", "html")
    }
    assert (
        dict(
            collect_tuples(
                queries.page_main_text(spark, str(folder)), "page_id", "text"
            )
        )
        == expected
    )


def test_nearest_neighbours_reach_90_percent_recall(spark, samples):
    vectors = dict(table(samples / "sf0.1", "embeddings", "vec_id", "embedding"))
    expected = {
        (query, neighbour, score)
        for query, _, neighbour, score in brute_force_neighbours(
            vectors, list(vectors)[::20], 20
        )
    }
    actual = collect_tuples(
        queries.nearest_neighbours(spark, str(samples / "sf0.1")),
        "query_id",
        "vec_id",
        "score",
    )
    assert len(actual) == len(expected)
    assert len(expected.intersection(actual)) >= 0.9 * len(expected)


def test_source_mix_meets_targets(spark, folder):
    plan = queries.source_mix(spark, str(folder)).collect()
    assert_valid_plan(plan, table(folder, "documents", "doc_id", "text", "source"))


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")],
)
def test_per_class_recall_exceeds_90_percent_on_holdout(spark, samples, query, label):
    labels = dict(table(samples / "sf0.1", "labels", "doc_id", label))
    scored = query(spark, str(samples / "sf0.1")).collect()
    assert len(scored) == len(table(samples / "sf0.1", "documents", "doc_id"))
    assert all(0 <= row.score <= 1 for row in scored)
    for true_label in (0, 1):
        predictions = [
            row.predicted
            for row in scored
            if row.held_out and labels.get(row.doc_id) == true_label
        ]
        assert predictions.count(true_label) > 0.9 * len(predictions)
