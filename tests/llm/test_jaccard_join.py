"""Tests that the LSH forest finds the same near-duplicate pairs as an all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from casewright.llm.components import find_component_roots
from casewright.llm.jaccard_join import JaccardJoin, jaccard_join
from casewright.llm.lsh_forest import LshForestConfig, find_shared_nodes
from casewright.llm.shingles import shingle
from tests.llm.support import (
    create_df,
    sort_rows,
    generate_text,
    collect_tuples,
    perturb_text,
)

BASE = generate_text(1, 120)
PASSAGE = generate_text(2, 60)
LONG = generate_text(3, 120_000)
CHAIN = generate_text(4, 300).split()
NEAR_DUPLICATE_TEXTS = [perturb_text(BASE, seed, 1 + seed % 3) for seed in range(90)]
SHARED_PASSAGE_TEXTS = [
    f"{PASSAGE} {generate_text(100 + seed, 25)}" for seed in range(80)
]
THRESHOLD_TEXTS = ["a b c d e f g h", "a b c d e f g h i", "a b c d e f g h i j k"]
TEXTS = [
    *[BASE] * 40,
    *NEAR_DUPLICATE_TEXTS,
    *SHARED_PASSAGE_TEXTS,
    *(" ".join(CHAIN[start : start + 100]) for start in range(200, -1, -8)),
    *THRESHOLD_TEXTS,
    *(
        LONG,
        perturb_text(LONG, 1, 300),
        "Two words",
        "two\n WORDS ",
        "two words more",
        None,
        None,
        "",
        " \n",
    ),
]


def shingle_set(text):
    words = (text or "").lower().split()
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def jaccard_similarity(left, right):
    intersection_size = len(left & right)
    return intersection_size / (len(left) + len(right) - intersection_size)


@pytest.fixture(scope="module")
def links():
    shingle_sets = {
        doc_id: shingles
        for doc_id, text in enumerate(TEXTS)
        if (shingles := shingle_set(text))
    }
    similarities = {
        (left, right): jaccard_similarity(shingle_sets[left], shingle_sets[right])
        for left, right in combinations(shingle_sets, 2)
    }
    return {
        pair: similarity
        for pair, similarity in similarities.items()
        if similarity >= 0.8
    }


@pytest.fixture(scope="module")
def join(spark):
    duplicate_rows = [(50, TEXTS[50]), (130, TEXTS[130]), (None, BASE)]
    return jaccard_join(
        create_df(spark, [*enumerate(TEXTS), *duplicate_rows]), block_texts=8
    )


def smallest_connected(ids, pairs):
    roots = {node: node for node in ids}
    while any(roots[left] != roots[right] for left, right in pairs):
        for left, right in pairs:
            roots[left] = roots[right] = min(roots[left], roots[right])
    return roots


def test_each_similar_pair_of_distinct_texts_appears_once(join, links):
    text_ids = {text_id for _, text_id in collect_tuples(join.members())}
    assert collect_tuples(join.pairs()) == sort_rows(
        (*pair, similarity)
        for pair, similarity in links.items()
        if text_ids >= set(pair)
    )
    assert 0.8 in links.values()


def test_classes_match_connected_components_and_degree_includes_duplicates(join, links):
    roots = smallest_connected(range(len(TEXTS)), links)
    expected = [
        (doc_id, root, sum(doc_id in pair for pair in links))
        for doc_id, root in roots.items()
    ]
    assert collect_tuples(join.classes()) == sort_rows([*expected, (None, None, 0)])


def test_dedup_keeps_first_document_per_class_with_all_columns(join, links):
    deduplicated = join.survivors()
    root_ids = set(smallest_connected(range(len(TEXTS)), links).values())
    assert deduplicated.columns == join.docs.columns
    assert collect_tuples(deduplicated, "doc_id") == sort_rows(
        (doc_id,) for doc_id in [*root_ids, 130, None]
    )


def test_large_group_is_split_into_bounded_tiles(join):
    assert (
        max(
            count
            for *_, count in collect_tuples(join.tiles.groupBy("low", "high").count())
        )
        < len(NEAR_DUPLICATE_TEXTS) / 2
    )


def test_large_group_dedup_bounds_tiles_per_text_and_finds_transitive_matches(
    spark, monkeypatch
):
    words = generate_text(5, 300).split()
    tile_row_counts = []
    original_summaries = JaccardJoin._summaries
    near_duplicates = [
        perturb_text(" ".join(words[:200]), seed, 1) for seed in range(1200)
    ]
    shifted_texts = [
        " ".join(words[start : start + 200]) for start in (12, 30, 48, 100)
    ]

    def summaries_spy(join, tiles):
        tile_row_counts.append(tiles.count())
        return original_summaries(join, tiles)

    monkeypatch.setattr(JaccardJoin, "_summaries", summaries_spy)
    deduplicated = jaccard_join(
        create_df(spark, enumerate(near_duplicates + shifted_texts)), block_texts=16
    ).survivors()
    assert collect_tuples(deduplicated, "text") == sort_rows(
        [(near_duplicates[0],), (shifted_texts[-1],)]
    )
    assert sum(tile_row_counts) < 8 * len(near_duplicates)


def test_shared_passage_does_not_trigger_all_pairs_comparison(spark):
    docs = create_df(
        spark,
        [(seed, f"{PASSAGE} {generate_text(100 + seed, 20)}") for seed in range(1500)],
    )
    assert jaccard_join(docs, block_texts=16).tiles.count() < 1500


def test_classes_handle_duplicate_ids_and_empty_input(spark):
    assert collect_tuples(
        jaccard_join(create_df(spark, [(1, BASE), (1, PASSAGE)])).classes()
    ) == [(1, 1, 0)]
    assert jaccard_join(create_df(spark, [])).classes().isEmpty()


def test_prefixes_are_shortened_only_for_texts_with_many_neighbours(spark):
    config = LshForestConfig()
    rng = np.random.RandomState(0)

    def make_signature_groups(first_id, size):
        """Build two groups of identical signatures, with the groups differing in the last digit of every label."""
        labels = rng.randint(0, 2**15, (config.trees, config.label_digits)).astype(
            ">u2"
        )
        other_labels = labels.copy()
        other_labels[:, -1] += 1
        return list(
            enumerate([labels.tobytes(), other_labels.tobytes()] * size, first_id)
        )

    rows = (
        make_signature_groups(0, 1)
        + make_signature_groups(100, 3)
        + make_signature_groups(200, 50)
    )
    shared_nodes = find_shared_nodes(
        create_df(spark, rows, "id bigint, signature binary"), len(rows), config
    )
    node_stats = shared_nodes.selectExpr(
        "id div 100", "array_min(nodes.level)", "array_max(nodes.size)"
    ).distinct()
    assert collect_tuples(node_stats) == [
        (1, config.label_digits - 1, 6),
        (2, config.label_digits - 2, 100),
    ]


def test_minhash_agreement_approximates_jaccard_similarity():
    texts = [BASE, perturb_text(BASE, 7, 4)]
    left, right = shingle(pa.array(texts), 5).signatures(4000, seed=0)
    assert (left == right).mean() == pytest.approx(
        jaccard_similarity(*map(shingle_set, texts)), abs=0.03
    )


def test_config_rejects_too_few_trees_for_target_recall():
    with pytest.raises(ValueError, match="cannot reach"):
        LshForestConfig(trees=2)


def test_connected_components_of_shuffled_path_and_star_graphs(spark):
    path = random.Random(1).sample(range(60), 60)
    pairs = [*zip(path, path[1:]), *((500, leaf) for leaf in range(100, 400))]
    edges = create_df(
        spark, [(max(pair), min(pair)) for pair in pairs], "id bigint, parent bigint"
    )
    roots = smallest_connected({node for pair in pairs for node in pair}, pairs)
    assert set(collect_tuples(find_component_roots(edges))) == {
        (node, root) for node, root in roots.items() if node != root
    }
