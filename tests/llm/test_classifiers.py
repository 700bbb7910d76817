"""Tests for the k-NN quality classifier and the toxicity lexicon on held-out and edge-case texts."""

import zlib

import numpy as np
import pytest

from casewright.llm.folding import fold_text
from casewright.llm.labelled import Holdout, sample_labelled_docs
from casewright.llm.quality import SHARPNESS, QualityModel, fit_quality_model, quality
from casewright.llm.toxicity import SMOOTHING_WORDS, Lexicon, fit_lexicon, toxicity
from tests.llm.support import create_df, generate_text, collect_tuples, perturb_text

LABEL_SCHEMA = "doc_id bigint, label int"
EDGE_CASE_DOCS = [(None, None), (-1, ""), (-1, ""), (-2, " \n")]


def collect_scores(docs, score_col):
    return dict(collect_tuples(docs.select("doc_id", score_col)))


def test_training_labels_exclude_holdout(spark):
    labels = create_df(
        spark, [(doc_id, 1) for doc_id in range(-20, 20)], "doc_id bigint, toxic int"
    )
    training_ids = {
        doc_id
        for doc_id, _ in collect_tuples(Holdout(4, 2).training_labels(labels, "toxic"))
    }
    assert training_ids == {
        doc_id for doc_id in range(-20, 20) if zlib.crc32(str(doc_id).encode()) % 4 != 2
    }


def test_sample_respects_limit_and_skips_invalid_labels(spark):
    docs = create_df(
        spark,
        [
            (1, "a"),
            (1, "z"),
            (2, "b"),
            (3, "c"),
            (4, "d"),
            (5, None),
            (6, "a"),
            (7, "g"),
            (None, "h"),
        ],
    )
    labels = [
        (1, 1),
        (1, 1),
        (2, 0),
        (2, 1),
        (3, None),
        (4, 7),
        (5, 0),
        (6, 1),
        (7, 0),
        (None, 1),
        (99, 0),
    ]
    assert collect_tuples(
        sample_labelled_docs(docs, create_df(spark, labels, LABEL_SCHEMA), 100)
    ) == [("a", 1), ("g", 0)]
    assert (
        sample_labelled_docs(docs, create_df(spark, labels, LABEL_SCHEMA), 1).count()
        <= 1
    )


def test_blockwise_knn_vote_matches_brute_force():
    rng = np.random.RandomState(0)
    points = rng.randn(5600, 8)
    examples, vectors = np.split(
        points / np.linalg.norm(points, axis=1, keepdims=True), [5000]
    )
    labels = rng.randint(2, size=5000).astype(float)
    cosines = vectors @ examples.T
    nearest = np.argsort(-cosines, axis=1)[:, :7]
    expected = np.average(
        labels[nearest],
        axis=1,
        weights=np.take_along_axis(cosines, nearest, 1) ** SHARPNESS,
    )
    assert QualityModel(np.eye(8), examples, labels, 7).vote(vectors) == pytest.approx(
        expected
    )


def test_vote_includes_all_ties_for_kth_neighbour():
    assert QualityModel(np.eye(1), np.ones((4, 1)), np.array([1.0, 0, 0, 0]), 1).vote(
        np.ones((1, 1))
    ) == [0.25]


def test_quality_model_learns_from_full_text_structure(spark):
    def make_text(doc_id):
        words = generate_text(doc_id, 40 + doc_id % 90).split()
        corrupted_texts = [
            " | ".join(words),
            "!! ".join(words).upper(),
            " ".join(words[:1] * len(words)),
        ]
        return corrupted_texts[doc_id % 9] if doc_id % 9 < 3 else " ".join(words)

    corrupted_tail_text = (
        f"{generate_text(1, 3000)} {generate_text(2, 300_000).replace(' ', ' | ')}"
    )
    docs = create_df(
        spark,
        [
            *((doc_id, make_text(doc_id)) for doc_id in range(450)),
            (1000, corrupted_tail_text),
            *EDGE_CASE_DOCS,
        ],
    )
    labels = create_df(
        spark, [(doc_id, int(doc_id % 9 >= 3)) for doc_id in range(270)], LABEL_SCHEMA
    )
    scores = collect_scores(docs, quality(spark, fit_quality_model(docs, labels)))
    assert (
        np.mean(
            [(scores[doc_id] >= 0.5) == (doc_id % 9 >= 3) for doc_id in range(270, 450)]
        )
        >= 0.97
    )
    assert scores[1000] < 0.5
    assert {scores[doc_id] for doc_id, _ in EDGE_CASE_DOCS} == {181 / 272}


@pytest.mark.parametrize(
    "word",
    [
        "IDIOT!!",
        "1d10t",
        "id!ot",
        "іdіоt",
        "ｉｄｉｏｔ",
        "id\xadiot",
        "«ΙDΙΟΤ»",
        "idiot$$$",
    ],
)
def test_fold_text_normalizes_obfuscated_words(word):
    assert fold_text(word) == " idiot "


@pytest.mark.parametrize(
    ("text", "weight"),
    [
        ("$cum, 5CUM scum", 3),
        ("scumble unscum", 0),
        ("soap-scum", 0),
        ("soap scum, you scum", 1),
        ("1oser l0ser", 1),
        ("sore\n loser", 2.5),
        ("sore loser cup", 2),
        ("moron m0ronic morons oxymoron", 1.5),
    ],
)
def test_density_is_match_weight_per_word_excluding_exceptions(text, weight):
    weights = {"scum": 1, "loser": 0.5, "sore loser": 2, "moron*": 0.25, "morons": 1}
    density = Lexicon(weights, ["soap scum", "loser cup"]).matcher()
    assert density(text) == pytest.approx(
        weight / (len(fold_text(text).split()) + SMOOTHING_WORDS)
    )


def test_lexicon_learns_toxic_terms_without_overfitting_to_near_duplicates(spark):
    def make_text(doc_id):
        words = generate_text(doc_id, 100).replace(" ", " the ").split()
        if doc_id % 8 == 0:
            words[10::60] = ["zorgle", "snarf", "zorgle", "quux"]
        return " ".join(words)

    near_duplicates = [
        (2000 + seed, perturb_text(make_text(0), seed, 1)) for seed in range(40)
    ]
    toxic_tail_doc = (1000, f"{generate_text(1, 50_000)} {'z0rg1e snаrf ' * 600}")
    docs = create_df(
        spark,
        [
            *((doc_id, make_text(doc_id)) for doc_id in range(800)),
            *near_duplicates,
            toxic_tail_doc,
            *EDGE_CASE_DOCS,
        ],
    )
    labels = [(doc_id, int(doc_id % 8 == 0)) for doc_id in range(500)] + [
        (doc_id, 1) for doc_id, _ in near_duplicates
    ]
    lexicon = fit_lexicon(docs, create_df(spark, labels, LABEL_SCHEMA), Lexicon({}, []))
    scores = collect_scores(docs, toxicity(spark, lexicon))
    assert {term[:4] for term, weight in lexicon.weights.items() if weight > 0.99} == {
        "zorg",
        "snar",
        "quux",
    }
    assert all(
        (scores[doc_id] >= 0.3) == (doc_id % 8 == 0)
        for doc_id in [*range(500, 800), 1000]
    )
    assert all(0 <= scores[doc_id] < 0.3 for doc_id, _ in EDGE_CASE_DOCS)


@pytest.mark.parametrize("rows", [[], [(1, "you stupid idiot"), (2, "the trash can")]])
def test_classifiers_fall_back_to_defaults_without_labels(spark, rows):
    docs = create_df(spark, rows)
    labels = create_df(spark, [], LABEL_SCHEMA)
    assert collect_scores(docs, quality(spark, fit_quality_model(docs, labels))) == {
        doc_id: 0.5 for doc_id, _ in rows
    }
    toxic_flags = collect_scores(docs, toxicity(spark, fit_lexicon(docs, labels)) > 0.5)
    assert toxic_flags == {doc_id: doc_id == 1 for doc_id, _ in rows}
