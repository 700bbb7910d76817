"""Tests that each pipeline stage drops the dirty documents it targets and preserves clean ones."""

import pytest

from corpus_pipeline import STAGES, run
from tests.llm.support import create_df, generate_text, collect_tuples, perturb_text

CORPUS_SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
PASSAGE = "\n".join(generate_text(900 + line, 20) for line in range(3))
ITEM = generate_text(999, 25)
CLEAN_DOCS = {doc_id: generate_text(doc_id, 150) for doc_id in range(30)} | {
    30: PASSAGE,
    31: generate_text(31, 100_000),
    None: "no id",
}
EMPTY_DOCS = {40: None, 41: ""}
DIRTY_DOCS = {
    50: f"{generate_text(50, 40)} you 1d10t, you m0r0n",
    51: PASSAGE,
    52: f"{generate_text(52, 80)}\n{PASSAGE}",
    53: CLEAN_DOCS[1],
    54: perturb_text(CLEAN_DOCS[2], 1, 2),
    55: f"{generate_text(55, 80)} {ITEM}",
}
DROPPED_IDS_BY_STAGE = {
    "toxicity": {50},
    "line_dedup": {51},
    "near_duplicates": {53, 54},
    "decontamination": {55},
}


def documents(spark, texts):
    rows = [
        (doc_id, text, None, None, None if text is None else len(text))
        for doc_id, text in texts.items()
    ]
    return create_df(spark, rows + rows[:1], CORPUS_SCHEMA)


@pytest.fixture
def folder(spark, tmp_path):
    create_df(spark, [(1, ITEM)], "item_id bigint, text string").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    create_df(spark, [(3, 0), (None, None)], "doc_id bigint, toxic int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    return tmp_path


def test_each_stage_drops_only_expected_documents(spark, folder):
    docs = documents(spark, CLEAN_DOCS | EMPTY_DOCS | DIRTY_DOCS)
    input_dtypes = docs.dtypes
    remaining_ids = set(CLEAN_DOCS | EMPTY_DOCS | DIRTY_DOCS)
    for name, stage in STAGES:
        stage(spark, docs, str(folder)).write.parquet(str(folder / name))
        docs, remaining_ids = spark.read.parquet(
            str(folder / name)
        ), remaining_ids - DROPPED_IDS_BY_STAGE.get(name, EMPTY_DOCS.keys())
        assert {doc_id for (doc_id,) in collect_tuples(docs, "doc_id")} == remaining_ids
        assert docs.dtypes == (
            input_dtypes
            if name in DROPPED_IDS_BY_STAGE
            else [*input_dtypes, ("copy", "int")]
        )
    expected = {
        (doc_id, text, len(text))
        for doc_id, text in (CLEAN_DOCS | {52: generate_text(52, 80)}).items()
    }
    assert set(collect_tuples(docs, "doc_id", "text", "n_chars")) == expected


def test_pipeline_handles_empty_corpus(spark, folder):
    documents(spark, {}).write.parquet(str(folder / "documents.parquet"))
    assert run(spark, str(folder)).isEmpty()
