"""Token counts match a sequential reference scan, and documents round-trip through token files."""

import os
from pathlib import Path

import numpy as np
import pytest

from casewright.llm.files import list_files
from casewright.llm.token_counts import count_tokens
from casewright.llm.token_files import Vocabulary, write_token_files
from tests.llm.support import create_df, sort_rows, generate_text, collect_tuples

SEPARATOR = 256
FILES = {
    "plain": [1, 2, SEPARATOR, 3, SEPARATOR],
    "empty documents": [SEPARATOR] * 9,
    "over many blocks": [1] * 41 + [SEPARATOR] + [2] * 30 + [SEPARATOR],
    "open end": [SEPARATOR, 5, 5, 5, 5, 5, 5, 5],
    "no separator": [1, 0, 1, 0, 1],
    "nothing": [],
    "random": np.random.RandomState(1).choice([SEPARATOR, 1, 2, 3, 4, 5], 300).tolist(),
}


def iter_expected_documents(file_name, token_ids):
    start = ordinal = 0
    for position, token_id in enumerate(token_ids):
        if token_id == SEPARATOR:
            yield file_name, ordinal, start, position - start, True
            start, ordinal = position + 1, ordinal + 1
    if start < len(token_ids):
        yield file_name, ordinal, start, len(token_ids) - start, False


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    )


@pytest.mark.parametrize(("id_type", "block_tokens"), [("<u2", 4), (">u4", 1000)])
def test_counts_are_independent_of_block_boundaries(
    spark, tmp_path, id_type, block_tokens
):
    for name, ids in FILES.items():
        np.array(ids, id_type).tofile(tmp_path / name)
    file_rows = [
        *collect_tuples(list_files(spark, str(tmp_path))) * 2,
        (None, 4),
        ("unknown", None),
    ]
    counts_df = count_tokens(
        create_df(spark, file_rows, "path string, length bigint"),
        SEPARATOR,
        id_type,
        block_tokens,
        3,
    )
    actual = sort_rows(
        (Path(path).name, *rest) for path, *rest in collect_tuples(counts_df)
    )
    assert actual == sort_rows(
        row for name, ids in FILES.items() for row in iter_expected_documents(name, ids)
    )


def test_rejects_file_with_truncated_token_id(spark, tmp_path):
    (tmp_path / "cut").write_bytes(b"abc")
    with pytest.raises(Exception, match="whole number of 2-byte ids"):
        count_tokens(list_files(spark, str(tmp_path)), SEPARATOR)


def test_token_spans_decode_to_original_text(spark, tmp_path, vocabulary):
    rows = [
        (1, "Hello world"),
        (1, "Hello world"),
        (None, "é😀"),
        (3, None),
        (4, ""),
        (5, "<|endoftext|>"),
    ]
    rows += [(6, generate_text(1, 50_000)), (7, " " * 1_200_000 + "end")]
    output_dir = str(tmp_path / "token files")
    written_df = write_token_files(create_df(spark, rows), output_dir, vocabulary)
    Path(output_dir, "_part-of-a-lost-attempt.bin").write_bytes(b"half")
    counts_df = count_tokens(
        list_files(spark, output_dir), vocabulary.separator_id
    ).join(written_df, ["path", "ordinal"], "full")
    tokens_by_rank = {rank: token for token, rank in vocabulary.ranks.items()}

    def decode_span(path, start, length):
        return b"".join(
            tokens_by_rank[rank]
            for rank in np.fromfile(path.removeprefix("file:"), "<u2")[
                start : start + length
            ]
        )

    spans = collect_tuples(counts_df, "doc_id", "path", "start", "n_tokens")
    assert sort_rows(
        (doc_id, decode_span(*span)) for doc_id, *span in spans
    ) == sort_rows((doc_id, (text or "").encode()) for doc_id, text in rows)
    assert {length for doc_id, *_, length in spans if doc_id == 1} == {2}


def test_empty_input_yields_no_counts_and_existing_output_is_rejected(
    spark, tmp_path, vocabulary
):
    output_dir = str(tmp_path / "tokens")
    assert write_token_files(create_df(spark, []), output_dir, vocabulary).isEmpty()
    assert count_tokens(list_files(spark, output_dir), SEPARATOR).isEmpty()
    with pytest.raises(FileExistsError):
        write_token_files(create_df(spark, []), output_dir, vocabulary)
