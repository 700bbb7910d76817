"""Tokenise a corpus into flat files of raw token ids, with a separator id after each document."""

from __future__ import annotations

import base64
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from casewright.llm.files import write_files
from casewright.llm.tasks import Batches, split_batches, share

# Pre-tokenisation regex that splits text before byte-level BPE merges are applied.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE vocabulary. The document separator is the next unused id, so no text can encode to it."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    @classmethod
    def from_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Load a rank file with one base64-encoded token and its id per line."""
        entries = map(bytes.split, Path(path).read_bytes().splitlines())
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    @property
    def separator_id(self) -> int:
        return max(self.ranks.values()) + 1

    @property
    def id_type(self) -> str:
        """The narrowest little-endian NumPy dtype that fits every id."""
        return "<u2" if self.separator_id < 2**16 else "<u4"

    def encoder(self) -> Callable[[str], np.ndarray]:
        """Return a function that encodes text as token ids."""

        def build_encoding(pattern: str) -> tiktoken.Encoding:
            return tiktoken.Encoding(
                "corpus", pat_str=pattern, mergeable_ranks=self.ranks, special_tokens={}
            )

        encoding = build_encoding(self.pattern)

        def encode(text: str) -> np.ndarray:
            try:
                return encoding.encode_to_numpy(text)
            except ValueError:
                # tiktoken's pre-tokeniser fails on runs of about a million characters of the same class.
                merge_only = build_encoding(r"(?s).+")
                return np.concatenate(
                    [
                        merge_only.encode_to_numpy(part)
                        for part in regex.findall(self.pattern, text)
                    ]
                )

        return encode


def write_token_files(
    docs: DataFrame, output_dir: str, vocabulary: Vocabulary
) -> DataFrame:
    """Tokenise the ``text`` column and write ``.bin`` files to a new directory.

    Returns each row's ``doc_id``, output file ``path`` and zero-based ``ordinal`` within that file. Null and empty
    texts are written as a single separator. Rows with null or duplicate ids are kept. Empty input produces no files.
    """
    get_vocabulary = share(docs.sparkSession, vocabulary)
    id_type = vocabulary.id_type
    separator = np.array([vocabulary.separator_id], id_type).tobytes()

    def write_batches(batches: Batches, stream: pa.NativeFile) -> Batches:
        encode = get_vocabulary().encoder()
        rows_written = 0
        for batch in split_batches(batches):
            for text in batch["text"].to_pylist():
                stream.write(encode(text or "").astype(id_type).tobytes() + separator)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "ordinal": np.arange(rows_written, rows_written + len(batch)),
                }
            )
            rows_written += len(batch)

    rows = docs.select(col("doc_id").cast("bigint"), "text")
    return write_files(
        rows, output_dir, ".bin", write_batches, "doc_id bigint, ordinal bigint"
    )
