"""Token estimation, text splitting and ID generation for search chunks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    btrim,
    ceil,
    coalesce,
    concat_ws,
    element_at,
    get,
    greatest,
    lit,
    regexp_replace,
    rtrim,
    sha1,
    size,
    split,
    struct,
    substring,
    transform,
    when,
)

from casewright.functions import ColumnOrName
from casewright.functions.arrays import let
from casewright.functions.text import concat_text, filter_non_blank

MAX_CHUNK_CHARS = 12_000
CHARS_PER_TOKEN = 4
_ID_PREFIX_CHARS = 187
_DIGEST_CHARS = 12
_PARAGRAPH_BREAK = "\n\n"


def estimated_tokens(
    text: ColumnOrName, chars_per_token: float = CHARS_PER_TOKEN
) -> Column:
    """Approximate the token count for cost estimates. The result is at least 1, even for null input."""
    return greatest(ceil(F.length(text) / chars_per_token), lit(1)).cast("int")


def chunk_id(*key_parts: ColumnOrName) -> Column:
    """Build a deterministic, URL-safe ID of at most 200 characters from a readable key prefix and the key's hash."""
    key = concat_ws("|", *key_parts)
    sanitised_key = btrim(regexp_replace(key, "[^A-Za-z0-9_-]", "-"), lit("-"))
    prefix = rtrim(substring(sanitised_key, 1, _ID_PREFIX_CHARS), lit("-"))
    return concat_text(prefix, "-", substring(sha1(key), 1, _DIGEST_CHARS))


def split_into_chunks(text: Column, max_chars: int = MAX_CHUNK_CHARS) -> Column:
    """Return one chunk if the text fits, otherwise pack paragraphs greedily into chunks. Paragraphs are never split."""

    def pack_paragraphs(paragraphs: Column) -> Column:
        def add_paragraph(acc: Column, position: Column) -> Column:
            length = F.length(element_at(paragraphs, position))
            combined_size = acc["size"] + length + len(_PARAGRAPH_BREAK)
            new_chunk_state = struct(
                length.alias("size"),
                array_append(acc["starts"], position).alias("starts"),
            )
            return when(
                (position > 1) & (combined_size > max_chars), new_chunk_state
            ).otherwise(acc.withField("size", combined_size))

        def build_chunks(acc: Column) -> Column:
            def build_chunk(start: Column, index: Column) -> Column:
                end = coalesce(get(acc["starts"], index + 1), size(paragraphs) + 1)
                return array_join(
                    F.slice(paragraphs, start, end - start), _PARAGRAPH_BREAK
                )

            return transform(acc["starts"], build_chunk)

        initial_state = struct(lit(0).alias("size"), array(lit(1)).alias("starts"))
        positions = transform(paragraphs, lambda _, index: index + 1)
        return aggregate(positions, initial_state, add_paragraph, build_chunks)

    return when(F.length(text) <= max_chars, array(text)).otherwise(
        let(filter_non_blank(split(text, _PARAGRAPH_BREAK)), pack_paragraphs)
    )
