"""Convert HTML to plain text."""

import html

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    regexp_replace,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import ArrayType, StringType

from casewright.functions import ColumnOrName

# (pattern, replacement) pairs, applied in order: comments, line-breaking tags, all other tags.
TAG_RULES = (
    (r"(?s)<!--.*?-->", " "),
    (r"(?i)</?(?:br|p|div|tr|li|h[1-6])\b[^>]*>", "\n"),
    (r"<[^>]+>", " "),
)


def without_tags(markup: ColumnOrName) -> Column:
    """Replace HTML comments and tags with spaces or line breaks."""
    for pattern, replacement in TAG_RULES:
        markup = regexp_replace(markup, pattern, replacement)
    return markup


def _unescape(rows: pa.Array) -> pa.Array:
    return pa.array(
        [
            row and [text and html.unescape(text) for text in row]
            for row in rows.to_pylist()
        ],
        rows.type,
    )


def entities_decoded(texts: ColumnOrName) -> Column:
    """Decode HTML entities in a string array. Spark has no built-in for this, so strings containing & go to a UDF."""
    encoded = transform(texts, lambda text: when(text.contains("&"), text))
    decoded = arrow_udf(_unescape, ArrayType(StringType()))(encoded)
    return zip_with(
        decoded, texts, lambda decoded_text, text: coalesce(decoded_text, text)
    )
