"""Text cleaning functions. Whitespace always means Unicode whitespace, and null counts as blank."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    btrim,
    coalesce,
    concat,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    transform,
    trim,
)

from casewright.functions import ColumnOrName
from casewright.functions.arrays import as_column

# The characters with the Unicode property White_Space.
WHITE_SPACE = "\t\n\v\f\r \x85\xa0" + "".join(
    map(chr, [0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000])
)

# (pattern, replacement) pairs, applied in order: line endings, runs of spaces and tabs, runs of empty lines.
WHITESPACE_RULES = ((r"\r\n?", "\n"), (r"[ \t]{2,}|\t", " "), (r"\n{3,}", "\n\n"))


def matches(text: ColumnOrName, pattern: str) -> Column:
    """Return whether the pattern occurs in the text, using Unicode character classes. Null input returns false."""
    return coalesce(as_column(text).rlike(f"(?U){pattern}"), lit(False))


def extract_or_null(text: ColumnOrName, pattern: str, group: int = 1) -> Column:
    """Extract a group from the first match, using Unicode character classes. Returns null if unmatched or empty."""
    return empty_as_null(regexp_extract(text, f"(?U){pattern}", group))


def trim_whitespace(text: ColumnOrName) -> Column:
    """Remove leading and trailing whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def has_text(text: ColumnOrName) -> Column:
    """Return whether the text is non-blank. The result is never null."""
    return matches(text, r"\S")


def or_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def empty_as_null(text: ColumnOrName) -> Column:
    """Replace an empty string with null."""
    return nullif(text, lit(""))


def trim_to_null(text: ColumnOrName) -> Column:
    """Trim the text, returning null if it is blank."""
    return empty_as_null(trim_whitespace(text))


def label(text: ColumnOrName) -> Column:
    """Trim and lowercase a manually entered label for comparison."""
    return lower(trim_whitespace(text))


def collapse_whitespace(text: ColumnOrName) -> Column:
    """Collapse each run of whitespace, including line breaks, to a single space and trim the result."""
    return trim(regexp_replace(text, r"(?U)\s{2,}|[^\S ]", " "))


def normalise_line_endings(text: ColumnOrName) -> Column:
    """Replace CRLF and CR with LF."""
    return regexp_replace(text, *WHITESPACE_RULES[0])


def normalise_whitespace(text: ColumnOrName) -> Column:
    """Apply ``WHITESPACE_RULES`` and trim the result, preserving line and paragraph breaks."""
    for pattern, replacement in WHITESPACE_RULES:
        text = regexp_replace(text, pattern, replacement)
    return trim_whitespace(text)


def normalise_quotes(text: ColumnOrName) -> Column:
    """Replace curly quotes with their ASCII equivalents."""
    return regexp_replace(regexp_replace(text, "[“”]", '"'), "[‘’]", "'")


def split_lines(text: ColumnOrName, delimiters: str = r"\n") -> Column:
    """Split the text on any character in ``delimiters`` and return the trimmed, non-blank parts."""
    return regexp_extract_all(
        text, lit(rf"(?U)[^\s{delimiters}](?:[^{delimiters}]*[^\s{delimiters}])?"), 0
    )


def filter_non_blank(texts: ColumnOrName) -> Column:
    """Trim each array element and drop the blank ones."""
    return F.filter(
        transform(texts, lambda text: trim_whitespace(text)), lambda text: text != ""
    )


def slugify(text: ColumnOrName) -> Column:
    """Convert the text to runs of lowercase ASCII letters and digits separated by single hyphens."""
    return btrim(regexp_replace(lower(text), "[^a-z0-9]+", "-"), lit("-"))


def lookup_token(text: ColumnOrName) -> Column:
    """Lowercase the text and keep only ASCII letters and digits, so that variants of a citation compare equal."""
    return regexp_replace(lower(text), "[^a-z0-9]+", "")


def terms(text: ColumnOrName) -> Column:
    """Tokenise the text into lowercase runs of letters and digits. Null input returns an empty array."""
    normalised = lower(regexp_replace(or_empty(text), r"[^\p{L}\p{N} ]+", " "))
    return array_remove(split(normalised, " "), "")


def truncate_text(text: ColumnOrName, limit: int) -> Column:
    """Build a one-line preview: collapse whitespace and replace anything past ``limit`` characters with an ellipsis."""
    return regexp_replace(collapse_whitespace(text), rf"(?s)^(.{{{limit}}}).+", "$1...")


def concat_text(*parts: Column | str) -> Column:
    """Concatenate columns and string literals. Returns null if any column is null."""
    return concat(
        *(lit(part) if isinstance(part, str) else part.cast("string") for part in parts)
    )
