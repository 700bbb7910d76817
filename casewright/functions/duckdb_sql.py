"""Snippets for the ``sql`` modules, which state queries a second time, in DuckDB's SQL, to check them against."""

SPACE = r"[\s\p{Z}\x0b\x85]"
LF = "chr(10)"


def trim(text: str) -> str:
    """The text without outer Unicode white space."""
    return f"regexp_replace({text}, '^{SPACE}+|{SPACE}+$', '', 'g')"


def filled(text: str) -> str:
    """Whether the text is not blank."""
    return f"coalesce({trim(text)} <> '', false)"


def label(text: str) -> str:
    """The trimmed text in lower case."""
    return f"lower({trim(text)})"


def collapse_whitespace(text: str) -> str:
    """The text on one line."""
    return trim(f"regexp_replace({text}, '{SPACE}+', ' ', 'g')")


def truncate(text: str, limit: int) -> str:
    """The collapsed text, cut and marked if it is longer than the limit."""
    return f"left({collapse_whitespace(text)}, {limit}) || if(length({collapse_whitespace(text)}) > {limit}, '...', '')"


def normalise_code(code: str) -> str:
    """A code in comparable form."""
    return f"regexp_replace(upper({code}), '[^A-Z0-9]', '', 'g')"


def try_parse_json(text: str, kind: str = "OBJECT") -> str:
    """The text as JSON if it is of that kind, else null."""
    return f"if(json_type(try_cast({text} as json)) = '{kind}', try_cast({text} as json), null)"


def members(value: str, path: str) -> str:
    """The members of the list at a path; empty if there is none."""
    return f"coalesce(if(json_type({value}, '{path}') = 'ARRAY', json_extract({value}, '{path}[*]'), null), [])"


def integer_at(value: str, path: str) -> str:
    """The member if it is a JSON integer."""
    return f"if(json_type({value}, '{path}') in ('BIGINT', 'UBIGINT'), try_cast({value} ->> '{path}' as int), null)"


def lenient_integer_at(value: str, path: str) -> str:
    """The member if it is a JSON integer or a string of digits."""
    return f"coalesce({integer_at(value, path)}, try_cast(regexp_extract({value} ->> '{path}', '^[0-9]+$') as int))"
