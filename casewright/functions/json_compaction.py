"""Remove empty values from JSON objects.

JSON can be nested to any depth, which neither Spark expressions nor a recursive parser can handle. The text is
therefore parsed token by token in Python, using an explicit stack of open containers.
"""

import json
import re
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from casewright.functions.text import WHITE_SPACE

_SPACE = r"[ \t\r\n]*+"
_STRING = r'"(?:[^"\\]++|\\.)*+"'
_OTHER_SCALAR = (
    r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?|true|false|null"
)
# Matches a closing bracket, or the start of a member: optional comma, optional key, then a scalar or opening bracket.
_TOKEN_PATTERN = re.compile(
    rf"{_SPACE}(?:([\]}}])|(,?){_SPACE}(?:({_STRING}){_SPACE}:{_SPACE})?({_STRING}|{_OTHER_SCALAR}|[\[{{])){_SPACE}"
)
_CLOSING_BRACKETS = {"[": "]", "{": "}"}


@dataclass
class _Container:
    """An open JSON array or object, with its start index in the output buffer."""

    closer: str | None
    start: int
    has_members: bool = False


def _compact(text: str) -> dict[str, Any]:
    """Return the compacted JSON object and its counts. Raise ``ValueError`` if the text is not a JSON object."""
    output = []
    stack = [_Container(None, -1)]
    position = 0
    stats = {"values_before": 0, "values_after": 0, "text_chars": 0}
    while position == 0 or len(stack) > 1:
        match = _TOKEN_PATTERN.match(text, position)
        container = stack[-1]
        if not match:
            raise ValueError("malformed JSON")
        (closer, comma, key, value), position = match.groups(), match.end()
        has_output = len(output) > container.start + 1
        if closer and closer == stack.pop().closer:
            output[-1:] = [output[-1], closer] if has_output else []
            continue
        if (
            closer
            or bool(comma) != container.has_members
            or bool(key) != (container.closer == "}")
        ):
            raise ValueError("malformed JSON")
        container.has_members = True
        prefix = "," * has_output + (
            f"{json.dumps(json.loads(key), ensure_ascii=False)}:" if key else ""
        )
        if value in _CLOSING_BRACKETS:
            stack.append(_Container(_CLOSING_BRACKETS[value], len(output)))
            output.append(prefix + value)
        elif scalar := _compact_scalar(value, stats):
            output.append(prefix + scalar)
    if position < len(text) or closer != "}":
        raise ValueError("no JSON object")
    # A lone surrogate is valid in JSON but not in UTF-8, so it stays escaped.
    return {
        "compact_json": "".join(output).encode(errors="backslashreplace") or None,
        **stats,
    }


def _compact_scalar(token: str, stats: dict[str, int]) -> str | None:
    """Return the scalar as compact JSON, or None if it is null or blank. Updates ``stats`` in place."""
    if token.startswith('"'):
        content = json.loads(token).strip(WHITE_SPACE)
        stats["text_chars"] += len(content)
        token = json.dumps(content or None, ensure_ascii=False)
    stats["values_before"] += 1
    stats["values_after"] += token != "null"
    return None if token == "null" else token


def compacted(json_text: Column) -> Column:
    """Remove nulls, blank strings and empty containers from a JSON object, and count its values before and after.

    Returns null if the text is not a JSON object.
    """
    result_type = StructType.fromDDL(
        "compact_json string, values_before int, values_after int, text_chars bigint"
    )
    arrow_type = to_arrow_type(result_type)

    def compact_or_null(text: str | None) -> dict[str, Any] | None:
        try:
            return _compact(text or "")
        except ValueError:
            return None

    def compact_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [compact_or_null(text) for text in texts.to_pylist()], arrow_type
        )

    return arrow_udf(compact_batch, result_type)(json_text)
