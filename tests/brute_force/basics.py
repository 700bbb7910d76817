"""Text and JSON helpers shared by the brute-force reference implementations."""

import json
import re
from collections import defaultdict
from datetime import UTC, datetime


def collapse_blank_lines(text):
    text = re.sub("[ \t]+", " ", "\n".join(re.split("\r\n|\r|\n", text)))
    return re.sub("\n\n+", "\n\n", text).strip()


def lines_of(text):
    return [line.strip() for line in text.split("\n") if line.strip()]


def slugify(text):
    return "-".join(re.findall("[a-z0-9]+", text.lower()))


def token(text):
    return "".join(re.findall("[a-z0-9]", (text or "").lower()))


def reduced(code):
    return "".join(re.findall("[A-Z0-9]", (code or "").upper()))


def strip(text):
    return (text or "").strip()


def try_parse_json(text, expected_type=dict):
    try:
        value = json.loads(text or "", parse_constant=int)
    except ValueError:
        return None
    return value if isinstance(value, expected_type) else None


def parse_timestamp(text):
    try:
        timestamp = datetime.fromisoformat(text or "")
    except ValueError:
        return None
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def group_rows_by(rows, *key_cols):
    groups = defaultdict(list)
    for row in rows:
        groups[
            (
                row[key_cols[0]]
                if len(key_cols) == 1
                else tuple(row[col] for col in key_cols)
            )
        ].append(row)
    return groups


def first(rows):
    return next(iter(rows), None)


def add_edition_positions(edition, rows):
    return [
        {"edition": edition, "position": position, **row}
        for position, row in enumerate(rows, 1)
    ]


def get_file_contents(tables):
    return {row["file_path"]: row["content"] for row in tables["source_files"]}


def get_distinct_calls(tables, *tools):
    return list(
        {
            row["call_id"]: row
            for row in tables["service_calls"]
            if row["tool"] in tools
        }.values()
    )
