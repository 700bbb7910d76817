"""Edge-case tests for column functions."""

import csv
import io
import json
import random

from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, lower, struct, to_json
from casewright.functions.arrays import distinct_by
from casewright.functions.chunks import chunk_id, split_into_chunks
from casewright.functions.delimited import parse_delimited_records
from casewright.functions.json_compaction import compacted
from casewright.functions.json_values import (
    parse_json_object,
    text_at,
    lenient_integer_at,
    set_json_fields,
)
from casewright.functions.markup import entities_decoded
from casewright.functions.text import (
    WHITE_SPACE,
    has_text,
    concat_text,
    truncate_text,
    split_lines,
    normalise_whitespace,
    trim_whitespace,
)
from tests.brute_force.basics import lines_of, collapse_blank_lines
from tests.brute_force.manuals import build_chunk, split_text


def evaluated(spark, column_fn, values, value_type="string"):
    df = spark.createDataFrame(
        list(enumerate(values)), f"number int, value {value_type}"
    )
    return (
        df.select("number", column_fn(col("value")))
        .toArrow()
        .sort_by("number")
        .column(1)
        .to_pylist()
    )


def generate_random_texts(fragments, count=300, longest=40):
    """Generate reproducible random strings by concatenating the given fragments."""
    rng = random.Random(7)
    return [
        "".join(rng.choices(fragments, k=rng.randrange(longest))) for _ in range(count)
    ]


def test_whitespace_handling_matches_python(spark):
    texts = generate_random_texts(
        [*WHITE_SPACE, "\r\n", "\n\n", "  ", "a", "é", "𐐨", "word"], longest=12
    )
    actual = evaluated(
        spark,
        lambda text: struct(
            trim_whitespace(text),
            has_text(text),
            normalise_whitespace(text),
            split_lines(text),
        ),
        texts,
    )
    assert [list(row.values()) for row in actual] == [
        [t.strip(), bool(t.strip()), collapse_blank_lines(t), lines_of(t)]
        for t in texts
    ]


def test_truncate_text_counts_code_points(spark):
    actual = evaluated(
        spark, lambda text: truncate_text(text, 3), ["𐐨𐐨𐐨", " 𐐨\n\n𐐨𐐨", "", None]
    )
    assert actual == ["𐐨𐐨𐐨", "𐐨 𐐨...", "", None]


def test_split_into_chunks_matches_sequential_reference(spark):
    texts = generate_random_texts(["a", "bcd", "efghijk", " ", "\n", "\n\n", "\n\n"])
    assert evaluated(spark, lambda text: split_into_chunks(text, 20), texts) == [
        split_text(text, 20) for text in texts
    ]


def test_distinct_by_keeps_first_occurrence_and_preserves_order(spark):
    large_array = [str(number) for number in range(50_000)]
    arrays = [["b", "A", "B", None, "a", None], [], None, large_array * 2]
    actual = evaluated(
        spark, lambda values: distinct_by(values, lower), arrays, "array<string>"
    )
    assert actual == [["b", "A", None], [], None, large_array]


def test_chunk_ids_are_bounded_sanitised_and_deterministic(spark):
    keys = ["a|b", "--é𐐨|x--", "x" * 186 + "|||" + "y" * 50]
    assert evaluated(spark, chunk_id, keys) == [
        build_chunk(key, "")["chunk_id"] for key in keys
    ]


def test_parse_json_object_accepts_only_single_valid_object(spark):
    valid = ["{}", ' {"a": [1]}\n', '{"a": 1, "a": 2}']
    invalid = [
        None,
        "",
        "[]",
        '{"a": 1} x',
        '{"a": 1}}',
        '{"a": 1},{"b": 2}',
        '{"a": 1}]',
        '{"a": NaN}',
        "{'a': 1}",
        '{"a": 1,}',
    ]
    actual = evaluated(
        spark, lambda text: to_json(parse_json_object(text)), valid + invalid
    )
    assert actual == ["{}", '{"a":[1]}', '{"a":2}'] + [None] * len(invalid)


def test_lenient_integer_at_accepts_only_integers_and_digit_strings(spark):
    values = [7, -7, "07", " 7", "+7", 7.0, True, None, [7], 2**31]
    actual = evaluated(
        spark,
        lambda text: lenient_integer_at(parse_json_object(text), "$.n"),
        [json.dumps({"n": n}) for n in values],
    )
    assert actual == [7, -7, 7] + [None] * 7


def test_set_json_fields_preserves_other_fields(spark):
    (updated_json,) = evaluated(
        spark,
        lambda text: set_json_fields(parse_json_object(text), a=lit(2)),
        ['{"a": 1, "b": [null], "c": null}'],
    )
    assert json.loads(updated_json) == {"a": 2, "b": [None], "c": None}


def test_entities_are_decoded_once(spark):
    rows = [["&amp;lt; &sect;&#x10428;&apos;", None, ""], [], None]
    assert evaluated(spark, entities_decoded, rows, "array<string>") == [
        ["&lt; §𐐨'", None, ""],
        [],
        None,
    ]


def test_delimited_text_round_trips(spark):
    fields = iter(
        generate_random_texts(
            ["a", " ", ",", "\t", '"', "\n", "\r\n", "\\"], count=900, longest=5
        )
    )
    files = [[[next(fields) for _ in range(3)] for _ in range(3)] for _ in range(100)]
    files.append([['"' * 50_000, "x" * 200_000, ""]])
    for delimiter in ",\t":
        buffers = [io.StringIO() for _ in files]
        for buffer, records in zip(buffers, files):
            csv.writer(buffer, delimiter=delimiter).writerows(records)
        actual = evaluated(
            spark,
            lambda text: parse_delimited_records(text, delimiter),
            [buffer.getvalue() for buffer in buffers],
        )
        assert actual == [
            [[field or None for field in record] for record in records]
            for records in files
        ]


def test_parses_json_exceeding_default_parser_limits(spark):
    value_exprs = [
        "concat('\"', repeat('x', 21000000), '\"')",
        "repeat('[', 1100) || repeat(']', 1100)",
    ]
    lengths = (
        length(
            text_at(parse_json_object(concat_text('{"a":', F.expr(expr), "}")), "$.a")
        )
        for expr in value_exprs
    )
    assert spark.range(1).select(*lengths).first() == (21_000_000, 2200)


def test_json_compaction_handles_deep_nesting_and_rejects_invalid_objects(spark):
    def build_nested_json(depth, inner):
        return '{"a":' + "[" * depth + inner + "]" * depth + "}"

    cases = {
        build_nested_json(depth, '{}, " x ", [""], 0'): build_nested_json(
            depth, '"x",0'
        )
        for depth in (1, 995, 1100, 50_000)
    }
    cases |= {
        build_nested_json(1100, "null"): None,
        ' { "a" : [] , "b" : false } ': '{"b":false}',
    }
    malformed = [
        None,
        "",
        "[1]",
        "1",
        "{",
        "{}}",
        '{"a":1,}',
        '{"a":[1}',
        '{"a":1 "b":2}',
        '{"a":01}',
        '{"a":"\\x"}',
    ]
    results = evaluated(spark, compacted, [*cases, *malformed])
    assert [result["compact_json"] for result in results[: len(cases)]] == list(
        cases.values()
    )
    assert results[len(cases) :] == [None] * len(malformed)
