"""Tests for resolving, reading and writing tables."""

import json

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, raise_error

from casewright.plans.audit import get_physical_plan
from casewright.sources.file_store import scan_file_store, write_files
from casewright.sources.files import (
    CSV_WRITE_DIALECT,
    format_of,
    load_dataset,
    read_file,
    repartition_large_file,
)
from casewright.sources.layouts import TABLE_SCHEMAS, TableSchema, SourceError
from casewright.sources.reports import RunReport
from casewright.sources.tables import Tables
from casewright.sources.versioned import (
    ConcurrentWriteError,
    KeyedTable,
    VersionedTable,
)
from tests.odd_rows import EDGE_CASE_ROWS
from tests.support import assert_same_rows, read_report_rows, collect_rows

TABLE_SCHEMA = TableSchema(
    "id int, text string, flag boolean, note string", ("id", "text")
)


@pytest.mark.parametrize("name", EDGE_CASE_ROWS)
def test_declared_schemas_match_sample_data(tables, name):
    assert tables.as_found(name).schema == TABLE_SCHEMAS[name].schema


def test_format_is_inferred_from_file_extension():
    actual = list(
        map(format_of, ["a.CSV", "a.tsv.gz", "b/a.Json/", "a.csv.old", "csv"])
    )
    assert actual == ["csv", "tsv", "json"] + ["parquet"] * 2


def test_all_formats_load_the_same_rows(spark, tmp_path):
    text_cases = {
        ' a,"b"\t\\ ': ' a,"b"\t\\ ',
        "x\r\ny\rz\n": "x\ny\nz\n",
        "#𐐨": "#𐐨",
        "": None,
        None: None,
    }
    input_rows = [
        {"ID": i, "Text": text, "flag": i % 2 == 0} for i, text in enumerate(text_cases)
    ]
    df = spark.createDataFrame(input_rows, "ID int, Text string, flag boolean")
    df.write.parquet(str(tmp_path / "d.data"))
    df.write.options(**CSV_WRITE_DIALECT).csv(str(tmp_path / "d.CSV"))
    df.write.options(sep="\t", **CSV_WRITE_DIALECT).csv(str(tmp_path / "d.txt"))
    (tmp_path / "d.json").write_text(json.dumps(input_rows, indent=1))
    expected = [
        {"id": row["ID"], "text": text_cases[row["Text"]], "flag": row["flag"]}
        for row in input_rows
    ]
    for name, file_format in {
        "d.data": None,
        "d.CSV": None,
        "d.txt": "TSV",
        "d.json": None,
    }.items():
        actual = load_dataset(
            spark, str(tmp_path / name), "loaded", TABLE_SCHEMA, file_format
        ).schema.toNullable()
        assert actual == TABLE_SCHEMA.schema
        assert_same_rows(collect_rows(spark.table("loaded")), expected)


def test_json_array_is_not_rescanned_per_integer_or_boolean(spark, tmp_path):
    def get_bytes_read():
        return sum(
            stats.getBytesRead()
            for stats in spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        )

    rows = [
        {"id": i, "text": "t", "flag": i % 2 == 0, "note": None} for i in range(20_000)
    ]
    path = tmp_path / "many.json"
    path.write_text(json.dumps(rows, indent=1))
    bytes_before = get_bytes_read()
    assert collect_rows(load_dataset(spark, str(path), "many", TABLE_SCHEMA)) == rows
    assert get_bytes_read() - bytes_before < 4 * path.stat().st_size


def test_json_array_values_are_read_as_verbatim_strings(spark, tmp_path):
    (tmp_path / "spelled.json").write_text(
        '[\n{"code": 250.10, "huge": 123456789012345678901234, "mixed": true,'
        ' "a.b": {"list": [-1, null], "on": false}},\n{"code": 7, "huge": 1, "mixed": 2}\n]'
    )
    nested = {"list": ["-1", None], "on": "false"}
    assert collect_rows(read_file(spark, str(tmp_path / "spelled.json"))) == [
        {
            "code": "250.10",
            "huge": "123456789012345678901234",
            "mixed": "true",
            "a.b": nested,
        },
        {"code": "7", "huge": "1", "mixed": "2", "a.b": None},
    ]


def test_empty_json_array_loads_as_empty_dataset(spark, tmp_path):
    (tmp_path / "none.json").write_text("[]")
    df = load_dataset(spark, str(tmp_path / "none.json"), "none", TABLE_SCHEMA)
    assert (df.columns, df.count()) == (TABLE_SCHEMA.schema.names, 0)


@pytest.mark.parametrize("row_groups", [1, 1000])
def test_only_files_with_few_row_groups_are_repartitioned(spark, tmp_path, row_groups):
    path = str(tmp_path / "one.parquet")
    pq.write_table(
        pa.table({"id": range(1000), "text": ["x"] * 1000}),
        path,
        row_group_size=1000 // row_groups,
    )
    df = (
        repartition_large_file(read_file(spark, path), path, min_bytes=1)
        .filter("id >= 10")
        .select("id")
    )
    plan = get_physical_plan(df)
    assert df.count() == 990
    assert ("RoundRobinPartitioning" in plan) == (
        spark.sparkContext.defaultParallelism > 2 * row_groups
    )
    assert "GreaterThanOrEqual(id,10)" in plan
    assert "ReadSchema: struct<id:bigint>" in plan


def test_source_error_identifies_missing_inputs_and_columns(spark, tmp_path):
    with pytest.raises(SourceError, match="There is nothing at .*diagnoses.parquet"):
        Tables(spark, str(tmp_path))["diagnoses"]
    with pytest.raises(SourceError, match="no table or view 'absent'"):
        Tables(spark, sources={"diagnoses": "absent"})["diagnoses"]
    spark.range(1).toDF("HADM_ID").createOrReplaceTempView("narrow")
    with pytest.raises(
        SourceError, match="lacks required columns: seq_num, icd_code, icd_version"
    ):
        Tables(spark, sources={"diagnoses": "narrow"})["diagnoses"]


def test_failed_commit_leaves_table_unchanged(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "table"))
    assert table.latest() is None
    table.commit(spark.range(2))
    with pytest.raises(Exception, match="stopped"):
        table.commit(
            spark.range(5),
            extra=spark.range(1).select(raise_error("stopped").cast("int").alias("id")),
        )
    assert table.latest().count() == 2
    table.commit(table.latest().union(spark.range(1)))
    assert list(table.versions()) == [1, 2]
    assert table.latest().count() == 3


def test_commit_from_stale_read_raises_concurrent_write_error(spark, tmp_path):
    slow_writer, fast_writer = (
        Tables(spark, store=str(tmp_path), sources={"numbers": spark.range(1)})
        for _ in range(2)
    )
    # On the first iteration, the table does not exist in the store yet.
    for expected_count in (7, 13):
        stale_df = slow_writer["numbers"]
        fast_writer.stored("numbers").commit(
            fast_writer["numbers"].union(spark.range(2))
        )
        with pytest.raises(ConcurrentWriteError):
            slow_writer.stored("numbers").commit(stale_df.union(spark.range(4)))
        slow_writer.stored("numbers").commit(
            slow_writer["numbers"].union(spark.range(4))
        )
        assert fast_writer["numbers"].count() == expected_count


def test_write_modes_match_spark_and_retain_previous_versions(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "table"))
    for mode, num_rows, expected_count in (
        ("ignore", 1, 1),
        ("ignore", 2, 1),
        ("append", 3, 4),
    ):
        table.save(spark.range(num_rows), mode)
        assert table.latest().count() == expected_count
    for mode, message in (
        ("errorifexists", "exists already"),
        ("replace", "Unknown write mode"),
    ):
        with pytest.raises(ValueError, match=message):
            table.save(spark.range(9), mode)
    table.expose("saved")
    table.save(spark.range(5), "overwrite")
    assert (spark.table("saved").count(), table.latest().count()) == (4, 5)
    table.expose("saved")
    assert spark.table("saved").count() == 5


def test_keyed_table_applies_batches_idempotently_and_compacts(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path / "table"), "id bigint, batch int", ["id"], compact_every=2
    )
    expected = {}
    for batch in range(4):
        table.apply(
            batch,
            spark.range(batch, batch + 3).withColumn("batch", lit(batch)),
            spark.range(batch - 1, batch + 1, 1),
        )
        table.apply(batch, spark.range(9).withColumn("batch", lit(-1)))
        expected.pop(batch - 1, None)
        expected |= dict.fromkeys(range(batch, batch + 3), batch)
        assert dict(table.read().collect()) == expected
    assert not any("v0000000001" in path for path in table.read().inputFiles())


def test_file_store_round_trip_preserves_contents(spark, tmp_path):
    root = tmp_path / "file store"
    contents = {"a/b c/é.json": "𐐨\r\n", "top.txt": "x"}
    files_df = spark.createDataFrame(
        [*contents.items(), ("../outside", "x")], "file_path string, content string"
    )
    assert [
        row.file_path
        for row in write_files(files_df, str(root)).collect()
        if row.write_error
    ] == ["../outside"]
    (root / "binary.pdf").write_bytes(b"\xff\xfe")
    actual = dict(
        scan_file_store(spark, str(root)).select("file_path", "content").collect()
    )
    assert actual == contents | {"binary.pdf": None}


def test_failed_append_leaves_published_version_unchanged(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "table"))
    table.save(spark.range(2), "append")
    published_path = table.latest_folder()
    with pytest.raises(Exception, match="stopped"):
        table.save(
            spark.range(9).selectExpr("if(id = 8, raise_error('stopped'), id) as id"),
            "append",
        )
    table.save(spark.range(3), "append")
    assert (spark.read.parquet(published_path).count(), table.latest().count()) == (
        2,
        5,
    )


def test_json_lines_loads_all_rows_and_reports_type_mismatches(spark, tmp_path, output):
    levels = ["12.0", 7, "twelve", "twelve", "12.5", None]
    rows = [
        {
            "docket_id": "1",
            "input_case_facts_text": "x",
            "ground_truth_offense_level": level,
        }
        for level in levels
    ]
    (tmp_path / "lines.json").write_text("\n".join(map(json.dumps, rows)))
    tables = Tables(spark, sources={"review_dataset": str(tmp_path / "lines.json")})
    assert [
        row.ground_truth_offense_level for row in tables["review_dataset"].collect()
    ] == [12, 7, *[None] * 4]
    summary = RunReport(tables, output, "load").finish()
    assert summary["misfit_values"] == {"review_dataset": 2}
    type_mismatches = read_report_rows(summary, "misfits_review_dataset")
    assert {row["value"]: row["count"] for row in type_mismatches} == {
        "twelve": 2,
        "12.5": 1,
    }
