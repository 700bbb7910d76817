"""Tests for the ingestion, parsing, export and indexing jobs, covering their outputs and resume behaviour."""

import csv
import gzip
import inspect
import json
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest

from casewright.cli import build_parser, jobs, main, queries
from casewright.clinical import sql as clinical_sql
from casewright.clinical.extracts import EXTRACTS, profile_columns
from casewright.clinical.jobs import build_cohort, choose_cases, ingest_extracts
from casewright.dockets.jobs import (
    bundle_dockets,
    export_filings,
    export_scans,
    list_documents,
    recognise_scans,
    scan_files,
)
from casewright.lookups.jobs import answer_lookups
from casewright.manuals.jobs import build_catalogues
from casewright.search.jobs import (
    answer_searches,
    build_index,
    reembed_chunks,
    search_index,
)
from casewright.sources.layouts import TABLE_SCHEMAS, SourceError
from casewright.sources.tables import Tables
from tests.brute_force import manuals
from tests.odd_rows import EDITION, EDGE_CASE_ROWS, make_file_rows
from tests.support import (
    assert_same_rows,
    read_report_rows,
    collect_rows,
    create_table_df,
)


def test_ingest_extracts_preserves_valid_records_and_quarantines_bad_records(
    spark, tmp_path, output
):
    tables = Tables(spark, store=str(tmp_path / "store"))
    with pytest.raises(SourceError, match="patients.csv.gz.*discharge_notes.csv.gz"):
        ingest_extracts(tables, output, extracts=str(tmp_path))
    for name in EXTRACTS:
        with gzip.open(tmp_path / f"{name}.csv.gz", "wt", newline="") as file:
            writer = csv.DictWriter(
                file,
                ["remark", *reversed(TABLE_SCHEMAS[name].schema.names)],
                lineterminator="\n",
            )
            writer.writeheader()
            writer.writerows([*EDGE_CASE_ROWS[name], {"subject_id": "no number"}])
    summary = ingest_extracts(tables, output, extracts=str(tmp_path))
    assert summary["rejected_records"] == dict.fromkeys(EXTRACTS, 1)
    assert (
        "no number" in read_report_rows(summary, "rejected_patients")[0]["bad_record"]
    )
    assert_same_rows(collect_rows(tables["diagnoses"]), EDGE_CASE_ROWS["diagnoses"])
    texts = [
        (note["text"] or "").replace("\r\n", "\n").replace("\r", "\n")
        for note in EDGE_CASE_ROWS["discharge_notes"]
    ]
    assert_same_rows(
        collect_rows(tables["discharge_notes"].select("text")),
        [{"text": text or None} for text in texts],
    )
    profile = (
        profile_columns({"notes": tables["discharge_notes"]})
        .filter("column_name = 'text'")
        .first()
    )
    assert profile[2:] == (6, 2, 4, sum(map(len, texts)))
    (tmp_path / "other.csv").write_text("subject_id,gender\n1,F\n")
    tables.sources["patients"] = str(tmp_path / "other.csv")
    with pytest.raises(
        SourceError, match="lacks required columns: anchor_year, anchor_year_group"
    ):
        ingest_extracts(tables, output, extracts=str(tmp_path))


def test_build_cohort_respects_write_mode_and_dry_run(tables, output, sql):
    change_logs = make_file_rows(
        {
            f"manuals/quiet/{year}/addenda.txt": "No changes."
            for year in (2018, 2019, 2020)
        }
    )
    tables.sources["source_files"] = tables["source_files"].union(
        create_table_df(tables.spark, "source_files", change_logs)
    )
    summary = build_cohort(tables, output, dry_run=True)
    assert [path.name for path in Path(output).rglob("[!.]*.*")] == ["summary.json"]
    assert "coding_cases" not in tables
    assert json.loads(Path(summary["report"], "summary.json").read_text()) == summary
    assert [summary["counts"]] == sql(clinical_sql.COHORT_FUNNEL).to_pylist()
    assert "2017-2019" in summary["rule"]
    invalid_lines = read_report_rows(
        build_cohort(tables, output), "faulty_change_lines"
    )
    assert {row["fault"] for row in invalid_lines} == {
        "no_code",
        "mismatch",
        "unclosed",
    }
    with pytest.raises(ValueError, match="exists already"):
        build_cohort(tables, output)
    append_summary = build_cohort(tables, output, mode="append")
    assert (
        tables.spark.read.parquet(append_summary["dataset"]).count()
        == 2 * summary["counts"]["final_rows"]
    )


def test_saved_sample_can_be_used_as_cohort_source(spark, output):
    case = {
        "subject_id": 1,
        "note_id": "n",
        "input_text": "text",
        "output_icd_codes": ["a0.1", None],
    }
    cohort_df = create_table_df(
        spark, "coding_cases", [case | {"hadm_id": hadm_id} for hadm_id in range(9)]
    )
    sampled = choose_cases(
        Tables(spark, sources={"coding_cases": cohort_df}),
        output,
        sample=3,
        key_order=True,
    )
    selected = choose_cases(
        Tables(spark, sources={"coding_cases": sampled["dataset"]}),
        output,
        cases=["2:1:n"],
    )
    assert sampled["cases"] == 3
    assert read_report_rows(selected, "cases.parquet") == [
        case | {"hadm_id": 2, "output_icd_codes": ["A01"]}
    ]


def test_lookups_are_answered_from_stored_catalogues(odd_tables, output):
    summary = build_catalogues(odd_tables, output)
    assert_same_rows(
        read_report_rows(summary, "faults"),
        manuals.manual_source_faults(EDGE_CASE_ROWS),
    )
    requests = [
        ("list_statute_chapters", None),
        ("list_contents", None),
        ("list_contents", " ussg-chapter|2019|chapter-iv"),
        ("list_contents", "x"),
    ]
    calls = [
        {"call_id": n, "tool": tool, "argument": argument, "edition": EDITION}
        for n, (tool, argument) in enumerate(requests)
    ]
    spark = odd_tables.spark
    odd_tables.sources = {
        "service_calls": create_table_df(spark, "service_calls", calls),
        "source_files": create_table_df(spark, "source_files", []),
    }
    summary = answer_lookups(
        odd_tables, output, tools=["list_statute_chapters", "list_contents"]
    )
    chapters = [
        row | {"call_id": 0, "hit": row["position"]}
        for row in manuals.statute_chapters(EDGE_CASE_ROWS)
    ]
    assert_same_rows(read_report_rows(summary, "list_statute_chapters"), chapters)
    contents = sorted(
        (row["call_id"], row["hit"], row["heading"], row["entry_id"])
        for row in read_report_rows(summary, "list_contents")
    )
    actual = [row[2] for row in contents if row[0] == 1]
    assert actual == [
        entry["heading"] for entry in manuals.sentencing_toc(EDGE_CASE_ROWS)
    ]
    assert contents[2][3] == "ussg-subheading|2019|2a1"
    chapter_rows = [
        row
        for row in read_report_rows(summary, "list_contents")
        if row["kind"] == "chapter"
    ]
    child_counts = {
        row["heading"]: (row["part_count"], row["subheading_count"])
        for row in chapter_rows
    }
    assert child_counts == {"Chapter two": (1, 2), "CHAPTER IV": (1, 1)}
    assert [row[2] for row in contents if row[0] > 1] == [
        "CHAPTER IV",
        "PART B-Other",
        "2. No prefix",
        None,
    ]


def test_export_filings_skips_existing_files_and_continues_on_failure(
    odd_tables, output, tmp_path
):
    target = tmp_path / "exports"
    (target / "cases/text/77/empty.docintel.json/in the way").mkdir(parents=True)
    first_run = export_filings(odd_tables, output, target=str(target))
    assert (
        first_run["exported"],
        first_run["skipped_existing"],
        first_run["failed"],
    ) == (1, 1, 4)
    actual = {
        row["error_type"] for row in read_report_rows(first_run, "manifest.jsonl")
    }
    assert actual == {None, "bad_docket", "unreadable", "unwritable"}
    assert (
        odd_tables.spark.read.csv(
            f"{first_run['report']}/manifest.csv", header=True
        ).count()
        == 6
    )
    export_path = target / "cases/text/77/new.docintel.json"
    export = json.loads(export_path.read_text())
    assert (export["docket_id"], export["source_file_name"], export["full_text"]) == (
        "77",
        "new.pdf",
        "a\n𐐨 b",
    )
    assert export["pages"] == [
        {"page_number": n, "text": text} for n, text in enumerate(["a", "", "𐐨 b"], 1)
    ]
    export_path.write_text("edited")
    assert export_filings(odd_tables, output, target=str(target))["exported"] == 0
    assert export_path.read_text() == "edited"

    def recogniser(files):
        return [[file["file_path"]] for file in files]

    overwrite_run = export_filings(
        odd_tables,
        output,
        target=str(target),
        dockets=["77"],
        limit=1,
        overwrite=True,
        recogniser=recogniser,
    )
    actual = [
        (row["source_pdf_path"], row["status"])
        for row in read_report_rows(overwrite_run, "manifest.jsonl")
    ]
    assert actual == [("cases/pdf/77/b.pdf", "exported")]
    assert scan_files(odd_tables, output, root=str(target))["files"] == 2


def test_docket_jobs_report_excluded_files(odd_tables, output):
    listing = list_documents(odd_tables, output, dockets=["77", "80"], limit=2)
    assert sorted(
        row["document_id"] for row in read_report_rows(listing, "documents")
    ) == ["a", "b"]
    assert read_report_rows(listing, "stray_exports") == [
        {"file_path": "cases/text/7x/a.docintel.json"}
    ]
    bundles = bundle_dockets(odd_tables, output, max_documents=1, max_document_chars=2)
    assert sorted(
        row["case_summary"][-3:] for row in read_report_rows(bundles, "bundles")
    ) == ["\nsh", "\nxx"]
    assert sorted(
        row["docket_id"] for row in read_report_rows(bundles, "unreadable_exports")
    ) == ["78", "80"]
    assert len(read_report_rows(recognise_scans(odd_tables, output), "failed")) == 2


def test_build_index_upserts_idempotently_and_reports_failures(odd_tables, output):
    def embedder(texts):
        return [
            [float("nan")] * 2 if "unlisted" in text else [len(text), 1]
            for text in texts
        ]

    options = {
        "domain": "legal",
        "skip_sources": ["ussg"],
        "embedder": embedder,
        "dimensions": 2,
    }
    chunks = manuals.statute_chunks(EDGE_CASE_ROWS)
    summary = build_index(odd_tables, output, **options)
    assert [summary[name] for name in ("inserted", "updated", "kept", "failed")] == [
        len(chunks) - 1,
        0,
        8,
        1,
    ]
    assert read_report_rows(summary, "failed")[0]["chunk_id"] == chunks[-1]["chunk_id"]
    actual = {row["estimated_tokens"] for row in summary["chunks"]}
    assert actual == {sum(chunk["estimated_tokens"] for chunk in chunks)}
    first_run_df = odd_tables["search_chunks"]
    assert build_index(odd_tables, output, **options)["updated"] == len(chunks) - 1
    assert_same_rows(
        collect_rows(odd_tables["search_chunks"]), collect_rows(first_run_df)
    )
    build_index(odd_tables, output, **options, recreate=True, limit=2)
    build_index(odd_tables, output, **options, dry_run=True)
    assert dict(
        odd_tables["search_chunks"].groupBy("index_name").count().collect()
    ) == {"legal": 2, "odd": 8}
    with pytest.raises(SourceError, match="no chunks"):
        build_index(odd_tables, output, **options, years=[1999])


def test_reembedded_index_is_searchable(odd_tables, output):
    assert reembed_chunks(odd_tables, output)["chunks"] == 8
    assert odd_tables["search_chunks"].filter("size(content_vector) = 32").count() == 8
    summary = answer_searches(odd_tables, output)
    assert sorted(
        row["fault"] for row in read_report_rows(summary, "invalid_calls")
    ) == ["blank_query", "unknown_source_type"]
    assert (
        sum(row["hit_count"] for row in read_report_rows(summary, "contexts"))
        == summary["hits"]
        > 0
    )


def test_search_index_supports_ad_hoc_text_queries(spark, output):
    texts = [
        ("bank robbery", 2019),
        ("bank robbery", 2020),
        ("bank fraud", 2019),
        ("arson", 2019),
    ]
    base_chunk = {"index_name": "small", "source_type": "ussg", "source_path": "p"}
    chunks = [
        base_chunk | {"chunk_id": f"{text} {year}", "text": text, "source_year": year}
        for text, year in texts
    ]
    tables = Tables(
        spark,
        sources={"search_chunks": create_table_df(spark, "search_chunks", chunks)},
    )
    result, blank_result = search_index(
        tables, output, queries=["Bank robbery", " "], k=2, year=2019
    )["results"]
    assert [hit["chunk_id"] for hit in result["hits"]] == [
        "bank robbery 2019",
        "bank fraud 2019",
    ]
    assert blank_result["hits"] == []


def test_jobs_share_leading_parameters_and_readme_lists_all_jobs_and_queries():
    assert {
        tuple(inspect.signature(job).parameters)[:2] for job in jobs().values()
    } == {("tables", "output")}
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [name for name in [*jobs(), *queries()] if f"`{name}" not in readme] == []


def test_cli_parses_options_by_type():
    command = "sweep-prompts --output o --source a=b --source c=d --variants x=1=2 y= --finalists 3 --browse"
    options = vars(build_parser().parse_args(command.split()))
    assert options["source"] == {"a": "b", "c": "d"}
    assert (options["variants"], options["finalists"], options["browse"]) == (
        {"x": "1=2", "y": ""},
        3,
        True,
    )
    assert "seed" not in options


def test_cli_runs_jobs_and_reports_errors(spark, data_dir, output, capsys):
    common_args = ["--tables", data_dir, "--output", output]
    assert (
        main(
            [
                "run-query",
                "--name",
                "manual_editions",
                "--file-format",
                "json",
                *common_args,
            ]
        )
        == 0
    )
    assert EDITION in [
        row["edition"]
        for row in read_report_rows(
            json.loads(capsys.readouterr().out), "manual_editions"
        )
    ]
    plugin_args = [
        "--recogniser",
        "casewright.dockets.recognition:text_layer_recogniser",
    ]
    assert main(["recognise-scans", *plugin_args, *common_args]) == 2
    assert "needs a store folder" in capsys.readouterr().err
    assert (
        main(
            [
                "list-documents",
                "--dockets",
                "1",
                "2",
                "--source",
                f"source_files={output}/none.csv",
                *common_args,
            ]
        )
        == 2
    )
    assert "There is nothing at" in capsys.readouterr().err


def test_build_cohort_error_lists_years_with_missing_change_logs(tables, output):
    tables.sources["source_files"] = tables["source_files"].filter(
        "not file_path rlike '/20(18|20)/addenda'"
    )
    with pytest.raises(SourceError, match="no change log for 2018, 2020"):
        build_cohort(tables, output, dry_run=True)


def test_exports_pass_binary_scans_to_recogniser_and_record_errors_in_manifest(
    spark, tmp_path, output
):
    # Synthetic binary payloads that do not represent text in any encoding.
    scans = {
        "1/good.pdf": b"%PDF\xff\x00",
        "1/deep/bad.pdf": b"\xfe",
        "2/fine.pdf": b"%PDF\x80",
        "x/y.pdf": b"%PDF",
    }
    for name, data in scans.items():
        (tmp_path / "cases/pdf" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "cases/pdf" / name).write_bytes(data)

    def recogniser(files):
        contents = [
            file["content"] or Path(file["uri"].removeprefix("file:")).read_bytes()
            for file in files
        ]
        if not all(content.startswith(b"%PDF") for content in contents):
            raise OSError("not a PDF: bad header")
        return [[content.hex()] for content in contents]

    tables = Tables(spark, store=str(tmp_path / "store"))
    options = {"recogniser": recogniser}
    scan_files(tables, output, root=str(tmp_path))
    filings_summary = export_filings(
        tables, output, target=str(tmp_path / "listed"), **options
    )
    scans_summary = export_scans(
        tables,
        output,
        scans=str(tmp_path / "cases/pdf"),
        target=str(tmp_path / "direct"),
        files_per_step=2,
        **options,
    )
    for summary in (filings_summary, scans_summary):
        errors = {
            row["source_pdf_path"]: row["error_message"]
            for row in read_report_rows(summary, "manifest.jsonl")
        }
        assert errors["cases/pdf/1/deep/bad.pdf"].endswith("not a PDF: bad header")
        assert (summary["exported"], summary["failed"]) == (2, 2)
        export = json.loads(
            Path(summary["target"], "cases/text/1/good.docintel.json").read_text()
        )
        assert export["full_text"] == scans["1/good.pdf"].hex()
    steps = [
        json.loads(path.read_text())
        for path in sorted(Path(scans_summary["report"]).glob("progress/*.json"))
    ]
    assert [step["exported"] + step["failed"] for step in steps] == [2, 4]
    assert steps[0]["files_per_minute"] > 0 == steps[1]["remaining_seconds"]


def test_bundle_includes_documents_of_any_length_and_guideline_year(spark, output):
    sizes = {"long": 21_000_000, "short": 5}
    exports = {
        f"cases/text/1/{name}.docintel.json": json.dumps(
            {"full_text": "x" * sizes[name]}
        )
        for name in sizes
    }
    tables = Tables(
        spark,
        sources={
            "source_files": create_table_df(
                spark, "source_files", make_file_rows(exports)
            )
        },
    )
    summary = bundle_dockets(tables, output, guideline_year=2024)
    documents = {
        row["position"]: (row["document_id"], row["text_chars"])
        for row in read_report_rows(summary, "documents")
    }
    assert documents == dict(enumerate(sizes.items(), 1))
    assert [
        (row["document_count"], row["guideline_year"])
        for row in read_report_rows(summary, "bundles")
    ] == [(2, 2024)]


def test_search_without_index_name_includes_smallest_index(spark, output):
    base_chunk = {"source_type": "ussg", "source_path": "p"}
    chunks = [
        base_chunk | {"chunk_id": str(n), "index_name": "large", "text": "hay"}
        for n in range(9)
    ]
    chunks.append(
        base_chunk | {"chunk_id": "planted", "index_name": "tiny", "text": "needle"}
    )
    tables = Tables(
        spark,
        sources={"search_chunks": create_table_df(spark, "search_chunks", chunks)},
    )
    assert (
        search_index(tables, output, queries=["needle"], k=1)["results"][0]["hits"][0][
            "chunk_id"
        ]
        == "planted"
    )
