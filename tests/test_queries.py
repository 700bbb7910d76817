"""Check each query against reference SQL, a brute-force implementation or invariants, on sample and edge-case rows."""

import math
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta

import pytest

from casewright.cli import queries
from casewright.dockets import sql as dockets_sql
from casewright.evaluation import sql as evaluation_sql
from casewright.manuals import sql as manuals_sql
from casewright.plans.audit import scale_hazards
from casewright.review import sql as review_sql
from casewright.search import sql as search_sql
from casewright.streaming import sql as streaming_sql
from casewright.traces import sql as traces_sql
from tests.brute_force import lookups, manuals, review, search, texts
from tests.brute_force.basics import (
    get_distinct_calls,
    get_file_contents,
    parse_timestamp,
    lines_of,
    reduced,
    strip,
)
from tests.odd_rows import START
from tests.support import assert_same_rows

QUERIES = queries()

REFERENCE_SQL = {
    "manual_editions": manuals_sql.MANUAL_EDITIONS,
    "docket_file_listing": dockets_sql.DOCKET_FILE_LISTING,
    "docket_text_export": dockets_sql.EXPORT_MANIFEST,
    "balanced_chunk_selection": search_sql.BALANCED_SELECTION,
    "index_chunk_stats": search_sql.CHUNK_STATS,
    "approved_release_build": review_sql.APPROVED_RELEASE,
    "approved_release_audit": review_sql.RELEASE_AUDIT,
    "review_decisions_sync": review_sql.SYNCED_DECISIONS,
    "review_queue": review_sql.REVIEW_QUEUE,
    "sentencing_case_selection": evaluation_sql.SENTENCING_CASES,
    "case_source_acceptance": evaluation_sql.CASE_SOURCE,
    "case_year_resolution": evaluation_sql.RESOLVED_YEARS,
    "review_eval_cases": evaluation_sql.REVIEW_CASES,
    "sentencing_evaluation": evaluation_sql.RETRIEVAL_LEVEL_SCORES,
    "review_dataset_evaluation": evaluation_sql.TOOL_LEVEL_SCORES,
    "sentencing_evaluation_summary": evaluation_sql.SENTENCING_RUN_SUMMARIES,
    "baseline_results_table": evaluation_sql.BASELINE_RESULTS,
    "reply_parsing": traces_sql.PARSED_REPLIES,
    "trace_summary": traces_sql.TRACE_SUMMARIES,
    "trace_assessments": traces_sql.TRACE_ASSESSMENTS,
    "agent_messages": traces_sql.AGENT_MESSAGES,
    "retry_rounds": traces_sql.RETRY_OUTCOMES,
    "run_progress": traces_sql.RUN_PROGRESS,
    "stream_docket_ingest": streaming_sql.INGESTED_DOCUMENTS,
    "stream_artifact_upsert": streaming_sql.LIVE_ARTIFACTS,
    "stream_run_throughput": streaming_sql.RUN_THROUGHPUT,
    "stream_reviewer_sessions": streaming_sql.REVIEWER_SESSIONS,
    "stream_live_scores": streaming_sql.LIVE_SCORES,
}
# Maps each listing query to (tool name in the call log, brute-force catalogue function, columns to compare).
LISTINGS = {
    "statute_chapter_browse": (
        "list_statute_chapters",
        manuals.statute_chapters,
        ["chapter_id", "part_heading", "section_count"],
    ),
    "sentencing_contents_browse": (
        "list_sentencing_contents",
        manuals.sentencing_toc,
        ["kind", "heading", "chapter_title"],
    ),
}
BRUTE_FORCE = {
    name: getattr(module, name)
    for module in (manuals, lookups, review, search, texts)
    for name in QUERIES
    if hasattr(module, name)
}


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Yield result futures for the selected tests' queries, run concurrently because small plans leave cores idle."""

    def run_query(name):
        df = QUERIES[name](spark, data_dir)
        assert scale_hazards(df) == []
        return df.toArrow()

    query_names = [
        item.callspec.params["query"]
        for item in request.session.items
        if item.module is request.module and hasattr(item, "callspec")
    ]
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_query, name) for name in dict.fromkeys(query_names)}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def rows(results, query):
    return results[query].result().to_pylist()


def parametrize_queries(*names):
    return pytest.mark.parametrize("query", names)


@parametrize_queries(*REFERENCE_SQL)
def test_matches_reference_sql(query, rows, sql):
    expected = sql(REFERENCE_SQL[query])
    assert list(rows[0]) == expected.column_names
    assert_same_rows(rows, expected.to_pylist())


@parametrize_queries(*BRUTE_FORCE)
def test_matches_brute_force_reference(query, rows, data):
    assert_same_rows(
        rows,
        BRUTE_FORCE[query](data),
        [name for name in rows[0] if name != "content_vector"],
    )


@parametrize_queries(*LISTINGS)
def test_listing_returns_full_catalogue_for_requested_edition(query, rows, data):
    tool, build_catalogue, columns = LISTINGS[query]
    calls = {"service_calls": data["browse_calls"]}
    expected = lookups.listed(
        calls, tool, build_catalogue(data), lambda call, entries: entries
    )
    assert_same_rows(rows, expected, ["call_id", "hit", *columns])


@parametrize_queries("review_claim_assignment")
def test_claims_are_exclusive_and_assigned_in_request_order(rows, data, sql):
    claimed, available = {}, set()
    for item in sql(review_sql.REVIEW_QUEUE).to_pylist():
        claimed_at = parse_timestamp(item["claimed_at_utc"])
        if (
            item["claim_status"] == "claimed"
            and item["reviewer_name"]
            and claimed_at
            and START - claimed_at <= timedelta(minutes=45)
        ):
            claimed.setdefault(item["claim_token"], set()).add(item["docket_id"])
        elif item["claim_status"] != "completed":
            available.add(item["docket_id"])
    reviewers_by_token = {}
    for call in sorted(
        get_distinct_calls(data, "claim_next"),
        key=lambda call: (call["called_at"], call["call_id"]),
    ):
        if strip(call["claim_token"]) and strip(call["reviewer_name"]):
            reviewers_by_token.setdefault(
                strip(call["claim_token"]), strip(call["reviewer_name"])
            )
    assignments = {row["claim_token"]: row for row in rows}
    assert len(rows) == len(reviewers_by_token)
    assert assignments["holder"]["docket_id"] == "82"
    for claim_token, reviewer in reviewers_by_token.items():
        status, candidates = (
            ("kept", claimed[claim_token])
            if claim_token in claimed
            else ("assigned", available) if available else ("none", {None})
        )
        assert (
            assignments[claim_token]["reviewer_name"],
            assignments[claim_token]["status"],
        ) == (reviewer, status)
        candidates.remove(assignments[claim_token]["docket_id"])


@parametrize_queries("release_batch_faults")
def test_reports_invalid_release_batches(rows):
    assert {tuple(row.values()) for row in rows if row["batch"].startswith("odd")} == {
        ("odd2", "release", "no_column_output"),
        ("odd3", "release", "no_readable_file"),
        ("odd3", "year_map", "no_readable_file"),
    }


@parametrize_queries("pdf_text_recognition")
def test_text_recognition_returns_pages_or_error_for_every_pdf(rows, data):
    expected = []
    for path, content in get_file_contents(data).items():
        pages = (
            None
            if content is None
            else ["\n".join(lines_of(page)) for page in content.split("\f")]
        )
        status = "failed" if pages is None else "recognised" if any(pages) else "blank"
        expected += [
            {"file_path": path, "status": status, "pages": pages}
        ] * path.endswith(".pdf")
    assert_same_rows(rows, expected, ["file_path", "status", "pages"])
    assert all(bool(row["error"]) == (row["status"] == "failed") for row in rows)


@parametrize_queries("note_code_model")
def test_code_model_predicts_known_codes_for_every_case(rows, data):
    codes = {}
    for row in data["diagnoses"]:
        if row["icd_version"] == 10 and reduced(row["icd_code"]):
            codes.setdefault(row["hadm_id"], set()).add(reduced(row["icd_code"]))
    hadm_ids = {
        note["hadm_id"] for note in data["discharge_notes"] if strip(note["text"])
    } & codes.keys() - {None}
    assert_same_rows(
        rows,
        [
            {"hadm_id": hadm_id, "split": "train" if hadm_id % 5 else "test"}
            for hadm_id in hadm_ids
        ],
        ["hadm_id", "split"],
    )
    train_codes = set().union(*(codes[hadm_id] for hadm_id in hadm_ids if hadm_id % 5))
    assert all(
        1
        <= len(row["predicted_codes"])
        == len(train_codes & set(row["predicted_codes"]))
        <= 40
        for row in rows
    )


@parametrize_queries("offense_level_model")
def test_offense_level_model_predicts_valid_level_for_every_case(rows, data):
    valid_rows = [
        row
        for row in data["review_dataset"]
        if strip(row["input_case_facts_text"])
        and row["ground_truth_offense_level"] is not None
    ]
    docket_ids = {row["docket_id"] for row in valid_rows if strip(row["docket_id"])}
    assert_same_rows(
        rows,
        [
            {
                "docket_id": docket_id,
                "split": "test" if docket_id[-1] in "05" else "train",
            }
            for docket_id in docket_ids
        ],
        ["docket_id", "split"],
    )
    assert all(1 <= row["predicted_level"] <= 43 for row in rows)
