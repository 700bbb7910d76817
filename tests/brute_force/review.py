"""Pure-Python reference implementations of the review store jobs."""

import csv
import io
import re
from collections import Counter
from datetime import timedelta

from casewright.review.artifacts import ALLOWED_LABELS
from casewright.review.screening import LABEL_LEAKAGE_PHRASES
from tests.brute_force.basics import (
    get_distinct_calls,
    get_file_contents,
    first,
    group_rows_by,
    parse_timestamp,
    try_parse_json,
    lines_of,
    strip,
)

RUN_AT = "2025-03-01T00:00:00+00:00"
LEASE_DURATION = timedelta(minutes=45)


def key_of(row):
    return row["docket_id"], row["review_version"] or 0


def nulls_first_key(*values):
    return [(value is not None, value) for value in values]


def get_latest_artifacts(tables):
    """Return (key fields, parsed artifact) for the most recently updated row per docket and version."""
    rows = sorted(
        tables["review_artifacts"],
        key=lambda row: nulls_first_key(row["updated_at_utc"], row["artifact_json"]),
    )
    artifacts = {key_of(row): try_parse_json(row["artifact_json"]) for row in rows}
    return [
        ({"docket_id": docket_id, "review_version": version}, artifact)
        for (docket_id, version), artifact in artifacts.items()
    ]


def members(value, name):
    items = value.get(name)
    return (
        [item if isinstance(item, dict) else {} for item in items]
        if isinstance(items, list)
        else []
    )


def parse_offense_level(artifact):
    level = artifact.get("final_total_offense_level")
    return (
        int(level)
        if type(level) is int
        or (isinstance(level, str) and re.fullmatch("[0-9]+", level))
        else None
    )


def screen_artifact(artifact):
    if artifact is None:
        return {"verdict": "unreadable"}
    facts = {}
    for item in members(artifact, "case_facts"):
        fact = " ".join((item.get("fact") or "").split())
        if fact and not any(phrase in fact.lower() for phrase in LABEL_LEAKAGE_PHRASES):
            facts.setdefault(fact.lower(), f"- {fact}")
    included_steps = [
        step
        for step in members(artifact, "offense_level_steps")
        if step.get("included_in_total_offense_level") is True
    ]
    rejection_reasons = {
        "unsupported": strip(artifact.get("docket_support_status")).lower()
        != "supported",
        "weak_step": "weak"
        in [strip(step.get("support_strength")).lower() for step in included_steps],
        "no_level": parse_offense_level(artifact) is None,
        "no_facts": not facts,
    }
    if verdict := first(name for name, applies in rejection_reasons.items() if applies):
        return {"verdict": verdict}
    return {
        "verdict": "eligible",
        "offense_level": parse_offense_level(artifact),
        "fact_count": len(facts),
        "facts_text": "\n".join(facts.values()),
    }


def case_fact_screening(tables):
    return [
        key_fields | screen_artifact(artifact)
        for key_fields, artifact in get_latest_artifacts(tables)
    ]


def artifact_validation(tables):
    rows = []
    for key_fields, artifact in get_latest_artifacts(tables):
        violation_counts = {"json": 1}
        if artifact is not None:
            steps = members(artifact, "offense_level_steps")
            rated_records = (
                members(artifact, "case_facts")
                + steps
                + [
                    evidence
                    for step in steps
                    for evidence in members(step, "sentencing_evidence")
                ]
            )
            records_by_field = {
                "document_role": members(artifact, "selected_documents"),
                "support_strength": rated_records,
            }
            violation_counts = {
                name: sum(
                    record.get(name) not in allowed
                    for record in records_by_field.get(name, [artifact])
                )
                for name, allowed in ALLOWED_LABELS.items()
            }
            violation_counts["final_total_offense_level"] = int(
                type(artifact.get("final_total_offense_level")) not in (int, type(None))
            )
        rows += [
            {**key_fields, "rule": rule, "violations": count}
            for rule, count in violation_counts.items()
            if count
        ]
    return rows


def offense_level_steps(tables):
    rows = []
    for key_fields, artifact in get_latest_artifacts(tables):
        steps, running_level = [], 0
        for step_number, step in enumerate(
            members(artifact or {}, "offense_level_steps"), 1
        ):
            included = step.get("included_in_total_offense_level") is True
            running_level += (step.get("proposed_adjustment") or 0) * included
            evidence_count = len(members(step, "sentencing_evidence"))
            steps.append(
                {
                    **step,
                    "step_number": step_number,
                    "included": included,
                    "running_level": running_level,
                    "evidence_count": evidence_count,
                }
            )
        reported_level = parse_offense_level(artifact or {})
        rows += [
            {
                **step,
                **key_fields,
                "adds_up": (
                    None if reported_level is None else reported_level == running_level
                ),
            }
            for step in steps
        ]
    return rows


def collect_scalars(value):
    children = value.values() if isinstance(value, dict) else value
    return (
        [scalar for child in children for scalar in collect_scalars(child)]
        if isinstance(value, dict | list)
        else [value]
    )


def compact(value):
    empty_values = (None, "", [], {})
    if isinstance(value, dict):
        return {
            name: compact(child)
            for name, child in value.items()
            if compact(child) not in empty_values
        }
    if isinstance(value, list):
        return [child for child in map(compact, value) if child not in empty_values]
    return value.strip() if isinstance(value, str) else value


def artifact_compaction(tables):
    rows = []
    for row, artifact in get_latest_artifacts(tables):
        if artifact is not None:
            compacted = compact(artifact)
            char_count = sum(
                len(scalar)
                for scalar in collect_scalars(compacted)
                if isinstance(scalar, str)
            )
            row.update(
                compact_json=compacted or None,
                values_before=len(collect_scalars(artifact)),
                values_after=len(collect_scalars(compacted)),
                text_chars=char_count,
            )
        rows.append(row)
    return rows


def parse_answer(trace):
    reply = trace["reply"] or ""
    return (
        try_parse_json(reply[reply.find("{") : reply.rfind("}") + 1])
        if trace["state"] == "OK"
        else None
    )


def get_stage_answers(tables, stage):
    traces = sorted(
        tables["agent_traces"],
        key=lambda trace: (trace["request_time"], trace["trace_id"]),
    )
    valid_traces = [
        trace
        for trace in traces
        if trace["experiment"] == stage
        and trace["attempt"] <= 3
        and parse_answer(trace) is not None
    ]
    return {
        strip(trace["docket_id"]): parse_answer(trace)
        for trace in valid_traces
        if strip(trace["docket_id"])
    }


def list_docket_documents(tables):
    is_export_path = re.compile(
        r"cases/text/[0-9]+/([^/]+/)?[^/]*\.docintel\.json"
    ).fullmatch
    files = sorted(get_file_contents(tables).items())
    return [
        {
            "docket_id": path.split("/")[2],
            "path": path,
            "export": try_parse_json(content),
        }
        for path, content in files
        if is_export_path(path)
    ]


def check_evidence(quote, documents):
    def normalize_text(text):
        return " ".join((text or "").lower().split())

    excerpt = normalize_text(quote.get("evidence_excerpt"))
    source = strip(quote.get("source_document"))
    ids_by_path = {
        doc["path"]: doc["path"].rpartition("/")[2].removesuffix(".docintel.json")
        for doc in documents
    }
    cited_paths = [
        path for path, name in ids_by_path.items() if source in (name, f"{name}.pdf")
    ]
    matching_paths = [
        doc["path"]
        for doc in documents
        if excerpt in normalize_text(doc["export"].get("full_text"))
    ]
    if not excerpt:
        return {"status": "no_excerpt"}
    if matching_paths:
        cited_match = first(path for path in matching_paths if path in cited_paths)
        return {
            "status": "found" if cited_match else "found_elsewhere",
            "file_path": cited_match or matching_paths[0],
        }
    return {"status": "not_found" if cited_paths else "unknown_document"}


def artifact_evidence_check(tables):
    documents_by_docket = group_rows_by(
        (doc for doc in list_docket_documents(tables) if doc["export"] is not None),
        "docket_id",
    )
    rows = []
    for row, artifact in get_latest_artifacts(tables):
        steps = members(artifact or {}, "offense_level_steps")
        quote_groups = [
            members(artifact or {}, "case_facts"),
            *(members(step, "sentencing_evidence") for step in steps),
        ]
        rows += [
            {
                **row,
                "step_number": step_number,
                "item_number": item_number,
                **check_evidence(quote, documents_by_docket[row["docket_id"]]),
            }
            for step_number, quotes in enumerate(quote_groups)
            for item_number, quote in enumerate(quotes, 1)
        ]
    return rows


def review_artifact_generation(tables):
    analyses = get_stage_answers(tables, "review_stage1")
    facts = get_stage_answers(tables, "review_stage2")
    existing_keys = set(map(key_of, tables["review_artifacts"]))
    rows = []
    count_columns = {
        "selected_document_count": "selected_documents",
        "offense_level_step_count": "offense_level_steps",
        "case_facts_count": "case_facts",
    }
    for docket_id in group_rows_by(list_docket_documents(tables), "docket_id"):
        skip_reasons = {
            "skipped_existing": (docket_id, 4) in existing_keys,
            "stage1_failed": docket_id not in analyses,
            "stage2_failed": docket_id not in facts,
        }
        row = {
            "docket_id": docket_id,
            "outcome": first(name for name, applies in skip_reasons.items() if applies)
            or "generated",
        }
        if row["outcome"] == "generated":
            artifact = analyses[docket_id] | {
                "case_facts": facts[docket_id].get("case_facts")
            }
            row |= {
                name: artifact.get(name) or ""
                for name in ("docket_support_status", "queue_label")
            }
            row |= {
                column: len(members(artifact, name))
                for column, name in count_columns.items()
            }
            row |= {
                "final_total_offense_level": parse_offense_level(artifact),
                "in_dataset": screen_artifact(artifact)["verdict"] == "eligible",
            }
        rows.append(row)
    return rows


def review_case_facts_refresh(tables):
    answers = get_stage_answers(tables, "review_stage2")
    rows = []
    for row, artifact in get_latest_artifacts(tables):
        answer = answers.get(row["docket_id"])
        updated_artifact = artifact
        row["outcome"] = (
            "unreadable"
            if artifact is None
            else "stage2_failed" if answer is None else "refreshed"
        )
        if row["outcome"] == "refreshed":
            updated_artifact = artifact | {"case_facts": answer.get("case_facts")}
        if artifact is not None:
            row.update(
                facts_before=len(members(artifact, "case_facts")),
                facts_after=len(members(updated_artifact, "case_facts")),
            )
        rows.append(row | screen_artifact(updated_artifact))
    return [row for row in rows if row["review_version"] == 4]


def review_dataset_upsert(tables):
    column_mapping = {
        "input_case_facts_text": "facts_text",
        "input_case_fact_count": "fact_count",
        "ground_truth_offense_level": "offense_level",
    }
    eligible_cases = {
        key_of(row): {
            **row,
            "updated_at_utc": RUN_AT,
            **{target: row[source] for target, source in column_mapping.items()},
        }
        for row in case_fact_screening(tables)
        if row["verdict"] == "eligible"
    }
    rows = [
        {**row, "review_version": row["review_version"] or 0, "action": "kept"}
        for row in tables["review_dataset"]
    ]
    for row in [row for row in rows if key_of(row) in eligible_cases]:
        generated_at = (
            RUN_AT if row["generated_at_utc"] is None else row["generated_at_utc"]
        )
        row.update(
            eligible_cases[key_of(row)], action="updated", generated_at_utc=generated_at
        )
    return rows + [
        eligible_cases[key] | {"action": "inserted", "generated_at_utc": RUN_AT}
        for key in eligible_cases.keys() - set(map(key_of, rows))
    ]


def review_approvals_copy(tables):
    rows = {
        row["docket_id"]: {**row, "copied": False}
        for row in tables["review_decisions"]
        if row["review_version"] == 4
    }
    target_docket_ids = {
        row["docket_id"]
        for row in tables["review_dataset"]
        if row["review_version"] == 4 and strip(row["docket_id"])
    }
    for row in tables["review_decisions"]:
        state = (
            row["review_version"],
            strip(row["claim_status"]).lower(),
            strip(row["review_decision"]).lower(),
        )
        if (
            state == (3, "completed", "approved")
            and row["docket_id"] in target_docket_ids
        ):
            raw_json = strip(row["verification_json"]) or "{}"
            verification = (
                {"copied_from_raw": raw_json}
                if try_parse_json(raw_json) is None
                else try_parse_json(raw_json)
            )
            rows[row["docket_id"]] = {
                **{
                    name: row[name] or ""
                    for name in ("docket_id", "updated_at_utc", "review_notes")
                },
                **{
                    "copied": True,
                    "claim_status": "completed",
                    "claim_token": "copied_approval",
                    "review_decision": "approved",
                },
                "reviewer_name": row["reviewer_name"] or "anonymous_reviewer",
                "verification_json": verification
                | {"copied_from_review_version": 3, "review_version": 4},
            }
    return list(rows.values())


def replay_calls(calls, decisions):
    """Replay calls in chronological order, yielding each with its trimmed values and outcome."""
    state_by_key = {
        key_of(row): row
        for row in sorted(decisions, key=lambda row: row["review_version"] is not None)
    }
    for call in sorted(calls, key=lambda call: (call["called_at"], call["call_id"])):
        call = call | {
            name: strip(call[name])
            for name in ("docket_id", "reviewer_name", "claim_token")
        }
        tool = call["tool"]
        state = state_by_key.get(key_of(call), {})
        required_fields = {
            "claim": ("reviewer_name", "claim_token"),
            "release": ("claim_token",),
            "submit": ("reviewer_name",),
        }[tool]
        claimed_at = parse_timestamp(state.get("claimed_at_utc"))
        has_conflicting_claim = (
            state.get("claim_status") == "claimed"
            and state["claim_token"] != call["claim_token"]
        )
        is_locked = (
            has_conflicting_claim
            and claimed_at
            and call["called_at"] - claimed_at <= LEASE_DURATION
        )
        refused_by_tool = {
            "claim": state.get("claim_status") == "completed"
            or (is_locked and state["reviewer_name"]),
            "release": not state or is_locked,
        }
        outcome = "refused" if refused_by_tool.get(tool) else "applied"
        call["outcome"] = (
            outcome
            if all(call[name] for name in ("docket_id", *required_fields))
            else "invalid"
        )
        if call["outcome"] == "applied":
            call["claim_status"] = {
                "claim": "claimed",
                "release": "available",
                "submit": "completed",
            }[tool]
            state_by_key[key_of(call)] = call | {
                "claimed_at_utc": call["called_at"].isoformat()
            }
        yield call


def review_call_replay(tables):
    return list(
        replay_calls(
            get_distinct_calls(tables, "claim", "release", "submit"),
            tables["review_decisions"],
        )
    )


def stream_review_leases(tables):
    calls = [
        call | {"item": key_of(call)}
        for call in replay_calls(
            get_distinct_calls(tables, "claim", "release", "submit"), []
        )
    ]
    max_event_time = max(call["called_at"] for call in tables["service_calls"])
    rows = []
    for (_, version), history in group_rows_by(calls, "item").items():
        outcome_counts = Counter(call["outcome"] for call in history)
        if last_applied := first(
            call for call in reversed(history) if call["outcome"] == "applied"
        ):
            row = {
                "docket_id": last_applied["docket_id"],
                "review_version": version,
                "updated_at": last_applied["called_at"],
            }
            row["claim_status"] = (
                "expired"
                if last_applied["tool"] == "claim"
                and max_event_time - last_applied["called_at"] > LEASE_DURATION
                else last_applied["claim_status"]
            )
            row["reviewer_name"] = (
                None
                if last_applied["tool"] == "release"
                else last_applied["reviewer_name"]
            )
            row["review_decision"] = (
                strip(last_applied["review_decision"])
                if last_applied["tool"] == "submit"
                else None
            )
            rows.append(
                row
                | {
                    "applied_calls": outcome_counts["applied"],
                    "refused_calls": outcome_counts["refused"],
                }
            )
    return rows


def parse_release_records(path, content):
    """Parse a JSON, TSV or CSV release file into records with lowercase column names."""
    if path.endswith("json"):
        rows = try_parse_json(content, list) or []
        return [
            {name.lower(): row.get(name) for other_row in rows for name in other_row}
            for row in rows
        ]
    rows = csv.DictReader(
        io.StringIO(content or "", newline=""),
        delimiter="\t" if path.endswith("tsv") else ",",
    )
    return [
        {name.lower(): value or None for name, value in row.items() if name}
        for row in rows
    ]


def get_field(record, *names, otherwise=None):
    return first([record[name] for name in names if name in record] + [otherwise])


def number(value):
    return int(value) if re.fullmatch("[+-]?[0-9]+", str(value).strip()) else None


def release_review_view(tables):
    files, rows = get_file_contents(tables), []
    for path in [
        path for path in files if re.fullmatch(r"releases/[^/]+/approved\.csv", path)
    ]:
        year_lookup_paths = [
            path.replace("approved.csv", f"years.{extension}")
            for extension in ("csv", "tsv", "json")
        ]
        years_by_docket, cases_by_docket = {}, {}
        for record in (
            first(
                parse_release_records(name, files[name])
                for name in year_lookup_paths
                if name in files
            )
            or []
        ):
            status = get_field(
                record,
                "year_lookup_status",
                "lookup_status",
                "source",
                otherwise="local_csv",
            )
            if (
                year := number(
                    get_field(record, "sentencing_year", "guideline_year", "year")
                )
            ) is not None:
                years_by_docket.setdefault(
                    number(get_field(record, "docket_id")), []
                ).append((year, status))
        for record in parse_release_records(path, files[path]):
            case = number(
                get_field(record, "output", "ground_truth_offense_level")
            ), get_field(record, "input", "input_case_facts_text")
            if None not in case:
                cases_by_docket.setdefault(
                    number(get_field(record, "docket_id")), []
                ).append(case)
        for docket_id in (cases_by_docket.keys() & years_by_docket.keys()) - {None}:
            row = {
                "batch": path.split("/")[1],
                "docket_id": docket_id,
                "queue_label": "approved_release",
                "review_version": 4,
            }
            row["guideline_year"], row["year_lookup_status"] = max(
                years_by_docket[docket_id], key=lambda pair: nulls_first_key(*pair)
            )
            row["ground_truth_offense_level"], row["input_case_facts_text"] = min(
                cases_by_docket[docket_id]
            )
            rows.append(
                row
                | {"input_case_fact_count": len(lines_of(row["input_case_facts_text"]))}
            )
    return rows
