"""Row-by-row reference implementations of docket bundling, diagnosis extraction and code validation."""

import re
from collections import Counter
from itertools import dropwhile, takewhile

from tests.brute_force import manuals, review
from tests.brute_force.basics import group_rows_by, try_parse_json, reduced, strip


def docket_bundles(tables, max_chars=20_000):
    rows = []
    readable_docs = [
        document
        for document in review.list_docket_documents(tables)
        if document["export"] is not None
    ]
    for docket_id, documents in group_rows_by(readable_docs, "docket_id").items():
        blocks, remaining_chars = [], max_chars
        while remaining_chars > 0 and len(blocks) < len(documents):
            export, path = (documents[len(blocks)][name] for name in ("export", "path"))
            name = export.get("source_file_name") or path.split("/")[-1]
            source = export.get("source_pdf_path") or "unknown"
            text = strip(export.get("full_text"))
            block = f"Document {len(blocks) + 1}: {name}\nSource PDF: {source}\nFull text:\n{text}"
            blocks.append(block[:remaining_chars].rstrip())
            remaining_chars -= len(blocks[-1]) + 2
        counts = {"document_count": len(documents), "included_count": len(blocks)}
        rows.append(
            {"docket_id": docket_id, **counts, "case_summary": "\n\n".join(blocks)}
        )
    return rows


def discharge_diagnosis_lines(tables):
    is_section_start = re.compile(
        "(?i)(discharge|final|hospital) diagnoses *:?"
    ).fullmatch
    is_section_end = re.compile(
        "(?i)(discharge (medications?|condition)|medications on discharge|(brief )?hospital course|disposition"
        "|history of present illness|past medical history|physical exam|follow[- ]?up) *:?"
    ).fullmatch
    rows = {}
    for note in tables["discharge_notes"]:
        lines = [
            re.sub(r"^[\s-]+|[\s-]+$", "", line)
            for line in re.split("\r\n|\r|\n", note["text"] or "")
        ]
        after_header = [
            line
            for line in dropwhile(lambda line: not is_section_start(line), lines)
            if not is_section_start(line)
        ]
        section_lines = takewhile(
            lambda line: line and not is_section_end(line),
            dropwhile(lambda line: not line, after_header),
        )
        cleaned = filter(
            None, (" ".join(line.split()).strip(" -:;") for line in section_lines)
        )
        rows[note["note_id"]] = {
            "note_id": note["note_id"],
            "diagnosis_lines": list(dict.fromkeys(cleaned))[:12],
        }
    return list(rows.values())


def predicted_code_validity(tables):
    child_counts = Counter()
    for node in manuals.code_tree_nodes(tables):
        if (
            node["kind"] == "diag"
            and manuals.parse_edition_year(node["edition"]) == 2019
            and reduced(node["code"])
        ):
            child_counts[reduced(node["code"])] += node["child_count"]
    trace_counts = Counter()
    for trace in {
        trace["trace_id"]: trace for trace in tables["agent_traces"]
    }.values():
        codes = (review.parse_answer(trace) or {}).get("predicted_icd_codes") or []
        if isinstance(codes, str):
            codes = try_parse_json(codes, list) or re.split("[,;|\r\n]", codes)
        trace_counts.update(
            {(trace["experiment"], code) for code in map(reduced, codes) if code}
        )
    return [
        {
            "experiment": experiment,
            "code": code,
            "trace_count": count,
            "validity": (
                "unknown"
                if code not in child_counts
                else "category" if child_counts[code] else "leaf"
            ),
            "nearest_known": max(
                (prefix for prefix in child_counts if code.startswith(prefix)),
                key=len,
                default=None,
            ),
        }
        for (experiment, code), count in trace_counts.items()
    ]
