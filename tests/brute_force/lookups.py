"""Reference implementations of the lookup queries. Each call is resolved by scanning its edition's catalogue."""

import re

from tests.brute_force import manuals
from tests.brute_force.basics import (
    get_distinct_calls,
    first,
    group_rows_by,
    reduced,
    strip,
    token,
)


def build_lookup_rows(tables, tools, catalogue, answer):
    """Build one row per call. The ``answer`` callback returns the row's fields, or None if there is no match."""
    by_edition = group_rows_by(catalogue, "edition")
    results = [
        (call, answer(call, by_edition[call["edition"]]))
        for call in get_distinct_calls(tables, *tools.split())
    ]
    return [
        {
            "status": "ok" if result else "not_found",
            **(result or {}),
            "call_id": call["call_id"],
        }
        for call, result in results
    ]


def listed(tables, tool, catalogue, answer):
    """Build numbered hit rows for each call. The ``answer`` callback returns the hits, or None for an invalid call."""
    rows = []
    by_edition = group_rows_by(catalogue, "edition")
    for call in get_distinct_calls(tables, tool):
        hits = answer(call, by_edition[call["edition"]])
        hit_rows = [
            {**hit, "hit": position, "status": "ok"}
            for position, hit in enumerate(hits or [], 1)
        ]
        for row in hit_rows or [
            {"hit": 0, "status": "invalid" if hits is None else "empty"}
        ]:
            rows.append({**row, "call_id": call["call_id"]})
    return rows


def default(value, otherwise):
    return otherwise if value is None else value


def term_heading_browse(tables):
    def handle_call(call, nodes):
        letter, _, prefix = map(str.strip, (call["argument"] or "").partition("|"))
        offset = default(call["start_index"], 0)
        limit = default(call["max_rows"], 500)
        if len(letter) != 1 or not letter.isalpha() or min(offset, limit) < 0:
            return None
        terms = [
            node
            for node in nodes
            if node["depth"] == 0 and node["letter"] == letter.upper()
        ]
        terms = [
            node
            for node in terms
            if (node["title"] or "").lower().startswith(prefix.lower())
        ]
        return [
            {**node, "entry_id": f"{node['letter']}|{node['title'] or ''}"}
            for node in terms[offset : offset + limit]
        ]

    return listed(tables, "list_terms", manuals.term_index_nodes(tables), handle_call)


def term_subtree_open(tables):
    def handle_call(call, nodes):
        letter, separator, title = (call["argument"] or "").partition("|")
        if not separator:
            return {"status": "invalid"}
        term = first(
            node
            for node in nodes
            if (node["depth"], node["letter"], node["title"])
            == (0, letter.strip().upper(), title)
        )
        if not term:
            return None
        matches = [
            node
            for node in manuals.flatten_subtree(term)[1:]
            if node["code"] or node["see"] or node["see_also"]
        ][:80]
        return {
            **term,
            "children": [child["title"] for child in term["children"][:40]],
            "children_truncated": term["child_count"] > 40,
            "match_paths": [node["term_path"] for node in matches],
            "match_codes": [node["code"] or "" for node in matches],
            "matches_truncated": len(matches) == 80,
        }

    return build_lookup_rows(
        tables, "open_term", manuals.term_index_nodes(tables), handle_call
    )


def get_section_refs(chapter):
    return chapter["element"].findall("sectionIndex/sectionRef")


def code_chapter_browse(tables):
    def handle_call(call, nodes):
        query_code, hits = reduced(call["argument"]), []
        for chapter in [node for node in nodes if node["kind"] == "chapter"]:
            refs = get_section_refs(chapter)
            letter_ranges = [
                (reduced(ref.get("first"))[:1], reduced(ref.get("last"))[:1])
                for ref in refs
            ]
            if query_code in ("", (chapter["code"] or "").upper()) or any(
                "" < low <= query_code[0] <= high for low, high in letter_ranges
            ):
                bounds = (
                    [refs[0].get("first"), refs[-1].get("last")] if refs else [None]
                )
                code_range = "-".join(bounds) if all(bounds) else None
                hits.append(
                    {
                        **chapter,
                        "chapter_id": chapter["code"],
                        "section_count": len(refs),
                        "code_range": code_range,
                    }
                )
        return hits

    return listed(tables, "list_chapters", manuals.code_tree_nodes(tables), handle_call)


def code_group_open(tables):
    def handle_call(call, nodes):
        if not strip(call["argument"]):
            return {"status": "invalid"}
        kind = "chapter" if call["tool"] == "open_chapter" else "section"
        group = first(
            node
            for node in nodes
            if (node["kind"], node["code"]) == (kind, strip(call["argument"]))
        )
        if not group:
            return None
        row = {**group, "chapter_id": manuals.lineage(group)[0]["code"]}
        if kind == "chapter":
            return {
                **row,
                "members": [ref.get("id") for ref in get_section_refs(group)],
            }
        children = group["children"]
        return {
            **row,
            "members": [child["code"] for child in children],
            "member_child_counts": [child["child_count"] for child in children],
        }

    return build_lookup_rows(
        tables, "open_chapter open_block", manuals.code_tree_nodes(tables), handle_call
    )


def code_entry_open(tables):
    def handle_call(call, nodes):
        query_code = reduced(call["argument"])
        if not query_code:
            return {"status": "invalid"}
        entry = first(node for node in nodes if node["reduced"] == query_code)
        if not entry:
            return {
                "status": "not_found",
                "suggestions": [
                    node["code"]
                    for node in nodes
                    if node["reduced"].startswith(query_code[:5])
                ][:10],
            }
        chapter, section, *ancestors, _ = manuals.lineage(entry)
        related_codes = {
            "ancestor_codes": [node["code"] for node in ancestors],
            "child_codes": [node["code"] for node in entry["children"]],
        }
        return {
            **entry,
            **related_codes,
            "chapter_notes": chapter["notes"],
            "section_notes": section["notes"],
            "entry_notes": entry["notes"],
        }

    diagnosis_nodes = [
        {**node, "reduced": reduced(node["code"])}
        for node in manuals.code_tree_nodes(tables)
        if node["kind"] == "diag"
    ]
    return build_lookup_rows(tables, "open_code", diagnosis_nodes, handle_call)


def coding_guideline_browse(tables):
    def handle_call(call, entries):
        prefix = (
            re.sub("[ \t\r\n]+", " ", manuals.straightened(call["argument"] or ""))
            .strip()
            .lower()
        )
        hits = [entry for entry in entries if entry["title"].lower().startswith(prefix)]
        return None if default(call["max_rows"], 0) < 0 else hits[: call["max_rows"]]

    return listed(
        tables, "list_guidelines", manuals.coding_guideline_toc(tables), handle_call
    )


def coding_guideline_open(tables):
    def handle_call(call, entries):
        section_id = strip(call["argument"])
        alias = section_id.upper().replace(" ", "").rstrip(".")
        entry = first(
            [row for row in entries if row["section_id"] == section_id]
            + [row for row in entries if "" != alias == row["alias"]]
        )
        return entry and {**entry, "status": "ok" if "text" in entry else "unlocated"}

    return build_lookup_rows(
        tables, "open_guideline", manuals.coding_guideline_slices(tables), handle_call
    )


def statute_open(tables):
    chapters = [
        {
            **row,
            "id": row["chapter_id"],
            "status": "chapter",
            "section_heading": None,
            "text": None,
        }
        for row in manuals.statute_chapters(tables)
    ]
    sections = [
        {**row, "id": row["entry_id"], "status": "section"}
        for row in manuals.statute_sections(tables)
    ]
    return build_lookup_rows(
        tables,
        "open_statute",
        chapters + sections,
        lambda call, rows: first(row for row in rows if row["id"] == call["argument"]),
    )


def find_statute_entries(citation, entries):
    citation = citation or ""
    usc_match = re.search(r"(?i)(\d+)\s*u\.?s\.?c\.?\s*§*\s*(\d+[a-z]*)", citation)
    raw_variants = [
        citation,
        re.sub(r"\(.*?\)", "", citation),
        *([f"{usc_match[1]}usc{usc_match[2]}", usc_match[2]] if usc_match else []),
    ]
    variants = list(filter(None, map(token, raw_variants)))
    tiers = {"exact": "{}", "parent": r"{}(\D.*)?"} | (
        {} if re.search(r"(?i)§|u\.?s\.?c", citation) else {"contains": ".*{}.*"}
    )
    for tier, pattern in (tiers if variants else {"all": ".*"}).items():
        for variant in variants or [""]:
            if hits := [
                entry
                for entry in entries
                if re.fullmatch(
                    pattern.format(variant), token(entry["statute_citation"])
                )
            ]:
                return [{**hit, "tier": tier} for hit in hits]
    return []


def statute_guideline_lookup(tables):
    def handle_call(call, entries):
        return find_statute_entries(call["argument"], entries)[
            : max(default(call["max_rows"], 50), 1)
        ]

    return listed(
        tables, "find_statute", manuals.statute_guideline_index(tables), handle_call
    )


def find_section(name, sections):
    return first(
        row
        for row in sections
        if token(name)
        in map(token, (row["citation"], row["section_heading"], row["entry_id"]))
    )


def sentencing_section_open(tables):
    return build_lookup_rows(
        tables,
        "open_section",
        manuals.sentencing_sections(tables),
        lambda call, rows: find_section(call["argument"], rows),
    )


def sentencing_subheading_open(tables):
    sections = group_rows_by(manuals.sentencing_sections(tables), "edition")

    def handle_call(call, entries):
        for entry in [entry for entry in entries if "section_prefix" in entry]:
            prefix = token(entry["section_prefix"])
            if (
                token(call["argument"])
                == f"ussgsubheading{manuals.parse_edition_year(entry['edition'])}{prefix}"
            ):
                citations = [
                    row["citation"]
                    for row in sections[entry["edition"]]
                    if token(row["citation"]).startswith(prefix)
                ]
                return {
                    **entry,
                    "citations": citations,
                    "section_count": len(citations),
                }
        return None

    return build_lookup_rows(
        tables, "open_subheading", manuals.sentencing_toc(tables), handle_call
    )


def citation_lookup(tables):
    def handle_call(call, sections):
        citation_match = re.search(
            r"(?i)[0-9][A-Z][0-9A-Z]*\.[0-9A-Z]+(\([A-Z0-9]+\))*",
            call["argument"] or "",
        )
        if not citation_match:
            return {"status": "unsupported_query"}
        citation = citation_match[0].upper()
        section_id = citation_match[0].upper().split("(")[0]
        row = {"requested_citation": citation, "section_citation": section_id}
        section = find_section(section_id, sections)
        if not section:
            return {**row, "status": "not_found"}
        text = section["text"]
        if citation != section_id:
            match = first(
                filter(
                    None,
                    (
                        re.search(re.escape(variant), text, re.I)
                        for variant in (
                            f"§{citation}",
                            citation,
                            f"§{section_id}",
                            section_id,
                        )
                    ),
                )
            )
            row["subsection_context"] = (
                text[max(match.start() - 80, 0) : match.start() + 260].strip()
                if match
                else text[:260]
            )
        return {
            **row,
            "title": section["section_heading"],
            "text_length": len(text),
            "preview": text[:4000],
        }

    return build_lookup_rows(
        tables, "cite", manuals.sentencing_sections(tables), handle_call
    )


def guideline_reference_closure(tables):
    rows = []
    for edition, sections in group_rows_by(
        manuals.sentencing_sections(tables), "edition"
    ).items():
        adjacency = {}
        for section in sections:
            refs = re.findall(
                manuals.GUIDELINE_REFERENCE_PATTERN,
                re.split("(?m)^APPENDIX A$", section["text"])[0],
            )
            adjacency[section["citation"]] = {
                match["citation"]
                for ref in refs
                if (match := find_section(ref, sections))
            }
        for start in adjacency:
            visited, frontier, hops = {start}, {start}, 0
            while (
                frontier := {
                    target for source in frontier for target in adjacency[source]
                }
                - visited
            ):
                visited, hops = visited | frontier, hops + 1
                rows += [
                    {
                        "edition": edition,
                        "citation": start,
                        "reached_citation": end,
                        "hops": hops,
                    }
                    for end in frontier
                ]
    return rows


def statute_guideline_routes(tables):
    index = group_rows_by(manuals.statute_guideline_index(tables), "edition")
    sections = group_rows_by(manuals.sentencing_sections(tables), "edition")
    rows = []
    for statute in [row for row in manuals.statute_sections(tables) if row["citation"]]:
        entries = find_statute_entries(statute["citation"], index[statute["edition"]])
        for section_id in {
            section_id
            for entry in entries
            for section_id in entry["guideline_sections"]
        } or [""]:
            heading = (
                find_section(section_id, sections[statute["edition"]]) or {}
            ).get("section_heading")
            status = "linked" if heading else "no_section" if section_id else "no_entry"
            rows.append(
                {
                    **statute,
                    "guideline_section": section_id,
                    "guideline_heading": heading,
                    "status": status,
                }
            )
    return rows
