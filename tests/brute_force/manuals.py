"""Pure-Python reference implementations of the manual catalogue and chunking jobs."""

import hashlib
import html
import re
from fnmatch import fnmatchcase
from itertools import dropwhile, takewhile
from xml.etree import ElementTree

from tests.brute_force.basics import (
    get_file_contents,
    first,
    group_rows_by,
    try_parse_json,
    lines_of,
    add_edition_positions,
    slugify,
    collapse_blank_lines,
)

MAX_CHUNK_CHARS = 12_000
NOTE_TAGS = "includes inclusionTerm excludes1 excludes2 codeFirst useAdditionalCode codeAlso sevenChrNote".split()
COMMENTARY_PATTERN = "commentary|application notes?|background|introductory commentary|historical note|statutory provisions"
CITATION_PATTERN = r"§\s*[0-9A-Z][A-Z0-9.-]*"
GUIDELINE_REFERENCE_PATTERN = r"\b\d[A-Z]\d+\.\d+\b"


def parse_edition_year(edition):
    return int(edition.split("/")[2])


def group_files_by_edition(tables):
    """Return file contents keyed by edition, then by path relative to that edition."""
    editions = {}
    for path, content in get_file_contents(tables).items():
        if match := re.fullmatch("(manuals/[^/]+/[0-9]+)/(.+)", path):
            editions.setdefault(match[1], {})[match[2]] = content
    return editions


def manual_pages(tables):
    rows = []
    for edition, files in group_files_by_edition(tables).items():
        for manual, decode in (("coding", str), ("sentencing", html.unescape)):
            for source, extension in (
                ("export", "docintel.json"),
                ("service", "service.json"),
                ("pdf", "pdf"),
            ):
                content = files.get(f"{manual}.{extension}") or ""
                raw_pages = (
                    content.split("\f")
                    if source == "pdf"
                    else (try_parse_json(content) or {}).get("pages") or []
                )
                pages = [
                    collapse_blank_lines(
                        decode(
                            (page.get("text") if isinstance(page, dict) else page) or ""
                        )
                    )
                    for page in raw_pages
                ]
                if any(pages):
                    common_fields = {
                        "edition": edition,
                        "manual": manual,
                        "source": source,
                    }
                    rows += [
                        {**common_fields, "page_number": number, "text": text}
                        for number, text in enumerate(pages, 1)
                    ]
                    break
    return rows


def get_pages_by_edition(tables, manual):
    """Return (edition, page texts) pairs for the given manual."""
    pages = group_rows_by(
        [page for page in manual_pages(tables) if page["manual"] == manual], "edition"
    )
    return [
        (edition, [page["text"] for page in rows]) for edition, rows in pages.items()
    ]


def split_pages_into_lines(pages, predicate=lambda line: True):
    return [
        (number, line)
        for number, text in enumerate(pages, 1)
        for line in lines_of(text)
        if predicate(line)
    ]


def split_heading_blocks(lines, get_heading_level, max_depth):
    """Return (active headings, page, body) for each heading, with the body as (page, line) pairs."""
    blocks, active_headings = [], [None] * max_depth
    for page, line in lines:
        if level := get_heading_level(line):
            active_headings = (
                active_headings[: level - 1] + [line] + [None] * (max_depth - level)
            )
            blocks.append((active_headings, page, []))
        elif blocks:
            blocks[-1][2].append((page, line))
    return blocks


def make_heading_matcher(*patterns):
    return lambda line: first(
        level for level, pattern in enumerate(patterns, 1) if re.match(pattern, line)
    )


def build_chunk(key, text, **fields):
    sanitized_key = re.sub("[^A-Za-z0-9_-]", "-", key).strip("-")[:187].rstrip("-")
    chunk_id = f"{sanitized_key}-{hashlib.sha1(key.encode()).hexdigest()[:12]}"
    source_fields = dict(zip(("source_type", "source_path"), key.split("|")))
    return {
        **fields,
        **source_fields,
        "chunk_id": chunk_id,
        "text": text,
        "estimated_tokens": max(-(-len(text) // 4), 1),
    }


def split_text(text, limit=MAX_CHUNK_CHARS):
    if len(text) <= limit:
        return [text]
    chunks, size = [[]], 0
    for paragraph in filter(None, map(str.strip, text.split("\n\n"))):
        size += len(paragraph) + 2
        if size > limit and chunks[-1]:
            chunks.append([])
            size = len(paragraph)
        chunks[-1].append(paragraph)
    return ["\n\n".join(chunk) for chunk in chunks]


def split_into_chunks(key, text, title, row):
    row = {name: value for name, value in row.items() if name != "text"}
    return [
        build_chunk(
            f"{key}|{n}",
            chunk_text,
            **row,
            piece=n,
            chunk_title=title + f" (part {n})" * (len(text) > MAX_CHUNK_CHARS),
        )
        for n, chunk_text in enumerate(split_text(text), 1)
    ]


def coding_guideline_sections(tables):
    rows = []
    get_heading_level = make_heading_matcher(
        "Section [IVX]+", r"\d+\.\s+Chapter\s+\d+:", r"[a-z]\.\s+"
    )
    for edition, pages in get_pages_by_edition(tables, "coding"):
        sections = []
        for headings, page, body in split_heading_blocks(
            split_pages_into_lines(pages), get_heading_level, 3
        ):
            if headings[2] and body:
                path = " > ".join(filter(None, headings))
                text = "\n".join(line for _, line in body)
                heading_fields = dict(
                    zip(
                        ("top_heading", "chapter_heading", "subsection_heading"),
                        headings,
                    )
                )
                page_range = {"page_start": page, "page_end": body[-1][0]}
                sections.append(
                    {
                        **heading_fields,
                        **page_range,
                        "semantic_path": path,
                        "section_id": slugify(path),
                        "text": text,
                        "preview": text[:300],
                    }
                )
        rows += add_edition_positions(edition, sections)
    return rows


def coding_guideline_chunks(tables):
    rows = []
    for row in coding_guideline_sections(tables):
        text = (
            f"Document: Coding guidelines {parse_edition_year(row['edition'])}\nTop heading: {row['top_heading'] or ''}\n"
            f"Chapter: {row['chapter_heading'] or ''}\nSubsection: {row['subsection_heading']}\n\n{row['text']}"
        )
        key = f"guidelines|{row['edition']}/coding.pdf|{row['semantic_path']}"
        rows += split_into_chunks(key, text, row["subsection_heading"], row)
    return rows


def straightened(text):
    return re.sub("[‘’]", "'", re.sub("[“”]", '"', text))


def clean_coding_lines(edition, pages):
    footer_pattern = rf"FY {parse_edition_year(edition)}|Page \d+ of \d+"
    return split_pages_into_lines(
        map(straightened, pages), lambda line: not re.fullmatch(footer_pattern, line)
    )


def resolve_toc_title(entry_lines, pending_markers):
    """Build the title of a table of contents entry from its lines. Mutates ``pending_markers`` in place."""
    is_marker = re.compile(
        r"(\d+|[A-Za-z])[.)]|(Section|Appendix) [IVXLC]+\.?"
    ).fullmatch
    chapter_lines = list(
        dropwhile(lambda line: not line.startswith("Chapter "), entry_lines)
    )
    if chapter_lines:
        leading_markers = list(filter(is_marker, entry_lines[: -len(chapter_lines)]))
        prefix = (leading_markers + pending_markers)[:1]
        pending_markers[:] = pending_markers[1:] + leading_markers[1:]
    elif all(map(is_marker, entry_lines)):
        pending_markers.insert(0, entry_lines[0])
        return ""
    elif is_marker(entry_lines[0]):
        prefix = entry_lines[:1]
    else:
        prefix, pending_markers[:] = pending_markers[:1], pending_markers[1:]
    return " ".join(
        prefix + [line for line in chapter_lines or entry_lines if not is_marker(line)]
    ).rstrip(".")


def coding_guideline_toc(tables):
    rows = []
    get_heading_level = make_heading_matcher(
        "Section |Appendix ", r"[A-Z]\.", r"\d+\.", r"[a-z]\.", r"\d+\)", r"[a-z]\)"
    )
    for edition, pages in get_pages_by_edition(tables, "coding"):
        entries, entry_lines, pending_markers = [], [], []
        for line in [
            line for page, line in clean_coding_lines(edition, pages) if 2 <= page <= 7
        ]:
            if not line.isdecimal():
                entry_lines.append(line)
            elif entry_lines:
                title = resolve_toc_title(entry_lines, pending_markers)
                entry_lines = []
                section_id = f"guidelines|{int(line)}|{slugify(title)}"
                entries.append(
                    {
                        "title": title,
                        "level": get_heading_level(title),
                        "target_page": int(line),
                        "section_id": section_id,
                    }
                )
        rows += add_edition_positions(
            edition, [entry for entry in entries if entry["level"]]
        )
    return rows


def locate_toc_entry(entry, lines):
    title_variants = (
        entry["title"],
        entry["title"].replace('"', ""),
        entry["title"].rstrip(":"),
    )
    for start, (page, _) in enumerate(lines):
        candidate_lines = [
            line for line_page, line in lines[start : start + 4] if line_page == page
        ]
        if page >= entry["target_page"] and any(
            " ".join(candidate_lines[:n]).rstrip(".") in title_variants
            for n in range(1, 5)
        ):
            return start
    return None


def coding_guideline_slices(tables):
    rows = []
    toc_by_edition = group_rows_by(coding_guideline_toc(tables), "edition")
    for edition, pages in get_pages_by_edition(tables, "coding"):
        lines, entries, labels = (
            clean_coding_lines(edition, pages),
            toc_by_edition[edition],
            [],
        )
        starts = [locate_toc_entry(entry, lines) for entry in entries]
        for index, (entry, start) in enumerate(zip(entries, starts)):
            label_match = re.match(
                r"Section\s+([IVXLC]+)\b|Appendix\s+([A-Z])\b|(\d+|[A-Za-z])[.)]",
                entry["title"],
            )
            labels = (labels + [None] * 6)[: entry["level"] - 1] + [
                label_match and label_match[label_match.lastindex].upper()
            ]
            row = {**entry, "alias": ".".join(filter(None, labels))}
            if start is not None:
                end = first(
                    starts[n]
                    for n in range(index + 1, len(entries))
                    if entries[n]["level"] <= entry["level"]
                )
                row["page_start"], row["page_end"] = lines[start][0], (
                    len(pages) if end is None else lines[end][0]
                )
                row["text"] = "\n".join(line for _, line in lines[start:end])
            rows.append(row)
    return rows


def sentencing_manual_chunks(tables):
    rows = []
    get_heading_level = make_heading_matcher(
        r"(CHAPTER|Chapter)\s+[A-Z0-9]",
        r"(PART|Part)\s+[A-Z0-9]",
        CITATION_PATTERN,
        f"(?i)({COMMENTARY_PATTERN})$",
    )
    for edition, pages in get_pages_by_edition(tables, "sentencing"):
        year = parse_edition_year(edition)
        blocks = split_heading_blocks(
            split_pages_into_lines(pages, lambda line: line != str(year)),
            get_heading_level,
            4,
        )
        for position, (headings, _, body) in enumerate(
            [block for block in blocks if block[0][2] and block[2]], 1
        ):
            heading_lines = [
                f"{name}: {line}"
                for name, line in zip(
                    ("Chapter", "Part", "Section", "Subsection"), headings
                )
                if line
            ]
            text = "\n".join(
                [
                    f"Document: USSG Guidelines Manual ({year})",
                    *heading_lines,
                    "",
                    *(line for _, line in body),
                ]
            )
            path = " > ".join(filter(None, headings))
            row = {
                "edition": edition,
                "position": position,
                "semantic_path": path,
                "source_year": year,
            }
            row["citation"] = re.match(CITATION_PATTERN, headings[2])[0]
            rows += split_into_chunks(
                f"ussg|{edition}/sentencing.pdf|{path}", text, "", row
            )
    return rows


def sentencing_sections(tables):
    rows = []
    get_heading_level = make_heading_matcher(
        r"(CHAPTER|Chapter)\s+[A-Z0-9]",
        r"(PART|Part)\s+[A-Z0-9]+\s*[-—]",
        rf"(?>{CITATION_PATTERN})\s*($|[A-Z\[])",
        f"(?i)({COMMENTARY_PATTERN})$",
    )
    for edition, pages in get_pages_by_edition(tables, "sentencing"):
        is_boilerplate = re.compile(
            rf"\d+|[=|*]|Guidelines Manual \(November 1, {parse_edition_year(edition)}\)"
        ).fullmatch
        lines = []
        current_level = None
        previous_page = None
        for page, line in split_pages_into_lines(
            pages, lambda line: not is_boilerplate(line)
        ):
            if not (
                page != previous_page
                and current_level == 3
                and re.fullmatch(CITATION_PATTERN, line)
            ):
                lines.append((page, line))
            previous_page = page
            current_level = (
                get_heading_level(line)
                if get_heading_level(line) in (1, 2, 3)
                else current_level
            )
        sections = {}
        for (chapter, part, section, subsection), page, body in split_heading_blocks(
            lines, get_heading_level, 4
        ):
            if section and not subsection:
                raw_citation = re.match(CITATION_PATTERN, section)[0]
                continuation_lines = list(
                    takewhile(
                        lambda pair: pair[0] == page
                        and not re.match(r"\([a-zA-Z]\)", pair[1]),
                        body,
                    )
                )
                title = " ".join(
                    [
                        section[len(raw_citation) :],
                        *(line for _, line in continuation_lines),
                    ]
                ).strip()
                citation, body = (
                    raw_citation.rstrip("."),
                    body[len(continuation_lines) :],
                )
                heading = f"{citation}. {title}" if title else citation
            if section and body:
                section_fields = {
                    "citation": citation,
                    "chapter_heading": chapter,
                    "part_heading": part,
                    "section_heading": heading,
                }
                text = "\n".join(
                    filter(None, [subsection, *(line for _, line in body)])
                )
                sections.setdefault(citation, {**section_fields, "blocks": []})[
                    "blocks"
                ].append(text)
        for row in add_edition_positions(edition, sections.values()):
            entry_id = f"ussg|{parse_edition_year(edition)}|{slugify(row['citation'])}"
            rows.append(
                {
                    **row,
                    "entry_id": entry_id,
                    "block_count": len(row["blocks"]),
                    "text": "\n\n".join(row["blocks"]),
                }
            )
    return rows


def sentencing_toc(tables):
    get_heading_level = make_heading_matcher(
        r"(?i)CHAPTER\s+[A-Z0-9]+$", r"(PART|Part)\s+[A-Z0-9]+\s*[-—]", r"\d+\.(\s|$)"
    )
    is_terminator = re.compile(r"TABLE OF CONTENTS|[.|]*\d+|(?i:[ivxlcdm]+)").fullmatch
    word_to_number = {
        word: str(n)
        for n, word in enumerate(
            "ONE TWO THREE FOUR FIVE SIX SEVEN EIGHT NINE TEN".split(), 1
        )
    }

    def extract_title(lines):
        title_lines = lines[:1] + list(
            takewhile(
                lambda line: not get_heading_level(line) and not is_terminator(line),
                lines[1:],
            )
        )
        cleaned_lines = [
            (
                line
                if re.fullmatch(r"\d+\.", line)
                else line.rstrip("0123456789").rstrip(". ")
            )
            for line in title_lines
        ]
        return " ".join(filter(None, cleaned_lines)) or None

    rows = []
    for edition, pages in get_pages_by_edition(tables, "sentencing"):
        candidate_pages = map(
            lines_of, dropwhile(lambda text: "TABLE OF CONTENTS" not in text, pages)
        )
        path, position = [], 0
        for lines in takewhile(
            lambda lines: not any(re.match(r"§|Ch\. \d", line) for line in lines),
            candidate_pages,
        ):
            for index, line in enumerate(lines):
                level = get_heading_level(line)
                if not level or len(path) < level - 1:
                    continue
                position += 1
                row = {
                    "edition": edition,
                    "position": position,
                    "kind": ("chapter", "part", "subheading")[level - 1],
                }
                row["label"] = re.findall(r"[^\W_]+", line)[level < 3].upper()
                row["heading"], row["chapter_title"] = (
                    (line, extract_title(lines[index + 1 :]))
                    if level == 1
                    else (extract_title(lines[index:]), None)
                )
                path = path[: level - 1] + [row]
                row["parent_position"] = path[-2]["position"] if level > 1 else None
                row.update(
                    zip(
                        ("chapter_heading", "part_heading"),
                        (entry["heading"] for entry in path),
                    )
                )
                chapter_number = word_to_number.get(path[0]["label"], path[0]["label"])
                if level == 3 and chapter_number.isdigit():
                    row["section_prefix"] = (
                        f"{chapter_number}{path[1]['label']}{row['label']}."
                    )
                rows.append(row)
    return rows


def statute_guideline_index(tables):
    rows = []
    index_heading = "INDEX TO GUIDELINES MANUAL"
    for edition, pages in get_pages_by_edition(tables, "sentencing"):
        entries = {}
        for text in dropwhile(lambda text: "APPENDIX A" not in text, pages):
            if entries and index_heading in text:
                break
            statute = None
            for line in lines_of(text):
                guideline_refs = tuple(
                    dict.fromkeys(re.findall(GUIDELINE_REFERENCE_PATTERN, line))
                )
                if re.match(r"\d+\s+U\.S\.C\.\s+§{1,2}\s+.+", line):
                    statute = line
                elif guideline_refs or line in ("APPENDIX A", index_heading):
                    if statute and guideline_refs:
                        entries[statute, guideline_refs] = {
                            "statute_citation": statute,
                            "guideline_sections": list(guideline_refs),
                        }
                    statute = None
        rows += add_edition_positions(edition, entries.values())
    return rows


def plain(markup):
    markup = re.sub("(?s)<!--.*?-->", " ", markup)
    markup = re.sub(
        "<[^>]+>",
        lambda tag: (
            "\n" if re.match(r"(?i)</?(br|p|div|tr|li|h[1-6])\b", tag[0]) else " "
        ),
        markup,
    )
    return collapse_blank_lines(html.unescape(markup))


def parse_statute_divisions(tables):
    """Yield each edition with its chapter headings and non-empty sections."""
    for edition, files in group_files_by_edition(tables).items():
        names = sorted(name for name in files if name.startswith("statutes/"))
        patterns = ("title18.html", "*usc18*.htm*", "*.html", "*.htm")
        source_file = first(
            name
            for pattern in patterns
            for name in names
            if fnmatchcase(name.split("/")[-1], pattern)
        )
        parts = re.split(
            r'(?is)<h([1-4]) class="([^"]+)">(.*?)</h\1>', files.get(source_file) or ""
        )
        state = {
            "document_title": f"Title 18 United States Code ({parse_edition_year(edition)})",
            "path": f"{edition}/{source_file}",
        }
        divisions = []
        for css_class, heading, body in zip(
            map(str.lower, parts[2::4]),
            map(plain, parts[3::4]),
            map(plain, parts[4::4]),
        ):
            state_updates = {
                "usc-title-head": {"document_title": heading},
                "part-head": {"part_heading": heading, "chapter_heading": None},
                "chapter-head": {"chapter_heading": heading},
            }
            state = state | state_updates.get(css_class, {})
            if css_class == "chapter-head":
                divisions.append(state)
            elif css_class == "section-head" and body:
                citation = (
                    "18 U.S.C. § "
                    + re.split(r"[.\]]", heading.partition("§")[2])[0].strip()
                    if "§" in heading
                    else None
                )
                entry_id = f"title18-section|{parse_edition_year(edition)}|{citation or slugify(heading)}"
                divisions.append(
                    state
                    | {
                        "section_heading": heading,
                        "text": body,
                        "citation": citation,
                        "entry_id": entry_id,
                    }
                )
        yield edition, divisions


def statute_sections(tables):
    sections = [
        add_edition_positions(
            edition, [division for division in divisions if "text" in division]
        )
        for edition, divisions in parse_statute_divisions(tables)
    ]
    return sum(sections, [])


def statute_chapters(tables):
    rows = []
    for edition, divisions in parse_statute_divisions(tables):
        chapters = {}
        for division in divisions:
            chapter_id = f"title18-chapter|{parse_edition_year(edition)}|{slugify(division.get('chapter_heading') or 'unscoped')}"
            chapter = chapters.setdefault(
                chapter_id, {**division, "chapter_id": chapter_id, "entry_ids": []}
            )
            chapter["entry_ids"] += [division["entry_id"]] if "text" in division else []
            chapter["section_count"] = len(chapter["entry_ids"])
        rows += add_edition_positions(edition, chapters.values())
    return rows


def statute_chunks(tables):
    rows = []
    heading_columns = {
        "Document": "document_title",
        "Part": "part_heading",
        "Chapter": "chapter_heading",
        "Section": "section_heading",
    }
    for row in statute_sections(tables):
        headings = {
            name: row[column]
            for name, column in heading_columns.items()
            if row.get(column)
        }
        text = (
            "".join(f"{name}: {heading}\n" for name, heading in headings.items())
            + "\n"
            + row["text"]
        )
        row = {
            **row,
            "semantic_path": " > ".join(headings.values()),
            "source_year": parse_edition_year(row["edition"]),
        }
        rows += split_into_chunks(
            f"usc_title18|{row['path']}|{row['semantic_path']}",
            text,
            row["section_heading"],
            row,
        )
    return rows


def parse_xml_roots(tables, name):
    for edition, files in group_files_by_edition(tables).items():
        try:
            yield edition, ElementTree.fromstring(files.get(name) or "")
        except ElementTree.ParseError:
            continue


def text_of(element, path="."):
    match = element.find(path)
    return (
        None
        if match is None
        else collapse_blank_lines(
            " ".join(filter(None, map(str.strip, match.itertext())))
        )
        or None
    )


def append_subtree(rows, edition, element, parent, get_child_tag, extract_fields):
    """Append an element's subtree to an edition's rows. Rows link to their ``parent`` and ``children``."""
    node = {
        "edition": edition,
        "position": len(rows) + 1,
        "parent": parent,
        "element": element,
        **extract_fields(element),
    }
    node["parent_position"], node["depth"] = (
        (parent["position"], parent["depth"] + 1) if parent else (None, 0)
    )
    rows.append(node)
    node["children"] = [
        append_subtree(rows, edition, child, node, get_child_tag, extract_fields)
        for child in element.findall(get_child_tag(element))
    ]
    node["child_count"] = len(node["children"])
    return node


def lineage(node):
    return lineage(node["parent"]) + [node] if node else []


def flatten_subtree(node):
    return [node] + [
        descendant
        for child in node["children"]
        for descendant in flatten_subtree(child)
    ]


def note_groups(element):
    groups = [
        (group.tag, list(filter(None, map(text_of, group.iter("note")))))
        for group in element
        if group.tag in NOTE_TAGS
    ]
    return [(tag, notes) for tag, notes in groups if notes]


def code_tree_nodes(tables):
    nodes = []
    for edition, root in parse_xml_roots(tables, "tabular.xml"):

        def extract_fields(
            element, title=text_of(root, "introduction/introSection/title")
        ):
            sorted_groups = sorted(
                note_groups(element), key=lambda group: NOTE_TAGS.index(group[0])
            )
            return {
                "document": title or "Code list",
                "kind": element.tag,
                "code": (
                    element.get("id")
                    if element.tag == "section"
                    else text_of(element, "name")
                ),
                "description": text_of(element, "desc"),
                "notes": [
                    f"{tag}: {note}" for tag, notes in sorted_groups for note in notes
                ],
            }

        rows = []
        for chapter in root.findall("chapter"):
            append_subtree(
                rows,
                edition,
                chapter,
                None,
                lambda element: "section" if element.tag == "chapter" else "diag",
                extract_fields,
            )
        nodes += rows
    return nodes


def code_tree_chunks(tables):
    def format_label(node):
        return f"{node['code'] or ''} {node['description'] or ''}"

    def render_chunk(header, chunk_root):
        lines = []
        for node in flatten_subtree(chunk_root):
            lines.append(format_label(node).strip())
            lines += [
                f"{' ' * (node is not chunk_root)}{tag}: {' | '.join(notes)}"
                for tag, notes in note_groups(node["element"])
            ]
        return collapse_blank_lines(header + "\n\n" + "\n".join(lines))

    rows = []
    for category in [node for node in code_tree_nodes(tables) if node["depth"] == 2]:
        chapter, section = (node["description"] or "" for node in lineage(category)[:2])
        header, chunk_roots = (
            f"Document: {category['document']}\nChapter: {chapter}\nSection: {section}",
            [category],
        )
        if (
            len(render_chunk(header, category)) > MAX_CHUNK_CHARS
            and category["children"]
        ):
            header, chunk_roots = (
                f"{header}\nParent code: {format_label(category)}",
                category["children"],
            )
        for chunk_root in chunk_roots:
            path = " > ".join(
                [
                    chapter,
                    section,
                    *(node["code"] or "" for node in lineage(chunk_root)[2:]),
                ]
            )
            rows.append(
                build_chunk(
                    f"tabular|{category['edition']}/tabular.xml|{path}",
                    render_chunk(header, chunk_root),
                    **chunk_root,
                    semantic_path=path,
                )
            )
    return rows


def term_index_nodes(tables):
    nodes = []
    for edition, root in parse_xml_roots(tables, "index.xml"):
        rows = []
        for letter in root.findall("letter"):

            def extract_fields(
                element,
                raw_letter=text_of(letter, "title"),
                title=text_of(root, "title"),
            ):
                tags = {
                    "title": "title",
                    "code": "code",
                    "see": "see",
                    "see_also": "seeAlso",
                }
                common_fields = {
                    "document": title or "Term index",
                    "written_letter": raw_letter,
                    "letter": raw_letter and raw_letter.upper(),
                }
                return common_fields | {
                    name: text_of(element, tag) for name, tag in tags.items()
                }

            for term in letter.findall("mainTerm"):
                append_subtree(
                    rows, edition, term, None, lambda element: "term", extract_fields
                )
        nodes += rows
    for node in nodes:
        node["term_path"] = " > ".join(
            filter(None, (ancestor["title"] for ancestor in lineage(node)))
        )
    return nodes


def term_index_chunks(tables):
    def format_term(node):
        references = ", ".join(
            f"{name}={node[name]}" for name in ("code", "see", "see_also") if node[name]
        )
        return f"{node['title'] or ''} {references and f'({references})'}".strip()

    rows = []
    for main_term in [node for node in term_index_nodes(tables) if node["depth"] == 0]:
        letter = main_term["written_letter"] or ""
        title = main_term["title"] or ""
        header = f"Document: {main_term['document']}\nLetter: {letter}\nMain term: {title}\n\n"
        candidates = [
            (
                chunk_root,
                collapse_blank_lines(
                    header + "\n".join(map(format_term, flatten_subtree(chunk_root)))
                ),
            )
            for chunk_root in [main_term, *main_term["children"]]
        ]
        for chunk_root, text in (
            candidates[1:]
            if len(candidates[0][1]) > MAX_CHUNK_CHARS and main_term["children"]
            else candidates[:1]
        ):
            path = " > ".join(
                [
                    main_term["written_letter"] or "",
                    *(node["title"] or "" for node in lineage(chunk_root)),
                ]
            )
            fields = {
                **chunk_root,
                "code": chunk_root["code"] or main_term["code"],
                "semantic_path": path,
            }
            rows.append(
                build_chunk(
                    f"index|{main_term['edition']}/index.xml|{path}", text, **fields
                )
            )
    return rows


def term_reference_chains(tables):
    rows = []
    for nodes in group_rows_by(term_index_nodes(tables), "edition").values():
        main_terms_by_title = {
            node["title"].lower(): node
            for node in reversed(nodes)
            if node["depth"] == 0 and node["title"]
        }
        for source_term in [node for node in nodes if node["see"]]:
            visited, term = [], source_term
            while term and term["see"] and term["position"] not in visited:
                visited.append(term["position"])
                term = main_terms_by_title.get(
                    term["see"].split(",")[0].strip().lower()
                )
            row = {
                **source_term,
                "status": (
                    "dangling" if not term else "loop" if term["see"] else "resolved"
                ),
            }
            if row["status"] == "resolved":
                row.update(
                    hops=len(visited),
                    target_position=term["position"],
                    target_title=term["title"],
                    target_code=term["code"],
                )
            rows.append(row)
    return rows


def manual_source_faults(tables):
    faults = []
    usable_pages = group_rows_by(manual_pages(tables), "edition", "manual")
    for edition, files in group_files_by_edition(tables).items():
        faults_by_name = {}
        for name, content in files.items():
            if match := re.fullmatch(
                r"(coding|sentencing)\.(docintel\.json|service\.json|pdf)", name
            ):
                has_pages = match[2] == "pdf" or isinstance(
                    (try_parse_json(content) or {}).get("pages"), list
                )
                faults_by_name[name] = (
                    None if content is not None and has_pages else "unreadable_source"
                )
                faults_by_name[match[1]] = (
                    None if usable_pages[edition, match[1]] else "no_usable_source"
                )
            elif name in ("tabular.xml", "index.xml") and edition not in dict(
                parse_xml_roots(tables, name)
            ):
                faults_by_name[name] = "malformed_xml"
        faults += [
            {"edition": edition, "path": f"{edition}/{name}", "fault": fault}
            for name, fault in faults_by_name.items()
            if fault
        ]
    return faults


def upsert_index(tables, incoming_chunks, source_types):
    existing_by_id = {
        row["chunk_id"]: {**row, "action": "kept"}
        for row in tables["search_chunks"]
        if row["source_type"] in source_types
    }
    incoming_by_id = {
        row["chunk_id"]: row
        for row in sorted(incoming_chunks, key=lambda row: row["position"])
    }
    return list(
        (
            existing_by_id
            | {
                key: {
                    **row,
                    "action": "updated" if key in existing_by_id else "inserted",
                }
                for key, row in incoming_by_id.items()
            }
        ).values()
    )


def coding_index_build(tables):
    incoming_chunks = (
        coding_guideline_chunks(tables)
        + code_tree_chunks(tables)
        + term_index_chunks(tables)
    )
    return upsert_index(tables, incoming_chunks, ("guidelines", "tabular", "index"))


def legal_index_build(tables):
    return upsert_index(
        tables,
        sentencing_manual_chunks(tables) + statute_chunks(tables),
        ("ussg", "usc_title18"),
    )
