"""Rows at the edges of every rule, which the tests add to the sample tables.

All of them, the notes, case facts, model replies, chat turns and broken files included, are made up for the tests.
"""

import json
from datetime import UTC, datetime, timedelta
from itertools import count

START = datetime(2025, 3, 1, tzinfo=UTC)
EDITION = "manuals/odd/2019"
NBSP = "\N{NO-BREAK SPACE}"


def minutes(number):
    return START + timedelta(minutes=number)


def make_rows(columns, *values):
    return [dict(zip(columns.split(), row)) for row in values]


def make_file_rows(contents):
    return [
        {"file_path": path, "modified_at": START, "size_bytes": 1, "content": text}
        for path, text in contents.items()
    ]


def vector(*leading):
    return [*map(float, leading)] + [0.0] * (32 - len(leading))


TABULAR_XML = f"""<tabular>
<chapter><name>x1</name><desc>First <i>chapter</i>\t of\r\n\r\n\r\nall</desc>
<codeAlso><note>later kind</note></codeAlso><includes><note> </note><note>earlier kind</note></includes>
<sectionIndex><sectionRef first="a00" last="C9" id="A-C"/><sectionRef first="" last="Z9"/></sectionIndex>
<section id="A-C"><desc>Block</desc><excludes1><note>not this</note></excludes1>
<diag><name>A01</name><desc>Long</desc><includes><note>own note</note></includes>
<diag><name>A01.1</name><desc>{"wide " * 2500}</desc><codeFirst><note>a</note><note>b</note></codeFirst>
<diag><name>A01.1234</name><codeAlso><note>deep</note></codeAlso></diag></diag><diag><desc>Nameless</desc></diag></diag>
<diag><name>a0.1</name><desc>Repeated code</desc></diag>
<diag><name>B02</name><desc>{"leaf " * 2500}</desc></diag></section>
<section id="A-C"/></chapter><chapter/></tabular>"""


def make_main_term_xml(title, see=None, more=""):
    return f"<mainTerm><title>{title}</title>{f'<see>{see}</see>' if see else ''}{more}</mainTerm>"


INDEX = "".join(
    [
        "<index><letter><title>é</title>",
        *(
            make_main_term_xml(f"Link {n}", f" LINK {n + 1} , by site")
            for n in range(21)
        ),
        make_main_term_xml("Link 21", more="<code>Z99</code>"),
        make_main_term_xml("Link 21", more="<code>Y00</code>"),
        make_main_term_xml("Itself", "itself"),
        make_main_term_xml("Tail", "Ring 1"),
        *(make_main_term_xml(f"Ring {n}", f"Ring {(n + 1) % 3}") for n in range(3)),
        make_main_term_xml(
            "Lost",
            "Nowhere",
            "<term><see>Lost</see><term><title>𐐀 <nemod>(x)</nemod></title></term></term>",
        ),
        make_main_term_xml(
            "A|B",
            more="<code>Q1</code>"
            + f"<term><title>{'long ' * 40}</title><seeAlso>Lost</seeAlso></term>" * 80,
        ),
        "</letter><letter><title>S</title>",
        make_main_term_xml("Same", more="<code>A01.1</code>"),
        "</letter></index>",
    ]
)

CODING_PAGES = [
    "a. Before any section\nbody on the cover",
    "3\nSection I. The “rules”\n8\nA.\n8\nFY 2019\nLate marker\n8\n1.\na.\nb.\nChapter 1: First....\n8\nQueued one\n8",
    "noise\n2.\nChapter 2: Drops the head\n9\nNo marker left\n9\n1)\n2)\n9\nTwice:\n9\na) Twice\n9\nPage 3 of 10",
    "B. Not in the body\n9\nC. Back\n1\nAppendix I.\nWrapped over\nlines\n10\nD. Never closed",
    {"page_number": 99},
    None,
    " ",
    "C. Back\nSection I. The rules\nA. Late marker.\n1. Chapter 1: First\na. Queued one\nfirst body\nFY 2018",
    f"second{NBSP}\n2. Chapter 2: Drops the head\ndropped\n1) Twice\na) Twice\nb. Empty\nb. Empty\n"
    f"{'long line ' * 1300}",
    "Appendix I.\nWrapped\nover\nlines..\nthe end",
    "",
]

SENTENCING_PAGES = [
    "2019",
    "TABLE OF CONTENTS\nPart Z - Before any chapter 1\nChapter two\nCivil\nwrongs .. 4\nxii\n7. Outside a part\n"
    "Part A — People 5\n1.\nHarm to\n|6\nignored\n10. Tenth ... 7",
    "carried over\nCHAPTER IV\nRoman\nPART B-Other\n2. No prefix",
    "Ch. 2\nCommentary\nCHAPTER TWO - CONDUCT\nPART A - PEOPLE\n§2A1.1. First\nwrapped title\n"
    "(a) İİ see §2a1.1(B)(1) and 2A1.2\n"
    "12\n=\n§2A1.2(b) is only mentioned\nPart 7 of a sentence\nGuidelines Manual (November 1, 2019)",
    "*\n§2A1.1\nruns on &amp;amp; on &sect 9Z9.9\nAPPLICATION NOTES\n(1) note\n§ 2A1.2 [Deleted]\n"
    "(b) to 2A10.1\n§2A1.3.\nBackground",
    "§2A10.1\nBackground\nback to 2A1.1\n§2A10.1.\n(c) untitled 2A1.1\n§2A1.1. Again\n(d) merged\n2019",
    "".join(f"§3A1.{n}. Step\n(a) next is 3A1.{n + 1}\n" for n in range(1, 12)),
    "APPENDIX A\nsee also the INDEX TO GUIDELINES MANUAL",
    "18 U.S.C. § 111\nno citation\n2A1.1, 2A1.2, 2A1.1\n3A1.1\n18 U.S.C. § 111(a)\n9Z9.9\n"
    "18 U.S.C. § 1111\n18 U.S.C. §§ 111b\n"
    "2A10.1\n18 U.S.C. § 5\nAPPENDIX A\n2A1.1\n18 U.S.C. § 111(a)\n9Z9.9\n18 U.S.C. § 6",
    "2A1.1\n18 U.S.C. § 222(c)\n3A1.2\n7 U.S.C. § 2220\n3A1.3",
    "18 U.S.C. § 7\n2A1.1\nINDEX TO GUIDELINES MANUAL",
]

STATUTES_HTML = f"""<p>front matter</p><h3 class="section-head">[§ 111]</h3>early<!-- <p>hidden</p> -->text&nbsp;
<h1 class="usc-title-head">New &lt;title&gt;</h1><H3 class="CHAPTER-HEAD">Chapter<br>One</H3>
<h3 class="section-head">§222. Long</h3>{f"<p>{'word ' * 799}abc</p>" * 7}<p>{"x" * 12_500}</p><div>tail</div>
<h4 class="note-head">Notes</h4>dropped<h3 class="section-head">§333. Empty</h3><p> </p>
<h2 class="part-head">Part II</h2><h3 class="section-head">No sign</h3><h4>plain</h4><pre>kept</pre>
<h3 class="chapter-head">Empty chapter</h3><h3 class="chapter-head">CHAPTER ONE</h3>
<h3 class="section-head">§222. Again</h3>second<h3 class="section-head">§444.</h3>unlisted"""


def export(text, **fields):
    return json.dumps({"full_text": text, **fields})


FILES = {
    f"{EDITION}/tabular.xml": TABULAR_XML,
    f"{EDITION}/index.xml": INDEX,
    f"{EDITION}/coding.docintel.json": '{"pages": ["complete"]} trailing',
    f"{EDITION}/coding.service.json": json.dumps({"pages": CODING_PAGES}),
    f"{EDITION}/sentencing.docintel.json": '{"pages": ["&nbsp;", {"text": " "}]}',
    f"{EDITION}/sentencing.service.json": None,
    f"{EDITION}/sentencing.pdf": "\f".join(SENTENCING_PAGES),
    f"{EDITION}/statutes/a.html": "leftover",
    f"{EDITION}/statutes/z/my-usc18.html.bak": STATUTES_HTML,
    f"{EDITION}/addenda.txt": (
        f"{NBSP}Add:q9.99 x\r\nDelete:\nRevise from: R1\nRevise to:\nRevise to: R2\nRevise to: R3\nadd: no\n"
        "Revise from: R4"
    ),
    "manuals/odd/1999/tabular.xml": "<tabular><chapter>",
    "manuals/odd/1999/index.xml": None,
    "manuals/odd/1999/addenda.txt": (
        "Add: A1\rAdd: A2\n\n Add: A3\r\nDelete: B1\n  2 additions\r\n3 deletions\n9 additions"
    ),
    "manuals/odd/1999/coding.pdf": " \f ",
    "manuals/odd/1999/statutes/Title18.HTML": "other case",
    "manuals/odd/2019x/addenda.txt": "Add: Q7",
    "cases/pdf/77/new.pdf": f" a \r\n\n{NBSP}\f\f𐐨 b",
    "cases/pdf/77/empty.pdf": "",
    "cases/pdf/77/lost.pdf": None,
    "cases/pdf/77/b.pdf": None,
    "cases/pdf/7x/a.pdf": "text",
    "cases/pdf/loose.pdf": "text",
    "cases/pdf/77/upper.PDF": "text",
    "cases/text/77/a.docintel.json": export(
        "x" * 19_900 + " " * 100 + "y", source_file_name="", page_count="2"
    ),
    "cases/text/77/b.docintel.json": export(
        None, page_count=2.0, content_length=7, pages="none"
    ),
    "cases/text/77/c.docintel.json": export("never reached"),
    "cases/text/78/sub/.docintel.json": export(
        " short ", source_pdf_path="p", pages=[1, 2]
    ),
    "cases/text/78/list.docintel.json": "[1]",
    "cases/text/79/a/b/deep.docintel.json": export("too deep"),
    "cases/text/80/a.docintel.json": None,
    "cases/text/7x/a.docintel.json": export("stray"),
    "releases/odd1/approved.csv": (
        'Output,DOCKET_ID,input\r\n 7 ,1,"a ""b"",\r\n\r\nc"\r\n\r\n9,1,later\n3,2,\n2.0,3,x\n4,+4,5" tall\n5'
    ),
    "releases/odd1/years.json": (
        '[{"Docket_id": 1, "YEAR": " 2019"}, {"Docket_id": "4", "YEAR": 2020, "source": ""}, '
        '{"Docket_id": 4, "YEAR": 2021.0}]'
    ),
    "releases/odd2/approved.csv": "docket_id,input\n1,no level",
    "releases/odd2/years.tsv": "docket_id\tyear\n1\t2019",
    "releases/odd3/approved.csv": None,
}

TOOL_ARGUMENTS = {
    "list_terms": ["É", " é | LINK 2", "é|a|", "éé", "1", "", None],
    "open_term": ["é|A|B", " É|Link 21", "É|Lost", "É|lost", "É|", "Lost", None],
    "list_chapters": [None, "..", "X-1", "b99", "D", "x2"],
    "open_chapter": [" x1 ", "X1", NBSP],
    "open_block": ["A-C", "a-c"],
    "open_code": ["a01", "A 01.1234", "A011239", "A", "B0", "-", None],
    "list_guidelines": [None, "section i.\tthe “", "A", "zzz"],
    "open_guideline": [
        "i",
        " I. a.1. A.",
        "I.A.2.1.A",
        "I.B",
        "I.C",
        "guidelines|9|1-twice",
        "GUIDELINES|9|1-TWICE",
        "",
        None,
    ],
    "open_statute": [
        "title18-chapter|2019|chapter-one",
        "title18-chapter|2019|unscoped",
        "title18-section|2019|18 U.S.C. § 222",
        None,
    ],
    "find_statute": [
        "18 usc 111",
        "18 U.S.C. § 111(z)",
        "18 USC 222",
        "222",
        "§ 222",
        "11",
        "()",
        "(a)",
        None,
    ],
    "open_section": [
        "2a1.1",
        "§ 2A1.2. [Deleted]",
        "USSG|2019|2a10-1",
        "2A1.3",
        "",
        None,
    ],
    "open_subheading": [
        "ussg-subheading|2019|2a1",
        "USSG subheading 2019 2A10.",
        "2A1",
        None,
    ],
    "cite": [
        "see 2a1.1(b)(1).",
        "2A1.1(z)",
        "2A1.2(b)",
        "2A1.2",
        "8B8.8(a)",
        "nothing",
        None,
    ],
}

LEASE_CALLS = make_rows(
    "called_at tool docket_id review_version reviewer_name claim_token review_decision",
    (minutes(0), "release", "900", None, None, "a"),
    (minutes(0), "claim", " 900 ", 0, " Ana ", "a "),
    (minutes(45), "claim", "900", 0, "Bo", "b"),
    (minutes(45.001), "claim", "900", None, "Bo", "b"),
    (minutes(45), "claim", "901", 0, "Ana", "a"),
    (minutes(90.001), "submit", "901", 0, "Ana", None, " Approved "),
    (minutes(91), "claim", "901", 0, "Ana", "a"),
    (minutes(92), "release", "901", 0, None, "b"),
    (minutes(1), "release", "902", 4, None, "b"),
    (minutes(2), "claim", "902", 4, "Bo", "b"),
    (minutes(3), "claim", "903", 4, NBSP, "b"),
    (minutes(3), "submit", None, 4, "ana", None),
    (minutes(3), "submit", "79", 4, " Bo", None, "Rejected "),
    (minutes(4), "claim_next", None, None, " Cy ", " holder "),
    (minutes(5), "claim_next", None, None, "Di", "holder"),
    (minutes(5), "claim_next", None, None, "Di", " "),
)

SEARCH_CALLS = make_rows(
    "argument query_vector source_type source_year max_rows",
    ("ÉTÉ été_𐐀 x2", vector(1, 1)),
    ("same", vector(-1), " USSG ", 2019, 1),
    ("same", vector(), "", None, -3),
    ("?!", vector(1), None, None, 99),
    ("same", vector(float("nan")), "tabular"),
    ("same", vector(1), "other"),
    (NBSP, vector(1)),
)

CASE_CALLS = [
    f" 1 :1:{NBSP}n:1 ",
    "01:1:n:1",
    "2:1:n2",
    "3:1:n3",
    "1:1:",
    "1:x:n",
    "99999999999999999999:1:n",
    "1:1",
    None,
]


def service_calls():
    lookups = [
        {"tool": tool, "argument": argument, "edition": EDITION}
        for tool in TOOL_ARGUMENTS
        for argument in TOOL_ARGUMENTS[tool]
    ]
    paged = [
        {**call, "start_index": start, "max_rows": limit}
        for call in lookups
        if call["argument"] in ("É", "A", "11")
        for start, limit in (
            (1, 2),
            (2**31 - 1, 2**31 - 1),
            (1, 2**31 - 1),
            (0, 0),
            (-1, None),
            (None, -1),
        )
    ]
    homeless = [
        {"tool": tool, "argument": arguments[0]}
        for tool, arguments in TOOL_ARGUMENTS.items()
    ]
    searches = [
        {**call, "tool": "search", "index_name": "odd"} for call in SEARCH_CALLS
    ]
    cases = [
        {
            "tool": "code_case",
            "argument": text,
            "index_name": "odd",
            "query_vector": vector(1),
        }
        for text in CASE_CALLS
    ]
    calls = lookups + paged + homeless + searches + cases + LEASE_CALLS
    return [
        {"call_id": call_id, "called_at": START, **call}
        for call_id, call in zip(count(-1000), calls)
    ]


def artifact(**changes):
    facts = [
        {"fact": f" Took{NBSP} the\nmoney "},
        {"fact": "TOOK THE MONEY"},
        {"fact": "An ENHANCEMENT applies"},
        {"fact": None},
        None,
    ]
    steps = [
        {"proposed_adjustment": 6, "included_in_total_offense_level": True},
        {"included_in_total_offense_level": "true", "support_strength": "weak"},
    ]
    usual = {
        "docket_support_status": " Supported",
        "final_total_offense_level": "06",
        "case_facts": facts,
        "offense_level_steps": steps,
    }
    return json.dumps(usual | changes)


def span(span_id, parent, start, end, span_type, **fields):
    times = {"start_time_unix_nano": start, "end_time_unix_nano": end}
    return {
        "span_id": span_id,
        "parent_span_id": parent,
        "name": f"{span_id}-{start}",
        "span_type": span_type,
        **times,
        **fields,
    }


OUTPUTS = {
    "choices": [
        {
            "message": {
                "content": "𐐨" * 1001,
                "tool_calls": [
                    {"function": {"name": "f"}},
                    {"function": {"arguments": "{}"}},
                ],
            }
        }
    ]
}
SPANS = [
    span(
        "b",
        "a",
        5,
        None,
        '"CHAT_MODEL"',
        outputs=json.dumps(OUTPUTS),
        token_usage='{"input_tokens": null, "prompt_tokens": 3}',
    ),
    span("a", "gone", 5, 9, '""', inputs="𐐨", metadata='{"step": 2, "node": "n"'),
    span("a", "a", None, 9, "TOOL", metadata='{"step": 2, "node": "n"}'),
    span(
        None,
        "b",
        1,
        0,
        "CHAT_MODEL",
        outputs='{"choices": []}',
        token_usage='{"output_tokens": 4}',
    ),
]
MESSAGES = [
    {
        "type": "",
        "role": "user",
        "content": ["a", "", None, {"text": " b"}, {"image": 1}],
    },
    {"name": "n", "tool_calls": [1, 2]},
]


def agent_traces():
    traces = make_rows(
        "experiment state hadm_id docket_id attempt reply",
        (
            "coding_rag",
            "OK",
            1,
            None,
            1,
            '```{"predicted_icd_codes": "q1.1; Q11|--\\rA01.12 3"}```',
        ),
        (
            "coding_rag",
            "OK",
            1,
            None,
            1,
            '{"predicted_icd_codes": ["A01"]} {"second": 1}',
        ),
        (
            "coding_tools",
            "OK",
            1,
            None,
            1,
            '{"predicted_icd_codes": " [\\"Q11\\", null, \\"Q22\\"]", "supporting_evidence": "[\\"a\\"]"}',
        ),
        ("coding_tools", "OK", 1, None, 1, "{'predicted_icd_codes': ['Q11']}"),
        ("coding_tools", "STEP_LIMIT", 1, None, 1, '{"predicted_icd_codes": ["Q11"]}'),
        (
            "coding_agentic",
            "STEP_LIMIT",
            1,
            None,
            1,
            '{"predicted_icd_codes": ["Q11"]}',
        ),
        (
            "coding_agentic",
            "OK",
            None,
            None,
            1,
            '{"predicted_icd_codes": ["A01", "B02"], "supporting_evidence": [" a ", "", null]}',
        ),
        (
            "sentencing_tools",
            "OK",
            None,
            " 77",
            1,
            '{"offense_level": " +06 ", "justifications": ["j"]}',
        ),
        ("sentencing_tools", "OK", None, "77", 1, '{"offense_level": 6.0}'),
        (
            "sentencing_rag",
            "OK",
            None,
            "77",
            1,
            '{"predicted_offense_level_total": 12.0}',
        ),
        (
            "sentencing_rag",
            "OK",
            None,
            "78",
            1,
            '{"predicted_offense_level_total": " "}',
        ),
        ("review_stage1", "OK", None, "78 ", 1, "} no object {"),
        ("review_stage1", "OK", None, "78", 2, artifact()),
        ("review_stage1", "OK", None, "78", 4, artifact(queue_label="too late")),
        ("review_stage2", "ERROR", None, "78", 1, None),
        ("review_stage2", "OK", None, "78", 3, '{"case_facts": [{"fact": "Fresh"}]}'),
        ("review_stage2", "OK", None, "77", 2, "{}"),
    )
    traces[0] |= {
        "spans": SPANS,
        "messages_json": json.dumps(MESSAGES),
        "assessments": [{"rationale": f" 𐐨{NBSP}\n" * 101}],
    }
    traces[1] |= {
        "spans": [],
        "messages_json": '{"role": "user"}',
        "execution_duration_ms": 0,
    }
    return [
        {
            "trace_id": f"odd-{n:02}",
            "run_id": "odd",
            "request_time": minutes(15),
            **trace,
        }
        for n, trace in enumerate(traces)
    ]


EDGE_CASE_ROWS = {
    "browse_calls": make_rows(
        "call_id called_at tool edition",
        (-1, START, "list_statute_chapters", EDITION),
        (-2, START, "list_sentencing_contents", EDITION),
        (-3, START, "list_sentencing_contents", None),
    ),
    "patients": make_rows(
        "subject_id anchor_year anchor_year_group",
        (1, 2150, "2017 to 2018"),
        (2, None, "2018"),
        (3, 2150, "18"),
    ),
    "admissions": make_rows(
        "hadm_id subject_id dischtime",
        *((hadm_id, 1, "2151-12-31") for hadm_id in (1, 2, 3, 4, 5)),
        (1, 1, "2151-12-31T23:59:59"),
        (1, 1, "2152-01-01 00:00:00"),
        (6, 1, "2150-02-30 00:00:00"),
        (6, 1, "2150"),
        (6, 2, "2150-01-01"),
        (6, 3, "2150-01-01"),
    ),
    "diagnoses": make_rows(
        "subject_id hadm_id seq_num icd_code icd_version",
        *(
            (1, 1, seq_num, code, 10)
            for seq_num, code in (
                (2, "q2.2"),
                (None, " . "),
                (1, f"Q1.1{NBSP}"),
                (1, None),
            )
        ),
        *((1, hadm_id, 1, "Q11", 10) for hadm_id in (2, 3, 4, 5, 6, None)),
        (1, 1, 3, "Q999", 9),
        (1, 4, 2, " q9.99", 10),
    ),
    "discharge_notes": make_rows(
        "note_id subject_id hadm_id note_seq text",
        (
            "n:0",
            1,
            1,
            None,
            "Final diagnoses\r\n\r\n;\rDischarge Diagnoses :\n-\ta \t b;\na b\nA b\n -- \nc",
        ),
        (
            "n:1",
            1,
            1,
            7,
            "- FINAL DIAGNOSES -\n" + "\n".join(f'same "{n}" \\' for n in range(14)),
        ),
        ("n2", 1, 2, 1, None),
        ("n3", 1, 3, 1, " \n"),
        ("n4", 1, 4, 1, "Discharge diagnosis:\na\nHospital diagnoses\nFollow up:\nb"),
        ("n6", 1, None, 1, ""),
    ),
    "source_files": make_file_rows(FILES),
    "search_chunks": [
        {"index_name": "odd", "source_path": "p", **chunk}
        for chunk in make_rows(
            "chunk_id source_type source_year text content_vector code chunk_title",
            ("odd-b", "ussg", 2019, "same Same", vector(2), "q1.1", ""),
            ("odd-a", "ussg", 2019, "same same ", vector(1), "Q11"),
            ("odd-𐐨", "ussg", 2020, "Été 𐐨, x2", vector(-1, 3), "-"),
            ("odd-ｚ", "other", None, None, vector(-1, 3), "Z1"),
            ("odd-zero", "tabular", None, "", vector()),
            ("odd-short", "tabular", None, "same", [1.0]),
            ("odd-infinite", "index", None, "x", vector(1, float("-inf"))),
            ("odd-hole", "index", None, "x", [None, *vector(1)[:31]]),
        )
    ],
    "service_calls": service_calls(),
    "review_artifacts": make_rows(
        "docket_id review_version updated_at_utc artifact_json docket_support_status final_total_offense_level",
        (
            "77",
            4,
            "b",
            artifact(extra={"zero": 0, "no": False, "gone": [[" "], {"a": None}]}),
            " SUPPORTED",
            6,
        ),
        ("77", 4, None, artifact(final_total_offense_level=7), "supported", 7),
        ("77", None, "b", artifact(final_total_offense_level=-2)),
        ("77", 0, "a", "{}"),
        ("81", 4, "a", '{"a": {}}', "supported", 1),
        ("82", 4, "a", artifact() + "}", "supported", 1),
        (
            "83",
            4,
            "a",
            artifact(
                final_total_offense_level=6.0, selected_documents={"not": "a list"}
            ),
            "supported",
            1,
        ),
        ("84", 3, "a", artifact(case_facts=[{"fact": "tax\ttable"}])),
        (
            "85",
            3,
            "a",
            artifact(
                offense_level_steps=[
                    {
                        "included_in_total_offense_level": True,
                        "support_strength": " Weak",
                    }
                ]
            ),
        ),
    ),
    "review_decisions": make_rows(
        "docket_id review_version claim_status review_decision reviewer_name "
        "claim_token claimed_at_utc verification_json",
        ("77", 3, " COMPLETED", "Approved ", "", None, None, " not json "),
        ("77", 4, "completed", " Rejected ", " Ana "),
        (
            "78",
            3,
            "completed",
            "approved",
            None,
            None,
            None,
            '{"review_version": 1, "kept": [null, {"a": null}]}',
        ),
        ("81", None, "completed", "approved"),
        ("81", 5, "claimed"),
        ("82", 4, "claimed", None, "Cy", "holder", "2025-03-01T01:15:00+02:00"),
        ("83", 4, "claimed", None, "Cy", "holder", "2025-02-28T23:14:59.999999"),
        ("901", None, "completed"),
        ("901", 0, "available"),
        ("902", 4, "claimed", None, "", "a", "2025-03-01"),
        (" ", 3, "completed", "approved"),
    ),
    "review_dataset": make_rows(
        "docket_id review_version input_case_facts_text ground_truth_offense_level generated_at_utc approved",
        ("77", 4, " old\r\n", 6, "", True),
        ("77", 4, "older", 5),
        ("77", None, "oldest", 4),
        (" 77", 4, "padded", 3),
        ("78", 4, NBSP, 2),
        ("79", 4, "no label", None),
        ("81", 2, '"quoted", \\ and\ttab', 1),
        (" ", 4, "no docket", 1),
    ),
    "docket_lookups": make_rows(
        "docket_id origin case_year acceptance_of_responsibility lookup_status government_sm_doc_id case_facts_summary"
        " offense_level_total charges_or_offense_json",
        (
            " 77",
            "strict",
            2019,
            None,
            None,
            2,
            " facts ",
            "12.0",
            '[" a ", null, "", "b,c"]',
        ),
        ("77", "strict", None, False, None, 1, "facts", "3", "a;|b\nB, a"),
        ("77", "acceptance", 2019, True),
        ("77", "acceptance", 2019, True, "a"),
        ("77", "acceptance", None, True, "b"),
        ("78", "strict", None, None, None, None, " ", " ", "[broken"),
        ("78", "acceptance", 2019, True),
        ("78", "acceptance", 2020, False),
        ("79", "year_map", 1999),
        ("79", "acceptance", 1999, False),
        ("79", "acceptance", 2020, True),
        ("81", "year_map", None, None, "known"),
        (None, "strict", 2019),
    ),
    "agent_traces": agent_traces(),
}

# Tables in which a row never appears twice. The odd rows of all others are added twice.
TABLES_WITHOUT_DUPLICATES = ("patients", "search_chunks", "review_decisions")
