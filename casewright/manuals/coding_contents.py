"""Parse the coding guidelines' table of contents (TOC) and extract the body text for each entry.

Scanning splits TOC lines: a marker such as "a." can appear on its own, several lines before its title. These markers
are queued and assigned to the next titles that have no marker.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    desc,
    element_at,
    exists,
    explode,
    flatten,
    get,
    greatest,
    inline,
    last,
    lit,
    posexplode,
    replace,
    rtrim,
    size,
    struct,
    transform,
    upper,
    when,
)

from casewright.functions.arrays import (
    empty_array,
    collect_ordered,
    count_leading_true,
    paginate,
)
from casewright.functions.text import (
    extract_or_null,
    concat_text,
    matches,
    slugify,
    normalise_quotes,
    split_lines,
)
from casewright.manuals.editions import edition_year, edition_row_number
from casewright.manuals.pages import heading_level, explode_page_lines
from casewright.operators.frames import union_by_name, with_columns_evaluated_once
from casewright.operators.outline import forward_fill_heading, running_window
from casewright.plans.lineage import checkpoint_frame

FIRST_CONTENTS_PAGE, LAST_CONTENTS_PAGE = 2, 7
MAX_HEADING_LINES = 4

# Title prefix pattern for each level, top level first.
LEVEL_PATTERNS = (
    r"(?:Section|Appendix) ",
    r"[A-Z]\.",
    r"\d+\.",
    r"[a-z]\.",
    r"\d+\)",
    r"[a-z]\)",
)
# Matches a line that contains only a marker.
MARKER_PATTERN = r"^(?:(?:\d+|[A-Za-z])[.)]|(?:Section|Appendix) [IVXLC]+\.?)$"
# Capture the title label used to build dotted aliases.
LABEL_PATTERNS = (
    r"^Section\s+([IVXLC]+)\b",
    r"^Appendix\s+([A-Z])\b",
    r"^(\d+|[A-Za-z])[.)]",
)

_TITLE_START_PATTERN = r"^(?:Section|Appendix|(?:\d+|[A-Za-z])[.)])"


def _clean_pages(pages: DataFrame) -> DataFrame:
    """Split each page into ``lines``, normalising quotes and removing the running footer."""

    def is_footer(line: Column) -> Column:
        return line.eqNullSafe(col("year_footer")) | matches(line, r"^Page \d+ of \d+$")

    pages_with_footer = with_columns_evaluated_once(
        pages, year_footer=concat_text("FY ", edition_year())
    )
    lines = F.filter(
        split_lines(normalise_quotes("text")), lambda line: ~is_footer(line)
    )
    return with_columns_evaluated_once(pages_with_footer, lines=lines).select(
        "edition", "page_number", "lines"
    )


def _strip_trailing(text: Column, characters: str) -> Column:
    return rtrim(text, lit(characters))


def _group_toc_lines(pages: DataFrame) -> DataFrame:
    """Group consecutive TOC ``lines``, ending each group at a page number, which becomes its ``target_page``."""
    toc_pages = pages.filter(
        col("page_number").between(FIRST_CONTENTS_PAGE, LAST_CONTENTS_PAGE)
    )
    is_group_end = col("closes")
    return (
        explode_page_lines(toc_pages, col("lines"))
        .withColumn("closes", matches("line", r"^\d+$"))
        .withColumn(
            "group",
            count_if(is_group_end).over(
                running_window("edition", "place", include_current=False)
            ),
        )
        .groupBy("edition", "group")
        .agg(
            F.max(when(is_group_end, col("line").try_cast("int"))).alias("target_page"),
            collect_ordered("line", "place", where=~is_group_end).alias("lines"),
        )
        .filter(col("target_page").isNotNull() & (size("lines") > 0))
    )


def _derive_queue_operations(groups: DataFrame) -> DataFrame:
    """Derive each group's title ``words``, ``own`` marker and queue operation, independently of the queue state."""

    def is_marker(line: Column) -> Column:
        return matches(line, MARKER_PATTERN)

    chapter_offset = count_leading_true(
        transform("lines", lambda line: ~line.startswith("Chapter "))
    )
    has_chapter = exists("lines", lambda line: line.startswith("Chapter "))
    parsed_groups = groups.withColumns(
        {
            "has_chapter": has_chapter,
            "markers": F.filter(
                F.slice("lines", 1, when(has_chapter, chapter_offset).otherwise(1)),
                is_marker,
            ),
            "words": F.filter(
                paginate("lines", when(has_chapter, chapter_offset).otherwise(0)),
                lambda line: ~is_marker(line),
            ),
        }
    )
    operation = struct(
        "target_page",
        "words",
        get("markers", 0).alias("own"),
        (col("has_chapter") | (size("markers") == 0)).cast("int").alias("removes"),
        F.filter("markers", lambda _: size("words") == 0).alias("to_front"),
        paginate("markers", 1).alias("to_back"),
    )
    return parsed_groups.groupBy("edition").agg(
        collect_ordered(operation, "group").alias("moves")
    )


def _parse_toc_entries(clean_pages: DataFrame) -> DataFrame:
    """Parse TOC entries by applying each group's operation to the marker queue in order."""

    def apply_operation(state: Column, operation: Column) -> Column:
        queue = concat(
            operation["to_front"],
            paginate(state["queue"], operation["removes"]),
            operation["to_back"],
        )
        return struct(
            queue.alias("queue"),
            array_append(state["heads"], get(state["queue"], 0)).alias("heads"),
        )

    initial_state = struct(empty_array().alias("queue"), empty_array().alias("heads"))
    groups = (
        _derive_queue_operations(_group_toc_lines(clean_pages))
        .withColumn(
            "heads", aggregate("moves", initial_state, apply_operation)["heads"]
        )
        .select(
            "edition", posexplode(arrays_zip("moves", "heads")).alias("place", "group")
        )
        .select(
            "edition", "place", "group.moves.*", col("group.heads").alias("queue_head")
        )
        .filter(size("words") > 0)
    )
    title = _strip_trailing(concat_ws(" ", coalesce("own", "queue_head"), "words"), ".")
    return (
        with_columns_evaluated_once(groups, title=title)
        .withColumn("level", heading_level(col("title"), LEVEL_PATTERNS))
        .dropna(subset="level")
        .select(
            "edition",
            edition_row_number("place").alias("position"),
            concat_text("guidelines|", col("target_page"), "|", slugify("title")).alias(
                "section_id"
            ),
            "title",
            "level",
            "target_page",
        )
    )


def contents_entries(pages: DataFrame) -> DataFrame:
    """Return one row per TOC entry, with its ``position``, ``title``, ``level`` (1 to 6) and ``target_page``."""
    return _parse_toc_entries(_clean_pages(pages))


def _find_heading_candidates(pages: DataFrame) -> DataFrame:
    """Return the ``wording`` and ``location`` of every short span of lines within a page that starts like a title."""

    def build_candidate(line: Column, index: Column) -> Column:
        heading_lines = F.slice("lines", index + 1, MAX_HEADING_LINES).alias("run")
        line_number = (col("lines_before") + index + 1).cast("int").alias("line_number")
        return when(
            matches(line, _TITLE_START_PATTERN), struct(line_number, heading_lines)
        )

    def join_heading_lines(_: Column, last_index: Column) -> Column:
        return _strip_trailing(array_join(F.slice("run", 1, last_index + 1), " "), ".")

    line_count = size("lines")
    return (
        pages.withColumn(
            "lines_before",
            F.sum(line_count).over(running_window("edition", "page_number"))
            - line_count,
        )
        .select(
            "edition",
            "page_number",
            inline(array_compact(transform("lines", build_candidate))),
        )
        .select(
            "edition",
            "page_number",
            struct("line_number", "page_number").alias("location"),
            explode(transform("run", join_heading_lines)).alias("wording"),
        )
    )


def _locate_entries(entries: DataFrame, pages: DataFrame) -> DataFrame:
    """Add the ``location`` of the first occurrence of each entry's title on or after its target page.

    Entries and heading candidates are unioned and windowed by page to avoid a many-to-many join on repeated titles.
    """
    title = col("title")
    title_variants = array_distinct(
        array(title, replace(title, lit('"')), _strip_trailing(title, ":"))
    )
    entry_variants = entries.select(
        "edition",
        struct(*entries.drop("edition").columns).alias("entry"),
        col("target_page").alias("page_number"),
        explode(title_variants).alias("wording"),
    )
    remaining_pages_window = Window.partitionBy("edition", "wording").orderBy(
        desc("page_number")
    )
    return (
        union_by_name([entry_variants, _find_heading_candidates(pages)])
        .repartition("edition")
        .withColumn("location", F.min("location").over(remaining_pages_window))
        .dropna(subset="entry")
        .groupBy("edition", "entry")
        .agg(F.min("location").alias("location"))
        .select("edition", "entry.*", "location")
    )


def contents_slices(pages: DataFrame) -> DataFrame:
    """Return the ``contents_entries`` with their dotted ``alias`` (e.g. I.B.1.A), body ``text`` and page range.

    An entry's text ends at the location of the next entry of the same or a higher level, or else at the end of the
    manual. Entries whose title is not found in the body have null text.
    """
    pages = checkpoint_frame(_clean_pages(pages))
    entries = _parse_toc_entries(pages)
    levels = range(1, len(LEVEL_PATTERNS) + 1)
    label = upper(
        coalesce(*(extract_or_null("title", pattern) for pattern in LABEL_PATTERNS))
    )
    preceding_window = running_window("edition", "position")
    following_window = running_window(
        "edition", desc("position"), include_current=False
    )
    next_location_by_level = [
        last(when(col("level") <= level, struct("location")), True).over(
            following_window
        )
        for level in levels
    ]
    entries_with_bounds = (
        _locate_entries(entries, pages)
        .withColumn("label", label)
        .withColumn(
            "alias",
            concat_ws(
                ".",
                *(
                    forward_fill_heading("label", level, preceding_window)
                    for level in levels
                ),
            ),
        )
        .withColumn(
            "boundary",
            element_at(array(*next_location_by_level), col("level"))["location"],
        )
    )
    lines_by_edition = pages.groupBy("edition").agg(
        flatten(collect_ordered("lines", "page_number")).alias("lines"),
        F.max("page_number").alias("last_page"),
    )
    start = col("location.line_number")
    end = coalesce("boundary.line_number", size("lines") + 1)
    # Collect entries into one row per edition so the join does not copy the manual's lines for every entry.
    bounds = collect_list(struct(*entries_with_bounds.drop("edition").columns))
    bounds_by_edition = entries_with_bounds.groupBy("edition").agg(
        bounds.alias("bounds")
    )
    return (
        bounds_by_edition.join(lines_by_edition, "edition")
        .selectExpr("edition", "lines", "last_page", "inline(bounds)")
        .select(
            *entries.columns,
            "alias",
            col("location.page_number").alias("page_start"),
            when(
                start.isNotNull(), coalesce("boundary.page_number", "last_page")
            ).alias("page_end"),
            array_join(
                F.slice("lines", start, greatest(end - start, lit(0))), "\n"
            ).alias("text"),
        )
    )
