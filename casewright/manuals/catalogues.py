"""Registry of the manuals' catalogues, so that jobs can share them by name."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable

from pyspark.sql import DataFrame

from casewright.manuals import (
    code_tree,
    coding_contents,
    coding_guidelines,
    pages,
    sentencing,
    sentencing_contents,
    statutes,
    term_index,
)
from casewright.operators.frames import union_by_name
from casewright.plans.lineage import checkpoint_frame
from casewright.sources.tables import Tables

# Maps each catalogue name to its builder and dependencies.
CATALOGUE_BUILDERS: dict[str, tuple[Callable[..., DataFrame], tuple[str, ...]]] = {
    "coding_pages": (
        lambda files: pages.extract_manual_pages(files, "coding"),
        ("files",),
    ),
    "sentencing_pages": (
        lambda files: pages.extract_manual_pages(files, "sentencing"),
        ("files",),
    ),
    "code_nodes": (code_tree.code_nodes, ("files",)),
    "term_nodes": (term_index.term_nodes, ("files",)),
    "coding_sections": (coding_guidelines.guideline_sections, ("coding_pages",)),
    "coding_contents": (coding_contents.contents_entries, ("coding_pages",)),
    "coding_slices": (coding_contents.contents_slices, ("coding_pages",)),
    "sentencing_sections": (sentencing.guideline_catalogue, ("sentencing_pages",)),
    "sentencing_contents": (sentencing_contents.contents_tree, ("sentencing_pages",)),
    "statute_index": (sentencing_contents.statute_index, ("sentencing_pages",)),
    "statute_outline": (statutes.statute_outline, ("files",)),
    "statute_sections": (statutes.statute_sections, ("statute_outline",)),
    "statute_chapters": (statutes.statute_chapters, ("statute_outline",)),
}


class Catalogues:
    """Lazily builds the catalogues in ``CATALOGUE_BUILDERS`` from ``files``, e.g. ``catalogues["code_nodes"]``.

    With ``reuse``, a catalogue is computed and checkpointed on first access, which benefits jobs that read it
    several times. Catalogues available in ``saved`` are loaded from there instead of being built.
    """

    def __init__(
        self, files: DataFrame, reuse: bool = False, saved: Tables | None = None
    ):
        self._ready = {"files": files}
        self._reuse = reuse
        self._saved = saved

    def __getitem__(self, name: str) -> DataFrame:
        if not self._has(name):
            self._ready[name] = (
                checkpoint_frame(self._plan(name)) if self._reuse else self._plan(name)
            )
        return self._ready[name]

    def all_of(self, *names: str) -> list[DataFrame]:
        """Return the named catalogues, checkpointing shared dependencies so they are parsed only once."""
        dependency_counts = Counter(
            dependency
            for name in names
            if not self._has(name)
            for dependency in CATALOGUE_BUILDERS[name][1]
        )
        for dependency, count in dependency_counts.items():
            if count > 1 and not self._has(dependency):
                self._ready[dependency] = checkpoint_frame(self._plan(dependency))
        return [self[name] for name in names]

    def _has(self, name: str) -> bool:
        """Return whether the catalogue is available without building it, loading it from ``saved`` if needed."""
        if name not in self._ready and self._saved is not None and name in self._saved:
            self._ready[name] = self._saved[name]
        return name in self._ready

    def _plan(self, name: str) -> DataFrame:
        if self._has(name):
            return self._ready[name]
        builder, dependencies = CATALOGUE_BUILDERS[name]
        return builder(*map(self._plan, dependencies))


def find_source_errors(files: DataFrame) -> DataFrame:
    """Return the ``edition``, ``path`` and ``fault`` of every error that excludes a manual from the catalogues."""
    return union_by_name(
        [
            pages.find_page_errors(files),
            code_tree.find_code_tree_errors(files),
            term_index.find_term_index_errors(files),
        ]
    )
