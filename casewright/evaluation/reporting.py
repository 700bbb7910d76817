"""Write scores to a run report, using the same format for recorded and live runs."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from casewright.evaluation import coding
from casewright.sources.reports import RunReport, Summary, count_by_value

LEVEL_SCORERS = ("exact_match", "non_empty")
CODE_SCORERS = tuple(coding.SCORERS.values())


def report_scores(
    report: RunReport,
    scored_df: DataFrame,
    key: str,
    scorers: Sequence[str],
    **facts: Any,
) -> Summary:
    """Write scored rows, one result per row and scorer, and mean scores. ``scored_df`` should be checkpointed."""
    numeric_scores = scored_df.select(
        key, *(col(scorer).cast("double") for scorer in scorers)
    )
    report.add_rows(
        "scorer_results", numeric_scores.unpivot(key, list(scorers), "scorer", "value")
    )
    return report.finish(
        rows=report.add_rows("rows", scored_df),
        **count_by_value(scored_df, "status", ("ok", "error")),
        means=scored_df.agg(*(coding.mean(scorer).alias(scorer) for scorer in scorers))
        .first()
        .asDict(),
        **facts,
    )


def report_ranking(report: RunReport, ranking: DataFrame, stage: str) -> int:
    """Write the screening or final stage of a ``variant_ranking`` result and return the variant count."""
    rank_col = {"screening": "stage1_rank", "final": "final_rank"}[stage]
    stage_ranking = ranking.select(
        "run_id", "prompt_variant", "finalist", rank_col, f"{stage}.*"
    )
    return report.add_rows(f"{stage}_ranking", stage_ranking)
