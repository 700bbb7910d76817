"""Two-stage prompt sweep that finds a coding agent's best prompt without running every variant on every case."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat_ws, explode, lit, map_from_arrays

from casewright.baselines.agent_loop import Agent
from casewright.baselines.coding import scored_traces
from casewright.evaluation.comparison import FINALISTS, SCREENING_CASES, variant_ranking
from casewright.operators.numbering import apply_ordered_limit
from casewright.plans.lineage import checkpoint_frame


def with_variants(cases: DataFrame, variants: Mapping[str, str]) -> DataFrame:
    """Explode each case into one row per ``prompt_variant``, with its ``advice`` and a variant-specific ``case_id``."""
    advice_by_name = map_from_arrays(lit(list(variants)), lit(list(variants.values())))
    exploded_df = cases.select(
        "*", explode(advice_by_name).alias("prompt_variant", "advice")
    )
    return exploded_df.withColumn(
        "case_id", concat_ws(":", "case_id", "prompt_variant")
    )


def run_prompt_sweep(
    agent: Agent,
    cases: DataFrame,
    variants: Mapping[str, str],
    run_id: str,
    *,
    screening_cases: int = SCREENING_CASES,
    finalists: int = FINALISTS,
    on_screened: Callable[[DataFrame], object] | None = None,
) -> DataFrame:
    """Run all variants on the first few ``agent_cases`` and the finalists on the rest, and return the scored traces.

    ``variants`` maps names to text appended to the agent's instructions. ``on_screened`` is called with the
    first-stage ranking before the expensive second stage starts.
    """
    if not variants:
        raise ValueError("A sweep needs at least one prompt variant.")
    screening_ids_df = checkpoint_frame(
        apply_ordered_limit(
            cases.select("hadm_id").distinct(), ["hadm_id"], screening_cases
        )
    )
    screening_df, remaining_df = (
        cases.join(screening_ids_df, "hadm_id", how)
        for how in ("left_semi", "left_anti")
    )
    screening_traces_df = checkpoint_frame(
        scored_traces(agent, with_variants(screening_df, variants), run_id)
    )
    ranking_df = checkpoint_frame(
        variant_ranking(screening_traces_df, screening_cases, finalists)
    )
    if on_screened:
        on_screened(ranking_df)
    top_variants = {
        row.prompt_variant: variants[row.prompt_variant]
        for row in ranking_df.filter("finalist").take(finalists)
    }
    if not top_variants:
        return screening_traces_df
    return screening_traces_df.unionByName(
        scored_traces(agent, with_variants(remaining_df, top_variants), run_id)
    )
