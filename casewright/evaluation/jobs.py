"""Jobs that score recorded runs and write their results as JSON."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from casewright.clinical.cases import usable_cases
from casewright.evaluation import coding, comparison, sentencing, sentencing_cases
from casewright.evaluation.comparison import EXPERIMENTS
from casewright.evaluation.reporting import (
    CODE_SCORERS,
    LEVEL_SCORERS,
    report_ranking,
    report_scores,
)
from casewright.operators.keyed import first_per_key
from casewright.plans.lineage import checkpoint_frame
from casewright.review.store import CURRENT_VERSION
from casewright.sources.reports import RunReport, Summary, count_by_value
from casewright.sources.tables import Tables
from casewright.traces.replies import SENTENCING_TOOLS_EXPERIMENT


def _validate_names(
    names: Sequence[str], valid_names: Sequence[str], kind: str
) -> Sequence[str]:
    if unknown_names := [name for name in names if name not in valid_names]:
        raise ValueError(
            f"Unknown {kind}: {', '.join(unknown_names)}. Known are: {', '.join(valid_names)}."
        )
    return names


def _get_experiment_traces(
    tables: Tables, experiments: Sequence[str], valid_names: Sequence[str]
) -> DataFrame:
    return tables["agent_traces"].filter(
        col("experiment").isin(
            *_validate_names(experiments, valid_names, "experiments")
        )
    )


def _report_unscored(report: RunReport, traces: DataFrame, scored_df: DataFrame) -> int:
    trace_keys = traces.select(
        "trace_id", "experiment", "hadm_id", "docket_id"
    ).distinct()
    return report.add_rows(
        "traces_without_case", trace_keys.join(scored_df, "trace_id", "left_anti")
    )


def evaluate_coding(
    tables: Tables, output: str, *, experiments: Sequence[str] = EXPERIMENTS["coding"]
) -> Summary:
    """Score coding traces against the ``coding_cases`` table if it exists, otherwise against ``diagnoses``."""
    traces = _get_experiment_traces(tables, experiments, EXPERIMENTS["coding"])
    if "coding_cases" in tables:
        cases = first_per_key(
            usable_cases(tables["coding_cases"]), ["hadm_id"], ["note_id"]
        )
        expected_df = cases.select("hadm_id", "expected_codes")
    else:
        expected_df = coding.expected_codes(tables["diagnoses"])
    report = RunReport(tables, output, "evaluate-coding")
    scored_df = checkpoint_frame(coding.scored_predictions(traces, expected_df))
    run_count = report.add_rows("run_summaries", coding.run_summaries(scored_df))
    unscored_count = _report_unscored(report, traces, scored_df)
    return report_scores(
        report,
        scored_df,
        "trace_id",
        CODE_SCORERS,
        runs=run_count,
        traces_without_case=unscored_count,
    )


def evaluate_sentencing(
    tables: Tables,
    output: str,
    *,
    experiments: Sequence[str] = sentencing.RETRIEVAL_EXPERIMENTS,
    year: int | None = None,
) -> Summary:
    """Score the retrieval baselines against ``sentencing_cases`` (either schema), falling back to the strict cases."""
    traces = _get_experiment_traces(
        tables, experiments, sentencing.RETRIEVAL_EXPERIMENTS
    )
    if "sentencing_cases" in tables:
        cases = sentencing_cases.normalise_cases(
            tables["sentencing_cases"], tables.or_empty("docket_lookups"), year
        )
    else:
        cases = sentencing_cases.load_strict_cases(tables, year)
    report = RunReport(tables, output, "evaluate-sentencing")
    scored_df = checkpoint_frame(sentencing.score_retrieval_traces(traces, cases))
    run_count = report.add_rows("run_summaries", sentencing.run_summaries(scored_df))
    unscored_count = _report_unscored(report, traces, scored_df)
    return report_scores(
        report,
        scored_df,
        "trace_id",
        LEVEL_SCORERS,
        runs=run_count,
        traces_without_case=unscored_count,
    )


def evaluate_review_dataset(
    tables: Tables,
    output: str,
    *,
    review_version: int = CURRENT_VERSION,
    dockets: Sequence[str] = (),
    limit: int | None = None,
    supported_years_only: bool = False,
) -> Summary:
    """Score the tool-using sentencing baseline on the review dataset, preserving the order of ``dockets``."""
    traces = _get_experiment_traces(
        tables, [SENTENCING_TOOLS_EXPERIMENT], [SENTENCING_TOOLS_EXPERIMENT]
    )
    cases = sentencing_cases.load_review_cases(tables, review_version)
    cases = checkpoint_frame(
        sentencing_cases.select_cases(cases, dockets, limit, supported_years_only)
    )
    report = RunReport(tables, output, "evaluate-review-dataset")
    scored_df = sentencing.score_tool_traces(traces, cases)
    scored_df = checkpoint_frame(
        scored_df.orderBy("requested_at", "trace_id") if dockets else scored_df
    )
    summary_fields = {
        "cases": report.add_rows(
            "cases", sentencing_cases.build_evaluation_records(cases)
        ),
        "years": count_by_value(
            cases, "year_status", ("matched", "mapped", "ambiguous", "missing")
        ),
        "traces_without_case": _report_unscored(report, traces, scored_df),
    }
    return report_scores(report, scored_df, "trace_id", LEVEL_SCORERS, **summary_fields)


def compare_baselines(
    tables: Tables,
    output: str,
    *,
    experiments: Sequence[str] = (),
    skip_domains: Sequence[str] = (),
) -> Summary:
    """Evaluate and summarise the given experiments (all six by default). Skipped domains require no tables."""
    valid_names = [name for names in EXPERIMENTS.values() for name in names]
    selected_names = (
        _validate_names(experiments, valid_names, "experiments") or valid_names
    )
    skipped = _validate_names(skip_domains, list(EXPERIMENTS), "domains")
    domains = [
        domain
        for domain, names in EXPERIMENTS.items()
        if domain not in skipped and set(names) & set(selected_names)
    ]
    if not domains:
        raise ValueError("No experiment is left to evaluate.")
    report = RunReport(tables, output, "compare-baselines")
    rows = (
        comparison.compute_baseline_results(tables, domains)
        .filter(col("experiment").isin(*selected_names))
        .collect()
    )
    results = {row.experiment: row.asDict() for row in sorted(rows)}
    for experiment, result in results.items():
        report.add_json(experiment, result)
    return report.finish(results=results)


def rank_prompt_variants(
    tables: Tables,
    output: str,
    *,
    screening_cases: int = comparison.SCREENING_CASES,
    finalists: int = comparison.FINALISTS,
) -> Summary:
    """Rank the prompt variants of every sweep and write the screening and final rankings."""
    report = RunReport(tables, output, "rank-prompt-variants")
    traces = tables["agent_traces"].dropna(subset="prompt_variant")
    scored_df = coding.scored_predictions(
        traces, coding.expected_codes(tables["diagnoses"])
    )
    ranking = checkpoint_frame(
        comparison.variant_ranking(scored_df, screening_cases, finalists)
    )
    report_ranking(report, ranking, "screening")
    return report.finish(variants=report_ranking(report, ranking, "final"))
