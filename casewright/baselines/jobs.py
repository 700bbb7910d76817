"""Jobs that run a baseline over its cases and write scored rows and a summary.

Agent runs also write their conversations in the ``agent_traces`` schema, for the trace and evaluation jobs.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from casewright.baselines import coding, review, sentencing, stand_ins, sweep, trained
from casewright.baselines.agent_loop import AGENTIC_STEPS, MODEL_BATCH_SIZE, Agent
from casewright.baselines.resources import required_manual
from casewright.baselines.single_pass import PREDICTION_ATTEMPTS
from casewright.clinical.cases import SAMPLE_SEED, chosen_cases, coding_cases
from casewright.dockets.bundles import MAX_SUMMARY_CHARS, build_docket_bundles
from casewright.evaluation import comparison, sentencing_cases
from casewright.evaluation.coding import CODE_LIST_YEAR
from casewright.evaluation.reporting import (
    CODE_SCORERS,
    LEVEL_SCORERS,
    report_ranking,
    report_scores,
)
from casewright.operators.numbering import apply_ordered_limit
from casewright.operators.plugins import Plugin
from casewright.plans.lineage import checkpoint_frame
from casewright.review.generation import GUIDELINE_YEAR
from casewright.review.jobs import generate_artifacts
from casewright.review.store import ARTIFACTS, CURRENT_VERSION, version
from casewright.search.ranking import DIMENSIONS
from casewright.search.requests import CODING_SOURCES, LEGAL_SOURCES, MAX_HITS
from casewright.search.retriever import Retriever
from casewright.sources.layouts import TABLE_SCHEMAS
from casewright.sources.logs import get_distinct_calls
from casewright.sources.reports import RunReport, Summary
from casewright.sources.tables import Tables


def _save_traces(report: RunReport, traces: DataFrame) -> str:
    report.add_rows(
        "agent_traces.parquet",
        traces.to(TABLE_SCHEMAS["agent_traces"].schema),
        "parquet",
    )
    return f"{report.folder}/agent_traces.parquet"


def _report_agent_scores(
    report: RunReport,
    scored_df: DataFrame,
    scorers: Sequence[str],
    **metadata: str | None,
) -> Summary:
    traces_path = _save_traces(report, scored_df)
    scores_df = checkpoint_frame(scored_df.drop("messages_json", "spans"))
    return report_scores(
        report, scores_df, "trace_id", scorers, traces=traces_path, **metadata
    )


def run_coding_rag(
    tables: Tables,
    output: str,
    *,
    predictor: Plugin = stand_ins.retrieved_codes,
    k: int = MAX_HITS,
    attempts: int = PREDICTION_ATTEMPTS,
    dimensions: int = DIMENSIONS,
    cases: Sequence[str] = (),
    sample: int | None = None,
    seed: int = SAMPLE_SEED,
    key_order: bool = False,
    index_name: str | None = None,
    embedder: Plugin | None = None,
) -> Summary:
    """Predict diagnosis codes with single-pass RAG, using the top ``k`` chunks for each note.

    By default, cases come from the logged calls, each with an index name and a query vector of size ``dimensions``.
    Given ``cases`` (hadm_id:subject_id:note_id) or a ``sample`` size, notes are embedded to query ``index_name``.
    """
    report = RunReport(tables, output, "run-coding-rag")
    cohort_df = coding_cases(tables)
    chunks_df = tables["search_chunks"]
    if cases or sample is not None:
        selected_df = chosen_cases(
            cohort_df, cases, sample, None if key_order else seed
        )
        retriever = Retriever(chunks_df, CODING_SOURCES, index_name, embedder)
        scored_df = coding.code_cases(
            selected_df, retriever, predictor, k=k, attempts=attempts
        )
    else:
        calls_df = get_distinct_calls(tables["service_calls"], "code_case")
        scored_df = coding.code_requested_cases(
            calls_df,
            cohort_df,
            chunks_df,
            predictor,
            k=k,
            attempts=attempts,
            dimensions=dimensions,
        )
    return report_scores(
        report, checkpoint_frame(scored_df), "call_id", CODE_SCORERS, k=k
    )


def _build_coding_agent(
    tables: Tables,
    browse: bool,
    model: Plugin | None,
    max_steps: int | None,
    index_name: str | None,
    embedder: Plugin | None,
    edition: str | None,
) -> Agent:
    if browse:
        manual = required_manual(
            tables["source_files"], "code_nodes", CODE_LIST_YEAR, edition
        )
        return coding.browsing_agent(
            manual, model or stand_ins.browsing_coder, max_steps
        )
    retriever = Retriever(tables["search_chunks"], CODING_SOURCES, index_name, embedder)
    return coding.searching_agent(
        retriever, model or stand_ins.searching_coder, max_steps
    )


def run_coding_agent(
    tables: Tables,
    output: str,
    *,
    browse: bool = False,
    model: Plugin | None = None,
    variants: Mapping[str, str] | None = None,
    max_steps: int | None = None,
    index_name: str | None = None,
    embedder: Plugin | None = None,
    edition: str | None = None,
    cases: Sequence[str] = (),
    sample: int | None = None,
    seed: int = SAMPLE_SEED,
    key_order: bool = False,
) -> Summary:
    """Run a coding agent that searches an index or, with ``browse``, browses an edition's manuals.

    Runs on the given ``cases`` (hadm_id:subject_id:note_id), falling back to a ``sample`` and then the whole cohort.
    Each case runs once per entry in ``variants``, which maps prompt variant names to text appended to the instructions.
    The ``edition`` must be readable. It defaults to the first readable edition of 2019, the year of the cohort's codes.
    """
    report = RunReport(tables, output, "run-coding-agent")
    cases_df = coding.agent_cases(
        chosen_cases(coding_cases(tables), cases, sample, None if key_order else seed)
    )
    agent = _build_coding_agent(
        tables, browse, model, max_steps, index_name, embedder, edition
    )
    scored_df = coding.scored_traces(
        agent,
        sweep.with_variants(cases_df, variants) if variants else cases_df,
        report.run_id,
    )
    return _report_agent_scores(report, scored_df, CODE_SCORERS, edition=agent.edition)


def sweep_prompts(
    tables: Tables,
    output: str,
    *,
    variants: Mapping[str, str],
    screening_cases: int = comparison.SCREENING_CASES,
    finalists: int = comparison.FINALISTS,
    browse: bool = False,
    model: Plugin | None = None,
    max_steps: int | None = None,
    index_name: str | None = None,
    embedder: Plugin | None = None,
    edition: str | None = None,
    sample: int | None = None,
    seed: int = SAMPLE_SEED,
) -> Summary:
    """Screen a coding agent's prompt variants on a subset, evaluate the finalists on all cases and report the best.

    The ranking is saved after each stage. The other options are the same as for ``run-coding-agent``.
    """
    report = RunReport(tables, output, "sweep-prompts")
    stage_options = {"screening_cases": screening_cases, "finalists": finalists}
    scored_df = sweep.run_prompt_sweep(
        _build_coding_agent(
            tables, browse, model, max_steps, index_name, embedder, edition
        ),
        coding.agent_cases(chosen_cases(coding_cases(tables), size=sample, seed=seed)),
        variants,
        report.run_id,
        on_screened=lambda ranking_df: report_ranking(report, ranking_df, "screening"),
        **stage_options,
    )
    ranking_df = checkpoint_frame(
        comparison.variant_ranking(scored_df, **stage_options)
    )
    report_ranking(report, ranking_df, "final")
    best = ranking_df.filter("finalist").orderBy("final_rank").first()
    return report.finish(
        best_variant=best.prompt_variant if best else None,
        traces=_save_traces(report, scored_df),
    )


def run_sentencing_rag(
    tables: Tables,
    output: str,
    *,
    predictor: Plugin = stand_ins.retrieved_level,
    k: int = MAX_HITS,
    attempts: int = PREDICTION_ATTEMPTS,
    index_name: str | None = None,
    embedder: Plugin | None = None,
    year: int | None = None,
    limit: int | None = None,
) -> Summary:
    """Predict offense levels with single-pass RAG, using chunks from each case's year.

    Reads the ``sentencing_cases`` table (in either schema) if present; otherwise uses the strict and released cases.
    """
    report = RunReport(tables, output, "run-sentencing-rag")
    if "sentencing_cases" in tables:
        cases_df = sentencing_cases.normalise_cases(
            tables["sentencing_cases"], tables.or_empty("docket_lookups"), year
        )
    else:
        cases_df = sentencing_cases.load_all_cases(tables, year)
    cases_df = apply_ordered_limit(
        cases_df, [*sentencing_cases.evaluation_order(), "shape"], limit
    )
    retriever = Retriever(tables["search_chunks"], LEGAL_SOURCES, index_name, embedder)
    scored_df = checkpoint_frame(
        sentencing.predict_offense_levels(
            cases_df, retriever, predictor, k=k, attempts=attempts
        )
    )
    return report_scores(
        report,
        scored_df,
        "case_id",
        LEVEL_SCORERS,
        k=k,
        index_name=retriever.index_name,
    )


def run_sentencing_agent(
    tables: Tables,
    output: str,
    *,
    browse: bool = False,
    model: Plugin | None = None,
    max_steps: int | None = None,
    index_name: str | None = None,
    embedder: Plugin | None = None,
    review_version: int = CURRENT_VERSION,
    dockets: Sequence[str] = (),
    limit: int | None = None,
    supported_years_only: bool = False,
) -> Summary:
    """Predict the review dataset's offense levels with an agent that searches an index or browses the manuals."""
    report = RunReport(tables, output, "run-sentencing-agent")
    cases_df = sentencing_cases.load_review_cases(tables, review_version)
    cases_df = sentencing.agent_cases(
        sentencing_cases.select_cases(cases_df, dockets, limit, supported_years_only)
    )
    if browse:
        model = model or stand_ins.browsing_sentencer
        agent = sentencing.browsing_agent(
            tables["source_files"], cases_df, model, max_steps
        )
    else:
        retriever = Retriever(
            tables["search_chunks"], LEGAL_SOURCES, index_name, embedder
        )
        agent = sentencing.searching_agent(
            retriever, model or stand_ins.searching_sentencer, max_steps
        )
    return _report_agent_scores(
        report, sentencing.scored_traces(agent, cases_df, report.run_id), LEVEL_SCORERS
    )


def run_review_agent(
    tables: Tables,
    output: str,
    *,
    model: Plugin = stand_ins.reviewing_agent,
    review_version: int = CURRENT_VERSION,
    guideline_year: int = GUIDELINE_YEAR,
    dockets: Sequence[str] = (),
    overwrite: bool = False,
    budget: int = MAX_SUMMARY_CHARS,
    batch_size: int = MODEL_BATCH_SIZE,
    max_steps: int = AGENTIC_STEPS,
) -> Summary:
    """Run the review agent on dockets without an artifact, and store the resulting artifacts and dataset rows."""
    report = RunReport(tables, output, "run-review-agent")
    files_df = tables["source_files"]
    bundles_df = build_docket_bundles(files_df, budget, dockets=dockets)
    if not overwrite:
        existing_df = (
            tables.or_empty(ARTIFACTS)
            .filter(version() == review_version)
            .select("docket_id")
            .distinct()
        )
        bundles_df = bundles_df.join(existing_df, "docket_id", "left_anti")
    manual = required_manual(files_df, "sentencing_sections", guideline_year)
    agent_options = {"max_steps": max_steps, "batch_size": batch_size}
    traces_path = _save_traces(
        report,
        review.review_dockets(
            bundles_df, manual, model, report.run_id, **agent_options
        ),
    )
    resolver = Tables(
        tables.spark,
        tables.folder,
        tables.store,
        {**tables.sources, "agent_traces": traces_path},
    )
    generation_summary = generate_artifacts(
        resolver,
        report.folder,
        review_version=review_version,
        guideline_year=guideline_year,
        dockets=dockets,
        overwrite=overwrite,
    )
    return report.finish(
        edition=manual.edition, traces=traces_path, generation=generation_summary
    )


def _report_model_scores(
    report: RunReport, predictions_df: DataFrame, scores_df: DataFrame
) -> Summary:
    test_scores = {row.predictor: row.asDict() for row in scores_df.collect()}
    return report.finish(
        cases=report.add_rows("predictions", predictions_df, "parquet"),
        test_scores=test_scores,
    )


def train_code_model(tables: Tables, output: str) -> Summary:
    """Train a diagnosis code model on notes, and report test precision, recall and F1 against a constant baseline."""
    predictions_df = checkpoint_frame(
        trained.predict_codes(
            trained.build_note_cases(tables["discharge_notes"], tables["diagnoses"])
        )
    )
    return _report_model_scores(
        RunReport(tables, output, "train-code-model"),
        predictions_df,
        trained.evaluate_code_model(predictions_df),
    )


def train_level_model(tables: Tables, output: str) -> Summary:
    """Train an offense level model on case facts, and report test MAE and exact match against a constant baseline."""
    predictions_df = checkpoint_frame(
        trained.predict_levels(trained.build_level_cases(tables["review_dataset"]))
    )
    return _report_model_scores(
        RunReport(tables, output, "train-level-model"),
        predictions_df,
        trained.evaluate_level_model(predictions_df),
    )
