"""Two-stage agent that generates review artifacts: it analyses a docket's bundle, then extracts the case facts."""

from __future__ import annotations

import time
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, substring_index

from casewright.baselines.agent_loop import (
    AGENTIC_STEPS,
    MODEL_BATCH_SIZE,
    Agent,
    as_traces,
)
from casewright.baselines.resources import Manual, manual_tools
from casewright.functions.json_compaction import compacted
from casewright.operators.frames import union_by_name
from casewright.operators.plugins import BACKOFF_SECONDS, Plugin
from casewright.plans.lineage import checkpoint_frame
from casewright.review.artifacts import ALLOWED_LABELS
from casewright.traces.replies import with_parsed_answer
from casewright.traces.runs import MAX_ATTEMPTS

_ALLOWED_LABELS_TEXT = "; ".join(
    f"{name} is one of {', '.join(values)}" for name, values in ALLOWED_LABELS.items()
)
INSTRUCTIONS = {
    "review_stage1": (
        "Reconstruct how this docket's total offense level was calculated, checking each guideline with the cite tool."
        " Reply with one JSON object: docket_id, docket_support_status, queue_label, final_total_offense_level,"
        " selected_documents (document_id, source_file_name, document_role, why_selected) and offense_level_steps"
        " (step_name, claim, guideline_reference, proposed_adjustment, included_in_total_offense_level, justification,"
        f" support_strength, sentencing_evidence, guideline_support). {_ALLOWED_LABELS_TEXT}."
    ),
    "review_stage2": (
        "List every fact that this docket's documents establish, leaving out personal details and anything about the"
        " sentencing calculation. Reply with one JSON object whose case_facts each have fact, source_document,"
        " evidence_excerpt and support_strength."
    ),
}


def _run_stage(
    agent: Agent, dockets_df: DataFrame, inputs: Column, run_id: str
) -> DataFrame:
    """Run one stage and return its traces with the parsed ``answer``, retrying only dockets that have no answer."""
    attempt_dfs, pending_df = [], dockets_df
    for attempt in range(1, MAX_ATTEMPTS + 1):
        traces_df = with_parsed_answer(
            as_traces(
                checkpoint_frame(agent.converse(pending_df, inputs)),
                agent.experiment,
                run_id,
                attempt,
            )
        )
        attempt_dfs.append(traces_df)
        pending_df = traces_df.filter("answer is null").select(*dockets_df.columns)
        if pending_df.isEmpty():
            break
        # Retry with a batch size of 1 so one failing docket cannot fail the others in its batch.
        agent = replace(agent, batch_size=1)
        time.sleep(BACKOFF_SECONDS * attempt)
    return union_by_name(attempt_dfs)


def review_dockets(
    bundles: DataFrame,
    manual: Manual,
    model: Plugin,
    run_id: str,
    *,
    max_steps: int = AGENTIC_STEPS,
    batch_size: int = MODEL_BATCH_SIZE,
) -> DataFrame:
    """Run both review stages on the bundles and return one trace per attempt.

    A docket is retried if its conversation fails, hits the step limit or ends without a JSON object, up to
    ``MAX_ATTEMPTS`` attempts in total. Only dockets with a first-stage analysis proceed to the second stage.
    """
    tools = manual_tools(manual.catalogues, ["cite"])
    analysis_agent, extraction_agent = (
        Agent(
            stage,
            instructions,
            model,
            tools,
            max_steps,
            batch_size,
            attempts=1,
            edition=manual.edition,
        )
        for stage, instructions in INSTRUCTIONS.items()
    )
    dockets_df = bundles.selectExpr("docket_id as case_id", "docket_id", "case_summary")
    year = (
        substring_index(lit(manual.edition), "/", -1)
        .try_cast("int")
        .alias("guideline_year")
    )
    stage1_df = _run_stage(
        analysis_agent, dockets_df, struct("docket_id", year, "case_summary"), run_id
    )
    analysis = compacted(col("braced"))["compact_json"].alias("analysis")
    analysed_df = (
        stage1_df.filter("answer is not null")
        .select(*dockets_df.columns, analysis)
        .fillna({"analysis": "{}"})
    )
    stage2_df = _run_stage(
        extraction_agent,
        analysed_df,
        struct("docket_id", "case_summary", "analysis"),
        run_id,
    )
    return union_by_name([stage1_df, stage2_df]).drop(
        "case_summary", "analysis", "answer", "braced", "reply_status"
    )
