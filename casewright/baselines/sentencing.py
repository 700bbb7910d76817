"""The three sentencing baselines: single-pass RAG, a search agent, and an agent that browses the manuals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, expr

from casewright.baselines.agent_loop import AGENTIC_STEPS, TOOL_STEPS, Agent, as_traces
from casewright.baselines.resources import files_for_cases, manual_tools
from casewright.baselines.single_pass import PREDICTION_ATTEMPTS, with_prediction
from casewright.evaluation.case_sources import FLAG
from casewright.evaluation.sentencing import with_level_scores
from casewright.functions.text import trim_to_null
from casewright.lookups.tools import LEGAL_TOOLS
from casewright.manuals.catalogues import Catalogues
from casewright.operators.plugins import Plugin
from casewright.plans.lineage import checkpoint_frame
from casewright.search.requests import MAX_HITS, text_requests
from casewright.search.retriever import Retriever
from casewright.traces.replies import (
    SENTENCING_TOOLS_EXPERIMENT,
    predicted_level,
    prediction_status,
    with_parsed_answer,
)

_TASK = "Work out the total offense level for these case facts under the sentencing guidelines of the case's year."
SEARCHING_INSTRUCTIONS = (
    f"{_TASK} Search the manuals as often as you need. Reply with one JSON object:"
    ' {"predicted_offense_level_total": "...", "supporting_evidence": [...]}.'
)
BROWSING_INSTRUCTIONS = (
    f"{_TASK} Go from the statute of conviction to its guideline section and read it. Reply with one JSON object:"
    ' {"offense_level": <integer>, "justifications": [...]}.'
)


def predict_offense_levels(
    cases: DataFrame,
    retriever: Retriever,
    predictor: Plugin,
    *,
    k: int = MAX_HITS,
    attempts: int = PREDICTION_ATTEMPTS,
) -> DataFrame:
    """Predict and score levels for ``normalise_cases`` output from the top ``k`` chunks of the case year, or any year.

    For each case, the predictor receives ``case_summary``, ``case_year``, ``hits`` and the formatted ``context``, and
    returns the level as a string. If every attempt fails, the case's ``status`` is error.
    """
    cases = checkpoint_frame(
        cases.withColumn("call_id", concat_ws(":", "shape", "docket_id", "case_year"))
    )
    queries_df = cases.select("call_id", "case_summary", "case_year")
    hits_df = retriever.hits(
        text_requests(queries_df, "case_summary", k, col("case_year")), k
    )
    fields = {
        "case_fields": ["case_summary", "case_year"],
        "hit_fields": ["chunk_id", "citation", "text"],
    }
    predictions_df = with_prediction(
        cases, hits_df, predictor, "string", attempts=attempts, **fields
    ).select(
        col("call_id").alias("case_id"),
        "shape",
        "docket_id",
        "case_year",
        "status",
        "error",
        col("hits.chunk_id").alias("chunk_ids"),
        "expected_level",
        trim_to_null("result").alias("predicted_level"),
    )
    return with_level_scores(predictions_df)


def agent_cases(cases: DataFrame) -> DataFrame:
    """Add ``case_id`` and the ``source_year`` search filter to ``load_review_cases`` output, and checkpoint it."""
    return checkpoint_frame(
        cases.selectExpr("*", "docket_id as case_id", "case_year as source_year")
    )


def searching_agent(
    retriever: Retriever, model: Plugin, max_steps: int | None = None
) -> Agent:
    """Build an agent whose only tool is ``search``."""
    tools = {"search": retriever.search}
    return Agent(
        "sentencing_agentic",
        SEARCHING_INSTRUCTIONS,
        model,
        tools,
        max_steps or AGENTIC_STEPS,
    )


def browsing_agent(
    files: DataFrame, cases: DataFrame, model: Plugin, max_steps: int | None = None
) -> Agent:
    """Build an agent with lookup tools for the manual edition matching each case's year."""
    tools = manual_tools(
        Catalogues(files_for_cases(files, cases), reuse=True), LEGAL_TOOLS
    )
    return Agent(
        SENTENCING_TOOLS_EXPERIMENT,
        BROWSING_INSTRUCTIONS,
        model,
        tools,
        max_steps or TOOL_STEPS,
    )


def scored_traces(agent: Agent, cases: DataFrame, run_id: str) -> DataFrame:
    """Run the agent on ``agent_cases`` output and return each trace with its predicted level and scores."""
    conversations_df = agent.converse(
        cases, expr(f"struct(input_case_facts_text as case_facts, case_year, {FLAG})")
    )
    traces_df = with_parsed_answer(
        as_traces(conversations_df, agent.experiment, run_id)
    )
    predictions_df = traces_df.withColumns(
        {"status": prediction_status(), "predicted_level": predicted_level()}
    )
    return with_level_scores(
        predictions_df.drop("input_case_facts_text", "answer", "braced")
    )
