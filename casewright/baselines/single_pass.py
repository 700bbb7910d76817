"""Inference step shared by both single-pass baselines: one prediction per case from its retrieved chunks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, expr, struct

from casewright.baselines.agent_loop import MODEL_BATCH_SIZE
from casewright.functions import ColumnOrName
from casewright.functions.arrays import collect_ordered
from casewright.functions.text import or_empty
from casewright.operators.plugins import Plugin, with_plugin_result
from casewright.plans.concurrency import repartition_across_cores
from casewright.search.ranking import context_text

PREDICTION_ATTEMPTS = 4


def with_prediction(
    cases: DataFrame,
    hits: DataFrame,
    predictor: Plugin,
    result_type: str,
    *,
    case_fields: Sequence[ColumnOrName],
    hit_fields: Sequence[str],
    attempts: int = PREDICTION_ATTEMPTS,
) -> DataFrame:
    """Add each case's ranked ``hits``, the predictor's ``result`` or ``error``, and a ``status`` of ok or error.

    Cases are joined to ``hybrid_hits`` output on ``call_id``. The predictor receives only the ``case_fields``, the
    ``hits`` with their ``hit_fields``, and the formatted ``context``, which prevents label leakage.
    """
    retrieved_df = hits.groupBy("call_id").agg(
        collect_ordered(struct(*hit_fields), "rank").alias("hits"),
        context_text().alias("context"),
    )
    inputs_df = cases.join(retrieved_df, "call_id", "left").withColumns(
        {"hits": coalesce("hits", array()), "context": or_empty("context")}
    )
    predictions_df = with_plugin_result(
        repartition_across_cores(inputs_df, "call_id"),
        predictor,
        struct(*case_fields, "hits", "context"),
        result_type,
        batch_size=MODEL_BATCH_SIZE,
        attempts=attempts,
    )
    return predictions_df.withColumn("status", expr("if(error is null, 'ok', 'error')"))
