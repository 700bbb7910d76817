"""Screen artifacts for eligibility as labelled cases and filter out facts that would leak the label to a model."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, exists, lower, size, transform, when

from casewright.functions.arrays import distinct_by
from casewright.functions.json_values import list_at, text_at, lenient_integer_at
from casewright.functions.text import collapse_whitespace, concat_text, label, or_empty
from casewright.operators.frames import with_columns_evaluated_once
from casewright.review.artifacts import FACTS, OFFENSE_LEVEL_PATH, STEPS, is_included

# Facts containing these phrases describe the offense level calculation itself and would leak the label.
LABEL_LEAKAGE_PHRASES = (
    "offense level",
    "guideline range",
    "guidelines range",
    "u.s.s.g.",
    "acceptance of responsibility",
    "criminal history category",
    "base offense",
    "total offense",
    "reduction will be appropriate",
    "enhancement",
    "tax table",
    "psr computed",
    "guideline calculation",
    "guidelines computation",
)


def _clean_facts() -> Column:
    """Return the artifact's facts with whitespace collapsed, dropping blank and label-leaking ones.

    Facts are deduplicated case-insensitively, keeping the first occurrence.
    """
    leakage_pattern = "|".join(map(re.escape, LABEL_LEAKAGE_PHRASES))
    normalized_facts = transform(
        list_at("artifact", FACTS),
        lambda fact: collapse_whitespace(text_at(fact, "$.fact")),
    )
    filtered_facts = F.filter(
        normalized_facts,
        lambda fact: (fact != "") & ~lower(fact).rlike(leakage_pattern),
    )
    return distinct_by(filtered_facts, lower)


def screen_artifacts(artifacts: DataFrame) -> DataFrame:
    """Add a screening ``verdict`` for each parsed ``artifact``, plus its label and cleaned facts if eligible."""

    def is_weak(step: Column) -> Column:
        return is_included(step) & (
            label(text_at(step, "$.support_strength")) == "weak"
        )

    offense_level = lenient_integer_at("artifact", OFFENSE_LEVEL_PATH)
    verdict = (
        when(col("artifact").isNull(), "unreadable")
        .when(
            or_empty(label(text_at("artifact", "$.docket_support_status")))
            != "supported",
            "unsupported",
        )
        .when(exists(list_at("artifact", STEPS), is_weak), "weak_step")
        .when(offense_level.isNull(), "no_level")
        .when(size("facts") == 0, "no_facts")
        .otherwise("eligible")
    )
    case_columns = {
        "offense_level": offense_level,
        "fact_count": size("facts"),
        "facts_text": concat_text("- ", array_join("facts", "\n- ")),
    }
    with_facts = with_columns_evaluated_once(artifacts, facts=_clean_facts())
    return with_columns_evaluated_once(with_facts, verdict=verdict).withColumns(
        {
            name: when(col("verdict") == "eligible", value)
            for name, value in case_columns.items()
        }
    )
