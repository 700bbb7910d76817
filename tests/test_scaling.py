"""Tests that the project's custom data skew handling does not change results."""

import json
import random
from collections import Counter
from statistics import median

import duckdb
import numpy as np
import pytest
from casewright.dockets.bundles import build_docket_bundles
from casewright.operators.keyed import salted_lookup_join
from casewright.session import BROADCAST_SETTINGS
from tests.brute_force import texts
from tests.odd_rows import make_file_rows
from tests.support import (
    NO_COALESCE_SETTINGS,
    assert_same_rows,
    collect_rows,
    settings,
    create_table_df,
)


def test_salted_lookup_join_balances_partitions_and_preserves_duplicate_rows(spark):
    skewed_df = spark.range(60_000).selectExpr("if(id % 3 = 0, -1, id) as key")
    lookup_df = spark.range(-1, 30_000).selectExpr("int(id) as key", "id as value")
    no_broadcast_settings = dict.fromkeys(BROADCAST_SETTINGS, "-1")
    with settings(spark, NO_COALESCE_SETTINGS | no_broadcast_settings):
        actual = collect_rows(
            salted_lookup_join(skewed_df, lookup_df, ["key"]).selectExpr(
                "*", "spark_partition_id() as task"
            )
        )
    partition_sizes = Counter(row["task"] for row in actual).values()
    assert max(partition_sizes) < 2 * median(partition_sizes)
    assert_same_rows(
        actual, collect_rows(skewed_df.join(lookup_df, "key", "left")), ["key", "value"]
    )


@pytest.mark.parametrize("budget", [130, 3000])
def test_skewed_docket_bundles_match_sequential_reference(spark, budget):
    rng = random.Random(4)
    files = make_file_rows(
        {
            f"cases/text/{number % 60 if number % 2 else 0}/{number}.docintel.json": json.dumps(
                {
                    "source_file_name": "n",
                    "source_pdf_path": "p",
                    "full_text": "".join(rng.choices(["a", " " * 45], k=number % 7)),
                }
            )
            for number in range(600)
        }
    )
    with settings(spark, NO_COALESCE_SETTINGS):
        bundles_df = build_docket_bundles(
            create_table_df(spark, "source_files", files), budget
        )
    assert_same_rows(
        collect_rows(bundles_df), texts.docket_bundles({"source_files": files}, budget)
    )
