"""Tests that salting spreads a hot key (a third of all rows) across partitions with AQE disabled."""

from statistics import median

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, spark_partition_id

from casewright.llm.salting import salted_join, with_group_aggregates
from tests.llm.support import collect_tuples
from tests.support import settings

SHUFFLE_JOIN_SETTINGS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def joined_with_sizes(rows):
    return salted_join(
        rows, rows.groupBy("key").agg(F.count("*").alias("group_size")), "key", "id"
    )


@pytest.mark.parametrize(
    "with_sizes",
    [joined_with_sizes, lambda rows: with_group_aggregates(rows, ["key"], "id")],
)
def test_salting_prevents_partition_skew(spark, with_sizes):
    with settings(spark, SHUFFLE_JOIN_SETTINGS):
        result = with_sizes(
            spark.range(9000).withColumn("key", expr("if(id % 3 = 0, -1, id)"))
        )
        partition_sizes = [
            count
            for _, count in collect_tuples(result.groupBy(spark_partition_id()).count())
        ]
        assert collect_tuples(result.groupBy("group_size").count()) == [
            (1, 6000),
            (3000, 3000),
        ]
    assert len(partition_sizes) > 4
    assert max(partition_sizes) < 1.5 * median(partition_sizes)
