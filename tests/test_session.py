"""Tests that the library's Spark defaults do not override explicit session configuration."""

from casewright.plans.audit import get_physical_plan
from casewright.session import BATCH_SETTINGS, tune_session, use_small_batches
from casewright.sources.tables import Tables


def test_exploded_small_table_is_not_broadcast_from_size_estimate(spark):
    session = tune_session(spark.newSession())
    exploded_df = session.range(1).selectExpr("explode(sequence(id, 10000000)) as id")
    assert "Broadcast" not in get_physical_plan(exploded_df.join(exploded_df, "id"))


def test_tune_session_preserves_user_config(spark):
    session = spark.newSession()
    user_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "3",
    }
    for key, value in user_conf.items():
        session.conf.set(key, value)
    tune_session(session)
    assert {key: session.conf.get(key) for key in user_conf} == user_conf
    assert (
        session.conf.get("spark.sql.adaptive.autoBroadcastJoinThreshold", None) is None
    )


def test_use_small_batches_preserves_user_batch_size(spark):
    session, (key,) = spark.newSession(), BATCH_SETTINGS
    session.conf.set(key, "8m")
    use_small_batches(session)
    assert session.conf.get(key) == "8m"


def test_table_resolver_preserves_session_tuning(spark):
    session = spark.newSession()
    initial_conf = session.conf.getAll
    Tables(session)
    assert {key for key, _ in session.conf.getAll.items() - initial_conf.items()} <= {
        "spark.sql.variant.allowDuplicateKeys"
    }
