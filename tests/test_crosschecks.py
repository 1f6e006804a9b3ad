"""Check that each query expressible in SQL matches its reference SQL and has a scalable plan."""

from importlib.resources import files

import pytest

from tests.helpers import assert_matches_sql, assert_scalable_plan, settings
from tillhouse.crosscheck import load_crosscheck_sql
from tillhouse.named_queries import QUERIES
from tillhouse.operators import skew

STATEMENTS = sorted(
    (package, file.name.removesuffix(".sql"))
    for package in ("plans", "reports", "streaming")
    for file in (files(f"tillhouse.{package}") / "sql").iterdir()
    if file.name != "definitions.sql"
)


@pytest.mark.parametrize(("package", "name"), STATEMENTS)
def test_query_matches_reference_sql(spark, data_dir, package, name):
    result_df = QUERIES[name](spark, data_dir)
    assert_matches_sql(result_df, data_dir, load_crosscheck_sql(package, name))
    assert_scalable_plan(result_df)


@pytest.mark.parametrize(
    ("package", "name"),
    [
        ("plans", "gold_avg_order_value"),
        ("plans", "gold_incremental_refresh"),
        ("reports", "customer_history"),
        ("reports", "customer_identity_groups"),
        ("reports", "customer_rfm_scores"),
        ("reports", "order_overview"),
        ("reports", "ticket_threads"),
        ("reports", "time_to_first_ticket"),
    ],
)
def test_query_matches_reference_sql_with_skew_handling(
    spark, tangled_dir, monkeypatch, package, name
):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 2)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = QUERIES[name](spark, tangled_dir)
        assert_matches_sql(result_df, tangled_dir, load_crosscheck_sql(package, name))
