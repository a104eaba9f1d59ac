"""Test that each query with an equivalent SQL statement returns the same results as that statement."""

from functools import partial

import pytest

from gesso.queries import all_queries
from gesso.queries.statements import statement, list_statement_names
from gesso.session import run_in_parallel
from tests.support import assert_matches_sql, create_large_table_session

QUERIES = all_queries()

# Table size only affects the build, insert and refresh steps of these queries, which the drift audit already covers.
QUERIES_SHARING_DRIFT_AUDIT_SQL = (
    "build_analytics_table",
    "build_operational_layer",
    "refresh_warehouse",
    "run_warehouse",
    "ingest_artists",
    "ingest_paintings",
    "preview_analytics",
    "preview_marts",
    "preview_tables",
    "publish_marts",
    "publish_warehouse",
)


@pytest.mark.parametrize("name", list_statement_names())
def test_query_matches_sql_with_small_and_large_table_plans(
    spark, sample_folder, odd_folder, empty_folder, name
):
    def assert_query_matches_sql(session, folder):
        assert_matches_sql(QUERIES[name](session, folder), folder, statement(name))

    large_table_session = create_large_table_session(spark)
    large_table_session.conf.set("spark.sql.shuffle.partitions", "3")
    cases = [
        (spark.newSession(), folder)
        for folder in (sample_folder, odd_folder, empty_folder)
    ]
    if name not in QUERIES_SHARING_DRIFT_AUDIT_SQL:
        cases.append((large_table_session, sample_folder))
    run_in_parallel(
        spark, *(partial(assert_query_matches_sql, *case) for case in cases)
    )


def test_tag_style_rules_match_sql_when_frequent_tags_are_joined(
    as_if_large, sample_folder
):
    rules_df = QUERIES["tag_style_rules"](as_if_large, sample_folder)
    assert_matches_sql(rules_df, sample_folder, statement("tag_style_rules"))
