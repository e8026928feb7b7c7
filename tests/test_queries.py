"""Test catalog queries against their reference SQL and check their physical plans."""

import inspect

import pytest

from farelake.queries import steps
from farelake.queries.catalog import QUERIES, TOPICS, sql_of
from tests.compare import (
    assert_matches_sql,
    check_queries,
    get_physical_plan,
    recorded_plans,
)

FORBIDDEN_PLAN_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


@pytest.fixture(params=TOPICS, ids=lambda topic: topic.__name__.rpartition(".")[2])
def queries(request):
    return [
        query for query in QUERIES.values() if inspect.getmodule(query) is request.param
    ]


def test_results_match_sql_on_sample_data(spark, sample_dir, queries, subtests):
    def check(query):
        assert_matches_sql(query(spark, sample_dir), sql_of(query), sample_dir)

    check_queries(filter(sql_of, queries), check, subtests)


def test_edge_case_data_with_hot_key_splitting(
    spark, awkward_dir, as_if_large, queries, subtests
):
    def check(query):
        result = query(spark, awkward_dir)
        if sql_of(query):
            assert_matches_sql(result, sql_of(query), awkward_dir)
        else:
            result.toArrow()

    with recorded_plans(spark) as plans:
        check_queries(queries, check, subtests)
    assert len(plans) >= len(queries)
    assert not {
        operator
        for operator in FORBIDDEN_PLAN_OPERATORS
        for plan in plans
        if operator in plan
    }


def test_empty_tables(spark, empty_dir, queries, subtests):
    def check(query):
        result = query(spark, empty_dir)
        if sql_of(query):
            assert_matches_sql(result, sql_of(query), empty_dir)
        else:
            assert result.collect() == []

    check_queries(queries, check, subtests)


def test_reports_prune_unused_columns(spark, sample_dir, settings):
    settings("spark.sql.maxMetadataStringLength", 1000)
    plan = get_physical_plan(steps.daily_by_fare(spark, sample_dir))
    assert "fare_int" in plan
    assert "card_number_var" not in plan and "no_body_var" not in plan
    assert plan.count("Exchange") == 2
