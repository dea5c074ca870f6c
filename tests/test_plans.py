"""Plan shape: no Python UDFs, no nested-loop or cartesian joins, filters and columns reach the scans."""

import pytest

from bazaar.plans import  reviews, search
from bazaar.sources import commands, read_requests
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_command_cut_pushes_kind_and_prunes_columns(spark, sf0001):
    df = commands(read_requests(spark, sf0001), "cart_add", "user_id", "product_id", "quantity")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(kind,cart_add)" in plan
    assert "contents" not in plan and "password" not in plan


def test_search_matches_without_nested_loop(spark, sf0001):
    from bazaar.operators.search import term_matches
    from bazaar.sources import read_table

    plan = _plan(term_matches(read_table(spark, sf0001, "search_terms"), read_table(spark, sf0001, "products")))
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan
