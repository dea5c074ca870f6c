"""Upkeep and reporting jobs over the snapshots and the log."""

import datetime as dt

import pytest

from bazaar.operators.accounts import customer_visits
from bazaar.operators.reviews import recount_reviews
from bazaar.plans import accounts, audit, reviews
from bazaar.plans.run import Run
from oracle import assert_same


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_jobs_match_sql(spark, tables, request):
    root = request.getfixturevalue(tables)
    assert_same(accounts.customer_visits(spark, root), accounts.CUSTOMER_VISITS_SQL, root)
    assert_same(audit.state_reference_audit(spark, root), audit.STATE_REFERENCE_AUDIT_SQL, root)


def test_recounting_again_changes_nothing(spark, sf001):
    run = Run(spark, "refresh_review_counts")
    assert_same(reviews.refresh_review_counts(spark, sf001, run), reviews.REFRESH_REVIEW_COUNTS_SQL, sf001)
    before, after = spark.read.parquet(f"{sf001}/products.parquet"), spark.read.parquet(run.paths["products"])
    assert after.columns == before.columns
    assert after.drop("review_count").exceptAll(before.drop("review_count")).isEmpty() and after.count() == before.count()
    again = recount_reviews(after, spark.read.parquet(f"{sf001}/reviews.parquet"))
    assert again.filter("stored_count <> review_count OR old_rank <> new_rank").isEmpty()


def test_a_gap_of_exactly_the_limit_continues_the_visit(spark):
    start = dt.datetime(2026, 11, 1, 23, 50)
    minutes = [0, 30, 60.001, 91, 200]
    rows = [(7, start + dt.timedelta(minutes=m), "click") for m in minutes]
    visits = customer_visits(spark.createDataFrame(rows, "user_id long, ts timestamp_ntz, kind string"))
    assert sorted(v.requests for v in visits.collect()) == [1, 1, 1, 2]
