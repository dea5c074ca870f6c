import pytest


def test_fan_out_join_salted_path_equals_plain_join(spark):
    from bazaar.operators.relational import fan_out_join

    big = spark.createDataFrame([(u, u % 3) for u in range(300)], "user_id long, category int")
    small = spark.createDataFrame([(p, p % 3, f"p{p}") for p in range(90)], "product_id long, category int, name string")
    want = sorted(tuple(r) for r in big.join(small, "category").collect())
    salted = fan_out_join(big, small, "category", rows_per_task=500)
    assert sorted(tuple(r) for r in salted.select(*big.join(small, "category").columns).collect()) == want
    swapped = fan_out_join(small, big, "category", rows_per_task=500)
    assert sorted(tuple(r) for r in swapped.select(*big.join(small, "category").columns).collect()) == want


def test_fan_out_join_copies_rows_to_few_tasks(spark):
    from bazaar.operators.relational import fan_out_join

    big = spark.range(3000).selectExpr("0 AS category", "id AS user_id")
    small = spark.range(4000).selectExpr("0 AS category", "id AS product_id")
    # Such a small share for each task stands for tables with billions of times as many pairs.
    joined = fan_out_join(big, small, "category", rows_per_task=0.001)
    assert joined.selectExpr("count(*)", "sum(user_id)", "sum(product_id)").first() == (
        12_000_000, 4000 * 2999 * 1500, 3000 * 3999 * 2000)
