import pytest
from pyspark.sql import functions as F

from bazaar.sources import read_table
from bazaar.sources.jdbc import flatten_options, nest_options
from oracle import spark_rows


def test_option_lists_round_trip(spark, sf001):
    """Flattening products into option rows and nesting them again gives the same table,
    for products whose lists are in option-row id order (as the database keeps them)."""
    products = read_table(spark, sf001, "products")
    ordered = products.filter(
        (F.coalesce(F.col("colors"), F.array()) == F.sort_array(F.coalesce(F.col("colors"), F.array())))
        & (F.coalesce(F.col("sizes"), F.array()) == F.sort_array(F.coalesce(F.col("sizes"), F.array()))))
    # a product with empty lists comes back with NULL lists: the database has no rows for it
    norm = ordered.withColumn("colors", F.when(F.size("colors") > 0, F.col("colors"))).withColumn(
        "sizes", F.when(F.size("sizes") > 0, F.col("sizes")))
    flat, colors, sizes = flatten_options(norm)
    back = nest_options(flat, colors, sizes)
    assert sorted(spark_rows(back)) == sorted(spark_rows(norm))
    assert ordered.count() > 0.9 * products.count()


def test_publish_marker_written_last(spark, scratch_dir):
    from bazaar.plans.run import Run
    from bazaar.sources import is_published

    run = Run(spark, "unit", run_dir=f"{scratch_dir}/run")
    run.save("a", spark.range(3))
    assert not is_published(spark, run.dir)
    run.commit()
    assert is_published(spark, run.dir)


def test_json_log_round_trip(spark, sf0001, scratch_dir):
    """The log written as JSON lines reads back to the same rows with the declared types."""
    from bazaar.sources import read_log_file, read_requests, write_table

    log = read_requests(spark, sf0001)
    path = write_table(log, f"{scratch_dir}/log-json", "json")
    back = read_log_file(spark, path, "json")
    assert back.schema == log.schema
    assert sorted(spark_rows(back)) == sorted(spark_rows(log))


def test_json_log_with_a_wrong_type_fails(spark, scratch_dir):
    import pytest

    from bazaar.sources import read_log_file

    path = f"{scratch_dir}/bad.json"
    with open(path, "w") as f:
        f.write('{"seq": "not-a-number", "ts": "2026-11-02T10:00:00", "kind": "click"}\n')
    with pytest.raises(Exception):
        read_log_file(spark, path, "json").collect()


@pytest.mark.parametrize("drift", [lambda log: log.drop("term"), lambda log: log.withColumn("score", F.col("score").cast("string"))],
                         ids=["missing", "retyped"])
def test_one_drifted_file_rejects_the_log(spark, sf0001, scratch_dir, drift):
    from bazaar.sources import read_requests
    from bazaar.sources.requests import SchemaMismatch

    log = read_requests(spark, sf0001).limit(20)
    path = f"{scratch_dir}/requests.parquet"
    log.coalesce(1).write.parquet(path)
    assert read_requests(spark, scratch_dir).count() == 20
    drift(log).coalesce(1).write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatch):
        read_requests(spark, scratch_dir)
