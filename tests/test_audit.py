from collections import Counter

import pytest

from bazaar.plans import audit
from bazaar.sources import SchemaMismatch, check_schema
from oracle import assert_same


@pytest.mark.parametrize("root_name", ["sf0.01", "odd"])
def test_audit_and_ingest_match_sql(spark, root_name, sf001, odd):
    root = sf001 if root_name == "sf0.01" else odd
    assert_same(audit.state_key_audit(spark, root), audit.STATE_KEY_AUDIT_SQL, root)
    assert_same(audit.ingest_requests(spark, root), audit.INGEST_REQUESTS_SQL, root)


def test_schema_drift_is_rejected(spark):
    from pyspark.sql import types as T

    from bazaar.schemas import REQUESTS

    retyped = T.StructType([T.StructField(f.name, T.StringType() if f.name == "seq" else f.dataType)
                            for f in REQUESTS.fields])
    with pytest.raises(SchemaMismatch):
        check_schema(retyped)
    with pytest.raises(SchemaMismatch):
        check_schema(T.StructType(REQUESTS.fields[:-1]))
    check_schema(REQUESTS)


def test_repeated_key_rows_keep_copies(spark):
    from bazaar.operators.audit import key_audit, repeated_key_rows

    df = spark.createDataFrame([(1, None, "a"), (1, None, "a"), (1, None, "b"), (2, 5, "c"), (None, None, "d"),
                                (None, None, "d")], "k long, j long, v string")
    q = Counter(tuple(r) for r in repeated_key_rows(df, ["k", "j"]).collect())
    assert q == Counter([(1, None, "a"), (1, None, "a"), (1, None, "b"), (None, None, "d"), (None, None, "d")])
    stats = key_audit("t", df, ["k", "j"]).first()
    assert (stats.rows, stats.distinct_keys, stats.repeated_keys, stats.exact_repeats) == (6, 3, 2, 2)
