"""Loading the request log and auditing the state snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import audit as ops
from ..schemas import KNOWN_KINDS, REQUESTS, STATE_KEYS
from ..sources import read_requests, read_table
from .run import Run


def ingest_requests(spark: SparkSession, root: str, run: Run | None = None) -> DataFrame:
    """Read the log with its declared schema (a differing file is rejected), drop redelivered
    copies, quarantine unknown kinds, and write one command table per kind (partitioned by kind)."""
    requests = read_requests(spark, root, strict=True)
    run = run or Run(spark, "ingest_requests")
    known, other = ops.split_requests(requests)
    run.save("quarantine", other)
    run.save("copy_report", ops.copy_report(requests))
    saved = run.save("commands", known, partition_by=("kind",))
    run.commit()
    return saved.select(*REQUESTS.fieldNames())


def state_key_audit(spark: SparkSession, root: str, run: Run | None = None) -> DataFrame:
    """Rows, distinct keys, repeated keys and exact repeats of every state table; the rows of
    repeated keys go to a quarantine folder per table."""
    run = run or Run(spark, "state_key_audit")
    out = None
    for name, keys in STATE_KEYS.items():
        df = read_table(spark, root, name)
        run.save(f"quarantine/{name}", ops.repeated_key_rows(df, keys))
        part = ops.key_audit(name, df, keys)
        out = part if out is None else out.unionByName(part)
    saved = run.save("key_audit", out)
    run.commit()
    return saved


_LINES = {"user": "user_id", "product": "product_id", "options": "product_id"}
# What each table refers to, and by which column.
REFERENCES = {
    "search_terms": {"user": "first_user_id"},
    "reviews": {"user": "user_id", "product": "product_id"},
    "product_clicks": {"user": "user_id", "product": "product_id"},
    "cart_lines": _LINES,
    "payments": _LINES,
    "order_lines": _LINES,
    "cancelled_orders": {**_LINES, "order": "order_id"},
    "wishes": _LINES,
    "addresses": {"user": "user_id"},
}


def state_reference_audit(spark: SparkSession, root: str, run: Run | None = None) -> DataFrame:
    """Per table and reference, how many rows name a user, product, order or option that doesn't
    exist; these rows go to a quarantine folder per table, with the broken reference."""
    run = run or Run(spark, "state_reference_audit")
    users, products, order_lines = (read_table(spark, root, name) for name in ("shop_users", "products", "order_lines"))
    out = None
    for name, references in REFERENCES.items():
        df = read_table(spark, root, name)
        rows = run.save(f"quarantine/{name}", ops.dangling_rows(df, references, users, products, order_lines))
        total = df.agg(F.count(F.lit(1)).alias("total_rows"), F.array(*map(F.lit, references)).alias("names"))
        part = total.select(F.lit(name).alias("table_name"), F.explode("names").alias("reference"), "total_rows").join(
            rows.groupBy("reference").agg(F.count(F.lit(1)).alias("dangling")), "reference", "left").select(
            "table_name", "reference", "total_rows", F.coalesce("dangling", F.lit(0)).cast("long").alias("dangling"))
        out = part if out is None else out.unionByName(part)
    saved = run.save("reference_audit", out)
    run.commit()
    return saved


def _audit_sql(name, keys):
    k = ", ".join(keys)
    return (f"select '{name}' as table_name, (select count(*) from {name}) as rows, "
            f"(select count(*) from (select distinct {k} from {name})) as distinct_keys, "
            f"(select count(*) from (select {k} from {name} group by all having count(*) > 1)) as repeated_keys, "
            f"(select count(*) from {name}) - (select count(*) from (select distinct * from {name})) as exact_repeats")


# Reference SQL (DuckDB): DISTINCT and GROUP BY treat NULL key parts as equal, as the audit does.
STATE_KEY_AUDIT_SQL = "\nunion all\n".join(_audit_sql(n, k) for n, k in STATE_KEYS.items())

_BROKEN_SQL = {
    "user": "not exists (from shop_users u where u.user_id = t.{column})",
    "product": "not exists (from products p where p.product_id = t.{column})",
    "order": "not exists (from order_lines o where o.order_id = t.{column})",
    "options": """exists (from products p where p.product_id = t.{column}) and not exists (
        from products p where p.product_id = t.{column} and case p.option_level
            when 3 then list_contains([c.color_id for c in p.colors], t.color_id)
                and list_contains([s.size_id for s in p.sizes], t.size_id)
            when 2 then list_contains([c.color_id for c in p.colors], t.color_id) and t.size_id is null
            when 1 then t.color_id is null and t.size_id is null end)""",
}
STATE_REFERENCE_AUDIT_SQL = "\nunion all\n".join(
    f"select '{name}' as table_name, '{reference}' as reference, (select count(*) from {name}) as total_rows, "
    f"(select count(*) from {name} t where {_BROKEN_SQL[reference].format(column=column)}) as dangling"
    for name, references in REFERENCES.items() for reference, column in references.items())

_KNOWN = ", ".join(f"'{k}'" for k in KNOWN_KINDS)
INGEST_REQUESTS_SQL = f"select distinct * from requests where kind in ({_KNOWN})"
