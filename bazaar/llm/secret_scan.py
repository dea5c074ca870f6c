"""Secret scans that read every text version only once.

A version's identity is the SHA-256 of its text.  The ledger, a Parquet folder, holds what each
version of each rule has found in each text.  A scan reads only texts that the ledger lacks for some
current rule, adds its findings, and joins the ledger back to all paths that hold the texts.
"""

from __future__ import annotations

import re
import uuid

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import path_exists, table_path, work_root
from .storage import stored

# Kind of secret: version of the rule, pattern, group that must be long enough, and that length.
# Raise the version with any change, so that all texts are scanned for that kind again.
RULES = {
    "assign": (1, r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 8),
    "access": (1, r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (1, r"[0-9a-f]{32,}", 0, 32),
    "pem": (1, r"-----BEGIN [A-Z ]*PRIVATE KEY-----", 0, 1),
}
BASE_KINDS = ("assign", "access", "hex")
SPANS = "array<struct<start: int, end: int>>"
FINDINGS = f"blob binary, kind string, version int, spans {SPANS}"


def find_spans(text: str, kind: str) -> list[dict[str, int]]:
    """Spans of one kind in code points, end exclusive, leftmost first and without overlaps."""
    _, pattern, group, least = RULES[kind]
    return [{"start": m.start(), "end": m.end()} for m in re.finditer(pattern, text, re.ASCII)
            if m.end(group) - m.start(group) >= least]


def unscanned(blobs: DataFrame, ledger: str) -> DataFrame:
    """``blob, kinds``: for each text, the kinds whose current rule hasn't seen it."""
    spark = blobs.sparkSession
    rules = F.array(*[F.struct(F.lit(k).alias("kind"), F.lit(r[0]).alias("version")) for k, r in RULES.items()])
    pairs = blobs.select("blob", F.explode(rules).alias("rule")).select("blob", "rule.*")
    if path_exists(spark, ledger):
        pairs = pairs.join(spark.read.schema(FINDINGS).parquet(ledger), ["blob", "kind", "version"], "left_anti")
    return pairs.groupBy("blob").agg(F.collect_set("kind").alias("kinds"))


def scan_new(versions: DataFrame, ledger: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Bring ``ledger`` up to date with all texts; returns ``doc_id, blob`` of every row.

    Null texts count as empty.  Of the rows that hold a text, one is read.
    """
    texts = versions.select(F.col(id_col).alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text")).withColumn(
        "blob", F.unhex(F.sha2("text", 256)))
    paths = stored(texts.select("doc_id", "blob"), "paths")
    holders = paths.groupBy("blob").agg(F.min("doc_id").alias("holder"))
    todo = holders.join(unscanned(holders.select("blob"), ledger), "blob").withColumnRenamed("blob", "new")

    @F.arrow_udf(f"array<struct<kind: string, spans: {SPANS}>>")
    def scan(texts: pa.Array, kinds: pa.Array) -> pa.Array:
        span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
        return pa.array([[{"kind": k, "spans": find_spans(t.as_py(), k)} for k in ks.as_py()] for t, ks in zip(texts, kinds)],
                        pa.list_(pa.struct([("kind", pa.string()), ("spans", pa.list_(span))])))

    version = F.create_map(*[F.lit(x) for k, r in RULES.items() for x in (k, r[0])])
    found = texts.join(todo, texts["doc_id"].eqNullSafe(todo["holder"]) & (texts["blob"] == todo["new"])).select(
        "blob", F.explode(scan("text", "kinds")).alias("x"))
    found.select("blob", "x.kind", version[F.col("x.kind")].alias("version"), "x.spans").write.mode("append").parquet(ledger)
    return paths


def secrets(versions: DataFrame, ledger: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, findings`` for every row: ``findings`` lists ``start, rank, kind, end`` in this order.

    ``rank`` is the kind's place in ``RULES``.  Texts without secrets have an empty list.
    """
    paths = scan_new(versions, ledger, id_col, text_col)
    known = paths.sparkSession.read.schema(FINDINGS).parquet(ledger).filter("size(spans) > 0")
    rank = F.create_map(*[F.lit(x) for i, k in enumerate(RULES) for x in (k, i)])
    current = F.create_map(*[F.lit(x) for k, r in RULES.items() for x in (k, r[0])])
    spans = known.filter(F.col("version") == current[F.col("kind")]).select("blob", "kind", F.explode("spans").alias("s"))
    found = spans.groupBy("blob").agg(F.array_sort(F.collect_set(F.struct(
        F.col("s.start").alias("start"), rank[F.col("kind")].alias("rank"), "kind", F.col("s.end").alias("end")))).alias("findings"))
    return paths.join(found, "blob", "left").select("doc_id", F.coalesce(
        "findings", F.array().cast("array<struct<start: int, rank: int, kind: string, end: int>>")).alias("findings"))


def spans_text(findings: Column) -> Column:
    """Findings as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")


def documents_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every row of ``documents``, with a ledger of this run's own."""
    ledger = f"{work_root(spark)}/llm/ledger-{uuid.uuid4().hex}"
    found = secrets(spark.read.parquet(table_path(root, "documents")), ledger)
    counts = [F.expr(f"size(filter(findings, f -> f.kind = '{kind}'))").cast("long").alias(f"n_{kind}") for kind in BASE_KINDS]
    base = F.filter("findings", lambda f: f["kind"].isin(*BASE_KINDS))
    return found.select("doc_id", *counts, F.sha2(spans_text(base), 256).alias("base_sha256"),
                        spans_text(F.col("findings")).alias("spans"))
