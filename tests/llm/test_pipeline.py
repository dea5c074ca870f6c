"""The corpus pipeline's stages on made-up documents."""

import random

from pyspark.sql import functions as F

import corpus_pipeline
from bazaar.llm import mixing
from bazaar.llm.storage import stored


def test_training_order_survives_until_the_last_stage(spark):
    rng = random.Random(1)
    rows = [(i, " ".join(f"w{rng.randrange(999)}" for _ in range(rng.randint(1, 40))), "en", f"s{i % 4}", 9) for i in range(900)]
    docs = stored(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int").repartition(4), "made-up")
    plan = mixing.mix_plan(docs).select("doc_id", F.explode("positions").alias("at"))
    want = [r.doc_id for r in plan.orderBy("at").collect()]
    mixed = stored(corpus_pipeline.mix_sources(spark, docs, ""), "mixed")
    assert mixed.columns == docs.columns
    got = corpus_pipeline.tokenise(spark, mixed, "").select("training_position", "doc_id").orderBy("training_position").collect()
    assert [r.training_position for r in got] == list(range(len(want)))
    assert [r.doc_id for r in got] == want
