"""Stream state by key equals one replay in seq order, and a batch touches only the keys it names."""

import random

import pytest
from pyspark.sql import functions as F

from bazaar.streaming.jobs import Versions
from bazaar.streaming.keyed import KeyedTables

TRAILS = "name string, trail string"


def _append(seen):
    """A step whose result shows the order of commands: each adds its seq to its name's trail."""

    def step(commands, tables, save):
        trails = tables["trails"]
        seen.append(({r["name"] for r in trails.collect()}, sorted(r["seq"] for r in commands.collect())))
        told = commands.groupBy("name").agg(F.concat_ws(",", F.transform(
            F.sort_array(F.collect_list("seq")), lambda s: s.cast("string"))).alias("more"))
        return {"trails": trails.join(told, "name", "full").select("name", F.concat_ws(",", "trail", "more").alias("trail"))}

    return step


@pytest.mark.parametrize("gather_every", [2, 32])
def test_batches_in_any_order_equal_one_replay(spark, tmp_path, gather_every):
    rng = random.Random(gather_every)
    base = spark.createDataFrame([("a", "start"), ("quiet", "start")], TRAILS)
    state = KeyedTables(Versions(spark, str(tmp_path)), {"trails": base}, F.col("name"), gather_every)
    log = [(seq, rng.choice("abcd")) for seq in range(1, 31)]
    rng.shuffle(log)
    for batch_id in range(5):
        state.apply(spark.createDataFrame(log[batch_id * 6:batch_id * 6 + 6], "seq long, name string"), batch_id, _append([]))
    want = {"a": ["start"], "quiet": ["start"]}
    for seq, name in sorted(log):
        want.setdefault(name, []).append(str(seq))
    assert {r["name"]: r["trail"] for r in state.latest("trails").collect()} == {k: ",".join(v) for k, v in want.items()}


def test_a_late_command_replays_only_its_key(spark, tmp_path):
    base = spark.createDataFrame([("a", "start"), ("b", "start")], TRAILS)
    state, seen = KeyedTables(Versions(spark, str(tmp_path)), {"trails": base}, F.col("name")), []
    for batch_id, rows in enumerate([[(2, "a"), (3, "b")], [(4, "b")], [(1, "a")]]):
        state.apply(spark.createDataFrame(rows, "seq long, name string"), batch_id, _append(seen))
    assert seen == [({"a", "b"}, [2, 3]), ({"b"}, [4]), ({"a"}, [1, 2])]
    assert {tuple(r) for r in state.latest("trails").collect()} == {("a", "start,1,2"), ("b", "start,3,4")}


def test_missing_state_is_an_error(spark, tmp_path):
    state = KeyedTables(Versions(spark, str(tmp_path)), {"trails": spark.createDataFrame([], TRAILS)}, F.col("name"))
    assert state.latest("trails").count() == 0
    with pytest.raises(FileNotFoundError):
        state.apply(spark.createDataFrame([(1, "a")], "seq long, name string"), 3, _append([]))
