"""Streams over a log split into several files equal the batch jobs, also across a restart."""

import os

import pyarrow.parquet as pq
import pytest

from bazaar import streaming
from bazaar.plans import cart, reviews, search
from bazaar.streaming.jobs import Versions
from oracle import spark_rows


def _split_log(root, dest, parts):
    """Cut the log into ``parts`` files by row position; redelivered copies land in later files."""
    table = pq.read_table(os.path.join(root, "requests.parquet"))
    n = table.num_rows
    bounds = [round(i * n / parts) for i in range(parts + 1)]
    paths = []
    for i in range(parts):
        path = os.path.join(dest, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(bounds[i], bounds[i + 1] - bounds[i]), path)
        paths.append(path)
    return paths


def _same(a, b):
    assert sorted(spark_rows(a)) == sorted(spark_rows(b))


@pytest.fixture(scope="module")
def parts(tmp_path_factory):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    staging = str(tmp_path_factory.mktemp("log-parts"))
    return root, _split_log(root, staging, 3)


def _source_with(tmp_path, paths):
    src = tmp_path / "incoming"
    src.mkdir(exist_ok=True)
    for p in paths:
        target = src / os.path.basename(p)
        if not target.exists():
            target.write_bytes(open(p, "rb").read())
    return str(src)


@pytest.mark.parametrize("stream,batch", [
    (streaming.stream_clicks, reviews.apply_clicks),
    (streaming.stream_review_likes, reviews.like_reviews),
    (streaming.stream_searches, search.record_searches),
])
def test_stream_in_batches_equals_batch_job(spark, parts, tmp_path, stream, batch):
    root, paths = parts
    src = _source_with(tmp_path, paths)
    got = stream(spark, root, state=str(tmp_path / "state"), source=src, max_files_per_trigger=1)
    _same(got, batch(spark, root))


def test_cart_stream_survives_restart(spark, parts, tmp_path):
    root, paths = parts
    state = str(tmp_path / "state")
    src = _source_with(tmp_path, paths[:2])
    first = streaming.stream_cart_adds(spark, root, state=state, source=src, max_files_per_trigger=1).count()
    src = _source_with(tmp_path, paths)
    got = streaming.stream_cart_adds(spark, root, state=state, source=src, max_files_per_trigger=1)
    want = cart.add_to_cart(spark, root)
    assert 0 < first < want.count()
    _same(got.select(*want.columns), want)


def test_search_stream_survives_restart(spark, parts, tmp_path):
    root, paths = parts
    state = str(tmp_path / "state")
    streaming.stream_searches(spark, root, state=state, source=_source_with(tmp_path, paths[:1]))
    got = streaming.stream_searches(spark, root, state=state, source=_source_with(tmp_path, paths))
    _same(got, search.record_searches(spark, root))


def test_whole_log_stream_restarts_without_repeats(spark, parts, tmp_path):
    root, paths = parts
    state = str(tmp_path / "state")
    streaming.stream_commands(spark, root, state=state, source=_source_with(tmp_path, paths[:2]))
    out = streaming.stream_commands(spark, root, state=state, source=_source_with(tmp_path, paths))
    seqs = out.select("seq").distinct().count()
    assert out.count() == seqs
    requests = spark.read.parquet(os.path.join(root, "requests.parquet"))
    from bazaar.operators.audit import known_kind

    assert seqs == requests.filter(known_kind()).select("seq").distinct().count()


def test_files_arriving_out_of_order_give_the_same_result(spark, parts, tmp_path):
    """The newest file lands first, the older ones after it: the result is still the seq-order one."""
    root, paths = parts
    state = str(tmp_path / "state")
    src = tmp_path / "incoming"
    src.mkdir()
    for i, p in enumerate(reversed(paths)):
        (src / f"batch-{i}.parquet").write_bytes(open(p, "rb").read())
        streaming.stream_cart_adds(spark, root, state=state, source=str(src))
    got = streaming.stream_cart_adds(spark, root, state=state, source=str(src))
    want = cart.add_to_cart(spark, root)
    _same(got.select(*want.columns), want)


def test_click_stream_on_odd_rows(spark, odd, tmp_path):
    got = streaming.stream_clicks(spark, odd, state=str(tmp_path / "state"))
    _same(got, reviews.apply_clicks(spark, odd))


def test_wish_toggle_stream_equals_batch_across_restart(spark, parts, tmp_path):
    from bazaar.plans import wishes

    root, paths = parts
    state = str(tmp_path / "state")
    streaming.stream_wish_toggles(spark, root, state=state, source=_source_with(tmp_path, paths[:1]))
    got = streaming.stream_wish_toggles(spark, root, state=state, source=_source_with(tmp_path, paths),
                                        max_files_per_trigger=1)
    _same(got, wishes.toggle_wishes(spark, root))


@pytest.mark.parametrize("stream,batch", [
    (streaming.stream_searches, search.record_searches),
    (streaming.stream_review_likes, reviews.like_reviews),
])
def test_streams_on_odd_rows(spark, odd, tmp_path, stream, batch):
    _same(stream(spark, odd, state=str(tmp_path / "state")), batch(spark, odd))


def test_cart_stream_on_odd_rows(spark, odd, tmp_path):
    got = streaming.stream_cart_adds(spark, odd, state=str(tmp_path / "state"))
    want = cart.add_to_cart(spark, odd)
    _same(got.select(*want.columns), want)


def test_missing_version_is_an_error(spark, tmp_path):
    versions, base = Versions(spark, str(tmp_path)), spark.range(2)
    assert versions.previous("counters", 0, base) is base
    versions.write("counters", spark.range(5), 0)
    assert versions.previous("counters", 1, base).count() == 5
    with pytest.raises(FileNotFoundError):
        versions.previous("counters", 2, base)
