"""Streams take small files together, and give what a batch run over all rows gives."""

from cartwise import jobs
from cartwise.session import job_folder
from cartwise.sources.tables import SCHEMAS, read_table
from cartwise.streaming import streams
from tests.compare import normalise


def _in_files(spark, source, out, files):
    for name in ("shop_orders", "prior_lines"):
        read_table(spark, source, name).repartition(files).write.parquet(f"{out}/{name}.parquet")
    return str(out)


def test_small_files_share_a_micro_batch(spark, data_root, tmp_path):
    source = _in_files(spark, f"{data_root}/sf0.001", tmp_path, 6)
    found = jobs.streaming_order_time_counts(spark, source)
    orders = read_table(spark, source, "shop_orders").dropDuplicates(["order_id"])
    expected = orders.groupBy("order_dow", "order_hour_of_day").count()
    assert normalise(map(tuple, found.collect())) == normalise(map(tuple, expected.collect()))
    counts = streams.CountStream(spark, job_folder(spark, "streaming_order_time_counts", source), [])
    assert len(counts._finished_epochs()) == 1


def test_batches_of_any_size_give_the_same_counts_and_leave_the_session_as_it_was(spark, data_root, tmp_path):
    source = _in_files(spark, f"{data_root}/sf0.001", tmp_path / "in", 4)
    before = dict(spark.conf.getAll)
    counts = streams.CountStream(spark, str(tmp_path / "out"), ["product_id"])
    counts.run(streams.product_counts(streams.stream_table(spark, source, "prior_lines", batch_size=1)))
    assert len(counts._finished_epochs()) == 4
    assert dict(spark.conf.getAll) == before
    found = counts.current(streams.PRODUCT_COUNTS_SCHEMA).select("product_id", "lines")
    lines = read_table(spark, source, "prior_lines").dropDuplicates(["order_id", "product_id"])
    assert normalise(map(tuple, found.collect())) == normalise(map(tuple, lines.groupBy("product_id").count().collect()))


def test_state_is_written_without_counting_its_keys(spark, data_root, tmp_path):
    setting, seen = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows", []
    counts = streams.order_time_counts(streams.stream_table(spark, f"{data_root}/sf0.001", "shop_orders"))

    def look(rows, _):
        rows.count()  # a micro-batch must be read
        seen.append(rows._jdf.sparkSession().conf().get(setting, "true"))

    writer = counts.writeStream.outputMode("update").foreachBatch(look)
    streams._drain(spark, writer, str(tmp_path))
    assert seen and set(seen) == {"false"}


def _orders(spark, ids, path):
    rows = [(i, i % 3, "prior", 1, i % 7, 8, None if i % 2 else 4.0) for i in ids]
    spark.createDataFrame(rows, SCHEMAS["shop_orders"]).coalesce(1).write.mode("append").parquet(path)


def test_repeated_rows_count_once_across_batches_and_restarts_without_state_of_their_own(spark, tmp_path):
    source, out = f"{tmp_path}/in/shop_orders.parquet", tmp_path / "out"
    for part, ids in enumerate((range(0, 40), range(20, 60), range(10, 80))):
        _orders(spark, [*ids, *ids], source)
        if part:  # the first two files arrive together, in micro-batches of their own
            ingest = streams.OrderIngestStream(spark, f"{out}/orders")
            ingest.run(streams.stream_table(spark, f"{tmp_path}/in", "shop_orders", batch_size=1))
            assert ingest.stored().count() == ingest.clean().count() == ids[-1] + 1
            arriving = streams.stream_table(spark, f"{tmp_path}/in", "shop_orders", batch_size=1)
            counts = streams.CountStream(spark, f"{out}/users", ["user_id"])
            counts.run(streams.user_order_stats(streams.first_rows(spark, f"{out}/users", arriving, streams.ORDER_KEY), repeated=False))
            found = {r["user_id"]: r["orders"] for r in counts.current(streams.USER_ORDER_STATS_SCHEMA).collect()}
            assert found == {user: len(range(user, ids[-1] + 1, 3)) for user in range(3)}
    # only the sums per user are kept as state, by one operator
    assert [str(p.relative_to(out)) for p in out.rglob("state/*") if p.is_dir()] == ["users/counts-checkpoint/state/0"]


def test_a_stream_without_files_gives_no_rows(spark, tmp_path):
    for name in ("shop_orders", "prior_lines"):
        (tmp_path / f"{name}.parquet").mkdir()
    assert jobs.streaming_user_order_stats(spark, str(tmp_path)).count() == 0
    assert jobs.streaming_product_counts(spark, str(tmp_path)).count() == 0
