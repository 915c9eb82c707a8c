"""Structured Streaming jobs over order and line deliveries.

Each stream reads a table folder (or one table file) with a fixed schema and
merges its micro-batches into a ``RowLog``, which stores a repeated row once.
Rows are compared with those stored before by a join, which takes far less time
a row than looking each one up in a state store. A micro-batch rerun after a
stop changes nothing, so each row lands exactly once.

- ingest streams read the clean table and the quarantine from the stored rows
  by the ingestion rules, so a late conflicting copy or a late order changes the
  result as a batch run over all rows would;
- count streams take the stored rows as a stream of their own. They keep their
  aggregation state in the checkpoint and write the rows that changed in each
  micro-batch (update mode) to ``epoch=<id>/``; a key's current value is its row
  of the highest finished epoch. A micro-batch rerun after a stop rewrites its
  own epoch folder with the same rows.

The aggregation state grows with the number of distinct keys (the inputs carry
no event time that a watermark could bound). It lives in RocksDB, on local disk
and in checkpointed files rather than in executor memory, unless the session
names another state store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwise.sources.ingest import (
    LINE_FIELDS,
    classify_lines,
    classify_orders,
    clean_orders,
    quarantined,
)
from cartwise.sources.rowlog import RowLog
from cartwise.sources.sinks import _fs_exists, is_complete
from cartwise.sources.tables import SCHEMAS, table_path

#: Bytes of files in a micro-batch that is merged into stored rows. Each merge reads the rows stored before, so few large ones are best.
MERGED_AT_ONCE = 1 << 30


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(conf).getFileStatus(hpath).isDirectory()


def stream_table(spark: SparkSession, source_dir: str, name: str, batch_size: int = 128 << 20) -> DataFrame:
    """A file stream over table ``name`` of ``source_dir``.

    The table is a folder of Parquet files (each file a delivery) or a single
    ``<name>.parquet`` file. New files in the folder are picked up by later
    runs. A micro-batch takes files up to ``batch_size`` bytes together, and one at
    least: each has a fixed cost, so small files must not have one of their own.
    """
    path = table_path(source_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxBytesPerTrigger", batch_size)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", path.rsplit("/", 1)[1]).parquet(path.rsplit("/", 1)[0])


_STATE = "spark.sql.streaming.stateStore"
#: A started stream keeps these settings; a resumed one keeps the store that it began with.
STATE_SETTINGS = {
    f"{_STATE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE}.rocksdb.boundedMemoryUsage": "true",
    f"{_STATE}.rocksdb.changelogCheckpointing.enabled": "true",
    # counting the keys would look up each one again before it is written
    f"{_STATE}.rocksdb.trackTotalNumberOfRows": "false",
}


def _drain(spark: SparkSession, writer, checkpoint: str) -> None:
    """Run the stream until the files present at start are processed."""
    own = {} if f"{_STATE}.providerClass" in spark.conf.getAll else STATE_SETTINGS
    before = {k: spark.conf.getAll.get(k) for k in own}
    try:
        for k, v in own.items():
            spark.conf.set(k, v)
        query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def _merge_stream(rows: DataFrame, log: RowLog) -> None:
    """Merge the rows that have arrived since the last call into ``log``."""
    writer = rows.writeStream.foreachBatch(lambda batch, epoch_id: log.merge(batch, epoch_id) and None)
    _drain(log.spark, writer, f"{log.folder}-checkpoint")


def first_rows(spark: SparkSession, folder: str, rows: DataFrame, once: list[str]) -> DataFrame:
    """A stream of those ``rows`` that are the first with their values of ``once``, stored below ``folder``."""
    log = RowLog(spark, f"{folder.rstrip('/')}/first_rows", rows.schema, once, buckets=1, once=once)
    _merge_stream(rows, log)
    if not _fs_exists(spark, log.folder):
        return rows  # nothing has arrived
    return spark.readStream.schema(log.schema).option("maxBytesPerTrigger", MERGED_AT_ONCE).parquet(log.folder)


class OrderIngestStream:
    """Distinct raw order rows, appended exactly once; clean orders and quarantine on read."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.log = RowLog(spark, f"{self.folder}/distinct_rows", SCHEMAS["shop_orders"], ["order_id"], buckets=1)

    def run(self, orders: DataFrame) -> None:
        _merge_stream(orders, self.log)

    def stored(self) -> DataFrame:
        return self.log.stored()

    def clean(self) -> DataFrame:
        return clean_orders(classify_orders(self.stored()))

    def quarantine(self) -> DataFrame:
        return quarantined(classify_orders(self.stored()))


class LineIngestStream:
    """Distinct raw prior lines, appended exactly once.

    A stored line is clean once a prior order with its order_id is known;
    until then it is held. Lines that break a row rule, or that conflict with
    another version of their key, are quarantined; held lines join the
    quarantine as orphans when the order input is final.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.log = RowLog(spark, f"{self.folder}/distinct_rows", SCHEMAS["prior_lines"], ["order_id", "product_id"], buckets=1)

    def run(self, lines: DataFrame) -> None:
        _merge_stream(lines, self.log)

    def stored(self) -> DataFrame:
        return self.log.stored()

    def _classified(self, orders: DataFrame) -> DataFrame:
        tagged = self.stored().withColumn("eval_set", F.lit("prior"))
        return classify_lines(tagged, orders)

    def clean(self, orders: DataFrame) -> DataFrame:
        """Lines whose prior order is among ``orders`` (raw order rows)."""
        return self._classified(orders).filter(F.col("reason").isNull()).select(*LINE_FIELDS)

    def held(self, orders: DataFrame) -> DataFrame:
        """Valid lines still waiting for their order."""
        return self._classified(orders).filter(F.col("reason") == "orphan_line").select(*LINE_FIELDS)

    def quarantine(self, orders: DataFrame, orders_final: bool = True) -> DataFrame:
        q = quarantined(self._classified(orders))
        if not orders_final:
            q = q.filter(F.col("reason") != "orphan_line")
        return q


class CountStream:
    """A streaming aggregation whose current result is kept as per-epoch changes."""

    def __init__(self, spark: SparkSession, folder: str, keys: list[str]):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.keys = keys
        self.changes_path = f"{self.folder}/counts"

    def run(self, aggregated: DataFrame) -> None:
        path = self.changes_path

        def write_changes(changed: DataFrame, epoch_id: int) -> None:
            changed.write.mode("overwrite").parquet(f"{path}/epoch={epoch_id}")

        writer = aggregated.writeStream.outputMode("update").foreachBatch(write_changes)
        _drain(self.spark, writer, f"{self.changes_path}-checkpoint")

    def _finished_epochs(self) -> list[int]:
        if not _fs_exists(self.spark, self.changes_path):
            return []
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        root = jvm.org.apache.hadoop.fs.Path(self.changes_path)
        names = [s.getPath().getName() for s in root.getFileSystem(conf).listStatus(root) if s.isDirectory()]
        return sorted(
            int(n.split("=", 1)[1])
            for n in names
            if n.startswith("epoch=") and is_complete(self.spark, f"{self.changes_path}/{n}")
        )

    def current(self, schema: T.StructType) -> DataFrame:
        """Each key's row from the latest epoch that changed it."""
        epochs = self._finished_epochs()
        if not epochs:
            return self.spark.createDataFrame([], schema)
        layout = T.StructType([*schema.fields, T.StructField("epoch", T.LongType())])
        changes = self.spark.read.schema(layout).parquet(self.changes_path).filter(F.col("epoch").isin(epochs))
        values = [c for c in schema.fieldNames() if c not in self.keys]
        latest = changes.groupBy(*self.keys).agg(F.max_by(F.struct(*values), "epoch").alias("v"))
        return latest.select(*self.keys, *[F.col(f"v.{c}").alias(c) for c in values])


ORDER_TIME_SCHEMA = T.StructType(
    [
        T.StructField("order_dow", T.IntegerType()),
        T.StructField("order_hour_of_day", T.IntegerType()),
        T.StructField("orders", T.LongType()),
    ]
)

PRODUCT_COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("lines", T.LongType()),
        T.StructField("reorders", T.LongType()),
    ]
)

USER_ORDER_STATS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("orders", T.LongType()),
        T.StructField("last_order_number", T.IntegerType()),
        T.StructField("mean_days", T.DoubleType()),
        T.StructField("final_eval_set", T.StringType()),
    ]
)


#: Columns by which each count tells repeated rows.
ORDER_TIMES = ["order_id", "order_dow", "order_hour_of_day"]
LINE_KEY = ["order_id", "product_id"]
ORDER_KEY = ["order_id"]


def order_time_counts(orders: DataFrame, repeated: bool = True) -> DataFrame:
    """Distinct orders per (weekday, hour) of an order stream.

    Here and below, a stream without ``repeated`` rows needs no state to tell them.
    """
    return (
        (orders.dropDuplicates(ORDER_TIMES) if repeated else orders)
        .groupBy("order_dow", "order_hour_of_day")
        .agg(F.count(F.lit(1)).alias("orders"))
    )


def product_counts(lines: DataFrame, repeated: bool = True) -> DataFrame:
    """Lines and reorders per product of a line stream, each (order, product) once."""
    return (
        (lines.dropDuplicates(LINE_KEY) if repeated else lines)
        .groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count(F.when(F.col("reordered") == 1, True)).alias("reorders"),
        )
    )


def user_order_stats(orders: DataFrame, repeated: bool = True) -> DataFrame:
    """Per user: distinct orders, last order number, mean days and the final order's set.

    Sum and count are kept instead of a running mean, so late rows give the
    same mean as rows in order.
    """
    per_user = (
        (orders.dropDuplicates(ORDER_KEY) if repeated else orders)
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.max("order_number").alias("last_order_number"),
            F.sum("days_since_prior_order").alias("days_sum"),
            F.count("days_since_prior_order").alias("days_n"),
            F.max(F.when(F.col("eval_set") != "prior", F.col("eval_set"))).alias("final_eval_set"),
        )
    )
    return per_user.select(
        "user_id",
        "orders",
        "last_order_number",
        F.when(F.col("days_n") > 0, F.col("days_sum") / F.col("days_n")).alias("mean_days"),
        "final_eval_set",
    )
