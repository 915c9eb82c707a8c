"""Fixed schemas and loaders for the shop tables.

Tables are read from Parquet with a declared schema (never inferred);
``csv_files`` brings CSV deliveries into this form. ``load_shop`` returns the cleaned
view every feature job starts from: exact repeated rows count once.

Repeated rows are removed on the key that identifies a copy (``order_id``
for orders, ``(order_id, product_id)`` for lines). Lines are hash-partitioned
on ``order_id`` before the de-duplication, so the de-duplication and the
following join to the orders share one shuffle and one sort.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

ORDERS_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("eval_set", T.StringType()),
        T.StructField("order_number", T.IntegerType()),
        T.StructField("order_dow", T.IntegerType()),
        T.StructField("order_hour_of_day", T.IntegerType()),
        T.StructField("days_since_prior_order", T.DoubleType()),
    ]
)

LINES_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("add_to_cart_order", T.IntegerType()),
        T.StructField("reordered", T.IntegerType()),
    ]
)

PRODUCTS_SCHEMA = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("aisle_id", T.IntegerType()),
        T.StructField("department_id", T.IntegerType()),
    ]
)

AISLES_SCHEMA = T.StructType(
    [T.StructField("aisle_id", T.IntegerType()), T.StructField("aisle", T.StringType())]
)

DEPARTMENTS_SCHEMA = T.StructType(
    [T.StructField("department_id", T.IntegerType()), T.StructField("department", T.StringType())]
)

SCHEMAS = {
    "shop_orders": ORDERS_SCHEMA,
    "prior_lines": LINES_SCHEMA,
    "train_lines": LINES_SCHEMA,
    "products": PRODUCTS_SCHEMA,
    "aisles": AISLES_SCHEMA,
    "departments": DEPARTMENTS_SCHEMA,
}

# Columns that identify a copy: rows equal on them are the same row delivered twice.
COPY_KEYS = {
    "shop_orders": ["order_id"],
    "prior_lines": ["order_id", "product_id"],
    "train_lines": ["order_id", "product_id"],
}


def table_path(source_dir: str, name: str, fmt: str = "parquet") -> str:
    return f"{source_dir.rstrip('/')}/{name}.{fmt}"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one table with its fixed schema, as delivered (copies included)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(source_dir, name))


#: Stored bytes of the lines that one task sorts, about a million lines. Stored lines are
#: packed so tightly that partitions of the usual sizes would need gigabytes of memory.
TASK_BYTES = 4 << 20


def tasks_for(lines: DataFrame) -> int | None:
    """Partitions that keep the memory of a task bounded; None where the session's setting will do."""
    stored = int(lines._jdf.queryExecution().analyzed().stats().sizeInBytes())
    if not TASK_BYTES < stored < 1 << 60:  # small, or not known
        return None
    return max(-(-stored // TASK_BYTES), int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def dealt(rows: DataFrame, key: str, tasks: int | None) -> DataFrame:
    """``rows`` hash-partitioned on ``key``, into ``tasks`` partitions if given."""
    return rows.repartition(tasks, key) if tasks else rows.repartition(key)


def distinct_orders(orders: DataFrame, tasks: int | None = None) -> DataFrame:
    """Orders with repeated copies once.

    Large ones, which ``tasks`` are given for, are never broadcast: their few bytes on
    disk become far more in memory, which the planner's estimate doesn't tell.
    """
    keys = COPY_KEYS["shop_orders"]
    return orders.repartition(tasks, "order_id").dropDuplicates(keys).hint("merge") if tasks else orders.dropDuplicates(keys)


def distinct_lines(lines: DataFrame, tasks: int | None = None) -> DataFrame:
    """Lines with repeated copies once, hash-partitioned and sorted on order_id.

    Copies are found by sorting, which the join to the orders needs anyway; a
    hash table of all lines would take several times the memory.
    """
    keys = COPY_KEYS["prior_lines"]
    copy = F.row_number().over(Window.partitionBy(*keys).orderBy(*keys))
    return dealt(lines, "order_id", tasks).withColumn("_copy", copy).where("_copy = 1").drop("_copy")


@dataclass(frozen=True)
class ShopData:
    """The cleaned shop tables: each row once. Orders and lines have ``tasks`` partitions, if given."""

    orders: DataFrame
    prior_lines: DataFrame
    train_lines: DataFrame
    products: DataFrame
    aisles: DataFrame
    departments: DataFrame
    tasks: int | None = None

    def lines(self, eval_set: str) -> DataFrame:
        return {"prior": self.prior_lines, "train": self.train_lines}[eval_set]


@dataclass(frozen=True)
class RawShopData:
    """The shop tables exactly as delivered, for ingestion and data checks."""

    orders: DataFrame
    prior_lines: DataFrame
    train_lines: DataFrame
    products: DataFrame
    aisles: DataFrame
    departments: DataFrame


def load_raw(spark: SparkSession, source_dir: str) -> RawShopData:
    return RawShopData(
        orders=read_table(spark, source_dir, "shop_orders"),
        prior_lines=read_table(spark, source_dir, "prior_lines"),
        train_lines=read_table(spark, source_dir, "train_lines"),
        products=read_table(spark, source_dir, "products"),
        aisles=read_table(spark, source_dir, "aisles"),
        departments=read_table(spark, source_dir, "departments"),
    )


def clean(raw: RawShopData) -> ShopData:
    tasks = tasks_for(raw.prior_lines)
    return ShopData(
        orders=distinct_orders(raw.orders, tasks),
        prior_lines=distinct_lines(raw.prior_lines, tasks),
        train_lines=distinct_lines(raw.train_lines, tasks),
        products=raw.products,
        aisles=raw.aisles,
        departments=raw.departments,
        tasks=tasks,
    )


def load_shop(spark: SparkSession, source_dir: str) -> ShopData:
    """Load and clean the shop tables found in ``source_dir``."""
    return clean(load_raw(spark, source_dir))


def _files(spark: SparkSession, path: str) -> list[tuple[str, str]]:
    """``(path, identity)`` of the files of a table in path order, those in subfolders included.

    The identity changes with a file's path, size or time of change. Only
    file names pass through the driver, never rows.
    """
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    found, files = [], fs.listFiles(root, True)
    while files.hasNext():
        status = files.next()
        own = status.getPath().toString()
        if not own.rsplit("/", 1)[1].startswith(("_", ".")):
            stamp = f"{own}|{status.getLen()}|{status.getModificationTime()}"
            found.append((own, hashlib.sha1(stamp.encode()).hexdigest()[:16]))
    return sorted(found)


def delivery_files(spark: SparkSession, source_dir: str, name: str) -> list[tuple[str, str]]:
    """Path and batch id of each Parquet file of table ``name``; each file is one delivery.

    A file that was replaced under the same name is a new delivery.
    """
    return [f for f in _files(spark, table_path(source_dir, name)) if f[0].endswith(".parquet")]


def input_identity(spark: SparkSession, source_dir: str) -> str:
    """Changes whenever a file of the shop tables does; the key of tables and models derived from them."""
    stamps = [stamp for name in SCHEMAS for _, stamp in _files(spark, table_path(source_dir, name))]
    return hashlib.sha1("|".join(stamps).encode()).hexdigest()


def read_deliveries(spark: SparkSession, paths: list[str], name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(*paths)
