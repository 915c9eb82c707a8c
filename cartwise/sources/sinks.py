"""Writers for tables and basket files.

Every job that persists a table writes it whole and then reads it back, so
the returned DataFrame starts from storage (lineage cut) and a rerun finds
the same rows. Parquet writes commit through Spark's output committer: a
folder without ``_SUCCESS`` is an unfinished write and is redone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cartwise.session import brief_shuffles

BASKET_SCHEMA = T.StructType(
    [T.StructField("order_id", T.LongType()), T.StructField("products", T.StringType())]
)


def _fs_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(conf).exists(hpath)


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a finished Spark write."""
    return _fs_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` to ``path`` (replacing it) and return the stored table."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    with brief_shuffles(df.sparkSession):
        writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def stored_or_build(spark: SparkSession, path: str, build) -> DataFrame:
    """Read the finished table at ``path``, or build, write and read it.

    ``build`` is called only when no finished write exists, so a job stopped
    after this step resumes from the stored table.
    """
    if is_complete(spark, path):
        return spark.read.parquet(path)
    return write_parquet(build(), path)


def write_basket_file(baskets: DataFrame, path: str) -> DataFrame:
    """Write ``order_id,products`` as CSV with a header, ordered by order_id.

    The sort is a range-partitioned distributed sort; part files are written
    in key order, so concatenating them gives the ordered file.
    """
    (
        baskets.select("order_id", "products")
        .orderBy("order_id")
        .write.mode("overwrite")
        .option("header", "true")
        .csv(path)
    )
    return read_basket_file(baskets.sparkSession, path)


def read_basket_file(spark: SparkSession, path: str) -> DataFrame:
    return (
        spark.read.schema(BASKET_SCHEMA).option("header", "true").csv(path).orderBy("order_id")
    )
