"""Stored tables follow deliveries that are split, repeated or replaced, and outlive a session."""

import subprocess
import sys

from cartwise import jobs
from cartwise.sources.tables import SCHEMAS, read_table
from tests.compare import normalise

RESUMED = """
import sys
from pyspark.sql import SparkSession
from cartwise import jobs
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
         .config("spark.sql.shuffle.partitions", "2").config("spark.checkpoint.dir", sys.argv[2]).getOrCreate())
jobs.streaming_product_counts(spark, sys.argv[1]).count()
print("lines", jobs.streaming_product_counts(spark, sys.argv[1]).groupBy().sum("lines").first()[0])
jobs.build_feature_matrix_a_test(spark, sys.argv[1])
spark.stop()
"""


def _rows(df):
    return normalise(map(tuple, df.collect()))


def _copy(spark, source, out, share=1.0):
    """The tables of ``source``; of orders and prior lines the given share of all rows, in three files."""
    for name in SCHEMAS:
        table = read_table(spark, source, name)
        if name in ("shop_orders", "prior_lines"):
            table = table.where(f"pmod(hash(order_id), 100) < {100 * share}").repartition(3)
        table.write.mode("overwrite").parquet(f"{out}/{name}.parquet")


def test_merged_tables_follow_a_refreshed_delivery(spark, data_root, tmp_path):
    source = str(tmp_path)
    for share in (0.4, 1.0, 1.0):
        _copy(spark, f"{data_root}/sf0.001", source, share)
        assert _rows(jobs.upsert_orders(spark, source)) == _rows(jobs.ingest_orders(spark, source))
        assert _rows(jobs.build_feature_matrix_b(spark, source).select("user_id", "product_id", "up_orders")) == _rows(
            jobs.user_product_stats(spark, source)
            .join(jobs.user_stats(spark, source), "user_id")
            .select("user_id", "product_id", "up_orders")
        )
    assert _rows(jobs.upsert_user_product_stats(spark, source)) == _rows(jobs.user_product_stats(spark, source))


def test_a_new_session_resumes_from_what_an_earlier_one_stored(data_root, tmp_path):
    command = [sys.executable, "-c", RESUMED, f"{data_root}/sf0.001", str(tmp_path)]
    stamps, totals = [], []
    for _ in range(2):
        done = subprocess.run(command, capture_output=True, text=True, timeout=300, check=True)
        totals.append([line for line in done.stdout.splitlines() if line.startswith("lines")])
        stored = [p for p in tmp_path.rglob("*.parquet") if "cartwise" in p.parts]
        stamps.append({str(p): p.stat().st_mtime_ns for p in stored if p.is_file()})
    assert totals[0] == totals[1] and totals[0]
    assert stamps[0] == stamps[1] and stamps[0]  # nothing was written again
