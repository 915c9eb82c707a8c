"""Validation of raw orders and lines into clean tables plus a quarantine.

Rules for orders: a row is invalid when a key field (order_id, user_id,
eval_set, order_number) is null, eval_set is not exactly 'prior', 'train' or
'test', order_number < 1, or weekday, hour or days fall outside 0..6, 0..23,
0..30 (nulls in those three are valid). Equal rows count once; an order_id
with two different rows is invalid as a whole.

Rules for lines: a line is invalid when a column is null, its cart position
is below 1, reordered is not 0 or 1, or its order is not an order of the
line's evaluation set; lines equal in all columns count once, and an
(order_id, product_id) with differing rows in one set is invalid as a whole.

Exact copies collapse first (with map-side combining, so a heavily repeated
row costs no more than one), and only distinct rows are compared by key.
Every function is deterministic, so a rerun or a resumed run writes the same
tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwise.sources.tables import dealt, tasks_for

EVAL_SETS = ("prior", "train", "test")
ORDER_FIELDS = [
    "order_id",
    "user_id",
    "eval_set",
    "order_number",
    "order_dow",
    "order_hour_of_day",
    "days_since_prior_order",
]
LINE_FIELDS = ["order_id", "product_id", "add_to_cart_order", "reordered"]


def _outside(c: str, lo: float, hi: float) -> Column:
    return F.col(c).isNotNull() & ((F.col(c) < lo) | (F.col(c) > hi))


def order_row_problem() -> Column:
    """Reason a single order row is invalid, or null."""
    keys_missing = F.col("order_id").isNull() | F.col("user_id").isNull()
    keys_missing = keys_missing | F.col("eval_set").isNull() | F.col("order_number").isNull()
    return (
        F.when(keys_missing, "null_key")
        .when(~F.col("eval_set").isin(*EVAL_SETS), "bad_eval_set")
        .when(F.col("order_number") < 1, "bad_order_number")
        .when(_outside("order_dow", 0, 6), "bad_order_dow")
        .when(_outside("order_hour_of_day", 0, 23), "bad_order_hour")
        .when(_outside("days_since_prior_order", 0, 30), "bad_days_since_prior")
    )


def classify_orders(raw: DataFrame) -> DataFrame:
    """Distinct order rows with a ``reason`` column (null for a valid row)."""
    rows = raw.select(*ORDER_FIELDS).distinct()
    versions = F.count(F.lit(1)).over(Window.partitionBy("order_id"))
    conflict = F.when(F.col("order_id").isNotNull() & (versions > 1), "conflicting_copies")
    return rows.withColumn("reason", F.coalesce(order_row_problem(), conflict))


def clean_orders(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("reason").isNull()).select(*ORDER_FIELDS)


def quarantined(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("reason").isNotNull())


def line_row_problem() -> Column:
    any_null = F.lit(False)
    for c in LINE_FIELDS:
        any_null = any_null | F.col(c).isNull()
    return (
        F.when(any_null, "null_column")
        .when(F.col("add_to_cart_order") < 1, "bad_cart_position")
        .when(~F.col("reordered").isin(0, 1), "bad_reordered")
    )


def classify_lines(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Distinct lines (with an ``eval_set`` column naming their set) and a ``reason``.

    ``orders`` are raw order rows; a line needs an order with its order_id
    and the line's eval_set.
    """
    # all steps need the lines of an order together, so they are shuffled once
    rows = dealt(lines.select(*LINE_FIELDS, "eval_set"), "order_id", tasks_for(lines)).distinct()
    owners = orders.groupBy("order_id").agg(F.collect_set("eval_set").alias("order_sets"))
    versions = F.count(F.lit(1)).over(Window.partitionBy("order_id", "product_id", "eval_set"))
    joined = rows.withColumn("versions", versions).join(owners, "order_id", "left")
    known = F.coalesce(F.array_contains("order_sets", F.col("eval_set")), F.lit(False))
    reason = F.coalesce(
        line_row_problem(),
        F.when(F.col("versions") > 1, "conflicting_copies"),
        F.when(~known, "orphan_line"),
    )
    return joined.select(*LINE_FIELDS, "eval_set", reason.alias("reason"))


def tag_lines(prior_lines: DataFrame, train_lines: DataFrame) -> DataFrame:
    return prior_lines.select(*LINE_FIELDS, F.lit("prior").alias("eval_set")).unionByName(
        train_lines.select(*LINE_FIELDS, F.lit("train").alias("eval_set"))
    )


def clean_lines(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("reason").isNull()).select(*LINE_FIELDS, "eval_set")


def ingest_orders(raw_orders: DataFrame, out_dir: str) -> DataFrame:
    """Write ``clean`` and ``quarantine`` tables under ``out_dir``; return the clean table."""
    classified = classify_orders(raw_orders)
    quarantined(classified).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    clean_orders(classified).write.mode("overwrite").parquet(f"{out_dir}/clean")
    return raw_orders.sparkSession.read.parquet(f"{out_dir}/clean")


def ingest_order_lines(prior_lines: DataFrame, train_lines: DataFrame, raw_orders: DataFrame, out_dir: str) -> DataFrame:
    """Write the clean line table (with eval_set) and the quarantine; return the clean table."""
    classified = classify_lines(tag_lines(prior_lines, train_lines), raw_orders)
    quarantined(classified).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    clean_lines(classified).write.mode("overwrite").parquet(f"{out_dir}/clean")
    return raw_orders.sparkSession.read.parquet(f"{out_dir}/clean")
