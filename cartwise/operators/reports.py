"""Descriptive reports over orders and lines.

Every report aggregates first (with map-side combining) and ranks or
normalises only the aggregated rows, so no window ever sees raw lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwise.functions.exprs import day_part, safe_ratio
from cartwise.sources.tables import ShopData, dealt


def _lines_with_known_order(data: ShopData) -> DataFrame:
    return data.prior_lines.join(data.orders.select("order_id"), "order_id", "left_semi")


def top_products_by_department(data: ShopData, k: int = 10) -> DataFrame:
    """Per department, the k products with most prior lines (ties: smaller id first)."""
    per_product = (
        _lines_with_known_order(data)
        .join(data.products.select("product_id", "department_id"), "product_id")
        .filter(F.col("department_id").isNotNull())
        .groupBy("department_id", "product_id")
        .agg(F.count(F.lit(1)).alias("lines"), F.avg("reordered").alias("reorder_ratio"))
    )
    order = Window.partitionBy("department_id").orderBy(F.desc("lines"), "product_id")
    return (
        per_product.withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= k)
        .select("department_id", "rank", "product_id", "lines", "reorder_ratio")
    )


def aisle_reorder_rates(data: ShopData) -> DataFrame:
    """Per aisle: prior lines, distinct buyers and mean reorder flag."""
    return (
        data.prior_lines.join(data.orders.select("order_id", "user_id"), "order_id")
        .join(data.products.select("product_id", "aisle_id"), "product_id")
        .join(data.aisles, "aisle_id")
        .groupBy("aisle_id", "aisle")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_distinct("user_id").alias("buyers"),
            F.avg("reordered").alias("reorder_ratio"),
        )
    )


def department_day_part_share(data: ShopData) -> DataFrame:
    """Per department and day part: prior lines and their share of the department."""
    counts = (
        data.prior_lines.join(data.orders.select("order_id", "order_hour_of_day"), "order_id")
        .join(data.products.select("product_id", "department_id"), "product_id")
        .join(data.departments, "department_id")
        .groupBy("department_id", "department", day_part("order_hour_of_day").alias("day_part"))
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    total = F.sum("lines").over(Window.partitionBy("department_id"))
    return counts.select(
        "department_id", "department", "day_part", "lines", safe_ratio(F.col("lines"), total).alias("share")
    )


def order_time_heatmap(data: ShopData) -> DataFrame:
    """Orders and distinct ordering users per weekday and hour."""
    return data.orders.groupBy("order_dow", "order_hour_of_day").agg(
        F.count(F.lit(1)).alias("orders"), F.count_distinct("user_id").alias("users")
    )


def basket_size_distribution(data: ShopData) -> DataFrame:
    """Number of prior and train orders per basket size (0 for an order without lines)."""
    sizes = (
        data.prior_lines.withColumn("eval_set", F.lit("prior"))
        .unionByName(data.train_lines.withColumn("eval_set", F.lit("train")))
        .groupBy("order_id", "eval_set")
        .agg(F.count(F.lit(1)).alias("size"))
    )
    orders = data.orders.filter(F.col("eval_set").isin("prior", "train")).select("order_id", "eval_set")
    return (
        orders.join(sizes, ["order_id", "eval_set"], "left")
        .groupBy("eval_set", F.coalesce(F.col("size"), F.lit(0)).cast("bigint").alias("basket_size"))
        .agg(F.count(F.lit(1)).alias("orders"))
    )


def days_between_orders_histogram(data: ShopData) -> DataFrame:
    """Orders per value of days_since_prior_order (null its own row), with shares."""
    counts = data.orders.groupBy("days_since_prior_order").agg(F.count(F.lit(1)).alias("orders"))
    # The window runs over the histogram rows only (one per distinct value).
    total = F.sum("orders").over(Window.partitionBy())
    return counts.select("days_since_prior_order", "orders", safe_ratio(F.col("orders"), total).alias("share"))


def user_top_products(data: ShopData, k: int = 5) -> DataFrame:
    """Per user, the k products bought in most prior orders."""
    lines = data.prior_lines.join(data.orders.select("order_id", "user_id", "order_number"), "order_id")
    per_pair = (
        dealt(lines, "user_id", data.tasks)
        .groupBy("user_id", "product_id")
        .agg(F.count(F.lit(1)).alias("purchases"), F.max("order_number").alias("last_order_number"))
    )
    order = Window.partitionBy("user_id").orderBy(
        F.desc("purchases"), F.desc("last_order_number"), "product_id"
    )
    return (
        per_pair.withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= k)
        .select("user_id", "rank", "product_id", "purchases", "last_order_number")
    )


def new_product_share_by_department(data: ShopData) -> DataFrame:
    """Per eval_set and department: lines, first-time purchases and their share."""
    lines = data.prior_lines.withColumn("eval_set", F.lit("prior")).unionByName(
        data.train_lines.withColumn("eval_set", F.lit("train"))
    )
    return (
        lines.join(data.products.select("product_id", "department_id"), "product_id")
        .groupBy("eval_set", "department_id")
        .agg(F.count(F.lit(1)).alias("lines"), F.count_if(F.col("reordered") == 0).alias("first_time"))
        .withColumn("first_time_share", safe_ratio("first_time", "lines"))
    )
