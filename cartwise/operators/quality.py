"""Checks of the raw tables before the feature jobs run.

``data_quality_report`` counts each known defect; ``reorder_label_check``
lists lines whose reorder flag disagrees with the purchase history;
``order_line_completeness`` reconciles orders and lines delivered late or
lost.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwise.sources.tables import RawShopData, ShopData, dealt


def _repeated_rows(df: DataFrame) -> DataFrame:
    """Rows beyond the first of identical rows."""
    return df.groupBy(*df.columns).count().agg(F.sum(F.col("count") - 1).alias("n"))


def _row(table: str, check: str, counted: DataFrame) -> DataFrame:
    return counted.select(
        F.lit(table).alias("table_name"),
        F.lit(check).alias("check"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("count"),
    )


def _count_where(df: DataFrame, cond) -> DataFrame:
    return df.agg(F.count_if(cond).alias("n"))


def _count_anti(df: DataFrame, other: DataFrame, key: str) -> DataFrame:
    return df.join(other.select(key).distinct(), key, "left_anti").agg(F.count(F.lit(1)).alias("n"))


def data_quality_report(raw: RawShopData) -> DataFrame:
    """One row per (table_name, check) with the number of affected rows."""
    o, products = raw.orders, raw.products
    rows = [
        _row("shop_orders", "repeated_rows", _repeated_rows(o)),
        _row(
            "shop_orders",
            "null_days_not_first",
            _count_where(o, F.col("days_since_prior_order").isNull() & (F.col("order_number") > 1)),
        ),
        _row("shop_orders", "null_dow", _count_where(o, F.col("order_dow").isNull())),
        _row("shop_orders", "null_hour", _count_where(o, F.col("order_hour_of_day").isNull())),
        _row(
            "shop_orders",
            "users_without_final",
            o.groupBy("user_id")
            .agg(F.count_if(F.col("eval_set") != "prior").alias("finals"))
            .agg(F.count_if(F.col("finals") == 0).alias("n")),
        ),
    ]
    for name, lines in (("prior_lines", raw.prior_lines), ("train_lines", raw.train_lines)):
        rows += [
            _row(name, "repeated_rows", _repeated_rows(lines)),
            _row(name, "orphan_lines", _count_anti(lines, o, "order_id")),
            _row(name, "unknown_product", _count_anti(lines, products, "product_id")),
        ]
    name_counts = products.filter(F.col("product_name").isNotNull()).groupBy("product_name").agg(
        F.count(F.lit(1)).alias("c")
    )
    rows += [
        _row("products", "null_name", _count_where(products, F.col("product_name").isNull())),
        _row("products", "null_aisle", _count_where(products, F.col("aisle_id").isNull())),
        _row("products", "null_department", _count_where(products, F.col("department_id").isNull())),
        _row(
            "products",
            "unknown_aisle",
            _count_anti(products.filter(F.col("aisle_id").isNotNull()), raw.aisles, "aisle_id"),
        ),
        _row(
            "products",
            "unknown_department",
            _count_anti(
                products.filter(F.col("department_id").isNotNull()), raw.departments, "department_id"
            ),
        ),
        _row(
            "products",
            "shared_name",
            name_counts.filter(F.col("c") > 1).agg(F.sum("c").alias("n")),
        ),
    ]
    return reduce(DataFrame.unionByName, rows)


def reorder_label_check(data: ShopData) -> DataFrame:
    """Lines whose reordered flag differs from the purchase history.

    A line is a reorder exactly when the user's first prior purchase of the
    product has a smaller order number than the line's order.
    """
    owners = data.orders.select("order_id", "user_id", "order_number")
    prior, train = (lines.join(owners, "order_id") for lines in (data.prior_lines, data.train_lines))
    lines = prior.withColumn("prior_order", F.col("order_number")).unionByName(train.withColumn("prior_order", F.lit(None).cast("int")))
    first_prior = F.min("prior_order").over(Window.partitionBy("user_id", "product_id"))
    known = F.col("user_id").isNotNull() & F.col("product_id").isNotNull()
    expected = F.when(known & (F.col("first_prior") < F.col("order_number")), 1).otherwise(0)
    return (
        dealt(lines, "user_id", data.tasks)
        .withColumn("first_prior", first_prior)
        .select("order_id", "product_id", "reordered", expected.alias("expected"))
        .filter(F.col("reordered") != F.col("expected"))
    )


def order_line_completeness(data: ShopData) -> DataFrame:
    """Per order found anywhere: presence in the order table, line count and status."""
    lines = (
        data.prior_lines.select("order_id", "product_id")
        .unionByName(data.train_lines.select("order_id", "product_id"))
        .groupBy("order_id")
        # a set per order is small; counting distinct lines would hash them all
        .agg(F.size(F.collect_set("product_id")).alias("lines"))
    )
    orders = data.orders.select("order_id", "eval_set", F.lit(True).alias("present"))
    joined = orders.join(lines, "order_id", "full_outer")
    n = F.coalesce(F.col("lines"), F.lit(0)).cast("bigint")
    status = (
        F.when(F.col("present").isNull(), "orphan")
        .when((F.col("eval_set") == "test") & (n == 0), "expected_empty")
        .when(F.col("eval_set") == "test", "unexpected_lines")
        .when(n == 0, "empty")
        .otherwise("ok")
    )
    return joined.select(
        "order_id",
        F.col("present").isNotNull().alias("in_orders"),
        "eval_set",
        n.alias("lines"),
        status.alias("status"),
    )
