"""Approximate counts and quantiles.

Distinct counts use HyperLogLog++ (``approx_count_distinct``), whose buffer
per group is a few kilobytes however many rows the group holds, and which
merges partial buffers, so a hot group never needs one task to see all its
values. Quantiles use the Greenwald-Khanna summary of ``percentile_approx``,
also mergeable with bounded memory per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.operators.calendar import purchase_gaps
from cartwise.sources.tables import ShopData


def approx_distinct_products_per_user(data: ShopData, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct products per user over prior lines.

    Lines are gathered by user first, so that a task holds the sketches of its own users only.
    """
    return (
        data.prior_lines.join(data.orders.select("order_id", "user_id"), "order_id")
        .select("user_id", "product_id")
        .repartition("user_id")
        .groupBy("user_id")
        .agg(F.approx_count_distinct("product_id", rsd).cast("double").alias("distinct_products_est"))
    )


def approx_buyers_by_aisle(data: ShopData, rsd: float = 0.004) -> DataFrame:
    """Estimated distinct buyers per aisle."""
    return (
        data.prior_lines.join(data.orders.select("order_id", "user_id"), "order_id")
        .join(data.products.select("product_id", "aisle_id"), "product_id")
        .filter(F.col("aisle_id").isNotNull())
        .groupBy("aisle_id")
        .agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("buyers_est"))
    )


def approx_gap_quantiles(data: ShopData, accuracy: int = 10_000) -> DataFrame:
    """Per product: number of repurchase gaps and their estimated median and 90th percentile."""
    gaps = purchase_gaps(data, "a").filter(F.col("gap").isNotNull())
    q = F.percentile_approx("gap", [0.5, 0.9], accuracy)
    return (
        gaps.groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("gaps"), q.alias("q"))
        .select("product_id", "gaps", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
    )


def approx_heavy_hitter_products(data: ShopData, share: float = 0.01) -> DataFrame:
    """Products holding at least ``share`` of all prior lines, with their line counts.

    Per-product counts combine map-side into one row per product and task,
    so the exact count costs no more than a sketch here; estimates are exact.
    """
    counts = data.prior_lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("lines"))
    total = counts.agg(F.sum("lines")).first()[0] or 0
    return counts.filter(F.col("lines") >= F.lit(share * total)).select(
        "product_id", F.col("lines").cast("double").alias("lines_est")
    )
