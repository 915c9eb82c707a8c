"""Products bought together: pair counts and association rules.

Pairs are counted by a self-join of the lines on ``order_id``; the lines are
already hash-partitioned on ``order_id``, so the self-join adds no shuffle.
Before the join, products are pruned by the support bound: a pair cannot be
in more orders than either of its products, so products below the minimum
support cannot be part of a reported pair. The pair counts aggregate with
map-side combining, which absorbs the hot product's many pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.functions.exprs import safe_ratio
from cartwise.sources.tables import ShopData


def product_orders(lines: DataFrame) -> DataFrame:
    """Orders holding each product (lines are unique per order and product)."""
    return lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))


def pair_counts(lines: DataFrame, min_orders: float) -> DataFrame:
    """(product_a < product_b, orders) over ``lines`` for pairs in >= min_orders orders."""
    frequent = product_orders(lines).filter(F.col("orders") >= min_orders).select("product_id")
    kept = lines.join(frequent, "product_id", "left_semi").select("order_id", "product_id")
    a = kept.select("order_id", F.col("product_id").alias("product_a"))
    b = kept.select("order_id", F.col("product_id").alias("product_b"))
    return (
        a.join(b, "order_id")
        .filter(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("orders"))
        .filter(F.col("orders") >= min_orders)
    )


def product_pair_cooccurrence(data: ShopData, min_support: int = 50) -> DataFrame:
    """Pairs of products in at least ``min_support`` prior orders together."""
    return pair_counts(data.prior_lines, min_support)


def association_rules(data: ShopData, min_support: int = 50, min_confidence: float = 0.1) -> DataFrame:
    """Rules x -> y with support, confidence and lift from prior co-purchases."""
    lines = data.prior_lines
    total_orders = lines.select("order_id").distinct().count()
    pairs = pair_counts(lines, min_support)
    both_ways = pairs.select(
        F.col("product_a").alias("antecedent"), F.col("product_b").alias("consequent"), "orders"
    ).unionByName(
        pairs.select(F.col("product_b").alias("antecedent"), F.col("product_a").alias("consequent"), "orders")
    )
    counts = product_orders(lines)
    n_x = counts.select(F.col("product_id").alias("antecedent"), F.col("orders").alias("n_x"))
    n_y = counts.select(F.col("product_id").alias("consequent"), F.col("orders").alias("n_y"))
    confidence = safe_ratio("orders", "n_x")
    return (
        both_ways.join(n_x, "antecedent")
        .join(n_y, "consequent")
        .select(
            "antecedent",
            "consequent",
            "orders",
            (F.col("orders") / F.lit(float(total_orders))).alias("support"),
            confidence.alias("confidence"),
            (confidence * F.lit(float(total_orders)) / F.col("n_y")).alias("lift"),
        )
        .filter(F.col("confidence") >= min_confidence)
    )


def sampled_orders(lines: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Lines of orders kept independently with probability ``fraction``.

    The keep decision hashes (seed, order_id), so all lines of an order are
    kept or dropped together and reruns draw the same orders.
    """
    u = (F.xxhash64(F.lit(int(seed)), F.col("order_id")).cast("double") + 2.0**63) / 2.0**64
    return lines.filter(u < F.lit(float(fraction)))


def approx_pair_cooccurrence(
    data: ShopData, fraction: float = 0.1, seed: int = 7, min_est: float = 10_000
) -> DataFrame:
    """Pair counts estimated from a sample of orders, scaled by 1 / fraction."""
    sample = sampled_orders(data.prior_lines, fraction, seed)
    pairs = pair_counts(sample, min_est * fraction)
    return pairs.select("product_a", "product_b", (F.col("orders") / F.lit(float(fraction))).alias("orders_est"))
