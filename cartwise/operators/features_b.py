"""User, product and (user, product) features of variant B.

Variant B works on all users at once and splits into train and test only at
the end. Its lines are the prior lines joined to their orders (orders
without lines drop out). Gap statistics use the rounded mean of gaps with
zeros kept; a pair bought once gets an estimate from the user's span, and an
undefined cart deviation counts as 0, so every pair keeps a row.

The pair statistics (counts, first and last order, cart mean, deviation and
last position) come from one aggregation over the lines, shared by
``user_product_stats`` and ``cart_trend_all``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwise.functions.exprs import flag_above, round_half_even_double, safe_ratio, z_score
from cartwise.operators.calendar import order_calendar, purchase_gaps
from cartwise.sources.tables import ShopData, dealt

PAIR = ["user_id", "product_id"]
DEFAULT_MARGIN = 2.1


def order_lines(data: ShopData) -> DataFrame:
    """Prior lines with the columns of their order; lines without an order drop out."""
    return data.prior_lines.join(data.orders, "order_id")


def lines_by_user(data: ShopData) -> DataFrame:
    """``order_lines`` hash-partitioned on user_id, so that sums per user or pair take no further shuffle.

    The session's partitions would hold ever more pairs as the tables grow.
    """
    return dealt(order_lines(data), "user_id", data.tasks)


def pair_statistics() -> list[Column]:
    """Aggregates over the lines of a pair: counts, order span and cart positions."""
    return [
        F.count(F.lit(1)).alias("up_orders"),
        F.min("order_number").alias("up_first_order"),
        F.max("order_number").alias("up_last_order"),
        F.avg("add_to_cart_order").alias("up_average_cart_position"),
        F.stddev_samp("add_to_cart_order").alias("sd_cart_order"),
        F.max_by("add_to_cart_order", F.struct("order_number", "order_id")).alias("last_cart_order"),
    ]


def pair_aggregates(lines: DataFrame) -> DataFrame:
    """All per-pair statistics of ``lines`` in one aggregation."""
    return lines.groupBy(*PAIR).agg(*pair_statistics())


def pair_profile(data: ShopData) -> DataFrame:
    """Everything variant B derives from the orders and lines of a user, one row per pair, in one pass.

    The gap window, the aggregation and all that is known per user share one
    partitioning by user. ``finals`` are the user's final orders and ``labels``
    the reorder flags of the pair in the train order, both mostly with one entry
    or none. Product totals are sums over these rows (``product_totals``).
    """
    pairs = purchase_gaps(data, "b").groupBy(*PAIR).agg(
        *pair_statistics(),
        *gap_statistics(),
        F.sum("reordered").alias("reorders"),
        F.count_if(F.col("reordered") == 1).alias("lines_reordered"),
        F.count_if(F.col("order_number") > 1).alias("lines_after_first_order"),
    )
    of_user = Window.partitionBy("user_id")
    with_totals = pairs.select(
        "*",
        F.sum("up_orders").over(of_user).alias("user_total_products"),
        safe_ratio(F.sum("lines_reordered").over(of_user), F.sum("lines_after_first_order").over(of_user)).alias("user_reorder_ratio"),
        F.count(F.lit(1)).over(of_user).alias("user_distinct_products"),
    )
    own = F.filter("bought", lambda line: line["product_id"] == F.col("product_id"))
    return (
        with_totals.join(user_orders(data), "user_id")
        .join(train_baskets(data), "user_id", "left")
        .withColumn("labels", F.transform(own, lambda line: line["reordered"]))
        .drop("bought", "lines_reordered", "lines_after_first_order")
    )


def user_orders(data: ShopData) -> DataFrame:
    """Order count, span and mean gap of each user's prior orders, and the final orders in time order."""
    prior, final = F.col("eval_set") == "prior", F.col("eval_set") != "prior"
    days = F.when(prior, F.col("days_since_prior_order"))
    fields = F.struct("order_number", "order_id", "eval_set", "days_since_prior_order")
    return data.orders.groupBy("user_id").agg(
        F.max(F.when(prior, F.col("order_number"))).alias("user_orders"),
        F.coalesce(F.sum(days), F.lit(0.0)).alias("user_period"),
        F.avg(days).alias("user_mean_days_since_prior"),
        F.array_sort(F.collect_list(F.when(final, fields))).alias("finals"),
    )


def train_baskets(data: ShopData) -> DataFrame:
    """(user_id, bought): products and reorder flags of the lines in each user's train order."""
    train_orders = data.orders.filter(F.col("eval_set") == "train").select("order_id", "user_id")
    lines = data.train_lines.join(train_orders, "order_id")
    return lines.groupBy("user_id").agg(F.collect_list(F.struct("product_id", "reordered")).alias("bought"))


def product_totals(profile: DataFrame) -> DataFrame:
    """``product_stats`` from the rows of ``pair_profile``."""
    return profile.groupBy("product_id").agg(
        F.sum("up_orders").alias("prod_orders"),
        safe_ratio(F.sum("reorders"), F.sum("up_orders")).alias("prod_reorder_ratio"),
    )


def user_product_stats(data: ShopData, pairs: DataFrame | None = None) -> DataFrame:
    pairs = pair_aggregates(lines_by_user(data)) if pairs is None else pairs
    return pairs.select(
        *PAIR, "up_orders", "up_first_order", "up_last_order", "up_average_cart_position"
    )


def cart_trend_all(
    data: ShopData, margin: float = DEFAULT_MARGIN, pairs: DataFrame | None = None
) -> DataFrame:
    """Cart-position trend of every pair; a single purchase has deviation 0 and z 0."""
    pairs = pair_aggregates(lines_by_user(data)) if pairs is None else pairs
    sd = F.coalesce(F.col("sd_cart_order"), F.lit(0.0))
    z = z_score("last_cart_order", "up_average_cart_position", sd)
    return pairs.select(
        *PAIR,
        F.col("up_average_cart_position").alias("mean_cart_order"),
        sd.alias("sd_cart_order"),
        z.alias("z_score"),
        flag_above(z, margin).alias("cart_order_down"),
    )


def product_stats(data: ShopData) -> DataFrame:
    """Lines per product and the share of them that are reorders."""
    return (
        order_lines(data)
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("prod_orders"), F.sum("reordered").alias("_reorders"))
        .select("product_id", "prod_orders", safe_ratio("_reorders", "prod_orders").alias("prod_reorder_ratio"))
    )


def final_order_per_user(data: ShopData) -> DataFrame:
    """The latest non-prior order of each user: order_id, eval_set and its day count."""
    latest = F.max_by(
        F.struct("order_id", "eval_set", "days_since_prior_order"), F.struct("order_number", "order_id")
    )
    return (
        data.orders.filter(F.col("eval_set") != "prior")
        .groupBy("user_id")
        .agg(latest.alias("f"))
        .select(
            "user_id",
            F.col("f.order_id").alias("order_id"),
            F.col("f.eval_set").alias("eval_set"),
            F.col("f.days_since_prior_order").alias("time_since_last_order"),
        )
    )


def user_stats(data: ShopData) -> DataFrame:
    """Order count, span, mean gap, product totals, reorder ratio and next order per user."""
    prior = data.orders.filter(F.col("eval_set") == "prior")
    by_orders = prior.groupBy("user_id").agg(
        F.max("order_number").alias("user_orders"),
        F.coalesce(F.sum("days_since_prior_order"), F.lit(0.0)).alias("user_period"),
        F.avg("days_since_prior_order").alias("user_mean_days_since_prior"),
    )
    by_lines = lines_by_user(data).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("user_total_products"),
        safe_ratio(F.count_if(F.col("reordered") == 1), F.count_if(F.col("order_number") > 1)).alias(
            "user_reorder_ratio"
        ),
        F.count_distinct("product_id").alias("user_distinct_products"),
    )
    nxt = data.orders.filter(F.col("eval_set") != "prior").select(
        "user_id", "order_id", "eval_set", F.col("days_since_prior_order").alias("time_since_last_order")
    )
    return (
        by_orders.join(by_lines, "user_id")
        .withColumn("user_average_basket", safe_ratio("user_total_products", "user_orders"))
        .join(nxt, "user_id")
        .select(
            "user_id",
            "user_orders",
            "user_period",
            "user_mean_days_since_prior",
            "user_total_products",
            "user_reorder_ratio",
            "user_distinct_products",
            "user_average_basket",
            "order_id",
            "eval_set",
            "time_since_last_order",
        )
    )


def gap_statistics() -> list[Column]:
    """Aggregates over a pair's purchases with their gaps, as ``expected_gap`` needs them."""
    return [
        F.count(F.lit(1)).alias("n"),
        F.avg("gap").alias("mean_gap"),
        F.max("days_since_prior_order").alias("d_x"),
        F.max("max_period").alias("max_period"),
    ]


def pair_gaps(data: ShopData) -> DataFrame:
    """Per pair: purchases ``n``, mean gap, running days at the last purchase, and the user's span."""
    last_days = F.max_by("cumsum_days", F.struct("order_number", "order_id")).alias("last_days")
    return purchase_gaps(data, "b").groupBy(*PAIR).agg(*gap_statistics(), last_days)


def expected_gap() -> F.Column:
    """Rounded mean gap of a ``pair_gaps`` row; a single purchase is judged by the span up to day ``d_y``."""
    single = (F.col("max_period") - F.col("d_x") + F.col("d_y")) * 2
    return F.when(F.col("n") >= 2, round_half_even_double("mean_gap")).otherwise(single)


def with_expected_gap(data: ShopData, pairs: DataFrame) -> DataFrame:
    """``pairs`` with ``avg_prod_gap``; single purchases of users without a final order drop out."""
    final = final_order_per_user(data).select(
        "user_id", F.col("time_since_last_order").alias("d_y"), F.lit(True).alias("has_final")
    )
    return (
        pairs.join(final, "user_id", "left")
        .filter((F.col("n") >= 2) | F.col("has_final").isNotNull())
        .withColumn("avg_prod_gap", expected_gap())
    )


def gap_mean_with_single(data: ShopData) -> DataFrame:
    """Rounded mean repurchase gap per pair; single purchases estimated from the span."""
    return with_expected_gap(data, pair_gaps(data)).select(*PAIR, "avg_prod_gap")


def user_max_period(data: ShopData, variant: str) -> DataFrame:
    return (
        order_calendar(data, variant)
        .groupBy("user_id")
        .agg(F.max("max_period").alias("max_period"))
    )


def single_purchase_pairs(data: ShopData) -> DataFrame:
    """Pairs with exactly one prior line, with that order's details and the user's span."""
    singles = (
        lines_by_user(data)
        .groupBy(*PAIR)
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.max("order_id").alias("order_id"),
            F.max("order_number").alias("order_number"),
            F.max(F.coalesce(F.col("days_since_prior_order"), F.lit(0.0))).alias(
                "days_since_prior_order"
            ),
        )
        .filter(F.col("n") == 1)
    )
    return singles.join(user_max_period(data, "b"), "user_id", "left").select(
        *PAIR, "order_id", "order_number", "days_since_prior_order", "max_period"
    )


def user_order_span(data: ShopData) -> DataFrame:
    """Prior orders, empty prior orders, span, single pairs and final eval_set per user."""
    with_lines = data.prior_lines.select("order_id").distinct().withColumn("has_lines", F.lit(True))
    per_user = (
        order_calendar(data, "a")
        .join(with_lines, "order_id", "left")
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("prior_orders"),
            F.count_if(F.col("has_lines").isNull()).alias("empty_prior_orders"),
            F.max("max_period").alias("max_period"),
        )
    )
    singles = (
        lines_by_user(data)
        .groupBy(*PAIR)
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") == 1)
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("single_pairs"))
    )
    final = final_order_per_user(data).select("user_id", F.col("eval_set").alias("final_eval_set"))
    return (
        per_user.join(singles, "user_id", "left")
        .join(final, "user_id", "left")
        .select(
            "user_id",
            "prior_orders",
            "empty_prior_orders",
            "max_period",
            F.coalesce(F.col("single_pairs"), F.lit(0)).cast("bigint").alias("single_pairs"),
            "final_eval_set",
        )
    )
