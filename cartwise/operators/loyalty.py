"""How faithfully users buy a product: streaks, the next purchase, and what they switch to."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwise.operators.calendar import final_orders, prior_orders
from cartwise.operators.features_b import PAIR, expected_gap, final_order_per_user, pair_gaps
from cartwise.sources.tables import ShopData, dealt


def numbered_lines(data: ShopData) -> DataFrame:
    """(user_id, product_id, step) per prior line; ``step`` counts the user's prior orders from 1.

    Orders without lines take a number too.
    """
    by_user = Window.partitionBy("user_id").orderBy("order_number", "order_id")
    orders = prior_orders(data).select("user_id", "order_id", F.row_number().over(by_user).alias("step"))
    return data.prior_lines.select("order_id", "product_id").join(orders, "order_id").select(*PAIR, "step")


def user_product_reorder_streak(data: ShopData) -> DataFrame:
    """Largest number of a user's orders in direct succession that all hold the product."""
    by_pair = Window.partitionBy(*PAIR).orderBy("step")
    # within a run of successive orders, the step grows as fast as the row number
    runs = numbered_lines(data).withColumn("run", F.col("step") - F.row_number().over(by_pair))
    lengths = runs.groupBy(*PAIR, "run").agg(F.count(F.lit(1)).alias("length"))
    return lengths.groupBy(*PAIR).agg(F.max("length").alias("longest_streak"))


def days_to_next_purchase_estimate(data: ShopData) -> DataFrame:
    """Expected days from each final order to the user's next purchase of a product.

    The expected gap less the days since the last purchase; negative when the
    purchase is overdue, null when the final order has no day count.
    """
    latest = final_order_per_user(data).select("user_id", F.col("time_since_last_order").alias("d_y"))
    finals = final_orders(data).select("user_id", "order_id", F.col("days_since_prior_order").alias("d"))
    since = F.col("max_period") - F.col("last_days") + F.col("d")
    return (
        pair_gaps(data)
        .join(latest.join(finals, "user_id"), "user_id")
        .select(
            *PAIR,
            "order_id",
            expected_gap().alias("expected_gap"),
            since.alias("days_since_purchase"),
            (expected_gap() - since).alias("days_to_next"),
        )
    )


def purchase_steps(data: ShopData) -> DataFrame:
    """(user_id, product_id, aisle_id, steps): the order steps in which a user bought each product that has an aisle."""
    aisles = data.products.where("aisle_id is not null").select("product_id", "aisle_id").distinct()
    lines = dealt(numbered_lines(data), "user_id", data.tasks)
    return lines.groupBy(*PAIR).agg(F.collect_list("step").alias("steps")).join(aisles, "product_id")


def product_substitution_pairs(bought: DataFrame, min_switches: int = 20) -> DataFrame:
    """Product pairs of one aisle that the same users alternate between but rarely buy together.

    ``bought`` are the ``purchase_steps``; store them first, as they are read twice.
    What a user bought of an aisle is gathered in one row and paired there. A product in
    n orders takes part in at most 2n switches, which rules out rare products
    before they are paired.
    """
    often = (
        bought.groupBy("product_id").agg(F.sum(F.size("steps")).alias("n")).where(2 * F.col("n") >= min_switches)
    )
    own = F.array_sort(F.collect_list(F.struct("product_id", "steps")))
    of_aisle = bought.join(often, "product_id", "left_semi").groupBy("user_id", "aisle_id").agg(own.alias("own"))
    pairs = (
        of_aisle.where(F.size("own") > 1)
        .select("aisle_id", "own", F.posexplode("own").alias("place", "first"))
        .select("aisle_id", "first", F.explode(F.slice("own", F.col("place") + 2, F.size("own"))).alias("second"))
        .where("first.product_id < second.product_id")
        .select(
            F.col("first.product_id").alias("product_a"),
            F.col("second.product_id").alias("product_b"),
            "aisle_id",
            F.col("first.steps").alias("a"),
            F.col("second.steps").alias("b"),
        )
    )
    # orders with one of the two only, in order; the last bit tells which
    one = F.array_sort(
        F.concat(
            F.transform(F.array_except("a", "b"), lambda s: s * 2),
            F.transform(F.array_except("b", "a"), lambda s: s * 2 + 1),
        )
    )
    changes = F.zip_with("one", F.slice("one", 2, F.greatest(F.size("one"), F.lit(1))), lambda x, y: (x % 2) != (y % 2))
    per_user = (
        pairs.select(
            "product_a",
            "product_b",
            "aisle_id",
            F.size(F.array_intersect("a", "b")).alias("both"),
            (F.size("a") + F.size("b")).alias("purchases"),
            one.alias("one"),
        )
        .withColumn("switched", F.size(F.filter(changes, lambda c: c)))
    )
    return (
        per_user.groupBy("product_a", "product_b", "aisle_id")
        .agg(
            F.count(F.lit(1)).alias("users"),
            F.sum(F.col("purchases") - F.col("both")).alias("either"),
            F.sum("both").alias("together"),
            F.sum("switched").alias("switches"),
        )
        .where((F.col("switches") >= min_switches) & (10 * F.col("together") <= F.col("either")))
    )
