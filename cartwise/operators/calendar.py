"""Order calendars and purchase gaps.

A user's orders carry only the days since the previous order, so absolute
time is rebuilt as a running sum of those days along ``order_number``.

Two variants exist, as the two feature sets need them:

- ``'a'``: every prior order counts, also orders without lines;
- ``'b'``: only prior orders that have at least one prior line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwise.functions.exprs import day_part, weekend
from cartwise.sources.tables import ShopData, dealt

VARIANTS = ("a", "b")


def split_users(data: ShopData, split: str) -> DataFrame:
    """Users that have an order whose eval_set equals ``split``."""
    return data.orders.filter(F.col("eval_set") == split).select("user_id").distinct()


def prior_orders(data: ShopData, users: DataFrame | None = None) -> DataFrame:
    orders = data.orders.filter(F.col("eval_set") == "prior")
    if users is not None:
        orders = orders.join(users, "user_id", "left_semi")
    return orders


def order_calendar(data: ShopData, variant: str = "a", users: DataFrame | None = None) -> DataFrame:
    """Running days per prior order of each user and the user's whole span.

    Columns: user_id, order_id, order_number, order_dow, order_hour_of_day,
    days_since_prior_order (null as 0), cumsum_days, max_period.
    """
    if variant not in VARIANTS:
        raise ValueError(f"variant must be one of {VARIANTS}")
    orders = prior_orders(data, users)
    if variant == "b":
        orders = orders.join(data.prior_lines.select("order_id"), "order_id", "left_semi")
    days = F.coalesce(F.col("days_since_prior_order"), F.lit(0.0))
    by_user = Window.partitionBy("user_id").orderBy("order_number", "order_id")
    running = by_user.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = by_user.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (
        orders.select(
            "user_id",
            "order_id",
            "order_number",
            "order_dow",
            "order_hour_of_day",
            days.alias("days_since_prior_order"),
        )
        .withColumn("cumsum_days", F.sum("days_since_prior_order").over(running))
        .withColumn("max_period", F.max("cumsum_days").over(whole))
    )


def calendar_lines(data: ShopData, variant: str = "a", users: DataFrame | None = None) -> DataFrame:
    """Prior lines with the calendar of their order, hash-partitioned on user_id.

    The lines of an order stay side by side, so that what they share compresses well.
    In variant ``'b'`` the lines name all orders that count, so their running days are
    summed up over the lines themselves, each order at its first one.
    """
    if variant != "b":
        return dealt(data.prior_lines.join(order_calendar(data, variant, users), "order_id"), "user_id", data.tasks)
    first = F.row_number().over(Window.partitionBy("order_id").orderBy("product_id")) == 1
    days = F.coalesce(F.col("days_since_prior_order"), F.lit(0.0))
    of_user = Window.partitionBy("user_id")
    until_order = of_user.orderBy("order_number", "order_id")  # the lines of an order are peers
    lines = data.prior_lines.withColumn("_first", first).join(prior_orders(data, users).drop("eval_set"), "order_id")
    return (
        dealt(lines, "user_id", data.tasks)
        .withColumn("days_since_prior_order", days)
        .withColumn("cumsum_days", F.sum(F.when(F.col("_first"), F.col("days_since_prior_order"))).over(until_order))
        .withColumn("max_period", F.max("cumsum_days").over(of_user))
        .drop("_first")
    )


def purchase_gaps(data: ShopData, variant: str = "a", users: DataFrame | None = None) -> DataFrame:
    """Days since the same user last bought the same product, per prior purchase.

    Null on the pair's first purchase. Columns: user_id, product_id, order_id,
    order_number, cumsum_days, gap, and the helpers add_to_cart_order,
    days_since_prior_order and max_period. Rows are hash-partitioned on user_id.
    """
    by_pair = Window.partitionBy("user_id", "product_id").orderBy("order_number", "order_id")
    return calendar_lines(data, variant, users).withColumn(
        "gap", F.col("cumsum_days") - F.lag("cumsum_days").over(by_pair)
    )


def order_day_part_flags(data: ShopData) -> DataFrame:
    """Day part and weekend flag of every order."""
    return data.orders.select(
        "order_id",
        "user_id",
        "eval_set",
        day_part("order_hour_of_day").alias("day_part"),
        weekend("order_dow").alias("weekend"),
    )


def final_orders(data: ShopData, split: str | None = None) -> DataFrame:
    """The non-prior (train or test) orders, optionally of one eval_set."""
    cond = F.col("eval_set") != "prior" if split is None else F.col("eval_set") == split
    return data.orders.filter(cond)


def next_order_context(data: ShopData, split: str = "train") -> DataFrame:
    """Time features of each split user's final order, one row per user."""
    latest = F.max_by(
        F.struct("order_id", "order_hour_of_day", "order_dow", "days_since_prior_order"),
        F.struct("order_number", "order_id"),
    )
    per_user = final_orders(data, split).groupBy("user_id").agg(latest.alias("o"))
    return per_user.select(
        "user_id",
        F.col("o.order_id").alias("order_id"),
        day_part("o.order_hour_of_day").alias("day_part_recent"),
        weekend("o.order_dow").alias("weekend_recent"),
        F.coalesce(F.col("o.days_since_prior_order"), F.lit(0.0)).alias("days_since_prior_order"),
    )
