"""Per (user, product) features of variant A.

Variant A builds train and test features apart: each function takes a
``split`` ('train' or 'test') and works on the prior orders of the users
whose final order is in that split. Gap statistics use the rounded median of
positive gaps; pairs bought once have no gap and no cart deviation and drop
out of the joined matrix.

Modes are computed in one aggregation per pair with conditional counts for
each category (the category sets are fixed: four day parts, two weekend
values), which keeps map-side combining and needs a single shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.functions.exprs import (
    AFTERNOON,
    EVENING,
    MORNING,
    OTHER,
    day_part,
    flag_above,
    round_half_even,
    safe_ratio,
    weekend,
    z_score,
)
from cartwise.operators.calendar import prior_orders, purchase_gaps, split_users
from cartwise.sources.tables import ShopData, dealt

PAIR = ["user_id", "product_id"]
DEFAULT_MARGIN = 2.1  # z-score above which the last cart position counts as "far down"


def split_prior_lines(data: ShopData, split: str) -> DataFrame:
    """Prior lines of the split's users, each with the columns of its order, hash-partitioned on user_id."""
    orders = prior_orders(data, split_users(data, split))
    return dealt(data.prior_lines.join(orders, "order_id"), "user_id", data.tasks)


def gap_median(data: ShopData, split: str = "train") -> DataFrame:
    """Rounded median of the positive day gaps between purchases of a pair."""
    gaps = purchase_gaps(data, "a", split_users(data, split)).filter(
        F.col("gap").isNotNull() & (F.col("gap") != 0)
    )
    return gaps.groupBy(*PAIR).agg(
        round_half_even(F.median("gap")).alias("median_prod_day_gap")
    )


DAY_PART_CODES = [AFTERNOON, EVENING, MORNING, OTHER]  # alphabetical: the tie order


def day_part_counts() -> list:
    """Aggregates counting a pair's lines in each day part (null hours not counted)."""
    part = day_part("order_hour_of_day")
    return [F.count_if(part == code).alias(f"n_{code}") for code in DAY_PART_CODES]


def day_part_choice() -> tuple:
    """(best day part, its count) over the columns of ``day_part_counts``."""
    best = F.greatest(*[F.col(f"n_{code}") for code in DAY_PART_CODES])
    choice = F.when(F.col(f"n_{DAY_PART_CODES[0]}") == best, F.lit(DAY_PART_CODES[0]))
    for code in DAY_PART_CODES[1:]:
        choice = choice.when(F.col(f"n_{code}") == best, F.lit(code))
    return choice, best


def weekend_counts() -> list:
    """Aggregates counting a pair's weekday (0) and weekend (1) lines."""
    flag = weekend("order_dow")
    return [F.count_if(flag == 0).alias("n_wk0"), F.count_if(flag == 1).alias("n_wk1")]


def weekend_choices() -> tuple:
    """(array of tied best (weekend, weekend_count) structs, best count)."""
    best = F.greatest("n_wk0", "n_wk1")
    options = F.array(
        F.struct(F.lit(0).alias("weekend"), F.col("n_wk0").alias("weekend_count")),
        F.struct(F.lit(1).alias("weekend"), F.col("n_wk1").alias("weekend_count")),
    )
    return F.filter(options, lambda o: o["weekend_count"] == best), best


def day_part_mode(data: ShopData, split: str = "train") -> DataFrame:
    """Most frequent day part of a pair's purchases; ties go to A, E, M, O in that order."""
    counts = split_prior_lines(data, split).groupBy(*PAIR).agg(*day_part_counts())
    choice, best = day_part_choice()
    return counts.filter(best > 0).select(
        *PAIR, choice.alias("day_part"), best.alias("day_part_count")
    )


def weekend_mode(data: ShopData, split: str = "train") -> DataFrame:
    """Weekend value (0/1) most frequent in a pair's purchases; ties give both rows."""
    counts = split_prior_lines(data, split).groupBy(*PAIR).agg(*weekend_counts())
    modes, best = weekend_choices()
    return (
        counts.filter(best > 0)
        .select(*PAIR, F.explode(modes).alias("m"))
        .select(*PAIR, "m.weekend", "m.weekend_count")
    )


def purchase_probability(data: ShopData, split: str = "train") -> DataFrame:
    """Share of the user's prior orders holding the product, and that share on 0..10."""
    orders = prior_orders(data, split_users(data, split))
    order_count = orders.groupBy("user_id").agg(F.count(F.lit(1)).alias("order_count"))
    prod_count = (
        dealt(data.prior_lines.join(orders, "order_id"), "user_id", data.tasks)
        .groupBy(*PAIR)
        .agg(F.count(F.lit(1)).alias("prod_count"))
    )
    prob = safe_ratio("prod_count", "order_count")
    return (
        prod_count.join(order_count, "user_id")
        .withColumn("prod_prob", prob)
        .withColumn("prod_prob_rank", round_half_even(F.col("prod_prob") * 10))
        .select(*PAIR, "prod_count", "order_count", "prod_prob", "prod_prob_rank")
    )


def prior_order_sizes(data: ShopData, users: DataFrame | None = None) -> DataFrame:
    """(user_id, order_id, size) per prior order; an order without lines has size 1.

    The per-order line count needs no shuffle: lines are partitioned by order_id.
    """
    sizes = data.prior_lines.groupBy("order_id").agg(F.count(F.lit(1)).alias("size"))
    return prior_orders(data, users).join(sizes, "order_id", "left").select(
        "user_id", "order_id", F.coalesce(F.col("size"), F.lit(1)).alias("size")
    )


def basket_size_median(data: ShopData, split: str = "train") -> DataFrame:
    """Rounded median basket size of the user's prior orders (an empty order counts 1)."""
    return (
        prior_order_sizes(data, split_users(data, split))
        .groupBy("user_id")
        .agg(round_half_even(F.median("size")).alias("median_num_prod"))
    )


def cart_statistics(lines: DataFrame) -> DataFrame:
    """Mean, sample deviation and last cart position of each pair of ``lines``."""
    last = F.max_by("add_to_cart_order", F.struct("order_number", "order_id"))
    return lines.groupBy(*PAIR).agg(
        F.avg("add_to_cart_order").alias("mean_cart_order"),
        F.stddev_samp("add_to_cart_order").alias("sd_cart_order"),
        last.alias("last_cart_order"),
    )


def cart_trend_repeat(
    data: ShopData, split: str = "train", margin: float = DEFAULT_MARGIN
) -> DataFrame:
    """Flag pairs bought more than once whose last cart position is far above usual."""
    stats = cart_statistics(split_prior_lines(data, split)).filter(
        F.col("sd_cart_order").isNotNull()
    )
    z = z_score("last_cart_order", "mean_cart_order", "sd_cart_order")
    return stats.select(
        *PAIR,
        "mean_cart_order",
        "sd_cart_order",
        "last_cart_order",
        z.alias("z_score"),
        flag_above(z, margin).alias("cart_order_down"),
    )


def train_pairs_bought(data: ShopData) -> DataFrame:
    """Distinct (user, product) of the train lines, each with the user of its order."""
    owners = data.orders.select("order_id", "user_id")
    return data.train_lines.join(owners, "order_id").select(*PAIR).distinct()


def bought_label_a(data: ShopData) -> DataFrame:
    """1 if a train user's prior pair is in the user's train order, else 0."""
    pairs = split_prior_lines(data, "train").select(*PAIR).distinct()
    bought = train_pairs_bought(data).withColumn("hit", F.lit(1))
    return pairs.join(bought, PAIR, "left").select(
        *PAIR, F.coalesce(F.col("hit"), F.lit(0)).alias("bought")
    )
