"""Feature matrix of variant B and its train, test and sample splits.

The matrix is built from the pair profile (``features_b.pair_profile``), the
only step that reads the prior lines. It holds all but the product totals. These
are summed up from the profile's rows and joined back by product; store both
first, so that the profile is read and not built twice, and small totals need no
shuffle of the pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.functions.exprs import flag_above, safe_ratio, z_score
from cartwise.functions.sampling import exact_fraction_sample
from cartwise.operators.features_b import (
    DEFAULT_MARGIN,
    PAIR,
    expected_gap,
)

# The 19 model inputs of variant B, in matrix order.
FEATURES_B = [
    "up_orders",
    "up_first_order",
    "up_last_order",
    "up_average_cart_position",
    "prod_orders",
    "prod_reorder_ratio",
    "user_orders",
    "user_period",
    "user_mean_days_since_prior",
    "user_total_products",
    "user_reorder_ratio",
    "user_distinct_products",
    "user_average_basket",
    "time_since_last_order",
    "avg_prod_gap",
    "cart_order_down",
    "up_order_rate",
    "up_orders_since_last_order",
    "up_order_rate_since_first_order",
]


def feature_matrix_b(profile: DataFrame, products: DataFrame, margin: float = DEFAULT_MARGIN) -> DataFrame:
    """All prior pairs of users with a final order: ids, eval_set, 19 features, raw label.

    ``products`` are the ``product_totals`` of ``profile``.
    """
    z = z_score(
        "last_cart_order", "up_average_cart_position", F.coalesce(F.col("sd_cart_order"), F.lit(0.0))
    )
    rows = (
        profile.withColumn("d_y", F.element_at(F.nullif("finals", F.array()), -1)["days_since_prior_order"])
        .withColumn("avg_prod_gap", expected_gap())
        .withColumn("cart_order_down", flag_above(z, margin))
        .withColumn("final", F.explode("finals"))
        .withColumn("reordered", F.explode_outer("labels"))
        .withColumn("order_id", F.col("final.order_id"))
        .withColumn("eval_set", F.col("final.eval_set"))
        .withColumn("time_since_last_order", F.col("final.days_since_prior_order"))
        .withColumn("user_average_basket", safe_ratio("user_total_products", "user_orders"))
        .withColumn("up_order_rate", safe_ratio("up_orders", "user_orders"))
        .withColumn("up_orders_since_last_order", F.col("user_orders") - F.col("up_last_order"))
        .withColumn(
            "up_order_rate_since_first_order",
            safe_ratio("up_orders", F.col("user_orders") - F.col("up_first_order") + 1),
        )
        .join(products, "product_id")
    )
    return rows.select(*PAIR, "order_id", "eval_set", *FEATURES_B, "reordered")


def labelled_train_rows(matrix: DataFrame) -> DataFrame:
    """Train pairs with ids kept and the 0/1 label (1 when the pair was bought)."""
    return matrix.filter(F.col("eval_set") == "train").select(
        *PAIR, *FEATURES_B, F.col("reordered").isNotNull().cast("int").alias("reordered")
    )


def train_split_b(matrix: DataFrame) -> DataFrame:
    return labelled_train_rows(matrix).drop(*PAIR)


def test_split_b(matrix: DataFrame) -> DataFrame:
    return matrix.filter(F.col("eval_set") == "test").select("order_id", "product_id", *FEATURES_B)


def train_sample(matrix: DataFrame, fraction: float = 0.2, seed: int = 42, keep_ids: bool = False) -> DataFrame:
    """Exactly round(fraction * n) train rows, drawn without replacement by ``seed``."""
    rows = exact_fraction_sample(labelled_train_rows(matrix), fraction, seed, PAIR)
    return rows if keep_ids else rows.drop(*PAIR)
