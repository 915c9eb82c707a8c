"""Baskets with the best expected F1, in place of one threshold for all orders."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwise.functions.exprs import ids_text
from cartwise.operators.features_a import purchase_probability
from cartwise.sources.tables import ShopData

#: Expected values this close count as equal.
SAME = 1e-9
BEST_SIZE = T.StructType([T.StructField("size", T.IntegerType()), T.StructField("expected_f1", T.DoubleType())])


def expected_f1_by_size(chances: np.ndarray) -> np.ndarray:
    """Expected F1 of the 0, 1, ... likeliest products, given falling chances.

    Each product is bought independently of the others. Among baskets of one
    size the likeliest products are best, so these values cover all baskets.
    ``rest[a]`` is the mean of 1 / (a + bought products outside the basket);
    taking a product out of the basket updates it in one pass.
    """
    n = len(chances)
    hits = [np.ones(1)]
    for p in chances:
        hits.append(np.append(hits[-1] * (1 - p), 0.0) + np.append(0.0, hits[-1] * p))
    values = np.empty(n + 1)
    values[0] = np.prod(1 - chances)
    rest = 1 / np.maximum(np.arange(3 * n + 1, dtype=float), 1)
    for size in range(n, 0, -1):
        found = np.arange(size + 1)
        values[size] = 2 * (found * hits[size] * rest[size : 2 * size + 1]).sum()
        p = chances[size - 1]
        rest = p * rest[1:] + (1 - p) * rest[:-1]
    return values


@F.pandas_udf(BEST_SIZE)
def _best_size(chances: pd.Series) -> pd.DataFrame:
    rows = []
    for c in chances:
        values = expected_f1_by_size(np.asarray(c, dtype=float))
        size = int(np.argmax(values >= values.max() - SAME))  # the smallest of equals
        rows.append((size, float(values[size])))
    return pd.DataFrame(rows, columns=["size", "expected_f1"])


def expected_f1_baskets(data: ShopData) -> DataFrame:
    """Per test order, the products with the highest expected F1 and that value.

    Candidates are the user's prior products with their purchase probability;
    equal chances go by the smaller product id. A user without candidates gets
    an empty basket, which is right for certain.
    """
    ranked = F.array_sort(F.collect_list(F.struct((-F.col("prod_prob")).alias("rank"), "product_id")))
    users = (
        purchase_probability(data, "test")
        .groupBy("user_id")
        .agg(ranked.alias("ranked"))
        .withColumn("best", _best_size(F.transform("ranked", lambda r: -r["rank"])))
        .select("user_id", "best.size", "best.expected_f1", F.slice("ranked.product_id", 1, F.col("best.size")).alias("ids"))
    )
    orders = data.orders.where("eval_set = 'test'").select("order_id", "user_id")
    return orders.join(users, "user_id", "left").select(
        "order_id",
        F.when(F.col("size") > 0, ids_text("ids")).otherwise("None").alias("products"),
        F.coalesce("size", F.lit(0)).alias("size"),
        F.coalesce("expected_f1", F.lit(1.0)).alias("expected_f1"),
    )
