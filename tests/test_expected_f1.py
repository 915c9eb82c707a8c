"""The chosen basket has the best expected F1 of all possible baskets."""

from itertools import product

import numpy as np
import pytest

from cartwise import jobs
from cartwise.plans.expected_f1 import expected_f1_by_size
from cartwise.sources.tables import load_shop


def _expected(basket: tuple, chances: list[float]) -> float:
    total = 0.0
    for bought in product((0, 1), repeat=len(chances)):
        weight = np.prod([p if x else 1 - p for p, x in zip(chances, bought)])
        size = sum(basket) + sum(bought)
        total += weight * (2 * sum(a * b for a, b in zip(basket, bought)) / size if size else 1.0)
    return total


@pytest.mark.parametrize("chances", [[], [0.2], [1.0, 0.5, 0.5], [0.9, 0.4, 0.3, 0.3, 0.05], [0.1, 0.1, 0.02]])
def test_values_equal_those_over_all_baskets(chances):
    got = expected_f1_by_size(np.array(chances))
    for size, value in enumerate(got):
        of_size = [b for b in product((0, 1), repeat=len(chances)) if sum(b) == size]
        assert value == pytest.approx(max(_expected(b, chances) for b in of_size))


def test_every_test_order_gets_one_basket(spark, data_root):
    source = f"{data_root}/sf0.001"
    rows = jobs.expected_f1_baskets(spark, source).collect()
    orders = load_shop(spark, source).orders.where("eval_set = 'test'")
    assert sorted(r.order_id for r in rows) == sorted(r.order_id for r in orders.select("order_id").collect())
    for r in rows:
        ids = [] if r.products == "None" else [int(p) for p in r.products.split(" ")]
        assert len(ids) == r.size and ids == sorted(set(ids)) and 0 <= r.expected_f1 <= 1 + 1e-9
