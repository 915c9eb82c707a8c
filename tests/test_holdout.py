"""The comparison on held-out users: no leak, exact rows where no model is involved, and totals that agree."""

import shutil

import pytest
from pyspark.sql import functions as F

from cartwise import jobs

SMALL = {"num_trees": 8, "rounds": 3}
TABLES = ["shop_orders", "prior_lines", "train_lines", "products", "aisles", "departments"]


@pytest.fixture(scope="module")
def source(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def compared(spark, source):
    return jobs.holdout_model_comparison(spark, source, **SMALL).collect()


def test_purchase_share_equals_its_own_evaluation(spark, source, compared):
    users = {r.order_id: r.user_id for r in spark.read.parquet(f"{source}/shop_orders.parquet").where("eval_set = 'train'").collect()}
    whole = {r.order_id: r for r in jobs.basket_f1_evaluation(spark, source, 0.3).collect() if users[r.order_id] % 5 == 0}
    found = {r.order_id: r for r in compared if r.scorer == "probability"}
    assert set(found) == set(whole) and len(compared) == 3 * len(found)
    for order, r in found.items():
        assert (r.predicted, r.actual, r.hits, r.f1) == (*(whole[order][c] for c in ("predicted", "actual", "hits")), pytest.approx(whole[order].f1))


def test_department_totals_add_up(spark, source, compared):
    rows = jobs.basket_f1_by_department(spark, source, **SMALL).collect()
    departments = spark.read.parquet(f"{source}/departments.parquet").count()
    assert len(rows) == 3 * (departments + 1)
    for scorer in jobs.SCORERS:
        for count in ("predicted", "actual", "hits"):
            assert sum(r[count] for r in rows if r.scorer == scorer) == sum(r[count] for r in compared if r.scorer == scorer)
    for r in rows:
        assert r.precision == (r.hits / r.predicted if r.predicted else None)
        assert r.recall == (r.hits / r.actual if r.actual else None)


def test_what_held_out_users_bought_changes_no_prediction(spark, source, compared, tmp_path):
    for name in TABLES:
        if name != "train_lines":
            shutil.copy(f"{source}/{name}.parquet", f"{tmp_path}/{name}.parquet")
    held_out = spark.read.parquet(f"{source}/shop_orders.parquet").where("user_id % 5 = 0").select("order_id").distinct().withColumn("held", F.lit(1))
    lines = spark.read.parquet(f"{source}/train_lines.parquet")
    # made up for the test: held-out users buy other products than they did
    other = F.when(F.col("held") == 1, F.col("product_id") % 50 + 1).otherwise(F.col("product_id"))
    changed = lines.join(held_out, "order_id", "left").withColumn("product_id", other).select(lines.columns)
    changed.dropDuplicates(["order_id", "product_id"]).write.parquet(f"{tmp_path}/train_lines.parquet")
    again = jobs.holdout_model_comparison(spark, str(tmp_path), **SMALL).collect()
    assert {(r.scorer, r.order_id): r.predicted for r in again} == {(r.scorer, r.order_id): r.predicted for r in compared}
    assert sum(r.hits for r in again) != sum(r.hits for r in compared)
