"""Large tables are neither held in hash tables of single lines nor shuffled more than needed."""

import re
from dataclasses import replace

import pytest

from cartwise import jobs
from cartwise.operators import features_b, loyalty, quality, sketches
from cartwise.plans import matrix_b
from cartwise.sources import tables
from cartwise.sources.sinks import write_parquet
from cartwise.sources.tables import LINES_SCHEMA, distinct_lines, load_shop
from tests.compare import normalise


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_copies_of_lines_are_found_by_sorting(spark):
    rows = [(1, 1, 1, 0), (1, 2, 2, 1), (1, 1, 1, 0), (2, 1, 1, 1), (2, 1, 1, 1), (2, 1, 1, 1)]
    found = distinct_lines(spark.createDataFrame(rows, LINES_SCHEMA))
    assert sorted(map(tuple, found.collect())) == sorted(set(rows))
    assert "Aggregate" not in _plan(found)


def test_lines_are_dealt_to_more_tasks_as_they_grow(spark, data_root, monkeypatch):
    source = f"{data_root}/sf0.001"
    assert load_shop(spark, source).tasks is None
    monkeypatch.setattr(tables, "TASK_BYTES", 1000)
    data = load_shop(spark, source)
    assert data.tasks > int(spark.conf.get("spark.sql.shuffle.partitions"))
    joined = data.prior_lines.join(data.orders, "order_id")
    assert _plan(joined).count("Exchange") == 2  # orders and lines meet without a further shuffle
    assert joined.rdd.getNumPartitions() == data.tasks
    assert joined.count() == load_shop(spark, source).prior_lines.join(data.orders, "order_id").count() > 0


def test_matrix_b_is_built_from_its_profile_without_a_shuffle(spark, data_root, tmp_path):
    source = f"{data_root}/sf0.001"
    profile = write_parquet(features_b.pair_profile(load_shop(spark, source)), f"{tmp_path}/pairs")
    products = write_parquet(features_b.product_totals(profile), f"{tmp_path}/products")
    matrix = matrix_b.feature_matrix_b(profile, products)
    assert "hashpartitioning" not in _plan(matrix)
    assert matrix.count() == jobs.build_feature_matrix_b(spark, source).count() > 0


def test_pair_profile_reads_and_shuffles_the_prior_lines_once(spark, data_root):
    plan = _plan(features_b.pair_profile(load_shop(spark, f"{data_root}/sf0.001")))
    assert plan.count("/prior_lines.parquet") == 1


@pytest.mark.parametrize("name", ["single_purchase_pairs", "user_order_span", "user_top_products", "reorder_label_check", "day_part_mode"])
def test_pairs_are_summed_up_where_the_lines_of_their_user_are(spark, data_root, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
    assert re.search(r"hashpartitioning\(user_id#\d+L, \d+\), REPARTITION", plan)
    assert not re.search(r"hashpartitioning\(user_id#\d+L, product_id", plan)


def test_wrong_reorder_flags_are_found_in_prior_and_train_lines(spark, data_root):
    orders = spark.createDataFrame([(1, 1, "prior", 1), (2, 1, "prior", 2), (3, 1, "train", 3)], "order_id long, user_id long, eval_set string, order_number int")
    prior = spark.createDataFrame([(1, 1, 1, 1), (2, 1, 1, 0), (2, 3, 2, 0)], LINES_SCHEMA)
    train = spark.createDataFrame([(3, 1, 1, 1), (3, 2, 2, 1), (3, 3, 3, 0)], LINES_SCHEMA)
    data = replace(load_shop(spark, f"{data_root}/sf0.001"), orders=orders, prior_lines=prior, train_lines=train)
    found = sorted(map(tuple, quality.reorder_label_check(data).collect()))
    assert found == [(1, 1, 1, 0), (2, 1, 0, 1), (3, 2, 1, 0), (3, 3, 0, 1)]


def test_large_orders_are_not_broadcast(spark, data_root, monkeypatch):
    monkeypatch.setattr(tables, "TASK_BYTES", 1000)
    steps = _plan(loyalty.purchase_steps(load_shop(spark, f"{data_root}/sf0.001")))
    assert "SortMergeJoin [order_id" in steps and "BroadcastHashJoin [order_id" not in steps


def test_large_tables_give_the_same_lines(spark, data_root, monkeypatch):
    source = f"{data_root}/sf0.001"
    expected = jobs.denormalised_lines(spark, source).collect()
    monkeypatch.setattr(tables, "TASK_BYTES", 1000)
    assert normalise(map(tuple, jobs.denormalised_lines(spark, source).collect())) == normalise(map(tuple, expected))


def test_sketches_of_a_user_are_made_in_one_task(spark, data_root):
    plan = _plan(sketches.approx_distinct_products_per_user(load_shop(spark, f"{data_root}/sf0.001")))
    sketching = plan.index("approx_count_distinct")
    last = plan.rindex("approx_count_distinct")
    assert "Exchange" not in plan[sketching:last]


def test_lines_of_an_order_are_counted_once_without_hashing_them_all(spark, data_root):
    prior = spark.createDataFrame([(-1, 1, 1, 0), (-1, 2, 2, 0)], LINES_SCHEMA)
    train = spark.createDataFrame([(-1, 2, 1, 0), (-1, 3, 2, 0)], LINES_SCHEMA)
    data = replace(load_shop(spark, f"{data_root}/sf0.001"), prior_lines=prior, train_lines=train)
    found = quality.order_line_completeness(data)
    assert [tuple(r) for r in found.where("order_id = -1").collect()] == [(-1, False, None, 3, "orphan")]
    keys = [line.split("functions=")[0] for line in _plan(found).splitlines() if "Aggregate(" in line]
    assert keys and not any("product_id" in k for k in keys)
