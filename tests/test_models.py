"""Laws of the model, sample and sketch queries on the smallest tables.

Their exact values depend on a fit or a random draw, so the checks are the
laws the outputs must obey: schema, keys, ranges, the label rule, sample
sizes and repeatability, and sketch error against an exact count.
"""

import pytest
from pyspark.sql import functions as F

from cartwise import jobs
from cartwise.plans.matrix_b import FEATURES_B
from cartwise.sources.tables import load_shop


@pytest.fixture(scope="module")
def source(data_root):
    return f"{data_root}/sf0.001"


def test_boosted_scores_cover_every_test_pair(spark, source):
    scores = jobs.boosted_tree_scores(spark, source)
    assert scores.columns == ["order_id", "product_id", "score", "label"]
    test = jobs.test_split_b(spark, source)
    assert scores.count() == test.count()
    assert scores.select("order_id", "product_id").distinct().count() == scores.count()
    bad = scores.filter(
        (F.col("score") < 0) | (F.col("score") > 1) | (F.col("label") != (F.col("score") > 0.21).cast("int"))
    )
    assert bad.count() == 0


def test_training_loss_is_positive_and_falls(spark, source):
    rows = jobs.training_logloss(spark, source).orderBy("round").collect()
    assert [r["round"] for r in rows] == list(range(1, 81))
    assert all(r.logloss > 0 for r in rows)
    assert rows[-1].logloss < rows[0].logloss


def test_train_sample_is_an_exact_repeatable_fraction(spark, source):
    n = jobs.train_split_b(spark, source).count()
    first = jobs.train_sample(spark, source, 0.2, 7)
    again = jobs.train_sample(spark, source, 0.2, 7)
    assert first.count() == round(0.2 * n)
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, again.collect()))
    assert first.exceptAll(jobs.train_split_b(spark, source)).count() == 0


def test_sampled_prior_baskets_draw_at_most_n_orders(spark, source):
    sample = jobs.sampled_prior_baskets(spark, source, 50, 3)
    assert sample.select("order_id").distinct().count() <= 50
    assert sample.select("order_id", "product_id").distinct().count() == sample.count()
    again = jobs.sampled_prior_baskets(spark, source, 50, 3)
    assert sorted(map(tuple, sample.collect())) == sorted(map(tuple, again.collect()))


def test_forest_importance_is_a_distribution_over_the_features(spark, source):
    rows = jobs.forest_feature_importance(spark, source, 0.1, 20).collect()
    assert sorted(r.feature for r in rows) == sorted(FEATURES_B)
    assert all(r.importance >= 0 for r in rows)
    assert sum(r.importance for r in rows) == pytest.approx(1.0)


def test_forest_department_labels_follow_the_threshold(spark, source):
    scores = jobs.forest_department_scores(spark, source, num_trees=10)
    bad = scores.filter(
        (F.col("probability") < 0)
        | (F.col("probability") > 1)
        | (F.col("label") != (F.col("probability") > 0.3).cast("int"))
    )
    assert scores.count() > 0 and bad.count() == 0


def test_distinct_product_estimates_are_close(spark, source):
    data = load_shop(spark, source)
    exact = (
        data.prior_lines.join(data.orders, "order_id")
        .groupBy("user_id")
        .agg(F.countDistinct("product_id").alias("exact"))
    )
    both = exact.join(jobs.approx_distinct_products_per_user(spark, source), "user_id", "full")
    rows = both.collect()
    assert all(r.exact is not None and r.distinct_products_est is not None for r in rows)
    close = [abs(r.distinct_products_est - r.exact) <= 0.05 * r.exact for r in rows]
    assert sum(close) >= 0.95 * len(rows)
    assert all(r.distinct_products_est == 1 for r in rows if r.exact == 1)


def test_heavy_hitters_keep_every_frequent_product(spark, source):
    lines = load_shop(spark, source).prior_lines
    total = lines.count()
    exact = {r.product_id: r["count"] for r in lines.groupBy("product_id").count().collect()}
    got = {r.product_id: r.lines_est for r in jobs.approx_heavy_hitter_products(spark, source, 0.01).collect()}
    assert {p for p, c in exact.items() if c >= 0.01 * total} <= set(got)
    assert all(exact.get(p, 0) >= 0.009 * total for p in got)
    assert all(abs(est - exact.get(p, 0)) <= 0.001 * total for p, est in got.items())


def test_predicted_products_lie_in_the_aisle_of_the_line(spark, source):
    lines = jobs.split_by_eval_set(spark, source, "prior").filter("product_id is not null")
    found = jobs.forest_product_as_class(spark, source, num_trees=5)
    assert found.count() == lines.count()
    aisles = {r.product_id: r.aisle_id for r in load_shop(spark, source).products.collect()}
    pairs = found.groupBy("product_id", "predicted_product_id").agg(F.count("*").alias("n"), F.min("probability").alias("p"))
    rows = pairs.collect()
    assert all(aisles.get(r.product_id) == aisles.get(r.predicted_product_id) and 0 < r.p <= 1 for r in rows)
    right = sum(r.n for r in rows if r.product_id == r.predicted_product_id)
    assert right > 0.4 * sum(r.n for r in rows)


def test_buyers_by_aisle_are_close(spark, data_root):
    data = load_shop(spark, f"{data_root}/sf0.01")
    lines = data.prior_lines.join(data.orders, "order_id").join(data.products, "product_id").filter("aisle_id is not null")
    exact = {r.aisle_id: r.n for r in lines.groupBy("aisle_id").agg(F.countDistinct("user_id").alias("n")).collect()}
    got = {r.aisle_id: r.buyers_est for r in jobs.approx_buyers_by_aisle(spark, f"{data_root}/sf0.01").collect()}
    assert set(got) == set(exact)
    assert all(abs(got[a] - n) <= (0.05 * n if n >= 1000 else 10) for a, n in exact.items())


def test_forest_over_all_departments_is_stored_and_scores_every_row(spark, source):
    scores = jobs.forest_all_departments(spark, source, num_trees=10)
    test = jobs.build_feature_matrix_a_test(spark, source)
    assert scores.columns == ["user_id", "product_id", "weekend", "probability", "label"]
    assert scores.count() == test.count() > 0
    assert scores.where("probability not between 0 and 1 or label <> cast(probability > 0.3 as int)").count() == 0
    # a second call applies the same trees
    again = jobs.forest_all_departments(spark, source, num_trees=10, threshold=0.5)
    assert scores.drop("label").exceptAll(again.drop("label")).count() == 0
    paths = {f.rsplit("/", 1)[0].split(":", 1)[-1] for f in again.inputFiles()}
    assert any("/forest_all_departments/" in p for p in paths)
