"""One function per named query: ``(spark, source_dir, **params) -> DataFrame``.

``source_dir`` is a folder holding the shop tables as ``<name>.parquet``.
Each function loads the cleaned tables and runs the operator of the same
name; jobs that persist tables write under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.operators import (
    calendar,
    cooccurrence,
    denormalise,
    features_a,
    features_b,
    loyalty,
    quality,
    reports,
    sketches,
)
from cartwise.models import bagging, boosted, forest, neighbours, recommend, second_order
from cartwise.plans import baskets, expected_f1, holdout, matrix_a, matrix_b
from cartwise.session import brief_shuffles, job_folder
from cartwise.sources import csv_files, ingest
from cartwise.sources.sinks import is_complete, stored_or_build, write_basket_file, write_parquet
from cartwise.sources.tables import delivery_files, input_identity, load_raw, load_shop, read_deliveries
from cartwise.sources.upsert import OrderStore, UserProductStatsStore, merge_deliveries
from cartwise.streaming import streams

#: Part of the key of stored tables; raise it when their columns or rules change.
LAYOUT = 4


def _data(spark: SparkSession, source_dir: str):
    return load_shop(spark, source_dir)


# -- calendars and gaps -------------------------------------------------------


def order_calendar(spark: SparkSession, source_dir: str, variant: str = "a") -> DataFrame:
    return calendar.order_calendar(_data(spark, source_dir), variant).select(
        "user_id", "order_id", "order_number", "cumsum_days", "max_period"
    )


def purchase_gaps(spark: SparkSession, source_dir: str, variant: str = "a") -> DataFrame:
    return calendar.purchase_gaps(_data(spark, source_dir), variant).select(
        "user_id", "product_id", "order_id", "order_number", "cumsum_days", "gap"
    )


def order_day_part_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    return calendar.order_day_part_flags(_data(spark, source_dir))


def next_order_context(spark: SparkSession, source_dir: str, split: str = "train") -> DataFrame:
    return calendar.next_order_context(_data(spark, source_dir), split)


# -- variant A pair features --------------------------------------------------


def gap_median(spark: SparkSession, source_dir: str, split: str = "train") -> DataFrame:
    return features_a.gap_median(_data(spark, source_dir), split)


def day_part_mode(spark: SparkSession, source_dir: str, split: str = "train") -> DataFrame:
    return features_a.day_part_mode(_data(spark, source_dir), split)


def weekend_mode(spark: SparkSession, source_dir: str, split: str = "train") -> DataFrame:
    return features_a.weekend_mode(_data(spark, source_dir), split)


def purchase_probability(spark: SparkSession, source_dir: str, split: str = "train") -> DataFrame:
    return features_a.purchase_probability(_data(spark, source_dir), split)


def basket_size_median(spark: SparkSession, source_dir: str, split: str = "train") -> DataFrame:
    return features_a.basket_size_median(_data(spark, source_dir), split)


def cart_trend_repeat(
    spark: SparkSession, source_dir: str, split: str = "train", margin: float = 2.1
) -> DataFrame:
    return features_a.cart_trend_repeat(_data(spark, source_dir), split, margin)


def bought_label_a(spark: SparkSession, source_dir: str) -> DataFrame:
    return features_a.bought_label_a(_data(spark, source_dir))


# -- variant B features -------------------------------------------------------


def product_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return features_b.product_stats(_data(spark, source_dir))


def user_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return features_b.user_stats(_data(spark, source_dir))


def user_product_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return features_b.user_product_stats(_data(spark, source_dir))


def gap_mean_with_single(spark: SparkSession, source_dir: str) -> DataFrame:
    return features_b.gap_mean_with_single(_data(spark, source_dir))


def cart_trend_all(spark: SparkSession, source_dir: str, margin: float = 2.1) -> DataFrame:
    return features_b.cart_trend_all(_data(spark, source_dir), margin)


def single_purchase_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    return features_b.single_purchase_pairs(_data(spark, source_dir))


def user_order_span(spark: SparkSession, source_dir: str) -> DataFrame:
    return features_b.user_order_span(_data(spark, source_dir))


# -- loyalty ------------------------------------------------------------------


def user_product_reorder_streak(spark: SparkSession, source_dir: str) -> DataFrame:
    return loyalty.user_product_reorder_streak(_data(spark, source_dir))


def days_to_next_purchase_estimate(spark: SparkSession, source_dir: str) -> DataFrame:
    return loyalty.days_to_next_purchase_estimate(_data(spark, source_dir))


def product_substitution_pairs(spark: SparkSession, source_dir: str, min_switches: int = 20) -> DataFrame:
    path = job_folder(spark, "purchase_steps", input_identity(spark, source_dir), LAYOUT)
    bought = stored_or_build(spark, path, lambda: loyalty.purchase_steps(_data(spark, source_dir)))
    return loyalty.product_substitution_pairs(bought, min_switches)


# -- denormalised tables ------------------------------------------------------


def denormalised_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return denormalise.denormalised_lines(_data(spark, source_dir))


def split_by_eval_set(spark: SparkSession, source_dir: str, eval_set: str = "prior") -> DataFrame:
    return denormalise.split_by_eval_set(_data(spark, source_dir), eval_set)


def prior_lines_of_split(spark: SparkSession, source_dir: str, split: str = "train") -> DataFrame:
    return denormalise.prior_lines_of_split(_data(spark, source_dir), split)


def denormalised_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalogue with aisle and department names, written for the feature jobs."""
    path = job_folder(spark, "denormalised_products", source_dir)
    return write_parquet(denormalise.denormalised_products(_data(spark, source_dir)), path)


def train_line_users(spark: SparkSession, source_dir: str) -> DataFrame:
    return denormalise.train_line_users(_data(spark, source_dir))


def sampled_prior_baskets(spark: SparkSession, source_dir: str, n: int = 3000, seed: int = 1) -> DataFrame:
    return denormalise.sampled_prior_baskets(_data(spark, source_dir), n, seed)


# -- reports ------------------------------------------------------------------


def top_products_by_department(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    return reports.top_products_by_department(_data(spark, source_dir), k)


def aisle_reorder_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.aisle_reorder_rates(_data(spark, source_dir))


def department_day_part_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.department_day_part_share(_data(spark, source_dir))


def order_time_heatmap(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.order_time_heatmap(_data(spark, source_dir))


def basket_size_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.basket_size_distribution(_data(spark, source_dir))


def days_between_orders_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.days_between_orders_histogram(_data(spark, source_dir))


def user_top_products(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    return reports.user_top_products(_data(spark, source_dir), k)


def new_product_share_by_department(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.new_product_share_by_department(_data(spark, source_dir))


# -- co-occurrence ------------------------------------------------------------


def product_pair_cooccurrence(spark: SparkSession, source_dir: str, min_support: int = 50) -> DataFrame:
    return cooccurrence.product_pair_cooccurrence(_data(spark, source_dir), min_support)


def association_rules(
    spark: SparkSession, source_dir: str, min_support: int = 50, min_confidence: float = 0.1
) -> DataFrame:
    return cooccurrence.association_rules(_data(spark, source_dir), min_support, min_confidence)


def approx_pair_cooccurrence(
    spark: SparkSession, source_dir: str, fraction: float = 0.1, seed: int = 7, min_est: float = 10_000
) -> DataFrame:
    return cooccurrence.approx_pair_cooccurrence(_data(spark, source_dir), fraction, seed, min_est)


# -- sketches -----------------------------------------------------------------


def approx_distinct_products_per_user(spark: SparkSession, source_dir: str) -> DataFrame:
    return sketches.approx_distinct_products_per_user(_data(spark, source_dir))


def approx_buyers_by_aisle(spark: SparkSession, source_dir: str) -> DataFrame:
    return sketches.approx_buyers_by_aisle(_data(spark, source_dir))


def approx_gap_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return sketches.approx_gap_quantiles(_data(spark, source_dir))


def approx_heavy_hitter_products(spark: SparkSession, source_dir: str, share: float = 0.01) -> DataFrame:
    return sketches.approx_heavy_hitter_products(_data(spark, source_dir), share)


# -- data checks --------------------------------------------------------------


def data_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Defect counts of the raw tables, written as a report table."""
    path = job_folder(spark, "data_quality_report", source_dir)
    return write_parquet(quality.data_quality_report(load_raw(spark, source_dir)), path)


def reorder_label_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.reorder_label_check(_data(spark, source_dir))


def order_line_completeness(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.order_line_completeness(_data(spark, source_dir))


# -- feature matrices ---------------------------------------------------------


def build_feature_matrix_a_train(spark: SparkSession, source_dir: str, margin: float = 2.1) -> DataFrame:
    """Labelled variant A rows of train users, written for the model phase."""
    return _stored_matrix_a(spark, source_dir, "train", margin)


def build_feature_matrix_a_test(spark: SparkSession, source_dir: str, margin: float = 2.1) -> DataFrame:
    """Unlabelled variant A rows of test users, written for scoring."""
    return _stored_matrix_a(spark, source_dir, "test", margin)


def build_feature_matrix_b(spark: SparkSession, source_dir: str, margin: float = 2.1) -> DataFrame:
    """Variant B matrix of all pairs with the raw label, written for the model phase."""
    return _stored_matrix_b(spark, source_dir, margin)


def train_split_b(spark: SparkSession, source_dir: str) -> DataFrame:
    return matrix_b.train_split_b(_stored_matrix_b(spark, source_dir))


def test_split_b(spark: SparkSession, source_dir: str) -> DataFrame:
    return matrix_b.test_split_b(_stored_matrix_b(spark, source_dir))


def train_sample(spark: SparkSession, source_dir: str, fraction: float = 0.2, seed: int = 42) -> DataFrame:
    return _stored_sample_b(spark, source_dir, fraction, seed)


# -- basket files and their evaluation ----------------------------------------


def basket_text_from_probability(spark: SparkSession, source_dir: str, threshold: float = 0.3) -> DataFrame:
    """Basket file of test orders from purchase probability, written as CSV."""
    path = job_folder(spark, "basket_text_from_probability", source_dir, threshold)
    rows = baskets.basket_text_from_probability(_data(spark, source_dir), threshold)
    return write_basket_file(rows, path)


def basket_text_anti_from_rate(spark: SparkSession, source_dir: str, threshold: float = 0.21) -> DataFrame:
    """Variant B basket file scored by the pair's order rate, written as CSV."""
    path = job_folder(spark, "basket_text_anti_from_rate", source_dir, threshold)
    scored = matrix_b.test_split_b(_stored_matrix_b(spark, source_dir))
    return write_basket_file(baskets.baskets_from_scores(scored, "up_order_rate", threshold), path)


def expected_f1_baskets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Baskets of test orders with the best expected F1; the basket file is written as CSV."""
    folder = job_folder(spark, "expected_f1_baskets", input_identity(spark, source_dir), LAYOUT)
    rows = write_parquet(expected_f1.expected_f1_baskets(_data(spark, source_dir)), f"{folder}/rows")
    write_basket_file(rows, f"{folder}/baskets")
    return rows


def basket_f1_evaluation(spark: SparkSession, source_dir: str, threshold: float = 0.3) -> DataFrame:
    return baskets.basket_f1_evaluation(_data(spark, source_dir), threshold)


def threshold_sweep_f1(spark: SparkSession, source_dir: str) -> DataFrame:
    return baskets.threshold_sweep_f1(_data(spark, source_dir))


# -- models -------------------------------------------------------------------


def _stored_matrix_a(spark: SparkSession, source_dir: str, split: str, margin: float = 2.1) -> DataFrame:
    path = job_folder(spark, "feature_matrix_a", input_identity(spark, source_dir), LAYOUT, split, margin)
    return stored_or_build(spark, path, lambda: matrix_a.feature_matrix_a(_data(spark, source_dir), split, margin))


def _stored_matrix_b(spark: SparkSession, source_dir: str, margin: float = 2.1) -> DataFrame:
    identity = input_identity(spark, source_dir)

    def build() -> DataFrame:
        path = job_folder(spark, "pair_profile_b", identity, LAYOUT)
        profile = stored_or_build(spark, f"{path}/pairs", lambda: features_b.pair_profile(_data(spark, source_dir)))
        products = stored_or_build(spark, f"{path}/products", lambda: features_b.product_totals(profile))
        return matrix_b.feature_matrix_b(profile, products, margin)

    return stored_or_build(spark, job_folder(spark, "feature_matrix_b", identity, LAYOUT, margin), build)


def _stored_sample_b(spark: SparkSession, source_dir: str, fraction: float, seed: int) -> DataFrame:
    path = job_folder(spark, "train_sample_b", input_identity(spark, source_dir), LAYOUT, fraction, seed)
    matrix = _stored_matrix_b(spark, source_dir)
    return stored_or_build(spark, path, lambda: matrix_b.train_sample(matrix, fraction, seed))


def _new_folder(path: str) -> str:
    return f"{path}-rows-{uuid.uuid4().hex}"


def _stored_department_forests(spark: SparkSession, source_dir: str, settings: bagging.Bagging, parts: int = 1) -> DataFrame:
    """``parts`` forests per department, each fitted and stored on its own, as one table of trees."""
    path = job_folder(spark, "department_forests", input_identity(spark, source_dir), LAYOUT, settings)
    blocks: list[bagging.Blocks] = []

    def fitted(part: int) -> DataFrame:
        if not blocks:
            blocks.append(forest.department_blocks(_stored_matrix_a(spark, source_dir, "train"), _new_folder(path)))
        return bagging.fit(blocks[0], replace(settings, seed=settings.seed + part - 1)).table(part)

    stored = [stored_or_build(spark, f"{path}/part-{part}", lambda part=part: fitted(part)) for part in range(1, parts + 1)]
    return reduce(DataFrame.unionByName, stored)


def forest_department_scores(
    spark: SparkSession, source_dir: str, num_trees: int = 500, max_depth: int = 10, threshold: float = 0.3, seed: int = 1
) -> DataFrame:
    """Scores of the A test rows by their department's forest; one scored set is written per department."""
    settings = bagging.Bagging(num_trees, max_depth, seed=seed)
    out = job_folder(spark, "forest_department_scores", input_identity(spark, source_dir), LAYOUT, settings, threshold)
    if not is_complete(spark, out):
        train, test = (_stored_matrix_a(spark, source_dir, split) for split in ("train", "test"))
        scores = forest.department_scores(train, test, _stored_department_forests(spark, source_dir, settings), threshold)
        write_parquet(scores, out, ["department_id"])
    kinds = "user_id long, product_id long, weekend int, probability double, label int, department_id int"
    return spark.read.schema(kinds).parquet(out).select(*forest.KEY_A, "department_id", "probability", "label")


def combined_forest_votes(
    spark: SparkSession, source_dir: str, parts: int = 3, num_trees: int = 100, max_depth: int = 10, threshold: float = 0.3
) -> DataFrame:
    """Votes of separately fitted and stored forests per department, combined without a new fit."""
    forests = _stored_department_forests(spark, source_dir, bagging.Bagging(num_trees, max_depth), parts)
    train, test = (_stored_matrix_a(spark, source_dir, split) for split in ("train", "test"))
    return forest.combined_votes(forest.department_votes(train, test, forests), parts, num_trees, threshold)


def forest_out_of_bag_error(spark: SparkSession, source_dir: str, num_trees: int = 500, max_depth: int = 10) -> DataFrame:
    """Error per department and class on training rows, judged by trees that didn't see them."""
    settings = bagging.Bagging(num_trees, max_depth)
    path = job_folder(spark, "forest_out_of_bag_error", input_identity(spark, source_dir), LAYOUT, settings)

    def build() -> DataFrame:
        blocks = forest.department_blocks(_stored_matrix_a(spark, source_dir, "train"), _new_folder(path))
        return forest.out_of_bag_error(bagging.fit(blocks, settings))

    return stored_or_build(spark, path, build)


def _sample_forest(spark: SparkSession, source_dir: str, fraction: float, seed: int, settings: bagging.Bagging, path: str) -> bagging.Forests:
    """The variant B forest, fitted on a sample of the training rows."""
    # the stored sample has no ids; its place in the files tells equal rows apart
    sample = _stored_sample_b(spark, source_dir, fraction, seed).withColumn("place", F.monotonically_increasing_id())
    with brief_shuffles(spark):
        return bagging.fit(bagging.store_blocks(sample, matrix_b.FEATURES_B, "reordered", ["place"], _new_folder(path)), settings)


def forest_permutation_importance(
    spark: SparkSession, source_dir: str, fraction: float = 0.1, num_trees: int = 500, max_depth: int = 10, seed: int = 42
) -> DataFrame:
    """What the variant B forest's accuracy loses when one input's values are exchanged between rows."""
    settings = bagging.Bagging(num_trees, max_depth)
    path = job_folder(spark, "forest_permutation_importance", input_identity(spark, source_dir), LAYOUT, fraction, seed, settings)
    return stored_or_build(
        spark, path, lambda: forest.permutation_importance(_sample_forest(spark, source_dir, fraction, seed, settings, path))
    )


def forest_order_columns(
    spark: SparkSession, source_dir: str, num_trees: int = 500, max_depth: int = 8, threshold: float = 0.3
) -> DataFrame:
    """Forest on the raw columns of prior lines, a yardstick for the built features; writes its importance table."""
    settings = bagging.Bagging(num_trees, max_depth)
    path = job_folder(spark, "forest_order_columns", input_identity(spark, source_dir), LAYOUT, settings)
    rows = stored_or_build(spark, f"{path}/lines", lambda: forest.order_column_rows(_data(spark, source_dir)))
    train, test = (rows.where(F.col("split") == split) for split in ("train", "test"))
    inputs, keys = forest.ORDER_NUMBERS + forest.ORDER_CATEGORIES, ["order_id", "product_id"]

    def build() -> DataFrame:
        placed = forest.placed_order_columns(train, train)
        fitted = bagging.fit(bagging.store_blocks(placed, inputs, "bought", keys, _new_folder(path), bins=254), settings)
        write_parquet(fitted.importance().drop("owner"), f"{path}/importance")
        return fitted.table()

    forests = stored_or_build(spark, f"{path}/forest", build)
    found = bagging.with_votes(forest.placed_order_columns(test, train), forests, inputs, keys)
    return found.select(*keys, "probability", (F.col("probability") > threshold).cast("int").alias("label"))


def forest_department_baskets(
    spark: SparkSession, source_dir: str, num_trees: int = 500, max_depth: int = 10, threshold: float = 0.3, seed: int = 1
) -> DataFrame:
    """Basket file of every test order from the per-department forests."""
    scores = forest_department_scores(spark, source_dir, num_trees, max_depth, threshold, seed)
    data = _data(spark, source_dir)
    positives = scores.filter("label = 1").select("user_id", "product_id")
    test_orders = data.orders.filter("eval_set = 'test'")
    path = job_folder(spark, "forest_department_baskets", source_dir, num_trees, max_depth, threshold, seed)
    return write_basket_file(baskets.baskets_for_orders(test_orders, positives), path)


def forest_all_departments(
    spark: SparkSession, source_dir: str, num_trees: int = 500, max_depth: int = 10, threshold: float = 0.3, seed: int = 1
) -> DataFrame:
    """Scores of the A test rows by one forest over all departments, the department being an input."""
    settings = bagging.Bagging(num_trees, max_depth, seed=seed)
    path = job_folder(spark, "forest_all_departments", input_identity(spark, source_dir), LAYOUT, settings)
    train, test = (_stored_matrix_a(spark, source_dir, split) for split in ("train", "test"))
    inputs = [*forest.A_NUMERIC, *forest.A_CATEGORICAL, forest.DEPARTMENT]

    def build() -> DataFrame:
        placed = forest.placed_in_all(train, train)
        return bagging.fit(bagging.store_blocks(placed, inputs, "bought", forest.KEY_A, _new_folder(path), bins=254), settings).table()

    found = bagging.with_votes(forest.placed_in_all(test, train), stored_or_build(spark, path, build), inputs, forest.KEY_A)
    return found.select(*forest.KEY_A, "probability", (F.col("probability") > threshold).cast("int").alias("label"))


def forest_feature_importance(
    spark: SparkSession, source_dir: str, fraction: float = 0.1, num_trees: int = 500, seed: int = 42
) -> DataFrame:
    """Each input's part of all impurity that the splits of the variant B forest remove."""
    settings = bagging.Bagging(num_trees)
    path = job_folder(spark, "forest_feature_importance", input_identity(spark, source_dir), LAYOUT, fraction, seed, settings)
    return stored_or_build(
        spark, path, lambda: _sample_forest(spark, source_dir, fraction, seed, settings, path).importance().drop("owner")
    )


def forest_product_as_class(spark: SparkSession, source_dir: str, num_trees: int = 100, max_depth: int = 8) -> DataFrame:
    lines = denormalise.split_by_eval_set(_data(spark, source_dir), "prior")
    return forest.forest_product_as_class(lines, num_trees, max_depth)


def _boosted_b(spark: SparkSession, source_dir: str, fraction: float = 0.2, seed: int = 42):
    """The variant B boosted model, fitted once and saved with its settings."""
    from pyspark.ml import PipelineModel

    sample = _stored_sample_b(spark, source_dir, fraction, seed)
    path = job_folder(spark, "boosted_model_b", input_identity(spark, source_dir), LAYOUT, fraction, seed, sorted(boosted.B_SETTINGS.items()))
    if is_complete(spark, f"{path}/saved"):
        return PipelineModel.load(f"{path}/model"), sample
    model = boosted.fit_boosted(sample, matrix_b.FEATURES_B, [], "reordered", boosted.B_SETTINGS, seed)
    model.write().overwrite().save(f"{path}/model")
    spark.range(1).write.mode("overwrite").parquet(f"{path}/saved")  # the model is whole from here on
    return model, sample


def boosted_tree_scores(spark: SparkSession, source_dir: str, threshold: float = 0.21) -> DataFrame:
    model, _ = _boosted_b(spark, source_dir)
    test = matrix_b.test_split_b(_stored_matrix_b(spark, source_dir))
    return boosted.score(model, test, matrix_b.FEATURES_B, [], ["order_id", "product_id"], threshold)


def regularised_boosting_nodes(spark: SparkSession, source_dir: str, fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Nodes of the boosted trees with leaf penalties, minimum gain and minimum weight, fitted once and stored."""
    settings = second_order.Boosting()
    path = job_folder(spark, "regularised_boosting_nodes", input_identity(spark, source_dir), LAYOUT, fraction, seed, settings)
    sample = _stored_sample_b(spark, source_dir, fraction, seed)

    def build() -> DataFrame:
        return second_order.fit(sample, matrix_b.FEATURES_B, "reordered", f"{path}-fit-{uuid.uuid4().hex}", settings)

    return stored_or_build(spark, path, build)


def boosted_feature_importance(spark: SparkSession, source_dir: str) -> DataFrame:
    model, sample = _boosted_b(spark, source_dir)
    return boosted.boosted_feature_importance(model, sample, matrix_b.FEATURES_B)


def training_logloss(spark: SparkSession, source_dir: str) -> DataFrame:
    model, sample = _boosted_b(spark, source_dir)
    return boosted.training_logloss(model, sample, matrix_b.FEATURES_B, "reordered")


def boosted_tree_baskets(spark: SparkSession, source_dir: str, threshold: float = 0.21) -> DataFrame:
    """Variant B pipeline end to end: stored features, model, importance table, basket file."""
    folder = job_folder(spark, "boosted_tree_baskets", source_dir, threshold)
    write_parquet(boosted_feature_importance(spark, source_dir), f"{folder}/importance")
    scored = boosted_tree_scores(spark, source_dir, threshold)
    return write_basket_file(baskets.baskets_from_scores(scored, "score", threshold), f"{folder}/baskets")


def boosted_trees_a_features(
    spark: SparkSession, source_dir: str, rounds: int = 20, threshold: float = 0.3, seed: int = 1
) -> DataFrame:
    """Boosted trees of depth 15 on the A rows, categorical inputs as categories."""
    train = _stored_matrix_a(spark, source_dir, "train")
    test = _stored_matrix_a(spark, source_dir, "test")
    numeric = ["median_prod_day_gap", "prod_prob_rank", "weekend", "median_num_prod", "cart_order_down",
               "weekend_recent", "days_since_prior_order"]
    categorical = ["day_part", "aisle_id", "department_id", "day_part_recent"]
    settings = {"maxIter": rounds, "maxDepth": 15, "lossType": "logistic"}
    model = boosted.fit_boosted(train, numeric, categorical, "bought", settings, seed)
    return boosted.score(model, test, numeric, categorical, ["user_id", "product_id", "weekend"], threshold)


#: Scorers of the held-out comparison.
SCORERS = ["forest", "boosted", "probability"]


def _holdout_marks(spark: SparkSession, source_dir: str, num_trees: int, rounds: int, seed: int = 42) -> DataFrame:
    """Predicted and bought products of held-out users; no model sees these users' rows."""
    path = job_folder(spark, "holdout_marks", input_identity(spark, source_dir), LAYOUT, num_trees, rounds, seed)

    def build() -> DataFrame:
        data, held_out = _data(spark, source_dir), holdout.is_held_out()
        rows_a = _stored_matrix_a(spark, source_dir, "train")
        fitted_a = rows_a.where(~held_out)
        trees = bagging.fit(forest.department_blocks(fitted_a, _new_folder(path)), bagging.Bagging(num_trees)).table()
        trees = write_parquet(trees, f"{path}/forests")
        rows_b = _stored_matrix_b(spark, source_dir)
        sample = write_parquet(matrix_b.train_sample(rows_b.where(~held_out), 0.2, seed), f"{path}/sample")
        settings = {**boosted.B_SETTINGS, "maxIter": rounds}
        model = boosted.fit_boosted(sample, matrix_b.FEATURES_B, [], "reordered", settings, seed)
        asked_b = matrix_b.labelled_train_rows(rows_b).where(held_out)
        found = {
            "forest": forest.department_scores(fitted_a, rows_a.where(held_out), trees).where("label = 1"),
            "boosted": boosted.score(model, asked_b, matrix_b.FEATURES_B, [], ["user_id", "product_id"], 0.21).where("label = 1"),
            "probability": features_a.purchase_probability(data, "train").where("prod_prob > 0.3"),
        }
        return holdout.basket_marks(data, {scorer: found[scorer].select("user_id", "product_id") for scorer in SCORERS})

    return stored_or_build(spark, f"{path}/marks", build)


def holdout_model_comparison(spark: SparkSession, source_dir: str, num_trees: int = 500, rounds: int = 80) -> DataFrame:
    """F1 of both models and of the purchase share on the orders of held-out users; writes the mean per scorer."""
    marks = _holdout_marks(spark, source_dir, num_trees, rounds)
    path = job_folder(spark, "holdout_model_comparison", input_identity(spark, source_dir), LAYOUT, num_trees, rounds)
    orders = stored_or_build(spark, f"{path}/orders", lambda: holdout.f1_by_order(_data(spark, source_dir), marks, SCORERS))
    stored_or_build(spark, f"{path}/means", lambda: orders.groupBy("scorer").agg(F.avg("f1").alias("mean_f1")))
    return orders


def basket_f1_by_department(spark: SparkSession, source_dir: str, num_trees: int = 500, rounds: int = 80) -> DataFrame:
    """Precision, recall and F1 of the same predictions per department."""
    return holdout.f1_by_department(_data(spark, source_dir), _holdout_marks(spark, source_dir, num_trees, rounds), SCORERS)


def new_product_recommendations(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """Per user the ``k`` products never bought before that suit the user best."""
    data = _data(spark, source_dir)
    path = job_folder(spark, "purchase_counts", input_identity(spark, source_dir), LAYOUT)
    counts = stored_or_build(spark, path, lambda: recommend.purchase_counts(data))
    return recommend.new_product_recommendations(counts, data.products, k)


def knn_vote(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """Exact k-NN reorder vote of every test pair against all train rows of variant B."""
    matrix = _stored_matrix_b(spark, source_dir)
    reference = matrix_b.train_split_b(matrix)
    return neighbours.knn_vote(reference, matrix_b.test_split_b(matrix), matrix_b.FEATURES_B, k)


def lsh_knn_vote(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    matrix = _stored_matrix_b(spark, source_dir)
    reference = matrix_b.train_split_b(matrix)
    return neighbours.lsh_knn_vote(reference, matrix_b.test_split_b(matrix), matrix_b.FEATURES_B, k)


# -- ingestion and merges -----------------------------------------------------


def ingest_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validated orders; invalid rows go to the quarantine beside the clean table."""
    folder = job_folder(spark, "ingest_orders", source_dir)
    return ingest.ingest_orders(load_raw(spark, source_dir).orders, folder)


def ingest_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validated prior and train lines with their set; orphans and bad rows are quarantined."""
    raw = load_raw(spark, source_dir)
    folder = job_folder(spark, "ingest_order_lines", source_dir)
    return ingest.ingest_order_lines(raw.prior_lines, raw.train_lines, raw.orders, folder)


def ingest_csv_delivery(spark: SparkSession, source_dir: str) -> DataFrame:
    """Line table of six tables delivered as ``<name>.csv``; malformed rows are stored apart.

    The stored tables form a source folder for every other job.
    """
    out = job_folder(spark, "ingest_csv_delivery", source_dir)
    csv_files.store_csv_tables(spark, source_dir, f"{out}/tables")
    return write_parquet(denormalise.denormalised_lines(_data(spark, f"{out}/tables")), f"{out}/lines")


def upsert_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the delivered files of the order table that are new into the stored order table."""
    folder = job_folder(spark, "upsert_orders", source_dir)
    store = OrderStore(spark, folder)

    def merge(paths: list[str], batch_id: str) -> None:
        store.merge(read_deliveries(spark, paths, "shop_orders"), batch_id)

    merge_deliveries(spark, folder, delivery_files(spark, source_dir, "shop_orders"), merge)
    return store.clean()


def upsert_user_product_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the delivered files of prior lines that are new into the stored pair statistics."""
    folder = job_folder(spark, "upsert_user_product_stats", source_dir)
    store = UserProductStatsStore(spark, folder)
    orders = _data(spark, source_dir).orders

    def merge(paths: list[str], batch_id: str) -> None:
        store.merge(read_deliveries(spark, paths, "prior_lines"), orders, batch_id)

    merge_deliveries(spark, folder, delivery_files(spark, source_dir, "prior_lines"), merge)
    return store.table()


# -- streams ------------------------------------------------------------------


def streaming_order_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Drain the order stream into the exactly-once row log; return the clean orders."""
    stream = streams.OrderIngestStream(spark, job_folder(spark, "streaming_order_ingest", source_dir))
    stream.run(streams.stream_table(spark, source_dir, "shop_orders", streams.MERGED_AT_ONCE))
    return stream.clean()


def streaming_line_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Drain the prior line stream; return the lines whose prior order is known."""
    stream = streams.LineIngestStream(spark, job_folder(spark, "streaming_line_ingest", source_dir))
    stream.run(streams.stream_table(spark, source_dir, "prior_lines", streams.MERGED_AT_ONCE))
    return stream.clean(load_raw(spark, source_dir).orders)


def streaming_order_time_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    folder = job_folder(spark, "streaming_order_time_counts", source_dir)
    arriving = streams.stream_table(spark, source_dir, "shop_orders", streams.MERGED_AT_ONCE).select(*streams.ORDER_TIMES)
    counts = streams.CountStream(spark, folder, ["order_dow", "order_hour_of_day"])
    counts.run(streams.order_time_counts(streams.first_rows(spark, folder, arriving, streams.ORDER_TIMES), repeated=False))
    return counts.current(streams.ORDER_TIME_SCHEMA)


def streaming_product_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    folder = job_folder(spark, "streaming_product_counts", source_dir)
    arriving = streams.stream_table(spark, source_dir, "prior_lines", streams.MERGED_AT_ONCE).select(*streams.LINE_KEY, "reordered")
    counts = streams.CountStream(spark, folder, ["product_id"])
    counts.run(streams.product_counts(streams.first_rows(spark, folder, arriving, streams.LINE_KEY), repeated=False))
    return counts.current(streams.PRODUCT_COUNTS_SCHEMA)


def streaming_user_order_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    folder = job_folder(spark, "streaming_user_order_stats", source_dir)
    arriving = streams.stream_table(spark, source_dir, "shop_orders", streams.MERGED_AT_ONCE).drop("order_dow", "order_hour_of_day")
    counts = streams.CountStream(spark, folder, ["user_id"])
    counts.run(streams.user_order_stats(streams.first_rows(spark, folder, arriving, streams.ORDER_KEY), repeated=False))
    return counts.current(streams.USER_ORDER_STATS_SCHEMA)
