"""Lines are judged by their order's sets and by other versions of themselves, in one shuffle."""

from cartwise.sources.ingest import classify_lines


def test_lines_are_classified_in_one_shuffle(spark):
    lines = [(1, 10, 1, 0, "prior"), (1, 10, 1, 0, "prior"), (1, 10, 1, 0, "train"), (2, 10, 1, 0, "prior"), (2, 10, 2, 0, "prior"),
             (3, 10, 1, 0, "prior"), (4, 10, 1, 0, "prior"), (None, 10, 1, 0, "prior")]
    schema = "order_id long, product_id long, add_to_cart_order int, reordered int, eval_set string"
    orders = spark.createDataFrame([(1, "prior"), (1, "train"), (2, "prior"), (3, "train"), (None, "prior")], "order_id long, eval_set string")
    found = classify_lines(spark.createDataFrame(lines, schema), orders)
    reasons = sorted((str(r["order_id"]), r["eval_set"], r["add_to_cart_order"], r["reason"]) for r in found.collect())
    assert reasons == [
        ("1", "prior", 1, None), ("1", "train", 1, None), ("2", "prior", 1, "conflicting_copies"), ("2", "prior", 2, "conflicting_copies"),
        ("3", "prior", 1, "orphan_line"), ("4", "prior", 1, "orphan_line"), ("None", "prior", 1, "null_column"),
    ]
    plan = found._jdf.queryExecution().executedPlan().toString()
    shuffles = plan.split("== Initial Plan ==")[-1].count("Exchange hashpartitioning(")
    assert shuffles == 2  # one of the lines, one of the orders
