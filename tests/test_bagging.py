"""Bagged forests against plain searches, on small made-up rows, and the laws of the forest jobs."""

import random
import uuid

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartwise import jobs

SCHEMA = "id long, g string, a double, b double, c double, y int"
INPUTS = ["a", "b", "c"]


@pytest.fixture(scope="module")
def rows(spark):
    """Label 1 follows ``a`` in group x and ``b`` in group y; ``c`` is the same everywhere."""
    rng = random.Random(3)
    out = []
    for i in range(600):
        a, b = rng.randrange(10), rng.randrange(10)
        g = rng.choice(["x", "x", "y", None])
        y = int((b if g == "y" else a) > 4) if rng.random() < 0.95 else rng.randrange(2)
        out.append((i, g, None if rng.random() < 0.05 else float(a), float(b), 7.0, y))
    out += [(1000 + i, "ones", float(i), float("nan"), 7.0, 1) for i in range(5)]
    out += [(2000, "x", 1.0, 1.0, 7.0, None)]
    return spark.createDataFrame(out, SCHEMA)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_department_jobs_keep_their_laws(spark, data_root, folder):
    source = f"{data_root}/{folder}"
    train, test = (getattr(jobs, f"build_feature_matrix_a_{split}")(spark, source) for split in ("train", "test"))
    votes = jobs.combined_forest_votes(spark, source, num_trees=7, max_depth=4).collect()
    known = train.select("department_id").distinct().collect()
    assert len(votes) == test.join(train.select("department_id").distinct().alias("k"), test["department_id"].eqNullSafe(F.col("k.department_id"))).count()
    for r in votes:
        assert r.probability == (r.votes_1 + r.votes_2 + r.votes_3) / 21 and r.label == (r.probability > 0.3)
    errors = jobs.forest_out_of_bag_error(spark, source, num_trees=7, max_depth=4).collect()
    assert len(errors) == 2 * len(known)
    counts = {(r.department_id, r.bought): r["count"] for r in train.groupBy("department_id", "bought").count().collect()}
    for r in errors:
        assert r["rows"] == counts.get((r.department_id, r.bought), 0) and r.wrong <= r.judged <= r["rows"]
        assert r.error == (r.wrong / r.judged if r.judged else None)
