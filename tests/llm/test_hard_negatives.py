"""Mined negatives against a full comparison, on made-up vectors with ties, copies and odd rows."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartwise.llm.hard_negatives import mined_negatives

SCHEMA = "vec_id long, embedding array<double>, label string, size int, row string"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)
    centres = [[rng.gauss(0, 1) for _ in range(9)] for _ in range(12)]
    out = []
    for n in range(900):
        vector = [x + rng.gauss(0, 0.2) for x in rng.choice(centres)]
        out.append((n, vector, rng.choice("aaab"), 1, "clash"))
    out += [(900 + n, out[n][1], "c", 1, None) for n in range(40)]  # copies with another label
    out += [(950, None, "a", 1, ""), (960, [1.0, None], "a", 1, ""), (970, [float("nan")] * 9, "a", 1, ""), (980, [], "b", 1, "")]
    out += [(990, [0.0] * 9, "a", 1, ""), (1000, [1.0] * 9, None, 1, ""), (None, [1.0] * 9, "a", 1, ""), (1010, [1.0, 2.0], "a", 1, "")]
    return [*out, out[0], out[20], out[20]]


def _by_brute_force(rows, every):
    kept = [
        (i, label, [math.floor(256 * x) for x in v])
        for i, v, label, *_ in rows
        if i is not None and label is not None and v and all(x is not None and math.isfinite(x) for x in v)
    ]
    out = []
    for n, (anchor, label, vector) in enumerate(kept):
        if anchor % every:
            continue
        scored = [
            (-int(np.dot(vector, v)), i, own == label) for m, (i, own, v) in enumerate(kept) if m != n and len(v) == len(vector)
        ]
        scored.sort(key=lambda s: s[:2])
        for score, positive, _ in [s for s in scored if s[2]][:5]:
            fits = [s for s in scored if not s[2] and -50 * score <= -100 * s[0] <= -95 * score][:3]
            out += [(anchor, positive, rank, i, -score, -s) for rank, (s, i, _) in enumerate(fits, 1)]
    return sorted(out)


@pytest.mark.parametrize("shard_rows", [100, 131_072])
def test_negatives_equal_a_full_comparison(spark, rows, shard_rows):
    table = spark.createDataFrame(rows, SCHEMA)
    got = mined_negatives(table, F.col("vec_id") % 20 == 0, shard_rows=shard_rows)
    assert sorted(map(tuple, got.collect())) == _by_brute_force(rows, 20)


def test_without_anchors_or_rows_nothing_is_mined(spark, rows):
    assert mined_negatives(spark.createDataFrame(rows, SCHEMA), F.lit(False)).count() == 0
    assert mined_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
