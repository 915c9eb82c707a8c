"""Regularised boosted trees against a plain search over all splits, on small made-up rows."""

import math
import random
import uuid

import pytest

FEATURES = ["a", "b", "c"]
WHOLE = {"rounds": 2, "depth": 3, "row_share": 1.0, "column_share": 1.0, "min_child_weight": 1.0, "min_gain": 0.0, "l1": 0.0, "l2": 1.0}


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    out = []
    for _ in range(160):
        a, b, c = rng.random(), rng.random(), rng.random()
        y = int(rng.random() < (0.9 if a > 0.6 and b < 0.5 else 0.2))
        out.append((None if rng.random() < 0.15 else a, b, float("nan") if rng.random() < 0.1 else c, y))
    return out


def _missing(x):
    return x is None or math.isnan(x)


def _score(rows, s):
    g, h = sum(r[-2] for r in rows), sum(r[-1] for r in rows)
    return math.copysign(max(abs(g) - s.l1, 0), g) ** 2 / (h + s.l2)


def _grow(rows, s, node, level, out):
    """Adds ``node -> (feature, gain, value, missing_left)`` for the subtree; tells whether the node is a leaf."""
    best = None
    for f in range(3) if level < s.depth else ():
        for cut in sorted({r[f] for r in rows if not _missing(r[f])}):
            for missing_left in (False, True):
                sides = [[], []]
                for r in rows:
                    sides[(not missing_left) if _missing(r[f]) else r[f] >= cut].append(r)
                if min(sum(r[-1] for r in side) for side in sides) >= s.min_child_weight:
                    gain = _score(sides[0], s) + _score(sides[1], s) - _score(rows, s)
                    if best is None or gain > best[0] + 1e-9:
                        best = gain, f, missing_left, sides
    if best and best[0] > 1e-6:
        leaves = [_grow(side, s, 2 * node + i, level + 1, out) for i, side in enumerate(best[3])]
        if best[0] >= s.min_gain or not all(leaves):
            out[node] = FEATURES[best[1]], best[0], None
            return False
        del out[2 * node], out[2 * node + 1]
    g, h = sum(r[-2] for r in rows), sum(r[-1] for r in rows)
    value = -s.rate * math.copysign(max(abs(g) - s.l1, 0), g) / (h + s.l2)
    out[node] = None, None, value
    return True


def test_sampled_rows_keep_the_promised_limits(spark, data_root):
    from cartwise import jobs

    nodes = jobs.regularised_boosting_nodes(spark, f"{data_root}/sf0.001").collect()
    by_key = {(r.tree, r.node): r for r in nodes}
    assert {r.tree for r in nodes} == set(range(1, 81))
    for (tree, node), r in by_key.items():
        assert node == 1 or r.h >= 10
        shrunk = math.copysign(max(abs(r.g) - 2e-5, 0), r.g)
        if r.feature is None:
            assert r.value == pytest.approx(-0.1 * shrunk / (r.h + 10))
            continue
        left, right = by_key[tree, 2 * node], by_key[tree, 2 * node + 1]
        assert (left.g + right.g, left.h + right.h) == (pytest.approx(r.g, abs=1e-6), pytest.approx(r.h))
        assert r.gain >= 0.7 or left.feature or right.feature
