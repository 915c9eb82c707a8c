"""Embedding links against brute force and toxicity on held-out rows."""

import collections
import random

import numpy as np
import pytest

from cartwise.llm import toxicity, vector_links


@pytest.mark.parametrize("list_size", [2048, 30])
def test_vector_links(spark, list_size):
    rng = np.random.default_rng(0)
    rows = []
    for centre in rng.normal(size=(15, 64)):
        for _ in range(rng.integers(1, 25)):
            point = centre + rng.normal(size=64) * rng.choice([0.0, 0.05, 0.1, 0.13])
            rows.append((len(rows), point.astype("f4").tolist(), int(rng.integers(0, 2))))
    n = len(rows)
    odd = [None, [0.0] * 64, [float("nan")] + [1.0] * 63, [None] + [1.0] * 63, [float("inf")] * 64]
    rows += [(n + i, v, 1) for i, v in enumerate(odd)] + [(n + 9, rows[0][1], None)]
    units = np.array([r[1] for r in rows[:n]], dtype=float)
    units /= np.sqrt((units**2).sum(axis=1))[:, None]
    labels = np.array([r[2] for r in rows[:n]])
    linked = (units @ units.T >= 0.98) & (labels[:, None] == labels)
    group = np.arange(n)
    for _ in range(n):
        group = np.where(linked, group[None, :], n).min(axis=1)
    want = {(i, int(linked[i].sum()) - 1, int(group[i]), bool(group[i] == i)) for i in range(n)}
    want |= {(r[0], 0, r[0], True) for r in rows[n:]}
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    found = vector_links.near_duplicate_vectors(table, list_size=list_size)
    assert collections.Counter(map(tuple, found.collect())) == collections.Counter(want)
    assert vector_links.near_duplicate_vectors(table.limit(0)).count() == 0


def test_toxicity_of_unseen_spellings(spark):
    # made-up insults: one stem with ever new endings
    rng = random.Random(1)
    word = lambda: "".join(rng.choices("aeioulmnrst", k=5))
    common = [word() for _ in range(200)]
    texts = [(rng.choices(common, k=40), i % 4 == 0) for i in range(400)]
    rows = [(i, " ".join([*w, *(["zork" + word()] * 2 if bad else [])]), int(bad)) for i, (w, bad) in enumerate(texts)]
    table = spark.createDataFrame([*rows, (900, None, None), (901, "", 0)], "doc_id long, text string, toxic int")
    model = toxicity.fit(table.where("doc_id < 300 or doc_id >= 900"))
    scores = {r.doc_id: r.score for r in toxicity.with_scores(table, model).collect()}
    right = [(scores[i] >= 0.5) == bool(bad) for i, _, bad in rows[300:]]
    assert np.mean(right) > 0.95 and 0 <= scores[900] == scores[901] <= 1
    assert toxicity.with_scores(table.limit(0), model).count() == 0
