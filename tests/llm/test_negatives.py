"""Hard negatives against scores of all pairs. All vectors are made up."""

import numpy as np
import pyarrow as pa
import pytest

from driftload.llm import negatives

SCHEMA = "vec_id bigint, label int, embedding array<double>, id string, rank int"


def brute(ids, labels, x, anchors, k=5):
    found = set()
    for a in anchors:
        score = x @ x[a]
        order = np.lexsort((ids, -score))
        for p in [i for i in order if labels[i] == labels[a] and i != a][:k]:
            inside = [i for i in order if labels[i] != labels[a] and 80 * score[p] <= 100 * score[i] <= 100 * score[p]]
            found |= {(ids[a], ids[p], r + 1, ids[i], score[p], score[i]) for r, i in enumerate(inside[:k])}
    return found


@pytest.mark.parametrize("width", [1, 7, 16])
def test_negatives_equal_those_of_all_pairs(spark, width, monkeypatch):
    monkeypatch.setattr(negatives, "ROWS", 150)
    monkeypatch.setattr(negatives, "ANCHORS", 20)
    rng = np.random.default_rng(width)
    vectors = rng.normal(size=(500, width)).round(2)
    vectors[100:180] = vectors[100]  # ties
    vectors[200:210] = 0
    labels = rng.integers(0, 4, 500)
    rows = [(i, int(n), v.tolist(), "clashing", 0) for i, (n, v) in enumerate(zip(labels, vectors))]
    odd = [(900, 1, None), (910, 1, []), (920, 1, [None] * width), (930, 1, [float("nan")] * width), (940, None, [1.0] * width), (None, 1, [9.0] * width), (950, 1, [float("inf")] * width), (960, 1, [5.0] * (width + 1))]
    table = spark.createDataFrame([*rows, rows[3], rows[3], *((*o, "odd", 1) for o in odd)], SCHEMA)
    found = {tuple(r) for r in negatives.mine(table, "id % 10 = 0").collect()}
    x = np.floor(256 * vectors).astype(int)
    want = brute(np.arange(500), labels, x, range(0, 500, 10))
    assert want and found == {tuple(map(int, w)) for w in want}
    assert negatives.mine(table.limit(0), "id % 10 = 0").count() == 0


def test_blocks_meet_in_every_partition(spark, monkeypatch):
    monkeypatch.setattr(negatives, "ROWS", 60)
    monkeypatch.setattr(negatives, "ANCHORS", 10)
    rng = np.random.default_rng(3)
    vectors, labels = rng.normal(size=(300, 6)).round(2), rng.integers(0, 3, 300)
    table = spark.createDataFrame([(i, int(n), v.tolist(), "", 0) for i, (n, v) in enumerate(zip(labels, vectors))], SCHEMA)
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")  # small partitions would be merged into one
    try:
        found = {tuple(r) for r in negatives.mine(table, "id % 10 = 0").collect()}
    finally:
        spark.conf.unset(setting)
    want = brute(np.arange(300), labels, np.floor(256 * vectors).astype(int), range(0, 300, 10))
    assert found == {tuple(map(int, w)) for w in want}


def test_bounds_hold_and_leave_few_rows_to_score():
    rng = np.random.default_rng(5)
    x = np.floor(256 * (v := rng.normal(size=(4000, 64))) / np.linalg.norm(v, axis=1, keepdims=True))
    _, angle = negatives.pairs(x)
    nearest = np.round(angle / negatives.STEP)
    table = pa.table({
        "id": np.arange(4000), "label": ["a"] * 4000, "vector": list(x),
        "direction": pa.array(list((nearest % negatives.DIRECTIONS).astype(np.int8)), pa.list_(pa.int8())), "angle": list(np.abs(angle - nearest * negatives.STEP)),
    })
    low, high = negatives.Block(table).bounds(x[:50])
    scores = x[:50] @ x.T
    assert (low <= scores).all() and (scores <= high).all()
    fifth = np.sort(low, axis=1)[:, -5]
    assert (high >= fifth[:, None]).mean() < 0.05
