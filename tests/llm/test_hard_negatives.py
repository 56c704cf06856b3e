"""Hard negatives against brute force over all pairs."""

import math
import random

import pytest
from pyspark.sql import functions as F

from barlake.llm import hard_negatives
from barlake.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, score string"


def _brute(rows, every, positives, negatives):
    usable = {}
    for vec_id, label, vector, _ in rows:
        if None in (vec_id, label, vector) or any(x is None or not math.isfinite(x) for x in vector):
            continue
        usable[vec_id] = min(usable.get(vec_id, (label, vector)), (label, vector))
    whole = {i: (label, [math.floor(256 * x) for x in v]) for i, (label, v) in usable.items()}
    out = []
    for a, (label, v) in whole.items():
        if a % every:
            continue
        scores = sorted((-sum(x * y for x, y in zip(v, w, strict=False)), i, l == label) for i, (l, w) in whole.items() if i != a)
        for p, i, _ in [s for s in scores if s[2]][:positives]:
            fitting = [(-n, j) for n, j, alike in scores if not alike and -50 * p <= -100 * n <= -95 * p]
            out += [(a, i, rank, j, -p, n) for rank, (n, j) in enumerate(fitting[:negatives], 1)]
    return sorted(out)


def _made_up(seed, count=300, width=6):
    """Made-up vectors on a coarse grid, so that scores tie, with copies and rows that don't count."""
    draw = random.Random(seed)
    rows = [(i, draw.randrange(4), [draw.randint(-2, 4) / 16 for _ in range(width)], "x") for i in range(count)]
    rows += [(count + i, i % 4, rows[0][2], "copy") for i in range(60)]
    rows += [(1000, None, rows[1][2], None), (1010, 1, None, None), (None, 1, rows[1][2], None)]
    rows += [(1020, 1, [0.5, None, 0.5, 0.0, 0.0, 0.0], None), (1030, 1, [0.5, float("nan"), 0.0, 0.0, 0.0, 0.0], None)]
    rows += [(1040, 1, [float("inf")] * width, None), (1050, 2, [0.25, 0.25], "short"), (1060, 3, [], "no components")]
    return rows + [rows[10], rows[20], (30, 0, rows[2][2], "the same id, another vector")]


@pytest.mark.parametrize("chunk,tile", [(1 << 24, 4096), (400, 32)])
def test_matches_all_pairs(spark, monkeypatch, chunk, tile):
    monkeypatch.setattr(hard_negatives, "TASK_COMPONENTS", chunk)
    monkeypatch.setattr(hard_negatives, "TILE_ROWS", tile)
    rows = _made_up(1)
    found = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0)
    expected = _brute(rows, 10, 5, 3)
    assert len(expected) > 50
    assert sorted(map(tuple, found.collect())) == expected


def test_long_vectors_have_exact_scores(spark):
    """Made-up components of which a 32-bit product would lose digits."""
    rows = [(i, i % 2, [1000.0 + i, 500.0 + i / 256], None) for i in range(40)]
    found = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0, 5, 3)
    assert sorted(map(tuple, found.collect())) == _brute(rows, 10, 5, 3)


def test_empty_table_and_lone_labels(spark):
    assert mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
    lone = [(i, i, [0.5, 0.5], None) for i in range(5)]
    assert mine_hard_negatives(spark.createDataFrame(lone, SCHEMA), F.lit(True)).count() == 0
