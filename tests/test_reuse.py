"""The cache size curve against a cache that is really filled, hot questions included."""

import random
from collections import OrderedDict

import numpy as np
import pytest

from qagauge.operators.reuse import cache_size_curve, larger_before


def hits(questions, capacity):
    cache, found = OrderedDict(), 0
    for question in questions:
        found += question in cache
        cache[question] = True
        cache.move_to_end(question)
        if len(cache) > capacity:
            cache.popitem(last=False)
    return found


def numbered(spark, questions):
    last, rows = {}, []
    for position, question in enumerate(questions, 1):
        rows.append((position, last.get(question)))
        last[question] = position
    return spark.createDataFrame(rows, "position long, before long")


@pytest.mark.parametrize("n", [0, 1, 2, 3, 64, 301])
def test_larger_numbers_before_each(n):
    values = np.random.default_rng(n).permutation(n * 3)[:n]
    assert larger_before(values).tolist() == [int((values[:k] > v).sum()) for k, v in enumerate(values)]


@pytest.mark.parametrize("block_rows", [7, 50, 1 << 20])
def test_curve_equals_a_filled_cache(spark, block_rows):
    draw = random.Random(5)
    questions = ["hot" if draw.random() < 0.3 else int(draw.paretovariate(0.6)) % 90 for _ in range(400)]
    got = sorted(tuple(r) for r in cache_size_curve(numbered(spark, questions), block_rows).collect())
    sizes = [1]
    while sizes[-1] < len(set(questions)):
        sizes.append(2 * sizes[-1])
    assert got == [(size, 400, hits(questions, size), 100 * hits(questions, size) / 400) for size in sizes]


def test_small_logs(spark):
    assert cache_size_curve(numbered(spark, [])).collect() == []
    assert [tuple(r) for r in cache_size_curve(numbered(spark, ["a"])).collect()] == [(1, 1, 0, 0.0)]
    assert [tuple(r) for r in cache_size_curve(numbered(spark, "aaa")).collect()] == [(1, 3, 2, 100 * 2 / 3)]
