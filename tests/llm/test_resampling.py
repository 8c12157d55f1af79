"""Importance resampling against plain Python, and its checksums against zlib."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from qagauge.llm import resampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, score string, bucket int"


def folded(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_checksums_of_spans_equal_zlib():
    data = np.random.default_rng(2).integers(0, 256, 400_000, dtype=np.uint8)
    spans = [(a, a + n) for a in (0, 17, 90_001) for n in (1, 2, 3, 4, 5, 255, 256, 257, 511, 512, 513, 7001, 300_000)]
    start, stop = np.array(spans).T
    assert resampling.span_checksums(data, start, stop).tolist() == [zlib.crc32(data[a:b].tobytes()) for a, b in spans]
    assert len(resampling.span_checksums(data, start[:0], stop[:0])) == 0


@pytest.mark.parametrize("longest", [1, 3])
def test_draw_equals_plain_python(spark, longest):
    # Made up for the test: null, empty, repeated, long and non-Latin texts, and texts without a word.
    texts = [None, "", "?! --", "漢字" * 400, "Ünï-cödé 42", *(f"Some words {k} and {k * 7} more, " * (k % 9) for k in range(120)),
             "the same text " * 12, "the same text " * 12, "x" * 5000]
    docs = [(3 * k, text, "own", 1) for k, text in enumerate(texts)]
    target = ["words and more", None, "42 the text"]

    def features(text):
        words = WORD.findall(folded(text))
        return [zlib.crc32(" ".join(words[k:k + n]).encode()) % 500
                for n in range(1, longest + 1) for k in range(len(words) - n + 1)]

    have, wanted = (Counter(b for text in side for b in features(text)) for side in (texts, target))
    all_, aim = sum(have.values()) + 500, sum(wanted.values()) + 500
    gains = [math.floor(1000 * math.log((wanted[b] + 1) * all_ / ((have[b] + 1) * aim))) for b in range(500)]
    want, able = {}, []
    for i, text, *_ in docs:
        found = features(text)
        h = int(hashlib.sha256(f"5:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gains[b] for b in found) // len(found) if found else 0
        want[i] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
        if len(WORD.findall(folded(text))) >= 20:
            able.append(i)
    for place, i in enumerate(sorted(able, key=lambda i: (-want[i][2], i))[:len(able) * 30 // 100], 1):
        want[i][3] = place
    got = resampling.resample(spark.createDataFrame(docs, SCHEMA), spark.createDataFrame([(t,) for t in target], "text string"),
                              percent=30, seed=5, buckets=500, longest=longest)
    assert {r.doc_id: [r.n_features, r.weight, r["score"], r["rank"]] for r in got.collect()} == want


def test_odd_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert resampling.resample(none, none).count() == 0
    words = " ".join(["word"] * 30)
    docs = spark.createDataFrame([(1, words, None, 0), (1, words, None, 0), (None, words, None, 0), (2, "", None, 0)], SCHEMA)
    rows = resampling.resample(docs, none, percent=100).collect()
    assert len(rows) == 4 and sorted(r["rank"] for r in rows if r["rank"]) == [1, 2, 3]
