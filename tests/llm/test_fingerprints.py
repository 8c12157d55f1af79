"""Fingerprints: edits are exact, and likeness follows the share of common word runs."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from qagauge.llm import fingerprints

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def runs(text):
    words = WORD.findall(text.lower())
    return {tuple(words[k:k + 5]) for k in range(len(words) - 4)} or ({tuple(words)} if words else set())


def shared(a, b):
    a, b = runs(a), runs(b)
    return len(a & b) / len(a | b) if a | b else 1.0


def texts():
    """Made-up texts: null, empty, short, repeated, slightly changed and long ones."""
    rng = random.Random(5)
    found = [None, "", " \n", "one", "two words", "漢字 🙂 é", "漢字 🙂 é"]
    for size in (5, 6, 40, 300, 3000, 20_000):
        words = [f"w{rng.randrange(5000)}" for _ in range(size)]
        found += [" ".join(words), " ".join(words), " ".join(words[:-(size // 10) or None] + ["new"])]
    return found


def test_edits_and_likeness_follow_the_texts(spark):
    rows = [(3 * i - 9, text, 1, "mine") for i, text in enumerate(texts())]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row int, fingerprint string").repartition(3)
    got = {r.doc_id: r for r in fingerprints.compare_with_edits(docs).collect()}
    assert len(got) == len(rows)
    ordered = [(i, text or "") for i, text, *_ in reversed(rows)]
    prints = {}
    for k, (i, text) in enumerate(ordered):
        following = ordered[(k + 1) % len(ordered)][1]
        edited = text[:len(text) - len(text) // 2] + following[:len(text) // 2]
        r = got[i]
        assert r.n_chars == len(text) and r.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert abs(r.near_edited - shared(text, edited)) < 0.2 and abs(r.near_next - shared(text, following)) < 0.2
        assert prints.setdefault(" ".join(WORD.findall(text.lower())), r.fingerprint) == r.fingerprint
    assert len(set(prints.values())) == len(prints)


def test_likeness_has_no_bias(spark):
    """Over many pairs with a known share the mean error is near 0, for short texts too."""
    rng = random.Random(8)
    pairs = []
    for n in range(400):
        words = [f"w{rng.randrange(10**6)}" for _ in range(30 if n % 2 else 400)]
        pairs.append((" ".join(words), " ".join(words[:len(words) * (n % 10) // 10] + [f"v{n}_{k}" for k in range(20)])))
    df = spark.createDataFrame([(a, b, shared(a, b)) for a, b in pairs], "a string, b string, share double")
    error = fingerprints.likeness(fingerprints.fingerprint(F.col("a")), fingerprints.fingerprint(F.col("b"))) - F.col("share")
    mean, spread = df.agg(F.avg(error), F.stddev(error)).first()
    assert abs(mean) < 0.01 and spread < 0.06


@pytest.mark.parametrize("ids", [[], [None], [7], [7, 7, 7], [None, None, 2, 1]])
def test_few_repeated_or_missing_ids_lose_no_row(spark, ids):
    docs = spark.createDataFrame([(i, f"text {k}") for k, i in enumerate(ids)], "doc_id long, text string")
    got = fingerprints.compare_with_edits(docs).collect()
    assert sorted(map(str, ids)) == sorted(str(r.doc_id) for r in got)
    assert all(r.near_next is not None for r in got)


def test_many_ranges_give_the_same_order(spark):
    docs = spark.range(1000).selectExpr("id * id AS doc_id", "repeat(CAST(id AS STRING), 20) AS text")
    got = fingerprints.with_next(docs, ["doc_id", "text"], "text", bucket_bytes=1000)
    ids = {r.doc_id: r.next_doc_id for r in got.collect()}
    assert ids == {k * k: (k - 1 if k else 999) ** 2 for k in range(1000)}
