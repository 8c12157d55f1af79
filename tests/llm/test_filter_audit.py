"""The filter audit against plain counting over every order of the filters."""

import itertools
import re

import pytest

from qagauge.llm import filter_audit

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LONG = " ".join(f"word{k}" for k in range(250))
# Made up for the test: null, empty, short, shouting, repetitive, repeated and symbol-laden texts.
TEXTS = [None, "", LONG, LONG, LONG + " $", LONG.upper(), "go " * 300, "go " * 300, "a | b", LONG + "\n#", "", "Ab"]
LANGS = ["en", None, "en", "es", "en", "", "es", "en", None, "es", "en", "en"]
LETTERS = "ABCDE"


def failures(text, is_copy):
    words = WORD.findall(text)
    return {letter for letter, fails in zip(LETTERS, (
        len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
        bool(re.search(r"[#$%&*|]", text)), is_copy)) if fails}


def test_every_order_equals_plain_counting(spark):
    docs = [(i, text, lang, "mine", 0) for i, (text, lang) in enumerate(zip(TEXTS, LANGS))]
    labels = [(2, 1, 0), (3, 1, 1), (5, 0, 1), (6, 1, None), (6, 0, 1), (99, 1, 1), (None, 1, 1)]
    got = filter_audit.audit_filters(
        spark.createDataFrame(docs, "doc_id long, text string, lang string, part string, mask int"),
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    good, toxic = {2, 3, 6}, {3, 5, 6}
    texts = [text or "" for text in TEXTS]
    fails = [failures(text, text in texts[:i]) for i, text in enumerate(texts)]
    want = {}
    for part in {lang or "" for lang in LANGS}:
        ids = [i for i, lang in enumerate(LANGS) if (lang or "") == part]
        total = dict.fromkeys(LETTERS, 0)
        for order in itertools.permutations(LETTERS):
            left = set(ids)
            for step, letter in enumerate(order, 1):
                failing = {i for i in ids if letter in fails[i]}
                gone = failing & left
                left -= gone
                total[letter] += len(gone)
                want[part, "".join(order), step] = [
                    len(left), len(gone), len(failing - gone), sum(fails[i] == {letter} for i in ids),
                    len(gone & good), len(gone & toxic)]
        for (p, order, step), figures in want.items():
            if p == part:
                figures.append(total[order[step - 1]])
    assert {(r.part, r.filter_order, r.step): [r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost,
                                               r.toxic_lost, r.shapley] for r in got.collect()} == want


def test_no_documents_have_no_parts(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit_filters(none, labels).count() == 0


def test_a_repeated_text_is_counted_before_it_is_shuffled(spark):
    docs = spark.range(30_000).selectExpr("id AS doc_id", "IF(id % 3 = 0, 'same', CAST(id AS STRING)) AS text",
                                          "'en' AS lang")
    labels = spark.range(1).selectExpr("id AS doc_id", "1 AS quality", "0 AS toxic")
    cells = filter_audit.mask_cells(docs, labels, filter_audit.text_filters()).first().cells
    assert sorted((c.failed, c.n, c.good, c.toxic) for c in cells) == [(1, 20_001, 1, 0), (17, 9_999, 0, 0)]


@pytest.mark.parametrize("letters", ["A", "AB"])
def test_fewer_filters_make_fewer_orders(spark, letters):
    cells = spark.sql("SELECT 'x' AS part, array(struct(1 AS failed, 3L AS n, 0L AS good, 3L AS toxic)) AS cells")
    rows = filter_audit.order_steps(cells, letters).collect()
    assert len(rows) == {"A": 1, "AB": 4}[letters]
    assert sum(r.removed for r in rows) == 3 * len({r.filter_order for r in rows})
