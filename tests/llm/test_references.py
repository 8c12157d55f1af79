"""Learnt models, mixes and the vector index against plain versions of what they compute."""

import math
import random
import re
from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from qagauge.llm import mixing, perplexity, queries, vectors
from qagauge.llm.words import blocks, folded_words

WORD = re.compile(r"[^\x20\x09-\x0D]+")
START, END = "<start>", "<end>"


def tokens(text):
    return [*WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), END]


class PlainModel:
    """Interpolated modified Kneser-Ney over dictionaries."""

    def __init__(self, texts):
        self.count = Counter(w for t in texts for w in tokens(t))
        triples = Counter(x for t in texts for seq in [[START, START, *tokens(t)]] for x in zip(seq, seq[1:], seq[2:]))
        pairs = Counter(x[1:] for x in triples)
        self.levels = []
        for counts in (Counter(x[1:] for x in pairs), pairs, triples):
            cut = (0, *perplexity.discounts([sum(c == k for c in counts.values()) for k in (1, 2, 3, 4)]))
            after = defaultdict(list)
            for key, c in counts.items():
                after[key[:-1]].append(c)
            self.levels.append((counts, cut, after))

    def score(self, text):
        total, seq = 0.0, [START, START, *tokens(text)]
        for key in zip(seq, seq[1:], seq[2:]):
            chance = 1 / (len(self.count) + 1)
            for n, (counts, cut, after) in enumerate(self.levels):
                known, c = after.get(key[2 - n:2]), counts[key[2 - n:]]
                if known:
                    freed = sum(cut[min(k, 3)] for k in known)
                    chance = (c - cut[min(c, 3)] + freed * chance) / sum(known)
            total += math.log10(chance)
        return total

    def base_score(self, text):
        return sum(math.log10((self.count[w] + 1) / (self.count.total() + len(self.count) + 1)) for w in tokens(text))


def test_folded_words_are_equal_when_their_texts_are():
    # Made-up texts: words of every length up to 40 at every place in eight bytes, and ones that differ late.
    texts = [None, "", " \n", *(" " * (n % 8) + "aB" * 20 for n in range(8)), "x\0 x X\0 \u00c4 \u00e4",
             *(" ".join("Qwertyuiop"[k % 7:] * 4 for k in range(n))[:n] for n in range(40)),
             "z" * 500 + "a", "Z" * 500 + "b " + "z" * 500 + "A", "12345678abcdefgh abcdefgh12345678 12345678"]
    sizes, hashes = zip(*(folded_words(b) for b in blocks(pa.array(texts), 300)))
    words = [tokens(t)[:-1] for t in texts]
    assert np.concatenate(sizes).tolist() == [len(w) for w in words]
    pairs = set(zip((w for some in words for w in some), np.concatenate(hashes).tolist(), strict=True))
    assert len(pairs) == len({w for w, _ in pairs}) == len({h for _, h in pairs})


def test_runs_of_many_pieces_are_counted_in_one_lot(monkeypatch):
    # Made-up texts, some empty; each piece of texts holds only a few words.
    monkeypatch.setattr(perplexity, "SCAN_BYTES", 16)
    texts = pa.array([None, "", *(f"a b{n % 7} c" for n in range(60)), " ", "one text longer than a whole piece"])
    row, before, token = perplexity.token_pairs(next(blocks(texts)))
    wanted = Counter(zip(perplexity.words_earlier(row, before).tolist(), before.tolist(), token.tolist()))
    got = Counter()
    for number in range(perplexity.PASSES):
        lots = list(perplexity.runs_of_pass(texts, number))
        assert len(lots) <= 1
        got.update(run for lot in lots for run in zip(*(x.tolist() for x in lot), strict=True))
    assert got == wanted


def test_discounts_by_hand():
    assert perplexity.discounts((4, 2, 1, 1)) == (0.5, 1.25, 1.0)


def test_scores_equal_a_plain_model(spark):
    # Made-up texts: frequent and rare words, repeated, empty and null texts, one word over 300 times.
    draw = random.Random(4)
    texts = [" ".join(f"W{int(draw.paretovariate(0.7)) % 300}" for _ in range(draw.randrange(40))) for _ in range(300)]
    texts += [None, "", " \n", texts[0], texts[0], "again " * 400]
    model = perplexity.count_pairs(spark.createDataFrame([(t,) for t in texts], "text string").repartition(3))
    asked = [*texts[::7], *texts[-6:], "w1 never seen w2", "again again"]
    plain = PlainModel(texts)
    got = perplexity.score_texts(spark.createDataFrame(list(enumerate(asked)), "doc_id long, text string"), model).collect()
    assert len(got) == len(asked)
    for r in got:
        assert math.isclose(r.score, plain.score(asked[r.doc_id]), rel_tol=1e-9)
        assert math.isclose(r.base_score, plain.base_score(asked[r.doc_id]), rel_tol=1e-9)


def test_a_missing_model_file_is_an_error(spark, tmp_path):
    model = perplexity.count_pairs(spark.createDataFrame([("a b c",)], "text string"))
    elsewhere = perplexity.MappedModel(replace(model, folder=str(tmp_path)))
    with pytest.raises(FileNotFoundError):
        elsewhere.score(np.array([perplexity.START]), np.array([perplexity.END]))


def test_languages_of_held_out_documents(spark, sf001):
    asked = spark.read.parquet(f"{sf001}/documents.parquet").where("lang IS NOT NULL").select("doc_id", "lang")
    found = queries.document_languages(spark, sf001).where("held_out AND lang_pred <> 'und'").join(asked, "doc_id")
    right, total = found.selectExpr("count_if(lang = lang_pred)", "count(*)").first()
    assert total > 100 and right >= 0.97 * total


def plain_targets(sizes, weights, most):
    """Share the total by weight; sources above their limit stop there, and the rest is shared again."""
    weight = {s: weights[k % len(weights)] for k, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    target, left, open_ = {}, sum(sizes.values()), set(sizes)
    while open_:
        share = {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
        full = {s for s in open_ if share[s] > most * sizes[s]}
        if not full:
            return target | share
        target |= {s: most * sizes[s] for s in full}
        left, open_ = left - sum(most * sizes[s] for s in full), open_ - full
    return target


def test_targets_follow_the_weights(spark):
    sizes = {"a": 900, "b": 10, "c": 40, "d": 300, "É": 5, None: 700, "": 60}
    rows = [(10 * k + j, s, n // 5) for k, (s, n) in enumerate(sizes.items()) for j in range(5)]
    docs = spark.createDataFrame([(*r, "own") for r in rows], "doc_id long, source string, size long, target string")
    got = mixing.mix_sources(docs).collect()
    wanted, taken = plain_targets(sizes, mixing.WEIGHTS, mixing.MAX_REPEATS), Counter()
    for r in got:
        taken[r.source] += r.taken
        assert math.isclose(r.target, wanted[r.source])
    assert all(abs(taken[s] - wanted[s]) <= 1 for s in sizes)


def test_index_of_many_cells_finds_the_links(spark, monkeypatch):
    monkeypatch.setattr(vectors, "CELL_VECTORS", 4)
    rng = np.random.default_rng(8)
    x = vectors.unit_rows(np.repeat(rng.normal(size=(700, 16)), 5, axis=0) + rng.normal(size=(3500, 16)) * 0.17)
    fitted = vectors.fit_index(x, len(x))
    assert len(np.unique(fitted.cells(x))) > 300 and fitted.visits < len(fitted.first) * len(fitted.second) / 2
    table = spark.createDataFrame(list(enumerate(x.tolist())), "vec_id long, embedding array<double>")
    links = (x @ x.T >= vectors.MIN_COSINE).sum(1) - 1
    got = {r.vec_id: r.n_links for r in vectors.near_vectors(table).collect()}
    assert links.sum() > 3000 and all(got[k] <= n for k, n in enumerate(links))
    assert sum(got.values()) >= 0.95 * links.sum()
