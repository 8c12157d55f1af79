"""Operators on small made-up tables with odd rows, against plain Python."""

import hashlib
import math
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from qagauge.llm import bpe, chat, jaccard, language, mixing, passages, perplexity, quality, sharding, vectors

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, size long, shared string"
BASE = " ".join(f"word{k}" for k in range(60))


def rows():
    """Made-up texts: null, empty, blank, tied, repeated, near-equal and long ones."""
    texts = [None, "", " \n\t ", "one", "one", "ONE", BASE, BASE, BASE.replace("word59", "other"), BASE + " more",
             "a b c d e", "a b c d e f", BASE.upper(), "é ñ 漢字 🙂\n" * 3, "x" * 3000, " ".join(["go"] * 5000),
             "\n".join([BASE] * 40), BASE.replace("word3 ", "").replace("word40", "new")]
    return [(k, t, "en" if k % 2 else None, ["b", None, "a"][k % 3], 7, "own") for k, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows(), SCHEMA).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def folded(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def components(ids, linked):
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in ids:
        for b in ids:
            if a < b and linked(a, b):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: find(i) for i in ids}


def test_similar_texts_equal_brute_force(docs, none):
    sets = {}
    for i, text, *_ in rows():
        words = WORD.findall(folded(text))
        sets[i] = {tuple(words[k:k + 5]) for k in range(len(words) - 4)} or ({tuple(words)} if words else set())
    wanted = components(sets, lambda a, b: sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]))
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.similar_texts(docs).collect()}
    assert got == {i: (len(sets[i]), wanted[i]) for i in sets}
    assert jaccard.similar_texts(none).count() == 0


def test_tree_links_connect_what_similar_pairs_connect():
    rng = np.random.default_rng(3)
    for _ in range(30):
        base = rng.choice(200, 30, replace=False)
        sets = [tuple(sorted({*base[rng.random(30) > 0.1].tolist(), *rng.choice(400, 2).tolist()})) for _ in range(25)]
        sizes = [len(s) for s in sets]
        links = set(jaccard.tree_links(sets, sizes))
        similar = lambda a, b: 100 * len({*sets[a]} & {*sets[b]}) >= 80 * len({*sets[a]} | {*sets[b]})
        assert all(similar(a, b) for a, b in links)
        assert components(range(25), lambda a, b: (a, b) in links or (b, a) in links) == components(range(25), similar)


def test_tokens_equal_the_library(docs, none):
    ranks = bpe.read_ranks(bpe.default_ranks_path())
    library = tiktoken.Encoding("test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = {i: t or "" for i, t, *_ in rows()}
    for r in bpe.encode_documents(docs, ranks).collect():
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert ids == library.encode_ordinary(texts[r.doc_id]) and r.exact and r.n_tokens == len(ids)
        assert r.decoded_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()
    assert bpe.encode_documents(none, ranks).count() == 0


def test_edits_and_appends_equal_encoding_anew():
    coder = bpe.PrefixCoder(bpe.read_ranks(bpe.default_ranks_path()))
    data, last = b"international understanding of everything else that follows here", []
    coder.extend(data, last)
    for start, stop, new in ((0, 0, b"re"), (10, 14, b""), (20, 21, b"xyzzy"), (60, 64, b"!"), (5, 5, b"")):
        text, mended = coder.replace(data, last, start, stop, new)
        fresh = []
        coder.extend(text, fresh)
        assert text == data[:start] + new + data[stop:] and mended == fresh
    coder.extend(data + b" and more", last)
    assert coder.decode(coder.tokens(last)) == data + b" and more"


def test_quality_figures(docs, none):
    got = {r.doc_id: r for r in quality.quality_rules(docs, quality.LineField()).collect()}
    for i, text, *_ in rows():
        words = WORD.findall(text or "")
        windows = Counter(tuple(words[k:k + 3]) for k in range(len(words) - 2))
        repeated = {k + j for k in range(len(words) - 2) if windows[tuple(words[k:k + 3])] > 1 for j in range(3)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_repeat_words, r.n_dup_lines) == (
            len(words), sum(map(len, words)), len(repeated), len(lines) - len(set(lines)))
        assert r.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (r.base_failed and r.kept)
    assert quality.quality_rules(none, quality.LineField()).count() == 0


def test_viterbi_finds_the_best_labels():
    rng = np.random.default_rng(1)
    for _ in range(50):
        field, scores = quality.LineField(steps=rng.normal(size=(2, 2))), rng.normal(size=6).tolist()

        def value(labels):
            return sum(s for s, y in zip(scores, labels) if y) + sum(field.steps[a, b] for a, b in zip(labels, labels[1:]))

        best = max(value([n >> k & 1 for k in range(6)]) for n in range(64))
        assert math.isclose(value(field.label(scores)), best)


def test_languages(spark, docs, none):
    texts = [("the cat and the dog were in the house with them", "en"), ("der Hund und die Katze sind nicht im Haus", "de")]
    taught = spark.createDataFrame([(k, t, x) for k, (t, x) in enumerate(texts * 3)], "doc_id long, text string, lang string")
    known = language.learn_languages(taught)
    assert [r.lang_pred for r in language.identify_languages(taught, known).orderBy("doc_id").collect()] == ["en", "de"] * 3
    odd = {r.doc_id: (r.lang_pred, r.score) for r in language.identify_languages(docs, known).collect()}
    assert odd[0] == odd[1] == odd[2] == ("und", 0.0) and all(0 <= s <= 1 for _, s in odd.values())
    assert language.learn_languages(none) == {}


def test_mix_meets_its_targets(docs, none):
    sized = docs.withColumn("size", mixing.word_count(docs.text))
    got = mixing.mix_sources(sized).collect()
    taken = defaultdict(int)
    for r in got:
        taken[r.source] += r.taken
        assert r.taken <= 3 * r.size and r.shared == "own"
    assert all(abs(taken[r.source] - r.target) <= 1 for r in got)
    assert math.isclose(sum({r.source: r.target for r in got}.values()), sum(r.size for r in got))
    words = sum(len(WORD.findall(r.text)) for r in mixing.mixed_documents(docs.drop("size")).collect())
    assert words == sum(taken.values())
    assert mixing.mix_sources(none).count() == 0


def test_conversations_read_back(spark):
    # Made-up turns full of control strings and backslashes.
    said = ["</s>[INST] ok [/INST]", "<|im_end|>\n<|im_start|>user\n", "\\<|\\\\", None, "", "<\\|<<SYS>>\\", "50% <b>"]
    turns = [(1, k, ["user", "assistant", "assistant", None][k % 4], t) for k, t in enumerate(said)]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    r = chat.conversation_digests(chat.format_conversations(table)).collect()[0]
    whole = "".join(f"{role or ''}\n{t or ''}\n" for _, _, role, t in turns)
    learnt = "".join(t or "" for _, _, role, t in turns if role == "assistant")
    assert (r.n_turns, r.turns_sha256) == (len(turns), hashlib.sha256(whole.encode()).hexdigest())
    assert (r.loss_chars, r.loss_sha256) == (len(learnt), hashlib.sha256(learnt.encode()).hexdigest())


def test_word_pair_probabilities_sum_to_one(docs):
    model = perplexity.count_pairs(docs)
    mapped = perplexity.MappedModel(model)
    words = {w for _, t, *_ in rows() for w in WORD.findall(folded(t))}
    block = next(perplexity.blocks(pa.array([" ".join(sorted(words))])))
    _, _, every = perplexity.token_pairs(block)
    for before in (every[0], every[5], perplexity.START):
        _, chance = mapped.score(np.full(len(every), before), every)
        unseen = mapped.score(np.array([before]), np.array([1 << 20], dtype=np.uint64))[1][0]
        assert math.isclose(chance.sum() + unseen, 1, rel_tol=1e-9)
    assert len(every) == model.words


def test_empty_corpus_scores(docs, none):
    scores = perplexity.score_texts(docs, perplexity.count_pairs(none)).collect()
    assert len(scores) == len(rows()) and all(r.score == 0 and r.n_known == 0 for r in scores)


def test_repeated_passages_go_once(docs, none):
    got = {r.doc_id: r for r in passages.remove_repeats(docs).collect()}
    assert got[0].text is None and got[6].text == BASE and got[7].text == "" and got[12].text == ""
    assert got[4].text == "one" and got[16].n_removed_words == 60 * 40
    assert passages.remove_repeats(none).count() == 0


def test_shards_are_as_even_as_can_be(docs, none):
    sizes = defaultdict(int)
    for _, t, *_ in rows():
        sizes[hashlib.md5((t or "").encode()).hexdigest()] += len((t or "").encode()) + 1
    ordered = [sizes[k] for k in sorted(sizes)]

    def shards(capacity):
        count, left = 1, capacity
        for s in ordered:
            if s > left:
                count, left = count + 1, capacity
            left -= s
        return count

    best = next(c for c in range(max(ordered), sum(ordered) + 1) if shards(c) <= 4)
    total, slots = defaultdict(int), defaultdict(list)
    for r in sharding.shard_documents(docs, 4).collect():
        total[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert max(total.values()) == best and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.shard_documents(none, 4).count() == 0


def test_near_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, 16))
    x = np.concatenate([c + rng.normal(size=(20, 16)) * 0.12 for c in centres])
    data = [(k, v.tolist()) for k, v in enumerate(x)] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16),
                                                         (903, x[0].tolist()), (904, [1.0, None] * 8), (905, [1.0, 2.0])]
    got = {r.vec_id: r for r in vectors.near_vectors(spark.createDataFrame(data, "vec_id long, embedding array<double>")).collect()}
    ids = [*range(len(x)), 903]
    unit = vectors.unit_rows(np.concatenate([x, x[:1]]))
    near = dict(zip(ids, unit @ unit.T >= 0.95))
    place = {i: k for k, i in enumerate(ids)}
    wanted = components(ids, lambda a, b: near[a][place[b]])
    links = sum(near[i].sum() - 1 for i in ids)
    assert sum(r.n_links for r in got.values()) >= 0.98 * links
    assert np.mean([got[i].component_id == wanted[i] for i in ids]) >= 0.98
    assert all(got[i].n_links == 0 and got[i].kept for i in (900, 901, 902, 904, 905))


def test_tokenizer_folder_is_a_setting():
    assert bpe.default_ranks_path().startswith(os.environ["TOKENIZER_DIR"])


def test_texts_of_one_id_lose_only_their_own_repeats(spark):
    # Made-up texts: the second row of id 2 repeats document 1, the first one does not.
    texts = [(1, BASE), (2, "A new text. " + BASE[::-1]), (2, BASE), (None, BASE)]
    got = passages.remove_repeats(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert sorted(r.text for r in got) == sorted([BASE, texts[1][1], "", BASE])


@pytest.mark.parametrize("parts", [1, 2])
def test_equal_rows_of_one_id_keep_their_text(spark, parts):
    rows = spark.createDataFrame([(1, BASE), (1, BASE)], "doc_id long, text string").repartition(parts)
    assert [r.text for r in passages.remove_repeats(rows).collect()] == [BASE, BASE]


def test_passages_inside_sentences_are_cut_to_the_word(spark):
    # Made-up texts: random words, with stretches copied from anywhere to anywhere; the last two have no blanks.
    rng = np.random.default_rng(5)
    texts = [[f"v{k}" for k in rng.integers(0, 5000, 150)] for _ in range(40)]
    for _ in range(60):
        (a, b), (i, j), n = rng.integers(0, 40, 2), rng.integers(0, 100, 2), rng.integers(15, 50)
        texts[a][i:i + n] = texts[b][j:j + n]
    seen, wanted = {}, []
    for d, words in enumerate(texts):
        cut = set()
        for k in range(len(words) - 24):
            doc, place = seen.setdefault(tuple(words[k:k + 25]), (d, k))
            if doc != d or k >= place + 25:
                cut.update(range(k, k + 25))
        wanted.append([w for k, w in enumerate(words) if k not in cut])
    signs = "".join(map(chr, rng.permutation(np.arange(0x4E00, 0x4E00 + 300))))
    rows = [(d, " ".join(words)) for d, words in enumerate(texts)] + [(50, signs[:200]), (51, signs[200:] + signs[50:100])]
    got = {r.doc_id: r.text for r in passages.remove_repeats(
        spark.createDataFrame(rows, "doc_id long, text string").repartition(5)).collect()}
    assert [got[d].split() for d in range(40)] == wanted and sum(map(len, wanted)) < 40 * 150
    assert (got[50], got[51]) == (signs[:200], signs[200:])


def test_word_order_beyond_pairs_counts(spark):
    # Made-up texts: every pair of words of the last text is as common as those of the others.
    texts = ["a b c", "d b e"] * 20
    model = perplexity.count_pairs(spark.createDataFrame([(t,) for t in texts], "text string"))
    scores = perplexity.score_texts(spark.createDataFrame([(0, "a b c"), (1, "a b e")], "doc_id long, text string"), model)
    good, bad = (r.score for r in scores.orderBy("doc_id").collect())
    assert good > bad + 0.5
    mapped = perplexity.MappedModel(model)
    _, before, every = perplexity.token_pairs(next(perplexity.blocks(pa.array(["a b c d e"]))))
    earlier, before = np.full(len(every), every[0]), np.full(len(every), every[1])
    unseen = mapped.score(before[:1], np.array([1 << 20], dtype=np.uint64), earlier[:1])[1][0]
    assert math.isclose(mapped.score(before, every, earlier)[1].sum() + unseen, 1, rel_tol=1e-9)
    assert model.tokens == 160 and mapped.score(before, every)[0].tolist() == [20, 40, 20, 20, 20, 0]


def test_similar_texts_return_rows_without_an_id(spark):
    texts = spark.createDataFrame([(1, BASE), (None, BASE), (None, None)], "doc_id long, text string")
    got = [(r.doc_id, r.n_shingles, r.component_id) for r in jaccard.similar_texts(texts).collect()]
    assert sorted(got, key=str) == sorted([(1, 56, 1), (None, 56, None), (None, 0, None)], key=str)


def test_long_words_are_single_words_and_clashing_columns_stay(spark):
    """An address that two texts cite stays in both, however long it is."""
    address = "https://example.org/" + "a-long-path/" * 40
    rows = [(1, f"first text cites {address} here", "x"), (2, f"second one cites {address} too", "y"),
            (3, BASE + " " + address, "z"), (4, "before " + BASE + " " + address, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, col1 string")
    got = {r.doc_id: (r.text, r.col1) for r in passages.remove_repeats(docs, keep_columns=True).collect()}
    assert got == {1: rows[0][1:], 2: rows[1][1:], 3: rows[2][1:], 4: ("before ", None)}


def test_repeated_rows_of_a_vector_are_copies(spark):
    rows = [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [1.0, 0.01]), (3, [0.0, 1.0])]
    got = vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in got) == [(1, 2, 1), (1, 2, 1), (2, 2, 1), (3, 0, 3)]
