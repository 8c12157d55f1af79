"""Quality rules: a linear-chain conditional random field over the lines of a text.

Every line with a word gets a few shape features.  A two-state random field
(content, boilerplate) scores the line sequence, Viterbi decoding labels each
line, and a text is kept when enough of its words lie in content lines.  The
field is trained on documents with a quality label: all lines of a good
document count as content, all lines of a bad one as boilerplate, and the
learned transitions smooth over single odd lines.

Defined results: a null text counts as empty; a text without words has no
lines and is rejected by the base rules; repeated rows are judged one by one;
with no labels of one of the two kinds every line counts as content.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .arrow import map_batches
from .words import Block, Words, blocks, mix64, scan, sequences

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MIN_CONTENT_SHARE = 0.5
FIT_DOCUMENTS = 4000
FIT_LINES = 64

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_UPPER = np.zeros(256, dtype=bool)
_UPPER[65:91] = True
_LETTER = _UPPER.copy()
_LETTER[97:123] = True
_DIGIT = np.zeros(256, dtype=bool)
_DIGIT[48:58] = True

FEATURES = ("constant", "words", "capitals", "symbols", "exclamations", "same word again",
            "digits", "word length", "repeated line")


@dataclass
class LineField:
    """Weights of the random field: ``lines`` scores content against
    boilerplate from the features, ``steps[a, b]`` scores label b after a
    (0 boilerplate, 1 content)."""

    lines: np.ndarray = field(default_factory=lambda: np.eye(1, len(FEATURES))[0])
    steps: np.ndarray = field(default_factory=lambda: np.zeros((2, 2)))

    def label(self, scores: list[float]) -> list[int]:
        """Viterbi decoding of one text from its lines' content scores."""
        (stay0, leave0), (leave1, stay1) = self.steps.tolist()
        bad, good, back = 0.0, 0.0, []
        for k, score in enumerate(scores):
            if k:
                bad_from, bad_best = (0, bad + stay0) if bad + stay0 >= good + leave1 else (1, good + leave1)
                good_from, good_best = (0, bad + leave0) if bad + leave0 > good + stay1 else (1, good + stay1)
                back.append((bad_from, good_from))
                bad, good = bad_best, good_best
            good += score
        if not scores:
            return []
        labels = [int(good >= bad)]
        for step in reversed(back):
            labels.append(step[labels[-1]])
        return labels[::-1]


def _per(total: np.ndarray, of: np.ndarray) -> np.ndarray:
    return total / np.maximum(of, 1)


def line_features(block: Block, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row, words, repetition flag and features of every line that has a word.

    A line is repeated when an earlier line of the same text is equal to it.
    """
    if not len(words.hash):
        none = np.zeros(0, np.int64)
        return none, none, none.astype(bool), np.zeros((0, len(FEATURES)))
    data = block.data
    ends = np.flatnonzero(data == 10) + 1
    starts = np.unique(np.concatenate([block.offsets[:-1], ends]))
    starts = starts[starts < len(data)]
    line_of = np.searchsorted(starts, words.start, side="right") - 1
    used, index, n_words = np.unique(line_of, return_inverse=True, return_counts=True)
    row = np.searchsorted(block.offsets, starts[used], side="right") - 1

    def count(mask: np.ndarray) -> np.ndarray:
        return np.add.reduceat(mask, starts, dtype=np.int64)[used]

    again = np.zeros(len(words.hash), dtype=bool)
    again[1:] = (words.hash[1:] == words.hash[:-1]) & (index[1:] == index[:-1])
    repeated = np.zeros(len(used), dtype=bool)
    raw, seen, current = data.tobytes(), set(), -1
    stops = np.append(starts[1:], len(data))[used]
    for k, (r, a, z) in enumerate(zip(row.tolist(), starts[used].tolist(), stops.tolist())):
        if r != current:
            seen, current = set(), r
        line = raw[a:z - 1] if raw[z - 1] == 10 else raw[a:z]
        repeated[k] = line in seen
        seen.add(line)
    size = np.bincount(index, weights=words.stop - words.start)
    features = np.column_stack([
        np.ones(len(used)), np.log1p(n_words) / 5, _per(count(_UPPER[data]), count(_LETTER[data])),
        np.minimum(_per(count(_SYMBOL[data]), n_words), 3), np.minimum(_per(count(data == 33), n_words), 3),
        _per(np.bincount(index, weights=again), n_words), np.minimum(_per(count(_DIGIT[data]), n_words), 3),
        np.minimum(size / n_words / 10, 3), repeated])
    return row, n_words, repeated, features


def fit_line_field(docs: DataFrame, labels: DataFrame, documents: int = FIT_DOCUMENTS,
                   lines: int = FIT_LINES, rounds: int = 150) -> LineField:
    """Train the field on at most ``documents`` labelled documents.

    The sample is the labelled ids of lowest hash; each text gives sequences of
    at most ``lines`` lines, of which again at most ``documents`` are used, so
    what reaches the driver is bounded.
    """
    order = F.xxhash64("doc_id")
    chosen = (labels.where("doc_id IS NOT NULL AND quality IS NOT NULL")
              .select("doc_id", F.col("quality").cast("int").alias("quality"))
              .orderBy(order, "doc_id", "quality").limit(documents).collect())
    quality = {r.doc_id: r.quality for r in chosen}
    if len(set(quality.values())) < 2:
        return LineField()
    spark = docs.sparkSession
    ids = spark.createDataFrame([(k,) for k in quality], "doc_id long")

    def make():
        def work(batch):
            names = batch.column("doc_id").to_pylist()
            for block in blocks(batch.column("text")):
                row, _, _, features = line_features(block, scan(block))
                cuts = [k for k in range(len(row)) if k == 0 or row[k] != row[k - 1]]
                cuts = sorted({p for a, z in zip(cuts, cuts[1:] + [len(row)]) for p in range(a, z, lines)})
                pieces = list(zip(cuts, cuts[1:] + [len(row)]))
                yield {"doc_id": [names[block.first + row[a]] for a, _ in pieces],
                       "part": [a for a, _ in pieces],
                       "features": [features[a:z].astype("<f4").tobytes() for a, z in pieces]}
        return work

    parts = (map_batches(docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id", "left_semi"),
                         make, "doc_id long, part int, features binary")
             .orderBy(F.xxhash64("doc_id", "part"), "doc_id", "part").limit(documents).collect())
    if not parts:
        return LineField()
    return train([np.frombuffer(p.features, "<f4").reshape(-1, len(FEATURES)) for p in parts],
                 [quality[p.doc_id] for p in parts], rounds)


def train(sequences_: list[np.ndarray], labels: list[int], rounds: int = 150, rate: float = 0.1,
          decay: float = 1e-3) -> LineField:
    """Maximise the conditional likelihood of the labels by gradient ascent.

    The classes weigh the same however many sequences each has.
    """
    order = sorted(range(len(labels)), key=lambda k: -len(sequences_[k]))
    y, size = np.array(labels)[order], np.array([len(sequences_[k]) for k in order])
    n, longest = len(y), size[0]
    live = [int((size > k).sum()) for k in range(longest)]  # sequences that have a line k; they come first
    x = [np.array([sequences_[k][line] for k in order[:live[line]]]) for line in range(longest)]
    share = np.bincount(y, minlength=2) / n
    weight = (0.5 / np.maximum(share, 1e-9))[y] / size
    weights = np.zeros(len(FEATURES) + 4)
    moment, spread = np.zeros_like(weights), np.zeros_like(weights)
    for t in range(1, rounds + 1):
        steps = weights[-4:].reshape(2, 2)
        score = [np.stack([np.zeros(len(lines)), lines @ weights[:-4]], axis=1) for lines in x]
        ahead, end = [score[0]], score[0].copy()
        for k in range(1, longest):
            before = ahead[-1][:live[k], :, None] + steps
            ahead.append(np.logaddexp(before[:, 0], before[:, 1]) + score[k])
            end[:live[k]] = ahead[-1]
        total = np.logaddexp(end[:, 0], end[:, 1])
        behind = np.zeros((n, 2))
        line_gradient, step_gradient = np.zeros(len(FEATURES)), np.zeros((2, 2))
        for k in range(longest - 1, -1, -1):
            m = live[k]
            here = np.exp(ahead[k][:, 1] + behind[:m, 1] - total[:m])
            line_gradient += ((y[:m] - here) * weight[:m]) @ x[k]
            if k:
                onward = steps + (score[k] + behind[:m])[:, None, :]
                pair = np.exp(ahead[k - 1][:m, :, None] + onward - total[:m, None, None])
                step_gradient += np.diag(np.bincount(y[:m], weights=weight[:m], minlength=2))
                step_gradient -= (weight[:m] @ pair.reshape(m, 4)).reshape(2, 2)
                behind[:m] = np.logaddexp(onward[:, :, 0], onward[:, :, 1])
        gradient = np.concatenate([line_gradient, step_gradient.ravel()]) / n - decay * weights
        moment = 0.9 * moment + 0.1 * gradient
        spread = 0.99 * spread + 0.01 * gradient ** 2
        weights += rate * (moment / (1 - 0.9 ** t)) / (np.sqrt(spread / (1 - 0.99 ** t)) + 1e-8)
    return LineField(weights[:-4], weights[-4:].reshape(2, 2))


def quality_rules(docs: DataFrame, model: LineField, min_words: int = MIN_WORDS,
                  max_repeat_percent: int = MAX_REPEAT_PERCENT,
                  min_content_share: float = MIN_CONTENT_SHARE, keep_columns: bool = False) -> DataFrame:
    """Judge every document of ``docs(doc_id, text)``; one row each.

    ``n_repeat_words`` counts the words that lie in a three-word window which
    the text holds twice or more.  ``content_share`` is the share of words in
    lines labelled content.  With ``keep_columns`` the result holds the rows
    worth keeping instead, with the columns of ``docs``.
    """

    def make():
        def work(batch):
            # Whole rows hold the text already; it isn't sent twice.
            text = batch.column("whole").field("text") if keep_columns else batch.column("text")
            for block in blocks(text):
                n, words = block.rows, scan(block)
                n_words = np.bincount(words.row, minlength=n)
                solid = np.add.accumulate(np.concatenate([[0], (block.data & 0xC0) != 0x80]), dtype=np.int64)
                chars = np.bincount(words.row, weights=solid[words.stop] - solid[words.start], minlength=n)
                marks = np.add.accumulate(np.concatenate([[0], _SYMBOL[block.data]]), dtype=np.int64)
                at, hashes = sequences(words, 3)
                own = mix64(hashes + words.row[at].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
                _, index, times = np.unique(own, return_inverse=True, return_counts=True)
                found = at[times[index] > 1]
                covered = np.zeros(len(words.hash), dtype=bool)
                for k in range(3):
                    covered[found + k] = True
                repeats = np.bincount(words.row[covered], minlength=n)
                row, line_words, repeated, features = line_features(block, words)
                scores = (features @ model.lines).tolist()
                cuts = np.searchsorted(row, np.arange(n + 1)).tolist()
                content = [0] * n
                for r, (a, z) in enumerate(zip(cuts, cuts[1:])):
                    content[r] = int(np.dot(model.label(scores[a:z]), line_words[a:z])) if z > a else 0
                share = np.array(content) / np.maximum(n_words, 1)
                failed = (n_words < min_words) | (100 * repeats > max_repeat_percent * n_words)
                kept = ~failed & (share >= min_content_share)
                if keep_columns:
                    yield {"whole": batch.column("whole").slice(block.first, n).filter(pa.array(kept))}
                    continue
                yield {"doc_id": batch.column("doc_id").slice(block.first, n), "n_words": n_words,
                       "word_chars": chars.astype(np.int64),
                       "n_symbols": marks[block.offsets[1:]] - marks[block.offsets[:-1]],
                       "n_dup_lines": np.bincount(row[repeated], minlength=n), "n_repeat_words": repeats,
                       "base_failed": failed, "content_share": share,
                       "kept": kept}
        return work

    if keep_columns:
        whole = docs.select(F.struct(*docs.columns).alias("whole"))
        return map_batches(whole, make, whole.schema).select("whole.*")
    return map_batches(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), make,
                       "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
                       "n_repeat_words long, base_failed boolean, content_share double, kept boolean")
