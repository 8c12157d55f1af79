"""Scoring texts with an interpolated modified Kneser-Ney model of three words.

Counting runs in Spark: every run of three words goes to the task of its first
two, where equal runs are summed; the number of different words before a pair
goes to the task of the pair's first word, and the number of different words
before a word to the task of that word.  Runs are counted in several passes over
the texts, each for a share of the middle words, so that the exchanges of one
pass at a time take disk space.  Each task stores its part of the model as sorted
arrays of hashes with their counts.  Scoring tasks map these files into memory
and look their sorted words and runs up, so a task holds the pages it touches,
not the model.

The model's folder must be one that every worker can open as files: the shared
folder of the session when that is a mounted one, or another mounted folder
given as ``folder``.

The probability of word w after u and v takes a discount from the run's count by
whether it was seen once, twice or more often, and gives what that frees to the
probability after v alone.  That one goes by the number of different words before
the pair and is smoothed the same way with the share of different words that w
follows, which in turn is smoothed with a uniform share for unseen words.

Defined results: A-Z count as lower case; a null or empty text is its end
alone; with nothing to learn from every word has the uniform share of one
unseen word; repeated rows count and are scored like others.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass
from functools import reduce
from urllib.parse import unquote, urlparse

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import run_dir, shuffle_partitions
from .arrow import map_batches, map_groups, written
from .words import Block, blocks, folded_words, mix64

# Texts are scanned in pieces whose arrays fit a core's cache; their words are counted and
# looked up in larger lots, which hold more equal runs and read the model with fewer jumps.
SCAN_BYTES = 512 << 10
COUNT_TOKENS = 1 << 20
SCORE_BYTES = 8 << 20
# Sixteenths of the words counted in each pass.  The model grows from pass to pass, so the
# last pass, whose exchange lies beside nearly all of it, counts the fewest.
SHARES = (6, 5, 3, 2)
PASSES = len(SHARES)
_PASS_OF = np.repeat(np.arange(PASSES), SHARES)

_U = np.uint64
_ID = ~_U(255)  # word ids leave the lowest byte to a count
START, END = _U(1 << 8), _U(2 << 8)


@dataclass(frozen=True)
class SequenceModel:
    """Where a model lies and its corpus-wide figures."""

    folder: str
    parts: int
    tokens: int = 0
    words: int = 0
    pairs: int = 0
    files: frozenset[str] = frozenset()
    triple_discounts: tuple[float, float, float] = (0.0, 0.0, 0.0)
    pair_discounts: tuple[float, float, float] = (0.0, 0.0, 0.0)
    word_discounts: tuple[float, float, float] = (0.0, 0.0, 0.0)
    freed_words: float = 0.0


def mounted(path: str) -> str:
    """A folder's path for opening files; an error if it isn't a mounted one."""
    parsed = urlparse(path)
    if parsed.scheme not in ("", "file"):
        raise ValueError(f"{path} can't be mapped into memory; pass a folder that is mounted on every worker")
    return unquote(parsed.path)


def token_pairs(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, previous word and word of every token of a block: its words, then one end per text."""
    size, words = folded_words(block)
    ends = np.cumsum(size + 1) - 1
    row = np.repeat(np.arange(block.rows), size + 1)
    token = np.full(len(row), END, dtype=np.uint64)
    inner = np.ones(len(row), dtype=bool)
    inner[ends] = False
    token[inner] = words & _ID
    before = np.empty_like(token)
    before[1:] = token[:-1]
    before[ends - size] = START
    return row, before, token


def words_earlier(row: np.ndarray, before: np.ndarray) -> np.ndarray:
    """The word before the previous word of every token."""
    earlier = np.concatenate([[START], before[:-1]]).astype(np.uint64)
    earlier[1:][row[1:] != row[:-1]] = START
    return earlier


def runs_of_pass(texts: pa.Array, number: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The two words before each token, and the token, where the one before it is counted in a pass."""
    lot, size = [], 0
    for block in blocks(texts, SCAN_BYTES):
        row, before, token = token_pairs(block)
        mine = np.flatnonzero(_pass(before) == number)
        lot.append((words_earlier(row, before)[mine], before[mine], token[mine]))
        size += len(mine)
        if size >= COUNT_TOKENS:
            yield tuple(map(np.concatenate, zip(*lot)))
            lot, size = [], 0
    if size:
        yield tuple(map(np.concatenate, zip(*lot)))


def _pass(ids: np.ndarray) -> np.ndarray:
    return _PASS_OF[((ids >> _U(8)) & _U(15)).astype(np.int64)]


def _part(ids: np.ndarray, parts: int) -> np.ndarray:
    return ((ids >> _U(32)) * _U(parts) >> _U(32)).astype(np.int64)


def _pair_keys(before: np.ndarray, token: np.ndarray) -> np.ndarray:
    return mix64(before * _U(0x9E3779B97F4A7C15) + token) & _ID


def _with_counts(ids: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids with a count of up to 255 in the lowest byte, and where each id's entries begin.

    Larger counts take several entries.
    """
    if counts.max(initial=0) < 256:
        return ids | counts.astype(np.uint64), np.arange(len(ids))
    times = -(-counts // 255)
    stop = np.cumsum(times)
    packed = np.repeat(ids, times) | _U(255)
    packed[stop - 1] = ids | (counts - 255 * (times - 1)).astype(np.uint64)
    return packed, stop - times


def _starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal numbers starts."""
    first = np.ones(len(values), dtype=bool)
    first[1:] = values[1:] != values[:-1]
    return np.flatnonzero(first)


def _lengths(start: np.ndarray, total: int) -> np.ndarray:
    return np.diff(np.append(start, total))


def _runs(parts: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Value, start and stop of each run of equal numbers in an ascending array."""
    edges = [*_starts(parts).tolist(), len(parts)]
    return ((int(parts[a]), a, z) for a, z in zip(edges, edges[1:]))


def _near_order(keys: np.ndarray) -> np.ndarray:
    """An order of hashes by their leading bits, at least 32 for up to four billion keys.

    Places take the lowest bits, as sorting numbers is much faster than sorting places by
    them.  Equal keys are side by side unless another one shares their leading bits, so
    this is for uses where a key may come in more than one run.
    """
    places = _U((1 << len(keys).bit_length()) - 1)
    return (np.sort(keys & ~places | np.arange(len(keys), dtype=np.uint64)) & places).astype(np.int64)


def _order(keys: np.ndarray) -> np.ndarray:
    """The ascending order of hashes."""
    order = _near_order(keys)
    found = keys[order]
    if (found[1:] < found[:-1]).any():
        # Fast on numbers that are nearly in order.
        order = order[np.argsort(found, kind="stable")]
    return order


def _sums(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct ascending keys and the summed values of each."""
    order = _order(keys)
    keys = keys[order]
    start = _starts(keys)
    return keys[start], *(np.add.reduceat(v[order], start) if len(start) else v[:0] for v in values)


def _numbered(keys: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number the different values of both arrays.

    Returns a place of each in ``keys`` followed by ``others``, and the numbers of both.
    Only those of ``others`` that differ from the key before them are sorted.
    """
    new = np.ones(len(others), dtype=bool)
    new[1:] = others[1:] != keys[:len(others) - 1]
    new = np.flatnonzero(new)
    every = np.concatenate([keys, others[new]])
    order = _near_order(every)
    every = every[order]
    first = np.ones(len(every), dtype=bool)
    first[1:] = every[1:] != every[:-1]
    number = np.empty(len(every), dtype=np.int64)
    number[order] = np.cumsum(first) - 1
    place = order[first]
    late = place >= len(keys)
    place[late] = len(keys) + new[place[late] - len(keys)]
    of_others = np.empty(len(others), dtype=np.int64)
    of_others[1:] = number[:max(len(others) - 1, 0)]
    of_others[new] = number[len(keys):]
    return place, number[:len(keys)], of_others


def _save(folder: str, name: str, **columns: np.ndarray) -> None:
    """Write arrays under their final names at once, so a repeated task does no harm.

    Each takes the smallest type that holds its largest number.
    """
    for kind, values in columns.items():
        values = values.astype(np.min_scalar_type(int(values.max(initial=0))) if kind == "counts" else values.dtype)
        draft = os.path.join(folder, f".{uuid.uuid4().hex}")
        with open(draft, "wb") as file:
            np.save(file, values)
        os.replace(draft, os.path.join(folder, f"{name}-{kind}.npy"))


def _save_packed(folder: str, name: str, part: int, keys: np.ndarray, codes: np.ndarray, values: np.ndarray) -> None:
    """Write ascending keys with a code of one byte each; the values of those with code 0 go to a table of their own."""
    _save(folder, f"{name}-{part}", packed=keys | codes.astype(np.uint64))
    if not codes.all():
        _save(folder, f"{name}-large-{part}", keys=keys[codes == 0], counts=values[codes == 0])


def _sums_and_kinds(start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Of each group of counts the sum, and how many are 1, 2 and more."""
    return np.stack([np.add.reduceat(x.astype(np.int64), start) for x in (count, count == 1, count == 2, count > 2)], axis=1)


def _context_codes(kinds: np.ndarray) -> np.ndarray:
    """Sums and kinds in one byte where they are small and no count is over 3, else 0."""
    total, once, twice, more = kinds.T
    small = (once < 8) & (twice < 4) & (more < 8) & (total == once + 2 * twice + 3 * more)
    return np.where(small, once | (twice << 3) | (more << 5), 0)


def _kinds_of_codes() -> np.ndarray:
    """Sums and kinds by their code in one byte."""
    code = np.arange(256)
    once, twice, more = code & 7, (code >> 3) & 3, code >> 5
    return np.stack([once + 2 * twice + 3 * more, once, twice, more], axis=1)


# What a code of one byte stands for, by the number of its figures.
_OF_CODES = {1: np.arange(256)[:, None], 4: _kinds_of_codes()}


def _count_kinds(counts: np.ndarray) -> np.ndarray:
    """How many counts are 1, 2, 3 and 4."""
    return np.bincount(np.minimum(counts, 5), minlength=6)[1:5].astype(np.int64)


def discounts(kinds) -> tuple[float, float, float]:
    """Discounts of counts 1, 2 and 3 or more, from the numbers of counts 1 to 4.

    Where the formula has no value, as in tiny corpora, half a count is taken.
    """
    n1, n2, n3, n4 = map(float, kinds)
    if not n1 or not n2:
        return 0.5, 0.5, 0.5
    y = n1 / (n1 + 2 * n2)
    found = (1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3 if n3 else 0.0)
    return tuple(d if 0 < d < k else 0.5 for k, d in enumerate(found, 1))


def count_pairs(docs: DataFrame, folder: str | None = None) -> SequenceModel:
    """Learn a model of runs of up to three words from all rows of ``docs(text)``."""
    spark = docs.sparkSession
    folder = mounted(folder or run_dir(spark, "pair-model"))
    os.makedirs(folder, exist_ok=True)
    # Every part sends a packet to every other, so there are no more parts than tasks.
    parts = shuffle_partitions(spark)

    def packets(context, start, token, counts, **more):
        """Rows for the tasks of the contexts, whose runs begin at ``start`` and ascend by their
        leading bits; ``more`` has a value for each run."""
        packed, at = _with_counts(token, counts)
        own, start = context[start], at[start]
        part = _part(own, parts)
        edge = _starts(part)
        return {"part": part[edge], "context": [x.tobytes() for x in np.split(own, edge[1:])],
                "length": [x.astype("<u4").tobytes() for x in np.split(_lengths(start, len(packed)), edge[1:])],
                "token": [x.tobytes() for x in np.split(packed, start[edge[1:]])],
                **{c: [x.tobytes() for x in np.split(v, edge[1:])] for c, v in more.items()}}

    def received(table, other):
        """Context, token and count of each entry, the contexts' lengths, and the contexts with their other values as sent."""
        own, length, token, values = (np.concatenate([np.frombuffer(x.as_buffer(), kind) for x in table.column(c)])
                                      for c, kind in (("context", "<u8"), ("length", "<u4"), ("token", "<u8"), (other, "<u8")))
        return np.repeat(own, length), token & _ID, (token & _U(255)).astype(np.int64), length, own, values

    def summed(context, token, count):
        """Ascending keys of the different runs, an entry of each, and their summed counts."""
        keys = _pair_keys(context, token)
        order = _order(keys)
        keys = keys[order]
        start = _starts(keys)
        return keys[start], order[start], np.add.reduceat(count[order], start)

    def deal(number):
        def make():
            def work(batch):
                for earlier, before, token in runs_of_pass(batch.column("text"), number):
                    context = _pair_keys(earlier, before)
                    # Runs that are counted in two entries are summed by the task that gets them.
                    keys = _pair_keys(context, token)
                    order = _near_order(keys)
                    start = _starts(keys[order])
                    some, count = order[start], _lengths(start, len(order))
                    order = _near_order(context[some])
                    some, count = some[order], count[order]
                    context = context[some]
                    start = _starts(context)
                    yield packets(context, start, token[some], count, middle=before[some[start]])
            return work
        return make

    def sum_triples(number):
        def work(table):
            part = number * parts + table.column("part")[0].as_py()
            context, token, count, length, _, middle = received(table, "middle")
            keys, some, count = summed(context, token, count)
            _save_packed(folder, "triples", part, keys, np.where(count < 256, count, 0), count)
            context, before, token = context[some], np.repeat(middle, length)[some], token[some]
            order = _order(context)
            context = context[order]
            start = _starts(context)
            kinds = _sums_and_kinds(start, count[order])
            _save_packed(folder, "pair-contexts", part, context[start], _context_codes(kinds), kinds)
            keys = _pair_keys(before, token)
            order = _near_order(keys)
            start = _starts(keys[order])
            some, different, times = order[start], _lengths(start, len(order)), np.add.reduceat(count[order], start)
            order = _near_order(before[some])
            some = some[order]
            before = before[some]
            start = _starts(before)
            rows = packets(before, start, token[some], different[order], times=np.add.reduceat(times[order], start).astype(np.uint64))
            yield rows | {"stats": [_count_kinds(count).tobytes()] + [None] * (len(rows["part"]) - 1)}
        return work

    def sum_pairs(number):
        def work(table):
            part = number * parts + table.column("part")[0].as_py()
            context, token, count, _, sent, times = received(table, "times")
            keys, some, count = summed(context, token, count)
            _save_packed(folder, "pairs", part, keys, np.where(count < 256, count, 0), count)
            context, token = context[some], token[some]
            order = _order(context)
            context = context[order]
            start = _starts(context)
            times = _sums(sent, times.astype(np.int64))[1]
            _save(folder, f"contexts-{part}", keys=context[start],
                  counts=np.column_stack([_sums_and_kinds(start, count[order]), times]))
            triples = sum((np.frombuffer(x.as_buffer(), "<i8") for x in table.column("stats") if x.is_valid), np.zeros(4, np.int64))
            stats = np.concatenate([[times.sum(), len(count)], _count_kinds(count), triples]).astype(np.int64)
            words, before = _sums(token, np.ones(len(token), dtype=np.int64))
            packed, _ = _with_counts(words, before)
            used = _part(packed, parts)
            edge = _starts(used)
            yield {"part": used[edge], "token": [x.tobytes() for x in np.split(packed, edge[1:])],
                   "stats": [stats.tobytes()] + [None] * (len(edge) - 1)}
        return work

    def sum_words(table):
        name = table.column("part")[0].as_py()
        token = np.concatenate([np.frombuffer(x.as_buffer(), "<u8") for x in table.column("token")])
        words, before = _sums(token & _ID, (token & _U(255)).astype(np.int64))
        _save(folder, f"words-{name}", keys=words, counts=before)
        stats = sum((np.frombuffer(x.as_buffer(), "<i8") for x in table.column("stats") if x.is_valid), np.zeros(10, np.int64))
        yield {"stats": [[*stats.tolist(), len(words), *_count_kinds(before).tolist(), int((before > 2).sum())]]}

    sent, steps = "part int, context binary, length binary, token binary", run_dir(spark, "pair-counts")
    texts, pairs = docs.select(F.col("text").cast("string")), []
    for number in range(PASSES):
        triples = map_groups(map_batches(texts, deal(number), f"{sent}, middle binary"), "part", sum_triples(number),
                             f"{sent}, times binary, stats binary")
        pairs.append(written(map_groups(triples, "part", sum_pairs(number), "part int, token binary, stats binary"),
                             f"{steps}/{number}"))
    pairs = reduce(DataFrame.union, pairs)
    rows = map_groups(pairs, "part", sum_words, "stats array<long>").collect()
    if not rows:
        return SequenceModel(folder, parts)
    files = frozenset(f for f in os.listdir(folder) if f.endswith(".npy"))
    if sum(f.startswith("words-") and f.endswith("-keys.npy") for f in files) != len(rows):
        raise FileNotFoundError(f"{folder} lacks files that other workers wrote; it must be the same folder everywhere")
    tokens, n_pairs, p1, p2, p3, p4, t1, t2, t3, t4, words, w1, w2, w3, w4, more = np.sum([r.stats for r in rows], axis=0).tolist()
    by_word = discounts((w1, w2, w3, w4))
    return SequenceModel(folder, parts, tokens, words, n_pairs, files, discounts((t1, t2, t3, t4)), discounts((p1, p2, p3, p4)), by_word,
                         float(np.dot(by_word, (w1, w2, more))) / n_pairs)


class MappedModel:
    """Looks words and pairs up in the mapped files of a model."""

    def __init__(self, model: SequenceModel):
        self.model, self.files = model, {}

    def _array(self, name: str) -> np.ndarray | None:
        if name not in self.files:
            file = f"{name}.npy"
            # Parts without rows have no file; a file that was written must be there.
            self.files[name] = (np.load(os.path.join(self.model.folder, file), mmap_mode="r").view(np.ndarray)
                                if file in self.model.files else None)
        return self.files[name]

    def look_up(self, kind: str, part: np.ndarray, keys: np.ndarray, width: int = 1) -> np.ndarray:
        """Counts of the keys, 0 where absent; ``part`` must ascend."""
        found = np.zeros((len(keys), width), dtype=np.int64)
        for p, a, z in _runs(part):
            stored = self._array(f"{kind}-{p}-keys")
            if stored is None or not len(stored):
                continue
            at = np.minimum(np.searchsorted(stored, keys[a:z]), len(stored) - 1)
            hit = stored[at] == keys[a:z]
            found[a:z][hit] = self._array(f"{kind}-{p}-counts")[at[hit]].reshape(-1, width)
        return found

    def look_up_packed(self, kind: str, part: np.ndarray, keys: np.ndarray, measure: Callable[[np.ndarray], tuple[np.ndarray, ...]],
                       width: int = 1) -> tuple[np.ndarray, ...]:
        """What ``measure`` makes of the counts, or with a width of 4 of the sums and kinds, of keys in any order; absent ones are 0."""
        # Sorted by part and nearly by key, which is enough to read the files from front to back.
        bits = _U(int(part.max(initial=0)).bit_length())
        order = _near_order(part.astype(np.uint64) << (_U(63) - bits) | keys >> (bits + _U(1)))
        part, own = part[order], keys[order]
        entry = np.zeros(len(own), dtype=np.uint64)
        for p, a, z in _runs(part):
            stored = self._array(f"{kind}-{p}-packed")
            if stored is not None and len(stored):
                # Past the last key is the last one, which differs from the key looked up.
                entry[a:z] = stored.take(stored.searchsorted(own[a:z]), mode="clip")
        # Of a key that is there only the code is left.
        entry ^= own
        code = np.empty(len(keys), dtype=np.uint8)
        code[order] = np.where(entry < 256, entry, 0)
        found = tuple(x[code] for x in measure(_OF_CODES[width]))
        large = np.flatnonzero(entry == 0)
        if len(large):
            for values, some in zip(found, measure(self.look_up(f"{kind}-large", part[large], own[large], width))):
                values[order[large]] = some
        return found

    def place(self, before: np.ndarray, context: np.ndarray) -> np.ndarray:
        """Number of the file for what follows a context that ends with the word ``before``."""
        return _pass(before) * self.model.parts + _part(context, self.model.parts)

    def word_contexts(self, words: np.ndarray) -> np.ndarray:
        """Sum and kinds of the pairs after each word, and how often it occurs."""
        part = self.place(words, words)
        order = np.argsort(part, kind="stable")
        found = np.empty((len(words), 5), dtype=np.int64)
        found[order] = self.look_up("contexts", part[order], words[order], 5)
        return found

    def score(self, before: np.ndarray, token: np.ndarray, earlier: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Count of each token and its probability after the word before it, or the two words if ``earlier`` is given."""
        m = self.model
        place, token_at, before_at = _numbered(token, before)
        words = np.concatenate([token, before])[place]
        context = self.word_contexts(words)
        follows = self.look_up("words", _part(words, m.parts), words)[:, 0]
        cut = np.array([0.0, *m.word_discounts])
        share = (np.maximum(follows - cut[np.minimum(follows, 3)], 0) / max(m.pairs, 1)
                 + (m.freed_words if m.pairs else 1.0) / (m.words + 1))
        keys = _pair_keys(before, token)
        pairs = keys if earlier is None else _pair_keys(earlier, before)
        place, key_at, pair_at = _numbered(keys, pairs)
        # Each different pair is looked up once; those that are only contexts have no use for a chance.
        some = place[place < len(keys)]
        kept, = self.look_up_packed("pairs", self.place(before[some], before[some]), keys[some], lambda n: (discounted(n[:, 0], m.pair_discounts),))
        chance = np.ones(len(place))
        chance[place < len(keys)] = interpolated(kept, *freed(context[:, :4], m.pair_discounts), before_at[some],
                                                 share[token_at[some]])
        chance = chance[key_at]
        if earlier is not None:
            last, every = np.concatenate([token, before])[place], np.concatenate([keys, pairs])[place]
            after = self.look_up_packed("pair-contexts", self.place(last, every), every, lambda kinds: freed(kinds, m.triple_discounts), 4)
            kept, = self.look_up_packed("triples", self.place(before, pairs), _pair_keys(pairs, token),
                                        lambda n: (discounted(n[:, 0], m.triple_discounts),))
            chance = interpolated(kept, *after, pair_at, chance)
        return context[token_at, 4], chance


def freed(context: np.ndarray, by_count: tuple[float, float, float]) -> tuple[np.ndarray, np.ndarray]:
    """Sum of the counts of each context, and the share of it that the discounts free; 1 and 1 if it is unknown."""
    total, *kinds = context.T
    cut = kinds[0] * by_count[0] + kinds[1] * by_count[1] + kinds[2] * by_count[2]
    known, total = total > 0, np.maximum(total, 1)
    return total, np.where(known, cut / total, 1.0)


def discounted(count: np.ndarray, by_count: tuple[float, float, float]) -> np.ndarray:
    """What the discounts leave of each count."""
    return count - np.array([0.0, *by_count])[np.minimum(count, 3)]


def interpolated(kept: np.ndarray, total: np.ndarray, free: np.ndarray, at: np.ndarray, lower: np.ndarray) -> np.ndarray:
    """Share of each discounted count in its context, which stands ``at`` a place, plus the free share times the ``lower`` probability."""
    return kept / total[at] + free[at] * lower


def score_texts(docs: DataFrame, model: SequenceModel) -> DataFrame:
    """Log probability and perplexity of every row of ``docs(doc_id, text)``.

    ``base_score`` is that of single words by their counts plus one.
    """
    figures = asdict(model)

    def make():
        mapped = MappedModel(SequenceModel(**figures))
        # An end is no context, so it is counted by the starts: one for each text learnt from.
        texts = int(mapped.word_contexts(np.array([START]))[0, 4])

        def work(batch):
            for block in blocks(batch.column("text"), SCORE_BYTES):
                row, before, token = token_pairs(block)
                count, chance = mapped.score(before, token, words_earlier(row, before))
                count = np.where(token == END, texts, count)
                base = np.log10((count + 1) / (mapped.model.tokens + mapped.model.words + 1))
                size = np.bincount(row, minlength=block.rows)
                score = np.bincount(row, weights=np.log10(chance), minlength=block.rows)
                yield {"doc_id": batch.column("doc_id").slice(block.first, block.rows), "n_tokens": size,
                       "n_known": np.bincount(row, weights=count > 0, minlength=block.rows).astype(np.int64),
                       "train_tokens": np.full(block.rows, mapped.model.tokens),
                       "base_score": np.bincount(row, weights=base, minlength=block.rows), "score": score,
                       "perplexity": 10 ** np.minimum(-score / size, 300)}
        return work

    return map_batches(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), make,
                       "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double, "
                       "perplexity double")
