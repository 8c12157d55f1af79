"""Removal of passages that occur in several places of a collection.

A passage is repeated if ``min_words`` words or more in a row, whatever the
case of A-Z, stand at an earlier place too, by document id and place in the
text.  It may begin and end anywhere, also inside a sentence.  Of all its places
the earliest stays; later ones are cut to the word.  A word is one word however
long, so that a cited address stays; characters of scripts that are written
without blanks count as words.

Every run of ``min_words`` words is compared by its digest.  Runs go to the task
of the lowest digest among their short sequences.  Neighbouring runs mostly
share that one, so they travel together and need their place only once, and
equal runs always meet.

Defined results: a null text stays null and an empty one empty; a passage at the
same place of two rows with the same id stays in both, and rows without an id
are left as they are; a place that overlaps the earliest one stays; a text that
occurs earlier as a whole becomes empty.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import run_dir, shuffle_partitions
from .arrow import map_batches, map_groups, written
from .words import Block, Words, blocks, mix64, scan

MIN_WORDS = 25
SHORT = 5
GROUP_BYTES = 48 << 20

_U = np.uint64
_SPAN = np.dtype([("doc", "<i8"), ("place", "<i4"), ("size", "<i4"), ("digest", "<i4")])
_RUNS = np.dtype([("meeting", "<u8"), ("doc", "<i8"), ("place", "<i4"), ("size", "<i4")])
_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 1 << 64)
# First two bytes of characters of scripts without blanks: Thai, Lao, Tibetan,
# Burmese, Khmer, kana and Chinese characters.
_UNSPACED = np.zeros(1 << 16, dtype=bool)
for _first, _last in ((0xE0B8, 0xE0BF), (0xE180, 0xE182), (0xE19E, 0xE19F), (0xE380, 0xE9BF), (0xF0A0, 0xF0B3)):
    _UNSPACED[_first:_last + 1] = True


def pieces(block: Block) -> Words:
    """The block's words, with single characters where blanks don't part words."""
    words, data = scan(block, lower=True), block.data
    lead = np.flatnonzero(data[:-1] >= 0xE0)
    lead = lead[_UNSPACED[(data[lead].astype(np.int64) << 8) | data[lead + 1]]]
    if not len(lead):
        return words
    cuts = np.concatenate([lead, lead + np.where(data[lead] >= 0xF0, 4, 3)])
    words = scan(Block(0, np.union1d(block.offsets, cuts), data), lower=True)
    words.row = np.searchsorted(block.offsets, words.start, side="right") - 1
    return words


def _powers(factor: int, n: int) -> np.ndarray:
    values = np.full(n, factor, dtype=np.uint64)
    values[:1] = 1
    return np.multiply.accumulate(values)


def run_digests(hashes: np.ndarray, *lengths: int) -> list[np.ndarray]:
    """For each length the digest of every run of as many words, by its first word."""
    n = len(hashes)
    total = np.concatenate([[_U(0)], np.add.accumulate(hashes * _powers(_FACTOR, n))])
    back = _powers(_INVERSE, n)
    return [mix64((total[k:] - total[:-k]) * back[:n - k + 1]) if n >= k else hashes[:0] for k in lengths]


def lowest_of(values: np.ndarray, width: int) -> np.ndarray:
    """The lowest of every ``width`` neighbouring values."""
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        values = np.minimum(values[:-step], values[step:])
        reach += step
    return values


def later_places(key: np.ndarray, doc: np.ndarray, place: np.ndarray, length: int) -> np.ndarray:
    """Which runs of ``length`` words occur earlier, without overlap."""
    later = np.zeros(len(key), dtype=bool)
    order = np.argsort(key)
    same = np.concatenate([[False], key[order][1:] == key[order][:-1], [False]])
    some = order[same[1:] | same[:-1]] if len(key) else order
    if len(some):
        some = some[np.lexsort((place[some], doc[some], key[some]))]
        first = np.concatenate([[True], key[some][1:] != key[some][:-1]])
        lowest = some[first][np.cumsum(first) - 1]
        later[some] = (doc[some] != doc[lowest]) | (place[some] >= place[lowest].astype(np.int64) + length)
    return later


def _stretches(limit: int, place: np.ndarray, *same: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First index and size of stretches of up to ``limit`` neighbouring places with the same values."""
    first = np.ones(len(place), dtype=bool)
    first[1:] = place[1:] != place[:-1] + 1
    for values in same:
        first[1:] |= values[1:] != values[:-1]
    start = np.flatnonzero(first)
    first |= (np.arange(len(place)) - np.repeat(start, np.diff(np.append(start, len(place))))) % limit == 0
    start = np.flatnonzero(first)
    return start, np.diff(np.append(start, len(place)))


def _span_digests(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Tells texts of one id apart: the first and last run hold all words of a stretch."""
    return mix64(first * _U(3) + last).astype(np.uint32).view(np.int32)


def _spans(min_words: int, doc: np.ndarray, place: np.ndarray, digest: np.ndarray) -> np.ndarray:
    start, size = _stretches(min_words, place, doc)
    spans = np.zeros(len(start), dtype=_SPAN)
    spans["doc"], spans["place"], spans["size"] = doc[start], place[start], size
    spans["digest"] = _span_digests(digest[start], digest[start + size - 1])
    return spans


def later_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Stretches of runs that occur earlier: doc_id, place of the first run, number of runs, digest."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(4 * shuffle_partitions(docs.sparkSession), size // GROUP_BYTES)
    short = min(SHORT, min_words)

    def deal():
        def work(batch):
            ids = batch.column("doc_id").to_numpy()
            for block in blocks(batch.column("text")):
                words = pieces(block)
                digest, low = run_digests(words.hash, min_words, short)
                if not len(digest):
                    continue
                low = lowest_of(low, min_words - short + 1)
                at = np.flatnonzero(words.row[:len(digest)] == words.row[min_words - 1:])
                row = words.row[at]
                digest, low, doc = digest[at], low[at], ids[block.first + row]
                place = (at - np.searchsorted(words.row, row)).astype(np.int32)
                later = later_places(digest, doc, place, min_words)
                known = _spans(min_words, doc[later], place[later], digest[later])
                digest, low, doc, place = (x[~later] for x in (digest, low, doc, place))
                start, size = _stretches(min_words, place, doc, low)
                runs = np.zeros(len(start), dtype=_RUNS)
                runs["meeting"], runs["doc"], runs["place"], runs["size"] = low[start], doc[start], place[start], size
                bucket = ((mix64(runs["meeting"]) >> _U(32)) * _U(buckets) >> _U(32)).astype(np.int32)
                order = np.argsort(bucket, kind="stable")
                used, edge = np.unique(bucket[order], return_index=True)
                if not len(used):
                    continue
                ends = np.cumsum(size[order])
                digest = digest[np.repeat(start[order] - ends + size[order], size[order]) + np.arange(len(digest))]
                cut = ends[edge[1:] - 1]
                yield {"bucket": used, "runs": [x.tobytes() for x in np.split(runs[order], edge[1:])],
                       "low": [x.tobytes() for x in np.split(digest.astype("<u4"), cut)],
                       "high": [x.tobytes() for x in np.split((digest >> _U(32)).astype("<u4"), cut)],
                       "known": [x.tobytes() for x in np.array_split(known, len(used))]}
        return work

    def compare(table):
        runs, low, high, known = (np.concatenate([np.frombuffer(x.as_buffer(), kind) for x in table.column(c)])
                                  for c, kind in (("runs", _RUNS), ("low", "<u4"), ("high", "<u4"), ("known", _SPAN)))
        size = runs["size"]
        digest = low.astype(np.uint64) | (high.astype(np.uint64) << _U(32))
        doc = np.repeat(runs["doc"], size)
        place = (np.repeat(runs["place"] - np.cumsum(size) + size, size) + np.arange(len(digest))).astype(np.int32)
        later = later_places(mix64(np.repeat(runs["meeting"], size)) + digest * _U(_FACTOR), doc, place, min_words)
        spans = np.concatenate([_spans(min_words, doc[later], place[later], digest[later]), known])
        yield {"doc_id": np.ascontiguousarray(spans["doc"]), **{c: np.ascontiguousarray(spans[c]) for c in ("place", "size", "digest")}}

    dealt = map_batches(docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select(
        F.col("doc_id").cast("long"), F.col("text").cast("string")), deal,
        "bucket int, runs binary, low binary, high binary, known binary")
    return map_groups(dealt, "bucket", compare, "doc_id long, place int, size int, digest int")


def repeated_words(words: Words, rows: int, later, min_words: int) -> np.ndarray:
    """Which words of a block lie in a stretch of ``later``, a list of stretches for each row."""
    edges = np.zeros(len(words.hash) + 1, dtype=np.int64)
    digest, = run_digests(words.hash, min_words)
    found = later.flatten()
    if len(found) and len(digest):
        row = np.repeat(np.arange(rows), later.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
        place, size, wanted = (found.field(c).to_numpy(zero_copy_only=False) for c in ("place", "size", "digest"))
        ends = np.searchsorted(words.row, np.arange(rows + 1))
        first = ends[row] + place
        last = first + size - 1
        fits = last + min_words <= ends[row + 1]
        first, last, wanted = first[fits], last[fits], wanted[fits]
        own = _span_digests(digest[first], digest[last]) == wanted
        np.add.at(edges, first[own], 1)
        np.add.at(edges, last[own] + min_words, -1)
    return np.cumsum(edges)[:-1] > 0


def remove_repeats(docs: DataFrame, min_words: int = MIN_WORDS, keep_columns: bool = False) -> DataFrame:
    """Every row of ``docs(doc_id, text, ...)`` with its repeated passages cut out.

    Returns doc_id, text (what is left), n_removed_words and removed, the cut
    ranges as byte offsets [start, stop) into the original UTF-8 text; with
    ``keep_columns`` the other columns of ``docs`` instead of the last two.
    """
    found = written(later_runs(docs, min_words).groupBy("doc_id").agg(
        F.collect_set(F.struct("place", "size", "digest")).alias("later")), run_dir(docs.sparkSession, "later-runs"))
    others = [c for c in docs.columns if c not in ("doc_id", "text")] if keep_columns else []
    texts = (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.struct(*(others or [F.lit(0).alias("none")])).alias("others"))
             .join(found, "doc_id", "left"))
    others_type = texts.schema["others"].dataType.simpleString()

    def cut():
        def work(batch):
            for block in blocks(batch.column("text")):
                words = pieces(block)
                ends = np.searchsorted(words.row, np.arange(block.rows + 1))
                repeated = repeated_words(words, block.rows, batch.column("later").slice(block.first, block.rows), min_words)
                kept, spans, lost = [], [], []
                for k in range(block.rows):
                    whole = block.data[block.offsets[k]:block.offsets[k + 1]].tobytes()
                    marked = np.zeros(ends[k + 1] - ends[k] + 2, dtype=np.int8)
                    marked[1:-1] = repeated[ends[k]:ends[k + 1]]
                    own = []
                    for a, z in np.flatnonzero(np.diff(marked)).reshape(-1, 2) + ends[k]:
                        stop = words.start[z] if z < ends[k + 1] else block.offsets[k + 1]
                        own.append((int(words.start[a] - block.offsets[k]), int(stop - block.offsets[k]), int(z - a)))
                    at, parts = 0, []
                    for a, z, _ in own:
                        parts.append(whole[at:a])
                        at = z
                    valid = batch.column("text")[block.first + k].is_valid
                    kept.append(b"".join([*parts, whole[at:]]).decode("utf-8") if valid else None)
                    spans.append([{"start": a, "stop": z} for a, z, _ in own])
                    lost.append(sum(n for *_, n in own))
                yield {"doc_id": batch.column("doc_id").slice(block.first, block.rows), "text": kept,
                       "n_removed_words": lost, "removed": spans,
                       "others": batch.column("others").slice(block.first, block.rows)}
        return work

    cleaned = map_batches(texts, cut, "doc_id long, text string, n_removed_words long, "
                                      f"removed array<struct<start: long, stop: long>>, others {others_type}")
    if keep_columns:
        return cleaned.select("doc_id", "text", *[F.col("others").getField(c).alias(c) for c in others])
    return cleaned.drop("others")
