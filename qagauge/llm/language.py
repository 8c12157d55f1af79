"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1.  Three letters in a row are
bound into one vector by permuting each letter's vector by its place and
multiplying them; the vectors of all triples of a text, bundled by addition,
are the text's profile.  A language's prototype bundles the unit profiles of
its training texts, and a text gets the language of highest cosine.

Upper case is folded, and each run of other characters counts as one blank, so
that word beginnings and endings show in the triples.

Defined results: a null text or one without a letter is ``und`` with score 0;
so is every text when there is nothing to learn from; ties go to the language
that comes first by code point.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .arrow import map_batches, shared_value
from .words import mix64

UNKNOWN = "und"
WIDTH = 1024
BLOCK_CHARS = 1 << 18
CHUNK_TRIPLES = 8192


class Profiles:
    """Bundled profiles of texts; vectors depend on letters alone, not on the data."""

    def __init__(self, width: int = WIDTH):
        self.width = width
        self.is_letter = np.fromiter((chr(c).isalpha() for c in range(sys.maxunicode + 1)), dtype=bool,
                                     count=sys.maxunicode + 1)

    def letter_vectors(self, letters: np.ndarray) -> np.ndarray:
        lanes = np.arange(self.width, dtype=np.uint64)
        bits = mix64(mix64(letters.astype(np.uint64) + np.uint64(1))[:, None] + lanes)
        return np.where(bits >> np.uint64(63), np.float32(1), np.float32(-1))

    def of(self, texts: list[str | None]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (first row, profiles, has a letter) for runs of whole texts."""
        first = 0
        while first < len(texts):
            size, end = 0, first
            while end < len(texts) and (end == first or size + len(texts[end] or "") <= BLOCK_CHARS):
                size += len(texts[end] or "")
                end += 1
            yield first, *self._bundle([(t or "").lower() for t in texts[first:end]])
            first = end

    def _bundle(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        text = " " + "  ".join(texts) + " "
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")
        sizes = np.fromiter((len(t) + 2 for t in texts), dtype=np.int64, count=len(texts))
        row = np.repeat(np.arange(len(texts)), sizes)
        letter = self.is_letter[codes]
        known = np.bincount(row[letter], minlength=len(texts)) > 0
        keep = letter.copy()
        keep[0] = True
        keep[1:] |= letter[:-1] | (row[1:] != row[:-1])
        codes, row = np.where(letter, codes, 32)[keep], row[keep]
        alphabet, code = np.unique(codes, return_inverse=True)
        base = len(alphabet)
        if len(code) < 3:
            return np.zeros((len(texts), self.width), np.float32), known
        triple = (code[:-2] * base + code[1:-1]) * base + code[2:]
        inside = row[:-2] == row[2:]
        triple, row = triple[inside], row[:-2][inside]
        if base ** 3 <= 1 << 21:
            used = np.flatnonzero(np.bincount(triple, minlength=base ** 3))
            place = np.zeros(base ** 3, dtype=np.int64)
            place[used] = np.arange(len(used))
            index = place[triple]
        else:
            used, index = np.unique(triple, return_inverse=True)
        vectors = self.letter_vectors(alphabet)
        one, two = np.roll(vectors, 2, axis=1), np.roll(vectors, 1, axis=1)
        total = np.zeros((len(texts), self.width), dtype=np.float32)
        order = np.argsort(index, kind="stable") if len(used) > CHUNK_TRIPLES else None
        for a in range(0, len(used), CHUNK_TRIPLES):
            z = min(a + CHUNK_TRIPLES, len(used))
            if order is None:
                r, k = row, index
            else:
                lo, hi = np.searchsorted(index, [a, z], sorter=order)
                r, k = row[order[lo:hi]], index[order[lo:hi]] - a
            part = used[a:z]
            bound = one[part // base ** 2] * two[part // base % base] * vectors[part % base]
            for top in range(0, len(texts), 256):
                here = (r >= top) & (r < top + 256) if len(texts) > 256 else slice(None)
                rows = min(256, len(texts) - top)
                counts = np.bincount((r[here] - top) * (z - a) + k[here], minlength=rows * (z - a))
                total[top:top + rows] += counts.reshape(rows, z - a).astype(np.float32) @ bound
        return total, known


def _unit(vectors: np.ndarray) -> np.ndarray:
    size = np.linalg.norm(vectors, axis=-1, keepdims=True)
    return vectors / np.where(size > 0, size, 1)


def learn_languages(docs: DataFrame, width: int = WIDTH) -> dict[str, np.ndarray]:
    """Prototype of every language of ``docs(text, lang)``; rows without a
    language or letter teach nothing.  Each task sends one sum per language."""

    def run(batches):
        import pyarrow as pa
        profiles, sums = Profiles(width), {}
        for batch in batches:
            langs = batch.column("lang").to_pylist()
            for first, vectors, known in profiles.of(batch.column("text").to_pylist()):
                vectors = _unit(vectors)
                own = langs[first:first + len(vectors)]
                for lang in {x for x, k in zip(own, known) if k}:
                    mine = np.array([x == lang for x in own]) & known
                    sums[lang] = sums.get(lang, 0) + vectors[mine].sum(0, dtype=np.float64)
        yield pa.RecordBatch.from_pydict({"lang": pa.array(list(sums), pa.string()),
                                          "total": pa.array([v.tolist() for v in sums.values()],
                                                            pa.list_(pa.float64()))})

    parts = docs.where("lang IS NOT NULL AND text IS NOT NULL").select("text", "lang").mapInArrow(
        run, "lang string, total array<double>")
    lanes = parts.select("lang", F.posexplode("total").alias("lane", "value"))
    summed = lanes.groupBy("lang", "lane").agg(F.sum("value").alias("value"))
    rows = summed.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("lane", "value"))).alias("v")).select(
        "lang", F.col("v.value").alias("total")).collect()
    return {r.lang: _unit(np.array(r.total)) for r in sorted(rows, key=lambda r: r.lang)}


def identify_languages(docs: DataFrame, prototypes: dict[str, np.ndarray]) -> DataFrame:
    """Language and cosine (clipped to 0..1) of every text of ``docs(doc_id, text)``."""
    names = list(prototypes)
    matrix = np.array([prototypes[n] for n in names], dtype=np.float32) if names else np.zeros((0, WIDTH), np.float32)
    model = shared_value(docs.sparkSession, (names, matrix))

    def make():
        names, matrix = model.value
        profiles = Profiles(matrix.shape[1])

        def work(batch):
            for first, vectors, known in profiles.of(batch.column("text").to_pylist()):
                ids = batch.column("doc_id").slice(first, len(vectors))
                if not names:
                    yield {"doc_id": ids, "lang": [UNKNOWN] * len(ids), "score": np.zeros(len(ids))}
                    continue
                cosine = _unit(vectors) @ matrix.T
                best = cosine.argmax(axis=1)
                score = np.clip(cosine[np.arange(len(best)), best], 0, 1).astype(np.float64)
                yield {"doc_id": ids, "lang": [names[b] if k else UNKNOWN for b, k in zip(best, known)],
                       "score": np.where(known, score, 0.0)}
        return work

    return map_batches(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), make,
                       "doc_id long, lang_pred string, score double")
