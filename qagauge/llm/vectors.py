"""Near-duplicate embeddings by an inverted multi-index.

Each half of a vector has its own codebook, and the pairs of codewords form a
grid of cells that holds every vector once.  A vector visits cells in the order
of their distance, by multi-sequence traversal of its two sorted codeword
lists, as many as the wished recall takes, and is compared with what it finds
there in double precision.

The codebooks and the number of visits are fitted on a bounded sample: visits
are counted for made-up neighbours at exactly the threshold, the hardest ones.
Equal vectors are indexed once.  Cells are dealt out as blocks of bounded size,
so a crowded cell is spread over many tasks, and a block reports counts and a
spanning set of links, not its pairs.

Defined results: vectors that are null, zero, or hold a null or non-finite
component link with nothing; vectors of different lengths don't link; repeated
rows are copies; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import heapq
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from ..session import run_dir, shuffle_partitions
from .arrow import map_batches, map_groups, shared_value, written
from .components import connected_components

MIN_COSINE = 0.95
RECALL = 0.99
FIT_VECTORS = 10_000
CELL_VECTORS = 64
MAX_CODEWORDS = 256
BLOCK_VECTORS = 4096


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def stored_units(buffers: list, kind: str, dims: int) -> np.ndarray:
    """Unit vectors in double precision from the bytes of vectors as they came."""
    x = np.array([np.frombuffer(b, kind) for b in buffers], dtype=np.float64).reshape(-1, dims)
    x /= np.abs(x).max(axis=1, keepdims=True, initial=0)
    return unit_rows(x)


def _distances(x: np.ndarray, words: np.ndarray) -> np.ndarray:
    return (x * x).sum(1)[:, None] - 2 * x @ words.T + (words * words).sum(1)


def codebook(x: np.ndarray, size: int, rounds: int = 12, seed: int = 5) -> np.ndarray:
    """k-means codewords of the rows of ``x``."""
    rng = np.random.default_rng(seed)
    words = x[rng.choice(len(x), min(size, len(x)), replace=False)].copy()
    for _ in range(rounds):
        nearest = _distances(x, words).argmin(1)
        total = np.zeros_like(words)
        np.add.at(total, nearest, x)
        count = np.bincount(nearest, minlength=len(words))
        words[count > 0] = total[count > 0] / count[count > 0, None]
    return words


@dataclass
class MultiIndex:
    """Codebooks of the two halves and the number of cells to visit."""

    first: np.ndarray
    second: np.ndarray
    visits: int = 1

    def distances(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        half = self.first.shape[1]
        return _distances(x[:, :half], self.first), _distances(x[:, half:], self.second)

    def cells(self, x: np.ndarray) -> np.ndarray:
        a, b = self.distances(x)
        return a.argmin(1) * len(self.second) + b.argmin(1)

    def nearest_cells(self, x: np.ndarray, visits: int) -> np.ndarray:
        """The ``visits`` nearest cells of each row, nearest first."""
        a, b = self.distances(x)
        visits = min(visits, a.shape[1] * b.shape[1])
        return np.array([_traverse(p, q, visits) for p, q in zip(a, b)]).reshape(len(x), visits)


def _traverse(a: np.ndarray, b: np.ndarray, visits: int) -> list[int]:
    """Multi-sequence traversal: pairs (i, j) by ascending a[i] + b[j].

    A pair enters the queue when both the pair before it in either list have
    been visited, so the queue stays short.
    """
    order_a, order_b = a.argsort(kind="stable").tolist(), b.argsort(kind="stable").tolist()
    a, b, wide = a.tolist(), b.tolist(), len(b)
    queue, upto, found = [(a[order_a[0]] + b[order_b[0]], 0, 0)], [0] * (len(a) + 1), []
    while len(found) < visits:
        _, i, j = heapq.heappop(queue)
        found.append(order_a[i] * wide + order_b[j])
        upto[i] = j + 1
        if i + 1 < len(a) and upto[i + 1] == j:
            heapq.heappush(queue, (a[order_a[i + 1]] + b[order_b[j]], i + 1, j))
        if j + 1 < wide and (i == 0 or upto[i - 1] > j + 1):
            heapq.heappush(queue, (a[order_a[i]] + b[order_b[j + 1]], i, j + 1))
    return found


def fit_index(sample: np.ndarray, vectors: int, min_cosine: float = MIN_COSINE, recall: float = RECALL,
              seed: int = 5) -> MultiIndex:
    """Fit codebooks for ``vectors`` unit vectors, and the visits that find
    neighbours at cosine ``min_cosine`` with probability ``recall``."""
    half = sample.shape[1] // 2
    size = int(np.clip(np.sqrt(vectors / CELL_VECTORS), 1, MAX_CODEWORDS))
    index = MultiIndex(codebook(sample[:, :half], size, seed=seed), codebook(sample[:, half:], size, seed=seed + 1))
    rng = np.random.default_rng(seed)
    some = sample[rng.choice(len(sample), min(2000, len(sample)), replace=False)]
    aside = rng.standard_normal(some.shape)
    aside -= (aside * some).sum(1, keepdims=True) * some
    norm = np.linalg.norm(aside, axis=1, keepdims=True)
    near = min_cosine * some + np.sqrt(1 - min_cosine ** 2) * aside / np.where(norm > 0, norm, 1)
    a, b = index.distances(some)
    cell = index.cells(near)
    reach = a[np.arange(len(a)), cell // len(index.second)] + b[np.arange(len(b)), cell % len(index.second)]
    nearer = [int((np.add.outer(p, q) < r).sum()) + 1 for p, q, r in zip(a, b, reach)]
    index.visits = int(np.quantile(nearer, recall, method="higher"))
    return index


def _join_roots(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the trees of a[k] and b[k] for every k; each tree's root is its smallest member."""
    while True:
        x, y = root[a], root[b]
        apart = x != y
        if not apart.any():
            return root
        np.minimum.at(root, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        while (root[root] != root).any():
            root = root[root]


def compare_block(ids: np.ndarray, x: np.ndarray, cell: np.ndarray, copies: np.ndarray, visited: np.ndarray,
                  probe: np.ndarray, min_cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Links of the probes with the other rows of a block: for every row the
    vectors linked with it, and the row that stands for its component.

    A pair that its other end will find too is counted for the probe alone.
    """
    queries, members = np.flatnonzero(probe), np.flatnonzero(~probe)
    linked, root = np.zeros(len(ids), dtype=np.int64), np.arange(len(ids))
    step = max(1, (1 << 22) // max(1, len(members)))
    for at in range(0, len(queries), step):
        rows = queries[at:at + step]
        q, m = np.nonzero(x[rows] @ x[members].T >= min_cosine)
        q, m = rows[q], members[m]
        same = ids[q] == ids[m]
        root = _join_roots(root, q, m)
        q, m = q[~same], m[~same]
        np.add.at(linked, q, copies[m])
        for low in range(0, len(q), 1 << 20):
            a, b = q[low:low + (1 << 20)], m[low:low + (1 << 20)]
            one_way = ~(visited[b] == cell[a, None]).any(1)
            np.add.at(linked, b[one_way], copies[a[one_way]])
    return linked, root


def near_vectors(embeddings: DataFrame, min_cosine: float = MIN_COSINE, recall: float = RECALL,
                 fit_vectors: int = FIT_VECTORS) -> DataFrame:
    """vec_id, n_links, component_id and kept of every row of
    ``embeddings(vec_id, embedding)``; kept is the smallest id of its component."""
    spark = embeddings.sparkSession
    folder = run_dir(spark, "vectors")
    # Vectors travel as they are stored: single precision takes half the bytes.
    single = embeddings.schema["embedding"].dataType == ArrayType(FloatType())
    kind, width = ("<f4", 4) if single else ("<f8", 8)

    def clean():
        def work(batch):
            digests, kept = [], []
            for v in batch.column("embedding"):
                v = v.as_py()
                x = np.array(v, dtype=np.float64) if v and None not in v else np.zeros(0)
                size = np.linalg.norm(x / np.abs(x).max()) * np.abs(x).max() if len(x) and np.isfinite(x).all() and x.any() else 0
                data = (x / size).tobytes() if size and np.isfinite(size) else None
                kept.append(x.astype(kind).tobytes() if data else None)
                digests.append(data and hashlib.blake2b(data, digest_size=16).digest())
            yield {"vec_id": batch.column("vec_id"), "digest": digests, "vector": kept}
        return work

    rows = written(map_batches(embeddings.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")),
                               clean, "vec_id long, digest binary, vector binary"), f"{folder}/rows")
    classes = written(rows.where("digest IS NOT NULL").groupBy("digest").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies")), f"{folder}/classes")
    # Rows that repeat an id with its vector are copies too: one row stands for each digest.
    unique = (rows.join(classes.select("digest", F.col("id").alias("vec_id"), "copies"), ["digest", "vec_id"])
              .dropDuplicates(["digest"]).drop("digest"))
    lengths = [r.length for r in classes.join(rows.where("vector IS NOT NULL"), F.col("id") == F.col("vec_id"))
               .groupBy(F.length("vector").alias("length")).count().orderBy(F.desc("count"), "length").collect()]
    found = None
    for length in lengths:
        own = _links_of_length(unique.where(F.length("vector") == length), kind, length // width, min_cosine, recall, fit_vectors,
                               f"{folder}/{length}")
        found = own if found is None else found.unionByName(own)
    if found is None:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                           F.lit(True).alias("kept"))
    counts = found.groupBy("id").agg(F.sum("linked").alias("linked"))
    components = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    named = (classes.join(counts, "id", "left").join(components.withColumnRenamed("node", "id"), "id", "left")
             .select("digest", (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "id").alias("component_id")))
    return rows.join(named, "digest", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id")).withColumn(
        "kept", F.col("vec_id") == F.col("component_id"))


def _links_of_length(unique: DataFrame, kind: str, dims: int, min_cosine: float, recall: float, fit_vectors: int,
                     folder: str) -> DataFrame:
    """(id, linked, root) for vectors of one length and different directions."""
    spark = unique.sparkSession
    sample = unique.select("vector").orderBy(F.xxhash64("vec_id"), "vec_id").limit(fit_vectors).collect()
    x = stored_units([r.vector for r in sample], kind, dims)
    fitted = fit_index(x, unique.count(), min_cosine, recall)
    index = shared_value(spark, (fitted.first, fitted.second, fitted.visits))

    def visit():
        grid = MultiIndex(*index.value)

        def work(batch):
            x = stored_units([v.as_buffer() for v in batch.column("vector")], kind, dims)
            if len(x):
                visits = grid.nearest_cells(x, grid.visits).astype(np.int32)
                yield {"vec_id": batch.column("vec_id"), "copies": batch.column("copies"), "vector": batch.column("vector"),
                       "home": grid.cells(x), "visits": visits.tolist()}
        return work

    placed = written(map_batches(unique.select("vec_id", "copies", "vector"), visit,
                                 "vec_id long, copies long, vector binary, home int, visits array<int>"), f"{folder}/placed")
    share = F.xxhash64("vec_id")
    probes = placed.select("vec_id", "copies", "vector", "home", F.lit(None).cast("array<int>").alias("visits"),
                           F.explode("visits").alias("cell"), F.lit(True).alias("probe"))
    members = placed.select("*", F.col("home").alias("cell"), F.lit(False).alias("probe"))
    sizes = (members.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK_VECTORS).cast("int").alias("blocks"))
             .join(probes.groupBy("cell").agg(F.ceil(F.count("*") / (2 * BLOCK_VECTORS)).cast("int").alias("slices")), "cell"))
    sizes = F.broadcast(sizes)  # at most MAX_CODEWORDS squared rows of three numbers

    def everywhere(n):
        return F.explode(F.sequence(F.lit(0), F.col(n) - 1))

    dealt = (probes.join(sizes, "cell").withColumn("slice", F.pmod(share, "slices")).withColumn("block", everywhere("blocks"))
             .unionByName(members.join(sizes, "cell").withColumn("block", F.pmod(share, "blocks"))
                          .withColumn("slice", everywhere("slices"))))
    tasks = 4 * shuffle_partitions(spark)
    place = F.xxhash64("cell", "block", "slice")

    def compare(table):
        probe = table.column("probe").to_numpy()
        if probe.all():
            return
        where = table.column("place").to_numpy()
        order = np.argsort(where, kind="stable")
        ids, copies, home = (table.column(c).to_numpy() for c in ("vec_id", "copies", "home"))
        vectors, visits = table.column("vector").combine_chunks(), table.column("visits").combine_chunks()
        given = visits.flatten().to_numpy().reshape(int((~probe).sum()), -1)
        visits = np.zeros((len(ids), given.shape[1]), dtype=given.dtype)
        visits[~probe] = given
        for own in np.split(order, np.flatnonzero(np.diff(where[order])) + 1):
            x = stored_units([vectors[int(k)].as_buffer() for k in own], kind, dims)
            linked, root = compare_block(ids[own], x, home[own], copies[own], visits[own], probe[own], min_cosine)
            told = (linked > 0) | (root != np.arange(len(own)))
            if told.any():
                yield {"id": ids[own][told], "linked": linked[told], "root": ids[own][root[told]]}

    return written(map_groups(dealt.select(F.pmod(place, F.lit(tasks)).cast("int").alias("task"), place.alias("place"), "vec_id",
                                           "copies", "vector", "home", "visits", "probe"),
                              "task", compare, "id long, linked long, root long"), f"{folder}/links")
