"""Near-duplicate texts by an exact similarity join of their word n-grams.

A text's set holds its distinct n-grams of lower-cased words.  All sets share
one global order, rarest n-gram first, which takes these steps:

1. Every n-gram goes to the task of its hash, which counts the texts holding it
   and sends back those held by two or more.  N-grams travel as packed arrays
   of 8 bytes each, so the exchange is a few large rows per task.
2. A text can only have a partner if enough of its set is shared.  Of those
   that do, two partners must agree on one of their first n-grams in the global
   order, so texts meet by these.  Meetings of the same texts count once.
3. The sets that meet are stored in a prefix tree.  A text's walk through the
   tree counts the overlap along each path once for all sets below, and leaves
   a subtree when even a match of everything that remains would not do.

Texts of equal sets are one class with one representative, and a walk skips
subtrees whose sets are linked already, so a group of copies costs one link per
text rather than one per pair.  No link between different sets is lost.

Defined results: texts without words or null have an empty set and stay alone;
texts with fewer words than an n-gram have their whole word sequence as one;
repeated rows are copies; rows without an id are in no group, so they have a
size and signature but no component; an empty table gives an empty result.
"""

from __future__ import annotations

from bisect import bisect_right

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import run_dir, shuffle_partitions
from .arrow import chunk_numbers, map_batches, map_groups, written
from .components import connected_components
from .words import Block, blocks, mix64, scan, sequences

LENGTH = 5
PERCENT = 80
TREE_SETS = 4096

_U = np.uint64
_KEY = _U((1 << 56) - 1)


def packed_sets(block: Block, length: int = LENGTH) -> np.ndarray:
    """Distinct n-grams of a block of up to 256 texts: row in the upper 8 bits,
    56 bits of hash below, in ascending order."""
    words = scan(block, lower=True)
    at, keys = sequences(words, length)
    rows = [words.row[at]]
    keys = [keys]
    size = np.bincount(words.row, minlength=block.rows)
    for n in range(1, length):
        at, short = sequences(words, n)
        whole = size[words.row[at]] == n
        rows.append(words.row[at][whole])
        keys.append(short[whole])
    packed = (np.concatenate(rows).astype(np.uint64) << _U(56)) | (np.concatenate(keys) >> _U(8))
    packed.sort()
    return packed[np.concatenate([[True], packed[1:] != packed[:-1]])] if len(packed) else packed


def set_figures(sets: np.ndarray, rows: int) -> np.ndarray:
    """Size and two signatures of each row's set of a block."""
    figures = np.zeros((3, rows), dtype=np.int64)
    figures[0] = np.bincount((sets >> _U(56)).astype(np.int64), minlength=rows)
    ends = np.concatenate([[0], np.cumsum(figures[0])])
    for k, salt in ((1, 1), (2, 0x5851F42D4C957F2D)):
        total = np.concatenate([[0], np.cumsum(mix64((sets & _KEY) * _U(2) + _U(salt)), dtype=np.uint64)])
        figures[k] = (total[ends[1:]] - total[ends[:-1]]).view(np.int64)
    return figures


def sets_without_id(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """The result's rows for texts without an id."""
    def make():
        def work(batch):
            for block in blocks(batch.column("text"), max_rows=256):
                size, signature, _ = set_figures(packed_sets(block, length), block.rows)
                yield {"doc_id": [None] * block.rows, "n_shingles": size, "component_id": [None] * block.rows,
                       "signature": signature}
        return work

    return map_batches(docs.where("doc_id IS NULL").select(F.col("text").cast("string")), make,
                       "doc_id long, n_shingles long, component_id long, signature long")


def _unpack(column) -> list[np.ndarray]:
    return [np.frombuffer(x.as_buffer(), dtype=np.uint64) for x in column]


def shared_sets(docs: DataFrame, length: int = LENGTH, percent: int = PERCENT) -> DataFrame:
    """Size, signature and shared n-grams of every row of ``docs(doc_id, text)``.

    ``shared`` is null where too few n-grams are shared for any partner; else it
    holds them as 64-bit integers in the global order: one byte for how many
    texts hold the n-gram, then its hash.
    """
    buckets = 4 * shuffle_partitions(docs.sparkSession)

    def deal():
        numbers = chunk_numbers()

        def work(batch):
            for block in blocks(batch.column("text"), max_rows=256):
                sets = packed_sets(block, length)
                ids = np.array(batch.column("doc_id").slice(block.first, block.rows).to_pylist(), dtype=np.int64)
                about = np.concatenate([[ids], set_figures(sets, block.rows)])
                place = (((sets & _KEY) >> _U(24)) * _U(buckets) >> _U(32)).astype(np.int32)
                order = np.argsort(place, kind="stable")
                used, first = np.unique(place[order], return_index=True)
                parts = np.split(sets[order], first[1:])
                if not len(used):
                    used, parts = np.array([0]), [sets]
                yield {"bucket": used, "chunk": [next(numbers)] * len(used), "sets": [p.tobytes() for p in parts],
                       "about": [about.tobytes()] + [None] * (len(used) - 1)}
        return work

    def count(table):
        parts = _unpack(table.column("sets"))
        sets = np.concatenate(parts)
        keys = sets & _KEY
        order = np.argsort(keys)
        keys = keys[order]
        first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, int)
        times = np.diff(np.append(first, len(keys)))
        held = np.zeros(len(sets), dtype=np.uint8)
        held[order] = np.repeat(np.minimum(8 * np.log2(np.maximum(times, 1)), 255).astype(np.uint8), times)
        ends = np.cumsum([0, *map(len, parts)])
        many = [held[a:z] > 0 for a, z in zip(ends, ends[1:])]
        yield {"chunk": table.column("chunk").combine_chunks(),
               "sets": [p[m].tobytes() for p, m in zip(parts, many)],
               "held": [held[a:z][m].tobytes() for a, z, m in zip(ends, ends[1:], many)],
               "about": table.column("about").combine_chunks()}

    def gather(table):
        sets = np.concatenate(_unpack(table.column("sets")))
        held = np.concatenate([np.frombuffer(x.as_buffer(), np.uint8) for x in table.column("held")])
        about = next(x for x in table.column("about") if x.is_valid)
        ids, size, *signature = np.frombuffer(about.as_buffer(), dtype=np.int64).reshape(4, -1)
        row = (sets >> _U(56)).astype(np.int64)
        keys = (sets & _KEY) | (held.astype(np.uint64) << _U(56))
        order = np.lexsort((keys, row))
        keys = keys[order]
        ends = np.searchsorted(row[order], np.arange(len(ids) + 1))
        enough = np.diff(ends) * 100 >= percent * size
        yield {"doc_id": ids, "n_shingles": size, "signature": signature[0], "signature_2": signature[1],
               "shared": [keys[a:z].tobytes() if e and z > a else None for a, z, e in zip(ends, ends[1:], enough)]}

    dealt = map_batches(docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), F.col("text").cast("string")),
                        deal, "bucket int, chunk long, sets binary, about binary")
    counted = map_groups(dealt, "bucket", count, "chunk long, sets binary, held binary, about binary")
    return map_groups(counted, "chunk", gather, "doc_id long, n_shingles long, signature long, signature_2 long, shared binary")


def needed(a: int, b: int, percent: int) -> int:
    """Smallest intersection with which sets of these sizes are similar enough."""
    return -(-percent * (a + b) // (100 + percent))


class Node:
    """Node of the prefix tree: the run of n-grams up to the next branching, the
    sets that end there, how many sets below still wait, the most n-grams a set
    below goes on for, and the smallest size of a set below."""

    __slots__ = ("run", "children", "ends", "parent", "left", "longest", "smallest")

    def __init__(self, run: tuple[int, ...], ends: list[int], parent: Node | None, left: int,
                 longest: int, smallest: int):
        self.run, self.ends, self.parent, self.left = run, ends, parent, left
        self.longest, self.smallest, self.children = longest, smallest, []


def grow_tree(sets: list[tuple[int, ...]], sizes: list[int], members: list[int]) -> tuple[Node, dict[int, Node]]:
    """The tree's root and the node each set ends at; ``members`` are in the
    order of their sets, ``sizes`` count unshared n-grams too."""
    root, node_of = None, {}
    todo: list[tuple[list[int], int, Node | None]] = [(members, 0, None)]
    while todo:
        members, depth, parent = todo.pop()
        first, last, end = sets[members[0]], sets[members[-1]], depth
        stop = min(len(first), len(last))
        while end < stop and first[end] == last[end]:
            end += 1
        ends = [m for m in members if len(sets[m]) == end]
        node = Node(first[depth:end], ends, parent, len(members), max(len(sets[m]) for m in members) - end,
                    min(sizes[m] for m in members))
        node_of.update(dict.fromkeys(ends, node))
        if parent is None:
            root = node
        else:
            parent.children.append(node)
        at = len(ends)
        while at < len(members):
            k = bisect_right(members, sets[members[at]][end], lo=at, key=lambda m: sets[m][end])
            todo.append((members[at:k], end, node))
            at = k
    return root, node_of


def tree_links(sets: list[tuple[int, ...]], sizes: list[int], percent: int = PERCENT) -> list[tuple[int, int]]:
    """Links that connect exactly the sets which chains of similar sets connect.

    Sets wait until a walk reaches them; each reached set walks the tree once
    for those still waiting.
    """
    members = sorted(range(len(sets)), key=sets.__getitem__)
    root, node_of = grow_tree(sets, sizes, members)
    waiting, links = set(members), []

    def reach(m: int) -> None:
        waiting.discard(m)
        node = node_of[m]
        while node is not None:
            node.left -= 1
            node = node.parent

    for start in members:
        if start not in waiting:
            continue
        reach(start)
        queue = [start]
        while queue and waiting:
            probe = queue.pop()
            own, have, size = sets[probe], frozenset(sets[probe]), sizes[probe]
            stack, found = [(root, 0)], []
            while stack:
                node, overlap = stack.pop()
                if not node.left:
                    continue
                if node.run:
                    overlap += len(have.intersection(node.run))
                    remains = min(node.longest, len(own) - bisect_right(own, node.run[-1]))
                else:
                    remains = node.longest
                if overlap + remains < needed(size, node.smallest, percent):
                    continue
                found += [m for m in node.ends if m in waiting and overlap >= needed(size, sizes[m], percent)]
                stack += [(child, overlap) for child in node.children]
            for m in found:
                reach(m)
                links.append((probe, m))
            queue += found
    return links


def similar_texts(docs: DataFrame, length: int = LENGTH, percent: int = PERCENT) -> DataFrame:
    """doc_id, n_shingles, component_id and set signature of every row of ``docs(doc_id, text)``.

    Rows of one id count as one document, which has the links of all its texts.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "ngram-join")
    sets = written(shared_sets(docs, length, percent), f"{folder}/sets")
    kind = ["n_shingles", "signature", "signature_2"]
    classes = sets.where("n_shingles > 0").groupBy(*kind).agg(F.min("doc_id").alias("first_id"))

    def first_keys():
        def work(batch):
            ids, keys = [], []
            for doc, size, shared in zip(batch.column("doc_id").to_pylist(), batch.column("n_shingles").to_pylist(),
                                         _unpack(batch.column("shared"))):
                own = size - len(shared)
                first = shared[:max(0, size - -(-percent * size // 100) + 1 - own)]
                ids.append(np.full(len(first), doc))
                keys.append(first.view(np.int64))
            if ids:
                yield {"doc_id": np.concatenate(ids), "key": np.concatenate(keys)}
        return work

    able = sets.where("shared IS NOT NULL").select("doc_id", "n_shingles", "shared")
    members = written(map_batches(able, first_keys, "doc_id long, key long").join(
        classes.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi"), f"{folder}/members")
    lowest = members.groupBy("key").agg(F.min("doc_id").alias("a"), F.count("*").alias("n")).where("n > 1")
    groups = connected_components(members.join(lowest, "key").select("a", F.col("doc_id").alias("b")))
    sizes = groups.groupBy("component").agg(F.ceil(F.count("*") / TREE_SETS).cast("int").alias("blocks"))
    tasks = 4 * shuffle_partitions(spark)
    meeting = F.xxhash64("component", F.least("own", "other"), F.greatest("own", "other"))
    placed = (groups.join(sizes, "component").withColumn("own", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select(F.col("node").alias("doc_id"), meeting.alias("meeting")))
    grouped = placed.join(able, "doc_id").withColumn("task", F.pmod("meeting", F.lit(tasks)).cast("int"))

    def join(table):
        meeting = table.column("meeting").to_numpy()
        order = np.argsort(meeting, kind="stable")
        ids, sizes = table.column("doc_id").to_numpy(), table.column("n_shingles").to_numpy()
        shared = table.column("shared").combine_chunks()
        edges = np.flatnonzero(np.diff(meeting[order])) + 1
        for group in np.split(order, edges):
            found = tree_links([tuple(np.frombuffer(shared[int(k)].as_buffer(), np.uint64).tolist()) for k in group],
                               sizes[group].tolist(), percent)
            if found:
                a, b = np.array(found).T
                yield {"a": ids[group[a]], "b": ids[group[b]]}

    links = written(map_groups(grouped, "task", join, "a long, b long"), f"{folder}/links")
    components = connected_components(links)
    joined = classes.join(components.withColumnRenamed("node", "first_id"), "first_id", "left")
    named = joined.select(*kind, F.coalesce("component", "first_id").alias("class_id"))
    found = sets.join(named, kind, "left").select("doc_id", "n_shingles", F.coalesce("class_id", "doc_id").alias("component_id"),
                                                "signature")
    return found.unionByName(sets_without_id(docs, length))
