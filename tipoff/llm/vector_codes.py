"""Short codes for vectors: a product quantizer trained by Lloyd's rounds over two trees.

A vector is cut into equal parts.  Each part position has a codebook of 16 entries,
and a vector's code names the nearest entry of every part.  All arithmetic is on
whole numbers, so results do not depend on how the rows are spread over tasks.

Each task keeps its parts in balanced trees whose nodes know their bounding box and the
sum of their parts; the entries form a small tree too.  Bounds on the distance between
two nodes rule out most combinations.  A part node that is left with one entry is
assigned whole, by its sum; only the parts of uncertain leaves are measured one by one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tipoff.llm.tables import stored
from tipoff.session import read_table

SCALE = 4096
PARTS = 8
ENTRIES = 16
ROUNDS = 6
#: Scaled components are held within these bounds, so that distances fit 64-bit integers.
LIMIT = 1 << 27
BLOCK_VECTORS = 8192
LEAF_PARTS = 24


class Tree:
    """Points in a balanced binary tree; node k has the children 2k+1 and 2k+2."""

    def __init__(self, points: np.ndarray, height: int, low: np.ndarray, high: np.ndarray, sums: np.ndarray):
        self.points, self.height, self.low, self.high, self.sums = points, height, low, high, sums
        edges = [np.arange((1 << level) + 1) * len(points) >> level for level in range(height + 1)]
        self.start = np.concatenate([e[:-1] for e in edges])
        self.end = np.concatenate([e[1:] for e in edges])
        self.first_leaf = (1 << height) - 1

    @classmethod
    def grow(cls, points: np.ndarray, leaf: int) -> tuple[Tree, np.ndarray]:
        """Halve ``points`` along their widest side down to leaves of about ``leaf``; returns their order too."""
        height = max(0, (len(points) // leaf).bit_length() - 1)
        order = np.arange(len(points))
        low, high, sums = [], [], []
        for level in range(height + 1):
            edges = np.arange((1 << level) + 1) * len(points) >> level
            now = points[order]
            low.append(np.minimum.reduceat(now, edges[:-1]))
            high.append(np.maximum.reduceat(now, edges[:-1]))
            sums.append(np.add.reduceat(now, edges[:-1]))
            if level < height:
                node = np.repeat(np.arange(1 << level), np.diff(edges))
                widest = np.argmax(high[-1] - low[-1], 1)
                order = order[np.lexsort((now[np.arange(len(now)), widest[node]], node))]
        return cls(points[order], height, *map(np.concatenate, (low, high, sums))), order


def _per_node(nodes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First pair of every node in a sorted list of pairs, and each pair's place in the list of nodes."""
    first = np.flatnonzero(np.concatenate(([True], nodes[1:] != nodes[:-1])))
    return first, np.repeat(np.arange(len(first)), np.diff(np.append(first, size)))


def nearest(tree: Tree, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Assign every point of ``tree`` to its nearest entry, the first of equally near ones.

    Returns the nodes that were assigned whole and their entries, then the
    numbers of all other points and theirs.
    """
    # Further copies of the first entry fill the tree and never win.
    filled = np.concatenate([entries, np.repeat(entries[:1], ENTRIES - len(entries), 0)])
    book, number = Tree.grow(filled, 1)
    whole, uncertain = [], []
    node, pair = np.zeros(1, np.int64), np.zeros(1, np.int64)
    while len(node):
        apart = np.maximum(np.maximum(tree.low[node] - book.high[pair], book.low[pair] - tree.high[node]), 0)
        across = np.maximum(tree.high[node] - book.low[pair], book.high[pair] - tree.low[node])
        first, at = _per_node(node, len(node))
        reach = np.minimum.reduceat((across * across).sum(1), first)
        left = (apart * apart).sum(1) <= reach[at]
        node, pair = node[left], pair[left]
        first, at = _per_node(node, len(node))
        alone = np.diff(np.append(first, len(node))) == 1
        single = pair >= book.first_leaf
        done = alone[at] & single
        whole.append((node[done], number[pair[done] - book.first_leaf]))
        # Split the entry nodes while they are wider than the part node, then the part node.
        wide = (book.high[pair] - book.low[pair]).max(1)
        wide[single] = -1
        widest = np.maximum.reduceat(wide, first)[at] if len(first) else wide
        leaf = node >= tree.first_leaf
        last = leaf & (widest < 0) & ~done
        uncertain.append(node[last])
        by_entry = ~done & (widest >= 0) & (leaf | (widest >= (tree.high[node] - tree.low[node]).max(1)))
        by_node = ~done & ~last & ~by_entry
        kept, split = by_entry & single, by_entry & ~single
        node, pair = (np.concatenate([node[kept], node[split], node[split], 2 * node[by_node] + 1, 2 * node[by_node] + 2]),
                      np.concatenate([pair[kept], 2 * pair[split] + 1, 2 * pair[split] + 2, pair[by_node], pair[by_node]]))
        order = np.argsort(node, kind="stable")
        node, pair = node[order], pair[order]
    nodes, names = (np.concatenate(column) for column in zip(*whole))
    leaves = np.unique(np.concatenate(uncertain))
    sizes = tree.end[leaves] - tree.start[leaves]
    points = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes - tree.start[leaves], sizes)
    # The distance without the point's own square, which is the same for all entries.
    distance = (entries ** 2).sum(1) - 2 * (tree.points[points] @ entries.T)
    return nodes, names, points, distance.argmin(1) if len(points) else points


def entry_sums(tree: Tree, entries: np.ndarray) -> np.ndarray:
    """Per entry the sum of its points and, in the last column, their number."""
    nodes, names, points, chosen = nearest(tree, entries)
    out = np.zeros((ENTRIES, tree.points.shape[1] + 1), np.int64)
    np.add.at(out, names, np.column_stack([tree.sums[nodes], tree.end[nodes] - tree.start[nodes]]))
    np.add.at(out, chosen, np.column_stack([tree.points[points], np.ones(len(points), np.int64)]))
    return out


def point_entries(tree: Tree, entries: np.ndarray) -> np.ndarray:
    """The nearest entry of every point, in the tree's order."""
    nodes, names, points, chosen = nearest(tree, entries)
    out = np.empty(len(tree.points), np.int64)
    sizes = tree.end[nodes] - tree.start[nodes]
    out[np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes - tree.start[nodes], sizes)] = np.repeat(names, sizes)
    out[points] = chosen
    return out


TREE_FIELDS = {"order": np.int32, "points": np.int32, "low": np.int32, "high": np.int32, "sums": np.int64}
TREE_LIST = pa.list_(pa.struct([(name, pa.binary()) for name in TREE_FIELDS]))


def whole_numbers(vectors: DataFrame) -> DataFrame:
    """The rows of ``vectors`` (vec_id, embedding, label) with usable vectors, scaled to whole ``numbers``."""
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    scaled = F.transform("embedding", lambda x: F.floor(F.greatest(F.least(
        x.cast("double") * SCALE, F.lit(float(LIMIT))), F.lit(float(-LIMIT)))))
    return vectors.where((F.size("embedding") > 0) & ~bad).select("vec_id", "label", scaled.alias("numbers"))


def grown_trees(rows: DataFrame) -> DataFrame:
    """Store the trees of all part positions over blocks of ``rows``, each block with its rows' ids and labels."""
    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), BLOCK_VECTORS):
                block = batch.slice(start, BLOCK_VECTORS)
                numbers = block["numbers"].flatten().to_numpy().reshape(len(block), PARTS, -1)
                trees = []
                for part in range(PARTS):
                    tree, order = Tree.grow(numbers[:, part], LEAF_PARTS)
                    fields = {"order": order} | {name: getattr(tree, name) for name in ("points", "low", "high", "sums")}
                    trees.append({name: value.astype(TREE_FIELDS[name]).tobytes() for name, value in fields.items()})
                named = pa.StructArray.from_arrays([block["vec_id"], block["label"]], ["vec_id", "label"])
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays(pa.array([0, len(block)], pa.int32()), named), pa.array([trees], TREE_LIST)],
                    ["rows", "trees"])

    fields = ", ".join(f"{name}: binary" for name in TREE_FIELDS)
    label = rows.schema["label"].dataType.simpleString()
    return stored(rows.mapInArrow(grow, f"rows array<struct<vec_id: long, label: {label}>>, trees array<struct<{fields}>>"),
                  "part-trees")


def read_trees(trees: list[dict], width: int) -> Iterator[tuple[Tree, np.ndarray]]:
    """The trees of one block with the order of their points."""
    for fields in trees:
        value = {name: np.frombuffer(fields[name], kind).astype(np.int64) for name, kind in TREE_FIELDS.items()}
        points, low, high, sums = (value[name].reshape(-1, width) for name in ("points", "low", "high", "sums"))
        yield Tree(points, len(low).bit_length() - 1, low, high, sums), value["order"]


def next_codebooks(trees: DataFrame, books: np.ndarray) -> np.ndarray:
    """One round: every entry becomes the rounded-down mean of its parts; unused entries stay."""
    width = books.shape[2]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((PARTS, ENTRIES, width + 1), np.int64)
        for batch in batches:
            for block in batch["trees"]:
                for part, (tree, _) in enumerate(read_trees(block.as_py(), width)):
                    total[part] += entry_sums(tree, books[part])
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "total"])

    sums = trees.select("trees").mapInArrow(add, "place long, total long").groupBy("place").agg(F.sum("total").alias("total"))
    found = np.zeros(PARTS * ENTRIES * (width + 1), np.int64)
    for row in sums.collect():  # one number per component of every entry
        found[row["place"]] = row["total"]
    found = found.reshape(PARTS, ENTRIES, width + 1)[:, :books.shape[1]]
    counts = found[:, :, -1:]
    return np.where(counts > 0, found[:, :, :-1] // np.maximum(counts, 1), books)


def coded(trees: DataFrame, books: np.ndarray) -> DataFrame:
    """The ``code`` and the squared distance ``error`` of every row: vec_id, label, code, error."""
    width = books.shape[2]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, block in enumerate(batch["trees"]):
                rows = batch["rows"].slice(number, 1).flatten()
                codes, error = np.empty((len(rows), PARTS), np.uint8), np.zeros(len(rows), np.int64)
                for part, (tree, order) in enumerate(read_trees(block.as_py(), width)):
                    chosen = point_entries(tree, books[part])
                    codes[order, part] = chosen
                    error[order] += ((tree.points - books[part][chosen]) ** 2).sum(1)
                digits, size = codes.tobytes().hex(), 2 * PARTS
                yield pa.RecordBatch.from_arrays(
                    [*rows.flatten(), pa.array([digits[k:k + size] for k in range(0, len(digits), size)], pa.string()),
                     pa.array(error)], ["vec_id", "label", "code", "error"])

    label = trees.schema["rows"].dataType.elementType["label"].dataType.simpleString()
    return trees.mapInArrow(encode, f"vec_id long, label {label}, code string, error long")


def codebook_digest(books: np.ndarray) -> str:
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def compressed(vectors: DataFrame) -> tuple[DataFrame, np.ndarray | None]:
    """The codes of ``vectors`` (vec_id, embedding, label) and the codebooks by part, entry and component.

    Rows whose vector is null, empty or holds a null, infinite or undefined component are
    dropped, as are those of another length than most.  The codebooks start from the rows
    with the smallest vec_ids; null ids come last and equal ones are ordered by their vectors.
    Fewer rows than entries give smaller codebooks, and no rows none.  Other columns are ignored.
    """
    rows = whole_numbers(vectors)
    lengths = rows.groupBy(F.size("numbers").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    if lengths is None:
        return rows.select("vec_id", "label", F.lit("").alias("code"), F.lit(0).cast("long").alias("error")), None
    if lengths["length"] % PARTS:
        raise ValueError(f"vectors of {lengths['length']} components cannot be cut into {PARTS} equal parts")
    rows = rows.where(F.size("numbers") == lengths["length"])
    first = rows.orderBy(F.asc_nulls_last("vec_id"), "numbers").limit(ENTRIES).collect()
    books = np.array([row["numbers"] for row in first], np.int64).reshape(len(first), PARTS, -1).swapaxes(0, 1)
    trees = grown_trees(rows)
    for _ in range(ROUNDS):
        books = next_codebooks(trees, books)
    return coded(trees, books), books


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes of all embeddings, with the error of each row and of all rows that share its label."""
    codes, books = compressed(read_table(spark, tables_dir, "embeddings"))
    codes = stored(codes, "vector-codes")
    errors = codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return codes.join(errors, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", "code", "error", "label_error",
        F.lit(None if books is None else codebook_digest(books)).alias("codebooks_sha256"))
