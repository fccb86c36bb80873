"""A Merkle manifest of a document table: one digest per row, per source and for the whole table.

Every row is a leaf.  The leaves of a source, in order of doc_id, are hashed in
runs of three into parents, these again, until one node is left; the sources'
last nodes are joined into the table's root in the same way.  A row's proof is
what stood beside its ancestors on the way up: with it and the root, the row
can be checked without any other row.

The trees are built from windows of at most ``BLOCK`` neighbouring nodes, so a source may
hold any share of all rows.  Within a block, a node stands on the row of its
first leaf; its siblings are found at fixed distances, level by level.  Only
digests are shuffled, never texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tipoff.llm.tables import documents, stored

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
FANOUT = 3
#: Levels that one pass climbs, and how many nodes a block of that height holds.
LEVELS = 7
BLOCK = FANOUT ** LEVELS

#: What stands to the left and to the right of a node within its run.
STEP = "struct<left: string, right: string>"


def encoded(field: Column) -> Column:
    """A value as its UTF-8 byte count, a colon and its text; ``-`` for null."""
    text = field.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def leaf_digest(text: Column | None = None) -> Column:
    """The sha256 of a document's fields, with ``text`` in place of its own if given."""
    fields = [text if text is not None and name == "text" else F.col(name) for name in FIELDS]
    return F.sha2(F.concat(*[encoded(field) for field in fields]), 256)


def numbered(nodes: DataFrame, order: list[str]) -> DataFrame:
    """Store ``nodes`` with each one's ``place`` in its ``tree``, from 0, and the tree's ``size``.

    The rows are sorted over all tasks; their places follow from the row counts of
    every task, so no tree has to pass through a single one.
    """
    ordered = stored(nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                     .withColumn("row", F.monotonically_increasing_id())
                     .withColumn("task", F.shiftright("row", 33)), "ordered-nodes")
    tasks = ordered.groupBy("tree", "task").agg(F.min("row").alias("first"), F.count("row").alias("rows"))
    tree = Window.partitionBy("tree")
    before = F.sum("rows").over(tree.orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    offsets = tasks.select("tree", "task", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("offset"),
                           F.sum("rows").over(tree).alias("size"))
    return (ordered.join(offsets, ["tree", "task"])
            .withColumn("place", F.col("row") + F.col("offset")).drop("row", "task", "offset"))


def climbed(nodes: DataFrame) -> DataFrame:
    """Hash the ``digest`` of ``nodes`` (tree, place, size, digest) up to ``LEVELS`` levels.

    Adds ``block``, ``step0`` and so on, the surroundings of the node that starts on the row at each
    level, and ``top``, the block's highest node, on its first row.  A tree stops growing at
    its last node, even within a block.
    """
    rows = nodes.selectExpr("*", f"floor(place / {BLOCK}) as block", "digest as top")
    kept = [name for name in rows.columns if name != "top"]
    window = "over (partition by tree, block order by place)"
    for level in range(LEVELS):
        width = FANOUT ** level
        slot = f"floor(place / {width}) % {FANOUT}"
        # A run's nodes start this many rows before and after; the last run may be shorter.
        rows = rows.selectExpr(
            *kept, "top",
            f"lag(top, {2 * width}, '') {window} as before2", f"lag(top, {width}, '') {window} as before1",
            f"lead(top, {width}, '') {window} as after1", f"lead(top, {2 * width}, '') {window} as after2",
        ).selectExpr(
            *kept,
            f"""if(place % {width} = 0 and size > {width}, named_struct(
                'left', case {slot} when 0 then '' when 1 then before1 else before2 || before1 end,
                'right', case {slot} when 0 then after1 || after2 when 1 then after1 else '' end), null) as step{level}""",
            f"""case when place % {FANOUT * width} <> 0 then null when size > {width}
                then sha2(top || after1 || after2, 256) else top end as top""")
        kept.append(f"step{level}")
    return rows


def with_paths(nodes: DataFrame, order: list[str]) -> DataFrame:
    """``nodes`` (tree, digest and others) with the ``root`` of each one's tree and its ``path`` there.

    The path lists the surroundings of the node and its ancestors from below.
    """
    nodes = numbered(nodes, order)
    passes = []
    while True:
        rows = stored(climbed(nodes), "climbed-nodes")
        passes.append(rows)
        if rows.where(F.col("size") > BLOCK).isEmpty():
            break
        nodes = rows.where(F.col("place") % BLOCK == 0).select(
            "tree", F.col("block").alias("place"), F.ceil(F.col("size") / BLOCK).alias("size"),
            F.col("top").alias("digest"))
    # From the top down, every block hands its root and path to its rows.
    above = passes[-1].where("place = 0").select("tree", F.col("block"), F.col("top").alias("root"),
                                                 F.array().cast(f"array<{STEP}>").alias("above"))
    for rows in reversed(passes):
        so_far = Window.partitionBy("tree", "block").orderBy("place")
        steps = F.array(*[F.last(f"step{level}", ignorenulls=True).over(so_far) for level in range(LEVELS)])
        paths = (rows.join(above, ["tree", "block"])
                 .withColumn("path", F.concat(F.filter(steps, lambda step: step.isNotNull()), "above")))
        above = paths.select("tree", F.col("place").alias("block"), "root", F.col("path").alias("above"))
    return paths.drop("block", "place", "size", "top", "above", *[f"step{level}" for level in range(LEVELS)])


def folded(digest: Column, path: Column) -> Column:
    """The root that follows from a node's digest and its path."""
    return F.aggregate(path, digest, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def proof_digest(path: Column) -> Column:
    """The sha256 of all siblings on a path, from below and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), ""), 256)


def manifest(docs: DataFrame, shown_text: Column | None = None) -> DataFrame:
    """Every row's leaf, its source's subroot, the table's root and the row's path between them.

    ``shown`` is the leaf that follows if the row's text is read as ``shown_text``, for
    instance from a copy to be checked.  Rows are ordered by doc_id, null first, and
    rows that share one by their leaves.  Null sources form a source of their own, which
    comes first.  Other columns of ``docs`` are ignored, and an empty table has no rows.
    """
    leaves = stored(docs.select(
        "doc_id", F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("tree"),
        leaf_digest().alias("digest"), leaf_digest(shown_text).alias("shown")), "leaves")
    leaves = stored(with_paths(leaves, ["doc_id", "digest"]), "source-paths")
    sources = leaves.groupBy("tree").agg(F.any_value("root").alias("digest"))
    sources = with_paths(sources.select(F.lit("").alias("tree"), F.col("tree").alias("source"), "digest"), ["source"])
    sources = sources.select(F.col("source").alias("tree"), F.col("root").alias("table_root"),
                             F.col("path").alias("source_path"))
    return leaves.join(sources, "tree").select(
        "doc_id", F.col("digest").alias("leaf"), "shown", F.col("root").alias("subroot"),
        F.col("table_root").alias("root"), F.concat("path", "source_path").alias("path"))


def without_line_feeds() -> Column:
    """The text of every other document, by the crc32 of its doc_id, without its line feeds."""
    chosen = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    return F.when(chosen, F.replace(F.col("text"), F.lit("\n"), F.lit(""))).otherwise(F.col("text"))


def document_proofs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The manifest of all documents, and whether each row of a damaged copy still leads to the root.

    The copy lacks the line feeds of every other document.
    """
    rows = manifest(documents(spark, tables_dir), without_line_feeds())
    return (rows.withColumn("folded_root", folded(F.col("shown"), F.col("path")))
            .select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("path")).alias("proof_sha256"),
                    "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")))
