"""A manifest of hashes by which any row of a dataset can be checked on its own.

Every row has a digest. Within a group, every three neighbours get a common
digest, and so on up to one for the group; the groups' digests are joined in the
same way into the root. A row's proof is the digests beside its path to the
root, and folding a row's digest with them must give the root.

The tree is stored in blocks, each an aligned subtree in van Emde Boas order: a
subtree is cut at half its height, the upper part comes first, then the lower
parts one after another, and each part is laid out in the same way. So nodes near
each other in the tree are near each other in the block, whatever the size of a
page or cache line. Blocks are built side by side by many tasks. Their roots are
the leaves of the next layer of blocks.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dunlin.operators.numbering import number_rows, same, staged

FAN = 3
HEIGHT = 7  # of a block, in steps from its leaves to its root
SIZE = 32  # bytes of a digest
PATH = "array<struct<before:string,after:string>>"


def row_digest(columns: list[str | Column]) -> Column:
    """SHA-256 (lowercase hex) of the values, each with its length in bytes before it; null is a dash."""
    def part(column: str | Column) -> Column:
        value = (F.col(column) if isinstance(column, str) else column).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.encode(F.concat(*map(part, columns)), "utf-8"), 256)


def nodes_in(levels: int) -> int:
    return (FAN ** levels - 1) // (FAN - 1)


def address(depth: int, place: np.ndarray, levels: int) -> np.ndarray:
    """Where the nodes at these places of a depth (the root's is 0) are stored in a tree of so many levels."""
    if levels == 1:
        return np.zeros_like(place)
    upper = levels // 2
    if depth < upper:
        return address(depth, place, upper)
    width, lower = FAN ** (depth - upper), levels - upper
    return nodes_in(upper) + place // width * nodes_in(lower) + address(depth - upper, place % width, lower)


def steps_to_root(size: int, height: int) -> int:
    """How often nodes are joined until one is left, or a block is full."""
    steps = 0
    while steps < height and FAN ** steps < size:
        steps += 1
    return steps


def joined(digests: list[bytes]) -> bytes:
    return sha256("".join(map(bytes.hex, digests)).encode()).digest()


def block_of(digests: list[bytes], steps: int) -> np.ndarray:
    """All digests of a subtree in storage order; places without a node are zero."""
    block = np.zeros((nodes_in(steps + 1), SIZE), np.uint8)
    for depth in range(steps, -1, -1):
        block[address(depth, np.arange(len(digests)), steps + 1)] = np.frombuffer(b"".join(digests), np.uint8).reshape(-1, SIZE)
        digests = [joined(digests[i:i + FAN]) for i in range(0, len(digests), FAN)]
    return block


def paths_in(block: np.ndarray, count: int, steps: int) -> list[list[dict[str, str]]]:
    """Per leaf, the digests beside its path up to the block's root."""
    paths = [[] for _ in range(count)]
    for depth in range(steps, 0, -1):
        width = FAN ** (steps - depth)
        here = -(-count // width)
        digests = [row.tobytes().hex() for row in block[address(depth, np.arange(here), steps + 1)]]
        for place in range(here):
            first = place // FAN * FAN
            step = {"before": "".join(digests[first:place]), "after": "".join(digests[place + 1:first + FAN])}
            for leaf in range(place * width, min((place + 1) * width, count)):
                paths[leaf].append(step)
    return paths


def build_blocks(nodes: DataFrame, height: int) -> DataFrame:
    """One row per block of ``nodes`` (tree, place, size of the tree, digest): tree, block, size, digests, root."""
    def build(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        block = block_of(table.column("digest").to_pylist(), steps_to_root(table.column("size")[0].as_py(), height))
        return table.slice(0, 1).select(["tree", "block", "size"]).append_column(
            "digests", pa.array([block.tobytes()])).append_column("root", pa.array([block[0].tobytes()]))

    tree = nodes.select("tree").schema.simpleString()[7:-1]
    return (nodes.select("tree", F.floor(F.col("place") / FAN ** height).alias("block"), "place", "size", "digest")
            .groupBy("tree", "block").applyInArrow(build, f"{tree}, block long, size long, digests binary, root binary"))


def add_paths(nodes: DataFrame, blocks: DataFrame, above: DataFrame, height: int) -> DataFrame:
    """Add ``path`` to ``nodes``. ``above`` has the paths from the roots of the blocks: tree, place, path."""
    def find(table: pa.Table) -> pa.Table:
        stored = table.filter(pc.is_valid(table.column("digests"))).to_pylist()[0]
        rows = table.filter(pc.is_null(table.column("digests"))).sort_by("place")
        block = np.frombuffer(stored["digests"], np.uint8).reshape(-1, SIZE)
        paths = paths_in(block, len(rows), steps_to_root(stored["size"], height))
        rows = rows.drop_columns(["digests", "block", "path"])
        return rows.append_column("path", pa.array([path + stored["path"] for path in paths], path_type))

    path_type = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))
    above = above.select(F.struct(F.col("tree"), F.col("place")).alias("of"), "path")
    stored = blocks.join(above, same(F.struct("tree", F.col("block").alias("place")), F.col("of"))).select(
        "tree", "block", "size", "digests", "path")
    rows = nodes.withColumn("block", F.floor(F.col("place") / FAN ** height)).unionByName(stored, allowMissingColumns=True)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema) + f", path {PATH}"
    return rows.groupBy("tree", "block").applyInArrow(find, schema)


def build_layers(nodes: DataFrame, height: int) -> tuple[list[tuple[DataFrame, DataFrame]], DataFrame]:
    """Nodes and blocks of every layer from the leaves up, and the root of each tree."""
    layers = []
    while not layers or (nodes.agg(F.max("size")).first()[0] or 0) > 1:
        blocks = staged(build_blocks(nodes, height), "merkle-blocks")
        layers.append((nodes, blocks))
        nodes = blocks.select("tree", F.col("block").alias("place"), F.ceil(F.col("size") / FAN ** height).alias("size"), F.col("root").alias("digest"))
    return layers, nodes


def prove(df: DataFrame, leaf: str = "leaf", group: str = "source", key: str = "doc_id",
          height: int = HEIGHT) -> DataFrame:
    """Add ``subroot``, ``root`` and ``path``, the proof, to rows whose ``leaf`` is their digest in hex.

    Groups are joined in their order, null first, and rows of a group in order
    of ``key``, null first, then of ``leaf``. Repeated rows are leaves of their
    own. An empty table has no root. Columns called like the new ones are
    replaced. A block of the stored tree has ``height`` steps.
    Pass slim rows: all columns are written and shuffled.
    """
    df = df.drop(*[c for c in df.columns if c.lower() in ("subroot", "root", "path")])
    names = df.columns
    rows = df.toDF(*[f"c{i}" for i in range(len(names))])
    column = lambda name: F.col(f"c{names.index(name)}")
    rows = rows.select("*", column(group).alias("tree"), F.unhex(column(leaf)).alias("digest"))
    rows = staged(rows, "merkle-leaves")  # or the sort would read all texts twice, to find its ranges
    placed = number_rows(rows, ["tree"], [column(key), "digest"], "place", "merkle-order")
    sizes = staged(placed.groupBy(F.col("tree").alias("of")).agg(F.count("*").alias("size")), "merkle-sizes")
    layers, subroots = build_layers(placed.join(sizes, same(F.col("tree"), F.col("of"))).drop("of"), height)

    groups = number_rows(subroots.select(F.col("tree").alias("of"), "digest"), [], ["of"], "place", "merkle-groups")
    groups = groups.select("of", F.lit(0).alias("tree"), "place", F.lit(groups.count()).cast("long").alias("size"), "digest")
    upper, top = build_layers(groups, height)
    above = top.select("tree", F.lit(0).cast("long").alias("place"), F.array().cast(PATH).alias("path"))
    for nodes, blocks in reversed(upper):
        above = add_paths(nodes, blocks, above, height)
    above = subroot_paths = staged(above.select(F.col("of").alias("tree"), F.lit(0).cast("long").alias("place"), "path", "digest"), "merkle-subroots")
    for nodes, blocks in reversed(layers):
        above = add_paths(nodes, blocks, above, height)
    root = top.first()
    subroots = subroot_paths.select(F.col("tree").alias("of"), F.lower(F.hex("digest")).alias("subroot"))
    return above.join(subroots, same(F.col("tree"), F.col("of"))).select(
        *[F.col(f"c{i}").alias(name) for i, name in enumerate(names)], "subroot",
        F.lit(root and root["digest"].hex()).cast("string").alias("root"), "path")


def folded(leaf: str | Column, path: str | Column) -> Column:
    """The root to which a row's digest leads along a proof."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.encode(F.concat(step["before"], node, step["after"]), "utf-8"), 256))


def proof_digest(path: str | Column) -> Column:
    """SHA-256 of all digests of a proof, from the row to the root, left to right."""
    return F.sha2(F.encode(F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), ""), "utf-8"), 256)
