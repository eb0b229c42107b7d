"""A Merkle manifest: one digest vouches for a whole dataset, a short proof for each row.

Every row is a leaf. The leaves of a group, in order of their key, form a tree
in which each node is the digest of up to 16 below it; the groups' roots form a
tree of their own, whose root vouches for everything.

Trees persist: a row that has changed starts a new version of the trees, which
copies the row's ancestors, one node a level, and shares all other nodes. So a
check of a million changed rows costs a million short paths, not a million
trees.

Spark builds the trees in blocks of 256 neighbouring nodes, two levels at a
time. A block's top is a leaf of the next, much smaller round. On the way back
down each block learns the nodes beside its path to the root, and the versions
begun in it go on along that path. No task sees more than a block at once,
however large the group is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from switchyard.llm.arrow_batches import small_batches
from switchyard.staging import Staging

#: Nodes under one node, levels that a task builds at a time, and nodes in its block.
RUN, LEVELS = 16, 2
BLOCK = RUN ** LEVELS
#: Blocks that a Python worker holds as objects at a time.
BLOCK_ROWS = 64

#: For every level on the way to the root, the nodes left and right of the path.
PATH = "array<struct<before: string, after: string>>"


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def row_digest(*values: Column | str) -> Column:
    """SHA-256 of a row's values, each written with its length so that none can run into the next."""
    def written(value: Column | str) -> Column:
        text = (F.col(value) if isinstance(value, str) else value).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(written, values)), 256)


def build(nodes: Sequence[str], total: int) -> tuple[list[Sequence[str]], int]:
    """The levels of one block, its nodes first, and how many nodes the tree has at the last of them.

    ``total`` is the number of nodes that the whole tree has at the first level.
    """
    levels = [nodes]
    while total > 1 and len(levels) <= LEVELS:
        below = levels[-1]
        levels.append([digest("".join(below[at:at + RUN])) for at in range(0, len(below), RUN)])
        total = -(-total // RUN)
    return levels, total


def siblings(levels: list[Sequence[str]], place: int) -> list[tuple[str, str]]:
    """Per level, the nodes left and right of the path from a node of the block to its top."""
    found = []
    for level in levels[:-1]:
        start = place - place % RUN
        found.append(("".join(level[start:place]), "".join(level[place + 1:start + RUN])))
        place //= RUN
    return found


def copy_path(node: str, path: Sequence[tuple[str, str]]) -> str:
    """The root of a version in which the path starts at ``node``; all nodes beside it are shared."""
    for before, after in path:
        node = digest(f"{before}{node}{after}")
    return node


def _numbered(nodes: DataFrame, order: Sequence[str], staging: Staging) -> DataFrame:
    """Add ``place``, from 0 within each ``tree``, and ``total``, the tree's number of nodes.

    Rows are sorted over many partitions. Only one row per tree and partition
    is needed to know where the partition's share of a tree begins. ``nodes``
    must be a stored table: its rows' positions tell equal rows apart.
    """
    by = ["tree", *order, "_row"]
    placed = staging.write(nodes.withColumn("_row", F.monotonically_increasing_id())
                           .repartitionByRange(*by).sortWithinPartitions(*by).drop("_row")
                           .withColumn("_at", F.monotonically_increasing_id())
                           .withColumn("_part", F.shiftright("_at", 33)))
    shares = placed.groupBy("tree", "_part").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    tree = Window.partitionBy("tree")
    before = F.sum("_rows").over(tree.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    starts = shares.select("tree", "_part", (F.coalesce(before, F.lit(0)) - F.col("_first")).alias("_shift"),
                           F.sum("_rows").over(tree).alias("total"))
    return placed.join(starts, ["tree", "_part"]).withColumn("place", F.col("_at") + F.col("_shift")) \
        .drop("_at", "_part", "_shift")


def _climb(nodes: DataFrame, staging: Staging) -> tuple[list[DataFrame], DataFrame]:
    """Build trees from (tree, place, total, node, ...): the blocks of every round, and (tree, node) of the roots."""
    def tops(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, BLOCK_ROWS):
            built = [build([member["node"] for member in members], total)
                     for members, total in zip(batch.column("members").to_pylist(), batch.column("total").to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("tree"), batch.column("block"), pa.array([total for _, total in built], pa.int64()),
                 pa.array([levels[-1][0] for levels, _ in built], pa.string())], ["tree", "place", "total", "node"])

    rounds = []
    while True:
        member = F.struct("place", *(name for name in nodes.columns if name not in ("tree", "place", "total")))
        blocks = staging.write(nodes.groupBy("tree", F.floor(F.col("place") / BLOCK).alias("block"), "total")
                               .agg(F.sort_array(F.collect_list(member)).alias("members")))
        rounds.append(blocks)
        nodes = staging.write(blocks.mapInArrow(tops, "tree string, place long, total long, node string"))
        if nodes.where("total > 1").isEmpty():
            return rounds, nodes.select("tree", "node")


def _descend(rounds: list[DataFrame], above: DataFrame, staging: Staging) -> DataFrame:
    """The paths of the first round's blocks, from those of the roots; columns as in ``above``.

    ``above`` has (tree, block, path, subroot): block 0 of every tree.
    """
    def paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, BLOCK_ROWS):
            found = []
            for row in batch.to_pylist():
                levels, _ = build([member["node"] for member in row["members"]], row["total"])
                for at, member in enumerate(row["members"]):
                    steps = [{"before": before, "after": after} for before, after in siblings(levels, at)]
                    found.append({"tree": row["tree"], "block": member["place"], "path": steps + row["path"],
                                  "subroot": row["subroot"]})
            yield pa.RecordBatch.from_pylist(found, schema=out)

    step = pa.struct([("before", pa.string()), ("after", pa.string())])
    out = pa.schema([("tree", pa.string()), ("block", pa.int64()), ("path", pa.list_(step)), ("subroot", pa.string())])
    for blocks in reversed(rounds):
        above = staging.write(blocks.join(above, ["tree", "block"]).mapInArrow(
            paths, f"tree string, block long, path {PATH}, subroot string"))
    return above


def merkle_manifest(rows: DataFrame, group: str, key: str, leaf: Column, found_leaf: Column | None = None) -> DataFrame:
    """One row per input row: the key, ``leaf``, ``subroot``, ``root``, ``proof_sha256``, ``folded_root``, ``verified``.

    ``leaf`` is the row's digest as the manifest records it, ``found_leaf`` the
    digest of the row as found now (by default the same). ``proof_sha256`` is
    the digest of the nodes beside the row's path to the root, level by level.
    ``folded_root`` is the root of the version that ``found_leaf`` begins, and
    ``verified`` tells whether it equals ``root``: only an untouched row's does.

    Groups are ordered by their value, null first; rows by key, null first,
    then by leaf. Repeated rows are leaves of their own. Other columns are not
    read. An empty table gives an empty result.
    """
    staging = Staging(rows.sparkSession, "manifest")
    leaves = staging.write(rows.select(
        F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree"),
        F.col(key).alias("key"), leaf.alias("node"), (leaf if found_leaf is None else found_leaf).alias("found")))
    rounds, subroots = _climb(_numbered(leaves, ["key", "node"], staging), staging)

    # the groups' roots are the leaves of one more tree
    groups = staging.write(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "node"))
    top_rounds, top = _climb(_numbered(groups, ["name"], staging), staging)
    start = top.select("tree", F.lit(0).cast("long").alias("block"), F.array().cast(PATH).alias("path"),
                       F.col("node").alias("subroot"))
    names = top_rounds[0].select(F.explode("members").alias("member")).select("member.*")
    above = (_descend(top_rounds, start, staging).join(names, F.col("block") == F.col("place"))
             .select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("block"), "path",
                     F.col("node").alias("subroot")))
    above = _descend(rounds[1:], above, staging)

    key_type = leaves.schema["key"].dataType.simpleString()
    blocks = rounds[0].join(above, ["tree", "block"])

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, BLOCK_ROWS):
            members = batch.column("members")
            results = []
            for block, total, upper, subroot in zip(
                    members, batch.column("total").to_pylist(), batch.column("path").to_pylist(),
                    batch.column("subroot").to_pylist()):
                nodes, found = (block.values.field(name).to_pylist() for name in ("node", "found"))
                levels, _ = build(nodes, total)
                upper = [(step["before"], step["after"]) for step in upper]
                beside = "".join(before + after for before, after in upper)
                root = copy_path(levels[-1][0], upper)
                for at, (node, now) in enumerate(zip(nodes, found)):
                    path = siblings(levels, at)
                    folded = root if now == node else copy_path(now, path + upper)
                    proof = digest("".join(before + after for before, after in path) + beside)
                    results.append((node, subroot, root, proof, folded, folded == root))
            columns = [pa.array(column) for column in zip(*results)]
            yield pa.RecordBatch.from_arrays([members.flatten().field("key"), *columns], names_out)

    names_out = [key, "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    return blocks.select("members", "total", "path", "subroot").mapInArrow(
        settle, f"`{key}` {key_type}, leaf string, subroot string, root string, proof_sha256 string, "
                "folded_root string, verified boolean")
