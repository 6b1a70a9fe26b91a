"""A Merkle manifest: one hash for a dataset, and proofs that a row belongs to it.

Rows are the leaves of one tree per group, and the roots of these trees are the
leaves of a last tree. A node is the SHA-256 of the hex digests of up to 16
consecutive nodes below it.

Each builder takes an aligned range of 4096 nodes and appends every digest when it
is complete, children before parents. The place of a node in such a log follows
from the sizes of the subtrees before it, so a proof reads its siblings by place,
without an index and without rebuilding the tree. The builders' last digests are
the nodes of the next round.
"""

from __future__ import annotations

from functools import lru_cache
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsluice.llm.ordering import in_order
from logsluice.llm.stored import stored

FANOUT, LEVELS = 16, 3
#: Nodes that one builder takes.
RANGE = FANOUT**LEVELS
#: Hex digits of a digest.
WIDTH = 64
#: The group of the tree over all groups' roots.
TOP = ""


def leaf_hash(*columns: Column) -> Column:
    """Hex digest of values, each written as its length in UTF-8 bytes, a colon and itself, or - if null."""
    texts = [column.cast("string") for column in columns]
    parts = [F.coalesce(F.concat(F.octet_length(x).cast("string"), F.lit(":"), x), F.lit("-")) for x in texts]
    return F.sha2(F.concat(*parts), 256)


def combine(digests: str) -> str:
    """The digest above some nodes whose hex digests are joined in ``digests``."""
    return sha256(digests.encode()).hexdigest()


def height(nodes: int, first: bool) -> int:
    """Levels that a builder puts on its nodes. The only builder of a tree stops at a single node."""
    levels = 0
    while levels < LEVELS and (not first or nodes > FANOUT**levels):
        levels += 1
    return levels


@lru_cache(maxsize=1 << 16)
def place(level: int, index: int, nodes: int) -> int:
    """Where a builder over ``nodes`` nodes writes the node ``index`` of ``level``.

    Before a node come the nodes under it and every subtree that ends earlier.
    """
    last = min((index + 1) * FANOUT**level, nodes) - 1
    return last + sum(last // FANOUT**k for k in range(1, LEVELS + 1)) + level


def build(digests: list[str], first: bool) -> list[str]:
    """The log of one builder: all digests of the tree over ``digests`` in the order in which they are complete."""
    log: list[str] = []
    top = height(len(digests), first)
    open_nodes: list[list[str]] = [[] for _ in range(top + 1)]

    def add(level: int, digest: str) -> None:
        log.append(digest)
        open_nodes[level].append(digest)
        if level < top and len(open_nodes[level]) == FANOUT:
            close(level)

    def close(level: int) -> None:
        children, open_nodes[level] = open_nodes[level], []
        add(level + 1, combine("".join(children)))

    for digest in digests:
        add(0, digest)
    for level in range(top):
        if open_nodes[level]:
            close(level)
    return log


def siblings(log: str, nodes: int, first: bool, index: int) -> tuple[list[str], list[int]]:
    """For each level above the node ``index``: the joined digests beside its ancestor, and that one's place among them."""
    others, places = [], []
    for level in range(height(nodes, first)):
        run, at = divmod(index, FANOUT)
        width = -(-nodes // FANOUT**level)
        starts = [place(level, k, nodes) * WIDTH for k in range(run * FANOUT, min((run + 1) * FANOUT, width))]
        others.append("".join(log[start : start + WIDTH] for k, start in enumerate(starts) if k != at))
        places.append(at)
        index = run
    return others, places


def fold(digest: str, others: list[str], places: list[int]) -> str:
    """The root that follows from a leaf and its proof."""
    for beside, at in zip(others, places):
        digest = combine(beside[: at * WIDTH] + digest + beside[at * WIDTH :])
    return digest


def _build_round(nodes: DataFrame) -> DataFrame:
    """(tree, builder, nodes, log, digest): what each builder wrote over ``nodes`` (tree, place, digest), and its last digest."""

    def run(key, table):
        tree, builder = (x.as_py() for x in key)
        digests = table.sort_by("place").column("digest").to_pylist()
        log = build(digests, builder == 0)
        row = {"tree": tree, "builder": builder, "nodes": len(digests), "log": "".join(log), "digest": log[-1]}
        return pa.Table.from_pylist([row])

    owned = nodes.select("tree", F.expr(f"place div {RANGE}").alias("builder"), "place", "digest")
    built = owned.groupBy("tree", "builder").applyInArrow(run, "tree string, builder long, nodes long, log string, digest string")
    return stored(built, "merkle_log")


def build_trees(leaves: DataFrame) -> list[DataFrame]:
    """Logs of all rounds over ``leaves`` (tree, place, digest); in the last one, each tree has one builder."""
    rounds = [_build_round(leaves)]
    while not rounds[-1].filter("builder > 0").isEmpty():
        rounds.append(_build_round(rounds[-1].select("tree", F.col("builder").alias("place"), "digest")))
    return rounds


def _paths(log: DataFrame, above: DataFrame | None) -> DataFrame:
    """(tree, place, others, places): the way from every node of a round to the end of ``above``.

    ``above`` holds the ways on from the builders' last digests, as (tree, place, ...) of the next round.
    """

    def run(batches):
        for batch in batches:
            for tree, builder, nodes, text, others, places in zip(*(column.to_pylist() for column in batch.columns)):
                for begin in range(0, nodes, 256):
                    found = [siblings(text, nodes, builder == 0, k) for k in range(begin, min(begin + 256, nodes))]
                    yield pa.record_batch(
                        [
                            pa.array([tree] * len(found)),
                            pa.array(range(builder * RANGE + begin, builder * RANGE + begin + len(found)), pa.int64()),
                            pa.array([own + others for own, _ in found], pa.list_(pa.string())),
                            pa.array([own + places for _, own in found], pa.list_(pa.int32())),
                        ],
                        ["tree", "place", "others", "places"],
                    )

    shape = "tree string, place long, others array<string>, places array<int>"
    return stored(_with_ways(log, above).drop("digest").mapInArrow(run, shape), "merkle_paths")


def _with_ways(log: DataFrame, above: DataFrame | None) -> DataFrame:
    """Each builder of ``log`` with the way from its last digest upwards."""
    if above is None:
        return log.withColumn("others", F.array().cast("array<string>")).withColumn("places", F.array().cast("array<int>"))
    return log.join(above.withColumnRenamed("place", "builder"), ["tree", "builder"])


class Manifest:
    """The hash trees over a table's rows.

    ``rows`` has the columns ``group``, ``key`` and ``digest``: each group's leaves are
    in ascending order of ``key``, and groups in the byte order of their names, null
    first. Other columns are kept for :meth:`check`, except for those named ``tree``,
    ``row``, ``start`` or ``place``. Rows that repeat a key come in an
    order of their own, which is stored. An empty table has no root.
    """

    def __init__(self, rows: DataFrame):
        tree = F.coalesce(F.concat(F.lit("="), F.col("group").cast("string")), F.lit("-"))
        # Stored first, since ordering reads its input twice.
        named = stored(rows.withColumn("tree", tree), "rows")
        ordered = in_order(named, [F.col("tree"), F.col("key")], "row")
        starts = stored(ordered.groupBy("tree").agg(F.min("row").alias("start")), "trees")
        self.leaves = stored(ordered.join(starts, "tree").withColumn("place", F.col("row") - F.col("start")), "leaves")
        self.rounds = build_trees(self.leaves)
        roots = self.rounds[-1].select(F.col("tree").alias("group_tree"), "digest")
        self.groups = in_order(roots, [F.col("group_tree")])
        self.top = build_trees(self.groups.select(F.lit(TOP).alias("tree"), "place", "digest"))
        last = self.top[-1].first()
        self.root: str | None = last["digest"] if last else None

    def _above(self) -> DataFrame:
        """The way to the root from the last digest of each builder over leaves, as (tree, place, others, places)."""
        above = None
        for log in reversed(self.top):
            above = _paths(log, above)
        above = self.groups.select("place", F.col("group_tree").alias("tree")).join(above.drop("tree"), "place")
        above = above.select("tree", F.lit(0).cast("long").alias("place"), "others", "places")
        for log in reversed(self.rounds[1:]):
            above = _paths(log, above)
        return above

    def proofs(self) -> DataFrame:
        """(tree, place, others, places) for every leaf: what :func:`fold` takes to lead from its digest to the root."""
        return _paths(self.rounds[0], self._above())

    def check(self, claim: str, keep: list[str]) -> DataFrame:
        """Prove every row from the digest in its column ``claim``, which may differ from the one in the tree.

        Returns the columns ``keep`` of the rows, ``subroot`` (the root of its group),
        ``proof_sha256`` (the digest of the proof's siblings) and ``folded_root`` (the root
        that follows from the claim).
        """
        fields = self.leaves.select(*keep).schema.fields
        added = ["subroot", "proof_sha256", "folded_root"]
        shape = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in fields] + [f"{name} string" for name in added])

        def run(rows, builders):
            builder = builders.to_pylist()[0]
            above, above_places = "".join(builder["others"]), builder["places"]
            proofs, roots = [], []
            for at, digest in zip(rows.column("place").to_pylist(), rows.column("claim").to_pylist()):
                others, places = siblings(builder["log"], builder["nodes"], builder["builder"] == 0, at % RANGE)
                proofs.append(combine("".join(others) + above))
                roots.append(fold(digest, others + builder["others"], places + above_places))
            table = rows.select([f"keep{k}" for k in range(len(keep))]).rename_columns(keep)
            for name, column in zip(added, ([builder["subroot"]] * len(roots), proofs, roots)):
                table = table.append_column(name, pa.array(column, pa.string()))
            return table

        claims = self.leaves.select(
            "tree",
            F.expr(f"place div {RANGE}").alias("builder"),
            "place",
            F.col(claim).alias("claim"),
            *[F.col(name).alias(f"keep{k}") for k, name in enumerate(keep)],
        )
        keys = ["tree", "builder"]
        roots = self.groups.select(F.col("group_tree").alias("tree"), F.col("digest").alias("subroot"))
        builders = _with_ways(self.rounds[0], self._above()).drop("digest").join(roots, "tree")
        return claims.groupBy(*keys).cogroup(builders.groupBy(*keys)).applyInArrow(run, shape)
