"""Connected components of a large graph of links."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logsluice.llm.stored import stored

#: Parts over which the rows of one key are spread.
PARTS = 64


def with_value_of_key(
    rows: DataFrame, key: str, spread_by: str, combine: Callable[[Column | str], Column], value: Column | str, name: str
) -> DataFrame:
    """``rows`` with a column ``name``: ``combine`` (a sum or minimum) of ``value`` over all rows of the same ``key``.

    The rows of a key are dealt over parts by ``spread_by``. Only one row per part
    meets the others of its key, so a key with many rows fills no single task.
    """
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(spread_by), F.lit(PARTS)))
    parts = dealt.groupBy(key, "_part").agg(combine(value).alias(name))
    parts = parts.withColumn(name, combine(name).over(Window.partitionBy(key)))
    return dealt.join(parts, [key, "_part"]).drop("_part")


def _lowest(edges: DataFrame) -> DataFrame:
    """Link every neighbour of a node to the lowest node around it."""
    found = with_value_of_key(edges, "a", "b", F.min, "b", "low")
    return found.select("a", "b", F.least("a", "low").alias("low"))


def _both_ways(links: DataFrame, first: tuple[str, str], second: tuple[str, str]) -> DataFrame:
    """Two links (a, b) from each row, made in one pass."""
    pairs = [F.struct(F.col(a).alias("a"), F.col(b).alias("b")) for a, b in (first, second)]
    return links.select(F.inline(F.array(*pairs)))


def _settled(edges: DataFrame) -> bool:
    """Whether every node is linked to one lower node, which is linked to no lower one itself."""
    below, above = (F.struct(F.col(c).alias("node"), F.lit(k).alias("links"), F.lit(1 - k).alias("named")) for c, k in (("a", 1), ("b", 0)))
    nodes = edges.select(F.inline(F.array(below, above))).groupBy("node").agg(F.sum("links").alias("links"), F.max("named").alias("named"))
    return nodes.filter("links + named > 1").agg(F.count("*")).first()[0] == 0


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b) that is not the lowest of its component.

    Alternates two steps until each node is linked to the lowest of its component
    only: higher neighbours of a node move to its lowest neighbour, then lower ones
    do. Every step is an aggregation and a join whose result is written out, and the
    number of rounds grows with the logarithm of the longest chain. No part of the
    graph is gathered in one place.
    """
    ordered = links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = stored(ordered.distinct(), "links")
    while not _settled(edges):
        higher = _lowest(_both_ways(edges, ("a", "b"), ("b", "a"))).filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        lower = _lowest(higher.distinct())
        edges = stored(_both_ways(lower, ("a", "low"), ("b", "low")).filter("a <> b").distinct(), "links")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
