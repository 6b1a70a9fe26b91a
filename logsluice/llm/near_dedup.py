"""Near-duplicate documents by SetSketch registers.

A document is the set of its word shingles. Each register of its sketch holds an
exponentially distributed minimum over that set, rounded to a power of ``BASE``
and truncated. Registers of a union are the larger ones of both sides, and two
documents agree in a register about as often as their sets overlap.

1. Documents with the same set are one node from here on.
2. Nodes that agree in a whole band of registers form a bucket. Linking each to
   the lowest of its bucket, and taking components, gives groups that hold every
   candidate pair without listing the pairs.
3. Documents that share a template and little else can chain up to a large group.
   Such a group is split: its nodes are compared bucket by bucket, and only pairs
   whose joint registers make the wanted similarity likely still connect them.
4. Inside a group, the likelihood of the joint registers rules out most pairs and
   the full sets decide the rest. Large groups are compared block by block.
5. Components of the confirmed links are the classes of near duplicates.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logsluice.llm.components import connected_components, with_value_of_key
from logsluice.llm.stored import ROW, numbered, stored

#: Bands and registers in each. A pair of similarity 0.8 shares a band with a chance of 0.9999.
BANDS, ROWS = 32, 6
REGISTERS = BANDS * ROWS
#: Ratio between neighbouring register values, and the largest value.
BASE, TOP = 1.02, 4000
#: A pair is ruled out if its registers speak for a similarity this far below the threshold:
#: four and a half standard errors at 0.8.
MARGIN = 0.13
#: Shingles in a block of a group: as few as SMALL, more if that would take over SPREAD blocks,
#: and never above LARGE, which a task holds with ease.
SMALL, SPREAD, LARGE = 20_000, 32, 1_000_000
#: Nodes of a bucket that are compared at once, and bucket entries that one call of Python gets.
BUCKET, ENTRIES = 4096, 50_000


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return values ^ (values >> np.uint64(29))


def shingles(text: bytes, words: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct runs of ``words`` words.

    Words are split at ASCII white space and A-Z is lower-cased. A text of fewer
    words is one shingle; a text without words has none.
    """
    found = text.lower().split()
    if not found:
        return np.zeros(0, np.uint64)
    codes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    width = min(words, len(codes))
    runs = np.full(len(codes) - width + 1, width, np.uint64)
    for k in range(width):
        runs = _mix(runs + codes[k : k + len(runs)])
    return np.unique(runs)


@lru_cache(maxsize=1)
def _hashes() -> tuple[np.ndarray, np.ndarray]:
    random = np.random.default_rng(20)
    draw = random.integers(0, 1 << 63, (2, REGISTERS), dtype=np.uint64)
    return draw[0] * np.uint64(2) + np.uint64(1), draw[1]


def registers(codes: np.ndarray) -> np.ndarray:
    """SetSketch registers of a non-empty set of hashes."""
    factors, shifts = _hashes()
    lowest = np.full(REGISTERS, np.iinfo(np.uint64).max)
    for begin in range(0, len(codes), 2048):
        part = (codes[begin : begin + 2048, None] ^ shifts) * factors
        lowest = np.minimum(lowest, part.min(axis=0))
    drawn = -np.log1p(-(lowest.astype(float) + 0.5) / 2.0**64)
    return np.clip(np.floor(1 - np.log(drawn) / np.log(BASE)), 0, TOP).astype(np.uint16)


def may_reach(mine: np.ndarray, others: np.ndarray, size: int, sizes: np.ndarray, similarity: float) -> np.ndarray:
    """Whether the most likely similarity of each pair is at least ``similarity``.

    The chances that one register is above, below or equal to the other follow
    from the similarity and the set sizes. The likelihood has a single peak, so it
    is enough to see whether it still rises at ``similarity``.
    """
    above, below = (mine > others).sum(axis=1), (mine < others).sum(axis=1)
    u = size / (size + sizes)
    v = 1 - u
    step = (BASE - 1) / BASE
    x, y = np.maximum(u - v * similarity, 1e-9), np.maximum(v - u * similarity, 1e-9)
    p, q = (-np.log1p(-step * z) / np.log(BASE) for z in (x, y))
    dp, dq = (step / np.log(BASE) / (1 - step * z) for z in (x, y))
    equal = len(mine) - above - below
    return equal * (v * dp + u * dq) / np.maximum(1 - p - q, 1e-9) >= above * v * dp / p + below * u * dq / q


def sketches(docs: DataFrame, words: int, id_col: str, text_col: str) -> DataFrame:
    """(doc_id, n_shingles, same, registers): set size, key of equal sets and the sketch, null for an empty set."""

    def sketch(batches):
        for batch in batches:
            sizes, same, found = [], [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                codes = shingles(text, words)
                sizes.append(len(codes))
                alone = doc_id is None or not len(codes)
                same.append(uuid.uuid4().bytes if alone else xxhash.xxh3_128_digest(codes.tobytes()))
                found.append(None if alone else registers(codes).tobytes())
            columns = [
                batch.column(0),
                pa.array(sizes, pa.int64()),
                pa.array(same, pa.binary()),
                pa.array(found, pa.binary()),
            ]
            yield pa.record_batch(columns, ["doc_id", "n_shingles", "same", "registers"])

    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), text.alias("text")).mapInArrow(
        sketch, "doc_id long, n_shingles long, same binary, registers binary"
    )


def bucket_entries(nodes: DataFrame) -> DataFrame:
    """(doc_id, band): one key per band of registers of every node that has a sketch."""
    width = 2 * ROWS
    keys = [F.xxhash64(F.lit(k), F.substring("registers", 1 + k * width, width)) for k in range(BANDS)]
    return nodes.filter("registers IS NOT NULL").select("doc_id", F.explode(F.array(*keys)).alias("band"))


def bucket_links(nodes: DataFrame) -> DataFrame:
    """Link each node to the lowest of its buckets, in two steps so that no task sees a whole hot bucket."""
    entries = bucket_entries(nodes).withColumnRenamed("doc_id", "a")
    entries = entries.withColumn("part", F.pmod(F.xxhash64("a"), F.lit(64)))
    near = entries.select("a", "band", F.min("a").over(Window.partitionBy("band", "part")).alias("b"))
    heads = near.filter("a = b").select("a", F.min("a").over(Window.partitionBy("band")).alias("b"))
    return near.select("a", "b").union(heads).filter("a <> b").distinct()


def clusters_of(links: DataFrame) -> DataFrame:
    """(doc_id, cluster) for every node of ``links``; the lowest id of a component names it."""
    found = connected_components(links)
    heads = found.select(F.col("component").alias("node"), "component").distinct()
    return found.union(heads).select(F.col("node").alias("doc_id"), F.col("component").alias("cluster"))


def likely_links(members: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect the nodes of each bucket whose registers make ``percent`` likely.

    ``members`` is (doc_id, n_shingles, registers). Large buckets are compared
    block by block, small ones many at a time.
    """
    counted = with_value_of_key(bucket_entries(members), "band", "doc_id", F.sum, F.lit(1), "nodes")
    buckets = stored(counted.filter("nodes > 1"), "buckets")
    cells = buckets.count() // ENTRIES + 1
    blocks = F.ceil(F.col("nodes") / BUCKET).cast("int")
    paired = _block_pairs(buckets.select("doc_id", "band", blocks.alias("blocks")).join(members, "doc_id")).withColumn(
        "cell", F.when(F.col("blocks") == 1, F.pmod("band", F.lit(cells))).otherwise(F.col("band"))
    )

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("band")
        bands = table.column("band").to_numpy()
        begins = np.flatnonzero(np.r_[True, bands[1:] != bands[:-1]])
        names, own = table.column("doc_id").to_numpy(), table.column("own").to_numpy()
        sizes, sketch = table.column("n_shingles").to_numpy(), _unpacked(table)
        across = table.column("low")[0].as_py() != table.column("high")[0].as_py()
        links = []
        for begin, end in zip(begins, np.r_[begins[1:], len(bands)]):
            part = slice(begin, end)
            links += _spanning(names[part], own[part] if across else None, sizes[part], sketch[part], percent)
        return _link_table(links)

    return paired.groupBy("cell", "low", "high").applyInArrow(compare, "a long, b long").distinct()


def split_large_groups(nodes: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """``groups`` (doc_id, n_shingles, cluster), those of more than one block split into what likely links connect.

    Nodes that no likely link touches are left out.
    """
    sized = stored(with_value_of_key(groups, "cluster", "doc_id", F.sum, "n_shingles", "total"), "sized_groups")
    large = sized.filter(F.col("total") > SMALL).select("doc_id")
    members = stored(nodes.join(large, "doc_id", "left_semi").select("doc_id", "n_shingles", "registers"), "members")
    split = members.select("doc_id", "n_shingles").join(clusters_of(likely_links(members, percent)), "doc_id")
    return sized.filter(F.col("total") <= SMALL).select(*groups.columns).union(split.select(*groups.columns))


def _block_pairs(rows: DataFrame) -> DataFrame:
    """Each of ``rows`` once per block that its own (by doc_id, of ``blocks``) is compared with."""
    return (
        rows.withColumn("own", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("low", F.least("own", "other"))
        .withColumn("high", F.greatest("own", "other"))
    )


def confirmed_links(docs: DataFrame, groups: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (a, b) that connect all documents of a group whose sets are similar enough.

    ``docs`` is (doc_id, text), ``groups`` (doc_id, n_shingles, cluster). Blocks of a
    group are compared two by two; links that add no connection are left out.
    """
    sized = with_value_of_key(groups, "cluster", "doc_id", F.sum, "n_shingles", "total")
    blocks = F.greatest(F.least(F.ceil(F.col("total") / SMALL), F.lit(SPREAD)), F.ceil(F.col("total") / LARGE))
    members = sized.select("doc_id", "cluster", blocks.cast("int").alias("blocks"))

    def sets(batches):
        for batch in batches:
            found = [shingles(text, words) for text in batch.column("text").to_pylist()]
            yield pa.record_batch(
                [
                    batch.column("doc_id"),
                    batch.column("cluster"),
                    batch.column("blocks"),
                    pa.array([codes.tobytes() for codes in found], pa.binary()),
                    pa.array([registers(codes).tobytes() for codes in found], pa.binary()),
                ],
                ["doc_id", "cluster", "blocks", "codes", "registers"],
            )

    text = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    # The members of groups grow with the corpus, so neither side is ever broadcast.
    hashed = text.join(members.hint("shuffle_merge"), "doc_id").mapInArrow(
        sets, "doc_id long, cluster long, blocks int, codes binary, registers binary"
    )

    def compare(table: pa.Table) -> pa.Table:
        return _link_table(_confirmed(table, percent))

    return _block_pairs(hashed).groupBy("cluster", "low", "high").applyInArrow(compare, "a long, b long")


def _unpacked(table: pa.Table) -> np.ndarray:
    return np.stack([np.frombuffer(x, np.uint16) for x in table.column("registers").to_pylist()])


def _link_table(links: list[tuple[int, int]]) -> pa.Table:
    a, b = zip(*links) if links else ((), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _confirmed(table: pa.Table, percent: int) -> list[tuple[int, int]]:
    """Links between two blocks, or within one, whose full sets are similar enough and that connect what they can."""
    sets = [np.frombuffer(codes, np.uint64) for codes in table.column("codes").to_pylist()]
    sizes = np.array([len(codes) for codes in sets])
    starts = np.cumsum(sizes) - sizes
    distinct, flat = np.unique(np.concatenate(sets), return_inverse=True)
    marked = np.zeros(len(distinct), np.int64)

    def confirm(i: int, later: np.ndarray) -> np.ndarray:
        mine = flat[starts[i] : starts[i] + sizes[i]]
        marked[mine] = 1
        shared = np.add.reduceat(marked[flat], starts)[later] if len(later) > 8 else np.array(
            [marked[flat[starts[j] : starts[j] + sizes[j]]].sum() for j in later]
        )
        marked[mine] = 0
        return later[100 * shared >= percent * (sizes[i] + sizes[later] - shared)]

    across = table.column("low")[0].as_py() != table.column("high")[0].as_py()
    own = table.column("own").to_numpy() if across else None
    return _spanning(table.column("doc_id").to_numpy(), own, sizes, _unpacked(table), percent, confirm)


def _spanning(
    names: np.ndarray,
    own: np.ndarray | None,
    sizes: np.ndarray,
    sketch: np.ndarray,
    percent: int,
    confirm: Callable[[int, np.ndarray], np.ndarray] | None = None,
) -> list[tuple[int, int]]:
    """Links between nodes that may reach ``percent``, without those that add no connection.

    With ``own``, the block of each node, only nodes of different blocks are compared.
    ``confirm`` picks from the candidates of a node those that count.
    """
    root, links = np.arange(len(names)), []
    for i in range(len(names) - 1):
        later = np.arange(i + 1, len(names))
        later = later[root[later] != root[i]]
        if own is not None:
            later = later[own[later] != own[i]]
        later = later[100 * np.minimum(sizes[later], sizes[i]) >= percent * np.maximum(sizes[later], sizes[i])]
        if len(later):
            later = later[may_reach(sketch[i], sketch[later], sizes[i], sizes[later], percent / 100 - MARGIN)]
        if len(later) and confirm:
            later = confirm(i, later)
        for j in later:
            if root[j] != root[i]:
                root[root == root[j]] = root[i]
                links.append((int(names[i]), int(names[j])))
    return links


def near_duplicates(
    docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Classes of documents connected by a Jaccard similarity of ``percent`` or more.

    Returns (doc_id, n_shingles, component_id, kept) for every row; the lowest id of
    a class names it and is kept. Documents without words or text, and rows without
    an id, are linked with nothing. Rows that repeat an id count as one document.
    Other columns are not read. Each confirmed link is exact; a pair exactly at the
    threshold is missed with a chance below 1 in 10,000, unless others connect it.
    """
    table = stored(sketches(docs, words, id_col, text_col), "sketches")
    first = F.min(F.struct("doc_id", "n_shingles", "registers")).alias("first")
    nodes = stored(table.groupBy("same").agg(first).select("same", "first.*"), "nodes")
    coarse = nodes.select("doc_id", "n_shingles").distinct().join(clusters_of(bucket_links(nodes)), "doc_id")
    groups = stored(split_large_groups(nodes, coarse, percent), "groups")
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    classes = connected_components(confirmed_links(texts, groups, words, percent))
    named = stored(
        nodes.join(classes.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
            "same", F.coalesce("component", "doc_id").alias("component_id")
        ),
        "classes",
    )
    return table.select("doc_id", "n_shingles", "same").join(named, "same").select(
        "doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")
    )


def drop_near_duplicates(
    docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` with the row of the lowest id of each class of near duplicates.

    Rows are compared one by one, also where ids repeat or are null; a null id comes last.
    """
    rows = numbered(docs)
    classes = near_duplicates(rows, words, percent, ROW, text_col).select(F.col("doc_id").alias(ROW), "component_id")
    ids = rows.select(ROW, F.col(id_col).alias("id"))
    first = F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", ROW)).alias("first")
    kept = classes.join(ids, ROW).groupBy("component_id").agg(first).select(f"first.{ROW}")
    return rows.join(kept, ROW, "left_semi").select(*docs.columns)
