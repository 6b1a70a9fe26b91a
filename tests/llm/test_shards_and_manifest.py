"""Sharding along a curve, the Merkle manifest and spelling variants, against plain versions of the same result."""

import itertools
import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from logsluice.config import new_run_dir
from logsluice.llm import curve_shards, merkle, spelling


@pytest.mark.parametrize("dimensions", [1, 2, 3, 4])
def test_the_curve_visits_every_cell_by_single_steps(spark, dimensions):
    names = [f"c{k}" for k in range(dimensions)]
    cells = spark.createDataFrame(list(itertools.product(range(4), repeat=dimensions)), ", ".join(f"{n} int" for n in names))
    index = curve_shards.hilbert_index([F.col(n) for n in names], bits=2)
    path = [tuple(row)[1:] for row in cells.select(index.alias("at"), *names).orderBy("at").collect()]
    assert len(set(path)) == 4**dimensions
    assert all(sum(abs(a - b) for a, b in zip(p, q)) == 1 for p, q in zip(path, path[1:]))


SHAPE = "doc_id long, site string, size double, shard string, curve int"


def test_shards_are_even_and_let_readers_skip_files(spark):
    made = random.Random(1)
    rows = [(i, f"site{made.choice('aaaabcdefgh')}", made.random() * 9, "x", 1) for i in range(4000)]
    table = spark.createDataFrame([*rows, (None, None, None, None, None), rows[0], rows[0]], SHAPE).repartition(5)
    placed = curve_shards.curve_shards(table, ["site", "size"], shards=64)
    assert placed.columns == ["doc_id", "site", "size", "curve", "shard", "slot"]
    counts = placed.groupBy("shard").agg(F.count("*").alias("n"), F.count_distinct("slot").alias("slots"), F.max("slot").alias("last"))
    found = counts.collect()
    assert len(found) == 64 and {r["n"] for r in found} == {62, 63}
    assert all(r["n"] == r["slots"] == r["last"] + 1 for r in found)

    folder = f"{new_run_dir(spark, 'test')}/shards"
    curve_shards.write_shards(table, folder, ["site", "size"], shards=64)
    written = spark.read.parquet(folder)
    assert written.count() == 4003
    bounds = written.groupBy("shard").agg(F.min("site").alias("a"), F.max("site").alias("b"), F.min("size").alias("c"), F.max("size").alias("d"))
    assert bounds.filter("a <= 'sitec' AND b >= 'sitec'").count() < 20
    assert bounds.filter("c <= 1 AND d >= 1").count() < 32


def test_an_empty_table_has_no_shards(spark):
    assert curve_shards.curve_shards(spark.createDataFrame([], SHAPE), ["site", "size"]).count() == 0


def plain_tree(nodes):
    """The root over some digests, and the digests beside the way up from each of them."""
    beside, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, k in enumerate(at):
            run = k // 16 * 16
            beside[leaf].append("".join(nodes[run:k] + nodes[k + 1 : run + 16]))
            at[leaf] = k // 16
        nodes = [sha256("".join(nodes[k : k + 16]).encode()).hexdigest() for k in range(0, len(nodes), 16)]
    return nodes[0], beside


@pytest.mark.parametrize("n", [1, 2, 16, 17, 256, 257, 4095, 4096])
def test_nodes_lie_where_the_sizes_of_subtrees_say(n):
    digests = [sha256(str(k).encode()).hexdigest() for k in range(n)]
    log = merkle.build(digests, first=True)
    root, beside = plain_tree(digests)
    assert log[-1] == root
    for k in {0, n // 2, n - 1}:
        others, places = merkle.siblings("".join(log), n, True, k)
        assert log[merkle.place(0, k, n)] == digests[k] and others == beside[k]
        assert merkle.fold(digests[k], others, places) == root


def test_proofs_lead_to_the_root_of_all_groups(spark):
    # One group needs several builders; the others are small, and one has no name.
    rows = [("big", k) for k in range(4100)] + [(None, 5), ("", 7), ("é", 3), ("z", 1), ("z", 2)] + [(f"s{k}", k) for k in range(20)]
    table = spark.createDataFrame(rows, "group string, key long").repartition(4)
    digest = merkle.leaf_hash(F.col("group"), F.col("key"))
    claim = F.when(F.col("key") == 7, F.sha2(F.lit("else"), 256)).otherwise(digest)
    manifest = merkle.Manifest(table.withColumns({"digest": digest, "claim": claim}))

    def leaf(group, key):
        name = "-" if group is None else f"{len(group.encode())}:{group}"
        return sha256(f"{name}{len(str(key))}:{key}".encode()).hexdigest()

    groups = {}
    for group, key in sorted(rows, key=lambda row: (row[0] is not None, (row[0] or "").encode(), row[1])):
        groups.setdefault(group, []).append((key, leaf(group, key)))
    roots = {group: plain_tree([d for _, d in leaves]) for group, leaves in groups.items()}
    root, above = plain_tree([r for r, _ in roots.values()])
    want = {}
    for (group, (top, beside)), way in zip(roots.items(), above):
        for (key, _), own in zip(groups[group], beside):
            want[group, key] = (top, sha256("".join(own + way).encode()).hexdigest())
    assert manifest.root == root
    checked = manifest.check("claim", ["group", "key"]).collect()
    assert {(r["group"], r["key"]): (r["subroot"], r["proof_sha256"]) for r in checked} == want
    broken = {(r["group"], r["key"]) for r in checked if r["folded_root"] != root}
    assert broken == {("", 7), ("big", 7), ("s7", 7)}
    proofs = manifest.proofs().join(manifest.leaves.select("tree", "place", "digest"), ["tree", "place"])
    assert {merkle.fold(r["digest"], r["others"], r["places"]) for r in proofs.collect()} == {root}


def test_an_empty_table_has_no_root(spark):
    manifest = merkle.Manifest(spark.createDataFrame([], "group string, key long, digest string, claim string"))
    assert manifest.root is None and manifest.check("claim", ["key"]).count() == 0


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    long, short = sorted((a, b), key=len, reverse=True)
    return len(long) == len(short) + 1 and any(long[:k] + long[k + 1 :] == short for k in range(len(long)))


def test_variants_equal_a_comparison_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(spelling, "LONGEST", 14)
    made = random.Random(2)
    words = {"".join(made.choices("abé", k=made.randint(1, 8))) for _ in range(300)}
    for size in (12, 13, 14, 15, 16, 2000):
        word = "".join(made.choices("xyz", k=size))
        words |= {word, word[1:], word[:5] + word[6:], word[:7] + "日" + word[8:], word + "q", "a" * size}
    counts = {word: made.randint(1, 40) for word in sorted(words)}
    want = []
    for word, n in counts.items():
        near = sorted((b for b in counts if one_edit(word, b)), key=lambda b: (-counts[b], b))
        form = near[0] if near and counts[near[0]] >= 2 * n else None
        want.append((word, form, n, len(near), counts.get(form)))
    forms = {word: form for word, form, *_ in want}

    def root(word):
        return root(forms[word]) if forms[word] else word

    got = spelling.spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    assert sorted((r["word"], r["form"], r["n"], r["n_near"], r["form_n"]) for r in got) == sorted(want)
    assert all(r["root"] == root(r["word"]) for r in got)


def test_words_are_counted_over_whole_texts(spark):
    texts = [None, "", "Straße straße, STRAße; strasse tree", "x" * 70_000 + " Émile émile " + "tree " * 9]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    counts = {r["word"]: r["n"] for r in spelling.word_counts(docs, least_count=1).collect()}
    assert counts == {"straße": 3, "strasse": 1, "x" * 70_000: 1, "Émile": 1, "émile": 1}
    assert spelling.spelling_variants(spelling.word_counts(docs.limit(0))).count() == 0
