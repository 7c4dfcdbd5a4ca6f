"""Manifest, n-gram join and hard negatives against plain versions, on small made-up rows with odd ones among them."""

from __future__ import annotations

import hashlib
import itertools
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesmart.llm import hard_negatives
from salesmart.llm.hard_negatives import mine_hard_negatives, spanning_tree
from salesmart.llm.joins import rows_with, rows_without
from salesmart.llm.merkle import build_manifest, proof_digest
from salesmart.llm.near_duplicates import near_duplicate_groups
from salesmart.llm.ngram_join import jaccard_groups


def _hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(*fields):
    return _hash(*("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields))


def _tree(nodes):
    """Root, and for every node its siblings on the way there."""
    places, paths = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for path, place in zip(paths, places):
            beside = place ^ 1
            path.append((beside < place, nodes[beside] if beside < len(nodes) else ""))
        places = [p // 2 for p in places]
        nodes = [_hash(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0], paths


@pytest.mark.parametrize("sizes", [{"de": 1}, {None: 3, "de": 600, "é": 1, "z": 257}])
def test_manifest_equals_a_plain_tree(spark, sizes):
    rows = [(lang, i, None if i % 7 == 0 else f"é{i}", i) for lang, n in sizes.items() for i in range(n)]
    docs = spark.createDataFrame(rows, "lang string, doc_id bigint, text string, root int").repartition(7)
    docs = docs.withColumn("received", F.when(F.col("doc_id") % 5 == 0, F.lit("changed")).otherwise(F.col("text")))
    found = build_manifest(docs, ["lang", "doc_id", "text"], received={"text": "received"})
    got = sorted(tuple(r) for r in found.select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("proof")), "folded_root", "verified").collect())

    order = sorted(sizes, key=lambda x: (x is not None, (x or "").encode()))
    trees = [_tree([_leaf(*r[:3]) for r in rows if r[0] == lang]) for lang in order]
    root, above = _tree([subroot for subroot, _ in trees])
    want = []
    for lang, (subroot, paths), top in zip(order, trees, above):
        for (_, doc, text, _), path in zip((r for r in rows if r[0] == lang), paths):
            folded = _leaf(lang, doc, "changed" if doc % 5 == 0 else text)
            for left, sibling in path + top:
                folded = _hash(sibling, folded) if left else _hash(folded, sibling)
            want.append((doc, _leaf(lang, doc, text), subroot, root, _hash(*(s for _, s in path + top)), folded, folded == root))
    assert got == sorted(want)


def test_manifest_of_an_empty_table(spark):
    assert build_manifest(spark.createDataFrame([], "doc_id bigint, lang string"), ["doc_id"]).count() == 0


def _plain_groups(texts, words, percent):
    sets = []
    for text in texts:
        found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        width = min(words, len(found)) or 1
        sets.append({tuple(found[i : i + width]) for i in range(len(found) - width + 1)} if found else set())
    group = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = [new if g == old else g for g in group]
    return [(i, len(s), g) for i, (s, g) in enumerate(zip(sets, group))]


@pytest.mark.parametrize("join, percent", [(jaccard_groups, 85), (near_duplicate_groups, 80)])
def test_groups_equal_those_of_all_pairs(spark, join, percent):
    rng = random.Random(8)
    texts = [None, "", " \n", "One two", "one TWO", "x" * 100_000, "a " * 500]
    texts += [f"u{i} was posted here on the public board" for i in range(40)]
    for _ in range(25):
        base = rng.choices([a + b for a in "bklmtr" for b in "aeiou"], k=rng.randint(4, 90))
        for _ in range(rng.randint(1, 8)):
            words = list(base)
            for _ in range(rng.randint(0, 3)):
                words[rng.randrange(len(words))] = f"new{rng.randrange(9)}"
            texts.append(" ".join(words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").withColumn("leader", F.lit("clash")).repartition(5)
    found = join(docs, words=4, percent=percent)
    assert sorted(tuple(r)[:3] for r in found.collect()) == _plain_groups(texts, 4, percent)
    assert join(docs.where("false")).count() == 0


def test_rows_by_key_filter(spark):
    rows = spark.range(5000).withColumn("text", F.lit("x")).union(spark.sql("SELECT null, 'x'"))
    keys = spark.range(0, 5000, 7)
    assert {r.id for r in rows_with(rows, keys, "id").collect()} == set(range(0, 5000, 7))
    assert {r.id for r in rows_without(rows, keys, "id").collect()} == {None, *(i for i in range(5000) if i % 7)}


def test_spanning_tree_reaches_every_point():
    points = np.random.default_rng(1).standard_normal((40, 3))
    order, parent, edge = spanning_tree(points)
    assert sorted(order) == list(range(40)) and parent[order[0]] == -1
    place = {int(node): i for i, node in enumerate(order)}
    assert all(place[int(parent[i])] < place[i] and np.isclose(edge[i], np.linalg.norm(points[i] - points[parent[i]])) for i in order[1:])


def test_hard_negatives_equal_a_plain_search(spark):
    rng = random.Random(2)
    rows = [(i, [rng.gauss(0, 1) + (i % 4 == j) for j in range(6)], i % 4) for i in range(300)]
    rows += [(i, rows[i - 290][1], 1) for i in range(300, 330)]
    odd = [(400, None, 1), (410, [1.0] * 6, None), (420, [math.nan] * 6, 1), (430, [None] * 6, 2), (None, [1.0] * 6, 2), (500, [1.0], 3), (0, rows[0][1], 0)]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>, label int").withColumn("id", F.lit("clash"))
    got = sorted(tuple(r) for r in mine_hard_negatives(table, F.col("id") % 10 == 0).collect())
    codes = {i: [math.floor(256 * x) for x in v] for i, v, _ in rows}
    label = {i: k for i, _, k in rows}
    want = []
    for anchor in range(0, 330, 10):
        score = {i: sum(map(math.prod, zip(codes[anchor], c))) for i, c in codes.items()}
        best = sorted((i for i in codes if i != anchor), key=lambda i: (-score[i], i))
        for positive in [i for i in best if label[i] == label[anchor]][:5]:
            fits = [i for i in best if label[i] != label[anchor] and 80 * score[positive] <= 100 * score[i] <= 100 * score[positive]]
            want += [(anchor, positive, n, i, score[positive], score[i]) for n, i in enumerate(fits[:5], start=1)]
    assert got == sorted(want)
    assert mine_hard_negatives(table.where("false"), F.col("id") % 10 == 0).count() == 0


def test_hard_negatives_of_many_blocks_without_a_broadcast(spark, monkeypatch):
    rng = random.Random(3)
    rows = [(i, [rng.gauss(0, 200) for _ in range(4)], i % 3) for i in range(400)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")
    want = sorted(mine_hard_negatives(table, F.col("id") % 4 == 0).collect())

    plans, compare = [], hard_negatives.best_of_blocks

    def watched(*args, **kwargs):
        found = compare(*args, **kwargs)
        plans.append(found._jdf.queryExecution().executedPlan().toString())
        return found

    for name, size in {"GROUP": 16, "BLOCK": 10, "GROUPS_TOGETHER": 3, "BLOCKS_TOGETHER": 4}.items():
        monkeypatch.setattr(hard_negatives, name, size)
    monkeypatch.setattr(hard_negatives, "best_of_blocks", watched)
    assert sorted(mine_hard_negatives(table, F.col("id") % 4 == 0).collect()) == want
    # Every block meets every group, so a broadcast of either side would outgrow the driver.
    assert len(plans) == 2 and not any("Broadcast" in plan for plan in plans)
