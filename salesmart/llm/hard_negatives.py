"""Hard negatives for contrastive training, by bounds along a spanning tree of the anchors.

For an anchor and one of its positives, hard negatives are the best-scoring
rows of other labels whose score is nearly, but not above, the positive's.

Anchors that lie near each other form groups of at most ``GROUP``, each with a
minimum spanning tree.  The scores at a tree's root are computed in full.  At a
child they can differ from its parent's by no more than the length of the edge
times the norm of the row.  Only rows whose bounds overlap the wanted range of
scores, and could still be among the best, are scored again.

Every group meets every block of rows.  Both are dealt over a grid: a task
compares a bounded number of groups with a bounded number of blocks, whatever
the size of the table.  Scores are integer products of rounded components and
thus the same everywhere.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.operators.keys import assign_surrogate_keys
from salesmart.sources.scratch import materialize, temporary_results

#: Anchors of one spanning tree, and rows of one block.
GROUP = 256
BLOCK = 8192
#: Groups and blocks that meet in one task, at most.
GROUPS_TOGETHER = 256
BLOCKS_TOGETHER = 16
#: Products below this are exact in double precision.
_EXACT = 2.0**53
_ANY = 1 << 62


def _coded_rows(table: DataFrame, scale: int, key: str, label: str, vector: str) -> DataFrame:
    """``id``, ``label``, ``size`` and ``codes`` (64-bit integers) of usable rows, and their place ``along`` a direction."""
    rows = table.select(
        F.col(f"`{key}`").cast("long").alias("id"), F.col(f"`{label}`").cast("long").alias("label"),
        F.col(f"`{vector}`").cast("array<double>").alias("vec"),
    ).dropna()
    finite = F.forall("vec", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    rows = rows.where(finite).groupBy("id").agg(F.min(F.struct("label", "vec")).alias("row")).select("id", "row.*")

    def code(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            codes = [np.floor(np.asarray(vec, dtype=np.float64) * scale).astype(np.int64) for vec in batch["vec"]]
            ways = {n: np.random.default_rng(7).standard_normal(n) for n in {len(c) for c in codes}}
            yield batch[["id", "label"]].assign(
                size=[len(c) for c in codes], codes=[c.tobytes() for c in codes], along=[float(c @ ways[len(c)]) for c in codes]
            )

    return rows.mapInPandas(code, "id bigint, label bigint, size int, codes binary, along double")


def spanning_tree(points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order, parent and edge length of a minimum spanning tree; the first point is the root."""
    n = len(points)
    order, parent, edge = np.zeros(n, dtype=np.int64), np.full(n, -1), np.full(n, np.inf)
    waiting = np.ones(n, dtype=bool)
    for place in range(n):
        node = int(np.argmin(np.where(waiting, edge, np.inf))) if place else 0
        order[place], waiting[node] = node, False
        away = np.sqrt(((points - points[node]) ** 2).sum(axis=1))
        nearer = waiting & (away < edge)
        edge[nearer], parent[nearer] = away[nearer], node
    return order, parent, edge


def _best_in_block(
    asked: dict[str, np.ndarray], tree: tuple[np.ndarray, ...], rows: dict[str, np.ndarray], k: int, same_label: bool
) -> Iterator[tuple]:
    """For each ask its ``k`` best rows inside its range of scores: the ask, ids, scores."""
    points, codes = asked["codes"].astype(np.float64), rows["codes"].astype(np.float64)
    largest = np.abs(points).max(initial=0) * np.abs(codes).max(initial=0) * max(1, points.shape[1])
    if largest >= _EXACT:
        codes, exact = rows["codes"], asked["codes"]
    else:
        exact = points
    norm = np.sqrt((codes.astype(np.float64) ** 2).sum(axis=1))
    order, parent, edge = tree
    least, most = np.empty((len(points), len(codes))), np.empty((len(points), len(codes)))
    for i in order:
        if parent[i] < 0:
            least[i] = most[i] = codes @ exact[i]
        else:
            # The added part covers rounding of the bound itself.
            reach = edge[i] * norm * (1 + 1e-9) + (1e-9 * largest + 1 if edge[i] else 0)
            least[i], most[i] = least[parent[i]] - reach, most[parent[i]] + reach
        low, high = asked["low"][i], asked["high"][i]
        fits = ((rows["label"] == asked["label"][i]) == same_label) & (rows["id"] != asked["anchor"][i])
        fits &= (most[i] >= low) & (least[i] <= high)
        sure = least[i][fits & (least[i] >= low) & (most[i] <= high)]
        if len(sure) > k:
            fits &= most[i] >= np.partition(sure, -k)[-k]
        near = np.flatnonzero(fits)
        score = (codes[near] @ exact[i]).astype(np.int64)
        least[i][near] = most[i][near] = score
        inside = (score >= low) & (score <= high)
        near, score = near[inside], score[inside]
        best = np.lexsort((rows["id"][near], -score))[:k]
        yield np.full(len(best), asked["ask"][i]), rows["id"][near[best]], score[best]


_ROW_PARTS = ["id", "label", "codes"]
_ASK_PARTS = ["ask", "anchor", "label", "low", "high", "codes"]


def _packed(rows: DataFrame, parts: list[str], by: str) -> DataFrame:
    """One row per group of ``by`` and vector length, each column as one stretch of bytes.

    Codes take as few bytes as the largest of the group needs.
    """

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        number = {name: group[name].to_numpy(np.int64).tobytes() for name in parts if name != "codes"}
        codes = np.frombuffer(b"".join(group["codes"]), dtype=np.int64)
        narrow = next(t for t in (np.int16, np.int32, np.int64) if (codes.astype(t) == codes).all())
        return pd.DataFrame([{by: group[by].iloc[0], "size": group["size"].iloc[0], "codes": codes.astype(narrow).tobytes()} | number])

    schema = f"{by} bigint, size int, " + ", ".join(f"{name} binary" for name in parts)
    return rows.select(by, "size", *parts).groupBy(by, "size").applyInPandas(pack, schema)


def _numbers(packed: dict, parts: list[str]) -> dict[str, np.ndarray]:
    found = {name: np.frombuffer(packed[name], dtype=np.int64) for name in parts if name != "codes"}
    shape = (len(found["label"]), packed["size"])
    width = len(packed["codes"]) // max(1, shape[0] * shape[1])
    codes = np.frombuffer(packed["codes"], dtype=f"i{width or 8}").reshape(shape)
    return found | {"codes": codes.astype(np.int64)}


def best_of_blocks(groups: DataFrame, blocks: DataFrame, n_blocks: int, k: int, same_label: bool) -> DataFrame:
    """``ask``, ``id`` and ``score`` of the best rows of each ask, up to ``k`` from every task that met it."""
    tasks = groups.sparkSession.sparkContext.defaultParallelism
    together = min(BLOCKS_TOGETHER, -(-n_blocks // tasks))
    n_groups = (groups.agg(F.max("group")).first()[0] or 0) + 1

    def part(number: str, size: int) -> Column:
        return F.floor(F.col(number) / size).cast("int")

    def every(n: int, size: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit((n - 1) // size)))

    asked = groups.select("size", *_ASK_PARTS, part("group", GROUPS_TOGETHER).alias("row"), every(n_blocks, together).alias("column"))
    rows = blocks.select("size", *_ROW_PARTS, part("block", together).alias("column"), every(n_groups, GROUPS_TOGETHER).alias("row"))

    def search(groups: pd.DataFrame, blocks: pd.DataFrame) -> pd.DataFrame:
        best = [pd.DataFrame({"ask": [], "id": [], "score": []}, dtype=np.int64)]
        blocks = [_numbers(block, _ROW_PARTS) for block in blocks.to_dict("records")]
        for group in groups.to_dict("records") if blocks else []:
            group = _numbers(group, _ASK_PARTS)
            tree = spanning_tree(group["codes"].astype(np.float64))
            found = [part for block in blocks for part in _best_in_block(group, tree, block, k, same_label)]
            found = pd.DataFrame(dict(zip(["ask", "id", "score"], map(np.concatenate, zip(*found)))))
            best.append(found.sort_values(["score", "id"], ascending=[False, True]).groupby("ask").head(k))
        return pd.concat(best)

    cell = ["size", "row", "column"]
    return asked.groupBy(*cell).cogroup(rows.groupBy(*cell)).applyInPandas(search, "ask bigint, id bigint, score bigint")


def _best(asks: DataFrame, blocks: DataFrame, n_blocks: int, k: int, same_label: bool) -> DataFrame:
    """``ask``, ``id``, ``score`` and ``rank`` of the ``k`` best rows of each ask."""
    order = ["size", "along", "anchor", "ask"]
    asks = assign_surrogate_keys(asks, order, "number", start_after=-1).withColumn("group", F.floor(F.col("number") / GROUP))
    groups = materialize(_packed(asks, _ASK_PARTS, "group"), "anchor-groups")
    best = Window.partitionBy("ask").orderBy(F.desc("score"), "id")
    found = best_of_blocks(groups, blocks, n_blocks, k, same_label)
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def mine_hard_negatives(
    table: DataFrame, anchors: Column, k: int = 5, percent: int = 80, scale: int = 256,
    key: str = "vec_id", label: str = "label", vector: str = "embedding",
) -> DataFrame:
    """Hard negatives of each anchor and each of its ``k`` best rows of the same label (positives).

    ``anchors`` is a condition on column ``id``.  Components are multiplied by
    ``scale`` and rounded down; a score is the product of two rows, which must
    fit 64 bits.  Negatives have another label and a score from ``percent``
    percent of the positive's up to it; the ``k`` best are returned, ties by
    smaller id, as ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score`` and ``negative_score``.  Rows with a null key, label or
    vector, or a null or non-finite component, take no part; of rows that repeat
    a key, the one with the smallest label and vector does.  Only vectors of
    equal length are compared.
    """
    with temporary_results(table.sparkSession):
        rows = materialize(_coded_rows(table, scale, key, label, vector), "coded-vectors")
        n_blocks = max(1, -(-rows.count() // BLOCK))
        block = F.pmod(F.xxhash64("id"), F.lit(n_blocks)).alias("block")
        blocks = materialize(_packed(rows.select("*", block), _ROW_PARTS, "block"), "vector-blocks")
        chosen = rows.where(anchors).select(F.col("id").alias("anchor"), "label", "size", "codes", "along")

        asks = chosen.select("*", F.col("anchor").alias("ask"), F.lit(-_ANY).alias("low"), F.lit(_ANY).alias("high"))
        positives = _best(asks, blocks, n_blocks, k, same_label=True)
        positives = materialize(
            positives.select(F.col("ask").alias("anchor"), F.col("id").alias("positive"), F.col("score").alias("high"), F.col("rank").alias("place")),
            "positives",
        )
        # A positive is named by its anchor's number and its place.
        order = ["anchor", "place"]
        positives = materialize(assign_surrogate_keys(positives, order, "ask"), "numbered-positives")
        low = (-F.floor(-F.col("high") * percent / 100)).cast("long")
        wanted = positives.select("ask", "anchor", "high", low.alias("low")).where("low <= high")
        found = _best(wanted.join(chosen, "anchor"), blocks, n_blocks, k, same_label=False)
        found = found.join(positives, "ask").select(
            F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), F.col("rank").cast("int").alias("rank"),
            F.col("id").alias("negative_id"), F.col("high").alias("positive_score"), F.col("score").alias("negative_score"),
        )
        return materialize(found, "hard-negatives", lasting=True)
