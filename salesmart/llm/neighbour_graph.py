"""Approximate nearest neighbours over a graph built by NN-descent.

Building.  Every vector starts with neighbours from short stretches of a few
random directions.  Then, round by round, the neighbours of each vector, in
both directions, are introduced to each other: a neighbour of a neighbour is
likely a neighbour.  Each keeps its nearest; when few lists still change, the
graph is done.  Rounds are Spark joins of bounded lists; the vectors that
travel with them are rounded to one byte a component.

Searching.  A query walks the graph greedily: the nearest vectors found so far
are expanded until none of them is new.  All queries walk together, one join a
step.  Results are ranked by exact distances of the original vectors.  A bounded
set of probes is also compared with all vectors: while the search misses too many
of their neighbours, it goes on with a wider beam.

Equal vectors are one node, of which the smallest ids stand for the rest, so
any number of copies neither hides other neighbours nor gathers in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.sources.scratch import keep_latest, materialize, short_lived_shuffles, temporary_results

NEIGHBOURS = 32
#: Neighbours of a vector, and others that name it, that are introduced in a round.
INTRODUCED = 24
#: New neighbours that each guest may take from one host in a round.
TAKEN = 16
#: Rows of one stretch of a random direction.
STRETCH = 384
DIRECTIONS = 4
#: Building ends when a round changes at most this part of all links.
SETTLED = 0.05
#: Nearest vectors of a query that are expanded, at first.
BEAM = 160
#: Queries whose neighbours are also found by comparing all vectors, and the part that the search must find.
PROBES = 500
RECALL = 0.9


def usable_vectors(table: DataFrame, key: str, vector: str) -> DataFrame:
    """``id`` and ``vec`` (array of double) of all rows that can be searched.

    Left out are null, empty and zero vectors, those with a null or non-finite
    component, and those of another length than most (the greater of equally
    frequent ones).  Of rows with one id, the one with the smallest vector stays.
    """
    rows = table.select(F.col(f"`{key}`").cast("long").alias("id"), F.col(f"`{vector}`").cast("array<double>").alias("vec"))
    finite = F.forall("vec", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    rows = rows.where(F.col("id").isNotNull() & F.coalesce(finite & F.exists("vec", lambda x: x != 0), F.lit(False)))
    usual = rows.groupBy(F.size("vec").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    return rows.where(F.size("vec") == (usual.n if usual else 0)).groupBy("id").agg(F.min("vec").alias("vec"))


def _distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    square = (left**2).sum(1)[:, None] + (right**2).sum(1)[None, :] - 2 * left @ right.T
    return np.maximum(square, 0)


def _unpack(codes: pd.Series, scales: pd.Series) -> np.ndarray:
    flat = np.frombuffer(b"".join(codes), dtype=np.int8).reshape(len(codes), -1)
    return flat.astype(np.float32) * np.asarray(scales, dtype=np.float32)[:, None]


def _pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Round vectors to bytes and place them along the random directions."""
    for batch in batches:
        if len(batch):
            vectors = np.stack(batch["vec"].to_numpy())
            scale = np.abs(vectors).max(axis=1) / 127
            codes = np.rint(vectors / scale[:, None]).astype(np.int8)
            ways = np.random.default_rng(5).standard_normal((vectors.shape[1], DIRECTIONS))
            yield pd.DataFrame(
                {"id": batch["id"], "code": [c.tobytes() for c in codes], "scale": scale, "along": list(vectors @ ways)}
            )


def _nearest_in_stretch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Nearest others of each vector in its stretch; the last stretch reaches back, so that none stands alone."""
    line = None
    for batch in batches:
        line = batch if line is None else pd.concat([line.iloc[-STRETCH // 2 :], batch])
        for start in range(0, len(line), STRETCH):
            rows = line.iloc[max(0, min(start, len(line) - STRETCH)) : start + STRETCH]
            vectors, ids = _unpack(rows["code"], rows["scale"]), rows["id"].to_numpy()
            away = _distances(vectors, vectors)
            np.fill_diagonal(away, np.inf)
            k = min(NEIGHBOURS // 2, len(ids) - 1)
            if k > 0:
                near = np.argpartition(away, k - 1, axis=1)[:, :k]
                yield pd.DataFrame(
                    {"id": np.repeat(ids, k), "other": ids[near].ravel(), "away": np.take_along_axis(away, near, 1).ravel()}
                )


def _introduce(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pairs of guests of one host that are closer than what the first one has.

    Guests that both came before have met already.
    """
    for batch in batches:
        ids, others, aways = [], [], []
        for guests, codes, scales, worst, fresh in zip(*(batch[c] for c in ("ids", "codes", "scales", "worst", "fresh"))):
            vectors = _unpack(codes, scales)
            away = _distances(vectors, vectors)
            away[(guests[:, None] == guests[None, :]) | ~(fresh[:, None] | fresh[None, :])] = np.inf
            k = min(TAKEN, len(guests))
            near = np.argpartition(away, k - 1, axis=1)[:, :k]
            best = np.take_along_axis(away, near, 1)
            row, column = np.nonzero(best < worst[:, None])
            ids.append(guests[row])
            others.append(guests[near[row, column]])
            aways.append(best[row, column])
        if ids:
            yield pd.DataFrame({"id": np.concatenate(ids), "other": np.concatenate(others), "away": np.concatenate(aways)})


_LINK = "id bigint, other bigint, away double"


def _nearest(links: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("id").orderBy("away", "other")
    known = [F.min("fresh").alias("fresh")] if "fresh" in links.columns else []
    once = links.groupBy("id", "other").agg(F.min("away").alias("away"), *known)
    return once.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k)


def both_ways(graph: DataFrame, k: int) -> DataFrame:
    """Links of a graph with up to ``k`` neighbours of each vector and ``k`` that name it, nearest first."""
    named = graph.select(F.col("other").alias("id"), F.col("id").alias("other"), "away", "fresh")
    order = Window.partitionBy("id").orderBy("away", "other")
    named = named.withColumn("place", F.row_number().over(order))
    both = graph.select(*named.columns).union(named).where(F.col("place") <= k)
    return both.groupBy("id", "other").agg(F.max("fresh").alias("fresh"))


def build_graph(vectors: DataFrame) -> DataFrame:
    """Links ``id``, ``other``, ``away`` (squared, rounded), ``place`` and ``fresh`` of distinct vectors by NN-descent.

    ``fresh`` marks links that the last round found.
    """
    packed = vectors.mapInPandas(_pack, "id bigint, code binary, scale double, along array<double>")
    packed = materialize(packed, "packed-vectors")
    # Few rows stay together, so that every stretch has neighbours to offer.
    parts = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = max(1, min(parts, packed.count() // (4 * STRETCH)))
    first = None
    for way in range(DIRECTIONS):
        line = packed.select("id", "code", "scale", F.col("along")[way].alias("along"))
        line = line.repartitionByRange(parts, "along", "id").sortWithinPartitions("along", "id")
        found = line.mapInPandas(_nearest_in_stretch, _LINK)
        first = found if first is None else first.union(found)
    graph = materialize(_nearest(first, NEIGHBOURS).withColumn("fresh", F.lit(True)), "graph")
    codes = packed.drop("along")
    while True:
        worst = graph.groupBy("id").agg(F.max("away").alias("worst"), F.count(F.lit(1)).alias("n"))
        worst = worst.select("id", F.when(F.col("n") < NEIGHBOURS, F.lit(float("inf"))).otherwise(F.col("worst")).alias("worst"))
        guests = both_ways(graph, INTRODUCED).select(F.col("id").alias("host"), F.col("other").alias("id"), "fresh")
        guest = F.collect_list(F.struct("id", "code", "scale", "worst", "fresh"))
        met = guests.join(codes.join(worst, "id"), "id").groupBy("host").agg(guest.alias("g"))
        met = met.where(F.size("g") > 1).select(
            F.col("g.id").alias("ids"), F.col("g.code").alias("codes"), F.col("g.scale").alias("scales"), "g.worst", "g.fresh"
        )
        found = met.mapInPandas(_introduce, _LINK).withColumn("fresh", F.lit(True))
        graph = materialize(_nearest(graph.withColumn("fresh", F.lit(False)).select(*found.columns).union(found), NEIGHBOURS), "graph")
        keep_latest(vectors.sparkSession, "graph")
        changed = graph.agg(F.avg(F.col("fresh").cast("int"))).first()[0]
        if changed is None or changed <= SETTLED:
            break
    return graph


def _true_neighbours(nodes: DataFrame, probes: DataFrame, k: int) -> DataFrame:
    """``query`` and ``node`` of the ``k`` nearest other vectors of each probe, from comparing all."""
    rows = probes.toPandas()
    queries, own = rows["query"].to_numpy(), rows["node"].to_numpy()
    wanted = np.array(rows["query_vec"].tolist())

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch) and len(queries):
                ids = batch["id"].to_numpy()
                away = _distances(wanted, np.stack(batch["vec"].to_numpy()))
                away[own[:, None] == ids[None, :]] = np.inf
                near = np.argpartition(away, min(k, len(ids)) - 1, axis=1)[:, :k]
                best = np.take_along_axis(away, near, 1)
                found = pd.DataFrame({"query": np.repeat(queries, near.shape[1]), "node": ids[near].ravel(), "away": best.ravel()})
                yield found[np.isfinite(found["away"])]

    order = Window.partitionBy("query").orderBy("away", "node")
    found = nodes.mapInPandas(compare, "query bigint, node bigint, away double")
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k).select("query", "node")


def _exact(left: str, right: str) -> Column:
    """Euclidean distance in double precision."""
    squares = F.zip_with(left, right, lambda x, y: (x - y) * (x - y))
    return F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, x: total + x))


def nearest_neighbours(table: DataFrame, queries: Column, k: int = 10, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` nearest other rows of every row that ``queries`` selects.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` (exact
    Euclidean distance), nearest first and ties to the smaller id; with fewer
    candidates, all that were found.  See ``usable_vectors`` for rows that take
    no part.
    """
    with temporary_results(table.sparkSession), short_lived_shuffles(table.sparkSession):
        return materialize(_search(table, queries, k, key, vector), "neighbours", lasting=True)


def _search(table: DataFrame, queries: Column, k: int, key: str, vector: str) -> DataFrame:
    rows = materialize(usable_vectors(table, key, vector), "vectors")
    asked = table.where(queries).select(F.col(f"`{key}`").cast("long").alias("id")).distinct()
    # The smallest ids of equal vectors are enough to fill a result.
    copies = Window.partitionBy("vec").orderBy("id")
    few = rows.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1)
    few = materialize(few, "distinct-vectors")
    nodes = few.where("copy = 1").select("id", "vec")
    members = few.join(nodes.select(F.col("id").alias("node"), "vec"), "vec").select("node", F.col("id").alias("member"))
    query = rows.join(asked, "id", "left_semi").join(nodes.toDF("node", "vec"), "vec")
    query = materialize(query.select(F.col("id").alias("query"), "node", F.col("vec").alias("query_vec")), "queries")
    probes = query.orderBy(F.xxhash64("query"), "query").limit(PROBES)
    true = materialize(_true_neighbours(nodes, probes, k), "true-neighbours")
    enough = RECALL * true.count()

    links = materialize(both_ways(build_graph(nodes), NEIGHBOURS).drop("fresh"), "search-links")
    near = Window.partitionBy("query").orderBy("away", "node")
    start = query.select("query", "node", F.lit(0.0).alias("away"), F.lit(False).alias("expanded"))
    ranked = materialize(start.withColumn("place", F.lit(1)), "search")
    beam = BEAM
    while True:
        waiting = ranked.where(~F.col("expanded"))
        front = waiting.where(F.col("place") <= beam)
        if front.isEmpty():
            found = ranked.where(F.col("place") <= k + 1).join(true, ["query", "node"], "left_semi").count()
            if found >= enough or waiting.isEmpty():
                break
            beam *= 2
            continue
        reached = front.select("query", F.col("node").alias("id")).join(links, "id")
        reached = reached.select("query", F.col("other").alias("node")).distinct().join(ranked, ["query", "node"], "left_anti")
        reached = reached.join(nodes.toDF("node", "vec"), "node").join(query.select("query", "query_vec"), "query")
        reached = reached.select("query", "node", _exact("vec", "query_vec").alias("away"), F.lit(False).alias("expanded"))
        expanded = F.col("expanded") | (F.col("place") <= beam)
        seen = ranked.select("query", "node", "away", expanded.alias("expanded")).union(reached)
        ranked = materialize(seen.withColumn("place", F.row_number().over(near)), "search")
        keep_latest(table.sparkSession, "search")

    best = ranked.where(F.col("place") <= k + 1).join(members, "node").where("member != query")
    order = Window.partitionBy("query").orderBy("away", "member")
    best = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return best.select(
        F.col("query").alias("query_id"), F.col("rank").cast("int").alias("rank"), F.col("member").alias("vec_id"), F.col("away").alias("score")
    )
