"""Merkle manifest of a dataset: one root digest, and for every row a proof that leads to it.

Every row is a leaf, the sha256 digest of its fields.  The leaves of a group,
in key order, are hashed in pairs until one digest is left, the group's; the
groups' digests, in order, give the root in the same way.

Positions.  Groups get consecutive numbers and each leaf the position
``group * 2**levels + place in the group``, so halving a position gives that of
the parent, through the trees of the groups and the one above them alike.  A
tree that is complete at a lower level passes its digest up unchanged.

Proofs.  Every node holds the siblings on its way to an ancestor, at first to
its parent.  A self-join hands each node what that ancestor holds, which doubles
the distance; after a few joins all leaves reach the root.  Nodes whose level is
not a multiple of the distance are not needed any more and are left out.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.joins import join_by_key
from salesmart.operators.keys import numbered_with_count
from salesmart.sources.scratch import materialize, temporary_results

#: Levels of a tree that are hashed together: 256 nodes and all above them.
BLOCK_LEVELS = 8
_STEPS = "array<struct<left:boolean,sibling:binary>>"


def field_text(field: Column) -> Column:
    """A field as it is hashed: ``-`` for null, else its UTF-8 byte count, a colon and its text."""
    text = field.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def leaf_digest(fields: Sequence[Column]) -> Column:
    """Lower-case hex sha256 of the fields, in order."""
    return F.sha2(F.concat(*map(field_text, fields)), 256)


def _beside(step: Column, left: bool) -> Column:
    return F.when(step["left"] == left, F.lower(F.hex(step["sibling"]))).otherwise(F.lit(""))


def fold_proof(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and the siblings on its way give."""
    return F.aggregate(proof, leaf, lambda own, s: F.sha2(F.concat(_beside(s, True), own, _beside(s, False)), 256))


def proof_digest(proof: Column) -> Column:
    """Digest of all siblings, from the leaf up."""
    return F.sha2(F.array_join(F.transform(proof, lambda s: F.lower(F.hex(s["sibling"]))), ""), 256)


def _parents(nodes: str) -> str:
    """SQL for the digests of every two consecutive nodes; the last one may stand alone."""
    pair = f"concat(get({nodes}, 2 * i), coalesce(get({nodes}, 2 * i + 1), ''))"
    return f"transform(sequence(0, shiftright(size({nodes}) - 1, 1)), i -> sha2({pair}, 256))"


def _placed(nodes: str, level: int, above: int) -> str:
    """SQL for level, position and path of nodes that lie ``above`` levels under their block's position.

    A path is at first a node's sibling, or nothing where the tree is complete.
    """
    sibling = f"array(struct(i % 2 = 1 AS left, unhex(coalesce(get({nodes}, i ^ 1), '')) AS sibling))"
    path = f"if(shiftright(last, {BLOCK_LEVELS - above}) > 0, {sibling}, array())"
    return f"transform({nodes}, (d, i) -> struct({level} AS level, shiftleft(pos, {above}) + i AS pos, {path} AS path))"


def _hash_block(nodes: DataFrame, level: int) -> tuple[DataFrame, DataFrame]:
    """``level``, ``pos`` and ``path`` of all nodes on the next levels, and the nodes above them.

    ``last`` is the place of the last node in the tree at the current level.
    """
    block = F.shiftright("pos", BLOCK_LEVELS).alias("pos")
    in_order = F.sort_array(F.collect_list(F.struct("pos", "digest")))["digest"]
    blocks = nodes.groupBy(block).agg(in_order.alias("d0"), F.min("last").alias("last"))
    for k in range(BLOCK_LEVELS):
        parents = F.expr(f"if(shiftright(last, {k}) = 0, d{k}, {_parents(f'd{k}')})")
        blocks = blocks.withColumn(f"d{k + 1}", parents)
    blocks = materialize(blocks, "tree-blocks")
    levels = ", ".join(_placed(f"d{k}", level + k, BLOCK_LEVELS - k) for k in range(BLOCK_LEVELS))
    found = blocks.select(F.expr(f"inline(flatten(array({levels})))"))
    above = blocks.select("pos", F.shiftright("last", BLOCK_LEVELS).alias("last"), F.col(f"d{BLOCK_LEVELS}")[0].alias("digest"))
    return found, above


def _levels(nodes: int) -> int:
    """Levels that halve so many nodes to one, in whole blocks."""
    return max(1, -(-(nodes - 1).bit_length() // BLOCK_LEVELS)) * BLOCK_LEVELS


def _paths_to_root(nodes: DataFrame, height: int) -> DataFrame:
    """``pos`` of every leaf with all siblings up to the root, by pointer jumping."""
    distance = 1
    while distance < height:
        below = nodes.where(F.col("level") % (2 * distance) == 0).withColumn("up", F.shiftright("pos", distance))
        above = nodes.where(F.col("level") % (2 * distance) == distance)
        above = above.select((F.col("level") - distance).alias("level"), F.col("pos").alias("up"), F.col("path").alias("rest"))
        path = F.concat("path", F.coalesce("rest", F.array().cast(_STEPS))).alias("path")
        nodes = materialize(below.join(above, ["level", "up"], "left").select("level", "pos", path), "paths")
        distance *= 2
    return nodes.where("level = 0").select("pos", "path")


def build_manifest(
    docs: DataFrame, fields: Sequence[str], group: str = "lang", key: str = "doc_id", received: Mapping[str, str] | None = None
) -> DataFrame:
    """``key``, ``leaf``, ``subroot``, ``root``, ``proof``, ``folded_root`` and ``verified`` of every row.

    ``subroot`` is the digest of the row's group, ``proof`` the siblings on the
    way to ``root``.  ``received`` names, for some fields, the columns that hold
    the values a recipient got; ``folded_root`` is the root that those give, and
    ``verified`` whether it is the true one.  Groups and keys are ordered with
    null first, text by bytes.  Rows that repeat a key are ordered by digest;
    fully equal rows are interchangeable.  An empty table has no root and gives
    no rows.
    """
    got = {name: (received or {}).get(name, name) for name in fields}
    leaves = docs.select(
        F.col(f"`{group}`").alias("group"),
        F.col(f"`{key}`").alias("key"),
        leaf_digest([F.col(f"`{name}`") for name in fields]).alias("leaf"),
        leaf_digest([F.col(f"`{name}`") for name in got.values()]).alias("received"),
    )
    with temporary_results(docs.sparkSession):
        numbered, total = numbered_with_count(leaves, ["group", "key", "leaf"], "number")
        numbered = numbered.withColumn("group_text", field_text(F.col("group")))
        groups = numbered.groupBy("group_text", "group").agg(F.min("number").alias("start"), F.count(F.lit(1)).alias("n"))
        groups, n_groups = numbered_with_count(groups, ["group"], "tree", start_after=-1)
        largest = groups.agg(F.max("n")).first()[0] or 0
        levels = _levels(largest)
        placed = join_by_key(numbered.drop("group"), groups.drop("group").withColumn("last", F.col("n") - 1), ["group_text"], total)
        pos = F.shiftleft("tree", levels) + F.col("number") - F.col("start")
        placed = materialize(placed.select("key", "leaf", "received", "tree", "last", pos.alias("pos")), "leaves")

        nodes, paths, height = placed.select("pos", "last", F.col("leaf").alias("digest")), None, 0
        subroots = None
        while height < levels + _levels(n_groups):
            if height == levels:
                subroots = nodes = materialize(nodes.withColumn("last", F.lit(n_groups - 1).cast("long")), "subroots")
            found, nodes = _hash_block(nodes, height)
            paths = found if paths is None else paths.union(found)
            height += BLOCK_LEVELS
        root = nodes.select("digest").first()
        subroots = subroots.select(F.col("pos").alias("tree"), F.col("digest").alias("subroot"))
        subroots = subroots.join(groups.select("tree", "n"), "tree")
        proofs = placed.join(_paths_to_root(paths, height), "pos")
        found = join_by_key(materialize(proofs.select("key", "leaf", "received", "tree", "path"), "proofs"), subroots, ["tree"], total)
        folded = fold_proof(F.col("received"), F.col("path"))
        found = found.select(
            F.col("key").alias(key), "leaf", "subroot", F.lit(root[0] if root else None).cast("string").alias("root"),
            F.col("path").alias("proof"), folded.alias("folded_root"),
        )
        return materialize(found.withColumn("verified", F.col("folded_root") == F.col("root")), "manifest", lasting=True)
