"""A Merkle manifest of a dataset: one digest that stands for every row, and a proof for each.

Every row is a leaf. Leaves form one tree for each group of rows (a language, say), in order of their
ids; the digest of every run of eight nodes is a node of the next level, until one is left. The roots
of the groups form a last tree in the same way. The manifest is stored by content: each
level is a table of records from a digest to those of its children, so equal subtrees are equal records.

A proof holds what is needed to compute the root from one leaf. Requests for leaves start at the root and
go down a level at a time: the digits of a leaf's rank, in base eight, say which child to follow, and the
children not followed are collected. Requests travel together until their digits differ, so no
record is asked for more than once and the levels near the root are as small as they are high. The segments
so collected lead from the root down; reversed, they lead from the leaf up.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.session import cut_lineage

RUN = 8


def row_digest(*columns: Column) -> Column:
    """SHA-256 of a row: ``-`` for a null, else the value's UTF-8 length, ``:`` and the value."""
    def field(value: Column) -> Column:
        text = value.cast("string")
        return F.when(text.isNull(), "-").otherwise(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text))
    return F.sha2(F.concat(*map(field, columns)).cast("binary"), 256)


def _joined_digest(children: Column) -> Column:
    return F.sha2(F.array_join(children, "").cast("binary"), 256)


def ranked(nodes: DataFrame, *order: str) -> DataFrame:
    """``nodes`` with their rank from 0 in the order of their tree, and ``n``, the nodes of that tree.

    Rows are dealt out by ranges of the order, and each range is numbered by itself from the counts of
    those before it, so that a large tree needs no task that holds it.
    """
    placed = cut_lineage(nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                         .withColumn("place", F.monotonically_increasing_id()))
    part = F.shiftright("place", 33)
    before = Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (placed.groupBy("tree", part.alias("part")).agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("size"))
              .select("tree", "part", "first", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"),
                      F.sum("size").over(Window.partitionBy("tree")).alias("n")))
    return placed.withColumn("part", part).join(ranges, ["tree", "part"]).withColumn(
        "rank", F.col("place") - F.col("first") + F.col("before")).drop("place", "part", "first", "before")


@dataclass
class Forest:
    """Trees over ranked leaves: ``levels`` from the lowest, of (tree, rank, n, digest, children), and the
    ``roots`` (tree, digest, height) of all trees."""

    leaves: DataFrame
    levels: list[DataFrame]
    roots: DataFrame


def grow(leaves: DataFrame) -> Forest:
    """Build the levels above ``leaves`` (tree, rank, n, digest, item)."""
    def finished(nodes: DataFrame, height: int) -> DataFrame:
        return nodes.where("n = 1").select("tree", "digest", F.lit(height).alias("height"))

    most = leaves.agg(F.max("n")).collect()[0][0] or 0
    levels, roots, nodes = [], finished(leaves, 0), leaves
    while most > 1:
        runs = nodes.where("n > 1").groupBy("tree", F.expr(f"rank div {RUN}").alias("rank"),
                                            F.expr(f"(n + {RUN - 1}) div {RUN}").alias("n")).agg(
            F.sort_array(F.collect_list(F.struct("rank", "digest")))["digest"].alias("children"))
        nodes = cut_lineage(runs.withColumn("digest", _joined_digest(F.col("children"))))
        levels.append(nodes)
        roots = roots.union(finished(nodes, len(levels)))
        most = -(-most // RUN)
    return Forest(leaves, levels, roots)


def _followed(path: Column, children: Column, digit: Column) -> Column:
    """The path with the children before and after the one followed."""
    segment = F.struct(F.unhex(F.array_join(F.slice(children, 1, digit), "")).alias("before"),
                       F.unhex(F.array_join(F.slice(children, digit + 2, RUN), "")).alias("after"))
    return F.concat(path, F.array(segment))


#: Digests in a path are bytes, half as long as in hexadecimal.
PATH_TYPE = "array<struct<before: binary, after: binary>>"


def descend(forest: Forest, starts: DataFrame) -> DataFrame:
    """(item, top, path) for every leaf: the root of its tree and the children not followed on the way down.

    ``starts`` has the roots of the trees, with the ``path`` that led to each. What a leaf needs to know comes down with its
    request, as a join on the few trees would bring all leaves of one together.
    """
    leaf = F.struct(F.expr(f"rank % {RUN}").cast("int").alias("digit"), "item")
    requests = []
    asked = forest.leaves.where("n > 1").select("tree", "rank", leaf.alias("wanted"))
    for _ in forest.levels:
        asked = cut_lineage(asked.groupBy("tree", F.expr(f"rank div {RUN}").alias("rank")).agg(
            F.collect_list("wanted").alias("wanted")))
        requests.append(asked)
        asked = asked.select("tree", "rank", F.expr(f"rank % {RUN}").cast("int").alias("wanted"))

    starts = starts.withColumn("top", F.col("digest"))
    alone = forest.leaves.where("n = 1").select("tree", "item").join(starts.select("tree", "top", "path"), "tree").select("item", "top", "path")
    here = None
    for height in range(len(forest.levels), 0, -1):
        begun = starts.where(F.col("height") == height).select("tree", F.lit(0).cast("long").alias("rank"), "digest", "top", "path")
        here = begun if here is None else here.union(begun)
        records = forest.levels[height - 1].select("digest", "children").dropDuplicates(["digest"])
        met = (here.join(requests[height - 1], ["tree", "rank"]).join(records, "digest")
               .select("tree", "rank", "top", "path", "children", F.explode("wanted").alias("wanted")))
        if height == 1:
            found = met.select("wanted.item", "top", _followed(F.col("path"), F.col("children"), F.col("wanted.digit")).alias("path"))
            return found.union(alone)
        here = met.select("tree", (F.col("rank") * RUN + F.col("wanted")).alias("rank"),
                          F.get("children", F.col("wanted")).alias("digest"), "top",
                          _followed(F.col("path"), F.col("children"), F.col("wanted")).alias("path"))
    return alone


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf gives with the segments of its proof, which lead from it up."""
    return F.aggregate(proof, leaf, lambda below, s: F.sha2(
        F.concat(F.lower(F.hex(s["before"])), below, F.lower(F.hex(s["after"]))).cast("binary"), 256))


def proof_digest(proof: Column) -> Column:
    """One digest of all siblings in a proof, from the leaf up."""
    return _joined_digest(F.transform(proof, lambda s: F.lower(F.hex(F.concat(s["before"], s["after"])))))


@dataclass
class Manifest:
    """Trees of all groups, the tree over their roots, and ``root``, the digest of the dataset (None if empty)."""

    groups: Forest
    top: Forest
    root: str | None

    def records(self) -> DataFrame:
        """(digest, children) of every inner node, once: the manifest as a table to store."""
        found = None
        for level in [*self.groups.levels, *self.top.levels]:
            rows = level.select("digest", "children")
            found = rows if found is None else found.union(rows)
        if found is None:
            return self.groups.roots.limit(0).select("digest", F.array("digest").alias("children"))
        return found.dropDuplicates(["digest"])


def build_manifest(rows: DataFrame) -> Manifest:
    """The manifest of ``rows`` (id, group, digest, and any columns to keep with a leaf).

    Groups are ordered by name, null first, and leaves by id, null first. Rows that repeat an id are
    leaves of their own, ordered by digest.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col("group").cast("string")), F.lit(""))
    leaves = cut_lineage(rows.select(tree.alias("tree"), "digest", F.col("id").alias("order"), F.struct(*rows.columns).alias("item")))
    groups = grow(cut_lineage(ranked(leaves, "order", "digest").drop("order")))
    roots = groups.roots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest",
                                F.struct(F.col("tree").alias("name"), "digest", "height").alias("item"))
    top = grow(cut_lineage(ranked(roots, "name").drop("name")))
    root = top.roots.select("digest").collect()
    return Manifest(groups, top, root[0][0] if root else None)


def prove(manifest: Manifest) -> DataFrame:
    """(item, subroot, root, proof) for every leaf.

    ``item`` holds the columns given with the leaf, ``subroot`` the root of its group, and ``proof`` the
    siblings before and after it and each of its ancestors, from the leaf up.
    """
    start = manifest.top.roots.withColumn("path", F.array().cast(PATH_TYPE))
    starts = cut_lineage(descend(manifest.top, start).select(
        F.col("item.name").alias("tree"), "item.digest", "item.height", "path"))
    return descend(manifest.groups, starts).select(
        "item", F.col("top").alias("subroot"), F.lit(manifest.root).alias("root"), F.reverse("path").alias("proof"))
