"""Shards of nearly equal bytes by histogram sort.

Rows are ordered by a hash of their text, then a hash of their id, so equal texts lie next to
each other. They stay in one shard, unless a boundary falls inside a group of them that is larger than the
largest single row: keeping such a group whole would unbalance the shards more than any row does.
The boundaries are found by counting: each round sums the exact bytes between candidate
boundaries over all partitions and refines only the intervals that hold a target, until an
interval is within the tolerance or holds a single key. Only these bounded histograms reach the
driver. Rows then move once.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.session import cut_lineage

KEY_BITS = 63
PROBE_BITS = 8


@dataclass(frozen=True)
class ShardSettings:
    """``tolerance`` is the error of a boundary as a share of one shard's bytes."""

    shards: int = 40
    tolerance: float = 0.002


def _hash_key(*columns: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*columns), 64 - KEY_BITS)


def text_bytes(text: Column) -> Column:
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long")


def shard_keys(docs: DataFrame, overhead: int = 16) -> DataFrame:
    """(doc_id, size, text_crc32, k1, k2): a row's bytes and its place in the sort order."""
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", (text_bytes(F.col("text")) + overhead).alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"),
                       _hash_key(text).alias("k1"), _hash_key(F.col("doc_id").cast("string"), F.lit(1)).alias("k2"))


@dataclass
class _Open:
    """A boundary still sought: ``target`` bytes lie below it, ``before`` below its interval."""

    target: float
    before: int
    prefix: int
    group: int


def _refine(rows: DataFrame, group: str | None, key: str, sought: list[_Open], tolerance: float,
            whole: float = 0) -> tuple[list[tuple[int, int]], list[_Open]]:
    """Boundaries (group, key) for the targets sought, and targets inside one key of more than ``whole`` bytes."""
    found: list[tuple[int, int]] = []
    single: list[_Open] = []
    depth = 0
    while sought:
        step = min(PROBE_BITS if depth else PROBE_BITS + 4, KEY_BITS - depth)
        fine = F.shiftright(key, KEY_BITS - depth - step)
        at = F.col(group) if group else F.lit(0).cast("long")
        active = sorted({(s.group, s.prefix) for s in sought})
        inside = F.lit(True)
        if group:
            inside = F.col(group).isin(sorted({g for g, _ in active}))
        if depth:
            inside = inside & F.shiftright(key, KEY_BITS - depth).isin(sorted({p for _, p in active}))
        cells: dict[tuple[int, int], list] = {}
        for cell in (rows.where(inside).groupBy(at.alias("g"), fine.alias("cell"))
                     .agg(F.sum("size").alias("bytes"), F.min(key).alias("least"), F.max(key).alias("most")).collect()):
            cells.setdefault((cell["g"], cell["cell"] >> step), []).append(cell)
        depth += step
        still = []
        for s in sought:
            below = s.before
            for cell in sorted(cells[s.group, s.prefix], key=lambda c: c["cell"]):
                if below + cell["bytes"] >= s.target:
                    break
                below += cell["bytes"]
            one_key = cell["least"] == cell["most"]
            if cell["bytes"] <= tolerance or one_key and (group or cell["bytes"] <= whole):
                nearer_end = s.target - below > cell["bytes"] / 2
                found.append((s.group, cell["most"] + 1 if nearer_end else cell["least"]))
            elif one_key:
                single.append(_Open(s.target, below, 0, cell["least"]))
            else:
                still.append(_Open(s.target, below, cell["cell"], s.group))
        sought = still
    return found, single


def find_splitters(keys: DataFrame, settings: ShardSettings = ShardSettings()) -> list[tuple[int, int]]:
    """Sorted (k1, k2) boundaries: shard i holds the keys from boundary i - 1 up to boundary i."""
    total, largest = keys.agg(F.sum("size"), F.max("size")).collect()[0]
    if not total:
        return []
    share = total / settings.shards
    sought = [_Open(share * i, 0, 0, 0) for i in range(1, settings.shards)]
    between, single = _refine(keys, None, "k1", sought, settings.tolerance * share, largest)
    within, _ = _refine(keys, "k1", "k2", single, settings.tolerance * share)
    return sorted([(k1, 0) for _, k1 in between] + within)


def shard_of(splitters: Iterable[tuple[int, int]], k1: Column, k2: Column) -> Column:
    """The shard of a key, as a balanced tree of comparisons."""
    bounds = list(splitters)

    def search(low: int, high: int) -> Column:
        if low == high:
            return F.lit(low)
        middle = (low + high) // 2
        a, b = bounds[middle]
        return F.when((k1 < a) | ((k1 == a) & (k2 < b)), search(low, middle)).otherwise(search(middle + 1, high))

    return search(0, len(bounds)).cast("int")


def assign_shards(docs: DataFrame, settings: ShardSettings = ShardSettings()) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) for every row; slots count from 0 in each shard.

    Null texts count as empty. Rows equal in text and id have one key and share a shard. Within a
    shard, slots follow the id hash, a fixed random order. Slots are numbered in parts of about
    a million rows at most, whose offsets come from their counts, so that no task has to hold a shard.
    """
    keys = cut_lineage(shard_keys(docs))
    parts = 16 + keys.count() // (settings.shards * 1_000_000)
    placed = keys.withColumn("shard", shard_of(find_splitters(keys, settings), F.col("k1"), F.col("k2"))).withColumn(
        "part", F.floor(F.col("k2") / float(1 << KEY_BITS) * parts).cast("int"))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("shard", "part").agg(F.count(F.lit(1)).alias("n")).select(
        "shard", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    number = F.row_number().over(Window.partitionBy("shard", "part").orderBy("k2", "k1", "doc_id"))
    # One row for each part: fewer than a row per thousand documents or sixteen per shard.
    return placed.withColumn("number", number).join(F.broadcast(offsets), ["shard", "part"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("offset") + F.col("number") - 1).alias("slot"))


def write_shards(docs: DataFrame, path: str, settings: ShardSettings = ShardSettings(), file_bytes: int = 256 << 20) -> None:
    """Write the rows of ``docs`` below ``path``, one folder ``shard=i`` for each shard.

    A shard is divided into files of about ``file_bytes`` of text, each written by a task of its own. If ``docs`` has a
    column named ``shard``, it is kept and the folders are called ``shard_=i``.
    """
    keys = cut_lineage(shard_keys(docs))
    total = keys.agg(F.sum("size")).collect()[0][0] or 0
    files = max(1, math.ceil(total / settings.shards / file_bytes))
    text = F.coalesce("text", F.lit(""))
    shard = shard_of(find_splitters(keys, settings), _hash_key(text), _hash_key(F.col("doc_id").cast("string"), F.lit(1)))
    name = "shard"
    while name in map(str.lower, docs.columns):
        name += "_"
    # By text too, as one id may stand for many rows.
    spread = F.pmod(F.xxhash64("doc_id", "text"), F.lit(files))
    docs.withColumn(name, shard).repartition(settings.shards * files, name, spread).write.partitionBy(name).parquet(path)
