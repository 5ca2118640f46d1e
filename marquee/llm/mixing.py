"""Mixing sources to target weights by dependent rounding.

A source that should give 1.4 times its words has every document taken once or twice, 1.4 times
on average. Pivotal rounding makes the choice: two documents with fractional copies trade mass
at random until one of them is whole, keeping both expectations and the exact number of words
expected from the pair. The document left over trades with the next. Documents are first paired
within small random groups; the one left in each group moves up a tree of groups until one per
source remains, so the words taken miss the target by at most one document, and no task handles
more than a few thousand documents.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.common import word_count
from marquee.session import cut_lineage

LEAF_ROWS = 2048
FAN_IN_BITS = 8


@dataclass(frozen=True)
class MixSettings:
    """``weights`` repeat over the sources in their order; ``growth`` is the size of the mix
    against all input; no source gives more than ``most_copies`` times its size."""

    weights: Sequence[float] = (3, 1, 2)
    growth: float = 1.5
    most_copies: float = 2.0
    seed: int = 7


def source_targets(units: DataFrame, settings: MixSettings = MixSettings()) -> DataFrame:
    """(source, source_size, n, target): words to take from each source.

    A source's share grows with its weight up to its cap, like water filling vessels: all targets
    are ``min(cap, level * weight)`` for one level. The table has one row per source, which is
    what the windows without a key sort.
    """
    sources = units.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n"))
    weights = F.array(*[F.lit(float(w)) for w in settings.weights])
    position = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    ranked = sources.select("*", F.get(weights, position % len(settings.weights)).alias("weight"),
                            (F.col("source_size") * settings.most_copies).alias("cap"),
                            (F.sum("source_size").over(Window.partitionBy()) * settings.growth).alias("wanted"))
    by_ratio = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    below, upward = by_ratio.rowsBetween(Window.unboundedPreceding, -1), by_ratio.rowsBetween(0, Window.unboundedFollowing)
    levels = ranked.withColumn("level", (F.col("wanted") - F.coalesce(F.sum("cap").over(below), F.lit(0.0)))
                               / F.sum("weight").over(upward))
    # The first source that the level does not fill to its cap sets the level for all after it.
    level = F.min(F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.struct(F.col("cap") / F.col("weight"), "level"))
                  ).over(Window.partitionBy())["level"]
    return levels.withColumn("at", level).select(
        "source", "source_size", "n",
        F.least("cap", F.coalesce(F.col("at") * F.col("weight"), F.col("cap"))).alias("target"))


def pivot(share: list[float], size: list[int], chance: list[float]) -> list[float]:
    """Trade mass between fractional shares until at most one is left between 0 and 1.

    ``sum(share * size)`` stays the same, and so does the expectation of every share.
    """
    share = list(share)
    a = -1
    for b in range(len(share)):
        if not 0 < share[b] < 1:
            continue
        if a < 0:
            a = b
            continue
        ratio = size[b] / size[a]
        up, down = min(1 - share[a], share[b] * ratio), min(share[a], (1 - share[b]) * ratio)
        if chance[b] * (up + down) < down:
            whole = up == 1 - share[a]
            share[a], share[b] = (1.0, share[b] - up / ratio) if whole else (share[a] + up, 0.0)
        else:
            whole = down == share[a]
            share[a], share[b] = (0.0, share[b] + down / ratio) if whole else (share[a] - down, 1.0)
        # Both may have become whole at once, up to rounding errors.
        for i in (a, b):
            if min(share[i], 1 - share[i]) < 1e-9:
                share[i] = float(round(share[i]))
        a = next((i for i in (a, b) if 0 < share[i] < 1), -1)
    return share


def _pivot_group(group: pd.DataFrame) -> pd.DataFrame:
    # Large documents first, so that the one left over, by which a source may miss its target, is small.
    group = group.sort_values(["size", "place"], ascending=[False, True])
    return group.assign(share=pivot(group["share"].tolist(), group["size"].tolist(), group["chance"].tolist()))


def choose_copies(units: DataFrame, settings: MixSettings = MixSettings()) -> DataFrame:
    """Each row of ``units`` (doc_id, source, size) with source_size, target, and its ``copies``.

    Null sources form a source of their own, last in order. Units without words are never taken.
    Choices depend only on ids, sizes and the seed, so reruns agree. Other columns are ignored.
    """
    units = cut_lineage(units.select("doc_id", "source", "size"))  # sizes are looked at three times
    targets = cut_lineage(source_targets(units, settings)).withColumn(
        "bits", F.greatest(F.lit(0), F.ceil(F.log2(F.col("n") / LEAF_ROWS))).cast("int"))
    depth = targets.agg(F.max("bits")).collect()[0][0] or 0
    copies = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    joined = units.join(targets, units["source"].eqNullSafe(targets["source"])).select(
        "doc_id", units["source"], "size", "source_size", "target", "bits", F.round(copies, 12).alias("copies"))
    state = joined.select("*", F.floor("copies").cast("double").alias("whole"),
                          (F.col("copies") - F.floor("copies")).alias("share"),
                          F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(settings.seed)), 1).alias("place"))
    is_open = (F.col("share") > 0) & (F.col("share") < 1)
    done = [state.where(~is_open).select("doc_id", "source", "size", "source_size", "target", "whole", "share")]
    state = state.where(is_open)
    for level in range(-(-depth // FAN_IN_BITS) + 1):
        kept_bits = F.greatest(F.lit(0), F.col("bits") - FAN_IN_BITS * level)
        node = F.col("place").bitwiseAND(F.expr(f"shiftleft(1L, greatest(0, bits - {FAN_IN_BITS * level})) - 1"))
        chance = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(settings.seed), F.lit(level)), 11) / float(1 << 53)
        ready = state.withColumn("node", F.when(kept_bits > 0, node).otherwise(0)).withColumn("chance", chance)
        traded = cut_lineage(ready.groupBy("source", "node").applyInPandas(_pivot_group, ready.schema))
        done.append(traded.where(~is_open).select(*done[0].columns))
        state = traded.where(is_open).drop("node", "chance")
    # One document per source may be left with a fraction; chance decides.
    last = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(settings.seed), F.lit(-1)), 11) / float(1 << 53)
    done.append(state.withColumn("share", F.when(last < F.col("share"), 1.0).otherwise(0.0)).select(*done[0].columns))
    result = done[0]
    for part in done[1:]:
        result = result.union(part)
    return result.select("doc_id", "source", "size", "source_size", "target",
                         (F.col("whole") + F.col("share")).cast("int").alias("copies"))


def document_sizes(docs: DataFrame) -> DataFrame:
    """(doc_id, source, size) with a document's number of words as its size; null texts have none."""
    return docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))


def mix_documents(docs: DataFrame, settings: MixSettings = MixSettings()) -> DataFrame:
    """The rows of ``docs``, each as often as the mix takes it.

    Rows equal in id, source and size share one decision, as one unit of their joint size.
    """
    key = ["doc_id", "source", "size"]
    grouped = document_sizes(docs).groupBy(*key).agg(F.count(F.lit(1)).alias("rows"))
    # Groups of one row are the rule; a repeated row is decided once and its size counted in full.
    units = grouped.select(F.struct(*key).alias("doc_id"), "source", (F.col("size") * F.col("rows")).alias("size"))
    chosen = choose_copies(units, settings).where(F.col("copies") > 0).select(
        *[F.col(f"doc_id.{c}").alias(f"chosen_{c}") for c in key], F.col("copies").alias("chosen_copies"))
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    same = (F.col("row.doc_id").eqNullSafe(F.col("chosen_doc_id")) & F.col("row.source").eqNullSafe(F.col("chosen_source"))
            & (word_count(F.col("row.text")) == F.col("chosen_size")))
    return whole.join(chosen, same).select("row", F.explode(F.array_repeat(F.lit(1), F.col("chosen_copies")))).select("row.*")
