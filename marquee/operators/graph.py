"""Co-credit graph algorithms on the bipartite title-person edge list.

Two people are linked when they share a title. The person-person graph is never built: a
title with c people would add c^2 edges, and a person credited on a tenth of all titles (a
placeholder id) would link to nearly everyone. Every algorithm here instead passes messages
person -> title -> person over the distinct (title, person) edges, two partial aggregations
per round, so a round costs time linear in the credits whatever the skew.

Each round ends with a lineage cut to the shared checkpoint folder, so plans stay short and a
lost executor costs one round. Convergence tests are small aggregate actions. The rank needs most
rounds; it keeps the edges in fixed blocks instead and sends bare numbers between them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.operators.links import LINKS_PER_BLOCK, people_blocks, summed_over_titles, title_blocks
from marquee.session import cut_lineage, persist

KEPT = StorageLevel.MEMORY_AND_DISK


def title_person_edges(credits: DataFrame) -> DataFrame:
    """Distinct (title_id, person_id) edges; repeated credits add nothing."""
    return credits.select("title_id", "person_id").where(
        F.col("title_id").isNotNull() & F.col("person_id").isNotNull()).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(person_id, component_id, component_size); component_id is the least person id in it.

    Minimum-label propagation over the bipartite graph, with a pointer-jumping step each
    round (a person adopts the label of its label), which roughly halves the rounds needed on
    long chains.
    """
    edges = cut_lineage(edges)
    labels = cut_lineage(edges.select("person_id").distinct().withColumn("label", F.col("person_id")))
    changed = 1
    while changed:
        title_min = edges.join(labels, "person_id").groupBy("title_id").agg(F.min("label").alias("tl"))
        reached = edges.join(title_min, "title_id").groupBy("person_id").agg(F.min("tl").alias("reached"))
        step = labels.join(reached, "person_id", "left").select(
            "person_id", F.col("label").alias("old"),
            F.least("label", F.coalesce("reached", "label")).alias("label"))
        hop = step.select(F.col("person_id").alias("label"), F.col("label").alias("hop"))
        jumped = step.join(hop, "label", "left").select(
            "person_id", "old", F.least("label", F.coalesce("hop", "label")).alias("label"))
        jumped = cut_lineage(jumped)
        changed = jumped.where(F.col("label") != F.col("old")).limit(1).count()
        labels = jumped.drop("old")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(
        "person_id", F.col("label").alias("component_id"), F.col("component_size").cast("bigint"))


def separation(edges: DataFrame, source_id: str) -> DataFrame:
    """(person_id, distance) for every person reachable from ``source_id``, breadth first."""
    edges = cut_lineage(edges)
    spark = edges.sparkSession
    frontier = edges.where(F.col("person_id") == source_id).select("person_id").distinct()
    seen = cut_lineage(frontier.withColumn("distance", F.lit(0)))
    frontier = seen.select("person_id")
    titles_seen = spark.createDataFrame([], "title_id string")
    for depth in count(1):
        # The round's new titles and people are cached for the round; what has been seen so
        # far is cut to the checkpoint folder, so each round starts from a short plan.
        titles = persist(edges.join(frontier, "person_id").select("title_id").distinct()
                         .join(titles_seen, "title_id", "left_anti"))
        reached = edges.join(titles, "title_id").select("person_id").distinct()
        new = persist(reached.join(seen.select("person_id"), "person_id", "left_anti"))
        if new.limit(1).count() == 0:
            titles.unpersist()
            new.unpersist()
            break
        seen = cut_lineage(seen.unionByName(new.withColumn("distance", F.lit(depth))))
        titles_seen = cut_lineage(titles_seen.unionByName(titles))
        if frontier is not None and frontier.is_cached:
            frontier.unpersist()
        titles.unpersist()
        frontier = new
    return seen.select("person_id", F.col("distance").cast("int"))


def _numbers(edges: DataFrame, column: str) -> Column:
    """A 64-bit number for each id of a column, no two ids sharing one."""
    ids = edges.select(column).distinct()
    for seed in count():
        number = F.xxhash64(F.col(column), F.lit(seed))
        if ids.groupBy(number.alias("number")).count().where(F.col("count") > 1).limit(1).count() == 0:
            return number


def weighted_rank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-5, max_rounds: int = 200) -> DataFrame:
    """(person_id, rank): random-walk rank where a step follows shared titles.

    The walk moves from u to a linked v with probability w(u, v) / W(u), where w counts the
    titles they share; people with no link spread their rank evenly over everyone, and every
    step teleports with probability ``1 - damping``. Since w(u, v) sums over shared titles,
    the step factors through the titles: each title collects r(u) / W(u) from its people and
    hands the total back, minus each person's own share.

    With y = r / W the fixed point solves symmetric equations, one for each person, by conjugate gradients. Their
    rounds send numbers between fixed blocks of people and titles (see ``marquee.operators.links``). Stops when every
    rank is within ``tol`` relative of the fixed point. Raises an error if that takes more than ``max_rounds``.
    """
    edges = persist(edges)
    n_edges = edges.count()
    if n_edges == 0:
        return edges.select("person_id", F.lit(0.0).alias("rank"))
    n = -(-n_edges // LINKS_PER_BLOCK)
    number = _numbers(edges, "person_id")
    titles = title_blocks(edges.select(_numbers(edges, "title_id").alias("title"), number.alias("person")), n).persist(KEPT)
    people = people_blocks(titles, n).persist(KEPT)
    n_people, n_alone, all_shared = np.sum(people.map(
        lambda x: (len(x[1]["ids"]), np.sum(x[1]["shared"] == 0), np.sum(x[1]["shared"]))).collect(), axis=0).tolist()
    # What everyone gets whatever their links; people without links have just that.
    base = (1 - damping) / (n_people - damping * n_alone)
    start = (1 - n_alone * base) / max(all_shared, 1)
    # Single precision changes ranks by less than a millionth, as only corrections are sent.
    kind = np.float32 if tol >= 1e-5 else np.float64

    def begun(b: dict) -> dict:
        """Ranks in proportion to the links, which is near the solution, and what the equations then lack."""
        linked = b["shared"] > 0
        zero = np.zeros(len(linked))
        return b | {"y": np.where(linked, start, 0.0), "lack": np.where(linked, base - (1 - damping) * b["shared"] * start, 0.0),
                    "step": zero, "step_image": zero, "image": zero}

    def moved(b: dict, alpha: float, beta: float) -> dict:
        step = b["lack"] / (b["shared"] + damping * b["degree"]) + beta * b["step"]
        step_image = b["image"] + beta * b["step_image"]
        return b | {"y": b["y"] + alpha * step, "lack": b["lack"] - alpha * step_image, "step": step, "step_image": step_image}

    def one_round(state: RDD, alpha: float, beta: float, least: float) -> RDD:
        def scaled(b: dict) -> np.ndarray:
            return b["lack"] / (b["shared"] + damping * b["degree"])

        def then(b: dict, sums: np.ndarray) -> dict:
            b = moved(b, alpha, beta)
            u, linked = scaled(b), b["shared"] > 0
            image = np.where(linked, b["lack"] - damping * sums, 0.0)
            # The equations give base for y = r / W, and (1 - damping) * W for y = 1, and have no negative inverse. So if what
            # they lack is at most e / 2 times base + (1 - damping) * W * least, and no y is below least, y is within e relative.
            error = 2 * np.abs(b["lack"]) / (base + (1 - damping) * b["shared"] * least)
            return b | {"image": image, "told": (b["lack"] @ u, image @ u, error.max(), b["y"][linked].min(initial=np.inf))}

        return summed_over_titles(state, titles, n, lambda b: scaled(moved(b, alpha, beta)), then, kind).persist(KEPT)

    state, alpha, beta, before, least = people.mapValues(begun), 0.0, 0.0, None, start
    for _ in range(max_rounds):
        last, state = state, one_round(state, alpha, beta, least)
        told = np.array(state.map(lambda x: x[1]["told"]).collect())
        last.unpersist()
        size, along = told[:, 0].sum(), told[:, 1].sum()
        if size == 0 or told[:, 2].max() <= tol and told[:, 3].min() >= least:
            break
        least = max(0.0, 0.9 * told[:, 3].min())
        beta = size / before if before else 0.0
        alpha, before = size / (along - (beta * size / alpha if before else 0.0)), size
    else:
        raise RuntimeError(f"the ranks were still off by {told[:, 2].max()} after {max_rounds} rounds")

    def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, ranks in zip(*batch.to_pydict().values()):
                yield pa.RecordBatch.from_pydict({"number": np.frombuffer(ids, np.int64), "rank": np.frombuffer(ranks)})

    packed = state.map(lambda x: (x[1]["ids"].tobytes(), np.where(
        x[1]["shared"] > 0, x[1]["y"] * x[1]["shared"], base).tobytes()))
    ranks = edges.sparkSession.createDataFrame(packed, "ids binary, ranks binary").mapInArrow(unpacked, "number long, rank double")
    names = edges.select("person_id").distinct().withColumn("number", number)
    ranks = cut_lineage(names.join(ranks, "number").select("person_id", "rank"))
    for kept in (state, people, titles, edges):
        kept.unpersist()
    return ranks
