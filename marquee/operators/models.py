"""Models fitted by distributed iterations: person effects (ridge) and film clusters.

The person-effect model has one unknown per person, far too many for a driver-side solve.
It is solved by conjugate gradients: each step applies the design matrix as two sparse
message passes over the distinct (film, person) edges, person -> film -> person, and the
driver only sees a few dot products per step. Residuals are divided by the diagonal of the
equations, so that people on very many films don't add steps as the data grows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.session import cut_lineage


def _apply_normal(state: DataFrame, edges: DataFrame, col: str, ridge: float) -> DataFrame:
    """(person_id, out) = (A^T A + ridge I) v for the vector ``col`` of ``state``.

    A has one row per film and A[f, p] = 1 / |P_f| for each person p credited on f.
    """
    per_film = (edges.join(state.select("person_id", F.col(col).alias("v")), "person_id")
                .groupBy("film").agg((F.sum("v") / F.first("size")).alias("av"), F.first("size").alias("size")))
    back = (edges.select("film", "person_id").join(per_film, "film")
            .groupBy("person_id").agg(F.sum(F.col("av") / F.col("size")).alias("atav")))
    return (state.select("person_id", F.col(col).alias("v")).join(back, "person_id", "left")
            .select("person_id", (F.coalesce("atav", F.lit(0.0)) + F.lit(ridge) * F.col("v")).alias("out")))


def _residual(state: DataFrame, g: Column) -> tuple[float, float]:
    """The squares of the residual ``g``, plain and divided by the diagonal."""
    sums = state.agg(F.sum(g * g), F.sum(g * g / F.col("diag"))).collect()[0]
    return sums[0] or 0.0, sums[1] or 0.0


def ridge_person_effects(films: DataFrame, edges: DataFrame, ridge: float = 10.0, tol: float = 1e-10,
                         max_rounds: int = 500) -> DataFrame:
    """Person effects b minimising sum_f (y_f - mu - mean_{p in P_f} b_p)^2 + ridge * sum_p b_p^2.

    ``films`` is (film, y); ``edges`` is distinct (film, person_id). Output: (person_id, effect,
    n_films). Raises an error if the residual has not shrunk by ``tol`` after ``max_rounds``.
    """
    sizes = edges.groupBy("film").agg(F.count(F.lit(1)).alias("size"))
    edges = cut_lineage(edges.join(sizes, "film"))
    mu = films.agg(F.avg("y")).scalar()
    resid = films.select("film", (F.col("y") - mu).alias("r"))
    rhs = (edges.join(resid, "film").groupBy("person_id")
           .agg(F.sum(F.col("r") / F.col("size")).alias("rhs"), F.count(F.lit(1)).alias("n_films"),
                (F.sum(1 / (F.col("size") * F.col("size"))) + F.lit(ridge)).alias("diag")))
    # CG state: effect b, residual g = rhs - M b, direction d; diag is the diagonal of M.
    state = cut_lineage(rhs.select("person_id", "n_films", "diag", F.lit(0.0).alias("b"), F.col("rhs").alias("g"),
                                   (F.col("rhs") / F.col("diag")).alias("d")))
    gg, gz = _residual(state, F.col("g"))
    start = gg
    for _ in range(max_rounds):
        if gg <= tol * tol * max(start, 1e-300) or gg == 0.0:
            return state.select("person_id", F.col("b").alias("effect"), F.col("n_films").cast("bigint"))
        # The only table stored in a round; the next state is a projection of it.
        joined = cut_lineage(state.join(_apply_normal(state, edges, "d", ridge), "person_id"))
        dmd = joined.agg(F.sum(F.col("d") * F.col("out"))).collect()[0][0]
        if not dmd or not math.isfinite(dmd):
            raise ArithmeticError("the ratings or the ridge don't give finite effects")
        alpha = gz / dmd
        g = F.col("g") - F.lit(alpha) * F.col("out")
        gg, gz_new = _residual(joined, g)
        state = joined.select("person_id", "n_films", "diag", (F.col("b") + F.lit(alpha) * F.col("d")).alias("b"), g.alias("g"),
                              (g / F.col("diag") + F.lit(gz_new / gz) * F.col("d")).alias("d"))
        gz = gz_new
    raise RuntimeError(f"person effects had not converged after {max_rounds} rounds")
